"""Exact quantiles of columns too large to sort or to hold in one aggregation buffer."""

import sys
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import inf, nextafter
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.rows import explode_rows
from gaugeflow.operators.ordering import with_row_number
from gaugeflow.operators.sketches import (
    quantile_sketch,
    get_sketch_quantiles,
    aggregate_in_stages,
)

Bounds = Mapping[str, Sequence[float]]


class _Bucket(NamedTuple):
    """A bucket of ``size`` column values in the interval (previous bound, ``top``]."""

    column: str
    number: int
    top: float
    size: int


class _RankTarget(NamedTuple):
    """The location of a quantile: its bucket (``slot``) and its 1-based ``rank`` within it."""

    slot: _Bucket
    rank: int


def compute_exact_quantiles(
    df: DataFrame, columns: Sequence[str], num_bins: int, margin: float = 0.001
) -> dict[str, list[float]]:
    """Return the exact quantiles of each column that has non-null values.

    These are the values at ascending ranks ``ceil(k * n / num_bins)`` for ``0 < k < num_bins``.
    Input values must be finite or null.

    A sketch estimates bucket bounds at ``margin`` on either side of each target rank, and exact
    counts identify the bucket containing that rank. If the rank falls on a bound, the bound is the
    result regardless of ties; otherwise only the values in that bucket are sorted. Sketch accuracy
    affects performance but not correctness.
    """
    probabilities = [
        k / num_bins + delta for k in range(1, num_bins) for delta in (-margin, margin)
    ]
    estimates = _estimate_quantiles(df, columns, probabilities, size=round(4 / margin))
    if not estimates:
        return {}
    # Add a bound at the double just below each estimate, so tied values get their own bucket.
    bounds = {
        name: sorted({*quantiles, *(nextafter(value, -inf) for value in quantiles)})
        for name, quantiles in estimates.items()
    }
    bucketed = unpivot_bucketed_values(df, bounds)
    buckets = [
        _Bucket(name, bucket_id, [*bounds[name], inf][bucket_id], size)
        for name, bucket_id, size in sorted(
            bucketed.groupBy("column_name", "slot").count().collect()
        )
    ]
    targets = {
        name: _locate_cut_points(
            [bucket for bucket in buckets if bucket.column == name], num_bins
        )
        for name in bounds
    }
    unresolved = [
        target
        for name, quantiles in estimates.items()
        for target in targets[name]
        if target.slot.top not in quantiles
    ]
    resolved = _resolve_targets_by_sorting(bucketed, unresolved) if unresolved else {}
    return {
        name: [resolved.get(target, target.slot.top) for target in targets[name]]
        for name in targets
    }


def with_buckets(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Add the bucket index ``<column>_slot``: the number of distinct ``bounds`` below the value."""

    def build_splits(upper_bounds: Sequence[float]) -> list[float]:
        # Bucketizer's lower bounds are inclusive, so split at the double just above each bound.
        # It also requires at least two buckets, so add a dummy split when there are no bounds.
        lower_bounds = {nextafter(bound, inf) + 0.0 for bound in upper_bounds} or {
            sys.float_info.max
        }
        return sorted({-inf, *lower_bounds, inf})

    bucket_cols = [f"{name}_slot" for name in bounds]
    splits = [build_splits(upper_bounds) for upper_bounds in bounds.values()]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=list(bounds), outputCols=bucket_cols
    )
    return bucketizer.transform(df).withColumns(
        {c: F.col(c).cast("int") for c in bucket_cols}
    )


def unpivot_bucketed_values(
    df: DataFrame, bounds: Bounds, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``with_buckets`` to ``column_name``, ``value`` and ``slot``, dropping null values."""
    unpivot = explode_rows(
        {"column_name": name, "value": F.col(name), "slot": F.col(f"{name}_slot")}
        for name in bounds
    )
    return (
        with_buckets(df, bounds)
        .select(*keep, unpivot)
        .filter(F.col("value").isNotNull())
    )


def _estimate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], size: int
) -> dict[str, list[float]]:
    ranks = [min(max(probability, 0.0), 1.0) for probability in probabilities]
    sketches = aggregate_in_stages(
        df, [], **{name: quantile_sketch(name, size) for name in columns}
    )
    estimates = sketches.select(
        *(get_sketch_quantiles(name, ranks) for name in columns)
    ).first()
    return {
        name: quantiles
        for name, quantiles in zip(columns, estimates or ())
        if quantiles
    }


def _locate_cut_points(buckets: Sequence[_Bucket], num_bins: int) -> list[_RankTarget]:
    """Return the bucket and rank of each cut point, given one column's ascending buckets."""
    offsets = list(accumulate((bucket.size for bucket in buckets), initial=0))
    ranks = [(k * offsets[-1] + num_bins - 1) // num_bins for k in range(1, num_bins)]
    indices = [bisect_left(offsets, rank) - 1 for rank in ranks]
    return [
        _RankTarget(buckets[index], rank - offsets[index])
        for rank, index in zip(ranks, indices)
    ]


def _resolve_targets_by_sorting(
    bucketed: DataFrame, targets: Sequence[_RankTarget]
) -> dict[_RankTarget, float]:
    """Return each target's value, using one distributed sort of only the target buckets."""
    buckets = sorted({target.slot for target in targets})
    offsets = dict(
        zip(buckets, accumulate((bucket.size for bucket in buckets), initial=0))
    )
    rank_by_target = {target: offsets[target.slot] + target.rank for target in targets}

    in_target_bucket = F.lit(False)
    for name in {bucket.column for bucket in buckets}:
        bucket_ids = [bucket.number for bucket in buckets if bucket.column == name]
        in_target_bucket |= (F.col("column_name") == name) & F.col("slot").isin(
            bucket_ids
        )
    ranked = with_row_number(
        bucketed.filter(in_target_bucket), ["column_name", "value"], "place"
    )
    matched = ranked.filter(F.col("place").isin(*rank_by_target.values())).select(
        "place", "value"
    )
    value_by_rank = dict(matched.collect())
    return {target: value_by_rank[rank] for target, rank in rank_by_target.items()}
