"""Two-stage aggregation of sketches and other mergeable aggregates.

Each task shuffles a full sketch per group. With one task per file split, the work of a single
merge task would grow with the table. Input partitions are therefore bucketed according to the
cluster's parallelism. Each bucket is merged first, so the final merge reads one sketch per bucket.
"""

from collections.abc import Callable, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.session import get_parallelism

# A KLL sketch is exact up to this many values. Beyond that it is non-deterministic, with a
# normalised rank error of at most 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192


class MergeableAggregate(NamedTuple):
    """A partial aggregate expression and the function that merges its results."""

    of_rows: Column
    merge: Callable[[str], Column]


def aggregate_in_stages(
    rows: DataFrame, keys: Sequence[str], **aggs: MergeableAggregate
) -> DataFrame:
    """Compute ``aggs`` by ``keys`` in two stages. Empty input yields no rows, even without keys."""
    bucket = F.spark_partition_id() % get_parallelism(rows.sparkSession)
    return (
        rows.withColumn("_lane", bucket)
        .groupBy(*keys, "_lane")
        .agg(*(agg.of_rows.alias(name) for name, agg in aggs.items()))
        .groupBy(*keys, F.lit(True))
        .agg(*(agg.merge(name).alias(name) for name, agg in aggs.items()))
        .select(*keys, *aggs)
    )


def count_aggregate(column: str = "*") -> MergeableAggregate:
    """Build an exact count of all rows, or of non-null values in ``column``."""
    return MergeableAggregate(F.count(column), F.sum)


def quantile_sketch(
    column: str, size: int = QUANTILE_SKETCH_SIZE
) -> MergeableAggregate:
    """Build a KLL sketch of a double column for use with ``get_sketch_quantiles``."""
    return MergeableAggregate(
        F.kll_sketch_agg_double(column, size),
        lambda name: F.kll_merge_agg_double(name, size),
    )


def get_sketch_quantiles(sketch_col: str, probabilities: Sequence[float]) -> Column:
    """Return an array with one quantile per probability, or null if the sketch is empty."""
    quantiles = F.kll_sketch_get_quantile_double(sketch_col, F.lit(list(probabilities)))
    return F.when(F.kll_sketch_get_n_double(sketch_col) > 0, quantiles)


def find_frequent_items(
    rows: DataFrame, keys: Sequence[str], column: str, min_support: float
) -> DataFrame:
    """Find all values of ``column`` that make up at least ``min_support`` of their group.

    Returns the ``keys``, the exact ``group_rows``, the value and its estimated ``occurrences``.
    False positives are possible, but never below half of ``min_support``. A frequent-items sketch
    with m counters has an error of at most 3.5 n / m. Here that is under a quarter of
    ``min_support``, and the threshold lies midway between ``min_support / 2`` and ``min_support``.
    """
    max_items_tracked = ceil(20 / min_support)
    k = ceil(2 / min_support)
    sketch = MergeableAggregate(
        F.call_function(
            "approx_top_k_accumulate", F.col(column), F.lit(max_items_tracked)
        ),
        lambda name: F.call_function(
            "approx_top_k_combine", F.col(name), F.lit(max_items_tracked)
        ),
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k))
    return (
        aggregate_in_stages(rows, keys, group_rows=count_aggregate(), sketch=sketch)
        .select(*keys, "group_rows", F.inline(top_k).alias(column, "occurrences"))
        .filter(F.col("occurrences") >= 0.75 * min_support * F.col("group_rows"))
    )
