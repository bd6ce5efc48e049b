"""Detect runs of equal values (gaps and islands) in arbitrarily large time series."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.rows import explode_rows
from gaugeflow.functions.times import truncate_timestamp

Measures = Mapping[str, Callable[[str], Column]]


def find_runs(
    spans: DataFrame,
    series_cols: Sequence[str],
    value_col: str,
    max_gap: timedelta,
    size: str,
    min_size: int = 1,
    measures: Measures | None = None,
) -> DataFrame:
    """Merge consecutive spans of a series with equal ``value_col`` and gaps up to ``max_gap``.

    A span has ``started_at`` and ``ended_at``, which are equal for a single reading. Spans within
    a series must not overlap, and a span with a null value only breaks a run. Each run sums the
    ``size`` column and is kept if the total is at least ``min_size``. Each column in ``measures``
    is aggregated with its function, which must be ``F.sum``, ``F.min`` or ``F.max``.

    Runs are first detected within each clock hour. Only an hour's first and last runs can cross
    its boundaries, so the window that merges across hours sees at most two rows per hour.
    """
    aggs = {"started_at": F.min, "ended_at": F.max, size: F.sum, **(measures or {})}
    is_valid_run = F.col(value_col).isNotNull() & (F.col(size) >= min_size)

    hour_keys = [*series_cols, "_hour"]
    window = Window.partitionBy(*hour_keys).orderBy("started_at")
    is_boundary = (
        F.lag("_hour").over(window).isNull() | F.lead("_hour").over(window).isNull()
    )
    spans = spans.withColumn(
        "_hour", truncate_timestamp("hour", "started_at")
    ).withColumn("_edge", is_boundary)
    hourly_runs = _merge_spans(
        spans,
        hour_keys,
        value_col,
        max_gap,
        {**aggs, "_edge": F.max},
        across_hours=False,
    )

    inner_hour = F.when(~F.col("_edge"), F.col("_hour"))
    hourly_runs = hourly_runs.filter(F.col("_edge") | is_valid_run).withColumn(
        "_inner_hour", inner_hour
    )
    runs = _merge_spans(
        hourly_runs,
        [*series_cols, "_inner_hour"],
        value_col,
        max_gap,
        aggs,
        across_hours=True,
    )
    return runs.filter(is_valid_run).select(
        *dict.fromkeys([*series_cols, value_col]), *aggs
    )


def extend_runs(
    runs: DataFrame,
    spans: DataFrame,
    series_col: str,
    max_gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge new ``spans`` into ``runs`` and return the rows to upsert.

    Rows are keyed by ``series_col`` and ``started_at``. Spans may overlap existing runs and add to
    their ``sum_cols``. A run merged into one that starts earlier is returned with sums of 0. Runs
    more than ``max_gap`` outside the spans' time range are skipped. Each series is merged in a
    single task, so ``spans`` should be pre-aggregated into time buckets.
    """
    start = F.col("started_at")
    end = F.col("ended_at")
    candidate_runs = runs.filter(
        (end >= spans.agg(F.min(start) - max_gap).scalar())
        & (start <= spans.agg(F.max(end) + max_gap).scalar())
    )
    combined = candidate_runs.withColumn("_old", start).unionByName(
        spans, allowMissingColumns=True
    )

    window = Window.partitionBy(series_col).orderBy(start)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        combined.withColumn(
            "_opens", F.when(start <= prev_max_end + max_gap, 0).otherwise(1)
        )
        .withColumn("_run", F.sum("_opens").over(window))
        .groupBy(series_col, "_run")
        .agg(
            F.min(start).alias("_start"),
            F.max(end).alias("ended_at"),
            *(F.sum(name).alias(name) for name in sum_cols),
            F.collect_list("_old").alias("_old"),
            F.bool_or(F.col("_old").isNull()).alias("_changed"),
        )
        .filter("_changed")
        .withColumn("started_at", F.explode(F.array_union("_old", F.array("_start"))))
    )
    totals = (
        F.when(start == F.col("_start"), F.col(name)).otherwise(0).alias(name)
        for name in sum_cols
    )
    return merged.select(series_col, start, end, *totals)


def build_repeated_value_spans(
    df: DataFrame, series_col: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` spans for ``find_runs``.

    Rows must be unique by ``series_col`` and ``time_col``. A value that differs from both its
    neighbours within the hour is a run of length one, as are most readings from a working gauge.
    Each sequence of such values collapses to one null span, which keeps adjacent runs separate.
    """
    window = Window.partitionBy(series_col, "_hour").orderBy(time_col)
    offsets = {"_two_before": 2, "_before": 1, "_here": 0, "_after": -1}
    lag_cols = {
        name: F.lag(F.struct(*columns), offset).over(window)
        for name, offset in offsets.items()
    }
    second_prev_row, prev_row, current_row, next_row = map(F.col, offsets)

    def may_repeat(
        name: str, previous: Column, row: Column, following: Column
    ) -> Column:
        is_boundary = previous.isNull() | following.isNull()
        return (
            is_boundary | (row[name] == previous[name]) | (row[name] == following[name])
        )

    def build_span(name: str) -> dict:
        repeats = may_repeat(name, prev_row, current_row, next_row)
        is_needed = repeats | may_repeat(name, second_prev_row, prev_row, current_row)
        return {
            "column_name": name,
            "value": F.when(repeats, current_row[name]),
            "is_needed": is_needed,
        }

    span_bounds = (
        F.col(time_col).alias("started_at"),
        F.col(time_col).alias("ended_at"),
    )
    return (
        df.withColumn("_hour", truncate_timestamp("hour", time_col))
        .withColumns(lag_cols)
        .select(series_col, *span_bounds, explode_rows(map(build_span, columns)))
        .filter("is_needed")
        .drop("is_needed")
    )


def _merge_spans(
    spans: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    max_gap: timedelta,
    aggs: Measures,
    across_hours: bool,
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("started_at")
    gap = F.col("started_at") - F.lag("ended_at").over(window)
    continues_run = (F.lag(value_col).over(window) == F.col(value_col)) & (
        gap <= F.lit(max_gap)
    )
    if across_hours:
        # Runs from the same hour must stay separate, even if the span between them was filtered out.
        continues_run &= F.lag("_hour").over(window) != F.col("_hour")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.withColumn("_opens", F.when(continues_run, 0).otherwise(1))
        .withColumn("_run", F.sum("_opens").over(cumulative_window))
        .groupBy(*dict.fromkeys([*group_cols, value_col]), "_run")
        .agg(*(agg_func(column).alias(column) for column, agg_func in aggs.items()))
        .drop("_run")
    )
