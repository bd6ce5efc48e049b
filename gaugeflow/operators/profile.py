"""Data profiling for sensor readings: missing values, distributions, stuck values and ranges."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import finite_or_null, is_finite, is_present
from gaugeflow.functions.rows import aggregate_to_rows, explode_rows, unpivot_sensors
from gaugeflow.operators.prepare import cast_label, is_complete
from gaugeflow.operators.runs import find_runs, build_repeated_value_spans
from gaugeflow.operators.sketches import (
    count_aggregate,
    find_frequent_items,
    quantile_sketch,
    get_sketch_quantiles,
    aggregate_in_stages,
)
from gaugeflow.schema import SENSORS


def profile_sensors(readings: DataFrame) -> DataFrame:
    """Count each sensor's missing, infinite and zero values, and summarize its finite values."""

    def build_sensor_stats(sensor: str) -> dict:
        finite = finite_or_null(sensor)
        return {
            "sensor": sensor,
            "null_rows": F.count_if(F.isnull(sensor)),
            "nan_rows": F.count_if(F.isnan(sensor)),
            "infinite_rows": F.count_if(is_present(sensor) & ~is_finite(sensor)),
            "finite_rows": F.count(finite),
            "zero_rows": F.count_if(F.col(sensor) == 0),
            "min_value": F.min(finite),
            "max_value": F.max(finite),
            "mean_value": F.avg(finite),
            "std_dev": F.stddev_samp(finite),
        }

    return aggregate_to_rows(readings, map(build_sensor_stats, SENSORS))


def compute_cleaning_loss(readings: DataFrame) -> DataFrame:
    """Count rows kept and dropped by cleaning per label, with each label's share of all kept rows.

    Null labels are reported as ``none``.
    """
    per_label = (
        cast_label(readings)
        .groupBy("label", is_complete().alias("complete"))
        .count()
        .groupBy("label")
        .agg(
            F.sum("count").alias("readings"),
            F.sum(F.col("count") * F.col("complete").cast("int")).alias("kept"),
        )
    )
    return per_label.select(
        F.coalesce(F.col("label").cast("string"), F.lit("none")).alias("label_text"),
        "readings",
        "kept",
        (F.col("readings") - F.col("kept")).alias("dropped"),
        F.try_divide("kept", per_label.agg(F.sum("kept")).scalar()).alias("kept_share"),
    )


def compute_correlations_by_label(readings: DataFrame) -> DataFrame:
    """Compute each sensor pair's Pearson correlation per label; null if either is constant."""

    def correlation(a: str, b: str) -> Column:
        both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        return F.when(
            both_vary,
            F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)),
        )

    pairs = list(combinations(SENSORS, 2))
    per_label = readings.groupBy("label").agg(
        F.count("*").alias("n"),
        F.array(*(correlation(a, b) for a, b in pairs)).alias("r"),
    )
    return per_label.select(
        "label",
        explode_rows(
            {
                "sensor_a": a,
                "sensor_b": b,
                "readings": F.col("n"),
                "correlation": F.col("r")[index],
            }
            for index, (a, b) in enumerate(pairs)
        ),
    )


def estimate_quantiles_by_label(
    readings: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate each sensor's quantiles per label using mergeable sketches."""
    probabilities = [pct / 100 for pct in percentiles]
    sketches = {name: quantile_sketch(name) for name in SENSORS}
    per_label = aggregate_in_stages(
        readings, ["label"], n=count_aggregate(), **sketches
    ).withColumns({name: get_sketch_quantiles(name, probabilities) for name in SENSORS})
    return per_label.select(
        "label",
        explode_rows(
            {
                "sensor": name,
                "pct": pct,
                "readings": F.col("n"),
                "estimate": F.col(name)[index],
            }
            for name in SENSORS
            for index, pct in enumerate(percentiles)
        ),
    )


def find_frequent_values(readings: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find each sensor's finite values with a relative frequency of at least ``min_support``.

    False positives are possible, but none has a frequency below ``min_support / 2``. Nearly all
    values are distinct, so exact counts would shuffle the whole table.
    """
    finite = readings.select(
        *(finite_or_null(sensor).alias(sensor) for sensor in SENSORS)
    )
    values = finite.select(unpivot_sensors()).filter(F.col("sensor_value").isNotNull())
    return find_frequent_items(values, ["sensor"], "sensor_value", min_support).select(
        "sensor",
        "sensor_value",
        F.col("group_rows").alias("finite_rows"),
        "occurrences",
    )


def deduplicate_well_readings(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the highest ``reading_id`` per ``well_id`` and ``measured_at``."""
    return (
        readings.dropna(subset=["well_id", "measured_at"])
        .groupBy("well_id", "measured_at")
        .agg(*(F.max_by(column, "reading_id").alias(column) for column in columns))
    )


def find_frozen_runs(
    readings: DataFrame,
    min_readings: int = 10,
    max_gap: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Find runs of consecutive readings in which a well's sensor reports the same finite value."""
    deduplicated = deduplicate_well_readings(readings, SENSORS).withColumns(
        {s: finite_or_null(s) for s in SENSORS}
    )
    spans = (
        build_repeated_value_spans(deduplicated, "well_id", "measured_at", SENSORS)
        .withColumnsRenamed({"column_name": "sensor", "value": "stuck_value"})
        .withColumn("readings", F.lit(1))
    )
    runs = find_runs(
        spans, ["well_id", "sensor"], "stuck_value", max_gap, "readings", min_readings
    )
    return runs.select(
        "well_id", "sensor", "started_at", "ended_at", "readings", "stuck_value"
    )
