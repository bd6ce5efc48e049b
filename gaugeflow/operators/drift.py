"""Measure feature and prediction drift against the training data, without live ground truth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import finite_or_null
from gaugeflow.operators.quantiles import (
    compute_exact_quantiles,
    unpivot_bucketed_values,
)
from gaugeflow.schema import SENSORS


def compute_population_stability(
    training: DataFrame, live: DataFrame, day_col: str, bins: int = 10
) -> DataFrame:
    """Compute the population stability index (PSI) of ``live`` per sensor and day.

    Bin edges are the exact quantiles of the finite training values. A pseudocount of 0.5 is added
    to every bin to keep the PSI finite when a bin is empty.
    """
    finite_cols = [finite_or_null(sensor).alias(sensor) for sensor in SENSORS]
    training = training.select(*finite_cols)
    live = live.select(day_col, *finite_cols)
    edges = compute_exact_quantiles(training, SENSORS, bins)
    edges = {sensor: edges.get(sensor, []) for sensor in SENSORS}

    # Empty bins between duplicate edges come last here; bin order does not affect the PSI.
    def compute_histograms(df: DataFrame, *group_cols: str) -> DataFrame:
        total = F.count("*")
        proportions = (
            (F.count_if(F.col("slot") == i) + 0.5) / (total + bins / 2)
            for i in range(bins)
        )
        return (
            unpivot_bucketed_values(df, edges, keep=group_cols)
            .groupBy(*group_cols, F.col("column_name").alias("sensor"))
            .agg(total.alias("live_values"), F.array(*proportions).alias("shares"))
        )

    baseline = compute_histograms(training).select(
        "sensor", F.col("shares").alias("expected")
    )
    psi_terms = F.zip_with("shares", "expected", lambda p, q: (p - q) * F.log(p / q))
    return (
        compute_histograms(live, day_col)
        .join(baseline, "sensor")
        .select(day_col, "sensor", "live_values", _array_sum(psi_terms).alias("psi"))
    )


def compare_class_distributions(
    labels: DataFrame, predictions: DataFrame, day_col: str
) -> DataFrame:
    """Compare each day's predicted class distribution with the distribution of valid ``labels``.

    ``day_distance`` is the total variation distance between the two distributions.
    """
    # Safe to collect: valid readings have at most 100 distinct labels.
    label_counts = dict(labels.groupBy("label").count().collect())
    known_labels = F.lit(list(label_counts)).cast("array<int>")
    proportions = [
        count / sum(label_counts.values()) for count in label_counts.values()
    ]
    class_priors = F.map_from_arrays(
        known_labels, F.lit(proportions).cast("array<double>")
    )

    counts = (
        predictions.filter(F.col("predicted").isNotNull())
        .groupBy(day_col, "predicted")
        .count()
    )
    class_no = F.explode(F.array_union(F.array("predicted"), known_labels))
    event_count = F.sum(
        F.when(F.col("class_no") == F.col("predicted"), F.col("count")).otherwise(0)
    )
    day_window = Window.partitionBy(day_col)
    abs_diff = F.abs(F.col("live_share") - F.col("training_share"))
    return (
        counts.withColumn("class_no", class_no)
        .groupBy(day_col, "class_no")
        .agg(event_count.alias("events"))
        .withColumn("live_share", F.col("events") / F.sum("events").over(day_window))
        .withColumn(
            "training_share", F.coalesce(class_priors[F.col("class_no")], F.lit(0.0))
        )
        .withColumn("day_distance", F.sum(abs_diff).over(day_window) / 2)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
