"""Classification metrics over rows with an ``actual`` and a ``predicted`` class.

Every metric starts from ``compute_confusion_counts``, a single scan whose partial aggregation emits
one row per class pair per task. Downstream work does not grow with the number of predictions.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import true_ratio, sum_or_zero
from gaugeflow.functions.rows import explode_rows
from gaugeflow.schema import NORMAL_CLASS
from gaugeflow.session import checkpoint_dataframe

_METRIC_NAMES = ("accuracy", "weighted_f1")


def is_labelled() -> Column:
    """Return whether both classes are non-null. Only such rows count toward a metric."""
    return F.col("actual").isNotNull() & F.col("predicted").isNotNull()


def is_correct() -> Column:
    """Return whether ``predicted`` equals ``actual``, or null if either is null."""
    return F.col("actual") == F.col("predicted")


def running_accuracy() -> Column:
    """Return an aggregate expression for accuracy over labelled rows; null if there are none."""
    return true_ratio(is_correct())


def compute_class_distribution(df: DataFrame) -> DataFrame:
    """Count ``events`` for each non-null ``predicted`` class."""
    predictions = df.filter(F.col("predicted").isNotNull())
    return predictions.groupBy("predicted").agg(F.count("*").alias("events"))


def compute_confusion_counts(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count ``events`` for each observed (``actual``, ``predicted``) pair, including nulls."""
    return df.groupBy(*group_by, "actual", "predicted").agg(
        F.count("*").alias("events")
    )


def build_confusion_matrix(
    df: DataFrame, classes: Sequence[int] | None = None
) -> DataFrame:
    """Return one row per true class, with ``counts`` aligned to ``predicted_classes``.

    ``predicted_classes`` is ``classes`` if given, else the distinct predictions in ascending order.
    """
    cells = compute_confusion_counts(df.filter(is_labelled()))
    if classes is None:
        cells = checkpoint_dataframe(cells)
        predicted_classes = cells.agg(F.sort_array(F.collect_set("predicted"))).scalar()
    else:
        predicted_classes = F.lit(list(classes)).cast("array<int>")
    events_by_class = F.map_from_entries(
        F.collect_list(F.struct("predicted", "events"))
    )
    counts = F.transform(
        "predicted_classes",
        lambda predicted: F.coalesce(F.col("events_of")[predicted], F.lit(0)),
    )
    return (
        cells.groupBy("actual")
        .agg(events_by_class.alias("events_of"))
        .withColumn("predicted_classes", predicted_classes)
        .select("actual", "predicted_classes", counts.alias("counts"))
    )


def explode_confusion_matrix(matrix: DataFrame) -> DataFrame:
    """Explode the output of ``build_confusion_matrix`` into one row per cell.

    Zero-count cells are included, and each row has the total count for its true class.
    """
    row_total = F.aggregate(
        "counts", F.lit(0).cast("bigint"), lambda total, count: total + count
    )
    cells = F.inline(F.arrays_zip("predicted_classes", "counts")).alias(
        "predicted", "events"
    )
    return matrix.withColumn("actual_events", row_total).select(
        "actual", cells, "actual_events"
    )


def build_confusion_heatmap(df: DataFrame) -> DataFrame:
    """Return heatmap cells with the maximum count, flagging those with at least half of it."""
    matrix = build_confusion_matrix(df)
    max_events = matrix.agg(F.max(F.array_max("counts"))).scalar()
    return (
        explode_confusion_matrix(matrix)
        .select("actual", "predicted", "events", max_events.alias("max_events"))
        .withColumn("strong", F.col("events") * 2 >= F.col("max_events"))
    )


def build_classification_report(df: DataFrame) -> DataFrame:
    """Return per-class precision, recall and F1 (0 if undefined), and the overall weighted F1."""
    totals = _aggregate_class_totals(compute_confusion_counts(df.filter(is_labelled())))
    return totals.select(
        "class_no",
        "actual_rows",
        "predicted_rows",
        "hits",
        F.coalesce(F.try_divide("hits", "predicted_rows"), F.lit(0.0)).alias(
            "precision_score"
        ),
        F.coalesce(F.try_divide("hits", "actual_rows"), F.lit(0.0)).alias(
            "recall_score"
        ),
        _f1().alias("f1"),
        totals.agg(_weighted_f1()).scalar().alias("weighted_f1"),
    )


def summarize_metrics(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``events``, ``labelled``, ``accuracy`` and ``weighted_f1`` for each group.

    Both metrics are null for groups with no labelled rows. Weighted F1 weights each class by its
    support, matching MLlib's ``f1`` metric.
    """
    return _summarize_confusion_counts(compute_confusion_counts(df, group_by), group_by)


def compute_fault_errors(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute accuracy and the false positive and false negative fault counts for each group."""
    is_fault = F.col("actual") != NORMAL_CLASS
    is_predicted_fault = F.col("predicted") != NORMAL_CLASS
    return df.groupBy(*group_by).agg(
        F.count("*").alias("readings"),
        running_accuracy().alias("accuracy"),
        F.count_if(~is_fault & is_predicted_fault).alias("false_alarms"),
        F.count_if(is_fault & ~is_predicted_fault).alias("missed_faults"),
    )


def compute_bootstrap_intervals(
    df: DataFrame, num_resamples: int = 200, confidence: float = 0.95, seed: int = 42
) -> DataFrame:
    """Compute accuracy and weighted F1 with percentile intervals from a Poisson bootstrap.

    Each row gets a Poisson(1) weight, so a confusion matrix cell with n rows has a Poisson(n)
    count. Sampling that count directly takes one draw per cell instead of one per row.
    """

    @F.arrow_udf("array<bigint>")
    def resample_counts(events: pa.Array, cell_seeds: pa.Array) -> pa.Array:
        counts = [
            [
                count,
                *np.random.default_rng([seed, cell_seed]).poisson(count, num_resamples),
            ]
            for count, cell_seed in zip(events.to_pylist(), cell_seeds.to_pylist())
        ]
        return pa.array(counts, pa.list_(pa.int64()))

    # Index 0 holds the observed count, followed by the resampled counts.
    counts = resample_counts(
        "events", F.shiftrightunsigned(F.xxhash64("actual", "predicted"), 1)
    )
    cells = compute_confusion_counts(df.filter(is_labelled())).select(
        "actual", "predicted", F.posexplode(counts).alias("resample", "events")
    )
    scores = _summarize_confusion_counts(cells, ["resample"]).select(
        (F.col("resample") == 0).alias("observed"),
        "labelled",
        explode_rows(
            {"metric": metric, "value": F.col(metric)} for metric in _METRIC_NAMES
        ),
    )
    resampled = F.when(~F.col("observed"), F.col("value"))
    tail_prob = (1 - confidence) / 2
    return scores.groupBy("metric").agg(
        F.max_by("labelled", "observed").alias("labelled"),
        F.max_by("value", "observed").alias("score"),
        F.percentile(resampled, tail_prob).alias("low"),
        F.percentile(resampled, 1 - tail_prob).alias("high"),
    )


def _aggregate_class_totals(
    cells: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Sum confusion counts per class, counting each cell under its true and predicted class."""
    events = F.col("events")
    zero = F.lit(0).cast("bigint")
    labelled = F.when(is_labelled(), events).otherwise(zero)
    true_positives = F.when(is_correct(), events).otherwise(zero)
    names = ("class_no", "all_rows", "actual_rows", "predicted_rows", "hits")
    contributions = [
        (F.col("actual"), events, labelled, zero, true_positives),
        (F.col("predicted"), zero, zero, labelled, zero),
    ]
    return (
        cells.select(
            *group_by,
            explode_rows(dict(zip(names, values)) for values in contributions)
        )
        .groupBy(*group_by, "class_no")
        .agg(*(F.sum(name).alias(name) for name in names[1:]))
    )


def _summarize_confusion_counts(cells: DataFrame, group_by: Sequence[str]) -> DataFrame:
    return (
        _aggregate_class_totals(cells, group_by)
        .groupBy(*group_by)
        .agg(
            sum_or_zero("all_rows").alias("events"),
            sum_or_zero("actual_rows").alias("labelled"),
            F.try_divide(F.sum("hits"), F.sum("actual_rows")).alias("accuracy"),
            _weighted_f1().alias("weighted_f1"),
        )
    )


def _f1() -> Column:
    return F.try_divide(
        2 * F.col("hits"), F.col("actual_rows") + F.col("predicted_rows")
    )


def _weighted_f1() -> Column:
    return F.try_divide(F.sum(_f1() * F.col("actual_rows")), F.sum("actual_rows"))
