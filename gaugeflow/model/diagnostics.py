"""Evaluation reports for a deployed model, computed on labelled readings.

*Labelled* rows have the sensor columns and the true class ``actual``. *Scored* rows also have the
columns added by ``model.scoring.with_scores``.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import true_ratio, sum_or_zero
from gaugeflow.functions.rows import aggregate_to_rows, alias_columns
from gaugeflow.functions.times import seconds_between
from gaugeflow.model.forest import Forest
from gaugeflow.model.scoring import (
    make_classifier,
    predictions_by_tree_count,
    with_predicted,
)
from gaugeflow.operators.metrics import is_correct, running_accuracy
from gaugeflow.operators.ordering import with_preceding_aggregate
from gaugeflow.operators.runs import find_runs
from gaugeflow.schema import NORMAL_CLASS
from gaugeflow.session import create_small_dataframe

# Compare probabilities to nine decimal places to ignore floating-point error from summation order.
_BILLION = 10**9

_MIN_PROBABILITY = 1e-15


def calibration(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Return the mean confidence, accuracy and log loss for each confidence bin."""
    bin_index = F.floor(_to_fixed_point(F.col("confidence") * num_bins) / _BILLION)
    true_probability = F.greatest(
        F.get("probability", "actual"), F.lit(_MIN_PROBABILITY)
    )
    return scored.groupBy(
        F.least(bin_index, F.lit(num_bins - 1)).cast("int").alias("band")
    ).agg(
        F.count("*").alias("messages"),
        F.avg("confidence").alias("mean_confidence"),
        running_accuracy().alias("accuracy"),
        F.avg(-F.log(true_probability)).alias("log_loss"),
    )


def one_vs_rest_auc(scored: DataFrame, class_count: int) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each class, counting ties as half.

    Uses the Mann-Whitney U statistic. Rows are counted per distinct probability, and the positives
    are weighted by the cumulative count of lower-scoring negatives, which avoids a pairwise join.
    """
    is_positive = F.col("actual") == F.col("class_no")
    score_counts = (
        scored.select(
            "actual", F.posexplode("probability").alias("class_no", "probability")
        )
        .groupBy("class_no", _to_fixed_point(F.col("probability")).alias("level"))
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )
    score_counts = with_preceding_aggregate(
        score_counts,
        ["class_no"],
        "level",
        "negatives",
        F.sum,
        "negatives_below",
        block_bits=20,
    )
    concordant_pairs = F.col("positives") * (
        F.coalesce("negatives_below", F.lit(0)) + F.col("negatives") / 2
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    per_class = score_counts.groupBy("class_no").agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.try_divide(F.sum(concordant_pairs), total_pairs).alias("auc"),
    )
    classes = create_small_dataframe(
        scored.sparkSession, zip(range(class_count)), "class_no int"
    )
    return classes.join(per_class, "class_no", "left").fillna(
        0, ["positives", "negatives"]
    )


def sweep_alarm_thresholds(
    scored: DataFrame, thresholds_pct: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Return alarm counts, missed faults, precision and recall per fault probability threshold."""
    is_fault = F.col("actual") != NORMAL_CLASS
    probability_pct = F.floor(
        _to_fixed_point(F.col("fault_probability")) / (_BILLION // 100)
    )
    score_counts = scored.groupBy(probability_pct.alias("percent")).agg(
        F.count_if(is_fault).alias("faults"), F.count_if(~is_fault).alias("normals")
    )
    # Add a zero-count row so that every threshold appears even when the input is empty.
    zero_row = create_small_dataframe(
        scored.sparkSession, [(0, 0, 0)], score_counts.schema.toDDL()
    )
    is_alarm = F.col("percent") >= F.col("threshold_pct")
    true_alarms = F.col("true_alarms")
    return (
        score_counts.union(zero_row)
        .withColumn("threshold_pct", F.explode(F.lit(list(thresholds_pct))))
        .groupBy("threshold_pct")
        .agg(
            sum_or_zero(F.when(is_alarm, F.col("faults"))).alias("true_alarms"),
            sum_or_zero(F.when(is_alarm, F.col("normals"))).alias("false_alarms"),
            sum_or_zero(F.when(~is_alarm, F.col("faults"))).alias("missed_faults"),
        )
        .withColumn(
            "precision_score",
            F.try_divide(true_alarms, true_alarms + F.col("false_alarms")),
        )
        .withColumn(
            "recall_score",
            F.try_divide(true_alarms, true_alarms + F.col("missed_faults")),
        )
    )


def most_confident_errors(
    scored: DataFrame, key_cols: Sequence[str], top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` most confident errors per true class, breaking ties by ``key_cols``.

    Spark applies the rank limit inside each task before the shuffle, so even a heavily skewed class
    shuffles only ``top_n`` rows per task.
    """
    confidence = _to_fixed_point(F.col("confidence"))
    rank_window = Window.partitionBy("actual").orderBy(confidence.desc(), *key_cols)
    return (
        scored.filter(~is_correct())
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select("actual", "rank_no", *key_cols, "predicted", "confidence")
    )


def outage_impact(labelled: DataFrame, forest: Forest) -> DataFrame:
    """Measure the effect of imputing each sensor with its training mean, in a single scan."""
    predict = make_classifier(forest)
    sensors = forest.scaling.sensors
    outage_predictions = {
        sensor: predict(
            *(F.lit(float(mean)) if name == sensor else name for name in sensors)
        )
        for sensor, mean in zip(sensors, forest.scaling.means)
    }
    predictions = labelled.select(
        "actual",
        predict(*sensors).alias("predicted"),
        *alias_columns(outage_predictions)
    )

    def build_metrics(sensor: str) -> dict:
        return {
            "sensor": sensor,
            "messages": F.count("*"),
            "changed": F.count_if(F.col(sensor) != F.col("predicted")),
            "base_accuracy": running_accuracy(),
            "outage_accuracy": true_ratio(F.col(sensor) == F.col("actual")),
        }

    return aggregate_to_rows(predictions, map(build_metrics, sensors))


def accuracy_by_tree_count(
    labelled: DataFrame, forest: Forest, sizes: Sequence[int] = range(10, 121, 10)
) -> DataFrame:
    """Return the first N trees' accuracy and agreement with the full forest, for N in ``sizes``."""
    full_size = max(forest.tree_count, *sizes)
    by_size = predictions_by_tree_count(
        forest, [*sizes, full_size], tie_margin=1 / _BILLION
    )
    predictions = labelled.select("actual", by_size.alias("by_size"))

    def build_metrics(index: int, size: int) -> dict:
        predicted = F.col("by_size")[index]
        return {
            "trees": size,
            "messages": F.count("*"),
            "accuracy": true_ratio(predicted == F.col("actual")),
            "agreement": true_ratio(predicted == F.col("by_size")[len(sizes)]),
        }

    return aggregate_to_rows(
        predictions, (build_metrics(index, size) for index, size in enumerate(sizes))
    )


def compare_with_logged(predictions: DataFrame, forest: Forest) -> DataFrame:
    """Rescore an earlier model's logged rows and count correct predictions by old and new class."""
    logged = predictions.filter(F.col("predicted").isNotNull())
    rescored = with_predicted(
        logged.withColumnRenamed("predicted", "old_class"), forest
    )
    return rescored.groupBy("old_class", F.col("predicted").alias("new_class")).agg(
        F.count("*").alias("events"),
        F.count("actual").alias("labelled"),
        F.count_if(F.col("old_class") == F.col("actual")).alias("old_correct"),
        F.count_if(is_correct()).alias("new_correct"),
    )


def detection_delays(
    timeline: DataFrame, forest: Forest, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Return each well's fault episodes, with the seconds until the first correct prediction.

    ``timeline`` must have one labelled reading per ``well_id`` and ``measured_at``.
    """
    measured_at = F.col("measured_at")
    is_fault = F.col("label") != NORMAL_CLASS
    # Normal readings only separate episodes, so they are not scored.
    predicted = make_classifier(forest)(
        *(F.when(is_fault, F.col(s)) for s in forest.scaling.sensors)
    )
    spans = timeline.select(
        "well_id",
        F.when(is_fault, F.col("label")).alias("label"),
        measured_at.alias("started_at"),
        measured_at.alias("ended_at"),
        F.lit(1).alias("readings"),
        F.when(predicted == F.col("label"), measured_at).alias("detected_at"),
    )
    episodes = find_runs(
        spans,
        ["well_id"],
        "label",
        max_gap,
        size="readings",
        measures={"detected_at": F.min},
    )
    delay = seconds_between("started_at", "detected_at")
    return episodes.select(
        "well_id",
        "started_at",
        "ended_at",
        "label",
        "readings",
        delay.alias("delay_seconds"),
    )


def _to_fixed_point(value: Column) -> Column:
    return F.rint(value * _BILLION).cast("bigint")
