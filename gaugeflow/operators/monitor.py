"""Monitoring KPIs and time series computed from predictions.

These functions take parsed predictions, with ``sent_at``, ``predicted`` and ``actual``. Send times
have second precision and often tie, so finding the latest row always requires tiebreaker columns.
Null send times are treated as the oldest.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import format_percent, is_finite, is_present
from gaugeflow.functions.rows import explode_rows
from gaugeflow.functions.times import truncate_timestamp
from gaugeflow.operators.messages import parse_send_time
from gaugeflow.operators.metrics import is_correct, is_labelled, running_accuracy
from gaugeflow.operators.ordering import (
    get_last_rows,
    with_row_number,
    with_rolling_aggregates,
)
from gaugeflow.operators.prepare import cast_label, select_available
from gaugeflow.schema import SENSORS

RECENT_BATCHES = 50
RECENT_ROWS = 50
SERIES_POINTS = 300
SERIES_SENSOR = "t_jus_ckp"

_PER_SECOND_STATS = ("points", "low", "total", "high", "latest")


def coerce_classes(predictions: DataFrame) -> DataFrame:
    """Add ``predicted`` and ``actual`` as integer classes, so ``3.0`` or ``"3.0"`` becomes 3."""
    return cast_label(
        cast_label(predictions, "prediction", "predicted"), "classe_real", "actual"
    )


def parse_predictions(predictions: DataFrame) -> DataFrame:
    """Add ``sent_at``, ``predicted`` and ``actual`` to the scoring job's raw output."""
    return coerce_classes(parse_send_time(predictions))


def latest_prediction(
    tiebreakers: Sequence[str], columns: Sequence[str], among: Column | None = None
) -> Column:
    """Return an aggregate selecting the latest row as a struct, preserving nulls in ``columns``."""
    row = F.struct("sent_at", *tiebreakers, *columns)
    return F.max(row if among is None else F.when(among, row))


def summarize_kpis(predictions: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Return one row of event counts, latest classes and accuracy, even for empty input."""
    kpis = predictions.agg(
        F.count("*").alias("events"),
        F.count_if(is_labelled()).alias("labelled"),
        latest_prediction(tiebreakers, ["predicted", "actual"]).alias("latest"),
        running_accuracy().alias("accuracy"),
    )
    return kpis.select(
        "events",
        "labelled",
        F.col("latest.predicted").alias("last_predicted"),
        F.col("latest.actual").alias("last_actual"),
        "accuracy",
        format_percent("accuracy").alias("accuracy_text"),
    )


def sort_by_time(predictions: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Add ``seq_no``, the row number in send-time order."""
    return with_row_number(predictions, ["sent_at", *tiebreakers], "seq_no")


def recent_rows(
    predictions: DataFrame, tiebreakers: Sequence[str], count: int = RECENT_ROWS
) -> DataFrame:
    """Return the latest readings, numbered oldest first, with the available sensors and classes."""
    selected = select_available(
        predictions, [*tiebreakers, "sent_at", *SENSORS, "predicted", "actual"]
    )
    return get_last_rows(selected, ["sent_at", *tiebreakers], count)


def get_recent_series(
    predictions: DataFrame,
    tiebreakers: Sequence[str],
    sensor: str = SERIES_SENSOR,
    count: int = SERIES_POINTS,
) -> DataFrame:
    """Return a sensor's latest ``count`` points, ignoring rows with no send time or value."""
    points = predictions.filter(is_present(sensor) & F.col("sent_at").isNotNull())
    return get_last_rows(
        points.select(*tiebreakers, "sent_at", sensor), ["sent_at", *tiebreakers], count
    )


def aggregate_hourly_series(predictions: DataFrame, tiebreaker: str) -> DataFrame:
    """Compute the hourly count, min, mean, max and latest of each sensor's finite values.

    Aggregating by second and then by hour lets each stage find the latest value with a single
    ordering key, which avoids a sort. Sensors stay in wide format until the hourly rows are
    unpivoted.
    """

    def aggregate_second(sensor: str) -> list[Column]:
        value = F.when(is_finite(sensor), F.col(sensor))
        latest = F.max_by(value, F.when(is_finite(sensor), F.col(tiebreaker)))
        stats = F.count(value), F.min(value), F.sum(value), F.max(value), latest
        return [
            stat.alias(f"{sensor}_{name}")
            for name, stat in zip(_PER_SECOND_STATS, stats)
        ]

    def aggregate_hour(sensor: str) -> Column:
        points, low, total, high, latest = (
            F.col(f"{sensor}_{name}") for name in _PER_SECOND_STATS
        )
        return F.struct(
            F.sum(points).alias("points"),
            F.min(low).alias("min_value"),
            F.try_divide(F.sum(total), F.sum(points)).alias("mean_value"),
            F.max(high).alias("max_value"),
            F.max_by(latest, F.when(points > 0, F.col("sent_at"))).alias(
                "latest_value"
            ),
        ).alias(sensor)

    return (
        predictions.filter(F.col("sent_at").isNotNull())
        .groupBy("sent_at")
        .agg(*(stat for sensor in SENSORS for stat in aggregate_second(sensor)))
        .groupBy(truncate_timestamp("hour", "sent_at").alias("hour_start"))
        .agg(*map(aggregate_hour, SENSORS))
        .select(
            "hour_start",
            explode_rows({"sensor": name, "figures": F.col(name)} for name in SENSORS),
        )
        .select("hour_start", "sensor", "figures.*")
        .filter(F.col("points") > 0)
    )


def compute_rolling_accuracy(
    predictions: DataFrame, num_batches: int = RECENT_BATCHES
) -> DataFrame:
    """Compute pooled accuracy over the last ``num_batches`` non-empty batches at each batch."""
    per_batch = predictions.groupBy("batch_id").agg(
        F.count("*").alias("events"),
        F.count_if(is_labelled()).alias("labelled"),
        F.count_if(is_correct()).alias("correct"),
    )
    sums = {name: F.sum(name) for name in ("events", "labelled", "correct")}
    rolling = with_rolling_aggregates(
        per_batch, ["batch_id"], num_batches, {"batches": F.count("*"), **sums}
    )
    return rolling.select(
        "batch_id",
        F.col("batches").cast("int"),
        "events",
        "labelled",
        F.try_divide("correct", "labelled").alias("accuracy"),
    )
