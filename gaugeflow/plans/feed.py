"""Queries on stored telemetry messages: parsing, feed health and drift from the training data."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.functions.numbers import all_present
from gaugeflow.model.novelty import find_novel_readings, fit_geometry
from gaugeflow.operators import feed
from gaugeflow.operators.drift import compute_population_stability
from gaugeflow.operators.messages import (
    parse_messages,
    parse_send_time,
    parse_scorable_readings,
)
from gaugeflow.plans import shared_sql as sql
from gaugeflow.plans.inputs import read_raw_messages, read_usable_training
from gaugeflow.schema import MESSAGE_KEY, SENSORS
from gaugeflow.sources.tables import read_table


def parse_telemetry_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse messages into typed columns (null if malformed) and flag the scorable ones."""
    scorable = all_present(SENSORS).alias("scorable")
    return parse_send_time(_read_parsed_messages(spark, data_dir)).select(
        *MESSAGE_KEY, *SENSORS, "classe_real", "timestamp_envio", "sent_at", scorable
    )


PARSE_TELEMETRY_MESSAGES_SQL = f"""
WITH {sql.MESSAGES_CTES}
SELECT partition_id, offset_no, {sql.SENSOR_LIST}, classe_real, timestamp_envio, sent_at, scorable
FROM messages
"""


def out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message lateness per partition, to help choose a watermark delay."""
    return feed.compute_lateness_by_partition(_read_parsed_messages(spark, data_dir))


OUT_OF_ORDER_MESSAGES_SQL = f"""
WITH {sql.MESSAGES_CTES},
compared AS (
    SELECT *, date_diff('second', sent_at, max(sent_at) OVER (
        PARTITION BY partition_id ORDER BY offset_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS lateness
    FROM messages)
SELECT partition_id, count(*) AS messages, count(sent_at) AS timed,
    count(*) FILTER (lateness > 0) AS late, count(*) FILTER (lateness > 600) AS late_over_10min,
    greatest(max(lateness), 0) AS max_lateness_seconds
FROM compared GROUP BY ALL
"""


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of send-to-arrival latency, in seconds."""
    return feed.compute_delivery_delays(_read_parsed_messages(spark, data_dir))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct readings in the feed, since producers send duplicates."""
    return feed.distinct_readings(
        parse_scorable_readings(read_raw_messages(spark, data_dir))
    )


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's daily PSI against the training deciles, as a retraining signal."""
    live_df = _read_parsed_messages(spark, data_dir).select(
        feed.arrival_day(), *SENSORS
    )
    training_df = read_table(spark, data_dir, "training_readings")
    return compute_population_stability(training_df, live_df, "arrival_day")


SENSOR_DRIFT_SQL = f"""
WITH {sql.MESSAGES_CTES},
finite AS (
    SELECT * FROM (
        SELECT NULL AS arrival_day, sensor, sensor_value
        FROM {sql.unpivot_sensors("training_readings")}
        UNION ALL SELECT arrival_day, sensor, sensor_value FROM {sql.unpivot_sensors("messages")})
    WHERE isfinite(sensor_value)),
edges AS (
    SELECT sensor, [ascending[(k * len(ascending) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT sensor, list(sensor_value ORDER BY sensor_value) AS ascending
          FROM finite WHERE arrival_day IS NULL GROUP BY ALL)),
binned AS (
    SELECT *, len([edge FOR edge IN edges IF edge < sensor_value]) AS own_bin
    FROM finite JOIN edges USING (sensor)),
shares AS (
    SELECT arrival_day, sensor, bin, count(*) AS n,
        (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 5) AS share
    FROM binned, range(10) AS bins(bin) GROUP BY ALL)
SELECT live.arrival_day, sensor, live.n AS live_values,
    sum((live.share - trained.share) * ln(live.share / trained.share)) AS psi
FROM shares AS live JOIN shares AS trained USING (sensor, bin)
WHERE live.arrival_day IS NOT NULL AND trained.arrival_day IS NULL GROUP BY ALL
"""


def novel_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live readings far from every training class, where predictions are unreliable."""
    novel_df = find_novel_readings(
        _read_parsed_messages(spark, data_dir),
        fit_geometry(read_usable_training(spark, data_dir)),
    )
    return novel_df.select(*MESSAGE_KEY, "nearest_label", "distance_squared")


def _read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_messages(read_raw_messages(spark, data_dir))
