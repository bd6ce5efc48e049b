"""Shared readers for the typed input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.messages import parse_scorable_readings
from gaugeflow.operators.monitor import parse_predictions
from gaugeflow.operators.prepare import filter_usable_readings
from gaugeflow.sources.tables import read_table


def read_usable_training(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Return the training readings with finite sensor values and a ``label`` from 0 to 99."""
    return filter_usable_readings(
        read_table(spark, data_dir, "training_readings", spread)
    )


def read_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored topic records, partitioned for parallel parsing."""
    return read_table(spark, data_dir, "telemetry_messages", spread=True)


def labelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorable messages that have a ground-truth label, renamed to ``actual``."""
    readings_df = parse_scorable_readings(read_raw_messages(spark, data_dir))
    return readings_df.withColumnRenamed("classe_real", "actual").filter(
        F.col("actual").isNotNull()
    )


def typed_log(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the prediction archive with parsed ``sent_at``, ``predicted`` and ``actual`` columns."""
    return parse_predictions(read_table(spark, data_dir, "prediction_log", spread))
