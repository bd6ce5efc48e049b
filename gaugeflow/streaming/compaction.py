"""Compaction of small history CSV files into a typed Parquet table partitioned by ``sent_day``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.times import format_day
from gaugeflow.operators.csv_files import split_files_into_lines
from gaugeflow.operators.history import LINE_ORDER, read_history
from gaugeflow.operators.monitor import parse_predictions
from gaugeflow.schema import SENSORS
from gaugeflow.sources.tables import rebalance_for_write
from gaugeflow.streaming.sinks import StreamJob, append_to_table


def compact_files(files_df: DataFrame, path: str, checkpoint: str) -> StreamJob:
    """Append each incoming file (``file_path``, ``file_text``) to the table exactly once."""
    rebalanced_df = rebalance_for_write(
        compact_rows(split_files_into_lines(files_df)), "sent_day", LINE_ORDER
    )
    return append_to_table(rebalanced_df, path, checkpoint, partition_by=["sent_day"])


def compact_rows(lines_df: DataFrame) -> DataFrame:
    """Parse the data lines of readable prediction files into the compacted table's schema."""
    return (
        parse_predictions(read_history(lines_df))
        .select(*LINE_ORDER, "sent_at", *SENSORS, "predicted", "actual")
        .withColumn("sent_day", format_day("sent_at"))
    )


def day_summary(compacted_df: DataFrame) -> DataFrame:
    """Return the event count, source file count and send time range for each day."""
    return compacted_df.groupBy("sent_day").agg(
        F.count("*").alias("events"),
        F.count_distinct("file_path").alias("source_files"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )
