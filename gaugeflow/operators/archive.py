"""Maintain the prediction archive, a typed table of past micro-batches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.functions.csv_text import from_one_line
from gaugeflow.functions.numbers import is_finite
from gaugeflow.operators import history
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.ordering import with_rolling_aggregates
from gaugeflow.operators.prepare import union_batches
from gaugeflow.schema import SENSORS

BATCH_COLUMNS = ("batch_id", "timestamp_envio", *SENSORS, "prediction", "classe_real")


def get_latest_writes(log: DataFrame) -> DataFrame:
    """Return the rows from each batch's latest write, which supersedes all earlier writes."""
    latest_writes = log.groupBy("batch_id").agg(F.max("written_at").alias("written_at"))
    return lookup_join(log, latest_writes, ["batch_id", "written_at"], "left_semi")


def find_superseded_writes(log: DataFrame) -> DataFrame:
    """Find batches written more than once and count their current and superseded rows."""
    writes = log.groupBy("batch_id", "written_at").count()
    latest_row_count = F.max_by("count", "written_at")
    return (
        writes.groupBy("batch_id")
        .agg(
            F.count("*").alias("writes"),
            F.min("written_at").alias("first_written_at"),
            F.max("written_at").alias("last_written_at"),
            latest_row_count.alias("surviving_rows"),
            (F.sum("count") - latest_row_count).alias("superseded_rows"),
        )
        .filter(F.col("writes") > 1)
    )


def missing_batches(log: DataFrame) -> DataFrame:
    """Find gaps in the batch id sequence, with the write times before and after each gap."""
    batches = log.groupBy("batch_id").agg(
        F.min("written_at").alias("after_at"),
        F.max("written_at").alias("last_written_at"),
    )
    prev_batch_aggs = {
        "lower_id": F.first("batch_id"),
        "before_at": F.first("last_written_at"),
    }
    gaps = with_rolling_aggregates(
        batches, ["batch_id"], 2, prev_batch_aggs
    ).withColumn("missing_batches", F.col("batch_id") - F.col("lower_id") - 1)
    return gaps.filter(F.col("missing_batches") > 0).select(
        (F.col("lower_id") + 1).alias("first_missing"),
        (F.col("batch_id") - 1).alias("last_missing"),
        "missing_batches",
        "before_at",
        "after_at",
    )


def parse_incoming_batches(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse readable rows from committed, validly named batch folders into the archive schema.

    ``written_at`` is the batch's commit time. ``log_id`` is derived from the file path, commit time
    and line number. It is negative to avoid collisions with the archive's sequential ids.
    """
    markers = listing.filter(history.is_success_marker()).withColumn(
        "folder", history.folder_of_file()
    )
    folders = (
        markers.withColumn("batch_id", history.batch_id_of(F.col("folder")))
        .filter(F.col("batch_id").isNotNull())
        .withColumn(
            "written_at", F.max("modified_at").over(Window.partitionBy("batch_id"))
        )
        .select("folder", "batch_id", "written_at")
    )
    base_id = F.shiftrightunsigned(F.xxhash64("file_path", "written_at"), 2) + F.lit(
        -(2**63)
    )
    predictions = history.read_history(lines).withColumn(
        "folder", history.folder_of_file()
    )
    return (
        lookup_join(predictions, folders, ["folder"])
        .withColumn("timestamp_envio", from_one_line(F.col("timestamp_envio")))
        .select(
            (base_id + F.col("line_no")).alias("log_id"), "written_at", *BATCH_COLUMNS
        )
    )


def find_changed_batches(archive: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``batch_id`` of each incoming batch whose rows differ from the archive."""

    def compute_checksums(df: DataFrame) -> DataFrame:
        row_hash = F.xxhash64(F.to_json(F.struct(*incoming.columns))).cast(
            "decimal(20,0)"
        )
        return df.groupBy("batch_id").agg(F.sum(row_hash).alias("digest"))

    return (
        compute_checksums(incoming)
        .subtract(compute_checksums(archive))
        .select("batch_id")
    )


def upsert_batches(archive: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming batches, replacing all archived rows with the same ``batch_id``.

    All archive columns are preserved; those missing from ``incoming`` are null in the new rows.
    """
    incoming_ids = incoming.select("batch_id").distinct()
    unchanged_rows = lookup_join(archive, incoming_ids, ["batch_id"], "left_anti")
    return union_batches([unchanged_rows.to(archive.schema), incoming])


def build_upsert_report(archive: DataFrame, incoming: DataFrame) -> DataFrame:
    """Report each batch's upsert outcome, row counts before and after, and correct predictions."""
    is_correct = _integer_part("prediction") == _integer_part("classe_real")
    stats = F.struct(
        F.count("*").alias("events"), F.count_if(is_correct).alias("correct")
    )
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .otherwise("replaced")
    )
    return (
        archive.groupBy("batch_id")
        .agg(stats.alias("old"))
        .join(incoming.groupBy("batch_id").agg(stats.alias("new")), "batch_id", "full")
        .withColumn("now", F.coalesce(new, old))
        .select(
            "batch_id",
            outcome.alias("outcome"),
            F.coalesce(old["events"], F.lit(0)).alias("events_before"),
            "now.*",
        )
    )


def _integer_part(column: str) -> Column:
    return F.when(is_finite(column), F.col(column) - F.col(column) % 1)
