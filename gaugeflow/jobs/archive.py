"""Merge prediction batch folders into the archive table, or restore them from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import archive
from gaugeflow.operators.prepare import cast_label
from gaugeflow.schema import PREDICTION_FIELDS
from gaugeflow.session import checkpoint_dataframe
from gaugeflow.sources.batch_folders import read_batches, write_batches
from gaugeflow.sources.files import open_files
from gaugeflow.sources.replacing import (
    recover_output_replacement,
    recover_folder_replacement,
    replace_folders,
    replace_output,
)
from gaugeflow.sources.storage import HadoopStorage
from gaugeflow.sources.tables import rebalance_for_write

# A merged archive is partitioned by ranges of 2**10 batch ids.
_RANGE, _RANGE_BITS = "batch_range", 10


def merge_history(
    spark: SparkSession, archive_path: str, history_path: str, output: str
) -> DataFrame:
    """Upsert completed history batches into the archive and return a per-batch report.

    The merged table is written to ``output``, partitioned by batch id range. An in-place merge into
    an archive already partitioned this way rewrites only the partitions with changed batches. Whole
    batches are replaced, so the merge is idempotent and safe to rerun after an interruption.
    """
    recover_output_replacement(spark, output)
    recover_folder_replacement(spark, output, f"{_RANGE}=")
    archive_df = spark.read.parquet(archive_path)
    files = open_files(spark, history_path)
    # Snapshot success markers first, so a batch that completes mid-read is not partially merged.
    listing_df = checkpoint_dataframe(
        files.listing().select("file_path", "modified_at")
    )
    incoming_df = checkpoint_dataframe(
        archive.parse_incoming_batches(listing_df, files.lines())
    )
    report_df = checkpoint_dataframe(
        archive.build_upsert_report(archive_df, incoming_df)
    )
    incoming_df = cast_label(incoming_df, "classe_real", "classe_real")

    qualified_paths = {
        HadoopStorage(spark, path).qualified(path) for path in (archive_path, output)
    }
    if len(qualified_paths) == 1 and _RANGE in archive_df.columns:
        _replace_changed_ranges(archive_df, incoming_df, output)
    else:
        merged_df = _partition_by_range(archive.upsert_batches(archive_df, incoming_df))
        # An empty partitioned write creates no data files, which would lose the schema.
        writer = (
            merged_df.drop(_RANGE).write
            if report_df.isEmpty()
            else merged_df.write.partitionBy(_RANGE)
        )
        replace_output(spark, output, writer.parquet)
    return report_df


def restore_history(archive_df: DataFrame, history_path: str) -> DataFrame:
    """Restore the latest write of each archived batch to its folder and read the folders back."""
    latest_df = archive.get_latest_writes(archive_df).select(
        *archive.BATCH_COLUMNS, "log_id"
    )
    write_batches(latest_df, history_path)
    restored_df = read_batches(
        archive_df.sparkSession, history_path, f"{PREDICTION_FIELDS}, log_id bigint"
    )
    return restored_df.select("batch_id", "log_id", *archive.BATCH_COLUMNS[1:])


def _replace_changed_ranges(
    archive_df: DataFrame, incoming_df: DataFrame, path: str
) -> None:
    batch_range = F.shiftright("batch_id", _RANGE_BITS)

    def collect_ranges(batches_df: DataFrame) -> list[int]:
        return [
            range_id
            for (range_id,) in batches_df.select(batch_range).distinct().collect()
        ]

    existing_df = archive_df.filter(F.col(_RANGE).isin(collect_ranges(incoming_df)))
    if changed_ranges := collect_ranges(
        archive.find_changed_batches(existing_df, incoming_df)
    ):
        upsert_inputs = archive_df.filter(
            F.col(_RANGE).isin(changed_ranges)
        ), incoming_df.filter(batch_range.isin(changed_ranges))
        merged_df = _partition_by_range(archive.upsert_batches(*upsert_inputs))
        replace_folders(merged_df, path, _RANGE, f"{_RANGE}=", "parquet")


def _partition_by_range(df: DataFrame) -> DataFrame:
    with_range_df = df.withColumn(_RANGE, F.shiftright("batch_id", _RANGE_BITS))
    return rebalance_for_write(with_range_df, _RANGE, ["log_id"])
