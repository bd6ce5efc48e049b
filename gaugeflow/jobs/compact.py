"""Incrementally compact a live history's completed batches into Parquet, partitioned by send day.

A ledger acts as a write-ahead log of each batch folder's file signature and day partitions. An
entry is written before the data and again once the write completes. If a batch is rewritten or a
load is interrupted, the ledger identifies the partitions from which its stale rows must be removed.
"""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.history import LINE_ORDER, folder_of_file, is_batch_file
from gaugeflow.session import checkpoint_dataframe, create_small_dataframe
from gaugeflow.sources.files import open_files
from gaugeflow.sources.replacing import recover_folder_replacement, replace_folders
from gaugeflow.sources.storage import HadoopStorage
from gaugeflow.sources.tables import rebalance_for_write
from gaugeflow.streaming.compaction import compact_rows

_LEDGER_FIELDS = (
    "folder string, signature bigint, days array<string>, load_no bigint, done boolean"
)
_FOLDERS_PER_LOAD = 2000
_DAY_PREFIX = "sent_day="


def compact_history(
    spark: SparkSession, history_path: str, output: str, ledger_path: str
) -> int:
    """Load completed batches that are new or changed since the last run and return their count."""
    HadoopStorage(spark, ledger_path).make_folder(ledger_path)
    HadoopStorage(spark, output).make_folder(output)
    recover_folder_replacement(spark, output, _DAY_PREFIX)
    files = open_files(spark, history_path)
    ledger_df = spark.read.schema(_LEDGER_FIELDS).parquet(ledger_path)
    load_no = (ledger_df.agg(F.max("load_no")).first()[0] or 0) + 1

    pending_df = checkpoint_dataframe(
        _pending(files.listing(finished_only=True), ledger_df)
    )
    loaded_count = 0
    for batches in batched(pending_df.toLocalIterator(), _FOLDERS_PER_LOAD):
        lines_df = files.lines(dict(file for batch in batches for file in batch.files))
        compacted_df = checkpoint_dataframe(compact_rows(lines_df))
        folder_days_df = (
            compacted_df.groupBy(folder_of_file())
            .agg(F.collect_set("sent_day"))
            .toDF("folder", "days")
        )
        entries_df = (
            create_small_dataframe(
                spark,
                (batch[:2] for batch in batches),
                "folder string, signature bigint",
            )
            .join(folder_days_df, "folder", "left")
            .withColumn("load_no", F.lit(load_no).cast("bigint"))
        )
        entries_df.withColumn("done", F.lit(False)).write.parquet(
            ledger_path, mode="append"
        )
        stale_days = {day for batch in batches for day in batch.stale_days or ()}
        _store(compacted_df, [batch.folder for batch in batches], stale_days, output)
        entries_df.withColumn("done", F.lit(True)).write.parquet(
            ledger_path, mode="append"
        )
        loaded_count += len(batches)
    return loaded_count


def _pending(listing_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return folders whose current files are not loaded, with the days that may have stale rows."""
    batch_file = F.when(is_batch_file(), F.struct("file_path", "size_bytes"))
    current_df = listing_df.groupBy(folder_of_file().alias("folder")).agg(
        F.bit_xor(F.xxhash64(*listing_df.columns)).alias("signature"),
        F.collect_list(batch_file).alias("files"),
    )
    committed_signature = F.when(F.col("done"), F.col("signature"))
    load_state_df = ledger_df.groupBy("folder").agg(
        F.max_by(committed_signature, F.struct("load_no", "done")).alias("held"),
        F.flatten(F.collect_set("days")).alias("stale_days"),
    )
    return current_df.join(load_state_df, "folder", "left").filter(
        "signature IS DISTINCT FROM held"
    )


def _store(
    rows: DataFrame, folders: list[str], stale_days: set[str], output: str
) -> None:
    """Add ``rows``, rewriting only ``stale_days`` partitions to drop old rows from ``folders``."""
    spark = rows.sparkSession
    is_stale = F.col("sent_day").isin(list(stale_days))
    if stale_days:
        existing_df = spark.read.schema(rows.schema).parquet(output)
        retained_df = existing_df.filter(is_stale & ~folder_of_file().isin(folders))
        merged_df = checkpoint_dataframe(retained_df.unionByName(rows.filter(is_stale)))
        empty_days = stale_days - {
            day for (day,) in merged_df.select("sent_day").distinct().collect()
        }
        rebalanced_df = rebalance_for_write(merged_df, "sent_day", LINE_ORDER)
        replace_folders(rebalanced_df, output, "sent_day", _DAY_PREFIX, "parquet")
        for day in empty_days:
            HadoopStorage(spark, output).set_aside(f"{output}/{_DAY_PREFIX}{day}")
    rebalanced_df = rebalance_for_write(rows.filter(~is_stale), "sent_day", LINE_ORDER)
    rebalanced_df.write.parquet(output, mode="append", partitionBy="sent_day")
