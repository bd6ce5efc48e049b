"""Select, read and audit the files under the scoring job's output folder.

A *listing* has ``file_path`` (relative to that folder), ``modified_at`` and ``size_bytes``. See
``operators.csv_files`` for the *lines* schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators import csv_files
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.ordering import with_row_number
from gaugeflow.schema import HISTORY_HEADER, SENSORS

RECENT_FILES = 50

# Full-match patterns for a batch folder name and a prediction file path.
BATCH_FOLDER = "batch_([0-9]{1,18})"
BATCH_FILE = r"(?s)(?!.*_temporary)batch_[^/]*/part-[^/]*\.csv"

# Breaks ties between lines with equal send times.
LINE_ORDER = ("file_path", "line_no")


def is_batch_file() -> Column:
    """Return whether ``file_path`` is a prediction file, excluding ``_temporary`` output."""
    return F.col("file_path").rlike(rf"^{BATCH_FILE}\z")


def folder_of_file() -> Column:
    """Return the top-level folder of ``file_path``."""
    return F.substring_index("file_path", "/", 1)


def batch_id_of(folder: Column) -> Column:
    """Extract the id from a folder name like ``batch_12``; null for other names, such as copies."""
    return F.nullif(F.regexp_extract(folder, rf"^{BATCH_FOLDER}\z", 1), F.lit("")).cast(
        "bigint"
    )


def is_success_marker() -> Column:
    """Return whether ``file_path`` is the ``_SUCCESS`` marker of a top-level folder."""
    return F.col("file_path").rlike(r"^[^/]*/_SUCCESS\z")


def list_committed_folders(listing: DataFrame) -> DataFrame:
    """List each ``folder`` that directly contains a ``_SUCCESS`` marker."""
    return listing.filter(is_success_marker()).select(folder_of_file().alias("folder"))


def list_committed_files(listing: DataFrame) -> DataFrame:
    """Filter the listing to files in committed folders."""
    files = listing.withColumn("folder", folder_of_file())
    return lookup_join(
        files, list_committed_folders(files), ["folder"], "left_semi"
    ).drop("folder")


def list_batch_files(
    listing: DataFrame, num_monitored: int = RECENT_FILES
) -> DataFrame:
    """List prediction files with their ``age_rank`` (1 is newest) and a ``monitored`` flag."""
    ranked = with_row_number(
        listing.filter(is_batch_file()), _newest_first(), "age_rank"
    )
    return ranked.select(
        "file_path",
        batch_id_of(folder_of_file()).alias("batch_id"),
        "modified_at",
        "size_bytes",
        "age_rank",
        (F.col("age_rank") <= num_monitored).alias("monitored"),
    )


def list_recent_files(listing: DataFrame, limit: int = RECENT_FILES) -> DataFrame:
    """List the ``limit`` most recently modified prediction files."""
    return listing.filter(is_batch_file()).orderBy(*_newest_first()).limit(limit)


def list_recent_batches(listing: DataFrame, limit: int = RECENT_FILES) -> DataFrame:
    """List the ``limit`` committed, non-empty batches with the highest ids.

    The result has ``folder``, ``batch_id`` and a ``files`` count.
    """
    part_files = listing.filter(is_batch_file() & (F.col("size_bytes") > 0))
    return (
        part_files.groupBy(folder_of_file().alias("folder"))
        .agg(F.count("*").alias("files"))
        .join(list_committed_folders(listing), "folder", "left_semi")
        .select("folder", batch_id_of(F.col("folder")).alias("batch_id"), "files")
        .filter(F.col("batch_id").isNotNull())
        .orderBy(F.desc("batch_id"), F.desc("folder"))
        .limit(limit)
    )


def filter_current_files(files: DataFrame, limit: int = RECENT_FILES) -> DataFrame:
    """Keep the files of the latest batches, including batches that may still be committed.

    A rewritten batch has two ``_SUCCESS`` markers. Files modified at or before the earlier marker
    are dropped, and the rest are deduplicated to the latest version of each file.
    """
    folder = folder_of_file().alias("folder")
    modified_at = F.col("modified_at")
    listing = files.withColumn("size_bytes", F.octet_length("file_text"))
    recent_batches = list_recent_batches(listing, limit).collect()
    min_id = (
        recent_batches[-1].batch_id
        if recent_batches and len(recent_batches) == limit
        else 0
    )
    files = files.filter(
        (batch_id_of(folder) >= min_id) & (is_batch_file() | is_success_marker())
    )

    prev_commit_time = F.get(
        F.sort_array(F.collect_set(modified_at), asc=False), 1
    ).alias("superseded_at")
    rewritten = (
        files.filter(is_success_marker()).groupBy(folder).agg(prev_commit_time).dropna()
    )
    return (
        lookup_join(files.select("*", folder), rewritten, ["folder"], "left")
        .filter(F.coalesce(modified_at > F.col("superseded_at"), F.lit(True)))
        .groupBy("file_path")
        .agg(F.max(F.struct(modified_at, "file_text")).alias("newest"))
        .select("file_path", "newest.*")
    )


def compute_recent_batch_sizes(
    listing: DataFrame, lines: DataFrame, limit: int = RECENT_FILES
) -> DataFrame:
    """Return ``list_recent_batches`` with each batch's readable data line count as ``events``.

    Only the selected batches are parsed.
    """
    recent_batches = list_recent_batches(listing, limit).toArrow()
    in_recent_batch = is_batch_file() & folder_of_file().isin(
        recent_batches["folder"].to_pylist()
    )
    event_counts = (
        lines.filter(
            in_recent_batch & csv_files.is_readable() & csv_files.is_data_line()
        )
        .groupBy(folder_of_file().alias("folder"))
        .agg(F.count("*").alias("events"))
    )
    batches = listing.sparkSession.createDataFrame(recent_batches)
    return batches.join(event_counts, "folder", "left").fillna(0, ["events"])


def read_history(lines: DataFrame) -> DataFrame:
    """Parse readable prediction files into one row per data line, matching columns by name.

    Missing columns are filled with null and extra columns are dropped.
    """
    timestamp_col, *numeric_cols = HISTORY_HEADER
    data_lines = csv_files.filter_readable_data_lines(lines.filter(is_batch_file()))
    parsed = csv_files.with_cells(data_lines, numeric_cols, texts=[timestamp_col])
    return parsed.select(
        *LINE_ORDER, timestamp_col, *SENSORS, "prediction", "classe_real"
    )


def audit_files(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Report prediction files that a reader would skip or only partially parse, with the reason."""
    min_fields = F.min(F.size("fields")).alias("narrowest")
    files = csv_files.describe_files(
        csv_files.with_fields(lines.filter(is_batch_file())), min_fields
    )
    committed = list_committed_folders(listing).withColumn("finished", F.lit(True))
    problem = (
        csv_files.unreadable_reason()
        .when(F.col("data_lines") == 0, "no_rows")
        .when(csv_files.first_missing(HISTORY_HEADER).isNotNull(), "missing_column")
        .when(F.col("narrowest") < F.size("header"), "short_line")
        .when(F.col("finished").isNull(), "unfinished")
    )
    return (
        lookup_join(
            files.withColumn("folder", folder_of_file()), committed, ["folder"], "left"
        )
        .select("file_path", problem.alias("problem"), "data_lines")
        .filter(F.col("problem").isNotNull())
    )


def _newest_first() -> list[Column]:
    return [F.desc("modified_at"), F.desc("file_path")]
