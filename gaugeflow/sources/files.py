"""CSV file sets backed by a filesystem folder or by a table with one row per file."""

import posixpath
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import history
from gaugeflow.operators.csv_files import merge_file_splits, split_files_into_lines
from gaugeflow.session import checkpoint_dataframe, create_small_dataframe
from gaugeflow.sources.storage import (
    REPLACED_FOLDER,
    SUCCESS_MARKER,
    Entry,
    HadoopStorage,
    Storage,
    limit_listing_parallelism,
    literal_pattern,
    map_entries,
)
from gaugeflow.sources.tables import is_parquet

_TABLE_FIELDS = "file_path string, modified_at timestamp_ntz, file_text string"
_LISTING_FIELDS = "file_path string, modified_at timestamp_ntz, size_bytes bigint"


class Batch(NamedTuple):
    """A committed micro-batch and the sizes of its non-empty prediction files, keyed by path."""

    batch_id: int
    files: dict[str, int]


class FileSet(Protocol):
    """Files that can be listed cheaply and then read selectively."""

    def listing(self, finished_only: bool = False) -> DataFrame:
        """List ``file_path``, ``modified_at`` and ``size_bytes`` for all files, including markers.

        With ``finished_only``, list only files in top-level folders with a ``_SUCCESS`` marker.
        """

    def newest_batches(self, count: int) -> list[Batch]:
        """Return the ``count`` committed, non-empty batches with the highest IDs."""

    def lines(self, file_sizes: Mapping[str, int] | None = None) -> DataFrame:
        """Read all files, or those in ``file_sizes``, as lines (see ``operators.csv_files``)."""


def open_files(spark: SparkSession, location: str) -> FileSet:
    """Return a ``FileTable`` for an existing ``.parquet`` location, otherwise a ``FileFolder``."""
    if is_parquet(location) and HadoopStorage(spark, location).exists(location):
        return FileTable(spark.read.schema(_TABLE_FIELDS).parquet(location))
    return FileFolder(spark, location)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a single CSV file or a file set into a lines table. ``location`` must exist."""
    storage = HadoopStorage(spark, location)
    if not storage.exists(location):
        raise FileNotFoundError(f"There is nothing at {location}")
    if storage.is_file(location) and not is_parquet(location):
        folder, name = posixpath.split(storage.qualified(location))
        return FileFolder(spark, folder).lines({name: storage.file_bytes(location)})
    return open_files(spark, location).lines()


@dataclass(frozen=True)
class FileTable:
    """Files stored as rows of ``file_path``, ``file_text`` and (for listing) ``modified_at``."""

    files: DataFrame

    def listing(self, finished_only: bool = False) -> DataFrame:
        size = F.octet_length("file_text").cast("bigint")
        listing_df = self.files.select(
            "file_path", "modified_at", size.alias("size_bytes")
        )
        return history.list_committed_files(listing_df) if finished_only else listing_df

    def newest_batches(self, count: int) -> list[Batch]:
        listing_df = self.listing()
        folder = history.folder_of_file()
        batch_rows = history.list_recent_batches(listing_df, count).collect()
        batches = {row.folder: Batch(row.batch_id, {}) for row in batch_rows}
        predicate = (
            history.is_batch_file()
            & folder.isin(list(batches))
            & (F.col("size_bytes") > 0)
        )
        files_df = listing_df.filter(predicate).select(
            folder, "file_path", "size_bytes"
        )
        for folder_name, path, size in files_df.collect():
            batches[folder_name].files[path] = size
        return list(batches.values())

    def lines(self, file_sizes: Mapping[str, int] | None = None) -> DataFrame:
        if file_sizes is None:
            return split_files_into_lines(self.files)
        return split_files_into_lines(
            self.files.filter(F.col("file_path").isin(list(file_sizes)))
        )


class FileFolder:
    """Uncompressed files in a folder that may not exist yet. Paths are relative; times are UTC.

    Any file that cannot be read completely is flagged as damaged, regardless of its size.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._storage = HadoopStorage(spark, root)
        self._root = self._storage.qualified(root)
        self._oldest_recent_id = 0

    def listing(self, finished_only: bool = False) -> DataFrame:
        # Spark's file sources skip markers and empty files, so list folders directly on executors.
        walk = partial(_walk, self._root, finished_only=finished_only)
        return map_entries(self._spark, self._root, walk, _LISTING_FIELDS)

    def newest_batches(self, count: int) -> list[Batch]:
        # Scan folders in descending ID order and stop once enough batches are found. Folders older
        # than the previous result are only fetched if too few newer batches remain.
        batches = list(islice(self._batches_from(self._oldest_recent_id), count))
        if len(batches) < count and self._oldest_recent_id:
            batches = list(islice(self._batches_from(0), count))
        self._oldest_recent_id = (
            batches[-1].batch_id if batches and len(batches) == count else 0
        )
        return batches

    def lines(self, file_sizes: Mapping[str, int] | None = None) -> DataFrame:
        if file_sizes is None:
            # Materialize the listing before the scan so late files are not flagged as damaged.
            listing_df = checkpoint_dataframe(
                self.listing().filter(~F.col("file_path").rlike("(^|/)[_.]"))
            )
            return merge_file_splits(self._scan([self._root]), listing_df)
        requested_df = create_small_dataframe(
            self._spark, file_sizes.items(), "file_path string, size_bytes bigint"
        )
        return merge_file_splits(
            self._scan([f"{self._root}/{path}" for path in file_sizes]), requested_df
        )

    def _batches_from(self, min_batch_id: int) -> Iterator[Batch]:
        names = self._storage.names(
            self._root, f"batch_{_build_min_number_glob(min_batch_id)}"
        )
        matches = filter(
            None, (re.fullmatch(history.BATCH_FOLDER, name) for name in names)
        )
        for batch_id, folder in sorted(
            ((int(m[1]), m[0]) for m in matches), reverse=True
        ):
            if batch_id < min_batch_id:
                return
            entries = self._storage.entries(f"{self._root}/{folder}")
            sizes = {
                f"{folder}/{e.name}": e.size_bytes for e in entries if not e.is_folder
            }
            paths = filter(re.compile(history.BATCH_FILE).fullmatch, sizes)
            files = {path: sizes[path] for path in paths if sizes[path]}
            if files and f"{folder}/{SUCCESS_MARKER}" in sizes:
                yield Batch(batch_id, files)

    def _scan(self, locations: Sequence[str]) -> DataFrame:
        patterns = list(map(literal_pattern, filter(self._storage.exists, locations)))
        reader = self._spark.read.options(
            ignoreCorruptFiles=True, ignoreMissingFiles=True
        )
        with limit_listing_parallelism(self._spark):
            text_df = reader.text(patterns, lineSep="\n", recursiveFileLookup=True)
        uri = F.url_decode(
            F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
        )
        return text_df.select(
            self._relative(uri).alias("file_path"),
            F.col("_metadata.file_size").alias("file_bytes"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("text"),
        )

    def _relative(self, uri: Column) -> Column:
        scheme_pattern = "^[^:]*:/*"
        root_length = len(re.sub(scheme_pattern, "", self._root))
        return F.substr(
            F.regexp_replace(uri, scheme_pattern, ""), F.lit(root_length + 2)
        )


def _build_min_number_glob(min_number: int) -> str:
    """Build a glob matching ``min_number``, larger numbers of equal length and all longer ones."""
    digits = str(min_number)
    greater_patterns = [
        f"{digits[:index]}[{int(digit) + 1}-9]{'?' * (len(digits) - index - 1)}"
        for index, digit in enumerate(digits)
        if digit != "9"
    ]
    return "{" + ",".join([digits, *greater_patterns, "?" * len(digits) + "?*"]) + "}"


def _walk(
    root: str,
    storage: Storage,
    entry: Entry,
    parent: str = "",
    finished_only: bool = False,
) -> Iterator[dict]:
    path = parent + entry.name
    if entry.name == REPLACED_FOLDER:
        return
    children = storage.entries(f"{root}/{path}") if entry.is_folder else []
    if finished_only and all(child.name != SUCCESS_MARKER for child in children):
        return
    if not entry.is_folder:
        yield dict(
            file_path=path,
            modified_at=entry.modified_micros,
            size_bytes=entry.size_bytes,
        )
    for child in children:
        yield from _walk(root, storage, child, f"{path}/")
