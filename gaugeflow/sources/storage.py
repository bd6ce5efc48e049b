"""Filesystem operations that Spark's readers and writers do not provide.

Output from a previous run is never deleted. Replaced output is moved to a sibling ``_replaced``
folder, which Spark's readers skip, and is retained until an operator cleans it up.
"""

import logging
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import batched
from typing import NamedTuple, Protocol
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeflow.session import create_small_dataframe, temporary_settings

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
REPLACED_FOLDER = "_replaced"

# Force Spark to write the _SUCCESS marker even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit file listing to one task per core instead of one per path."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return temporary_settings(
        spark, {config_key: spark.sparkContext.defaultParallelism}
    )


class Entry(NamedTuple):
    """A file or folder in a listing."""

    name: str
    is_folder: bool
    size_bytes: int
    modified_micros: int


class Storage(Protocol):
    """Filesystem interface for ``map_on_storage`` actions, on the driver or on executors."""

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""

    def entries(self, folder: str) -> list[Entry]:
        """List the direct children of ``folder``, or return an empty list if it does not exist."""

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, creating the parent folder if needed."""

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file."""


class HadoopStorage:
    """Driver-side storage for any Hadoop filesystem scheme, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def is_finished(self, folder: str) -> bool:
        """Return whether ``folder`` is committed, as indicated by its ``_SUCCESS`` marker."""
        return self.exists(f"{folder}/{SUCCESS_MARKER}")

    def file_bytes(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getLen()

    def is_larger(self, path: str, limit_bytes: int) -> bool:
        """Return whether the total size of ``path`` exceeds the limit, stopping once it does."""
        files = self._fs.listFiles(self._path(path), True)
        total_bytes = 0
        while total_bytes <= limit_bytes and files.hasNext():
            total_bytes += files.next().getLen()
        return total_bytes > limit_bytes

    def entries(self, folder: str) -> list[Entry]:
        if not self.exists(folder):
            return []
        return [
            Entry(
                name=status.getPath().getName(),
                is_folder=status.isDirectory(),
                size_bytes=status.getLen(),
                modified_micros=status.getModificationTime() * 1000,
            )
            for status in self._fs.listStatus(self._path(folder))
        ]

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """List the names in ``folder`` that match a glob, fetching them all in a single call."""
        if not self.exists(folder):
            return []
        hadoop = self._jvm.org.apache.hadoop.fs
        statuses = self._fs.listStatus(self._path(folder), hadoop.GlobFilter(pattern))
        paths = self._jvm.scala.Predef.genericWrapArray(
            hadoop.FileUtil.stat2Paths(statuses)
        )
        return [
            posixpath.basename(path)
            for path in paths.mkString("\0").split("\0")
            if path
        ]

    def make_folder(self, path: str) -> None:
        """Create a folder if ``path`` does not already exist."""
        if not self.exists(path):
            self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def set_aside(self, path: str) -> None:
        """Move ``path`` to the ``_replaced`` backup folder if it exists."""
        if self.exists(path):
            parent, name = posixpath.split(self.qualified(path))
            self.move(path, f"{parent}/{REPLACED_FOLDER}/{uuid.uuid4().hex}/{name}")

    def remove_own(self, path: str) -> None:
        """Delete a file or folder. Use only for paths the caller created during this run."""
        self._fs.delete(self._path(path), True)


class ArrowStorage:
    """Executor-side storage backed by PyArrow. Expects URIs from ``HadoopStorage.qualified``."""

    def __init__(self, uri: str):
        arrow_uri = quote(re.sub("^s3a:", "s3:", uri), safe="/:@")
        self._fs, arrow_path = pyarrow.fs.FileSystem.from_uri(arrow_uri)
        # Arrow paths are prefixed with the bucket on object stores and have no prefix elsewhere.
        self._bucket = arrow_path.removesuffix(_path_of(uri))

    @classmethod
    def can_open(cls, uri: str) -> bool:
        """Return whether Arrow supports the scheme and has the libraries and credentials for it."""
        try:
            storage = cls(uri)
            storage._fs.get_file_info(storage._inner(uri))
        except (OSError, pa.ArrowException):
            return False
        return True

    def _inner(self, uri: str) -> str:
        return self._bucket + _path_of(uri)

    def exists(self, path: str) -> bool:
        return (
            self._fs.get_file_info(self._inner(path)).type
            != pyarrow.fs.FileType.NotFound
        )

    def entries(self, folder: str) -> list[Entry]:
        selector = pyarrow.fs.FileSelector(self._inner(folder), allow_not_found=True)
        # Truncate modification times to milliseconds for consistency with HadoopStorage.
        return [
            Entry(
                name=info.base_name,
                is_folder=not info.is_file,
                size_bytes=info.size or 0,
                modified_micros=(info.mtime_ns or 0) // 10**6 * 1000,
            )
            for info in self._fs.get_file_info(selector)
        ]

    def move(self, source: str, target: str) -> None:
        self._fs.create_dir(posixpath.dirname(self._inner(target)))
        self._fs.move(self._inner(source), self._inner(target))

    def write_text(self, path: str, text: str) -> None:
        with self._fs.open_output_stream(self._inner(path)) as stream:
            stream.write(text.encode())


StorageAction = Callable[..., Iterable[dict]]

_ROWS_PER_BATCH = 10_000


def map_on_storage(
    df: DataFrame, root: str, action: StorageAction, schema: str
) -> DataFrame:
    """Flat-map ``action(storage, **row)`` over the rows of ``df`` on the executors.

    ``storage`` is the filesystem for ``root``, a fully qualified URI. The action must be idempotent
    because tasks may be retried. Falls back to the driver if Arrow cannot open the filesystem.
    """
    spark = df.sparkSession
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    if not ArrowStorage.can_open(root):
        log.warning(
            "Tasks cannot open %s, so its files are handled one after another", root
        )
        storage = HadoopStorage(spark, root)
        results = [
            result
            for row in df.toLocalIterator()
            for result in action(storage, **row.asDict())
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(results, arrow_schema), schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        storage = ArrowStorage(root)
        input_rows = (row for batch in batches for row in batch.to_pylist())
        output_rows = (
            result for row in input_rows for result in action(storage, **row)
        )
        for chunk in batched(output_rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    repartitioned_df = df.repartition(
        spark.sparkContext.defaultParallelism, *df.columns
    )
    return repartitioned_df.mapInArrow(process_partition, schema)


def map_entries(
    spark: SparkSession, root: str, action: StorageAction, schema: str
) -> DataFrame:
    """Apply ``action(storage, entry)`` to each direct child of ``root`` using ``map_on_storage``.

    Listing ``root`` is a single storage call made by one task. Entries are processed in parallel.
    """

    def list_root(storage: Storage, folder: str) -> Iterator[dict]:
        return (entry._asdict() for entry in storage.entries(folder))

    def process_entry(storage: Storage, **entry: object) -> Iterable[dict]:
        return action(storage, Entry(**entry))

    entry_schema = (
        "name string, is_folder boolean, size_bytes bigint, modified_micros bigint"
    )
    root_df = create_small_dataframe(spark, [(root,)], "folder string")
    entries_df = map_on_storage(root_df, root, list_root, entry_schema)
    return map_on_storage(entries_df, root, process_entry, schema)


def _path_of(uri: str) -> str:
    return re.sub("^[^:]*:(//[^/]*)?", "", uri)
