"""Idempotent writers that overwrite previous output, so rerunning a job never duplicates rows.

Both writers use a staging folder. A job that fails mid-write leaves the existing output intact,
and a job can safely overwrite the table it reads from.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.session import checkpoint_dataframe
from gaugeflow.sources.storage import (
    REPLACED_FOLDER,
    SUCCESS_MARKER,
    Entry,
    HadoopStorage,
    Storage,
    map_entries,
    map_on_storage,
)

_READY = "_ready-"

# Marker file holding the ID of the run whose fully staged folders are being committed.
_PENDING = "_pending"


def replace_output(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` with a staging path, then replace ``path`` with the staged output."""
    storage = HadoopStorage(spark, path)
    recover_output_replacement(spark, path)
    staging_path = _sibling_path(storage, path, f"_staging-{uuid.uuid4().hex}-")
    write_fn(staging_path)
    storage.move(staging_path, _sibling_path(storage, path, _READY))
    recover_output_replacement(spark, path)


def recover_output_replacement(spark: SparkSession, path: str) -> None:
    """Commit any fully staged replacement for ``path``, such as one left by an interrupted run."""
    storage = HadoopStorage(spark, path)
    ready_path = _sibling_path(storage, path, _READY)
    if storage.exists(ready_path):
        storage.set_aside(path)
        storage.move(ready_path, path)


def replace_folders(
    rows: DataFrame,
    root: str,
    partition_col: str,
    prefix: str,
    file_format: str,
    **options: object,
) -> int:
    """Overwrite ``<root>/<prefix><value>`` per ``partition_col`` value; return the folder count.

    Folders for other values are unchanged. Each folder's ``_SUCCESS`` marker is removed first and
    rewritten last. In between, moves are distributed per file, regardless of partition skew.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    storage = HadoopStorage(spark, root)
    root = storage.qualified(root)
    recover_folder_replacement(spark, root, prefix)
    rows.write.partitionBy(partition_col).save(
        _staging_path(root, run), file_format, **options
    )
    storage.write_text(f"{_staging_path(root, run)}/{_PENDING}", run)
    storage.move(f"{_staging_path(root, run)}/{_PENDING}", f"{root}/{_PENDING}")
    folder_count = _commit_staged_folders(spark, root, prefix, run)
    storage.remove_own(f"{root}/{_PENDING}")
    storage.remove_own(_staging_path(root, run))
    return folder_count


def recover_folder_replacement(spark: SparkSession, root: str, prefix: str) -> None:
    """Complete an interrupted ``replace_folders`` commit, if one is pending."""
    storage = HadoopStorage(spark, root)
    root = storage.qualified(root)
    if storage.exists(f"{root}/{_PENDING}"):
        _commit_staged_folders(
            spark, root, prefix, storage.read_text(f"{root}/{_PENDING}")
        )
        storage.set_aside(f"{root}/{_PENDING}")


def _sibling_path(storage: HadoopStorage, path: str, prefix: str) -> str:
    parent, name = posixpath.split(storage.qualified(path))
    return f"{parent}/{prefix}{name}"


def _staging_path(root: str, run: str) -> str:
    return f"{root}/_staging-{run}"


def _commit_staged_folders(
    spark: SparkSession, root: str, prefix: str, run: str
) -> int:
    """Commit in three idempotent jobs. New files are identified by the run ID in their names."""
    schema = "folder string, source string, target string"
    plan_moves = partial(_plan_moves, root, prefix, run)
    moves_df = checkpoint_dataframe(
        map_entries(spark, _staging_path(root, run), plan_moves, schema)
    )
    folders_df = checkpoint_dataframe(
        map_on_storage(moves_df, root, _move, "folder string").distinct()
    )
    return map_on_storage(
        folders_df, root, _write_success_marker, "folder string"
    ).count()


def _plan_moves(
    root: str, prefix: str, run: str, storage: Storage, staged_entry: Entry
) -> Iterator[dict]:
    """Remove a target folder's ``_SUCCESS`` marker and yield the moves that replace its files."""
    if not staged_entry.is_folder or "=" not in staged_entry.name:
        return
    name = prefix + staged_entry.name.partition("=")[2]
    folder = f"{root}/{name}"
    backup = f"{root}/{REPLACED_FOLDER}/{run}/{name}"
    staged_folder = f"{_staging_path(root, run)}/{staged_entry.name}"
    if storage.exists(f"{folder}/{SUCCESS_MARKER}") and storage.entries(staged_folder):
        storage.move(f"{folder}/{SUCCESS_MARKER}", f"{backup}/{SUCCESS_MARKER}")
    # Always emit the folder: it needs a marker even if a previous attempt completed all its moves.
    yield {"folder": folder}
    for file in (entry.name for entry in storage.entries(folder)):
        if run not in file and file != SUCCESS_MARKER:
            yield {
                "folder": folder,
                "source": f"{folder}/{file}",
                "target": f"{backup}/{file}",
            }
    for file in (entry.name for entry in storage.entries(staged_folder)):
        target = f"{folder}/{file.replace('part-', f'part-{run}-', 1)}"
        yield {"folder": folder, "source": f"{staged_folder}/{file}", "target": target}


def _move(
    storage: Storage, folder: str, source: str | None, target: str | None
) -> Iterator[dict]:
    if source and storage.exists(source):
        storage.move(source, target)
    yield {"folder": folder}


def _write_success_marker(storage: Storage, folder: str) -> Iterator[dict]:
    storage.write_text(f"{folder}/{SUCCESS_MARKER}", "")
    yield {"folder": folder}
