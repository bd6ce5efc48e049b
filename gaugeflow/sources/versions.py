"""Versioned output that supports concurrent reads by writing each version to a numbered folder."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeflow.operators.prepare import union_batches
from gaugeflow.sources.storage import (
    SUCCESS_MARKER_OPTIONS,
    SUCCESS_MARKER,
    HadoopStorage,
)


class VersionStore:
    """Versions stored as ``<root>/<kind>_<version>``, each committed by a ``_SUCCESS`` marker."""

    def __init__(self, spark: SparkSession, root: str, kind: str):
        self._storage = HadoopStorage(spark, root)
        self._root, self._kind = root, kind
        self._own: set[int] = set()

    def path(self, version: int) -> str:
        return f"{self._root}/{self._kind}_{version}"

    def finished(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return list(filter(self._is_finished, self._numbers()))

    def newest(self, default: int) -> int:
        """Return the latest committed version, or ``default``, without opening older folders."""
        return next(filter(self._is_finished, reversed(self._numbers())), default)

    def begin(self, version: int) -> str:
        """Return the output path for ``version``, moving any previous attempt to ``_replaced``."""
        self._storage.set_aside(self.path(version))
        self._own.add(version)
        return self.path(version)

    def finish(self, version: int) -> None:
        """Write the ``_SUCCESS`` marker for a version not produced by a single Spark job."""
        self._storage.write_text(f"{self.path(version)}/{SUCCESS_MARKER}", "")

    def remove_own_below(self, min_version: int) -> None:
        """Delete versions older than ``min_version``, but only those created by this instance."""
        for expired_version in [
            version for version in self._own if version < min_version
        ]:
            self._storage.remove_own(self.path(expired_version))
            self._own.remove(expired_version)

    def _numbers(self) -> list[int]:
        names = self._storage.names(self._root)
        matches = (re.fullmatch(rf"{self._kind}_(\d+)", name) for name in names)
        return sorted(int(match[1]) for match in matches if match)

    def _is_finished(self, version: int) -> bool:
        return self._storage.is_finished(self.path(version))


class KeyedTable:
    """A Parquet table with one row per key, updated in micro-batches by a single stream.

    Each micro-batch is stored as a full ``snapshot_<id>`` or an incremental ``changes_<id>``. It
    depends only on lower batch IDs, so replays are idempotent. The default snapshots every batch,
    which suits small tables; with a larger ``snapshot_every``, most batches write only changed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_cols: Sequence[str],
        schema: StructType | None = None,
        snapshot_every: int = 1,
    ):
        """Open the table. Without a ``schema``, it is readable only after its first micro-batch."""
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(key_cols)
        self._snapshot_every = snapshot_every
        self._snapshots = VersionStore(spark, path, "snapshot")
        self._changes = VersionStore(spark, path, "changes")

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the latest committed state, or the state preceding in-progress batch ``before``."""
        dfs = self._parts(*self._stored_before(before))
        if not dfs and self._schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self._path} yet")
        return self._newest_per_key(
            dfs or [self._spark.createDataFrame([], self._schema)]
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, updating existing keys and inserting new ones."""
        snapshot_ids, change_ids = self._stored_before(batch_id)
        dfs = self._parts(snapshot_ids, change_ids)
        if 0 < len(dfs) < self._snapshot_every:
            df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                self._changes.begin(batch_id)
            )
        else:
            self._write_snapshot(
                self._newest_per_key([*dfs, df]), batch_id, snapshot_ids
            )

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the entire table with ``df``."""
        snapshot_ids, _ = self._stored_before(batch_id)
        self._write_snapshot(df, batch_id, snapshot_ids)

    def _stored_before(self, batch_id: float) -> list[list[int]]:
        committed = [self._snapshots.finished(), self._changes.finished()]
        if any(version > batch_id for versions in committed for version in versions):
            raise RuntimeError(
                f"{self._path} is ahead of batch {batch_id}: wrong checkpoint?"
            )
        return [
            [version for version in versions if version < batch_id]
            for versions in committed
        ]

    def _write_snapshot(
        self, df: DataFrame, batch_id: int, prior_snapshot_ids: list[int]
    ) -> None:
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
            self._snapshots.begin(batch_id)
        )
        if prior_snapshot_ids:
            # Retain the previous snapshot for in-flight readers and for a replay of this batch.
            self._snapshots.remove_own_below(prior_snapshot_ids[-1])
            self._changes.remove_own_below(prior_snapshot_ids[-1])

    def _parts(self, snapshot_ids: list[int], change_ids: list[int]) -> list[DataFrame]:
        if not snapshot_ids:
            return []
        change_paths = [
            self._changes.path(version)
            for version in change_ids
            if version > snapshot_ids[-1]
        ]
        paths = [self._snapshots.path(snapshot_ids[-1]), *change_paths]
        return [self._spark.read.load(path, "parquet", self._schema) for path in paths]

    def _newest_per_key(self, dfs: list[DataFrame]) -> DataFrame:
        if len(dfs) == 1:
            return dfs[0]
        indexed_dfs = (
            df.withColumn("_part", F.lit(index)) for index, df in enumerate(dfs)
        )
        latest_record = F.max_by(F.struct(*dfs[0].columns), "_part").alias("newest")
        return (
            union_batches(indexed_dfs)
            .groupBy(*self._keys)
            .agg(latest_record)
            .select("newest.*")
        )
