"""Build the monitoring dashboard tables from the latest prediction files or batches."""

import time
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators import history, page
from gaugeflow.operators.monitor import parse_predictions
from gaugeflow.operators.prepare import union_batches
from gaugeflow.session import cached, run_concurrently
from gaugeflow.sources.files import FileFolder, FileSet, FileTable, open_files
from gaugeflow.sources.tables import is_parquet
from gaugeflow.sources.versions import KeyedTable, VersionStore
from gaugeflow.streaming.sinks import StreamJob

REFRESH_SECONDS = 3.0


class DashboardPage:
    """Stores the ``operators.page`` tables under ``output/refresh_<n>``, one folder per refresh.

    Readers use the latest folder with a ``_SUCCESS`` marker, so they see a consistent snapshot.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._refreshes = VersionStore(spark, output, "refresh")

    def show_files(self, histories: Sequence[FileSet], count: int) -> None:
        """Refresh from the latest ``count`` prediction files. No other file is opened."""
        listing_df = union_batches(
            files.listing().withColumn("set_no", F.lit(set_no))
            for set_no, files in enumerate(histories)
        )
        selected_files = [{} for _ in histories]
        for row in history.list_recent_files(listing_df, count).collect():
            selected_files[row.set_no][row.file_path] = row.size_bytes
        self._write(
            union_batches(
                files.lines(file_sizes)
                for files, file_sizes in zip(histories, selected_files)
            )
        )

    def show_batches(self, histories: Sequence[FileSet], count: int) -> None:
        """Refresh from all files in the latest ``count`` completed batches.

        ``histories`` must be ordered oldest first: every batch in a later history is newer.
        """
        batch_ids, line_dfs = [], []
        for files in reversed(histories):
            batches = files.newest_batches(count - len(batch_ids))
            batch_ids += [batch.batch_id for batch in batches]
            line_dfs.append(
                files.lines({k: v for batch in batches for k, v in batch.files.items()})
            )
        self._write(union_batches(line_dfs), batch_ids)

    def is_blank(self) -> bool:
        """Return True if no refresh has completed yet."""
        return self._refreshes.newest(default=0) == 0

    def table(self, name: str) -> DataFrame:
        """Read the named table from the latest refresh."""
        version_dir = self._refreshes.path(self._refreshes.newest(default=0))
        return self._spark.read.parquet(f"{version_dir}/{name}")

    def _write(
        self, lines_df: DataFrame, batch_ids: Sequence[int] | None = None
    ) -> None:
        version = self._refreshes.newest(default=0) + 1
        version_dir = self._refreshes.begin(version)
        with cached(lines_df), cached(
            parse_predictions(history.read_history(lines_df))
        ) as predictions_df:
            tables = page.build_page_tables(lines_df, predictions_df, batch_ids)
            run_concurrently(
                self._spark,
                lambda name: tables[name].write.parquet(f"{version_dir}/{name}"),
                tables,
            )
        self._refreshes.finish(version)
        self._refreshes.remove_own_below(version - 1)


class Monitor:
    """Refreshes a ``DashboardPage`` at ``output`` from history paths that need not exist yet."""

    def __init__(
        self,
        spark: SparkSession,
        history_paths: Sequence[str],
        output: str,
        count: int = history.RECENT_FILES,
        finished_only: bool = False,
    ):
        """Monitor the latest ``count`` files, or completed batches if ``finished_only`` is set.

        Use ``finished_only`` while a stream is writing: partial batches are never counted, and a
        refresh opens only the latest folders regardless of history size.
        """
        self.page = DashboardPage(spark, output)
        self._spark = spark
        self._folders = {path: FileFolder(spark, path) for path in history_paths}
        self._show = self.page.show_batches if finished_only else self.page.show_files
        self._count = count

    def refresh(self) -> DataFrame:
        """Refresh all tables once and return the single-row ``kpis`` table."""
        # Reuse folders, which cache their latest batch positions; reopen tables to see new batches.
        histories = [
            open_files(self._spark, path) if is_parquet(path) else folder
            for path, folder in self._folders.items()
        ]
        self._show(histories, self._count)
        return self.page.table("kpis")

    def watch(
        self, should_continue: Callable[[], bool], seconds: float = REFRESH_SECONDS
    ) -> Iterator[DataFrame]:
        """Refresh at intervals of ``seconds``, then once more when ``should_continue`` is false."""
        while should_continue():
            next_refresh_at = time.monotonic() + seconds
            yield self.refresh()
            while should_continue() and time.monotonic() < next_refresh_at:
                time.sleep(0.05)
        yield self.refresh()


def monitor_history(
    spark: SparkSession,
    history_path: str,
    output: str,
    file_count: int = history.RECENT_FILES,
) -> DataFrame:
    """Refresh the dashboard once from ``history_path``. A missing history is treated as empty."""
    return Monitor(spark, [history_path], output, file_count).refresh()


def refresh_panels(
    spark: SparkSession,
    history_path: str,
    output: str,
    file_count: int = history.RECENT_FILES,
) -> DataFrame:
    """Refresh like ``monitor_history`` and return the union of the four dashboard panels."""
    monitor = Monitor(spark, [history_path], output, file_count)
    monitor.refresh()
    return page.union_panels(monitor.page.table)


def start_monitor_stream(
    files_df: DataFrame, output: str, checkpoint: str, count: int = history.RECENT_FILES
) -> StreamJob:
    """Maintain a dashboard of the latest completed batches in a possibly out-of-order file stream.

    ``files_df`` has ``file_path``, ``modified_at`` and ``file_text`` columns. Files that can still
    belong to the latest batches are kept as state in ``output/window``; the rest are evicted.
    """
    spark = files_df.sparkSession
    dashboard = DashboardPage(spark, output)
    state_table = KeyedTable(spark, f"{output}/window", ["file_path"], files_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = state_table.read(before=batch_id).unionByName(batch_df)
        state_table.replace(history.filter_current_files(combined_df, count), batch_id)
        dashboard.show_batches([FileTable(state_table.read())], count)

    def get_kpis() -> DataFrame:
        if dashboard.is_blank():
            dashboard.show_batches([FileTable(state_table.read())], count)
        return dashboard.table("kpis")

    return StreamJob(
        spark, files_df.writeStream.foreachBatch(process_batch), checkpoint, get_kpis
    )
