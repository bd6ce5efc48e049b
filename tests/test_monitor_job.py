"""Tests for the monitoring job against real directories."""

import os

import pytest

from gaugeflow.jobs.monitor import (
    Monitor,
    start_monitor_stream,
    monitor_history,
    refresh_panels,
)
from gaugeflow.plans import streams
from gaugeflow.sources.storage import HadoopStorage
from gaugeflow.sources.tables import stream_table
from tests.helpers import (
    HISTORY_HEADER_LINE,
    timestamp_at,
    timestamp_string_at,
    make_message,
    payload,
    write_files,
    write_part,
)


@pytest.fixture
def history(tmp_path):
    """Return a function that writes history files with increasing modification times."""
    mtimes = iter(range(1_700_000_000, 1_800_000_000))

    def add_files(files):
        write_files(tmp_path / "history", files)
        for name, mtime in zip(files, mtimes):
            os.utime(tmp_path / "history" / name, (mtime, mtime))
        return f"{tmp_path}/history"

    return add_files


def batch(*rows):
    return "\n".join(
        [
            HISTORY_HEADER_LINE,
            *(f"{timestamp_string_at(s)},1,2,3,{s},5,{p}.0,{a}" for s, p, a in rows),
        ]
    )


def test_writes_all_dashboard_tables_from_latest_files(spark, history, tmp_path):
    root = history(
        {
            "batch_9/part-0.csv": batch((99, 9, 9)),
            "batch_1/part-0.csv": batch((1, 0, 0), (4, 2, 1), (2, 0, 0)),
            "batch_2/part-0.csv": "",
            "batch_3/part-0.csv": batch((50, 1, "1,one field too many")),
            "batch_4/part-0.csv": "classe_real,prediction\n0,0.0\n",
            "batch_4/_temporary/0/part-1.csv": batch((60, 5, 5)),
        }
    )

    kpis = monitor_history(spark, root, f"{tmp_path}/page", file_count=4)

    def collect_table(name, *columns):
        df = spark.read.parquet(f"{tmp_path}/page/refresh_1/{name}")
        return sorted(df.select(*columns).collect())

    assert kpis.collect() == [(2, 2, 4, 2, 1, 0.75, "75.0%")]
    assert collect_table("class_counts", "*") == [(0, 3), (2, 1)]
    assert collect_table("confusion", "actual", "predicted", "events", "strong") == [
        (0, 0, 3, True),
        (0, 2, 0, False),
        (1, 0, 0, False),
        (1, 2, 1, False),
    ]
    timestamps = [None, timestamp_at(1), timestamp_at(2), timestamp_at(4)]
    assert collect_table("recent_rows", "seq_no", "sent_at") == list(
        enumerate(timestamps, 1)
    )
    assert collect_table("series", "seq_no", "t_jus_ckp") == [
        (1, 1.0),
        (2, 2.0),
        (3, 4.0),
    ]


def test_recent_rows_omit_columns_missing_from_all_files(spark, history, tmp_path):
    root = history({"batch_0/part-0.csv": "prediction,T-TPT\n3.0,\n"})

    kpis = monitor_history(spark, root, f"{tmp_path}/page")

    assert kpis.collect() == [(1, 0, 1, 3, None, None, "N/A")]
    recent_df = spark.read.parquet(f"{tmp_path}/page/refresh_1/recent_rows")
    assert recent_df.columns == ["seq_no", "file_path", "line_no", "t_tpt", "predicted"]


@pytest.mark.parametrize("padding", [0, 18 * 2**20], ids=["small", "18 MB"])
def test_skips_and_reports_corrupt_file_regardless_of_input_size(
    spark, history, tmp_path, padding
):
    # Simulate on-disk corruption with a checksum file that does not match its data file.
    history({"batch_0/.part-0.csv.crc": "crc\0\0\0\2\0abcd"})
    history({"batch_0/part-0.csv": batch((0, 1, 1))})
    line = f"1,{'x' * (padding // 100)}\n"
    root = history({"batch_1/part-0.csv": "prediction,note\n" + line * 100})

    assert monitor_history(spark, root, f"{tmp_path}/page").first()[:3] == (1, 1, 100)
    skipped_df = spark.read.parquet(f"{tmp_path}/page/refresh_1/skipped_files")
    assert skipped_df.collect() == [("batch_0/part-0.csv", "damaged")]


def test_missing_history_directory_is_treated_as_empty(spark, tmp_path):
    kpis = monitor_history(spark, f"{tmp_path}/nothing", f"{tmp_path}/page")
    assert kpis.collect() == [(0, 0, 0, None, None, None, "N/A")]


def test_watch_counts_only_completed_batches(spark, history, tmp_path):
    root = history({"batch_0/part-0.csv": batch((1, 0, 0))})
    monitor = Monitor(spark, [root], f"{tmp_path}/page", finished_only=True)
    refreshes = monitor.watch(lambda: True, seconds=0)

    assert next(refreshes).first().events == 0
    history({"batch_0/part-1.csv": batch((2, 0, 0)), "batch_0/_SUCCESS": ""})
    assert next(refreshes).first().events == 2
    history({"batch_1/part-0.csv": batch((3, 0, 0))})
    assert next(refreshes).first().events == 2
    assert sorted(os.listdir(tmp_path / "page")) == ["refresh_2", "refresh_3"]


def test_live_monitor_never_reads_partial_batches(spark, tables):
    existing_files = {
        "batch_0/part-0.csv": batch((1, 0, 0)),
        "batch_0/_SUCCESS": "",
        "batch_1/part-0.csv": batch((2, 0, 0)),
    }
    data_dir = tables(
        history_files=[
            {"file_path": path, "modified_at": timestamp_at(0), "file_text": text}
            for path, text in existing_files.items()
        ],
        telemetry_messages=[make_message(i, payload()) for i in range(300)]
        + [make_message(300, None)],
    )

    refreshes = (
        streams.refresh_monitor_while_writing(spark, data_dir)
        .orderBy("refresh_no")
        .collect()
    )

    assert {row.events for row in refreshes} <= {1, 301}
    assert refreshes[-1].events == 301


def test_counts_entire_batch_when_file_count_exceeds_window(spark, history, tmp_path):
    history({f"batch_7/part-{i}.csv": batch((i, 1, 1), (i, 1, 0)) for i in range(80)})
    root = history({"batch_7/_SUCCESS": ""})
    kpis = Monitor(spark, [root], f"{tmp_path}/page", finished_only=True).refresh()
    assert kpis.collect() == [(1, 7, 7, 80, 0, 160, 1, 0, 0.5, "50.0%")]


def test_live_refresh_lists_only_latest_batch_folders(
    spark, history, tmp_path, monkeypatch
):
    def make_completed_batches(*batch_ids):
        files = {"part-0.csv": batch((1, 0, 0)), "_SUCCESS": ""}
        return {
            f"batch_{i}/{name}": text for i in batch_ids for name, text in files.items()
        }

    listed_folders = []
    fetched_names = []
    real_entries = HadoopStorage.entries
    real_names = HadoopStorage.names

    def spy_entries(storage, folder):
        listed_folders.append(os.path.basename(folder))
        return real_entries(storage, folder)

    def spy_names(storage, *args):
        fetched_names.extend(names := real_names(storage, *args))
        return names

    monitor = Monitor(
        spark,
        [history(make_completed_batches(*range(3000)))],
        f"{tmp_path}/page",
        3,
        True,
    )
    monkeypatch.setattr(HadoopStorage, "entries", spy_entries)
    assert monitor.refresh().first()[:3] == (3, 2997, 2999)
    assert listed_folders == ["batch_2999", "batch_2998", "batch_2997"]

    history(
        make_completed_batches(3000, 10_000)
        | {"batch_10001/part-0.csv": batch((1, 0, 0))}
    )
    monkeypatch.setattr(HadoopStorage, "names", spy_names)
    assert monitor.refresh().first()[:3] == (3, 2999, 10_000)
    assert sum(name.startswith("batch_") for name in fetched_names) == 6


def test_file_stream_counts_completed_batches_and_replaces_rewritten_ones(
    spark, tmp_path
):
    def ingest_files(second, files):
        rows = [
            dict(file_path=p, modified_at=timestamp_at(second), file_text=t)
            for p, t in files.items()
        ]
        write_part(tmp_path, "history_files", rows)
        stream_df = stream_table(spark, str(tmp_path), "history_files")
        job = start_monitor_stream(
            stream_df, f"{tmp_path}/page", f"{tmp_path}/checkpoint", count=2
        )
        return job.catch_up().first()[:6]

    one_row_csv = batch((1, 0, 0))
    two_row_csv = batch((1, 0, 0), (2, 0, 0))
    initial_files = {
        "batch_9/_SUCCESS": "",
        "batch_10/part-a.csv": two_row_csv,
        "batch_10/part-b.csv": "a\n1,2",
    }
    assert ingest_files(1, initial_files) == (0, None, None, 0, 0, 0)
    remaining_files = {
        "batch_9/part-a.csv": one_row_csv,
        "batch_10/_SUCCESS": "",
        "batch_2/part-a.csv": two_row_csv,
    }
    assert ingest_files(2, remaining_files | {"batch_2/_SUCCESS": ""}) == (
        2,
        9,
        10,
        2,
        1,
        3,
    )
    assert ingest_files(
        3, {"batch_10/part-c.csv": one_row_csv, "batch_10/_SUCCESS": ""}
    ) == (2, 9, 10, 2, 0, 2)


def test_refresh_panels_returns_all_four_panels_in_one_table(spark, history, tmp_path):
    path = "batch_1/part-0.csv"
    root = history(
        {"batch_9/part-0.csv": batch((9, 9, 9)), path: batch((4, 2, 1), (1, 0, 1))}
    )

    panels = refresh_panels(spark, root, f"{tmp_path}/page", file_count=1).collect()

    assert sorted(
        tuple(value for value in row if value is not None) for row in panels
    ) == [
        ("classes", 1, 0, 1),
        ("classes", 2, 2, 1),
        ("heatmap", 1, 1, 0, 1, 1, True),
        ("heatmap", 2, 1, 2, 1, 1, True),
        ("latest", 1, 1, 0, path, 2, timestamp_at(1), 1, 2, 3, 1, 5),
        ("latest", 2, 1, 2, path, 1, timestamp_at(4), 1, 2, 3, 4, 5),
        ("series", 1, path, 2, timestamp_at(1), 1),
        ("series", 2, path, 1, timestamp_at(4), 4),
    ]
