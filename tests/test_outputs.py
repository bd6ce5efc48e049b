"""Tests that reruns overwrite only the intended output and never delete an earlier run's data."""

from math import inf, nan
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.types import StructType

from gaugeflow.jobs import compact
from gaugeflow.jobs.archive import merge_history, restore_history
from gaugeflow.jobs.compact import compact_history
from gaugeflow.jobs.monitor import monitor_history
from gaugeflow.jobs.score import backfill_scores, score_topic
from gaugeflow.schema import MESSAGE_FIELDS
from gaugeflow.sources import replacing, storage
from gaugeflow.sources.batch_folders import read_batches, write_batch, write_batches
from gaugeflow.sources.tables import table_path
from gaugeflow.sources.versions import KeyedTable
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    timestamp_string_at,
    logged,
    make_message,
    payload,
    write_files,
)

SECONDS_PER_DAY = 86_400


def list_visible_names(folder):
    return sorted(path.name for path in Path(folder).iterdir() if path.name[0] != ".")


def inject_failure_after_moves(patch, storage_class, move_count):
    real_move = storage_class.move
    remaining_moves = iter(range(move_count))

    def move_or_fail(*args):
        if next(remaining_moves, None) is None:
            raise OSError("stopped")
        real_move(*args)

    patch.setattr(storage_class, "move", move_or_fail)


def test_arrow_storage_can_open_only_supported_filesystems(tmp_path):
    assert storage.ArrowStorage.can_open(f"file:{tmp_path}/not yet")
    assert not storage.ArrowStorage.can_open("unheard-of://host/folder")


def test_batch_folder_round_trips_edge_case_strings_and_numbers(spark, tmp_path):
    # Synthetic timestamp strings that exercise CSV writer edge cases.
    strings = [" a ", '"', 'a,"b"', "#x", "\\", '\\"', "é\t", "null", "x" * 70_000]
    strings += ["a\nb", "a\r\nb", "a\r", "\n", "\r", " ", "\0a", "a\0", "\ufeffa", '""']
    numbers = [nan, inf, -inf, None, 5e-324, 0.1 + 0.2, 1.7976931348623157e308]
    rows = [(text, 1.0) for text in strings] + [(None, number) for number in numbers]
    schema = "timestamp_envio string, p_tpt double, offset_no bigint"
    rows = [(*row, offset) for offset, row in enumerate(rows)]

    write_batch(spark.createDataFrame([*rows, ("", 2.0, -1)], schema), 3, str(tmp_path))

    actual = read_batches(spark, str(tmp_path), schema).orderBy("offset_no").collect()
    expected = [(3, None, 2.0, -1), *((3, *row) for row in rows)]
    assert repr([tuple(row) for row in actual]) == repr(expected)


def test_rewriting_batches_overwrites_only_their_folders(
    spark, tmp_path, either_storage
):
    root = f"{tmp_path}/the history"
    schema = "batch_id bigint, log_id bigint"

    write_batches(
        spark.createDataFrame([(-1, 1), (2, 2), (2, 3), (10, 4)], schema), root
    )
    batches_written = write_batches(
        spark.createDataFrame([(2, 5), (11, 6), (11, 6)], schema), root
    )

    actual = read_batches(spark, root, "log_id bigint").collect()
    assert batches_written == 2
    assert sorted(actual) == [(-1, 1), (2, 5), (10, 4), (11, 6), (11, 6)]
    assert list_visible_names(root) == [
        "_replaced",
        "batch_-1",
        "batch_10",
        "batch_11",
        "batch_2",
    ]
    assert len(list(Path(root).glob("batch_*/_SUCCESS"))) == 4
    backup_df = read_batches(spark, f"{root}/_replaced/*", "log_id bigint")
    assert sorted(backup_df.collect()) == [(2, 2), (2, 3)]


@pytest.mark.parametrize("moves_before_loss", range(1, 4))
def test_recovers_interrupted_folder_replacement(
    spark, tmp_path, monkeypatch, moves_before_loss
):
    def write(text):
        df = spark.createDataFrame([(1, text)], "id int, text string").coalesce(1)
        replacing.replace_folders(df, str(tmp_path), "id", "batch_", "text")

    def read_part_files():
        return sorted(path.read_text() for path in tmp_path.glob("batch_1/part-*"))

    monkeypatch.setattr(storage.ArrowStorage, "can_open", lambda uri: False)
    write("old")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_failure_after_moves(patch, storage.HadoopStorage, moves_before_loss)
        write("new")
    assert (
        read_part_files() == ["old\n"] or not (tmp_path / "batch_1/_SUCCESS").exists()
    )
    for _ in range(2):
        replacing.recover_folder_replacement(spark, str(tmp_path), "batch_")
        assert (
            read_part_files() == ["new\n"] and (tmp_path / "batch_1/_SUCCESS").exists()
        )


def test_file_moves_for_one_folder_are_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    real_move = replacing._move
    marker_dir = f"file:{tmp_path}"

    def move_and_record_task(fs, folder, source, target):
        if source:
            fs.write_text(f"{marker_dir}/task-{TaskContext.get().partitionId()}", "")
        return real_move(fs, folder, source, target)

    monkeypatch.setattr(replacing, "_move", move_and_record_task)
    df = spark.range(40, numPartitions=20).selectExpr("id", "7 AS batch")
    assert (
        replacing.replace_folders(df, f"{tmp_path}/out", "batch", "batch_", "parquet")
        == 1
    )
    assert len(list(tmp_path.glob("task-*"))) > 1
    assert spark.read.parquet(f"{tmp_path}/out/batch_7").count() == 40


def test_backfill_overwrites_only_affected_day_partitions(spark, odd_dir, tmp_path):
    def backfill(*offsets_and_days):
        rows = [
            make_message(
                offset, payload(), appended_at=timestamp_at(day * SECONDS_PER_DAY)
            )
            for offset, day in offsets_and_days
        ]
        scores_df = backfill_scores(
            spark.createDataFrame(rows, MESSAGE_FIELDS), odd_dir, str(tmp_path)
        )
        return sorted(
            (row.offset_no, row.arrival_day.day) for row in scores_df.collect()
        )

    assert backfill((0, 0), (1, 1)) == [(0, 10), (1, 11)]
    assert backfill((1, 1), (2, 1), (3, 2)) == [(0, 10), (1, 11), (2, 11), (3, 12)]


@pytest.mark.parametrize("moves_before_stop", [0, 1, 2])
def test_in_place_merge_is_idempotent_after_failure(
    spark, odd_dir, tmp_path, monkeypatch, moves_before_stop
):
    history = table_path(odd_dir, "history_files")
    archive = f"{tmp_path}/archive"
    merge_history(
        spark, table_path(odd_dir, "prediction_log"), history, f"{tmp_path}/once"
    )
    merged_once = spark.read.parquet(f"{tmp_path}/once").collect()
    spark.read.parquet(f"{tmp_path}/once").drop("batch_range").write.parquet(archive)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_failure_after_moves(patch, storage.HadoopStorage, moves_before_stop)
        merge_history(spark, archive, history, archive)

    report = merge_history(spark, archive, history, archive).collect()

    assert_same_rows(spark.read.parquet(archive).collect(), merged_once)
    assert {row.outcome for row in report} == {"kept", "replaced"}
    assert all(row.events == row.events_before for row in report)


def make_completed_batch(batch_id, part_name, *seconds):
    lines = "".join(f"{timestamp_string_at(second)},3.0\n" for second in seconds)
    files = {
        f"part-{part_name}.csv": f"timestamp_envio,prediction\n{lines}",
        "_SUCCESS": "",
    }
    return {f"batch_{batch_id}/{file_name}": text for file_name, text in files.items()}


@pytest.mark.parametrize(
    "moves_before_stop", [None, 2], ids=["undisturbed", "stopped mid-swap"]
)
def test_in_place_merge_rewrites_only_changed_partitions_without_data_loss(
    spark, tables, tmp_path, monkeypatch, moves_before_stop
):
    log_rows = [
        logged(i, batch_id=batch_id) for i, batch_id in enumerate([1, 2, 5000, 5001])
    ]
    archive = table_path(tables(prediction_log=log_rows), "prediction_log")
    history = write_files(tmp_path / "history", make_completed_batch(2, "a", 0, 1))
    merge_history(spark, archive, history, archive)
    original_files = list_visible_names(f"{archive}/batch_range=0")

    write_files(tmp_path / "history", make_completed_batch(5000, "a", 0, 1, 2))
    if moves_before_stop:
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(storage.ArrowStorage, "can_open", lambda uri: False)
            inject_failure_after_moves(patch, storage.HadoopStorage, moves_before_stop)
            merge_history(spark, archive, history, archive)
    merge_history(spark, archive, history, archive)

    assert list_visible_names(f"{archive}/batch_range=0") == original_files
    restored = restore_history(
        spark.read.parquet(archive), f"{tmp_path}/restored"
    ).collect()
    assert sorted(row.batch_id for row in restored) == [1, 2, 2, 5000, 5000, 5000, 5001]
    log_ids = {row.log_id for row in restored}
    assert len(log_ids) == 7 and {0, 3} <= log_ids


@pytest.mark.parametrize(
    "is_stopped", [False, True], ids=["undisturbed", "stopped once"]
)
def test_compaction_stores_completed_batches_exactly_once(
    spark, tmp_path, monkeypatch, is_stopped
):
    history = tmp_path / "the history"
    table = f"{tmp_path}/table"
    real_store = compact._store
    paths = str(history), table, f"{tmp_path}/ledger"

    def store_then_fail(*args):
        real_store(*args)
        raise OSError("stopped")

    def write_and_compact(files):
        write_files(history, files)
        if is_stopped:
            with monkeypatch.context() as patch, pytest.raises(
                OSError, match="stopped"
            ):
                patch.setattr(compact, "_store", store_then_fail)
                compact_history(spark, *paths)
        compact_history(spark, *paths)
        return sorted(
            spark.read.parquet(table).selectExpr("file_path", "day(sent_day)").collect()
        )

    initial_files = make_completed_batch(0, "a", 0) | make_completed_batch(
        1, "a", 0, SECONDS_PER_DAY
    )
    assert write_and_compact(
        initial_files | {"batch_2/part-a.csv": "prediction\n1.0\n"}
    ) == [
        ("batch_0/part-a.csv", 10),
        ("batch_1/part-a.csv", 10),
        ("batch_1/part-a.csv", 11),
    ]
    storage.HadoopStorage(spark, str(history)).set_aside(f"{history}/batch_1")
    assert write_and_compact(make_completed_batch(1, "b", 0, 2 * SECONDS_PER_DAY)) == [
        ("batch_0/part-a.csv", 10),
        ("batch_1/part-b.csv", 10),
        ("batch_1/part-b.csv", 12),
    ]
    assert compact_history(spark, *paths) == 0


def test_malformed_timestamps_do_not_affect_history_row_counts(spark, tables, tmp_path):
    # Synthetic timestamp strings that, unescaped, would add a line, extra fields or a fake prediction.
    timestamp_strings = [
        "a\nb",
        "a\n" + "," * 12,
        "a\r\n2030-01-01 00:00:00,1,2,3,4,5,7.0,7\n",
        "escaped:%0A",
    ]
    timestamp_strings += [timestamp_string_at(0)] * 97
    messages = [
        make_message(i, payload(timestamp_envio=text))
        for i, text in enumerate(timestamp_strings)
    ]
    data_dir = tables(telemetry_messages=messages)
    history = f"{tmp_path}/history"
    topic = table_path(data_dir, "telemetry_messages")
    archive = table_path(data_dir, "prediction_log")

    scored_df = score_topic(
        spark, topic, data_dir, history, f"{tmp_path}/cp", "earliest"
    ).catch_up()
    merge_history(spark, archive, history, f"{tmp_path}/merged")
    compact_history(spark, history, f"{tmp_path}/compact", f"{tmp_path}/ledger")

    assert monitor_history(spark, history, f"{tmp_path}/page").first().events == 101
    compacted_df = spark.read.parquet(f"{tmp_path}/compact")
    assert dict(compacted_df.groupBy("sent_at").count().collect()) == {
        None: 4,
        timestamp_at(0): 97,
    }
    for df in (scored_df, spark.read.parquet(f"{tmp_path}/merged")):
        assert sorted(row.timestamp_envio for row in df.collect()) == sorted(
            timestamp_strings
        )


class TestKeyedTable:
    @pytest.fixture
    def open_table(self, spark, tmp_path):
        schema = StructType.fromDDL("key int, value int")
        return lambda interval: KeyedTable(
            spark, str(tmp_path), ["key"], schema, snapshot_every=interval
        )

    @staticmethod
    def upsert(spark, table, batch_id):
        updates_df = spark.createDataFrame(
            [(0, batch_id), (batch_id + 1, None)], "key int, value int"
        )
        table.upsert(updates_df, batch_id)

    def test_merges_changes_and_prunes_old_versions(self, spark, open_table, tmp_path):
        table = open_table(2)
        for batch_id in range(6):
            self.upsert(spark, table, batch_id)
            inserted = dict.fromkeys(range(1, batch_id + 2))
            stored_df = KeyedTable(spark, str(tmp_path), ["key"]).read()
            assert dict(stored_df.collect()) == {0: batch_id, **inserted}
        assert list_visible_names(tmp_path) == [
            "changes_3",
            "changes_5",
            "snapshot_2",
            "snapshot_4",
        ]

    def test_retains_versions_from_earlier_runs(self, spark, open_table, tmp_path):
        self.upsert(spark, open_table(1), 0)
        reopened_table = open_table(1)
        for batch_id in (1, 2, 3):
            self.upsert(spark, reopened_table, batch_id)
        assert list_visible_names(tmp_path) == [
            "snapshot_0",
            "snapshot_2",
            "snapshot_3",
        ]

    def test_uncommitted_version_is_ignored_and_rewritten(
        self, spark, open_table, tmp_path
    ):
        self.upsert(spark, open_table(1), 0)
        write_files(tmp_path, {"snapshot_1/part-0.parquet": "made-up stump of a file"})
        assert dict(open_table(1).read().collect())[0] == 0
        self.upsert(spark, open_table(1), 1)
        assert dict(open_table(1).read().collect())[0] == 1

    def test_rejects_upsert_after_checkpoint_loss(self, spark, open_table):
        self.upsert(spark, open_table(1), 5)
        with pytest.raises(RuntimeError, match="checkpoint"):
            self.upsert(spark, open_table(1), 0)
