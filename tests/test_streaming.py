"""Streaming tests covering multiple micro-batches, restarts, batch replay and sink failures."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gaugeflow.jobs.score import score_topic
from gaugeflow.model.store import load_model, load_scaling
from gaugeflow.plans import streams
from gaugeflow.sources.tables import stream_table, table_path
from gaugeflow.streaming import compaction, figures, hygiene, scoring
from tests import brute_force
from tests.helpers import (
    HISTORY_HEADER_LINE,
    assert_same_rows,
    timestamp_at,
    timestamp_string_at,
    logged,
    make_message,
    payload,
    read_rows,
    write_part,
)


class StreamHarness:
    """Manage the source, output and checkpoint directories of a streaming query under test."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.output = f"{folder}/output"
        self.checkpoint = f"{folder}/checkpoint"

    def stream(self, table):
        return stream_table(self.spark, str(self.folder), table)

    def deliver(self, table, rows):
        write_part(self.folder, table, rows)

    def lose_last_commit(self):
        """Delete the last commit to simulate a crash between writing and committing a batch."""
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            path.unlink()

    def run_interrupted(self, table, rows, make_job):
        """Run two micro-batches, simulate a crash in the second, then restart with a third."""
        self.deliver(table, rows[0::3])
        self.deliver(table, rows[1::3])
        make_job(self.stream(table), self.output, self.checkpoint).catch_up()
        self.lose_last_commit()
        self.deliver(table, rows[2::3])
        output_df = make_job(
            self.stream(table), self.output, self.checkpoint
        ).catch_up()
        assert Path(self.checkpoint, "commits", "2").exists()
        return output_df

    def score(self, model_path, starting_offsets="earliest", console=False):
        source_path = table_path(str(self.folder), "telemetry_messages")
        paths = (source_path, model_path, self.output, self.checkpoint)
        history_df = score_topic(
            self.spark, *paths, starting_offsets, console
        ).catch_up()
        return sorted(history_df.select("batch_id", "offset_no").collect())


@pytest.fixture
def rig(spark, tmp_path, monkeypatch):
    # A one-byte limit forces each file into its own micro-batch.
    monkeypatch.setattr("gaugeflow.sources.tables._BATCH_BYTES_PER_TASK", 1)
    return StreamHarness(spark, tmp_path)


def make_valid_messages(*offsets):
    return [make_message(offset_no, payload()) for offset_no in offsets]


class TestScoring:
    def test_batch_without_scorable_messages_creates_no_directory(self, rig, odd_dir):
        for messages in (
            make_valid_messages(0),
            [make_message(1, b"made-up junk")],
            make_valid_messages(2),
        ):
            rig.deliver("telemetry_messages", messages)
            history = rig.score(odd_dir)

        assert history == [(0, 0), (2, 2)]
        assert sorted(path.name for path in Path(rig.output).iterdir()) == [
            "batch_0",
            "batch_2",
        ]
        header = (
            next(Path(rig.output).glob("batch_0/part-*.csv"))
            .read_text()
            .splitlines()[0]
        )
        assert header == f"{HISTORY_HEADER_LINE},partition_id,offset_no"

    def test_small_multi_partition_batch_writes_single_file(
        self, rig, odd_dir, monkeypatch
    ):
        monkeypatch.setattr("gaugeflow.sources.tables._BATCH_BYTES_PER_TASK", 2**20)
        for offset_no in range(4):
            rig.deliver("telemetry_messages", make_valid_messages(offset_no))
        assert rig.score(odd_dir) == [(0, offset_no) for offset_no in range(4)]
        assert len(list(Path(rig.output).glob("batch_0/part-*.csv"))) == 1

    def test_restart_overwrites_only_uncommitted_batch(self, rig, odd_dir):
        def get_mtimes(batch_dir):
            return {
                path: path.stat().st_mtime_ns
                for path in Path(rig.output, batch_dir).iterdir()
            }

        for messages in (make_valid_messages(0), make_valid_messages(1, 2)):
            rig.deliver("telemetry_messages", messages)
            rig.score(odd_dir)
        committed = get_mtimes("batch_0")
        uncommitted = get_mtimes("batch_1")
        rig.lose_last_commit()
        rig.deliver("telemetry_messages", make_valid_messages(3))

        assert rig.score(odd_dir) == [(0, 0), (1, 1), (1, 2), (2, 3)]
        assert rig.score(odd_dir) == [(0, 0), (1, 1), (1, 2), (2, 3)]
        assert (
            get_mtimes("batch_0") == committed and get_mtimes("batch_1") != uncommitted
        )

    def test_latest_starting_offsets_skip_backlog_only_on_first_run(self, rig, odd_dir):
        rig.deliver("telemetry_messages", make_valid_messages(0, 1))
        assert rig.score(odd_dir, "latest") == []
        rig.deliver(
            "telemetry_messages",
            [*make_valid_messages(2), make_message(0, payload(), partition_id=5)],
        )
        assert rig.score(odd_dir, "latest") == [(1, 0), (1, 2)]

    def test_console_output_is_not_truncated(self, rig, odd_dir, capsys):
        rig.deliver(
            "telemetry_messages", [make_message(0, payload(timestamp_envio="x" * 80))]
        )
        rig.score(odd_dir, console=True)
        assert "x" * 80 in capsys.readouterr().out

    @pytest.mark.parametrize("sink", ["write_batch", "write_console"])
    def test_failure_in_either_sink_stops_job(self, rig, odd_dir, monkeypatch, sink):
        def fail(*args, **kwargs):
            raise OSError("output is gone")

        rig.deliver("telemetry_messages", make_valid_messages(0))
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="gone"
        ):
            patch.setattr(scoring, sink, fail)
            rig.score(odd_dir, console=True)
        assert rig.score(odd_dir) == [(0, 0)]

    def test_resumed_stream_scores_each_message_exactly_once(self, spark, odd_dir):
        model = read_rows(odd_dir, "model_scaler"), read_rows(odd_dir, "model_trees")
        expected = []
        for row in read_rows(odd_dir, "telemetry_messages"):
            *features, true_class = brute_force.decode(row["payload"])[:6]
            if brute_force.is_scorable(features):
                prediction = float(brute_force.predict(features, *model))
                expected.append(
                    (row["partition_id"], row["offset_no"], prediction, true_class)
                )

        rows = streams.resume_scoring_stream(spark, odd_dir).collect()

        assert_same_rows([row[:4] for row in rows], expected)
        run1_batches, run2_batches = (
            [row.batch_id for row in rows if row.run_no == n] for n in (1, 2)
        )
        assert max(run1_batches) < min(run2_batches)


@pytest.mark.parametrize(
    ("make_job", "in_one_go"),
    [
        (figures.running_confusion, streams.stream_confusion_upsert),
        (figures.latest_by_class, streams.stream_latest_by_class),
        (figures.sliding_accuracy, streams.stream_sliding_accuracy),
        (figures.fault_bursts, streams.stream_fault_bursts),
    ],
)
def test_restarted_prediction_stream_matches_uninterrupted_run(
    rig, odd_dir, make_job, in_one_go
):
    output_df = rig.run_interrupted(
        "prediction_log", read_rows(odd_dir, "prediction_log"), make_job
    )
    assert_same_rows(output_df.collect(), in_one_go(rig.spark, odd_dir).collect())


@pytest.mark.parametrize(
    ("make_job", "load", "in_one_go"),
    [
        (figures.running_kpis, load_model, streams.stream_running_kpis),
        (figures.class_windows, load_model, streams.stream_class_windows),
        (hygiene.range_alerts, load_scaling, streams.stream_range_alerts),
    ],
)
def test_restarted_message_stream_matches_uninterrupted_run(
    rig, odd_dir, make_job, load, in_one_go
):
    output_df = rig.run_interrupted(
        "telemetry_messages",
        read_rows(odd_dir, "telemetry_messages"),
        lambda stream_df, *paths: make_job(stream_df, load(rig.spark, odd_dir), *paths),
    )
    assert_same_rows(output_df.collect(), in_one_go(rig.spark, odd_dir).collect())


def test_late_event_merges_two_published_bursts(rig):
    def process_events(*seconds):
        rig.deliver(
            "prediction_log",
            [logged(s, 3.0, s % 2 + 3, timestamp_string_at(s)) for s in seconds],
        )
        job = figures.fault_bursts(
            rig.stream("prediction_log"), rig.output, rig.checkpoint
        )
        return sorted(job.catch_up().collect())

    assert process_events(480, 540, 541, 661, 662, 662, 900, 901) == [
        (3, timestamp_at(480), timestamp_at(541), 3, 2),
        (3, timestamp_at(661), timestamp_at(662), 3, 2),
    ]
    rig.lose_last_commit()
    assert process_events(601) == [(3, timestamp_at(480), timestamp_at(662), 7, 4)]


def test_micro_batch_writes_only_changed_bursts(spark, rig):
    initial_seconds = [
        600 * burst + second for burst in range(40) for second in (0, 1, 2)
    ]
    for seconds in (initial_seconds, [590, 6010, 6011]):
        rig.deliver(
            "prediction_log",
            [logged(s, 3.0, 3, timestamp_string_at(s)) for s in seconds],
        )
        job = figures.fault_bursts(
            rig.stream("prediction_log"), rig.output, rig.checkpoint
        )
        assert job.catch_up().count() == 40

    changes_df = spark.read.parquet(f"{rig.output}/changes_1").select(
        "started_at", "events"
    )
    assert sorted(changes_df.collect()) == [
        (timestamp_at(590), 4),
        (timestamp_at(600), 0),
        (timestamp_at(6000), 5),
    ]


def test_deduplicates_across_batches_and_restarts(rig, odd_dir):
    rows = read_rows(odd_dir, "telemetry_messages")
    rows += [
        make_message(i, payload() + b" " * (i == 0), 77 + i % 2) for i in range(200)
    ]
    payload_by_key = {
        (row["partition_id"], row["offset_no"]): row["payload"] for row in rows
    }
    distinct_payloads = set(payload_by_key.values())
    scorable = [
        body
        for body in distinct_payloads
        if brute_force.is_scorable(brute_force.decode(body)[:5])
    ]

    deduplicated = rig.run_interrupted(
        "telemetry_messages", rows, hygiene.drop_resent
    ).collect()

    assert "RocksDB" in Path(rig.checkpoint, "offsets", "2").read_text()
    assert sorted(payload_by_key[row[:2]] for row in deduplicated) == sorted(scorable)
    for row in deduplicated:
        assert (*row[3:], row.timestamp_envio) == brute_force.decode(
            payload_by_key[row[:2]]
        )[:7]


def test_quarantine_routes_each_message_to_exactly_one_output_after_restart(
    spark, rig, odd_dir
):
    rows = read_rows(odd_dir, "telemetry_messages")

    rejected_df = rig.run_interrupted("telemetry_messages", rows, hygiene.quarantine)

    valid_rows = [
        row
        for row in rows
        if brute_force.is_scorable(brute_force.decode(row["payload"])[:5])
    ]
    assert_same_rows(
        rejected_df.select(*rows[0]).collect(),
        [row.values() for row in rows if row not in valid_rows],
    )
    assert_same_rows(
        spark.read.parquet(f"{rig.output}/accepted")
        .select("partition_id", "offset_no")
        .collect(),
        [(row["partition_id"], row["offset_no"]) for row in valid_rows],
    )


def test_streaming_compaction_processes_each_file_exactly_once(rig):
    def compact(contents):
        rig.deliver(
            "history_files",
            [dict(file_path=p, file_text=t) for p, t in contents.items()],
        )
        files_df = rig.stream("history_files")
        compacted_df = compaction.compact_files(
            files_df, rig.output, rig.checkpoint
        ).catch_up()
        return sorted(
            compacted_df.groupBy("file_path", "sent_day").agg(F.count("*")).collect()
        )

    first_counts = compact(
        {
            "batch_0/part-0.csv": f"{HISTORY_HEADER_LINE}\n{timestamp_string_at(0)},1\n{timestamp_string_at(0)},1\n"
        }
    )
    rig.lose_last_commit()
    second_counts = compact(
        {"batch_1/part-0.csv": "prediction\n1.0\n", "batch_1/part-1.csv": "a\n1,2"}
    )

    assert first_counts == [("batch_0/part-0.csv", "2024-03-10", 2)]
    assert second_counts == [*first_counts, ("batch_1/part-0.csv", "unknown", 1)]
