"""End-to-end CLI tests that run jobs in sequence against real directories."""

import pytest

from gaugeflow import cli
from gaugeflow.schema import EXPORT_HEADER
from tests.helpers import EXPORT_HEADER_LINE, write_files


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Provide a CLI runner that expands ``./`` to ``tmp_path`` and returns captured stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command):
        cli.main([arg.replace("./", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_pipeline_end_to_end(spark, run, tmp_path, empty_dir):
    lines = [f"{i % 2},{i % 2},{i % 2},4,5,{i % 2 * 3}" for i in range(60)]
    write_files(tmp_path, {"wells.csv": "\n".join([EXPORT_HEADER_LINE, *lines])})

    def count_rows(table_name):
        return spark.read.parquet(f"{tmp_path}/{table_name}").count()

    assert "weighted_f1" in run("train ./wells.csv ./model --trees 3 --max-depth 2")
    run("promote ./model ./serving")
    run("publish ./wells.csv --topic ./topic --draws 90")
    score_command = "score ./serving ./history ./progress --topic ./topic --starting earliest --catch-up"
    assert "Batch: 0" in run(score_command)
    assert "100.0%" in run("monitor ./history ./page")
    run("compact ./history ./compacted ./compaction --catch-up")
    run("backfill ./topic ./serving ./scores")
    assert "inserted" in run(
        f"merge {empty_dir}/prediction_log.parquet ./history ./archive"
    )
    assert "false" in run(
        "retrain ./wells.csv ./topic ./serving --trees 3 --max-depth 2"
    )
    assert "scored" in run("diagnose ./wells.csv ./serving ./diagnosed")
    run("load ./wells.csv ./loaded")

    assert count_rows("diagnosed") == count_rows("loaded") == 60
    assert (
        count_rows("compacted") == count_rows("scores") == count_rows("archive") == 90
    )


def test_saves_named_query_result(spark, run, tmp_path, odd_dir):
    run(f"query {odd_dir} recent_predictions --save ./recent")
    assert spark.read.parquet(f"{tmp_path}/recent").count() == 50


def test_long_report_saves_and_logs_all_rejected_files(spark, run, tmp_path, caplog):
    missing_columns = {f"{i}.csv": EXPORT_HEADER[i % 6] for i in range(25)}
    write_files(
        tmp_path / "exports",
        {
            p: EXPORT_HEADER_LINE.replace(name, "x")
            for p, name in missing_columns.items()
        },
    )

    stdout = run("publish ./exports --topic ./topic --save ./refused")

    assert "25 rows in all" in stdout
    rejected_df = spark.read.parquet(f"{tmp_path}/refused").select(
        "file_path", "first_missing"
    )
    assert dict(rejected_df.collect()) == missing_columns
    assert all(
        f" {p}: it lacks the column {name}" in caplog.text
        for p, name in missing_columns.items()
    )


def test_follow_feed_and_follow_archive_write_output(spark, run, tmp_path, odd_dir):
    topic_args = f"--topic {odd_dir}/telemetry_messages.parquet --starting earliest"
    run(f"follow-feed {odd_dir} ./alerts ./a --table alerts {topic_args} --catch-up")
    run(
        f"follow-archive {odd_dir}/prediction_log.parquet ./latest ./b --table latest --catch-up"
    )
    assert spark.read.parquet(f"{tmp_path}/alerts").count() > 0
    assert spark.read.parquet(f"{tmp_path}/latest/snapshot_0").count() > 0
