"""Tests for publishing exports to a folder topic and for Kafka I/O through a fake connector."""

import json
import sys
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from gaugeflow.jobs.publish import publish_exports
from gaugeflow.plans.exports import publish_replay_messages
from gaugeflow.schema import EXPORT_HEADER
from gaugeflow.sources.topics import FolderTopic, open_topic
from gaugeflow.streaming.sinks import append_to_table
from tests import brute_force
from tests.helpers import assert_same_rows, write_files
from tests.odd_tables import EXPORTS


def valid_export_lines():
    for path, text in EXPORTS.items():
        header, *lines = brute_force.parse_csv_rows(text) or [[]]
        if set(EXPORT_HEADER) <= set(header) and all(
            len(line) <= len(header) for line in lines
        ):
            for line_no, line in enumerate(lines, 1):
                record = dict(reversed(list(zip(header, line))))
                *values, label = (
                    brute_force.number(record.get(name)) for name in EXPORT_HEADER
                )
                sensors = (float("nan") if value is None else value for value in values)
                yield path, line_no, *sensors, brute_force.to_class(label)


def test_publishes_one_message_per_line_of_valid_export(spark, odd_dir):
    start_time = spark.range(1).select(F.localtimestamp()).first()[0] - timedelta(
        seconds=1
    )

    rows = publish_replay_messages(spark, odd_dir).collect()

    assert_same_rows([(*row[:2], *row[3:-1]) for row in rows], valid_export_lines())
    decoded = [brute_force.decode(row.payload.encode())[:7] for row in rows]
    assert_same_rows(decoded, [row[3:] for row in rows])
    for row in rows:
        assert (
            start_time
            <= brute_force.parse_send_time(row.timestamp_envio)
            <= start_time + timedelta(minutes=5)
        )


def test_publishes_folder_and_reports_rejected_files(spark, tmp_path, caplog):
    source = write_files(tmp_path / "exports", EXPORTS)
    topic = FolderTopic(f"{tmp_path}/topic")

    rejected_df = publish_exports(spark, source, topic.path)

    published = topic.records(spark, "file_path string, line_no bigint").collect()
    assert sorted(published) == sorted(line[:2] for line in valid_export_lines())
    assert sorted(rejected_df.collect()) == [
        ("blank.csv", "empty", None),
        ("empty.csv", "empty", None),
        ("ragged.csv", "ragged", None),
        ("ragged_and_missing.csv", "ragged", None),
        ("wrong_case.csv", "missing_column", "T-TPT"),
    ]
    assert "wrong_case.csv: it lacks the column T-TPT" in caplog.text


def test_strict_mode_publishes_nothing_if_any_file_is_rejected(spark, tmp_path):
    files = {name: EXPORTS[name] for name in ("plain.csv", "wrong_case.csv")}
    source = write_files(tmp_path / "exports", files)
    with pytest.raises(ValueError, match="T-TPT"):
        publish_exports(spark, source, f"{tmp_path}/topic", strict=True)
    assert not (tmp_path / "topic").exists()


def test_sampled_messages_are_appended_at_higher_offsets(spark, tmp_path):
    source = f"{write_files(tmp_path, EXPORTS)}/plain.csv"
    topic = FolderTopic(f"{tmp_path}/topic")

    publish_exports(spark, source, topic.path)
    initial_offsets = set(
        topic.records(spark).select("offset_no", "partition_id").collect()
    )
    publish_exports(spark, source, topic.path, at_random=True, draws=50)
    new_offsets = (
        set(topic.records(spark).select("offset_no", "partition_id").collect())
        - initial_offsets
    )

    assert (len(initial_offsets), len(new_offsets)) == (3, 50)
    assert max(initial_offsets).offset_no < min(new_offsets).offset_no


class FakeKafka(DataSource):
    """Fake data source with the Kafka connector's columns that emits its options as a message."""

    @classmethod
    def name(cls):
        return "kafka_stand_in"

    def schema(self):
        return (
            "key binary, value binary, partition int, offset long, timestamp timestamp"
        )

    def simpleStreamReader(self, schema):
        record = (
            None,
            json.dumps(dict(self.options)).encode(),
            3,
            41,
            datetime(2024, 1, 1),
        )

        class Reader(SimpleDataSourceStreamReader):
            def initialOffset(self):
                return {"sent": 0}

            def read(self, start):
                return iter([record][start["sent"] :]), {"sent": 1}

        return Reader()

    def writer(self, schema, overwrite):
        options = dict(self.options)

        class Writer(DataSourceWriter):
            def write(self, rows):
                for row in rows:
                    captured = [
                        options["kafka.bootstrap.servers"],
                        schema.names,
                        row.value.decode(),
                    ]
                    Path(options["topic"]).write_text(json.dumps(captured))
                return WriterCommitMessage()

        return Writer()


@pytest.fixture
def kafka(spark, monkeypatch):
    monkeypatch.setattr("gaugeflow.sources.topics._KAFKA_FORMAT", FakeKafka.name())
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FakeKafka)
    cloudpickle.unregister_pickle_by_value(sys.modules[__name__])


def test_subscribe_maps_kafka_records_to_messages(spark, kafka, tmp_path):
    stream_df = open_topic("kafka://a:9092,b:9092/wells").subscribe(
        spark, f"{tmp_path}/ck", "latest"
    )
    with append_to_table(
        stream_df, f"{tmp_path}/out", f"{tmp_path}/ck"
    ).running() as query:
        query.processAllAvailable()

    (received,) = spark.read.parquet(f"{tmp_path}/out").collect()
    expected_options = {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "wells",
        "startingoffsets": "latest",
    }
    assert (received.partition_id, received.offset_no) == (3, 41)
    assert expected_options.items() <= json.loads(received.payload).items()


def test_publishes_to_kafka_without_message_key(spark, kafka, tmp_path):
    messages_df = spark.createDataFrame(
        [("a.csv", b"{}")], "file_path string, payload binary"
    )
    open_topic(f"kafka://a:9092/{tmp_path}/sent").publish(messages_df)
    assert json.loads((tmp_path / "sent").read_text()) == ["a:9092", ["value"], "{}"]


def test_kafka_uri_requires_topic():
    with pytest.raises(ValueError, match="topic"):
        open_topic("kafka://a:9092")
