"""Publish readings from CSV exports as JSON messages."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.operators import replay
from gaugeflow.operators.messages import encode_messages, with_send_time
from gaugeflow.operators.sampling import sample_readings
from gaugeflow.session import checkpoint_dataframe
from gaugeflow.sources.files import read_lines
from gaugeflow.sources.topics import open_topic

log = logging.getLogger(__name__)


def publish_exports(
    spark: SparkSession,
    source: str,
    destination: str,
    at_random: bool = False,
    draws: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish all readings from the valid exports in ``source`` and return the rejected files.

    ``at_random`` samples ``draws`` readings with replacement, defaulting to the number of readings.
    With ``strict``, any rejected file raises ``ValueError`` before anything is published.
    """
    lines_df = read_lines(spark, source)
    rejected_df = checkpoint_dataframe(replay.find_rejected_exports(lines_df))
    for path, status, missing_column in rejected_df.orderBy(
        "file_path"
    ).toLocalIterator():
        reason = (
            f"it lacks the column {missing_column}"
            if missing_column
            else f"it is {status}"
        )
        if strict:
            raise ValueError(f"Cannot publish {path}: {reason}")
        log.warning("Not publishing %s: %s", path, reason)

    readings_df = replay.parse_accepted_readings(lines_df)
    if at_random:
        readings_df = sample_readings(readings_df, draws, key=["file_path", "line_no"])
    open_topic(destination).publish(encode_messages(with_send_time(readings_df)))
    return rejected_df
