"""Queries on raw CSV exports staged for publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.jobs.exports import diagnose_exports, load_exports
from gaugeflow.jobs.publish import publish_exports
from gaugeflow.operators import replay
from gaugeflow.operators.csv_files import split_files_into_lines
from gaugeflow.operators.messages import parse_messages
from gaugeflow.operators.typed_exports import unpivot_typed_table
from gaugeflow.plans import shared_sql as sql
from gaugeflow.schema import EXPORT_HEADER, SENSORS
from gaugeflow.session import new_run_folder
from gaugeflow.sources.tables import read_table, table_path
from gaugeflow.sources.topics import FolderTopic


def validate_replay_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export for readability, missing columns and incomplete lines before publishing."""
    return replay.validate_exports(
        split_files_into_lines(read_table(spark, data_dir, "replay_files"))
    )


VALIDATE_REPLAY_FILES_SQL = f"""
WITH {sql.csv_files("replay_files")},
gaps AS (
    SELECT file_path, count(*) AS n
    FROM (SELECT *, {sql.SENSOR_CELLS}, {sql.number_cell("classe")} AS classe FROM csv_lines)
    WHERE NOT ({sql.ALL_PRESENT}) OR classe IS NULL OR isnan(classe) GROUP BY ALL),
checked AS (
    SELECT *, CASE WHEN unreadable IS NULL
        THEN [name FOR name IN {list(EXPORT_HEADER)} IF NOT list_contains(header, name)][1]
    END AS first_missing
    FROM csv_files)
SELECT file_path,
    coalesce(unreadable, if(first_missing IS NULL, 'ok', 'missing_column')) AS status,
    first_missing, data_lines, CASE WHEN status = 'ok' THEN coalesce(n, 0) END AS incomplete_lines
FROM checked LEFT JOIN gaps USING (file_path)
"""


def infer_replay_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one type per column across all exports, revealing numeric columns that contain text."""
    return replay.infer_column_types(
        split_files_into_lines(read_table(spark, data_dir, "replay_files"))
    )


INFER_REPLAY_SCHEMA_SQL = rf"""
WITH {sql.csv_files("replay_files")},
names AS (
    SELECT column_name, count(*) AS files
    FROM (SELECT unnest(list_distinct(header)) AS column_name, unreadable FROM csv_files)
    WHERE unreadable IS NULL AND column_name <> '' GROUP BY ALL),
cells AS (
    SELECT column_name, trim(nullif(fields[list_position(header, column_name)], ''), ' ') AS cell
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM csv_lines)),
judged AS (
    SELECT column_name, count(*) AS filled_cells, CASE
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND TRY_CAST(cell AS INTEGER) IS NOT NULL)
            THEN 'int'
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '{sql.NUMBER_PATTERN}')) THEN 'double'
        WHEN bool_and({sql.send_time("cell")} IS NOT NULL) THEN 'timestamp' END AS inferred_type
    FROM cells WHERE cell IS NOT NULL GROUP BY ALL)
SELECT column_name, files, coalesce(filled_cells, 0) AS filled_cells,
    coalesce(inferred_type, 'string') AS inferred_type
FROM names LEFT JOIN judged USING (column_name)
"""


def load_typed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readable exports into one table with inferred types; return its non-null cells."""
    output_path = f"{new_run_folder(spark, 'load')}/table"
    load_exports(spark, table_path(data_dir, "replay_files"), output_path)
    return unpivot_typed_table(spark.read.parquet(output_path))


def diagnose_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fault the deployed model detects in each export and the line where it starts."""
    scored_path = f"{new_run_folder(spark, 'diagnose')}/scored"
    return diagnose_exports(
        spark, table_path(data_dir, "replay_files"), data_dir, scored_path
    )


def publish_replay_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all readings from valid exports to a folder topic and return its messages."""
    payload_text = F.col("payload").cast("string")
    messages = _publish_and_read_back(spark, data_dir, at_random=False)
    return messages.select(
        "file_path", "line_no", payload_text, *SENSORS, "classe_real", "timestamp_envio"
    )


def publish_random_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a simulated feed, sampled with replacement and equal in size to the valid exports."""
    messages = _publish_and_read_back(spark, data_dir, at_random=True)
    return messages.select("draw_no", "file_path", "line_no", *SENSORS, "classe_real")


PUBLISH_RANDOM_FEED_SQL = f"""
WITH {sql.csv_files("replay_files")},
sound AS (
    SELECT file_path, line_no, {sql.SENSOR_CELLS}, {sql.number_cell("classe")} AS classe
    FROM csv_lines WHERE list_has_all(header, {list(EXPORT_HEADER)})),
{sql.sample_cte("sound", "file_path, line_no")}
SELECT draw_no, file_path, line_no,
    {", ".join(f"coalesce({sensor}, 'NaN'::DOUBLE) AS {sensor}" for sensor in SENSORS)},
    {sql.to_class("classe")} AS classe_real
FROM drawn
"""


def _publish_and_read_back(
    spark: SparkSession, data_dir: str, at_random: bool
) -> DataFrame:
    topic = FolderTopic(new_run_folder(spark, "topic"))
    publish_exports(spark, table_path(data_dir, "replay_files"), topic.path, at_random)
    schema = "draw_no bigint, file_path string, line_no bigint, payload binary"
    return parse_messages(topic.records(spark, schema))
