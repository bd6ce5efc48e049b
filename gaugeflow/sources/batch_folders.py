"""Prediction history storage: one ``batch_<id>`` directory of CSV files per micro-batch.

Each prediction occupies exactly one line. The producer's raw timestamp string may contain line
breaks, so it is escaped on write and unescaped on read.
"""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gaugeflow.functions.csv_text import from_one_line, on_one_line
from gaugeflow.schema import SENSOR_OF_TAG, TAG_OF_SENSOR
from gaugeflow.session import get_parallelism, create_small_dataframe
from gaugeflow.sources.replacing import replace_folders
from gaugeflow.sources.storage import (
    SUCCESS_MARKER_OPTIONS,
    HadoopStorage,
    limit_listing_parallelism,
)
from gaugeflow.sources.versions import VersionStore

# Preserve whitespace, escape quotes by doubling them, and write empty strings the same as nulls.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 1_000_000,
}

_READ_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}


def write_batch(predictions_df: DataFrame, batch_id: int, root: str) -> None:
    """Write one micro-batch to its directory, replacing the output of any earlier attempt."""
    batch_dir = f"{root}/batch_{batch_id}"
    HadoopStorage(predictions_df.sparkSession, root).set_aside(batch_dir)
    _format_for_csv(predictions_df).write.options(
        **_WRITE_OPTIONS, **SUCCESS_MARKER_OPTIONS
    ).csv(batch_dir)


def write_batches(predictions_df: DataFrame, root: str) -> int:
    """Write one directory per ``batch_id`` in a single job and return the number of batches.

    Range partitioning keeps a small batch in one file and splits a large one across tasks.
    """
    secondary_keys = (F.spark_partition_id(), F.xxhash64(*predictions_df.columns))
    partitioned_df = (
        predictions_df.withColumn("_piece", F.struct(*secondary_keys))
        .repartitionByRange(
            get_parallelism(predictions_df.sparkSession), "batch_id", "_piece"
        )
        .drop("_piece")
        .transform(_format_for_csv)
    )
    return replace_folders(
        partitioned_df, root, "batch_id", "batch_", "csv", **_WRITE_OPTIONS
    )


def get_last_batch_id(spark: SparkSession, root: str) -> int:
    """Return the highest committed batch ID, or -1 if there is none."""
    return VersionStore(spark, root, "batch").newest(default=-1)


def read_batches(spark: SparkSession, root: str, fields: str) -> DataFrame:
    """Read batches that were all written with the DDL schema ``fields``, adding ``batch_id``.

    This is the fast path for a history with one known schema and no concurrent writers. For a live
    or possibly malformed history, see ``operators.history``. Returns an empty DataFrame if the
    history does not exist.
    """
    schema = StructType(
        [
            StructField(TAG_OF_SENSOR.get(field.name, field.name), field.dataType)
            for field in StructType.fromDDL(fields)
        ]
    )
    try:
        with limit_listing_parallelism(spark):
            reader = spark.read.schema(schema).options(**_READ_OPTIONS)
            df = reader.csv(f"{root}/batch_*[0-9]", pathGlobFilter="part-*.csv")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_small_dataframe(spark, [], f"batch_id bigint, {fields}")
    raw_batch_id = F.regexp_extract("_metadata.file_path", r"/batch_(-?\d+)/[^/]*$", 1)
    df = df.select(raw_batch_id.try_cast("bigint").alias("batch_id"), "*")
    df = df.filter(F.col("batch_id").isNotNull()).withColumnsRenamed(SENSOR_OF_TAG)
    return _convert_send_time(df, from_one_line)


def _format_for_csv(predictions_df: DataFrame) -> DataFrame:
    return _convert_send_time(predictions_df, on_one_line).withColumnsRenamed(
        TAG_OF_SENSOR
    )


def _convert_send_time(df: DataFrame, convert: Callable[[Column], Column]) -> DataFrame:
    timestamp_cols = [name for name in df.columns if name == "timestamp_envio"]
    return df.withColumns({name: convert(F.col(name)) for name in timestamp_cols})
