"""Helpers for reading, streaming and partitioning Parquet tables and CSV exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gaugeflow.schema import TABLE_FIELDS
from gaugeflow.session import get_parallelism
from gaugeflow.sources.storage import HadoopStorage

_MIB = 2**20

# Spark's minimum input split size. Scanning less data than this per core leaves cores idle.
_MIN_SPLIT_BYTES = 4 * _MIB

# Limits each micro-batch to a few waves of tasks while a stream catches up on a backlog.
_BATCH_BYTES_PER_TASK = 256 * _MIB

_SALT_BUCKETS_PER_PARTITION = 8


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single Parquet file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_parquet(location: str) -> bool:
    """Return whether ``location`` has a ``.parquet`` extension."""
    return location.rstrip("/").endswith(".parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set ``spread`` to repartition a small table across all cores before expensive per-row work such
    as scoring. Large tables are not repartitioned.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(TABLE_FIELDS[name]).parquet(path)
    return repartition_if_small(df, path) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table as a stream, processing existing files first and new files as they arrive."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_FIELDS[name], spread)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, spread: bool = False
) -> DataFrame:
    """Stream a Parquet folder or file. ``spread`` applies only to a file, whose size is fixed."""
    reader = file_stream_reader(spark).schema(schema)
    if not HadoopStorage(spark, path).is_file(path):
        return reader.parquet(path)
    # The streaming file source only accepts folders and globs, so express the path as a glob.
    stream_df = reader.parquet(f"{path[:-1]}[{path[-1]}]")
    return repartition_if_small(stream_df, path) if spread else stream_df


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that caps micro-batch size and does not skip old files."""
    batch_bytes = get_parallelism(spark) * _BATCH_BYTES_PER_TASK
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, infer_types: bool = False
) -> DataFrame:
    """Read CSV files with a common header, failing on a mismatch instead of misaligning columns.

    Without a ``schema``, columns are strings unless ``infer_types`` is set (costs an extra pass).
    """
    options = {
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        "inferSchema": infer_types,
    }
    return spark.read.options(**options).csv(path, schema=schema)


def rebalance_for_write(
    df: DataFrame, partition_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Rebalance ``df``, which is unique on ``key_cols``, for a write partitioned by ``partition_col``.

    Salting splits each partition into a few buckets. Spark's rebalance then coalesces small buckets
    and splits large ones, producing evenly sized files.
    """
    salted_df = df.withColumn(
        "_piece", F.pmod(F.xxhash64(*key_cols), F.lit(_SALT_BUCKETS_PER_PARTITION))
    )
    return salted_df.hint("rebalance", partition_col, "_piece").drop("_piece")


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df``, read from ``path``, across all cores if its scan would leave some idle."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    is_small = not HadoopStorage(spark, path).is_larger(
        path, num_cores * _MIN_SPLIT_BYTES
    )
    return df.repartition(num_cores) if is_small else df
