"""Run shuffle-heavy jobs in sequential waves over subsets of the input to limit peak disk usage."""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.session import new_run_folder, temporary_settings
from gaugeflow.sources.storage import HadoopStorage

# Up to this input size, the overhead of an extra wave outweighs the disk space it saves.
_WAVE_BYTES = 48 * 2**20
_TASK_BYTES = 8 * 2**20


def wave_count(text_bytes: int, max_waves: int) -> int:
    """Return the wave count. Each wave rescans the input, so ``max_waves`` keeps cost linear."""
    return max(1, min(max_waves, math.ceil(text_bytes / _WAVE_BYTES)))


def in_waves(
    rows: DataFrame, text_bytes: int, max_waves: int, *keys: Column | str
) -> list[DataFrame]:
    """Split ``rows`` into waves by a hash of ``keys`` and coalesce the filtered partitions."""
    num_waves = wave_count(text_bytes, max_waves)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(2 * num_cores, text_bytes // (num_waves * _TASK_BYTES))
    wave_id = F.pmod(F.xxhash64(*keys), F.lit(num_waves))
    return [
        rows.filter(wave_id == wave).coalesce(num_partitions)
        for wave in range(num_waves)
    ]


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files when a query ends, without waiting for garbage collection."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return temporary_settings(spark, {config_key: "true"})


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in shared storage and delete it when the ``with`` block exits."""
    temp_dir = new_run_folder(spark, "scratch")
    try:
        yield temp_dir
    finally:
        HadoopStorage(spark, temp_dir).remove_own(temp_dir)
