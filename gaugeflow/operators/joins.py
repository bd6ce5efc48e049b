"""Join a large, possibly skewed table to a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.operators.sketches import find_frequent_items
from gaugeflow.session import checkpoint_dataframe, get_parallelism

# Lookup rows have only a few numeric columns, so this limits a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

_HOT_KEY_FRACTION = 0.001


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Perform a skew-aware inner, left, semi or anti join against a lookup table.

    ``lookup`` is counted eagerly. If it has at most ``broadcast_rows`` rows, it is broadcast to
    avoid shuffling ``rows``. Otherwise both sides are shuffled, and each join key that accounts for
    over 0.1% of ``rows`` is salted to spread it across tasks.
    """
    on = list(on)
    lookup = checkpoint_dataframe(lookup)
    if lookup.count() <= broadcast_rows:
        return rows.join(F.broadcast(lookup), on, how)

    key_hash = F.xxhash64(*on)
    frequent_keys = find_frequent_items(
        rows.select(key_hash.alias("key")), [], "key", _HOT_KEY_FRACTION
    )
    hot_keys = [row.key for row in frequent_keys.collect()]
    num_salts = F.when(
        key_hash.isin(hot_keys), get_parallelism(rows.sparkSession)
    ).otherwise(1)
    salted = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
