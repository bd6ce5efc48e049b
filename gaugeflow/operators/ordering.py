"""Order-dependent operations that avoid putting a whole table or key in one window partition."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.operators.joins import MAX_BROADCAST_ROWS
from gaugeflow.session import checkpoint_dataframe

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33

_TRAILING_BLOCK_ROWS = 4096


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as ``output_col``. Tied rows get consecutive numbers.

    Rows are range-partitioned, numbered within each partition, and offset by the sizes of the
    preceding partitions. The input partition ID is the last range key, to avoid skew when many rows
    tie. Range bounds are sampled, so the numbered rows are checkpointed before being counted.
    """
    numbered = checkpoint_dataframe(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(*df.columns, F.monotonically_increasing_id().alias("_row_id"))
    )
    partition_id = F.shiftright("_row_id", _ROW_BITS).cast("int")
    # Collects only one row per range partition.
    size_by_id = dict(numbered.groupBy(partition_id).count().collect())
    sizes = [size_by_id.get(index, 0) for index in range(max(size_by_id, default=0))]
    offset = F.lit(np.cumsum([1, *sizes], dtype=np.int64))[partition_id]
    row_in_partition = F.col("_row_id").bitwiseAND(2**_ROW_BITS - 1)
    return numbered.withColumn(output_col, offset + row_in_partition).drop("_row_id")


def with_preceding_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    ordinal_col: str,
    value_col: str,
    agg_func: Callable[[str], Column],
    output_col: str,
    block_bits: int = 13,
    small_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add the ``F.sum`` or ``F.max`` of ``value_col`` over the preceding rows in each group.

    ``output_col`` is null if there are no preceding rows. Rows are ordered by ``ordinal_col``, an
    integer that is unique within its group; neither it nor the ``group_by`` columns may be null.
    ``df`` is checkpointed because it is read twice, so pass only the columns you need.

    A window partitioned only by group would send a hot key to a single task. Instead, each window
    covers a block of at most ``2**block_bits`` consecutive ordinals, and the prefix aggregate for
    each block is computed recursively from the block totals. Once there are at most ``small_rows``
    totals, their prefix aggregates are computed directly and broadcast.
    """

    def aggregate_preceding(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*group_by, *partition_cols).orderBy(order_col)
        return agg_func(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def compute_prefixes(
        level_df: DataFrame, order_col: str, bits_left: int
    ) -> DataFrame:
        block_col = f"_block_{bits_left}"
        blocked = level_df.withColumn(block_col, F.shiftright(order_col, block_bits))
        totals = checkpoint_dataframe(
            blocked.groupBy(*group_by, block_col).agg(
                agg_func(value_col).alias(value_col)
            )
        )
        can_broadcast = totals.count() <= small_rows
        if can_broadcast or bits_left <= 2 * block_bits:
            prefixes = totals.withColumn(output_col, aggregate_preceding(block_col))
        else:
            prefixes = compute_prefixes(totals, block_col, bits_left - block_bits)
        prefixes = prefixes.select(
            *group_by, block_col, F.col(output_col).alias("_carry")
        )

        in_block = F.col(output_col)
        prefix = F.col("_carry")
        combined = {F.sum: in_block + prefix, F.max: F.greatest(in_block, prefix)}[
            agg_func
        ]
        return (
            blocked.withColumn(output_col, aggregate_preceding(order_col, block_col))
            .join(
                prefixes.hint("broadcast" if can_broadcast else "merge"),
                [*group_by, block_col],
            )
            .select(
                *level_df.columns,
                F.coalesce(combined, in_block, prefix).alias(output_col),
            )
        )

    return compute_prefixes(checkpoint_dataframe(df), ordinal_col, bits_left=64)


def with_rolling_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    window_size: int,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add ``aggregates`` over each row and the ``window_size - 1`` rows before it in ``order_by``.

    Rows are numbered and split into blocks. The last rows of each block are replicated into the
    next, so that windows can span block boundaries.
    """
    block_size = max(_TRAILING_BLOCK_ROWS, window_size)
    primary_block = F.floor(F.col("_place") / block_size)
    last_block = F.floor((F.col("_place") + window_size - 1) / block_size)
    window = (
        Window.partitionBy("_block").orderBy("_place").rowsBetween(1 - window_size, 0)
    )
    return (
        with_row_number(df, order_by, "_place")
        .withColumn("_block", F.explode(F.sequence(primary_block, last_block)))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(F.col("_block") == primary_block)
        .drop("_place", "_block")
    )


def get_last_rows(df: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Return the last ``count`` rows in ascending order (nulls first), with a 1-based ``seq_no``.

    Each task keeps only its own top ``count`` rows, which avoids a full sort.
    """
    other_cols = [column for column in df.columns if column not in order_by]
    last_rows = df.orderBy(*map(F.desc_nulls_last, order_by)).limit(count)
    return (
        last_rows.agg(
            F.sort_array(F.collect_list(F.struct(*order_by, *other_cols))).alias("kept")
        )
        .select(F.posexplode("kept"))
        .select((F.col("pos") + 1).alias("seq_no"), "col.*")
        .select("seq_no", *df.columns)
    )
