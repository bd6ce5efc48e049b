"""Spark expressions for SimHash fingerprints of word windows and their multi-index keys."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BLOCKS = 4
_BLOCK_BITS = 64 // NUM_BLOCKS


def with_fingerprints(df: DataFrame, max_width: int) -> DataFrame:
    """Explode rows with word ``hashes``, an odd ``width`` and a ``stride`` into one per window.

    Adds ``place``, the zero-based index of the window's first word, and a 64-bit ``fingerprint``.
    The fingerprint is the bitwise majority of the word hashes, so words are weighted by frequency.
    """
    passthrough_cols = [*df.columns, "place"]
    num_votes = 2 ** max_width.bit_length() - 1
    last_window = F.expr("(size(hashes) - width) div stride").cast("int")
    window_indices = F.when(
        F.size("hashes") >= F.col("width"), F.sequence(F.lit(0), last_window)
    )
    # Pad narrow windows with pairs of all-zero and all-one values, which preserve the majority.
    padding = F.expr(f"array({', '.join(['0L', '-1L'] * (num_votes // 2 + 1))})")
    votes = F.concat(F.slice("hashes", F.col("place") + 1, F.col("width")), padding)
    windows_df = (
        df.withColumn("step", F.explode(window_indices))
        .withColumn("place", F.col("step") * F.col("stride"))
        .select(*passthrough_cols, F.explode(F.array(votes)).alias("votes"))
    )
    return _with_bitwise_majority(windows_df, passthrough_cols, num_votes)


def _with_bitwise_majority(
    df: DataFrame, passthrough_cols: list[str], num_votes: int
) -> DataFrame:
    """Sum ``2 ** n - 1`` votes in all 64 bit positions at once; each sum's top bit is the majority.

    A full adder reduces three bits of equal weight to a sum bit and a carry bit. Each layer of
    adders is a projection, which keeps the computation in Spark's generated code without a loop.
    """
    bit_cols = [f"bit_{index}" for index in range(num_votes)]
    df = df.selectExpr(
        *passthrough_cols, *(f"votes[{i}] AS {bit}" for i, bit in enumerate(bit_cols))
    )
    cols_by_weight = [bit_cols, *([] for _ in range(num_votes.bit_length() - 1))]
    while not cols_by_weight[-1]:
        outputs = [[] for _ in cols_by_weight]
        for weight, bits in enumerate(cols_by_weight):
            while len(bits) >= 3:
                a, b, c, *bits = bits
                outputs[weight].append(f"{a} ^ {b} ^ {c}")
                outputs[weight + 1].append(f"({a} & {b}) | ({c} & ({a} ^ {b}))")
            outputs[weight].extend(bits)
        aliases = iter(bit_cols)
        cols_by_weight = [[next(aliases) for _ in bits] for bits in outputs]
        layer = zip((bit for bits in outputs for bit in bits), bit_cols)
        df = df.selectExpr(
            *passthrough_cols, *(f"{bit} AS {name}" for bit, name in layer)
        )
    # Keep the column non-nullable, or Spark would push a null check down through every adder,
    # at exponential cost.
    return df.select(
        *passthrough_cols,
        F.coalesce(cols_by_weight[-1][0], F.lit(0)).alias("fingerprint"),
    )


def block_keys(fingerprint: str, width: str) -> Column:
    """Return an array with one key per 16-bit block. Keys differ across blocks and widths."""
    keys = (
        f"shiftleft(bigint({width}) * {NUM_BLOCKS} + {block}, {_BLOCK_BITS})"
        f" | (shiftright({fingerprint}, {block * _BLOCK_BITS}) & {2**_BLOCK_BITS - 1})"
        for block in range(NUM_BLOCKS)
    )
    return F.expr(f"array({', '.join(keys)})")


def block_error_masks(radius: int) -> list[int]:
    """Return the per-block XOR masks needed to find matches within Hamming distance ``radius``.

    By the pigeonhole principle, some block differs in at most ``radius // NUM_BLOCKS`` bits.
    """
    return [
        sum(1 << bit for bit in bits)
        for count in range(radius // NUM_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    ]
