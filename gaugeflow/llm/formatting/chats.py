"""Deduplicate cumulative chat log snapshots and render the conversations for training.

A service that logs the full history with every request stores each conversation many times, one
turn longer each time. A rolling hash identifies every prefix of every conversation. If a
conversation's final hash matches a proper prefix of another, it is an earlier snapshot, and an
anti-join drops it before any text is shuffled.

Everything runs in Spark SQL. No window or group holds more than ``part_turns`` turns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.core.expressions import running
from gaugeflow.llm.core.frames import broadcast_if_few
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.ordering import with_row_number
from gaugeflow.session import checkpoint_dataframe

_TURN_KEY = ["conv_id", "turn", "digest"]
_PART_KEY = ["conv_id", "part"]

# The two halves of a 128-bit rolling hash.
_HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``after_role``, text, ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 4096
) -> DataFrame:
    """Deduplicate and render chats from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation is dropped if its ordered roles and texts are a prefix of a longer one. Among
    identical conversations, the smallest id is kept. Returns ``conv_id``, ``part``, ``n_turns``,
    ``text`` and ``loss_spans``: the end-exclusive code point ranges of each trained turn's text and
    closing delimiter. A conversation with more than ``part_turns`` turns is split into consecutive
    rows, numbered by ``part`` from 0.

    Turn numbers are only used for ordering and may have gaps. Nulls sort last, and ties are broken
    by content hash. Duplicate rows count once. A null role becomes ``unknown`` and a null text
    becomes empty. Rows with a null ``conv_id`` are dropped. Texts are not escaped. Other columns
    are ignored.
    """
    if part_turns < 1:
        raise ValueError(f"A part needs at least one turn, not {part_turns}.")
    turns = _normalise_turns(turns)
    positions = checkpoint_dataframe(_assign_turn_positions(turns, part_turns))
    retained_parts = positions.filter(F.col("depth") % part_turns == 0).select(
        *_PART_KEY
    )
    retained_parts = retained_parts.join(
        _find_maximal_conversations(_prefix_hashes(positions)), "conv_id"
    )

    overflow_turns = positions.filter(F.col("part") > 0).select(*_TURN_KEY, "part")
    parts = (
        turns.join(broadcast_if_few(overflow_turns), _TURN_KEY, "left")
        .fillna(0, "part")
        .join(broadcast_if_few(retained_parts), _PART_KEY, "left_semi")
        .groupBy(*_PART_KEY)
        .agg(
            F.sort_array(
                F.collect_set(F.struct("turn", "digest", "role", "text"))
            ).alias("turns")
        )
    )
    return _render_parts(parts, template)


def _normalise_turns(turns: DataFrame) -> DataFrame:
    content = F.concat_ws(":", F.length("role"), "role", "text")
    return (
        turns.filter(F.col("conv_id").isNotNull())
        .select(
            "conv_id",
            F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("turn"),
            F.coalesce("role", F.lit("unknown")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .withColumn("digest", F.unhex(F.md5(content)))
    )


def _assign_turn_positions(turns: DataFrame, part_turns: int) -> DataFrame:
    """Return the distinct turn keys with their zero-based ``depth``, ``part`` and ``is_last``."""
    numbered = with_row_number(turns.select(*_TURN_KEY).distinct(), _TURN_KEY, "place")
    bounds = numbered.groupBy("conv_id").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    return lookup_join(numbered, bounds, ["conv_id"]).selectExpr(
        *_TURN_KEY,
        "place - first AS depth",
        f"int((place - first) div {part_turns}) AS part",
        "place = last AS is_last",
    )


def _prefix_hashes(positions: DataFrame) -> DataFrame:
    """Compute each turn's prefix hash as the cumulative XOR of (depth, content) hashes."""
    turn_hashes = positions.select(
        *_PART_KEY,
        "depth",
        "is_last",
        F.xxhash64("depth", "digest").alias("high"),
        F.xxhash64("digest", "depth").alias("low"),
    )
    part_window = Window.partitionBy(*_PART_KEY).orderBy("depth")
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    # XOR is its own inverse, so removing the current part leaves the hash of the preceding parts.
    preceding = {
        half: F.bit_xor(half).over(conv_window).bitwiseXOR(F.col(half))
        for half in _HASH_COLUMNS
    }
    preceding_hashes = (
        turn_hashes.groupBy(*_PART_KEY)
        .agg(*(F.bit_xor(half).alias(half) for half in _HASH_COLUMNS))
        .select(
            *_PART_KEY,
            *(preceding[half].alias(f"old_{half}") for half in _HASH_COLUMNS),
        )
    )
    return (
        turn_hashes.withColumns(
            {half: F.bit_xor(half).over(part_window) for half in _HASH_COLUMNS}
        )
        .join(preceding_hashes, _PART_KEY)
        .selectExpr(
            "conv_id",
            "is_last",
            *(f"{half} ^ old_{half} AS {half}" for half in _HASH_COLUMNS),
        )
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the smallest ``conv_id`` per distinct conversation that is not a prefix of another."""
    prefixes = checkpoint_dataframe(prefixes)
    proper_prefixes = prefixes.filter("NOT is_last").select(*_HASH_COLUMNS).distinct()
    return (
        prefixes.filter("is_last")
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"))
        .join(proper_prefixes, _HASH_COLUMNS, "left_anti")
        .select("conv_id")
    )


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    opening = F.lit(template.opening)
    after_role = F.lit(template.after_role)
    closing = F.lit(template.closing)

    def render_turn(turn: Column) -> Column:
        return F.concat(opening, turn.role, after_role, turn.text, closing)

    def build_loss_span(turn: Column, end: Column) -> Column:
        start = end - F.length(turn.text) - F.length(closing)
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.when(turn.role.isin(*template.trained_roles), span)

    return (
        parts.withColumn("lines", F.transform("turns", render_turn))
        .withColumn("ends", F.expr(running("transform(lines, line -> length(line))")))
        .select(
            *_PART_KEY,
            F.size("turns").alias("n_turns"),
            F.array_join("lines", "").alias("text"),
            F.array_compact(F.zip_with("turns", "ends", build_loss_span)).alias(
                "loss_spans"
            ),
        )
    )
