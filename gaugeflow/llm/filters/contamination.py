"""Benchmark contamination detection using SimHash windows, implemented entirely in Spark SQL.

Each benchmark item is fingerprinted at every offset with two window sizes: the widest that fits the
whole item and, at half the radius, the widest that fits half of it. Documents are fingerprinted
with the same sizes, at a stride short enough that any copy contains a full window. A multi-index of
16-bit blocks finds every pair of windows within the Hamming radius. Each pair's offsets then align
the whole item with the document for an exact comparison.

The index is broadcast in batches of bounded size. Scattered edits can push every window outside the
radius, so the shingle at each word position is also looked up, and any passage that shares enough
weight with an item to reach the threshold is verified as well.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeflow.llm.core.frames import broadcast_if_few, select_id_and_text
from gaugeflow.llm.filters.simhash import (
    NUM_BLOCKS,
    block_error_masks,
    block_keys,
    with_fingerprints,
)
from gaugeflow.operators.joins import MAX_BROADCAST_ROWS, lookup_join
from gaugeflow.operators.ordering import with_row_number
from gaugeflow.session import checkpoint_dataframe

# Maps window width to stride, in words. A window fits items of at least width + stride - 1 words.
STRIDES = {1: 1, 3: 1, 5: 2, 7: 3, 11: 4, 15: 6, 23: 8, 31: 12, 47: 16, 63: 24}

# Narrower windows produce too many false positives to be used where a wider one fits.
_SHORTEST_HALF = 9

# An item's lowest-weight shingles are the most frequent. Up to this fraction of the weight required
# for a match, they are assumed present and not looked up, which can only add candidates.
_GRANTED_SHARE = 0.5

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class MatchSettings:
    """Criteria for matching a passage to a benchmark item.

    Words are lowercased runs of letters and digits. Similarity is the weighted Jaccard index of the
    distinct shingles of an item and a passage of the same length. Shingles are weighted by
    character count, so short ones like "of the" contribute little. Items shorter than
    ``min_item_words`` are not evidence of contamination and are ignored.

    A passage matches if its similarity reaches ``threshold``, or if it contains a contiguous quote
    of half the item and at least nine words. Quotes are reported with their own, lower similarity.
    """

    radius: int = 7
    threshold: float = 0.5
    shingle_words: int = 2
    min_item_words: int = 5
    index_rows: int = MAX_BROADCAST_ROWS

    def __post_init__(self) -> None:
        if self.radius < 0 or not 1 <= self.shingle_words <= self.min_item_words:
            raise ValueError(
                f"Need a radius from 0 and items as long as a shingle, not {self}."
            )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Find the best match per document and ``benchmark`` item (``item_id``, ``text``).

    Returns ``doc_id``, ``text_hash``, ``item_id``, ``similarity`` and ``start_word`` (zero-based,
    earliest on ties). Matching ignores case, whitespace and punctuation. Every passage that reaches
    a positive threshold is found, regardless of how its edits are distributed.

    Null and empty texts never match, on either side. Ids may be null. Duplicate rows produce one
    match, and ``text_hash`` distinguishes texts that share an id. Other columns are ignored.
    """
    items = checkpoint_dataframe(_prepare_items(benchmark, settings))
    sized_items = items.select("*", F.inline("sizes"), F.lit(1).alias("stride"))
    widths = sorted(
        width for (width,) in sized_items.select("width").distinct().collect()
    ) or [1]
    windows = with_fingerprints(sized_items, widths[-1]).select(
        "item_key",
        "width",
        "radius",
        F.size("words").alias("item_words"),
        F.col("place").alias("offset"),
        F.col("fingerprint").alias("item_fingerprint"),
    )
    windows = with_row_number(windows, ["width", "item_key", "offset"], "number")
    batch_size = max(
        settings.index_rows // (NUM_BLOCKS * len(block_error_masks(settings.radius))), 1
    )
    batch_col = F.expr(f"(number - 1) div {batch_size}")
    widths_by_batch = dict(
        windows.groupBy(batch_col).agg(F.collect_set("width")).collect()
    ) or {0: widths}
    candidate_dfs = [
        _find_aligned_passages(
            docs, windows.filter(batch_col == batch_id), batch_widths, settings.radius
        )
        for batch_id, batch_widths in widths_by_batch.items()
    ]
    candidate_dfs.append(_find_overlapping_passages(docs, items, settings))
    return _verify_matches(reduce(DataFrame.union, candidate_dfs), items, settings)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` (sorted by item id) per ``docs`` row."""
    match = F.struct("item_id", "start_word", "similarity")
    doc_matches = (
        find_benchmark_matches(docs, benchmark, settings)
        .groupBy(F.col("doc_id").alias("found_id"), "text_hash")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )
    doc_keys = select_id_and_text(docs).select(
        "doc_id", F.xxhash64("text").alias("own_hash")
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("found_id")) & (
        F.col("own_hash") == doc_matches.text_hash
    )
    return doc_keys.join(doc_matches, join_condition, "left").select(
        "doc_id",
        F.col("matches").isNotNull().alias("contaminated"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, leaving the other rows unchanged."""
    matches = find_benchmark_matches(docs, benchmark, settings)
    matched_keys = broadcast_if_few(
        matches.select(F.col("doc_id").alias("id"), "text_hash").distinct()
    )
    text_hash = F.xxhash64(docs["text"].cast("string"))
    join_condition = docs["doc_id"].eqNullSafe(matched_keys["id"]) & (
        text_hash == matched_keys["text_hash"]
    )
    return docs.join(matched_keys, join_condition, "left_anti")


def _prepare_items(benchmark: DataFrame, settings: MatchSettings) -> DataFrame:
    """Deduplicate and tokenize items, drop short ones, and add their window ``sizes``."""

    def get_max_width(num_words: Column) -> Column:
        return F.greatest(
            *(F.when(num_words >= w + stride - 1, w) for w, stride in STRIDES.items())
        )

    length = F.size("words")
    half_length = F.least(
        length, F.greatest(F.floor((length - 1) / 2), F.lit(_SHORTEST_HALF))
    )
    sizes = F.array(
        F.struct(
            get_max_width(length).alias("width"), F.lit(settings.radius).alias("radius")
        ),
        F.struct(
            get_max_width(half_length).alias("width"),
            F.lit(settings.radius // 2).alias("radius"),
        ),
    )
    return (
        _with_words(
            benchmark.select("item_id", F.col("text").cast("string")).distinct()
        )
        .filter(length >= settings.min_item_words)
        .withColumns(
            {
                "item_key": F.monotonically_increasing_id(),
                "sizes": sizes,
                "half": half_length,
            }
        )
    )


def _with_words(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its tokenized ``words`` and their ``hashes``."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD_PATTERN), 0
    )
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    return texts.withColumn("words", words).withColumn("hashes", hashes).drop("text")


def _find_aligned_passages(
    docs: DataFrame, item_windows: DataFrame, widths: Sequence[int], max_radius: int
) -> DataFrame:
    """Return an item-aligned candidate passage for each window pair within the Hamming radius."""
    index = (
        item_windows.withColumn(
            "key", F.explode(block_keys("item_fingerprint", "width"))
        )
        .withColumn("error", F.explode(F.lit(block_error_masks(max_radius))))
        .filter(f"bit_count(error) <= radius div {NUM_BLOCKS}")
        .withColumn("key", F.col("key").bitwiseXOR(F.col("error")))
        .drop("width", "error", "number")
    )
    sizes_sql = ", ".join(
        f"struct({width} AS width, {STRIDES[width]} AS stride)" for width in widths
    )
    texts = _with_words(
        select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    )
    return (
        with_fingerprints(
            texts.selectExpr("*", f"inline(array({sizes_sql}))"), max(widths)
        )
        .withColumn("key", F.explode(block_keys("fingerprint", "width")))
        .join(F.broadcast(index), "key")
        .filter("bit_count(fingerprint ^ item_fingerprint) <= radius")
        .transform(_extract_passages, F.col("place") - F.col("offset"))
    )


def _find_overlapping_passages(
    docs: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Find all passages that may share enough shingle weight with an item to meet the threshold."""
    width = settings.shingle_words
    pair_keys = ["doc_id", "text_hash", "item_key"]
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    shingle_hash = F.xxhash64(
        *(F.get("words", F.col("place") + offset) for offset in range(width))
    )
    doc_shingles = (
        _with_words(texts)
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .select("doc_id", "text_hash", "place", shingle_hash.alias("shingle"))
    )
    # Sweep line: add a shingle's weight at the first start position whose passage contains it, and
    # subtract it once the start moves past the shingle.
    weight_deltas = F.array(
        F.expr(f"struct(place + {width} - item_words AS start, weight AS change)"),
        F.expr("struct(place + 1 AS start, -weight AS change)"),
    )
    sweep_window = Window.partitionBy(*pair_keys).orderBy("start")
    spans = broadcast_if_few(
        lookup_join(doc_shingles, _build_shingle_index(items, settings), ["shingle"])
        .select(*pair_keys, "item_words", "needed", F.inline(weight_deltas))
        .withColumn("is_enough", F.sum("change").over(sweep_window) >= F.col("needed"))
        .withColumn("was_enough", F.lag("is_enough", default=False).over(sweep_window))
        .filter("is_enough != was_enough")
        .withColumn("last", F.lead("start").over(sweep_window) - 1)
        .filter("is_enough")
        .selectExpr(
            "doc_id AS id",
            "text_hash AS hash",
            "item_key",
            "item_words",
            "start",
            "last",
        )
    )
    return (
        _with_words(texts.join(spans, F.expr("doc_id <=> id AND text_hash = hash")))
        .withColumn("start", F.explode(F.sequence("start", "last")))
        .transform(_extract_passages, F.col("start"))
    )


def _build_shingle_index(items: DataFrame, settings: MatchSettings) -> DataFrame:
    """Index each item's higher-weight shingles, with the total weight ``needed`` for a match."""
    by_item = Window.partitionBy("item_key")
    min_weight = F.floor(settings.threshold * F.sum("weight").over(by_item))
    is_pruned = (
        F.sum("weight").over(by_item.orderBy("weight", "text"))
        < _GRANTED_SHARE * min_weight
    )
    pruned_weight = F.sum(
        F.when(F.col("is_granted"), F.col("weight")).otherwise(0)
    ).over(by_item)
    shingle_text = F.explode(
        F.array_distinct(_shingles("words", settings.shingle_words))
    )
    return (
        items.select(
            "item_key", F.size("words").alias("item_words"), shingle_text.alias("text")
        )
        .withColumns(
            {"weight": F.length("text"), "shingle": F.xxhash64(F.split("text", " "))}
        )
        .withColumn("is_granted", is_pruned)
        .withColumn("needed", F.greatest(min_weight - pruned_weight, F.lit(1)))
        .filter(~F.col("is_granted"))
        .drop("text", "is_granted")
    )


def _extract_passages(texts: DataFrame, start: Column) -> DataFrame:
    """Extract ``item_words`` words beginning at ``start``, clipped to the bounds of the text."""
    start_word = F.greatest(start, F.lit(0))
    length = F.col("item_words") + F.least(start, F.lit(0))
    return texts.select(
        "doc_id",
        "text_hash",
        "item_key",
        start_word.alias("start_word"),
        (start_word - start).alias("cut_off"),
        F.slice("words", start_word + 1, length).alias("passage"),
    )


def _shingles(words_col: str, width: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words_col) - width + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.array_join(F.slice(words_col, start, width), " ")
    )


def _verify_matches(
    passages: DataFrame, items: DataFrame, settings: MatchSettings
) -> DataFrame:
    def sum_weights(distinct_shingles: Column) -> Column:
        return F.length(F.array_join(distinct_shingles, ""))

    width = settings.shingle_words
    item_shingles = items.select(
        "item_key",
        "item_id",
        "words",
        "half",
        _shingles("words", width).alias("wanted"),
    )
    shingle_cols = "wanted", "seen"
    similarity = sum_weights(F.array_intersect(*shingle_cols)) / sum_weights(
        F.array_union(*shingle_cols)
    )
    aligned_words = F.slice("words", F.col("cut_off") + 1, F.size("passage"))
    match_mask = F.zip_with(
        aligned_words, "passage", lambda x, y: F.when(x == y, "=").otherwise(" ")
    )
    is_quote = F.array_join(match_mask, "").contains(
        F.repeat(F.lit("="), F.col("half").cast("int"))
    )
    is_match = (similarity >= settings.threshold) | is_quote
    best_match = F.min(F.when(is_match, F.struct(-similarity, "start_word")))
    return (
        passages.join(item_shingles, "item_key")
        .withColumn("seen", _shingles("passage", width))
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(
            (-best_match["col1"]).alias("similarity"),
            best_match["start_word"].alias("start_word"),
        )
        .filter(F.col("similarity").isNotNull())
    )
