"""Interpolated Kneser-Ney trigram models for two classes, with all counts stored in a Spark table.

Trigrams back off to bigrams, and bigrams to unigrams. A word is predicted stem by stem, so a rare
word shares counts with words that have the same stem. At each stem level, both classes back off to
a uniform distribution.

Every n-gram, word and stem is keyed by a 64-bit hash. Text shards send lookup requests for their
distinct words and trigrams, so no process holds a whole model and a frequent phrase is sent only
once per shard. Only the statistics of a bounded number of ``CommonWords`` are broadcast. Shards are
read several times; those that store their texts as ``split_words`` are not tokenized again.

A bigram shares a bucket with the trigrams that extend it, and a word with its stems, so one shuffle
computes all their counts. The table is bucketed and is not shuffled when texts are scored.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.core.arrays import (
    combine_hashes,
    representative_indices,
    mix_hashes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    run_offsets,
    unordered_distinct,
)
from gaugeflow.llm.core.shards import (
    PACKED_PARQUET,
    MESSAGE_FIELDS,
    Batches,
    Shards,
    unpack_messages,
)
from gaugeflow.llm.core.texts import Texts
from gaugeflow.llm.core.waves import scratch_folder, eager_shuffle_cleanup, wave_count
from gaugeflow.llm.filters.common_words import MOST_COMMON_WORDS, CommonWords
from gaugeflow.llm.filters.ngram_blocks import (
    Block,
    distinct,
    distinct_low_cardinality,
    look_up,
    argsort_hashes,
)
from gaugeflow.llm.filters.vocabulary import (
    STEM_BYTES,
    WORD_DTYPE,
    hash_words,
    stem_hashes,
    word_form_hashes,
)
from gaugeflow.session import new_run_folder

# Model parts: one fitted on each half of the documents, for calibration, and one on the full set.
HALVES, WHOLE = (0, 1), 2

# Sentinel hashes for the start of a text, the end of a text, and the root of the stem tree.
_START = 0x243F6A8885A308D3
_END = 0x452821E638D01377
_ROOT = 0x13198A2E03707344
_EDGES = np.array([(_START, 0), (_END, 0)], WORD_DTYPE)

_ROTATION = 21

# Bytes of text that one bucket counts, or serves lookups for at a time.
_BUCKET_BYTES = 4 * 2**20
_COUNTING_WAVES = 4

# Starting a Python task costs about as much as processing one shard or bucket, so each task
# handles several.
_BUCKETS_PER_TASK = 8
_TASK_BYTES = 32 * 2**20

# Words per chunk, chosen so that their statistics fit in the CPU cache.
_WORKING_WORDS = 2**13

# One column per model, indexed by ``2 * part + label``. Totals and kinds count a context's
# continuations and distinct continuation types. Only stems have choices columns, one per part.
_MODELS = range(2 * (WHOLE + 1))
_MODEL_SETS = 2 ** len(_MODELS)
_COUNTS, _TOTALS, _KINDS = (
    [f"{stat}_{m}" for m in _MODELS] for stat in ("count", "total", "kinds")
)
_SUMS = [*_COUNTS, *_TOTALS, *_KINDS]
_FIGURES = [*_SUMS, *(f"choices_{part}" for part in (*HALVES, WHOLE))]

# A trigram occurrence with its preceding word, and a bitmask of the models that observed it.
_USE = np.dtype([("words", "<u8", 4), ("models", "u1")])
_TRIGRAM = np.dtype([("pair", "<u8"), ("word", "<u8")])
_WORD_SUMS = np.dtype([*WORD_DTYPE.descr, ("sums", "<f8", len(_SUMS))])

# Each bucket has one block per n-gram ``length``: ``_FIGURES`` for words and stems, ``_SUMS`` for
# bigrams and ``_COUNTS`` for trigrams. ``lower`` holds partial aggregates for the next lower order:
# from bigrams for the word ``_SUMS``, and from stems for the root ``_FIGURES``. ``common`` lists
# the bucket's most common words.
_BLOCK_FIELDS = "bucket long, length long, figures binary, lower binary, common binary"

# Trigrams are requested by common-word IDs, or by hash in ``annex`` if they contain an uncommon
# word. Most share the same few statistics, so responses are dictionary-encoded: each distinct row
# appears once per page of lookups, and ``annex`` holds the row index for each lookup.
_MAIL_FIELDS = f"{MESSAGE_FIELDS}, annex binary, length long, part long"
_PICK = np.dtype("<u2")
_PAGE_QUESTIONS = np.iinfo(_PICK).max


@dataclass(frozen=True)
class LanguageModels:
    """N-gram and context statistics for each hash, stored by bucket in ``blocks``.

    Every bucket needs the statistics of the ``root``, the parent of the shortest stems, and every
    task needs those of the ``common`` words.
    """

    blocks: DataFrame
    buckets: int
    discount: float
    root: tuple[float, ...]
    common: Broadcast[CommonWords]

    @property
    def table(self) -> DataFrame:
        """The unpacked blocks, with one row per hash in the ``name`` column."""
        return _explode_blocks(self.blocks.select("figures"))

    @classmethod
    def estimate(cls, labelled: Shards, discount: float) -> "LanguageModels":
        """Fit the models on all words in shards whose ``doc_id`` is ``2 * half + label``.

        An n-gram counts once per distinct preceding word, so duplicates have no effect. A bigram
        or trigram with count n in only one class gets a pseudocount of 1 / n in the other.
        Otherwise, a benign passage would penalize every text that shares it with one toxic text.
        """
        spark = labelled.frame.sparkSession
        size = labelled.size()
        num_waves = wave_count(size, _COUNTING_WAVES)
        cores = spark.sparkContext.defaultParallelism
        buckets = math.ceil(size / _BUCKET_BYTES)
        num_tasks = min(buckets, max(2 * cores, buckets // _BUCKETS_PER_TASK))
        table_name = f"ngrams_{uuid.uuid4().hex}"
        folder = new_run_folder(spark, "ngrams")
        labelled = Shards(labelled.frame.coalesce(_shard_task_count(labelled, size)))

        def aggregate_buckets(
            rows: DataFrame, func: Callable[[pa.Table], pa.Table]
        ) -> DataFrame:
            grouped = rows.repartition(num_tasks, "bucket").groupBy("bucket")
            return grouped.applyInArrow(func, _BLOCK_FIELDS)

        def write_blocks(blocks_df: DataFrame) -> None:
            writer = blocks_df.write.bucketBy(num_tasks, "bucket")
            writer.saveAsTable(
                table_name, "parquet", "append", path=folder, **PACKED_PARQUET
            )

        def count_ngrams(wave: int, sums_path: str) -> None:
            occurrences_df = labelled.map(
                partial(_emit_occurrences, buckets, num_waves, wave), MESSAGE_FIELDS
            )
            with scratch_folder(spark) as staging_path:
                aggregate_buckets(occurrences_df, _count).write.options(
                    **PACKED_PARQUET
                ).parquet(staging_path)
                blocks_df = spark.read.schema(_BLOCK_FIELDS).parquet(staging_path)
                # Partial sums are only needed to count words, so keep them out of the table.
                lower_df = blocks_df.select("lower").dropna()
                lower_df.write.options(**PACKED_PARQUET).parquet(sums_path, "append")
                write_blocks(blocks_df.withColumn("lower", F.lit(None).cast("binary")))

        try:
            with eager_shuffle_cleanup(spark), scratch_folder(spark) as scratch:
                for wave in range(num_waves):
                    count_ngrams(wave, f"{scratch}/sums")
                sums_df = (
                    spark.read.schema("lower binary")
                    .parquet(f"{scratch}/sums")
                    .coalesce(num_tasks)
                )
                words_df = _aggregate_words_by_stem(
                    sums_df, labelled, buckets, f"{scratch}/words"
                )
                top_k = (MOST_COMMON_WORDS - 1) // buckets
                write_blocks(
                    aggregate_buckets(
                        words_df, lambda messages: _count_stems(messages, top_k)
                    )
                )
            words_df = spark.table(table_name).filter("length = 1").coalesce(num_tasks)
            totals = (
                _explode_blocks(words_df.select("lower"))
                .agg(*map(F.sum, _FIGURES))
                .first()
            )
            root = tuple(total or 0.0 for total in totals)
            common = _collect_common_words(words_df, _ModelPart(WHOLE, discount, root))
            blocks_df = spark.table(table_name).drop("lower", "common")
            return cls(
                blocks_df, buckets, discount, root, spark.sparkContext.broadcast(common)
            )
        finally:
            # Bucketing requires a catalog table. It is external, so dropping it keeps the files.
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def apply(
        self,
        shards: Shards,
        parts: Sequence[int] | Callable[[pa.RecordBatch], Sequence[int]],
        func: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run ``func(rows, word_offsets, *probabilities_per_part)`` on every shard.

        ``parts`` is either a fixed sequence for all shards or a function of each shard's rows.

        Each part's probabilities are two matrices, unigram and trigram, with one column per class.
        A word unseen in both classes falls back to its longest known stem.
        """
        blocks_df = self.blocks
        buckets = self.buckets
        common = self.common
        size = shards.size()
        models = [
            _ModelPart(part, self.discount, self.root) for part in (*HALVES, WHOLE)
        ]
        get_parts = parts if callable(parts) else lambda rows: parts
        # Replicate a model much smaller than the input to avoid overloading its few buckets.
        num_replicas = max(1, round(size / (buckets * _BUCKET_BYTES)))
        if num_replicas > 1:
            replica_buckets = F.sequence(
                "bucket", F.lit(num_replicas * buckets - 1), F.lit(buckets)
            )
            blocks_df = blocks_df.withColumn("bucket", F.explode(replica_buckets))

        def build_requests(shard: int, rows: pa.RecordBatch) -> pa.Table:
            index = _NgramIndex(rows["text"], buckets, common.value)
            first_bucket = (
                mix_hashes(np.uint64([shard])).item() % num_replicas * buckets
            )
            return pa.concat_tables(
                index.questions(shard, first_bucket, part) for part in get_parts(rows)
            )

        def serve_requests(requests: pa.Table, block_rows: pa.Table) -> pa.Table:
            blocks = dict(
                zip(
                    block_rows["length"].to_pylist(),
                    map(Block.unpack, block_rows["figures"]),
                )
            )
            responses = [requests[:0]]
            for part in requests["part"].unique().to_pylist():
                words, trigrams = (
                    _filter_messages(requests, part, length) for length in (1, 3)
                )
                responses.append(models[part].word_replies(blocks, words))
                responses.append(
                    models[part].trigram_replies(blocks, trigrams, common.value)
                )
            return pa.concat_tables(responses).combine_chunks()

        def score_shard(
            shard: int, rows: pa.RecordBatch, responses: pa.Table
        ) -> pa.Table:
            index = _NgramIndex(rows["text"], buckets, common.value)
            probs = [
                index.probabilities(responses, models[part]) for part in get_parts(rows)
            ]
            return func(rows, index.offsets, *probs)

        num_tasks = _shard_task_count(shards, size)
        grouped_requests = (
            Shards(shards.frame.coalesce(num_tasks))
            .map(build_requests, _MAIL_FIELDS)
            .groupBy("bucket")
        )
        responses_df = grouped_requests.cogroup(
            blocks_df.groupBy("bucket")
        ).applyInArrow(serve_requests, _MAIL_FIELDS)
        repartitioned = Shards(shards.frame.repartition(num_tasks, "shard"))
        return repartitioned.meet(
            responses_df.repartition(num_tasks, "shard"), score_shard, schema
        )


@dataclass(frozen=True)
class _ModelPart:
    """Converts the statistics of one model part to probabilities for each of the two classes."""

    number: int
    discount: float
    root: tuple[float, ...]

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        """Apply absolute discounting to n-gram counts."""
        counts = counts.astype(float, order="C")
        return counts - self.discount * np.minimum(counts, 1)

    def weights(
        self, counts: np.ndarray, type_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's weights for ``(discounted + backoff * lower) / total``.

        The result is ``(backoff, total)``.
        """
        counts, type_counts = (
            stats.astype(float, order="C") for stats in (counts, type_counts)
        )
        total = np.maximum(counts, 1)
        # The backoff gets the discounted mass, plus the shortfall if the context count is below 1.
        return self.discount * type_counts + total - counts, total

    def of_words(self, block: Block | None, words: np.ndarray) -> np.ndarray:
        """Return one row per word: unigram probabilities, then context totals and type counts."""
        columns = [*self._columns(), len(_SUMS) + self.number]
        forms = word_form_hashes(words)
        stats, codes = look_up(block, np.concatenate(forms), columns)
        levels = np.hsplit(stats.T.take(codes, axis=1), len(forms))
        unigram_probs = 1.0
        for parent, child in pairwise([np.float32(self.root)[columns, None], *levels]):
            backoff, total = self.weights(parent[2:4], parent[4:6])
            uniform_probs = 1 / (parent[6].astype(float) + 1)
            level_probs = (self.discounted(child[:2]) + backoff * uniform_probs) / total
            unigram_probs = unigram_probs * np.where(
                np.logical_or(*child[:2]), level_probs, 1
            )
        return np.vstack([unigram_probs, levels[-1][2:6]]).T.copy()

    def word_replies(self, blocks: dict[int, Block], requests: pa.Table) -> pa.Table:
        """Replace the words in each request with their compressed ``of_words`` rows."""
        bodies = Texts.from_arrow(requests["body"])
        words = bodies.data.view(WORD_DTYPE)
        unique_idx, inverse = unordered_distinct(words["name"])
        rows = self.of_words(blocks.get(1), words.take(unique_idx)).take(
            inverse, axis=0
        )
        return requests.set_column(
            2, "body", _compress_segments(rows, bodies.offsets // WORD_DTYPE.itemsize)
        )

    def trigram_replies(
        self, blocks: dict[int, Block], requests: pa.Table, common: CommonWords
    ) -> pa.Table:
        """Look up each trigram's prefix counts, totals and type counts, then its own counts."""
        (first, second, word), uncommon, offsets = common.expand(
            Texts.from_arrow(requests["body"])
        )
        prefix = _extend_ngram_hash(first, second)
        uncommon_hashes = Texts.from_arrow(requests["annex"]).data.view(_TRIGRAM)
        prefix[uncommon], word[uncommon] = (
            uncommon_hashes["pair"],
            uncommon_hashes["word"],
        )
        bigram_stats, bigram_codes = look_up(blocks.get(2), prefix, self._columns())
        # A trigram can only exist if its prefix bigram does.
        matched_idx = np.flatnonzero(bigram_codes > 0)
        trigram_codes = np.zeros_like(bigram_codes)
        hashes = _extend_ngram_hash(prefix, word).take(matched_idx)
        trigram_stats, trigram_codes[matched_idx] = look_up(
            blocks.get(3), hashes, self._columns()[:2]
        )

        pages = _page_offsets(offsets)
        keys = (segment_ids(pages) * len(bigram_stats) + bigram_codes) * len(
            trigram_stats
        ) + trigram_codes
        unique_idx, inverse = unordered_distinct(keys.view(np.uint64))
        rows = [
            bigram_stats.take(bigram_codes[unique_idx], axis=0),
            trigram_stats.take(trigram_codes[unique_idx], axis=0),
        ]
        codes = inverse - np.searchsorted(unique_idx, pages[:-1]).repeat(np.diff(pages))
        bodies = _compress_segments(
            np.hstack(rows), np.searchsorted(unique_idx, offsets)
        )
        packed_codes = _segments_to_binary(codes.astype(_PICK), offsets)
        return requests.set_column(2, "body", bodies).set_column(
            3, "annex", packed_codes
        )

    def _columns(self) -> list[int]:
        models = slice(2 * self.number, 2 * self.number + 2)
        return [
            _FIGURES.index(c)
            for cols in (_COUNTS, _TOTALS, _KINDS)
            for c in cols[models]
        ]


class _BucketRouter:
    """Routes ``hashes`` to their ``bucket_ids``, deduplicating them to reduce shuffle size."""

    def __init__(self, hashes: np.ndarray, bucket_ids: np.ndarray):
        self._delegates = representative_indices(hashes)
        indices = np.flatnonzero(self._delegates == np.arange(len(hashes)))
        # Downcast so that NumPy can use radix sort.
        bucket_ids = bucket_ids.astype(
            np.min_scalar_type(bucket_ids.max(initial=0))
        ).take(indices)
        order = np.argsort(bucket_ids, kind="stable")
        self.sent = indices.take(order)
        bucket_ids = bucket_ids.take(order)
        self.offsets = run_offsets(bucket_ids)
        self._buckets = bucket_ids[self.offsets[:-1]].astype(np.int64)

    def parcels(self, shard: int, records: np.ndarray) -> pa.Table:
        """Pack ``records``, aligned with the indices in ``sent``, into one message per bucket."""
        shards = np.full(len(self._buckets), shard)
        bodies = _segments_to_binary(records, self.offsets)
        return pa.table({"bucket": self._buckets, "shard": shards, "body": bodies})

    def spread(self, results: np.ndarray) -> np.ndarray:
        """Expand ``results``, aligned with the indices in ``sent``, to one per input hash."""
        expanded = np.empty((len(self._delegates), *results.shape[1:]), results.dtype)
        expanded[self.sent] = results
        return expanded.take(self._delegates, axis=0)


class _NgramIndex:
    """The words and trigrams to look up for a batch of texts, mapped to their token positions."""

    def __init__(self, texts: pa.Array, buckets: int, common: CommonWords):
        words, word_ids, self.offsets = hash_words(texts)
        self._word_at, (first, second, self._last) = _build_ngrams(
            words, word_ids, self.offsets, 3
        )
        self._words = np.append(words, _EDGES)
        self._pair = _extend_ngram_hash(first, second)
        self._buckets, self._common = buckets, common
        self._numbers = common.block.find(self._words["name"])
        self._route = _BucketRouter(
            _extend_ngram_hash(self._pair, self._last), _bucket_ids(self._pair, buckets)
        )

    def questions(self, shard: int, first_bucket: int, part: int) -> pa.Table:
        """Build the shard's requests for one part of the replica starting at ``first_bucket``."""
        router = self._route
        encoded, uncommon = self._common.abbreviate(
            self._numbers.take(self._word_at), router.sent
        )
        indices = router.sent[uncommon]
        uncommon_hashes = np.empty(len(uncommon), _TRIGRAM)
        uncommon_hashes["pair"], uncommon_hashes["word"] = (
            self._pair[indices],
            self._last[indices],
        )
        packed_hashes = _segments_to_binary(
            uncommon_hashes, np.searchsorted(uncommon, router.offsets)
        )
        trigrams = router.parcels(shard, encoded).append_column("annex", packed_hashes)

        indices, router = self._word_route(part)
        words = router.parcels(shard, self._words.take(indices[router.sent]))
        requests = pa.concat_tables([words, trigrams], promote_options="default")
        requests = requests.set_column(
            0, "bucket", [requests["bucket"].to_numpy() + first_bucket]
        )
        requests = requests.append_column(
            "length", [np.where(np.arange(len(requests)) < len(words), 1, 3)]
        )
        return requests.append_column("part", [np.full(len(requests), part)])

    def probabilities(self, responses: pa.Table, part: _ModelPart) -> np.ndarray:
        """Compute each token's unigram and trigram probabilities from one part's responses."""
        word_terms = self._word_terms(
            _filter_messages(responses, part.number, 1).sort_by("bucket"), part
        )
        trigram_terms, trigram_codes = self._trigram_terms(
            _filter_messages(responses, part.number, 3).sort_by("bucket"), part
        )

        probs = np.empty((4, len(trigram_codes[1:])))
        for start in range(0, probs.shape[1], _WORKING_WORDS):
            end = start + _WORKING_WORDS
            word_chunk = word_terms.take(
                self._word_at[1:-1][start : end + 1], axis=0
            ).T.copy()
            trigram_chunk = trigram_terms.take(
                trigram_codes[start : end + 1], axis=0
            ).T.copy()
            # The bigram ending at a word is the prefix of the next trigram.
            unigram_probs = word_chunk[:2, 1:]
            prev_word = word_chunk[:, :-1]
            trigram = trigram_chunk[:, :-1]
            bigram_counts = trigram_chunk[:2, 1:]
            bigram_probs = (bigram_counts + prev_word[2:4] * unigram_probs) / prev_word[
                4:
            ]
            probs[:2, start:end] = unigram_probs
            probs[2:, start:end] = (
                trigram[6:] + trigram[2:4] * bigram_probs
            ) / trigram[4:6]
        is_word = self._word_at[2:-1] < len(self._words) - len(_EDGES)
        return (
            np.stack([row[is_word] for row in probs]).reshape(2, 2, -1).swapaxes(1, 2)
        )

    def _word_route(self, part: int) -> tuple[np.ndarray, _BucketRouter]:
        """Return the indices of the words to look up, and their router.

        Common words are skipped for ``WHOLE`` because those statistics are broadcast.
        """
        indices = np.flatnonzero((self._numbers < 0) | (part != WHOLE))
        return indices, _route_by_stem(self._words.take(indices), self._buckets)

    def _word_terms(self, responses: pa.Table, part: _ModelPart) -> np.ndarray:
        """Return one row per distinct word: unigram probabilities, then context weights."""
        block, (indices, router) = self._common.block, self._word_route(part.number)
        rows = block.figures.take(block.codes.take(self._numbers), axis=0)
        rows[indices] = router.spread(
            _decode_replies(responses, len(router.sent), "(6,)<f8")
        )
        rows.T[2:4], rows.T[4:] = part.weights(rows.T[2:4], rows.T[4:])
        return rows

    def _trigram_terms(
        self, responses: pa.Table, part: _ModelPart
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode ``trigram_replies`` into rows of discounted counts and weights.

        Also return each trigram's row index.
        """
        codes = Texts.from_arrow(responses["annex"]).data.view(_PICK)
        pages = _page_offsets(self._route.offsets)
        row_offsets = lengths_to_offsets(np.maximum.reduceat(codes, pages[:-1]) + 1)
        bigram_counts, totals, type_counts, trigram_counts = np.vsplit(
            _decode_replies(responses, int(row_offsets[-1]), "(8,)<f4").T, 4
        )
        terms = [
            part.discounted(bigram_counts),
            *part.weights(totals, type_counts),
            part.discounted(trigram_counts),
        ]
        codes = codes + row_offsets[:-1].astype(np.int32).repeat(np.diff(pages))
        return np.vstack(terms).T.copy(), self._route.spread(codes)


def _shard_task_count(shards: Shards, size: int) -> int:
    cores = shards.frame.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, round(size / (cores * _TASK_BYTES)))


def _filter_messages(messages: pa.Table, part: int, length: int) -> pa.Table:
    return messages.filter(
        (messages["part"].to_numpy() == part)
        & (messages["length"].to_numpy() == length)
    )


def _page_offsets(offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split each message into pages of at most ``_PAGE_QUESTIONS`` lookups."""
    counts = -(-np.diff(offsets) // _PAGE_QUESTIONS)
    return np.append(
        offsets[:-1].repeat(counts) + _PAGE_QUESTIONS * concat_ranges(0, counts),
        offsets[-1],
    )


def _decode_replies(responses: pa.Table, rows: int, row_type: str) -> np.ndarray:
    """Decode response bodies into rows of statistics."""
    return np.frombuffer(
        _decompress_messages(responses).read_buffer(rows * np.dtype(row_type).itemsize),
        row_type,
    )


def _segments_to_binary(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert each segment of ``records`` to a binary value."""
    return Texts(records.view(np.uint8), offsets * records.itemsize).to_arrow()


def _compress_segments(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress each segment of ``records`` into its own zstd frame."""
    codec = pa.Codec("zstd")
    bounds = pairwise(offsets.tolist())
    return pa.array(
        [codec.compress(records[a:b], asbytes=True) for a, b in bounds], pa.binary()
    )


def _decompress_messages(messages: pa.Table) -> pa.NativeFile:
    """Open message bodies written by ``_compress_segments`` as one decompressed stream."""
    return pa.input_stream(pa.py_buffer(unpack_messages(messages, "u1")), "zstd")


def _extend_ngram_hash(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Compute an n-gram's hash from the hashes of its context and its last word."""
    return (context << _ROTATION | context >> 64 - _ROTATION) ^ word


def _build_ngrams(
    words: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return ``word_ids`` with each text padded by ``_EDGES``, and each window's word hashes.

    An n-gram ends at each word, and at the ``_END`` token after each text's last bigram. A window
    that ends at ``_START`` spans two texts and is not a valid n-gram.
    """
    padding = np.tile(len(words) + (np.arange(length) == length - 1), len(offsets) - 1)
    word_ids = np.insert(
        word_ids, offsets.repeat(length)[1 : len(padding) + 1], padding
    )
    hashes = np.append(words["name"], _EDGES["name"]).take(word_ids)
    return word_ids, [hashes[n : len(hashes) - length + 1 + n] for n in range(length)]


def _bucket_ids(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(buckets) >> 32).view(np.int64)


def _route_by_hash(words: np.ndarray, buckets: int) -> _BucketRouter:
    return _BucketRouter(words["name"], _bucket_ids(words["name"], buckets))


def _route_by_stem(words: np.ndarray, buckets: int) -> _BucketRouter:
    return _BucketRouter(
        words["name"], _bucket_ids(stem_hashes(words, STEM_BYTES[0]), buckets)
    )


def _emit_occurrences(
    buckets: int, num_waves: int, wave: int, shard: int, rows: pa.RecordBatch
) -> pa.Table:
    """Emit a shard's trigram occurrences for the buckets processed in one wave."""
    vocab, word_ids, offsets = hash_words(rows["text"])
    (_, words), model_ids = (
        _build_ngrams(vocab, word_ids, offsets, 4),
        rows["doc_id"].to_numpy(),
    )
    model_masks = (
        (1 << model_ids | 1 << 2 * WHOLE + model_ids % 2)
        .astype(np.uint8)
        .repeat(np.diff(offsets) + 4)
    )
    bigram_hashes = _extend_ngram_hash(words[1], words[2])
    bucket_ids = _bucket_ids(bigram_hashes, buckets)

    indices = np.flatnonzero(
        (np.arange(buckets) % num_waves == wave).take(bucket_ids) & (words[3] != _START)
    )
    words, occurrences = [hashes.take(indices) for hashes in words], np.empty(
        len(indices), _USE
    )
    for column, values in zip(
        [*occurrences["words"].T, occurrences["models"]],
        [*words, model_masks.take(indices)],
    ):
        column[:] = values
    trigram_hashes = _extend_ngram_hash(bigram_hashes.take(indices), words[3])
    router = _BucketRouter(
        combine_hashes(trigram_hashes, words[0]) ^ occurrences["models"],
        bucket_ids.take(indices),
    )
    return router.parcels(shard, occurrences.take(router.sent))


def _sum_by_group(
    groups: np.ndarray, values: Sequence[np.ndarray], size: int
) -> np.ndarray:
    sums = np.empty((len(values), size))
    for row, weights in zip(sums, values):
        row[:] = np.bincount(groups, weights, size)
    return sums


def _context_stats(groups: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Compute each context's totals and type counts from the ``counts`` of its continuations."""
    return _sum_by_group(groups, [*counts, *np.minimum(counts, 1)], size)


def _count_continuations(
    ngram_ids: np.ndarray, predecessor_keys: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the distinct words preceding each n-gram, with one row of counts per model.

    Also return each n-gram's column index. Most n-grams occur once, and these share the leading
    columns, one per model bitmask.
    """
    is_repeated = np.bincount(ngram_ids, minlength=size) > 1
    repeated = np.flatnonzero(is_repeated)
    codes = np.empty(size, np.int64)
    codes[ngram_ids] = predecessor_keys & _MODEL_SETS - 1
    codes[repeated] = _MODEL_SETS + np.arange(len(repeated))

    indices = np.flatnonzero(is_repeated.take(ngram_ids))
    bits = int(predecessor_keys.max(initial=_MODEL_SETS - 1)).bit_length()
    sorted_keys = np.sort(
        codes.take(ngram_ids.take(indices)) << bits | predecessor_keys.take(indices)
    )
    sorted_keys = np.append(
        np.arange(_MODEL_SETS) << bits | np.arange(_MODEL_SETS), sorted_keys
    )
    run_starts = np.flatnonzero(run_start_mask(sorted_keys >> len(_MODELS)))
    model_masks = np.bitwise_or.reduceat(sorted_keys.astype(np.uint8), run_starts)
    flags = [model_masks >> model & 1 for model in _MODELS]
    return (
        _sum_by_group(
            sorted_keys.take(run_starts) >> bits, flags, _MODEL_SETS + len(repeated)
        ),
        codes,
    )


def _smooth_class_counts(counts: np.ndarray) -> np.ndarray:
    """Give an n-gram with count n in only one class a pseudocount of 1 / n in the other."""
    by_class = counts.reshape(len(_MODELS) // 2, 2, -1)
    pseudocounts = np.minimum(by_class, 1) / np.maximum(by_class, 1)
    return np.maximum(by_class, pseudocounts[:, ::-1]).reshape(counts.shape)


def _count(messages: pa.Table) -> pa.Table:
    """Build one bucket's bigram and trigram blocks from all occurrences of its bigrams."""
    occurrences = unpack_messages(messages, _USE)
    predecessor, first, second, word = occurrences["words"].T.copy()
    bigram_hashes = _extend_ngram_hash(first, second)
    # The preceding word and model bitmask fit in the low bits of a sort key, below the n-gram.
    predecessor_keys = (
        representative_indices(predecessor) << len(_MODELS) | occurrences["models"]
    )
    bigram_idx, bigram_inverse = distinct(bigram_hashes)

    non_final_idx = np.flatnonzero(word != _END)
    trigram_hashes = _extend_ngram_hash(bigram_hashes, word).take(non_final_idx)
    trigram_idx, trigram_inverse = distinct(trigram_hashes)
    trigram_counts, trigram_codes = _count_continuations(
        trigram_inverse, predecessor_keys.take(non_final_idx), len(trigram_idx)
    )
    trigram_counts = _smooth_class_counts(trigram_counts)
    blocks = []
    if len(trigram_idx):
        block = Block.pack(
            trigram_hashes.take(trigram_idx),
            trigram_counts.astype(np.float32).T,
            trigram_codes,
        )
        blocks.append(_block_row(messages, 3, block))

    counts, codes = _count_continuations(
        bigram_inverse, predecessor_keys, len(bigram_idx)
    )
    is_start = second.take(bigram_idx) == _START
    is_end = word.take(bigram_idx) == _END
    # Bigrams that occur once have identical statistics if their models and boundary flags match.
    unique_idx, stats_codes = unordered_distinct(
        (4 * codes + 2 * is_start + is_end).view(np.uint64)
    )
    # Start padding is not a real bigram. Column 0, the empty model bitmask, holds zeros.
    codes[is_start] = 0
    prefix_ids = bigram_inverse.take(non_final_idx.take(trigram_idx))
    required_idx = np.flatnonzero(
        (np.bincount(unique_idx, minlength=len(bigram_idx)) > 0).take(prefix_ids)
    )
    trigram_counts = trigram_counts.take(trigram_codes.take(required_idx), axis=1)
    context_stats = _context_stats(
        stats_codes.take(prefix_ids.take(required_idx)), trigram_counts, len(unique_idx)
    )
    stats = np.vstack(
        [_smooth_class_counts(counts).take(codes[unique_idx], axis=1), context_stats],
        dtype=np.float32,
    )

    word_sums = _pack_word_sums(
        first.take(bigram_idx), second.take(bigram_idx), counts, codes
    )
    blocks.append(
        _block_row(
            messages,
            2,
            Block.pack(bigram_hashes.take(bigram_idx), stats.T, stats_codes),
            word_sums,
        )
    )
    return pa.concat_tables(blocks)


def _pack_word_sums(
    first: np.ndarray, second: np.ndarray, counts: np.ndarray, codes: np.ndarray
) -> bytes:
    """Aggregate bigram ``counts[:, codes]`` into a packed block of partial ``_SUMS`` per word."""
    hashes = np.append(first, second)
    unique_idx, inverse = distinct_low_cardinality(hashes)
    left_ids, right_ids = np.split(inverse, 2)
    continuation_counts = _sum_by_group(
        right_ids, (counts > 0).take(codes, axis=1), len(unique_idx)
    )
    context_stats = _context_stats(
        left_ids, _smooth_class_counts(counts).take(codes, axis=1), len(unique_idx)
    )
    return Block.pack(
        hashes.take(unique_idx), np.vstack([continuation_counts, context_stats]).T
    )


def _aggregate_words_by_stem(
    word_sums_df: DataFrame, labelled: Shards, buckets: int, folder: str
) -> DataFrame:
    """Merge partial word sums and route each word to the bucket of its shortest stem."""

    def split_by_bucket(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in map(Block.unpack, batch[0]):
                bucket_ids = _bucket_ids(block.names, buckets)
                offsets = run_offsets(bucket_ids)
                bodies = _compress_segments(_unpack_word_sums(block), offsets)
                yield pa.record_batch(
                    {"bucket": bucket_ids[offsets[:-1]], "body": bodies}
                )

    def merge_sums(messages: pa.Table) -> pa.Table:
        records = np.frombuffer(_decompress_messages(messages).read(), _WORD_SUMS)
        unique_idx, inverse = distinct_low_cardinality(records["name"].copy())
        hashes = records["name"][unique_idx]
        flat_idx = inverse[:, None] * len(_SUMS) + np.arange(len(_SUMS))
        sums = np.bincount(flat_idx.ravel(), records["sums"].ravel()).reshape(
            len(hashes), -1
        )
        return pa.table(
            {"bucket": messages["bucket"][:1], "body": [Block.pack(hashes, sums)]}
        )

    def emit_vocab(shard: int, rows: pa.RecordBatch) -> pa.Table:
        words = np.append(hash_words(rows["text"])[0], _EDGES[:1])
        router = _route_by_hash(words, buckets)
        return router.parcels(shard, words.take(router.sent))

    def rebucket_by_stem(sums: pa.Table, vocab: pa.Table) -> pa.Table:
        records = _unpack_word_sums(Block.unpack(sums["body"][0]))
        words = unpack_messages(vocab, WORD_DTYPE)
        # Every word belongs to some bigram, so both sides contain the same hashes.
        records["head"] = words["head"][distinct_low_cardinality(words["name"])[0]]
        router = _route_by_stem(records, buckets)
        return router.parcels(0, records.take(router.sent))

    schema = "bucket long, body binary"
    grouped_partials = word_sums_df.mapInArrow(split_by_bucket, schema).groupBy(
        "bucket"
    )
    grouped_partials.applyInArrow(merge_sums, schema).write.options(
        **PACKED_PARQUET
    ).parquet(folder)
    grouped_sums = (
        word_sums_df.sparkSession.read.schema(schema).parquet(folder).groupBy("bucket")
    )
    grouped_vocab = labelled.map(emit_vocab, MESSAGE_FIELDS).groupBy("bucket")
    return grouped_sums.cogroup(grouped_vocab).applyInArrow(
        rebucket_by_stem, MESSAGE_FIELDS
    )


def _unpack_word_sums(block: Block) -> np.ndarray:
    records = np.zeros(len(block.names), _WORD_SUMS)
    records["name"], records["sums"] = block.names, block.figures.take(
        block.codes, axis=0
    )
    return records


def _count_stems(messages: pa.Table, top_k: int) -> pa.Table:
    """Build one bucket's word and stem block, and list its ``top_k`` most common words."""
    words = unpack_messages(messages, _WORD_SUMS)
    *stem_levels, hashes = [
        np.full(len(words), _ROOT, np.uint64),
        *word_form_hashes(words),
    ]
    indices = np.arange(len(words))
    zero_padding = np.zeros((len(_FIGURES) - len(_SUMS), len(words)))
    hashes = [hashes]
    stats = [np.vstack([words["sums"].T, zero_padding])]
    for stems in reversed(stem_levels):
        unique_idx, groups = distinct(stems[indices])
        indices = indices[unique_idx]
        counts = stats[-1][: len(_COUNTS)]
        pooled = counts[::2] + counts[1::2]
        hashes.append(stems[indices])
        stats.append(
            _sum_by_group(
                groups, [*counts, *counts, *(counts > 0), *(pooled > 0)], len(indices)
            )
        )
    root = Block.pack(hashes.pop(), stats.pop().T)
    hashes = np.concatenate(hashes)
    stats = np.hstack(stats, dtype=np.float32)
    order = argsort_hashes(hashes)
    common = words[np.argsort(-words["sums"].sum(axis=1))[:top_k]][
        list(WORD_DTYPE.names)
    ]
    block = Block.pack(hashes[order], stats.T, order)
    return _block_row(messages, 1, block, root, common.astype(WORD_DTYPE).tobytes())


def _block_row(
    group: pa.Table,
    length: int,
    block: bytes,
    lower: bytes | None = None,
    common: bytes | None = None,
) -> pa.Table:
    values = (pa.array([value], pa.binary()) for value in (block, lower, common))
    columns = [group["bucket"][:1], [length], *values]
    return pa.table(columns, ["bucket", "length", "figures", "lower", "common"])


def _collect_common_words(blocks_df: DataFrame, full_model: _ModelPart) -> CommonWords:
    """Collect each bucket's bounded list of common words, with their ``of_words`` rows."""
    record_dtype = np.dtype([("name", "<u8"), ("row", "<f8", 6)])

    def compute_word_stats(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, packed_words in zip(
                map(Block.unpack, batch["figures"]), batch["common"]
            ):
                words = np.frombuffer(packed_words.as_py(), WORD_DTYPE)
                records = np.empty(len(words), record_dtype)
                records["name"], records["row"] = words["name"], full_model.of_words(
                    block, words
                )
                yield pa.record_batch({"body": [records.tobytes()]})

    stats_df = blocks_df.select("figures", "common").mapInArrow(
        compute_word_stats, "body binary"
    )
    records = unpack_messages(stats_df.toArrow(), record_dtype)
    # The end-of-text token also needs an ID, but its statistics are never used.
    records = np.append(records, np.array([(_END, 0)], record_dtype))
    order = argsort_hashes(records["name"])
    return CommonWords(Block.pack(records["name"][order], records["row"], order))


def _explode_blocks(blocks_df: DataFrame) -> DataFrame:
    """Explode a column of blocks into one row per hash, filling missing statistics with 0."""

    def unpack(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in map(Block.unpack, batch[0]):
                stats = list(block.figures.T.astype(float).take(block.codes, axis=1))
                stats += [np.zeros(len(block.names))] * (len(_FIGURES) - len(stats))
                yield pa.record_batch(
                    [block.names.view(np.int64), *stats], ["name", *_FIGURES]
                )

    return blocks_df.mapInArrow(
        unpack, ", ".join(["name long", *(f"{c} double" for c in _FIGURES)])
    )
