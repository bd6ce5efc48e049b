"""Tests for n-gram lookup correctness and shuffle size, using a synthetic vocabulary."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gaugeflow.llm.core import arrays
from gaugeflow.llm.core.shards import Shards
from gaugeflow.llm.filters import kneser_ney
from gaugeflow.llm.filters.kneser_ney import HALVES, WHOLE, LanguageModels
from gaugeflow.llm.filters.ngram_blocks import Block
from gaugeflow.session import temporary_settings
from tests.llm.corpora import table


def texts(seed, count, length, vocab_size):
    rng = random.Random(seed)
    words = [f"word{n}" for n in range(vocab_size)]
    return [" ".join(rng.choices(words, k=length)) for _ in range(count)]


def estimate_language_models(spark, training_texts):
    shards = Shards.of(
        table(spark, [(n % 4, text) for n, text in enumerate(training_texts)])
    )
    return LanguageModels.estimate(shards, discount=0.75)


def shuffled_bytes(plan):
    metric = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    child_bytes = sum(shuffled_bytes(children.apply(n)) for n in range(children.size()))
    return child_bytes + (metric.get().value() if metric.isDefined() else 0)


def test_shuffle_bytes_per_word_stay_below_size_of_trigram_hashes(spark):
    def count_words(rows, offsets, probabilities):
        return pa.table({"words": [probabilities.shape[1]]})

    models = estimate_language_models(spark, texts(1, 100, 500, 2000))
    shards = Shards.of(table(spark, list(enumerate(texts(2, 400, 500, 2000)))))
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        scored_df = models.apply(shards, [WHOLE], count_words, "words long")
        assert sum(row.words for row in scored_df.collect()) == 200_000

    assert (
        0
        < shuffled_bytes(scored_df._jdf.queryExecution().executedPlan())
        < 12 * 200_000
    )


def test_probabilities_are_independent_of_common_word_limit(spark, monkeypatch):
    def group_by_document(rows, offsets, *parts):
        doc_probabilities = [
            np.array(parts)[:, :, a:b].ravel() for a, b in zip(offsets, offsets[1:])
        ]
        return pa.table({"doc_id": rows["doc_id"], "found": doc_probabilities})

    def fit_and_score():
        models = estimate_language_models(spark, texts(3, 40, 200, 30))
        scored_df = models.apply(
            shards,
            [*HALVES, WHOLE],
            group_by_document,
            "doc_id long, found array<double>",
        )
        return len(models.common.value.block.names), sorted(scored_df.collect())

    shards = Shards.of(
        table(spark, list(enumerate([*texts(4, 20, 100, 40), "", None])))
    )
    monkeypatch.setattr(kneser_ney, "_BUCKET_BYTES", 20_000)
    n_common, expected = fit_and_score()
    assert n_common == 32 and len(expected) == 22

    monkeypatch.setattr(kneser_ney, "MOST_COMMON_WORDS", 16)
    n_common, actual = fit_and_score()
    assert 1 < n_common <= 16 and actual == expected


def test_text_spanning_multiple_lookup_pages_scores_same_as_its_chunks(spark):
    def select_full_context(rows, offsets, probabilities):
        doc_probabilities = [
            probabilities[1, a + 2 : b].ravel() for a, b in zip(offsets, offsets[1:])
        ]
        return pa.table({"doc_id": rows["doc_id"], "found": doc_probabilities})

    def compute_probabilities(input_texts):
        shards = Shards.of(table(spark, list(enumerate(input_texts))), shard_bytes=1)
        scored_df = models.apply(
            shards, [WHOLE], select_full_context, "doc_id long, found array<double>"
        )
        return np.concatenate([row.found for row in sorted(scored_df.collect())])

    models, (text,) = estimate_language_models(spark, texts(5, 100, 500, 100)), texts(
        6, 1, 200_000, 110
    )
    words = text.split()
    chunks = [" ".join(words[n : n + 40_002]) for n in range(0, len(words), 40_000)]

    assert np.array_equal(compute_probabilities([text]), compute_probabilities(chunks))


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_unordered_distinct_deduplicates_hashes(size):
    hashes = arrays.mix_hashes(
        np.random.default_rng(7).integers(0, 20_000, size, np.uint64)
    )
    indices, inverse = arrays.unordered_distinct(hashes)
    assert np.array_equal(np.sort(hashes[indices]), np.unique(hashes))
    assert (
        np.array_equal(hashes[indices][inverse], hashes)
        and (np.diff(indices) > 0).all()
    )


@pytest.mark.parametrize("known", [[5], [0, 2**64 - 1], [*range(10, 500, 2), 2**63]])
def test_block_lookup_handles_skewed_keys(known):
    block = Block.unpack(
        pa.scalar(Block.pack(np.uint64(known), np.ones((len(known), 1))))
    )
    lookup_keys = [*range(600), 2**63, 2**64 - 1]
    expected = [known.index(key) if key in known else -1 for key in lookup_keys]
    assert block.find(np.uint64(lookup_keys)).tolist() == expected
