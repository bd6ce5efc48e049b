"""Tests for SuperMinHash near-duplicate grouping against all-pairs Jaccard similarity."""

import random

import numpy as np
import pytest

from gaugeflow.llm.dedup.jaccard import SimilaritySettings
from gaugeflow.llm.dedup.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from gaugeflow.llm.dedup.superminhash import compute_signatures
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, replace_random_words, generate_text, table


def corpus():
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randrange(5, 200)) for _ in range(40)]
    # Variants near the similarity threshold put matching and non-matching texts in the same bucket.
    for base in (generate_text(rng, 150) for _ in range(4)):
        variants = [
            replace_random_words(rng, base, rng.randrange(2, 7)) for _ in range(12)
        ]
        texts += variants + [
            replace_random_words(rng, variant, 2) for variant in variants[:6]
        ]
    chain = [generate_text(rng, 100)]
    for _ in range(15):
        chain.append(replace_random_words(rng, chain[-1], 2))
    boilerplate = generate_text(rng, 100)
    long_text = generate_text(rng, 60_000)
    texts += [*chain, *(f"{boilerplate} {generate_text(rng, 30)}" for _ in range(40))]
    texts += [texts[0]] * 60 + [long_text, replace_random_words(rng, long_text, 100)]
    texts += [
        None,
        None,
        "",
        "",
        " \n\t",
        "One two",
        "ONE\ttwo ",
        "one two three",
        "É",
        "é",
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    texts += ["x " * 50, "x " * 5]
    rng.shuffle(texts)
    docs = list(enumerate(texts, -5))
    return [
        *docs,
        docs[7],
        (None, boilerplate),
        (None, boilerplate),
        (docs[9][0], chain[3]),
    ]


def test_groups_match_brute_force(spark, many_partitions):
    docs = corpus()
    groups_df = near_duplicate_groups(table(spark, docs))
    assert groups_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert to_multiset(groups_df.collect()) == to_multiset(
        brute_force.near_duplicate_groups(docs)
    )


def test_dense_cluster_near_threshold_matches_brute_force(spark, at_scale):
    block_shingles = 700 if at_scale else SimilaritySettings.block_shingles
    rng = random.Random(21)
    base = generate_text(rng, 100)
    docs = [(doc_id, replace_random_words(rng, base, 2)) for doc_id in range(80)]
    groups_df = near_duplicate_groups(
        table(spark, docs), SimilaritySettings(block_shingles=block_shingles)
    )
    expected = brute_force.near_duplicate_groups(docs)
    assert 1 < sum(is_kept for *_, is_kept in expected) < 70
    assert to_multiset(groups_df.collect()) == to_multiset(expected)


def test_finds_duplicate_pair_when_bucket_leaders_match_neither_document(spark):
    rng = random.Random(3)
    base = generate_text(rng, 200)
    # Every LSH band shared by the last two texts also occurs in one of the many longer texts.
    texts = [f"{base} {generate_text(rng, 80)}" for _ in range(80)] + [
        base,
        f"{base} {generate_text(rng, 3)}",
    ]
    docs = list(enumerate(texts))
    rows = near_duplicate_groups(table(spark, docs)).collect()
    assert [(row.doc_id, row.component_id) for row in rows if not row.kept] == [
        (81, 80)
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = "a b c d e f g h i"
    other_text = "j k l m n o"
    rows = [
        (3, text),
        (1, text),
        (1, text),
        (2, other_text),
        (None, other_text),
        (4, None),
        (5, None),
    ]
    docs_df = table(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_multiset(rows[2:])


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    size, trials = 128, 600
    universe = np.random.default_rng(0).integers(0, 2**64, (trials, 40), np.uint64)
    offsets = np.arange(trials + 1) * 30
    overlapping = universe[:, :30], universe[:, 10:]
    first, second = (
        compute_signatures(sets.ravel(), offsets, size) for sets in overlapping
    )
    estimates = (first == second).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * (0.5 * 0.5 / size)


def test_union_signature_is_elementwise_minimum_despite_early_stopping():
    elements = np.random.default_rng(1).integers(0, 2**64, 300, np.uint64)
    singleton_signatures = compute_signatures(elements, np.arange(301), 64)
    assert (np.sort(singleton_signatures >> 48, axis=1) == np.arange(64)).all()
    assert (
        compute_signatures(elements, np.array([0, 300]), 64)
        == singleton_signatures.min(axis=0)
    ).all()


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilaritySettings(threshold=0)
