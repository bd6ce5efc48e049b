"""Tests for passage- and byte-level deduplication against brute-force indexes of all windows."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeflow.llm.core.arrays import mix_hashes
from gaugeflow.llm.dedup.burrows_wheeler import lcp_array, suffix_array
from gaugeflow.llm.dedup.recompression import interior_hashes
from gaugeflow.llm.dedup.repeated_bytes import remove_repeated_bytes
from gaugeflow.llm.dedup.repeated_passages import remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    replace_random_words,
    generate_text,
    table,
    words,
)

# Small enough that duplicates occur both within and across shards.
SHARD_BYTES = 6000


def corpus():
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randrange(1, 300)) for _ in range(30)]
    texts += [
        replace_random_words(rng, text, len(text) // 600) for text in texts[:15]
    ] + [texts[3]] * 10
    passages = [" ".join(words(rng, count)) for count in (12, 13, 14, 60, 150)]
    passages += [
        "".join(rng.choices("abcdefgh", k=size)) for size in (397, 398, 399, 400, 401)
    ]
    for passage in passages * 4:
        texts.append(
            f"{generate_text(rng, rng.randrange(30))} {passage} {generate_text(rng, rng.randrange(30))}"
        )
    repeated_text = generate_text(rng, 120)
    texts += [
        f"{repeated_text} and {repeated_text}",
        passages[3].replace(" ", "\t\n"),
        passages[3].upper(),
    ]
    texts += [
        None,
        "",
        " \n",
        "a" * 400,
        "b" * 401,
        "ab" * 500,
        "é" * 300,
        "la " * 200,
        "la " * 13,
    ]
    texts += [
        "do re " * 90,
        "mi mi fa " * 60,
        f"{generate_text(rng, 30_000)} {passages[4]}",
    ]
    rng.shuffle(texts)
    docs = list(enumerate(texts, -3))
    duplicate_row_text = generate_text(rng, 150)
    return [
        *docs,
        (900, duplicate_row_text),
        (900, duplicate_row_text),
        (None, passages[4]),
        (2**62, passages[4]),
    ]


@pytest.mark.parametrize("width", [13, 2, 50])
def test_passage_deduplication_matches_brute_force(spark, width):
    docs = corpus()
    rows = remove_repeated_passages(table(spark, docs), width, SHARD_BYTES).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            " ".join(brute_force.split_words(row.text)),
        )
        for row in rows
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force.without_repeated_passages(docs, width)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = table(spark, [(2, "Né\t x y  z\n\nend x y z"), (1, "x y z")])
    rows = {row.doc_id: row for row in remove_repeated_passages(docs_df, 3).collect()}
    assert (rows[1].text, rows[1].removed) == ("x y z", [])
    assert (rows[2].text, rows[2].removed) == ("Né\t end ", [(5, 13), (17, 22)])


@pytest.mark.parametrize(
    "width, crowded_above", [(400, 1000), (400, 3), (30, 1000), (3, 1000)]
)
def test_byte_deduplication_matches_brute_force(spark, width, crowded_above):
    docs = corpus()
    rows = remove_repeated_bytes(
        table(spark, docs), width, crowded_above, SHARD_BYTES
    ).collect()
    actual = [
        (row[0], bytes(row.kept), *row[2:4], tuple(map(tuple, row.removed)))
        for row in rows
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force.without_repeated_bytes(docs, width)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = (
        " ".join(words(random.Random(5), 100)).encode("ascii", "ignore").decode()[:420]
    )
    docs_df = spark.createDataFrame(
        [(1, text[:210]), (2, text[210:]), (3, text)], ["doc_id", "text"]
    )
    assert {
        row.n_removed for row in remove_repeated_bytes(docs_df.coalesce(1)).collect()
    } == {0}


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_removes_nothing_from_empty_or_null_input(spark, operator, rows):
    assert [row.n_removed for row in operator(table(spark, rows)).collect()] == [
        0
    ] * len(rows)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60), st.integers(1, 20))
def test_equal_windows_have_equal_interior_hashes_in_any_context(tokens, width):
    tokens = [*tokens, 1, 1, *tokens, 0, *tokens[::-1], *tokens]
    starts = np.arange(max(len(tokens) - width + 1, 0))
    hashes = interior_hashes(mix_hashes(np.array(tokens, np.uint64)), starts, width)
    windows = [tuple(tokens[start : start + width]) for start in starts]
    assert len(set(zip(windows, hashes.tolist()))) == len(set(windows))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=80), st.integers(1, 30)
)
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(values, limit):
    data = np.array(values * 2 + values[:3], np.uint8)
    suffixes = suffix_array(data, limit)
    cyclic_data = bytes(data) * (limit + 1)
    prefixes = [cyclic_data[start : start + limit] for start in suffixes]
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert prefixes == sorted(prefixes)
    assert lcp_array(data[suffixes - 1], limit).tolist() == expected
