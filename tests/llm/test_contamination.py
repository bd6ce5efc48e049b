"""Tests for benchmark contamination detection and the SimHash index guarantees."""

import random
import re

import pytest
from pyspark.sql import functions as F

from gaugeflow.llm.filters.contamination import (
    MatchSettings,
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from gaugeflow.llm.filters.simhash import (
    block_error_masks,
    block_keys,
    with_fingerprints,
)
from gaugeflow.session import create_small_dataframe
from tests.llm.corpora import (
    to_multiset,
    replace_random_words,
    generate_text,
    table,
    words,
)

ITEM_FIELDS = "item_id long, text string"


def weighted_similarity(first, second):
    bigrams = [re.findall(r"(?=\b(\w+ \w+))", text) for text in (first, second)]
    x, y = map(set, bigrams)
    return sum(map(len, x & y)) / sum(map(len, x | y))


def test_finds_copies_at_any_offset_without_false_positives(spark):
    rng = random.Random(8)
    lengths = [5, 6, 8, 9, 13, 14, 19, 20, 29, 30, 41, 42, 61, 62, 85, 86, 300]
    items = [
        (item_id, " ".join(words(rng, length)))
        for item_id, length in enumerate(lengths)
    ]
    docs, expected = [], []
    for item_id, item in items:
        for start in [*range(25), 20_000][: 26 if item_id == 5 else 25]:
            copy = (
                item.title()
                .replace("Ss", "ß")
                .replace(" ", rng.choice([" ", ", ", "!\n"]))
            )
            expected.append((len(docs), item_id, 1.0, start))
            docs.append(
                (
                    len(docs),
                    f"{generate_text(rng, start)} {copy} {generate_text(rng, start % 3)}",
                )
            )
        docs.append((len(docs), " ".join(reversed(item.split()))))
        docs.append((len(docs), generate_text(rng, 500)))
    matches_df = find_benchmark_matches(
        table(spark, docs), table(spark, items, ITEM_FIELDS)
    )
    assert to_multiset(matches_df.drop("text_hash").collect()) == to_multiset(expected)


def test_edited_copy_similarity_is_accurate_regardless_of_index_size(spark):
    rng = random.Random(9)
    items = [
        (item_id, " ".join(words(rng, rng.randrange(20, 60)))) for item_id in range(60)
    ]
    copies = {item_id: replace_random_words(rng, item, 1) for item_id, item in items}
    docs = [
        (key, f"{generate_text(rng, key)} {copy} {generate_text(rng, 9)}")
        for key, copy in copies.items()
    ]
    tables = table(spark, docs), table(spark, items, ITEM_FIELDS)
    matches = find_benchmark_matches(*tables).collect()
    assert len(matches) == len(items)
    for match in matches:
        exact = weighted_similarity(items[match.item_id][1], copies[match.doc_id])
        assert exact - 1e-9 <= match.similarity <= exact + 0.05
    assert to_multiset(
        find_benchmark_matches(*tables, MatchSettings(index_rows=100_000)).collect()
    ) == to_multiset(matches)


def test_finds_copies_within_hamming_radius_without_exact_window_match(spark):
    rng = random.Random(22)
    items = [(item_id, " ".join(words(rng, 90))) for item_id in range(20)]
    docs = []
    for item_id, item in items:
        copy = item.split()
        for i in range(8, 90, 16):
            copy[i], copy[i + 1] = copy[i + 1], copy[i]
        copy[45] = "changed"
        docs.append((item_id, " ".join(copy)))
    tables = table(spark, docs), table(spark, items, ITEM_FIELDS)
    assert find_benchmark_matches(*tables).filter("doc_id = item_id").count() == len(
        items
    )


def test_heavily_edited_copies_match_brute_force(spark, at_scale):
    rng = random.Random(24)
    items = [
        (item_id, " ".join(words(rng, rng.randrange(8, 70)))) for item_id in range(40)
    ]
    docs, expected = [], []
    for doc_id, (item_id, item) in enumerate(items * 8):
        size = len(item.split())
        copy = replace_random_words(
            rng, item, rng.randint(size // 10, size // 5 + 1)
        ).split()
        copy.insert(rng.randrange(size), "added")
        del copy[rng.randrange(size)]
        tokens = [*words(rng, doc_id % 7 * 5), *copy, *words(rng, doc_id % 3 * 5)]
        docs.append((doc_id, " ".join(tokens)))
        spans = [
            (max(start, 0), start + size) for start in range(2 - size, len(tokens) - 1)
        ]
        best_score, start = max(
            (weighted_similarity(item, " ".join(tokens[a:b])), -a) for a, b in spans
        )
        if best_score >= 0.5:
            expected.append((doc_id, item_id, best_score, -start))
    matches_df = find_benchmark_matches(
        table(spark, docs), table(spark, items, ITEM_FIELDS)
    )
    assert 0 < len(expected) < len(docs)
    assert to_multiset(
        matches_df.filter("similarity >= 0.5").drop("text_hash").collect()
    ) == to_multiset(expected)


def test_matches_contiguous_half_of_item_but_not_shorter_quotes(spark):
    rng = random.Random(25)
    item, docs, expected = words(rng, 59), [], []
    for size in (20, 28, 29, 35):
        for start in range(60 - size):
            n_before = n_after = 40
            if size >= 29:
                n_before, n_after = start % 4 * 9, start
                expected.append(len(docs))
            quote = " ".join(item[start : start + size])
            docs.append(
                (len(docs), f"{'before ' * n_before}{quote}{' after' * n_after}")
            )
    benchmark_df = table(spark, [(1, " ".join(item))], ITEM_FIELDS)
    matches = find_benchmark_matches(table(spark, docs), benchmark_df).collect()
    assert sorted(match.doc_id for match in matches) == expected
    assert min(match.similarity for match in matches) < 0.5


def test_rows_with_null_or_duplicate_ids_are_reported_and_dropped_by_text(spark):
    item = " ".join(words(random.Random(10), 10))
    clean = [
        (1, "nothing to see"),
        (None, "nor here"),
        (2, None),
        (3, ""),
        (4, "ba de"),
    ]
    docs_df = table(spark, [*clean, (1, item), (None, item), (5, item), (5, item)])
    items = [(None, item), (7, item), (7, item), (8, None), (9, ""), (10, "ba de")]
    benchmark_df = table(spark, items, ITEM_FIELDS)

    report_df = contamination_report(docs_df, benchmark_df).withColumn(
        "matches", F.size("matches")
    )
    flagged = [(doc_id, True, 2) for doc_id in (1, None, 5, 5)]
    assert to_multiset(report_df.collect()) == to_multiset(
        [(doc_id, False, 0) for doc_id, _ in clean] + flagged
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert to_multiset(clean_df.select("doc_id", "text").collect()) == to_multiset(
        clean
    )


def test_returns_no_matches_when_either_table_is_empty(spark):
    rows = [(1, "one two three four five six")]
    for docs, items in ((rows, []), ([], rows)):
        assert (
            find_benchmark_matches(
                table(spark, docs), table(spark, items, ITEM_FIELDS)
            ).count()
            == 0
        )


def test_fingerprint_is_bitwise_majority_of_window_hashes(spark):
    rng = random.Random(11)
    hashes = [rng.randrange(-(2**63), 2**63) for _ in range(40)]
    rows = [(hashes, width, 3) for width in (1, 5, 15, 23, 31)]
    hashes_df = create_small_dataframe(
        spark, rows, "hashes array<long>, width int, stride int"
    )
    actual = (
        with_fingerprints(hashes_df, 31)
        .select("width", "place", "fingerprint")
        .collect()
    )

    def bitwise_majority(window):
        bit_counts = [sum(value >> bit & 1 for value in window) for bit in range(64)]
        return sum(
            (2 * count > len(window)) << bit for bit, count in enumerate(bit_counts)
        )

    assert to_multiset(
        (width, start, value % 2**64) for width, start, value in actual
    ) == to_multiset(
        (width, start, bitwise_majority(hashes[start : start + width]))
        for _, width, _ in rows
        for start in range(0, 41 - width, 3)
    )


@pytest.mark.parametrize("radius", [3, 7, 11])
def test_fingerprints_within_hamming_radius_share_a_block_key(spark, radius):
    rng = random.Random(radius)
    pairs = []
    for _ in range(300):
        value, mask = rng.getrandbits(64), sum(
            1 << bit for bit in rng.sample(range(64), radius)
        )
        pairs.append((value - 2**63, (value ^ mask) - 2**63))
    keys_df = create_small_dataframe(spark, pairs, "x long, y long").select(
        *(block_keys(c, "7") for c in "xy")
    )
    error_masks = block_error_masks(radius)
    for index_keys, probe_keys in keys_df.collect():
        assert {key ^ mask for key in index_keys for mask in error_masks} & set(
            probe_keys
        )
