"""Tests for sequence packing: exact token ID round trips and sequence counts against best-fit."""

import json
import os
import random
import tracemalloc
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugeflow.llm.formatting.packing import assemble_sequences, pack_documents
from gaugeflow.llm.formatting.packing_plan import plan_packing
from gaugeflow.llm.formatting.tokenizing import Encoder, TokenizerFile
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, generate_text, table

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　aZ9é€😀.,)'",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


def decode_token_ids(blob):
    return tuple(np.frombuffer(blob, "<u4").tolist())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(18)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = Encoder(TokenizerFile.read(path))
    tokenizer = Tokenizer.from_file(path)
    for count in (0, 1500, 1500):
        texts = [
            None,
            *(
                "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
                for _ in range(count)
            ),
        ]
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_word_cache_uses_little_memory_and_avoids_reencoding(
    tokenizer_file, monkeypatch
):
    texts = pa.array(["".join(f" w{n}" for n in range(30_000))])
    encoder = Encoder(tokenizer_file)
    encoder.encode(pa.array(["warm up"]))
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    checksum = int(encoder.encode(texts)[0].sum())
    python_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert python_bytes + pa.total_allocated_bytes() - initial_arrow_bytes < 60 * 30_000

    monkeypatch.setattr(encoder, "_tokenizer", None)
    assert encoder.encode(texts)[0].sum() == checksum


def test_add_prefix_space_disables_word_splitting(tokenizer_file):
    config = json.loads(tokenizer_file.definition)
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert tokenizer_file.splits_around_words()
    assert not TokenizerFile(json.dumps(config)).splits_around_words()


def test_every_token_is_packed_once_and_sequences_have_no_gaps(spark, tokenizer_file):
    rng, capacity = random.Random(19), 128
    texts = [generate_text(rng, rng.randrange(1, 90)) for _ in range(300)] + [
        generate_text(rng, 20_000)
    ]
    texts += [None, "", *(" a" * count for count in (126, 127, 128, 255, 256))]
    docs = [*enumerate(texts), *[(7, texts[7])] * 50, (None, "no id")]
    packed_df = pack_documents(table(spark, docs), tokenizer_file, capacity)
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )

    tokenizer = Tokenizer.from_str(tokenizer_file.definition)
    expected = []
    for doc_id, text in docs:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        ends = range(len(ids), 0, -capacity)[::-1]
        for index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append((doc_id, index, start, end - start, ids[start:end]))
    assert to_multiset(
        (*chunk[:4], decode_token_ids(chunk.token_ids)) for chunk in chunks
    ) == to_multiset(expected)

    sequences = sorted(assemble_sequences(packed_df).collect())
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    for index, group in groupby(chunks, lambda chunk: chunk.sequence_id):
        sequence_chunks = list(group)
        *offsets, total = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and total <= capacity
        assert sequences[index].token_ids == b"".join(
            chunk.token_ids for chunk in sequence_chunks
        )
    lengths = [chunk.length for chunk in chunks]
    assert len(sequences) <= brute_force.best_fit_decreasing(lengths, capacity) + 1


def test_empty_table_produces_no_sequences(spark, tokenizer_file):
    assert pack_documents(table(spark, []), tokenizer_file).collect() == []


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 48), st.integers(1, 10**10)), st.integers(1, 12))
def test_plan_assigns_every_chunk_within_capacity(histogram, groups):
    assigned_counts = Counter()
    for layout in plan_packing(histogram, 48, groups):
        assert layout.count > 0 and 0 < layout.used <= 48
        for length, n_chunks in layout.runs:
            assigned_counts[length] += layout.count * n_chunks
    assert assigned_counts == histogram


def test_plan_is_near_optimal_on_best_fit_worst_case():
    # Best-fit decreasing uses 11/9 times the optimal number of sequences on this input.
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert brute_force.best_fit_decreasing(Counter(histogram).elements(), 1000) == 1100
    assert sum(layout.count for layout in plan_packing(histogram, 1000)) <= 902
