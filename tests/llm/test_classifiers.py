"""Tests for the quality and toxicity models on held-out rows. Junk and insults are synthetic."""

import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from gaugeflow.llm.core import waves
from gaugeflow.llm.core.shards import Shards
from gaugeflow.llm.core.texts import Texts
from gaugeflow.llm.filters import kneser_ney
from gaugeflow.llm.filters.kneser_ney import WHOLE, LanguageModels
from gaugeflow.llm.filters.quality import (
    fit_quality_model,
    filter_by_quality,
    with_quality,
)
from gaugeflow.llm.filters.text_statistics import text_statistics
from gaugeflow.llm.filters.toxicity import fit_toxicity_model, with_toxicity
from gaugeflow.llm.filters.vocabulary import split_words
from gaugeflow.session import get_shared_dir
from tests.llm.corpora import replace_random_words, generate_text, table, words

INSULTS = ["grumph", "Snarlwit", "blargish", "blargington", "blargify"]
EDGE_CASE_ROWS = [
    (None, None),
    (-1, ""),
    (-1, ""),
    (-2, " !\n"),
    (-3, generate_text(random.Random(0), 300_000)),
]


def junk(rng):
    tokens = words(rng, rng.randrange(20, 200))
    return rng.choice(
        ["$$$ ".join(tokens), " ".join(tokens).upper(), " ".join(tokens[:3] * 40)]
    )


def insulting(rng):
    tokens = generate_text(rng, rng.randrange(30, 200)).split(" ")
    for _ in range(2 + len(tokens) // 40):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def make_labelled_corpus(make_text):
    """Build 600 documents, generating every fourth one with ``make_text``."""
    rng = random.Random(15)
    texts = [
        make_text(rng) if n % 4 == 0 else generate_text(rng, rng.randrange(30, 200))
        for n in range(600)
    ]
    return list(enumerate(texts))


def train_language_models(spark, rows):
    """Train Kneser-Ney language models on ``(label, text)`` rows."""
    return LanguageModels.estimate(Shards.of(table(spark, rows)), discount=0.75)


def last_word_probabilities(spark, models, texts):
    """Return last-word probabilities, with one row per text and one column per class."""

    def select_last_word(rows, offsets, probs):
        return pa.table(
            {"number": rows["doc_id"], "both": probs[1, offsets[1:] - 1].tolist()}
        )

    shards = Shards.of(table(spark, list(enumerate(texts))))
    results = models.apply(
        shards, [WHOLE], select_last_word, "number long, both array<double>"
    ).collect()
    return np.array([class_probs for _, class_probs in sorted(results)])


def test_quality_model_learns_from_bounded_sample_regardless_of_partitioning(spark):
    rows = make_labelled_corpus(junk)
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)] + [
        (None, 1),
        (-1, None),
    ]
    docs = table(spark, rows + EDGE_CASE_ROWS)
    labels = table(spark, label_rows, "doc_id long, quality int")
    model = fit_quality_model(docs, labels, max_train_rows=200)
    refitted = fit_quality_model(
        table(spark, rows * 2, partitions=5), labels, max_train_rows=200
    )
    assert np.array_equal(model.leaves, refitted.leaves)
    assert not np.array_equal(model.leaves, fit_quality_model(docs, labels).leaves)

    scored = with_quality(docs, model).select("doc_id", "quality_score").collect()
    scores = dict(scored)
    assert len(scored) == docs.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[None] == scores[-1]
    assert np.mean([(scores[n] >= 0.3) == (n % 4 > 0) for n in range(400, 600)]) >= 0.98
    filtered = filter_by_quality(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert filtered.count() == sum(score >= 0.3 for _, score in scored)


def test_text_statistics_match_hand_computed_values():
    stats = text_statistics(Texts.from_arrow(pa.array(["Go go on.\n#1\n#1", None])))
    expected = {
        "bytes": 15,
        "words": 5,
        "lines": 3,
        "upper_share": 1 / 15,
        "symbol_share": 2 / 15,
        "stutter_share": 2 / 4,
        "repeated_word_share": 2 / 5,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 1 / 3,
    }
    assert {name: stats[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in stats.values())


def test_toxicity_model_learns_insults_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(16)
    rows = make_labelled_corpus(insulting)
    base_text = f"{insulting(rng)} the bystander word {insulting(rng)}"
    rows += [(1000 + 4 * n, replace_random_words(rng, base_text, 1)) for n in range(40)]
    label_rows = [
        (doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows if not 400 <= doc_id < 600
    ]
    probes = [
        (-4, f"{generate_text(rng, 20)} bystander"),
        (-5, f"BLARGINESS {generate_text(rng, 20)} blargiest"),
    ]
    docs = table(spark, rows + EDGE_CASE_ROWS + probes)
    labels = table(
        spark, [*label_rows, (None, 1), (-1, 0), (-2, None)], "doc_id long, toxic int"
    )

    scored = with_toxicity(docs, fit_toxicity_model(docs, labels))
    scores = dict(scored.select("doc_id", "toxicity_score").collect())
    assert scored.count() == docs.count()
    assert (
        np.mean([(scores[n] >= 0.7) == (n % 4 == 0) for n in range(400, 600)]) >= 0.98
    )
    assert scores[None] == scores[-1] == scores[-2] == 0
    assert max(scores[-3], scores[-4]) < 0.3 and scores[-5] >= 0.7


def test_distinguishes_harmless_word_from_identical_toxic_stem(spark):
    rng = random.Random(18)
    rows = [
        (
            n % 2,
            f"{generate_text(rng, 5)} blarg {generate_text(rng, 5)} {f'blarg{n}' * (n % 2)} {generate_text(rng, 5)}",
        )
        for n in range(200)
    ]
    models = train_language_models(spark, [*rows, (0, "a b"), (1, None)])

    nontoxic_probs, toxic_probs = last_word_probabilities(
        spark, models, ["new blarg", "new blargish"]
    ).T

    harmless_ratio, derived_ratio = toxic_probs / nontoxic_probs
    assert harmless_ratio == pytest.approx(1, abs=0.2) and derived_ratio > 50


def test_toxicity_model_learns_rare_insults_and_multiword_phrases(spark):
    rng = random.Random(23)

    def make_text(*phrases):
        return " ".join(f"{generate_text(rng, 12)} {phrase}" for phrase in phrases)

    phrases_by_label = [("go", "eat", "sand"), ("go eat sand", "", "")]
    rows = [(n, make_text(*phrases_by_label[n % 4 == 0])) for n in range(400)]
    rows += [(400 + 4 * n, make_text("snarlwit", "", "")) for n in range(3)]
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    filler = generate_text(rng, 20)
    probes = ["go eat sand", "sand eat go", "snarlwit", "unheard"]
    docs = table(spark, [(None, f"{filler} {probe}") for probe in probes])
    model = fit_toxicity_model(
        table(spark, rows), table(spark, label_rows, "doc_id long, toxic int")
    )

    scored = with_toxicity(docs, model)

    scores = {
        row.text[len(filler) + 1 :]: row.toxicity_score for row in scored.collect()
    }
    assert scored.columns == docs.columns
    assert scores["go eat sand"] >= 0.7 and scores["sand eat go"] < 0.3
    assert scores["snarlwit"] >= 0.7 and scores["unheard"] < 0.3


@pytest.mark.parametrize(
    "fit, apply, column",
    [
        (fit_quality_model, with_quality, "quality_score"),
        (fit_toxicity_model, with_toxicity, "toxicity_score"),
    ],
)
def test_model_without_labels_returns_neutral_score(spark, fit, apply, column):
    model = fit(
        table(spark, []), table(spark, [], "doc_id long, quality int, toxic int")
    )
    assert apply(table(spark, []), model).collect() == []
    assert apply(table(spark, [(1, "any text")]), model).first()[column] == 0.5


def test_kneser_ney_matches_reference_and_sums_to_one(spark):
    rng = random.Random(17)
    letters = "abcde"
    discount = 0.75
    texts = [rng.choices("abcd", [9, 3, 2, 1], k=150), [*rng.choices("abc", k=40), "e"]]
    models = train_language_models(
        spark, [(label, " ".join(text)) for label, text in enumerate(texts)]
    )
    trigrams = list(product(letters + "z", letters + "z", letters))
    actual = last_word_probabilities(spark, models, map(" ".join, trigrams))

    counts_by_label = []
    for text in texts:
        padded = [*"^^^", *text]
        ngrams_by_order = {4: set(zip(padded, padded[1:], padded[2:], padded[3:]))}
        for order in (3, 2, 1):
            ngrams_by_order[order] = Counter(
                ngram[1:] for ngram in ngrams_by_order[order + 1]
            )
        counts_by_label.append(ngrams_by_order)

    def unigram_prob(word, label):
        if word == "any other":
            return 1 - sum(unigram_prob(letter, label) for letter in letters)
        counts = counts_by_label[label][1]
        count = counts[word,]
        uniform_mass = discount * len(counts) / (len(letters) + 1)
        # A letter is the only known continuation at each of the four steps after its shortest stem.
        step_prob = (count - discount / 2) / count if count else 1 / 2
        return (max(count - discount, 0) + uniform_mass) / counts.total() * step_prob**4

    def ngram_prob(ngram, label):
        if len(ngram) == 1:
            return unigram_prob(ngram[0], label)
        pseudocounts = Counter(
            {
                other: 1 / n
                for other, n in counts_by_label[1 - label][len(ngram)].items()
            }
        )
        counts = counts_by_label[label][len(ngram)] | pseudocounts
        backoff_prob = ngram_prob(ngram[1:], label)
        context_counts = [n for other, n in counts.items() if other[:-1] == ngram[:-1]]
        discounted = counts[ngram] - discount * min(counts[ngram], 1)
        n_types = sum(min(n, 1) for n in context_counts)
        missing_mass = max(1 - sum(context_counts), 0)
        return (discounted + (discount * n_types + missing_mass) * backoff_prob) / (
            sum(context_counts) + missing_mass
        )

    for label, probs in enumerate(actual.T):
        assert probs.tolist() == pytest.approx(
            [ngram_prob(ngram, label) for ngram in trigrams]
        )
        oov_probs = [
            ngram_prob((*ngram[:2], "any other"), label)
            for ngram in trigrams[:: len(letters)]
        ]
        assert probs.reshape(-1, len(letters)).sum(axis=1) + oov_probs == pytest.approx(
            1
        )
        assert probs.min() > 0 and min(oov_probs) > 0


def test_large_model_does_not_prune_words_or_ngrams(spark):
    text_expr = "array_join(transform(sequence(1, 1000), n -> concat('w', id * 1000 + n)), ' ') AS text"
    models = LanguageModels.estimate(
        Shards.of(spark.range(1001).selectExpr("1 AS doc_id", text_expr)), discount=0.75
    )
    (total_count,) = models.table.selectExpr(f"sum(count_{2 * WHOLE + 1})").first()
    # Each word is counted as a unigram, under four stems, and as the end of a bigram and a trigram.
    assert total_count == 7 * 1_001_000


def test_stored_model_is_compact_and_uses_bucketed_scan(spark):
    rng = random.Random(24)
    rows = [
        (n % 4, " ".join(f"w{rng.randrange(2000)}" for _ in range(500)))
        for n in range(400)
    ]
    models = train_language_models(spark, rows)

    scored = models.apply(Shards.of(table(spark, rows)), [WHOLE], print, "doc_id long")
    assert "Bucketed: true" in scored._jdf.queryExecution().executedPlan().toString()
    files = [Path(uri.removeprefix("file:")) for uri in models.table.inputFiles()]
    assert 0 < sum(file.stat().st_size for file in files) < 10 * 2 * 200_000
    assert not [
        entry for entry in spark.catalog.listTables() if entry.name.startswith("ngrams")
    ]


def test_multi_wave_toxicity_matches_single_wave_and_removes_scratch_files(
    spark, monkeypatch
):
    rows = make_labelled_corpus(insulting)
    docs = table(spark, rows + rows[:9] + EDGE_CASE_ROWS[:-1])
    labels = table(
        spark, [(n, int(n % 4 == 0)) for n in range(100)], "doc_id long, toxic int"
    )

    def fit_and_score():
        scored = with_toxicity(docs, fit_toxicity_model(docs, labels)).orderBy("doc_id")
        return [row.toxicity_score for row in scored.collect()]

    single_wave_scores = fit_and_score()
    monkeypatch.setattr(waves, "_WAVE_BYTES", 1)
    monkeypatch.setattr(kneser_ney, "_BUCKET_BYTES", 5000)
    monkeypatch.setattr("gaugeflow.llm.filters.toxicity._CALIBRATION_WAVES", 2)
    monkeypatch.setattr("gaugeflow.llm.filters.toxicity._SCORING_WAVES", 2)
    assert fit_and_score() == pytest.approx(single_wave_scores)
    assert not list(Path(get_shared_dir(spark).removeprefix("file:")).glob("scratch-*"))


def test_scoring_waves_share_one_corpus_scan(spark, monkeypatch):
    rows = make_labelled_corpus(insulting)[:40]
    rows_read = spark.sparkContext.accumulator(0)
    docs = table(spark, rows)
    labels = table(
        spark, [(n, int(n % 4 == 0)) for n in range(40)], "doc_id long, toxic int"
    )
    model = fit_toxicity_model(docs, labels)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(waves, "_WAVE_BYTES", 1)
    monkeypatch.setattr("gaugeflow.llm.filters.toxicity._SCORING_WAVES", 3)
    scored = with_toxicity(docs.mapInArrow(count_rows, docs.schema), model).collect()

    assert len(scored) == len(rows) and all(
        0 <= row.toxicity_score <= 1 for row in scored
    )
    # The corpus is scanned three times: to measure it, to score it, and to join the scores back.
    assert rows_read.value == 3 * len(rows)


def test_pretokenized_input_with_per_shard_model_part_matches_raw_text_probabilities(
    spark,
):
    texts = [
        "Größe über alles",
        None,
        "a b a b c",
        " !",
        "unbelievably unbelievable",
        "a B c",
    ]
    models = train_language_models(
        spark, [(n % 4, text) for n, text in enumerate(texts)]
    )
    docs = table(spark, list(enumerate([*texts, "unbeliever a b größer"])))

    def tokenize_each_row(batches):
        for batch in batches:
            for row in (batch.slice(n, 1) for n in range(len(batch))):
                yield row.set_column(1, "text", split_words(row["text"]))

    def select_doc_probs(rows, offsets, *part_probs):
        doc_probs = [
            part_probs[doc_id % len(part_probs)][:, start:end].ravel()
            for doc_id, start, end in zip(
                rows["doc_id"].to_pylist(), offsets, offsets[1:]
            )
        ]
        return pa.table({"doc_id": rows["doc_id"], "found": doc_probs})

    schema = "doc_id long, found array<double>"
    tokenized = Shards.of(docs, convert=tokenize_each_row)
    actual = models.apply(
        tokenized,
        lambda rows: [rows["doc_id"][0].as_py() % 2],
        select_doc_probs,
        schema,
    )
    expected = models.apply(
        Shards.of(docs), kneser_ney.HALVES, select_doc_probs, schema
    ).collect()
    assert len(expected) == 7 and sorted(actual.collect()) == sorted(expected)
