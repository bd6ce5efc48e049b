"""End-to-end corpus pipeline tests. The low-quality text and email address are synthetic."""

import random
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import to_multiset, replace_random_words, generate_text, table


def run(spark, data_dir, monkeypatch, docs, labels, items):
    """Run the pipeline and return its result plus a list of its input and intermediate outputs."""
    tables = {
        "documents": (docs, "text string, doc_id long, lang string, n_chars long"),
        "labels": (labels, "doc_id long, quality int"),
        "benchmark": (items, "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    monkeypatch.setattr(corpus_pipeline, "new_run_folder", lambda *_: str(data_dir))
    packed_df = corpus_pipeline.run(spark, str(data_dir))
    names = ["documents.parquet", *(name for name, _ in corpus_pipeline.STAGES[:-1])]
    return packed_df, [spark.read.parquet(str(Path(data_dir, name))) for name in names]


def test_each_stage_processes_previous_stage_output(
    spark, tmp_path, monkeypatch, tokenizer_file
):
    rng = random.Random(20)
    clean = {doc_id: generate_text(rng, rng.randrange(80, 400)) for doc_id in range(60)}
    clean |= {60: generate_text(rng, 30_000), None: generate_text(rng, 100)}
    low_quality = {
        100 + n: f"{generate_text(rng, 2)} $$$ ".upper() * 40 for n in range(30)
    } | {130: "", 131: None}
    item = generate_text(rng, 30)
    email_body = generate_text(rng, 300)
    injected = {
        200: replace_random_words(rng, clean[3], 1),
        201: f"{generate_text(rng, 99)} {item}",
    }
    injected[202] = f"{email_body} x@y.z"
    rows = [*(clean | low_quality | injected).items(), (5, clean[5])]
    docs = [(text, doc_id, None, text and len(text) or 0) for doc_id, text in rows]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in [*clean, *low_quality]]

    packed_df, (input_df, *stage_dfs) = run(
        spark, tmp_path, monkeypatch, docs, labels, [(1, item)]
    )

    expected_ids = [
        [*clean, 5, *injected],
        [*clean, 201, 202],
        [*clean, 202],
        [*clean, 202],
    ]
    for stage_df, doc_ids in zip(stage_dfs, expected_ids, strict=True):
        assert stage_df.dtypes == input_df.dtypes
        assert to_multiset(stage_df.select("doc_id").collect()) == to_multiset(
            zip(doc_ids)
        )
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()

    tokenizer = Tokenizer.from_str(tokenizer_file.definition)
    tokens_by_doc = {}
    for chunk in packed_df.orderBy("piece").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.token_ids, "<u4").tolist()
        )
    texts = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    }
    assert texts == clean | {202: f"{email_body} [EMAIL]"}


def test_empty_tables_pass_through_every_stage(spark, tmp_path, monkeypatch):
    packed_df, tables = run(spark, tmp_path, monkeypatch, [], [], [])
    assert [df.count() for df in (packed_df, *tables)] == [0] * 6
