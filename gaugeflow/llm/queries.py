"""Queries that run each corpus operator on a directory of tables and return compact audit results.

Texts, spans and token ids are reduced to counts and hashes here; the operators return them in full.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.core.boosting import BoostedTrees
from gaugeflow.llm.core.frames import read_corpus_table, read_documents
from gaugeflow.llm.dedup.near_duplicates import near_duplicate_groups
from gaugeflow.llm.dedup.repeated_bytes import remove_repeated_bytes
from gaugeflow.llm.dedup.repeated_passages import remove_repeated_passages
from gaugeflow.llm.dedup.similar_vectors import similar_vector_groups
from gaugeflow.llm.filters.contamination import contamination_report
from gaugeflow.llm.filters.quality import MIN_QUALITY, fit_quality_model, with_quality
from gaugeflow.llm.filters.toxicity import fit_toxicity_model, with_toxicity
from gaugeflow.llm.formatting.chats import format_chats
from gaugeflow.llm.formatting.packing import pack_documents
from gaugeflow.llm.formatting.tokenizing import TokenizerFile
from gaugeflow.llm.privacy.candidates import PII_KINDS
from gaugeflow.llm.privacy.examples import generate_synthetic_examples
from gaugeflow.llm.privacy.redaction import with_personal_data
from gaugeflow.llm.privacy.span_model import fit_span_model

MIN_TOXICITY = 0.7


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication retains it."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the well-formed ones."""

    def serialize_spans(spans: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            text = F.concat_ws(":", span.kind, span.start, span.end).alias("text")
            return F.struct(
                F.array_position(F.lit(PII_KINDS), span.kind), span.start, text
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_struct))["text"], ","
        )

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    certain_spans = F.filter("personal_data", lambda span: span.certain)
    model = fit_span_model(generate_synthetic_examples(spark))
    return with_personal_data(read_documents(spark, data_dir), model).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("personal_data")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return contamination_report(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and its number of near duplicates with the same label."""
    return similar_vector_groups(read_corpus_table(spark, data_dir, "embeddings"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations that are not a prefix of another, with their loss spans as a string."""
    spans = F.transform(
        "loss_spans", lambda span: F.concat_ws(":", span.start, span.end)
    )
    chats = format_chats(read_corpus_table(spark, data_dir, "conversations"))
    return chats.withColumn("loss_spans", F.array_join(spans, ","))


def repeated_passage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicate passages, and hash the remaining text."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    scored = with_quality(docs, quality_model(spark, docs, data_dir))
    return _to_predictions(scored, "quality_score", _is_quality_holdout(), MIN_QUALITY)


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> BoostedTrees:
    """Fit the quality model on ``docs`` and the labels in ``data_dir``, excluding the holdout."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_quality_holdout()))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences and its checksum."""
    pieces = pack_documents(read_documents(spark, data_dir), TokenizerFile.read())
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    is_holdout = _is_in_fold(1, folds=3)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    scored = with_toxicity(docs, fit_toxicity_model(docs, labels))
    return _to_predictions(scored, "toxicity_score", is_holdout, MIN_TOXICITY)


def repeated_byte_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in long repeated substrings, and hash the remaining bytes."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _is_quality_holdout() -> Column:
    return _is_in_fold(0, folds=5)


def _is_in_fold(fold: int, folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _to_predictions(
    scored: DataFrame, score_col: str, is_holdout: Column, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= threshold).cast("int").alias("predicted"),
    )
