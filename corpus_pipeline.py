"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.core.frames import read_corpus_table, read_documents
from gaugeflow.llm.dedup.near_duplicates import drop_near_duplicates
from gaugeflow.llm.filters.contamination import drop_contaminated
from gaugeflow.llm.filters.quality import filter_by_quality
from gaugeflow.llm.formatting.packing import assemble_sequences, pack_documents
from gaugeflow.llm.formatting.tokenizing import TokenizerFile
from gaugeflow.llm.privacy.examples import generate_synthetic_examples
from gaugeflow.llm.privacy.redaction import redact
from gaugeflow.llm.privacy.span_model import fit_span_model
from gaugeflow.llm.queries import quality_model
from gaugeflow.session import build_session, new_run_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Null text is scored as empty and duplicates get the same result. Without labels, keep all rows.
    """
    return filter_by_quality(docs, quality_model(spark, docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group.

    Rows with no id or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. All rows are kept; null text stays null."""
    redacted_df = redact(docs, fit_span_model(generate_synthetic_examples(spark)))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks into sequences. Null text yields only an EOS token."""
    return pack_documents(docs, TokenizerFile.read()).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the packed chunks.

    Each stage's output is written to Parquet in the session's shared directory and read back. This
    truncates the lineage, so losing an executor never recomputes an earlier stage.
    """
    run_dir = new_run_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{run_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs


def main() -> None:
    """Turn a folder of corpus tables into a Parquet table with one row for each sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="where to write the sequences")
    args = parser.parse_args()
    chunks_df = run(build_session("corpus pipeline"), args.tables)
    assemble_sequences(chunks_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
