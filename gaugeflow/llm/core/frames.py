"""Corpus table readers and shared join and projection helpers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.operators.joins import MAX_BROADCAST_ROWS
from gaugeflow.session import checkpoint_dataframe
from gaugeflow.sources.tables import repartition_if_small, table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it across all cores if it is small."""
    path = table_path(data_dir, "documents")
    return repartition_if_small(spark.read.parquet(path), path)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def broadcast_if_few(
    df: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it has at most ``broadcast_rows`` rows.

    Intended for a join side with a few numeric columns. Broadcasting avoids shuffling the text on
    the other side. Above the threshold, a sort-merge join shuffles both sides.
    """
    df = checkpoint_dataframe(df)
    return df.hint("broadcast" if df.count() <= broadcast_rows else "merge")


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``(doc_id, label)`` row per document whose 0/1 ``label_col`` values all agree."""
    label = F.col(label_col).cast("int")
    return (
        labels.select(F.col("doc_id").cast("long"), label.alias("label"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .drop("highest")
    )
