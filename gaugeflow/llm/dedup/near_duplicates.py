"""Group near-duplicate documents using SuperMinHash LSH, exact verification and union-find.

Documents whose signatures match in a band share a bucket. A bucket may hold a third of the corpus,
so its pairs are never enumerated. Instead, each member is compared with the bucket's leader (its
smallest id), which merges typical duplicate groups. ``mixed_buckets`` resolves the rest, so the
result is the same as comparing all pairs in each bucket.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.core.arrays import segment_sums
from gaugeflow.llm.core.components import connected_components
from gaugeflow.llm.core.frames import broadcast_if_few, select_id_and_text
from gaugeflow.llm.core.texts import split_batches_by_size
from gaugeflow.llm.dedup.jaccard import SimilaritySettings
from gaugeflow.llm.dedup.mixed_buckets import resolve_mixed_buckets, with_group
from gaugeflow.llm.dedup.superminhash import band_keys, compute_signatures
from gaugeflow.operators.joins import lookup_join
from gaugeflow.session import checkpoint_dataframe


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is marked
    ``kept``. Every match is verified against both full shingle sets.

    Texts that are null or have no words match nothing. Rows with a null id also match nothing and
    are kept with a null component. Rows with the same id share their matches and their result.
    Other columns are ignored.
    """
    docs = select_id_and_text(docs)
    sketches = checkpoint_dataframe(_compute_sketches(docs, similarity))
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    bucket_pairs = checkpoint_dataframe(_pair_with_bucket_leaders(valid_sketches))
    pairs = checkpoint_dataframe(bucket_pairs.select("leader", "doc_id").distinct())
    candidate_ids = pairs.select(
        F.explode(F.array(*pairs.columns)).alias("doc_id")
    ).distinct()
    texts = checkpoint_dataframe(
        docs.join(broadcast_if_few(candidate_ids), "doc_id", "left_semi")
    )
    groups = checkpoint_dataframe(
        connected_components(_verify_pairs(pairs, texts, similarity))
    )

    # From here on, use one representative document per distinct shingle set.
    representatives = valid_sketches.groupBy(F.col("buckets")[0], "n_shingles").agg(
        F.min("doc_id").alias("doc_id")
    )
    members = bucket_pairs.join(representatives, "doc_id").select(
        "bucket", "doc_id", "n_shingles"
    )
    groups = resolve_mixed_buckets(members, groups, texts, similarity)

    return with_group(sketches, groups).select(
        "doc_id",
        "n_shingles",
        F.col("group").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("group")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the unmodified rows with the smallest id in each near-duplicate group.

    Rows with the same id and text are deduplicated. Rows with a null id are all kept.
    """
    flagged_ids = checkpoint_dataframe(
        near_duplicate_groups(docs, similarity)
        .groupBy("doc_id", "kept")
        .count()
        .filter(F.col("doc_id").isNotNull() & (~F.col("kept") | (F.col("count") > 1)))
    )
    deduplicated = docs.join(
        broadcast_if_few(flagged_ids.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_ids = flagged_ids.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicate_rows = docs.join(
            broadcast_if_few(duplicate_ids), "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            duplicate_rows.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(docs.schema)


def _compute_sketches(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute each document's bucket keys.

    The first key hashes the full shingle set, so it groups exact duplicates.
    """

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            shingles, offsets = similarity.shingle_sets(batch["text"])
            signatures = compute_signatures(
                shingles, offsets, similarity.bands * similarity.band_rows
            )
            keys = [
                segment_sums(shingles, offsets),
                band_keys(signatures, similarity.bands),
            ]
            buckets = pa.array(list(np.column_stack(keys).view(np.int64)))
            columns = {"doc_id": batch["doc_id"], "n_shingles": np.diff(offsets)}
            yield pa.record_batch({**columns, "buckets": buckets})

    return docs.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, buckets array<long>"
    )


def _pair_with_bucket_leaders(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``leader`` (the bucket's smallest id) for each non-leader."""
    members = sketches.select(F.explode("buckets").alias("bucket"), "doc_id")
    leaders = (
        members.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
        .drop("members")
    )
    return lookup_join(members, leaders, ["bucket"]).filter(
        F.col("doc_id") != F.col("leader")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the id pairs whose exact Jaccard similarity meets the threshold."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            is_match = similarity.links_pairs(batch["text_a"], batch["text_b"])
            yield batch.select(["a", "b"]).filter(is_match)

    return (
        pairs.toDF("a", "b")
        .join(texts.toDF("a", "text_a").hint("merge"), "a")
        .join(texts.toDF("b", "text_b").hint("merge"), "b")
        .mapInArrow(verify_batches, "a long, b long")
    )
