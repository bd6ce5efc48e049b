"""Find the remaining near-duplicate edges in LSH buckets whose members span several groups.

These mixed buckets can be very large, for example when documents share boilerplate or a cluster of
edited copies sits near the threshold. They are resolved exactly in three steps, each processing
only what the previous step left unresolved:

1. Count the shingles each member shares with any other group. This gives an upper bound on its
   similarity and filters out members that only share boilerplate.
2. Hash-partition the bucket into blocks of bounded size and compare within each block. This takes
   linear work and merges nearly all of a large cluster.
3. Compare the members still outside the bucket's largest group (``is_stray``) with every block.

Each task returns at most one edge per document, never the pairs it compared.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.core.arrays import segment_ids
from gaugeflow.llm.core.components import connected_components, union_sets
from gaugeflow.llm.core.frames import broadcast_if_few
from gaugeflow.llm.core.texts import split_batches_by_size
from gaugeflow.llm.dedup.jaccard import SimilaritySettings
from gaugeflow.operators.joins import lookup_join
from gaugeflow.session import checkpoint_dataframe

# Overhead added to each document's shingle count, so documents per block are also bounded.
_DOCUMENT_WEIGHT = 128

_MEMBER_COLUMNS = ["bucket", "doc_id", "n_shingles"]


def resolve_mixed_buckets(
    members: DataFrame,
    groups: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Merge the ``groups`` from ``connected_components`` using all matches within each bucket.

    ``members`` has ``bucket``, ``doc_id`` and ``n_shingles``; ``texts`` holds each member's text.
    """
    members = checkpoint_dataframe(with_group(members, groups))
    bucket_stats = members.groupBy("bucket").agg(
        _is_mixed(), F.min("n_shingles").alias("smallest")
    )
    members = checkpoint_dataframe(
        lookup_join(members, bucket_stats.filter("mixed"), ["bucket"])
    )
    if members.isEmpty():
        return groups
    members = _filter_by_shingle_overlap(members, texts, similarity)
    for build_tiles in (_intra_block_tiles, _cross_block_tiles):
        members = checkpoint_dataframe(
            _with_block_counts(members, similarity.block_shingles)
        )
        if members.isEmpty():
            break
        tiles = texts.join(broadcast_if_few(build_tiles(members)), "doc_id")
        edges = tiles.groupBy("bucket", "stray_block", "block").applyInArrow(
            lambda tile: _find_spanning_edges(tile, similarity), "a long, b long"
        )
        groups = checkpoint_dataframe(connected_components(groups.union(edges)))
        members = with_group(
            members.filter(F.col("blocks") > 1).select(*_MEMBER_COLUMNS), groups
        )
    return groups


def with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add a ``group`` column, defaulting to ``doc_id`` for documents with no matches."""
    joined = df.join(groups.toDF("doc_id", "group"), "doc_id", "left")
    return joined.withColumn("group", F.coalesce("group", "doc_id"))


def _is_mixed() -> Column:
    return (F.min("group") != F.max("group")).alias("mixed")


def _filter_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Keep the members that share enough shingles with other groups for a match to be possible."""

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            shingles, offsets = similarity.shingle_sets(batch["text"])
            exploded = batch.select(["doc_id", "group"]).take(segment_ids(offsets))
            yield exploded.append_column("shingle", pa.array(shingles.view(np.int64)))

    member_texts = texts.join(
        broadcast_if_few(members.select("doc_id", "group").distinct()), "doc_id"
    )
    doc_shingles = member_texts.mapInArrow(
        explode_shingles, "doc_id long, group long, shingle long"
    )
    shared_shingles = doc_shingles.groupBy("shingle").agg(_is_mixed()).filter("mixed")
    overlap_counts = (
        lookup_join(doc_shingles, shared_shingles, ["shingle"], "left_semi")
        .groupBy("doc_id")
        .count()
    )
    # Upper bound: assume the other document has every shared shingle and is as small as the bucket allows.
    best_case = F.col("count"), F.col("n_shingles"), F.greatest("count", "smallest")
    candidates = members.join(overlap_counts, "doc_id").filter(
        similarity.is_reached(*best_case)
    )
    return checkpoint_dataframe(candidates.select(*_MEMBER_COLUMNS, "group"))


def _with_block_counts(members: DataFrame, block_shingles: int) -> DataFrame:
    """Flag members outside their bucket's largest group as ``is_stray`` and add block counts.

    ``blocks`` is the number of blocks needed for the whole bucket, and ``stray_blocks`` the number
    needed for its flagged members. Buckets with no flagged members are dropped.
    """
    weight = F.col("n_shingles") + _DOCUMENT_WEIGHT
    bucket_stats = (
        members.groupBy("bucket", "group")
        .agg(F.sum(F.least(weight, F.lit(block_shingles))).alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("weight", "group"))["group"].alias("largest"),
            F.ceil(F.sum("weight") / block_shingles).alias("blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
                "stray_blocks"
            ),
        )
        .filter(F.col("stray_blocks") > 0)
    )
    is_outside_largest = F.col("group") != F.col("largest")
    return lookup_join(members, bucket_stats, ["bucket"]).withColumn(
        "is_stray", is_outside_largest
    )


def _intra_block_tiles(members: DataFrame) -> DataFrame:
    return _assign_tiles(members, F.lit(0), _hash_to_block("blocks"), F.col("is_stray"))


def _cross_block_tiles(members: DataFrame) -> DataFrame:
    def explode_blocks(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    unmerged = members.filter("is_stray")
    targets = _assign_tiles(
        members, explode_blocks("stray_blocks"), _hash_to_block("blocks"), F.lit(False)
    )
    queries = _assign_tiles(
        unmerged, _hash_to_block("stray_blocks"), explode_blocks("blocks"), F.lit(True)
    )
    return targets.union(queries)


def _hash_to_block(count_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), count_col)


def _assign_tiles(
    members: DataFrame, query_block: Column, block: Column, is_query: Column
) -> DataFrame:
    """Assign members to tiles. Rows marked by ``is_query`` are compared with their whole tile."""
    tile_keys = query_block.alias("stray_block"), block.alias("block")
    return members.select(
        "bucket", *tile_keys, "doc_id", "group", is_query.alias("asks")
    )


def _find_spanning_edges(tile: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Return a minimal set of edges that connects a tile's groups as all its matches would."""
    is_query = tile["asks"].to_numpy()
    groups, group_indices = np.unique(tile["group"].to_numpy(), return_inverse=True)
    queries, matches = np.nonzero(similarity.link_matrix(tile["text"], is_query))
    roots = groups[
        union_sets(
            np.arange(len(groups)),
            group_indices[is_query][queries],
            group_indices[matches],
        )
    ]
    return pa.table({"a": roots, "b": groups}).filter(roots != groups)
