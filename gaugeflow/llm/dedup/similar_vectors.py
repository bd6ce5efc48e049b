"""Group near-duplicate embeddings by exact cosine similarity.

Identical vectors are deduplicated first. Each label's distinct vectors are hash-partitioned into
blocks of bounded size, and each task compares two blocks. A task returns a count and one edge per
vector, never the matching pairs. The work is quadratic in the number of distinct vectors per label,
but is distributed evenly over any number of tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.core.components import connected_components, union_sets
from gaugeflow.llm.dedup.quantised import QuantisedVectors
from gaugeflow.operators.joins import lookup_join
from gaugeflow.session import checkpoint_dataframe

# Together, these columns form a 128-bit hash of the label and vector.
_DIGEST_COLUMNS = ["digest", "check"]


def similar_vector_groups(
    vectors: DataFrame, threshold: float = 0.98, block_rows: int = 4096
) -> DataFrame:
    """Group rows with the same ``label`` whose ``embedding`` cosine similarity meets ``threshold``.

    Returns, for every row: ``vec_id``, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the smallest id in its connected component) and ``kept``. Similarities are
    computed in double precision, and no match is missed.

    A row matches nothing if its id or label is null, or if its vector is null, empty, zero or has a
    null or non-finite element. Vectors of different dimensions never match. Duplicate rows are
    counted separately, and rows with the same id share a component. Other columns are ignored.
    """
    if threshold > 1 or block_rows < 1:
        raise ValueError("threshold must be at most 1, and block_rows positive.")
    hashed = _with_digest(vectors)
    distinct_vectors = checkpoint_dataframe(
        hashed.filter(F.col("digest").isNotNull())
        .groupBy(*_DIGEST_COLUMNS, "label", F.size("embedding").alias("dimensions"))
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    matches = checkpoint_dataframe(
        _expand_block_pairs(distinct_vectors, block_rows)
        .groupBy("label", "dimensions", "low", "high")
        .applyInArrow(
            lambda block_pair: _compare_blocks(block_pair, threshold),
            "digest long, check long, first_id long, root_id long, links long",
        )
    )
    members = checkpoint_dataframe(
        lookup_join(
            hashed.select("vec_id", *_DIGEST_COLUMNS),
            _count_neighbours(distinct_vectors, matches),
            _DIGEST_COLUMNS,
            "left",
        )
    )
    duplicate_edges = members.select("first_id", "vec_id").filter(
        F.col("first_id") != F.col("vec_id")
    )
    groups = connected_components(
        duplicate_edges.union(matches.select("root_id", "first_id"))
    )
    component = F.coalesce("component", "vec_id")
    return members.join(groups.toDF("vec_id", "component"), "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _with_digest(vectors: DataFrame) -> DataFrame:
    """Add the digest columns, leaving ``digest`` null for rows that cannot be matched."""
    df = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & is_nonzero
    )
    return df.withColumns(
        {
            "digest": F.when(is_valid, F.xxhash64("label", "embedding")),
            "check": F.xxhash64("embedding", "label"),
        }
    )


def _expand_block_pairs(distinct_vectors: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector once per block pair ``low <= high`` that includes its ``block``."""
    group_keys = ["label", "dimensions"]
    block_counts = distinct_vectors.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    return (
        lookup_join(distinct_vectors, block_counts, group_keys)
        .withColumn("block", F.pmod("digest", "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("blocks", "other")
    )


def _compare_blocks(block_pair: pa.Table, threshold: float) -> pa.Table:
    """Return the matching row count and union-find root of each matched vector in a block pair."""
    block_pair = block_pair.sort_by("block")
    values = block_pair["embedding"].combine_chunks().flatten().to_numpy()
    quantised = QuantisedVectors(values.reshape(len(block_pair), -1))
    block_ids = block_pair["block"].to_numpy()
    frequencies = block_pair["copies"].to_numpy()
    sides = (
        np.flatnonzero(block_ids == block_pair[side][0].as_py())
        for side in ("low", "high")
    )

    match_counts = np.zeros(len(block_pair), np.int64)
    roots = np.arange(len(block_pair))
    for left, right in quantised.links(*sides, threshold):
        np.add.at(match_counts, left, frequencies[right])
        np.add.at(match_counts, right, frequencies[left])
        roots = union_sets(roots, left, right)
    return (
        block_pair.select([*_DIGEST_COLUMNS, "first_id"])
        .append_column("root_id", block_pair["first_id"].take(roots))
        .append_column("links", pa.array(match_counts))
        .filter(match_counts > 0)
    )


def _count_neighbours(distinct_vectors: DataFrame, matches: DataFrame) -> DataFrame:
    """Count each distinct vector's exact duplicates plus the other rows it matches."""
    duplicate_counts = distinct_vectors.select(
        *_DIGEST_COLUMNS, "first_id", (F.col("copies") - 1).alias("links")
    )
    return (
        duplicate_counts.union(matches.select(*duplicate_counts.columns))
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("first_id").alias("first_id"), F.sum("links").alias("n_links"))
    )
