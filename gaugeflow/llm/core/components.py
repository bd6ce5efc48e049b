"""Distributed connected components using per-partition union-find."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.core.arrays import mix_hashes
from gaugeflow.operators.joins import lookup_join
from gaugeflow.session import checkpoint_dataframe

EDGES_PER_TASK = 1_000_000


def union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the sets of each ``(src, dst)`` pair. ``roots`` maps each node to its set's minimum."""
    roots = roots.copy()
    while True:
        src, dst = roots[src], roots[dst]
        is_disjoint = src != dst
        if not is_disjoint.any():
            return roots
        src, dst = src[is_disjoint], dst[is_disjoint]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` (the smallest reachable node) for a two-column edge list.

    Each task runs union-find on a bounded partition of the edges. When a node gets different roots
    in different partitions, those roots are connected in a contracted graph. This repeats until
    the graph fits in one task. Roots are chosen by a hash that is reseeded each round, so even a
    path graph shrinks by a constant factor per round. Edges of high-degree nodes are spread across
    partitions like any others.
    """
    edges = checkpoint_dataframe(edges.toDF("a", "b"))
    levels = []
    while (num_tasks := math.ceil(edges.count() / links_per_task)) > 1:
        roots = checkpoint_dataframe(
            _find_local_roots(
                edges.repartitionByRange(num_tasks, "a", "b"), len(levels)
            )
        )
        parents = roots.groupBy("node").agg(F.min_by("root", "draw").alias("parent"))
        levels.append(parents)
        conflicts = roots.join(parents, "node").filter(F.col("root") != F.col("parent"))
        edges = checkpoint_dataframe(
            conflicts.select("parent", "root").distinct().toDF("a", "b")
        )

    roots = checkpoint_dataframe(
        _find_local_roots(edges.coalesce(1), len(levels)).drop("draw")
    )
    for parents in reversed(levels):
        joined_df = parents.join(roots.toDF("parent", "root"), "parent", "left")
        roots = checkpoint_dataframe(
            joined_df.select("node", F.coalesce("root", "parent").alias("root"))
        )
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
    return lookup_join(roots, component_ids, ["root"]).select("node", "component")


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable within the same partition."""

    def find_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if pairs := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
            endpoints = np.concatenate(pairs, axis=1).ravel()
            endpoint_hashes = mix_hashes(endpoints.view(np.uint64), seed).view(np.int64)
            hashes, indices, inverse = np.unique(
                endpoint_hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[indices]
            roots = union_sets(np.arange(len(hashes)), *inverse.reshape(2, -1))
            yield pa.record_batch(
                {"node": nodes, "root": nodes[roots], "draw": hashes[roots]}
            )

    return edges.mapInArrow(find_roots, "node long, root long, draw long")
