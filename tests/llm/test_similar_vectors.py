"""Tests for embedding grouping against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from gaugeflow.llm.dedup.quantised import QuantisedVectors
from gaugeflow.llm.dedup.similar_vectors import similar_vector_groups
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, table

FIELDS = "vec_id long, embedding array<float>, label int"


def vectors():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(8, 16))
    # This noise level puts many pairs just above and just below the similarity threshold.
    embeddings = centres[rng.integers(8, size=300)] + rng.normal(size=(300, 16)) * 0.15
    rows = [
        (vector, int(rng.random() < 0.2))
        for vector in embeddings.astype(np.float32).tolist()
    ]
    rows += [rows[0]] * 100 + [([4 * value for value in rows[1][0]], rows[1][1])]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0, 2.0],
    ]
    rows += [(vector, 0) for vector in edge_cases * 2] + [(rows[0][0], None)] * 2
    rows += [([1.0, 0.0, 0.0], 0), ([1.0, -0.0, 0.0], 0)]
    ids = rng.permutation(len(rows)).tolist()
    rows = [(vec_id, *row) for vec_id, row in zip(ids, rows)]
    return [*rows, rows[5], (None, *rows[0][1:]), (rows[6][0], *rows[7][1:])]


def test_edge_counts_and_groups_match_brute_force(spark, at_scale):
    rows = vectors()
    block_rows = 40 if at_scale else 4096
    groups_df = similar_vector_groups(table(spark, rows, FIELDS), block_rows=block_rows)
    assert groups_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert to_multiset(groups_df.collect()) == to_multiset(
        brute_force.similar_vector_groups(rows)
    )


def test_empty_table_has_no_groups(spark):
    assert similar_vector_groups(table(spark, [], FIELDS)).collect() == []


@pytest.mark.parametrize("dimensions", [2, 64, 2000])
def test_cosine_upper_bound_is_valid_and_tight(dimensions):
    raw = np.random.default_rng(7).normal(size=(200, dimensions))
    unit_vectors = raw / np.linalg.norm(raw, axis=1, keepdims=True)
    indices = np.arange(len(raw))
    slack = (
        QuantisedVectors(raw * 1e200).upper_bounds(indices, indices)
        - unit_vectors @ unit_vectors.T
    )
    assert 0 <= slack.min() and slack.max() < 0.03


def test_distinguishes_similarities_just_above_and_below_threshold():
    rotated = [
        [cosine, math.sqrt(1 - cosine**2)] for cosine in (0.98 + 1e-12, 0.98 - 1e-12)
    ]
    quantised = QuantisedVectors(np.array([[1.0, 0.0], *rotated]))
    ((_, neighbours),) = quantised.links(np.array([0]), np.array([1, 2]), 0.98)
    assert neighbours.tolist() == [1]
