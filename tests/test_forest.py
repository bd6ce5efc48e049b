"""Tests comparing leaf-mask scoring with row-by-row tree traversal."""

import random
from math import inf, nan

import numpy as np
import pytest

from gaugeflow.model import forest, store
from gaugeflow.model.scoring import with_predicted, with_scores
from gaugeflow.schema import SENSOR_FIELDS
from tests import brute_force
from tests.odd_tables import make_model_tables, make_random_tree

SCALER = make_model_tables()["model_scaler"]


def make_leaf(*counts):
    return {"class_counts": [*counts, *[0] * (10 - len(counts))]}


def make_stump(threshold, left, right):
    root = {
        **make_leaf(1),
        "feature_no": 0,
        "threshold": threshold,
        "left_node": 1,
        "right_node": 2,
    }
    return [root, left, right]


@pytest.mark.parametrize("mask_bytes", [2**21, 64], ids=["one group", "many groups"])
def test_deep_trees_match_reference_at_thresholds_and_infinities(
    spark, tables, monkeypatch, mask_bytes
):
    monkeypatch.setattr(forest, "_MASK_BYTES", mask_bytes)
    rng = random.Random(10)
    node_lists = [make_random_tree(rng, depth=12) for _ in range(6)] + [
        make_random_tree(rng, 6, split_chance=1)
    ]
    node_lists += [
        make_stump(-inf, make_leaf(1), make_leaf(0, 1)),
        make_stump(inf, make_leaf(1, 2), make_leaf(0, 1)),
        [make_leaf(1, 3)],
    ]
    trees = [
        {"tree_id": tree_id, "nodes": nodes} for tree_id, nodes in enumerate(node_lists)
    ]
    sensor_values = [inf, -inf, *(step / 4 for step in range(-12, 20))]
    readings = [tuple(rng.choices(sensor_values, k=5)) for _ in range(1500)]

    model = store.load_model(spark, tables(model_trees=trees))
    readings_df = spark.createDataFrame(readings, SENSOR_FIELDS).coalesce(1)
    scored = with_scores(readings_df, model).collect()

    assert len(scored) == len(readings)
    for row in scored:
        expected = brute_force.probabilities(row[:5], SCALER, trees)
        assert row.probability == pytest.approx(expected, abs=1e-12)
        assert row.predicted == np.argmax(expected)
        assert row.confidence == pytest.approx(max(expected))
        assert row.fault_probability == pytest.approx(sum(expected[1:]))


def test_tie_resolves_to_lowest_class(spark, tables):
    trees = [
        {"tree_id": 0, "nodes": [make_leaf(0, 0, 0, 5)]},
        {"tree_id": 1, "nodes": [make_leaf(0, 1)]},
    ]
    model = store.load_model(spark, tables(model_trees=trees))
    scored = with_scores(
        spark.createDataFrame([(0.0,) * 5], SENSOR_FIELDS), model
    ).first()
    assert (scored.predicted, scored.confidence) == (1, 0.5)


def test_prediction_is_null_when_sensor_is_missing(spark, odd_dir):
    readings = [(value, 1.0, 1.0, 1.0, 1.0) for value in (None, nan, inf)]
    model = store.load_model(spark, odd_dir)
    scored = with_predicted(
        spark.createDataFrame(readings, SENSOR_FIELDS), model
    ).collect()
    assert [row.predicted is None for row in scored] == [True, True, False]


def test_rejects_model_too_large_to_broadcast(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(store, "MAX_MODEL_BYTES", 1000)
    with pytest.raises(ValueError, match="larger than"):
        store.load_model(spark, odd_dir)


@pytest.mark.parametrize("broken", [{"model_trees": []}, {"model_scaler": SCALER[1:]}])
def test_rejects_incomplete_model(spark, tables, broken):
    with pytest.raises(ValueError):
        store.load_model(spark, tables(**broken))


def test_missing_model_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        store.load_model(spark, str(tmp_path))
