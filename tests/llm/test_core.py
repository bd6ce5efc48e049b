"""Tests for core utilities: text batches, connected components, boosted trees and calibration."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeflow.llm.core.boosting import BoostingSettings, fit_trees
from gaugeflow.llm.core.calibration import Calibration, sigmoid
from gaugeflow.llm.core.components import connected_components
from gaugeflow.llm.core.expressions import running
from gaugeflow.llm.core.frames import get_consistent_labels, broadcast_if_few
from gaugeflow.llm.core.texts import Texts, split_batches_by_size
from gaugeflow.session import create_small_dataframe
from tests.llm import brute_force


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab \n\t\0é ", max_size=40), max_size=6))
def test_words_are_split_and_hashed_by_content(rows):
    texts = Texts.from_arrow(pa.array(["skipped", *rows], pa.string())[1:])
    spans = texts.words()
    expected = [brute_force.split_words(row) for row in rows]
    actual = (
        texts.excerpts(spans.starts, spans.ends)
        .to_arrow()
        .view(pa.string())
        .to_pylist()
    )
    assert actual == [word for words in expected for word in words]
    assert np.diff(spans.offsets).tolist() == list(map(len, expected))
    hashes = texts.hashes(spans.starts, spans.ends).tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_splitting_batches_preserves_all_rows():
    batch = pa.record_batch({"text": ["a" * 30, None, "", "b" * 500, *["c" * 40] * 10]})
    chunks = list(split_batches_by_size([batch, batch.slice(0, 0)], size=100))
    assert pa.Table.from_batches(chunks) == pa.table(batch)
    assert len(chunks) >= 5


def test_connected_components_spanning_multiple_tasks_match_brute_force(spark):
    rng = random.Random(1)
    chain_edges = [(node, node + 1) for node in range(-20, 150)]
    star_edges = [(500, leaf) for leaf in range(400, 600)]
    random_edges = [
        (rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(130)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:5]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "x long, y long"), links_per_task=100
    )
    nodes = {node for edge in edges for node in edge}
    assert sorted(components_df.collect()) == sorted(
        brute_force.find_connected_components(nodes, edges).items()
    )


def test_boosted_trees_learn_an_interaction_and_compile_to_equivalent_sql(spark):
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > -0.4)).astype(int)
    model = fit_trees(features[:2500], labels[:2500], BoostingSettings(trees=20))
    margins = model.margins(features[2500:])
    assert ((margins > 0) == labels[2500:]).mean() > 0.96

    df = create_small_dataframe(
        spark, zip(features[2500:].tolist()), "row array<double>"
    )
    sql_margins = [
        margin for (margin,) in df.selectExpr(model.margin_sql("row")).collect()
    ]
    assert sql_margins == pytest.approx(margins.tolist())


def test_calibration_recovers_the_true_probabilities():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    labels = (rng.random(len(scores)) < sigmoid(3 * scores - 1)).astype(int)
    fitted = Calibration.fit(scores, labels, np.ones(len(scores)))
    assert (fitted.slope, fitted.intercept) == pytest.approx((3, -1), abs=0.15)


def test_running_sums_match_numpy_cumsum_for_short_arrays(spark):
    arrays = [list(range(3, 3 + length)) for length in range(35)]
    df = create_small_dataframe(spark, zip(arrays), "numbers array<int>")
    sums = [row[0] for row in df.selectExpr(running("numbers")).collect()]
    assert sums == [np.cumsum(array).tolist() for array in arrays]


def test_conflicting_and_invalid_labels_are_dropped(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    labels_df = create_small_dataframe(spark, rows, "doc_id long, toxic int")
    assert dict(get_consistent_labels(labels_df, "toxic").collect()) == {1: 1, 5: 0}


@pytest.mark.parametrize(
    "bound, join", [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_limit(spark, capsys, bound, join):
    spark.range(100).join(broadcast_if_few(spark.range(10), bound), "id").explain()
    assert join in capsys.readouterr().out
