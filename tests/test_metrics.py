"""Tests comparing metrics with a worked example, MLlib's evaluator and a row-level bootstrap."""

import random

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from gaugeflow.functions.numbers import format_percent
from gaugeflow.operators import metrics, monitor
from tests import brute_force
from tests.helpers import assert_same_rows, timestamp_string_at


@pytest.fixture
def example(spark):
    rows = [
        (0, timestamp_string_at(1), 70.0, "0.0", 0),
        (1, timestamp_string_at(2), 71.0, "0.0", 0),
        (2, timestamp_string_at(3), 72.0, "1.0", 0),
        (3, timestamp_string_at(4), None, "1.0", 1),
        (4, "junk", 74.0, "1.0", 1),
        (5, timestamp_string_at(6), 75.0, "4.0", 1),
        (6, timestamp_string_at(6), 76.0, "1.0", 9),
        (7, timestamp_string_at(5), 77.0, "0.0", 0),
    ]
    schema = "id int, timestamp_envio string, t_jus_ckp double, prediction string, classe_real int"
    return monitor.parse_predictions(spark.createDataFrame(rows, schema))


@pytest.fixture(scope="module")
def pairs():
    rng = random.Random(8)
    true_classes = rng.choices([0, 1, 2, 7], weights=[50, 30, 19, 1], k=400)
    return [
        (actual, actual if rng.random() < 0.7 else rng.randrange(4))
        for actual in true_classes
    ]


def test_summary_metrics_match_worked_example(example):
    assert monitor.summarize_kpis(example, ["id"]).collect() == [
        (8, 8, 1, 9, 0.625, "62.5%")
    ]
    assert metrics.summarize_metrics(example).first().weighted_f1 == pytest.approx(
        9 / 14
    )
    assert dict(metrics.compute_class_distribution(example).collect()) == {
        0: 3,
        1: 4,
        4: 1,
    }


def test_confusion_matrix_can_be_non_square(example):
    expected = [
        (0, [0, 1, 4], [3, 1, 0]),
        (1, [0, 1, 4], [0, 2, 1]),
        (9, [0, 1, 4], [0, 1, 0]),
    ]
    high_count_df = metrics.build_confusion_heatmap(example).filter("strong")
    assert_same_rows(metrics.build_confusion_matrix(example).collect(), expected)
    assert_same_rows(high_count_df.collect(), [(0, 0, 3, 3, True), (1, 1, 2, 3, True)])


def test_sort_by_time_puts_invalid_timestamps_first_and_breaks_ties(example):
    def collect_ids(df):
        return [row.id for row in df.orderBy("seq_no").collect()]

    assert collect_ids(monitor.sort_by_time(example, ["id"])) == [
        4,
        0,
        1,
        2,
        3,
        7,
        5,
        6,
    ]
    assert collect_ids(monitor.recent_rows(example, ["id"], count=3)) == [7, 5, 6]
    assert collect_ids(monitor.get_recent_series(example, ["id"], count=4)) == [
        2,
        7,
        5,
        6,
    ]


def test_format_percent_rounds_half_to_even(spark):
    expected = {
        1 / 16: "6.2%",
        3 / 16: "18.8%",
        3 / 2000: "0.2%",
        1 / 400: "0.2%",
        2 / 3: "66.7%",
    }
    expected |= {0.0: "0.0%", 1.0: "100.0%", None: "N/A"}
    ratios_df = spark.createDataFrame(zip(expected), "ratio double")
    assert (
        dict(ratios_df.select("ratio", format_percent("ratio")).collect()) == expected
    )


def test_metrics_match_mllib_evaluator(spark, pairs):
    df = spark.createDataFrame(pairs, "actual int, predicted int")
    mllib_df = df.selectExpr(
        "double(actual) AS label", "double(predicted) AS prediction"
    )

    scores = metrics.summarize_metrics(df).first()

    for name, score in {"accuracy": scores.accuracy, "f1": scores.weighted_f1}.items():
        evaluator = MulticlassClassificationEvaluator(metricName=name)
        assert score == pytest.approx(evaluator.evaluate(mllib_df))


def test_bootstrap_intervals_match_row_level_resampling(spark, pairs):
    rng = random.Random(9)
    resamples = [rng.choices(pairs, k=len(pairs)) for _ in range(2000)]
    metric_funcs = {
        "accuracy": lambda rows: np.mean(
            [actual == predicted for actual, predicted in rows]
        ),
        "weighted_f1": brute_force.weighted_f1,
    }
    df = spark.createDataFrame(
        [*pairs, (None, 1), (1, None)], "actual int, predicted int"
    )

    intervals = metrics.compute_bootstrap_intervals(df).collect()

    assert_same_rows(
        metrics.compute_bootstrap_intervals(df.repartition(3)).collect(), intervals
    )
    assert {interval.metric for interval in intervals} == set(metric_funcs)
    for metric, labelled_count, score, *bounds in intervals:
        expected_bounds = np.percentile(
            list(map(metric_funcs[metric], resamples)), [2.5, 97.5]
        )
        assert (labelled_count, score) == (
            len(pairs),
            pytest.approx(metric_funcs[metric](pairs)),
        )
        assert bounds == pytest.approx(expected_bounds, abs=0.5 / len(pairs) ** 0.5)
