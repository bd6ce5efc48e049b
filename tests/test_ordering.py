"""Tests for the scalable operators that replace global windows and plain joins."""

import random
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import ordering
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.quantiles import compute_exact_quantiles
from gaugeflow.operators.runs import find_runs, build_repeated_value_spans
from tests.helpers import assert_same_rows, timestamp_at

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_row_numbers_follow_sort_order_across_partitions(spark):
    rng = random.Random(5)
    values = [rng.choice([None, 7, rng.randrange(1000)]) for _ in range(3000)]
    df = spark.createDataFrame(zip(values), "value int")

    numbered_df = ordering.with_row_number(df, [F.desc("value")], "place")

    descending = sorted(values, key=lambda value: 1 if value is None else -value)
    assert_same_rows(
        numbered_df.collect(), [(value, i) for i, value in enumerate(descending, 1)]
    )


def test_row_numbering_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(8000, numPartitions=16).select(F.lit(1).alias("value"))
    numbered_df = ordering.with_row_number(skewed_df, ["value"], "place")

    assert numbered_df.agg(F.count_distinct("place"), F.max("place")).first() == (
        8000,
        8000,
    )
    assert (
        numbered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 2000
    )


@pytest.mark.parametrize(("aggregate", "fold"), [(F.sum, int.__add__), (F.max, max)])
@pytest.mark.parametrize("small_rows", [10**6, 0], ids=["broadcast", "recursive"])
def test_preceding_aggregates_on_dense_and_sparse_ordinals(
    spark, aggregate, fold, small_rows
):
    rng = random.Random(6)
    ordinals_by_group = {
        "dense": range(-20_000, 20_000, 97),
        "sparse": sorted(rng.randint(-(2**63), 2**63 - 1) for _ in range(200)),
        "single": [5],
    }
    expected = []
    for group, ordinals in ordinals_by_group.items():
        values = [rng.randrange(10_000) for _ in ordinals]
        preceding_aggregates = [None, *accumulate(values, fold)]
        expected += [
            (group, *row) for row in zip(ordinals, values, preceding_aggregates)
        ]
    df = spark.createDataFrame(
        [row[:3] for row in expected], "g string, n bigint, v bigint"
    )

    result_df = ordering.with_preceding_aggregate(
        df, ["g"], "n", "v", aggregate, "b", small_rows=small_rows
    )

    assert_same_rows(result_df.collect(), expected)


def test_rolling_windows_span_block_boundaries(spark):
    df = spark.range(0, 30_000, 3)
    result_df = ordering.with_rolling_aggregates(
        df, ["id"], 50, {"rows": F.count("*"), "oldest": F.min("id")}
    )
    expected = [(3 * i, min(i + 1, 50), 3 * max(i - 49, 0)) for i in range(10_000)]
    assert_same_rows(result_df.collect(), expected)


def test_last_rows_are_numbered_ascending_with_nulls_first(spark):
    df = spark.createDataFrame(
        [(2, "c"), (None, "a"), (1, "b"), (2, "c")], ["time", "name"]
    )
    last_three_df = ordering.get_last_rows(df, ["time"], 3)
    assert last_three_df.collect() == [(1, 1, "b"), (2, 2, "c"), (3, 2, "c")]
    assert ordering.get_last_rows(df, ["time"], 9).first() == (1, None, "a")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 4).when(F.col("id") > 5, F.col("id"))
    df = spark.range(3000).withColumn("key", join_key)
    lookup_df = spark.range(0, 3000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("extra")
    )

    salted_df = lookup_join(df, lookup_df, ["key"], how, broadcast_rows=10)

    assert_same_rows(salted_df.collect(), df.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("margin", [0.001, 0.3], ids=["fine sketch", "poor sketch"])
def test_quantiles_are_exact(spark, margin):
    rng = random.Random(7)
    columns = {
        "spread": [rng.gauss(0, 1e6) for _ in range(20_011)],
        "tied": [
            rng.choice([0.0, 0.0, 1.0, rng.random(), None]) for _ in range(20_011)
        ],
        "few": [3.0, 1.0, 2.0] + [None] * 20_008,
        "absent": [None] * 20_011,
    }
    schema = ", ".join(f"{name} double" for name in columns)
    df = spark.createDataFrame(zip(*columns.values()), schema)

    quantiles = compute_exact_quantiles(df, list(columns), 10, margin)

    assert set(quantiles) == {"spread", "tied", "few"}
    for name, actual in quantiles.items():
        sorted_values = sorted(value for value in columns[name] if value is not None)
        assert actual == [
            sorted_values[(k * len(sorted_values) + 9) // 10 - 1] for k in range(1, 10)
        ]


@pytest.mark.parametrize(
    ("values", "sizes"),
    [
        ([1.0] * 500, [500]),
        ([1.0, 1.0, 2.0, 1.0, 1.0], [2, 2]),
        ([1.0] * 19 + [None] + [1.0] * 5, [19, 5]),
        ([1.0] * 20 + [2.0] + [1.0] * 5, [20, 5]),
        ([1.0] * 21 + [2.0] + [1.0] * 5, [21, 5]),
        ([float(i) for i in range(19)] + [50.0, 50.0, 3.0], [2]),
    ],
)
def test_finds_runs_around_hour_boundary(spark, values, sizes):
    """Readings are 30 seconds apart, and the 21st is the first of a new hour."""
    df = spark.createDataFrame(
        [(1, timestamp_at(30 * i), value) for i, value in enumerate(values)],
        "well int, moment timestamp_ntz, gauge double",
    )
    spans_df = build_repeated_value_spans(df, "well", "moment", ["gauge"]).withColumn(
        "size", F.lit(1)
    )

    runs_df = find_runs(
        spans_df, ["well"], "value", timedelta(seconds=60), "size", min_size=2
    )

    assert [run.size for run in runs_df.orderBy("started_at").collect()] == sizes
