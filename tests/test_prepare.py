"""Tests for casting, cleaning, splitting, sampling and standardizing readings."""

from math import inf, nan

import pytest
from pyspark.errors import SparkRuntimeException

from gaugeflow.model.scaling import fit_scaling, standardize
from gaugeflow.operators import prepare, sampling
from gaugeflow.schema import EXPORT_HEADER, SENSORS
from tests.helpers import assert_same_rows


def test_parse_readings_reports_first_missing_column(spark):
    export_df = spark.createDataFrame([("1", "2", "3")], ["P-TPT", "t-tpt", "classe"])
    with pytest.raises(ValueError, match="column T-TPT is missing"):
        prepare.parse_readings(export_df)


def test_select_available_returns_columns_in_requested_order(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a", "b", "c"])
    assert prepare.select_available(df, ["c", "x", "a"]).columns == ["c", "a"]


def test_strings_are_cast_and_each_filter_drops_expected_rows(spark):
    raw_values = [
        ("1", "2.7"),
        ("Infinity", "3.0"),
        ("2", None),
        ("3", "100"),
        ("x", "1"),
        ("NaN", "1"),
    ]
    export_df = spark.createDataFrame(
        [(a, "0", "0", "0", "0", b) for a, b in raw_values], EXPORT_HEADER
    )
    readings_df = prepare.cast_label(prepare.parse_readings(export_df))

    def collect_rows(df):
        return df.select("p_tpt", "label").collect()

    all_rows = [(1.0, 2), (inf, 3), (2.0, None), (3.0, 100), (None, 1), (nan, 1)]
    assert readings_df.columns == [*SENSORS, "classe", "label"]
    assert_same_rows(collect_rows(readings_df), all_rows)
    assert_same_rows(collect_rows(prepare.drop_unscorable(readings_df)), all_rows[:4])
    assert_same_rows(
        collect_rows(prepare.drop_incomplete(readings_df)),
        [(1.0, 2), (inf, 3), (3.0, 100)],
    )
    assert_same_rows(
        collect_rows(prepare.filter_usable_readings(readings_df)), [(1.0, 2)]
    )


def test_strict_cast_allows_nulls_and_rejects_non_numeric_values(spark):
    def cast(*values):
        df = spark.createDataFrame(zip(values), "gauge string")
        return [
            row.gauge
            for row in prepare.cast_features(df, ["gauge"], strict=True).collect()
        ]

    assert cast("1.5", None) == [1.5, None]
    with pytest.raises(SparkRuntimeException, match="gauge is not a number: x"):
        cast("1.5", "x")


@pytest.mark.parametrize("column", ["reading_id", "no_key"])
def test_train_test_split_is_disjoint_complete_and_roughly_80_20(spark, column):
    splits = sampling.train_test_split(spark.range(5000).toDF(column))
    train, test = (set(split_df.collect()) for split_df in splits)
    assert not train & test
    assert len(train | test) == 5000
    assert len(train) == pytest.approx(4000, abs=120)


def test_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    df = spark.range(0, 700, 7).toDF("reading_id")

    sampled_rows = sampling.sample_readings(df, draws=2000).collect()

    assert sorted(row.draw_no for row in sampled_rows) == list(range(2000))
    assert {row.reading_id for row in sampled_rows} == set(range(0, 700, 7))
    assert_same_rows(
        sampling.sample_readings(df.repartition(3), draws=2000).collect(), sampled_rows
    )


@pytest.mark.parametrize(
    "train_values", [[0.1] * 1000, [0.3], []], ids=["constant", "one", "none"]
)
def test_sensor_without_variance_standardizes_to_zero(spark, train_values):
    scaling = fit_scaling(
        spark.createDataFrame(list(zip(train_values)), "gauge double"), ["gauge"]
    )
    df = spark.createDataFrame([(9.0,)], "gauge double")
    assert standardize(df, scaling).first().z_gauge == 0
