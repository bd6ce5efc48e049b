"""Tests that sketch-based queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gaugeflow.operators import sketches
from gaugeflow.plans import feed, readings
from gaugeflow.schema import SENSORS
from tests import brute_force
from tests.helpers import read_rows


@pytest.fixture(params=["odd_dir", "larger_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, sorted_values, percentile):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank, "the estimate must be one of the values"
    assert (
        min_rank - tolerance
        <= len(sorted_values) * percentile / 100
        <= max_rank + tolerance
    )


def test_approx_sensor_quantiles(spark, data_dir):
    values = defaultdict(list)
    for row in brute_force.usable(read_rows(data_dir, "training_readings")):
        for sensor in SENSORS:
            values[row["label"], sensor].append(row[sensor])

    rows = readings.approx_sensor_quantiles(spark, data_dir).collect()

    assert Counter(row[:2] for row in rows) == dict.fromkeys(values, 5)
    for label, sensor, percentile, count, estimate in rows:
        assert count == len(values[label, sensor])
        assert_near_rank(estimate, sorted(values[label, sensor]), percentile)


def test_approx_stuck_values(spark, data_dir):
    training_rows = read_rows(data_dir, "training_readings")

    rows = readings.approx_stuck_values(spark, data_dir).collect()

    assert rows
    for sensor in SENSORS:
        exact_counts = Counter(
            row[sensor] for row in training_rows if brute_force.is_finite(row[sensor])
        )
        sensor_rows, total = [
            row for row in rows if row.sensor == sensor
        ], exact_counts.total()
        frequent_values = {
            value for value, count in exact_counts.items() if count >= 0.002 * total
        }
        assert frequent_values <= {row.sensor_value for row in sensor_rows}
        for _, value, finite_count, occurrences in sensor_rows:
            assert finite_count == total and exact_counts[value] >= 0.001 * total
            assert occurrences == pytest.approx(exact_counts[value], abs=0.0005 * total)


def test_approx_delivery_delay(spark, data_dir):
    delays = defaultdict(list)
    for row in read_rows(data_dir, "telemetry_messages"):
        if sent_at := brute_force.parse_send_time(
            brute_force.decode(row["payload"])[6]
        ):
            delays[row["appended_at"].date()].append(
                (row["appended_at"] - sent_at).total_seconds()
            )

    rows = feed.approx_delivery_delay(spark, data_dir).collect()

    assert sorted(row.arrival_day for row in rows) == sorted(delays)
    for day, count, max_delay, *estimates in rows:
        assert (count, max_delay) == (len(delays[day]), max(delays[day]))
        for percentile, estimate in zip((50, 95, 99), estimates, strict=True):
            assert_near_rank(estimate, sorted(delays[day]), percentile)


def test_approx_distinct_readings(spark, data_dir):
    readings_by_day = defaultdict(list)
    for row in read_rows(data_dir, "telemetry_messages"):
        if brute_force.is_scorable(values := brute_force.decode(row["payload"])[:5]):
            readings_by_day["all"].append(values)
            readings_by_day[str(row["appended_at"].date())].append(values)

    rows = feed.approx_distinct_readings(spark, data_dir).collect()

    assert sorted(row.arrival_day for row in rows) == sorted(readings_by_day)
    for day, count, estimate in rows:
        assert count == len(readings_by_day[day])
        assert estimate == pytest.approx(len(set(readings_by_day[day])), rel=0.02)


def test_sketches_from_many_partitions_merge_without_coalescing_scan(spark):
    num_rows, quantiles = 300_000, [0.01, 0.5, 0.99]
    item_col = (
        F.when(F.col("id") % 3 == 0, -1)
        .when(F.col("id") % 300 == 1, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(num_rows, numPartitions=50).withColumns(
        {"x": F.col("id") * 1.0, "item": item_col}
    )

    merged_df = sketches.aggregate_in_stages(
        df, [], n=sketches.count_aggregate(), x=sketches.quantile_sketch("x")
    )
    count, estimates = merged_df.select(
        "n", sketches.get_sketch_quantiles("x", quantiles)
    ).first()
    frequent_df = sketches.find_frequent_items(df, [], "item", 0.002).select(
        "item", "occurrences"
    )

    assert "Coalesce" not in merged_df._jdf.queryExecution().simpleString()
    assert count == num_rows
    assert estimates == pytest.approx(
        [num_rows * q for q in quantiles], abs=0.001 * num_rows
    )
    assert dict(frequent_df.collect()) == pytest.approx(
        {-1: 100_000, -2: 1000}, abs=0.0005 * num_rows
    )
    assert (
        sketches.find_frequent_items(df.filter("id < 0"), [], "item", 0.002).collect()
        == []
    )
