"""Message feed health metrics: out-of-order events, delivery latency and duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.times import seconds_between
from gaugeflow.operators.joins import lookup_join
from gaugeflow.operators.messages import parse_send_time
from gaugeflow.operators.ordering import with_preceding_aggregate
from gaugeflow.operators.sketches import (
    MergeableAggregate,
    count_aggregate,
    quantile_sketch,
    get_sketch_quantiles,
    aggregate_in_stages,
)
from gaugeflow.schema import MESSAGE_KEY, SENSORS
from gaugeflow.session import create_small_dataframe

# A HyperLogLog sketch with 2**16 buckets has a standard error of about 0.4%.
_SKETCH_LOG_BUCKETS = 16


def arrival_day() -> Column:
    """Return the date on which a message reached the broker."""
    return F.col("appended_at").cast("date").alias("arrival_day")


def compute_lateness_by_partition(messages: DataFrame) -> DataFrame:
    """Count out-of-order messages and compute the maximum lateness per topic partition."""
    send_times = parse_send_time(messages).select(*MESSAGE_KEY, "sent_at")
    send_times = with_preceding_aggregate(
        send_times, ["partition_id"], "offset_no", "sent_at", F.max, "newest_before"
    )
    lateness = (F.col("newest_before") - F.col("sent_at")).cast("bigint")
    return send_times.groupBy("partition_id").agg(
        F.count("*").alias("messages"),
        F.count("sent_at").alias("timed"),
        F.count_if(lateness > 0).alias("late"),
        F.count_if(lateness > 600).alias("late_over_10min"),
        F.greatest(F.max(lateness), F.lit(0)).alias("max_lateness_seconds"),
    )


def compute_delivery_delays(
    messages: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute the maximum and approximate percentiles of send-to-arrival delay per arrival day."""
    delay = seconds_between("sent_at", "appended_at")
    probabilities = [p / 100 for p in percentiles]
    daily_stats = aggregate_in_stages(
        parse_send_time(messages).select(arrival_day(), delay.alias("delay")),
        ["arrival_day"],
        messages=count_aggregate("delay"),
        max_seconds=MergeableAggregate(F.max("delay"), F.max),
        sketch=quantile_sketch("delay"),
    )
    quantiles = get_sketch_quantiles("sketch", probabilities)
    percentile_cols = {f"p{p}_seconds": quantiles[i] for i, p in enumerate(percentiles)}
    return (
        daily_stats.filter(F.col("messages") > 0)
        .withColumns(percentile_cols)
        .drop("sketch")
    )


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Estimate the distinct count of sensor value combinations per arrival day and for ``all``."""
    # Adding zero normalises -0.0 to 0.0, so equal values have the same hash.
    reading_hash = F.xxhash64(*(F.col(sensor) + 0.0 for sensor in SENSORS))
    daily_stats = aggregate_in_stages(
        readings.select(arrival_day(), reading_hash.alias("reading")),
        ["arrival_day"],
        messages=count_aggregate(),
        sketch=MergeableAggregate(
            F.hll_sketch_agg("reading", _SKETCH_LOG_BUCKETS), F.hll_union_agg
        ),
    )
    # A row with a null day counts only toward ``all``, ensuring that total exists for empty input.
    placeholder = create_small_dataframe(
        readings.sparkSession, [(0,)], "messages bigint"
    )
    periods = F.array_compact(
        F.array(F.col("arrival_day").cast("string"), F.lit("all"))
    )
    estimate = F.least(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("messages")
    )
    return (
        daily_stats.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("arrival_day", F.explode(periods))
        .groupBy("arrival_day")
        .agg(F.sum("messages").alias("messages"), estimate.alias("distinct_readings"))
    )


def split_into_chunks(records: DataFrame, num_chunks: int) -> list[DataFrame]:
    """Split topic records by arrival time into ``num_chunks`` chunks of roughly equal size."""
    epoch_seconds = (
        F.col("appended_at") - F.lit("1970-01-01").cast("timestamp_ntz")
    ).cast("bigint")
    probabilities = [i / num_chunks for i in range(1, num_chunks)]
    boundaries = records.select(epoch_seconds.alias("second")).approxQuantile(
        "second", probabilities, 0.001
    )
    chunk_id = sum(
        ((epoch_seconds > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    return [records.filter(chunk_id == i) for i in range(num_chunks)]


def flag_latest_offsets(
    messages: DataFrame, divisor: int, output_col: str
) -> DataFrame:
    """Flag the latest ``n // divisor`` of each partition's n messages in ``output_col``."""
    with_ones = messages.withColumn("_one", F.lit(1))
    ranked = with_preceding_aggregate(
        with_ones, ["partition_id"], "offset_no", "_one", F.sum, "_older"
    )
    partition_sizes = ranked.groupBy("partition_id").agg(F.count("*").alias("_size"))
    reverse_rank = F.col("_size") - F.coalesce("_older", F.lit(0))
    is_latest = reverse_rank * divisor <= F.col("_size")
    joined = lookup_join(ranked, partition_sizes, ["partition_id"])
    return joined.select(*messages.columns, is_latest.alias(output_col))
