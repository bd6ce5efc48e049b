"""Estimate normal operating limits by iterative sigma clipping, robust to spikes and dead gauges."""

from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame, Row

from gaugeflow.functions.numbers import finite_or_null
from gaugeflow.functions.rows import constant_columns
from gaugeflow.schema import SENSORS
from gaugeflow.session import cached, create_small_dataframe


@dataclass
class _ClippingState:
    """Per-sensor clipping state. Values from ``floor`` to ``ceiling`` inclusive are retained."""

    floor: float = -inf
    ceiling: float = inf
    passes: int = 0


def compute_sigma_clipped_limits(
    readings: DataFrame, sigmas: float = 3.0, max_passes: int = 20
) -> DataFrame:
    """Compute each sensor's limits as the clipped mean +/- ``sigmas`` standard deviations.

    Sensors with fewer than two finite values are skipped. Each pass drops values outside the
    current limits, using one aggregation over the cached values for all unconverged sensors.
    Only the bounds change between passes, so the lineage does not grow.
    """
    active_states = {sensor: _ClippingState() for sensor in SENSORS}
    initial_counts, results = {}, []
    with cached(
        readings.select(*(finite_or_null(s).alias(s) for s in SENSORS))
    ) as finite_values:
        while active_states:
            for sensor, stats in _compute_clipped_stats(
                finite_values, active_states
            ).items():
                state = active_states.pop(sensor)
                if initial_counts.setdefault(sensor, stats.size) < 2:
                    continue
                low, high = _compute_limits(stats, sigmas)
                has_outliers = stats.least < low or stats.greatest > high
                if state.passes == max_passes or not has_outliers:
                    counts = (initial_counts[sensor], stats.size)
                    results.append((sensor, *counts, state.passes, low, high))
                else:
                    new_bounds = (max(state.floor, low), min(state.ceiling, high))
                    active_states[sensor] = _ClippingState(
                        *new_bounds, state.passes + 1
                    )
    return create_small_dataframe(
        readings.sparkSession,
        results,
        "sensor string, start_values bigint, kept_values bigint, rounds int, "
        "low_limit double, high_limit double",
    )


def _compute_clipped_stats(
    df: DataFrame, states: dict[str, _ClippingState]
) -> dict[str, Row]:
    bounds = {}
    for sensor in SENSORS:
        state = states.get(sensor, _ClippingState())
        bounds |= {f"{sensor}_floor": state.floor, f"{sensor}_ceiling": state.ceiling}
    clipped = df.select("*", constant_columns(bounds)).selectExpr(
        *(
            f"if({s} >= {s}_floor AND {s} <= {s}_ceiling, {s}, NULL) AS {s}"
            for s in SENSORS
        )
    )
    stats = clipped.selectExpr(
        *(
            f"struct(count({s}) AS size, avg({s}) AS mean, stddev_samp({s}) AS deviation, "
            f"min({s}) AS least, max({s}) AS greatest) AS {s}"
            for s in SENSORS
        )
    ).first()
    return {sensor: stats[sensor] for sensor in states}


def _compute_limits(stats: Row, sigmas: float) -> tuple[float, float]:
    if stats.least == stats.greatest:
        # Floating-point error can shift the mean of a constant column, and a zero standard
        # deviation would then clip every value.
        return stats.least, stats.greatest
    return stats.mean - sigmas * stats.deviation, stats.mean + sigmas * stats.deviation
