"""Operating regimes: k-means on standardised sensor values, initialised from the class means.

MLlib's DataFrame k-means does not accept initial centroids, so Lloyd's algorithm is implemented as
one aggregation per iteration. Only one row per centroid is collected to the driver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gaugeflow.model.nearest import with_nearest
from gaugeflow.model.scaling import fit_scaling, standardize
from gaugeflow.schema import SENSOR_FIELDS, SENSORS
from gaugeflow.session import cached, create_small_dataframe


def find_regimes(
    readings: DataFrame,
    initial_labels: Sequence[int] = range(10),
    max_iterations: int = 20,
) -> DataFrame:
    """Cluster valid ``readings``; return each regime's size, initial-label count and centroid."""
    agg_exprs = [
        F.count("*").alias("readings"),
        F.count_if(F.col("label") == F.col("nearest_label")).alias("same_label"),
        F.bit_xor(F.xxhash64("reading_id")).alias("fingerprint"),
        F.array(*map(F.avg, SENSORS)).alias("centre"),
    ]

    def collect_stats(assigned: DataFrame) -> dict[int, Row]:
        return {
            row[0]: row
            for row in assigned.groupBy("nearest_label").agg(*agg_exprs).collect()
        }

    with cached(readings.select("reading_id", "label", *SENSORS)) as raw:
        scaling = fit_scaling(raw)
        points = standardize(raw, scaling)
        axes = [f"z_{sensor}" for sensor in SENSORS]
        seeds = raw.filter(F.col("label").isin(*initial_labels))
        regimes, clusters = (
            collect_stats(seeds.withColumn("nearest_label", F.col("label"))),
            {},
        )
        for _ in range(max_iterations if regimes else 0):
            centroids = {
                label: scaling.apply(np.array(row.centre))
                for label, row in regimes.items()
            }
            prev_clusters, clusters = clusters, collect_stats(
                with_nearest(points, axes, centroids)
            )
            regimes |= clusters
            if _membership_fingerprint(clusters) == _membership_fingerprint(
                prev_clusters
            ):
                break

    sizes = {label: (row.readings, row.same_label) for label, row in clusters.items()}
    return create_small_dataframe(
        readings.sparkSession,
        [
            (label, *sizes.get(label, (0, 0)), *row.centre)
            for label, row in regimes.items()
        ],
        f"regime int, readings bigint, same_label bigint, {SENSOR_FIELDS}",
    )


def _membership_fingerprint(clusters: dict[int, Row]) -> dict[int, tuple[int, int]]:
    """Return each cluster's size and hash, to detect changes without storing the assignments."""
    return {label: (row.readings, row.fingerprint) for label, row in clusters.items()}
