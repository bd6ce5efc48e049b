"""Nearest-centroid assignment for a small, fixed set of centroids, using column expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.rows import constant_columns


def with_nearest(
    points: DataFrame, axes: Sequence[str], centroids: Mapping[int, Sequence[float]]
) -> DataFrame:
    """Add ``nearest_label`` and its ``distance_squared``, breaking ties by the smallest label."""
    labels = sorted(centroids)
    coordinates = {
        f"_{axis}_{label}": x
        for label in labels
        for axis, x in zip(axes, centroids[label])
    }
    distance_cols = [f"_distance_{label}" for label in labels]
    distance_exprs = (
        " + ".join(
            f"({axis} - _{axis}_{label}) * ({axis} - _{axis}_{label})" for axis in axes
        )
        for label in labels
    )
    when_clauses = " ".join(
        f"WHEN {name} THEN {label}" for name, label in zip(distance_cols, labels)
    )
    return (
        points.select("*", constant_columns(coordinates))
        .withColumns(dict(zip(distance_cols, map(F.expr, distance_exprs))))
        .withColumn(
            "distance_squared", F.expr(f"least(NULL, {', '.join(distance_cols)})")
        )
        .withColumn(
            "nearest_label", F.expr(f"CASE distance_squared {when_clauses} END")
        )
        .select(*points.columns, "nearest_label", "distance_squared")
    )
