"""Novelty detection by Mahalanobis distance to the training classes (Lee et al., NeurIPS 2018)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import all_finite, total
from gaugeflow.functions.rows import expand_struct_once
from gaugeflow.model.nearest import with_nearest
from gaugeflow.schema import SENSORS

NOVELTY_THRESHOLD_SQUARED = 25.0

# A correlation matrix with an eigenvalue below this tolerance is numerically singular.
_SINGULAR_EIGENVALUE = 1e-12


@dataclass(frozen=True)
class ClassGeometry:
    """Per-class means and the whitening matrix that maps the pooled covariance to the identity."""

    means: dict[int, np.ndarray]
    whitening: np.ndarray


def fit_geometry(readings: DataFrame) -> ClassGeometry | None:
    """Fit on valid ``readings`` in one pass; return ``None`` if the pooled covariance is singular."""
    upper_indices = np.triu_indices(len(SENSORS))
    moments = (F.covar_pop(SENSORS[a], SENSORS[b]) for a, b in zip(*upper_indices))
    # Safe to collect: one row per label, and valid readings have at most 100 distinct labels.
    classes = (
        readings.groupBy("label")
        .agg(
            F.count("*").alias("readings"),
            F.array(*map(F.avg, SENSORS)).alias("mean"),
            F.array(*moments).alias("moments"),
        )
        .collect()
    )
    if not classes:
        return None
    pooled = np.average(
        [c.moments for c in classes], axis=0, weights=[c.readings for c in classes]
    )
    covariance = np.empty((len(SENSORS), len(SENSORS)))
    covariance[upper_indices] = covariance.T[upper_indices] = pooled

    # Check singularity on the correlation matrix, since pressures are far larger than temperatures.
    stddevs = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and stddevs.all()):
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() < _SINGULAR_EIGENVALUE:
        return None
    whitening = (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
    return ClassGeometry({c.label: np.array(c.mean) for c in classes}, whitening)


def find_novel_readings(
    readings: DataFrame,
    geometry: ClassGeometry | None,
    threshold: float = NOVELTY_THRESHOLD_SQUARED,
) -> DataFrame:
    """Return finite readings whose ``distance_squared`` to ``nearest_label`` exceeds ``threshold``.

    Both columns are added to the output. The computation is row-wise, so ``readings`` may be a
    streaming DataFrame. The result is empty if ``geometry`` is ``None``.
    """
    if geometry is None:
        placeholder_cols = {"nearest_label": F.lit(0), "distance_squared": F.lit(0.0)}
        return readings.filter(F.lit(False)).withColumns(placeholder_cols)

    origin = np.mean(list(geometry.means.values()), axis=0)
    centred = [
        F.col(sensor) - offset for sensor, offset in zip(SENSORS, origin.tolist())
    ]
    whitened = {
        f"_axis_{index}": total(
            value * weight for value, weight in zip(centred, weights)
        )
        for index, weights in enumerate(geometry.whitening.tolist())
    }
    centroids = {
        label: geometry.whitening @ (mean - origin)
        for label, mean in geometry.means.items()
    }
    points = readings.filter(all_finite(SENSORS)).withColumns(whitened)
    return (
        with_nearest(points, list(whitened), centroids)
        .select(
            *readings.columns,
            expand_struct_once(F.struct("nearest_label", "distance_squared")),
        )
        .filter(F.col("distance_squared") > threshold)
    )
