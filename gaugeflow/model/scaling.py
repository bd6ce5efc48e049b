"""Z-score standardisation of sensor values using training set statistics."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.schema import SENSORS


@dataclass(frozen=True)
class Scaling:
    """Sensor names in feature order, with their means and standard deviations.

    MLlib multiplies by the reciprocal of the standard deviation, which can differ from division in
    the last bit and move a value across a split threshold. Set ``by_reciprocal`` to match this
    behaviour for models trained with MLlib.
    """

    sensors: tuple[str, ...]
    means: np.ndarray
    std_devs: np.ndarray
    by_reciprocal: bool = False

    def per_sensor(self) -> list[tuple[str, float, float]]:
        """Return the name, mean and standard deviation of each sensor."""
        return list(zip(self.sensors, self.means.tolist(), self.std_devs.tolist()))

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Standardise a matrix with one reading per row. Zero-variance sensors map to 0."""
        has_variance = self.std_devs != 0
        divisors = np.where(has_variance, self.std_devs, 1.0)
        centred = values - self.means
        scaled = (
            centred * (1.0 / divisors) if self.by_reciprocal else centred / divisors
        )
        return np.where(has_variance, scaled, 0.0)


def fit_scaling(train_df: DataFrame, sensors: Sequence[str] = SENSORS) -> Scaling:
    """Compute each sensor's mean and sample standard deviation (exactly 0 for constant values)."""
    stats = train_df.agg(
        *(
            F.struct(
                F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_samp(name))
            )
            for name in sensors
        )
    ).first()
    means, std_devs = np.array(
        [[mean or 0.0, std_dev or 0.0] for mean, std_dev in stats]
    ).T
    return Scaling(tuple(sensors), means, std_devs)


def standardize(df: DataFrame, scaling: Scaling) -> DataFrame:
    """Add each sensor's standardised value as ``z_<sensor>``."""
    return df.withColumns(
        {
            f"z_{name}": (F.col(name) - mean) / std_dev if std_dev else F.lit(0.0)
            for name, mean, std_dev in scaling.per_sensor()
        }
    )
