"""Queries that prepare and profile the labelled training readings."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.model.regimes import find_regimes
from gaugeflow.model.scaling import fit_scaling, standardize
from gaugeflow.operators import prepare, profile, sampling
from gaugeflow.operators.limits import compute_sigma_clipped_limits
from gaugeflow.plans import shared_sql as sql
from gaugeflow.plans.inputs import read_usable_training
from gaugeflow.schema import NORMAL_CLASS, SENSORS
from gaugeflow.sources.tables import read_table


def clean_training_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five sensors and an integer label from the export, dropping incomplete rows."""
    labelled_df = prepare.cast_label(
        prepare.parse_readings(_read_training_readings(spark, data_dir))
    )
    return prepare.drop_incomplete(labelled_df).select("reading_id", *SENSORS, "label")


CLEAN_TRAINING_READINGS_SQL = f"""
WITH {sql.READINGS_CTES}
SELECT reading_id, {sql.SENSOR_LIST}, label
FROM readings WHERE {sql.ALL_PRESENT} AND label IS NOT NULL
"""


def split_training_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable reading to ``train`` or ``test`` with an 80/20 split."""
    split_col = F.when(sampling.is_held_out(), "test").otherwise("train")
    return read_usable_training(spark, data_dir).select(
        "reading_id", "label", split_col.alias("side")
    )


SPLIT_TRAINING_READINGS_SQL = f"""
WITH {sql.READINGS_CTES}
SELECT reading_id, label, if({sql.SPLIT_BUCKET} >= 80, 'test', 'train') AS side FROM usable
"""


def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible bootstrap sample of the export (same size, with replacement)."""
    return sampling.sample_readings(
        prepare.parse_readings(_read_training_readings(spark, data_dir))
    )


RESAMPLE_READINGS_SQL = f"""
WITH {sql.sample_cte("training_readings", "reading_id")}
SELECT draw_no, reading_id, {sql.SENSOR_LIST}, classe FROM drawn
"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the five features of every usable reading, fitting on the training split only."""
    readings_df = read_usable_training(spark, data_dir).withColumn(
        "held_out", sampling.is_held_out()
    )
    features_df = standardize(
        readings_df, fit_scaling(readings_df.filter(~F.col("held_out")))
    )
    return features_df.select(
        "reading_id", "held_out", *(f"z_{sensor}" for sensor in SENSORS)
    )


_Z_SCORES = ", ".join(
    f"""coalesce(({sensor} - avg({sensor}) FILTER (NOT held_out) OVER ())
        / nullif(stddev_samp({sensor}) FILTER (NOT held_out) OVER (), 0), 0) AS z_{sensor}"""
    for sensor in SENSORS
)
STANDARDIZE_FEATURES_SQL = f"""
WITH {sql.READINGS_CTES}
SELECT reading_id, held_out, {_Z_SCORES}
FROM (SELECT *, {sql.SPLIT_BUCKET} >= 80 AS held_out FROM usable)
"""


def training_sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sensor in the raw export: missing and zero counts, and summary statistics."""
    return profile.profile_sensors(_read_training_readings(spark, data_dir))


TRAINING_SENSOR_PROFILE_SQL = f"""
SELECT sensor, count(*) - count(sensor_value) AS null_rows,
    count(*) FILTER (isnan(sensor_value)) AS nan_rows,
    count(*) FILTER (isinf(sensor_value)) AS infinite_rows,
    count(finite) AS finite_rows, count(*) FILTER (finite = 0) AS zero_rows,
    min(finite) AS min_value, max(finite) AS max_value,
    avg(finite) AS mean_value, stddev_samp(finite) AS std_dev
FROM (SELECT *, if(isfinite(sensor_value), sensor_value, NULL) AS finite
      FROM {sql.unpivot_sensors("training_readings")})
GROUP BY ALL
"""


def cleaning_loss_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that cleaning drops per class and report the resulting class balance."""
    return profile.compute_cleaning_loss(_read_training_readings(spark, data_dir))


CLEANING_LOSS_BY_CLASS_SQL = f"""
WITH {sql.READINGS_CTES}
SELECT coalesce(CAST(label AS VARCHAR), 'none') AS label_text, count(*) AS readings,
    count(label) FILTER ({sql.ALL_PRESENT}) AS kept, count(*) - kept AS dropped,
    kept / nullif(sum(kept) OVER (), 0) AS kept_share
FROM readings GROUP BY label
"""


def sensor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sensor correlations within each class."""
    return profile.compute_correlations_by_label(read_usable_training(spark, data_dir))


SENSOR_CORRELATIONS_SQL = f"WITH {sql.READINGS_CTES} " + " UNION ALL ".join(
    f"""SELECT label, '{a}' AS sensor_a, '{b}' AS sensor_b, count(*) AS readings,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM usable GROUP BY label""" for a, b in combinations(SENSORS, 2)
)


def frozen_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more identical sensor values, which cleaning does not remove."""
    return profile.find_frozen_runs(_read_training_readings(spark, data_dir))


FROZEN_SENSOR_RUNS_SQL = f"""
WITH timeline AS (
    SELECT * FROM training_readings WHERE well_id IS NOT NULL AND measured_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY well_id, measured_at ORDER BY reading_id DESC) = 1),
{sql.runs(sql.unpivot_sensors("timeline"), "well_id, sensor", "sensor_value", "measured_at")}
SELECT well_id, sensor, min(measured_at) AS started_at, max(measured_at) AS ended_at,
    count(*) AS readings, min(sensor_value) + 0.0 AS stuck_value
FROM in_runs WHERE isfinite(sensor_value) GROUP BY well_id, sensor, run_no HAVING count(*) >= 10
"""


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sensor quantiles per class, to show which sensors separate the fault classes."""
    return profile.estimate_quantiles_by_label(read_usable_training(spark, data_dir))


def approx_stuck_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's unusually frequent values across all wells, using a sketch."""
    return profile.find_frequent_values(_read_training_readings(spark, data_dir))


def clipped_sensor_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's normal operating limits by iterative three-sigma clipping."""
    labelled_df = prepare.cast_label(_read_training_readings(spark, data_dir))
    return compute_sigma_clipped_limits(
        labelled_df.filter(F.col("label") == NORMAL_CLASS)
    )


def operating_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster readings into operating regimes and report how well the clusters match the labels."""
    return find_regimes(read_usable_training(spark, data_dir, spread=True))


def _read_training_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_readings")
