"""Train, evaluate and save the fault classifier."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.model.scoring import with_predicted
from gaugeflow.model.selection import evaluate
from gaugeflow.model.store import load_model, save_model
from gaugeflow.model.training import ForestSettings, fit_pipeline
from gaugeflow.operators.prepare import (
    cast_label,
    is_usable,
    parse_readings,
    filter_usable_readings,
)
from gaugeflow.operators.sampling import is_held_out, train_test_split
from gaugeflow.session import checkpoint_dataframe, create_small_dataframe
from gaugeflow.sources.tables import is_parquet, read_csv

log = logging.getLogger(__name__)


def read_export(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read labelled readings from CSV with a header, or Parquet if ``path`` ends in ``.parquet``.

    Raises ``ValueError`` naming the first missing sensor or class column. Non-numeric values
    become null, or raise an error if ``strict`` is set.
    """
    if is_parquet(path):
        return parse_readings(spark.read.parquet(path), strict)
    # Training makes several passes over the data, so checkpoint to avoid reparsing the CSV.
    return checkpoint_dataframe(parse_readings(read_csv(spark, path), strict))


def train_model(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    settings: ForestSettings = ForestSettings(),
    strict: bool = False,
) -> DataFrame:
    """Train on 80% of the usable readings, save the model and return a one-row summary.

    Metrics are computed on the remaining 20%, using the model reloaded as it is for serving.
    """
    readings = read_export(spark, input_path, strict)
    count_exprs = [F.count("*"), F.count_if(is_usable()), F.lit(None)]
    # Training rows can only be counted before the split if the readings have IDs.
    if "reading_id" in readings.columns:
        count_exprs[2] = F.count_if(
            is_usable() & ~is_held_out(seed=settings.seed).eqNullSafe(True)
        )
    rows_read, rows_usable, train_rows = cast_label(readings).agg(*count_exprs).first()
    log.info("%d of %d readings in %s are usable", rows_usable, rows_read, input_path)

    train_df, test_df = train_test_split(
        filter_usable_readings(readings), seed=settings.seed
    )
    fit_result = fit_pipeline(train_df, settings, train_rows=train_rows)
    save_model(spark, fit_result.model, model_path)
    model = load_model(spark, model_path)
    log.info("Saved a model of %d classes to %s", model.class_count, model_path)

    metrics = evaluate(model, test_df)
    counts = (
        rows_read,
        rows_usable,
        fit_result.train_rows,
        metrics.events,
        model.class_count,
    )
    return create_small_dataframe(
        spark,
        [(*counts, metrics.accuracy, metrics.weighted_f1)],
        "rows_read bigint, rows_usable bigint, train_rows bigint, test_rows bigint, "
        "num_classes int, accuracy double, weighted_f1 double",
    )


def verify_saved_model(
    readings: DataFrame, model_path: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train on usable ``readings``, save and reload the model, and return one row per sensor.

    ``rows_changed`` counts the test rows where the reloaded serving model and the original MLlib
    pipeline make different predictions.
    """
    spark = readings.sparkSession
    train_df, test_df = train_test_split(readings, seed=settings.seed)
    original = fit_pipeline(train_df, settings).model
    save_model(spark, original, model_path)
    loaded = load_model(spark, model_path)

    scored_df = original.transform(with_predicted(test_df, loaded))
    counts = scored_df.agg(
        F.count("*"), F.count_if(F.col("predicted") != F.col("prediction"))
    ).first()
    feature_stats = loaded.scaling.per_sensor()
    return create_small_dataframe(
        spark,
        [
            (index, *stats, loaded.tree_count, *counts)
            for index, stats in enumerate(feature_stats)
        ],
        "feature_no int, sensor string, mean_value double, std_dev double, trees int, "
        "rows_compared bigint, rows_changed bigint",
    )
