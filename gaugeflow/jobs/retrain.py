"""Retrain with labelled live messages and promote the new model only if it is more accurate."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.numbers import true_ratio
from gaugeflow.model.scoring import predicted_class
from gaugeflow.model.store import load_model, promote, save_model
from gaugeflow.model.training import ForestSettings, fit_pipeline
from gaugeflow.operators.feed import flag_latest_offsets
from gaugeflow.operators.messages import parse_messages
from gaugeflow.operators.prepare import is_usable, union_batches, filter_usable_readings
from gaugeflow.schema import MESSAGE_KEY, SENSORS
from gaugeflow.session import checkpoint_dataframe, create_small_dataframe

_TEST_SPLIT_MODULUS = 5


def retrain(
    readings_df: DataFrame,
    messages_df: DataFrame,
    serving_path: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a candidate on the readings and messages and compare it with the deployed model.

    The latest fifth of each partition's usable messages is the holdout set for both models. The
    candidate is always saved under a unique name, but promoted only if strictly more accurate.
    """
    spark = readings_df.sparkSession
    deployed_model = load_model(spark, serving_path)

    live_df = (
        parse_messages(messages_df)
        .withColumnRenamed("classe_real", "label")
        .filter(is_usable())
    )
    live_df = live_df.select(*MESSAGE_KEY, *SENSORS, "label")
    live_df = checkpoint_dataframe(
        flag_latest_offsets(live_df, _TEST_SPLIT_MODULUS, "held_out")
    )
    live_train_df = live_df.filter(~F.col("held_out"))
    fit_result = fit_pipeline(
        union_batches([filter_usable_readings(readings_df), live_train_df]), settings
    )
    candidate_path = f"{serving_path}/models/{uuid.uuid4().hex}"
    save_model(spark, fit_result.model, candidate_path)

    accuracy_exprs = (
        true_ratio(predicted_class(model) == F.col("label"))
        for model in (deployed_model, load_model(spark, candidate_path))
    )
    test_rows, deployed_accuracy, candidate_accuracy = (
        live_df.filter("held_out").agg(F.count("*"), *accuracy_exprs).first()
    )
    should_promote = test_rows > 0 and candidate_accuracy > deployed_accuracy
    if should_promote:
        promote(spark, candidate_path, serving_path)
    return create_small_dataframe(
        spark,
        [
            (
                fit_result.train_rows,
                test_rows,
                deployed_accuracy,
                candidate_accuracy,
                should_promote,
            )
        ],
        "train_rows bigint, test_rows bigint, deployed_accuracy double, "
        "candidate_accuracy double, promoted boolean",
    )
