"""Run the end-to-end pipeline once: train, publish, score and monitor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.jobs.monitor import monitor_history
from gaugeflow.jobs.publish import publish_exports
from gaugeflow.jobs.score import score_topic
from gaugeflow.jobs.train import train_model
from gaugeflow.model.training import ForestSettings
from gaugeflow.operators.metrics import is_correct
from gaugeflow.operators.monitor import coerce_classes


def run_pipeline(
    spark: SparkSession,
    training_path: str,
    exports_path: str,
    run_dir: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run the four jobs in order and return event and correct-prediction counts per true class.

    Jobs share data only through ``model``, ``topic``, ``history`` and ``monitor`` in ``run_dir``.
    """
    model_path, topic_path, history_path = (
        f"{run_dir}/{name}" for name in ("model", "topic", "history")
    )
    train_model(spark, training_path, model_path, settings)
    publish_exports(spark, exports_path, topic_path)
    scoring_job = score_topic(
        spark,
        topic_path,
        model_path,
        history_path,
        f"{run_dir}/checkpoint",
        starting="earliest",
    )
    predictions_df = scoring_job.catch_up()
    monitor_history(spark, history_path, f"{run_dir}/monitor")
    return (
        coerce_classes(predictions_df)
        .filter(F.col("actual").isNotNull())
        .groupBy("actual")
        .agg(F.count("*").alias("events"), F.count_if(is_correct()).alias("correct"))
    )
