"""Linear baseline classifier for comparison with the random forest."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.model.store import save_model
from gaugeflow.model.training import feature_stages
from gaugeflow.operators.metrics import summarize_metrics
from gaugeflow.operators.sampling import train_test_split
from gaugeflow.schema import SENSORS
from gaugeflow.session import cached


def fit_baseline(
    readings: DataFrame, model_path: str, l2_penalty: float = 0.005
) -> DataFrame:
    """Fit and save a multinomial logistic regression on valid readings; return one row of metrics.

    ``objective`` is the minimised mean negative log-likelihood plus ``l2_penalty`` times the sum of
    the squared weights. The saved pipeline includes feature scaling and writes the predicted class
    to ``predicted_label``.
    """
    train, test = train_test_split(readings)
    with cached(train.select("label", *SENSORS)) as train:
        # Safe to collect: valid readings have at most 100 distinct labels.
        label_counts = dict(train.groupBy("label").count().collect())
        if not label_counts:
            raise ValueError("There are no usable training rows.")

        # Use contiguous label indices: the intercept of a class with no rows would never converge.
        labels = [str(label) for label in sorted(label_counts)]
        indexed = StringIndexerModel.from_labels(labels, "label", "label_no").transform(
            train
        )
        estimator = LogisticRegression(
            labelCol="label_no",
            family="multinomial",
            regParam=2 * l2_penalty,
            standardization=False,
            maxIter=500,
        )
        fitted = Pipeline(stages=[*feature_stages(), estimator]).fit(indexed)

    objective = fitted.stages[-1].summary.objectiveHistory[-1]
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=labels
    )
    model = PipelineModel([*fitted.stages, label_converter])
    save_model(readings.sparkSession, model, model_path)
    predictions = model.transform(test).select(
        F.col("label").alias("actual"),
        F.col("predicted_label").cast("int").alias("predicted"),
    )
    return summarize_metrics(predictions).select(
        F.lit(sum(label_counts.values())).cast("bigint").alias("train_rows"),
        F.col("events").alias("test_rows"),
        F.lit(objective).alias("objective"),
        "accuracy",
    )
