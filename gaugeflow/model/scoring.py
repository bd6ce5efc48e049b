"""Score a batch or streaming DataFrame with a ``Forest``.

Only the sensor columns are sent to Python workers, in Arrow batches. The forest is captured in the
UDF closure, which Spark broadcasts; ``model.store`` checks its size at load time.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.rows import expand_struct_once
from gaugeflow.model.forest import Forest, ForestScorer


def make_classifier(forest: Forest) -> Callable[..., Column]:
    """Build a UDF that predicts the class from sensor columns given in the forest's feature order.

    Rows with a null or NaN sensor value skip scoring and get a null prediction.
    """
    scorer = ForestScorer(forest)

    @F.arrow_udf("int")
    def predict(*sensors: pa.Array) -> pa.Array:
        features = _to_feature_matrix(sensors)
        has_missing = np.isnan(features).any(axis=1)
        predicted = np.zeros(len(features), np.int32)
        predicted[~has_missing] = scorer.votes(features[~has_missing]).argmax(axis=1)
        return pa.array(predicted, mask=has_missing)

    return predict


def predicted_class(forest: Forest) -> Column:
    """Return the most probable class for each row, breaking ties by lowest class index."""
    return make_classifier(forest)(*forest.scaling.sensors)


def with_predicted(readings: DataFrame, forest: Forest) -> DataFrame:
    """Add the ``predicted`` class."""
    return readings.select(
        "*", expand_struct_once(F.struct(predicted_class(forest).alias("predicted")))
    )


def classify_labelled(readings: DataFrame, forest: Forest) -> DataFrame:
    """Add ``predicted`` and rename ``label`` to ``actual`` for the evaluation metrics."""
    return with_predicted(readings.withColumnRenamed("label", "actual"), forest)


def with_scores(readings: DataFrame, forest: Forest) -> DataFrame:
    """Add per-class ``votes`` and ``probability``, the ``predicted`` class and two summary scores.

    ``confidence`` is the probability of the predicted class and ``fault_probability`` is the
    probability of any fault. Sensor values in ``readings`` must not be null or NaN.
    """
    scorer = ForestScorer(forest)
    tree_count = forest.tree_count

    @F.arrow_udf(
        "predicted int, confidence double, fault_probability double, votes array<double>"
    )
    def score(*sensors: pa.Array) -> pa.Array:
        votes = scorer.votes(_to_feature_matrix(sensors))
        fields = {
            "predicted": pa.array(votes.argmax(axis=1), pa.int32()),
            "confidence": pa.array(votes.max(axis=1) / tree_count),
            "fault_probability": pa.array(votes[:, 1:].sum(axis=1) / tree_count),
            "votes": _to_list_array(votes),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    scored = readings.select("*", expand_struct_once(score(*forest.scaling.sensors)))
    return scored.withColumn(
        "probability", F.transform("votes", lambda votes: votes / tree_count)
    )


def predictions_by_tree_count(
    forest: Forest, tree_counts: Sequence[int], tie_margin: float
) -> Column:
    """Return an array of predictions using the first n trees, for each n in ``tree_counts``.

    ``tree_counts`` must be ascending. Each tree is evaluated only once. Classes within
    ``tie_margin`` of the highest probability are treated as tied.
    """
    scorers = [
        ForestScorer(forest.between(start, stop))
        for start, stop in pairwise([0, *tree_counts])
    ]
    vote_margins = tie_margin * np.minimum(tree_counts, forest.tree_count)[:, None]

    @F.arrow_udf("array<int>")
    def predict_by_size(*sensors: pa.Array) -> pa.Array:
        features = _to_feature_matrix(sensors)
        votes = np.stack([scorer.votes(features) for scorer in scorers], axis=1).cumsum(
            axis=1
        )
        is_best = votes >= votes.max(axis=2, keepdims=True) - vote_margins
        return _to_list_array(is_best.argmax(axis=2).astype(np.int32))

    return predict_by_size(*forest.scaling.sensors)


def _to_feature_matrix(sensors: Sequence[pa.Array]) -> np.ndarray:
    return np.column_stack(
        [sensor.to_numpy(zero_copy_only=False) for sensor in sensors]
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
