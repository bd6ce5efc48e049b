"""Per-sensor feature contributions to random forest predictions, computed from decision paths."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.functions.rows import expand_struct_once
from gaugeflow.model.forest import Forest, ForestScorer

_COMPARISON_DECIMALS = 9


def with_explanations(readings: DataFrame, forest: Forest) -> DataFrame:
    """Add ``predicted``, ``confidence``, ``baseline``, ``<sensor>_effect`` and ``main_sensor``.

    At each split, the change in the predicted class's probability is attributed to the split's
    sensor. The baseline is the mean probability at the roots, so the baseline and the effects sum
    to the confidence. The main sensor has the largest effect, with ties broken by sensor order.
    Sensor values in ``readings`` must not be null or NaN.
    """
    scorer = ForestScorer(forest)
    sensors = forest.scaling.sensors
    effect_names = [f"{sensor}_effect" for sensor in sensors]
    double_fields = ", ".join(
        f"{name} double" for name in ["confidence", "baseline", *effect_names]
    )

    @F.arrow_udf(f"predicted int, {double_fields}, main_sensor string")
    def explain(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        # Build in the task to avoid serializing an array several times the size of the forest.
        baselines, contributions = _path_contributions(forest)
        for columns in batches:
            values = np.column_stack(columns)
            votes = scorer.votes(values)
            predicted = votes.argmax(axis=1)
            effects = sum(
                contributions[leaves, predicted] for leaves in scorer.leaves(values)
            )
            effects /= forest.tree_count
            fields = {
                "predicted": predicted.astype(np.int32),
                "confidence": votes.max(axis=1) / forest.tree_count,
                "baseline": baselines[predicted],
                **dict(zip(effect_names, effects.T)),
                "main_sensor": np.take(
                    sensors, effects.round(_COMPARISON_DECIMALS).argmax(axis=1)
                ),
            }
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return readings.select("*", expand_struct_once(explain(*sensors)))


def _path_contributions(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return mean root class probabilities and cumulative contributions as [node, class, sensor]."""
    counts = forest.class_counts
    roots = forest.bounds[:-1]
    probs = counts / counts.sum(axis=1, keepdims=True).clip(min=1e-300)
    root_by_node = np.repeat(roots, np.diff(forest.bounds))
    contributions = np.zeros((*probs.shape, len(forest.scaling.sensors)))
    level = roots
    while len(level := level[forest.left[level] >= 0]):
        parents = np.tile(level, 2)
        level = root_by_node[parents] + np.concatenate(
            [forest.left[level], forest.right[level]]
        )
        contributions[level] = contributions[parents]
        contributions[level, :, forest.feature[parents]] += (
            probs[level] - probs[parents]
        )
    return probs[roots].mean(axis=0), contributions
