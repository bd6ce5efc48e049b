"""Boosted-tree classifier for candidate PII spans, with a calibrated threshold for each kind."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.core.boosting import BoostedTrees, BoostingSettings, fit_trees
from gaugeflow.llm.core.calibration import Calibration
from gaugeflow.llm.core.expressions import let
from gaugeflow.llm.privacy.candidates import PII_KINDS, candidate_spans, features
from gaugeflow.session import checkpoint_dataframe

_BOOSTING_SETTINGS = BoostingSettings(
    trees=50, depth=5, learning_rate=0.3, min_gain=0.5
)
_HOLDOUT_MODULUS = 4
_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class SpanModel:
    """Classifies a candidate as PII if its probability meets the threshold for its kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: dict[str, float]

    def probability_sql(self, span: str) -> str:
        """Return a Spark SQL expression for the probability that the candidate ``span`` is PII."""
        margin = let("figures", features(span), self.trees.margin_sql("figures"))
        slope = self.calibration.slope
        intercept = self.calibration.intercept
        return f"1 / (1 + exp(-({slope:.17e}D * {margin} + {intercept:.17e}D)))"

    def threshold_sql(self, kind: str) -> str:
        """Return a Spark SQL expression that looks up the threshold for ``kind``."""
        cases = " ".join(
            f"WHEN '{name}' THEN {threshold:.17e}D"
            for name, threshold in self.thresholds.items()
        )
        return f"CASE {kind} {cases} END"


def fit_span_model(
    examples: DataFrame, min_precision: float = 0.95, max_train_rows: int = 50_000
) -> SpanModel:
    """Fit a model on ``text`` annotated with PII ``spans`` (``kind``, ``start``, ``end``).

    A candidate is positive if it exactly matches an annotated span. At most ``max_train_rows``
    candidates are sampled by hash and collected to the driver. A quarter of the texts is held out
    to calibrate the probabilities and to find each kind's lowest threshold, starting at 0.5, that
    meets ``min_precision``. The model never accepts candidates of a kind with no such threshold.
    Null texts and null span lists are treated as empty.
    """
    candidates = checkpoint_dataframe(
        examples.select(
            F.xxhash64("text").alias("draw"),
            F.col("spans").alias("truth"),
            F.explode(
                F.expr(let("body", "coalesce(text, '')", candidate_spans("body")))
            ).alias("span"),
        )
    )
    is_exact_match = " AND ".join(
        f"known.{field} = span.{field}" for field in ("kind", "start", "end")
    )
    sample = (
        candidates.filter("NOT span.certain")
        .select(
            "draw",
            "span.kind",
            "span.start",
            F.expr(f"int(exists(truth, known -> {is_exact_match}) IS TRUE)").alias(
                "label"
            ),
            F.expr(features("span")).alias("features"),
        )
        .orderBy("draw", "kind", "start", "label", "features")
        .limit(max_train_rows)
        .collect()
    )
    text_hashes, kinds, labels, feature_matrix = (
        np.array([row[name] for row in sample])
        for name in ("draw", "kind", "label", "features")
    )
    is_holdout = text_hashes % _HOLDOUT_MODULUS == 0
    trees = fit_trees(
        feature_matrix[~is_holdout], labels[~is_holdout], _BOOSTING_SETTINGS
    )
    if not is_holdout.any():
        return SpanModel(
            trees,
            Calibration(1.0, 0.0),
            dict.fromkeys(PII_KINDS, _UNREACHABLE_THRESHOLD),
        )

    margins, kinds, labels = (
        trees.margins(feature_matrix[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    calibration = Calibration.fit(margins, labels, np.ones(len(labels)))
    scores = calibration.probabilities(margins)
    thresholds = {
        kind: _lowest_threshold(
            scores[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in PII_KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def _lowest_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for percent in range(50, 100):
        selected = labels[scores >= percent / 100]
        if len(selected) and selected.mean() >= min_precision:
            return percent / 100
    return _UNREACHABLE_THRESHOLD
