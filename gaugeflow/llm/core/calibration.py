"""Probability calibration for raw classifier scores."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 100
_RIDGE_PENALTY = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: the log-odds of label 1 are ``slope * score + intercept``."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> "Calibration":
        """Fit on held-out scores weighted by ``counts``. With no data, every probability is 0.5.

        Targets use add-one smoothing, so perfectly separable scores still give a finite slope.
        """
        positives = counts[labels == 1].sum()
        negatives = counts[labels == 0].sum()
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        inputs = np.column_stack([scores, np.ones(len(scores))])

        def loss(coefs: np.ndarray) -> float:
            margins = inputs @ coefs
            penalty = _RIDGE_PENALTY * coefs @ coefs / 2
            return counts @ (np.logaddexp(0, margins) - targets * margins) + penalty

        coefs = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(inputs @ coefs)
            gradient = inputs.T @ (counts * (probs - targets)) + _RIDGE_PENALTY * coefs
            hessian = (
                inputs.T * counts * probs * (1 - probs)
            ) @ inputs + _RIDGE_PENALTY * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            while loss(coefs - step) > loss(coefs):
                step /= 2
            coefs -= step
            if np.abs(step).max() < 1e-9:
                break
        return cls(*coefs.tolist())

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each score."""
        return sigmoid(self.slope * scores + self.intercept)
