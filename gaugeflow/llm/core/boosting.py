"""Histogram-based gradient-boosted trees for binary classification, fitted on a bounded sample."""

from dataclasses import dataclass

import numpy as np

from gaugeflow.llm.core.calibration import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size, learning rate and regularisation."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_gain: float = 0.1


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored as one tree per array row.

    Node ``i`` has children ``2i + 1`` and ``2i + 2``. Values above a node's threshold go to the
    right child. Nodes without a split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1, vectorising each level over all samples and trees."""
        num_trees, num_internal = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.prior + self.leaves[trees, nodes - num_internal].sum(axis=1)

    def margin_sql(self, features_expr: str) -> str:
        """Build the Spark SQL equivalent of ``margins`` over the array ``features_expr``."""
        num_trees, num_internal = self.features.shape

        def node_to_sql(tree: int, node: int) -> str:
            if node >= num_internal:
                return f"{self.leaves[tree, node - num_internal]:.17e}D"
            left_sql = node_to_sql(tree, 2 * node + 1)
            threshold = self.thresholds[tree, node]
            if np.isinf(threshold):
                return left_sql
            condition = (
                f"{features_expr}[{self.features[tree, node]}] > {threshold:.17e}D"
            )
            return f"if({condition}, {node_to_sql(tree, 2 * node + 2)}, {left_sql})"

        trees_sql = ", ".join(node_to_sql(tree, 0) for tree in range(num_trees))
        return f"aggregate(array({trees_sql}), {self.prior:.17e}D, (total, leaf) -> total + leaf)"


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss. With no samples, every margin is 0."""
    num_internal = 2**settings.depth - 1
    model = BoostedTrees(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((settings.trees, num_internal), np.int64),
        thresholds=np.full((settings.trees, num_internal), np.inf),
        leaves=np.zeros((settings.trees, num_internal + 1)),
    )
    if len(samples) == 0:
        return model
    edges = np.stack([_bin_edges(column, settings.bins) for column in samples.T])
    binned = np.stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    margins = np.full(len(samples), model.prior)
    sample_indices = np.arange(len(samples))

    for tree in range(settings.trees):
        probs = sigmoid(margins)
        derivatives = probs - labels, probs * (1 - probs)
        nodes = np.zeros(len(samples), np.int64)
        for num_nodes in 2 ** np.arange(settings.depth):
            features, bins = _find_best_splits(
                binned, nodes, num_nodes, derivatives, settings
            )
            model.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = features
            model.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = edges[
                features, bins
            ]
            nodes = 2 * nodes + (binned[features[nodes], sample_indices] > bins[nodes])
        gradient, hessian = (
            np.bincount(nodes, values, num_internal + 1) for values in derivatives
        )
        model.leaves[tree] = (
            -settings.learning_rate * gradient / (hessian + settings.l2)
        )
        margins += model.leaves[tree, nodes]
    return model


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return upper bin edges at midpoints between observed values, padded with infinity."""
    values = np.unique(column)
    lower_indices = np.arange(len(values))
    if len(values) > num_bins:
        quantiles = np.quantile(
            column, np.arange(1, num_bins) / num_bins, method="lower"
        )
        lower_indices = np.unique(np.searchsorted(values, quantiles))
    lower_indices = lower_indices[lower_indices < len(values) - 1]
    midpoints = (values[lower_indices] + values[lower_indices + 1]) / 2
    return np.append(midpoints, np.full(num_bins - len(midpoints), np.inf))


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    derivatives: tuple[np.ndarray, np.ndarray],
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    bin_ids = nodes * settings.bins + binned

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = np.stack(
            [np.bincount(ids, values, num_nodes * settings.bins) for ids in bin_ids]
        )
        return (
            histograms.reshape(-1, num_nodes, settings.bins)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    def score_leaf(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + settings.l2)

    left = np.stack([build_cumulative_histograms(values) for values in derivatives])
    parent = left[..., -1:]
    gains = (
        score_leaf(*left) + score_leaf(*(parent - left)) - score_leaf(*parent)
    ).reshape(num_nodes, -1)
    features, bins = np.divmod(gains.argmax(axis=1), settings.bins)
    return features, np.where(
        gains.max(axis=1) > settings.min_gain, bins, settings.bins - 1
    )
