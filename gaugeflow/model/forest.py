"""A fitted scaler and random forest, with vectorised batch scoring.

Tree traversal costs about a dozen dependent lookups per tree and reading. Instead, as in QuickScorer
(Lucchese et al., SIGIR 2015), each feature value selects a precomputed bitmask of reachable leaves.
The bitwise AND of a reading's masks has exactly one set bit per tree.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gaugeflow.model.scaling import Scaling

# Limit the mask size per tree group and the number of rows per batch so that the working set fits
# in the CPU cache.
_MASK_BYTES = 2**18
_MASK_ROWS = 128
_VOTE_ROWS = 1024


@dataclass(frozen=True)
class Forest:
    """Scaling parameters and flattened node arrays, with each tree stored contiguously, root first.

    ``left`` and ``right`` are child indices within the node's tree; ``left`` is negative for leaves.
    ``bounds`` holds each tree's start offset, followed by the total node count.
    """

    scaling: Scaling
    bounds: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    class_counts: np.ndarray

    @property
    def tree_count(self) -> int:
        return len(self.bounds) - 1

    @property
    def class_count(self) -> int:
        return self.class_counts.shape[1]

    def between(self, start: int, stop: int) -> "Forest":
        """Return a forest of the trees in ``[start, stop)``, clipped to the available trees."""
        bounds = self.bounds[min(start, self.tree_count) : stop + 1]
        columns = (
            self.feature,
            self.threshold,
            self.left,
            self.right,
            self.class_counts,
        )
        nodes = (column[bounds[0] : bounds[-1]] for column in columns)
        return Forest(self.scaling, bounds - bounds[0], *nodes)


class ForestScorer:
    """Scores batches of readings using a forest's precomputed leaf bitmasks."""

    def __init__(self, forest: Forest):
        self._scaling = forest.scaling
        self._class_count = forest.class_count
        self._groups = [_TreeGroup(trees) for trees in _split_forest(forest)]

    def votes(self, values: np.ndarray) -> np.ndarray:
        """Sum the leaf class probabilities, in tree order, for each row of raw sensor values."""
        features = self._scaling.apply(values)
        votes = np.zeros((len(values), self._class_count))
        for group in self._groups:
            for rows in _slices(len(values), _VOTE_ROWS):
                group.add_votes(features[rows], votes[rows])
        return votes

    def leaves(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree in order, the global node index of the leaf that each row reaches."""
        features = self._scaling.apply(values)
        node_offset = 0
        for group in self._groups:
            yield from node_offset + group.node_of_bit[group.leaf_bits(features)]
            node_offset += group.node_count


class _TreeGroup:
    """Bitmasks of reachable leaves for a group of trees, per feature and threshold interval."""

    def __init__(self, trees: Forest):
        tree_by_node = np.repeat(np.arange(trees.tree_count), np.diff(trees.bounds))
        leaves = np.flatnonzero(trees.left < 0)
        lower, upper = (bound[leaves] for bound in _node_ranges(trees, tree_by_node))

        # Pad each tree to whole 64-bit words, so a word has at most one set bit after the AND.
        padding = -np.bincount(tree_by_node[leaves]) % 64
        bit_by_leaf = (
            np.arange(len(leaves))
            + (np.cumsum(padding) - padding)[tree_by_node[leaves]]
        )
        bit_count = len(leaves) + padding.sum()

        self.node_count = len(trees.left)
        self.node_of_bit = np.zeros(bit_count, np.int32)
        self.node_of_bit[bit_by_leaf] = leaves

        counts = trees.class_counts[leaves]
        self._shares = np.zeros((bit_count, trees.class_count))
        self._shares[bit_by_leaf] = counts / counts.sum(axis=1, keepdims=True).clip(
            min=1e-300
        )
        self._cuts, self._masks = [], []
        for feature in range(len(trees.scaling.sensors)):
            cuts = np.unique(
                trees.threshold[(trees.feature == feature) & (trees.left >= 0)]
            )
            interval_ends = np.append(cuts, np.inf)[:, None]
            below_range = interval_ends <= lower[:, feature]
            reachable = np.zeros((len(interval_ends), bit_count), bool)
            reachable[:, bit_by_leaf] = ~below_range & (
                interval_ends <= upper[:, feature]
            )
            self._cuts.append(cuts)
            self._masks.append(
                np.packbits(reachable, axis=1, bitorder="little").view("<u8")
            )

    def add_votes(self, features: np.ndarray, votes: np.ndarray) -> None:
        for bit_indices in self.leaf_bits(features):
            votes += self._shares.take(bit_indices, axis=0)

    def leaf_bits(self, features: np.ndarray) -> np.ndarray:
        """Return the bit index of the leaf that each reading reaches, as ``[tree, reading]``."""
        intervals = np.array(
            [cuts.searchsorted(x) for cuts, x in zip(self._cuts, features.T)]
        )
        leaves = [
            self._leaves(intervals[:, rows])
            for rows in _slices(len(features), _MASK_ROWS)
        ]
        return np.concatenate(leaves).T.copy()

    def _leaves(self, intervals: np.ndarray) -> np.ndarray:
        leaf_mask = self._masks[0].take(intervals[0], axis=0)
        for masks, interval in zip(self._masks[1:], intervals[1:]):
            leaf_mask &= masks.take(interval, axis=0)
        word_indices = np.flatnonzero(leaf_mask != 0).reshape(len(leaf_mask), -1)
        bit_in_word = np.bitwise_count(leaf_mask.take(word_indices) - np.uint64(1))
        word_indices -= np.arange(len(leaf_mask))[:, None] * leaf_mask.shape[1]
        return word_indices * 64 + bit_in_word


def _slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))


def _node_ranges(
    trees: Forest, tree_by_node: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's feature bounds, ``lower < value <= upper``; NaN means unbounded."""
    lower = np.full((len(tree_by_node), len(trees.scaling.sensors)), np.nan)
    upper = np.full_like(lower, np.inf)
    level = trees.bounds[:-1]
    while len(level := level[trees.left[level] >= 0]):
        roots = trees.bounds[tree_by_node[level]]
        left = roots + trees.left[level]
        right = roots + trees.right[level]
        feature = trees.feature[level]
        threshold = trees.threshold[level]
        lower[left] = lower[right] = lower[level]
        upper[left] = upper[right] = upper[level]
        upper[left, feature] = np.minimum(upper[level, feature], threshold)
        lower[right, feature] = np.fmax(lower[level, feature], threshold)
        level = np.concatenate([left, right])
    return lower, upper


def _split_forest(trees: Forest) -> Iterator[Forest]:
    """Halve the forest until masks (one bit per leaf and distinct threshold) fit ``_MASK_BYTES``."""
    is_leaf = trees.left < 0
    mask_bytes = len(np.unique(trees.threshold[~is_leaf])) * is_leaf.sum() / 8
    if mask_bytes > _MASK_BYTES and trees.tree_count > 1:
        yield from _split_forest(trees.between(0, trees.tree_count // 2))
        yield from _split_forest(trees.between(trees.tree_count // 2, trees.tree_count))
    elif trees.tree_count:
        yield trees
