"""Exact cosine similarity matching between two sets of vectors, prefiltered by int8 dot products."""

from collections.abc import Iterator

import numpy as np

_INT8_MAX = 127

# float32 accumulates int8 products exactly as long as the sum stays below 2**24.
_MAX_EXACT_FLOAT32_DIMENSIONS = 2**24 // _INT8_MAX**2

# Well above the rounding error of the few float32 operations that scale a product and its bound.
_ROUNDING_TOLERANCE = 1e-5

_TILE_ROWS = 512
_RECOMPUTE_CHUNK_VALUES = 2**20


class QuantisedVectors:
    """Finite, non-zero vectors of equal dimension, with int8 codes for their unit vectors.

    Each unit vector equals ``scale * code`` plus a residual, whose norm is that vector's ``error``.
    """

    def __init__(self, vectors: np.ndarray):
        # Scaling by a power of two preserves cosines and keeps the squared norms within range.
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        self.vectors = np.ldexp(vectors.astype(np.float64), -exponents)
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        unit_vectors = self.vectors / np.sqrt(self.squares)[:, None]
        self.scales = np.abs(unit_vectors).max(axis=1) / _INT8_MAX
        self.codes = np.rint(unit_vectors / self.scales[:, None]).astype(np.int8)
        self.errors = np.linalg.norm(
            unit_vectors - self.codes * self.scales[:, None], axis=1
        )

    def upper_bounds(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return an upper bound on each pair's cosine similarity.

        By Cauchy-Schwarz, residuals with norms ``e`` and ``f`` change the dot product of two unit
        vectors by at most ``e + f + e * f``.
        """
        dtype = (
            np.float32
            if self.codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMENSIONS
            else np.float64
        )
        bounds = self.codes[rows].astype(dtype) @ self.codes[columns].astype(dtype).T
        bounds *= np.multiply.outer(
            self.scales[rows], self.scales[columns], dtype=dtype
        )
        bounds += np.multiply.outer(
            1 + self.errors[rows], 1 + self.errors[columns], dtype=dtype
        )
        bounds -= 1 - _ROUNDING_TOLERANCE
        return bounds

    def links(
        self, rows: np.ndarray, columns: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of pairs ``row < column`` with cosine similarity of at least ``threshold``.

        ``rows`` and ``columns`` must be sorted ascending. The exact similarity is computed only for
        pairs whose upper bound meets the threshold.
        """
        chunk_size = max(_RECOMPUTE_CHUNK_VALUES // self.codes.shape[1], 1)
        for tile_rows in _iter_chunks(rows, _TILE_ROWS):
            for tile_columns in _iter_chunks(
                columns[columns > tile_rows[0]], _TILE_ROWS
            ):
                candidates = np.flatnonzero(
                    self.upper_bounds(tile_rows, tile_columns) >= threshold
                )
                for flat_indices in _iter_chunks(candidates, chunk_size):
                    row_indices, column_indices = np.divmod(
                        flat_indices, len(tile_columns)
                    )
                    pairs = np.stack(
                        [tile_rows[row_indices], tile_columns[column_indices]]
                    )
                    left, right = pairs[:, pairs[0] < pairs[1]]
                    is_match = self._cosines(left, right) >= threshold
                    yield left[is_match], right[is_match]

    def _cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        dot_products = np.einsum("ij,ij->i", self.vectors[left], self.vectors[right])
        return dot_products / np.sqrt(self.squares[left] * self.squares[right])


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))
