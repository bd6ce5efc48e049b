"""Near-duplicate similarity settings and exact Jaccard comparison of shingle sets."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from gaugeflow.llm.core.arrays import (
    distinct_within,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    window_hashes,
    window_starts,
)
from gaugeflow.llm.core.texts import Texts

_SHINGLES_PER_PRODUCT = 1024


@dataclass(frozen=True)
class SimilaritySettings:
    """Jaccard threshold and locality-sensitive hashing (LSH) parameters for matching documents.

    A pair with Jaccard similarity ``j`` shares no bucket with a probability of about
    ``(1 - j ** band_rows) ** bands``: by default one in a million at 0.75, and lower above that.
    ``block_shingles`` limits how much one task compares at a time and does not affect the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 36
    band_rows: int = 4
    block_shingles: int = 2**18

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.bands, self.band_rows, self.block_shingles
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                f"Need a threshold in (0, 1] and positive sizes, not {self}."
            )

    def is_reached[T: (np.ndarray, Column)](
        self, overlap: T, size: T, other_size: T
    ) -> T:
        """Check in exact arithmetic whether sets sharing ``overlap`` shingles meet the threshold."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            overlap * ratio.denominator
            >= (size + other_size - overlap) * ratio.numerator
        )

    def shingle_sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and their offsets.

        ASCII letters are lowercased. A text with fewer than ``shingle_words`` words produces one
        shingle, and a text with no words produces none.
        """
        texts = Texts.from_arrow(column).ascii_lower()
        width = self.shingle_words
        words = texts.words()
        counts = np.diff(words.offsets)
        offsets = lengths_to_offsets(np.where(counts > 0, np.maximum(counts, width), 0))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], counts)] = texts.hashes(
            words.starts, words.ends
        )
        starts = window_starts(offsets, width)
        shingles = window_hashes(padded, width)[starts]
        return distinct_within(shingles, np.searchsorted(starts, offsets))

    def links_pairs(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return whether each text in ``left`` matches the text at the same index in ``right``."""
        sides = self.shingle_sets(left), self.shingle_sets(right)
        set_pairs = zip(
            *(np.split(shingles, offsets[1:-1]) for shingles, offsets in sides)
        )
        overlap = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in set_pairs]
        )
        return self.is_reached(overlap, *(np.diff(offsets) for _, offsets in sides))

    def link_matrix(self, column: pa.Array, is_query: np.ndarray) -> np.ndarray:
        """Return a boolean match matrix of the texts selected by ``is_query`` against all texts.

        Intersection sizes are computed as products of incidence matrices, restricted to the
        shingles that a query text shares with another text.
        """
        shingles, offsets = self.shingle_sets(column)
        order = np.argsort(shingles)
        row_ids = segment_ids(offsets)[order]
        runs = run_offsets(shingles[order])
        counts = np.diff(runs)
        shared = np.flatnonzero(
            (counts > 1) & (segment_sums(is_query[row_ids], runs) > 0)
        )

        overlap = np.zeros((is_query.sum(), len(column)))
        for start in range(0, len(shared), _SHINGLES_PER_PRODUCT):
            batch = shared[start : start + _SHINGLES_PER_PRODUCT]
            incidence = np.zeros((len(column), len(batch)), np.float32)
            incidence[
                row_ids[concat_ranges(runs[batch], counts[batch])],
                segment_ids(lengths_to_offsets(counts[batch])),
            ] = 1
            overlap += incidence[is_query] @ incidence.T
        sizes = np.diff(offsets)
        return self.is_reached(overlap, sizes[is_query, None], sizes)
