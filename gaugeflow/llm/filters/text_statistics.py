"""Document-level text quality features for languages with whitespace-delimited words."""

import string
from itertools import pairwise

import numpy as np

from gaugeflow.llm.core.arrays import (
    distinct_within,
    segment_sums,
    window_hashes,
    window_starts,
)
from gaugeflow.llm.core.texts import Texts

_PROSE_PUNCTUATION = ".,;:?'\"()-"

_BYTE_CLASSES = {
    "upper": string.ascii_uppercase.encode(),
    "lower": string.ascii_lowercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "full_stop": b".",
    "prose_mark": _PROSE_PUNCTUATION.encode(),
    "symbol": bytes(
        ord(mark) for mark in string.punctuation if mark not in _PROSE_PUNCTUATION
    ),
    "non_ascii": bytes(range(128, 256)),
}


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Map each feature name to one finite value per text. Ratios with a zero denominator are 0."""
    return {
        **_byte_statistics(texts),
        **_word_statistics(texts.ascii_lower()),
        **_line_statistics(texts),
    }


def _byte_statistics(texts: Texts) -> dict[str, np.ndarray]:
    sizes = np.diff(texts.offsets)
    bounds = pairwise(texts.offsets.tolist())
    counts = np.stack(
        [np.bincount(texts.data[start:end], minlength=256) for start, end in bounds]
    )
    frequencies = _share(counts, sizes[:, None])
    return {
        "bytes": sizes,
        "byte_entropy": -(frequencies * np.log2(np.where(counts, frequencies, 1))).sum(
            axis=1
        ),
        **{
            f"{name}_share": _share(counts[:, list(byte_values)].sum(axis=1), sizes)
            for name, byte_values in _BYTE_CLASSES.items()
        },
    }


def _word_statistics(texts: Texts) -> dict[str, np.ndarray]:
    words = texts.words()
    hashes = texts.hashes(words.starts, words.ends)
    lengths = words.ends - words.starts
    bigram_starts = window_starts(words.offsets, 2)
    is_repeat = hashes[bigram_starts] == hashes[bigram_starts + 1]
    return {
        "words": np.diff(words.offsets),
        "mean_word_bytes": _segment_means(lengths, words.offsets),
        "short_word_share": _segment_means(lengths <= 3, words.offsets),
        "long_word_share": _segment_means(lengths >= 20, words.offsets),
        "stutter_share": _segment_means(
            is_repeat, np.searchsorted(bigram_starts, words.offsets)
        ),
        "repeated_word_share": _repetition_ratio(hashes, words.offsets, 1),
        "repeated_trigram_share": _repetition_ratio(hashes, words.offsets, 3),
    }


def _line_statistics(texts: Texts) -> dict[str, np.ndarray]:
    lines = texts.runs(~texts.between("\n", "\r"))
    hashes = texts.hashes(lines.starts, lines.ends)
    has_end_punctuation = np.isin(texts.data[lines.ends - 1], list(b'.?!"'))
    return {
        "lines": np.diff(lines.offsets),
        "mean_line_bytes": _segment_means(lines.ends - lines.starts, lines.offsets),
        "finished_line_share": _segment_means(has_end_punctuation, lines.offsets),
        "repeated_line_share": _repetition_ratio(hashes, lines.offsets, 1),
    }


def _repetition_ratio(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the fraction of each text's n-grams that already occurred earlier in that text."""
    starts = window_starts(offsets, ngram_size)
    offsets = np.searchsorted(starts, offsets)
    _, distinct_offsets = distinct_within(
        window_hashes(hashes, ngram_size)[starts], offsets
    )
    return _share(np.diff(offsets) - np.diff(distinct_offsets), np.diff(offsets))


def _segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _share(segment_sums(values, offsets), np.diff(offsets))


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
