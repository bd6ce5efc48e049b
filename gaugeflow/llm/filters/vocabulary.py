"""Word tokenization and 64-bit hashing of words and their stems."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeflow.llm.core.arrays import mix_hashes, unordered_distinct
from gaugeflow.llm.core.texts import Texts

STEM_BYTES = (4, 5, 6, 7)

# "name" is the word's hash. "head" is its first eight bytes, zero-padded, used to derive stems.
WORD_DTYPE = np.dtype([("name", "<u8"), ("head", "<u8")])


def split_words(column: pa.Array) -> pa.ListArray:
    """Split texts into dictionary-encoded lists of lowercase words. List input is returned as is."""
    if pa.types.is_list(column.type):
        return column
    texts = Texts.from_arrow(pc.utf8_lower(column))
    is_word_byte = (
        texts.between("a", "z") | texts.between("0", "9") | (texts.data >= 128)
    )
    spans = texts.runs(is_word_byte)
    unique_indices, word_ids = unordered_distinct(
        texts.hashes(spans.starts, spans.ends)
    )
    # These bounds delimit alternating gaps and distinct words, so the odd segments are the words.
    bounds = np.append(
        0, np.column_stack([spans.starts[unique_indices], spans.ends[unique_indices]])
    )
    dictionary = (
        Texts(texts.data, bounds)
        .to_arrow()
        .take(2 * np.arange(len(unique_indices)) + 1)
    )
    words = pa.DictionaryArray.from_arrays(
        word_ids.astype(np.int32), dictionary, safe=False
    )
    return pa.ListArray.from_arrays(spans.offsets.astype(np.int32), words)


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct words as ``WORD_DTYPE``, each token's index into them, and text offsets."""
    word_lists = split_words(column)
    dictionary = Texts.from_arrow(word_lists.values.dictionary)
    starts = dictionary.offsets[:-1]
    ends = dictionary.offsets[1:]
    padding_bits = 8 * np.maximum(8 - (ends - starts), 0).view(np.uint64)
    words = np.empty(len(dictionary), WORD_DTYPE)
    words["name"] = dictionary.hashes(starts, ends)
    words["head"] = dictionary.unaligned("<u8")[starts] << padding_bits >> padding_bits
    return (
        words,
        word_lists.values.indices.to_numpy(),
        word_lists.offsets.to_numpy().astype(np.int64),
    )


def stem_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each word's stem, defined as its first ``size`` bytes.

    A stem hashes differently from the whole word with the same spelling, which may be common and
    harmless. A word too short to truncate gets a stem hash of its own.
    """
    prefix = words["head"]
    return mix_hashes(
        np.where(prefix >> 8 * size > 0, prefix << 64 - 8 * size, words["name"]), size
    )


def word_form_hashes(words: np.ndarray) -> list[np.ndarray]:
    """Return the hashes of each word's forms, from its shortest stem to the whole word."""
    return [*(stem_hashes(words, size) for size in STEM_BYTES), words["name"]]
