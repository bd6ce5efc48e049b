"""A bounded vocabulary of the most frequent words, replicated to every task for local lookups.

This only reduces shuffle volume. Other words are still looked up in their buckets, with the same
result.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from gaugeflow.llm.core.texts import Texts
from gaugeflow.llm.filters.ngram_blocks import Block

# Three word ids and a flag fit into seven bytes, compared with sixteen for a trigram's keys.
_NUMBER_BITS, _TRIPLE_BYTES = 18, 7
MOST_COMMON_WORDS = 2**_NUMBER_BITS


@dataclass(frozen=True)
class CommonWords:
    """A ``packed`` block of up to ``MOST_COMMON_WORDS`` words, indexed by word id."""

    packed: bytes

    @cached_property
    def block(self) -> Block:
        """The word keys and their statistics, deserialized once per process."""
        return Block.unpack(pa.scalar(self.packed))

    @staticmethod
    def abbreviate(
        word_ids: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Bit-pack three consecutive ``word_ids`` from each position in ``starts``.

        Returns the packed trigrams and the indices of those containing an unknown word id (-1).
        """
        trigrams = (
            word_ids[:-2] << _NUMBER_BITS | word_ids[1:-1]
        ) << _NUMBER_BITS | word_ids[2:]
        trigrams = trigrams.take(starts)
        packed = np.ndarray(
            len(trigrams), f"V{_TRIPLE_BYTES}", trigrams, strides=trigrams.strides
        )
        return packed.copy(), np.flatnonzero(trigrams < 0)

    def expand(
        self, payloads: Texts
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Decode packed trigrams into word keys.

        Returns a key array for each of the three word positions, the indices of trigrams that
        contained an unknown word id (-1), and each payload's offset, measured in trigrams.
        """
        trigrams = payloads.unaligned("<i8")[::_TRIPLE_BYTES].copy()
        word_ids = (
            trigrams >> field * _NUMBER_BITS & 2**_NUMBER_BITS - 1
            for field in (2, 1, 0)
        )
        word_keys = [self.block.names.take(ids, mode="clip") for ids in word_ids]
        incomplete_indices = np.flatnonzero(trigrams & 1 << 3 * _NUMBER_BITS > 0)
        return word_keys, incomplete_indices, payloads.offsets // _TRIPLE_BYTES
