"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
from array import array
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gaugeflow.llm.core.texts import Texts

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 40
_WORD_IDS_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.large_binary()})

_CLOSING_PUNCTUATION = ".,;:!?)\n"

# UTF-8 lead bytes of the non-ASCII whitespace characters, from U+0085 to U+3000.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


@dataclass(frozen=True)
class TokenizerFile:
    """Contents of a vocabulary file, serialized with the job so executors need no local copy."""

    definition: str

    @classmethod
    def read(cls, path: str | None = None) -> "TokenizerFile":
        """Read ``path``, defaulting to the byte-level vocabulary in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        return cls(Path(path).read_text(encoding="utf-8"))

    def splits_around_words(self) -> bool:
        """Return whether a word's leading space and trailing punctuation always start a token."""
        config = json.loads(self.definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and not config["model"].get("dropout")
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or set(token["content"]) & {" ", *_CLOSING_PUNCTUATION}
                for token in config.get("added_tokens", [])
            )
        )


@dataclass
class WordCache:
    """Cache of token ids by word, stored in Arrow to use far less memory than Python objects."""

    table: pa.Table = field(default_factory=_WORD_IDS_SCHEMA.empty_table)

    def among(self, words: pa.Array) -> pa.Table:
        """Return the cached entries for ``words``."""
        return self.table.filter(pc.is_in(self.table["word"], words))

    def add(self, new_entries: pa.Table, in_use: pa.Table) -> None:
        """Cache the short words in ``new_entries``. If full, first evict entries not ``in_use``."""
        retained = in_use if len(self.table) > _MAX_CACHED_WORDS else self.table
        is_short = pc.less_equal(
            pc.binary_length(new_entries["word"]), _MAX_CACHED_WORD_LENGTH
        )
        self.table = pa.concat_tables([retained, new_entries.filter(is_short)])


class Encoder:
    """Encodes texts to the same ids as the tokenizer, without adding special tokens.

    When the tokenizer allows it, texts are split into words and the ids of up to a million distinct
    words are cached, which is many times faster. Encoders for the same file may share a ``cache``.
    """

    def __init__(self, file: TokenizerFile, cache: WordCache | None = None):
        self._file = file
        self._by_word = file.splits_around_words()
        self._known = WordCache() if cache is None else cache

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. A null text has no tokens."""
        texts = Texts.from_arrow(column)
        boundaries = _find_word_boundaries(texts) if self._by_word else texts.offsets
        words = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        cached = self._known.among(words.dictionary)
        cache_misses = words.dictionary.filter(
            pc.invert(pc.is_in(words.dictionary, cached["word"]))
        )
        new_entries = pa.table(
            [cache_misses, self._learn(cache_misses)], schema=_WORD_IDS_SCHEMA
        )
        self._known.add(new_entries, cached)
        lookup = pa.concat_tables([cached, new_entries])
        row_indices = pc.index_in(words.dictionary, lookup["word"]).take(words.indices)
        ids = Texts.from_arrow(lookup["ids"].combine_chunks().take(row_indices))
        return (
            ids.data.view(np.uint32),
            ids.offsets[np.searchsorted(boundaries, texts.offsets)] // 4,
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        texts = (word.as_py().decode(errors="replace") for word in words)
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return pa.array(
            (array("I", encoding.ids).tobytes() for encoding in encodings),
            pa.large_binary(),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._file.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offsets at which texts can safely be split into words.

    These are text boundaries, spaces that are definitely not followed by whitespace, and closing
    punctuation after an ASCII letter.
    """
    spaces = np.flatnonzero(texts.data[:-1] == ord(" "))
    next_bytes = texts.data[spaces + 1]
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_punctuation = np.logical_or.reduce(
        [texts.data[1:] == ord(mark) for mark in _CLOSING_PUNCTUATION]
    )
    is_boundary[1:-1] = is_punctuation & texts.ascii_lower().between("a", "z")[:-1]
    is_boundary[
        spaces[
            (next_bytes > ord(" ")) & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
        ]
    ] = True
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
