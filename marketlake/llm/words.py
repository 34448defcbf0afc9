"""Split text into words on ASCII whitespace: spaces, tabs, line breaks and form feeds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.llm.hashing import hash_spans
from marketlake.llm.ragged import RaggedArray


def is_space(characters: np.ndarray) -> np.ndarray:
    return (characters == 0x20) | ((characters >= 0x09) & (characters <= 0x0D))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a batch of texts, with the index of each text's first word."""

    texts: RaggedArray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> WordSpans:
        texts = RaggedArray.of_bytes(strings)
        is_word_byte = ~is_space(texts.values)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        stops = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(texts, starts, stops, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> RaggedArray:
        """Return one row of word hashes per text."""
        lengths = self.stops - self.starts
        return RaggedArray(
            hash_spans(self.texts.values, self.starts, lengths), self.offsets
        )
