"""Ragged arrays: variable-length rows, such as the bytes or words of texts, in flat NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Return a zero-copy view of the bytes in a string or binary array with no nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_code_points(cls, texts: list[str]) -> RaggedArray:
        values = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        return cls(
            values,
            lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts))),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def row_of_values(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows(self, start: int, stop: int) -> RaggedArray:
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def heads(self, lengths: np.ndarray) -> RaggedArray:
        """Return the first ``lengths[i]`` values of each row ``i``, which must be at least that long."""
        return RaggedArray(
            self.values[concat_ranges(self.offsets[:-1], lengths)],
            lengths_to_offsets(lengths),
        )

    def sorted(self) -> RaggedArray:
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        return RaggedArray(values, self.offsets)

    def distinct(self) -> RaggedArray:
        """Return the distinct values of each row, in ascending order."""
        values = self.sorted().values
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        distinct_indexes = np.flatnonzero(is_first[:-1])
        return RaggedArray(
            values[distinct_indexes], np.searchsorted(distinct_indexes, self.offsets)
        )

    def sums(self) -> np.ndarray:
        """Sum each row of integers or booleans. Empty rows sum to 0."""
        is_nonempty = self.lengths > 0
        sums = np.zeros(len(self), np.int64)
        sums[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=np.int64
        )
        return sums

    def to_binary(self) -> pa.Array:
        """Return each row's raw bytes as an Arrow binary array."""
        byte_offsets = self.offsets * self.values.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
