"""Vectorized 64-bit hashing of byte spans and word windows, and a minimal perfect hash table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a pseudo-random permutation of the 64-bit integers, determined by ``seed``."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * int(_GOLDEN_GAMMA) % 2**64
    )
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered (hash, integer) pair, element-wise."""
    return mix64(first * _GOLDEN_GAMMA + second.astype(np.uint64, copy=False))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span ``data[start:start + length]``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return combine_hashes(
            mix64(uint64_view[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip")),
            remaining,
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_blocks)
    block_offsets = 8 * concat_ranges(1, extra_blocks)
    tail_hashes = hash_blocks(
        starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(extra_blocks)[:-1]
    )
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    raw = RaggedArray.of_bytes(strings)
    return hash_spans(raw.values, raw.offsets[:-1], raw.lengths)


def hash_windows(rows: RaggedArray, width: int) -> RaggedArray:
    """Hash every sliding window of ``width`` values within each row of hashes."""
    hashes, current_width = rows.values, 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-shift], hashes[shift:])
        current_width += shift
    counts = np.maximum(rows.lengths - width + 1, 0)
    return RaggedArray(
        hashes[concat_ranges(rows.offsets[:-1], counts)], lengths_to_offsets(counts)
    )


def enumerate_duplicates(values: np.ndarray) -> np.ndarray:
    """Number the occurrences of each duplicated value from 1. Unique values get 0."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    duplicate_indices = np.sort(order[~(is_boundary[:-1] & is_boundary[1:])])
    duplicate_indices = duplicate_indices[
        np.argsort(values[duplicate_indices], kind="stable")
    ]
    counts = np.diff(np.flatnonzero(is_boundary))
    occurrence_numbers = np.zeros(len(values), np.int32)
    occurrence_numbers[duplicate_indices] = concat_ranges(1, counts[counts > 1])
    return occurrence_numbers


class PerfectHashTable:
    """A read-only map from distinct byte strings to integers, backed by a minimal perfect hash.

    The hash is a cascade of bit arrays (BBHash; Limasset et al., 2017). Each key is placed on the
    first level where it has no collision, and its slot is the number of set bits before its own.
    This maps n keys to exactly n slots using about three bits per key. The keys are also stored so
    that lookups can reject unknown keys.
    """

    def __init__(self, keys: pa.Array, values: np.ndarray):
        hashes = hash_strings(keys)
        if enumerate_duplicates(hashes).any():
            raise ValueError("the keys of a perfect hash must be distinct")
        levels, pending = [], hashes
        while len(pending):
            size = 64 * (len(pending) // 32 + 1)
            bit = self._bit(pending, len(levels), size)
            levels.append(np.bincount(bit, minlength=size) == 1)
            pending = pending[~levels[-1][bit]]
        self._sizes = [len(level) for level in levels]
        bits = np.concatenate([np.zeros(0, bool), *levels])
        self._words = np.packbits(bits, bitorder="little").view("<u8")
        self._set_before = lengths_to_offsets(np.bitwise_count(self._words))
        slot_order = np.argsort(self.slots(hashes))
        self._keys = keys.cast(pa.large_binary()).take(slot_order)
        self._values = values[slot_order]

    def __len__(self) -> int:
        return len(self._values)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot for each key hash. Unknown hashes map to an arbitrary slot or -1."""
        slots = np.full(len(hashes), -1)
        pending, level_offset = np.arange(len(hashes)), 0
        for level, size in enumerate(self._sizes):
            bit = level_offset + self._bit(hashes[pending], level, size)
            prefix_bits = self._words[bit >> 6] << (63 - (bit & 63)).astype(np.uint64)
            hit = prefix_bits.view(np.int64) < 0
            rank = self._set_before[bit[hit] >> 6] + np.bitwise_count(prefix_bits[hit])
            slots[pending[hit]] = rank - 1
            pending = pending[~hit]
            level_offset = level_offset + size
        return slots

    def get(self, keys: pa.Array) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        slots = self.slots(hash_strings(keys))
        candidates = np.flatnonzero(slots >= 0)
        is_match = pc.equal(
            self._keys.take(slots[candidates]),
            keys.take(candidates).cast(pa.large_binary()),
        )
        matches = candidates[is_match.to_numpy(zero_copy_only=False)]
        values = np.full(len(keys), -1)
        values[matches] = self._values[slots[matches]]
        return values

    @staticmethod
    def _bit(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix64(hashes, level) >> np.uint64(33)).view(np.int64) * size >> 31
