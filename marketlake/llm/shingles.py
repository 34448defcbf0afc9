"""Word shingle sets, prefix filtering under multiple global orderings, and overlap counts."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.llm.hashing import mix64, hash_windows
from marketlake.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from marketlake.llm.words import WordSpans

COUNTER_BITS = 21

_LEVEL_BITS = 6
_DENSE_COLUMNS = 8192


def build_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A shorter text yields a single shingle of all its words. A text with no words yields none.
    """
    word_hashes = WordSpans.of(pc.ascii_lower(texts)).hashes()
    pad_lengths = np.where(
        word_hashes.lengths > 0, np.maximum(width - word_hashes.lengths, 0), 0
    )
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], pad_lengths), 0
    )
    return hash_windows(
        RaggedArray(padded, lengths_to_offsets(word_hashes.lengths + pad_lengths)),
        width,
    ).distinct()


def counter_indexes(shingles: np.ndarray) -> np.ndarray:
    """Map each shingle hash to its index in the fixed-size frequency table."""
    return (shingles >> np.uint64(64 - COUNTER_BITS)).view(np.int64)


def compute_frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Bin counts on a log scale: 0 up to the median, then one level per doubling of the excess."""
    median = np.median(counts)
    return np.ceil(
        np.log2(1 + np.maximum(counts - median, 0) / np.sqrt(median + 1))
    ).astype(np.uint8)


class CandidatePairs(NamedTuple):
    """Pairs of left (``a``) and right (``b``) row indexes, with their verification results."""

    a: np.ndarray
    b: np.ndarray
    similarity: np.ndarray
    linked: np.ndarray


@dataclass(frozen=True)
class PrefixFilter:
    """Prefix filter for Jaccard similarity joins.

    Two sets that meet ``threshold`` share a prefix token under any global ordering. Every ordering
    sorts shingles by ascending frequency level and breaks ties with its own hash. The levels only
    affect pruning efficiency, never which matches are found.
    """

    width: int
    threshold: Fraction
    orders: int
    levels: np.ndarray

    def sets(self, texts: pa.Array) -> RaggedArray:
        return build_shingle_sets(texts, self.width)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with a matching set, which is also that set's minimum size."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def largest_partner(self, sizes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the maximum size of a matching set if no token before ``positions`` is shared."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (sizes - positions) * (numerator + denominator) // numerator - sizes

    def prefixes(
        self, sets: RaggedArray, order: int, extra: np.ndarray | int = 0
    ) -> RaggedArray:
        """Return each set's prefix. With ``extra`` more tokens, matches share that many more."""
        level = self.levels[counter_indexes(sets.values)].astype(np.uint64)
        sizes = sets.lengths
        tokens = level << (64 - _LEVEL_BITS) | mix64(sets.values, order) >> _LEVEL_BITS
        lengths = np.minimum(sizes - self.least_overlap(sizes) + 1 + extra, sizes)
        return RaggedArray(tokens, sets.offsets).sorted().heads(lengths)

    def profile(self, texts: pa.Array) -> ShingleProfiles:
        sets = self.sets(texts)
        return ShingleProfiles(
            sets, [self.prefixes(sets, order) for order in range(self.orders)]
        )

    def compare(self, left: ShingleProfiles, right: ShingleProfiles) -> CandidatePairs:
        """Verify the Jaccard similarity of pairs that pass the filter under every ordering."""
        is_candidate = np.ones((len(left.sets), len(right.sets)), bool)
        for prefixes in zip(left.prefixes, right.prefixes):
            is_candidate &= count_overlaps(*prefixes) > 0
            if not is_candidate.any():
                return CandidatePairs(
                    *np.nonzero(is_candidate), np.zeros(0), np.zeros(0, bool)
                )
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        overlaps = np.zeros(is_candidate.shape, np.int64)
        overlaps[np.ix_(rows, columns)] = count_overlaps(
            _take_rows(left.sets, rows), _take_rows(right.sets, columns)
        )
        (a, b), overlaps = np.nonzero(is_candidate), overlaps[is_candidate]
        union_sizes = left.sets.lengths[a] + right.sets.lengths[b] - overlaps
        numerator, denominator = self.threshold.as_integer_ratio()
        return CandidatePairs(
            a,
            b,
            overlaps / union_sizes,
            overlaps * denominator >= union_sizes * numerator,
        )


@dataclass(frozen=True)
class ShingleProfiles:
    """Shingle sets for a batch of texts, with their prefixes under each ordering."""

    sets: RaggedArray
    prefixes: list[RaggedArray]

    def rows(self, start: int, stop: int) -> ShingleProfiles:
        return ShingleProfiles(
            self.sets.rows(start, stop),
            [prefix.rows(start, stop) for prefix in self.prefixes],
        )


def count_overlaps(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the pairwise intersection sizes between the rows of ``left`` and ``right``."""
    if len(left) == len(right) == 1:
        return np.array(
            [[len(np.intersect1d(left.values, right.values, assume_unique=True))]]
        )
    distinct_values = (
        RaggedArray(sets.values, sets.offsets[[0, -1]]).distinct().values
        for sets in (left, right)
    )
    common = np.intersect1d(*distinct_values, assume_unique=True)
    coordinates = [_incidence_coordinates(sets, common) for sets in (left, right)]
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _DENSE_COLUMNS):
        width = min(_DENSE_COLUMNS, len(common) - start)
        matrices = [np.zeros((len(sets), width), np.float32) for sets in (left, right)]
        for matrix, (rows, columns) in zip(matrices, coordinates):
            block = slice(*np.searchsorted(columns, [start, start + width]))
            matrix[rows[block], columns[block] - start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts


def _incidence_coordinates(
    sets: RaggedArray, common: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and the index into ``common`` of each shared value, sorted by that index."""
    order = np.argsort(sets.values)
    starts, stops = (
        np.searchsorted(sets.values[order], common, side) for side in ("left", "right")
    )
    match_indexes = order[concat_ranges(starts, stops - starts)]
    return sets.row_of_values()[match_indexes], np.repeat(
        np.arange(len(common)), stops - starts
    )


def _take_rows(sets: RaggedArray, rows: np.ndarray) -> RaggedArray:
    lengths = sets.lengths[rows]
    return RaggedArray(
        sets.values[concat_ranges(sets.offsets[rows], lengths)],
        lengths_to_offsets(lengths),
    )
