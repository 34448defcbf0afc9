"""Pre-tokenization: split texts into the units a byte-level BPE tokenizer encodes independently."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from marketlake.llm.hashing import hash_strings
from marketlake.llm.ragged import RaggedArray, concat_ranges

# The split pattern of the GPT-2 family of tokenizers, and the contractions it matches.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Enough for about 400,000 pre-tokens.
CACHE_BYTES = 20 * 2**20

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CACHE_BYTES_PER_SLOT = 16


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


@dataclass(frozen=True)
class Pretokens:
    """Dictionary-encoded pre-tokens: the ``distinct`` values and each text's ``indexes`` into them."""

    distinct: pa.Array
    indexes: RaggedArray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text's pre-tokens, given one value per distinct pre-token."""
        return RaggedArray(values[self.indexes.values], self.indexes.offsets).sums()

    def token_ids(self, encoded: pa.Array) -> RaggedArray:
        """Return each text's token ids, given the ids of each distinct pre-token as int32 bytes."""
        id_bytes = RaggedArray.of_bytes(encoded.take(self.indexes.values))
        return RaggedArray(
            id_bytes.values.view(np.int32), id_bytes.offsets[self.indexes.offsets] // 4
        )


class Pretokenizer:
    """Finds the matches of ``PATTERN`` by comparing the classes of adjacent characters.

    This is an order of magnitude faster than a regular expression. ``special_tokens`` are
    matched first, and each match becomes a single pre-token.
    """

    def __init__(self, special_tokens: Sequence[bytes] = ()):
        self._classes = _build_character_classes()
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )

    def split(self, strings: pa.Array) -> Pretokens:
        texts = RaggedArray.of_bytes(strings)
        special_starts, special_stops = self._special_spans(texts)
        is_hard_boundary = np.zeros(len(texts.values) + 1, bool)
        is_hard_boundary[
            np.concatenate([texts.offsets, special_starts, special_stops])
        ] = True
        classes = self._byte_classes(texts.values)
        split_mask = is_hard_boundary.copy()
        split_mask[1:-1] |= classes[1:] != classes[:-1]
        _split_trailing_whitespace(texts.values, classes, is_hard_boundary, split_mask)
        _split_contractions(texts.values, is_hard_boundary, split_mask)
        split_mask[
            concat_ranges(special_starts + 1, special_stops - special_starts - 1)
        ] = False
        split_offsets = np.flatnonzero(split_mask)
        pretokens = (
            RaggedArray(texts.values, split_offsets).to_binary().dictionary_encode()
        )
        indexes = RaggedArray(
            pretokens.indices.to_numpy(), np.searchsorted(split_offsets, texts.offsets)
        )
        return Pretokens(pretokens.dictionary, indexes)

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Map each UTF-8 byte to the class of the character it belongs to."""
        classes = np.frombuffer(
            bytearray(data).translate(self._classes[:256]), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = RaggedArray.of_code_points(
            [data[non_ascii].tobytes().decode()]
        ).values
        byte_widths = 2 + (code_points >= 0x800).astype(int) + (code_points >= 0x10000)
        classes[non_ascii] = np.repeat(self._classes[code_points], byte_widths)
        return classes

    def _special_spans(self, texts: RaggedArray) -> np.ndarray:
        text_bounds = pairwise(texts.offsets.tolist()) if self._special else ()
        spans = [
            match.span()
            for bounds in text_bounds
            for match in self._special.finditer(texts.values, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T


class PretokenCache:
    """Caches the result of ``encode`` for each pre-token, evicting all entries when full.

    Entries are stored in two Arrow arrays, which use a quarter of the memory of a dictionary.
    Each hash table slot points to its most recent entry, and keys are compared to detect collisions.
    """

    def __init__(
        self,
        encode: Callable[[bytes], object],
        result_type: pa.DataType = pa.large_binary(),
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode = encode
        self._result_type = result_type
        self._max_bytes = max_bytes
        self._slots = self._keys = self._results = None

    def __len__(self) -> int:
        return 0 if self._keys is None else len(self._keys) - 1

    def of_each(self, pretokens: pa.Array) -> pa.Array:
        """Return the results for ``pretokens`` (non-null binary values), encoding any cache misses."""
        if self._keys is None:
            self._start_afresh()
        pretokens = pretokens.cast(pa.large_binary())
        slots = (hash_strings(pretokens) % np.uint64(len(self._slots))).view(np.int64)
        entry_indexes = self._slots[slots]
        is_miss = pc.not_equal(self._keys.take(entry_indexes), pretokens).fill_null(
            True
        )
        miss_indexes = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        new_keys = pretokens.take(miss_indexes)
        encoded = pa.array(
            map(self._encode, new_keys.to_numpy(zero_copy_only=False)),
            self._result_type,
        )
        entry_indexes[miss_indexes] = len(self._keys) + np.arange(len(miss_indexes))
        self._keys = pa.concat_arrays([self._keys, new_keys])
        self._results = pa.concat_arrays([self._results, encoded])
        self._slots[slots] = entry_indexes
        results = self._results.take(entry_indexes)
        if (
            self._keys.nbytes + self._results.nbytes + self._slots.nbytes
            > self._max_bytes
        ):
            self._start_afresh()
        return results

    def _start_afresh(self) -> None:
        """Reset the cache. Every slot points to entry 0, a sentinel whose null key never matches."""
        self._slots = np.zeros(self._max_bytes // _CACHE_BYTES_PER_SLOT + 1, np.int32)
        self._keys, self._results = pa.nulls(1, pa.large_binary()), pa.nulls(
            1, self._result_type
        )


def _build_character_classes() -> np.ndarray:
    """Return the class of every code point, using the same Unicode version as ``tokenizers``."""
    code_points = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    # Process in chunks because the library uses about 100 bytes per input character.
    chunks = (
        chunk.tobytes().decode("utf-32-le") for chunk in np.array_split(code_points, 64)
    )
    drop_unassigned = normalizers.Replace(Regex(r"[\p{Cn}\p{Co}]+"), "").normalize_str
    assigned_chars = list(map(drop_unassigned, chunks))
    classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, exclude_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        class_chars = map(
            normalizers.Replace(Regex(exclude_pattern), "").normalize_str,
            assigned_chars,
        )
        classes[RaggedArray.of_code_points(list(class_chars)).values] = char_class
    return classes


def _split_trailing_whitespace(
    data: np.ndarray,
    classes: np.ndarray,
    is_hard_boundary: np.ndarray,
    split_mask: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word. An ASCII space prefixes the word."""
    is_whitespace = classes == _SPACE
    is_run_end = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    is_prefix_space = is_run_end & (data[:-1] == 0x20)
    split_mask[:-2] |= is_prefix_space
    split_mask[1:-1] &= ~is_prefix_space
    split_offsets = np.flatnonzero(is_run_end & ~is_prefix_space)
    while (is_continuation_byte := data[split_offsets] & 0xC0 == 0x80).any():
        split_offsets -= is_continuation_byte
    split_mask[split_offsets] = True


def _split_contractions(
    data: np.ndarray, is_hard_boundary: np.ndarray, split_mask: np.ndarray
) -> None:
    """Make each contraction suffix its own pre-token, provided its apostrophe starts a pre-token."""
    apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~is_hard_boundary[starts + offset]]
            starts = starts[data[starts + offset] == letter]
        split_mask[starts + 1] = False
        split_mask[starts + 1 + len(suffix)] = True
