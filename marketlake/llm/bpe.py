"""Byte-level BPE encoding and decoding from a token ranks file.

Most pre-tokens are already in the vocabulary, and a minimal perfect hash looks those up for a
whole batch at once. The rest are merged from single bytes, using a linked list of segments and a
heap of candidate merges. This takes O(n log n) time, even for a multi-megabyte pre-token.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Mapping
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import (
    WorkerCachedBroadcast,
    limit_arrow_batch_size,
    slice_by_size,
    make_text_udf,
)
from marketlake.llm.hashing import PerfectHashTable
from marketlake.llm.pretokens import PretokenCache, Pretokenizer
from marketlake.llm.ragged import RaggedArray, lengths_to_offsets

Ranks = Mapping[bytes, int]

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, which has a Base64 token and its id per line."""
    with open(path, "rb") as lines:
        entries = [line.split() for line in lines if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def merge_bytes(ranks: Ranks, piece: bytes) -> bytes:
    """Apply BPE merges, lowest rank first and leftmost on ties, and return packed int32 ids."""
    size, get_rank = len(piece), ranks.get
    # Segments are indexed by start offset. An end of 0 marks one merged into its left neighbour.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size - 1))
    merge_heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, stop = heappop(merge_heap)
        middle = ends[start]
        if not start < middle < stop or ends[middle] != stop:
            continue
        ends[start], ends[middle] = stop, 0
        if start and (rank := get_rank(piece[prev_starts[start] : stop])) is not None:
            heappush(merge_heap, (rank, prev_starts[start], stop))
        if stop < size:
            prev_starts[stop] = start
            if (rank := get_rank(piece[start : ends[stop]])) is not None:
                heappush(merge_heap, (rank, start, ends[stop]))
    ids = [ranks[piece[start:stop]] for start, stop in enumerate(ends) if stop]
    return array("i", ids).tobytes()


class Encoder:
    """Encodes an array of texts as an array of token id lists."""

    def __init__(self, ranks: Ranks):
        self._splitter = Pretokenizer()
        ids = np.fromiter(ranks.values(), np.int32)
        self._whole = PerfectHashTable(pa.array(list(ranks), pa.binary()), ids)
        self._merged = PretokenCache(partial(merge_bytes, ranks))

    def encode(self, texts: pa.Array) -> pa.Array:
        pretokens = self._splitter.split(texts)
        vocab_ids = self._whole.get(pretokens.distinct).astype(np.int32)
        oov_mask = pa.array(vocab_ids < 0)
        merged_ids = self._merged.of_each(pretokens.distinct.filter(oov_mask))
        packed_ids = RaggedArray(vocab_ids, np.arange(len(vocab_ids) + 1)).to_binary()
        ids = pretokens.token_ids(
            pc.replace_with_mask(packed_ids, oov_mask, merged_ids)
        )
        return pa.ListArray.from_arrays(ids.offsets.astype(np.int32), ids.values)


class Decoder:
    """Decodes an array of token id lists into an array of byte strings."""

    def __init__(self, ranks: Ranks):
        tokens = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens) + 1
        tokens_by_id = [
            tokens.get(rank, _REPLACEMENT_BYTES) for rank in range(self._unknown + 1)
        ]
        self._tokens = pa.array(tokens_by_id, pa.large_binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        tokens = RaggedArray.of_bytes(
            self._tokens.take(np.minimum(ids.view(np.uint32), self._unknown))
        )
        texts = RaggedArray(
            tokens.values, tokens.offsets[lengths_to_offsets(_list_lengths(id_lists))]
        )
        return texts.to_binary().cast(pa.binary())


def with_token_ids(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Add an ``ids`` column with the token ids of each ``text``. There are no special tokens.

    Null or empty text yields an empty list. Rows are encoded independently, so duplicates are
    preserved and empty input gives empty output. Only the vocabulary is broadcast, and nothing is
    shuffled.
    """
    limit_arrow_batch_size(docs.sparkSession)
    encoder = WorkerCachedBroadcast(docs.sparkSession, Encoder(ranks))
    encode = make_text_udf(lambda texts: encoder.value.encode(texts), "array<int>")
    return docs.withColumn("ids", encode("text"))


def with_decoded_bytes(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Add a ``decoded`` column with the bytes decoded from ``ids``.

    The output is binary because a partial token sequence may end mid-character. A null list
    decodes to empty bytes. Null or out-of-vocabulary ids decode to U+FFFD.
    """
    decoder = WorkerCachedBroadcast(df.sparkSession, Decoder(ranks))

    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in arrays:
            for row_slice in slice_by_size(_list_lengths(id_lists)):
                yield decoder.value.decode(id_lists[row_slice])

    decoded = F.arrow_udf(decode, "binary")(F.col("ids").cast("array<int>"))
    return df.withColumn("decoded", decoded)


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()
