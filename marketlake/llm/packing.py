"""Hierarchical packing of documents into training sequences of several lengths.

Follows hierarchical balance packing (Yao et al., 2025). Each document is assigned to the smallest
context-length tier that fits it, so short documents avoid the cost of long attention windows.
Tiers are packed from longest to shortest, and remaining capacity is filled from the shorter
tiers. Sequences with the same tier and similar attention cost are then grouped into a training
step, which balances the load across devices.

Each task packs its own partition, one bounded pool at a time, so no shuffle is needed.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import (
    CHUNK_BYTES,
    WorkerCachedBroadcast,
    limit_arrow_batch_size,
    chunk_text_batches,
    text_of,
)
from marketlake.llm.pretokens import PretokenCache
from marketlake.llm.vocabulary import Vocabulary

TIERS = (512, 1024, 2048)
STEP_TOKENS = 16_384
POOL_TOKENS = 4_000_000

_ID_BYTES = 4
_NUMERIC_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
)


@dataclass(frozen=True)
class Piece:
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, stop: int) -> Piece:
        ids = self.ids[start * _ID_BYTES : stop * _ID_BYTES]
        return replace(self, start=self.start + start, ids=ids)


@dataclass(frozen=True)
class TrainingStep:
    """Sequences from one tier that are processed in parallel in a single training step."""

    tier: int
    sequences: list[list[Piece]]

    def pieces(self) -> list[Piece]:
        return [piece for sequence in self.sequences for piece in sequence]


class _TierQueues:
    """Per-tier queues of pending pieces, sorted by ascending length."""

    def __init__(self, tier_sizes: Sequence[int]):
        self._sizes = tier_sizes
        self.waiting: dict[int, list[Piece]] = {size: [] for size in tier_sizes}

    def route(self, piece: Piece) -> None:
        insort(
            self.waiting[self._sizes[bisect_left(self._sizes, len(piece))]],
            piece,
            key=len,
        )

    def fill(self, capacity: int) -> list[Piece]:
        """Greedily take the longest pieces that fit, then split the shortest to fill the rest."""
        sequence = []
        while capacity and any(self.waiting.values()):
            piece = self._longest_within(capacity) or self._head_of_shortest(capacity)
            sequence.append(piece)
            capacity -= len(piece)
        return sequence

    def _longest_within(self, capacity: int) -> Piece | None:
        for queue in reversed(self.waiting.values()):
            if n_candidates := bisect_right(queue, capacity, key=len):
                return queue.pop(n_candidates - 1)
        return None

    def _head_of_shortest(self, capacity: int) -> Piece:
        piece = next(filter(None, self.waiting.values())).pop(0)
        self.route(piece.part(capacity, len(piece)))
        return piece.part(0, capacity)


def attention_cost(sequence: Iterable[Piece]) -> int:
    """Return the sum of squared piece lengths, since tokens attend only within their own piece."""
    return sum(len(piece) ** 2 for piece in sequence)


def pack_pool(
    pool: Iterable[Piece], tier_sizes: Sequence[int], step_tokens: int
) -> Iterator[TrainingStep]:
    """Pack pieces into tiers, given ascending ``tier_sizes``. All sequences but the last are full."""
    queues = _TierQueues(tier_sizes)
    max_length = tier_sizes[-1]
    for piece in pool:
        for start in range(0, len(piece), max_length):
            queues.route(piece.part(start, start + max_length))
    for size in reversed(tier_sizes):
        sequences = []
        while queues.waiting[size]:
            sequences.append(queues.fill(size))
        sequences.sort(key=attention_cost, reverse=True)
        for step_start in range(0, len(sequences), step_tokens // size):
            yield TrainingStep(
                size, sequences[step_start : step_start + step_tokens // size]
            )


def pack_stream(
    documents: Iterable[Piece],
    tier_sizes: Sequence[int],
    step_tokens: int,
    pool_tokens: int,
) -> Iterator[TrainingStep]:
    """Pack one pool at a time, carrying pieces from incomplete steps over to the next pool."""
    pool, added_tokens = [], 0
    for document in documents:
        pool.append(document)
        added_tokens += len(document)
        if added_tokens >= pool_tokens:
            steps = pack_pool(pool, tier_sizes, step_tokens)
            pool = []
            added_tokens = 0
            for step in steps:
                if sum(map(len, step.pieces())) == step_tokens:
                    yield step
                else:
                    pool += step.pieces()
    yield from pack_pool(pool, tier_sizes, step_tokens)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    separator_id: int,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = STEP_TOKENS,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Tokenize each ``text``, append ``separator_id`` and pack the ids. Return one row per piece.

    Each row has ``doc_id``, the piece's ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, the sequence's
    ``tier`` and ``step_id``, and the token ``ids`` as little-endian 32-bit integers. Every token
    belongs to exactly one piece. Per task, at most one sequence is shorter than its tier, and only
    a few steps have fewer than ``step_tokens`` tokens.

    Null or empty text yields only the separator. Long text is split into full windows and a
    remainder. Rows with a null or duplicate ``doc_id`` are packed normally, and empty input
    produces empty output. Ties between pieces of equal length are broken by read order, so the
    layout depends on the input partitioning. Sequence and step ids are unique but not consecutive.
    """
    tier_sizes = sorted(set(tiers))
    if (
        not tier_sizes
        or tier_sizes[0] < 1
        or step_tokens < 1
        or any(step_tokens % size for size in tier_sizes)
    ):
        raise ValueError("every tier must be positive and divide step_tokens")
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_tokenizer = WorkerCachedBroadcast(
        docs.sparkSession, (vocabulary.splitter, PretokenCache(vocabulary.encode))
    )
    separator = separator_id.to_bytes(_ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = first_batch["task"][0].as_py()
        id_type = first_batch["doc_id"].type
        pretokenizer, cache = broadcast_tokenizer.value

        def tokenize_batches(text_batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
            for chunk in chunk_text_batches(text_batches):
                pretokens = pretokenizer.split(chunk["text"])
                ids = pretokens.token_ids(cache.of_each(pretokens.distinct))
                for doc_id, encoded in zip(
                    chunk["doc_id"].to_pylist(), ids.to_binary().to_pylist()
                ):
                    yield Piece(
                        doc_id, len(encoded) // _ID_BYTES + 1, 0, encoded + separator
                    )

        documents = (
            piece
            for source in ([first_batch], batches)
            for piece in tokenize_batches(source)
        )
        steps = pack_stream(documents, tier_sizes, step_tokens, pool_tokens)
        yield from _iter_piece_batches(steps, partition_id << 32, id_type)

    partition_id_col = F.spark_partition_id().alias("task")
    id_type = docs.select("doc_id").schema[0].dataType.simpleString()
    schema = ", ".join(
        [
            f"doc_id {id_type}",
            *(f"{name} long" for name in _NUMERIC_COLUMNS),
            "ids binary",
        ]
    )
    return docs.select("doc_id", text_of().alias("text"), partition_id_col).mapInArrow(
        pack_partition, schema
    )


def assemble_sequences(pieces: DataFrame, padding_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``tier`` and the piece ``lengths``."""
    sorted_parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("step_id", "sequence_id", "tier").agg(
        sorted_parts.alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    size_bytes = (F.col("tier") * _ID_BYTES).cast("int")
    padded_ids = F.rpad(
        ids, size_bytes, F.lit(padding_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.withColumns(
        {"ids": padded_ids, "lengths": F.col("parts.length")}
    ).drop("parts")


def _iter_piece_batches(
    steps: Iterable[TrainingStep], first_id: int, id_type: pa.DataType
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        doc_ids, *numeric_columns, ids = zip(*rows)
        columns = [
            pa.array(doc_ids, id_type),
            *np.array(numeric_columns),
            pa.array(ids, pa.binary()),
        ]
        return pa.record_batch(columns, ["doc_id", *_NUMERIC_COLUMNS, "ids"])

    rows, buffered_tokens, sequence_ids = [], 0, count(first_id)
    for step_id, step in enumerate(steps, first_id):
        for sequence, sequence_id in zip(step.sequences, sequence_ids):
            offset = 0
            for piece in sequence:
                source_fields = (
                    piece.doc_id,
                    piece.start,
                    len(piece),
                    piece.doc_tokens,
                )
                rows.append(
                    (*source_fields, sequence_id, offset, step.tier, step_id, piece.ids)
                )
                offset += len(piece)
            buffered_tokens += offset
        if buffered_tokens * _ID_BYTES >= CHUNK_BYTES:
            yield to_record_batch(rows)
            rows, buffered_tokens = [], 0
    if rows:
        yield to_record_batch(rows)
