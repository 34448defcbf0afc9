"""Substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period whose pairwise differences produce every
residue. Two identical passages therefore reach a cover position after the same number of words
(less than one period), wherever they start. It is enough to hash the short anchors at cover
positions, at most a quarter of all positions: any duplicate window contains a duplicate anchor.

Each duplicate anchor is then extended to all the full windows that contain it. These are also
compared by hash, so a passage with a million occurrences costs a million rows and no pairwise join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import (
    temp_column_name,
    chunk_text_batches,
    text_of,
    with_struct_fields,
)
from marketlake.llm.hashing import hash_windows
from marketlake.llm.postings import build_numbered_postings, token_window_spec
from marketlake.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from marketlake.llm.staging import broadcast_if_small
from marketlake.llm.words import WordSpans
from marketlake.session import checkpoint

WINDOW_WORDS = 50

# Singer's perfect difference sets, keyed by period. Each is a minimum-size cover for its period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_TEXT_KEY_COLUMNS = ["key", "check"]


@dataclass(frozen=True)
class Anchors:
    """The sparsest anchor scheme that detects duplicate passages of ``window`` words."""

    window: int

    @property
    def period(self) -> int:
        """Return the largest period whose anchors span at least a third of the window.

        Shorter anchors would match too often by chance.
        """
        return max(
            period
            for period in DIFFERENCE_COVERS
            if 3 * (self.window - period + 1) >= self.window
        )

    def of(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = WordSpans.of(chunk["text"])
        hashes = hash_windows(words.hashes(), self.window - self.period + 1)
        counts = np.where(words.counts >= self.window, hashes.lengths, 0)
        n_periods = -(-counts // self.period)
        positions = (
            concat_ranges(0, n_periods)[:, None] * self.period
            + DIFFERENCE_COVERS[self.period]
        )
        rows = np.broadcast_to(
            np.repeat(np.arange(len(chunk)), n_periods)[:, None], positions.shape
        )
        in_bounds = positions < counts[rows]
        return _build_postings(
            chunk.select(["key"]), hashes, rows[in_bounds], positions[in_bounds]
        )

    def extended(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Return postings for full windows that start in the ``spans`` around duplicate anchors."""
        hashes = hash_windows(WordSpans.of(chunk["text"]).hashes(), self.window)
        rows, starts, stops = _flatten_spans(chunk["spans"], hashes.lengths)
        rows = np.repeat(rows, stops - starts)
        positions = concat_ranges(starts, stops - starts)
        return _build_postings(chunk.select(_TEXT_KEY_COLUMNS), hashes, rows, positions)


def with_repeats_removed(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once.

    Duplicates may be within one text or across texts. They are detected on the original input and
    all occurrences are removed, so no tie-breaker is needed. Adds ``n_words`` (before removal),
    ``n_removed`` and ``removed_spans`` (word ranges). The remaining whitespace is preserved.

    Texts that are null, empty or shorter than the window are unchanged. Duplicate rows lose all
    their words if they are at least one window long. Empty input returns an empty DataFrame.
    Windows are compared by 64-bit hash, and only those around a duplicate anchor can be false
    positives: about one in ten million of them at 100 TB.
    """
    if window < 1:
        raise ValueError("the window must have at least one word")
    duplicates = _find_repeats(docs.select(text_of().alias("text")), Anchors(window))
    temp_col = temp_column_name()
    join_condition = [
        _text_key(text_of())[column] == F.col(temp_col)[column]
        for column in _TEXT_KEY_COLUMNS
    ]
    joined = docs.join(
        _broadcast_spans_if_small(duplicates).select(F.struct("*").alias(temp_col)),
        join_condition,
        "left",
    )

    def remove_duplicate_spans(
        arrays: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        batches = (
            pa.record_batch(list(columns), ["text", "spans", "copied"])
            for columns in arrays
        )
        for chunk in chunk_text_batches(batches):
            yield _remove_spans(chunk, window)

    result_schema = (
        f"text string, n_words long, n_removed long, removed_spans {_SPANS_TYPE}"
    )
    remove_udf = F.arrow_udf(remove_duplicate_spans, result_schema).asNondeterministic()
    result = remove_udf(
        text_of(), F.col(temp_col)["spans"], F.col(temp_col)["copied"].eqNullSafe(True)
    )
    joined = joined.withColumn(temp_col, result)
    text = F.when(F.col("text").isNotNull(), F.col(temp_col)["text"])
    return with_struct_fields(joined, F.col(temp_col).withField("text", text)).drop(
        temp_col
    )


def _find_repeats(texts: DataFrame, anchors: Anchors) -> DataFrame:
    """Return an exact-duplicate flag (``copied``) and other duplicate ``spans`` per affected text.

    Exact duplicates are detected separately to avoid matching them window by window.
    """
    keyed = texts.withColumns(_text_key(F.col("text")))
    anchor_postings = build_numbered_postings(
        keyed.drop("check"), anchors.of, "key long, token long, position int"
    )
    candidate_spans = checkpoint(
        _merge_repeated_spans(anchor_postings, ["key"], 1 - anchors.period, 1)
    )
    window_postings = build_numbered_postings(
        keyed.join(_broadcast_spans_if_small(candidate_spans), "key"),
        anchors.extended,
        "key long, check int, token long, position int",
    )
    spans = _merge_repeated_spans(window_postings, _TEXT_KEY_COLUMNS, 0, anchors.window)
    exact_duplicates = (
        keyed.groupBy(*_TEXT_KEY_COLUMNS)
        .agg((F.count("*") > 1).alias("copied"))
        .filter("copied")
    )
    return checkpoint(spans.join(exact_duplicates, _TEXT_KEY_COLUMNS, "full"))


def _text_key(text: Column) -> dict[str, Column]:
    """Return a 96-bit fingerprint. The 64-bit ``key`` suffices where collisions only cost time."""
    return {"key": F.xxhash64(text), "check": F.hash(text)}


def _broadcast_spans_if_small(spans: DataFrame) -> DataFrame:
    return broadcast_if_small(
        spans, 56 + 32 * F.coalesce(F.array_size("spans"), F.lit(0))
    )


def _merge_repeated_spans(
    postings: DataFrame, key_cols: list[str], start_offset: int, stop_offset: int
) -> DataFrame:
    """Merge the intervals around each text's duplicate tokens into spans.

    Each token contributes ``[position + start_offset, position + stop_offset)``.
    """
    in_other_text = F.min("key").over(token_window_spec()) != F.max("key").over(
        token_window_spec()
    )
    flagged = postings.withColumn("repeated", (F.col("repeat") > 0) | in_other_text)
    by_text = flagged.filter("repeated").groupBy(*key_cols)
    duplicate_positions = by_text.agg(
        F.sort_array(F.collect_set("position")).alias("positions")
    )

    def find_boundaries(direction: int) -> Column:
        def is_boundary(position: Column, index: Column) -> Column:
            distance = F.abs(F.get("positions", index + direction) - position)
            return F.coalesce(distance > stop_offset - start_offset, F.lit(True))

        return F.filter("positions", is_boundary)

    def build_span(left: Column, right: Column) -> Column:
        return F.struct(
            (left + start_offset).alias("start"), (right + stop_offset).alias("stop")
        )

    return duplicate_positions.select(
        *key_cols,
        F.zip_with(find_boundaries(-1), find_boundaries(1), build_span).alias("spans"),
    )


def _build_postings(
    text_keys: pa.RecordBatch,
    hashes: RaggedArray,
    rows: np.ndarray,
    positions: np.ndarray,
) -> pa.RecordBatch:
    tokens = hashes.values[hashes.offsets[rows] + positions].view(np.int64)
    columns = [*text_keys.take(rows).columns, tokens, positions.astype(np.int32)]
    return pa.record_batch(columns, [*text_keys.column_names, "token", "position"])


def _flatten_spans(
    spans: pa.Array, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and stop of every span, clipped to the size of its row."""
    rows = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, stops = (
        np.clip(bounds.to_numpy(), 0, sizes[rows])
        for bounds in spans.flatten().flatten()
    )
    return rows, starts, stops


def _remove_spans(chunk: pa.RecordBatch, window: int) -> pa.StructArray:
    words = WordSpans.of(chunk["text"])
    remove_all = chunk["copied"].to_numpy(zero_copy_only=False) & (
        words.counts >= window
    )
    flat_spans = np.stack(_flatten_spans(chunk["spans"], words.counts))
    full_text_spans = np.stack(
        [np.arange(len(chunk)), np.zeros(len(chunk), int), words.counts]
    )
    flat_spans = np.hstack(
        [flat_spans[:, ~remove_all[flat_spans[0]]], full_text_spans[:, remove_all]]
    )
    rows, starts, stops = flat_spans[:, np.argsort(flat_spans[0], kind="stable")]
    row_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))

    # Remove each span together with its trailing whitespace.
    word_starts = np.append(words.starts, len(words.texts.values))
    byte_starts = word_starts[words.offsets[rows] + starts]
    byte_stops = np.minimum(
        word_starts[words.offsets[rows] + stops], words.texts.offsets[rows + 1]
    )
    remaining_lengths = (
        words.texts.lengths - RaggedArray(byte_stops - byte_starts, row_offsets).sums()
    )
    remaining_bytes = np.delete(
        words.texts.values, concat_ranges(byte_starts, byte_stops - byte_starts)
    )
    cleaned_texts = RaggedArray(remaining_bytes, lengths_to_offsets(remaining_lengths))

    spans = pa.StructArray.from_arrays(np.int32([starts, stops]), ["start", "stop"])
    columns = {
        "text": cleaned_texts.to_binary().cast(pa.string()),
        "n_words": words.counts,
        "n_removed": RaggedArray(stops - starts, row_offsets).sums(),
        "removed_spans": pa.ListArray.from_arrays(row_offsets.astype(np.int32), spans),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))
