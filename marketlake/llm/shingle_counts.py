"""Compute shingle set sizes and a fixed-size table of shingle frequencies in a single pass."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm.batches import chunk_text_batches
from marketlake.llm.shingles import COUNTER_BITS, counter_indexes, build_shingle_sets
from marketlake.llm.staging import Store

_NUM_SLICES = 512
_SLICE_SCHEMA = "slice int, counts binary"


def count_shingles(
    texts: DataFrame, width: int, store: Store
) -> tuple[DataFrame, np.ndarray]:
    """Return the rows with ``text`` replaced by ``n_shingles``, and the corpus-wide counters.

    Each task writes its own counters after its rows. These are pre-aggregated on read and then
    merged by slice, so only the 16 MB of totals are collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**COUNTER_BITS, np.uint32)
        rows = None
        for chunk in chunk_text_batches(batches):
            sets = build_shingle_sets(chunk["text"], width)
            np.add.at(counts, counter_indexes(sets.values), np.uint32(1))
            rows = chunk.drop_columns("text").append_column(
                "n_shingles", pa.array(sets.lengths)
            )
            yield _concat_columns(rows, _slices_to_batch({}))
        if rows is not None:
            yield _concat_columns(
                rows[:0],
                _slices_to_batch(dict(enumerate(np.split(counts, _NUM_SLICES)))),
            )

    passthrough_schema = texts.drop("text").schema.toNullable()
    staged = store(
        texts.mapInArrow(
            count_partition,
            f"{passthrough_schema.toDDL()}, n_shingles long, {_SLICE_SCHEMA}",
        )
    )
    task_counts = staged.select("slice", "counts").filter("slice IS NOT NULL")
    subtotals = task_counts.mapInArrow(
        partial(_merge_counters, np.uint32), _SLICE_SCHEMA
    )
    totals = subtotals.repartition("slice").mapInArrow(
        partial(_merge_counters, np.int64), _SLICE_SCHEMA
    )
    serialized = b"".join(totals.toArrow().sort_by("slice")["counts"].to_pylist())
    counts = (
        np.frombuffer(serialized, np.int64)
        if serialized
        else np.zeros(2**COUNTER_BITS, np.int64)
    )
    return (
        staged.filter("slice IS NULL").select(*passthrough_schema.names, "n_shingles"),
        counts,
    )


def _merge_counters(
    kind: type, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for slice_id, serialized in zip(batch["slice"].to_pylist(), batch["counts"]):
            totals[slice_id] = totals.get(slice_id, np.int64(0)) + np.frombuffer(
                serialized.as_buffer(), kind
            )
    yield _slices_to_batch(totals)


def _slices_to_batch(counts_by_slice: dict[int, np.ndarray]) -> pa.RecordBatch:
    serialized = pa.array(
        [counts.tobytes() for counts in counts_by_slice.values()], pa.binary()
    )
    return pa.record_batch(
        {"slice": pa.array(list(counts_by_slice), pa.int32()), "counts": serialized}
    )


def _concat_columns(*batches: pa.RecordBatch) -> pa.RecordBatch:
    """Concatenate batches column-wise, filling the columns of empty batches with nulls."""
    n_rows = max(map(len, batches))
    columns = {name: batch[name] for batch in batches for name in batch.column_names}
    padded = {
        name: column if len(column) else pa.nulls(n_rows, column.type)
        for name, column in columns.items()
    }
    return pa.record_batch(padded)
