"""Helpers for running NumPy code on size-bounded batches of text inside Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.ragged import lengths_to_offsets

T = TypeVar("T")

# Small enough that the arrays built from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 2**20

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already configures a size.

    The JVM and Python each hold several copies of a batch, so Spark's 64 MB default uses a lot of
    memory for long texts.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, "4m")


def text_of(column: str | Column = "text") -> Column:
    """Normalise a text column to valid UTF-8, replacing nulls with empty strings."""
    text = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def slice_by_size(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into contiguous slices whose size, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]
        _release_freed_memory()


def _release_freed_memory() -> None:
    """Release unused memory, or Arrow's and NumPy's separate allocators each retain their peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[str | Column], Column]:
    """Create an Arrow UDF that applies ``func`` to about ``chunk_bytes`` bytes of text at a time."""

    def process_chunks(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunk_text_batches(
            (pa.record_batch({"text": texts}) for texts in arrays), chunk_bytes
        ):
            yield func(chunk["text"])

    # Mark as nondeterministic so Spark does not run it twice when a filter and a later step use it.
    text_udf = F.arrow_udf(process_chunks, result_type).asNondeterministic()
    return lambda column: text_udf(text_of(column))


class WorkerCachedBroadcast(Generic[T]):
    """A broadcast object that each Python worker deserialises once and reuses across tasks.

    Any mutable state in the object, such as a cache, is therefore shared by that worker's tasks.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._slot = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    @property
    def value(self) -> T:
        slot = self._slot.value
        if "value" not in slot:
            slot["value"] = cloudpickle.loads(slot["pickled"])
            del slot["pickled"]
        return slot["value"]
