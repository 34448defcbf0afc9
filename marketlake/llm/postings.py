"""Duplicate hash detection across a corpus, with one shuffle and no hot keys.

A posting is a row that records where a ``token`` occurs. Each task numbers the postings of each
token within a bounded local pool. A token that repeats within a pool is already a known duplicate,
so only its first posting needs to be grouped with those from other pools. Later postings are salted
by occurrence number. Each group therefore has at most one posting per pool, however frequent the
token is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketlake.llm.batches import limit_arrow_batch_size, chunk_text_batches
from marketlake.llm.hashing import enumerate_duplicates

POOL_POSTINGS = 500_000

_POSTINGS_PER_BATCH = 65_536


def build_numbered_postings(
    texts: DataFrame,
    extract_postings: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Build postings from ``texts``, whose ``key`` column must be a hash of ``text``.

    Adds ``repeat``: 0 if the token is unique in its pool, otherwise its 1-based occurrence number.
    Texts are first deduplicated within each partition, keeping the first occurrence.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pool = []
        for chunk in chunk_text_batches(
            _drop_adjacent_duplicates(chunk_text_batches(batches))
        ):
            pool.append(extract_postings(chunk))
            if sum(map(len, pool)) >= POOL_POSTINGS:
                yield from _number_postings(pool)
                pool = []
        if pool:
            yield from _number_postings(pool)

    limit_arrow_batch_size(texts.sparkSession)
    # Sorting also keeps the pools deterministic across task retries.
    return texts.sortWithinPartitions("key").mapInArrow(
        process_partition, f"{schema}, repeat int"
    )


def token_window_spec() -> WindowSpec:
    """Return a window partitioned by ``token`` and salted by occurrence number.

    For a posting with ``repeat`` 0, the window holds one posting from each pool with that token.
    """
    return Window.partitionBy("token", F.greatest("repeat", F.lit(1)) - 1)


def _number_postings(pool: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    postings = pa.Table.from_batches(pool)
    occurrence_numbers = pa.array(enumerate_duplicates(postings["token"].to_numpy()))
    return postings.append_column("repeat", occurrence_numbers).to_batches(
        _POSTINGS_PER_BATCH
    )


def _drop_adjacent_duplicates(
    chunks: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    previous_text = None
    for chunk in chunks:
        texts = chunk["text"]
        differs_from_previous = pc.not_equal(texts[1:], texts[:-1]).to_numpy(
            zero_copy_only=False
        )
        yield chunk.filter(
            np.append(texts[0].as_py() != previous_text, differs_from_previous)
        )
        previous_text = texts[-1].as_py()
