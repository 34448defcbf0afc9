"""Exact token counts using a two-tier map-side lookup.

A text's token count is the sum of the counts of its pre-tokens. The first tier is a broadcast
lookup table for the most frequent pre-tokens. The second is a cache in each Python worker,
populated by the tokenizer. Pre-tokens are never shuffled, and neither tier affects the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import (
    WorkerCachedBroadcast,
    limit_arrow_batch_size,
    chunk_text_batches,
    make_text_udf,
    text_of,
)
from marketlake.llm.hashing import PerfectHashTable
from marketlake.llm.pretokens import PretokenCache
from marketlake.llm.vocabulary import Vocabulary

TABLE_ENTRIES = 2**16
SAMPLE_DOCUMENTS = 4_000

_MAX_ENTRY_BYTES = 32
_SAMPLE_TASKS = 4


class TokenCounter:
    """Per-worker token counter that checks the lookup table and falls back to a local cache."""

    def __init__(self, vocabulary: Vocabulary, lookup_table: PerfectHashTable):
        self._splitter = vocabulary.splitter
        self._frequent = lookup_table
        self._cache = PretokenCache(vocabulary.count, pa.int32())

    def count(self, texts: pa.Array) -> pa.Array:
        pretokens = self._splitter.split(texts)
        token_counts = self._frequent.get(pretokens.distinct)
        misses = np.flatnonzero(token_counts < 0)
        token_counts[misses] = self._cache.of_each(
            pretokens.distinct.take(misses)
        ).to_numpy()
        return pa.array(pretokens.totals(token_counts))


def build_token_count_table(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_entries: int = TABLE_ENTRIES,
    sample_size: int = SAMPLE_DOCUMENTS,
) -> PerfectHashTable:
    """Build a token count table for the most frequent pre-tokens in a random sample of ``docs``.

    The table has at most ``max_entries`` keys of up to 32 bytes, which caps the broadcast at 3 MB
    by default. The sample only determines which counts are precomputed, so a table can be reused
    for any other corpus with the same vocabulary.
    """
    pretokenizer = vocabulary.splitter

    def find_top_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = Counter()
        for chunk in chunk_text_batches(batches):
            pretokens = pretokenizer.split(chunk["text"])
            is_short = (
                pc.binary_length(pretokens.distinct).to_numpy() <= _MAX_ENTRY_BYTES
            )
            keys = pretokens.distinct.filter(is_short).to_numpy(zero_copy_only=False)
            frequencies.update(
                dict(
                    zip(keys, np.bincount(pretokens.indexes.values)[is_short].tolist())
                )
            )
            frequencies = Counter(dict(frequencies.most_common(max_entries)))
        pretoken_array = pa.array(frequencies, pa.binary())
        count_array = pa.array(frequencies.values(), pa.int64())
        yield pa.record_batch({"piece": pretoken_array, "count": count_array})

    fraction = min(1.0, sample_size / max(docs.count(), 1))
    sample = (
        docs.select(text_of().alias("text"))
        .sample(fraction, seed=0)
        .repartition(_SAMPLE_TASKS)
    )
    partition_counts = sample.mapInArrow(
        find_top_pretokens, "piece binary, count long"
    ).toArrow()
    totals = partition_counts.group_by("piece").aggregate([("count", "sum")])
    pretokens = totals.sort_by([("count_sum", "descending")])["piece"][
        :max_entries
    ].to_pylist()
    token_counts = np.array(
        [vocabulary.count(pretoken) for pretoken in pretokens], np.uint8
    )
    return PerfectHashTable(pa.array(pretokens, pa.binary()), token_counts)


def with_token_counts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lookup_table: PerfectHashTable | None = None,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each ``text``, without adding special tokens.

    Both are 0 for null or empty text. Duplicate rows are each counted, and empty input returns an
    empty DataFrame. If ``lookup_table`` is omitted, it is built from ``docs``.
    """
    limit_arrow_batch_size(docs.sparkSession)
    if lookup_table is None:
        lookup_table = build_token_count_table(docs, vocabulary)
    counter = WorkerCachedBroadcast(
        docs.sparkSession, TokenCounter(vocabulary, lookup_table)
    )
    count_udf = make_text_udf(lambda texts: counter.value.count(texts), "long")
    n_bytes = F.octet_length(text_of()).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": count_udf("text")})
