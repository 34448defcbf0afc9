"""Tests for the array routines that run inside Spark tasks, and for scratch tables."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import staging
from marketlake.llm.batches import slice_by_size
from marketlake.llm.hashing import (
    PerfectHashTable,
    enumerate_duplicates,
    hash_strings,
    hash_windows,
)
from marketlake.llm.words import WordSpans
from tests.llm.corpus import get_executed_plan, words_of

quick_settings = settings(deadline=None, database=None, max_examples=60)
texts = st.lists(st.text("ab \n\té\x00\u00a0", max_size=30), max_size=6)


@quick_settings
@given(texts)
def test_word_spans_match_regex_tokenization(documents):
    spans = WordSpans.of(pa.array(["skipped ", *documents], pa.string())[1:])
    actual = [
        spans.texts.values[start:stop].tobytes().decode()
        for start, stop in zip(spans.starts, spans.stops)
    ]
    assert actual == [word for text in documents for word in words_of(text)]
    assert spans.counts.tolist() == [len(words_of(text)) for text in documents]


@quick_settings
@given(texts, st.integers(1, 7))
def test_window_hashes_match_iff_windows_are_equal(documents, width):
    hashes = hash_windows(
        WordSpans.of(pa.array(documents, pa.string())).hashes(), width
    ).values.tolist()
    word_lists = [words_of(text) for text in documents]
    windows = [
        tuple(words[start : start + width])
        for words in word_lists
        for start in range(len(words) - width + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_string_hashes_differ_when_any_byte_or_length_differs():
    all_zeros = [bytes(size) for size in range(40)]
    one_hot = [
        bytes(index) + b"\x01" + bytes(size - index - 1)
        for size in range(40)
        for index in range(size)
    ]
    assert len(set(hash_strings(pa.array(all_zeros + one_hot)))) == len(
        all_zeros + one_hot
    )


@quick_settings
@given(st.lists(st.integers(0, 9)))
def test_duplicates_are_numbered_in_order(values):
    counts = Counter(values)
    expected = [
        values[: index + 1].count(value) * (counts[value] > 1)
        for index, value in enumerate(values)
    ]
    assert enumerate_duplicates(np.array(values, np.int64)).tolist() == expected


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    keys = pa.array([b"key%d" % index for index in range(size)], pa.binary())
    table = PerfectHashTable(keys, np.arange(size) * 3)
    assert sorted(table.slots(hash_strings(keys))) == list(range(size))
    assert table.get(keys).tolist() == list(range(0, 3 * size, 3))
    assert set(
        table.get(pa.array([b"", *(b"other%d" % index for index in range(2000))]))
    ) == {-1}


def test_perfect_hash_requires_distinct_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHashTable(pa.array([b"a", b"a"]), np.arange(2))


def test_slices_cover_all_rows_and_split_after_oversized_row():
    assert slice_by_size(np.array([4, 4, 4, 100, 0, 1]), 10) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert slice_by_size(np.array([], int)) == []


def test_scratch_tables_are_removed_even_after_a_failure(spark):
    with pytest.raises(ZeroDivisionError), staging.scratch_tables(spark) as materialize:
        staged_df = materialize(spark.range(5))
        data_file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert data_file.exists()
        raise ZeroDivisionError
    assert not data_file.parent.parent.exists()
    assert data_file.parent.parent.parent.exists()


def test_broadcasts_only_within_size_threshold(spark, many_partitions):
    def build_join(row_bytes: int):
        return spark.range(9).join(
            staging.broadcast_if_small(spark.range(4), row_bytes), "id"
        )

    assert "Broadcast" in get_executed_plan(build_join(staging.BROADCAST_BYTES // 4))
    assert "Broadcast" not in get_executed_plan(
        build_join(staging.BROADCAST_BYTES // 4 + 1)
    )
