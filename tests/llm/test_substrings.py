"""Tests for substring deduplication against a brute-force reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlake.llm import jobs, postings
from marketlake.llm.substrings import DIFFERENCE_COVERS, Anchors, with_repeats_removed
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    run_reference_sql,
    make_documents_df,
    generate_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_tables_equal, rows


def brute_force_deduplicate(texts: list[str | None], width: int) -> list[list[str]]:
    words_by_doc = list(map(words_of, texts))
    ngrams_by_doc = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduplicated = []
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        repeated_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(width)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in repeated_positions]
        )
    return deduplicated


def assert_matches_brute_force(docs_df, texts: list[str | None], width: int) -> None:
    actual = collect_by_id(
        with_repeats_removed(docs_df, width), "text", "n_words", "n_removed"
    )
    assert [
        (words_of(cleaned_text), n_words, n_words - n_removed)
        for cleaned_text, n_words, n_removed in actual
    ] == [
        (expected_words, len(words_of(text)), len(expected_words))
        for text, expected_words in zip(texts, brute_force_deduplicate(texts, width))
    ]


@pytest.mark.parametrize("period, cover", DIFFERENCE_COVERS.items())
def test_difference_cover_generates_every_shift(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_removes_only_passages_reaching_min_length_at_every_alignment(spark):
    period, texts = Anchors(35).period, []
    for case in range(2 * period * period):
        passage = generate_words(34 + case % 2, case)
        for copy_index, shift in enumerate(divmod(case // 2, period)):
            unique_words = [
                f"w{case}.{copy_index}.{i}" for i in range(shift + case % 3)
            ]
            texts.append(
                " ".join(unique_words[:shift] + passage + unique_words[shift:])
            )
    removed_counts = collect_by_id(
        with_repeats_removed(make_documents_df(spark, texts), 35), "n_removed"
    )
    assert removed_counts == [0, 0, 35, 35] * (period * period)


@pytest.mark.parametrize("width, letters", [(1, 400), (4, 9), (12, 2)])
def test_random_texts_match_brute_force(
    spark, nothing_is_small, monkeypatch, width, letters
):
    monkeypatch.setattr(postings, "POOL_POSTINGS", 1)
    rng = random.Random(width)
    texts = [
        " ".join(f"w{rng.randrange(letters)}" for _ in range(n_words))
        for n_words in range(70)
    ]
    texts += EDGE_CASE_TEXTS + texts[::9] * 2
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "key", "check", "spans", "copied", "n_removed"
    )
    assert_matches_brute_force(docs_df, texts, width)


def test_handles_long_texts_intra_document_repeats_and_frequent_passages(spark):
    frequent_passage = generate_text(60, 1)
    repeated_passage = generate_text(50, 2)
    texts = [
        f"{generate_text(seed % 30, seed)} {frequent_passage} end{seed}"
        for seed in range(10, 400)
    ]
    texts += [
        f"{generate_text(60_000, 3)} {frequent_passage}",
        "ha " * 30_000,
        f"{repeated_passage} and {repeated_passage}",
        "ho " * 50,
    ]
    assert_matches_brute_force(make_documents_df(spark, texts), texts, 50)


def test_preserves_all_rows_and_whitespace_in_remaining_text(spark):
    texts = [" a\tb\n\nx y\nz  c\n", "x y z", None, "p q r", "p q r", "p q", "p q"]
    docs_df = make_documents_df(spark, texts, ids=[1, None, 2, 3, 3, 4, 4])
    cleaned_df = with_repeats_removed(docs_df, 3)
    assert rows(
        cleaned_df, "doc_id", "text", "removed_spans.start", "removed_spans.stop"
    ) == [
        (None, "", [0], [3]),
        (1, " a\tb\n\nc\n", [2], [5]),
        (2, None, [], []),
        *[(3, "", [0], [3])] * 2,
        *[(4, "p q", [], [])] * 2,
    ]


def test_hot_anchor_window_has_at_most_one_posting_per_pool(spark):
    docs_df = make_documents_df(
        spark, [f"{generate_text(40, 1)} end{i}" for i in range(900)], partitions=4
    )
    keyed_df = docs_df.select(F.xxhash64("text").alias("key"), "text")
    postings_df = postings.build_numbered_postings(
        keyed_df, Anchors(35).of, "key long, token long, position int"
    )
    window_sizes_df = postings_df.select(
        F.count("*").over(postings.token_window_spec()).alias("size")
    )
    assert tuple(window_sizes_df.agg(F.count("*") > 4000, F.max("size")).first()) == (
        True,
        4,
    )


def test_empty_input_returns_no_rows(spark):
    assert with_repeats_removed(make_documents_df(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, corpus):
    assert_tables_equal(
        jobs.repeated_passages(spark, corpus),
        run_reference_sql("repeated_passages", corpus),
    )
