"""Tests for the Jaccard similarity join against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm import jaccard, jobs
from marketlake.llm.shingles import COUNTER_BITS, PrefixFilter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    run_reference_sql,
    make_documents_df,
    replace_words,
    generate_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_tables_equal, rows


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(
    texts: list[str | None], width: int, threshold: float
) -> list[tuple[int, int]]:
    shingle_sets, component_ids = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right) if component_ids[i] != component_ids[j] else 0
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= Fraction(
            str(threshold)
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return list(zip(map(len, shingle_sets), component_ids))


def assert_matches_brute_force(
    docs_df, texts, width: int, threshold: float, **options
) -> None:
    clusters_df = jaccard.cluster_by_similarity(docs_df, width, threshold, **options)
    assert collect_by_id(
        clusters_df, "n_shingles", "component_id"
    ) == brute_force_components(texts, width, threshold)


@pytest.mark.parametrize("width, threshold", [(1, 0.6), (2, 0.35)])
def test_heavily_overlapping_sets_match_brute_force(
    spark, nothing_is_small, width, threshold
):
    rng = random.Random(width)
    words = [f"w{i}" for i in range(40 // width**2)]
    texts = [
        " ".join(rng.choices(words, k=rng.randint(1, 24))) for _ in range(250)
    ] + EDGE_CASE_TEXTS
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "node", "key", "component", "n_shingles"
    )
    assert_matches_brute_force(docs_df, texts, width, threshold, block_bytes=4000)


def test_clusters_chains_near_misses_and_long_texts_match_brute_force(spark):
    base_words = generate_words(120, 1)
    chain_words = generate_words(400, 2)
    long_doc_words = generate_words(150_000, 3)
    texts = [replace_words(base_words, seed % 5, seed) for seed in range(300)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 4)]
    texts += [
        " ".join(long_doc_words),
        replace_words(long_doc_words, 2000, 1),
        replace_words(long_doc_words, 4000, 2),
    ]
    texts += [
        generate_text(11, 4),
        generate_text(12, 4),
        generate_text(10, 5),
        generate_text(11, 5),
    ]
    expected = brute_force_components(texts[-4:], 3, 0.9)
    assert expected == [(9, 0), (10, 0), (8, 2), (9, 3)]
    assert_matches_brute_force(
        make_documents_df(spark, texts), texts, 3, 0.9, block_bytes=60_000
    )


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    original_compare = jaccard._SimilarityJoin._compared
    comparison_counts = []

    def compare_spy(join, tiles, thinned):
        comparison_counts.append(
            tiles.selectExpr("sum(size(left) * size(right))").first()[0] or 0
        )
        return original_compare(join, tiles, thinned)

    monkeypatch.setattr(jaccard._SimilarityJoin, "_compared", compare_spy)
    base_words = generate_words(200, 1)
    docs_df = make_documents_df(
        spark, [replace_words(base_words, 1, seed) for seed in range(2000)]
    )
    assert rows(
        jaccard.cluster_by_similarity(docs_df).select("component_id").distinct()
    ) == [(0,)]
    assert sum(comparison_counts) < 3 * 2000


def test_additional_orderings_prune_candidates_without_losing_matches():
    rng, counts = random.Random(0), []
    texts = pa.array(
        [" ".join(map(str, rng.sample(range(30), 12))) for _ in range(200)]
    )
    for num_orderings in (1, 2, 3):
        prefix_filter = PrefixFilter(
            1, Fraction(3, 5), num_orderings, np.zeros(2**COUNTER_BITS, np.uint8)
        )
        profiles = prefix_filter.profile(texts)
        pairs = prefix_filter.compare(profiles, profiles)
        counts.append((len(pairs.linked), pairs.linked.sum()))
    candidate_counts, match_counts = zip(*counts)
    assert candidate_counts[0] > candidate_counts[1] > candidate_counts[2]
    assert match_counts[0] == match_counts[1] == match_counts[2] > len(texts)


def test_similar_pairs_of_distinct_texts_match_brute_force(spark):
    texts = [
        replace_words(generate_words(60, seed % 3), 1 + seed % 4, seed)
        for seed in range(90)
    ]
    expected = [
        (i, j, len(left & right) / len(left | right))
        for (i, left), (j, right) in combinations(
            enumerate(shingles(text, 2) for text in texts), 2
        )
        if 5 * len(left & right) >= 4 * len(left | right)
    ]
    pairs_df = jaccard.find_similar_pairs(
        make_documents_df(spark, [*texts, *texts, None]), 2, block_bytes=9000
    )
    assert len(expected) > 100
    assert rows(pairs_df) == expected


def test_deduplication_handles_null_and_duplicate_ids(spark):
    near_duplicates = [
        replace_words(generate_words(200, 1), 1, seed) for seed in range(3)
    ]
    texts = [
        *near_duplicates,
        "same row",
        "same row",
        "no id",
        "no id",
        "alone",
        "same id",
        "",
        "",
        None,
    ]
    ids = [None, 9, 8, 1, 1, None, None, 2, 2, 3, 3, 4]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids), "node", "stays", "repeated"
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, "no id"),
        (1, "same row"),
        (2, "alone"),
        (2, "same id"),
        (3, ""),
        (3, ""),
        (4, None),
        (8, near_duplicates[2]),
    ]


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert jaccard.drop_near_duplicates(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        jaccard.cluster_by_similarity(make_documents_df(spark, []), threshold=0)


def test_report_matches_reference_sql(spark, corpus):
    expected = run_reference_sql("near_duplicate_classes", corpus)
    assert_tables_equal(jobs.near_duplicate_classes(spark, corpus), expected)
