"""Tests for fingerprint random walks, similarity estimates and edit-distance clustering."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake.llm import fingerprints
from marketlake.llm.fingerprints import FINGERPRINT_DIGITS, NUM_WALKS, EditEmbedding
from marketlake.llm.hashing import mix64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_words,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

EMBEDDING = EditEmbedding()


def signature_agreement(left_text: str, right_text: str) -> float:
    left, right = EMBEDDING.fingerprints(pa.array([left_text, right_text])).to_pylist()
    return np.mean([a == b for a, b in zip(left, right)])


def add_typos(text: str, count: int, seed: int) -> str:
    rng = random.Random(seed)
    for _ in range(count):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "Z", "Z" + text[pos]]) + text[pos + 1 :]
    return text


def exceed_edit_limit(text: str, max_edits: int | None) -> str:
    return text + (" and nine more" if max_edits else "Z" * (len(text) // 9 + 1))


def test_random_walks_match_reference_loop():
    num_steps = fingerprints._RANDOM_WALK_STEPS
    advance_bits = (mix64(np.arange(num_steps * 256), 0) & np.uint64(1)).reshape(
        num_steps, 256
    )
    texts = ["", "a", generate_text(9, 1), "x" * 64, generate_text(300, 2)]
    symbols = fingerprints._encode_padded_symbols(pa.array(texts))
    for walk, repetitions in enumerate(EMBEDDING.repetitions(symbols)):
        expected = bytearray()
        for text in texts:
            pos, step = 0, walk * num_steps // NUM_WALKS
            while pos < len(text):
                expected.append(ord(text[pos]))
                pos = pos + int(advance_bits[step % num_steps, ord(text[pos])])
                step = step + 1
        assert np.repeat(symbols.values, repetitions).tobytes() == expected


def test_agreement_decreases_with_edit_count():
    texts = [generate_text(300, seed) for seed in range(20)]
    means = [
        np.mean([signature_agreement(text, add_typos(text, n, n)) for text in texts])
        for n in (0, 1, 8, 200)
    ]
    assert means[0] == 1 > means[1] > 0.95 > means[2] > 0.7 > means[3]
    assert np.mean([signature_agreement(a, b) for a, b in zip(texts, texts[1:])]) < 0.2


def test_fingerprint_covers_all_parts_of_long_text():
    text = generate_text(40_000, 1)
    third = len(text) // 3
    for start in (0, third, 2 * third):
        edited_text = (
            text[:start] + text[start : start + third].upper() + text[start + third :]
        )
        assert signature_agreement(text, edited_text) < 0.8


def test_fingerprints_are_independent_of_batching(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(50, 1),
        generate_text(70_000, 2),
        generate_text(50, 1),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, texts), "fingerprint")
    actual = collect_by_id(fingerprints.with_fingerprints(docs_df), "fingerprint")
    assert actual == [
        EMBEDDING.fingerprints(pa.array([text or ""]))[0].as_py() for text in texts
    ]
    assert len(set(actual)) == len({text or "" for text in texts})
    assert set(map(len, actual)) == {FINGERPRINT_DIGITS}


def test_similarity_is_digit_agreement_corrected_for_chance(spark):
    candidates = [
        "0" * FINGERPRINT_DIGITS,
        ("1248f7" * 20).ljust(FINGERPRINT_DIGITS, "0"),
        "f" * FINGERPRINT_DIGITS,
    ]
    pairs_df = spark.createDataFrame(
        [("0" * FINGERPRINT_DIGITS, candidate) for candidate in candidates],
        "a string, b string",
    )
    assert rows(pairs_df.select(fingerprints.fingerprint_similarity("a", "b"))) == [
        (0.0,),
        (0.5,),
        (1.0,),
    ]


@pytest.mark.parametrize("max_edits", [None, 8])
def test_near_duplicates_share_a_band_and_are_within_edit_limit(spark, max_edits):
    base_text = generate_text(150, 1)
    candidates = [
        add_typos(base_text, 2, 1),
        exceed_edit_limit(base_text, max_edits),
        generate_text(150, 2),
        None,
    ]
    pairs_df = make_documents_df(spark, candidates).withColumn("base", F.lit(base_text))
    fingerprinted_df = fingerprints.with_fingerprints(
        pairs_df, {"f": "text", "g": "base"}
    )
    is_near_duplicate = fingerprints.is_near_duplicate(
        ("text", "f"), ("base", "g"), max_edits
    )
    assert collect_by_id(
        fingerprinted_df.withColumn("near", is_near_duplicate), "near"
    ) == [True, False, False, False]


def test_edit_limit_scales_with_longer_text_length(spark):
    limit_by_length = {3: 0, 20: 5, 32: 8, 89: 8, 90: 9, 1_000: 100, 5_009: 500}
    cases = [
        (length, limit + extra)
        for length, limit in limit_by_length.items()
        for extra in (0, 1)
    ]
    shorter_texts = ["é" * (length - edits) for length, edits in cases]
    pairs_df = make_documents_df(
        spark, shorter_texts, langs=["é" * length for length, _ in cases]
    )
    is_within_limit = fingerprints.is_within_edit_distance(F.col("text"), F.col("lang"))
    assert collect_by_id(pairs_df.withColumn("close", is_within_limit), "close") == [
        True,
        False,
    ] * len(limit_by_length)


def test_texts_with_two_percent_of_words_replaced_match_at_any_length(spark):
    word_lists = [generate_words(count, count) for count in (100, 200, 400, 800, 1_600)]
    texts = list(map(" ".join, word_lists))
    near_duplicates = [
        replace_words(words, len(words) // 50, 1) for words in word_lists
    ]
    pairs_df = make_documents_df(spark, texts, langs=near_duplicates)
    fingerprinted_df = fingerprints.with_fingerprints(
        pairs_df, {"f": "text", "g": "lang"}
    )
    is_near_duplicate = fingerprints.is_near_duplicate(("text", "f"), ("lang", "g"))
    assert (
        collect_by_id(fingerprinted_df.withColumn("near", is_near_duplicate), "near")
        == [True] * 5
    )
    clusters_df = fingerprints.cluster_by_edit_distance(
        make_documents_df(spark, texts + near_duplicates)
    )
    assert collect_by_id(clusters_df, "class_id") == [*range(5)] * 2


@pytest.mark.parametrize("max_edits", [None, 8])
def test_clusters_only_near_duplicates(spark, max_edits):
    base_texts = [generate_text(150, seed) for seed in range(20)]
    near_duplicates = [
        add_typos(text, 1 + seed % 4, seed) for seed, text in enumerate(base_texts * 5)
    ]
    over_limit_texts = [exceed_edit_limit(text, max_edits) for text in base_texts]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [*base_texts, *near_duplicates, *over_limit_texts, None, "", base_texts[3]],
        ),
        "node",
        "a",
    )
    expected = [*range(20)] * 6 + [*range(120, 140), 140, 140, 3]
    assert (
        collect_by_id(
            fingerprints.cluster_by_edit_distance(docs_df, max_edits), "class_id"
        )
        == expected
    )


@pytest.mark.parametrize(("max_edits", "tail"), [(None, 700), (8, 12)])
def test_finds_pairs_that_do_not_match_bucket_representative(
    spark, monkeypatch, max_edits, tail
):
    monkeypatch.setattr(fingerprints, "_BLOCK_TEXTS", 8)
    texts = [
        f"{generate_text(600, 1)} {letter * tail}{punctuation}"
        for punctuation in ".!"
        for letter in "abcdefghijkl"
    ]
    clusters_df = fingerprints.cluster_by_edit_distance(
        make_documents_df(spark, texts), max_edits
    )
    assert collect_by_id(clusters_df, "class_id") == [*range(12)] * 2


def test_empty_input_returns_no_rows(spark):
    assert (
        fingerprints.cluster_by_edit_distance(make_documents_df(spark, [])).collect()
        == []
    )


def test_multi_column_fingerprints_match_single_column_results(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS, langs=EDGE_CASE_TEXTS[::-1])
    expected = collect_by_id(fingerprints.with_fingerprints(docs_df), "fingerprint")
    multi_column_df = fingerprints.with_fingerprints(
        docs_df, {"first": "text", "second": "lang"}
    )
    assert collect_by_id(multi_column_df, "first", "second") == list(
        zip(expected, expected[::-1])
    )
