"""Tests for token counts and BPE against each vocabulary file's reference tokenizer library."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.llm import bpe, jobs, token_counts
from marketlake.llm.pretokens import PATTERN, PretokenCache, resolve_tokenizer_path
from marketlake.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"'''stdm  \n\t1é²!中😀\x00\x1c\x85\u00a0\u3000",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
]
LONG_TEXTS = [generate_text(300, 1) * 900, "ab" * 20_000, " " * 5000 + "x"]


def sha256_hex(value: str) -> str:
    return sha256(value.encode()).hexdigest()


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(resolve_tokenizer_path(jobs.RANKS_FILE))


@pytest.fixture(scope="module")
def encoder(ranks):
    return bpe.Encoder(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_encoding_matches_reference_tokenizers(
    encoder, library, vocabulary, library_ids, texts
):
    assert encoder.encode(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )
    pretokens = vocabulary.splitter.split(pa.array(texts))
    encoded = pa.array(
        map(vocabulary.encode, pretokens.distinct.to_pylist()), pa.binary()
    )
    assert pretokens.token_ids(encoded).values.tolist() == [
        token_id for text in texts for token_id in library_ids(text)
    ]


def test_edge_case_and_long_texts_round_trip(spark, ranks, library):
    texts = EDGE_CASE_TEXTS + LONG_TEXTS
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "ids", "decoded"
    )
    result_df = bpe.with_decoded_bytes(bpe.with_token_ids(docs_df, ranks), ranks)
    assert result_df.columns == docs_df.columns
    expected = [
        (library.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
    assert collect_by_id(result_df, "ids", "decoded") == expected


def test_decoding_handles_unknown_and_null_ids(spark, ranks):
    token_id_lists = [None, [], [ranks[b"a"], None, -1, 10**6], [ranks[b"\xc3"]]]
    encoded_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id long, ids array<int>"
    )
    expected = [b"", b"", "a\ufffd\ufffd\ufffd".encode(), b"\xc3"]
    assert (
        collect_by_id(bpe.with_decoded_bytes(encoded_df, ranks), "decoded") == expected
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark, ranks, library):
    docs_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xff").alias("text")
    )
    assert collect_by_id(bpe.with_token_ids(docs_df, ranks), "ids") == [
        library.encode_ordinary("a\ufffd")
    ]


@pytest.mark.parametrize("entries", [0, 50])
def test_token_counts_are_independent_of_lookup_table_size(
    spark, vocabulary, library_ids, entries
):
    texts = [*EDGE_CASE_TEXTS, generate_text(300, 1) * 50, *LONG_TEXTS[1:]]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "n_tokens", "n_bytes", "piece", "count"
    )
    lookup_table = token_counts.build_token_count_table(docs_df, vocabulary, entries)
    assert len(lookup_table) == entries
    counts_df = token_counts.with_token_counts(docs_df, vocabulary, lookup_table)
    expected = [(len((text or "").encode()), len(library_ids(text))) for text in texts]
    assert collect_by_id(counts_df, "n_bytes", "n_tokens") == expected


def test_empty_input_returns_no_rows(spark, vocabulary, ranks):
    counts_df = token_counts.with_token_counts(make_documents_df(spark, []), vocabulary)
    assert (
        bpe.with_decoded_bytes(bpe.with_token_ids(counts_df, ranks), ranks).collect()
        == []
    )


def test_cache_stays_within_max_bytes():
    cache = PretokenCache(len, pa.int32(), max_bytes=2000)
    cache_sizes = []
    for start in range(0, 500, 10):
        pretokens = [b"%03d" % i for i in range(start, start + 10)]
        assert cache.of_each(pa.array(pretokens)).to_pylist() == [3] * 10
        cache_sizes.append(len(cache))
    entry_bytes = 3 + 8 + 4
    assert 0 < max(cache_sizes) * entry_bytes < 2000


def test_cache_encodes_each_pretoken_once():
    cache_misses = []
    cache = PretokenCache(
        lambda pretoken: cache_misses.append(pretoken) or pretoken.upper()
    )
    for pretokens in ([b"a", b""], [], [b"", b"bc", b"a"]):
        actual = cache.of_each(pa.array(pretokens, pa.binary()))
        assert actual.to_pylist() == [pretoken.upper() for pretoken in pretokens]
    assert cache_misses == [b"a", b"", b"bc"]


@given(st.lists(st.lists(st.binary(max_size=2), max_size=20)), st.integers(0, 600))
def test_cache_returns_correct_results_on_slot_collisions(batches, max_bytes):
    cache = PretokenCache(lambda pretoken: pretoken * 2, max_bytes=max_bytes)
    for pretokens in batches:
        actual = cache.of_each(pa.array(pretokens, pa.binary()))
        assert actual.to_pylist() == [pretoken * 2 for pretoken in pretokens]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(resolve_tokenizer_path("word_bpe_49k.json"))


def test_reports_match_reference_tokenizer_without_shuffle(spark, corpus, library):
    texts = (
        pq.read_table(f"{corpus}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected_ids = list(map(library.encode_ordinary, texts))
    counts_df = jobs.count_tokens(spark, corpus)
    digests_df = jobs.encode_and_decode(spark, corpus)
    assert collect_by_id(counts_df, "n_tokens", "over_limit") == [
        (len(ids), len(ids) > 512) for ids in expected_ids
    ]
    assert collect_by_id(digests_df, "n_tokens", "ids_sha256", "decoded_sha256") == [
        (len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for ids, text in zip(expected_ids, texts)
    ]
    assert "Exchange" not in get_executed_plan(counts_df) + get_executed_plan(
        digests_df
    )
