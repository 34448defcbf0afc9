"""Tests for sharding by extendible hashing against a recursive reference implementation."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marketlake.llm import jobs, sharding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_pandas, rows

TEXTS = [generate_text(seed % 50, seed) for seed in range(400)]


def split(
    entries: list[tuple[str, int]], max_bytes: int, prefix: str = ""
) -> dict[str, str]:
    """Map each hash to its shard prefix, given (hash bit string, size in bytes) pairs."""
    if len(entries) < 2 or sum(size for _, size in entries) <= max_bytes:
        return {hash_bits: prefix for hash_bits, _ in entries}
    buckets = [
        [entry for entry in entries if entry[0][len(prefix)] == bit] for bit in "01"
    ]
    return split(buckets[0], max_bytes, prefix + "0") | split(
        buckets[1], max_bytes, prefix + "1"
    )


@pytest.mark.parametrize("limit", [3000, 10**7])
def test_only_oversized_buckets_are_split(spark, limit):
    texts = [*TEXTS, *EDGE_CASE_TEXTS, "x" * 2_000_000, "y" * 3001]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts),
        "bucket",
        "bytes",
        "rows",
        "shard_id",
        "n_bytes",
    )
    sharded_df = sharding.with_shards(docs_df, limit)
    hash_bits = F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0")
    actual = collect_by_id(
        sharded_df.withColumn("bits", hash_bits),
        "bits",
        "n_bytes",
        "shard_prefix",
        "shard_id",
    )
    assert [row[1] for row in actual] == [len((text or "").encode()) for text in texts]
    assert {row[0]: row[2] for row in actual} == split(
        [row[:2] for row in actual], limit
    )
    assert all(shard_id == int("1" + prefix, 2) for *_, prefix, shard_id in actual)
    assert not any(
        operator in get_executed_plan(sharded_df)
        for operator in ("Python", "Pandas", "InArrow")
    )


def test_shard_exactly_at_size_limit_is_not_split(spark):
    docs_df = make_documents_df(spark, ["abc", "def"])
    assert set(collect_by_id(sharding.with_shards(docs_df, 6), "shard_prefix")) == {""}


def test_duplicate_rows_over_size_limit_are_spread_across_shards(
    spark, nothing_is_small
):
    docs_df = make_documents_df(
        spark, TEXTS + ["the same row"] * 2000, ids=[None] * 400 + [7] * 2000
    )
    manifest_pdf = to_pandas(
        sharding.build_shard_manifest(sharding.with_shards(docs_df, 2000))
    )
    assert manifest_pdf["n_docs"].sum() == 2400
    assert manifest_pdf["n_bytes"].max() <= 2000


def test_writes_one_file_per_shard_and_fails_if_path_exists(spark, tmp_path):
    docs_df = make_documents_df(spark, TEXTS + EDGE_CASE_TEXTS)
    path = str(tmp_path / "shards")
    written_df = sharding.write_shards(docs_df, path, 20_000)
    assert rows(written_df, *docs_df.columns) == rows(docs_df)
    assert (
        len(list(Path(path).glob("*/*.parquet")))
        == sharding.build_shard_manifest(written_df).count()
        > 3
    )
    with pytest.raises(AnalysisException, match="exists"):
        sharding.write_shards(docs_df, path)


def test_empty_input_returns_no_shards(spark, tmp_path):
    assert (
        sharding.write_shards(
            make_documents_df(spark, []), str(tmp_path / "none")
        ).collect()
        == []
    )


def test_report_lists_every_document(spark, corpus):
    report_df = jobs.shard_documents(spark, corpus)
    assert rows(report_df, "doc_id") == rows(
        jobs.read_documents(spark, corpus), "doc_id"
    )
