"""Sharding by extendible hashing (Fagin et al., 1979), using only DataFrame operations.

A shard holds the rows whose hash starts with its bit prefix. Starting from the empty prefix, a
bucket is split on the next bit only while it exceeds the byte limit. This keeps shards well mixed,
and when a corpus grows, only the shards that overflow change.

A bucket ID is a leading 1 bit followed by the prefix: 1 is the root, and the children of ``n`` are
``2n`` and ``2n + 1``. The directory maps all prefixes of a given length to their shard. The few
prefixes that need further splitting get a deeper directory page, so that a single huge document
does not repeatedly double the whole directory.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.batches import temp_column_name
from marketlake.llm.staging import broadcast_if_small
from marketlake.session import checkpoint

SHARD_BYTES = 16 * 2**20
HASH_BITS = 61

_SPARE_BITS = 2
_PAGE_BITS = 10


def with_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``n_bytes`` (the size of ``text``), ``shard_id`` and the binary ``shard_prefix``.

    The texts in a shard total at most ``max_bytes``; a shard exactly at the limit is not split.
    A single text over the limit gets its own shard. A null text counts as 0 bytes. The hash covers
    both ``doc_id`` and ``text``, so null or duplicate IDs do not cause skew. Rows that match on
    both columns stay together if they fit in one shard, and are otherwise salted individually.
    Empty input returns an empty DataFrame.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    hash_col = temp_column_name()
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    df = docs.withColumns(
        {"n_bytes": n_bytes, hash_col: _full_prefix(F.xxhash64("doc_id", "text"))}
    )
    sizes = checkpoint(_sizes(df, hash_col))
    oversized_hashes = sizes.filter(~_fits_in_shard(max_bytes)).select(
        F.col("bucket").alias(hash_col)
    )
    if not oversized_hashes.isEmpty():
        df = _salt_colliding_rows(df, oversized_hashes, hash_col)
        sizes = checkpoint(_sizes(df, hash_col))

    shard_cols = []
    for depth, page in _iter_directory_pages(sizes, max_bytes):
        prefix_col = temp_column_name()
        shard_col = temp_column_name()
        entries = broadcast_if_small(page, 24).toDF(prefix_col, shard_col)
        df = df.join(
            entries, _bucket_at_depth(hash_col, depth) == F.col(prefix_col), "left"
        ).drop(prefix_col)
        shard_cols.append(shard_col)
    df = df.withColumn("shard_id", F.coalesce(*shard_cols)).drop(hash_col, *shard_cols)
    return df.withColumn("shard_prefix", F.substring(F.bin("shard_id"), 2, HASH_BITS))


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Assign shards using ``with_shards`` and write one Parquet file per shard under ``path``.

    Returns the written data, read back from storage. Fails if ``path`` already exists.
    """
    sharded = with_shards(docs, max_bytes)
    shuffled = sharded.repartition("shard_id").sortWithinPartitions(
        "shard_id", F.xxhash64("doc_id")
    )
    shuffled.write.partitionBy("shard_id").parquet(path, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def build_shard_manifest(sharded: DataFrame) -> DataFrame:
    """Return ``n_docs`` and ``n_bytes`` for each shard."""
    aggregates = [F.count("*").alias("n_docs"), F.sum("n_bytes").alias("n_bytes")]
    return sharded.groupBy("shard_id", "shard_prefix").agg(*aggregates)


def _full_prefix(hash_value: Column) -> Column:
    return F.shiftrightunsigned(hash_value, 64 - HASH_BITS).bitwiseOR(1 << HASH_BITS)


def _bucket_at_depth(hash_col: str, depth: int) -> Column:
    return F.shiftright(hash_col, HASH_BITS - depth)


def _fits_in_shard(
    max_bytes: int, size_col: str = "bytes", count_col: str = "rows"
) -> Column:
    return (F.col(size_col) <= max_bytes) | (F.col(count_col) == 1)


def _sizes(df: DataFrame, hash_col: str) -> DataFrame:
    aggregates = [F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows")]
    return df.groupBy(F.col(hash_col).alias("bucket")).agg(*aggregates)


def _aggregate_bucket_sizes(buckets: DataFrame) -> DataFrame:
    return buckets.groupBy("bucket").agg(
        *[F.sum(name).alias(name) for name in ("bytes", "rows")]
    )


def _salt_colliding_rows(
    df: DataFrame, oversized_hashes: DataFrame, hash_col: str
) -> DataFrame:
    """Salt rows that share a hash and overflow a shard, checkpointing to keep the salt stable."""
    lookup_col = temp_column_name()
    hashes = broadcast_if_small(oversized_hashes, 16).toDF(lookup_col)
    join_condition = F.col(hash_col) == F.col(lookup_col)
    salted_hash = _full_prefix(F.xxhash64(hash_col, F.monotonically_increasing_id()))
    salted = checkpoint(
        df.join(hashes, join_condition, "left_semi").withColumn(hash_col, salted_hash)
    )
    return df.join(hashes, join_condition, "left_anti").union(salted)


def _iter_directory_pages(
    sizes: DataFrame, max_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the prefix length and the ``(bucket, shard)`` entries of each directory page."""
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    prev_depth = -1
    depth = min((total_bytes // max_bytes).bit_length() + _SPARE_BITS, HASH_BITS)
    while True:
        leaf_sizes = checkpoint(
            _aggregate_bucket_sizes(
                sizes.withColumn("bucket", _bucket_at_depth("bucket", depth))
            )
        )
        yield depth, checkpoint(
            _build_directory_page(leaf_sizes, prev_depth, depth, max_bytes)
        )
        oversized = leaf_sizes.filter(~_fits_in_shard(max_bytes)).select(
            F.col("bucket").alias("oversized")
        )
        if depth == HASH_BITS or oversized.isEmpty():
            return
        in_oversized_bucket = _bucket_at_depth("bucket", depth) == F.col("oversized")
        sizes = checkpoint(
            sizes.join(
                broadcast_if_small(oversized, 16), in_oversized_bucket, "left_semi"
            )
        )
        prev_depth = depth
        depth = min(depth + _PAGE_BITS, HASH_BITS)


def _build_directory_page(
    leaf_sizes: DataFrame, prev_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Build the directory entries for shards deeper than ``prev_depth``.

    A bucket becomes a shard if it fits within the limit and its parent does not.
    """
    ancestors = F.array(
        *[F.shiftright("bucket", shift) for shift in range(depth - prev_depth)]
    )
    buckets = _aggregate_bucket_sizes(
        leaf_sizes.withColumn("bucket", F.explode(ancestors))
    )
    parent_window = Window.partitionBy(F.shiftright("bucket", 1))
    buckets = buckets.withColumns(
        {f"both_{name}": F.sum(name).over(parent_window) for name in ("bytes", "rows")}
    )
    is_reachable = (F.col("bucket") == 1) | ~_fits_in_shard(
        max_bytes, "both_bytes", "both_rows"
    )
    at_max_depth = F.col("bucket") >= 1 << HASH_BITS
    shards = buckets.filter(is_reachable & (_fits_in_shard(max_bytes) | at_max_depth))
    width = F.expr(f"shiftleft(1L, {depth + 1} - length(bin(bucket)))")
    leaf_buckets = F.sequence(
        F.col("bucket") * width, (F.col("bucket") + 1) * width - 1
    )
    return shards.select(
        F.explode(leaf_buckets).alias("bucket"), F.col("bucket").alias("shard")
    )
