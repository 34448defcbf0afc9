"""Report jobs that run the corpus operators on a data directory with production settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    bpe,
    fingerprints,
    jaccard,
    language,
    packing,
    quality,
    sharding,
    substrings,
    token_counts,
    urls,
)
from marketlake.llm.batches import text_of
from marketlake.llm.pretokens import resolve_tokenizer_path
from marketlake.llm.vocabulary import Vocabulary
from marketlake.llm.words import normalize_whitespace
from marketlake.session import new_run_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
SEPARATOR_ID = 1

URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw documents table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A deterministic 25% is ``held_out`` for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_documents(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.with_languages(
        docs.select("doc_id", "held_out", "text"), model
    ).drop("text")


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than ``limit`` tokens."""
    vocabulary = Vocabulary(resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir))
    counts = token_counts.with_token_counts(read_documents(spark, data_dir), vocabulary)
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Hash each document's token ids and decoded bytes to audit the tokenizer round trip."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    encoded = bpe.with_token_ids(read_documents(spark, data_dir), ranks).select(
        "doc_id", "ids"
    )
    return bpe.with_decoded_bytes(encoded, ranks).select(
        "doc_id",
        F.array_size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def edit_distance_classes(
    spark: SparkSession, data_dir: str, max_edits: int | None = None
) -> DataFrame:
    """Cluster documents by edit distance, up to ``max_edits`` (default: 10% of the text length)."""
    return fingerprints.cluster_by_edit_distance(
        read_documents(spark, data_dir), max_edits
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    vocabulary = Vocabulary(resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir))
    chunks = packing.pack_documents(
        read_documents(spark, data_dir), vocabulary, SEPARATOR_ID
    )
    position_cols = ["doc_tokens", "sequence_id", "offset", "tier", "step_id"]
    return chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), *position_cols
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its minimum ``doc_id``."""
    clusters = jaccard.cluster_by_similarity(
        read_documents(spark, data_dir), shingle_words, threshold
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "component_size")


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 35
) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    cleaned = substrings.with_repeats_removed(read_documents(spark, data_dir), window)
    digest = F.sha2(normalize_whitespace(text_of()), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def shard_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write document shards to a new directory, ``output_dir``, and return the shard manifest."""
    sharded = sharding.write_shards(
        read_documents(spark, data_dir), output_dir or new_run_folder(spark)
    )
    manifest = sharded.select("doc_id", "n_bytes", "shard_id", "shard_prefix")
    return manifest.withColumn("byte_limit", F.lit(sharding.SHARD_BYTES).cast("long"))


def judge_urls(
    spark: SparkSession, data_dir: str, rules: Sequence[str] = URL_RULES
) -> DataFrame:
    """Allow or block each page by rule, falling back to path templates learned from weak labels."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    templates = urls.learn_templates(
        pages, urls.is_likely_unwanted(F.col("url"), F.col("html"))
    )
    parsed_rules = list(map(urls.UrlRule.parse, rules))
    return urls.with_url_verdicts(
        pages.select("page_id", "url"), parsed_rules, templates
    ).drop("url")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, failed rules, and base and current policy results."""
    evaluated = quality.apply_policy(
        quality.with_quality_metrics(read_documents(spark, data_dir))
    )
    base_failed = (~quality.BASE_POLICY.keeps(F.col("failed_rules"))).alias(
        "base_failed"
    )
    leading_metrics = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    other_metrics = [
        name for name in quality.QUALITY_METRICS if name not in leading_metrics
    ]
    policy_cols = [base_failed, "kept", "failed_rules", "policy_version"]
    return evaluated.select("doc_id", *leading_metrics, *policy_cols, *other_metrics)
