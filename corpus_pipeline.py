"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve their
input columns, regardless of name, and leave values unchanged unless documented otherwise. Null
and duplicate ids are supported, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import jaccard, jobs, language, packing, quality, substrings
from marketlake.llm.pretokens import resolve_tokenizer_path
from marketlake.llm.vocabulary import Vocabulary
from marketlake.session import new_run_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    evaluated = quality.apply_policy(
        quality.with_quality_metrics(_wrap_row_as_struct(docs))
    )
    return evaluated.filter("kept").select("row.*")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified by a model fitted on the ``lang`` column.

    Rows with a null ``lang`` are still classified. Texts without letters are always dropped.
    """
    model = language.fit_language_model(docs)
    return (
        language.with_languages(_wrap_row_as_struct(docs), model)
        .filter("NOT rejected")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Each cluster keeps its lowest id, and duplicate rows are reduced to one. Texts without words
    are not clustered and are all retained.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage of at least 50 words and update ``n_chars``.

    Documents that lose all their words are dropped. Null and empty texts pass through unchanged.
    """
    cleaned = substrings.with_repeats_removed(_wrap_row_as_struct(docs), window=50)
    updated_row = F.col("row").withField("text", F.col("text"))
    updated_row = updated_row.withField(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
    row = F.when(F.col("n_removed") > 0, updated_row).otherwise(F.col("row"))
    retained = cleaned.filter("n_removed = 0 OR n_removed < n_words")
    return retained.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per training sequence segment. Null text yields one separator."""
    vocabulary = Vocabulary(resolve_tokenizer_path(jobs.VOCABULARY_FILE))
    segments = packing.pack_documents(docs, vocabulary, jobs.SEPARATOR_ID)
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, writing each to ``output/<name>`` and reading it back."""
    output = output or new_run_folder(spark)
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    return docs


def _wrap_row_as_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))
