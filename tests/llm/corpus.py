"""Helpers for small test corpora. All texts and addresses are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import definitions
from tests.support import connect_duckdb

SYLLABLES = {
    "en": ["th", "ing", "er", "an", "wh", "sh", "ly", "ed", "on", "ble"],
    "de": ["sch", "ung", "keit", "ein", "ü", "tz", "ver", "ach", "ß", "pf"],
    "ru": ["ст", "но", "ка", "ов", "ли", "пр", "ть", "же", "ра", "ни"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "two words",
    "two words",
    "no\u00a0break\u2003here \x1c\x85 \x00 İ ß 中文 😀\u200d😀",
    "it's  they'll 'd ''s \n\n 12½ <|endoftext|>x <|endoftext|",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(num_words: int, seed: int, language: str = "en") -> list[str]:
    """Generate random words of three or four syllables; duplicates are rare."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(3, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, language: str = "en") -> str:
    return " ".join(generate_words(num_words, seed, language))


def replace_words(words: Sequence[str], num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words and join the result with spaces."""
    edited_words = list(words)
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        edited_words[index] = f"edit{seed}x{index}"
    return " ".join(edited_words)


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    langs: Sequence[str | None] | None = None,
    partitions: int = 3,
) -> DataFrame:
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or [None] * len(texts), pa.string()),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one with a dotted name."""
    return docs.withColumns({name: F.lit("mine") for name in (*names, "a.b")})


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> list:
    """Collect one column as values, or several columns as tuples, sorted by ``key``."""
    table = df.select(F.col(key).alias("_order"), *columns).toArrow().sort_by("_order")
    values = [column.to_pylist() for column in table.columns[1:]]
    return values[0] if len(columns) == 1 else list(zip(*values))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_reference_sql(name: str, folder: str) -> pa.Table:
    """Run the SQL definition ``name`` in DuckDB against the documents in ``folder``."""
    connection = connect_duckdb(folder)
    connection.register("documents", pq.read_table(f"{folder}/documents.parquet"))
    return connection.sql(definitions.build_query(name)).to_arrow_table()
