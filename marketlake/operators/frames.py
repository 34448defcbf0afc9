"""DataFrame helpers for unions, deduplication, joins and schema enforcement."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema.toNullable()).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark plans this as a group limit on both sides of the shuffle, so each input task emits at
    most ``n`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_row_per_key(
    rows: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_n_per_key(rows, keys, order_by, 1, "_place").drop("_place")


def latest_rows(
    rows: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key."""
    return first_row_per_key(rows, keys, [F.desc(column) for column in order_by])


def get_latest_records(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the latest ``ingested_at``. Tied rows must be identical.

    Duplicates of a hot key are reduced before the shuffle. Numeric and date columns use hash
    aggregation. String columns would force a slower sort aggregation, so they fall back to
    ``latest_rows``.
    """
    value_dtypes = {name: dtype for name, dtype in rows.dtypes if name not in keys}
    if "string" in value_dtypes.values():
        return latest_rows(rows, keys, ["ingested_at"])
    return rows.groupBy(*keys).agg(
        *[F.max_by(name, "ingested_at").alias(name) for name in value_dtypes]
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join on ``keys``, keeping the left side's key columns.

    Spark reshuffles both sides, even one already grouped by ``keys``. This lets adaptive query
    execution split a skewed key, which it cannot do in a regular join against such a side.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group into one task.

    Reads ``rows`` twice.
    """
    return join_null_safe(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def enforce_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``. A null in a non-nullable field fails the job."""

    def enforce_field(field: StructField) -> Column:
        value = F.col(field.name).cast(field.dataType.simpleString())
        if not field.nullable:
            value = F.coalesce(value, F.raise_error(f"{field.name} must not be null"))
        return value.alias(field.name)

    return rows.select(*map(enforce_field, schema))
