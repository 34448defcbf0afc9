"""Change detection across ingested versions of price bars and statement metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_finite, is_positive, relative_change
from marketlake.operators.ordering import with_previous_value
from marketlake.session import checkpoint
from marketlake.sources.merge import broadcast_if_small
from marketlake.sources.schemas import BAR_KEY, FINANCIALS_KEY

DELIVERIES_PER_TASK = 400_000

_SALT_BUCKETS = 64


def find_revised_closes(raw_prices: DataFrame) -> DataFrame:
    """Return the bars whose latest ingested close differs from their first."""
    versions = _summarise_versions(raw_prices, BAR_KEY, "close_")
    return versions.filter(F.col("first_value") != F.col("last_value")).select(
        "ticker",
        F.col("date_").alias("date"),
        "versions",
        F.col("first_value").alias("first_close"),
        F.col("last_value").alias("last_close"),
        "first_ingested_at",
        "last_ingested_at",
        "relative_change",
    )


def find_restatements(raw_financials: DataFrame) -> DataFrame:
    """Return the statement metrics that were ingested with more than one distinct value.

    The wide statements keep each metric's maximum, which is outdated after a downward restatement.
    """
    versions = _summarise_versions(raw_financials, FINANCIALS_KEY, "value")
    return versions.filter(F.col("least_value") < F.col("greatest_value")).select(
        *FINANCIALS_KEY,
        "versions",
        "first_value",
        "last_value",
        "last_ingested_at",
        "greatest_value",
        (F.col("greatest_value") != F.col("last_value")).alias("greatest_is_outdated"),
        "relative_change",
    )


def find_price_adjustments(
    raw_prices: DataFrame, min_bars: int = 20, tolerance: float = 0.005
) -> DataFrame:
    """Find ingestion runs that rescaled at least ``min_bars`` of a ticker's closes by a ``factor``.

    In adjusted prices, this indicates a split or dividend. A run ingests each bar at most once, so
    the number of ratios per median is bounded by the number of trading days.
    """
    closes = raw_prices.filter(is_positive("close_")).select(
        *BAR_KEY, "ingested_at", "close_"
    )
    # Most bars were ingested only once. Filter them out here, after map-side aggregation.
    is_reingested = (F.min("ingested_at") < F.max("ingested_at")).alias("again")
    reingested_keys = checkpoint(
        closes.groupBy(*BAR_KEY).agg(is_reingested).filter("again").drop("again")
    )
    closes = closes.join(
        broadcast_if_small(reingested_keys), list(BAR_KEY), "left_semi"
    )
    lagged_closes = with_previous_value(
        closes.distinct(), BAR_KEY, "ingested_at", "close_", "before"
    )
    run_key = ["ticker", "ingested_at"]
    # Nearly all runs re-ingest a single bar. Filter by count first to skip computing their medians.
    runs = (
        lagged_closes.dropna(subset="before")
        .withColumn("bars", F.count("*").over(Window.partitionBy(*run_key)))
        .filter(F.col("bars") >= min_bars)
        .groupBy(*run_key)
        .agg(
            F.median(F.col("close_") / F.col("before")).alias("factor"),
            F.count("*").alias("bars"),
            F.min("date_").alias("first_date"),
            F.max("date_").alias("last_date"),
        )
    )
    return runs.filter(~F.col("factor").between(1 - tolerance, 1 + tolerance))


def _summarise_versions(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Aggregate the distinct versions of each key, keeping task size independent of table size.

    Most keys occur once, so map-side aggregation would only buffer the input in memory. Instead,
    handle skew from frequently polled keys by salting, then merge the partial aggregates.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(df.count() / DELIVERIES_PER_TASK))
    salt = F.pmod(F.xxhash64("ingested_at"), F.lit(_SALT_BUCKETS)).alias("_share")
    salted = df.filter(is_finite(value)).select(*keys, salt, "ingested_at", value)
    deduplicated = salted.repartition(num_partitions, *keys, "_share").distinct()
    partial_aggregates = deduplicated.groupBy(*keys, "_share").agg(
        F.count("*").alias("versions"),
        F.min_by(value, "ingested_at").alias("first_value"),
        F.max_by(value, "ingested_at").alias("last_value"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.min(value).alias("least_value"),
        F.max(value).alias("greatest_value"),
    )
    by_key = partial_aggregates.repartition(num_partitions, *keys).groupBy(*keys)
    summary = by_key.agg(
        F.sum("versions").alias("versions"),
        F.min_by("first_value", "first_ingested_at").alias("first_value"),
        F.max_by("last_value", "last_ingested_at").alias("last_value"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
        F.min("least_value").alias("least_value"),
        F.max("greatest_value").alias("greatest_value"),
    )
    return summary.withColumn(
        "relative_change", relative_change("first_value", "last_value")
    )
