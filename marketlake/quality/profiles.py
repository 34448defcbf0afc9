"""Post-ingestion profiling of the raw tables: row counts, ranges and coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import utc_date
from marketlake.functions.numbers import without_nan
from marketlake.operators.presence import build_presence_masks
from marketlake.sources.schemas import BAR_KEY

KEY_VALUATION_FIELDS = (
    "pe_ratio_ttm",
    "price_to_book",
    "dividend_yield",
    "return_on_equity",
    "market_cap",
)

# 2**14 entries per sketch: exact up to that cardinality, with a 0.8% standard error above it.
_SKETCH_BITS = 14


def profile_prices(raw_prices: DataFrame) -> DataFrame:
    """Return row count, bar count and date range per ticker, plus a total with a null ticker."""
    presence_masks = build_presence_masks(
        raw_prices,
        "ticker",
        F.unix_date("date_"),
        F.count("*").alias("rows"),
        F.min("date_").alias("first_date"),
        F.max("date_").alias("last_date"),
    )
    agg_exprs = [
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
        F.count_distinct("ticker").alias("ticker_count"),
        F.coalesce(F.sum(F.bit_count("mask")), F.lit(0)).alias("bar_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    per_ticker = presence_masks.groupBy("ticker").agg(*agg_exprs)
    overall = presence_masks.agg(*agg_exprs)
    return per_ticker.unionByName(overall, allowMissingColumns=True)


def estimate_monthly_loads(raw_prices: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers and bars, per ingestion month and overall.

    Theta sketches retain the smallest hashes, so duplicates and row order do not affect the
    estimates. The overall row merges the monthly sketches instead of rescanning the table.
    """
    load_month = F.trunc(utc_date("ingested_at"), "month").alias("load_month")
    sketches = raw_prices.groupBy(load_month).agg(
        F.count("*").alias("rows"),
        F.theta_sketch_agg(F.xxhash64("ticker"), _SKETCH_BITS).alias("ticker"),
        F.theta_sketch_agg(F.xxhash64(*BAR_KEY), _SKETCH_BITS).alias("bar"),
    )
    agg_exprs = [F.coalesce(F.sum("rows"), F.lit(0)).alias("deliveries")] + [
        F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(
            f"{name}_estimate"
        )
        for name in ("ticker", "bar")
    ]
    per_month = sketches.groupBy("load_month").agg(*agg_exprs)
    overall = sketches.agg(*agg_exprs)
    return per_month.unionByName(overall, allowMissingColumns=True)


def profile_financials(raw_financials: DataFrame) -> DataFrame:
    """Return one summary row with row, ticker and metric counts, statement types and date range."""
    return raw_financials.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("ticker").alias("ticker_count"),
        F.count_distinct("metric_name").alias("metric_count"),
        F.min("period_end").alias("first_period"),
        F.max("period_end").alias("last_period"),
    ).select(
        "row_count",
        "ticker_count",
        _sorted_distinct_values(raw_financials, "statement_type")
        .scalar()
        .alias("statement_types"),
        "metric_count",
        "first_period",
        "last_period",
    )


def compute_field_coverage(
    companies: DataFrame, columns: Sequence[str] = KEY_VALUATION_FIELDS
) -> DataFrame:
    """Return the count and fraction of non-null, non-NaN values in each numeric column."""
    populated_counts = [F.count(without_nan(name)).alias(name) for name in columns]
    counts = companies.agg(F.count("*").alias("total"), *populated_counts)
    return counts.unpivot("total", list(columns), "column_name", "filled").select(
        "column_name",
        "filled",
        "total",
        F.try_divide("filled", "total").alias("coverage"),
    )


def compute_metric_coverage(raw_financials: DataFrame, members: DataFrame) -> DataFrame:
    """Return the fraction of members' reporting periods that have a value, per index and metric."""
    metric_key = ["statement_type", "metric_name"]
    period_metrics = raw_financials.groupBy("ticker", "period_end", *metric_key).agg(
        F.bool_or(without_nan("value").isNotNull()).alias("filled")
    )
    populated_counts = (
        period_metrics.join(members, "ticker")
        .groupBy("market_index", *metric_key)
        .agg(F.count_if("filled").alias("filled_periods"))
    )
    period_counts = (
        raw_financials.select("ticker", "period_end")
        .distinct()
        .join(members, "ticker")
        .groupBy("market_index")
        .agg(F.count("*").alias("periods"))
    )
    coverage = (F.col("filled_periods") / F.col("periods")).alias("coverage")
    # Safe to broadcast: period_counts has one row per declared index.
    return populated_counts.join(F.broadcast(period_counts), "market_index").select(
        "market_index", *metric_key, "periods", "filled_periods", coverage
    )


def _sorted_distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).distinct().agg(F.sort_array(F.collect_list(column)))
