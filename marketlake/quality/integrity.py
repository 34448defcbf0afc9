"""Key uniqueness and referential integrity checks for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.frames import union_all
from marketlake.sources.schemas import BAR_KEY, FINANCIALS_KEY


def find_duplicate_keys(keys: DataFrame) -> DataFrame:
    """Return each ticker's duplicate key count, surplus row count and maximum rows per key."""
    duplicates = keys.groupBy(*keys.columns).count().filter("count > 1")
    return duplicates.groupBy("ticker").agg(
        F.count("*").alias("repeated_keys"),
        F.sum(F.col("count") - 1).alias("surplus_rows"),
        F.max("count").alias("most_rows"),
    )


def find_grain_violations(
    raw_bars: DataFrame, financials: DataFrame, index_entries: DataFrame
) -> DataFrame:
    """Run ``find_duplicate_keys`` on each table that is documented to hold one row per key."""
    periods = financials.select("ticker", "period_end").distinct()
    grains = {
        "price_day": raw_bars.select(*BAR_KEY),
        "statement_metric": financials.select(*FINANCIALS_KEY),
        "fiscal_year": periods.select(
            "ticker", F.year("period_end").alias("fiscal_year")
        ),
        "index_entry": index_entries.select("ticker").dropna(),
    }
    return union_all(
        find_duplicate_keys(keys).select(F.lit(name).alias("check_name"), "*")
        for name, keys in grains.items()
    )


def find_unmatched_tickers(
    index_entries: DataFrame,
    companies: DataFrame,
    raw_bars: DataFrame,
    financials: DataFrame,
) -> DataFrame:
    """Find tickers missing from at least one table. BI slicers cannot select an ``orphan_fact``."""
    tables = {
        "in_lists": index_entries,
        "has_info": companies,
        "has_prices": raw_bars,
        "has_financials": financials,
    }
    ticker_sources = union_all(
        df.select("ticker", F.lit(i).alias("table"))
        for i, df in enumerate(tables.values())
    )
    flags = [
        F.bool_or(F.col("table") == i).alias(flag) for i, flag in enumerate(tables)
    ]
    tickers = ticker_sources.dropna().groupBy("ticker").agg(*flags)
    is_orphan = (F.col("has_prices") | F.col("has_financials")) & ~F.col("has_info")
    return tickers.filter(~F.least(*tables)).withColumn("orphan_fact", is_orphan)
