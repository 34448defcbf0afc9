"""Detect invalid, missing, stale and outlier daily bars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.presence import find_missing_ranges
from marketlake.session import checkpoint
from marketlake.sources.schemas import BAR_KEY

AUSTRALIAN_SUFFIX = ".AX"

# Converts a distance in median absolute deviations to the equivalent in standard deviations.
_MAD_TO_SIGMA = 0.6745


def with_rule_violations(bars: DataFrame) -> DataFrame:
    """Add ``reasons``: a comma-separated list of violated rules, or null for a valid bar."""
    high, low = F.col("high"), F.col("low")
    out_of_range = (F.least("open", "close") < low) | (
        F.greatest("open", "close") > high
    )
    rules = {
        "high_below_low": high < low,
        "missing_close": F.col("close").isNull(),
        "negative_volume": F.col("volume") < 0,
        "non_positive_price": F.least("open", "high", "low", "close") <= 0,
        "outside_range": (high >= low) & out_of_range,
    }
    reasons = F.concat_ws(",", *[F.when(rules[name], name) for name in sorted(rules)])
    return bars.withColumn("reasons", F.when(F.greatest(*rules.values()), reasons))


def find_calendar_gaps(raw_bars: DataFrame) -> DataFrame:
    """Find ranges of consecutive trading days missing within each ticker's history.

    A market's trading days are those on which any of its tickers has a row, which excludes holidays.
    """
    market = F.col("ticker").endswith(AUSTRALIAN_SUFFIX).alias("market")
    bar_keys = raw_bars.select(market, *BAR_KEY)
    session_number = (
        F.row_number().over(Window.partitionBy("market").orderBy("date_")).cast("long")
    )
    trading_days = checkpoint(
        bar_keys.select("market", "date_")
        .distinct()
        .withColumn("session", session_number)
    )
    # Safe to broadcast: there are at most two rows per calendar day.
    calendar = F.broadcast(trading_days)
    gaps = find_missing_ranges(
        bar_keys.join(calendar, ["market", "date_"]), "ticker", F.col("session")
    )
    return (
        gaps.select("*", market)
        .join(calendar.toDF("market", "gap_start", "first"), ["market", "first"])
        .join(calendar.toDF("market", "gap_end", "last"), ["market", "last"])
        .selectExpr(
            "ticker", "gap_start", "gap_end", "last - first + 1 AS missing_days"
        )
    )


def find_stale_tickers(
    bars: DataFrame, as_of: date, max_age_days: int = 7, min_flat_bars: int = 10
) -> DataFrame:
    """Find tickers with no recent close (``silent``) or an unchanged one (``flat``) at ``as_of``."""
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("date"))
    closes = bars.filter(
        F.col("close").isNotNull() & (F.col("date") <= as_of)
    ).withColumns(
        {
            "later_bars": F.row_number().over(newest_first) - 1,
            "moved": F.col("close") != F.lag("close").over(newest_first),
        }
    )
    bars_since_change = F.min(F.when(F.col("moved"), F.col("later_bars")))
    ticker_stats = closes.groupBy("ticker").agg(
        F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("last_close"),
        F.datediff(F.lit(as_of), F.max("date")).alias("days_silent"),
        F.coalesce(bars_since_change, F.count("*")).alias("flat_bars"),
    )
    is_silent = F.col("days_silent") > max_age_days
    is_flat = F.col("flat_bars") >= min_flat_bars
    reason = F.when(is_silent, "silent").otherwise("flat")
    return ticker_stats.filter(is_silent | is_flat).withColumn("reason", reason)


def find_return_outliers(
    returns: DataFrame, max_score: float = 6.0, min_observations: int = 30
) -> DataFrame:
    """Find returns whose absolute robust z-score within their ticker exceeds ``max_score``."""
    by_ticker = Window.partitionBy("ticker")
    deviation = F.col("log_return") - F.col("median_return")
    with_stats = returns.withColumns(
        {
            "median_return": F.median("log_return").over(by_ticker),
            "n": F.count("*").over(by_ticker),
        }
    )
    return (
        with_stats.filter(F.col("n") >= min_observations)
        .withColumn("mad", F.median(F.abs(deviation)).over(by_ticker))
        .withColumn("score", F.try_divide(_MAD_TO_SIGMA * deviation, F.col("mad")))
        .filter(F.abs("score") > max_score)
        .drop("n")
    )
