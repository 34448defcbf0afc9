"""Fact sheet metrics as of a given date: trailing returns, liquidity and intraday range."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.defaults import TRADING_DAYS_PER_YEAR
from marketlake.functions.numbers import safe_divide

HORIZON_MONTHS = {"1m": 1, "3m": 3, "1y": 12, "3y": 36, "5y": 60}

# A close is stale if it precedes its target date by more than this many calendar days.
MAX_CLOSE_AGE_DAYS = 7


def compute_horizon_returns(bars: DataFrame, as_of: date) -> DataFrame:
    """Compute each ticker's return up to ``as_of`` for every horizon and year to date (``ytd``).

    Each endpoint uses the last positive close on or before it. A horizon requires a close from
    before it starts and one inside it. The return is null if either close is older than
    ``MAX_CLOSE_AGE_DAYS``, because it would then measure a different period.
    """
    start_dates = {
        name: F.add_months(F.lit(as_of), -months)
        for name, months in HORIZON_MONTHS.items()
    }
    start_dates["ytd"] = F.lit(date(as_of.year - 1, 12, 31))

    def build_start_struct(horizon: str) -> Column:
        eligible_date = F.when(F.col("date") <= start_dates[horizon], F.col("date"))
        return F.struct(
            F.lit(horizon).alias("horizon"),
            F.max(eligible_date).alias("start_date"),
            F.max_by("close", eligible_date).alias("start_close"),
            F.datediff(start_dates[horizon], F.max(eligible_date)).alias("start_age"),
        )

    closes = bars.filter((F.col("date") <= as_of) & (F.col("close") > 0))
    endpoints = closes.groupBy("ticker").agg(
        F.array(*map(build_start_struct, start_dates)).alias("openings"),
        F.max("date").alias("end_date"),
        F.max_by("close", "date").alias("end_close"),
    )
    close_age_days = F.greatest("start_age", F.datediff(F.lit(as_of), "end_date"))
    total_return = F.col("end_close") / F.col("start_close") - 1
    return (
        endpoints.select("ticker", F.inline("openings"), "end_date", "end_close")
        .filter("start_date < end_date")
        .withColumn(
            "total_return", F.when(close_age_days <= MAX_CLOSE_AGE_DAYS, total_return)
        )
        .drop("start_age")
    )


def compute_liquidity_metrics(bars: DataFrame, start: date, end: date) -> DataFrame:
    """Compute each ticker's liquidity from ``start`` to ``end``, using bars with a positive close.

    ``price_impact`` is the mean move from open to close per million of traded value (Amihud, 2002)
    and ``range_volatility`` the annualised volatility implied by highs and lows (Parkinson, 1980).
    """
    traded_value = F.when(F.col("volume") >= 0, F.col("close") * F.col("volume"))
    abs_return = F.abs(F.log(safe_divide("close", "open")))
    log_range = F.when(F.col("high") >= F.col("low"), F.log(safe_divide("high", "low")))
    variance = F.avg(log_range * log_range) / (4 * math.log(2))
    return (
        bars.filter(F.col("date").between(start, end) & (F.col("close") > 0))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("trading_days"),
            F.count_if(F.col("volume") == 0).alias("idle_days"),
            F.median(traded_value).alias("median_traded_value"),
            (F.avg(safe_divide(abs_return, traded_value)) * 1e6).alias("price_impact"),
            F.sqrt(variance * TRADING_DAYS_PER_YEAR).alias("range_volatility"),
        )
    )
