"""Resampling of daily OHLCV bars to longer periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import month_index
from marketlake.functions.numbers import whole_sum


def resample_bars(bars: DataFrame, period: Column | str) -> DataFrame:
    """Aggregate daily bars with a positive close into one bar per ticker and period."""
    return (
        bars.filter("close > 0")
        .groupBy("ticker", period)
        .agg(
            F.min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            whole_sum("volume").alias("volume"),
            F.count("*").alias("trading_days"),
        )
    )


def compute_monthly_returns(bars: DataFrame) -> DataFrame:
    """Build monthly bars with month-on-month returns (null if the previous month has no bar)."""
    # Repartition by ticker so the monthly aggregation and the window share one shuffle.
    monthly_bars = resample_bars(
        bars.repartition("ticker"), F.trunc("date", "month").alias("month")
    )
    return monthly_bars.withColumn(
        "monthly_return", F.col("close") / lag_close_by_months(1) - 1
    )


def lag_close_by_months(months: int) -> Column:
    """Return the ticker's close exactly ``months`` calendar months earlier. Expects monthly bars."""
    month_window = Window.partitionBy("ticker").orderBy(month_index("month"))
    return F.max("close").over(month_window.rangeBetween(-months, -months))
