"""Drawdowns of closing prices from their running peak."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.returns import drawdown
from marketlake.models.silver import cumulative_ticker_window, ticker_window


def compute_daily_drawdowns(bars: DataFrame) -> DataFrame:
    """Return each close with its running peak, the date that peak was first set, and the drawdown.

    Rows without a positive running peak are dropped.
    """
    preceding_window = ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    closes = bars.dropna(subset="close").withColumn(
        "earlier_peak", F.max("close").over(preceding_window)
    )
    is_new_peak = F.col("earlier_peak").isNull() | (
        F.col("close") > F.col("earlier_peak")
    )
    peaks = closes.select(
        "ticker",
        "date",
        "close",
        F.greatest("close", "earlier_peak").alias("running_peak"),
        F.max(F.when(is_new_peak, F.col("date")))
        .over(cumulative_ticker_window())
        .alias("peak_date"),
    )
    return peaks.filter("running_peak > 0").withColumn(
        "drawdown", drawdown("close", "running_peak")
    )


def find_drawdown_episodes(bars: DataFrame, min_depth: float = 0.1) -> DataFrame:
    """Find runs of positive closes below a prior peak with a drawdown of at least ``min_depth``.

    ``recovery_date`` is the first date the close regains the peak, or null if it has not yet.
    """
    closes = bars.filter("close > 0").withColumns(
        {
            "peak_close": F.max("close").over(cumulative_ticker_window()),
            "next_date": F.lead("date").over(ticker_window()),
        }
    )
    in_drawdown = F.col("close") < F.col("peak_close")
    last_peak_date = F.max(F.when(~in_drawdown, F.col("date"))).over(
        cumulative_ticker_window()
    )
    episode_window = Window.partitionBy("ticker", "peak_date")
    episode_bars = (
        closes.withColumn("peak_date", last_peak_date)
        .filter(in_drawdown)
        .withColumn("lowest", F.min("close").over(episode_window))
        .withColumn("depth", drawdown("lowest", "peak_close"))
        .filter(F.col("depth") <= -min_depth)
    )
    return episode_bars.groupBy("ticker", "peak_date").agg(
        F.max("peak_close").alias("peak_close"),
        F.min(F.when(F.col("close") == F.col("lowest"), F.col("date"))).alias(
            "trough_date"
        ),
        F.min("close").alias("trough_close"),
        F.min("depth").alias("depth"),
        F.max_by("next_date", "date").alias("recovery_date"),
        F.count("*").alias("bars_under_water"),
    )
