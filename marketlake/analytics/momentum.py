"""Monthly momentum backtests that rank securities by trailing-year return."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.analytics.bars import lag_close_by_months
from marketlake.analytics.membership import join_index_membership
from marketlake.operators.ordering import clip_around_medians, with_position
from marketlake.session import checkpoint


def compute_monthly_signals(bars: DataFrame) -> DataFrame:
    """Compute each ticker's ``signal`` and return for the ``month`` after each monthly close.

    The signal is 12-1 momentum: growth over the past year excluding the latest month, which tends
    to show short-term reversal. Either value is null if a required close is missing.
    """
    # Repartition by ticker so the monthly aggregation and the window share one shuffle.
    daily_bars = bars.filter("close > 0").repartition("ticker")
    by_ticker_month = daily_bars.groupBy(
        "ticker", F.trunc("date", "month").alias("month")
    )
    closes = by_ticker_month.agg(F.max_by("close", "date").alias("close")).withColumns(
        {
            "signal": lag_close_by_months(1) / lag_close_by_months(12),
            "monthly_return": lag_close_by_months(-1) / F.col("close") - 1,
        }
    )
    return closes.withColumn("month", F.add_months("month", 1)).drop("close")


def compute_quintile_returns(bars: DataFrame) -> DataFrame:
    """Compute monthly returns per momentum quintile, where quintile 1 has the weakest signal."""
    return _aggregate_by_quintile(compute_monthly_signals(bars).dropna(), ["month"])


def compute_member_quintile_returns(
    bars: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Compute momentum quintile returns per index, using membership on the first day of the month.

    A member with no close in the month counts as ``unpriced`` with a return of 0. Excluding it
    would introduce look-ahead bias.
    """
    monthly_signals = checkpoint(compute_monthly_signals(bars))
    # Safe to broadcast: at most one row per calendar month.
    traded_months = F.broadcast(
        monthly_signals.select(F.add_months("month", -1).alias("month")).distinct()
    )
    signals = monthly_signals.dropna(subset="signal").join(traded_months, "month")
    members = join_index_membership(signals, memberships, "month")
    holdings = members.withColumn("unpriced", F.isnull("monthly_return")).fillna(
        0, "monthly_return"
    )
    return _aggregate_by_quintile(
        holdings, ["market_index", "month"], F.count_if("unpriced").alias("unpriced")
    )


def _aggregate_by_quintile(
    signals: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    ranked = with_position(signals, group_cols, ["signal", "ticker"]).withColumns(
        {
            "quintile": F.expr("CAST(1 + 5 * position DIV group_size AS INT)"),
            "middle": F.col("monthly_return"),
        }
    )
    return (
        clip_around_medians(ranked, [*group_cols, "quintile"], ["middle"])
        .groupBy(*group_cols, "quintile")
        .agg(
            F.count("*").alias("members"),
            *extra_aggs,
            F.avg("monthly_return").alias("mean_return"),
            F.median("middle").alias("median_return"),
        )
    )
