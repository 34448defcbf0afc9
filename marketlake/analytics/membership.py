"""Point-in-time index membership and market breadth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.defaults import TRADING_DAYS_PER_YEAR
from marketlake.models.silver import ticker_window

TREND_WINDOW_DAYS = 200

# A close must exceed its moving average by more than the rounding error of a constant series.
_TREND_TOLERANCE_FACTOR = 1.000000001


def merge_membership_intervals(memberships: DataFrame) -> DataFrame:
    """Merge duplicate, overlapping and adjacent membership intervals.

    Intervals are half-open, ``[joined_on, left_on)``, and null means unbounded. Records are first
    aggregated to a net change per day, so each window partition is bounded by the number of
    calendar days.
    """
    member_keys = ["ticker", "market_index"]
    is_valid = "coalesce(joined_on < left_on, true)"
    bounds = F.expr("stack(2, joined_on, 1, left_on, -1)").alias("day", "change")
    changes = (
        memberships.filter(is_valid)
        .select(*member_keys, bounds)
        .filter("day IS NOT NULL OR change > 0")
    )
    member_window = Window.partitionBy(*member_keys).orderBy(F.asc_nulls_first("day"))
    return (
        changes.groupBy(*member_keys, "day")
        .agg(F.sum("change").alias("change"))
        .withColumn("open", F.sum("change").over(member_window))
        .filter("(open > 0) != (open - change > 0)")
        .withColumn("left_on", F.lead("day").over(member_window))
        .filter("open > 0")
        .select(*member_keys, F.col("day").alias("joined_on"), "left_on")
    )


def join_index_membership(
    df: DataFrame, memberships: DataFrame, date_col: str
) -> DataFrame:
    """Join each row to every ``market_index`` its ticker belonged to as of ``date_col``."""
    in_interval = f"coalesce(joined_on <= {date_col}, true) AND coalesce({date_col} < left_on, true)"
    return (
        df.join(merge_membership_intervals(memberships), "ticker")
        .filter(in_interval)
        .drop("joined_on", "left_on")
    )


def compute_daily_breadth(bars: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count each index's daily advancers, decliners, 52-week highs and lows, and members above trend."""
    close, window = F.col("close"), ticker_window()
    year_window = window.rowsBetween(-TRADING_DAYS_PER_YEAR, -1)
    moving_average = F.avg(close).over(window.rowsBetween(1 - TREND_WINDOW_DAYS, 0))

    def has_prior_closes(min_count: int) -> Column:
        return F.row_number().over(window) > min_count

    flags = {
        "advancers": close > F.lag(close).over(window),
        "decliners": close < F.lag(close).over(window),
        "new_highs": has_prior_closes(TRADING_DAYS_PER_YEAR)
        & (close > F.max(close).over(year_window)),
        "new_lows": has_prior_closes(TRADING_DAYS_PER_YEAR)
        & (close < F.min(close).over(year_window)),
        "above_average": has_prior_closes(TREND_WINDOW_DAYS - 1)
        & (close > _TREND_TOLERANCE_FACTOR * moving_average),
    }
    flagged = bars.filter(close > 0).select("ticker", "date", close).withColumns(flags)
    by_index_date = join_index_membership(flagged, memberships, "date").groupBy(
        "market_index", "date"
    )
    daily_counts = by_index_date.agg(
        F.count("*").alias("members"), *[F.count_if(name).alias(name) for name in flags]
    )
    net_advances = F.sum(F.col("advancers") - F.col("decliners"))
    cumulative_window = Window.partitionBy("market_index").orderBy("date")
    return daily_counts.withColumn(
        "advance_decline_line", net_advances.over(cumulative_window)
    )
