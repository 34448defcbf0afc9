"""Event studies of abnormal returns around annual reports and index membership changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.analytics.membership import merge_membership_intervals
from marketlake.functions.dates import utc_date
from marketlake.models.silver import ticker_window
from marketlake.operators.frames import join_null_safe
from marketlake.session import checkpoint

# Events with no return within this many calendar days are treated as untraded and excluded.
MAX_EVENT_LAG_DAYS = 7


def extract_company_events(financials: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return distinct report and index change events as ``(ticker, event_kind, event_date)``."""
    publication_date = utc_date(F.min("ingested_at")).alias("event_date")
    reports = financials.groupBy("ticker", "period_end").agg(publication_date)
    entry_exit_expr = F.expr(
        "stack(2, 'index_entry', joined_on, 'index_exit', left_on)"
    )
    intervals = merge_membership_intervals(memberships)
    index_changes = intervals.select(
        "ticker", entry_exit_expr.alias("event_kind", "event_date")
    )
    events = index_changes.union(
        reports.select("ticker", F.lit("annual_report"), "event_date")
    )
    return events.dropna().distinct()


def compute_abnormal_returns(
    events: DataFrame, returns: DataFrame, companies: DataFrame, days: int = 10
) -> DataFrame:
    """Compute mean and cumulative abnormal returns per event kind and trading-day offset.

    The benchmark is the mean return of securities in the same currency. Day 0 is the ticker's
    first return on or after the event, and gaps in trading are not counted.
    """
    numbered = returns.withColumn("place", F.row_number().over(ticker_window()))
    numbered = checkpoint(
        numbered.join(companies.select("ticker", "currency").dropna(), "ticker")
    )
    market_returns = numbered.groupBy("currency", "date").agg(
        F.avg("log_return").alias("market")
    )

    def explode_range(first: int, last: int) -> Column:
        return F.explode(F.sequence(F.lit(first), F.lit(last)))

    event_lags = events.withColumn("wait", explode_range(0, MAX_EVENT_LAG_DAYS))
    candidate_dates = event_lags.withColumn("date", F.date_add("event_date", "wait"))
    by_event = candidate_dates.join(numbered, ["ticker", "date"]).groupBy(
        *events.columns
    )
    event_offsets = by_event.agg(F.min("place").alias("start")).withColumn(
        "event_day", explode_range(-days, days)
    )
    event_positions = event_offsets.withColumn(
        "place", F.col("start") + F.col("event_day")
    )
    event_returns = event_positions.join(numbered, ["ticker", "place"])
    mean_abnormal_return = F.avg(F.col("log_return") - F.col("market")).alias(
        "mean_abnormal_return"
    )
    cumulative_window = Window.partitionBy("event_kind").orderBy("event_day")
    return (
        join_null_safe(event_returns, market_returns, ["currency", "date"])
        .groupBy("event_kind", "event_day")
        .agg(F.count("*").alias("events"), mean_abnormal_return)
        .withColumn(
            "cumulative_abnormal_return",
            F.sum("mean_abnormal_return").over(cumulative_window),
        )
    )
