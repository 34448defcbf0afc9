"""Lifetime risk metrics, updated incrementally for new, late and corrected bars.

A ticker's history is stored as one summary per calendar year. A delivery triggers recomputation
of its own year only, and the ticker's few yearly summaries are then merged into its metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.returns import drawdown, log_return, to_fixed_point
from marketlake.models.gold import history_aggregates, summarize_risk
from marketlake.models.silver import get_latest_bars
from marketlake.session import checkpoint
from marketlake.sources.lakehouse import Lakehouse
from marketlake.sources.merge import replace_keys, get_existing_rows, upsert
from marketlake.streaming.prices import append_and_get_affected_spans

_YEAR_KEY = ["ticker", "year_start"]


def update_risk(lake: Lakehouse, deliveries: DataFrame) -> None:
    """Refresh risk metrics for the batch's tickers, deleting any ticker left without returns."""
    closes = get_latest_bars(
        deliveries.select("ticker", "date_", "close_", "ingested_at")
    )
    closes = closes.withColumn("year_start", F.trunc("date", "year"))
    _, affected_closes = append_and_get_affected_spans(
        lake, "risk_inputs", closes, "year_start"
    )
    updated_summaries = checkpoint(summarise_years(affected_closes))
    state_table = lake.table("state", "risk_years").create(
        updated_summaries.schema, "ticker"
    )
    upsert(state_table, updated_summaries, _YEAR_KEY)
    metrics = combine_yearly_summaries(
        get_existing_rows(state_table, updated_summaries, ["ticker"])
    )
    table = lake.table("live", "risk_metrics").create(metrics.schema, "ticker")
    replace_keys(table, updated_summaries, ["ticker"], metrics)


def summarise_years(closes: DataFrame) -> DataFrame:
    """Compute partial risk aggregates per ticker and year, independently of earlier years."""
    date_window = Window.partitionBy(*_YEAR_KEY).orderBy("date")
    close = F.col("close")
    bars = closes.withColumns(
        {
            "prev_close": F.lag(close).over(date_window),
            "peak": F.max(close).over(
                date_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    ).withColumn("log_return", log_return(close, "prev_close"))
    return bars.groupBy(*_YEAR_KEY).agg(
        *history_aggregates(),
        F.min("date").alias("first_date"),
        F.min_by(close, "date").alias("first_close"),
        F.max_by(close, "date").alias("last_close"),
        F.max(close).alias("highest"),
        F.min(F.when(close > 0, close)).alias("lowest_positive"),
        F.min(F.when(close > 0, drawdown(close, "peak"))).alias("worst_fall"),
        # A higher peak in an earlier year deepens the drawdown for a positive close but reduces it
        # for a negative one, so the few non-positive closes are stored individually.
        F.collect_list(F.when(close <= 0, F.struct(close, "peak"))).alias(
            "non_positive"
        ),
    )


def combine_yearly_summaries(yearly_summaries: DataFrame) -> DataFrame:
    """Merge the output of ``summarise_years`` into lifetime risk metrics per ticker."""
    year_window = Window.partitionBy("ticker").orderBy("year_start")
    enriched_summaries = yearly_summaries.withColumns(
        {
            "prev_close": F.lag("last_close").over(year_window),
            "old_peak": F.max("highest").over(
                year_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    ).withColumn("opening", to_fixed_point(log_return("first_close", "prev_close")))

    opening_return = F.col("opening")
    zero = F.lit(0.0)
    opening_date = F.when(opening_return.isNotNull(), F.col("first_date"))
    non_positive_close_drawdowns = F.transform(
        "non_positive",
        lambda bar: drawdown(bar["close"], F.greatest(bar["peak"], "old_peak")),
    )
    max_drawdown = F.least(
        "worst_fall",
        drawdown("lowest_positive", "old_peak"),
        F.array_min(non_positive_close_drawdowns),
    )
    opening_terms = {
        "return_sum": opening_return,
        "square_sum": opening_return * opening_return,
    }
    sum_exprs = [
        F.sum(F.nvl(name, zero) + F.nvl(term, zero)).alias(name)
        for name, term in opening_terms.items()
    ]
    return summarize_risk(
        enriched_summaries.groupBy("ticker").agg(
            (F.sum("trading_days") + F.count(opening_return)).alias("trading_days"),
            *sum_exprs,
            F.min(F.least("date_from", opening_date)).alias("date_from"),
            F.max(F.greatest("date_to", opening_date)).alias("date_to"),
            F.min(max_drawdown).alias("max_drawdown"),
        )
    )
