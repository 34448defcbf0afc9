"""Financial ratios and point-in-time valuations from annual statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import utc_date
from marketlake.functions.numbers import is_finite, safe_divide

# Each ratio's numerator and denominator.
RATIOS = {
    "gross_margin": ("gross_profit", "revenue"),
    "operating_margin": ("operating_income", "revenue"),
    "net_margin": ("net_income", "revenue"),
    "fcf_margin": ("free_cash_flow", "revenue"),
    "return_on_equity": ("net_income", "book_equity"),
    "return_on_assets": ("net_income", "total_assets"),
    "current_ratio": ("current_assets", "current_liabilities"),
    "net_debt_to_ebitda": ("net_debt", "ebitda"),
}
GROWTH_RATES = {"revenue_growth": "revenue", "earnings_growth": "net_income"}

# Minimum and maximum days between two period ends that count as consecutive fiscal years.
_YOY_GAP_DAYS = (350, 380)


def compute_statement_ratios(statements: DataFrame) -> DataFrame:
    """Compute margin, return, leverage and growth ratios per fiscal period.

    A ratio is null unless its denominator is positive.
    """
    period_window = Window.partitionBy("ticker").orderBy("period_end")
    is_consecutive = F.datediff(
        "period_end", F.lag("period_end").over(period_window)
    ).between(*_YOY_GAP_DAYS)
    with_prior_year = statements.withColumns(
        {
            f"last_{metric}": F.when(is_consecutive, F.lag(metric).over(period_window))
            for metric in GROWTH_RATES.values()
        }
    )
    return with_prior_year.select(
        "ticker",
        "period_end",
        *[safe_divide(*operands).alias(name) for name, operands in RATIOS.items()],
        *[
            (safe_divide(metric, f"last_{metric}") - 1).alias(name)
            for name, metric in GROWTH_RATES.items()
        ],
    )


def compute_point_in_time_pe(bars: DataFrame, financials: DataFrame) -> DataFrame:
    """Compute the P/E ratio for each positive close using the diluted EPS known before that date.

    Uses the latest version of the latest fiscal period ingested by then. The as-of join unions bars
    and EPS updates into one timeline per ticker, which avoids joining each bar to every update.
    """
    is_diluted_eps = (F.col("statement_type") == "income_statement") & (
        F.col("metric_name") == "Diluted EPS"
    )
    # Deduplicate to one row per ticker and day, however often a value is redelivered.
    eps_updates = (
        financials.filter(is_diluted_eps & is_finite("value"))
        .groupBy("ticker", F.date_add(utc_date("ingested_at"), 1).alias("date"))
        .agg(F.max(F.struct("period_end", "ingested_at", "value")).alias("report"))
    )
    closes = bars.filter("close > 0").select("ticker", "date", "close")
    as_of_window = (
        Window.partitionBy("ticker")
        .orderBy("date", F.asc_nulls_first("close"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    timeline = closes.unionByName(eps_updates, allowMissingColumns=True)
    return (
        timeline.withColumn("known", F.max("report").over(as_of_window))
        .dropna(subset="close")
        .select(
            *closes.columns,
            "known.period_end",
            F.col("known.value").alias("eps_diluted"),
            safe_divide("close", "known.value").alias("pe_ratio"),
        )
    )
