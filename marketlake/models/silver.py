"""Silver layer: cleaned tables with one row per bar, company or reporting period."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from marketlake.functions.numbers import finite, without_nan
from marketlake.functions.returns import log_return, simple_return
from marketlake.operators.frames import get_latest_records, latest_rows
from marketlake.sources.schemas import BAR_KEY, PRICE_COLUMNS

# Maps the provider's metric names to output columns, by statement type.
METRICS = {
    "income_statement": {
        "Total Revenue": "revenue",
        "Gross Profit": "gross_profit",
        "Operating Income": "operating_income",
        "EBIT": "ebit",
        "EBITDA": "ebitda",
        "Net Income": "net_income",
        "Basic EPS": "eps_basic",
        "Diluted EPS": "eps_diluted",
    },
    "balance_sheet": {
        "Total Assets": "total_assets",
        "Stockholders Equity": "equity",
        "Total Debt": "total_debt",
        "Cash And Cash Equivalents": "cash",
        "Current Assets": "current_assets",
        "Current Liabilities": "current_liabilities",
    },
    "cash_flow": {
        "Operating Cash Flow": "operating_cash_flow",
        "Capital Expenditure": "capex",
        "Free Cash Flow": "free_cash_flow",
    },
}
METRIC_COLUMNS = [column for mapping in METRICS.values() for column in mapping.values()]


def ticker_window() -> WindowSpec:
    """Return a per-ticker window ordered by date, bounded to one row per day once deduplicated."""
    return Window.partitionBy("ticker").orderBy("date")


def cumulative_ticker_window() -> WindowSpec:
    return ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def get_latest_bars(raw_bars: DataFrame) -> DataFrame:
    """Keep the latest record per bar, normalize column names and null out non-finite prices."""
    columns = [
        (finite(name) if name in PRICE_COLUMNS else F.col(name)).alias(name.rstrip("_"))
        for name in raw_bars.columns
    ]
    return get_latest_records(raw_bars, BAR_KEY).select(*columns)


def with_returns(bars: DataFrame) -> DataFrame:
    """Add the previous row's close (even if null) and the simple and log returns based on it."""
    return bars.withColumn(
        "prev_close", F.lag("close").over(ticker_window())
    ).withColumns(
        {
            "daily_return": simple_return("close", "prev_close"),
            "log_return": log_return("close", "prev_close"),
        }
    )


def build_daily_prices(raw_bars: DataFrame) -> DataFrame:
    """Deduplicate the bars and add their returns."""
    prices = with_returns(get_latest_bars(raw_bars))
    audit_cols = ("ingested_at", "source")
    return prices.select(*sorted(prices.columns, key=lambda name: name in audit_cols))


def compute_returns_since(raw_bars: DataFrame, start: date) -> DataFrame:
    """Compute closes and returns from ``start`` onward without shuffling the full history.

    Results match ``build_daily_prices``. The first return needs the previous close, however old,
    so all of a ticker's earlier records are treated as versions of one bar. Partial aggregation
    reduces them to a single row per input task.
    """
    day_before_start = start - timedelta(days=1)
    # Use a numeric sort key rather than a struct so Spark can use hash aggregation.
    sort_key = F.unix_date("date_").cast("decimal(10,0)") * 2**62 + F.unix_micros(
        "ingested_at"
    )
    closes = (
        raw_bars.withColumn("order", sort_key)
        .groupBy("ticker", F.greatest("date_", F.lit(day_before_start)).alias("date"))
        .agg(finite(F.max_by("close_", "order")).alias("close"))
    )
    return with_returns(closes).filter(F.col("date") >= start)


def company_info(companies: DataFrame) -> DataFrame:
    """Drop profiles with a null ticker. Failed fetches are retained with their null values."""
    return companies.dropna(subset="ticker")


def build_financials(raw_metrics: DataFrame) -> DataFrame:
    """Pivot to one row per ticker and period, taking the maximum value of each metric."""
    return combine_periods(widen_metrics(raw_metrics))


def widen_metrics(raw_metrics: DataFrame) -> DataFrame:
    """Convert each long-format row to a wide row with at most one metric column populated."""
    statement = F.col("statement_type")
    metric = F.col("metric_name")
    value = without_nan("value")
    metric_cols = [
        F.when((metric == name) & (statement == statement_type), value).alias(column)
        for statement_type, mapping in METRICS.items()
        for name, column in mapping.items()
    ]
    return raw_metrics.select(
        "ticker", "period_end", *metric_cols, "ingested_at", "source"
    )


def combine_periods(wide: DataFrame) -> DataFrame:
    """Aggregate wide rows by ticker and period. Duplicates and row order do not affect the result.

    Taking the maximum of a string column forces a sort, so rows are pre-aggregated per source.
    """
    max_exprs = [F.max(name).alias(name) for name in (*METRIC_COLUMNS, "ingested_at")]
    by_source = (
        wide.groupBy("ticker", "period_end", "source")
        .agg(*max_exprs)
        .repartition("ticker")
    )
    by_period = by_source.groupBy("ticker", "period_end").agg(
        *max_exprs, F.max("source").alias("source")
    )
    return by_period.select(
        "ticker",
        "period_end",
        F.year("period_end").alias("fiscal_year"),
        *METRIC_COLUMNS,
        (F.col("total_debt") - F.col("cash")).alias("net_debt"),
        "ingested_at",
        "source",
    )


def get_latest_statements(statements: DataFrame) -> DataFrame:
    """Return each ticker's latest wide-format statement, even if its metrics are null."""
    return latest_rows(statements, ["ticker"], ["period_end"])
