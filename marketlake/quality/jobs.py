"""Data quality checks, ingestion profiles and audits for the tables in ``data``."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.defaults import LOOKBACK_DAYS, today
from marketlake.models.gold import select_representative_covariance_cells
from marketlake.models.registry import ModelResolver
from marketlake.quality import (
    bars,
    integrity,
    profiles,
    responses,
    revisions,
    statements,
)
from marketlake.quality.checks import (
    ROW_COUNT_COLUMN,
    count_failures_by_key,
    run_checks,
    store_report,
)
from marketlake.quality.suites import ALL_CHECKS, MODEL_CHECKS, SOURCE_CHECKS
from marketlake.session import checkpoint, run_concurrently
from marketlake.sources.inputs import DataPath, InputResolver
from marketlake.sources.lakehouse import Lakehouse


def source_quality_report(
    spark: SparkSession, data: DataPath, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the data quality checks on the raw tables and index lists; return one row per check.

    The report and overall status are written to ``quality/``. If ``strict``, a failed check raises.
    """
    lake = Lakehouse(spark, output)
    report = run_checks(
        spark, SOURCE_CHECKS, InputResolver(spark, lake.root, data).read
    )
    return store_report(lake, "sources", report, strict)


def model_quality_report(
    spark: SparkSession,
    data: DataPath,
    output: str | None = None,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    strict: bool = False,
) -> DataFrame:
    """Run the data quality checks on the ten models; return one row per check.

    The report and overall status are written to ``quality/``. If ``strict``, an error-level
    failure raises; warnings never do.
    """
    lake = Lakehouse(spark, output)
    models = ModelResolver(
        spark, lake.root, data, as_of=as_of, lookback_days=lookback_days
    )
    return store_report(
        lake,
        "models",
        run_checks(spark, MODEL_CHECKS, _make_table_reader(models)),
        strict,
    )


def quality_report(
    spark: SparkSession,
    data: DataPath,
    output: str | None = None,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    strict: bool = False,
) -> DataFrame:
    """Run all 60 source and model checks and report a single overall status.

    The report and status are written to ``quality/``. With ``strict``, use this as a quality gate
    between a build and its downstream consumers.
    """
    lake = Lakehouse(spark, output)
    models = ModelResolver(
        spark, lake.root, data, as_of=as_of, lookback_days=lookback_days
    )
    return store_report(
        lake, "all", run_checks(spark, ALL_CHECKS, _make_table_reader(models)), strict
    )


def failing_tickers(spark: SparkSession, data: DataPath) -> DataFrame:
    """Count check failures per ticker in the raw tables and index lists."""
    return count_failures_by_key(
        SOURCE_CHECKS, InputResolver(spark, data).read, "ticker"
    )


def quarantine_bad_bars(
    spark: SparkSession, data: DataPath, output: str | None = None
) -> DataFrame:
    """Validate the current bars and return the invalid ones with their failure reasons.

    Valid bars are written to ``silver.valid_daily_bars``, the rest to ``quarantine.daily_bars``.
    """
    lake = Lakehouse(spark, output)
    current_bars = ModelResolver(spark, lake.root, data).bars()
    checked_bars = checkpoint(bars.with_rule_violations(current_bars))
    is_valid = F.col("reasons").isNull()
    valid_bars = checked_bars.filter(is_valid).drop("reasons")
    _, quarantined_bars = run_concurrently(
        spark,
        lambda: lake.publish("silver", "valid_daily_bars", valid_bars, "date"),
        lambda: lake.publish(
            "quarantine", "daily_bars", checked_bars.filter(~is_valid)
        ),
    )
    return quarantined_bars


def grain_violations(spark: SparkSession, data: DataPath) -> DataFrame:
    """Report, per ticker, duplicate keys that violate a table's expected grain."""
    inputs = InputResolver(spark, data)
    return integrity.find_grain_violations(
        inputs.read("raw_daily_prices"),
        inputs.read("raw_financials"),
        inputs.index_entries(),
    )


def orphan_tickers(spark: SparkSession, data: DataPath) -> DataFrame:
    """List tickers found in some but not all of: index lists, profiles, prices and statements."""
    inputs = InputResolver(spark, data)
    raw_tables = map(
        inputs.read, ("raw_company_info", "raw_daily_prices", "raw_financials")
    )
    return integrity.find_unmatched_tickers(inputs.index_entries(), *raw_tables)


def fetch_outcomes(spark: SparkSession, data: DataPath) -> DataFrame:
    """Count successful, empty and failed fetches per universe ticker and feed."""
    inputs = InputResolver(spark, data)
    fetches = {
        feed: inputs.responses(name) for feed, name in responses.FEED_INPUTS.items()
    }
    return responses.count_outcomes_by_ticker(fetches, inputs.universe())


def payload_key_drift(spark: SparkSession, data: DataPath) -> DataFrame:
    """Summarise the keys in company profile responses to detect schema drift and parse failures."""
    return responses.profile_payload_keys(
        InputResolver(spark, data).responses("info_payloads")
    )


def price_ingest_profile(spark: SparkSession, data: DataPath) -> DataFrame:
    """Profile the raw prices: row count, bar count and date range, per ticker and overall."""
    return profiles.profile_prices(InputResolver(spark, data).read("raw_daily_prices"))


def financials_ingest_profile(spark: SparkSession, data: DataPath) -> DataFrame:
    """Profile the raw statements: rows, tickers, statement types, metrics and periods."""
    return profiles.profile_financials(
        InputResolver(spark, data).read("raw_financials")
    )


def company_info_coverage(spark: SparkSession, data: DataPath) -> DataFrame:
    """Report how many ingested companies have each key valuation field populated."""
    return profiles.compute_field_coverage(
        InputResolver(spark, data).read("raw_company_info")
    )


def metric_coverage_by_market(spark: SparkSession, data: DataPath) -> DataFrame:
    """Compute the coverage of each statement metric across the members of each index."""
    inputs = InputResolver(spark, data)
    return profiles.compute_metric_coverage(
        inputs.read("raw_financials"), inputs.index_members()
    )


def approx_distinct_profile(spark: SparkSession, data: DataPath) -> DataFrame:
    """Estimate distinct ticker and bar counts per ingestion month and overall."""
    return profiles.estimate_monthly_loads(
        InputResolver(spark, data).read("raw_daily_prices")
    )


def price_revisions(spark: SparkSession, data: DataPath) -> DataFrame:
    """List the bars whose close differs between their first and latest ingested versions."""
    return revisions.find_revised_closes(
        InputResolver(spark, data).read("raw_daily_prices")
    )


def corporate_action_events(spark: SparkSession, data: DataPath) -> DataFrame:
    """Detect splits and dividends from ingestion runs that reloaded rescaled price history."""
    return revisions.find_price_adjustments(
        InputResolver(spark, data).read("raw_daily_prices")
    )


def financial_restatements(spark: SparkSession, data: DataPath) -> DataFrame:
    """List restated metrics and flag those whose value in the wide statements is outdated."""
    return revisions.find_restatements(
        InputResolver(spark, data).read("raw_financials")
    )


def statement_inconsistencies(
    spark: SparkSession, data: DataPath, tolerance: float = 0.01
) -> DataFrame:
    """Find annual statements that fail the accounting consistency checks."""
    annual_financials = ModelResolver(spark, data).read("fact_annual_financials")
    return statements.find_inconsistencies(annual_financials, tolerance)


def price_gaps(spark: SparkSession, data: DataPath) -> DataFrame:
    """Find ranges of missing trading days within each ticker's price history."""
    return bars.find_calendar_gaps(InputResolver(spark, data).read("raw_daily_prices"))


def stale_securities(
    spark: SparkSession, data: DataPath, as_of: date | None = None
) -> DataFrame:
    """Flag securities with no close for over a week, or an unchanged close for ten bars."""
    return bars.find_stale_tickers(ModelResolver(spark, data).bars(), as_of or today())


def return_outliers(spark: SparkSession, data: DataPath) -> DataFrame:
    """Flag outliers in each ticker's daily returns, such as those caused by unit errors."""
    return bars.find_return_outliers(ModelResolver(spark, data).returns())


def _make_table_reader(models: ModelResolver) -> Callable[[str], DataFrame]:
    """Return a table reader that computes only what the checks need for unmaterialised tables."""
    models.keep_prices("ticker", "date", "close", "log_return")

    def read_table(name: str) -> DataFrame:
        if name == "fact_return_covariance" and not models.is_stored(name):
            return select_representative_covariance_cells(
                models.recent_returns(), ROW_COUNT_COLUMN
            )
        return models.prices() if name == "silver_daily_prices" else models.read(name)

    return read_table
