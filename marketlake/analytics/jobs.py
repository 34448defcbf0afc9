"""Time series reports over the tables in ``data``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics import (
    bars,
    benchmarks,
    currencies,
    drawdowns,
    events,
    fundamentals,
    membership,
    momentum,
    performance,
    premia,
    risk,
)
from marketlake.defaults import LOOKBACK_DAYS, today
from marketlake.models.registry import ModelResolver
from marketlake.sources.inputs import DataPath


def monthly_bars(spark: SparkSession, data: DataPath) -> DataFrame:
    """Resample daily bars to monthly bars with month-on-month returns."""
    return bars.compute_monthly_returns(ModelResolver(spark, data).bars())


def trailing_returns(
    spark: SparkSession, data: DataPath, as_of: date | None = None
) -> DataFrame:
    """Compute each security's trailing returns (one month to five years) and year-to-date return."""
    return performance.compute_horizon_returns(
        ModelResolver(spark, data).bars(), as_of or today()
    )


def liquidity_profile(
    spark: SparkSession,
    data: DataPath,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Measure each security's recent liquidity from its volumes, highs and lows."""
    as_of = as_of or today()
    models = ModelResolver(spark, data, as_of=as_of, lookback_days=lookback_days)
    return performance.compute_liquidity_metrics(
        models.bars(), models.lookback_start, as_of
    )


def rolling_risk(spark: SparkSession, data: DataPath, length: int = 63) -> DataFrame:
    """Compute each security's rolling return, volatility and Sharpe ratio."""
    return risk.compute_rolling_risk(ModelResolver(spark, data).returns(), length)


def risk_by_year(spark: SparkSession, data: DataPath) -> DataFrame:
    """Compute the snapshot's risk metrics for each security and calendar year."""
    return risk.compute_yearly_risk(ModelResolver(spark, data).prices())


def ewma_volatility(
    spark: SparkSession, data: DataPath, decay: float = 0.94
) -> DataFrame:
    """Compute each security's exponentially weighted moving average (EWMA) volatility."""
    return risk.compute_ewma_volatility(ModelResolver(spark, data).returns(), decay)


def historical_value_at_risk(spark: SparkSession, data: DataPath) -> DataFrame:
    """Measure each security's one-day value at risk and expected shortfall at 95% and 99%."""
    return risk.compute_tail_risk(ModelResolver(spark, data).returns())


def value_at_risk_backtest(
    spark: SparkSession, data: DataPath, confidence: float = 0.99, decay: float = 0.94
) -> DataFrame:
    """Backtest each security's EWMA-based value at risk against the expected breach rate."""
    return risk.compute_var_breaches(
        ModelResolver(spark, data).returns(), confidence, decay
    )


def drawdown_series(spark: SparkSession, data: DataPath) -> DataFrame:
    """Compute the running peak and drawdown for each daily close."""
    return drawdowns.compute_daily_drawdowns(ModelResolver(spark, data).bars())


def drawdown_episodes(
    spark: SparkSession, data: DataPath, min_fall: float = 0.1
) -> DataFrame:
    """List each large drawdown with its peak, trough and recovery."""
    return drawdowns.find_drawdown_episodes(ModelResolver(spark, data).bars(), min_fall)


def beta_to_index(spark: SparkSession, data: DataPath) -> DataFrame:
    """Estimate each member's beta and alpha against its own equal-weighted index."""
    models = ModelResolver(spark, data)
    members = models.inputs.index_members()
    return benchmarks.estimate_market_betas(
        models.returns(), members, models.companies()
    )


def index_lead_lag(spark: SparkSession, data: DataPath, max_days: int = 3) -> DataFrame:
    """Compute lagged correlations between indexes to identify lead-lag relationships."""
    models = ModelResolver(spark, data)
    return benchmarks.compute_lagged_correlations(
        models.returns(), models.inputs.index_members(), max_days
    )


def sector_index_levels(spark: SparkSession, data: DataPath) -> DataFrame:
    """Build an equal-weighted daily performance index for each sector in each currency."""
    models = ModelResolver(spark, data)
    return benchmarks.build_sector_indexes(models.returns(), models.companies())


def fundamental_ratios(spark: SparkSession, data: DataPath) -> DataFrame:
    """Derive margins, returns on capital, leverage and growth per company and fiscal period."""
    return fundamentals.compute_statement_ratios(
        ModelResolver(spark, data).read("fact_annual_financials")
    )


def point_in_time_valuation(spark: SparkSession, data: DataPath) -> DataFrame:
    """Compute the point-in-time P/E ratio for each close, without look-ahead bias."""
    models = ModelResolver(spark, data)
    return fundamentals.compute_point_in_time_pe(
        models.bars(), models.read("bronze_financials")
    )


def momentum_backtest(spark: SparkSession, data: DataPath) -> DataFrame:
    """Rank securities monthly by trailing-year return and report each quintile's return."""
    return momentum.compute_quintile_returns(ModelResolver(spark, data).bars())


def survivorship_free_backtest(spark: SparkSession, data: DataPath) -> DataFrame:
    """Run the momentum backtest on point-in-time index membership, including former members."""
    models = ModelResolver(spark, data)
    return momentum.compute_member_quintile_returns(
        models.bars(), models.read("index_membership")
    )


def factor_premia(spark: SparkSession, data: DataPath) -> DataFrame:
    """Estimate monthly momentum, value and volatility premia, each controlling for the others."""
    models = ModelResolver(spark, data)
    exposures = premia.compute_monthly_exposures(
        models.prices(), models.read("bronze_financials")
    )
    return premia.estimate_monthly_premia(exposures)


def event_study(spark: SparkSession, data: DataPath, days: int = 10) -> DataFrame:
    """Measure abnormal returns around annual reports, index entries and index exits."""
    models = ModelResolver(spark, data)
    company_events = events.extract_company_events(
        models.read("bronze_financials"), models.read("index_membership")
    )
    return events.compute_abnormal_returns(
        company_events, models.returns(), models.companies(), days
    )


def market_breadth(spark: SparkSession, data: DataPath) -> DataFrame:
    """Count each index's daily advancers, decliners, 52-week highs and lows, and members above trend."""
    models = ModelResolver(spark, data)
    return membership.compute_daily_breadth(
        models.bars(), models.read("index_membership")
    )


def market_cap_in_one_currency(spark: SparkSession, data: DataPath) -> DataFrame:
    """Convert market caps and annual financials to US dollars, and add the total market cap."""
    models = ModelResolver(spark, data)
    statements = models.read("fact_annual_financials")
    return currencies.convert_to_usd(
        models.companies(), statements, models.read("fx_rates")
    )
