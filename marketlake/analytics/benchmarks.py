"""Equal-weighted indexes and benchmark-relative metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.defaults import MIN_COMMON_DAYS, TRADING_DAYS_PER_YEAR
from marketlake.functions.returns import RETURN_SCALE, to_fixed_point
from marketlake.session import checkpoint


def build_sector_indexes(returns: DataFrame, companies: DataFrame) -> DataFrame:
    """Build a daily index (base 100) per currency and sector by compounding mean member returns."""
    company_sectors = companies.select("ticker", "currency", "sector").dropna()
    sector_returns = (
        returns.join(company_sectors, "ticker")
        .groupBy("currency", "sector", "date")
        .agg(F.count("*").alias("members"), _mean_return().alias("mean_log_return"))
    )
    cumulative_window = Window.partitionBy("currency", "sector").orderBy("date")
    return sector_returns.withColumn(
        "level", 100 * F.exp(F.sum("mean_log_return").over(cumulative_window))
    )


def estimate_market_betas(
    returns: DataFrame,
    members: DataFrame,
    companies: DataFrame,
    min_observations: int = MIN_COMMON_DAYS,
) -> DataFrame:
    """Regress each member's returns on its index's returns and join the provider-reported beta."""
    member_returns = returns.filter(F.col("date").isNotNull()).join(members, "ticker")
    by_index_date = member_returns.groupBy("market_index", "date")
    index_returns = by_index_date.agg(_mean_return().alias("index"))
    member_return = F.col("log_return")
    index_return = F.col("index")
    index_variance = _variance(index_return)
    covariance = F.covar_pop(member_return, index_return)
    beta = F.try_divide(covariance, index_variance)
    regressions = (
        # The broadcast side has one row per declared index and calendar day.
        member_returns.join(F.broadcast(index_returns), ["market_index", "date"])
        .groupBy("market_index", "ticker")
        .agg(
            F.count("*").alias("observations"),
            beta.alias("beta"),
            (
                (F.avg(member_return) - beta * F.avg(index_return))
                * TRADING_DAYS_PER_YEAR
            ).alias("alpha_annual"),
            F.try_divide(beta * covariance, _variance(member_return)).alias(
                "r_squared"
            ),
        )
        .filter(F.col("observations") >= min_observations)
    )
    provider_betas = companies.select("ticker", F.col("beta").alias("provider_beta"))
    return regressions.join(provider_betas, "ticker", "left").select(
        *regressions.columns, "provider_beta"
    )


def compute_lagged_correlations(
    returns: DataFrame, members: DataFrame, max_days: int = 3
) -> DataFrame:
    """Cross-correlate the returns of each index pair at leads and lags of up to ``max_days`` days.

    The covariance matrix aligns returns by UTC date, which pairs different trading sessions for
    markets in distant time zones. A peak at a non-zero lag shows how much co-movement it misses.
    """
    member_returns = returns.join(members, "ticker")
    index_returns = checkpoint(
        member_returns.groupBy("market_index", "date").agg(_mean_return())
    )
    shifted = (
        index_returns.toDF("index_a", "date", "a")
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(-max_days), F.lit(max_days)))
        )
        .withColumn("date", F.date_add("date", "days_later"))
    )
    a, b = F.col("a"), F.col("b")
    correlation = F.try_divide(F.covar_pop(a, b), F.sqrt(_variance(a) * _variance(b)))
    # Each side has one row per declared index and calendar day.
    return (
        shifted.join(index_returns.toDF("index_b", "date", "b"), "date")
        .filter("index_a < index_b")
        .groupBy("index_a", "index_b", "days_later")
        .agg(F.count("*").alias("common_days"), correlation.alias("correlation"))
    )


def _mean_return() -> Column:
    return F.avg(to_fixed_point("log_return")) / RETURN_SCALE


def _variance(value: Column) -> Column:
    """Return the population variance, or null if all values are equal.

    For constant input, merging partial aggregates can leave floating-point noise instead of zero.
    """
    return F.when(F.min(value) < F.max(value), F.var_pop(value))
