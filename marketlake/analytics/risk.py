"""Per-security risk metrics over rolling windows, calendar years and the full history."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.defaults import TRADING_DAYS_PER_YEAR
from marketlake.functions.returns import (
    RETURN_SCALE,
    RISK_COLUMNS,
    drawdown,
    to_fixed_point,
    return_aggregates,
    risk_metrics,
)
from marketlake.models.silver import cumulative_ticker_window, ticker_window

# Weights can grow to e**500, which is safely below the maximum double value.
_MAX_LOG_WEIGHT = 500

# The 95th percentile of the chi-squared distribution with one degree of freedom.
_CHI2_CRITICAL_VALUE = 3.841


def compute_rolling_risk(returns: DataFrame, window_size: int = 63) -> DataFrame:
    """Compute rolling annualised return, volatility and Sharpe ratio over ``window_size`` returns.

    Rolling sums are differences of cumulative sums, so the cost does not grow with the window size.
    The sums use fixed-point integers, so an outlier leaves no rounding error in later windows.
    """
    scaled_return = to_fixed_point("log_return").try_cast("long")
    terms = {
        "return_sum": scaled_return,
        "square_sum": (scaled_return * scaled_return).cast("decimal(19,0)"),
    }
    cumulative_sums = returns.withColumns(
        {
            "place": F.row_number().over(ticker_window()),
            **{
                name: F.sum(term).over(cumulative_ticker_window())
                for name, term in terms.items()
            },
        }
    )
    rolling_sums = cumulative_sums.withColumns(
        {
            name: (
                F.col(name) - F.lag(name, window_size, 0).over(ticker_window())
            ).cast("double")
            for name in terms
        }
    )
    return (
        rolling_sums.filter(F.col("place") >= window_size)
        .withColumn("trading_days", F.lit(window_size).cast("long"))
        .withColumns(risk_metrics())
        .select("ticker", "date", *RISK_COLUMNS)
    )


def compute_yearly_risk(prices: DataFrame) -> DataFrame:
    """Compute risk metrics per ticker and calendar year, resetting the drawdown peak each year."""
    ytd_window = (
        Window.partitionBy("ticker", "year")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    yearly_stats = (
        prices.withColumn("year", F.year("date"))
        .withColumn("peak", F.max("close").over(ytd_window))
        .groupBy("ticker", "year")
        .agg(
            *return_aggregates(), F.min(drawdown("close", "peak")).alias("max_drawdown")
        )
    )
    return (
        yearly_stats.filter("trading_days > 0")
        .withColumns(risk_metrics())
        .select("ticker", "year", "trading_days", *RISK_COLUMNS, "max_drawdown")
    )


def compute_ewma_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute annualised volatility from ``variance = decay * variance + (1 - decay) * return**2``.

    The recursion unrolls to a cumulative sum with growing weights, computed by a window function.
    Weights reset per block to avoid overflow. Each block carries over the previous block's final
    value; older blocks have decayed by a factor of e**500 and are ignored.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    block_length = math.ceil(_MAX_LOG_WEIGHT / -math.log(decay))
    index = F.col("index")
    step = F.col("step")
    block_variance = F.col("own_block")
    numbered = returns.withColumn(
        "index", F.row_number().over(ticker_window()) - 1
    ).withColumns(
        {"block": F.floor(index / block_length), "step": index % block_length}
    )
    block_window = (
        Window.partitionBy("ticker", "block")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_window = (
        Window.partitionBy("ticker")
        .orderBy("block", "date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weight = F.when(index == 0, 1.0).otherwise(1 - decay)
    decay_factor = F.pow(F.lit(decay), step)
    term = weight * F.col("log_return") * F.col("log_return") / decay_factor
    blocks = numbered.withColumn(
        "own_block", decay_factor * F.sum(term).over(block_window)
    )
    prev_block_variance = F.last(
        F.when(step == block_length - 1, block_variance), ignorenulls=True
    ).over(preceding_window)
    variance = block_variance + decay * decay_factor * F.coalesce(
        prev_block_variance, F.lit(0.0)
    )
    volatility = F.sqrt(variance * TRADING_DAYS_PER_YEAR).alias("ewma_volatility")
    return blocks.select("ticker", "date", "log_return", volatility)


def compute_tail_risk(
    returns: DataFrame,
    confidence_pcts: Sequence[int] = (95, 99),
    min_observations: int = 100,
) -> DataFrame:
    """Compute each ticker's one-day historical value at risk and expected shortfall."""
    rank_window = Window.partitionBy("ticker").orderBy("log_return")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = returns.withColumns(
        {
            "place": F.row_number().over(rank_window),
            "observations": F.count("*").over(unbounded_window),
        }
    )
    with_confidence = ranked.filter(
        F.col("observations") >= min_observations
    ).withColumn("confidence_pct", F.explode(F.lit(list(confidence_pcts))))
    tail_returns = with_confidence.filter(
        "100 * (place - 1) < observations * (100 - confidence_pct)"
    )
    loss = 0.0 - to_fixed_point("log_return")
    return tail_returns.groupBy("ticker", "confidence_pct", "observations").agg(
        F.count("*").alias("tail_days"),
        (F.min(loss) / RETURN_SCALE).alias("value_at_risk"),
        (F.avg(loss) / RETURN_SCALE).alias("expected_shortfall"),
    )


def compute_var_breaches(
    returns: DataFrame,
    confidence: float = 0.99,
    decay: float = 0.94,
    warm_up: int = 30,
    min_observations: int = 100,
) -> DataFrame:
    """Count the days each ticker's loss exceeded the previous day's value at risk (VaR) estimate.

    VaR assumes normal returns with volatility from ``compute_ewma_volatility``, and is tested after
    the first ``warm_up`` returns. The model is ``rejected`` if Kupiec's test (1995) finds too many
    or too few breaches for the ``confidence`` level.
    """
    scale = NormalDist().inv_cdf(1 - confidence) / math.sqrt(TRADING_DAYS_PER_YEAR)
    var_threshold = scale * F.lag("ewma_volatility").over(ticker_window())
    flagged = compute_ewma_volatility(returns, decay).withColumns(
        {
            "breached": F.col("log_return") < var_threshold,
            "place": F.row_number().over(ticker_window()),
        }
    )
    breach_counts = (
        flagged.filter(F.col("place") > warm_up)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("observations"), F.count_if("breached").alias("breaches")
        )
        .filter(F.col("observations") >= min_observations)
    )
    breach_rate = F.col("breaches") / F.col("observations")
    kl_divergence = sum(
        F.coalesce(observed * F.log(observed / expected), F.lit(0.0))
        for observed, expected in (
            (breach_rate, 1 - confidence),
            (1 - breach_rate, confidence),
        )
    )
    statistic = 2 * F.col("observations") * kl_divergence
    return breach_counts.withColumns(
        {
            "breach_rate": breach_rate,
            "likelihood_ratio": statistic,
            "rejected": statistic > _CHI2_CRITICAL_VALUE,
        }
    )
