"""Momentum, value and volatility factor premia from monthly Fama-MacBeth regressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.analytics.fundamentals import compute_point_in_time_pe
from marketlake.analytics.momentum import compute_monthly_signals
from marketlake.analytics.risk import compute_rolling_risk
from marketlake.operators.ordering import with_mean_positions
from marketlake.session import checkpoint

EXPOSURES = ("momentum", "value", "volatility")

# A determinant below this fraction of its upper bound is treated as rounding error.
_SINGULARITY_TOLERANCE = 1e-13
_MIN_SPREAD = 1e-9


def compute_monthly_exposures(prices: DataFrame, financials: DataFrame) -> DataFrame:
    """Join each ticker's monthly return to its three factor exposures known before that month."""
    prices = checkpoint(prices.select("ticker", "date", "close", "log_return"))

    def lag_month_end_value(daily_df: DataFrame, value: Column, name: str) -> DataFrame:
        next_month = F.add_months(F.trunc("date", "month"), 1).alias("month")
        return daily_df.groupBy("ticker", next_month).agg(
            F.max_by(value, "date").alias(name)
        )

    valuations = compute_point_in_time_pe(prices, financials)
    rolling_risk = compute_rolling_risk(prices.dropna(subset="log_return"))
    join_keys = ["ticker", "month"]
    cumulative_window = Window.partitionBy("ticker").orderBy("month")
    return (
        compute_monthly_signals(prices)
        .withColumnRenamed("signal", "momentum")
        .join(
            lag_month_end_value(
                valuations, F.col("eps_diluted") / F.col("close"), "value"
            ),
            join_keys,
        )
        .join(
            lag_month_end_value(
                rolling_risk, F.col("annualised_volatility"), "volatility"
            ),
            join_keys,
            "full",
        )
        .withColumn(
            "volatility", F.last("volatility", ignorenulls=True).over(cumulative_window)
        )
        .dropna()
    )


def estimate_monthly_premia(exposures: DataFrame) -> DataFrame:
    """Estimate each factor's monthly OLS coefficient, with its time-series mean and t-statistic.

    Exposures are rank-normalised to lie between -0.5 and 0.5. The scores have zero mean, so the
    ``market`` intercept is the mean return and the slopes follow from three normal equations.
    """
    ranked = with_mean_positions(exposures, ["month"], EXPOSURES, "ticker")
    group_size = F.col("group_size")
    target = F.col("monthly_return")
    scores = [
        (2 * F.col(f"{name}_position") + 1 - group_size) / (2 * group_size)
        for name in EXPOSURES
    ]
    cross_products = [
        F.array(*[F.sum(left * score) for score in scores])
        for left in (*scores, target)
    ]
    monthly_stats = ranked.groupBy("month").agg(
        F.count("*").alias("securities"),
        F.avg(target).alias("market"),
        F.array(*cross_products).alias("sums"),
    )

    *gram, moments = (
        [F.col("sums")[row][column] for column in range(3)] for row in range(4)
    )
    gram_det = _determinant(gram)
    cramer_dets = [
        _determinant([*gram[:row], moments, *gram[row + 1 :]]) for row in range(3)
    ]
    is_invertible = (
        gram_det > _SINGULARITY_TOLERANCE * gram[0][0] * gram[1][1] * gram[2][2]
    )
    coefficients = [
        F.col("market"),
        *(F.try_divide(det, gram_det) for det in cramer_dets),
    ]
    premia = F.array(
        *[F.when(is_invertible, coefficient) for coefficient in coefficients]
    )
    exploded_premia = F.explode(
        F.map_from_arrays(F.lit(["market", *EXPOSURES]), premia)
    )
    monthly_premia = checkpoint(monthly_stats).select(
        "month", exploded_premia.alias("factor", "premium"), "securities"
    )

    factor_window = Window.partitionBy("factor")
    mean, stddev, count = (
        agg_fn("premium").over(factor_window)
        for agg_fn in (F.avg, F.stddev_samp, F.count)
    )
    t_statistic = F.when(stddev >= _MIN_SPREAD, mean * F.sqrt(count) / stddev)
    summary_cols = mean.alias("mean_premium"), t_statistic.alias("t_statistic")
    return monthly_premia.select(
        "month", "factor", "securities", "premium", *summary_cols
    )


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
