"""Next-month volatility forecasts from the trailing month, quarter, year and full history.

This is the heterogeneous autoregressive model (Corsi, 2009) on log volatility, with one set of
coefficients for all securities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import month_index
from marketlake.functions.returns import return_aggregates, risk_metrics
from marketlake.operators.regression import fit_least_squares, weighted_sum
from marketlake.session import checkpoint

MIN_RETURNS_PER_MONTH = 15

# Clip log volatility to within this distance of the trailing year's median, because price errors
# can inflate a month's volatility a hundredfold.
_MAX_DEVIATION = 1.5


def compute_monthly_volatility(returns: DataFrame) -> DataFrame:
    """Compute annualised volatility for each ticker-month with enough returns and nonzero variance."""
    monthly_stats = returns.groupBy(
        "ticker", F.trunc("date", "month").alias("month")
    ).agg(*return_aggregates())
    volatility = risk_metrics()["annualised_volatility"].alias("realised_volatility")
    return (
        monthly_stats.filter(F.col("trading_days") >= MIN_RETURNS_PER_MONTH)
        .select("ticker", "month", volatility)
        .filter("realised_volatility > 0")
    )


def forecast_monthly_volatility(returns: DataFrame, year: int) -> DataFrame:
    """Compute one-month-ahead forecasts for ``year``, fitting coefficients on earlier years only."""
    window = Window.partitionBy("ticker").orderBy("number")
    monthly_volatility = compute_monthly_volatility(returns).withColumns(
        {"number": month_index("month"), "level": F.log("realised_volatility")}
    )
    lagged = monthly_volatility.withColumns(
        {
            "previous_volatility": F.max("realised_volatility").over(
                window.rangeBetween(-1, -1)
            ),
            "last_quarter": F.avg("level").over(window.rangeBetween(-3, -1)),
            "last_year": F.collect_list("level").over(window.rangeBetween(-12, -1)),
            "whole_past": F.avg("level").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    median = F.sort_array("last_year")[(F.size("last_year") / 2).cast("int")]
    history = checkpoint(
        lagged.dropna(subset="previous_volatility").withColumn("last_year", median)
    )
    horizons = F.log("previous_volatility"), F.col("last_quarter"), F.col("whole_past")
    target, *features = (
        F.greatest(
            F.least(log_vol - F.col("last_year"), F.lit(_MAX_DEVIATION)),
            F.lit(-_MAX_DEVIATION),
        )
        for log_vol in (F.col("level"), *horizons)
    )
    features.append(F.lit(1.0))
    coefficients = fit_least_squares(
        history.filter(F.year("month") < year), features, target
    )
    # Round the coefficients so they do not depend on floating-point summation order.
    log_forecast = F.col("last_year") + weighted_sum(
        features, [round(coef, 6) for coef in coefficients]
    )
    return history.filter(F.year("month") == year).select(
        "ticker",
        "month",
        "realised_volatility",
        "previous_volatility",
        F.exp(log_forecast).alias("forecast_volatility"),
    )
