"""Returns and risk metrics for a price series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.defaults import RETURN_DECIMALS, TRADING_DAYS_PER_YEAR
from marketlake.functions.numbers import as_column, safe_divide, round_half_away

# Returns are stored with six decimals, so integer millionths represent them exactly.
RETURN_SCALE = 10**RETURN_DECIMALS

# Variance below this fraction of the mean square is floating-point noise and is treated as zero.
ZERO_VARIANCE_TOLERANCE = 1e-15

RISK_COLUMNS = ("annualised_return", "annualised_volatility", "sharpe_ratio")


def simple_return(close: Column | str, previous_close: Column | str) -> Column:
    """Compute the close-to-close simple return; null if the previous close is null or 0."""
    change = as_column(close) - as_column(previous_close)
    return round_half_away(F.try_divide(change, previous_close), RETURN_DECIMALS)


def log_return(close: Column | str, previous_close: Column | str) -> Column:
    """Compute the close-to-close log return; null unless both prices are positive."""
    return round_half_away(F.log(safe_divide(close, previous_close)), RETURN_DECIMALS)


def to_fixed_point(stored_return: Column | str) -> Column:
    """Convert a stored return to fixed point, so sums are exact and independent of row order."""
    return F.rint(as_column(stored_return) * RETURN_SCALE)


def drawdown(close: Column | str, peak: Column | str) -> Column:
    """Compute the drawdown as a fraction of the peak; null unless the peak is positive."""
    return safe_divide(as_column(close) - as_column(peak), peak)


def return_aggregates(stored_return: Column | str = "log_return") -> list[Column]:
    """Build the aggregates that ``risk_metrics`` needs. They are additive across adjacent periods."""
    scaled_return = to_fixed_point(stored_return)
    return [
        F.count(stored_return).alias("trading_days"),
        F.sum(scaled_return).alias("return_sum"),
        F.sum(scaled_return * scaled_return).alias("square_sum"),
    ]


def risk_metrics() -> dict[str, Column]:
    """Compute annualised return, volatility and Sharpe ratio from ``return_aggregates`` columns.

    Volatility is the sample standard deviation: null for a single return and exactly 0 for
    constant returns. The Sharpe ratio assumes a risk-free rate of zero.
    """
    days = F.col("trading_days")
    return_sum = F.col("return_sum")
    square_sum = F.col("square_sum")
    numerator = days * square_sum - return_sum * return_sum
    numerator = F.when(
        numerator > days * square_sum * ZERO_VARIANCE_TOLERANCE, numerator
    ).otherwise(0.0)
    variance = F.try_divide(numerator, days * (days - 1))
    annualised_return = F.try_divide(
        return_sum * TRADING_DAYS_PER_YEAR, days * RETURN_SCALE
    )
    volatility = F.sqrt(variance * TRADING_DAYS_PER_YEAR) / RETURN_SCALE
    metrics = annualised_return, volatility, F.try_divide(annualised_return, volatility)
    return dict(zip(RISK_COLUMNS, metrics))
