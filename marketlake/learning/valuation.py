"""Estimation of fair price-to-book ratios from profitability, growth and sector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_finite, is_positive
from marketlake.operators.frames import with_group_totals
from marketlake.operators.regression import fit_least_squares, weighted_sum

FEATURE_COLUMNS = ("return_on_equity", "revenue_growth_yoy")


def estimate_fair_values(companies: DataFrame) -> DataFrame:
    """Regress log price-to-book on return on equity and revenue growth, with sector fixed effects.

    Demeaning within each sector eliminates the intercepts, so the linear system is 2x2
    regardless of the number of sectors.
    """
    is_valid = is_positive("price_to_book") & F.col("sector").isNotNull()
    for name in FEATURE_COLUMNS:
        is_valid &= is_finite(name)
    valid_companies = companies.filter(is_valid).withColumn(
        "log_ratio", F.log("price_to_book")
    )

    variables = (*FEATURE_COLUMNS, "log_ratio")
    # Clamp the mean to [min, max] so it is exact for constant values, leaving no noise to fit.
    means = [
        F.greatest(F.least(F.avg(name), F.max(name)), F.min(name)).alias(f"mean_{name}")
        for name in variables
    ]
    with_means = with_group_totals(valid_companies, ["sector"], *means)
    *features, target = (F.col(name) - F.col(f"mean_{name}") for name in variables)
    premium = F.exp(
        target - weighted_sum(features, fit_least_squares(with_means, features, target))
    )
    return with_means.select(
        "ticker",
        "sector",
        "price_to_book",
        F.try_divide("price_to_book", premium).alias("fair_price_to_book"),
        premium.alias("premium_ratio"),
    )
