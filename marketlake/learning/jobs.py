"""Jobs that fit and apply models using the tables in ``data``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.defaults import LOOKBACK_DAYS, today
from marketlake.learning import factors, sectors, styles, valuation, volatility
from marketlake.models.registry import ModelResolver
from marketlake.sources.inputs import DataPath


def return_principal_factors(
    spark: SparkSession,
    data: DataPath,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    count: int = 3,
) -> DataFrame:
    """Compute the principal components of recent returns and each security's loadings on them."""
    models = ModelResolver(spark, data, as_of=as_of, lookback_days=lookback_days)
    return factors.compute_principal_factors(models.recent_returns(), count)


def sector_classifier(spark: SparkSession, data: DataPath) -> DataFrame:
    """Train a classifier on financial ratios to predict sectors for unlabelled securities."""
    return sectors.predict_sectors(ModelResolver(spark, data).companies())


def style_clusters(spark: SparkSession, data: DataPath, count: int = 5) -> DataFrame:
    """Cluster securities into styles by return, volatility, beta and price-to-book."""
    return styles.cluster_styles(ModelResolver(spark, data).snapshot(), count)


def volatility_forecast(
    spark: SparkSession, data: DataPath, year: int | None = None
) -> DataFrame:
    """Forecast each security's volatility one month ahead over a holdout year.

    ``year`` defaults to the last full year.
    """
    return volatility.forecast_monthly_volatility(
        ModelResolver(spark, data).returns(), year or today().year - 1
    )


def valuation_regression(spark: SparkSession, data: DataPath) -> DataFrame:
    """Estimate each security's fair price-to-book ratio and its premium or discount to it."""
    return valuation.estimate_fair_values(ModelResolver(spark, data).companies())
