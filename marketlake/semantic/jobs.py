"""Dashboard queries on the star schema built from the tables in ``data``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.defaults import LOOKBACK_DAYS
from marketlake.models.registry import ModelResolver
from marketlake.semantic import matrix, measures, sectors
from marketlake.sources.inputs import DataPath


def measures_by_slicer(spark: SparkSession, data: DataPath) -> DataFrame:
    """Compute the 15 business measures for every value of every slicer, and overall."""
    models = ModelResolver(spark, data)
    return measures.aggregate_by_slicer(models.read("dim_security"), models.snapshot())


def measures_drilldown(spark: SparkSession, data: DataPath) -> DataFrame:
    """Roll up the 15 business measures by index, sector and industry, with all subtotals."""
    models = ModelResolver(spark, data)
    return measures.drill_down(models.read("dim_security"), models.snapshot())


def measures_crosstab(
    spark: SparkSession,
    data: DataPath,
    by: Sequence[str] = ("sector", "currency"),
    where: str | None = None,
) -> DataFrame:
    """Cross-tabulate the 15 business measures by the given slicers, with all subtotals.

    ``where`` is a SQL predicate on the security dimension, such as ``exchange = 'ASX'``.
    """
    models = ModelResolver(spark, data)
    return measures.crosstab(models.read("dim_security"), models.snapshot(), by, where)


def financials_by_sector_year(spark: SparkSession, data: DataPath) -> DataFrame:
    """Compute annual statement totals and net margin per currency, sector and fiscal year."""
    models = ModelResolver(spark, data)
    return sectors.compute_yearly_totals(
        models.read("fact_annual_financials"), models.companies()
    )


def approx_valuation_medians(spark: SparkSession, data: DataPath) -> DataFrame:
    """Estimate the median valuation multiples per sector and overall, in a single pass."""
    models = ModelResolver(spark, data)
    return sectors.estimate_median_multiples(models.snapshot(), models.companies())


def approx_return_quantiles(spark: SparkSession, data: DataPath) -> DataFrame:
    """Estimate the median and tail percentiles of daily returns per sector and year."""
    models = ModelResolver(spark, data)
    return sectors.estimate_return_quantiles(models.returns(), models.companies())


def sector_valuation_screen(
    spark: SparkSession, data: DataPath, count: int = 10
) -> DataFrame:
    """Return each sector's cheapest securities on three multiples, with their Sharpe ratios."""
    models = ModelResolver(spark, data)
    return sectors.find_cheapest_securities(
        models.snapshot(), models.companies(), count
    )


def cross_sector_correlation(
    spark: SparkSession,
    data: DataPath,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Aggregate the correlation matrix by sector pair for diversification analysis."""
    models = ModelResolver(spark, data, as_of=as_of, lookback_days=lookback_days)
    return matrix.sector_pairs(models.recent_returns(), models.companies())


def cross_sector_filter(
    spark: SparkSession,
    data: DataPath,
    between: Sequence[str] = (),
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the correlation submatrix between two sectors, or within a single sector.

    Defaults to the two sectors with the most companies.
    """
    if len(between) > 2:
        raise ValueError("name one or two sectors")
    models = ModelResolver(spark, data, as_of=as_of, lookback_days=lookback_days)
    companies = models.companies()
    between = between or sectors.get_largest_sectors(companies, 2) or [None]
    return matrix.correlate_sectors(
        models.recent_returns(), companies, between[0], between[-1]
    )


def correlation_by_counterparty(
    spark: SparkSession,
    data: DataPath,
    as_of: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute each ticker's average and maximum correlation with the members of each index."""
    models = ModelResolver(spark, data, as_of=as_of, lookback_days=lookback_days)
    return matrix.by_counterparty(models.recent_returns(), models.read("dim_security"))
