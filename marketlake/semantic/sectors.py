"""Sector-level analysis of financial statements, valuations and returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import is_finite, is_positive, safe_divide
from marketlake.operators.frames import latest_rows, top_n_per_key
from marketlake.operators.ordering import with_lower_counts

MULTIPLES = ("pe_ratio_ttm", "price_to_book", "ev_ebitda")


def get_largest_sectors(companies: DataFrame, count: int) -> list[str]:
    """Return the ``count`` sectors with the most companies, largest first."""
    sizes = companies.dropna(subset="sector").groupBy("sector").count()
    return [
        row["sector"] for row in sizes.orderBy(F.desc("count"), "sector").take(count)
    ]


def compute_yearly_totals(statements: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute statement totals and net margin per currency, sector and fiscal year.

    Only the latest period per ticker and fiscal year is used. The margin covers only companies
    that report both revenue and net income.
    """
    latest_statements = latest_rows(
        statements, ["ticker", "fiscal_year"], ["period_end"]
    )
    has_margin_inputs = F.col("revenue").isNotNull() & F.col("net_income").isNotNull()
    income, revenue = (
        F.sum(F.when(has_margin_inputs, F.col(name)))
        for name in ("net_income", "revenue")
    )
    sum_cols = ("revenue", "net_income", "free_cash_flow", "net_debt")
    return (
        latest_statements.join(
            companies.select("ticker", "currency", "sector"), "ticker"
        )
        .groupBy("currency", "sector", "fiscal_year")
        .agg(
            F.count("*").alias("companies"),
            *[F.sum(name).alias(name) for name in sum_cols],
            safe_divide(income, revenue).alias("net_margin"),
        )
    )


def estimate_median_multiples(
    snapshot: DataFrame, companies: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate the medians of the finite multiples per sector (level 1) and overall (level 0).

    The relative rank error within each group is at most ``1 / accuracy``.
    """
    securities = snapshot.join(companies.select("ticker", "sector"), "ticker")
    unpivoted = securities.unpivot("sector", list(MULTIPLES), "multiple", "value")
    return (
        unpivoted.filter(is_finite("value"))
        .groupingSets([["multiple", "sector"], ["multiple"]], "multiple", "sector")
        .agg(
            (1 - F.grouping("sector")).alias("level"),
            F.count("*").alias("observations"),
            F.percentile_approx("value", 0.5, accuracy).alias("median_estimate"),
        )
        .select("level", "sector", "multiple", "observations", "median_estimate")
    )


def estimate_return_quantiles(
    returns: DataFrame,
    companies: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate daily return percentiles per sector and year, within ``1 / accuracy`` rank error."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = (
        returns.join(companies.select("ticker", "sector"), "ticker", "left")
        .groupBy("sector", F.year("date").alias("year"))
        .agg(
            F.count("*").alias("observations"),
            F.percentile_approx("log_return", probabilities, accuracy).alias(
                "quantiles"
            ),
        )
    )
    quantiles = estimates.select(
        "*", F.posexplode("quantiles").alias("place", "log_return")
    )
    percentile = F.lit(list(percentiles))[F.col("place")].alias("percent")
    return quantiles.select("sector", "year", percentile, "observations", "log_return")


def find_cheapest_securities(
    snapshot: DataFrame, companies: DataFrame, count: int = 10
) -> DataFrame:
    """Return each sector's securities with the lowest rank sum across three positive multiples."""
    candidates = (
        snapshot.join(companies.select("ticker", "sector").dropna(), "ticker")
        .select("sector", "ticker", *MULTIPLES, "sharpe_ratio")
        .dropna(subset=MULTIPLES)
        .filter(F.least(*map(is_positive, MULTIPLES)))
    )
    ranked = with_lower_counts(candidates, ["sector"], MULTIPLES, "ticker")
    scored = ranked.withColumn(
        "rank_sum", sum(F.col(f"{name}_lower") + 1 for name in MULTIPLES)
    )
    return top_n_per_key(
        scored, ["sector"], ["rank_sum", "ticker"], count, "position"
    ).select("sector", "position", "ticker", "rank_sum", *MULTIPLES, "sharpe_ratio")
