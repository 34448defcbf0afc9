"""Variance decomposition of capitalisation-weighted sector portfolios by holding."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.defaults import MIN_COMMON_DAYS
from marketlake.operators.frames import with_group_totals
from marketlake.operators.pairs import BLOCK_SIZE, Tile, TileRows, map_tiles
from marketlake.operators.series import build_return_series
from marketlake.session import checkpoint

_PORTFOLIO_KEY = ["currency", "sector"]
_PARTIAL_SCHEMA = "ticker string, currency string, sector string, cap double, caps double, exposure double"


def variance_contributions(
    returns: DataFrame,
    companies: DataFrame,
    min_days: int = MIN_COMMON_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute each holding's weight and contribution (weight times covariance with its portfolio).

    Only tickers of the same currency and sector are paired. Undefined covariances count as 0.
    """

    def compute_partial_sums(tile: Tile) -> TileRows:
        for view in tile.both_ways():
            market_caps = view.right["cap"].to_numpy()
            yield {
                **{
                    name: view.left[name] for name in ("ticker", *_PORTFOLIO_KEY, "cap")
                },
                "caps": np.full(len(view.left), market_caps.sum()),
                "exposure": np.nan_to_num(view.covariance_annual) @ market_caps,
            }

    company_caps = companies.filter("market_cap > 0").select(
        "ticker", *_PORTFOLIO_KEY, F.col("market_cap").cast("double").alias("cap")
    )
    series = build_return_series(returns).join(company_caps.dropna(), "ticker")
    eligible = series.filter(F.col("observations") >= min_days)
    partials = map_tiles(
        eligible, compute_partial_sums, _PARTIAL_SCHEMA, _PORTFOLIO_KEY, block_size
    )
    weight = F.max("cap") / F.sum("caps")
    holdings = checkpoint(
        partials.groupBy("ticker", *_PORTFOLIO_KEY).agg(
            weight.alias("weight"),
            (weight * F.sum("exposure") / F.sum("caps")).alias("variance_contribution"),
        )
    )
    portfolio_variance = F.sum("variance_contribution").alias("portfolio_variance")
    return with_group_totals(holdings, _PORTFOLIO_KEY, portfolio_variance)
