"""Gold layer: the security dimension and its three fact tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import safe_divide
from marketlake.functions.returns import drawdown, return_aggregates, risk_metrics
from marketlake.models.silver import (
    METRIC_COLUMNS,
    cumulative_ticker_window,
    get_latest_statements,
)
from marketlake.operators.pairs import BLOCK_SIZE, Tile, TileRows, map_tiles
from marketlake.operators.series import build_return_series

COMPANY_ATTRIBUTES = ("company_name", "sector", "industry", "country", "currency")

# Company profile metrics included in the snapshot, in output column order.
VALUATION_COLUMNS = (
    "market_cap",
    "beta",
    "pe_ratio_ttm",
    "pe_ratio_forward",
    "price_to_book",
    "dividend_yield",
    "eps_ttm",
    "return_on_equity",
    "return_on_assets",
    "operating_margin",
    "profit_margin",
    "gross_margin",
    "revenue_growth_yoy",
    "earnings_growth_yoy",
    "debt_to_equity",
    "current_ratio",
)

_COVARIANCE_SCHEMA = (
    "ticker_a string, ticker_b string, correlation double, covariance_daily double, "
    "covariance_annual double, common_trading_days long, sector_a string, sector_b string"
)

# Much smaller than a columnar file page, and byte-aligned when bit-packed.
_MIRROR_BATCH_SIZE = 256

# Rounded values repeat across millions of pairs but overflow Parquet's default 1 MB dictionary.
# Size it for three million entries, roughly the distinct daily covariances in a row group. Pages
# are compressed independently, so larger pages repeat a tile's tickers less often. Other formats
# ignore these options.
COVARIANCE_WRITE_OPTIONS = {
    "parquet.compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
    "parquet.dictionary.page.size": str(3_000_000 * 8),
    "parquet.page.row.count.limit": str(2**17),
}


def build_security_dimension(
    companies: DataFrame, index_entries: DataFrame
) -> DataFrame:
    """Return one row per company and index entry, or a single row for a company in no index.

    Avoids a left join, where Spark could not split the index entries of a skewed ticker.
    """
    attributes = companies.select("ticker", *COMPANY_ATTRIBUTES)
    matched = attributes.join(
        index_entries.select("ticker", "exchange", "market_index"), "ticker"
    )
    unmatched = attributes.join(
        index_entries.select("ticker").distinct(), "ticker", "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def history_aggregates() -> list[Column]:
    """Build the per-ticker return aggregates required by ``summarize_risk``."""
    return_date = F.when(F.col("log_return").isNotNull(), F.col("date"))
    date_bounds = F.min(return_date).alias("date_from"), F.max(return_date).alias(
        "date_to"
    )
    return [*return_aggregates(), *date_bounds]


def summarize_risk(aggregates: DataFrame) -> DataFrame:
    """Compute rounded risk metrics from ``history_aggregates`` and unrounded ``max_drawdown``."""
    metrics = {**risk_metrics(), "max_drawdown": F.col("max_drawdown")}
    return aggregates.filter("trading_days > 0").select(
        "ticker",
        "trading_days",
        "date_from",
        "date_to",
        *[F.round(metric, 4).alias(name) for name, metric in metrics.items()],
    )


def compute_lifetime_risk(prices: DataFrame) -> DataFrame:
    """Compute return, volatility, Sharpe ratio and maximum drawdown for each ticker with returns.

    All four come from a single pass that reuses the sort order of the return calculation.
    """
    peaks = prices.withColumn("peak", F.max("close").over(cumulative_ticker_window()))
    max_drawdown = F.min(drawdown("close", "peak")).alias("max_drawdown")
    return summarize_risk(
        peaks.groupBy("ticker").agg(*history_aggregates(), max_drawdown)
    )


def build_security_snapshot(
    prices: DataFrame, companies: DataFrame, statements: DataFrame
) -> DataFrame:
    """Join lifetime risk to company ratios and enterprise value based on the latest net debt."""
    latest_financials = get_latest_statements(statements).select(
        "ticker", "net_debt", "ebitda"
    )
    enterprise_value = F.col("market_cap") + F.col("net_debt")
    valuations = companies.join(latest_financials, "ticker", "left").select(
        "ticker",
        *VALUATION_COLUMNS,
        enterprise_value.alias("enterprise_value"),
        F.round(safe_divide(enterprise_value, "ebitda"), 2).alias("ev_ebitda"),
    )
    return compute_lifetime_risk(prices).join(valuations, "ticker", "left")


def build_annual_financials(statements: DataFrame) -> DataFrame:
    """Return wide-format statements for all fiscal years, using the reporting column names."""
    financials = statements.select(
        "ticker", "fiscal_year", "period_end", *METRIC_COLUMNS, "net_debt"
    )
    return financials.dropna(subset="ticker").withColumnRenamed("equity", "book_equity")


def build_series_with_sector(returns: DataFrame, companies: DataFrame) -> DataFrame:
    """Build each ticker's return series with its sector; the join is cheaper before pairing."""
    return build_return_series(returns).join(
        companies.select("ticker", "sector"), "ticker", "left"
    )


def compute_return_covariance(
    returns: DataFrame, companies: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute correlation and covariance for each ordered ticker pair sharing a return date."""
    return build_covariance_rows(
        build_series_with_sector(returns, companies), block_size
    )


def build_covariance_rows(
    series: DataFrame, block_size: int = BLOCK_SIZE, against: DataFrame | None = None
) -> DataFrame:
    """Build covariance matrix rows from the output of ``build_series_with_sector``.

    Tickers are paired with each other, or with those in ``against`` if given.

    Both orderings of a pair have the same statistics. Each small batch of pairs is followed by its
    mirrored pairs so that file compression stores those values only once. Self-pairs and pairs
    with a null correlation come last in their tile: a missing value would break the byte alignment
    of the bit-packed mirrored batch, preventing the codec from detecting the repetition.
    """
    symmetric = against is None

    def build_tile_rows(tile: Tile) -> TileRows:
        correlated = tile.correlated()
        a, b = np.hstack(
            [tile.once(correlated), tile.once(~correlated & (tile.common_days > 0))]
        )
        mirror_idx = np.flatnonzero(symmetric & ((a != b) | (not tile.on_diagonal)))
        pair_idx = np.concatenate([np.arange(len(a)), mirror_idx])
        order = np.argsort(pair_idx // _MIRROR_BATCH_SIZE, kind="stable")
        swapped = order >= len(a)
        a = a[pair_idx[order]]
        b = b[pair_idx[order]]
        ticker_indices = a, b + len(tile.left)
        idx_a, idx_b = np.where(swapped, ticker_indices[::-1], ticker_indices)
        tickers, sectors = (
            pa.concat_arrays([tile.left[name], tile.right[name]])
            for name in ("ticker", "sector")
        )
        yield {
            "ticker_a": tickers.take(idx_a),
            "ticker_b": tickers.take(idx_b),
            "correlation": tile.correlation[a, b],
            "covariance_daily": tile.covariance_daily[a, b],
            "covariance_annual": tile.covariance_annual[a, b],
            "common_trading_days": tile.common_days[a, b],
            "sector_a": sectors.take(idx_a),
            "sector_b": sectors.take(idx_b),
        }

    return map_tiles(
        series,
        build_tile_rows,
        _COVARIANCE_SCHEMA,
        block_size=block_size,
        against=against,
    )


def select_representative_covariance_cells(
    returns: DataFrame, weight_col: str
) -> DataFrame:
    """Select one cell with a correlation and one without from each tile, where they exist.

    ``weight_col`` holds the number of matrix rows each cell represents, which is enough to count
    nulls without materializing the full matrix.
    """

    def select_cells(tile: Tile) -> TileRows:
        for is_undefined in (False, True):
            a, b = (
                (tile.common_days > 0) & (np.isnan(tile.correlation) == is_undefined)
            ).nonzero()
            cell_count = len(a) * len(tile.both_ways())
            a = a[:1]
            b = b[:1]
            yield {
                "ticker_a": tile.left["ticker"].take(a),
                "ticker_b": tile.right["ticker"].take(b),
                "correlation": tile.correlation[a, b],
                "common_trading_days": tile.common_days[a, b],
                weight_col: np.full(len(a), cell_count),
            }

    schema = (
        "ticker_a string, ticker_b string, correlation double, common_trading_days long"
    )
    return map_tiles(
        build_return_series(returns), select_cells, f"{schema}, {weight_col} long"
    )
