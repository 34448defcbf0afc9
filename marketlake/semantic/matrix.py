"""Slices of the correlation matrix by attributes of the securities in each pair.

Each tile is aggregated in the task that computes it, so the matrix is never stored or shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.models.gold import build_covariance_rows, build_series_with_sector
from marketlake.operators.pairs import BLOCK_SIZE, Tile, TileRows, map_tiles
from marketlake.operators.series import build_return_series
from marketlake.session import checkpoint


class _TickerGroups(NamedTuple):
    """Ticker indices along one axis of a tile, grouped by attribute value."""

    values: pa.Array
    tickers: np.ndarray
    starts: np.ndarray

    def reduce(self, ufunc: np.ufunc, cells: np.ndarray, axis: int) -> np.ndarray:
        return ufunc.reduceat(cells.take(self.tickers, axis), self.starts, axis)


def sector_pairs(
    returns: DataFrame, companies: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Aggregate the correlations between distinct tickers by ordered sector pair."""

    def aggregate_tile(tile: Tile) -> TileRows:
        row_groups = _group_tickers(tile.left["sector"])
        col_groups = _group_tickers(tile.right["sector"])
        valid_mask = tile.correlated()

        def reduce_by_sector(
            ufunc: np.ufunc, cells: np.ndarray | int, identity: float
        ) -> np.ndarray:
            row_aggregates = row_groups.reduce(
                ufunc, np.where(valid_mask, cells, identity), axis=0
            )
            return col_groups.reduce(ufunc, row_aggregates, axis=1)

        aggregates = {
            "pairs": reduce_by_sector(np.add, 1, 0),
            "total": reduce_by_sector(np.add, tile.correlation, 0),
            "least": reduce_by_sector(np.minimum, tile.correlation, np.inf),
            "greatest": reduce_by_sector(np.maximum, tile.correlation, -np.inf),
            "covariance": reduce_by_sector(np.add, tile.covariance_annual, 0),
        }
        i, j = aggregates["pairs"].nonzero()
        stats = {name: cells[i, j] for name, cells in aggregates.items()}
        yield {
            "sector_a": row_groups.values.take(i),
            "sector_b": col_groups.values.take(j),
            **stats,
        }
        if not tile.on_diagonal:
            yield {
                "sector_a": col_groups.values.take(j),
                "sector_b": row_groups.values.take(i),
                **stats,
            }

    schema = (
        "sector_a string, sector_b string, pairs long, "
        "total double, least double, greatest double, covariance double"
    )
    tile_stats = map_tiles(
        build_series_with_sector(returns, companies),
        aggregate_tile,
        schema,
        block_size=block_size,
    )
    return tile_stats.groupBy("sector_a", "sector_b").agg(
        F.sum("pairs").alias("pair_count"),
        (F.sum("total") / F.sum("pairs")).alias("avg_correlation"),
        F.min("least").alias("min_correlation"),
        F.max("greatest").alias("max_correlation"),
        (F.sum("covariance") / F.sum("pairs")).alias("avg_covariance_annual"),
    )


def by_counterparty(
    returns: DataFrame,
    dimension: DataFrame,
    attribute: str = "market_index",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Aggregate each ticker's correlations with other securities, grouped by their ``attribute``.

    The dimension filters the second ticker of each pair, which is counted once for each of its
    distinct attribute values.
    """

    def aggregate_tile(tile: Tile) -> TileRows:
        for view in tile.both_ways():
            labels = view.right["labels"]
            ticker_indices = np.repeat(
                np.arange(len(labels)), pc.list_value_length(labels).fill_null(0)
            )
            if len(ticker_indices) == 0:
                continue
            peers = _group_tickers(labels.flatten().field(0), ticker_indices)
            valid_mask = view.correlated()
            counts = peers.reduce(np.add, valid_mask.astype(int), axis=1)
            i, j = counts.nonzero()
            yield {
                "ticker_a": view.left["ticker"].take(i),
                "label": peers.values.take(j),
                "peers": counts[i, j],
                "total": peers.reduce(
                    np.add, np.where(valid_mask, view.correlation, 0), 1
                )[i, j],
                "best": peers.reduce(
                    np.maximum, np.where(valid_mask, view.correlation, -1), 1
                )[i, j],
            }

    labels = dimension.groupBy("ticker").agg(
        F.collect_set(F.struct(attribute)).alias("labels")
    )
    series = build_return_series(returns).join(labels, "ticker", "left")
    schema = "ticker_a string, label string, peers long, total double, best double"
    return (
        map_tiles(series, aggregate_tile, schema, block_size=block_size)
        .groupBy("ticker_a", F.col("label").alias(f"{attribute}_b"))
        .agg(
            F.sum("peers").alias("peer_count"),
            (F.sum("total") / F.sum("peers")).alias("avg_correlation"),
            F.max("best").alias("max_correlation"),
        )
    )


def correlate_sectors(
    returns: DataFrame, companies: DataFrame, sector_a: str | None, sector_b: str | None
) -> DataFrame:
    """Compute the correlation submatrix between two sectors, using only their tickers."""
    sector = F.col("sector")
    series = build_series_with_sector(returns, companies).filter(
        sector.isin(sector_a, sector_b)
    )
    if sector_a == sector_b:
        return build_covariance_rows(series)
    series = checkpoint(series)
    return build_covariance_rows(
        series.filter(sector == sector_a), against=series.filter(sector == sector_b)
    )


def _group_tickers(
    labels: pa.Array, ticker_indices: np.ndarray | None = None
) -> _TickerGroups:
    encoded = labels.dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    order = np.argsort(codes)
    offsets = np.searchsorted(codes[order], np.arange(len(encoded.dictionary)))
    return _TickerGroups(
        encoded.dictionary,
        order if ticker_indices is None else ticker_indices[order],
        offsets,
    )
