"""Correlation network analysis: closest peers, clusters and a minimum spanning forest.

Each tile is first reduced to a few candidate rows per ticker without affecting the final result,
so the shuffled data is hundreds of times smaller than the full matrix.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.defaults import MIN_COMMON_DAYS
from marketlake.models.gold import build_series_with_sector
from marketlake.operators import graph
from marketlake.operators.frames import top_n_per_key, with_group_totals
from marketlake.operators.pairs import BLOCK_SIZE, Tile, TileRows, map_tiles
from marketlake.operators.series import build_return_series, build_varying_series
from marketlake.session import checkpoint


def find_closest_peers(
    returns: DataFrame,
    companies: DataFrame,
    count: int = 5,
    min_days: int = MIN_COMMON_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each ticker's ``count`` most correlated peers, breaking ties by ascending ticker."""

    def select_candidates(tile: Tile) -> TileRows:
        for view in tile.both_ways():
            eligible = view.correlated(min_days)
            sort_key = np.where(eligible, -view.correlation, np.inf)
            kth = min(count, sort_key.shape[1]) - 1
            cutoff = np.partition(sort_key, kth, axis=1)[:, kth, None]
            # Columns are sorted by ticker, so only the first ``count`` ties can be selected.
            tied = eligible & (sort_key == cutoff)
            a, b = (
                (sort_key < cutoff) | (tied & (tied.cumsum(axis=1) <= count))
            ).nonzero()
            yield {
                "ticker": view.left["ticker"].take(a),
                "peer": view.right["ticker"].take(b),
                "correlation": view.correlation[a, b],
                "common_trading_days": view.common_days[a, b],
                "peer_sector": view.right["sector"].take(b),
            }

    def keep_top_peers(peers: pa.Table) -> pa.Table:
        order = [
            ("ticker", "ascending"),
            ("correlation", "descending"),
            ("peer", "ascending"),
        ]
        peers = peers.combine_chunks().sort_by(order)
        ticker_ids = (
            peers["ticker"]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
        )
        return peers.filter(
            np.arange(len(peers)) - np.searchsorted(ticker_ids, ticker_ids) < count
        )

    schema = (
        "ticker string, peer string, correlation double, "
        "common_trading_days long, peer_sector string"
    )
    series = build_series_with_sector(returns, companies).filter(
        F.col("observations") >= min_days
    )
    candidates = map_tiles(
        series, select_candidates, schema, (), block_size, combine=keep_top_peers
    )
    top_peers = top_n_per_key(
        candidates, ["ticker"], [F.desc("correlation"), "peer"], count, "peer_rank"
    )
    return top_peers.select("ticker", "peer_rank", *candidates.columns[1:])


def find_correlation_clusters(
    returns: DataFrame,
    threshold: float = 0.7,
    min_days: int = MIN_COMMON_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find the connected components of tickers linked by correlations of at least ``threshold``.

    ``cluster_id`` is the smallest ticker in the component; ``links`` is each ticker's degree.
    """

    def find_local_components(tile: Tile) -> TileRows:
        adjacency = tile.correlated(min_days) & (tile.correlation >= threshold)
        tickers, a, b = _encode_tickers(tile, *tile.once(adjacency))
        degree = np.bincount(np.concatenate([a, b]), minlength=len(tickers))
        # Isolated tickers are emitted once, by the diagonal tile.
        nodes = np.flatnonzero((degree > 0) | tile.on_diagonal)
        roots = graph.label_local_components(a, b, len(tickers))[nodes]
        yield {
            "a": tickers.take(nodes),
            "b": tickers.take(roots),
            "links": degree[nodes],
        }

    schema = "a string, b string, links long"
    star_edges = checkpoint(
        map_tiles(
            build_return_series(returns), find_local_components, schema, (), block_size
        )
    )
    components = graph.connected_components(star_edges).withColumnRenamed(
        "node", "ticker"
    )
    degrees = star_edges.groupBy(F.col("a").alias("ticker")).agg(
        F.sum("links").alias("links")
    )
    members = checkpoint(
        degrees.join(components, "ticker", "left").select(
            "ticker", F.coalesce("component", "ticker").alias("cluster_id"), "links"
        )
    )
    with_sizes = with_group_totals(
        members, ["cluster_id"], F.count("*").alias("cluster_size")
    )
    return with_sizes.select("ticker", "cluster_id", "cluster_size", "links")


def build_spanning_forest(
    returns: DataFrame, min_days: int = MIN_COMMON_DAYS, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Build the minimum spanning forest of the tickers by correlation distance.

    An edge that closes a cycle of more correlated edges within its tile also does so in the full
    graph, so each tile emits only its local forest.
    """

    def build_local_forest(tile: Tile) -> TileRows:
        row_idx, col_idx = tile.once(tile.correlated(min_days))
        tickers, a, b = _encode_tickers(tile, row_idx, col_idx)
        cost = -tile.correlation[row_idx, col_idx]
        num_nodes = len(tickers)
        order = np.argsort(
            (np.rint(cost * 1e6).astype(np.int64) * num_nodes + a) * num_nodes + b
        )
        edge_idx = order[graph.find_local_forest_edges(a[order], b[order], num_nodes)]
        yield {
            "a": tickers.take(a[edge_idx]),
            "b": tickers.take(b[edge_idx]),
            "cost": cost[edge_idx],
        }

    series = build_varying_series(returns, min_days)
    edges = map_tiles(
        series, build_local_forest, "a string, b string, cost double", (), block_size
    )
    return graph.minimum_spanning_forest(edges).select(
        F.col("a").alias("ticker_a"),
        F.col("b").alias("ticker_b"),
        (0.0 - F.col("cost")).alias("correlation"),
        F.sqrt(2 * (1 + F.col("cost"))).alias("distance"),
    )


def _encode_tickers(
    tile: Tile, row_idx: np.ndarray, col_idx: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the tile's sorted distinct tickers and each cell's lower and higher ticker index."""
    sides = tile.left["ticker"], tile.right["ticker"]
    tickers = pc.unique(pa.concat_arrays(sides)).sort()
    left, right = (pc.index_in(side, tickers).to_numpy() for side in sides)
    return (
        tickers,
        np.minimum(left[row_idx], right[col_idx]),
        np.maximum(left[row_idx], right[col_idx]),
    )
