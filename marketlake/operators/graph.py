"""Connected components and minimum spanning forests over edge DataFrames.

Both algorithms contract adjacent nodes using joins, which shrinks the graph geometrically. Before
each iteration, tasks reduce their edges locally in bounded chunks, which eliminates most of the
iterations (the filtering method of Lattanzi et al., 2011).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.frames import first_row_per_key, union_all
from marketlake.session import checkpoint

CHUNK_EDGES = 500_000

_EDGE_COLUMNS = ["cost", "a", "b"]


def connected_components(
    edges: DataFrame, chunk_size: int = CHUNK_EDGES, edge_count: int | None = None
) -> DataFrame:
    """Map each ``node`` in the string edges ``(a, b)`` to the smallest node in its ``component``.

    The smallest node itself is omitted. Passing ``edge_count`` lets tasks start with full chunks
    regardless of the number of shuffle partitions, which can save many iterations.
    """
    normalized = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    unique_edges = normalized.filter("a != b").distinct()
    if edge_count is not None:
        unique_edges = unique_edges.coalesce(edge_count // chunk_size + 1)
    reduced_edges = _reduce_edge_chunks(unique_edges, _to_star_edges, chunk_size)
    if _is_star_forest(reduced_edges):
        return reduced_edges.select(
            F.col("b").alias("node"), F.col("a").alias("component")
        )

    parents = reduced_edges.groupBy(F.col("b").alias("node")).agg(
        F.min("a").alias("component")
    )
    roots = _resolve_roots(parents)
    root_components = connected_components(
        _relabel(reduced_edges, roots, "a", "b"), chunk_size
    )
    return checkpoint(
        _relabel(roots, root_components, "component").unionByName(root_components)
    )


def minimum_spanning_forest(
    edges: DataFrame, chunk_size: int = CHUNK_EDGES
) -> DataFrame:
    """Return the minimum spanning forest of ``(a, b, cost)`` edges, breaking ties by ``a``, ``b``.

    Uses Boruvka's algorithm: each component's minimum-cost edge belongs to the forest. Stops once
    the number of remaining edges is no greater than the number the forest still needs.
    """
    labelled = edges.withColumns({"left": F.col("a"), "right": F.col("b")})
    remaining = _contract_edges(labelled, chunk_size)
    edges_needed = connected_components(remaining, chunk_size).count()
    forest = []
    while remaining.count() > edges_needed:
        endpoints = remaining.withColumn("end", F.explode(F.array("left", "right")))
        min_edges = checkpoint(
            first_row_per_key(endpoints, ["end"], _EDGE_COLUMNS).drop("end").distinct()
        )
        forest.append(min_edges)
        edges_needed -= min_edges.count()
        merge_edges = min_edges.select(
            F.col("left").alias("a"), F.col("right").alias("b")
        )
        relabelled = _relabel(
            remaining, connected_components(merge_edges, chunk_size), "left", "right"
        )
        remaining = _contract_edges(relabelled, chunk_size)
    return union_all([*forest, remaining]).select(*_EDGE_COLUMNS)


def label_local_components(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Label nodes ``0..node_count-1`` with their component's smallest node, within one task."""
    labels = np.arange(node_count)
    while not np.array_equal(a := labels[left], b := labels[right]):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, grandparents := labels[labels]):
            labels = grandparents
    return labels


def find_local_forest_edges(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the spanning forest's edge indices for task-local edges sorted by ascending cost."""
    edge_idx = np.arange(len(left))
    forest_indices = [edge_idx[:0]]
    while (is_crossing := left != right).any():
        edge_idx = edge_idx[is_crossing]
        left = left[is_crossing]
        right = right[is_crossing]
        min_edges = np.full(node_count, len(edge_idx))
        for endpoints in (left, right):
            np.minimum.at(min_edges, endpoints, np.arange(len(edge_idx)))
        selected = np.unique(min_edges[min_edges < len(edge_idx)])
        forest_indices.append(edge_idx[selected])
        labels = label_local_components(left[selected], right[selected], node_count)
        left, right = labels[left], labels[right]
    return np.concatenate(forest_indices)


def _relabel(df: DataFrame, components: DataFrame, *columns: str) -> DataFrame:
    for column in columns:
        lookup = components.select(
            F.col("node").alias(column), F.col("component").alias("_label")
        )
        labelled = df.join(lookup, column, "left")
        df = labelled.withColumn(column, F.coalesce("_label", column)).select(
            *df.columns
        )
    return df


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Find each node's root by pointer jumping, doubling the distance covered per iteration."""
    parents = checkpoint(parents)
    while True:
        previous = parents.withColumn("_before", F.col("component"))
        updated = checkpoint(_relabel(previous, parents, "component"))
        parents = updated.drop("_before")
        if updated.filter("component != _before").isEmpty():
            return parents


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether the larger endpoint of every edge appears in no other edge."""
    endpoints = links.select(F.posexplode(F.array("a", "b")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter("side = 1 AND links > 1").isEmpty()


def _contract_edges(edges: DataFrame, chunk_size: int) -> DataFrame:
    edge_key = [F.least("left", "right"), F.greatest("left", "right")]
    min_edges = first_row_per_key(
        edges.filter(F.col("left") != F.col("right")), edge_key, _EDGE_COLUMNS
    )
    return _reduce_edge_chunks(min_edges, _drop_cycle_edges, chunk_size)


def _reduce_edge_chunks(
    edges: DataFrame, reducer: Callable[[pa.Table], pa.Table], chunk_size: int
) -> DataFrame:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            while sum(map(len, buffer)) >= chunk_size:
                table = pa.Table.from_batches(buffer)
                yield from reducer(table[:chunk_size]).to_batches()
                buffer = table[chunk_size:].to_batches()
        if buffer:
            yield from reducer(pa.Table.from_batches(buffer)).to_batches()

    return checkpoint(edges.mapInArrow(reduce_partition, edges.schema.toNullable()))


def _encode_nodes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    nodes = pc.unique(pa.chunked_array([*left.chunks, *right.chunks], left.type)).sort()
    return (
        nodes,
        pc.index_in(left, nodes).to_numpy(),
        pc.index_in(right, nodes).to_numpy(),
    )


def _to_star_edges(links: pa.Table) -> pa.Table:
    nodes, left, right = _encode_nodes(links["a"], links["b"])
    roots = label_local_components(left, right, len(nodes))
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"a": nodes.take(roots[leaves]), "b": nodes.take(leaves)})


def _drop_cycle_edges(edges: pa.Table) -> pa.Table:
    edges = edges.sort_by([(column, "ascending") for column in _EDGE_COLUMNS])
    nodes, left, right = _encode_nodes(edges["left"], edges["right"])
    return edges.take(find_local_forest_edges(left, right, len(nodes)))
