"""Tests for connected components and spanning forests. Small chunks exercise the distributed joins."""

from random import Random

import pytest

from marketlake.operators.graph import (
    CHUNK_EDGES,
    connected_components,
    minimum_spanning_forest,
)
from tests.builders import make_df
from tests.graphs import components, kruskal
from tests.support import rows


@pytest.mark.parametrize("chunk_edges", [12, CHUNK_EDGES])
def test_connected_components_handles_chain_star_and_corner_cases(spark, chunk_edges):
    chain = Random(1).sample([f"n{i}" for i in range(60)], 60)
    edges = [*zip(chain, chain[1:]), *[("zhub", f"spoke{i}") for i in range(40)]]
    edges += [("loop", "loop"), ("Ｚ", "𝒵"), ("𝒵", "Ｚ"), ("", " ")]
    actual_df = connected_components(
        make_df(spark, "a string, b string", *edges), chunk_edges
    )
    assert rows(actual_df) == sorted(
        pair for pair in components([], edges).items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("chunk_edges", [40, CHUNK_EDGES])
def test_spanning_forest_handles_disconnected_graph_with_tied_costs(spark, chunk_edges):
    rng = Random(2)
    edges = [
        (float(rng.randint(-3, 3)), f"{prefix}{a:02}", f"{prefix}{b:02}")
        for prefix in "xy"
        for b in range(25)
        for a in range(b)
        if rng.random() < 0.2
    ]
    edges_df = make_df(spark, "cost double, a string, b string", *edges)
    assert rows(minimum_spanning_forest(edges_df, chunk_edges)) == kruskal(edges)


def test_spanning_forest_is_empty_without_edges(spark):
    edges_df = make_df(spark, "cost double, a string, b string")
    assert rows(minimum_spanning_forest(edges_df)) == []
