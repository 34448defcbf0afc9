"""Reference graph algorithms used to validate the distributed implementations."""

from __future__ import annotations

from collections.abc import Iterable


def kruskal(edges: Iterable[tuple[float, str, str]]) -> list[tuple[float, str, str]]:
    """Return the minimum spanning forest as ``(cost, a, b)`` edges in ascending order."""
    trees: dict[str, set[str]] = {}
    return [edge for edge in sorted(edges) if _union_trees(trees, *edge[1:])]


def components(
    nodes: Iterable[str], edges: Iterable[tuple[str, str]]
) -> dict[str, str]:
    """Map each node to the smallest node in its connected component."""
    trees = {node: {node} for node in nodes}
    for edge in edges:
        _union_trees(trees, *edge)
    return {node: min(tree) for node, tree in trees.items()}


def _union_trees(trees: dict[str, set[str]], a: str, b: str) -> bool:
    tree_a = trees.setdefault(a, {a})
    tree_b = trees.setdefault(b, {b})
    if tree_a is tree_b:
        return False
    tree_a |= tree_b
    trees.update(dict.fromkeys(tree_b, tree_a))
    return True
