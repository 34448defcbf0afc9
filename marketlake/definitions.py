"""Reference SQL definitions of the job outputs, in DuckDB's dialect.

Each package stores them in its ``sql`` folder. They specify a job's output as directly as
possible, ignoring scalability, and the tests validate the Spark jobs against them. A file declares
its dependencies on other definitions with a ``-- uses: first, second`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def names() -> set[str]:
    return set(_files())


def build_query(name: str) -> str:
    """Build a self-contained query over the input tables for the definition ``name``."""
    return prepend_definitions(_read_definition(name))


def prepend_definitions(query: str) -> str:
    """Prepend all the definitions that ``query`` depends on as CTEs."""
    ctes = [
        f"{name} AS (\n{_read_definition(name)})"
        for name in dict.fromkeys(_resolve_dependencies(query))
    ]
    ctes.append(f"result AS (\n{query})")
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"


def _resolve_dependencies(query: str) -> list[str]:
    direct_deps = re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses:(.*)", query, re.MULTILINE))
    )
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_read_definition(name)), name)
    ]


def _read_definition(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
