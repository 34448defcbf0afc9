"""Helpers for comparing Spark results with expected rows and the reference SQL definitions."""

from __future__ import annotations

import inspect
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake import definitions
from marketlake.sources.schemas import INPUT_SCHEMAS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


# The test data and the SQL definitions assume these dates.
AS_OF = date(2025, 12, 31)
RUN_AT = utc("2026-04-01")
DATES = {
    "as_of": AS_OF,
    "year": AS_OF.year,
    "run_at": RUN_AT,
    "cut_off": utc("2025-10-01"),
}
RELOAD_RANGE = {"start": date(2025, 12, 29), "end": date(2026, 1, 10)}


def collect_plan_metrics(df: DataFrame, metric: str) -> list[int]:
    """Execute the query and return ``metric`` from each node in the final plan that reports it."""

    def walk(node) -> list[int]:
        name = node.nodeName()
        metrics = node.metrics()
        children = node.children()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return walk(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
        node_values = (
            [metrics.apply(metric).value()] if metrics.contains(metric) else []
        )
        return node_values + [
            value for i in range(children.size()) for value in walk(children.apply(i))
        ]

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan())


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    records = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input in ``input_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        path = Path(input_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def run_reference_sql(name: str, input_dir: str) -> pa.Table:
    """Run the SQL definition ``name`` in DuckDB against the inputs in ``input_dir``."""
    return connect_duckdb(input_dir).sql(definitions.build_query(name)).to_arrow_table()


def recent_returns(input_dir: str) -> pd.DataFrame:
    """Return log returns for the default lookback, pivoted to one row per date and one column per ticker."""
    returns = run_reference_sql("log_returns", input_dir).to_pandas()
    recent = returns[returns["date"] >= date(2025, 4, 23)]
    return recent.pivot(index="date", columns="ticker", values="log_return")


def filter_eligible_series(returns: pd.DataFrame) -> pd.DataFrame:
    """Keep non-constant columns with at least 120 non-null returns."""
    return returns.loc[:, (returns.count() >= 120) & (returns.nunique() > 1)]


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert [_type_name(t) for t in actual.schema.types] == [
        _type_name(t) for t in expected.schema.types
    ]
    assert len(actual) == len(expected)
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            differences = [pair for pair in pairs if pair[0] != pair[1]]
            assert not differences[:5], f"{len(differences)} values differ in {name}"


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in floats_last])
