"""Builders for small test inputs. All tickers, companies and values in the tests are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.sources.schemas import INPUT_SCHEMAS
from tests.support import utc

FIRST_DAY = date(2025, 6, 1)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def make_bar(
    ticker: str,
    bar_date: int | date,
    close: float | None,
    at: str = "2025-09-01",
    **overrides,
) -> dict:
    """Build a raw price row. ``bar_date`` is a date or an offset in days from ``FIRST_DAY``."""
    bar_date = day(bar_date) if isinstance(bar_date, int) else bar_date
    return {
        "ticker": ticker,
        "date_": bar_date,
        "close_": close,
        **_make_audit_fields(at),
        **overrides,
    }


def make_bars(ticker: str, *closes: float | None) -> list[dict]:
    return [make_bar(ticker, offset, close) for offset, close in enumerate(closes)]


def make_company(ticker: str, **attributes) -> dict:
    return {"ticker": ticker, **_make_audit_fields("2025-12-31"), **attributes}


def make_line_item(
    ticker: str,
    period_end: str,
    metric: str,
    value: float | None,
    statement_type: str = "income_statement",
    at: str = "2025-03-01",
) -> dict:
    key = {
        "ticker": ticker,
        "period_end": date.fromisoformat(period_end),
        "metric_name": metric,
    }
    return {
        **key,
        "statement_type": statement_type,
        "value": value,
        **_make_audit_fields(at),
    }


def make_fetch(
    fetch_id: int,
    ticker: str,
    body: object = None,
    at: str = "2026-01-10",
    **statements,
) -> dict:
    """Build a provider response row. A body other than a string or None is serialized as JSON."""
    body = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "fetch_id": fetch_id,
        "ticker": ticker,
        "fetched_at": utc(at),
        "body": body,
        **statements,
    }


def make_quote(
    bar_date: str, close: object, utc_offset: str = "-05:00", **overrides
) -> dict:
    """Build a price bar in the provider's payload format."""
    return {"Date": f"{bar_date}T00:00:00{utc_offset}", "Close": close, **overrides}


def make_statement(
    periods: Sequence[str | None], **metrics: Sequence[str | None] | None
) -> dict:
    """Build a financial statement in the provider's wide format."""
    rows = [{"metric": name, "cells": cells} for name, cells in metrics.items()]
    return {"periods": periods, "metric_rows": rows}


def make_index_entries(*tickers: str | None) -> list[dict]:
    return [{"ticker": ticker} for ticker in tickers]


def make_membership(
    ticker: str,
    start_date: str | None = None,
    end_date: str | None = None,
    market_index: str = "S&P 100",
) -> dict:
    """Build an index membership row."""
    joined_on, left_on = (
        value and date.fromisoformat(value) for value in (start_date, end_date)
    )
    return {
        "ticker": ticker,
        "market_index": market_index,
        "joined_on": joined_on,
        "left_on": left_on,
    }


def make_input_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(INPUT_SCHEMAS[name].toNullable())
    )


def make_input_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of the input ``name``; omitted columns are null."""
    return spark.createDataFrame(make_input_table(name, rows))


def append_input_file(
    folder: Path | str, name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Add one Parquet file to the input ``name``."""
    input_dir = Path(folder, f"{name}.parquet")
    input_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_input_table(name, rows)
    pq.write_table(table, input_dir / f"{uuid.uuid4().hex}.parquet")


def write_inputs(folder: Path, **inputs: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` and return its path; omitted inputs are empty."""
    for name in INPUT_SCHEMAS:
        append_input_file(folder, name, inputs.get(name, []))
    return str(folder)


def generate_correlated_returns(
    num_tickers: int, num_days: int, groups: int, noise_std: float = 0.01, seed: int = 1
) -> pd.DataFrame:
    """Generate log returns by day and ticker in correlated groups; NaN marks a missing return."""
    rng = np.random.default_rng(seed)
    group_returns = rng.normal(0.001, 0.02, (num_days, groups))[
        :, np.arange(num_tickers) % groups
    ]
    returns = group_returns + rng.normal(
        0, noise_std, group_returns.shape
    ) * rng.uniform(0.5, 1.5, num_tickers)
    returns[rng.random(returns.shape) < 0.05] = np.nan
    return pd.DataFrame(
        returns.round(6), columns=[f"T{index}" for index in range(num_tickers)]
    )


def make_returns_df(
    spark: SparkSession, returns_by_ticker: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Create a DataFrame of daily log returns per ticker, rounded to six decimals, skipping NaN."""
    rows = [
        {"ticker": ticker, "date": day(offset), "log_return": round(float(value), 6)}
        for ticker, returns in returns_by_ticker.items()
        for offset, value in enumerate(returns)
        if not np.isnan(value)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def make_df(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def _make_audit_fields(at: str) -> dict:
    return {"ingested_at": utc(at), "source": "feed"}
