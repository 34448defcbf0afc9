"""Tests that approximate distinct counts and quantiles stay within their stated error bounds."""

import math
from collections import defaultdict

import pytest

from marketlake.quality.jobs import approx_distinct_profile
from marketlake.quality.profiles import estimate_monthly_loads
from marketlake.semantic.jobs import approx_return_quantiles, approx_valuation_medians
from marketlake.sources.inputs import InputResolver
from tests.support import assert_tables_equal, connect_duckdb, run_reference_sql, rows


@pytest.fixture(params=["large_market", "awkward_market"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def sectors_by_ticker(input_dir: str) -> dict[str, str | None]:
    return dict(
        connect_duckdb(input_dir)
        .sql("SELECT ticker, sector FROM raw_company_info")
        .fetchall()
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_counts = connect_duckdb(folder).sql("""
        SELECT date_trunc('month', ingested_at)::DATE AS load_month,
            count(*), count(DISTINCT ticker), count(DISTINCT (ticker, date_))
        FROM raw_daily_prices GROUP BY ROLLUP (load_month) ORDER BY load_month NULLS FIRST
        """)
    assert rows(approx_distinct_profile(spark, folder)) == [
        (
            month,
            row_count,
            pytest.approx(ticker_count, rel=0.05),
            pytest.approx(bar_count, rel=0.05),
        )
        for month, row_count, ticker_count, bar_count in exact_counts.fetchall()
    ]


def test_duplicate_rows_do_not_change_distinct_estimates(spark, large_market):
    raw_df = InputResolver(spark, large_market).read("raw_daily_prices")
    duplicated_df = raw_df.union(raw_df).repartition(5)
    assert_tables_equal(
        *[
            estimate_monthly_loads(df).drop("deliveries")
            for df in (raw_df, duplicated_df)
        ]
    )


def test_return_quantiles_are_within_rank_error_bound(spark, folder):
    sector_lookup = sectors_by_ticker(folder)
    groups = defaultdict(list)
    for row in (
        run_reference_sql("log_returns", folder).sort_by("log_return").to_pylist()
    ):
        groups[sector_lookup.get(row["ticker"]), row["date"].year].append(
            row["log_return"]
        )

    actual = {row[:3]: row[3:] for row in rows(approx_return_quantiles(spark, folder))}
    assert len(actual) == 5 * len(groups)
    for group, values in groups.items():
        size, previous = len(values), -math.inf
        for percentile in (1, 5, 50, 95, 99):
            observations, estimate = actual[(*group, percentile)]
            rank = size * percentile / 100
            tolerance = size / 1000 + 1
            assert observations == size
            assert (
                estimate
                in values[
                    max(math.ceil(rank - tolerance) - 1, 0) : int(rank + tolerance)
                ]
            )
            assert estimate >= previous
            previous = estimate
