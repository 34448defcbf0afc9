"""Tests for the silver and gold models using small, hand-computed cases."""

import math
import statistics

import pytest
from marketlake.models import gold, history, incremental, silver
from tests.builders import (
    make_bar,
    make_bars,
    day,
    make_line_item,
    make_input_df,
)
from tests.support import collect_plan_metrics, rows, utc


def test_missing_close_nulls_current_and_next_return(spark):
    raw_df = make_input_df(
        spark, "raw_daily_prices", make_bars("A", 4.0, 5.0, math.nan, 2.0, 0.0, 1.0)
    )
    assert rows(
        silver.build_daily_prices(raw_df), "date", "daily_return", "log_return"
    ) == [
        (day(0), None, None),
        (day(1), 0.25, 0.223144),
        (day(2), None, None),
        (day(3), None, None),
        (day(4), -1.0, None),
        (day(5), None, None),
    ]


def test_first_return_in_range_uses_latest_prior_bar_regardless_of_age(spark):
    raw_bars = [
        make_bar("A", -900, 7.0, at="2025-12-01"),
        make_bar("A", -800, 9.0, at="2023-01-01"),
        make_bar("A", -800, 1.0, at="2024-01-01"),
        make_bar("A", 5, 2.0),
    ]
    returns_df = silver.compute_returns_since(
        make_input_df(spark, "raw_daily_prices", raw_bars), day(0)
    )
    assert rows(returns_df, "date", "log_return") == [(day(5), 0.693147)]


def test_financials_pivot_takes_max_value_and_matches_metric_names_exactly(spark):
    line_items = [
        make_line_item("A", "2024-12-31", "Total Debt", 9.0, "balance_sheet"),
        make_line_item(
            "A", "2024-12-31", "Total Debt", 7.0, "balance_sheet", at="2025-06-01"
        ),
        make_line_item(
            "A", "2024-12-31", "Total Debt", math.nan, "balance_sheet", at="2025-07-01"
        ),
        make_line_item(
            "A", "2024-12-31", "Cash And Cash Equivalents", 2.0, "balance_sheet"
        ),
        make_line_item("A", "2024-06-30", "Net Income", 5.0, "cash_flow"),
        {**make_line_item("A", "2024-06-30", "net income", 5.0), "source": "other"},
    ]
    financials_df = silver.build_financials(
        make_input_df(spark, "raw_financials", line_items)
    )
    assert rows(
        financials_df, "fiscal_year", "net_debt", "net_income", "ingested_at", "source"
    ) == [
        (2024, None, None, utc("2025-03-01"), "other"),
        (2024, 7.0, None, utc("2025-07-01"), "feed"),
    ]


def test_lifetime_risk(spark):
    bars = make_bars("A", 10.0, 20.0, 15.0, 18.0) + make_bars("FLAT", 2.0, 2.0, 2.0)
    bars += make_bars("NO RETURN", 3.0) + make_bars("ONE RETURN", 2.0, 1.0)
    log_returns = [0.693147, -0.287682, 0.182322]
    annual_return = statistics.mean(log_returns) * 252
    volatility = statistics.stdev(log_returns) * math.sqrt(252)
    metrics = [
        round(value, 4)
        for value in (annual_return, volatility, annual_return / volatility)
    ]
    prices_df = silver.build_daily_prices(
        make_input_df(spark, "raw_daily_prices", bars)
    )
    assert rows(gold.compute_lifetime_risk(prices_df)) == [
        ("A", 3, day(1), day(3), *metrics, -0.25),
        ("FLAT", 2, day(1), day(2), 0.0, 0.0, None, 0.0),
        ("ONE RETURN", 1, day(1), day(1), -174.673, None, None, -0.5),
    ]


def test_late_arriving_bar_does_not_shuffle_other_tickers(spark, lake):
    existing_bars = [
        bar for i in range(30) for bar in make_bars(f"T{i}", *range(1, 21))
    ]
    prices_df = silver.build_daily_prices(
        make_input_df(spark, "raw_daily_prices", existing_bars)
    )
    table = lake.table("silver", "prices").overwrite(prices_df, "date")
    late_df = silver.get_latest_bars(
        make_input_df(
            spark, "raw_daily_prices", [make_bar("T0", 15, 1, at="2026-01-01")]
        )
    )
    changes_df = incremental.compute_changed_rows(table, late_df)
    assert 0 < max(collect_plan_metrics(changes_df, "shuffleRecordsWritten")) <= 6
    assert rows(changes_df, "date") == [(day(15),), (day(16),)]


def test_surrogate_keys_are_stable_across_corrections_and_inserts(spark):
    initial_bars = make_bars("A", 1.0)
    new_bars = [make_bar("A", 0, 2.0, at="2025-10-01"), *make_bars("a", 1.0, 1.0)]
    before, after = (
        rows(
            history.build_keyed_bars(make_input_df(spark, "raw_daily_prices", bars)),
            "price_key",
            "security_key",
        )
        for bars in (initial_bars, initial_bars + new_bars)
    )
    assert before[0] in after
    assert [len(set(keys)) for keys in zip(*after)] == [3, 2]
