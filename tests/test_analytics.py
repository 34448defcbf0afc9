"""Tests for time series reports using hand-computed cases and non-default parameters."""

from datetime import date

import numpy as np
import pytest

from marketlake.analytics import (
    bars,
    benchmarks,
    drawdowns,
    fundamentals,
    performance,
    risk,
)
from marketlake.models.silver import get_latest_bars
from tests.builders import (
    make_bar,
    make_bars,
    day,
    make_line_item,
    make_input_df,
    generate_correlated_returns,
    make_returns_df,
    make_df,
)
from tests.support import to_pandas, rows


@pytest.fixture
def bars_of(spark):
    return lambda raw_bars: get_latest_bars(
        make_input_df(spark, "raw_daily_prices", raw_bars)
    )


@pytest.mark.parametrize("decay", [0.01, 0.5])
def test_ewma_volatility_matches_recursive_formula_across_blocks(spark, decay):
    panel = generate_correlated_returns(1, 1600, groups=1)
    variance = (panel["T0"].dropna() ** 2).ewm(alpha=1 - decay, adjust=False).mean()
    actual = to_pandas(
        risk.compute_ewma_volatility(make_returns_df(spark, panel), decay).orderBy(
            "date"
        )
    )
    np.testing.assert_allclose(
        actual.ewma_volatility, np.sqrt(252 * variance), rtol=1e-9
    )


def test_rolling_risk_is_unaffected_by_outlier_outside_window(spark):
    returns_df = make_returns_df(spark, {"A": [9.210341, *[0.000123] * 3]})
    metrics = rows(
        risk.compute_rolling_risk(returns_df, 3),
        "date",
        "annualised_volatility",
        "sharpe_ratio",
    )
    assert [row[0] for row in metrics] == [day(2), day(3)]
    assert metrics[1][1:] == (0.0, None)


def test_tail_risk_rounds_tail_size_up_to_whole_days(spark):
    returns_df = make_returns_df(spark, {"A": [-0.05, -0.03, *[0.01] * 99]})
    assert rows(risk.compute_tail_risk(returns_df, [99])) == [
        ("A", 99, 101, 2, 0.03, 0.04)
    ]


def test_var_backtest_rejects_excessive_breach_rate(spark):
    def make_crash_returns(interval: int) -> list[float]:
        return [-0.1 if i % interval == 0 else 0.01 for i in range(1, 331)]

    returns_df = make_returns_df(
        spark, {"OFTEN": make_crash_returns(20), "RARE": make_crash_returns(100)}
    )
    backtest_df = risk.compute_var_breaches(returns_df)
    assert rows(backtest_df, "ticker", "observations", "breaches", "rejected") == [
        ("OFTEN", 300, 15, True),
        ("RARE", 300, 3, False),
    ]


def test_drawdown_episodes_start_on_last_peak_date(bars_of):
    bars_df = bars_of(make_bars("A", 10.0, 10.0, 8.0, 8.0, 10.0, 9.5, 20.0, None, 15.0))
    assert rows(drawdowns.find_drawdown_episodes(bars_df)) == [
        ("A", day(1), 10.0, day(2), 8.0, -0.2, day(4), 2),
        ("A", day(6), 20.0, day(8), 15.0, -0.25, None, 1),
    ]


def test_daily_drawdowns_use_first_peak_date(bars_of):
    drawdowns_df = drawdowns.compute_daily_drawdowns(
        bars_of(make_bars("A", -1.0, 4.0, 4.0, -2.0))
    )
    assert rows(drawdowns_df, "date", "peak_date", "drawdown") == [
        (day(1), day(1), 0.0),
        (day(2), day(1), 0.0),
        (day(3), day(1), -1.5),
    ]


def test_monthly_return_is_null_after_missing_month(bars_of):
    raw_bars = [
        make_bar("A", date(2025, month, 15), float(month)) for month in (1, 2, 4)
    ]
    monthly_df = bars.compute_monthly_returns(bars_of(raw_bars))
    assert rows(monthly_df, "close", "monthly_return") == [
        (1.0, None),
        (2.0, 1.0),
        (4.0, None),
    ]


def test_trailing_returns_ignore_bars_after_as_of_date(bars_of):
    closes_by_date = {
        (2024, 12, 30): 4.0,
        (2025, 5, 9): 5.0,
        (2025, 6, 9): 10.0,
        (2025, 6, 11): 99.0,
    }
    raw_bars = [
        make_bar("A", date(*date_parts), close)
        for date_parts, close in closes_by_date.items()
    ]
    actual_df = performance.compute_horizon_returns(
        bars_of(raw_bars), date(2025, 6, 10)
    )
    # The last close before 10 March is 70 days old, too stale to be the base of a three-month return.
    assert rows(actual_df, "horizon", "total_return") == [
        ("1m", 1.0),
        ("3m", None),
        ("ytd", 1.5),
    ]


def test_earnings_take_effect_the_day_after_ingestion(spark, bars_of):
    line_items = [
        make_line_item("A", "2024-12-31", "Diluted EPS", 2.0, at="2025-06-01T23:59"),
        make_line_item("A", "2023-12-31", "Diluted EPS", 9.0, at="2025-06-02T08:00"),
        make_line_item("A", "2024-12-31", "Diluted EPS", 1.0, at="2025-06-03T00:00"),
    ]
    pe_df = fundamentals.compute_point_in_time_pe(
        bars_of(make_bars("A", *[10.0] * 4)),
        make_input_df(spark, "raw_financials", line_items),
    )
    assert [row[1] for row in rows(pe_df, "date", "pe_ratio")] == [None, 5.0, 5.0, 10.0]


def test_lagged_correlations_detect_one_day_lag(spark):
    leader_returns = generate_correlated_returns(1, 50, groups=1)["T0"]
    returns_df = make_returns_df(
        spark, {"LEADER": leader_returns, "FOLLOWER": leader_returns.shift(1)}
    )
    listings = ("First", "LEADER"), ("Second", "FOLLOWER")
    members_df = make_df(spark, "market_index string, ticker string", *listings)
    correlations_df = benchmarks.compute_lagged_correlations(returns_df, members_df)
    correlation_by_lag = dict(rows(correlations_df, "days_later", "correlation"))
    assert correlation_by_lag.pop(1) == pytest.approx(1)
    assert max(correlation_by_lag.values()) < 0.5
