"""Tests for data quality checks, their verdicts, and source feed audits."""

import pytest

from marketlake.models.registry import ModelResolver
from marketlake.models.silver import get_latest_bars
from marketlake.quality import bars, checks, jobs, responses, revisions
from marketlake.quality.checks import accepted_values, not_null, unique
from tests.builders import (
    make_bar,
    make_bars,
    day,
    make_fetch,
    make_line_item,
    make_input_df,
    make_df,
    write_inputs,
)
from tests.support import assert_tables_equal, rows, utc


@pytest.fixture
def listings(spark):
    records = [
        ("A", "NYSE"),
        ("A", "nyse"),
        ("A", "nyse"),
        (None, None),
        (None, "ASX"),
        ("", ""),
    ]
    return make_df(spark, "ticker string, exchange string", *records)


def test_counts_failures_for_each_check_type(spark, listings):
    suite = [
        *not_null("ticker"),
        *not_null("exchange", severity="warn"),
        unique("ticker"),
        accepted_values("exchange", ["NYSE", "ASX"]),
        accepted_values("ticker", ["A", ""]),
    ]
    report_df = checks.run_checks(spark, {"listings": suite}, lambda _: listings)
    assert rows(report_df, "column_name", "test", "failures", "status") == [
        ("exchange", "accepted_values", 2, "fail"),
        ("exchange", "not_null", 1, "warn"),
        ("ticker", "accepted_values", 0, "pass"),
        ("ticker", "not_null", 2, "fail"),
        ("ticker", "unique", 1, "fail"),
    ]
    assert [checks.get_failing_rows(listings, check).count() for check in suite] == [
        2,
        1,
        3,
        3,
        0,
    ]


def test_strict_mode_stores_report_then_raises_only_on_errors(listings, lake):
    def run_strict_checks(severity: str) -> None:
        suite = {"listings": not_null("ticker", severity=severity)}
        report_df = checks.run_checks(lake.spark, suite, lambda _: listings)
        checks.store_report(lake, "run", report_df, strict=True)

    run_strict_checks("warn")
    assert rows(lake.table("quality", "run_verdict").read()) == [("pass", 0, 1, 0)]
    with pytest.raises(checks.QualityError, match="1 tests failed"):
        run_strict_checks("error")
    assert rows(lake.table("quality", "run").read(), "failures", "status") == [
        (2, "fail")
    ]


def test_every_latest_bar_is_either_valid_or_quarantined(spark, awkward_market):
    jobs.quarantine_bad_bars(spark, awkward_market)
    valid_df, quarantined_df = map(
        spark.table, ("silver.valid_daily_bars", "quarantine.daily_bars")
    )
    assert_tables_equal(
        valid_df.union(quarantined_df.drop("reasons")),
        ModelResolver(spark, awkward_market).bars(),
    )


def test_lists_all_rule_violations_per_bar(spark):
    raw_bars = [
        make_bar("A", 0, 2.0, high_=2.0, low_=2.0, volume_=0),
        make_bar("B", 0, None, high_=0.0, low_=1.0, volume_=-1),
        make_bar("C", 0, 2.0, open_=9.0, high_=3.0, low_=1.0),
        make_bar("D", 0, 9.0, high_=3.0),
    ]
    checked_df = bars.with_rule_violations(
        get_latest_bars(make_input_df(spark, "raw_daily_prices", raw_bars))
    )
    assert rows(checked_df, "ticker", "reasons") == [
        ("A", None),
        ("B", "high_below_low,missing_close,negative_volume,non_positive_price"),
        ("C", "outside_range"),
        ("D", None),
    ]


def test_gap_detection_uses_per_market_trading_calendar(spark):
    days = {"FULL": [0, 1, 4, 5, 6], "GAPPY": [0, 5], "OTHER.AX": [2, 3, 6]}
    raw_bars = [
        make_bar(ticker, offset, None) for ticker in days for offset in days[ticker]
    ]
    gaps_df = bars.find_calendar_gaps(
        make_input_df(spark, "raw_daily_prices", raw_bars)
    )
    assert rows(gaps_df) == [("GAPPY", day(1), day(4), 2)]


def test_detects_stale_tickers_as_of_date(spark):
    raw_bars = make_bars("FLAT", 1.0, *[2.0] * 10, 3.0) + make_bars(
        "MOVING", 1.0, 1.0, *[2.0] * 9
    )
    raw_bars += [make_bar("SILENT", 2, 1.0), make_bar("ALMOST SILENT", 3, 1.0)]
    stale_df = bars.find_stale_tickers(
        get_latest_bars(make_input_df(spark, "raw_daily_prices", raw_bars)), day(10)
    )
    assert rows(stale_df, "ticker", "days_silent", "flat_bars", "reason") == [
        ("FLAT", 0, 10, "flat"),
        ("SILENT", 8, 1, "silent"),
    ]


def test_corporate_action_requires_minimum_number_of_rescaled_bars(spark):
    resent = {"SPLIT": (20, 50.0), "SHORT": (19, 50.0), "SAME": (20, 100.4)}
    raw_bars = [bar for ticker in resent for bar in make_bars(ticker, *[100.0] * 20)]
    for ticker, (count, close) in resent.items():
        raw_bars += [
            make_bar(ticker, offset, close, at="2025-10-01") for offset in range(count)
        ] * 2
    adjustments_df = revisions.find_price_adjustments(
        make_input_df(spark, "raw_daily_prices", raw_bars)
    )
    assert rows(adjustments_df) == [
        ("SPLIT", utc("2025-10-01"), 0.5, 20, day(0), day(19))
    ]


def test_payload_profile_uses_last_value_of_duplicate_json_key(spark):
    fetches = [make_fetch(1, "A", '{"beta": 1, "Beta": null, "beta": "N/A"}')] * 2
    profile_df = responses.profile_payload_keys(
        make_input_df(spark, "info_payloads", fetches)
    )
    assert [row[:5] for row in rows(profile_df)] == [
        ("Beta", False, 1, 1, None),
        ("beta", True, 1, 0, 1),
    ]


def test_downward_restatement_is_reported_as_inconsistency(spark, tmp_path):
    metrics = ("Operating Cash Flow", "Capital Expenditure", "Free Cash Flow")
    reports = {"2025-02-01": (100.0, -40.0, 60.0), "2025-08-01": (80.0, -20.0, 60.0)}
    line_items = [
        make_line_item("A", "2024-12-31", metric, value, "cash_flow", ingested_at)
        for ingested_at, values in reports.items()
        for metric, value in zip(metrics, values)
    ]
    inconsistencies_df = jobs.statement_inconsistencies(
        spark, write_inputs(tmp_path, raw_financials=line_items)
    )
    assert rows(inconsistencies_df, "reported", "implied", "relative_gap") == [
        (60.0, 80.0, -0.25)
    ]
