"""Tests for column expressions with ANSI mode on and off. Malformed inputs are synthetic."""

import math
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketlake.functions import dates, numbers, returns
from tests.builders import make_df
from tests.support import rows, utc


@pytest.fixture(params=["true", "false"])
def check(spark, settings, request):
    """Return a helper asserting that ``func`` maps each ``cases`` key, of type ``data_type``, to its value."""
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_cases(func, data_type: str, cases: dict) -> None:
        input_df = make_df(spark, f"value {data_type}", *zip(cases))
        actual = input_df.select(func(F.col("value"))).toArrow().column(0).to_pylist()
        assert dict(zip(cases, actual)) == cases

    return assert_cases


def test_parse_number_accepts_only_decimal_and_scientific_notation(check):
    valid = {"12": 12.0, "-.5": -0.5, "+3.": 3.0, "4.2E-1": 0.42}
    invalid = [
        None,
        "",
        " 1",
        "1\n",
        "1,5",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "--",
        "1e",
        "３",
    ]
    check(numbers.parse_number, "string", {**valid, **dict.fromkeys(invalid)})


def test_parse_whole_number_truncates_and_is_exact_up_to_64_bits(check):
    cases = {"3.9": 3, "-3.9": -3, "1.5e3": 1500, ".9": 0, "1e19": None, "N/A": None}
    boundary_cases = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        str(2**63): None,
    }
    check(numbers.parse_whole_number, "string", {**cases, **boundary_cases})


def test_non_finite_numbers(check):
    check(
        numbers.finite,
        "double",
        {1.5: 1.5, math.nan: None, -math.inf: None, None: None},
    )
    check(numbers.without_nan, "double", {math.nan: None, math.inf: math.inf})
    check(
        numbers.is_positive,
        "double",
        {1.0: True, 0.0: False, math.nan: False, math.inf: False},
    )


def test_ties_round_away_from_zero(check):
    cases = {
        0.125: 0.13,
        -0.125: -0.13,
        1.005: 1.01,
        0.12499: 0.12,
        1e300: 1e300,
        None: None,
    }
    check(lambda value: numbers.round_half_away(value, 2), "double", cases)


def test_returns_are_null_for_invalid_closes(check):
    simple_cases = {3.0: 0.333333, 0.0: None, -2.0: -3.0, None: None}
    check(
        lambda prev_close: returns.simple_return(F.lit(4.0), prev_close),
        "double",
        simple_cases,
    )
    log_cases = {2.0: 0.693147, 0.0: None, -2.0: None, None: None}
    check(
        lambda prev_close: returns.log_return(F.lit(4.0), prev_close),
        "double",
        log_cases,
    )
    check(
        lambda close: returns.log_return(close, F.lit(2.0)),
        "double",
        {0.0: None, -1.0: None},
    )
    check(lambda close: returns.log_return(close, F.lit(-2.0)), "double", {-4.0: None})


def test_timestamp_parsing_requires_time_and_utc_offset(check):
    valid = {
        "2026-01-05T00:00:00+11:00": utc("2026-01-04T13:00"),
        "2026-01-05 09:30-0500": utc("2026-01-05T14:30"),
        "2026-01-05T00:00:00.250Z": utc("2026-01-05T00:00:00.250"),
    }
    invalid = [None, "NaT", "2026-01-05", "2026-01-05T00:00:00", "2026-02-30T00:00:00Z"]
    check(dates.parse_instant, "string", {**valid, **dict.fromkeys(invalid)})
    check(dates.offset_minutes, "string", dict(zip(valid, [660, -300, 0])))


def test_date_helpers(check):
    cases = {
        utc("2026-01-04T23:59"): date(2026, 1, 4),
        utc("1969-12-31T12:00"): date(1969, 12, 31),
    }
    check(dates.utc_date, "timestamp", cases)
    sunday = date(2026, 1, 4)
    check(dates.week_start, "date", {sunday: sunday, date(2026, 1, 10): sunday})
    check(
        dates.parse_date,
        "string",
        {"2026-01-04": sunday, "2026-1-4": None, "TTM": None},
    )


def test_risk_metrics_for_single_constant_and_varying_returns(spark):
    series = {"equal": [0.123457] * 7, "one": [0.01], "varied": [0.01, 0.03]}
    records = [(name, value) for name, values in series.items() for value in values]
    grouped = make_df(spark, "name string, log_return double", *records).groupBy("name")
    metrics_df = grouped.agg(*returns.return_aggregates()).withColumns(
        returns.risk_metrics()
    )
    volatility = math.sqrt(0.0002 * 252)
    assert rows(metrics_df, "name", *returns.RISK_COLUMNS) == [
        ("equal", pytest.approx(0.123457 * 252), 0.0, None),
        ("one", pytest.approx(2.52), None, None),
        ("varied", *map(pytest.approx, (5.04, volatility, 5.04 / volatility))),
    ]


def test_whole_sum_is_exact_and_raises_on_overflow(spark):
    def sum_values(*values: int | None):
        return (
            make_df(spark, "n long", *zip(values))
            .agg(numbers.whole_sum("n"))
            .first()[0]
        )

    assert sum_values(None) is None
    assert sum_values(2**63 - 1, 2**63 - 1, -(2**63)) == 2**63 - 2
    with pytest.raises(PySparkException, match="the sum of n exceeds 64 bits"):
        sum_values(2**63 - 1, 1)
