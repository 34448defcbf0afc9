"""Synthetic market data, far dirtier than any real feed, including deliberately malformed text."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

from marketlake.models.silver import METRICS
from marketlake.sources.schemas import (
    PROFILE_RATIO_KEYS,
    PROFILE_TEXT_KEYS,
    RATIO_COLUMNS,
)
from tests.builders import (
    make_bar,
    make_company,
    make_fetch,
    make_line_item,
    make_quote,
    make_membership,
    make_statement,
    write_inputs,
)

TICKERS = [
    "",
    " A",
    "a",
    "A",
    "B-1",
    "C.AX",
    "c.ax",
    "D.AX",
    "É",
    "Ｚ",
    "𝒵",
    "FLAT",
    "BUSY",
    "ONE",
]
SECTORS = ["Banks", "Banks", "Banks", "Mines", "Mines", "banks", " Mines ", "", None]

_EDGE_CASE_NUMBERS = [None, None, math.nan, math.inf, -math.inf, 0.0, -3.5]
_EDGE_CASE_JSON = [
    None,
    "NaN",
    "Infinity",
    "N/A",
    "",
    "1,5",
    "12.5",
    "-3",
    "0x10",
    "1d",
    True,
    {},
    [1],
]
_MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    " { } ",
    "[{",
]


def write_edge_case_inputs(folder: Path, seed: int = 7) -> str:
    rng = Random(seed)

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    def generate_index_entries(tickers: list[str | None]) -> list[dict]:
        return [
            {
                "ticker": ticker,
                "company_name": rng.choice(["Works", None]),
                "sector": rng.choice(SECTORS),
                "exchange": rng.choice(["NYSE", "ASX", None]),
            }
            for ticker in tickers
        ]

    return write_inputs(
        folder,
        raw_daily_prices=shuffle_with_duplicates(_generate_prices(rng)),
        raw_company_info=_generate_companies(rng),
        raw_financials=shuffle_with_duplicates(_generate_financials(rng)),
        sp100_tickers=shuffle_with_duplicates(
            generate_index_entries([*TICKERS[:5], *TICKERS[9:], "A", None, "UNKNOWN"])
        ),
        asx200_tickers=generate_index_entries([*TICKERS[4:8], None]),
        index_list_lines=_generate_index_lines(rng),
        price_payloads=shuffle_with_duplicates(_generate_price_fetches(rng)),
        info_payloads=shuffle_with_duplicates(_generate_profile_fetches(rng)),
        statement_payloads=shuffle_with_duplicates(_generate_statement_fetches(rng)),
        fx_rates=shuffle_with_duplicates(_generate_fx_rates(rng)),
        index_membership=shuffle_with_duplicates(_generate_memberships(rng)),
    )


def _maybe_replace(
    rng: Random, value: object, replacements: list, probability: float
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_fx_rates(rng: Random) -> list[dict]:
    return [
        {
            "currency": currency,
            "rate_date": date(2022, 6, 1) + timedelta(days=offset),
            "usd_per_unit": _maybe_replace(
                rng, rng.uniform(0.5, 0.9), _EDGE_CASE_NUMBERS, 0.2
            ),
            "ingested_at": ingested_at,
        }
        for currency in ("AUD", "aud", "USD")
        for offset in rng.sample(range(1400), 150)
        for ingested_at in range(rng.randint(1, 3))
    ]


def _generate_memberships(rng: Random) -> list[dict]:
    boundary_dates = [
        None,
        "2024-10-01",
        "2025-01-04",
        "2025-06-02",
        "2025-11-01",
        "2025-12-29",
    ]
    return [
        make_membership(
            ticker,
            *rng.choices(boundary_dates, k=2),
            rng.choice(["S&P 100", "ASX 200"]),
        )
        for ticker in [*TICKERS[1:], "UNKNOWN"] * 6
    ]


def _generate_prices(rng: Random) -> list[dict]:
    dates = [date(2024, 9, 2) + timedelta(days=offset) for offset in range(490)]
    market_returns = [rng.gauss(0, 0.02) for _ in dates]
    rows = [
        make_bar("ONE", dates[300], 5),
        make_bar("NEGATIVE", dates[0], -2),
        make_bar("NEGATIVE", dates[400], 3),
    ]
    for ticker in TICKERS[:-1]:
        price = rng.uniform(1, 90)
        noise_std = rng.choice([0.004, 0.012, 0.05])
        end_index = rng.choice([len(dates), len(dates), 486, 470])
        weekend = (4, 5) if ticker.endswith(".AX") else (5, 6)
        for bar_date, market_return in list(zip(dates, market_returns))[
            rng.randrange(20) : end_index
        ]:
            price *= (
                1
                if ticker == "FLAT"
                else math.exp(market_return + rng.gauss(0, noise_std))
            )
            if bar_date.weekday() in weekend or rng.random() < 0.02:
                continue
            ingest_minutes = [
                1380,
                *(rng.sample(range(1320, 1380), 8) if ticker == "BUSY" else []),
            ]
            if rng.random() < 0.05:
                ingest_minutes.append(rng.randrange(1500, 200_000))
            for ingest_minute in ingest_minutes:
                drift = (
                    1
                    if ingest_minute == 1380 or ticker == "FLAT"
                    else rng.uniform(0.99, 1.01)
                )
                rows.append(
                    _generate_bar(rng, ticker, bar_date, price * drift, ingest_minute)
                )
            if ticker == "A" and bar_date < date(2024, 11, 1):
                rows.append(make_bar(ticker, bar_date, price / 2, "2025-11-03T05:00"))
    return rows


def _generate_bar(
    rng: Random, ticker: str, bar_date: date, close: float, ingest_minute: int
) -> dict:
    return make_bar(
        ticker,
        bar_date,
        _maybe_replace(rng, close, _EDGE_CASE_NUMBERS, 0.02),
        (
            datetime.combine(bar_date, time()) + timedelta(minutes=ingest_minute)
        ).isoformat(),
        open_=_maybe_replace(
            rng, close * rng.uniform(0.98, 1.02), _EDGE_CASE_NUMBERS, 0.1
        ),
        high_=_maybe_replace(rng, close * 1.019, _EDGE_CASE_NUMBERS, 0.1),
        low_=_maybe_replace(rng, close * 0.981, _EDGE_CASE_NUMBERS, 0.1),
        volume_=_maybe_replace(rng, rng.randrange(10**6), [None, -5, 0], 0.2),
        source=rng.choice(["feed", "Feed", "backup"]),
    )


def _generate_companies(rng: Random) -> list[dict]:
    edge_case_ratios = [None, math.nan, math.inf, -2.0, 2.0]
    return [
        make_company(
            ticker,
            company_name=rng.choice(['Works, "The"', "Société", "", None]),
            sector=rng.choice(SECTORS),
            industry=rng.choice(["Large", "Small", None]),
            country=rng.choice(["Here", "There", None]),
            currency=rng.choice(["USD", "USD", "USD", "AUD", "AUD", "usd", None]),
            market_cap=_maybe_replace(
                rng, rng.randrange(10**6, 10**11), [None, 0, -7], 0.15
            ),
            **{
                name: _maybe_replace(rng, rng.uniform(0.1, 30), edge_case_ratios, 0.25)
                for name in RATIO_COLUMNS
            },
        )
        for ticker in [*TICKERS[:2], *TICKERS[3:], "PROFILE ONLY"]
    ]


def _generate_financials(rng: Random) -> list[dict]:
    metric_keys = [
        (statement_type, name)
        for statement_type, metrics in METRICS.items()
        for name in metrics
    ]
    metric_keys += [
        ("cash_flow", "Net Income"),
        ("income", "EBITDA"),
        ("balance_sheet", "total debt "),
    ]
    periods = ["2022-12-31", "2023-12-31", "2024-01-31", "2024-12-31", "2025-06-30"]
    ingest_times = [
        "2024-10-01T23:59",
        "2025-02-03T00:00",
        "2025-02-03T12:30",
        "2025-08-15T13:00",
    ]
    return [
        {
            **make_line_item(ticker, period, name, None, statement_type, ingested_at),
            "value": _maybe_replace(
                rng, rng.uniform(1e6, 1e9), [None, math.nan, 0.0, -4e7], 0.15
            ),
            "source": rng.choice(["feed", "Feed", "ébauche"]),
        }
        for ticker in [*TICKERS[1:], "FIGURES ONLY"]
        for period in rng.sample(periods, rng.randint(1, 5))
        for statement_type, name in metric_keys
        for ingested_at in rng.sample(ingest_times, rng.choice([0, 1, 1, 1, 1, 2, 3]))
    ]


def _generate_index_lines(rng: Random) -> list[dict]:
    field_values = [
        "Works",
        "Works",
        "",
        '""',
        '"a, b"',
        '"say ""hi"""',
        '5" disc',
        " pad ",
        "É",
        '"op',
    ]
    lines = [None, "", "\r", "ticker,company_name,sector,exchange\r", ",no,ticker,NYSE"]
    for ticker in TICKERS * 4:
        other_fields = rng.choices(field_values, k=rng.choice([2, 3, 3, 3, 3, 4]))
        lines.append(",".join([ticker, *other_fields]) + rng.choice(["", "", "\r"]))
    list_names = ["sp100_tickers", "asx200_tickers"]
    return [
        {"line_id": line_id, "list_name": rng.choice(list_names), "csv_line": line}
        for line_id, line in enumerate(lines)
    ]


def _generate_fetches(rng: Random, bodies: list) -> list[dict]:
    def maybe_corrupt(text: str) -> str | None:
        return _maybe_replace(
            rng, text, [*_MALFORMED_BODIES, text[:-1], text + "x"], 0.25
        )

    fetch_times = [
        "2026-01-10",
        "2026-01-10T00:01",
        "2026-01-10T00:02",
        "2026-02-01",
        "2026-03-15",
    ]
    return [
        make_fetch(
            fetch_id,
            rng.choice(TICKERS),
            maybe_corrupt(json.dumps(body)),
            rng.choice(fetch_times),
        )
        for fetch_id, body in enumerate(bodies)
    ]


def _generate_price_fetches(rng: Random) -> list[dict]:
    dates = [str(date(2025, 12, 24) + timedelta(days=offset)) for offset in range(20)]
    dates += ["2014-12-31", "2015-01-01", "2026-03-31", "2026-04-01", "2026-02-30"]

    def generate_quote() -> object:
        numeric_fields = {
            key: _maybe_replace(
                rng, round(rng.uniform(1, 500), 3), [*_EDGE_CASE_JSON, 1e30], 0.15
            )
            for key in rng.sample(
                ["Open", "High", "Low", "Close", "Volume", "Extra"], 5
            )
        }
        quote = make_quote(
            rng.choice(dates), None, rng.choice(["-05:00", "+11:00", "+05:30", "Z"])
        )
        timestamp = _maybe_replace(
            rng, quote["Date"], [None, "NaT", "2026-01-05", 5], 0.1
        )
        convert_case = rng.choice([str, str, str.lower, str.upper, str.swapcase])
        payload = {
            convert_case(key): value
            for key, value in {"Date": timestamp, **numeric_fields}.items()
        }
        return _maybe_replace(rng, payload, [None, 3, {}], 0.05)

    return _generate_fetches(
        rng, [[generate_quote() for _ in range(rng.randint(1, 9))] for _ in range(120)]
    )


def _generate_profile_fetches(rng: Random) -> list[dict]:
    def generate_profile() -> dict:
        edge_case_texts = ["", "É", None, 5, {"a": 1}]
        edge_case_numbers = [*_EDGE_CASE_JSON, 1e30, "2e3"]
        text_fields = {
            key: _maybe_replace(rng, "Same", edge_case_texts, 0.08)
            for key in PROFILE_TEXT_KEYS
        }
        numeric_fields = {
            key: _maybe_replace(
                rng, round(rng.uniform(-9e6, 9e9), 2), edge_case_numbers, 0.3
            )
            for key in rng.sample(
                [*PROFILE_RATIO_KEYS, "marketCap", "pegRatio", "Beta"], 15
            )
        }
        return _maybe_replace(
            rng, {**text_fields, **numeric_fields}, [{"unmapped": 1}], 0.05
        )

    return _generate_fetches(rng, [generate_profile() for _ in range(90)])


def _generate_statement_fetches(rng: Random) -> list[dict]:
    periods = [
        "2025-12-31",
        "2025-06-30",
        "2024-12-31",
        "2024-12-31",
        "TTM",
        "2024-13-01",
        None,
    ]
    cells = [
        "1200",
        "-3.5",
        "4.2e9",
        "1200",
        "NaN",
        "N/A",
        "--",
        "",
        "1,200",
        "3.1M",
        None,
    ]
    metric_names = ["EBITDA", "Net Income", "Total Debt", "Cash And Cash Equivalents"]

    def generate_statement() -> dict | None:
        names = rng.sample(metric_names, 3)
        metrics = {name: rng.choices(cells, k=rng.randint(2, 5)) for name in names}
        statement = make_statement(rng.sample(periods, 4), **metrics, Unfilled=None)
        statement["metric_rows"] += [
            {"metric": None, "cells": ["1"]},
            None,
            statement["metric_rows"][0],
        ]
        empty_statements = [
            None,
            make_statement([]),
            make_statement(periods),
            {"periods": None, "metric_rows": None},
        ]
        return _maybe_replace(rng, statement, empty_statements, 0.3)

    return [
        {
            **row,
            **(
                {}
                if rng.random() < 0.1
                else {
                    statement_type: generate_statement() for statement_type in METRICS
                }
            ),
        }
        for row in _generate_fetches(rng, [None] * 40)
    ]
