"""Schemas for the provider responses, index lists and raw tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Maps each index list's table name to its index label.
INDEX_LABELS = {"sp100_tickers": "S&P 100", "asx200_tickers": "ASX 200"}

STATEMENT_TYPES = ("income_statement", "balance_sheet", "cash_flow")

# Mappings from the provider's company profile keys to column names.
PROFILE_TEXT_KEYS = {
    "shortName": "company_name",
    "sector": "sector",
    "industry": "industry",
    "country": "country",
    "currency": "currency",
    "quoteType": "quote_type",
}
PROFILE_INTEGER_KEYS = {"marketCap": "market_cap"}
PROFILE_RATIO_KEYS = {
    "beta": "beta",
    "trailingPE": "pe_ratio_ttm",
    "forwardPE": "pe_ratio_forward",
    "priceToBook": "price_to_book",
    "dividendYield": "dividend_yield",
    "trailingEps": "eps_ttm",
    "returnOnEquity": "return_on_equity",
    "returnOnAssets": "return_on_assets",
    "debtToEquity": "debt_to_equity",
    "currentRatio": "current_ratio",
    "operatingMargins": "operating_margin",
    "profitMargins": "profit_margin",
    "grossMargins": "gross_margin",
    "revenueGrowth": "revenue_growth_yoy",
    "earningsGrowth": "earnings_growth_yoy",
}
RATIO_COLUMNS = tuple(PROFILE_RATIO_KEYS.values())

PRICE_COLUMNS = ("open_", "high_", "low_", "close_")

# Natural keys for price bars and statement metrics, and the sort key for a ticker's fetches.
BAR_KEY = ("ticker", "date_")
FINANCIALS_KEY = ("ticker", "period_end", "statement_type", "metric_name")
FETCH_ORDER = ("fetched_at", "fetch_id")

_TICKER_FIELD = StructField("ticker", StringType(), nullable=False)
_AUDIT_FIELDS = [
    StructField("ingested_at", TimestampType(), nullable=False),
    StructField("source", StringType(), nullable=False),
]
_FETCH_FIELDS = [
    StructField("fetch_id", LongType(), nullable=False),
    _TICKER_FIELD,
    StructField("fetched_at", TimestampType(), nullable=False),
]

RAW_DAILY_PRICES = StructType(
    [
        _TICKER_FIELD,
        StructField("date_", DateType(), nullable=False),
        *[StructField(name, DoubleType()) for name in PRICE_COLUMNS],
        StructField("volume_", LongType()),
        *_AUDIT_FIELDS,
    ]
)

RAW_COMPANY_INFO = StructType(
    [
        _TICKER_FIELD,
        *[StructField(name, StringType()) for name in PROFILE_TEXT_KEYS.values()],
        *[StructField(name, LongType()) for name in PROFILE_INTEGER_KEYS.values()],
        *[StructField(name, DoubleType()) for name in RATIO_COLUMNS],
        *_AUDIT_FIELDS,
    ]
)

RAW_FINANCIALS = StructType(
    [
        _TICKER_FIELD,
        StructField("period_end", DateType(), nullable=False),
        StructField("statement_type", StringType(), nullable=False),
        StructField("metric_name", StringType(), nullable=False),
        StructField("value", DoubleType()),
        *_AUDIT_FIELDS,
    ]
)

INDEX_LIST = StructType(
    [
        StructField(name, StringType())
        for name in ("ticker", "company_name", "sector", "exchange")
    ]
)

INDEX_LIST_LINES = StructType(
    [
        StructField("line_id", LongType(), nullable=False),
        StructField("list_name", StringType(), nullable=False),
        StructField("csv_line", StringType()),
    ]
)

JSON_PAYLOADS = StructType([*_FETCH_FIELDS, StructField("body", StringType())])

_METRIC_ROW = StructType(
    [StructField("metric", StringType()), StructField("cells", ArrayType(StringType()))]
)
_STATEMENT_FRAME = StructType(
    [
        StructField("periods", ArrayType(StringType())),
        StructField("metric_rows", ArrayType(_METRIC_ROW)),
    ]
)
STATEMENT_PAYLOADS = StructType(
    [*_FETCH_FIELDS, *[StructField(name, _STATEMENT_FRAME) for name in STATEMENT_TYPES]]
)

FX_RATES = StructType(
    [
        StructField("currency", StringType(), nullable=False),
        StructField("rate_date", DateType(), nullable=False),
        StructField("usd_per_unit", DoubleType()),
        StructField("ingested_at", TimestampType(), nullable=False),
    ]
)

INDEX_MEMBERSHIP = StructType(
    [
        _TICKER_FIELD,
        StructField("market_index", StringType(), nullable=False),
        StructField("joined_on", DateType()),
        StructField("left_on", DateType()),
    ]
)

INPUT_SCHEMAS = {
    "raw_daily_prices": RAW_DAILY_PRICES,
    "raw_company_info": RAW_COMPANY_INFO,
    "raw_financials": RAW_FINANCIALS,
    **dict.fromkeys(INDEX_LABELS, INDEX_LIST),
    "index_list_lines": INDEX_LIST_LINES,
    "price_payloads": JSON_PAYLOADS,
    "info_payloads": JSON_PAYLOADS,
    "statement_payloads": STATEMENT_PAYLOADS,
    "fx_rates": FX_RATES,
    "index_membership": INDEX_MEMBERSHIP,
}
