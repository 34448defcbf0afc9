"""Data quality suites: 24 checks on the raw tables and index lists, and 36 on the models."""

from marketlake.quality.checks import accepted_values, not_null, unique
from marketlake.sources.schemas import (
    BAR_KEY,
    FINANCIALS_KEY,
    INDEX_LABELS,
    STATEMENT_TYPES,
)

_AUDIT_CHECKS = not_null("ingested_at", "source")
_TICKER_KEY_CHECKS = [*not_null("ticker"), unique("ticker")]
_BAR_CHECKS = not_null(*BAR_KEY, "close_")
_FINANCIALS_CHECKS = [
    *not_null(*FINANCIALS_KEY),
    accepted_values("statement_type", STATEMENT_TYPES),
]
_PERIOD_CHECKS = not_null("ticker", "period_end", "fiscal_year")

SOURCE_CHECKS = {
    "raw_daily_prices": _BAR_CHECKS + _AUDIT_CHECKS,
    "raw_company_info": _TICKER_KEY_CHECKS + _AUDIT_CHECKS,
    "raw_financials": _FINANCIALS_CHECKS + _AUDIT_CHECKS,
    **dict.fromkeys(
        INDEX_LABELS, _TICKER_KEY_CHECKS + not_null("company_name", "sector")
    ),
}

MODEL_CHECKS = {
    "bronze_daily_prices": _BAR_CHECKS,
    "bronze_company_info": _TICKER_KEY_CHECKS,
    "bronze_financials": _FINANCIALS_CHECKS,
    "silver_daily_prices": not_null("ticker", "date", "close"),
    "silver_company_info": _TICKER_KEY_CHECKS,
    "silver_financials": _PERIOD_CHECKS,
    "dim_security": [
        *_TICKER_KEY_CHECKS,
        # A failed profile fetch leaves these columns null until the next load.
        *not_null("company_name", "sector", severity="warn"),
        *not_null("market_index"),
        accepted_values("market_index", INDEX_LABELS.values()),
    ],
    "fact_security_snapshot": [
        *_TICKER_KEY_CHECKS,
        *not_null("trading_days", "annualised_return", "annualised_volatility"),
    ],
    "fact_annual_financials": _PERIOD_CHECKS,
    "fact_return_covariance": [
        *not_null("ticker_a", "ticker_b", "common_trading_days"),
        # Correlation is undefined for a constant series or a single common trading day.
        *not_null("correlation", severity="warn"),
    ],
}

ALL_CHECKS = {**SOURCE_CHECKS, **MODEL_CHECKS}
