"""Constants and default dates shared by all jobs."""

from datetime import date, datetime, timezone

TRADING_DAYS_PER_YEAR = 252
RETURN_DECIMALS = 6

# Lookback window, in calendar days, for the covariance matrix and everything derived from it.
LOOKBACK_DAYS = 252

# Source label added to ingested rows, and the earliest price date to load.
FEED_SOURCE = "market_feed"
HISTORY_START = date(2015, 1, 1)

# Minimum number of overlapping return dates; with fewer, a correlation is too noisy to use.
MIN_COMMON_DAYS = 60


def now() -> datetime:
    """Return the current UTC time, used as the default run timestamp."""
    return datetime.now(timezone.utc)


def today(timestamp: datetime | None = None) -> date:
    """Return the UTC date of ``timestamp``, defaulting to the current time."""
    return (timestamp or now()).astimezone(timezone.utc).date()
