"""Deterministic surrogate keys for bars and SCD Type 2 history for company attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.ingest.profiles import fetched_profiles
from marketlake.models.gold import COMPANY_ATTRIBUTES
from marketlake.operators.frames import latest_rows
from marketlake.operators.ordering import (
    with_offset_value,
    with_position,
    with_previous_value,
)
from marketlake.sources.schemas import BAR_KEY


def build_keyed_bars(raw_bars: DataFrame) -> DataFrame:
    """Return each bar's latest close with surrogate keys derived only from ticker and date."""
    bars = raw_bars.groupBy(*BAR_KEY).agg(
        F.max_by("close_", "ingested_at").alias("close"),
        F.max("ingested_at").alias("ingested_at"),
        F.count("*").alias("deliveries"),
    )
    # Dates never contain the separator, so the concatenated key is unique per bar.
    natural_key = F.concat_ws("|", F.col("date_").cast("string"), "ticker")
    return bars.select(
        "ticker",
        F.col("date_").alias("date"),
        F.sha2(natural_key, 256).alias("price_key"),
        F.sha2("ticker", 256).alias("security_key"),
        "close",
        "ingested_at",
        "deliveries",
    )


def build_company_scd2(fetches: DataFrame) -> DataFrame:
    """Build SCD Type 2 history with one row per ticker and period of unchanged attributes.

    Failed fetches are ignored. Reverting to earlier values also starts a new version.
    """
    valid_profiles = fetched_profiles(fetches).filter("usable")
    snapshots = latest_rows(
        valid_profiles, ["ticker", "fetched_at"], ["fetch_id"]
    ).select(
        "ticker",
        F.col("fetched_at").alias("valid_from"),
        F.struct(*COMPANY_ATTRIBUTES).alias("state"),
    )
    lagged = with_previous_value(snapshots, ["ticker"], "valid_from", "state", "before")
    changes = lagged.filter(~F.col("state").eqNullSafe(F.col("before"))).drop("before")
    versions = with_position(changes, ["ticker"], ["valid_from"])
    return with_offset_value(versions, ["ticker"], 1, "valid_from", "valid_to").select(
        "ticker",
        (F.col("position") + 1).cast("int").alias("version"),
        "state.*",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
