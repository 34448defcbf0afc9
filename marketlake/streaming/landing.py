"""Micro-batch handlers for provider responses and financial statement line items."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.defaults import FEED_SOURCE
from marketlake.ingest.prices import typed_bars, with_entries
from marketlake.ingest.profiles import fetched_profiles
from marketlake.models import silver
from marketlake.operators.frames import latest_rows
from marketlake.session import checkpoint, run_concurrently
from marketlake.sources.lakehouse import Lakehouse
from marketlake.sources.merge import (
    append_and_compact,
    broadcast_if_small,
    upsert_combined,
    filter_new_rows,
)
from marketlake.sources.schemas import (
    BAR_KEY,
    PRICE_COLUMNS,
    RAW_COMPANY_INFO,
    RAW_DAILY_PRICES,
)


def land_price_responses(lake: Lakehouse, fetches: DataFrame) -> None:
    """Append the bars from unprocessed fetches and quarantine unparseable responses.

    The bars are also written to the raw price table that feeds the models. Each response body is
    parsed once and is not shuffled. Fetches are deduplicated against a narrow state table of fetch
    IDs, which is written last. Until then, its version identifies the batch, so a replay skips
    tables that have already committed that batch.
    """
    failed_body = F.when(F.isnull("entries"), F.col("body"))
    row_id = F.monotonically_increasing_id()
    parsed = checkpoint(
        with_entries(fetches).withColumns({"body": failed_body, "row": row_id})
    )
    unique_fetches = parsed.groupBy("fetch_id", "fetched_at").agg(
        F.min("row").alias("row")
    )
    state_table = lake.table("state", "price_fetches").create(
        unique_fetches.drop("row").schema, "fetched_at"
    )
    new_fetches = checkpoint(filter_new_rows(state_table, unique_fetches, ["fetch_id"]))
    new_responses = parsed.join(
        broadcast_if_small(new_fetches.select("row")), "row", "left_semi"
    )

    columns = (
        "fetch_id",
        "bar_no",
        "ticker",
        "date_",
        *PRICE_COLUMNS,
        "volume_",
        "ingested_at",
    )
    bars = checkpoint(
        typed_bars(new_responses).withColumnRenamed("fetched_at", "ingested_at")[
            [*columns]
        ]
    )
    deduplicated_bars = latest_rows(
        bars, [*BAR_KEY, "ingested_at"], ["fetch_id", "bar_no"]
    )
    deliveries = deduplicated_bars.withColumn("source", F.lit(FEED_SOURCE)).select(
        *RAW_DAILY_PRICES.names
    )
    reason = (
        F.when(F.col("body").isNull(), "no_body")
        .otherwise("not_a_json_array")
        .alias("reason")
    )
    failed_responses = new_responses.filter("entries IS NULL").select(
        "fetch_id", "ticker", "fetched_at", "body", reason
    )

    def append_idempotently(
        layer: str, name: str, df: DataFrame, partition_by: str | None
    ) -> None:
        table = lake.table(layer, name)
        commit_metadata = {"after_fetches": state_table.version}
        if table.notes != commit_metadata:
            append_and_compact(
                table.create(df.schema, partition_by), df, commit_metadata
            )

    run_concurrently(
        lake.spark,
        partial(append_idempotently, "live", "fetched_bars", bars, "ingested_at"),
        partial(append_idempotently, "raw", "raw_daily_prices", deliveries, "date_"),
        partial(
            append_idempotently, "quarantine", "price_responses", failed_responses, None
        ),
    )
    append_and_compact(state_table, new_fetches.drop("row"))
    lake.serve("raw", "raw_daily_prices")


def update_companies(lake: Lakehouse, fetches: DataFrame) -> None:
    """Upsert each ticker's latest usable profile, storing ``fetch_id`` as a future tiebreaker."""
    profiles = (
        fetched_profiles(fetches)
        .filter("usable")
        .withColumns({"ingested_at": F.col("fetched_at"), "source": F.lit(FEED_SOURCE)})
        .select(*RAW_COMPANY_INFO.names, "fetch_id")
    )
    get_latest = partial(
        latest_rows, keys=["ticker"], order_by=["ingested_at", "fetch_id"]
    )
    upsert_combined(
        lake.table("live", "company_info"),
        get_latest(profiles),
        ["ticker"],
        get_latest,
        "ticker",
    )


def update_statements(lake: Lakehouse, figures: DataFrame) -> None:
    """Pivot statement line items and upsert them into the wide financials table."""
    table = lake.table("live", "financials")
    keys = ["ticker", "period_end"]
    upsert_combined(
        table,
        silver.build_financials(figures),
        keys,
        silver.combine_periods,
        "period_end",
    )
