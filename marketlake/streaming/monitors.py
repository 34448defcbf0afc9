"""Running ingestion metrics for the data feeds.

Incrementing a count is not idempotent. Delivery counts live in Spark's state store, which provides
exactly-once semantics on replay. Fetch outcomes are deduplicated by fetch ID, and the counts for
each affected day are recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.dates import utc_date
from marketlake.quality.responses import outcome_counts
from marketlake.session import checkpoint
from marketlake.sources.lakehouse import Lakehouse
from marketlake.sources.merge import append_missing, replace_keys, get_existing_rows

LATE_AFTER_DAYS = 3


def compute_load_statistics(deliveries: DataFrame) -> DataFrame:
    """Aggregate row counts, null closes, late arrivals and date ranges by load date and source."""
    delay_days = F.datediff("load_date", "date_")
    return (
        deliveries.withColumn("load_date", utc_date("ingested_at"))
        .groupBy("load_date", "source")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(F.col("close_").isNull()).alias("null_closes"),
            F.count_if(delay_days > LATE_AFTER_DAYS).alias("late_deliveries"),
            F.max(delay_days).alias("max_delay_days"),
            F.min("date_").alias("first_date"),
            F.max("date_").alias("last_date"),
        )
    )


def update_load_statistics(lake: Lakehouse, days: DataFrame) -> None:
    lake.table("live", "load_monitor").overwrite(days)


def update_daily_outcomes(lake: Lakehouse, outcomes: DataFrame) -> None:
    """Update the counts of distinct successful, empty and failed fetches per UTC day and feed."""
    group_keys = ["fetch_date", "feed"]
    fetch_date = utc_date("fetched_at").alias("fetch_date")
    incoming = checkpoint(
        outcomes.select(fetch_date, "feed", "fetch_id", "ok").distinct()
    )
    state_table = lake.table("state", "fetch_outcomes").create(
        incoming.schema, "fetch_date"
    )
    append_missing(state_table, incoming, ["feed", "fetch_id"])
    count_exprs = [count.alias(name) for name, count in outcome_counts().items()]
    daily_counts = (
        get_existing_rows(state_table, incoming, group_keys)
        .groupBy(*group_keys)
        .agg(*count_exprs)
    )
    table = lake.table("live", "fetch_health").create(daily_counts.schema)
    replace_keys(
        table, incoming.select(*group_keys).distinct(), group_keys, daily_counts
    )
