"""Jobs that stream files from ``data`` into the ``live`` tables of the ``output`` lakehouse.

Each job processes the files that arrived since its last run and returns its table. With a trigger
``interval``, such as ``"5 minutes"``, it keeps running instead. ``files_per_batch`` limits the
size of a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.frames import union_all
from marketlake.quality.responses import FEED_INPUTS, classify_fetches
from marketlake.sources.inputs import DataPath, InputResolver
from marketlake.sources.lakehouse import Lakehouse
from marketlake.streaming import landing, monitors, prices, risk
from marketlake.streaming.runner import maintain_live_table

# The load monitor's state is only one row per day and feed, pre-aggregated before the shuffle.
_MONITOR_PARTITIONS = 2


def stream_land_prices(
    spark: SparkSession,
    data: DataPath,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest price responses as typed bars exactly once, quarantining failed responses.

    The bars are also added to ``raw.raw_daily_prices`` so that the next model build includes them.
    """
    inputs = InputResolver(spark, data)
    lake = Lakehouse(spark, output)
    payloads_df = inputs.stream("price_payloads", files_per_batch)
    lake.adopt("raw_daily_prices", inputs, "date_")
    return maintain_live_table(
        lake, "fetched_bars", payloads_df, landing.land_price_responses, interval
    )


def stream_company_info(
    spark: SparkSession,
    data: DataPath,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert company profiles. Failed or out-of-order fetches never overwrite valid data."""
    payloads_df = InputResolver(spark, data).stream("info_payloads", files_per_batch)
    lake = Lakehouse(spark, output)
    companies_df = maintain_live_table(
        lake, "company_info", payloads_df, landing.update_companies, interval
    )
    return companies_df.drop("fetch_id")


def stream_financials_wide(
    spark: SparkSession,
    data: DataPath,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the wide annual statements table as individual metrics arrive."""
    metrics_df = InputResolver(spark, data).stream("raw_financials", files_per_batch)
    lake = Lakehouse(spark, output)
    return maintain_live_table(
        lake, "financials", metrics_df, landing.update_statements, interval
    )


def stream_latest_close(
    spark: SparkSession,
    data: DataPath,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each security's latest close and daily change as bars and corrections arrive."""
    prices_df = InputResolver(spark, data).stream("raw_daily_prices", files_per_batch)
    lake = Lakehouse(spark, output)
    closes_df = maintain_live_table(
        lake, "latest_close", prices_df, prices.update_latest_closes, interval
    )
    return closes_df.drop("last_bars")


def stream_weekly_bars(
    spark: SparkSession,
    data: DataPath,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain weekly bars, recomputing a week when a late bar or a correction arrives."""
    prices_df = InputResolver(spark, data).stream("raw_daily_prices", files_per_batch)
    lake = Lakehouse(spark, output)
    return maintain_live_table(
        lake, "weekly_bars", prices_df, prices.update_weekly_bars, interval
    )


def stream_risk_metrics(
    spark: SparkSession,
    data: DataPath,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the snapshot's risk metrics as new bars, late bars and corrections arrive."""
    prices_df = InputResolver(spark, data).stream("raw_daily_prices", files_per_batch)
    lake = Lakehouse(spark, output)
    return maintain_live_table(
        lake, "risk_metrics", prices_df, risk.update_risk, interval
    )


def stream_load_monitor(
    spark: SparkSession,
    data: DataPath,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor price loads as they arrive: daily volume, missing closes and late bars per feed."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", _MONITOR_PARTITIONS)
    prices_df = InputResolver(session, data).stream(
        "raw_daily_prices", files_per_batch, landed=False
    )
    stats_df = monitors.compute_load_statistics(prices_df)
    update_fn = monitors.update_load_statistics
    return maintain_live_table(
        Lakehouse(spark, output),
        "load_monitor",
        stats_df,
        update_fn,
        interval,
        "complete",
    )


def stream_fetch_health(
    spark: SparkSession,
    data: DataPath,
    output: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count successful, empty and failed fetches per day and feed, however late they arrive."""
    inputs = InputResolver(spark, data)
    lake = Lakehouse(spark, output)
    streams = {
        feed: inputs.stream(name, files_per_batch) for feed, name in FEED_INPUTS.items()
    }
    outcomes_df = union_all(classify_fetches(feed, df) for feed, df in streams.items())
    return maintain_live_table(
        lake, "fetch_health", outcomes_df, monitors.update_daily_outcomes, interval
    )
