"""Micro-batch handlers that maintain latest closes and weekly bars from price deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.analytics.bars import resample_bars
from marketlake.functions.dates import week_start
from marketlake.functions.numbers import finite
from marketlake.functions.returns import simple_return
from marketlake.models.silver import get_latest_bars
from marketlake.operators.frames import get_latest_records, top_n_per_key
from marketlake.sources.lakehouse import Lakehouse
from marketlake.sources.merge import (
    append_and_compact,
    upsert_combined,
    replace_keys,
    get_existing_rows,
)

_BAR_KEY = ["ticker", "date"]


def append_and_get_affected_spans(
    lake: Lakehouse, log_name: str, bars: DataFrame, span_column: str
) -> tuple[DataFrame, DataFrame]:
    """Append ``bars`` to a log and return the affected (ticker, span) keys and their latest bars.

    ``span_column`` holds the first day of each bar's week or year. The log is append-only, so
    replaying a batch only adds duplicates.
    """
    keys = ["ticker", span_column]
    previous_snapshot = lake.table("state", log_name)
    appended_bars = append_and_compact(
        lake.table("state", log_name).create(bars.schema, span_column), bars
    )
    affected_keys = appended_bars.select(*keys).distinct()
    if not previous_snapshot.exists:
        return affected_keys, appended_bars
    deliveries = get_existing_rows(previous_snapshot, appended_bars, keys).unionByName(
        appended_bars
    )
    return affected_keys, get_latest_records(deliveries, _BAR_KEY)


def update_weekly_bars(lake: Lakehouse, deliveries: DataFrame) -> None:
    """Recompute the weeks affected by the deliveries, deleting any week left without closes."""
    bars = get_latest_bars(deliveries.drop("source")).withColumn(
        "week_start", week_start("date")
    )
    affected_keys, affected_bars = append_and_get_affected_spans(
        lake, "weekly_bar_inputs", bars, "week_start"
    )
    weekly_bars = resample_bars(affected_bars, "week_start")
    table = lake.table("live", "weekly_bars").create(weekly_bars.schema, "week_start")
    replace_keys(table, affected_keys, affected_keys.columns, weekly_bars)


def update_latest_closes(lake: Lakehouse, deliveries: DataFrame) -> None:
    """Upsert each ticker's latest close. Its last two bars are all the state later batches need."""
    bars = deliveries.select(
        "ticker",
        F.col("date_").alias("date"),
        finite("close_").alias("close"),
        "ingested_at",
    )

    def merge_closes(df: DataFrame) -> DataFrame:
        return _get_latest_closes(df.select("ticker", F.inline("last_bars")))

    upsert_combined(
        lake.table("live", "latest_close"),
        _get_latest_closes(bars),
        ["ticker"],
        merge_closes,
        "ticker",
    )


def _get_latest_closes(bars: DataFrame) -> DataFrame:
    last_two_bars = top_n_per_key(
        get_latest_records(bars, _BAR_KEY), ["ticker"], [F.desc("date")], 2, "age"
    )
    bars_by_date_desc = F.sort_array(
        F.collect_list(F.struct("date", "close", "ingested_at")), asc=False
    )
    latest = F.get("last_bars", 0)
    previous = F.get("last_bars", 1)
    return (
        last_two_bars.groupBy("ticker")
        .agg(bars_by_date_desc.alias("last_bars"))
        .select(
            "ticker",
            latest["date"].alias("date"),
            latest["close"].alias("close"),
            previous["close"].alias("prev_close"),
            simple_return(latest["close"], previous["close"]).alias("daily_return"),
            latest["ingested_at"].alias("ingested_at"),
            "last_bars",
        )
    )
