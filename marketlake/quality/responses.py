"""Audits of provider responses before they are loaded into the raw tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.json import is_empty_object, parse_document
from marketlake.ingest.profiles import parse_ratio
from marketlake.operators.frames import union_all
from marketlake.sources.schemas import (
    FETCH_ORDER,
    PROFILE_RATIO_KEYS,
    PROFILE_TEXT_KEYS,
    PROFILE_INTEGER_KEYS,
    STATEMENT_TYPES,
)

FEED_INPUTS = {
    "prices": "price_payloads",
    "info": "info_payloads",
    "statements": "statement_payloads",
}


def has_content(feed: str) -> Column:
    """Return true if a response has data, false if it is valid but empty, and null if it failed."""
    if feed == "prices":
        return F.array_size(parse_document("body", "array<string>")) > 0
    if feed == "info":
        is_object = parse_document("body", "struct<symbol: string>").isNotNull()
        return F.when(is_object, ~is_empty_object("body"))
    has_data = F.exists(
        F.array(*STATEMENT_TYPES),
        lambda statement: (F.size(statement["periods"]) > 0)
        & (F.size(statement["metric_rows"]) > 0),
    )
    return F.when(F.coalesce(*STATEMENT_TYPES).isNotNull(), has_data.eqNullSafe(True))


def classify_fetches(feed: str, fetches: DataFrame) -> DataFrame:
    """Replace each fetch's body with an ``ok`` flag from ``has_content`` to avoid shuffling it."""
    ok = has_content(feed).alias("ok")
    return fetches.select(
        F.lit(feed).alias("feed"), "fetch_id", "ticker", "fetched_at", ok
    )


def outcome_counts() -> dict[str, Column]:
    """Return a count expression per outcome, for use on deduplicated ``classify_fetches`` rows."""
    ok = F.col("ok")
    conditions = {"ok_fetches": ok, "empty_fetches": ~ok, "failed_fetches": ok.isNull()}
    return {name: F.count_if(condition) for name, condition in conditions.items()}


def count_outcomes_by_ticker(
    fetches: Mapping[str, DataFrame], universe: DataFrame
) -> DataFrame:
    """Count successful, empty and failed fetches per universe ticker and feed."""
    outcomes = union_all(
        classify_fetches(feed, df) for feed, df in fetches.items()
    ).distinct()
    count_exprs = outcome_counts()
    fetch_stats = outcomes.groupBy("ticker", "feed").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        F.max(F.when(F.col("ok"), F.col("fetched_at"))).alias("last_ok_at"),
    )
    expected = universe.withColumn("feed", F.explode(F.lit(list(fetches))))
    return expected.join(fetch_stats, ["ticker", "feed"], "left").fillna(
        0, list(count_exprs)
    )


def profile_payload_keys(fetches: DataFrame) -> DataFrame:
    """Summarise occurrences, nulls and parse failures per top-level key of the profile responses.

    ``unreadable_values`` counts the values of mapped numeric keys that ingestion converts to null.
    """
    numeric_keys = [*PROFILE_INTEGER_KEYS, *PROFILE_RATIO_KEYS]
    key, value = F.col("payload_key"), F.col("value")
    fields = F.posexplode(parse_document("body", "map<string, string>"))
    entries = fetches.select(
        *FETCH_ORDER, fields.alias("place", "payload_key", "value")
    )
    is_unparseable = (
        key.isin(numeric_keys) & value.isNotNull() & parse_ratio(value).isNull()
    )
    # Deduplicate fetches and keep the last value of each repeated key in a single aggregation.
    last_values = entries.groupBy(*FETCH_ORDER, key).agg(
        F.max_by(value.isNull(), "place").alias("is_null"),
        F.max_by(is_unparseable, "place").alias("unreadable"),
    )
    return last_values.groupBy(key).agg(
        key.isin(*PROFILE_TEXT_KEYS, *numeric_keys).alias("mapped"),
        F.count("*").alias("fetches"),
        F.count_if("is_null").alias("null_values"),
        F.when(key.isin(numeric_keys), F.count_if("unreadable")).alias(
            "unreadable_values"
        ),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
