"""Parsing and validation of index constituents from manually maintained CSV files."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.sources.schemas import INDEX_LABELS, INDEX_LIST

_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_COMPLETE_RECORD = rf"\A{_FIELD}(?:,{_FIELD}){{{len(INDEX_LIST) - 1}}}\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines, skipping empty lines and headers, and set ``reason`` on invalid records.

    Spark's CSV reader silently repairs malformed quoting, so each line's format is validated first.
    """
    record = F.col("record")
    records = lines.withColumn(
        "record", F.regexp_replace("csv_line", r"\r\z", "")
    ).filter(~record.isin("", ",".join(INDEX_LIST.names)))
    parsed = records.withColumn(
        "fields", F.from_csv(record, INDEX_LIST.simpleString(), {"escape": '"'})
    )
    fields = {
        name: F.nullif(F.col("fields")[name], F.lit("")) for name in INDEX_LIST.names
    }
    rejection_reason = (
        F.when(~record.rlike(_RECORD), "broken_quoting")
        .when(~record.rlike(_COMPLETE_RECORD), "wrong_field_count")
        .when(F.col("ticker").isNull(), "empty_ticker")
    )
    return (
        parsed.withColumns(fields)
        .withColumn("reason", rejection_reason)
        .drop("record", "fields")
    )


def get_raw_table_name(list_name: str) -> str:
    """Return a list's raw table name, sanitised to prevent collisions and path traversal."""
    if list_name in INDEX_LABELS:
        return list_name
    slug = re.sub("[^a-z0-9]", "_", list_name.lower())[:40]
    digest = hashlib.sha256(list_name.encode()).hexdigest()[:12]
    return f"list_{slug}" if slug == list_name else f"list_{slug}_{digest}"


def select_valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(
        "line_id", "list_name", *INDEX_LIST.names
    )


def select_rejected_records(parsed: DataFrame) -> DataFrame:
    return parsed.dropna(subset="reason").select(
        "line_id", "list_name", "csv_line", "reason"
    )


def summarize_index_lists(entries: DataFrame) -> DataFrame:
    """Count the entries, null names, null sectors and duplicated tickers in each list."""
    ticker_counts = entries.groupBy("list_name", "ticker").agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("company_name").isNull()).alias("null_names"),
        F.count_if(F.col("sector").isNull()).alias("null_sectors"),
    )
    return ticker_counts.groupBy("list_name").agg(
        *[
            F.sum(name).alias(name)
            for name in ("entries", "null_names", "null_sectors")
        ],
        F.count_if(F.col("entries") > 1).alias("repeated_tickers"),
    )


def diff_index_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the tickers that were ``added``, ``removed`` or ``changed`` in each list."""
    entry_columns = ["list_name", *INDEX_LIST.names]
    combined = old.select(*entry_columns, F.lit(False).alias("is_new")).unionByName(
        new.select(*entry_columns, F.lit(True).alias("is_new"))
    )
    entries = combined.groupBy(*entry_columns).agg(
        F.bool_or(~F.col("is_new")).alias("in_old"), F.bool_or("is_new").alias("in_new")
    )
    change_type = (
        F.when(~F.bool_or("in_old"), "added")
        .when(~F.bool_or("in_new"), "removed")
        .when(F.bool_or(F.col("in_old") != F.col("in_new")), "changed")
    )
    return (
        entries.groupBy("list_name", "ticker").agg(change_type.alias("change")).dropna()
    )
