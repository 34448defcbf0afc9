"""Incremental updates to the silver price table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.models import silver
from marketlake.session import checkpoint
from marketlake.sources.merge import broadcast_if_small, upsert
from marketlake.sources.table import Partitions, Table

# Metadata keys in ``Table.notes``. Timestamps are microseconds since the Unix epoch.
APPLIED_UNTIL = "applied_until"
PENDING_DELIVERIES_FROM = "deliveries_left_from"
FILES_UNTIL = "files_written_until"
FILES_DIGEST = "files_digest"

_KEY_COLUMNS = ["ticker", "date"]
_FILE_MODIFIED_AT = "_metadata.file_modification_time"


def merge_new_bars(
    table: Table,
    raw_bars: DataFrame,
    until: datetime | None = None,
    metadata: Mapping | None = None,
) -> DataFrame:
    """Upsert unprocessed bars ingested before ``until`` and return the changed rows.

    The table metadata stores a file modification watermark and a digest of all processed files.
    Only newer files are read. The table is fully rebuilt if an older file has been removed,
    modified or added (for example, after a reload), or if the source is not file-based.
    """
    ingested_at = F.col("ingested_at")
    prev_metadata = table.notes
    eligible = raw_bars.filter(ingested_at < until) if until else raw_bars
    files_unchanged, file_state = _compare_file_state(raw_bars, prev_metadata)
    cutoff_micros = until and round(until.timestamp() * 10**6)
    metadata = {
        **(metadata or {}),
        **file_state,
        PENDING_DELIVERIES_FROM: cutoff_micros,
    }
    watermark = prev_metadata.get(APPLIED_UNTIL)
    if (
        not files_unchanged
        or watermark is None
        or (until and cutoff_micros <= watermark)
    ):
        latest_ts = eligible.agg(F.unix_micros(F.max(ingested_at))).first()[0]
        return _rebuild(table, eligible, {**metadata, APPLIED_UNTIL: latest_ts})

    is_new = F.col(_FILE_MODIFIED_AT) > _micros_to_timestamp(prev_metadata[FILES_UNTIL])
    pending = eligible.filter(
        ~is_new
        & (ingested_at >= _micros_to_timestamp(prev_metadata[PENDING_DELIVERIES_FROM]))
    )
    bars = checkpoint(silver.get_latest_bars(eligible.filter(is_new).union(pending)))
    latest_ts = bars.agg(F.unix_micros(F.max(ingested_at))).first()[0]
    changes = (
        _read_as_inserts(table, ())
        if latest_ts is None
        else checkpoint(compute_changed_rows(table, bars))
    )
    upsert(
        table,
        changes,
        _KEY_COLUMNS,
        {**metadata, APPLIED_UNTIL: max(watermark, latest_ts or watermark)},
    )
    return changes


def compute_changed_rows(table: Table, bars: DataFrame) -> DataFrame:
    """Return the silver rows inserted or updated by the materialized ``bars``.

    Includes subsequent rows whose returns change. For each incoming ticker, only rows from its
    earliest incoming date onward are shuffled, plus one preceding close. Other tickers are not
    shuffled unless the batch covers a large share of all tickers.
    """
    first_dates = checkpoint(
        bars.groupBy("ticker").agg(F.min("date").alias("first_date"))
    )
    min_date = first_dates.agg(F.min("first_date")).first()[0]
    first_dates = broadcast_if_small(first_dates)
    existing = (
        table.read_since(min_date)
        .join(first_dates, "ticker")
        .filter("date >= first_date")
    )
    prev_closes = (
        table.read()
        .join(first_dates, "ticker")
        .filter("date < first_date")
        .groupBy("ticker")
        .agg(F.max("date").alias("date"), F.max_by("close", "date").alias("close"))
    )

    value_cols = [name for name in bars.columns if name not in _KEY_COLUMNS]
    incoming = bars.select(*_KEY_COLUMNS, F.struct(*value_cols).alias("new"))
    old, new = F.col("old"), F.col("new")
    use_new = old.isNull() | (new["ingested_at"] > old["ingested_at"])
    latest_values = [
        F.when(use_new, new[name]).otherwise(old[name]).alias(name)
        for name in value_cols
    ]
    joined = _pack_old_values(existing.drop("first_date")).join(
        incoming, _KEY_COLUMNS, "full"
    )
    merged = joined.select(
        *_KEY_COLUMNS, old, *latest_values, F.lit(True).alias("in_tail")
    )
    recomputed = silver.with_returns(
        merged.unionByName(prev_closes, allowMissingColumns=True)
    )
    return _filter_changed_rows(recomputed.filter("in_tail"), table)


def _compare_file_state(raw_bars: DataFrame, metadata: Mapping) -> tuple[bool, dict]:
    """Return whether the files tracked in ``metadata`` are unchanged, and the new file state."""
    try:
        files = raw_bars.select(
            "_metadata.file_path", "_metadata.file_size", _FILE_MODIFIED_AT
        )
    except AnalysisException:
        return False, {}
    file_hash = F.xxhash64(*files.columns)
    modified_at = F.col("file_modification_time")
    processed_hash = F.when(
        modified_at <= _micros_to_timestamp(metadata.get(FILES_UNTIL)), file_hash
    )
    aggregates = [
        F.bit_xor(processed_hash),
        F.bit_xor(file_hash),
        F.unix_micros(F.max(modified_at)),
    ]
    processed_digest, full_digest, max_modified_at = (
        files.distinct().agg(*aggregates).first()
    )
    files_unchanged = (
        processed_digest is not None and processed_digest == metadata[FILES_DIGEST]
    )
    return files_unchanged, {FILES_UNTIL: max_modified_at, FILES_DIGEST: full_digest}


def _micros_to_timestamp(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def _rebuild(table: Table, raw_bars: DataFrame, metadata: Mapping) -> DataFrame:
    old_rows = _pack_old_values(table.read()) if table.exists else None
    table.overwrite(silver.build_daily_prices(raw_bars), "date", metadata)
    if old_rows is None:
        return _read_as_inserts(table)
    return _filter_changed_rows(
        table.read().join(old_rows, _KEY_COLUMNS, "left"), table
    )


def _read_as_inserts(table: Table, partitions: Partitions = None) -> DataFrame:
    return table.read(partitions).withColumn("change", F.lit("inserted"))


def _pack_old_values(df: DataFrame) -> DataFrame:
    return df.select(
        *_KEY_COLUMNS, F.struct(*df.drop(*_KEY_COLUMNS).columns).alias("old")
    )


def _filter_changed_rows(df: DataFrame, table: Table) -> DataFrame:
    old, columns = F.col("old"), table.schema.names
    new = F.struct(*[name for name in columns if name not in _KEY_COLUMNS])
    change_type = F.when(old.isNull(), "inserted").when(old != new, "updated")
    return df.select(*columns, change_type.alias("change")).dropna(subset="change")
