"""Row-level table updates. Each is a single atomic write of only the affected partitions.

The key columns must determine the partition. These functions evaluate their input more than once,
so pass DataFrames that are read from storage or checkpointed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.session import checkpoint
from marketlake.sources.table import Table, partition_in

# Broadcast a batch's join keys up to this measured size to avoid shuffling the target table.
BROADCAST_BYTES = 32 * 2**20
FOLDERS_PER_PARTITION = 32

_ROW_OVERHEAD_BYTES = 32


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``keys`` fits in ``BROADCAST_BYTES``. Expects scalar columns."""
    size = F.sum(F.octet_length(F.concat_ws("", *keys.columns)) + _ROW_OVERHEAD_BYTES)
    return (
        F.broadcast(keys)
        if (keys.agg(size).first()[0] or 0) <= BROADCAST_BYTES
        else keys
    )


def get_existing_rows(table: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the table rows whose key appears in ``df``."""
    lookup_df = _prepare_lookup_keys(table, df.select(*keys).distinct())
    return table.read(table.partitions_of(df)).join(lookup_df, list(keys), "left_semi")


def filter_new_rows(table: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in the table."""
    existing_df = table.read(table.partitions_of(df)).select(*keys)
    keys_df = df.select(*keys)
    if (lookup_df := _prepare_lookup_keys(table, keys_df)) is not keys_df:
        existing_df = existing_df.join(lookup_df, list(keys), "left_semi")
    return df.join(existing_df.distinct(), list(keys), "left_anti").select(*df.columns)


def append_and_compact(
    table: Table, df: DataFrame, notes: Mapping | None = None
) -> DataFrame:
    """Append ``df``, compact partitions fragmented by many appends, and return the new rows."""
    appended_df = table.append(df, notes)
    counts = Counter(map(partition_in, table.folders))
    if fragmented := {
        value for value, count in counts.items() if count > FOLDERS_PER_PARTITION
    }:
        partitions = fragmented if table.layout.partition else None
        table.replace(partitions, table.read(partitions), notes)
    return appended_df


def append_missing(table: Table, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Idempotently append the rows whose key is not yet in the table, and return them."""
    return append_and_compact(table, filter_new_rows(table, df, keys))


def replace_keys(
    table: Table,
    scope: DataFrame,
    keys: Sequence[str],
    df: DataFrame,
    notes: Mapping | None = None,
) -> None:
    """Delete the table rows whose key is in ``scope`` and insert ``df``."""
    partitions = table.partitions_of(scope)
    lookup_df = _prepare_lookup_keys(table, scope.select(*keys))
    unchanged_df = table.read(partitions).join(lookup_df, list(keys), "left_anti")
    table.replace(
        partitions, df.select(*unchanged_df.columns).unionByName(unchanged_df), notes
    )


def upsert(
    table: Table, df: DataFrame, keys: Sequence[str], notes: Mapping | None = None
) -> None:
    """Insert ``df``, replacing existing rows with the same key."""
    replace_keys(table, df, keys, df, notes)


def upsert_combined(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    partition_by: str,
) -> None:
    """Upsert ``df``, using ``combine`` to reduce incoming and matching table rows to one per key.

    ``df`` must have one row per key and need not be materialized. Creates the table if missing.
    """
    if not table.exists:
        table.overwrite(df, partition_by)
        return
    df = checkpoint(df)
    replace_keys(
        table, df, keys, combine(df.unionByName(get_existing_rows(table, df, keys)))
    )


def merge(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    update_condition: Callable[[Column, Column], Column],
) -> None:
    """Insert rows with new keys and update matches where ``update_condition(new, old)`` is true.

    Both sides must have one row per key. The table's ``last_change`` column records whether a
    merge last ``inserted`` or ``updated`` the row.
    """
    keys, partitions, keys_df = (
        list(keys),
        table.partitions_of(batch_df),
        batch_df.select(*keys),
    )
    existing_df = table.read(partitions)
    unchanged_df = table.read(partitions=())
    if (lookup_df := _prepare_lookup_keys(table, keys_df)) is not keys_df:
        unchanged_df = existing_df.join(lookup_df, keys, "left_anti")
        existing_df = existing_df.join(lookup_df, keys, "left_semi")

    values = F.struct(*[name for name in batch_df.columns if name not in keys])
    joined_df = existing_df.select(*keys, values.alias("old"), "last_change").join(
        batch_df.select(*keys, values.alias("new")), keys, "full"
    )
    new, old = F.col("new"), F.col("old")
    is_update = new.isNotNull() & update_condition(new, old)
    change_type = F.when(old.isNull(), "inserted").when(is_update, "updated")
    merged_df = joined_df.select(
        *keys,
        F.when(change_type.isNull(), old).otherwise(new).alias("winner"),
        F.coalesce(change_type, "last_change").alias("last_change"),
    ).select(*keys, "winner.*", "last_change")
    table.replace(partitions, merged_df.unionByName(unchanged_df))


def _prepare_lookup_keys(table: Table, keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if worthwhile; otherwise return the same ``keys`` object."""
    return broadcast_if_small(keys) if table.folders else keys
