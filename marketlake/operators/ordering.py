"""Distributed row numbers, lead/lag, ranks and exact medians for groups of any size.

A window or ``F.median`` moves each group into a single task. That is fine for one ticker's bars,
which are limited to one per day, but not for a sector, a month or a heavily polled ticker's raw
records, which grow with data volume. These operators distribute each group across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.frames import join_null_safe, with_group_totals
from marketlake.session import checkpoint

_SKETCH_ACCURACY = 10_000


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position`` (the 0-based ascending row number within the group) and ``group_size``.

    Groups are spread across range partitions, and only the per-partition row counts are combined.
    ``order_by`` must be unique within a group, so that positions are deterministic and a run of
    equal values can be split across partitions.
    """
    keys = [*group_cols, *order_by]
    # Range boundaries are sampled. Checkpoint the input so sampling does not recompute it, and the
    # output so the partitioning is identical when it is counted and when it is read.
    partitioned = checkpoint(
        checkpoint(df)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(*group_cols, "_slice").agg(
        F.min("_id").alias("_first_id"), F.count("*").alias("_rows")
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_count = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col(
        "_rows"
    )
    offsets = partition_stats.select(
        *group_cols,
        "_slice",
        (preceding_count - F.col("_first_id")).alias("_offset"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    return join_null_safe(partitioned, offsets, [*group_cols, "_slice"]).select(
        *df.columns, (F.col("_id") + F.col("_offset")).alias("position"), "group_size"
    )


def with_offset_value(
    df: DataFrame,
    group_cols: Sequence[str],
    offset: int,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with ``value_col`` from the row ``offset`` positions ahead in the group.

    Equivalent to ``lead`` (or ``lag``, for a negative offset) on the output of ``with_position``.
    """
    shifted = df.select(
        *group_cols,
        (F.col("position") - offset).alias("position"),
        F.col(value_col).alias(output_col),
    )
    return join_null_safe(df, shifted, [*group_cols, "position"], "left")


def with_lower_counts(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], row_key: str
) -> DataFrame:
    """Add ``<column>_lower`` (count of strictly lower values in the group) and ``group_size``.

    The columns must have the same type and contain no nulls. All are ranked in a single pass.
    """
    return _with_ranks(df, group_cols, columns, row_key, F.min("position"), "lower")


def with_mean_positions(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], row_key: str
) -> DataFrame:
    """Like ``with_lower_counts``, but add ``<column>_position``: a 0-based rank, averaging ties."""
    return _with_ranks(df, group_cols, columns, row_key, F.avg("position"), "position")


def _with_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    row_key: str,
    tie_rank_expr: Column,
    suffix: str,
) -> DataFrame:
    exploded = df.select(
        "*", F.posexplode(F.array(*columns)).alias("_column", "_value")
    )
    numbered = with_position(exploded, [*group_cols, "_column"], ["_value", row_key])
    tie_keys = [*group_cols, "_column", "_value"]
    rank_cols = [
        F.max(F.when(F.col("_column") == index, F.col("_rank"))).alias(
            f"{name}_{suffix}"
        )
        for index, name in enumerate(columns)
    ]
    ranked = with_group_totals(numbered, tie_keys, tie_rank_expr.alias("_rank"))
    return ranked.groupBy(*df.columns, "group_size").agg(*rank_cols)


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the previous ``value_col``. Timestamps must be unique per key."""
    numbered = with_position(df, keys, [timestamp_col])
    return with_offset_value(numbered, keys, -1, value_col, output_col).drop(
        "position", "group_size"
    )


def clip_around_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    accuracy: int = _SKETCH_ACCURACY,
) -> DataFrame:
    """Clip the columns to a narrow range around each group's median, preserving the median.

    ``F.median`` stores a count per distinct value. A quantile sketch finds bounds guaranteed to
    contain the median, so after clipping ``F.median`` stays exact while storing only about
    ``10 / accuracy`` of the values. Reads ``df`` twice.
    """
    quantiles = [0.5 - 4 / accuracy, 0.5 + 4 / accuracy]
    bounds_cols = {name: f"_band_{name}" for name in columns}
    bounds = [
        F.percentile_approx(name, quantiles, accuracy).alias(bounds_cols[name])
        for name in columns
    ]
    clipped = {
        name: F.when(
            F.col(name).isNotNull(),
            F.least(F.greatest(name, F.col(bounds_col)[0]), F.col(bounds_col)[1]),
        )
        for name, bounds_col in bounds_cols.items()
    }
    return (
        with_group_totals(df, group_cols, *bounds)
        .withColumns(clipped)
        .drop(*bounds_cols.values())
    )
