"""Bitmaps of the integers, such as day numbers, that occur for each key.

Values are packed 64 per row before the shuffle, making it up to 64 times smaller than the
shuffle for a ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def build_presence_masks(
    df: DataFrame, key: str, number: Column, *aggregates: Column
) -> DataFrame:
    """Build a ``mask`` per key and ``block`` of 64 integers, with a bit set per value present."""
    blocks = df.withColumn("_number", number).groupBy(
        key, F.expr("_number >> 6 AS block")
    )
    return blocks.agg(F.expr("bit_or(1L << (_number & 63)) AS mask"), *aggregates)


def find_missing_ranges(df: DataFrame, key: str, number: Column) -> DataFrame:
    """Return the ``first`` and ``last`` missing integer of each gap between a key's values."""
    bits = build_presence_masks(df, key, number).withColumn(
        "bit", F.expr("explode(sequence(0, 63))")
    )
    # Only a value that lacks a neighbour within its block can be a gap boundary.
    boundaries = bits.filter("getbit(mask & ~((mask << 1) & (mask >>> 1)), bit) = 1")
    value = F.col("block") * 64 + F.col("bit")
    next_value = F.lead(value).over(Window.partitionBy(key).orderBy("block", "bit"))
    ranges = boundaries.withColumns({"first": value + 1, "last": next_value - 1})
    is_gap = "getbit(mask >>> 1, bit) = 0 AND first <= last"
    return ranges.filter(is_gap).select(key, "first", "last")
