"""Pairwise return statistics computed as a blocked matrix product.

A self-join of returns on date produces one row per pair and day, with only as many join keys as
there are days. Instead, tickers are hashed into blocks, and each pair of blocks forms a *tile*
whose statistics are computed with matrix products. Only the upper triangle of tiles is computed,
a task holds one tile at a time, and callers reduce each tile within its task, so pairs are
materialised as rows only if the caller needs them.

Replicating every series to each of its tiles would make the shuffle quadratic in the ticker count.
So blocks are grouped into a few *stripes*, and one task computes all tiles of a stripe pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.defaults import TRADING_DAYS_PER_YEAR
from marketlake.functions.numbers import ROUNDING_TIE_FACTOR
from marketlake.functions.returns import ZERO_VARIANCE_TOLERANCE, RETURN_SCALE
from marketlake.operators.frames import with_group_totals
from marketlake.operators.series import to_panel
from marketlake.session import checkpoint, get_shuffle_partitions

BLOCK_SIZE = 512

# Stripes widen as the ticker count grows; more are added only once each holds this many returns.
STRIPE_RETURNS = 2**22
MIN_STRIPES = 8

_COMBINE_EVERY_ROWS = 2**19

# Batches of result rows, as one array per column. NaN represents null.
TileRows = Iterator[Mapping[str, np.ndarray | pa.Array]]


class Tile(NamedTuple):
    """Pairwise statistics between the ``left`` tickers (rows) and ``right`` tickers (columns).

    Both sides are sorted by ticker. Each pair is measured over the days on which both have a
    return; undefined statistics are NaN. On the diagonal, both sides are the same block.
    """

    left: pa.RecordBatch
    right: pa.RecordBatch
    on_diagonal: bool
    common_days: np.ndarray
    covariance: np.ndarray
    correlation: np.ndarray

    @property
    def covariance_daily(self) -> np.ndarray:
        return _round_half_up(self.covariance, 10)

    @property
    def covariance_annual(self) -> np.ndarray:
        return _round_half_up(self.covariance * TRADING_DAYS_PER_YEAR, 6)

    def both_ways(self) -> list[Tile]:
        """Return this tile and, if off-diagonal, its transpose, covering each ordered pair once."""
        if self.on_diagonal:
            return [self]
        transposed = self.common_days.T, self.covariance.T, self.correlation.T
        return [self, Tile(self.right, self.left, False, *transposed)]

    def correlated(self, min_days: int = 0) -> np.ndarray:
        """Return a mask of non-self pairs with a defined correlation over at least ``min_days``."""
        mask = ~np.isnan(self.correlation) & (self.common_days >= min_days)
        if self.on_diagonal:
            np.fill_diagonal(mask, False)
        return mask

    def once(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the selected cells, once per unordered pair."""
        return (np.triu(cells) if self.on_diagonal else cells).nonzero()


def map_tiles(
    series: DataFrame,
    reducer: Callable[[Tile], TileRows],
    schema: str,
    groups: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
    against: DataFrame | None = None,
    combine: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Apply ``reducer`` to every tile of ``series``, the output of ``build_return_series``.

    With ``groups``, tickers are paired only if they match on those non-null columns. Each group is
    split into blocks according to its size, so a large one is spread over many tasks. With
    ``against`` instead, each tile's left side comes from ``series`` and its right from ``against``.

    ``combine`` pre-aggregates the rows of several tiles within a task. It is also applied to its
    own output, and the caller must still do the final aggregation across tasks.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def reduce_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            pa.record_batch(
                [_column(rows[field.name], field.type) for field in arrow_schema],
                arrow_schema,
            )
            for tile in _iter_tiles(pa.Table.from_batches(batches))
            for rows in reducer(tile)
        )
        yield from _combine_batches(results, combine) if combine else results

    if against is None:
        return _group_stripe_pairs(series, groups, block_size).applyInArrow(
            reduce_tiles, schema
        )
    return _group_cross_stripe_pairs(series, against, block_size).applyInArrow(
        reduce_tiles, schema
    )


def group_block_pairs(
    df: DataFrame, groups: Sequence[str], block_size: int
) -> GroupedData:
    """Hash each group's tickers into blocks and group the rows by unordered block pair."""
    counted = _with_block_count(checkpoint(df), groups, block_size)
    num_blocks = F.col("_blocks")
    return _partition_round_robin(
        _replicate_to_stripe_pairs(counted, num_blocks, num_blocks, num_blocks).drop(
            "_blocks"
        ),
        groups,
    )


def split_blocks(table: pa.Table) -> tuple[pa.Table, slice, slice]:
    """Sort one group from ``group_block_pairs`` and return it with its left and right slices."""
    table = table.sort_by(
        [(name, "ascending") for name in ("_stripe", "_block", "ticker")]
    )
    left = slice(0, pc.sum(pc.equal(table["_stripe"], table["_row"])).as_py())
    on_diagonal = table["_row"][0] == table["_column"][0]
    return table, left, left if on_diagonal else slice(left.stop, len(table))


def compute_paired_correlations(
    left: pa.Array, right: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day count and correlation of each pair ``(left[i], right[i])``."""
    values, present, _ = to_panel(pa.table({"series": pa.concat_arrays([left, right])}))
    both_present = np.multiply(*np.split(present, 2))
    x, y = (side * both_present for side in np.split(values, 2))
    days = both_present.sum(axis=1)
    sum_x = x.sum(axis=1)
    sum_y = y.sum(axis=1)
    scaled_cov = days * np.vecdot(x, y) - sum_x * sum_y
    var_product = _scaled_variance(days, sum_x, np.vecdot(x, x)) * _scaled_variance(
        days, sum_y, np.vecdot(y, y)
    )
    return days.astype(int), _correlation(scaled_cov, var_product)


def _group_stripe_pairs(
    series: DataFrame, groups: Sequence[str], block_size: int
) -> GroupedData:
    """Group the series by unordered stripe pair within each group."""
    series = _pack_series(series)
    num_blocks = F.col("_blocks")
    num_stripes = _stripe_count(series, num_blocks, block_size)
    replicated = _replicate_to_stripe_pairs(
        _with_block_count(series, groups, block_size),
        num_blocks,
        num_stripes,
        num_stripes,
    )
    return _partition_round_robin(replicated.drop("_blocks"), groups)


def _group_cross_stripe_pairs(
    left: DataFrame, right: DataFrame, block_size: int
) -> GroupedData:
    """Pair each ``left`` stripe with each ``right`` stripe. Right stripe IDs follow left ones."""
    left, right = _pack_series(left), _pack_series(right)
    left_blocks, right_blocks = (
        F.lit(side.count() // block_size + 1) for side in (left, right)
    )
    left_stripes = _stripe_count(left, left_blocks, block_size)
    right_stripes = _stripe_count(right, right_blocks, block_size)
    from_left = _replicate_to_stripe_pairs(
        left, left_blocks, left_stripes, right_stripes
    ).withColumn("_other", F.col("_other") + left_stripes)
    from_right = _replicate_to_stripe_pairs(
        right, right_blocks, right_stripes, left_stripes
    )
    from_right = from_right.withColumn("_stripe", F.col("_stripe") + left_stripes)
    return _partition_round_robin(from_left.unionByName(from_right), ())


def _pack_series(series: DataFrame) -> DataFrame:
    """Checkpoint each series as two primitive arrays, a quarter the size of an array of structs."""
    arrays = {"_days": F.col("series.day"), "_values": F.col("series.value")}
    return checkpoint(series.withColumns(arrays).drop("series"))


def _stripe_count(packed: DataFrame, num_blocks: Column, block_size: int) -> Column:
    """Choose enough stripes to give every core two stripe pairs and fit each pair in a task."""
    num_cores = packed.sparkSession.sparkContext.defaultParallelism
    avg_length = packed.agg(F.avg(F.size("_days"))).first()[0] or 1
    max_width = F.lit(int(STRIPE_RETURNS / (avg_length * block_size)))
    width = F.least(
        F.floor(num_blocks / max(MIN_STRIPES, 2 * math.sqrt(num_cores))), max_width
    )
    return F.ceil(num_blocks / F.greatest(width, F.lit(1)))


def _replicate_to_stripe_pairs(
    df: DataFrame, num_blocks: Column, num_stripes: Column, num_other_stripes: Column
) -> DataFrame:
    """Assign each row a ``_block`` and ``_stripe``, and replicate it once per ``_other`` stripe."""
    block = F.pmod(F.xxhash64("ticker"), num_blocks)
    assigned = df.withColumns({"_block": block, "_stripe": block % num_stripes})
    return assigned.withColumn(
        "_other", F.explode(F.sequence(F.lit(0), num_other_stripes - 1))
    )


def _partition_round_robin(replicated: DataFrame, groups: Sequence[str]) -> GroupedData:
    """Assign stripe pairs to partitions round-robin and group the rows by pair.

    Pairs are small in bytes but expensive to compute, so adaptive query execution would coalesce
    their partitions and hash partitioning would skew the load.
    """
    row = F.least("_stripe", "_other")
    column = F.greatest("_stripe", "_other")
    num_partitions = get_shuffle_partitions(replicated.sparkSession)
    pair_index = (
        F.hash(F.lit(0), *groups) + F.shiftright(column * (column + 1), 1) + row
    )
    partition_id = F.pmod(pair_index, num_partitions).cast("int")
    assigned = replicated.withColumns(
        {"_row": row, "_column": column, "_task": partition_id}
    ).drop("_other")
    return assigned.repartitionById(num_partitions, "_task").groupBy(
        "_task", *groups, "_row", "_column"
    )


def _with_block_count(
    series: DataFrame, groups: Sequence[str], block_size: int
) -> DataFrame:
    if not groups:
        # Use at least three blocks so that even a small input is spread over several tasks.
        return series.withColumn(
            "_blocks", F.lit(max(3, math.ceil(series.count() / block_size)))
        )
    return with_group_totals(
        series, groups, F.ceil(F.count("*") / block_size).alias("_blocks")
    )


def _combine_batches(
    batches: Iterator[pa.RecordBatch], combine: Callable[[pa.Table], pa.Table]
) -> list[pa.RecordBatch]:
    buffer, pending_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        pending_rows += len(batch)
        if pending_rows >= _COMBINE_EVERY_ROWS:
            buffer = combine(pa.Table.from_batches(buffer)).to_batches()
            pending_rows = 0
    return (
        combine(pa.Table.from_batches(buffer)).to_batches() if pending_rows else buffer
    )


def _iter_tiles(table: pa.Table) -> Iterator[Tile]:
    """Yield all tiles between two stripes, or the upper triangle for a single stripe."""
    table, left, right = split_blocks(table)
    left_blocks = _split_stripe(table[left])
    right_blocks = _split_stripe(table[right])
    for i, block in enumerate(left_blocks):
        for other in left_blocks[i:] if left == right else right_blocks:
            yield _compute_tile(block, other)


def _split_stripe(stripe: pa.Table) -> list[pa.Table]:
    _, starts, sizes = np.unique(
        stripe["_block"].to_numpy(), return_index=True, return_counts=True
    )
    return [stripe.slice(start, size) for start, size in zip(starts, sizes)]


def _unpack_series(packed: pa.RecordBatch) -> pa.Table:
    days, values = packed["_days"], packed["_values"]
    points = pa.StructArray.from_arrays(
        [days.flatten(), values.flatten()], ["day", "value"]
    )
    offsets = pc.subtract(days.offsets, days.offsets[0])
    return pa.table({"series": pa.ListArray.from_arrays(offsets, points)})


def _compute_tile(block: pa.Table, other: pa.Table) -> Tile:
    combined = block if other is block else pa.concat_tables([block, other])
    (batch,) = combined.combine_chunks().to_batches()
    left = slice(0, len(block))
    right = slice(len(batch) - len(other), len(batch))

    # All sums are over integer values, so they are exact and independent of block assignment.
    values, present, _ = to_panel(_unpack_series(batch))
    x = values[left]
    has_x = present[left]
    y = values[right].T
    has_y = present[right].T
    days = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    scaled_cov = days * (x @ y) - sum_x * sum_y
    var_product = _scaled_variance(days, sum_x, (x * x) @ has_y) * _scaled_variance(
        days, sum_y, has_x @ (y * y)
    )
    covariance = scaled_cov / np.where(
        days > 1, days * (days - 1) * RETURN_SCALE**2, np.nan
    )
    tickers = batch.drop_columns(["_days", "_values"])
    statistics = days.astype(int), covariance, _correlation(scaled_cov, var_product)
    return Tile(tickers[left], tickers[right], left == right, *statistics)


def _correlation(scaled_cov: np.ndarray, var_product: np.ndarray) -> np.ndarray:
    return _round_half_up(np.clip(scaled_cov / np.sqrt(var_product), -1, 1), 6)


def _scaled_variance(
    days: np.ndarray, total: np.ndarray, sum_squares: np.ndarray
) -> np.ndarray:
    scaled_squares = days * sum_squares
    scaled_var = scaled_squares - total * total
    return np.where(
        scaled_var > scaled_squares * ZERO_VARIANCE_TOLERANCE, scaled_var, np.nan
    )


def _round_half_up(values: np.ndarray, decimals: int) -> np.ndarray:
    scale = 10.0**decimals
    return np.rint(values * (scale * ROUNDING_TIE_FACTOR)) / scale + 0.0


def _column(values: np.ndarray | pa.Array, kind: pa.DataType) -> pa.Array:
    return (
        pa.array(values, kind, from_pandas=True)
        if isinstance(values, np.ndarray)
        else values
    )
