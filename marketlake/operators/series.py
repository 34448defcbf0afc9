"""Pack return series into one row per ticker and convert them to matrices within a task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.returns import to_fixed_point


class Panel(NamedTuple):
    """A ticker-by-day matrix of returns in millionths, with missing values filled with 0."""

    values: np.ndarray
    present: np.ndarray
    days: np.ndarray

    def means(self) -> np.ndarray:
        return self.values.sum(axis=1) / self.present.sum(axis=1)

    def deviations(self) -> np.ndarray:
        """Subtract each ticker's mean from its returns."""
        return self.values - self.present * self.means()[:, None]


def build_return_series(returns: DataFrame) -> DataFrame:
    """Collect each ticker's log returns into a ``series`` array, bounded by the number of days.

    ``observations`` is the number of returns, and ``varies`` is true if they are not all equal.
    """
    value = to_fixed_point("log_return").try_cast("int")
    points = returns.select(
        "ticker", F.unix_date("date").alias("day"), value.alias("value")
    )
    return (
        points.dropna(subset="value")
        .groupBy("ticker")
        .agg(
            F.collect_list(F.struct("day", "value")).alias("series"),
            F.count("*").alias("observations"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
    )


def build_varying_series(returns: DataFrame, min_observations: int) -> DataFrame:
    """Build return series, keeping the non-constant ones with at least ``min_observations``."""
    series = build_return_series(returns)
    return series.filter(F.col("varies") & (F.col("observations") >= min_observations))


def collect_series_days(series: DataFrame) -> np.ndarray:
    """Collect the sorted distinct days of all series. The date range bounds the result size."""
    days = series.select(F.explode("series.day")).distinct().collect()
    return np.array(sorted(row[0] for row in days), dtype=np.int32)


def to_panel(table: pa.Table | pa.RecordBatch, days: np.ndarray | None = None) -> Panel:
    """Pivot ``build_return_series`` rows to a panel over ``days``, by default the days present."""
    points = pc.list_flatten(table["series"])
    day, value = (pc.struct_field(points, name).to_numpy() for name in ("day", "value"))
    days = np.unique(day) if days is None else days
    row_idx = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["series"]).to_numpy()
    )
    indices = row_idx, np.searchsorted(days, day)
    values, present = np.zeros((2, len(table), len(days)))
    values[indices], present[indices] = value, 1
    return Panel(values, present, days)
