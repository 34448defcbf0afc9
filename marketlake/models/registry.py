"""Registry of the ten models: their layers, dependencies and how they are resolved."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.defaults import LOOKBACK_DAYS, today
from marketlake.models import bronze, gold, silver
from marketlake.session import checkpoint
from marketlake.sources.inputs import DataPath, InputResolver
from marketlake.sources.lakehouse import Lakehouse
from marketlake.sources.schemas import INDEX_LABELS
from marketlake.sources.table import Table

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    layer: str
    needs: tuple[str, ...]
    compute: Callable[[ModelResolver], DataFrame]
    date_column: str | None = None
    uses_lookback: bool = False
    write_options: Mapping[str, str] | None = None

    @property
    def materialised_as(self) -> str:
        return "view" if self.layer == "bronze" else "table"


def _model(
    layer: str,
    transform: Callable[..., DataFrame],
    *deps: str,
    date_column: str | None = None,
) -> Model:
    return Model(
        layer, deps, lambda resolver: transform(*map(resolver.read, deps)), date_column
    )


# In dependency order: each model depends only on inputs and models from earlier layers.
MODELS = {
    **{
        view: _model("bronze", lambda df: df, source)
        for view, source in bronze.VIEW_SOURCES.items()
    },
}


class ModelResolver:
    """Resolve models to DataFrames from a set of data directories.

    A model is read from a lakehouse in one of the directories if it was built from the same inputs
    and dates. Otherwise it is computed lazily in the caller's query plan, so Spark can prune
    whatever the caller does not use. ``as_of`` defaults to today.
    """

    def __init__(
        self,
        spark: SparkSession,
        *paths: DataPath,
        as_of: date | None = None,
        lookback_days: int = LOOKBACK_DAYS,
    ):
        self.spark = spark
        self.inputs = InputResolver(spark, *paths)
        self.lookback_start = (as_of or today()) - timedelta(days=lookback_days)
        self._kept_prices: DataFrame | None = None

    def read(self, name: str) -> DataFrame:
        """Return the DataFrame for a model or input."""
        if name not in MODELS:
            return self.inputs.read(name)
        table = self._stored(name)
        return table.read() if table else MODELS[name].compute(self)

    def companies(self) -> DataFrame:
        return self.read("silver_company_info")

    def prices(self) -> DataFrame:
        """Return the silver prices, omitting ``source`` to make them cheaper to compute."""
        if self._kept_prices is not None:
            return self._kept_prices
        if table := self._stored("silver_daily_prices"):
            return table.read().drop("source")
        return silver.build_daily_prices(
            self.read("bronze_daily_prices").drop("source")
        )

    def keep_prices(self, *columns: str) -> None:
        """Checkpoint these price columns for later reads, unless the silver table is up to date."""
        if not self.is_stored("silver_daily_prices"):
            self._kept_prices = checkpoint(self.prices().select(*columns))

    def is_stored(self, name: str) -> bool:
        return self._stored(name) is not None

    def bars(self) -> DataFrame:
        """Return the latest OHLCV bars. Omitting returns allows date filter pushdown."""
        return self.prices().select(
            "ticker", "date", "open", "high", "low", "close", "volume"
        )

    def snapshot(self) -> DataFrame:
        return self.read("fact_security_snapshot")

    def returns(self) -> DataFrame:
        """Select ``ticker``, ``date`` and ``log_return`` for bars with a non-null return."""
        return _select_log_returns(self.prices())

    def recent_returns(self) -> DataFrame:
        """Select the log returns on or after ``lookback_start``."""
        if self._kept_prices is not None:
            return self.returns().filter(F.col("date") >= self.lookback_start)
        if table := self._stored("silver_daily_prices"):
            return _select_log_returns(table.read_since(self.lookback_start))
        raw_bars = self.read("bronze_daily_prices")
        return _select_log_returns(
            silver.compute_returns_since(raw_bars, self.lookback_start)
        )

    def materialise(
        self, name: str, lake: Lakehouse, rebuild: bool = True
    ) -> DataFrame:
        """Publish a model to the lakehouse. If ``rebuild`` is false, reuse an up-to-date table."""
        model = MODELS[name]
        if model.materialised_as == "view":
            return bronze.register_view(self.inputs, lake, name)
        if not rebuild and self._is_current(lake.table(model.layer, name), name):
            _LOG.info("%s is up to date", name)
            return lake.serve(model.layer, name)
        metadata = {"built_from": self.fingerprint(name)}
        df = model.compute(self)
        return lake.publish(
            model.layer, name, df, model.date_column, metadata, model.write_options
        )

    def fingerprint(self, name: str) -> str:
        """Return a hash of the stored inputs and dates that determine a model's output."""
        if name not in MODELS:
            parts = self.inputs.signature(name)
        else:
            parts = [self.fingerprint(dep) for dep in MODELS[name].needs]
            if MODELS[name].uses_lookback:
                parts.append(self.lookback_start.isoformat())
        return hashlib.sha256(json.dumps([name, parts]).encode()).hexdigest()

    def _stored(self, name: str) -> Table | None:
        for folder in self.inputs.folders:
            table = Table(self.spark, f"{folder}/{MODELS[name].layer}/{name}")
            if self._is_current(table, name):
                return table
        return None

    def _is_current(self, table: Table, name: str) -> bool:
        return table.exists and table.notes.get("built_from") == self.fingerprint(name)


def _select_log_returns(prices: DataFrame) -> DataFrame:
    return prices.select("ticker", "date", "log_return").dropna(subset="log_return")
