"""A directory of tables, organized by layer and exposed through the Spark catalog."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import is_run_folder, new_run_folder
from marketlake.sources.folders import FileSystemClient
from marketlake.sources.inputs import InputResolver, Location
from marketlake.sources.schemas import INPUT_SCHEMAS
from marketlake.sources.table import Table, partition_in

# Catalog registration takes several statements, which concurrent jobs must not interleave.
_CATALOG_LOCK = threading.Lock()

# View comments that record whether a named or a scratch lakehouse owns a catalog entry.
_NAMED = "marketlake"
_SCRATCH = "marketlake scratch"

_MAX_PERIOD_DAYS = 366
_PARTITION_COLUMNS = {
    None: "write string",
    "period": "write string, period date",
    "bucket": "write string, bucket int",
}


class Lakehouse:
    """Stores tables at ``<root>/<layer>/<name>`` and registers them as ``<layer>.<name>``.

    Each catalog entry is a view over the current partitions of an external table, so a single
    statement can repoint it, even if the schema changes. The root defaults to a scratch directory
    under ``spark.checkpoint.dir``. Scratch tables never replace a named lakehouse's views.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        file_format: str | None = None,
    ):
        self.spark, self.file_format = spark, file_format
        root = str(root or new_run_folder(spark))
        self.root = FileSystemClient(spark, root).qualified(root)
        self._owner = _SCRATCH if is_run_folder(self.root) else _NAMED

    def table(self, layer: str, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{layer}/{name}", self.file_format)

    def adopt(
        self, name: str, inputs: InputResolver, partition_by: str | None = None
    ) -> None:
        """Create ``raw.<name>`` if it does not exist, seeded from the matching input, if any."""
        if not (table := self.table("raw", name)).exists:
            table.overwrite(inputs.read_if_any(name), partition_by)

    def publish(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        notes: Mapping | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite a table, then update its catalog view and return its rows."""
        self.table(layer, name).overwrite(df, partition_by, notes, options)
        return self.serve(layer, name)

    def serve(self, layer: str, name: str) -> DataFrame:
        """Point the catalog view at the latest version of a table and return its rows."""
        table = self.table(layer, name)
        with _CATALOG_LOCK:
            self._define(layer, name, self._current_rows(layer, name, table))
        return table.read()

    def serve_view(
        self, layer: str, name: str, source: str, location: Location
    ) -> DataFrame:
        """Register a view over the declared columns of input ``source`` without copying data."""
        schema, (path, file_format, options, table) = INPUT_SCHEMAS[source], location
        with _CATALOG_LOCK:
            relation = path
            if table:
                relation = f"({self._current_rows('raw', source, table)})"
            elif file_format:
                relation, catalog = (
                    self._files_name("raw", source, path),
                    self.spark.catalog,
                )
                if not catalog.tableExists(relation):
                    catalog.createTable(
                        relation, path, file_format, schema.toNullable(), **options
                    )
                catalog.refreshTable(relation)
            query = f"SELECT {_quote_columns(schema.names)} FROM {relation}"
            self._define(layer, name, query)
            return self.spark.sql(query)

    def _define(self, layer: str, name: str, query: str) -> None:
        catalog = self.spark.catalog
        view = self._in_schema(layer, name)
        owner = (
            catalog.getTable(view).description
            if catalog.tableExists(view)
            else _SCRATCH
        )
        if owner not in (_NAMED, _SCRATCH):
            raise ValueError(f"{view} exists and was not registered by marketlake")
        if self._owner == _NAMED or owner == _SCRATCH:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} COMMENT '{self._owner}' AS {query}"
            )

    def _current_rows(self, layer: str, name: str, table: Table) -> str:
        """Register a table's files as an external table and return SQL for its current rows."""
        layout, active_ids = table.layout, [""]
        ext_table = self._files_name(layer, name, f"{table.path} {layout}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {ext_table} ({table.schema.toDDL()}) "
            f"USING {layout.file_format} PARTITIONED BY ({_PARTITION_COLUMNS[layout.partition]}) "
            "LOCATION :path",
            {"path": table.path},
        )
        partitions = []
        for folder in table.folders:
            values = dict(part.split("=") for part in folder.split("/"))
            spec = ", ".join(
                f"{column} = '{value}'" for column, value in values.items()
            )
            partitions.append(f"PARTITION ({spec})")
            active_ids.append(values["write"] + (partition_in(folder) or ""))
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {ext_table} ADD IF NOT EXISTS {' '.join(partitions)}"
            )
        partition_id_sql = f"concat_ws('', write, string({layout.partition or 'NULL'}))"
        return (
            f"SELECT {_quote_columns(table.schema.names)} FROM {ext_table} {_calendar_join_sql(table)} "
            f"WHERE {partition_id_sql} IN ({', '.join(map(repr, active_ids))})"
        )

    def _files_name(self, layer: str, name: str, identity: str) -> str:
        digest = hashlib.sha256(identity.encode()).hexdigest()[:12]
        return self._in_schema(layer, f"{name}_files_{digest}")

    def _in_schema(self, layer: str, name: str) -> str:
        if not self.spark.catalog.databaseExists(layer):
            statement = f"CREATE SCHEMA IF NOT EXISTS `{layer}` LOCATION :path"
            self.spark.sql(statement, {"path": f"{self.root}/{layer}"})
        return f"`{layer}`.`{name}`"


def _quote_columns(columns: list[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)


def _calendar_join_sql(table: Table) -> str:
    """Build a row-preserving JOIN clause against a calendar covering the table's periods.

    Spark propagates date filters to the calendar, and dynamic partition pruning then skips
    periods with no matching dates. Readers therefore do not need to filter on ``period``.
    """
    layout = table.layout
    periods = set(map(partition_in, table.folders))
    is_date = (
        layout.partition
        and table.schema[layout.column].dataType.simpleString() == "date"
    )
    if not is_date or not periods or None in periods:
        return ""
    first, last = (
        (date.fromisoformat(agg(periods)) - date(1970, 1, 1)).days for agg in (min, max)
    )
    range_sql = f"range({first}, {last + _MAX_PERIOD_DAYS}, 1, 1)"
    date_sql = f"date_from_unix_date(int(id)) AS `{layout.column}`"
    columns = f"{date_sql}, {layout.partition_of()} AS period"
    calendar_sql = f"SELECT /*+ BROADCAST(days) */ {columns} FROM {range_sql} AS days"
    return f"JOIN ({calendar_sql}) USING (period, `{layout.column}`)"
