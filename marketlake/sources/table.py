"""Atomic commits for Spark's file-based tables.

Spark's overwrite mode deletes a table before writing the new rows, so a failed job loses the data.
Here each write goes to a new ``write=<id>`` partition of a regular partitioned table and is then
committed by a small manifest file listing the active directories. Until that file exists, readers
see the previous version. Spark handles file formats, partition discovery and pruning.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.operators.frames import create_empty_df
from marketlake.sources.folders import FileSystemClient

FORMAT_SETTING = "spark.marketlake.format"
PERIOD_SETTING = "spark.marketlake.partitionPeriod"
BUCKET_SETTING = "spark.marketlake.buckets"

# A collection of partition values as strings, or None for all partitions.
Partitions = Collection[str | None] | None

_UTC_DATE = "date_from_unix_date(int(floor(unix_seconds({}) / 86400)))"


@dataclass(frozen=True)
class Layout:
    """Storage layout. The SQL ``rule`` derives the ``partition`` column from ``column``."""

    schema: dict
    file_format: str
    column: str | None = None
    partition: str | None = None
    rule: str | None = None

    @classmethod
    def choose(
        cls,
        spark: SparkSession,
        schema: StructType,
        file_format: str,
        column: str | None,
    ) -> Layout:
        """Partition date and timestamp columns by ``period`` and other types by hash ``bucket``."""
        if file_format in ("csv", "json", "text"):
            raise ValueError(
                f"tables need a format that keeps every value, not {file_format}"
            )
        layout = cls(schema.toNullable().jsonValue(), file_format, column)
        if column is None:
            return layout
        date_sql = {"date": "{}", "timestamp": _UTC_DATE}.get(
            schema[column].dataType.simpleString()
        )
        if date_sql is None:
            num_buckets = int(spark.conf.get(BUCKET_SETTING, "8"))
            return replace(
                layout, partition="bucket", rule=f"pmod(xxhash64({{}}), {num_buckets})"
            )
        unit = spark.conf.get(PERIOD_SETTING, "year")
        if unit not in ("year", "quarter", "month", "week", "day"):
            raise ValueError(
                f"{PERIOD_SETTING} must be year, quarter, month, week or day"
            )
        rule = date_sql if unit == "day" else f"trunc({date_sql}, '{unit}')"
        return replace(layout, partition="period", rule=rule)

    def partition_of(self, value_sql: str | None = None) -> str:
        """Return the SQL partition expression for the source column, or ``value_sql`` if given."""
        return self.rule.format(value_sql or f"`{self.column}`")


class Table:
    """A versioned table. Each instance is pinned to the ``version`` it opened or last wrote.

    ``file_format`` applies when the table is created or overwritten. If omitted, an existing table
    keeps its format and a new one uses ``spark.marketlake.format``. ``notes`` holds metadata
    committed with the last write, such as ingestion progress.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str | None = None):
        self.spark = spark
        self._files = FileSystemClient(spark, path)
        self.path = self._files.qualified(path)
        self.version = 0
        self.layout = None
        self.folders = []
        self.notes = {}
        if latest := self._files.last_name(f"{self.path}/_pointers/*.json"):
            manifest = json.loads(
                self._files.read_text(f"{self.path}/_pointers/{latest}")
            )
            self.version = int(latest.partition(".")[0])
            self.layout = Layout(**manifest["layout"])
            self.folders = manifest["folders"]
            self.notes = manifest["notes"]
            file_format = file_format or self.layout.file_format
        self._new_format = file_format or spark.conf.get(FORMAT_SETTING, "parquet")

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no table at {self.path}")
        return StructType.fromJson(self.layout.schema)

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if partitions is None:
            return self._scan(self.folders)
        values = ", ".join(
            "NULL" if value is None else f"'{value}'" for value in partitions
        )
        predicate = f"coalesce(string({self.layout.partition}) IN ({values}), false)"
        if None in partitions:
            predicate += f" OR {self.layout.partition} IS NULL"
        return self._scan(self.folders if partitions else [], predicate)

    def read_since(self, start_date: date) -> DataFrame:
        """Read rows dated on or after ``start_date``, pruning earlier partitions."""
        start_period = self.layout.partition_of(f"DATE '{start_date}'")
        return self._scan(self.folders, f"period >= {start_period}").filter(
            F.col(self.layout.column) >= start_date
        )

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Collect the partition values of ``df``, bounded by the number of periods or buckets."""
        if self.layout.partition is None or not self.folders:
            return None
        partitions_df = df.selectExpr(
            f"string({self.layout.partition_of()})"
        ).distinct()
        return {row[0] for row in partitions_df.collect()}

    def create(self, schema: StructType, partition_by: str | None = None) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self._switch(
                Layout.choose(self.spark, schema, self._new_format, partition_by),
                [],
                {},
            )
        return self

    def overwrite(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        notes: Mapping | None = None,
        options: Mapping[str, str] | None = None,
    ) -> Table:
        """Overwrite the table's data and layout. ``options`` are passed to Spark's writer."""
        layout = Layout.choose(self.spark, df.schema, self._new_format, partition_by)
        self._switch(layout, self._write(df, layout, **(options or {})), notes)
        return self

    def append(self, df: DataFrame, notes: Mapping | None = None) -> DataFrame:
        """Append ``df`` and return the written rows. New columns read as null in existing rows."""
        return self.replace((), df, notes)

    def replace(
        self, partitions: Partitions, df: DataFrame, notes: Mapping | None = None
    ) -> DataFrame:
        """Overwrite the given partitions with ``df`` and return the written rows."""
        existing_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        for name, dtype in df.dtypes:
            if existing_types.get(name, dtype) != dtype:
                raise TypeError(
                    f"{name} is stored as {existing_types[name]}, not {dtype}"
                )
        new_fields = [
            field
            for field in df.schema.toNullable()
            if field.name not in existing_types
        ]
        layout = replace(
            self.layout, schema=StructType([*self.schema, *new_fields]).jsonValue()
        )
        retained_dirs = [] if partitions is None else self.folders
        retained_dirs = [
            path for path in retained_dirs if partition_in(path) not in partitions
        ]
        new_dirs = self._write(df, layout)
        self._switch(layout, retained_dirs + new_dirs, notes)
        return self._scan(new_dirs)

    def unused_folders(self) -> list[str]:
        """List directories from old versions and failed writes. Delete only when no job is running."""
        active_writes, unused = {
            folder.partition("/")[0] for folder in self.folders
        }, []
        for name in self._files.names(f"{self.path}/write=*"):
            unused += (
                self._folders_of(name, self.layout) if name in active_writes else [name]
            )
        return [
            f"{self.path}/{folder}" for folder in unused if folder not in self.folders
        ]

    def _scan(self, folders: list[str], predicate: str = "true") -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        df = self.spark.read.load(
            paths, self.layout.file_format, self.schema, basePath=self.path
        )
        return df.filter(predicate).select(*self.schema.names)

    def _write(self, df: DataFrame, layout: Layout, **options: str) -> list[str]:
        write_dir = f"write=w{uuid.uuid4().hex[:16]}"
        partition_col = layout.partition
        if partition_col:
            df = df.withColumn(partition_col, F.expr(layout.partition_of()))
        if partition_col == "period" and "year" not in layout.rule:
            # Rebalance so that each task does not write a small file to every period partition.
            df = df.hint("rebalance", partition_col)
        writer = df.write.options(**options)
        writer.save(
            f"{self.path}/{write_dir}", layout.file_format, partitionBy=partition_col
        )
        return self._folders_of(write_dir, layout)

    def _folders_of(self, write_dir: str, layout: Layout) -> list[str]:
        if layout.partition is None:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in self._files.names(f"{self.path}/{write_dir}/*=*")
        ]

    def _switch(
        self, layout: Layout, folders: list[str], notes: Mapping | None
    ) -> None:
        """Commit the next numbered manifest, as few file systems can replace a file atomically."""
        manifest = {
            "layout": asdict(layout),
            "folders": folders,
            "notes": dict(notes or {}),
        }
        path = f"{self.path}/_pointers/{self.version + 1:012d}.json"
        self._files.create_text(path, json.dumps(manifest))
        self.version += 1
        self.layout, self.folders, self.notes = layout, folders, manifest["notes"]


def partition_in(folder: str) -> str | None:
    """Parse the partition value from an entry of ``Table.folders``."""
    value = folder.partition("/")[2].partition("=")[2]
    return value if value[:1].isdigit() else None
