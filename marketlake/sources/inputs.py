"""Resolve logical input names to their storage locations."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.frames import create_empty_df, union_all
from marketlake.sources.folders import FileSystemClient
from marketlake.sources.schemas import INDEX_LABELS, INPUT_SCHEMAS
from marketlake.sources.table import Table

# One or more search paths, checked in order. Each is a directory or ``catalog:<schema>``.
DataPath = str | Sequence[str]

CATALOG_PREFIX = "catalog:"

# Supported input file formats and their reader options.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}

_SPLIT_BYTES = 128 * 2**20


class Location(NamedTuple):
    """A resolved input: a file path and format, a lakehouse ``table``, or a catalog table name."""

    path: str
    file_format: str | None
    options: Mapping[str, str]
    table: Table | None = None


class InputResolver:
    """Resolves responses, index lists and raw tables from the first search path containing them.

    A directory may be a lakehouse written by the ingestion jobs, or contain one file or directory
    ``<name>.<format>`` per input, such as ``sp100_tickers.csv`` or ``price_payloads.parquet``.
    ``catalog:landing`` refers to the tables ``landing.<name>``, in any format the session can read.
    """

    def __init__(self, spark: SparkSession, *paths: DataPath):
        self.spark = spark
        path_groups = [
            [path] if isinstance(path, str | os.PathLike) else path for path in paths
        ]
        self.places = [os.fspath(path) for group in path_groups for path in group]
        self.folders = [
            path for path in self.places if not path.startswith(CATALOG_PREFIX)
        ]

    def locate(self, name: str, landed: bool = True) -> Location:
        """Return an input's location. ``landed=False`` skips tables written by ingestion jobs."""
        for search_path in self.places:
            if location := self._look_in(search_path, name, landed):
                return location
        raise FileNotFoundError(f"no input {name} in {', '.join(self.places)}")

    def read(self, name: str) -> DataFrame:
        """Read an input, selecting its declared columns in schema order."""
        (path, file_format, options, table), schema = (
            self.locate(name),
            INPUT_SCHEMAS[name],
        )
        if table or file_format is None:
            return (table.read() if table else self.spark.table(path)).select(
                *schema.names
            )
        return self.spark.read.load(path, file_format, schema, **options).select(
            *schema.names
        )

    def read_if_any(self, name: str) -> DataFrame:
        """Read an input, or return an empty DataFrame if it is not found."""
        try:
            return self.read(name)
        except FileNotFoundError:
            return create_empty_df(self.spark, INPUT_SCHEMAS[name])

    def responses(self, name: str) -> DataFrame:
        """Read a response feed, partitioned for parsing every body in parallel.

        Responses compress so well that a feed too small to split can still take minutes to parse.
        Small feeds are repartitioned across all cores; large feeds keep their input partitioning.
        """
        path, file_format, *_ = self.locate(name)
        cores = self.spark.sparkContext.defaultParallelism
        if (
            file_format
            and FileSystemClient(self.spark, path).size(path) < cores * _SPLIT_BYTES
        ):
            return self.read(name).repartition(cores)
        return self.read(name)

    def stream(
        self, name: str, files_per_batch: int | None = None, landed: bool = True
    ) -> DataFrame:
        """Read an input as a stream of its existing and newly arriving files.

        Streaming a lakehouse table reads every write, so rewritten rows are emitted again.
        Consumers that cannot tolerate these duplicates should pass ``landed=False``.
        """
        path, file_format, options, table = self.locate(name, landed)
        schema = INPUT_SCHEMAS[name]
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if file_format is None:
            return reader.table(path).select(*schema.names)
        if table:
            path = f"{path}/write=*"
            options = {"recursiveFileLookup": "true"}
        elif not FileSystemClient(self.spark, path).is_folder(path):
            # The streaming file source only accepts a single file as a glob pattern.
            parent_dir, _, file_name = path.rpartition("/")
            path = f"{parent_dir}/{{{file_name}}}"
        return reader.load(path, file_format, schema, **options).select(*schema.names)

    def check_layout(self, name: str) -> None:
        """Raise ``TypeError`` if a declared column is missing or has the wrong type.

        Text formats store no types, so mismatches in them only fail at read time.
        """
        path, file_format, options, table = self.locate(name)
        if table or file_format is None:
            actual_types = dict(
                (table.read() if table else self.spark.table(path)).dtypes
            )
        elif file_format in ("parquet", "orc") and FileSystemClient(
            self.spark, path
        ).size(path):
            actual_types = dict(
                self.spark.read.load(path, file_format, **options).dtypes
            )
        else:
            return
        mismatches = [
            f"{field.name} is {actual_types.get(field.name, 'missing')}, not {expected_type}"
            for field in INPUT_SCHEMAS[name]
            if actual_types.get(field.name)
            != (expected_type := field.dataType.simpleString())
        ]
        if mismatches:
            raise TypeError(
                f"{name} differs from its declaration: {'; '.join(mismatches)}"
            )

    def signature(self, name: str) -> list:
        """Return a fingerprint that changes whenever the input is rewritten or appended to."""
        path, file_format, _, table = self.locate(name)
        if table:
            return [path, *table.folders]
        if file_format is None:
            # Changes cannot be detected without backing files, so always treat it as changed.
            return sorted(self.spark.table(path).inputFiles()) or [uuid.uuid4().hex]
        return FileSystemClient(self.spark, path).signature(path)

    def index_entries(self) -> DataFrame:
        """Union all index lists, adding ``list_name`` and ``market_index`` columns."""
        return union_all(
            self.read(name).withColumns(
                {"list_name": F.lit(name), "market_index": F.lit(label)}
            )
            for name, label in INDEX_LABELS.items()
        )

    def index_members(self) -> DataFrame:
        """Return the distinct ``(market_index, ticker)`` pairs."""
        return self.index_entries().select("market_index", "ticker").dropna().distinct()

    def universe(self) -> DataFrame:
        """Return the distinct tickers that the ingestion jobs fetch."""
        return self.index_entries().select("ticker").dropna().distinct()

    def _look_in(self, search_path: str, name: str, landed: bool) -> Location | None:
        if search_path.startswith(CATALOG_PREFIX):
            full_name = f"{search_path.removeprefix(CATALOG_PREFIX)}.{name}"
            exists = self.spark.catalog.tableExists(full_name)
            return Location(full_name, None, {}) if exists else None
        fs = FileSystemClient(self.spark, search_path)
        if landed and fs.exists(f"{search_path}/raw/{name}"):
            table = Table(self.spark, f"{search_path}/raw/{name}")
            if table.exists:
                return Location(table.path, table.layout.file_format, {}, table)
        for file_format, options in FORMAT_OPTIONS.items():
            if fs.exists(path := f"{search_path}/{name}.{file_format}"):
                return Location(fs.qualified(path), file_format, options)
        return None
