"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from marketlake.session import get_session
from marketlake.sources.folders import FileSystemClient
from marketlake.sources.lakehouse import Lakehouse
from tests.awkward import write_edge_case_inputs
from tests.builders import write_inputs

# Reduce per-query overhead in local mode. None of these settings affects query plans or results.
TEST_SESSION_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-Xms2g -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Far from UTC on purpose: no result may depend on the session's time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        **TEST_SESSION_SETTINGS,
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def market() -> str:
    """Path to a dataset of about 60 securities."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_market() -> str:
    """Path to a dataset of about 600 securities, enough to evaluate estimates and fitted models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory) -> str:
    """Path to a small dataset covering every kind of data quality issue the feeds can produce."""
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory) -> str:
    """Path to a dataset in which every input table is empty."""
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_values = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and automatic broadcast joins to simulate a large dataset."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def stopped_at(monkeypatch):
    """Inside ``with stopped_at(table_name)``, fail between writing and committing that table."""
    original_create_text = FileSystemClient.create_text

    @contextmanager
    def inject_failure(table_name: str):
        def create_text_or_fail(fs: FileSystemClient, path: str, text: str) -> None:
            if f"/{table_name}/" in path:
                raise OSError("stopped by the test")
            original_create_text(fs, path, text)

        with monkeypatch.context() as patch, pytest.raises(Exception) as exc_info:
            patch.setattr(FileSystemClient, "create_text", create_text_or_fail)
            yield exc_info
        assert "stopped by the test" in f"{exc_info.value} {exc_info.value.__cause__}"

    return inject_failure
