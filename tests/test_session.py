"""Tests for the shared checkpoint directory and concurrent Spark actions."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from marketlake.session import (
    CHECKPOINT_SETTING,
    checkpoint,
    run_concurrently,
    get_shared_folder,
)


def make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_uses_configured_checkpoint_dir():
    cluster_session = make_fake_session("yarn", {CHECKPOINT_SETTING: "hdfs:///work/"})
    assert get_shared_folder(cluster_session) == "hdfs:///work"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_raises_without_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_fake_session(master, {}))


def test_checkpoints_are_written_to_shared_dir(spark):
    shared_dir = urlparse(get_shared_folder(spark)).path
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    checkpointed_df = checkpoint(spark.range(10))
    assert checkpoint_dir.is_relative_to(shared_dir)
    assert set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 10


def test_concurrent_actions_preserve_result_order_and_finish_before_raising(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: 1) == [5, 1]
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
