"""Tests for table storage: atomic writes, partition rewrites and catalog registration."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketlake.sources import merge
from marketlake.sources.lakehouse import Lakehouse
from marketlake.sources.table import PERIOD_SETTING
from tests.builders import make_df
from tests.support import collect_plan_metrics, rows

OLD, NEW = date(2024, 3, 1), date(2025, 8, 1)


@pytest.fixture
def prices(spark):
    return lambda *bars: make_df(spark, "ticker string, day date, close int", *bars)


@pytest.fixture
def reopen(lake, prices):
    """Write a table with one bar in each of two years and return a function that opens it."""
    lake.table("silver", "prices").overwrite(
        prices(("A", OLD, 1), ("A", NEW, 2)), "day"
    )
    return lambda: lake.table("silver", "prices")


def test_failed_overwrite_preserves_existing_rows(spark, reopen):
    failing_df = spark.range(100).select(
        F.when(F.col("id") == 99, F.raise_error("lost")).otherwise(1)
    )
    with pytest.raises(PySparkException, match="lost"):
        reopen().overwrite(failing_df.toDF("close"))
    assert rows(reopen().read(), "close") == [(1,), (2,)]


def test_reader_snapshot_is_isolated_from_overwrite(reopen, prices):
    snapshot_df = reopen().read()
    reopen().overwrite(prices(("B", NEW, 3)))
    assert rows(snapshot_df, "close") == [(1,), (2,)]
    assert rows(reopen().read(), "close") == [(3,)]


def test_second_concurrent_writer_fails_with_commit_conflict(reopen, prices):
    first_writer, second_writer = reopen(), reopen()
    first_writer.append(prices(("B", NEW, 3)))
    with pytest.raises(FileExistsError):
        second_writer.append(prices(("C", NEW, 4)))
    assert rows(reopen().read(), "close") == [(1,), (2,), (3,)]


def test_upsert_rewrites_only_affected_partitions(reopen, prices):
    original_files = set(reopen().read().inputFiles())
    merge.upsert(reopen(), prices(("A", NEW, 5), ("B", NEW, 6)), ["ticker", "day"])
    assert rows(reopen().read()) == [("A", OLD, 1), ("A", NEW, 5), ("B", NEW, 6)]
    assert original_files & set(reopen().read().inputFiles()) == {
        path for path in original_files if "=2024-" in path
    }
    assert [path.rpartition("/")[2] for path in reopen().unused_folders()] == [
        "period=2025-01-01"
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, merge.BROADCAST_BYTES])
def test_merge_results_match_with_and_without_broadcast(
    lake, prices, monkeypatch, many_partitions, broadcast_bytes
):
    monkeypatch.setattr(merge, "BROADCAST_BYTES", broadcast_bytes)
    existing_df = prices(*[(ticker, NEW, 5) for ticker in "ABC"]).withColumn(
        "last_change", F.lit("-")
    )
    table = lake.table("silver", "prices").overwrite(existing_df, "day")
    batch_df = prices(("A", NEW, 9), ("B", NEW, 1), ("D", NEW, 1))
    merge_keys = ["ticker", "day"]

    assert rows(merge.get_existing_rows(table, batch_df, merge_keys), "ticker") == [
        ("A",),
        ("B",),
    ]
    assert rows(merge.filter_new_rows(table, batch_df, merge_keys), "ticker") == [
        ("D",)
    ]
    merge.merge(
        table,
        batch_df,
        merge_keys,
        lambda source, target: source["close"] > target["close"],
    )
    assert rows(table.read(), "ticker", "close", "last_change") == [
        ("A", 9, "updated"),
        ("B", 5, "-"),
        ("C", 5, "-"),
        ("D", 1, "inserted"),
    ]
    merge.replace_keys(table, batch_df, merge_keys, existing_df.limit(0))
    assert rows(table.read(), "ticker") == [("C",)]


def test_read_since_prunes_earlier_partitions(lake, prices, settings):
    settings({PERIOD_SETTING: "month"})
    days = date(2025, 7, 31), date(2025, 8, 1), date(2025, 8, 20)
    table = lake.table("silver", "prices").overwrite(
        prices(*[("A", day, 1) for day in days]), "day"
    )
    recent_df = table.read_since(date(2025, 8, 10))
    assert rows(recent_df, "day") == [(days[2],)]
    assert collect_plan_metrics(recent_df, "numPartitions") == [1]


@pytest.mark.parametrize(
    ("file_format", "period"), [("parquet", "year"), ("orc", "day")]
)
def test_sql_date_filter_prunes_partitions(
    spark, tmp_path, prices, settings, file_format, period
):
    settings({PERIOD_SETTING: period})
    lake = Lakehouse(spark, str(tmp_path), file_format)
    published_df = lake.publish(
        "silver", "prices", prices(("A", OLD, 1), ("A", NEW, 2)), "day"
    )
    assert all(path.endswith(file_format) for path in published_df.inputFiles())
    assert rows(spark.table("silver.prices")) == rows(published_df)
    recent_df = spark.sql("SELECT close FROM silver.prices WHERE day >= '2025-03-01'")
    assert collect_plan_metrics(recent_df, "numPartitions") == [1]
    assert rows(recent_df) == [(2,)]


def test_rows_with_null_partition_date_are_stored_and_queryable(spark, lake, prices):
    lake.publish("silver", "prices", prices(("A", None, 1), ("A", NEW, 2)), "day")
    assert rows(spark.table("silver.prices"), "close") == [(1,), (2,)]
    assert rows(lake.table("silver", "prices").read({None}), "close") == [(1,)]


def test_temporary_lakehouse_does_not_replace_persistent_catalog_entry(
    spark, lake, prices
):
    Lakehouse(spark).publish("gold", "contested", prices(("A", OLD, 1)))
    assert rows(spark.table("gold.contested"), "close") == [(1,)]
    lake.publish("gold", "contested", prices(("A", OLD, 2)))
    temp_df = Lakehouse(spark).publish("gold", "contested", prices(("A", OLD, 3)))
    assert rows(temp_df, "close") == [(3,)]
    assert rows(spark.table("gold.contested"), "close") == [(2,)]


def test_append_allows_new_columns_but_rejects_type_changes(reopen, prices):
    reopen().append(prices(("B", NEW, 3)).withColumn("note", F.lit("new")))
    assert rows(reopen().read(), "close", "note") == [(1, None), (2, None), (3, "new")]
    with pytest.raises(TypeError, match="close is stored as int"):
        reopen().append(prices(("B", NEW, 3)).withColumn("close", F.lit("3")))


def test_repeated_appends_trigger_partition_compaction(reopen, prices, monkeypatch):
    monkeypatch.setattr(merge, "FOLDERS_PER_PARTITION", 2)
    for close in (3, 4):
        appended_df = merge.append_and_compact(reopen(), prices(("B", NEW, close)))
        assert rows(appended_df, "close") == [(close,)]
    assert rows(reopen().read(), "close") == [(1,), (2,), (3,), (4,)]
    assert len({path.rpartition("/")[0] for path in reopen().read().inputFiles()}) == 2


def test_catalog_reflects_latest_published_version(spark, lake, prices):
    lake.publish("gold", "quotes", prices(("A", OLD, 1), ("A", NEW, 2)), "day")
    assert rows(spark.table("gold.quotes"), "close") == [(1,), (2,)]
    merge.upsert(lake.table("gold", "quotes"), prices(("A", NEW, 5)), ["ticker", "day"])
    lake.serve("gold", "quotes")
    assert rows(spark.table("gold.quotes"), "close") == [(1,), (5,)]
    lake.publish("gold", "quotes", prices(), "day")
    assert rows(spark.table("gold.quotes")) == []
    lake.publish("gold", "quotes", prices(("B", NEW, 3)).drop("day"))
    assert rows(spark.table("gold.quotes")) == [("B", 3)]


def test_publish_rejects_catalog_table_not_registered_by_marketlake(
    spark, lake, prices, tmp_path
):
    spark.sql(f"CREATE SCHEMA shared LOCATION '{tmp_path / 'shared'}'")
    prices(("A", OLD, 1)).write.saveAsTable("shared.theirs")
    with pytest.raises(ValueError, match="not registered by marketlake"):
        lake.publish("shared", "theirs", prices())
    assert spark.table("shared.theirs").count() == 1
