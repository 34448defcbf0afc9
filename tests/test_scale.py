"""Tests for query plan properties that determine whether jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.analytics.jobs import liquidity_profile, rolling_risk
from marketlake.models import gold, silver
from marketlake.models.registry import ModelResolver
from marketlake.operators import pairs
from marketlake.operators.frames import with_group_totals
from marketlake.operators.ordering import with_position, with_previous_value
from marketlake.operators.pairs import map_tiles
from marketlake.operators.series import build_return_series
from marketlake.portfolio.network import find_closest_peers
from marketlake.quality import revisions
from marketlake.quality.jobs import failing_tickers
from marketlake.semantic.matrix import correlate_sectors
from tests.builders import (
    make_company,
    make_input_df,
    generate_correlated_returns,
    make_returns_df,
)
from tests.support import AS_OF, assert_tables_equal, to_pandas, collect_plan_metrics


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def crowded(spark, settings, many_partitions):
    """Return skewed data (one ticker has a third of the rows) and scale down AQE thresholds to match."""
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    ticker_expr = "CAST(IF(id % 3 = 0, 0, id % 5000) AS STRING) AS ticker"
    return spark.range(90_000, numPartitions=8).selectExpr(
        "md5(STRING(id)) AS exchange", ticker_expr
    )


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = to_pandas(df.withColumn("task", F.spark_partition_id())).task
    return partition_ids.value_counts(normalize=True).max()


def before_first_shuffle(plan: str) -> str:
    return plan.rpartition("Exchange")[2]


def test_return_series_read_four_columns_and_shuffle_twice(spark, market, plan_of):
    plan = plan_of(rolling_risk(spark, market))
    assert (
        "struct<ticker:string,date_:date,close_:double,ingested_at:timestamp>" in plan
    )
    assert plan.count("Exchange") == 2


def test_financials_use_hash_aggregate_without_sort_before_shuffle(
    spark, market, plan_of
):
    plan = plan_of(
        silver.build_financials(ModelResolver(spark, market).read("raw_financials"))
    )
    assert "HashAggregate" in before_first_shuffle(plan)
    assert "Sort" not in before_first_shuffle(plan)


def test_date_filter_is_pushed_down_to_scan(spark, market, plan_of):
    plan = plan_of(liquidity_profile(spark, market, AS_OF))
    assert "GreaterThanOrEqual(date_,2025-04-23)" in plan


def test_snapshot_scans_each_table_once_without_forcing_broadcast(
    spark, market, plan_of, many_partitions
):
    plan = plan_of(ModelResolver(spark, market).snapshot())
    assert plan.count("FileScan") == 3
    assert not re.search("Broadcast|SinglePartition|Python", plan)


def test_group_operators_spread_skewed_key_across_partitions(crowded):
    assert (
        max_partition_share(with_group_totals(crowded, ["ticker"], F.count("*"))) < 0.1
    )
    assert max_partition_share(with_position(crowded, ["ticker"], ["exchange"])) < 0.2
    assert (
        max_partition_share(
            with_previous_value(crowded, ["ticker"], "exchange", "exchange", "before")
        )
        < 0.1
    )


def test_security_dimension_splits_skewed_join_key_across_tasks(spark, crowded):
    companies_df = spark.range(5000).selectExpr("STRING(id) AS ticker")
    companies_df = companies_df.withColumns(
        dict.fromkeys(gold.COMPANY_ATTRIBUTES, F.lit("Any"))
    )
    constituents_df = crowded.withColumn("market_index", F.lit("One"))
    assert (
        max_partition_share(
            gold.build_security_dimension(companies_df, constituents_df)
        )
        < 0.1
    )


def test_large_group_is_split_into_bounded_evenly_partitioned_tiles(spark):
    def measure_tile(tile):
        yield {"largest_side": [max(tile.common_days.shape)]}

    series_df = build_return_series(
        make_returns_df(spark, generate_correlated_returns(300, 10, groups=1))
    )
    banks_df = series_df.withColumn("sector", F.lit("Banks"))
    tiles_df = map_tiles(
        banks_df, measure_tile, "largest_side long", ["sector"], block_size=20
    )
    tiles_pdf = to_pandas(tiles_df.withColumn("task", F.spark_partition_id()))
    assert tiles_pdf.largest_side.max() <= 40
    assert list(tiles_pdf.task.value_counts()) == [15] * 8


def test_only_requested_matrix_cells_are_materialized(spark):
    returns_df = make_returns_df(spark, generate_correlated_returns(30, 10, groups=1))
    companies = [make_company(f"T{i}", sector="AB"[i < 10]) for i in range(30)]
    correlations_df = correlate_sectors(
        returns_df, make_input_df(spark, "raw_company_info", companies), "A", "B"
    )
    assert collect_plan_metrics(correlations_df, "pythonNumRowsReceived") == [20 * 10]
    representative_pdf = to_pandas(
        gold.select_representative_covariance_cells(returns_df, "times")
    )
    assert (representative_pdf.times.sum(), len(representative_pdf)) == (30 * 30, 6)


def test_row_level_checks_share_one_scan_per_table(spark, market, plan_of):
    assert (
        plan_of(failing_tickers(spark, market)).count("raw_daily_prices.parquet") == 1
    )


def test_covariance_parquet_stores_symmetric_pair_values_once(spark, tmp_path):
    returns_df = make_returns_df(
        spark, generate_correlated_returns(600, 20, groups=600)
    )
    covariance_df = gold.compute_return_covariance(
        returns_df, make_input_df(spark, "raw_company_info", [])
    )
    covariance_df.write.parquet(str(tmp_path / "matrix"))
    size_bytes = sum(file.stat().st_size for file in tmp_path.glob("matrix/*.parquet"))
    assert spark.read.parquet(str(tmp_path / "matrix")).count() == 600 * 600
    assert size_bytes < 17 * 600 * 600


def test_a_few_constant_series_do_not_increase_covariance_file_size(spark, tmp_path):
    def write_and_get_size(name: str, returns_pdf) -> int:
        returns_df = make_returns_df(spark, returns_pdf)
        companies_df = make_input_df(spark, "raw_company_info", [])
        covariance_df = gold.compute_return_covariance(
            returns_df, companies_df
        ).coalesce(1)
        covariance_df.write.options(**gold.COVARIANCE_WRITE_OPTIONS).parquet(
            str(tmp_path / name)
        )
        assert spark.read.parquet(str(tmp_path / name)).count() == 600 * 600
        return sum(file.stat().st_size for file in tmp_path.glob(f"{name}/*.parquet"))

    baseline_pdf = generate_correlated_returns(600, 20, groups=600)
    with_constants_pdf = baseline_pdf.assign(
        **{f"T{i}": 0.0 for i in range(0, 600, 75)}
    )
    assert write_and_get_size("some_flat", with_constants_pdf) <= write_and_get_size(
        "moving", baseline_pdf
    )


def test_revision_partition_size_stays_bounded_for_large_input(spark, monkeypatch):
    monkeypatch.setattr(revisions, "DELIVERIES_PER_TASK", 300)
    raw_bars_df = spark.range(12_000).selectExpr(
        "STRING(IF(id < 6000, id % 3000, -1)) AS ticker",
        "date_add(DATE '2025-06-02', INT(id DIV 6000)) AS date_",
        "timestamp_seconds(least(id, 9999)) AS ingested_at",
        "DOUBLE(least(id, 9999)) AS close_",
    )
    revised_pdf = to_pandas(
        revisions.find_revised_closes(raw_bars_df).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert len(revised_pdf) == 3001
    assert revised_pdf.task.value_counts().max() <= 150
    hot_key_pdf = revised_pdf.loc[
        revised_pdf.ticker == "-1", ["versions", "first_close", "last_close"]
    ]
    assert hot_key_pdf.values.tolist() == [[4000, 6000, 9999]]


def count_shuffled_series(spark, num_tickers: int) -> int:
    def count_cells(tile):
        yield {"cells": [tile.common_days.size * len(tile.both_ways())]}

    series_df = build_return_series(
        make_returns_df(spark, generate_correlated_returns(num_tickers, 10, groups=1))
    )
    tiles_df = map_tiles(series_df, count_cells, "cells long", block_size=10)
    assert to_pandas(tiles_df).cells.sum() == num_tickers**2
    return sum(collect_plan_metrics(tiles_df, "shuffleRecordsWritten"))


def test_shuffle_volume_scales_roughly_linearly_with_ticker_count(spark):
    assert count_shuffled_series(spark, 640) <= 2.2 * count_shuffled_series(spark, 320)


def test_stripe_width_is_capped_by_task_size_limit(spark, monkeypatch):
    monkeypatch.setattr(pairs, "STRIPE_RETURNS", 100)
    assert count_shuffled_series(spark, 320) == 320 * 32


def test_multi_block_stripes_match_single_block_results(spark):
    returns_df = make_returns_df(spark, generate_correlated_returns(90, 10, groups=3))
    companies = [make_company(f"T{i}", sector="AB"[i < 37]) for i in range(90)]
    series_df = gold.build_series_with_sector(
        returns_df, make_input_df(spark, "raw_company_info", companies)
    )
    left = series_df.where("sector = 'A'")
    for right in (None, series_df.where("sector = 'B'")):
        assert_tables_equal(
            gold.build_covariance_rows(left, 2, right),
            gold.build_covariance_rows(left, against=right),
        )


def test_candidate_peers_scale_roughly_linearly_with_ticker_count(spark):
    companies_df = make_input_df(spark, "raw_company_info", [])
    candidate_counts = []
    for num_tickers in (320, 640):
        returns_df = make_returns_df(
            spark, generate_correlated_returns(num_tickers, 10, groups=4)
        )
        peers_df = find_closest_peers(
            returns_df, companies_df, count=2, min_days=3, block_size=10
        )
        candidate_counts += collect_plan_metrics(peers_df, "pythonNumRowsReceived")
    assert candidate_counts[1] <= 2.2 * candidate_counts[0]
    assert_tables_equal(
        peers_df, find_closest_peers(returns_df, companies_df, count=2, min_days=3)
    )
