"""Tests that the skew-tolerant operators match Spark's built-in window functions and median."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlake.operators import frames, ordering, presence
from marketlake.sources.schemas import BAR_KEY, RAW_DAILY_PRICES
from tests.builders import make_bar, make_input_df, make_df
from tests.support import assert_tables_equal, rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return skewed data: half the rows have a null group key and a third share the same value."""
    return spark.range(3000, numPartitions=5).selectExpr(
        "id",
        "IF(id % 2 = 0, NULL, id % 7) AS team",
        "IF(id % 3 = 0, 0, sin(id)) AS value",
        "timestamp_millis(id * id DIV 2 + id) AS at",
    )


def test_position_and_offset_match_row_number_and_lead(skewed):
    team_window = Window.partitionBy("team")
    ordered_window = team_window.orderBy("value", "id")
    expected_df = skewed.withColumns(
        {
            "position": F.row_number().over(ordered_window).cast("long") - 1,
            "group_size": F.count("*").over(team_window),
            "next": F.lead("id").over(ordered_window),
        }
    )
    indexed_df = ordering.with_position(skewed, ["team"], ["value", "id"])
    assert_tables_equal(
        ordering.with_offset_value(indexed_df, ["team"], 1, "id", "next"), expected_df
    )


def test_lower_counts_match_rank_with_ties(skewed):
    input_df = skewed.withColumn("other", -F.round("value", 1))
    team_window = Window.partitionBy("team")
    lower_counts = {
        f"{name}_lower": F.rank().over(team_window.orderBy(name)) - 1
        for name in ("value", "other")
    }
    actual_df = ordering.with_lower_counts(input_df, ["team"], ["value", "other"], "id")
    assert rows(actual_df, "id", *lower_counts) == rows(
        input_df.withColumns(lower_counts), "id", *lower_counts
    )


def test_previous_value_matches_lag_across_partitions(skewed):
    previous_id = F.lag("id").over(Window.partitionBy("team").orderBy("at"))
    actual_df = ordering.with_previous_value(skewed, ["team"], "at", "id", "previous")
    assert_tables_equal(actual_df, skewed.withColumn("previous", previous_id))


def test_clipping_preserves_median_and_reduces_cardinality(skewed):
    input_df = skewed.withColumn("value", F.when(F.col("id") % 11 > 0, F.tan("id")))
    clipped_df = ordering.clip_around_medians(
        input_df, ["team"], ["value"], accuracy=200
    )
    aggregates = F.median("value"), F.count("value")
    assert rows(clipped_df.groupBy("team").agg(*aggregates)) == rows(
        input_df.groupBy("team").agg(*aggregates)
    )
    assert clipped_df.select("value").distinct().count() < 200


def test_finds_missing_ranges_within_and_across_blocks(spark):
    gaps = [(-65, -64), (-1, -1), (1, 1), (3, 62), (64, 64), (127, 319), (383, 383)]
    present_values = [
        n for n in range(-130, 600) if not any(start <= n <= end for start, end in gaps)
    ]
    input_df = make_df(
        spark, "key string, n int", ("one", 5), *[("a", n) for n in present_values * 2]
    )
    assert rows(presence.find_missing_ranges(input_df, "key", F.col("n"))) == [
        ("a", *gap) for gap in gaps
    ]


def test_top_n_ranks_rows_per_key(spark):
    scores_df = make_df(
        spark, "key string, score int", ("a", 1), ("a", 3), ("a", 2), (None, 9)
    )
    top_df = frames.top_n_per_key(scores_df, ["key"], [F.desc("score")], 2, "place")
    assert rows(top_df) == [(None, 9, 1), ("a", 2, 2), ("a", 3, 1)]


@pytest.mark.parametrize("dropped", [(), ("source",)])
def test_deduplication_keeps_latest_record_including_nulls(spark, dropped):
    latest_bar = make_bar("A", 0, None, "2025-09-02", volume_=7)
    raw_df = make_input_df(
        spark, "raw_daily_prices", [latest_bar, make_bar("A", 0, 1.0), latest_bar]
    ).drop(*dropped)
    assert rows(frames.get_latest_records(raw_df, BAR_KEY), "close_", "volume_") == [
        (None, 7)
    ]


def test_enforce_schema_conforms_columns_and_rejects_null_keys(spark):
    bars_df = make_input_df(
        spark, "raw_daily_prices", [make_bar("A", 0, 1.5), make_bar(None, 0, 1.0)]
    )
    mismatched_df = bars_df.select(F.lit(1), *reversed(bars_df.columns)).withColumn(
        "close_", F.lit("1.5")
    )
    conformed_df = frames.enforce_schema(
        mismatched_df.dropna(subset="ticker"), RAW_DAILY_PRICES
    )
    assert_tables_equal(conformed_df, bars_df.dropna(subset="ticker"))
    with pytest.raises(PySparkException, match="ticker must not be null"):
        frames.enforce_schema(mismatched_df, RAW_DAILY_PRICES).collect()
