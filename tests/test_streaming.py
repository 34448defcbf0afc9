"""Tests that streaming output is independent of batch boundaries, arrival order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from marketlake.streaming import jobs
from tests.builders import (
    make_bar,
    make_bars,
    append_input_file,
    make_fetch,
    make_quote,
    write_inputs,
)
from tests.support import assert_tables_equal, run_reference_sql, rows


@pytest.mark.parametrize(
    ("job", "source", "table"),
    [
        (jobs.stream_land_prices, "price_payloads", "price_responses"),
        (jobs.stream_company_info, "info_payloads", "company_info"),
        (jobs.stream_financials_wide, "raw_financials", "financials"),
        (jobs.stream_latest_close, "raw_daily_prices", "latest_close"),
        (jobs.stream_weekly_bars, "raw_daily_prices", "weekly_bars"),
        (jobs.stream_risk_metrics, "raw_daily_prices", "risk_metrics"),
        (jobs.stream_load_monitor, "raw_daily_prices", "load_monitor"),
        (jobs.stream_fetch_health, "price_payloads", "fetch_health"),
    ],
)
def test_out_of_order_batches_match_reference_after_restart(
    spark, awkward_market, tmp_path, lake, stopped_at, job, source, table
):
    source_table = pq.read_table(f"{awkward_market}/{source}.parquet")
    first_split, *remaining_splits = np.array_split(
        np.random.default_rng(5).permutation(len(source_table)), 3
    )
    input_dir = str(tmp_path / "arrivals")

    for other_source in {"info_payloads", "statement_payloads"} - {source}:
        append_input_file(
            input_dir,
            other_source,
            pq.read_table(f"{awkward_market}/{other_source}.parquet"),
        )
    append_input_file(input_dir, source, source_table.take(first_split))
    job(spark, input_dir, lake.root)
    for split in remaining_splits:
        append_input_file(input_dir, source, source_table.take(split))
    with stopped_at(table):
        job(spark, input_dir, lake.root, files_per_batch=1)
    result_df = job(spark, input_dir, lake.root, files_per_batch=1)
    assert_tables_equal(result_df, run_reference_sql(job.__name__, awkward_market))


def test_failed_responses_are_quarantined_once(spark, tmp_path, lake):
    # The truncated JSON body is synthetic test data.
    bodies = [[{"Close": 1}, make_quote("2026-01-05", 2)], None, '[{"Date"', []]
    for _ in range(2):
        append_input_file(
            tmp_path,
            "price_payloads",
            [make_fetch(i, "A", body) for i, body in enumerate(bodies)],
        )
        jobs.stream_land_prices(spark, str(tmp_path), lake.root)
    assert rows(spark.table("live.fetched_bars"), "fetch_id", "bar_no", "close_") == [
        (0, 2, 2.0)
    ]
    assert rows(
        lake.table("quarantine", "price_responses").read(), "fetch_id", "reason"
    ) == [
        (1, "no_body"),
        (2, "not_a_json_array"),
    ]


@pytest.mark.parametrize("job", [jobs.stream_weekly_bars, jobs.stream_risk_metrics])
def test_corrections_can_delete_existing_output_rows(spark, tmp_path, lake, job):
    append_input_file(
        tmp_path,
        "raw_daily_prices",
        make_bars("A", 1.0, 2.0) + make_bars("B", 1.0, 2.0),
    )
    assert rows(job(spark, str(tmp_path), lake.root), "ticker") == [("A",), ("B",)]
    append_input_file(
        tmp_path,
        "raw_daily_prices",
        [make_bar("A", i, None, at="2025-10-01") for i in (0, 1)],
    )
    assert rows(job(spark, str(tmp_path), lake.root), "ticker") == [("B",)]


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, lake):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not any(
            progress.batchId == batch_id and progress.numInputRows
            for query in spark.streams.active
            for progress in query.recentProgress
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    # Stage the file and move it once complete so the running stream cannot read a partial write.
    append_input_file(tmp_path / "draft", "raw_daily_prices", [make_bar("A", 1, 2.0)])
    (staged_file,) = tmp_path.glob("draft/*/*.parquet")
    append_input_file(tmp_path, "raw_daily_prices", make_bars("A", 1.0))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_latest_close, spark, tmp_path, lake.root, "1 second"
        )
        try:
            wait_for_batch(0)
            staged_file.rename(tmp_path / "raw_daily_prices.parquet" / staged_file.name)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert rows(future.result(), "daily_return") == [(1.0,)]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "raw_daily_prices.parquet").mkdir()
    assert rows(jobs.stream_latest_close(spark, str(tmp_path)), "ticker", "close") == []


def test_fetch_health_counts_late_arriving_fetches_exactly_once(spark, tmp_path, lake):
    input_dir = write_inputs(
        tmp_path,
        price_payloads=[
            make_fetch(1, "A", [{}], "2026-03-01"),
            make_fetch(2, "A", [{}], "2026-03-20"),
        ],
        info_payloads=[make_fetch(1, "A", {}, "2026-03-20")],
        statement_payloads=[make_fetch(1, "A", at="2026-03-20")],
    )
    jobs.stream_fetch_health(spark, input_dir, lake.root)
    late_fetches = [
        make_fetch(1, "A", [{}], "2026-03-01"),
        make_fetch(3, "A", None, "2026-03-01T23:59"),
    ]
    append_input_file(
        input_dir,
        "price_payloads",
        [*late_fetches, make_fetch(4, "A", [], "2026-01-01")],
    )
    assert rows(jobs.stream_fetch_health(spark, input_dir, lake.root)) == [
        (date(2026, 1, 1), "prices", 0, 1, 0),
        (date(2026, 3, 1), "prices", 1, 0, 1),
        (date(2026, 3, 20), "info", 0, 1, 0),
        (date(2026, 3, 20), "prices", 1, 0, 0),
        (date(2026, 3, 20), "statements", 0, 0, 1),
    ]


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (jobs.stream_company_info, [("live", "company_info")]),
        (jobs.stream_latest_close, [("live", "latest_close")]),
        (jobs.stream_risk_metrics, [("live", "risk_metrics"), ("state", "risk_years")]),
    ],
)
def test_single_ticker_batch_rewrites_only_one_bucket(
    spark, tmp_path, lake, job, tables
):
    folders_by_batch = []
    for batch_id, tickers in enumerate(["ABCDEFGHIJKL", "A"]):
        append_input_file(
            tmp_path,
            "raw_daily_prices",
            [bar for ticker in tickers for bar in make_bars(ticker, 1, 2)],
        )
        append_input_file(
            tmp_path,
            "info_payloads",
            [make_fetch(batch_id, ticker, {"beta": 1}) for ticker in tickers],
        )
        assert job(spark, str(tmp_path), lake.root).count() == 12
        folders_by_batch.append(
            [set(lake.table(*table_id).folders) for table_id in tables]
        )
    for before, after in zip(*folders_by_batch):
        assert len(before - after) == len(after - before) == 1 < len(after)
