"""Tests for resolving inputs from the catalog and from directories in different file formats."""

import pyarrow as pa
import pytest
from marketlake.sources.inputs import InputResolver
from marketlake.streaming.jobs import stream_latest_close
from tests.builders import append_input_file, make_index_entries, write_inputs
from tests.support import rows


def test_reads_index_list_from_csv(spark, tmp_path):
    lines = ["ticker,company_name,sector,exchange", 'A,"Works, ""The""",,NYSE']
    (tmp_path / "sp100_tickers.csv").write_text("\r\n".join(lines))
    entries_df = InputResolver(spark, str(tmp_path)).read("sp100_tickers")
    assert rows(entries_df) == [("A", 'Works, "The"', None, "NYSE")]


def test_resolves_input_from_first_matching_location(spark, tmp_path):
    fallback = write_inputs(
        tmp_path / "old",
        sp100_tickers=make_index_entries("A"),
        asx200_tickers=make_index_entries("B"),
    )
    append_input_file(
        tmp_path / "new", "sp100_tickers", make_index_entries("C", "C", None)
    )
    assert rows(InputResolver(spark, [str(tmp_path / "new"), fallback]).universe()) == [
        ("B",),
        ("C",),
    ]
    with pytest.raises(FileNotFoundError, match="no input raw_financials"):
        InputResolver(spark, str(tmp_path / "new"), "catalog:nowhere").read(
            "raw_financials"
        )
