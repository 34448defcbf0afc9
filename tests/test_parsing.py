"""Fuzz tests comparing response and index list parsing with the standard library."""

import csv
import io
import json
from random import Random

from marketlake.ingest import index_lists
from tests.builders import make_fetch, make_input_df
from tests.support import rows


def generate_corrupted_texts(text: str, count: int = 1500) -> list[str]:
    """Return every prefix and suffix of ``text``, plus ``count`` copies with small random edits."""
    rng = Random(4)
    variants = [part for i in range(len(text)) for part in (text[:i], text[i:])]
    for _ in range(count):
        position = rng.randrange(len(text))
        replacement = "".join(rng.choices('[]{}",:\\ \n-.0e', k=rng.randrange(3)))
        variants.append(
            text[:position] + replacement + text[position + rng.randrange(4) :]
        )
    return variants


def try_parse_json(text: str, expected_type: type) -> list | dict | None:
    try:
        document = json.loads(text)
    except ValueError:
        return None
    return document if isinstance(document, expected_type) else None


def make_fetches_df(spark, bodies: list[str]):
    return make_input_df(
        spark,
        "info_payloads",
        [make_fetch(i, "A", body) for i, body in enumerate(bodies)],
    )


def test_csv_writer_output_round_trips(spark):
    rng = Random(6)

    def generate_field() -> str:
        return "".join(rng.choices('ab ,"\\#\té', k=rng.randrange(5)))

    def to_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="\r").writerow(fields)
        return buffer.getvalue()

    records = [
        [generate_field() or "T", generate_field(), generate_field(), generate_field()]
        for _ in range(2000)
    ]
    lines = [
        {"line_id": line_id, "csv_line": to_csv_line(record)}
        for line_id, record in enumerate(records)
    ]
    parsed_df = index_lists.parse_lines(make_input_df(spark, "index_list_lines", lines))
    assert rows(index_lists.select_valid_records(parsed_df).drop("list_name")) == [
        (line_id, *[value or None for value in fields])
        for line_id, fields in enumerate(records)
    ]
