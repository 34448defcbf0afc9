"""Tests for sequence packing: lossless round trips, minimal padding and cost-balanced steps."""

import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from marketlake.llm import jobs, packing
from marketlake.llm.packing import Piece, attention_cost
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_pandas


def make_pieces(*lengths: int) -> list[Piece]:
    return [
        Piece(doc_id, length, 0, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]


def assert_contiguous(
    pieces_pdf: pd.DataFrame, group_col: str, offset_col: str
) -> None:
    sorted_pdf = pieces_pdf.sort_values([group_col, offset_col])
    assert (
        sorted_pdf.groupby(group_col)["length"].cumsum() - sorted_pdf["length"]
        == sorted_pdf[offset_col]
    ).all()


def test_fills_gaps_from_shorter_tiers_before_splitting_pieces():
    steps = packing.pack_pool(make_pieces(20, 10, 6, 7, 3), [4, 8, 16], 16)
    layout = [
        (step.tier, [(piece.doc_id, piece.start, len(piece)) for piece in sequence])
        for step in steps
        for sequence in step.sequences
    ]
    assert layout == [
        (16, [(0, 0, 16)]),
        (16, [(1, 0, 10), (2, 0, 6)]),
        (8, [(3, 0, 7), (4, 0, 1)]),
        (4, [(0, 16, 4)]),
        (4, [(4, 1, 2)]),
    ]


def test_steps_are_full_and_balanced_by_attention_cost():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(4, 1)) + 1 for _ in range(5000)]
    steps = list(
        packing.pack_stream(make_pieces(*lengths), [64, 128, 256], 1024, 100_000)
    )
    size_counts = Counter(sum(map(len, step.pieces())) for step in steps)
    assert sum(size * count for size, count in size_counts.items()) == sum(lengths)
    assert len(steps) - size_counts[1024] <= 4
    costs_by_step = [list(map(attention_cost, step.sequences)) for step in steps]
    assert sum(map(sum, costs_by_step)) > 0.97 * sum(
        max(costs) * len(costs) for costs in costs_by_step
    )


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, library_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30_000, 1),
        *(generate_text(seed % 40, seed) for seed in range(200)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "task", "ids", "length", "offset"
    )
    packed_df = packing.pack_documents(
        docs_df, vocabulary, 7, (32, 64, 128), 256, pool_tokens=2000
    )
    pieces_pdf = to_pandas(packed_df.coalesce(1))
    reassembled_ids = (
        pieces_pdf.sort_values(["doc_id", "start"])
        .groupby("doc_id")["ids"]
        .agg(b"".join)
    )
    expected = [library_ids(text) + [7] for text in texts]
    assert [
        np.frombuffer(buffer, "<u4").tolist() for buffer in reassembled_ids
    ] == expected
    assert (
        pieces_pdf["doc_tokens"]
        == [len(expected[doc_id]) for doc_id in pieces_pdf["doc_id"]]
    ).all()
    assert_contiguous(pieces_pdf, "doc_id", "start")
    assert_contiguous(pieces_pdf, "sequence_id", "offset")
    sequences_pdf = pieces_pdf.groupby("sequence_id").agg(
        {"length": "sum", "tier": "max"}
    )
    assert (sequences_pdf["length"] <= sequences_pdf["tier"]).all()
    assert (sequences_pdf["length"] < sequences_pdf["tier"]).sum() <= 3


def test_packs_and_assembles_rows_with_null_or_duplicate_ids(
    spark, vocabulary, library_ids
):
    docs_df = make_documents_df(spark, ["hello"] * 3, ids=[None, 4, 4], partitions=1)
    pieces_df = packing.pack_documents(docs_df, vocabulary, 7, (8,), 8)
    assert Counter(row.doc_id for row in pieces_df.collect()) == {None: 1, 4: 2}
    [sequence] = packing.assemble_sequences(pieces_df, padding_id=9).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == (
        library_ids("hello") + [7]
    ) * 3 + [9, 9]
    assert sequence.lengths == [2, 2, 2]


def test_empty_input_returns_no_pieces_and_invalid_tiers_raise(spark, vocabulary):
    assert (
        packing.pack_documents(make_documents_df(spark, []), vocabulary, 1).collect()
        == []
    )
    with pytest.raises(ValueError, match="divide"):
        packing.pack_documents(
            make_documents_df(spark, []), vocabulary, 1, tiers=(100,)
        )


def test_report_has_minimal_padding_and_no_shuffle(spark, corpus, library_ids):
    report_df = jobs.pack_sequences(spark, corpus)
    assert "Exchange" not in get_executed_plan(report_df)
    pieces_pdf = to_pandas(report_df)
    doc_columns = pq.read_table(f"{corpus}/documents.parquet").to_pydict()
    text_by_doc = dict(zip(doc_columns["doc_id"], doc_columns["text"]))
    token_ids_by_doc = {
        doc_id: np.array(library_ids(text) + [1], "<u4")
        for doc_id, text in text_by_doc.items()
    }
    assert pieces_pdf["length"].sum() == sum(map(len, token_ids_by_doc.values()))
    for piece in pieces_pdf.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    assert (
        ~pieces_pdf.groupby("sequence_id")["length"].sum().isin(packing.TIERS)
    ).sum() <= 1
