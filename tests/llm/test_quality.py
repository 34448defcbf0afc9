"""Tests for the quality ledger, filtering policies and rule ablations."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import jobs, quality
from marketlake.llm.quality import BASE_POLICY, CURRENT_POLICY, rule_bitmask
from tests.llm.corpus import (
    collect_by_id,
    run_reference_sql,
    make_documents_df,
    get_executed_plan,
    generate_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_tables_equal, to_pandas, rows

CHARACTER_CLASSES = quality._build_character_flags()


def measured(whole: str) -> dict[str, int]:
    words = words_of(whole)
    lines = [line for line in whole.split("\n") if words_of(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in whole),
        "n_letters": sum(map(str.isalpha, whole)),
        "n_capitals": sum(map(str.isupper, whole)),
        "n_digits": sum(map(str.isdecimal, whole)),
        "n_lines": len(lines),
        "n_dup_lines": len(duplicate_lines),
        "n_dup_line_words": sum(len(words_of(line)) for line in duplicate_lines),
        "n_repeat_words": len(repeated_positions),
    }


@settings(deadline=None, database=None)
@given(st.lists(st.text("aa  \n\n\rÉ#1😀\u00a0", max_size=40), min_size=1, max_size=5))
def test_metrics_match_brute_force(texts):
    assert quality._compute_metrics(
        pa.array(texts), CHARACTER_CLASSES
    ).to_pylist() == list(map(measured, texts))


def test_each_failed_rule_sets_its_own_bit(spark):
    cases = [
        (None, ["too_short"], False),
        ("", ["too_short"], False),
        (generate_text(49, 1), ["too_short"], False),
        (generate_text(50, 1), [], True),
        (generate_text(50, 1), [], True),
        (generate_text(200_000, 2), [], True),
        (" ".join(generate_words(25, 3) * 2 + generate_words(50, 4)), [], True),
        (
            " ".join(generate_words(25, 3) * 2 + generate_words(49, 4)),
            ["repeated_phrases"],
            False,
        ),
        (" | ".join(generate_words(60, 5)), ["many_symbols"], False),
        (generate_text(60, 6).upper(), ["shouting"], False),
        ("\n".join(generate_words(60, 7)), ["short_lines"], True),
        ("1234\n".join(generate_words(60, 8)), ["short_lines", "many_digits"], False),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [case[0] for case in cases]), "n_words", "KEPT"
    )
    result_df = quality.apply_policy(quality.with_quality_metrics(docs_df))
    assert collect_by_id(result_df, "failed_rules", "kept") == [
        (rule_bitmask(rules), is_kept) for _, rules, is_kept in cases
    ]
    assert set(collect_by_id(result_df, "`a.b`")) == {"mine"}


def test_ablations_and_policy_comparison_need_only_bitmask_and_word_count(spark):
    failed_rules = [
        [],
        ["shouting"],
        ["shouting"],
        ["shouting", "too_short"],
        ["short_lines"],
    ]
    failed_rules.append(["short_lines", "many_digits"])
    ledger_df = spark.createDataFrame(
        [(rule_bitmask(rules), 10) for rules in failed_rules],
        "failed_rules long, n_words long",
    )
    ablations_df = quality.compute_rule_ablations(ledger_df).drop("mask")
    assert ablations_df.count() == len(quality.RULES)
    assert rows(ablations_df.where("docs_failing > 0")) == [
        ("many_digits", 1, 0, 1, 10),
        ("short_lines", 2, 1, 1, 10),
        ("shouting", 3, 2, 2, 20),
        ("too_short", 1, 0, 0, 0),
    ]
    comparison_df = quality.compare_policies(ledger_df, BASE_POLICY, CURRENT_POLICY)
    expected = [(False, False, 1), (True, False, 3), (True, True, 2)]
    assert rows(comparison_df, "kept_before", "kept_after", "docs") == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.compute_rule_ablations(
            quality.with_quality_metrics(make_documents_df(spark, []))
        ).collect()
        == []
    )


def test_report_matches_reference_sql_and_labels(spark, corpus):
    report_df = jobs.quality_ledger(spark, corpus)
    assert "Exchange" not in get_executed_plan(report_df)
    assert get_executed_plan(report_df.where("kept")).count("ArrowEvalPython") == 1
    assert_tables_equal(report_df, run_reference_sql("quality_ledger", corpus))
    labels_pdf = pq.read_table(f"{corpus}/labels.parquet").to_pandas()
    labelled_pdf = to_pandas(report_df.where("n_words >= 50")).merge(labels_pdf)
    assert (labelled_pdf["kept"] == (labelled_pdf["quality"] == 1)).mean() > 0.99
