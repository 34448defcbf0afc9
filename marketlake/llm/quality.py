"""Document quality rules, with results stored as a table of metrics and failure bitmasks.

Texts are scanned once to compute their metrics and set a bit for each failed rule. A policy is
just a few masks over those bits, so a stored metrics table can be re-evaluated under a new policy
version, or used for rule ablations, without rereading the texts.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import (
    WorkerCachedBroadcast,
    limit_arrow_batch_size,
    make_text_udf,
    with_struct_fields,
)
from marketlake.llm.hashing import (
    combine_hashes,
    enumerate_duplicates,
    hash_spans,
    hash_windows,
)
from marketlake.llm.ragged import RaggedArray, concat_ranges
from marketlake.llm.words import WordSpans, is_space

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

QUALITY_METRICS = {
    "n_words": "words",
    "word_chars": "characters in words",
    "n_symbols": "characters among SYMBOLS",
    "n_letters": "letters",
    "n_capitals": "upper-case letters",
    "n_digits": "digits",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_dup_line_words": "words in those lines",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that the text has more than once",
}

# Failure condition for each rule. Order determines the stored bit positions, so append new rules.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "many_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "long_repeated_lines": "100 * n_dup_line_words > 20 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "many_digits": "100 * n_digits > 20 * word_chars",
    "short_lines": "n_words < 3 * n_lines",
}

_CHARACTER_COUNTS = ("word_chars", "n_symbols", "n_letters", "n_capitals", "n_digits")


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules. Raise ``ValueError`` for an unknown name."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps documents that fail no ``fatal`` rules and at most ``tolerated`` ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failed_rules: Column) -> Column:
        fatal_bits, minor_bits = (
            failed_rules.bitwiseAND(rule_bitmask(rules))
            for rules in (self.fatal, self.minor)
        )
        return (fatal_bits == 0) & (F.bit_count(minor_bits) <= self.tolerated)


BASE_POLICY = QualityPolicy(1, fatal=("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "many_symbols", "shouting", "few_letters"),
    minor=(
        "many_repeated_lines",
        "long_repeated_lines",
        "odd_word_length",
        "many_digits",
        "short_lines",
    ),
    tolerated=1,
)


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``QUALITY_METRICS`` columns and ``failed_rules`` bitmask, based on the full ``text``.

    Null or empty text gets 0 for every metric and fails only ``too_short``. A value exactly at a
    threshold passes. Rows are evaluated independently, so duplicates get the same bitmask and no
    shuffle is needed. Lines and word n-grams are compared by their 64-bit hashes.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_flags = WorkerCachedBroadcast(docs.sparkSession, _build_character_flags())
    schema = ", ".join(f"{name} long" for name in QUALITY_METRICS)
    metrics_udf = make_text_udf(
        lambda texts: _compute_metrics(texts, broadcast_flags.value), schema
    )
    failure_bits = (
        F.when(F.expr(condition), rule_bitmask([rule])).otherwise(0)
        for rule, condition in RULES.items()
    )
    return with_struct_fields(docs, metrics_udf("text")).withColumn(
        "failed_rules", sum(failure_bits).cast("long")
    )


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` applied. Reads only ``failed_rules``."""
    passes_policy = policy.keeps(F.col("failed_rules"))
    return metrics.withColumns(
        {"kept": passes_policy, "policy_version": F.lit(policy.version)}
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Count failures per ``rule``, and the documents and words recovered if ``policy`` ignored it.

    ``metrics`` is pre-aggregated to one row per bitmask. Empty input produces empty output.
    """
    aggregations = [F.count("*").alias("docs"), F.sum("n_words").alias("words")]
    rule_masks = F.create_map(
        *[F.lit(item) for rule in RULES for item in (rule, rule_bitmask([rule]))]
    )
    by_bitmask = metrics.groupBy("failed_rules").agg(*aggregations)
    by_rule = by_bitmask.select("*", F.explode(rule_masks).alias("rule", "mask"))
    failed_rules = F.col("failed_rules")
    mask = F.col("mask")
    is_recovered = policy.keeps(
        failed_rules.bitwiseAND(F.bitwise_not(mask))
    ) & ~policy.keeps(failed_rules)

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return by_rule.groupBy("rule", "mask").agg(
        sum_if("docs", failed_rules.bitwiseAND(mask) != 0).alias("docs_failing"),
        sum_if("docs", failed_rules == mask).alias("docs_failing_nothing_else"),
        sum_if("docs", is_recovered).alias("docs_regained"),
        sum_if("words", is_recovered).alias("words_regained"),
    )


def compare_policies(
    metrics: DataFrame, old_policy: QualityPolicy, new_policy: QualityPolicy
) -> DataFrame:
    """Count ``docs`` and ``words`` for each combination of ``kept_before`` and ``kept_after``."""
    failed_rules = F.col("failed_rules")
    group_keys = [
        old_policy.keeps(failed_rules).alias("kept_before"),
        new_policy.keeps(failed_rules).alias("kept_after"),
    ]
    return metrics.groupBy(*group_keys).agg(
        F.count("*").alias("docs"),
        F.sum("n_words").alias("words"),
        F.bit_or(failed_rules).alias("rules_involved"),
    )


def _build_character_flags() -> np.ndarray:
    """Return a bitmask per code point, marking the ``_CHARACTER_COUNTS`` it contributes to."""
    code_points = np.arange(0x110000, dtype="<u4")
    characters = code_points.view("<U1")
    flags = [
        ~is_space(code_points),
        np.isin(code_points, list(map(ord, SYMBOLS))),
        np.strings.isalpha(characters),
        np.strings.isalpha(characters) & np.strings.isupper(characters),
        np.strings.isdecimal(characters),
    ]
    return sum(flag.view(np.uint8) << bit for bit, flag in enumerate(flags))


def _compute_metrics(texts: pa.Array, character_flags: np.ndarray) -> pa.StructArray:
    words = WordSpans.of(texts)
    code_points = RaggedArray.of_code_points(texts.to_pylist())
    metrics = {
        "n_words": words.counts,
        "n_repeat_words": _count_repeated_words(words),
        **_compute_line_metrics(words),
    }
    flags = character_flags[code_points.values]
    for bit, name in enumerate(_CHARACTER_COUNTS):
        metrics[name] = RaggedArray(flags & (1 << bit) != 0, code_points.offsets).sums()
    return pa.StructArray.from_arrays(
        [metrics[name] for name in QUALITY_METRICS], list(QUALITY_METRICS)
    )


def _compute_line_metrics(words: WordSpans) -> dict[str, np.ndarray]:
    data = words.texts.values
    text_offsets = words.texts.offsets
    newline_offsets = np.flatnonzero(data == ord("\n"))
    starts = np.sort(np.concatenate([text_offsets[:-1], newline_offsets + 1]))
    stops = np.sort(np.concatenate([text_offsets[1:], newline_offsets]))
    words_per_line = np.searchsorted(words.starts, stops) - np.searchsorted(
        words.starts, starts
    )
    starts, stops, words_per_line = (
        array[words_per_line > 0] for array in (starts, stops, words_per_line)
    )
    line_hashes = RaggedArray(
        hash_spans(data, starts, stops - starts), np.searchsorted(starts, text_offsets)
    )
    is_duplicate = _enumerate_duplicates_within_rows(line_hashes) > 1
    return {
        "n_lines": line_hashes.lengths,
        "n_dup_lines": RaggedArray(is_duplicate, line_hashes.offsets).sums(),
        "n_dup_line_words": RaggedArray(
            is_duplicate * words_per_line, line_hashes.offsets
        ).sums(),
    }


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    ngrams = hash_windows(words.hashes(), REPEAT_WINDOW)
    repeat_starts = concat_ranges(words.offsets[:-1], ngrams.lengths)[
        _enumerate_duplicates_within_rows(ngrams) > 0
    ]
    in_repeated_ngram = np.zeros(len(words.starts), bool)
    in_repeated_ngram[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return RaggedArray(in_repeated_ngram, words.offsets).sums()


def _enumerate_duplicates_within_rows(hashes: RaggedArray) -> np.ndarray:
    return enumerate_duplicates(combine_hashes(hashes.values, hashes.row_of_values()))
