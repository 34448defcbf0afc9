"""Declarative column-level data quality checks. All checks on a table run in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.frames import union_all, with_group_totals
from marketlake.session import checkpoint, run_concurrently
from marketlake.sources.lakehouse import Lakehouse

# When checking a pre-aggregated table, this column holds the number of source rows per row.
ROW_COUNT_COLUMN = "_times"


class QualityError(RuntimeError):
    """Raised when a check with severity ``error`` fails."""


@dataclass(frozen=True)
class Check:
    """A check on a single column. Failures with severity ``warn`` never fail a run."""

    test: str
    column: str
    severity: str = "error"
    values: tuple[str, ...] = ()


# Maps each table name to its checks.
Suite = Mapping[str, Sequence[Check]]


def not_null(*columns: str, severity: str = "error") -> list[Check]:
    """Create one check per column that counts each null as a failure."""
    return [Check("not_null", column, severity) for column in columns]


def unique(column: str, severity: str = "error") -> Check:
    """Create a check that counts each duplicated non-null value as one failure."""
    return Check("unique", column, severity)


def accepted_values(
    column: str, values: Iterable[str], severity: str = "error"
) -> Check:
    """Create a check that counts each distinct non-null value not in ``values`` as a failure."""
    return Check("accepted_values", column, severity, tuple(values))


def run_checks(
    spark: SparkSession, suite: Suite, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Run ``suite`` and return one row per check with its ``failures`` and ``status``.

    Tables are checked in separate concurrent queries. In a single query, the whole plan would be
    re-optimised after each of its many stages.
    """

    def run_table_checks(name: str) -> DataFrame:
        return checkpoint(_check_table(name, read_table(name), suite[name]))

    results = union_all(
        run_concurrently(spark, *[partial(run_table_checks, name) for name in suite])
    )
    status = F.when(F.col("failures") == 0, "pass").when(
        F.col("severity") == "warn", "warn"
    )
    return results.withColumn("status", status.otherwise("fail"))


def get_failing_rows(df: DataFrame, check: Check) -> DataFrame:
    """Return the rows that fail ``check``."""
    value = F.col(check.column)
    if check.test == "unique":
        counted = with_group_totals(df, [check.column], F.count(value).alias("_rows"))
        return counted.filter("_rows > 1").drop("_rows")
    return df.filter(_failure_condition(check))


def count_failures_by_key(
    suite: Suite, read_table: Callable[[str], DataFrame], key: str
) -> DataFrame:
    """Count each check's failing rows by ``key``, a column that every table must have.

    Row-level checks share one scan per table.
    """

    def iter_failures(name: str) -> Iterator[DataFrame]:
        df = read_table(name)
        row_checks = [check for check in suite[name] if check.test != "unique"]

        def build_label(check: Check) -> Column:
            fields = {
                "table_name": name,
                "column_name": check.column,
                "test": check.test,
            }
            return F.struct(
                *[F.lit(value).alias(field) for field, value in fields.items()]
            )

        if row_checks:
            failed = F.array_compact(
                F.array(
                    *[
                        F.when(_failure_condition(check), build_label(check))
                        for check in row_checks
                    ]
                )
            )
            yield df.filter(reduce(or_, map(_failure_condition, row_checks))).select(
                F.inline(failed), key
            )
        for check in set(suite[name]).difference(row_checks):
            yield get_failing_rows(df, check).select(
                F.inline(F.array(build_label(check))), key
            )

    failures = union_all(
        failure_df for name in suite for failure_df in iter_failures(name)
    )
    return failures.groupBy(*failures.columns).agg(F.count("*").alias("failing_rows"))


def verdict(report: DataFrame) -> DataFrame:
    """Return one row with check counts by status and a ``verdict``, ``fail`` if any check failed."""
    passed, warned, failed = (
        F.count_if(F.col("status") == status) for status in ("pass", "warn", "fail")
    )
    return report.agg(
        F.when(failed > 0, "fail").otherwise("pass").alias("verdict"),
        passed.alias("passed"),
        warned.alias("warned"),
        failed.alias("failed"),
    )


def store_report(
    lake: Lakehouse, name: str, report: DataFrame, strict: bool = False
) -> DataFrame:
    """Write a report to ``quality/<name>``, along with its verdict table, and return the report.

    If ``strict``, a failing verdict raises ``QualityError`` after both are written.
    """
    stored = lake.table("quality", name).overwrite(report.coalesce(1)).read()
    verdict_table = lake.table("quality", f"{name}_verdict").overwrite(
        verdict(stored.coalesce(1))
    )
    if strict and (failed := verdict_table.read().first()["failed"]):
        raise QualityError(f"{failed} tests failed; see {lake.root}/quality/{name}")
    return stored


def _check_table(name: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Count failures per check from row and non-null counts grouped by each value-checked column."""
    group_cols = list(
        dict.fromkeys(check.column for check in checks if check.test != "not_null")
    )
    row_count = F.col(ROW_COUNT_COLUMN) if ROW_COUNT_COLUMN in df.columns else F.lit(1)
    counts = [F.sum(row_count).alias("_rows")] + [
        F.sum(F.nvl2(check.column, row_count, F.lit(0))).alias(
            f"_filled_{check.column}"
        )
        for check in checks
        if check.test == "not_null"
    ]
    if len(group_cols) > 1:
        # Each row is counted once per grouping set, so take null counts from the first set only.
        grouped = df.groupingSets([[column] for column in group_cols], *group_cols)
        group_counts = grouped.agg(
            *counts, (1 - F.grouping(group_cols[0])).alias("_weight")
        )
    else:
        group_counts = df.groupBy(*group_cols).agg(*counts, F.lit(1).alias("_weight"))

    labels = F.lit([[check.column, check.test, check.severity] for check in checks])
    totals = group_counts.agg(F.array(*map(_failure_count, checks)).alias("totals"))
    results = totals.select(
        labels.alias("labels"), F.posexplode("totals").alias("n", "failures")
    )
    label = F.col("labels")[F.col("n")]
    return results.select(
        F.lit(name).alias("table_name"),
        label[0].alias("column_name"),
        label[1].alias("test"),
        label[2].alias("severity"),
        F.coalesce("failures", F.lit(0)).alias("failures"),
    )


def _failure_condition(check: Check) -> Column:
    value = F.col(check.column)
    return value.isNull() if check.test == "not_null" else ~value.isin(*check.values)


def _failure_count(check: Check) -> Column:
    value = F.col(check.column)
    row_count = F.col("_rows")
    if check.test == "not_null":
        return F.sum((row_count - F.col(f"_filled_{check.column}")) * F.col("_weight"))
    if check.test == "unique":
        return F.count_if(value.isNotNull() & (row_count > 1))
    return F.count_if(~value.isin(*check.values))
