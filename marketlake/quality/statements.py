"""Accounting consistency checks for the wide financial statements.

A wide row takes each metric's maximum ingested value, so after a restatement it can mix values
from different reports. Both this and ordinary feed errors surface as check violations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import relative_change

# Maps each metric to the metric it must not exceed.
UPPER_BOUNDS = {
    "gross_profit": "revenue",
    "ebit": "ebitda",
    "cash": "current_assets",
    "current_assets": "total_assets",
    "book_equity": "total_assets",
}


def find_inconsistencies(statements: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return violations where ``reported`` deviates from ``implied`` by more than ``tolerance``."""

    def build_check(
        name: str, reported: Column, implied: Column, is_equality: bool = False
    ) -> Column:
        diff = reported - implied
        return F.struct(
            F.lit(name).alias("relation"),
            reported.alias("reported"),
            implied.alias("implied"),
            ((F.abs(diff) if is_equality else diff) > tolerance * F.abs(implied)).alias(
                "broken"
            ),
        )

    bounds = UPPER_BOUNDS.items()
    checks = [
        build_check(f"{metric} <= {bound}", F.col(metric), F.col(bound))
        for metric, bound in bounds
    ]
    # Dilution also shrinks a loss per share, so compare absolute values.
    diluted = "abs(eps_diluted)"
    basic = "abs(eps_basic)"
    checks.append(build_check(f"{diluted} <= {basic}", F.expr(diluted), F.expr(basic)))
    # Capital expenditure is reported as a negative cash flow.
    fcf_formula = "operating_cash_flow + capex"
    fcf = F.col("free_cash_flow")
    checks.append(
        build_check(
            f"free_cash_flow = {fcf_formula}",
            fcf,
            F.expr(fcf_formula),
            is_equality=True,
        )
    )
    results = statements.select("ticker", "period_end", F.inline(F.array(*checks)))
    relative_gap = relative_change("implied", "reported")
    return (
        results.filter("broken").drop("broken").withColumn("relative_gap", relative_gap)
    )
