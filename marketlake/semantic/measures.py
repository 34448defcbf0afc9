"""Business measures, each defined once and reusable with any slicer or filter."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import whole_sum, without_nan
from marketlake.operators.ordering import clip_around_medians
from marketlake.session import checkpoint

SLICERS = ("sector", "industry", "country", "currency", "exchange", "market_index")
HIERARCHY = ("market_index", "sector", "industry")


class Measure(NamedTuple):
    """An aggregation over a snapshot column or the per-security ``dimension_rows`` count."""

    aggregate: Callable[[str], Column]
    column: str


MEASURES = {
    "n_securities": Measure(F.sum, "dimension_rows"),
    "total_market_cap": Measure(whole_sum, "market_cap"),
    "avg_annualised_return": Measure(F.avg, "annualised_return"),
    "avg_volatility": Measure(F.avg, "annualised_volatility"),
    "avg_sharpe_ratio": Measure(F.avg, "sharpe_ratio"),
    "avg_max_drawdown": Measure(F.avg, "max_drawdown"),
    "best_sharpe_ratio": Measure(F.max, "sharpe_ratio"),
    "worst_max_drawdown": Measure(F.min, "max_drawdown"),
    "avg_beta": Measure(F.avg, "beta"),
    "median_pe_ttm": Measure(F.median, "pe_ratio_ttm"),
    "median_ev_ebitda": Measure(F.median, "ev_ebitda"),
    "avg_dividend_yield": Measure(F.avg, "dividend_yield"),
    "avg_price_to_book": Measure(F.avg, "price_to_book"),
    "avg_return_on_equity": Measure(F.avg, "return_on_equity"),
    "avg_operating_margin": Measure(F.avg, "operating_margin"),
}


def evaluate_measures(
    dimension: DataFrame,
    snapshot: DataFrame,
    grouping_sets: Sequence[Sequence[str]] = ((),),
    measures: Mapping[str, Measure] = MEASURES,
    where: Column | str | None = None,
) -> DataFrame:
    """Compute the measures for each grouping set of dimension attributes.

    ``where`` filters the dimension and, through the join, the facts. The ``grouping`` column is an
    index into ``grouping_sets``; attributes outside that set are null. A security's facts are
    counted once per group, however many of its dimension rows match, so totals are computed from
    the underlying securities rather than by summing subtotals.
    """
    attributes = list(
        dict.fromkeys(name for grouping in grouping_sets for name in grouping)
    )

    def build_group_key(index: int, listing: Column | None) -> Column:
        null_value = F.lit(None).cast("string")
        group_cols = grouping_sets[index]
        values = [
            (listing[name] if name in group_cols else null_value).alias(name)
            for name in attributes
        ]
        return F.struct(F.lit(index).alias("grouping"), *values)

    filtered_dimension = dimension if where is None else dimension.filter(where)
    listings = filtered_dimension.groupBy("ticker", *attributes).count()
    listings_agg = F.collect_list(F.struct(*attributes, "count")).alias("listings")
    fact_cols = {column for _, column in measures.values()}.intersection(
        snapshot.columns
    )
    securities = listings.groupBy("ticker").agg(listings_agg)
    securities = checkpoint(
        securities.join(snapshot.select("ticker", *fact_cols), "ticker", "left")
    )

    def get_listing_groups(listing: Column) -> Column:
        return F.array(
            *[build_group_key(index, listing) for index in range(len(grouping_sets))]
        )

    def add_row_count(acc: Column, listing: Column) -> Column:
        in_group = F.array_contains(get_listing_groups(listing), F.col("group"))
        return F.when(in_group, acc + listing["count"]).otherwise(acc)

    group_keys = F.array_distinct(
        F.flatten(F.transform("listings", get_listing_groups))
    )
    members = securities.withColumn("group", F.explode(group_keys))
    members = members.withColumn(
        "dimension_rows", F.reduce("listings", F.expr("0L"), add_row_count)
    )
    for index, grouping in enumerate(grouping_sets):
        if not grouping:
            # Add a placeholder row so the grand total exists even if no security passes the filter.
            placeholder = dimension.sparkSession.range(1, numPartitions=1).toDF(
                "dimension_rows"
            )
            total_row = placeholder.withColumn("group", build_group_key(index, None))
            members = members.unionByName(total_row, allowMissingColumns=True)

    dtypes = dict(members.dtypes)
    values = members.select(
        "group",
        *[
            (
                without_nan(column) if dtypes[column] == "double" else F.col(column)
            ).alias(name)
            for name, (_, column) in measures.items()
        ],
    )
    if median_cols := [
        name for name, measure in measures.items() if measure.aggregate is F.median
    ]:
        values = clip_around_medians(values, ["group"], median_cols)
    agg_exprs = [
        measure.aggregate(name).alias(name) for name, measure in measures.items()
    ]
    return values.groupBy("group").agg(*agg_exprs).select("group.*", *measures)


def aggregate_by_slicer(
    dimension: DataFrame, snapshot: DataFrame, slicers: Sequence[str] = SLICERS
) -> DataFrame:
    """Compute the measures per value of each slicer, plus a grand total under slicer ``all``."""
    results = evaluate_measures(
        dimension, snapshot, [*[[slicer] for slicer in slicers], []]
    )
    return results.select(
        F.lit([*slicers, "all"])[F.col("grouping")].alias("slicer"),
        F.coalesce(*slicers).alias("slicer_value"),
        *MEASURES,
    )


def drill_down(
    dimension: DataFrame, snapshot: DataFrame, hierarchy: Sequence[str] = HIERARCHY
) -> DataFrame:
    """Roll up the measures at every ``level`` of a hierarchy; level 0 is the grand total."""
    levels = [hierarchy[:depth] for depth in range(len(hierarchy) + 1)]
    return evaluate_measures(dimension, snapshot, levels).withColumnRenamed(
        "grouping", "level"
    )


def crosstab(
    dimension: DataFrame,
    snapshot: DataFrame,
    by: Sequence[str],
    where: Column | str | None = None,
) -> DataFrame:
    """Compute the measures over a cube of the ``by`` attributes, including all subtotals.

    ``sliced_by`` lists the attributes a row is grouped by, which distinguishes a subtotal from a
    group whose attribute value is null.
    """
    grouping_sets = [
        subset for size in range(len(by) + 1) for subset in combinations(by, size)
    ]
    sliced_by = F.lit([",".join(grouping) for grouping in grouping_sets])[
        F.col("grouping")
    ]
    results = evaluate_measures(dimension, snapshot, grouping_sets, where=where)
    return results.select(sliced_by.alias("sliced_by"), *by, *MEASURES)
