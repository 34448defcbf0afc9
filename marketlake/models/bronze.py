"""Bronze layer: pass-through views over the raw tables, with fixed column lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.sources.inputs import InputResolver
from marketlake.sources.lakehouse import Lakehouse

VIEW_SOURCES = {
    "bronze_daily_prices": "raw_daily_prices",
    "bronze_company_info": "raw_company_info",
    "bronze_financials": "raw_financials",
}


def register_view(inputs: InputResolver, lake: Lakehouse, view: str) -> DataFrame:
    """Validate the source against its declared schema and register it as ``bronze.<view>``."""
    source = VIEW_SOURCES[view]
    inputs.check_layout(source)
    return lake.serve_view("bronze", view, source, inputs.locate(source))


def describe_view(view: str, df: DataFrame) -> DataFrame:
    """Return one row per column with its position, the view's row count and its non-null count."""
    column_stats = [
        F.struct(
            F.lit(view).alias("view_name"),
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.count("*").alias("row_count"),
            F.count(name).alias("non_null_count"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
