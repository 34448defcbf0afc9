"""Conversion of market capitalisations and financial statement metrics to US dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.dates import utc_date
from marketlake.functions.numbers import is_finite, is_positive
from marketlake.models.silver import METRICS
from marketlake.operators.frames import join_null_safe, get_latest_records
from marketlake.session import checkpoint

# Unlike balance sheet items, these accrue over the fiscal year, so they use its average FX rate.
FLOW_METRICS = [*METRICS["income_statement"].values(), *METRICS["cash_flow"].values()]

_RATE_KEYS = ["currency", "value_date"]


def convert_to_usd(
    companies: DataFrame, statements: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Convert market caps and finite annual metrics to USD, one row each, plus a market cap total.

    ``rate`` and ``amount_usd`` are null if the currency is unknown or had no rate yet.
    """
    currencies = companies.select("ticker", "currency")
    financials = statements.drop("fiscal_year").withColumnRenamed(
        "period_end", "value_date"
    )
    financials = financials.join(currencies, "ticker", "left")
    dated_companies = companies.withColumn("value_date", utc_date("ingested_at"))
    market_caps = dated_companies.select(
        "ticker", *_RATE_KEYS, F.col("market_cap").cast("double")
    )
    rates = checkpoint(
        get_exchange_rates(
            financials.select(*_RATE_KEYS)
            .union(market_caps.select(*_RATE_KEYS))
            .distinct(),
            quotes,
        )
    )

    def unpivot_and_convert(wide_df: DataFrame) -> DataFrame:
        id_cols = ["ticker", *_RATE_KEYS, "spot", "mean"]
        long_df = join_null_safe(wide_df, rates, _RATE_KEYS).unpivot(
            id_cols, None, "item", "amount"
        )
        quoted_rate = F.when(F.col("item").isin(FLOW_METRICS), F.col("mean")).otherwise(
            F.col("spot")
        )
        rate = F.when(F.col("currency") == "USD", 1.0).otherwise(quoted_rate)
        amount_cols = [
            "amount",
            rate.alias("rate"),
            (F.col("amount") * rate).alias("amount_usd"),
        ]
        return long_df.filter(is_finite("amount")).select(
            "ticker", "item", *_RATE_KEYS[::-1], *amount_cols
        )

    total_exprs = [
        F.lit("total_market_cap").alias("item"),
        F.sum("amount_usd").alias("amount_usd"),
    ]
    converted = unpivot_and_convert(market_caps).union(unpivot_and_convert(financials))
    return converted.unionByName(
        unpivot_and_convert(market_caps).agg(*total_exprs), allowMissingColumns=True
    )


def get_exchange_rates(currency_dates: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the ``spot`` and trailing-year ``mean`` rates per ``currency`` and ``value_date``.

    Quotes are first deduplicated to the latest one per day, so each currency's window partition
    is bounded by the number of calendar days.
    """
    latest_quotes = get_latest_records(quotes, ["currency", "rate_date"])
    valid_quotes = latest_quotes.filter(is_positive("usd_per_unit"))
    daily_rates = valid_quotes.select(
        "currency", F.col("rate_date").alias("value_date"), "usd_per_unit"
    )
    currency_window = Window.partitionBy("currency").orderBy(F.unix_date("value_date"))
    rate_exprs = {
        "spot": F.last("usd_per_unit", ignorenulls=True).over(currency_window),
        "mean": F.avg("usd_per_unit").over(currency_window.rangeBetween(-364, 0)),
    }
    timeline = currency_dates.unionByName(
        daily_rates, allowMissingColumns=True
    ).withColumns(rate_exprs)
    return timeline.filter("usd_per_unit IS NULL").drop("usd_per_unit")
