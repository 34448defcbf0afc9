"""A naive Bayes classifier that predicts a company's sector from its valuation ratios.

Training is one aggregation per sector, and missing ratios do not contribute to the likelihood.
The model is stored as a DataFrame, so it scales to any number of sectors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numbers import finite
from marketlake.session import checkpoint
from marketlake.sources.schemas import RATIO_COLUMNS

# Companies are joined to sectors in blocks. Up to about 20 MB of blocks are broadcast.
BLOCK_SECTORS = 256
BROADCAST_BLOCKS = 256

# Ratios are asinh-transformed: roughly linear below this magnitude and logarithmic above it.
_LINEAR_THRESHOLD = 0.1
# A heavy-tailed Student's t-distribution keeps one outlier ratio from dominating the other fourteen.
_DEGREES_OF_FREEDOM = 4
# Pseudo-count, in companies, for shrinking each sector's variance toward the pooled variance.
_POOLED_WEIGHT = 4


def predict_sectors(companies: DataFrame) -> DataFrame:
    """Predict every company's sector, holding a fifth of the labelled companies out of training.

    ``split`` is ``unlabelled`` for a blank sector, and otherwise ``train`` or ``test`` based on a
    checksum of the ticker, so the assignment is stable as the table grows.
    """
    split = (
        F.when(F.coalesce(F.trim("sector"), F.lit("")) == "", "unlabelled")
        .when(F.crc32("ticker") % 5 == 0, "test")
        .otherwise("train")
    )
    scaled_ratios = [
        finite(F.asinh(F.col(name) / _LINEAR_THRESHOLD)).alias(name)
        for name in RATIO_COLUMNS
    ]
    features = companies.select(
        "ticker", split.alias("split"), "sector", *scaled_ratios
    )
    model = fit(features.filter("split = 'train'"))
    num_blocks = model.count() // BLOCK_SECTORS + 1
    model = model.withColumn("block", F.pmod(F.hash("candidate"), F.lit(num_blocks)))
    replicated = features.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    candidates = replicated.join(
        F.broadcast(model) if num_blocks <= BROADCAST_BLOCKS else model, "block", "left"
    )
    scored = candidates.withColumn(
        "score", F.log("size") - sum(map(_negative_log_likelihood, RATIO_COLUMNS)) / 2
    )
    posterior = F.exp(F.max("score")) / F.greatest(F.sum(F.exp("score")), F.lit(1e-300))
    return scored.groupBy("ticker", "split", "sector").agg(
        F.max_by("candidate", F.struct("score", "candidate")).alias("predicted_sector"),
        F.round(posterior, 6).alias("confidence"),
    )


def fit(training: DataFrame) -> DataFrame:
    """Compute each ``candidate`` sector's ``size`` and the mean and variance of its scaled ratios."""
    agg_funcs = {"count": F.count, "mean": F.avg, "spread": F.var_pop}
    moments = [
        func(name).alias(f"{stat}_{name}")
        for name in RATIO_COLUMNS
        for stat, func in agg_funcs.items()
    ]
    sector_stats = checkpoint(
        training.groupBy("sector").agg(F.count("*").alias("size"), *moments)
    )

    def pool_moments(name: str) -> Column:
        count, mean, sector_variance = (F.col(f"{stat}_{name}") for stat in agg_funcs)
        averages = (
            F.try_divide(F.sum(count * moment), F.sum(count))
            for moment in (mean, mean**2, sector_variance)
        )
        return F.array(*[F.coalesce(average, F.lit(0.0)) for average in averages])

    model_columns = [F.col("sector").alias("candidate"), "size"]
    pooled_moments = sector_stats.agg(*map(pool_moments, RATIO_COLUMNS)).first()
    for name, (global_mean, avg_squared_mean, pooled_variance) in zip(
        RATIO_COLUMNS, pooled_moments
    ):
        count, mean, sector_variance = (F.col(f"{stat}_{name}") for stat in agg_funcs)
        sum_of_squares = count * F.coalesce(sector_variance, F.lit(0.0))
        variance = (sum_of_squares + _POOLED_WEIGHT * pooled_variance) / (
            count + _POOLED_WEIGHT
        )
        # Inflate the variance of small sectors, whose estimated means are less certain.
        variance += max(avg_squared_mean - global_mean**2, 0) / (1 + count) ** 2 + 1e-9
        model_columns += [
            F.nvl(mean, F.lit(global_mean)).alias(f"centre_{name}"),
            variance.alias(f"var_{name}"),
        ]
    return sector_stats.select(*model_columns)


def _negative_log_likelihood(ratio: str) -> Column:
    variance = F.col(f"var_{ratio}")
    deviation = F.col(ratio) - F.col(f"centre_{ratio}")
    distance = deviation * deviation / (variance * (_DEGREES_OF_FREEDOM - 2))
    return F.coalesce(
        F.log(variance) + (_DEGREES_OF_FREEDOM + 1) * F.log1p(distance), F.lit(0.0)
    )
