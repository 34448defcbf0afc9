"""Principal component analysis (PCA) of recent returns.

With the standardised returns as ``Z`` (tickers by days), the correlation matrix ``Z Z'`` has the
same nonzero eigenvalues as the Gram matrix ``Z'Z``. The latter is a sum over tickers, with its size
bounded by the number of days, so one pass computes the factors and a second each ticker's loadings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.arrays import sum_over_batches
from marketlake.operators.series import (
    collect_series_days,
    to_panel,
    build_varying_series,
)
from marketlake.session import checkpoint

_SCHEMA = "factor int, ticker string, loading double, eigenvalue double"

# Eigenvalues below this fraction of the total are rounding noise and are treated as zero.
_EIGENVALUE_TOLERANCE = 1e-12


def compute_principal_factors(
    returns: DataFrame, num_factors: int = 3, min_observations: int = 120
) -> DataFrame:
    """Compute each ticker's loadings on the top ``num_factors`` principal components.

    Each factor's loadings form a unit vector with a non-negative sum.
    """
    series = checkpoint(
        build_varying_series(returns, min_observations).select("ticker", "series")
    )
    days = collect_series_days(series)

    def standardise(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        deviations = to_panel(rows, days).deviations()
        return deviations / np.linalg.norm(deviations, axis=1, keepdims=True)

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        # Append a column of ones to also get the per-day sums and the ticker count.
        augmented = np.column_stack([standardise(batch), np.ones(len(batch))])
        return augmented.T @ augmented

    gram = sum_over_batches(series, compute_gram_matrix, (len(days) + 1, len(days) + 1))
    num_tickers = int(gram[-1, -1])
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:-1, :-1])
    top_indices = np.flatnonzero(eigenvalues > _EIGENVALUE_TOLERANCE * num_tickers)[
        ::-1
    ][:num_factors]
    eigenvalues, eigenvectors = eigenvalues[top_indices], eigenvectors[:, top_indices]
    projection = (
        eigenvectors
        * np.where(gram[-1, :-1] @ eigenvectors < 0, -1, 1)
        / np.sqrt(eigenvalues)
    )

    # Duplicate series can leave fewer factors than requested. Pad with arbitrary orthogonal unit
    # vectors with eigenvalue 0; these only need nonzero loadings on the first few tickers.
    num_missing, padding_by_ticker = (
        min(num_factors, num_tickers) - len(eigenvalues),
        {},
    )
    if num_missing:
        first_series = series.orderBy("ticker").limit(num_factors).toArrow()
        null_basis = np.linalg.svd(standardise(first_series) @ projection)[0][
            :, len(eigenvalues) :
        ]
        null_basis *= np.where(null_basis.sum(axis=0) < 0, -1, 1)
        padding_by_ticker = dict(zip(first_series["ticker"].to_pylist(), null_basis))
        eigenvalues = np.append(eigenvalues, np.zeros(num_missing))

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loadings = standardise(batch) @ projection
            if num_missing:
                padding = [
                    padding_by_ticker.get(ticker, np.zeros(num_missing))
                    for ticker in batch["ticker"].to_pylist()
                ]
                loadings = np.hstack([loadings, padding])
            for index, eigenvalue in enumerate(eigenvalues):
                yield pa.record_batch(
                    {
                        "factor": np.full(len(batch), index + 1, np.int32),
                        "ticker": batch["ticker"],
                        "loading": loadings[:, index],
                        "eigenvalue": np.full(len(batch), eigenvalue),
                    }
                )

    explained_share = F.col("eigenvalue") / max(num_tickers, 1)
    return series.mapInArrow(compute_loadings, _SCHEMA).withColumn(
        "explained_share", explained_share
    )
