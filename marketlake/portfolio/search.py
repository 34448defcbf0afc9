"""Find highly correlated pairs with locality-sensitive hashing (LSH), avoiding the full matrix.

Correlation is the cosine similarity of two centred series, so a random hyperplane separates them
with probability ``arccos(correlation) / pi`` (Charikar, 2002). Each ticker gets a signature with
one bit per hyperplane. Each band uses a few of those bits as a bucket key, and tickers that collide
in any band are compared on their full signatures. Series are joined only to the pairs that pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.pairs import (
    BLOCK_SIZE,
    group_block_pairs,
    compute_paired_correlations,
    split_blocks,
)
from marketlake.operators.series import (
    collect_series_days,
    to_panel,
    build_varying_series,
)
from marketlake.session import checkpoint

# Matrix products make comparisons cheap, so buckets are far larger than is usual for LSH.
BUCKET_SIZE = 128
SIGNATURE_BITS = 512
MIN_BAND_BITS = 3

_SEED = 20_020_519
_STANDARD_ERRORS = 2.5


def find_correlated_pairs(
    returns: DataFrame,
    threshold: float = 0.8,
    min_days: int = 120,
    recall: float = 0.95,
    bucket_size: int = BUCKET_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find pairs with a correlation of at least ``threshold`` over ``min_days`` or more common days.

    There are no false positives. A pair at the threshold, missing a typical number of days for
    ``returns``, shares a bucket with probability ``recall``; stronger pairs are more likely to.
    """
    series = checkpoint(
        build_varying_series(returns, min_days).select("ticker", "series")
    )
    length = F.size("series")
    num_tickers, coverage = series.agg(
        F.count("*"), F.avg(length) / F.max(length)
    ).first()
    # Days present for only one of two tickers lower the cosine similarity of their full series.
    num_bits, num_bands = choose_lsh_params(
        num_tickers, threshold * (coverage or 1), recall, bucket_size
    )
    rng = np.random.default_rng(_SEED)
    band_bits = np.array(
        [rng.permutation(SIGNATURE_BITS)[:num_bits] for _ in range(num_bands)]
    )

    def select_candidates(table: pa.Table) -> pa.Table:
        table, left, right = split_blocks(table)
        signs = _unpack_bits(table["signature"]) * 2 - 1
        present = _unpack_bits(table["days"])
        day_counts = present.sum(axis=1)
        agreement = signs[left] @ signs[right].T
        a, b = (
            agreement
            >= _min_signature_agreement(threshold * min_days / day_counts.max())
        ).nonzero()
        x, y = a + left.start, b + right.start
        common_days = (present[left] @ present[right].T)[a, b]
        cosine = threshold * common_days / np.sqrt(day_counts[x] * day_counts[y])
        is_candidate = (
            (x < y)
            & (common_days >= min_days)
            & (agreement[a, b] >= _min_signature_agreement(cosine))
        )
        return pa.table(
            [table["ticker"].take(idx[is_candidate]) for idx in (x, y)],
            ["one", "other"],
        )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common_days, correlation = compute_paired_correlations(
                batch["series_a"], batch["series_b"]
            )
            pairs = batch.select(["ticker_a", "ticker_b"])
            pairs = pairs.append_column("correlation", pa.array(correlation))
            pairs = pairs.append_column("common_trading_days", pa.array(common_days))
            yield pairs.filter(correlation >= threshold)

    signatures = _compute_signatures(series, band_bits)
    bucketed = signatures.select(
        "*", F.posexplode("buckets").alias("band", "bucket")
    ).drop("buckets")
    tiles = group_block_pairs(bucketed, ["band", "bucket"], block_size)
    pair_key = F.least("one", "other").alias("ticker_a"), F.greatest(
        "one", "other"
    ).alias("ticker_b")
    candidates = (
        tiles.applyInArrow(select_candidates, "one string, other string")
        .select(*pair_key)
        .distinct()
    )
    for side in "ab":
        join_key = f"ticker_{side}"
        candidates = candidates.join(series.toDF(join_key, f"series_{side}"), join_key)
    schema = (
        "ticker_a string, ticker_b string, correlation double, common_trading_days long"
    )
    return candidates.mapInArrow(verify_candidates, schema)


def choose_lsh_params(
    num_tickers: int, cosine: float, recall: float, bucket_size: int
) -> tuple[int, int]:
    """Return the bits per band for buckets near ``bucket_size`` and the band count for ``recall``."""
    num_bits = max((num_tickers // bucket_size).bit_length() - 1, MIN_BAND_BITS)
    collision_prob = min((1 - math.acos(cosine) / math.pi) ** num_bits, recall)
    return num_bits, math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def _min_signature_agreement(cosine: np.ndarray | float) -> np.ndarray | float:
    """Return a lower confidence bound on matching minus mismatching bits for a given cosine."""
    mismatch_prob = np.arccos(np.clip(cosine, -1, 1)) / np.pi
    std_error = np.sqrt(mismatch_prob * (1 - mismatch_prob) / SIGNATURE_BITS)
    return SIGNATURE_BITS * (1 - 2 * (mismatch_prob + _STANDARD_ERRORS * std_error))


def _compute_signatures(series: DataFrame, band_bits: np.ndarray) -> DataFrame:
    """Compute each ticker's ``signature``, ``days`` presence bitmap and bucket in each band."""
    days = collect_series_days(series)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hyperplanes = np.random.default_rng(_SEED).standard_normal(
            (len(days), SIGNATURE_BITS)
        )
        for batch in batches:
            panel = to_panel(batch, days)
            sign_bits = panel.deviations() @ hyperplanes > 0
            buckets = sign_bits[:, band_bits] @ (1 << np.arange(band_bits.shape[1]))
            columns = [
                batch["ticker"],
                _pack_bits(sign_bits),
                _pack_bits(panel.present > 0),
                list(buckets),
            ]
            yield pa.record_batch(columns, ["ticker", "signature", "days", "buckets"])

    return series.mapInArrow(
        hash_batches,
        "ticker string, signature binary, days binary, buckets array<long>",
    )


def _pack_bits(flags: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in np.packbits(flags, axis=1)]


def _unpack_bits(packed: pa.ChunkedArray) -> np.ndarray:
    flags = np.unpackbits(np.frombuffer(b"".join(packed.to_numpy()), np.uint8))
    return flags.reshape(len(packed), -1).astype(np.float32)
