"""Tests for the covariance matrix and derived results against brute-force, full-matrix references.

Small block sizes force many tiles, simulating a large ticker universe.
"""

import numpy as np
import pandas as pd
import pytest

from marketlake.models.gold import compute_return_covariance
from marketlake.portfolio import contributions, network, search
from marketlake.semantic import matrix
from tests.builders import (
    make_company,
    make_input_df,
    generate_correlated_returns,
    make_returns_df,
    make_df,
)
from tests.graphs import components, kruskal
from tests.support import (
    assert_tables_equal,
    to_pandas,
    filter_eligible_series,
    recent_returns,
    rows,
)


@pytest.fixture(scope="module")
def panel() -> pd.DataFrame:
    returns = generate_correlated_returns(36, 160, groups=4)
    is_early = returns.index < 70
    return returns.assign(
        COPY=returns["T0"],
        TWIN=returns["T0"],
        MIRROR=-returns["T1"],
        FLAT=0.001,
        SINGLE=returns["T2"].where(returns.index == returns["T2"].first_valid_index()),
        EARLY=returns["T3"].where(is_early),
        LATE=returns["T4"].where(~is_early),
        SPIKE=returns["T5"].mask(returns.index == 9, 4.6),
    )


@pytest.fixture(scope="module")
def returns(spark, panel):
    return make_returns_df(spark, panel).cache()


@pytest.fixture(scope="module")
def companies(spark, panel):
    profiles = [
        make_company(
            ticker,
            sector=["Banks", "Banks", "Mines", None][i % 4],
            currency="NZD" if i == 7 else ["USD", "USD", "AUD"][i % 3],
            market_cap=1000 + i**3,
        )
        for i, ticker in enumerate(panel)
        if ticker != "T9"
    ]
    return make_input_df(spark, "raw_company_info", profiles)


def correlations(panel: pd.DataFrame, min_days: int) -> list[tuple[float, str, str]]:
    corr_matrix = panel.corr(min_periods=min_days).round(6)
    pairs = [(corr_matrix.at[a, b], a, b) for a in panel for b in panel if a < b]
    return [pair for pair in pairs if not np.isnan(pair[0])]


@pytest.mark.parametrize("block_size", [5, 512])
def test_covariance_uses_common_trading_days_per_pair(
    panel, returns, companies, block_size
):
    actual = to_pandas(compute_return_covariance(returns, companies, block_size))
    common_days = panel.notna().astype(int).T @ panel.notna().astype(int)

    def to_matrix(column):
        pivoted = actual.pivot(index="ticker_a", columns="ticker_b", values=column)
        return pivoted.loc[panel.columns, panel.columns]

    np.testing.assert_array_equal(
        to_matrix("common_trading_days"), common_days.where(common_days > 0)
    )
    np.testing.assert_allclose(
        to_matrix("correlation"), panel.corr(), rtol=0, atol=5.01e-7
    )
    np.testing.assert_allclose(
        to_matrix("covariance_daily"), panel.cov(), rtol=0, atol=5.01e-11
    )
    np.testing.assert_allclose(
        to_matrix("covariance_annual"), panel.cov() * 252, rtol=0, atol=5.01e-7
    )
    np.testing.assert_array_equal(to_matrix("correlation"), to_matrix("correlation").T)


def test_peers_are_ranked_by_correlation_across_tiles_with_ticker_tiebreak(
    panel, returns, companies
):
    pairs = correlations(panel, 60)
    directed_pairs = sorted(
        [(-value, a, b) for value, *pair in pairs for a, b in (pair, pair[::-1])]
    )
    expected = [
        (ticker, rank, peer)
        for ticker in sorted(panel)
        for rank, peer in enumerate(
            [b for _, a, b in directed_pairs if a == ticker][:3], start=1
        )
    ]
    peers_df = network.find_closest_peers(returns, companies, count=3, block_size=7)
    assert rows(peers_df, "ticker", "peer_rank", "peer") == expected


def test_clusters_match_connected_components_across_tiles(panel, returns):
    edges = [(a, b) for value, a, b in correlations(panel, 60) if value >= 0.85]
    labels = components(panel.columns, edges)
    sizes = pd.Series(labels).value_counts()
    expected = [
        (
            ticker,
            labels[ticker],
            sizes[labels[ticker]],
            sum(ticker in edge for edge in edges),
        )
        for ticker in panel
    ]
    assert rows(
        network.find_correlation_clusters(returns, 0.85, block_size=5)
    ) == sorted(expected)


def test_spanning_forest_matches_kruskal(panel, returns):
    forest = kruskal([(-value, a, b) for value, a, b in correlations(panel, 60)])
    expected = [
        (a, b, -cost, pytest.approx((2 + 2 * cost) ** 0.5)) for cost, a, b in forest
    ]
    assert rows(network.build_spanning_forest(returns, block_size=5)) == sorted(
        expected
    )


def test_summaries_do_not_depend_on_block_size(spark, panel, returns, companies):
    listings = [
        (ticker, label)
        for ticker in panel.columns[3:]
        for label in ("One", None)[: len(ticker) - 1]
    ]
    dimension_df = make_df(
        spark, "ticker string, market_index string", *listings, *listings
    )
    for summarise, attributes_df in (
        (matrix.sector_pairs, companies),
        (matrix.by_counterparty, dimension_df),
        (contributions.variance_contributions, companies),
    ):
        assert_tables_equal(
            summarise(returns, attributes_df, block_size=4),
            summarise(returns, attributes_df),
        )


def assert_high_recall(actual: pd.DataFrame, panel: pd.DataFrame) -> None:
    expected = {
        (a, b): value for value, a, b in correlations(panel, 120) if value >= 0.8
    }
    pairs = list(zip(actual.ticker_a, actual.ticker_b))
    assert len(set(pairs)) == len(pairs) >= 0.9 * len(expected) > 0
    assert list(actual.correlation) == pytest.approx(
        [expected[pair] for pair in pairs], abs=1.01e-6
    )
    assert list(actual.common_trading_days) == [
        len(panel[[*pair]].dropna()) for pair in pairs
    ]


def test_lsh_has_high_recall_with_small_buckets(spark):
    panel = generate_correlated_returns(240, 150, groups=40)
    pairs_df = search.find_correlated_pairs(
        make_returns_df(spark, panel), bucket_size=8, block_size=8
    )
    assert_high_recall(to_pandas(pairs_df), panel)


def test_lsh_candidate_fraction_decreases_as_universe_grows():
    lsh_params = [
        search.choose_lsh_params(10**exponent, 0.7, 0.95, 256) for exponent in (4, 6, 8)
    ]
    candidate_fractions = [bands / 2**bits for bits, bands in lsh_params]
    assert candidate_fractions == sorted(candidate_fractions, reverse=True)
    assert candidate_fractions[-1] < 0.01
    assert search.choose_lsh_params(10, 0.7, 0.95, 256)[0] >= 3


def risk_model(panel: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    scaled = ((panel - panel.mean()) / np.sqrt(panel.count() - 1)).fillna(0).to_numpy()
    covariance = 252 * scaled.T @ scaled
    return 252 * panel.mean().to_numpy(), 0.9 * covariance + 0.1 * np.diag(
        covariance.diagonal()
    )


def assert_optimal(weights: np.ndarray, gradient: np.ndarray, tolerance: float) -> None:
    """Assert that the weights are feasible and the Frank-Wolfe duality gap is within ``tolerance``.

    For a convex objective, the gap is an upper bound on any further improvement.
    """
    assert weights.min() >= 0
    assert weights.sum() == pytest.approx(1, abs=1e-9)
    assert gradient @ weights - gradient.min() <= tolerance


def assert_minimum_variance(
    actual: pd.DataFrame, panel: pd.DataFrame, companies: pd.DataFrame
) -> None:
    assets = companies[companies.ticker.isin(filter_eligible_series(panel))].dropna(
        subset="currency"
    )
    assert sorted(zip(actual.ticker, actual.currency)) == sorted(
        zip(assets.ticker, assets.currency)
    )
    for _, holdings in actual.groupby("currency"):
        _, covariance = risk_model(panel[holdings.ticker])
        weights = holdings.weight.to_numpy()
        variance = weights @ covariance @ weights
        assert_optimal(weights, 2 * covariance @ weights, 1e-4 * variance)
        np.testing.assert_allclose(holdings.portfolio_volatility, variance**0.5)


def assert_frontier(actual: pd.DataFrame, panel: pd.DataFrame) -> None:
    assert set(actual.groupby("ticker").risk_aversion.agg(frozenset)) == {
        frozenset({2, 5, 10, 20, 50})
    }
    for (_, risk_aversion), holdings in actual.groupby(["currency", "risk_aversion"]):
        mean_returns, covariance = risk_model(panel[holdings.ticker])
        weights = holdings.weight.to_numpy()
        expected_return = weights @ mean_returns
        variance = weights @ covariance @ weights
        assert_optimal(
            weights, risk_aversion * covariance @ weights - mean_returns, 1e-4
        )
        np.testing.assert_allclose(holdings.expected_return, expected_return)
        np.testing.assert_allclose(holdings.volatility, variance**0.5)
        np.testing.assert_allclose(
            holdings.utility, expected_return - risk_aversion / 2 * variance
        )
