"""Tests for fitted models against dense linear algebra references and held-out data."""

import math
import zlib
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlake.learning import factors, jobs, sectors, styles, valuation, volatility
from marketlake.models.registry import ModelResolver
from tests.builders import (
    make_company,
    make_input_df,
    generate_correlated_returns,
    make_returns_df,
    make_df,
)
from tests.support import (
    AS_OF,
    assert_tables_equal,
    run_reference_sql,
    to_pandas,
    filter_eligible_series,
    recent_returns,
    rows,
)

SNAPSHOT_SCHEMA = ", ".join(
    ["ticker string", *[f"{name} double" for name in styles.STYLE_FEATURES]]
)


def assert_principal_components(actual: pd.DataFrame, panel: pd.DataFrame) -> None:
    panel = filter_eligible_series(panel)
    centred = (panel - panel.mean()).fillna(0)
    scaled = centred / np.linalg.norm(centred, axis=0)
    corr_matrix = (scaled.T @ scaled).to_numpy()
    num_factors = min(3, panel.shape[1])
    eigenvalues = np.linalg.eigvalsh(corr_matrix)[::-1][:num_factors]
    loadings = actual.pivot(index="ticker", columns="factor", values="loading").loc[
        panel.columns
    ]

    assert len(actual) == num_factors * panel.shape[1]
    np.testing.assert_allclose(
        actual.eigenvalue, eigenvalues[actual.factor - 1], atol=1e-9
    )
    np.testing.assert_allclose(
        actual.explained_share, actual.eigenvalue / panel.shape[1]
    )
    np.testing.assert_allclose(
        corr_matrix @ loadings, loadings * eigenvalues, atol=1e-9
    )
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(num_factors), atol=1e-9)
    assert (loadings.sum() >= -1e-9).all()


@pytest.mark.parametrize("data", ["large_market", "awkward_market"])
def test_factors_are_the_leading_eigenvectors(spark, request, data):
    input_dir = request.getfixturevalue(data)
    assert_principal_components(
        to_pandas(jobs.return_principal_factors(spark, input_dir, AS_OF)),
        recent_returns(input_dir),
    )


@pytest.mark.parametrize("copies", [1, 2, 5])
def test_factors_handle_duplicate_series(spark, copies):
    series = generate_correlated_returns(1, 150, groups=1)["T0"]
    panel = pd.DataFrame({f"COPY{i}": series for i in range(copies)})
    panel = panel.assign(FLAT=0.01, SHORT=series[:50])
    assert_principal_components(
        to_pandas(factors.compute_principal_factors(make_returns_df(spark, panel))),
        panel,
    )


def test_sector_classifier_beats_majority_baseline_on_test_split(spark, large_market):
    predictions = to_pandas(jobs.sector_classifier(spark, large_market))
    train, test = (
        predictions[predictions.split == split] for split in ("train", "test")
    )
    baseline_accuracy = (test.sector == train.sector.mode()[0]).mean()
    assert (test.predicted_sector == test.sector).mean() >= baseline_accuracy + 0.25
    assert set(predictions.predicted_sector) <= set(train.sector)


def test_sector_predictions_do_not_depend_on_test_labels_or_row_order(
    spark, large_market
):
    companies_df = ModelResolver(spark, large_market).companies()
    relabelled_sector = F.when(F.crc32("ticker") % 5 == 0, "Other").otherwise(
        F.col("sector")
    )
    relabelled_df = companies_df.withColumn("sector", relabelled_sector).repartition(7)
    before_df, after_df = (
        sectors.predict_sectors(df) for df in (companies_df, relabelled_df)
    )
    assert_tables_equal(
        before_df.drop("split", "sector"), after_df.drop("split", "sector")
    )


def test_sector_prediction_is_null_without_labelled_companies(spark):
    companies_df = make_input_df(
        spark, "raw_company_info", [make_company("A", sector="  ", beta=1.0)]
    )
    assert rows(sectors.predict_sectors(companies_df)) == [
        ("A", "unlabelled", "  ", None, None)
    ]


def test_sector_classifier_handles_high_cardinality_labels(spark, monkeypatch):
    def make_companies_df(num_sectors: int):
        ratios = {name: F.col("id") / 100 for name in sectors.RATIO_COLUMNS}
        labels = dict.fromkeys(["ticker", "sector"], F.col("id").cast("string"))
        return spark.range(num_sectors).withColumns({**labels, **ratios})

    assert sectors.fit(make_companies_df(12_000)).count() == 12_000
    single_block_result = sectors.predict_sectors(make_companies_df(60)).toArrow()
    monkeypatch.setattr(sectors, "BLOCK_SECTORS", 4)
    monkeypatch.setattr(sectors, "BROADCAST_BLOCKS", 0)
    assert_tables_equal(
        sectors.predict_sectors(make_companies_df(60)), single_block_result
    )


def assert_style_clusters(actual: pd.DataFrame, snapshot: pd.DataFrame) -> None:
    features = snapshot.set_index("ticker")[list(styles.STYLE_FEATURES)]
    features = features[np.isfinite(features).all(axis=1)]
    points = (features.rank(method="min") - 1) / max(len(features) - 1, 1)
    assert sorted(actual.ticker) == sorted(points.index)

    actual = actual.set_index("ticker").loc[points.index]
    clusters = points.groupby(actual.cluster)
    assigned_distances = np.linalg.norm(points - clusters.transform("mean"), axis=1)
    np.testing.assert_allclose(actual.distance, assigned_distances, atol=1e-12)
    assert list(actual.cluster_size) == list(clusters.transform("size"))
    if len(points.drop_duplicates()) >= 40:
        centroid_distances = np.linalg.norm(
            points.to_numpy()[:, None] - clusters.mean().to_numpy(), axis=2
        )
        assert set(actual.cluster) == set(range(5))
        assert (assigned_distances**2).sum() <= 0.6 * (
            (points - points.mean()) ** 2
        ).to_numpy().sum()
        assert (
            assigned_distances <= centroid_distances.min(axis=1) + 1e-12
        ).mean() >= 0.95


def test_style_clusters_do_not_depend_on_partitioning(spark, settings):
    points = np.random.default_rng(3).random((200, 4)).tolist()
    snapshot_df = make_df(
        spark, SNAPSHOT_SCHEMA, *[(f"T{i}", *point) for i, point in enumerate(points)]
    )
    baseline = styles.cluster_styles(snapshot_df).toArrow()
    assert_style_clusters(baseline.to_pandas(), to_pandas(snapshot_df))
    settings({"spark.sql.shuffle.partitions": "3"})
    assert_tables_equal(styles.cluster_styles(snapshot_df.repartition(5)), baseline)


@pytest.mark.parametrize("tickers", ["A", "ABCDEFGH"])
def test_securities_with_identical_features_form_one_cluster(spark, tickers):
    records = [(ticker, 1, 2, 3, 4) for ticker in tickers]
    snapshot_df = make_df(spark, SNAPSHOT_SCHEMA, *records, ("Z", 1, 2, math.nan, 4))
    assert rows(styles.cluster_styles(snapshot_df)) == [
        (ticker, 0, len(tickers), 0.0) for ticker in tickers
    ]


def test_forecast_beats_previous_month_baseline_in_held_out_year(spark, large_market):
    forecasts = to_pandas(jobs.volatility_forecast(spark, large_market, AS_OF.year))
    model_error, baseline_error = (
        np.log(prediction / forecasts.realised_volatility).abs().mean()
        for prediction in (forecasts.forecast_volatility, forecasts.previous_volatility)
    )
    assert len(forecasts) >= 1000
    assert model_error <= 0.95 * baseline_error


@pytest.mark.parametrize("data", ["market", "awkward_market"])
def test_forecast_covers_months_with_current_and_previous_volatility(
    spark, request, data
):
    input_dir = request.getfixturevalue(data)
    returns = run_reference_sql("log_returns", input_dir).to_pandas()
    by_month = returns.groupby(
        ["ticker", pd.PeriodIndex(returns["date"], freq="M")]
    ).log_return
    realised = (by_month.std() * 252**0.5)[
        (by_month.count() >= 15) & (by_month.nunique() > 1)
    ].to_dict()
    expected = [
        (ticker, month.start_time.date(), pytest.approx(value), pytest.approx(previous))
        for (ticker, month), value in sorted(realised.items())
        if month.year == 2025 and (previous := realised.get((ticker, month - 1)))
    ]
    actual = rows(jobs.volatility_forecast(spark, input_dir, AS_OF.year))
    assert [row[:4] for row in actual] == expected
    assert all(0 < row[4] < math.inf for row in actual)


def test_forecast_has_no_lookahead_bias(spark, market):
    returns_df = ModelResolver(spark, market).returns()
    shock_month = date(2025, 6, 1)
    scale = F.when(F.col("date") >= shock_month, 3).otherwise(1)
    shocked_df = returns_df.withColumn("log_return", F.col("log_return") * scale)
    baseline_forecast_df, shocked_forecast_df = (
        volatility.forecast_monthly_volatility(df, 2025)
        .where(F.col("month") <= shock_month)
        .drop("realised_volatility")
        for df in (returns_df, shocked_df)
    )
    assert_tables_equal(baseline_forecast_df, shocked_forecast_df)


def assert_fair_values(actual: pd.DataFrame, companies: pd.DataFrame) -> None:
    model_inputs = companies[["price_to_book", *valuation.FEATURE_COLUMNS]]
    is_valid = np.isfinite(model_inputs).all(axis=1) & (companies.price_to_book > 0)
    companies = companies[is_valid & companies.sector.notna()].set_index("ticker")
    design_matrix = np.hstack(
        [companies[list(valuation.FEATURE_COLUMNS)], pd.get_dummies(companies.sector)]
    )
    coefficients = np.linalg.lstsq(
        design_matrix, np.log(companies.price_to_book), rcond=None
    )[0]
    fair_values = np.exp(design_matrix @ coefficients)

    assert sorted(actual.ticker) == sorted(companies.index)
    actual = actual.set_index("ticker").loc[companies.index]
    np.testing.assert_allclose(actual.fair_price_to_book, fair_values, rtol=1e-9)
    np.testing.assert_allclose(
        actual.premium_ratio, companies.price_to_book / fair_values, rtol=1e-9
    )


@pytest.mark.parametrize("growth_per_return", [0, 2])
def test_fair_values_with_constant_or_collinear_growth(spark, growth_per_return):
    profiles = [
        make_company(
            f"T{i}",
            sector="Alone" if i == 0 else "Banks",
            price_to_book=1.0 + i % 4,
            return_on_equity=i / 10,
            revenue_growth_yoy=0.1 + growth_per_return * i / 10,
        )
        for i in range(8)
    ]
    companies_df = make_input_df(spark, "raw_company_info", profiles)
    assert_fair_values(
        to_pandas(valuation.estimate_fair_values(companies_df)), to_pandas(companies_df)
    )
