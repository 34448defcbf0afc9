"""Tests for factor premia against a direct least-squares fit for each month."""

import numpy as np
import pandas as pd
import pytest

from marketlake import definitions
from marketlake.analytics import jobs, premia
from tests.support import connect_duckdb, to_pandas

EXPOSURES_SQL = """
-- uses: monthly_bars, point_in_time_valuation, rolling_risk
SELECT held.month, held.monthly_return, recent.close / distant.close AS momentum,
       valued.eps_diluted / valued.close AS value, risk.annualised_volatility AS volatility
FROM monthly_bars AS held
JOIN monthly_bars AS recent
    ON recent.ticker = held.ticker AND recent.month = held.month - INTERVAL 2 MONTH
JOIN monthly_bars AS distant
    ON distant.ticker = held.ticker AND distant.month = held.month - INTERVAL 13 MONTH
ASOF JOIN point_in_time_valuation AS valued
    ON valued.ticker = held.ticker AND held.month > valued.date
ASOF JOIN rolling_risk AS risk ON risk.ticker = held.ticker AND held.month > risk.date
"""


@pytest.mark.parametrize("data", ["market", "awkward_market"])
def test_premia_match_least_squares_fit(spark, request, data):
    input_dir = request.getfixturevalue(data)
    expected = []
    exposures = (
        connect_duckdb(input_dir)
        .sql(definitions.prepend_definitions(EXPOSURES_SQL))
        .df()
        .dropna()
    )
    for month, cross_section in exposures.groupby("month"):
        scores = (
            (cross_section[list(premia.EXPOSURES)].rank() - 0.5) / len(cross_section)
            - 0.5
        ).assign(market=1)
        coefficients, _, rank, _ = np.linalg.lstsq(
            scores, cross_section["monthly_return"]
        )
        for factor, premium in zip(scores, coefficients):
            expected.append(
                (
                    month.date(),
                    factor,
                    len(cross_section),
                    premium if rank == 4 else np.nan,
                )
            )
    expected = pd.DataFrame(
        sorted(expected), columns=["month", "factor", "securities", "premium"]
    )
    premia_by_factor = expected.groupby("factor")["premium"]
    expected["mean_premium"] = premia_by_factor.transform("mean")
    expected["t_statistic"] = premia_by_factor.transform(
        "mean"
    ) / premia_by_factor.transform("sem")

    actual = to_pandas(jobs.factor_premia(spark, input_dir).orderBy("month", "factor"))
    assert expected["premium"].notna().any()
    pd.testing.assert_frame_equal(actual, expected, atol=1e-9, rtol=0)
