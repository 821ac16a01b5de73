"""The portfolio of least variance against a search over all subsets of made-up stocks."""

from itertools import combinations

import numpy as np
import pytest

from factorlake import jobs
from factorlake.operators import low_risk

STOCKS = "symbol string, beta_market double, beta_smb double, beta_hml double, specific_variance double"


def _best(covariance):
    """The best weights: for every subset, those that give all its stocks the same covariance with the portfolio."""
    found = []
    for size in range(1, len(covariance) + 1):
        for held in map(list, combinations(range(len(covariance)), size)):
            part = np.linalg.solve(covariance[np.ix_(held, held)], np.ones(size))
            if (part >= 0).all():
                weights = np.zeros(len(covariance))
                weights[held] = part / part.sum()
                found.append((weights @ covariance @ weights, weights.tolist()))
    return np.array(min(found)[1])


@pytest.mark.parametrize("seed,constant", [(1, False), (2, False), (3, True)])  # in the last one a factor never changes
def test_weights_equal_a_search_over_all_subsets(spark, seed, constant):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, [0.01, 0.005, 0.0 if constant else 0.004], (60, 3))
    betas, own = rng.normal([1, 0.3, 0], 0.7, (9, 3)), rng.uniform(1e-5, 4e-4, 9)
    betas[8], own[8] = betas[7], own[7]  # equal stocks get equal weights
    stocks = spark.createDataFrame([(f"s{i}", *map(float, b), float(v)) for i, (b, v) in enumerate(zip(betas, own))], STOCKS)
    factors = spark.createDataFrame(x.tolist(), "mkt_excess double, smb double, hml double")
    found = {r["symbol"]: r for r in low_risk.minimum_variance_portfolio(stocks, factors).collect()}
    covariance = betas @ np.cov(x.T) @ betas.T + np.diag(own)
    weights = _best(covariance)
    assert 0 < (weights > 0).sum() < 9
    assert [found[f"s{i}"]["weight"] for i in range(9)] == pytest.approx(weights, abs=1e-9)
    assert [found[f"s{i}"]["portfolio_covariance"] for i in range(9)] == pytest.approx(covariance @ weights, rel=1e-7)
    assert low_risk.minimum_variance_portfolio(stocks.limit(0), factors).count() == 0


def test_landed_tables_give_a_whole_portfolio(spark, sf0001):
    rows = jobs.minimum_variance_portfolio(spark, sf0001).collect()
    held = [r["portfolio_covariance"] for r in rows if r["weight"] > 0]
    assert sum(r["weight"] for r in rows) == pytest.approx(1) and min(r["weight"] for r in rows) >= 0
    assert max(held) == pytest.approx(min(held)) == pytest.approx(sum(r["weight"] * r["portfolio_covariance"] for r in rows))
    assert all(r["portfolio_covariance"] >= min(held) * (1 - 1e-9) for r in rows)
