"""Errors of fits, premia of exposures and exponential volatility against plain loops over made-up series."""

import datetime as dt

import numpy as np
import pytest

from factorlake.operators import panel as pn
from factorlake.operators import regression as rg

RNG = np.random.default_rng(4)
DAYS = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(70)]
X = RNG.normal(0, 0.01, (len(DAYS), 3))
BETAS = RNG.normal(1, 0.5, (9, 3))
Y = {f"s{k}": 0.001 * k + X @ b + RNG.normal(0, 0.004, len(DAYS)) for k, b in enumerate(BETAS)}


def _fit(x, y):
    return np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]


@pytest.fixture(scope="module")
def sample(spark):
    rows = [(s, d, float(v), *map(float, x)) for s, y in Y.items() for d, v, x in zip(DAYS, y, X)]
    data = spark.createDataFrame(rows, "symbol string, date date, y double, mkt_excess double, smb double, hml double")
    fits = [(s, *map(float, _fit(X, y)), 0.5, 70, "ok") for s, y in Y.items()] + [("bad", None, None, None, None, None, 0, "too_few_rows")]
    schema = "symbol string, alpha double, beta_market double, beta_smb double, beta_hml double, rsquared double, n_obs long, status string"
    return data, spark.createDataFrame([(d,) for d in DAYS], "date date"), spark.createDataFrame(fits, schema)


@pytest.mark.parametrize("blocks", [20, 7])
def test_errors_equal_refits_without_each_part(sample, blocks):
    data, dates, fits = sample
    found = {r["symbol"]: r for r in rg.alpha_confidence(data, dates, fits, blocks).collect()}
    assert set(found) == set(Y)
    part = blocks * np.arange(len(DAYS)) // len(DAYS)
    for s, y in Y.items():
        refits = np.array([_fit(X[part != b], y[part != b]) for b in range(blocks)])
        errors = np.sqrt((blocks - 1) / blocks * ((refits - refits.mean(axis=0)) ** 2).sum(axis=0))
        r = found[s]
        assert [r[c] for c in ("alpha_error", "beta_market_error", "beta_smb_error", "beta_hml_error")] == pytest.approx(errors, abs=1e-10)
        assert r["alpha_t"] == pytest.approx(_fit(X, y)[0] / errors[0], rel=1e-7)


def test_no_errors_with_fewer_dates_than_parts(sample):
    data, dates, fits = sample
    few = dates.where("date < '2025-01-10'")
    assert {r["alpha_error"] for r in rg.alpha_confidence(data, few, fits).collect()} == {None}


def test_premia_equal_a_fit_for_each_date(spark, sample):
    data, _, fits = sample
    betas = np.array([_fit(X, y)[1:] for y in Y.values()])
    daily = np.array([_fit(betas, np.array([y[t] for y in Y.values()])) for t in range(len(DAYS))])
    found = {r["factor"]: r for r in rg.factor_premia(data, fits).collect()}
    assert list(found) == ["intercept", "mkt_excess", "smb", "hml"]
    for k, r in enumerate(found.values()):
        error = daily[:, k].std(ddof=1) / len(DAYS) ** 0.5
        assert r["dates"] == len(DAYS)
        assert (r["premium"], r["standard_error"], r["t_statistic"]) == pytest.approx((daily[:, k].mean(), error, daily[:, k].mean() / error), abs=1e-9)
    none = rg.factor_premia(data, fits.where("symbol < 's3'")).collect()
    assert [(r["dates"], r["premium"], r["t_statistic"]) for r in none] == [(0, None, None)] * 4


@pytest.mark.parametrize("decay", [0.94, 0.5, 0.999])
def test_exponential_volatility_equals_a_plain_loop(spark, decay):
    days = [dt.date(2000, 1, 1) + dt.timedelta(days=i) for i in range(1500)]
    series = {"a": [0.01, -0.01, 0.02], "long": [None, *RNG.normal(0, 0.02, 1400).tolist(), None, 0.0, 0.5], "none": [None]}
    rows = [("stock", s, d, v) for s, values in series.items() for d, v in zip(days, values)]
    found = pn.exponential_volatility(spark.createDataFrame(rows, "kind string, series string, date date, ret double"), decay)
    found = {(r["series"], r["date"]): r["volatility"] for r in found.collect()}
    want = {}
    for s, values in series.items():
        variance = None
        for d, v in zip(days, values):
            if v is not None:
                variance = v * v if variance is None else decay * variance + (1 - decay) * v * v
                want[s, d] = (variance * 252) ** 0.5
    assert found.keys() == want.keys() and [found[k] for k in want] == pytest.approx(list(want.values()), abs=1e-9)
    if decay == 0.94:
        assert [round(found["a", d], 6) for d in days[:3]] == [0.158745, 0.158745, 0.172441]
