import datetime as dt
import itertools
import random

import numpy as np
import pytest

from factorlake.operators.regression import (
    factor_correlation,
    factor_regression,
    residuals,
    return_attribution,
    rolling_factor_betas,
)

D0 = dt.date(2026, 1, 5)


def panel_from(spark, factors, stocks):
    """Long panel rows from per-date factor tuples and per-stock y lists."""
    data = []
    for i, (m, s, h) in enumerate(factors):
        d = D0 + dt.timedelta(days=i)
        data += [("factor", "mkt_excess", d, m), ("factor", "smb", d, s), ("factor", "hml", d, h), ("factor", "rf", d, 0.0001)]
        for name, ys in stocks.items():
            data.append(("stock", name, d, ys[i]))
    df = spark.createDataFrame(data, "kind string, series string, date date, value double")
    dates = spark.createDataFrame([(D0 + dt.timedelta(days=i),) for i in range(len(factors))], "date date")
    return df, dates


def fit_input(spark, panel, dates):
    from factorlake.operators.regression import regression_input

    return regression_input(panel, dates)


def test_planted_example(spark):
    triples = list(itertools.product([-1, 1], repeat=3))
    factors = [(0.01 * a, 0.01 * b, 0.01 * c) for a, b, c in triples]
    y = [0.001 + 0.012 * a + 0.005 * b - 0.003 * c + 0.002 * a * b * c for a, b, c in triples]
    panel, dates = panel_from(spark, factors, {"x": y})
    fit = factor_regression(panel, dates).first()
    assert fit["status"] == "ok" and fit["n_obs"] == 8
    assert fit["alpha"] == pytest.approx(0.001, abs=1e-12)
    assert (fit["beta_market"], fit["beta_smb"], fit["beta_hml"]) == pytest.approx((1.2, 0.5, -0.3), abs=1e-9)
    assert fit["rsquared"] == pytest.approx(0.978022, abs=1e-6)
    res = residuals(fit_input(spark, panel, dates), factor_regression(panel, dates)).orderBy("date").collect()
    assert [r["residual"] for r in res] == pytest.approx([0.002 * a * b * c for a, b, c in triples], abs=1e-12)


def test_against_lstsq_with_laws(spark):
    rng = np.random.default_rng(11)
    n = 120
    x = rng.normal(0, 0.01, size=(n, 3))
    stocks = {f"s{k}": (0.0005 * k + x @ rng.normal(1, 0.5, 3) + rng.normal(0, 0.01, n)).tolist() for k in range(6)}
    stocks["flat"] = [0.002] * n
    panel, dates = panel_from(spark, [tuple(r) for r in x.tolist()], stocks)
    fits = {r["symbol"]: r for r in factor_regression(panel, dates).collect()}
    design = np.column_stack([np.ones(n), x])
    for name, ys in stocks.items():
        coef, *_ = np.linalg.lstsq(design, np.array(ys), rcond=None)
        got = fits[name]
        assert [got["alpha"], got["beta_market"], got["beta_smb"], got["beta_hml"]] == pytest.approx(coef, abs=1e-9)
    assert fits["flat"]["rsquared"] is None
    res = residuals(fit_input(spark, panel, dates), factor_regression(panel, dates)).toPandas()
    merged = res.merge(
        panel.where("kind = 'factor'").toPandas().pivot(index="date", columns="series", values="value").reset_index(),
        on="date",
    )
    for _, grp in merged.groupby("symbol"):
        assert abs(grp["residual"].sum()) < 1e-9
        for f in ("mkt_excess", "smb", "hml"):
            assert abs((grp["residual"] * grp[f]).sum()) < 1e-9


def test_statuses(spark):
    few, dates = panel_from(spark, [(0.01, 0.02, 0.03), (0.02, 0.01, 0.0), (0.0, 0.0, 0.01)], {"x": [0.1, 0.2, 0.3]})
    assert factor_regression(few, dates).first()["status"] == "too_few_rows"
    collinear = [(0.01 * i, 0.02 * i, 0.003 * (i % 3)) for i in range(10)]
    panel, dates = panel_from(spark, collinear, {"x": [random.random() for _ in range(10)]})
    r = factor_regression(panel, dates).first()
    assert r["status"] == "singular" and r["alpha"] is None


def test_rolling_last_window_equals_full_fit(spark):
    rng = np.random.default_rng(5)
    n = 30
    x = rng.normal(0, 0.01, size=(n, 3))
    stocks = {"a": (x @ [1.0, 0.3, -0.2] + rng.normal(0, 0.005, n)).tolist()}
    panel, dates = panel_from(spark, [tuple(r) for r in x.tolist()], stocks)
    data = fit_input(spark, panel, dates)
    rolled = rolling_factor_betas(data, window=n).collect()
    assert len(rolled) == 1
    full = factor_regression(panel, dates).first()
    for c in ("alpha", "beta_market", "beta_smb", "beta_hml", "rsquared"):
        assert rolled[0][c] == pytest.approx(full[c], abs=1e-10)
    assert rolling_factor_betas(data, window=10).count() == n - 9


def test_rolling_constant_series_has_no_rsquared(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(0, 0.01, size=(20, 3))
    panel, dates = panel_from(spark, [tuple(r) for r in x.tolist()], {"flat": [0.0123] * 20})
    fits = rolling_factor_betas(fit_input(spark, panel, dates), window=8).collect()
    assert len(fits) == 13
    assert all(r["status"] == "ok" and r["rsquared"] is None for r in fits)
    assert all(abs(r["beta_market"]) < 1e-9 and abs(r["alpha"] - 0.0123) < 1e-12 for r in fits)


def test_factor_correlation_bounds(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(50, 3))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "mkt_excess double, smb double, hml double")
    got = {(r["factor_a"], r["factor_b"]): r["correlation"] for r in factor_correlation(df).collect()}
    assert got[("mkt_excess", "smb")] == pytest.approx(np.corrcoef(x[:, 0], x[:, 1])[0, 1], abs=1e-12)
    const = spark.createDataFrame([(1.0, 2.0, 3.0)] * 5, "mkt_excess double, smb double, hml double")
    assert all(r["correlation"] is None for r in factor_correlation(const).collect())


def test_attribution_parts_sum_to_return(spark):
    rng = np.random.default_rng(8)
    n = 40
    x = rng.normal(0, 0.01, size=(n, 3))
    stocks = {"a": (0.001 + x @ [0.9, 0.4, -0.1] + rng.normal(0, 0.004, n)).tolist()}
    panel, dates = panel_from(spark, [tuple(r) for r in x.tolist()], stocks)
    data = fit_input(spark, panel, dates)
    fits = factor_regression(panel, dates)
    parts = return_attribution(data, fits).toPandas()
    total = parts[["alpha", "market", "size", "value", "residual"]].sum(axis=1)
    assert np.allclose(total, parts["ret"], atol=1e-15)
    res = residuals(data, fits).toPandas().set_index("date")["residual"]
    assert np.allclose(parts.set_index("date")["residual"].sort_index(), res.sort_index(), atol=1e-15)
