import pytest

from factorlake.operators.factors import factor_returns, market_level
from factorlake.operators.selection import (
    alpha_outliers,
    budget_allocation,
    fit_summary,
    objective_scores,
    portfolio_cost,
    shortlist,
)
from conftest import rows

FITS = "symbol string, alpha double, beta_market double, beta_smb double, beta_hml double, rsquared double, n_obs bigint, status string"


def fits_df(spark, alphas, r2=0.5):
    data = [(f"s{i:02d}", a, 1.0, 0.0, 0.0, r2, 100, "ok") for i, a in enumerate(alphas)]
    return spark.createDataFrame(data, FITS)


@pytest.mark.parametrize("n,z,dropped", [(37, 5.92, False), (38, 6.0, True)])
def test_outlier_rule(spark, n, z, dropped):
    fits = fits_df(spark, [1.0] + [0.0] * (n - 1))
    summary = fit_summary(fits)
    out = alpha_outliers(fits, summary).collect()
    scores = {r["symbol"]: r["std_from_mean"] for r in objective_scores(fits, summary).collect()}
    if dropped:
        assert [(r["symbol"], r["std_from_mean"]) for r in out] == [("s00", z)]
        assert "s00" not in scores
    else:
        assert out == [] and scores["s00"] == z


def test_degenerate_scores_kept(spark):
    fits = fits_df(spark, [0.1, 0.1, 0.1])
    scores = objective_scores(fits, fit_summary(fits)).collect()
    assert len(scores) == 3 and all(r["std_from_mean"] is None for r in scores)


def test_shortlist_order(spark):
    data = [("b", 0.1, 1.0, 0.0, 0.0, 0.9, 10, "ok"), ("a", 0.1, 1.0, 0.0, 0.0, 0.9, 10, "ok"),
            ("c", 0.05, 1.0, 0.0, 0.0, None, 10, "ok"), ("d", 0.0, 1.0, 0.0, 0.0, 0.1, 10, "ok")]
    fits = spark.createDataFrame(data, FITS)
    picks = shortlist(objective_scores(fits, fit_summary(fits)), 3).collect()
    assert [(r["rank"], r["symbol"]) for r in picks] == [(1, "a"), (2, "b"), (3, "d")]


def test_allocation_and_cost(spark):
    picks = spark.createDataFrame(
        [("x", 0.9, 0.1), ("y", 0.8, 0.2), ("z", 0.7, 0.3)], "symbol string, rsquared double, alpha double"
    )
    prices = spark.createDataFrame([("x", 400.0), ("y", 2000.0), ("z", 150.0)], "symbol string, close double")
    alloc = budget_allocation(picks, prices, budget=10000, n=10)
    assert rows(alloc, "symbol", "shares", "subtotal") == [("x", 2, 800.0), ("y", 0, 0.0), ("z", 7, 1050.0)]
    assert rows(portfolio_cost(alloc)) == [(3, 1850.0)]
    assert rows(portfolio_cost(alloc.limit(0))) == [(0, 0.0)]
    halves = budget_allocation(picks, spark.createDataFrame([("x", 400.0), ("y", 800.0), ("z", 1000.0 / 3.5)], "symbol string, close double"), 10000, 10)
    assert rows(halves, "symbol", "shares") == [("x", 2), ("y", 1), ("z", 4)]


def test_factor_formulas(spark):
    import datetime as dt

    d = dt.date(2026, 1, 6)
    rets = [("portfolio", p, d, v) for p, v in zip(["sg", "sn", "sv", "bg", "bn", "bv"], [0.01, 0.02, 0.06, 0.0, 0.01, 0.02])]
    rets.append(("market", "market", d, 0.03))
    returns = spark.createDataFrame(rets, "kind string, series string, date date, ret double")
    rf = spark.createDataFrame([(d, 0.05, 0.001), (d + dt.timedelta(days=1), 0.05, 0.001)], "date date, rate double, rf double")
    got = {r["date"]: r for r in factor_returns(returns, rf).collect()}
    assert got[d]["smb"] == pytest.approx(0.02) and got[d]["hml"] == pytest.approx(0.035)
    assert got[d]["mkt_excess"] == pytest.approx(0.029)
    later = got[d + dt.timedelta(days=1)]
    assert later["smb"] is None and later["mkt_excess"] is None and later["rf"] == 0.001


def test_market_level_needs_all_three(spark):
    import datetime as dt

    d1, d2 = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
    closes = spark.createDataFrame(
        [("^NDX", d1, 1.0), ("^NYA", d1, 2.0), ("^XMI", d1, 3.0), ("^NDX", d2, 1.0), ("^NYA", d2, None), ("^XMI", d2, 3.0)],
        "index_name string, date date, close double",
    )
    assert rows(market_level(closes)) == [(d1, 6.0), (d2, None)]


def test_grouped_shortlist_matches_per_group(spark):
    import random

    random.seed(4)
    data = []
    for g in range(3):
        for i in range(300):
            obj = None if i % 50 == 0 else round(random.random(), 3)
            data.append((g, f"s{i:03d}", obj, 0.1, 0.5))
    scores = spark.createDataFrame(data, "g int, symbol string, objective double, alpha double, rsquared double")
    got = rows(shortlist(scores, 10, by=["g"]), "g", "rank", "symbol")
    expect = []
    for g in range(3):
        group = sorted((r for r in data if r[0] == g), key=lambda r: (r[2] is None, r[2] if r[2] is not None else 0, r[1]))
        expect += [(g, k + 1, r[1]) for k, r in enumerate(group[:10])]
    assert got == sorted(expect)
