"""The back-test never looks ahead: data fetched or dated after a run date cannot change that run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorlake.plans.backtest import as_of_allocations
from factorlake.sources.tables import read_table
from conftest import rows

RUN = dt.date(2026, 4, 15)
CUT = dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    names = ("universe", "fundamental_payloads", "candle_payloads", "index_levels", "tbill_rates")
    return {n: read_table(spark, sf0001, n) for n in names}


def test_run_ignores_later_data(spark, landed):
    full = as_of_allocations(spark, *landed.values(), run_dates=[RUN])
    cut = dict(landed)
    cut["fundamental_payloads"] = landed["fundamental_payloads"].where(F.col("fetched_at") < F.lit(CUT))
    cut["candle_payloads"] = landed["candle_payloads"].where(F.col("fetched_at") < F.lit(CUT))
    cut["index_levels"] = landed["index_levels"].where(F.col("trade_date") < F.lit(RUN))
    cut["tbill_rates"] = landed["tbill_rates"].where(F.col("rate_date") < F.lit(RUN))
    truncated = as_of_allocations(spark, *cut.values(), run_dates=[RUN])
    got = rows(full)
    assert got == rows(truncated)
    assert got and all(r[0] == RUN for r in got)
    assert len(got) <= 10


def test_keyed_runs_equal_separate_runs(spark, landed):
    from factorlake.operators.closes import daily_closes, sector_candidates, sector_prices
    from factorlake.operators.fundamentals import latest_fundamentals
    from factorlake.operators.universe import universe_clean
    from factorlake.plans.analysis import FactorAnalysis
    from factorlake.sources.payloads import candle_rows, parse_fundamentals

    run_dates = [dt.date(2026, 3, 2), dt.date(2026, 6, 15)]
    keyed = rows(as_of_allocations(spark, *landed.values(), run_dates=run_dates))
    clean = universe_clean(landed["universe"])
    parsed = parse_fundamentals(landed["fundamental_payloads"])
    candles = candle_rows(landed["candle_payloads"])
    separate = []
    for d in run_dates:
        cut = F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc))
        start = F.add_months(F.lit(d), -12)
        fundamentals = latest_fundamentals(parsed, clean, as_of=cut)
        closes = daily_closes(candles.where(F.col("fetched_at") < cut))
        prices = sector_prices(sector_candidates(closes, clean, start, F.lit(d)))
        single = FactorAnalysis(
            fundamentals, prices, landed["index_levels"], landed["tbill_rates"], start=start, end=F.lit(d)
        )
        separate += [(d, *r) for r in rows(single.allocation)]
    assert len(keyed) == len(separate) > 0
    for a, b in zip(keyed, sorted(separate)):
        assert a[:3] == b[:3]
        assert a[3:] == pytest.approx(b[3:], rel=1e-9, abs=1e-12)


def test_beta_drift_against_pandas(spark, landed):
    from factorlake.plans.backtest import as_of_analysis, beta_drift

    run_dates = [dt.date(2026, 3, 2), dt.date(2026, 4, 15), dt.date(2026, 6, 15)]
    run = as_of_analysis(spark, *landed.values(), run_dates=run_dates)
    fits = run.fits.where("status = 'ok'").toPandas().sort_values(["symbol", "run_date"])
    got = beta_drift(run).toPandas().set_index(["symbol", "run_date"])
    expected = 0
    for sym, g in fits.groupby("symbol"):
        g = g.reset_index(drop=True)
        for i in range(1, len(g)):
            r = got.loc[(sym, g.run_date[i])]
            assert r.previous_run_date == g.run_date[i - 1]
            assert r.d_beta_market == pytest.approx(g.beta_market[i] - g.beta_market[i - 1], abs=1e-12)
            assert r.d_alpha == pytest.approx(g.alpha[i] - g.alpha[i - 1], abs=1e-12)
            expected += 1
    assert len(got) == expected > 0
