"""Turnover, returns and forecasts of the back-test, gaps, sector limits and adjusted closes on small made-up rows."""

import datetime as dt

import numpy as np
import pytest

from factorlake.operators.adjustments import adjusted_returns
from factorlake.operators.closes import calendar_gaps
from factorlake.operators.selection import sector_neutral_shortlist, shortlist
from factorlake.plans.performance import alpha_forecast_check, backtest_performance, portfolio_turnover
from conftest import rows


def day(n):
    return dt.date(2026, 1, 1) + dt.timedelta(n)


def test_turnover_counts_replaced_picks(spark):
    picks = [(day(1), s) for s in "abcd"] + [(day(5), s) for s in "bcdef"] + [(day(9), s) for s in "bcdef"]
    got = rows(portfolio_turnover(spark.createDataFrame(picks, "run_date date, symbol string")))
    assert got == [(day(1), None, 4, None, None), (day(5), day(1), 5, 1, 0.25), (day(9), day(5), 5, 0, 0.0)]


def test_performance_uses_last_closes_before_each_run(spark):
    held = spark.createDataFrame([(day(5), "a", 2), (day(5), "b", 1), (day(9), "a", 1)], "run_date date, symbol string, shares bigint")
    closes = [("a", day(1), 1.0), ("a", day(4), 10.0), ("a", day(5), 99.0), ("a", day(8), 11.0), ("b", day(3), 20.0), ("c", day(3), 7.0)]
    market = spark.createDataFrame([(day(2), 100.0), (day(3), None), (day(8), 110.0), (day(9), 1.0)], "date date, market double")
    (got,) = rows(backtest_performance(held, spark.createDataFrame(closes, "symbol string, date date, close double"), market))
    assert got[:4] == (day(5), day(9), 40.0, 42.0)
    assert got[4:] == pytest.approx((0.05, 0.1, -0.05))


def test_forecast_check_against_numpy(spark):
    scored = [(day(5), s, a, o) for s, a, o in (("a", 0.1, 3.0), ("b", 0.3, 1.0), ("c", 0.2, 2.5), ("d", 0.9, None), ("e", 0.5, 0.1))]
    ends = {"a": 11.0, "b": 14.0, "c": 9.0, "d": 50.0}
    closes = [(s, day(1), 10.0) for s in ends] + [(s, day(6), v) for s, v in ends.items()]
    runs = spark.createDataFrame([(day(5),), (day(9),)], "run_date date")
    scores = spark.createDataFrame(scored, "run_date date, symbol string, alpha double, objective double")
    (got,) = rows(alpha_forecast_check(scores, runs, spark.createDataFrame(closes, "symbol string, date date, close double")))
    expect = [np.corrcoef(x, [0.1, 0.4, -0.1])[0, 1] for x in ([0.1, 0.3, 0.2], [3.0, 1.0, 2.5])]
    assert got[:3] == (day(5), day(9), 3)
    assert got[3:] == pytest.approx(expect)


def test_gaps_equal_a_walk_over_the_calendar(spark):
    rng = np.random.default_rng(3)
    listed = [(f"s{i}", "x" if i % 2 else "y") for i in range(8)] + [("none", "x"), ("lost", "z")]
    closes = [(sector, s, day(n), 1.0) for s, sector in listed[:8] for n in range(12) if rng.random() < 0.6]
    got = rows(calendar_gaps(
        spark.createDataFrame(closes, "sector string, symbol string, date date, close double"), spark.createDataFrame(listed, "symbol string, sector string")
    ))
    expect = []
    for s, sector in listed:
        gap = []
        for d in [*sorted({c[2] for c in closes if c[0] == sector}), None]:
            if d and (sector, s, d, 1.0) not in closes:
                gap.append(d)
            elif gap:
                expect.append((sector, s, gap[0], gap[-1], len(gap)))
                gap = []
    assert got == sorted(expect)


def test_sector_limit_passes_over_full_sectors(spark):
    scored = [("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 4.0), ("e", 5.0), ("f", None)]
    scores = spark.createDataFrame([(s, 0.1, o, 0.5) for s, o in scored], "symbol string, alpha double, objective double, rsquared double")
    sectors = spark.createDataFrame([(s, "x" if s in "abcf" else "y") for s, _ in scored], "symbol string, sector string")
    assert rows(sector_neutral_shortlist(scores, sectors, 3, 2), "rank", "symbol") == [(1, "a"), (2, "b"), (3, "d")]
    assert rows(sector_neutral_shortlist(scores, sectors, 9, 9).drop("sector")) == rows(shortlist(scores, 9))


def test_adjusted_closes(spark):
    prices = spark.createDataFrame([("x", "a", day(n), 10.0) for n in range(1, 5)] + [("x", "b", day(1), 5.0)], "sector string, symbol string, date date, close double")
    nan = float("nan")
    actions = [
        (1, 1, "A ", "dividend", day(3), 9.0, None, False), (1, 2, "A", "dividend", day(3), 2.0, None, False),
        (1, 2, "A", "dividend", day(3), 2.0, None, False), (2, 1, "A", "split", day(4), None, 2.0, False),
        (3, 1, "A", "split", day(9), None, 5.0, False), (4, 1, "A", "dividend", day(2), nan, None, False),
        (5, 1, "A", "dividend", day(2), 1.0, None, True), (6, 1, "A", "dividend", day(1), 1.0, None, False),
        (7, 1, "A", "dividend", day(4), 50.0, None, False), (8, 1, "A", "dividend", None, 1.0, None, False),
    ]
    schema = "action_id bigint, revision bigint, symbol string, action_type string, ex_date date, cash_amount double, split_ratio double, cancelled boolean"
    got = rows(adjusted_returns(prices, spark.createDataFrame(actions, schema)), "symbol", "date", "adjusted_close", "total_return")
    assert [r[2] for r in got] == pytest.approx([9.0, 9.0, 10.0, 10.0, 5.0])
    assert [r[3] for r in got[1:4]] == pytest.approx([0.0, 1 / 9, 0.0]) and got[0][3] is None and got[4][3] is None
