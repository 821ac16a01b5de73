import datetime as dt
import random

import numpy as np
import pandas as pd

from factorlake.operators.panel import (
    annualized_volatility,
    complete_dates,
    densify,
    forward_fill,
    interpolate_linear,
    simple_returns,
)

D0 = dt.date(2026, 1, 5)


def series_df(spark, values_by_series):
    data = []
    for name, values in values_by_series.items():
        for i, v in enumerate(values):
            data.append(("stock", name, D0 + dt.timedelta(days=i), v))
    return spark.createDataFrame(data, "kind string, series string, date date, value double")


def as_lists(df, col="value"):
    out = {}
    for r in df.orderBy("series", "date").collect():
        out.setdefault(r["series"], []).append(r[col])
    return out


def test_examples(spark):
    df = series_df(spark, {"x": [None, 100.0, None, 110.0, 99.0, None]})
    assert as_lists(forward_fill(df)) == {"x": [None, 100.0, 100.0, 110.0, 99.0, 99.0]}
    rets = as_lists(simple_returns(forward_fill(df)), "ret")["x"]
    assert rets[0] is None and rets[1] == 0.0
    assert np.allclose(rets[2:], [0.1, -0.1, 0.0])
    interp = as_lists(interpolate_linear(series_df(spark, {"y": [None, 1.0, None, None, 4.0, None]})))
    assert interp == {"y": [None, 1.0, 2.0, 3.0, 4.0, 4.0]}


def test_densify_fills_absent_rows(spark):
    rows = spark.createDataFrame(
        [("stock", "a", D0, 1.0), ("stock", "b", D0 + dt.timedelta(days=2), 2.0)],
        "kind string, series string, date date, value double",
    )
    dense = densify(rows, rows.select("date"))
    got = sorted((r["series"], r["date"], r["value"]) for r in dense.collect())
    assert got == [
        ("a", D0, 1.0), ("a", D0 + dt.timedelta(days=2), None),
        ("b", D0, None), ("b", D0 + dt.timedelta(days=2), 2.0),
    ]


def test_against_pandas_on_gappy_series(spark):
    random.seed(3)
    data = {}
    for s in range(12):
        vals = [round(random.uniform(50, 150), 2) for _ in range(40)]
        for i in range(40):
            if random.random() < 0.25:
                vals[i] = None
        data[f"s{s}"] = vals
    df = series_df(spark, data)
    filled = as_lists(forward_fill(df))
    rets = as_lists(simple_returns(forward_fill(df)), "ret")
    interp = as_lists(interpolate_linear(df))
    vols = {r["series"]: r["volatility"] for r in annualized_volatility(simple_returns(forward_fill(df))).collect()}
    for name, vals in data.items():
        s = pd.Series(vals, dtype="float64")
        assert np.allclose(pd.Series(filled[name], dtype="float64"), s.ffill(), equal_nan=True)
        expect_ret = s.ffill().pct_change(fill_method=None).iloc[1:]
        assert np.allclose(pd.Series(rets[name], dtype="float64"), expect_ret, equal_nan=True)
        assert np.allclose(pd.Series(interp[name], dtype="float64"), s.interpolate(), equal_nan=True)
        assert np.isclose(vols[name], expect_ret.std() * np.sqrt(252))


def test_complete_dates_skip_empty_stocks(spark):
    df = series_df(spark, {"a": [1.0, None, 3.0], "b": [1.0, 2.0, 3.0], "empty": [None, None, None]})
    got = sorted(r["date"] for r in complete_dates(df).collect())
    assert got == [D0, D0 + dt.timedelta(days=2)]
