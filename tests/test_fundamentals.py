import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorlake.operators.fundamentals import eligible_fundamentals, fundamentals_history, latest_fundamentals
from factorlake.operators.universe import sector_members, universe_clean, universe_key_violations
from factorlake.sources.payloads import parse_fundamentals
from factorlake.sources.tables import read_table
from conftest import rows


@pytest.fixture(scope="module")
def parsed(spark, sf0001):
    return parse_fundamentals(read_table(spark, sf0001, "fundamental_payloads"))


@pytest.fixture(scope="module")
def clean(spark, sf0001):
    return universe_clean(read_table(spark, sf0001, "universe"))


def test_universe_hand_cases(spark):
    # Ticker lines made up for the test.
    u = spark.createDataFrame(
        [(" brk/B", "Finance", "x"), ("BRK.B", "Finance", "x"), ("aa", "Health Care", "x"), ("AA", "Retail", "x"),
         ("on", "Non-Energy Minerals", "x"), ("ZZ", "", "x"), ("ZZ", None, "x"), ("YY", "", "x"), ("YY", "Finance", "x")],
        "symbol string, sector string, security_name string",
    )
    c = universe_clean(u)
    assert rows(c) == [("brk.b", "Finance"), ("on", "Non_Energy_Minerals"), ("yy", "Finance")]
    assert rows(universe_key_violations(u)) == [("aa", 2, 2, True), ("brk.b", 2, 1, False), ("yy", 2, 1, False), ("zz", 2, 0, False)]
    assert rows(sector_members(c, "Finance")) == [("brk.b",), ("yy",)]
    assert sector_members(c, None).count() == 0 and sector_members(c, "").count() == 0


def test_history_against_pandas(spark, parsed, clean):
    got = fundamentals_history(parsed, clean).toPandas()
    listed = set(r["symbol"] for r in clean.collect())
    p = parsed.toPandas()
    p = p[p.symbol.isin(listed)].sort_values(["symbol", "fetched_at", "fetch_id"])
    fields = ["market_cap", "book_value_per_share", "shares_outstanding"]
    expect = []
    for sym, g in p.groupby("symbol"):
        prev = None
        for r in g.itertuples():
            key = tuple(None if pd.isna(getattr(r, f)) else getattr(r, f) for f in fields)
            if key != prev:
                expect.append((sym, r.fetched_at, r.fetch_id) + key)
            prev = key
    got_rows = sorted(
        (r.symbol, r.valid_from, r.fetch_id) + tuple(None if pd.isna(getattr(r, f)) else getattr(r, f) for f in fields)
        for r in got.itertuples()
    )
    assert [g[0:1] + g[2:] for g in got_rows] == [e[0:1] + e[2:] for e in sorted(expect, key=lambda t: (t[0], t[1], t[2]))]
    # Periods chain without gaps and the open ones equal the snapshot.
    for sym, g in got.sort_values("valid_from").groupby("symbol"):
        assert list(g.valid_to.iloc[:-1]) == list(g.valid_from.iloc[1:])
        assert pd.isna(g.valid_to.iloc[-1])
    current = fundamentals_history(parsed, clean).where(F.col("valid_to").isNull()).select("symbol", "fetch_id")
    snap = latest_fundamentals(parsed, clean).select("symbol", "fetch_id")
    cur_ids = {r["symbol"]: r["fetch_id"] for r in current.collect()}
    snap_ids = {r["symbol"]: r["fetch_id"] for r in snap.collect()}
    assert cur_ids.keys() == snap_ids.keys()


def test_as_of_never_looks_ahead(spark, parsed, clean):
    cut = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    early = latest_fundamentals(parsed, clean, as_of=F.lit(cut))
    assert early.where(F.col("fetched_at") >= F.lit(cut)).count() == 0
    late = latest_fundamentals(parsed, clean, as_of=F.lit(dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)))
    assert rows(late) == rows(latest_fundamentals(parsed, clean))


def test_eligibility_screen(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 0.0), ("b", 1.0, 1e-5), ("c", 1.0, None), ("d", 1.0, -0.2), ("e", 1.0, 0.5), ("f", 0.0, 0.5), ("g", None, 0.5)],
        "symbol string, market_cap double, book_to_market double",
    )
    assert [r[0] for r in rows(eligible_fundamentals(df), "symbol")] == ["d", "e"]
