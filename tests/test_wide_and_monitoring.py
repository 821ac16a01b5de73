import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from factorlake.operators.universe import universe_clean
from factorlake.plans.refresh import refresh_fundamentals, refresh_sector_prices
from factorlake.sources.tables import read_table
from factorlake.sources.wide import long_to_wide, wide_sector_tables, wide_to_long
from conftest import rows


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return {n: read_table(spark, sf0001, n) for n in ("universe", "fundamental_payloads", "candle_payloads")}


def test_wide_round_trip(spark, tables):
    prices = refresh_sector_prices(tables["universe"], tables["candle_payloads"])
    wide = wide_sector_tables(prices)
    long = wide_to_long(wide)
    assert rows(long.where(F.col("close").isNotNull())) == rows(prices)
    for sector, table in wide.items():
        n_dates = table.count()
        n_syms = len(table.columns) - 1
        assert long.where(F.col("sector") == sector).count() == n_dates * n_syms
    cols = {c for t in wide.values() for c in t.columns}
    assert not cols & {"all", "asc", "else", "for", "on"}
    stacked = long_to_wide(prices)
    assert set(stacked.columns) == {"sector", "date"} | cols
    cells = stacked.unpivot(["sector", "date"], sorted(cols - {"date"}), "ticker", "close").where("close IS NOT NULL")
    assert cells.count() == prices.count()


def within_rank(values, got, target, tol):
    s = sorted(values)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - target) <= tol for r in ranks)
