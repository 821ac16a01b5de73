"""Stored-table jobs: refresh, one-sector refresh and the batch upsert, on the sf0.001 tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from factorlake import jobs
from factorlake.operators.closes import daily_closes
from factorlake.plans import refresh as rf
from factorlake.plans.upsert import STORED_CLOSES_SCHEMA, apply_batch, price_history_upsert
from factorlake.sources.payloads import candle_outcomes, candle_rejects, candle_rows
from factorlake.sources.store import Store
from factorlake.sources.tables import SCHEMAS, read_table
from conftest import rows

QUARANTINE = "source string, fetch_id bigint, symbol string, fetched_at timestamp, reason string"


@pytest.fixture(scope="module")
def landed(spark, sf0001):
    return {n: read_table(spark, sf0001, n) for n in ("universe", "fundamental_payloads", "candle_payloads")}


def test_refresh_writes_exactly_the_snapshots(spark, landed, tmp_path):
    loc = str(tmp_path / "store")
    u, f, c = landed["universe"], landed["fundamental_payloads"], landed["candle_payloads"]
    manifest = rows(rf.refresh_market_data(spark, u, f, c, loc))
    prices = rf.refresh_sector_prices(u, c)
    fundamentals = rf.refresh_fundamentals(u, f)
    stored_f, stored_p = rf.stored_tables(spark, loc)
    assert rows(stored_p) == rows(prices)
    assert rows(stored_f) == rows(fundamentals)
    per_sector = {s: n for s, n in rows(prices.groupBy("sector").count())}
    expect = sorted([("fundamentals", None, fundamentals.count())] + [("prices", s, n) for s, n in per_sector.items()], key=repr)
    assert sorted(manifest, key=repr) == expect
    reasons = Store(spark, loc).read("quarantine", QUARANTINE)
    assert rows(reasons) == rows(rf.quarantine(f, c).select(*reasons.columns))
    # A second run over the same input leaves identical tables.
    rf.refresh_market_data(spark, u, f, c, loc)
    stored_f, stored_p = rf.stored_tables(spark, loc)
    assert rows(stored_p) == rows(prices)
    assert rows(stored_f) == rows(fundamentals)


def test_stopped_refresh_leaves_the_old_tables(spark, landed, tmp_path, monkeypatch):
    loc = str(tmp_path / "store")
    u, f, c = landed["universe"], landed["fundamental_payloads"], landed["candle_payloads"]
    early = F.col("landed_at") < F.lit("2026-03-01").cast("timestamp")
    rf.refresh_market_data(spark, u, f.where(early), c.where(early), loc)
    before = [rows(t) for t in rf.stored_tables(spark, loc)]
    write = Store.write

    def stops(self, table, *rest):
        if table == "prices":
            raise RuntimeError("stopped between two writes")
        return write(self, table, *rest)

    monkeypatch.setattr(Store, "write", stops)
    with pytest.raises(RuntimeError):
        rf.refresh_market_data(spark, u, f, c, loc)
    assert [rows(t) for t in rf.stored_tables(spark, loc)] == before
    monkeypatch.setattr(Store, "write", write)
    rf.refresh_market_data(spark, u, f, c, loc)
    assert [rows(t) for t in rf.stored_tables(spark, loc)] == [rows(rf.refresh_fundamentals(u, f)), rows(rf.refresh_sector_prices(u, c))]


def _parses(df):
    return df._jdf.queryExecution().executedPlan().toString().count("from_json(StructField(candles")


def test_one_parse_gives_rows_and_rejects(spark, landed):
    closes, rejects = candle_outcomes(landed["candle_payloads"])
    assert rows(closes.drop("fetched_at")) == rows(daily_closes(candle_rows(landed["candle_payloads"])))
    assert rows(rejects) == rows(candle_rejects(landed["candle_payloads"]))
    # Both halves read what one pass stored.
    assert _parses(closes) == _parses(rejects) == 0


def test_one_sector_leaves_others(spark, landed, tmp_path):
    loc = str(tmp_path / "store")
    u, c = landed["universe"], landed["candle_payloads"]
    full = rf.refresh_sector_prices(u, c)
    sectors = sorted({r["sector"] for r in full.select("sector").distinct().collect()})
    target, other = sectors[0], sectors[1]
    # Seed the store with another sector only.
    rf.refresh_one_sector(spark, u, c, other, loc)
    prices = lambda sector: rows(Store(spark, loc).read("prices", rf.PRICES_SCHEMA, [sector]))
    before = prices(other)
    got = rf.refresh_one_sector(spark, u, c, target, loc)
    assert rows(got) == rows(full.where(F.col("sector") == target))
    assert prices(other) == before == rows(full.where(F.col("sector") == other))
    rf.refresh_one_sector(spark, u, c, target, loc)
    assert prices(target) == rows(got)
    assert rf.refresh_one_sector(spark, u, c, "No_Such_Sector", loc).count() == 0


def test_upsert_batches_restart(spark, landed, tmp_path):
    c = landed["candle_payloads"]
    loc = str(tmp_path / "upsert")
    expect = rows(daily_closes(candle_rows(c)), "symbol", "date", "close", "fetch_id")
    # Two runs stop within a month; more rows of that month land later.
    for day in ("2026-03-01", "2026-03-10"):
        price_history_upsert(spark, c.where(F.col("landed_at") < F.lit(day).cast("timestamp")), loc)
    got = price_history_upsert(spark, c, loc)
    assert rows(got, "symbol", "date", "close", "fetch_id") == expect
    rejects = spark.read.parquet(f"{loc}/quarantine")
    assert rows(rejects.select("fetch_id")) == rows(candle_rejects(c).select("fetch_id"))


def test_upsert_writes_touched_months_only(spark, tmp_path):
    # Made-up responses: closes of March and April first, then one more for April.
    midnight = {"03-02": 1772427600000, "04-01": 1775016000000, "04-02": 1775102400000}
    payload = lambda *days: '{"candles":[' + ",".join(f'{{"close":{i + 1.5},"datetime":{midnight[d]}}}' for i, d in enumerate(days)) + '],"empty":false}'
    response = lambda i, text: (i, "AB", dt.datetime(2026, 5, 1 + i), dt.datetime(2026, 5, 1 + i), None, text)
    batch = lambda *r: spark.createDataFrame(list(r), SCHEMAS["candle_payloads"])
    loc = str(tmp_path / "s")
    store = Store(spark, loc)
    apply_batch(store, batch(response(0, payload("03-02", "04-01"))), 0, f"{loc}/q", "batch", 0)
    first = store.parts()
    apply_batch(store, batch(response(1, payload("04-02")), response(2, None)), 1, f"{loc}/q", "batch", 1)
    second = store.parts()
    assert first["closes", "2026-03"] == second["closes", "2026-03"] and first["closes", "2026-04"] != second["closes", "2026-04"]
    days = rows(store.read("closes", STORED_CLOSES_SCHEMA), "date", "close")
    assert days == [(dt.date(2026, 3, 2), 1.5), (dt.date(2026, 4, 1), 2.5), (dt.date(2026, 4, 2), 1.5)]
    # A third batch makes April's first folder obsolete; March's still counts.
    for k in (2, 3):
        apply_batch(store, batch(response(k, payload("03-02", "04-02"))), k, f"{loc}/q", "batch", k)
    assert not os.path.exists(f"{loc}/{first['closes', '2026-03']}") and rows(store.read("closes", STORED_CLOSES_SCHEMA), "fetch_id") == [(0,), (3,), (3,)]


def test_analysis_ignores_sectors_of_earlier_runs(spark, sf0001, landed, tmp_path):
    reused = str(tmp_path / "reused")
    fresh = jobs.factor_analysis(spark, sf0001, location=reused).orderBy("symbol").collect()
    store = Store(spark, reused)
    stale = store.read("prices", rf.PRICES_SCHEMA, ["Health_Care"]).withColumns({"close": F.col("close") * 7, "sector": F.lit("Gone")})
    store.commit(store.write("prices", stale.withColumn("symbol", F.concat("symbol", F.lit("x"))), F.col("sector")))
    again = jobs.factor_analysis(spark, sf0001, location=reused).orderBy("symbol").collect()
    assert ("prices", "Gone") in store.parts() and len(fresh) == len(again) > 0
    for a, b in zip(fresh, again):
        assert (a["symbol"], a["shares"], a["price"]) == (b["symbol"], b["shares"], b["price"])
        assert (a["alpha"], a["rsquared"]) == pytest.approx((b["alpha"], b["rsquared"]), abs=1e-9)
