"""Streaming jobs fed by the sf0.001 payloads split into files in landing order."""

import os
import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest

from factorlake.operators.closes import daily_closes, latest_prices
from factorlake.operators.fundamentals import latest_fundamentals_any
from factorlake.plans.refresh import quarantine
from factorlake.sources.payloads import candle_rows, parse_fundamentals
from factorlake.sources.tables import read_table, table_path
from factorlake.streaming import feeds
from conftest import rows


def split_by_landing(src, dest, parts):
    """Write ``src`` as ``parts`` files in landed_at order (file k holds the k-th slice)."""
    table = pq.read_table(src).sort_by("landed_at")
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for k in range(parts):
        name = os.path.join(dest, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(k * step, step), name)
        names.append(name)
    return names


@pytest.fixture(scope="module")
def landing(tmp_path_factory, sf0001):
    base = tmp_path_factory.mktemp("landing")
    out = {}
    for name in ("candle_payloads", "fundamental_payloads"):
        out[name] = split_by_landing(table_path(sf0001, name), str(base / "all" / name), 4)
    return base, out


def test_candle_ingest_with_restart(spark, sf0001, landing, tmp_path):
    base, files = landing
    expect = rows(daily_closes(candle_rows(read_table(spark, sf0001, "candle_payloads"))), "symbol", "date", "close", "fetch_id")
    inbox = str(tmp_path / "inbox")
    os.makedirs(inbox)
    for f in files["candle_payloads"][:2]:
        shutil.copy(f, inbox)
    loc = str(tmp_path / "ingest")
    feeds.ingest_candles(feeds.feed_stream(spark, inbox, "candle_payloads", 1), loc)
    for f in files["candle_payloads"][2:]:
        shutil.copy(f, inbox)
    store = feeds.ingest_candles(feeds.feed_stream(spark, inbox, "candle_payloads", 1), loc)
    closes = lambda: rows(store.read("closes", feeds.STORED_CLOSES_SCHEMA), "symbol", "date", "close", "fetch_id")
    assert len(store.versions()) == 4
    assert closes() == expect
    # Replaying the last batch on the same version changes nothing.
    last = spark.read.schema(read_table(spark, sf0001, "candle_payloads").schema).parquet(files["candle_payloads"][-1])
    feeds.apply_batch(store, last, 3, f"{loc}/quarantine", "batch", 3)
    assert closes() == expect


def test_fundamentals_upsert(spark, sf0001, landing, tmp_path):
    _, files = landing
    folder = os.path.dirname(files["fundamental_payloads"][0])
    table = feeds.upsert_fundamentals(feeds.feed_stream(spark, folder, "fundamental_payloads", 1), str(tmp_path / "f"))
    expect = latest_fundamentals_any(parse_fundamentals(read_table(spark, sf0001, "fundamental_payloads")))
    got = feeds.with_book_to_market(table)
    assert rows(got, *expect.columns) == rows(expect)


def test_quarantine_once(spark, sf0001, landing, tmp_path):
    _, files = landing
    inbox = tmp_path / "inbox"
    for name in ("fundamental_payloads", "candle_payloads"):
        os.makedirs(inbox / name)
        for f in files[name]:
            shutil.copy(f, inbox / name)
        # The same file delivered twice under another name: every reject again.
        shutil.copy(files[name][0], inbox / name / "again.parquet")
    rejects = feeds.reject_stream(
        feeds.feed_stream(spark, str(inbox / "fundamental_payloads"), "fundamental_payloads", 1),
        feeds.feed_stream(spark, str(inbox / "candle_payloads"), "candle_payloads", 1),
    )
    sink = str(tmp_path / "q")
    writer = rejects.writeStream.format("parquet").option("path", sink).outputMode("append")
    feeds._run(writer, str(tmp_path / "ck"))
    got = spark.read.parquet(sink)
    expect = quarantine(read_table(spark, sf0001, "fundamental_payloads"), read_table(spark, sf0001, "candle_payloads"))
    assert rows(got, *expect.columns) == rows(expect)


def test_latest_close_and_delay_windows(spark, sf0001, landing, tmp_path):
    _, files = landing
    folder = os.path.dirname(files["candle_payloads"][0])
    view = feeds.latest_close_view(feeds.feed_stream(spark, folder, "candle_payloads", 1), str(tmp_path / "v"))
    expect = latest_prices(daily_closes(candle_rows(read_table(spark, sf0001, "candle_payloads"))))
    assert rows(view) == rows(expect)

    got = rows(feeds.landing_delay_windows(spark, sf0001, str(tmp_path / "w")))
    frames = []
    for source, name in (("fundamentals", "fundamental_payloads"), ("candles", "candle_payloads")):
        df = pq.read_table(table_path(sf0001, name), columns=["fetch_id", "fetched_at", "landed_at"]).to_pandas()
        df = df.drop_duplicates("fetch_id").assign(source=source)
        frames.append(df)
    df = pd.concat(frames)
    df["delay"] = (df["landed_at"] - df["fetched_at"]).dt.total_seconds()
    df["window_start"] = df["fetched_at"].dt.floor("h")
    agg = df.groupby(["source", "window_start"]).agg(
        responses=("fetch_id", "size"), late=("delay", lambda s: int((s > 3600).sum())), max_delay=("delay", "max")
    ).reset_index()
    assert len(got) == len(agg)
    want = {(r.source, r.window_start.value // 1000): (r.responses, r.late, r.max_delay) for r in agg.itertuples()}
    for source, ws, responses, late, max_delay in got:
        key = (source, int(pd.Timestamp(ws).tz_localize("UTC").value // 1000) if pd.Timestamp(ws).tzinfo is None else int(pd.Timestamp(ws).value // 1000))
        assert key in want
        assert want[key][:2] == (responses, late)
        assert want[key][2] == pytest.approx(max_delay, abs=1e-6)


def test_sessions_of_late_responses_after_a_restart(spark, tmp_path):
    """Made-up responses: one that lands late joins two sessions, another comes first of all, one is delivered twice."""
    start = pd.Timestamp("2026-02-01 23:50", tz="UTC")

    def land(name, responses):
        rows = [(i, "A", (start + pd.Timedelta(minutes=m)).to_pydatetime(), (start + pd.Timedelta(days=3)).to_pydatetime(), None) for i, m in responses]
        for table in ("fundamental_payloads", "candle_payloads"):
            kept = rows if table == "fundamental_payloads" else rows[:1]
            schema = feeds.SCHEMAS[table]
            data = [(*r[:4], *((None,) if table == "candle_payloads" else ()), r[4]) for r in kept]
            spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))

    land("first", [(1, 0), (2, 20), (3, 75), (4, 200), (4, 200)])
    found = feeds.feed_outages(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(r["responses"] for r in found.where("source = 'fundamentals'").collect()) == [1, 1, 2]
    land("late", [(5, 48), (6, -300), (2, 20)])
    found = feeds.feed_outages(spark, str(tmp_path), str(tmp_path / "out")).where("source = 'fundamentals'").orderBy("session_start").collect()
    assert [(r["responses"], r["silence_seconds"]) for r in found] == [(1, 300 * 60.0), (4, 125 * 60.0), (1, None)]
