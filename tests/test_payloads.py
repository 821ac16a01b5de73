"""Payload validation and flattening on small hand-built responses.

The payloads below are made up for the tests; they imitate vendor responses.
"""

import datetime as dt
import json

from factorlake.sources.payloads import (
    candle_rejects,
    candle_rows,
    fundamental_rejects,
    parse_candles,
    parse_fundamentals,
)
from factorlake.sources.tables import CANDLE_PAYLOADS_SCHEMA, FUNDAMENTAL_PAYLOADS_SCHEMA

T0 = dt.datetime(2026, 1, 2, 6, 0, tzinfo=dt.timezone.utc)
NY_MIDNIGHT_2026_01_05 = 1767589200000  # 2026-01-05 00:00 America/New_York


def fundamentals_df(spark, rows):
    data = [(i, sym, T0, T0, p) for i, (sym, p) in enumerate(rows)]
    return spark.createDataFrame(data, FUNDAMENTAL_PAYLOADS_SCHEMA)


def fund(sym, cap=100.0, bvps=8.0, shares=50.0):
    return '{"%s":{"fundamental":{"symbol":"%s","marketCap":%s,"bookValuePerShare":%s,"sharesOutstanding":%s},"cusip":"x"}}' % (
        sym, sym, cap, bvps, shares,
    )


def test_fundamental_reasons_and_fields(spark):
    rows = [
        ("T", fund("T")),
        ("T", None),
        ("T", '{"T":{"fundamental":{"sym'),
        ("T", "{}"),
        ("T", '{"keys":""}'),
        ("T", fund("U")),
        ("T", '{"T":{"cusip":"x"}}'),
        ("T", '{"T":{"fundamental":"n/a"}}'),
        ("BRK/B", fund("BRK/B", "NaN", "null", 3.0)),
        ("ALL", '{"ALL":{"fundamental":{}}}'),
    ]
    df = fundamentals_df(spark, rows)
    rejects = {r["fetch_id"]: r["reason"] for r in fundamental_rejects(df).collect()}
    assert rejects == {
        1: "null_payload",
        2: "malformed",
        3: "unknown_symbol",
        4: "connection_failure",
        5: "unknown_symbol",
        6: "no_fundamental",
        7: "no_fundamental",
    }
    parsed = {r["fetch_id"]: r for r in parse_fundamentals(df).collect()}
    assert set(parsed) == {0, 8, 9}
    assert parsed[0]["symbol"] == "t" and parsed[0]["market_cap"] == 100.0
    assert parsed[8]["symbol"] == "brk.b"
    assert parsed[8]["market_cap"] is None and parsed[8]["book_value_per_share"] is None
    assert parsed[8]["shares_outstanding"] == 3.0
    assert parsed[9]["market_cap"] is None


def test_fundamental_copies_collapse(spark):
    df = fundamentals_df(spark, [("T", fund("T"))])
    doubled = df.unionByName(df)
    assert parse_fundamentals(doubled).count() == 1
    bad = fundamentals_df(spark, [("T", None)])
    assert fundamental_rejects(bad.unionByName(bad)).count() == 1


def candles_payload(candles, empty=False):
    return json.dumps({"candles": candles, "symbol": "T", "empty": empty}).replace('"NaN"', "NaN")


def candle(day_offset, close):
    return {"open": 1.0, "high": 2.0, "low": 0.5, "close": close, "volume": 10,
            "datetime": NY_MIDNIGHT_2026_01_05 + day_offset * 86_400_000}


def candles_df(spark, payloads, symbol="T"):
    req = {"period_type": "day", "period": 5, "frequency_type": "daily", "frequency": 1,
           "start_date": None, "end_date": None}
    data = [(i, symbol, T0, T0, req, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(data, CANDLE_PAYLOADS_SCHEMA)


def test_candle_reasons(spark):
    payloads = [
        candles_payload([candle(0, 10.0)]),
        None,
        '{"candles":[{"close":1.0,"datetime":1',
        '{"error":"Not Found"}',
        candles_payload([], empty=True),
        candles_payload([candle(0, 10.0)], empty=True),
        '{"candles":[],"empty":false}',
        "[1, 2]",
    ]
    df = candles_df(spark, payloads)
    reasons = {r["fetch_id"]: r["reason"] for r in candle_rejects(df).collect()}
    assert reasons == {1: "null_payload", 2: "malformed", 3: "vendor_error", 4: "empty", 5: "empty",
                       6: "empty", 7: "malformed"}
    assert {r["fetch_id"] for r in parse_candles(df).collect()} == {0}


def test_candle_dates_duplicates_and_nan(spark):
    # Day 1 appears twice: the later candle in the array wins.
    payload = candles_payload([candle(2, 12.0), candle(0, 10.0), candle(1, 11.0), candle(1, "NaN"), candle(1, 11.5)])
    df = candles_df(spark, [payload], symbol=" brk/b ")
    got = sorted((r["date"], r["close"]) for r in parse_candles(df).collect())
    assert got == [(dt.date(2026, 1, 5), 10.0), (dt.date(2026, 1, 6), 11.5), (dt.date(2026, 1, 7), 12.0)]
    nan_last = candles_payload([candle(0, 10.0), candle(0, "NaN")])
    got = [(r["date"], r["close"]) for r in parse_candles(candles_df(spark, [nan_last])).collect()]
    assert got == [(dt.date(2026, 1, 5), None)]
    assert {r["symbol"] for r in candle_rows(df).collect()} == {"brk.b"}


def test_candle_copies_collapse(spark):
    df = candles_df(spark, [candles_payload([candle(0, 10.0), candle(1, 11.0)])])
    assert parse_candles(df.unionByName(df)).count() == 2
