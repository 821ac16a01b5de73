import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorlake.functions import (
    canonical_symbol,
    daily_rate,
    date_to_epoch_ms,
    epoch_ms_to_date,
    escape_keyword,
    hour_start_utc,
    normalize_sector,
    round_half_even,
    unescape_keyword,
    utc_date,
)


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_sector_normalization(spark):
    got = one(spark, normalize_sector("s"), [("Health Care",), ("Non-Energy Minerals",), ("",), (None,)], "s string")
    assert got == ["Health_Care", "Non_Energy_Minerals", "", None]


def test_canonical_symbol(spark):
    got = one(spark, canonical_symbol("s"), [(" BRK/B",), ("brk.b",), ("AAON ",), ("ALL",)], "s string")
    assert got == ["brk.b", "brk.b", "aaon", "all"]


def test_keyword_escape_round_trip(spark):
    got = one(spark, escape_keyword("s"), [("all",), ("on",), ("aaon",), ("brk.b",)], "s string")
    assert got == ["_all_", "_on_", "aaon", "brk.b"]
    back = one(spark, unescape_keyword("s"), [(g,) for g in got], "s string")
    assert back == ["all", "on", "aaon", "brk.b"]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_epoch_dates_ignore_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = one(spark, epoch_ms_to_date("ms"), [(1634616000000,), (1634615999999,)], "ms bigint")
        assert got == [dt.date(2021, 10, 19), dt.date(2021, 10, 18)]
        back = one(spark, date_to_epoch_ms("d"), [(dt.date(2021, 10, 19),)], "d date")
        assert back == [1634616000000]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_utc_date_and_hour(spark):
    ts = dt.datetime(2026, 1, 2, 23, 59, 59, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    r = df.select(utc_date("t").alias("d"), F.unix_micros(hour_start_utc("t")).alias("h")).first()
    assert r["d"] == dt.date(2026, 1, 2)
    assert r["h"] == int(dt.datetime(2026, 1, 2, 23, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_daily_rate(spark):
    plain, pct = spark.createDataFrame([(0.05,)], "r double").select(
        daily_rate("r"), daily_rate("r", percent=True)
    ).first()
    assert plain == pytest.approx(1.35537418e-4, rel=1e-8)
    assert pct == pytest.approx(1.38854275e-6, rel=1e-8)


def test_round_half_even_matches_numpy(spark):
    import numpy as np

    values = [1.015, 2.675, 5.995, 0.125, -0.125, 6.0049, 5.925]
    got = one(spark, round_half_even("x", 2), [(v,) for v in values], "x double")
    assert got == [float(np.round(v, 2)) for v in values]


def test_symbols_lose_all_white_space_around(spark):
    df = spark.createDataFrame([("\tBRK/B \n",)], "s string")
    assert df.select(canonical_symbol("s")).first()[0] == "brk.b"
