import datetime as dt

from pyspark.sql import functions as F

from factorlake.operators.closes import (
    candle_revisions,
    daily_closes,
    latest_date,
    latest_prices,
    merge_closes,
    sector_prices,
    symbol_coverage,
)
from conftest import rows

T = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
D = dt.date(2026, 1, 5)
SCHEMA = "fetch_id bigint, symbol string, fetched_at timestamp, date date, close double"


def hours(h):
    return T + dt.timedelta(hours=h)


def test_latest_response_wins_and_nulls_never_replace(spark):
    df = spark.createDataFrame(
        [
            (1, "a", hours(0), D, 10.0),
            (2, "a", hours(1), D, 11.0),
            (3, "a", hours(2), D, None),  # newest, but no close
            (5, "b", hours(1), D, 20.0),
            (4, "b", hours(1), D, 21.0),  # same fetched_at: larger fetch_id (5) wins
            (6, "c", hours(1), D, None),
        ],
        SCHEMA,
    )
    got = rows(daily_closes(df), "symbol", "close", "fetch_id")
    assert got == [("a", 11.0, 2), ("b", 20.0, 5)]


def test_revisions(spark):
    df = spark.createDataFrame(
        [(1, "a", hours(0), D, 10.0), (2, "a", hours(1), D, 11.0), (2, "a", hours(1), D, 11.0),
         (3, "b", hours(0), D, 5.0), (4, "b", hours(1), D, 5.0)],
        SCHEMA,
    )
    got = rows(candle_revisions(df))
    assert got == [("a", D, 2, 2, 10.0, 11.0, 11.0)]


def test_merge_is_order_free_and_idempotent(spark):
    schema = "symbol string, date date, close double, fetch_id bigint, fetched_at timestamp"
    empty = spark.createDataFrame([], schema)
    a = spark.createDataFrame([(1, "x", hours(5), D, 1.0), (2, "y", hours(1), D, 2.0)], SCHEMA)
    b = spark.createDataFrame([(3, "x", hours(1), D, 9.0), (4, "y", hours(3), D, 3.0)], SCHEMA)
    ab = merge_closes(merge_closes(empty, a), b)
    ba = merge_closes(merge_closes(empty, b), a)
    again = merge_closes(ab, b)
    expect = [("x", D, 1.0, 1), ("y", D, 3.0, 4)]
    for df in (ab, ba, again):
        assert rows(df, "symbol", "date", "close", "fetch_id") == expect


def test_missing_close_rule(spark):
    dates = [D + dt.timedelta(days=i) for i in range(30)]
    data = [("S", "full", d, 1.0) for d in dates]
    data += [("S", "ten", d, 1.0) for d in dates[10:]]       # misses 10: kept
    data += [("S", "eleven", d, 1.0) for d in dates[11:]]    # misses 11: dropped
    data += [("T", "alone", d, 1.0) for d in dates[:3]]      # own sector calendar of 3 dates
    df = spark.createDataFrame(data, "sector string, symbol string, date date, close double")
    cov = {r["symbol"]: r for r in symbol_coverage(df).collect()}
    assert (cov["ten"]["missing"], cov["ten"]["kept"]) == (10, True)
    assert (cov["eleven"]["missing"], cov["eleven"]["kept"]) == (11, False)
    assert cov["alone"]["calendar_days"] == 3 and cov["alone"]["kept"]
    assert cov["ten"]["first_date"] == dates[10]
    kept = {r["symbol"] for r in sector_prices(df).collect()}
    assert kept == {"full", "ten", "alone"}


def test_latest_price_and_date(spark):
    df = spark.createDataFrame(
        [("S", "a", D, 1.0), ("S", "a", D + dt.timedelta(days=1), 2.0), ("S", "b", D, 3.0)],
        "sector string, symbol string, date date, close double",
    )
    assert rows(latest_prices(df)) == [("a", D + dt.timedelta(days=1), 2.0), ("b", D, 3.0)]
    r = latest_date(df).first()
    assert r["latest_date"] == D + dt.timedelta(days=1)
    empty = latest_date(df.where(F.lit(False))).collect()
    assert [(x["latest_date"], x["epoch_ms"]) for x in empty] == [(None, None)]
