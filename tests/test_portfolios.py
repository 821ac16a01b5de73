import datetime as dt
import random


from factorlake.operators.portfolios import portfolio_prices, six_portfolios, size_buckets, value_buckets
from factorlake.operators.ranking import global_rank
from conftest import rows


def eligible(spark, n, tie_every=0):
    data = []
    for i in range(n):
        bm = float(i // tie_every) if tie_every else float((i * 7) % n)
        data.append((f"s{i:03d}", 1000.0 + ((i * 13) % n), bm))
    return spark.createDataFrame(data, "symbol string, market_cap double, book_to_market double")


def counts(df, col):
    return {r[0]: r[1] for r in df.groupBy(col).count().collect()}


def test_bucket_sizes_25(spark):
    e = eligible(spark, 25)
    assert counts(value_buckets(e), "value_bucket") == {"growth": 6, "neutral": 8, "value": 11}
    assert counts(size_buckets(e), "size_bucket") == {"small": 2, "big": 7}


def test_bucket_sizes_9(spark):
    e = eligible(spark, 9)
    assert counts(value_buckets(e), "value_bucket") == {"value": 9}
    assert counts(size_buckets(e), "size_bucket") == {"big": 9}


def test_global_rank_matches_sort_with_heavy_ties(spark):
    random.seed(7)
    # A third of the rows share one value; ties break by symbol.
    data = [(f"k{i:05d}", 0.5 if i % 3 == 0 else random.random()) for i in range(3000)]
    df = spark.createDataFrame(data, "symbol string, v double").repartition(16)
    ranked = global_rank(df, ["v", "symbol"], "rank", "n")
    got = {r["symbol"]: (r["rank"], r["n"]) for r in ranked.collect()}
    expect = sorted(data, key=lambda t: (t[1], t[0]))
    assert all(got[s] == (i + 1, 3000) for i, (s, _) in enumerate(expect))


def test_six_portfolios_labels(spark):
    e = eligible(spark, 40)
    six = six_portfolios(size_buckets(e), value_buckets(e))
    labels = {r["portfolio"] for r in six.collect()}
    assert labels <= {"sg", "sn", "sv", "bg", "bn", "bv"}
    assert six.count() == size_buckets(e).count()


def test_portfolio_price_rule(spark):
    d1, d2 = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
    prices = spark.createDataFrame(
        [("S", "a", d1, 10.0), ("S", "a", d2, 11.0), ("S", "b", d1, 20.0), ("S", "c", d2, 5.0)],
        "sector string, symbol string, date date, close double",
    )
    members = spark.createDataFrame(
        [("a", "sg"), ("b", "sg"), ("zz", "sg"), ("c", "bv")], "symbol string, portfolio string"
    )
    got = rows(portfolio_prices(prices, members))
    # sg: members a, b (zz has no prices); d2 lacks b's close.
    assert got == [("bv", d1, 1, None), ("bv", d2, 1, 5.0), ("sg", d1, 2, 30.0), ("sg", d2, 2, None)]
