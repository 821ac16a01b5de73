"""Size and value sorts, the six portfolios and their price-weighted levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.operators.ranking import global_rank
from factorlake.operators.panel import expand_on_calendar

VALUE_CUTS = (3, 7)
SIZE_CUTS = (1, 9)

# The six portfolios: size letter (s small, b big) then value letter (g, n, v).
PORTFOLIOS = ("sg", "sn", "sv", "bg", "bn", "bv")


def value_buckets(eligible: DataFrame, cuts=VALUE_CUTS, by=()) -> DataFrame:
    """Growth, neutral and value groups by ascending book-to-market rank.

    With d = floor(n / 10): growth when rank <= cuts[0] * d, neutral when
    rank <= cuts[1] * d, else value, so the remainder lands in value.
    """
    ranked = global_rank(eligible, ["book_to_market", "symbol"], "rank", "_n", by)
    d = F.floor(F.col("_n") / 10)
    bucket = (
        F.when(F.col("rank") <= F.lit(cuts[0]) * d, F.lit("growth"))
        .when(F.col("rank") <= F.lit(cuts[1]) * d, F.lit("neutral"))
        .otherwise(F.lit("value"))
    )
    return ranked.select(*by, "symbol", "book_to_market", F.col("rank").cast("bigint"), bucket.alias("value_bucket"))


def size_buckets(eligible: DataFrame, cuts=SIZE_CUTS, by=()) -> DataFrame:
    """Small (rank <= cuts[0] * d) and big (rank > cuts[1] * d) by market cap; middle ranks dropped."""
    ranked = global_rank(eligible, ["market_cap", "symbol"], "rank", "_n", by)
    d = F.floor(F.col("_n") / 10)
    bucket = (
        F.when(F.col("rank") <= F.lit(cuts[0]) * d, F.lit("small"))
        .when(F.col("rank") > F.lit(cuts[1]) * d, F.lit("big"))
    )
    return (
        ranked.select(*by, "symbol", "market_cap", F.col("rank").cast("bigint"), bucket.alias("size_bucket"))
        .where(F.col("size_bucket").isNotNull())
    )


def six_portfolios(size: DataFrame, value: DataFrame, by=()) -> DataFrame:
    """Intersect size and value groups: portfolio = size letter + value letter."""
    by = list(by)
    joined = size.select(*by, "symbol", "size_bucket").join(
        value.select(*by, "symbol", "value_bucket"), [*by, "symbol"]
    )
    label = F.concat(F.substring("size_bucket", 1, 1), F.substring("value_bucket", 1, 1))
    return joined.select(*by, "symbol", label.alias("portfolio"))


def priced_members(members: DataFrame, prices: DataFrame, by=()) -> DataFrame:
    """Members that have at least one stored close; the others are skipped."""
    by = list(by)
    return members.join(prices.select(*by, "symbol"), [*by, "symbol"], "left_semi")


def fully_priced_groups(members: DataFrame, prices: DataFrame, by) -> DataFrame:
    """Keys of the ``by`` groups in which all six portfolios have a priced member."""
    by = list(by)
    counts = priced_members(members, prices, by).groupBy(*by).agg(F.count_distinct("portfolio").alias("_p"))
    return counts.where(F.col("_p") == F.lit(len(PORTFOLIOS))).select(*by)


def portfolio_prices(prices: DataFrame, members: DataFrame, by=()) -> DataFrame:
    """One share of each priced member summed per portfolio and date.

    The calendar is every date of ``prices``. price is NULL when any priced
    member lacks a close that date. Output: portfolio, date, members, price.
    """
    by = list(by)
    priced = priced_members(members, prices, by)
    sizes = priced.groupBy(*by, "portfolio").agg(F.count(F.lit(1)).alias("members"))
    calendar = prices.select(*by, "date").distinct()
    grid = expand_on_calendar(sizes, calendar, by)
    sums = (
        prices.select(*by, "symbol", "date", "close")
        .join(priced, [*by, "symbol"])
        .groupBy(*by, "portfolio", "date")
        .agg(F.count("close").alias("_priced"), F.sum("close").alias("_sum"))
    )
    out = grid.join(sums, [*by, "portfolio", "date"], "left")
    price = F.when(F.col("_priced") == F.col("members"), F.col("_sum"))
    return out.select(*by, "portfolio", "date", F.col("members").cast("bigint"), price.alias("price"))


def empty_portfolios(members: DataFrame, prices: DataFrame) -> list[str]:
    """Names of the six portfolios with no priced member (at most six names)."""
    present = {
        r["portfolio"]
        for r in priced_members(members, prices).select("portfolio").distinct().collect()
    }
    return [p for p in PORTFOLIOS if p not in present]
