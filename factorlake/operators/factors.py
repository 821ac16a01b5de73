"""Market level, daily risk-free rate and the three factor returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions import daily_rate
from factorlake.sources.tables import MARKET_INDEX_CLOSES_SQL, MARKET_INDEX_NAMES, WK52_BANK_DISCOUNT_SQL

FACTOR_SERIES = ("rf", "mkt_excess", "smb", "hml")

# Check SQL (DuckDB dialect) of the market level and the daily risk-free
# rate with default parameters, over the landed tables.
MARKET_LEVEL_SQL = f"""
WITH ix AS ({MARKET_INDEX_CLOSES_SQL})
SELECT date,
       CASE WHEN count(DISTINCT CASE WHEN close IS NOT NULL THEN index_name END) = 3
            THEN sum(close) END AS market
FROM ix
GROUP BY date
"""

DAILY_RISK_FREE_SQL = f"""
WITH bills AS ({WK52_BANK_DISCOUNT_SQL}),
latest AS (SELECT * FROM bills ORDER BY date DESC LIMIT 250)
SELECT date, rate, pow(1 + rate, 1.0 / 360) - 1 AS rf FROM latest
"""


def market_level(index_closes: DataFrame, names=MARKET_INDEX_NAMES, by=()) -> DataFrame:
    """Sum of the component index closes per date; NULL if any is missing.

    ``index_closes`` is the output of ``read_index_levels`` (index_name, date,
    close). Output: date, market.
    """
    rows = index_closes.where(F.col("index_name").isin(*names))
    agg = rows.groupBy(*by, "date").agg(
        F.count_distinct(F.when(F.col("close").isNotNull(), F.col("index_name"))).alias("_n"),
        F.sum("close").alias("_sum"),
    )
    return agg.select(*by, "date", F.when(F.col("_n") == F.lit(len(set(names))), F.col("_sum")).alias("market"))


def daily_risk_free(tbill: DataFrame, n: int = 250, percent: bool = False, days: int = 360, by=()) -> DataFrame:
    """The ``n`` latest bill-rate rows with their daily compounded rate rf.

    ``tbill`` is the output of ``read_tbill`` (date, rate). By default the
    quoted figure is compounded as if it were a fraction; ``percent`` divides
    it by 100 first. Output: date, rate, rf.
    """
    by = list(by)
    if by:
        newest_first = Window.partitionBy(*by).orderBy(F.col("date").desc())
        latest = tbill.withColumn("_row", F.row_number().over(newest_first)).where(F.col("_row") <= n)
    else:
        latest = tbill.orderBy(F.col("date").desc()).limit(n)
    return latest.select(*by, "date", "rate", daily_rate("rate", days=days, percent=percent).alias("rf"))


def factor_returns(returns: DataFrame, risk_free: DataFrame, by=()) -> DataFrame:
    """Per date: rf, market_ret, mkt_excess, smb and hml, before any gap filling.

    Dates are those of ``returns`` together with those of ``risk_free``. Any
    NULL or absent input makes the dependent factor NULL.
    """
    by = list(by)
    parts = returns.where(F.col("kind").isin("market", "portfolio"))

    def pick(kind: str, name: str):
        return F.max(F.when((F.col("kind") == kind) & (F.col("series") == name), F.col("ret")))

    per_date = parts.groupBy(*by, "date").agg(
        pick("market", "market").alias("market_ret"),
        *[pick("portfolio", p).alias(p) for p in ("sg", "sn", "sv", "bg", "bn", "bv")],
    )
    dates = returns.select(*by, "date").unionByName(risk_free.select(*by, "date")).distinct()
    df = dates.join(per_date, [*by, "date"], "left").join(risk_free.select(*by, "date", "rf"), [*by, "date"], "left")
    smb = (F.col("sg") + F.col("sn") + F.col("sv")) / 3 - (F.col("bg") + F.col("bn") + F.col("bv")) / 3
    hml = (F.col("sv") + F.col("bv")) / 2 - (F.col("sg") + F.col("bg")) / 2
    return df.select(
        *by, "date", "rf", "market_ret",
        (F.col("market_ret") - F.col("rf")).alias("mkt_excess"),
        smb.alias("smb"),
        hml.alias("hml"),
    )


def factor_series(factors: DataFrame, by=()) -> DataFrame:
    """Factors as long rows: kind 'factor', series in rf, mkt_excess, smb, hml."""
    by = list(by)
    long = factors.unpivot([*by, "date"], list(FACTOR_SERIES), "series", "value")
    return long.select(*by, F.lit("factor").alias("kind"), "series", "date", "value")
