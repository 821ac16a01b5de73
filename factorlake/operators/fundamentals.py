"""Fundamentals snapshots, validity periods and the sorting screen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions import epoch_ms_to_date
from factorlake.operators.closes import SECTOR_PRICES_SQL
from factorlake.operators.universe import UNIVERSE_CLEAN_SQL
from factorlake.sources.payloads import PARSED_FUNDAMENTALS_SQL

MIN_BOOK_TO_MARKET = 1e-5
MIN_MARKET_CAP = 1e-4

# Check SQL (DuckDB dialect) of the snapshot, the screen and the buckets.
FUNDAMENTALS_SNAPSHOT_SQL = f"""
WITH clean AS ({UNIVERSE_CLEAN_SQL}),
latest AS (
  SELECT * FROM ({PARSED_FUNDAMENTALS_SQL})
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT l.symbol, c.sector, l.fetch_id, l.fetched_at, l.market_cap, l.book_value_per_share,
       l.shares_outstanding, l.book_value_per_share * l.shares_outstanding AS equity,
       CASE WHEN l.market_cap <> 0 THEN l.book_value_per_share * l.shares_outstanding / l.market_cap END
         AS book_to_market
FROM latest l JOIN clean c USING (symbol)
"""

ELIGIBLE_FUNDAMENTALS_SQL = f"""
SELECT symbol, market_cap, book_to_market FROM ({FUNDAMENTALS_SNAPSHOT_SQL})
WHERE abs(book_to_market) > 1e-5 AND market_cap > 1e-4
"""

VALUE_BUCKETS_SQL = f"""
WITH e AS ({ELIGIBLE_FUNDAMENTALS_SQL}),
r AS (SELECT symbol, book_to_market, row_number() OVER (ORDER BY book_to_market, symbol) AS rank,
             count(*) OVER () // 10 AS d FROM e)
SELECT symbol, book_to_market, rank,
       CASE WHEN rank <= 3 * d THEN 'growth' WHEN rank <= 7 * d THEN 'neutral' ELSE 'value' END AS value_bucket
FROM r
"""

SIZE_BUCKETS_SQL = f"""
WITH e AS ({ELIGIBLE_FUNDAMENTALS_SQL}),
r AS (SELECT symbol, market_cap, row_number() OVER (ORDER BY market_cap, symbol) AS rank,
             count(*) OVER () // 10 AS d FROM e)
SELECT symbol, market_cap, rank, CASE WHEN rank <= d THEN 'small' ELSE 'big' END AS size_bucket
FROM r WHERE rank <= d OR rank > 9 * d
"""

SIX_PORTFOLIOS_SQL = f"""
SELECT s.symbol, substr(s.size_bucket, 1, 1) || substr(v.value_bucket, 1, 1) AS portfolio
FROM ({SIZE_BUCKETS_SQL}) s JOIN ({VALUE_BUCKETS_SQL}) v USING (symbol)
"""

FUNDAMENTALS_AS_OF_SQL = f"""
WITH clean AS ({UNIVERSE_CLEAN_SQL}),
latest AS (
  SELECT * FROM ({PARSED_FUNDAMENTALS_SQL})
  WHERE fetched_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT l.symbol, c.sector, l.fetch_id, l.fetched_at, l.market_cap, l.book_value_per_share,
       l.shares_outstanding, l.book_value_per_share * l.shares_outstanding AS equity,
       CASE WHEN l.market_cap <> 0 THEN l.book_value_per_share * l.shares_outstanding / l.market_cap END
         AS book_to_market
FROM latest l JOIN clean c USING (symbol)
"""

FUNDAMENTALS_HISTORY_SQL = f"""
WITH listed AS (
  SELECT * FROM ({PARSED_FUNDAMENTALS_SQL}) WHERE symbol IN (SELECT symbol FROM ({UNIVERSE_CLEAN_SQL}))
  QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY fetch_id DESC) = 1),
marked AS (
  SELECT *,
    coalesce(lag(market_cap) OVER w IS NOT DISTINCT FROM market_cap
             AND lag(book_value_per_share) OVER w IS NOT DISTINCT FROM book_value_per_share
             AND lag(shares_outstanding) OVER w IS NOT DISTINCT FROM shares_outstanding
             AND lag(fetch_id) OVER w IS NOT NULL, false) AS same
  FROM listed WINDOW w AS (PARTITION BY symbol ORDER BY fetched_at, fetch_id)),
starts AS (SELECT * FROM marked WHERE NOT same)
SELECT symbol, fetched_at AS valid_from,
  lead(fetched_at) OVER (PARTITION BY symbol ORDER BY fetched_at, fetch_id) AS valid_to,
  fetch_id, market_cap, book_value_per_share, shares_outstanding,
  book_value_per_share * shares_outstanding AS equity,
  CASE WHEN market_cap <> 0 THEN book_value_per_share * shares_outstanding / market_cap END AS book_to_market
FROM starts
"""

FUNDAMENTALS_AT_CLOSE_SQL = f"""
WITH responses AS (
  SELECT * FROM ({PARSED_FUNDAMENTALS_SQL})
  QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY fetch_id DESC) = 1),
closes AS (
  SELECT symbol, date, close, CAST(date + 1 AS TIMESTAMP) AT TIME ZONE 'America/New_York' AS day_end
  FROM ({SECTOR_PRICES_SQL}))
SELECT c.symbol, c.date, c.close, r.fetch_id, r.fetched_at, r.market_cap, r.book_value_per_share, r.shares_outstanding,
       r.book_value_per_share * r.shares_outstanding AS equity,
       CASE WHEN r.market_cap <> 0 THEN r.book_value_per_share * r.shares_outstanding / r.market_cap END AS book_to_market
FROM closes c ASOF LEFT JOIN responses r ON c.symbol = r.symbol AND c.day_end > r.fetched_at
"""

_FIELDS = ("market_cap", "book_value_per_share", "shares_outstanding")


def with_book_to_market(df: DataFrame) -> DataFrame:
    """Add equity = book value per share x shares and book_to_market = equity / market cap."""
    equity = F.col("book_value_per_share") * F.col("shares_outstanding")
    return df.withColumn("equity", equity).withColumn(
        "book_to_market", F.try_divide(F.col("equity"), F.col("market_cap"))
    )


def latest_fundamentals(parsed: DataFrame, clean_universe: DataFrame, as_of=None, by=()) -> DataFrame:
    """Per listed symbol, its latest valid response (optionally strictly before ``as_of``).

    ``as_of`` may be a column, such as the cut-off of a back-test run carried
    on each row with the run's key in ``by``.

    Output: symbol, sector, fetch_id, fetched_at, market_cap,
    book_value_per_share, shares_outstanding, equity, book_to_market.
    """
    df = parsed
    if as_of is not None:
        df = df.where(F.col("fetched_at") < F.lit(as_of).cast("timestamp"))
    latest = F.max_by(
        F.struct("fetch_id", "fetched_at", *_FIELDS), F.struct("fetched_at", "fetch_id")
    )
    snap = df.groupBy(*by, "symbol").agg(latest.alias("_r")).select(*by, "symbol", "_r.*")
    snap = snap.join(clean_universe, "symbol")
    return with_book_to_market(snap).select(
        *by, "symbol", "sector", "fetch_id", "fetched_at", *_FIELDS, "equity", "book_to_market"
    )


def latest_fundamentals_any(parsed: DataFrame) -> DataFrame:
    """Per symbol with a valid response, listed or not, its latest response."""
    latest = F.max_by(
        F.struct("fetch_id", "fetched_at", *_FIELDS), F.struct("fetched_at", "fetch_id")
    )
    snap = parsed.groupBy("symbol").agg(latest.alias("_r")).select("symbol", "_r.*")
    return with_book_to_market(snap).select(
        "symbol", "fetch_id", "fetched_at", *_FIELDS, "equity", "book_to_market"
    )


def fundamentals_history(parsed: DataFrame, clean_universe: DataFrame) -> DataFrame:
    """Validity periods: consecutive responses with equal values form one period.

    Of responses fetched at the same instant only that with the largest fetch_id counts.

    Output: symbol, valid_from, valid_to (NULL for the current period),
    fetch_id, market_cap, book_value_per_share, shares_outstanding, equity,
    book_to_market. Windows are partitioned by symbol, whose history is
    bounded by the number of refreshes.
    """
    listed = parsed.join(clean_universe.select("symbol"), "symbol", "left_semi")
    one = F.max_by(F.struct("fetch_id", *_FIELDS), "fetch_id").alias("_r")
    listed = listed.groupBy("symbol", "fetched_at").agg(one).select("symbol", "fetched_at", "_r.*")
    by_time = Window.partitionBy("symbol").orderBy("fetched_at", "fetch_id")
    prev = F.lag(F.struct(*_FIELDS)).over(by_time)
    same = F.coalesce(prev.eqNullSafe(F.struct(*_FIELDS)), F.lit(False))
    starts = listed.withColumn("_starts", ~same).where("_starts")
    next_start = F.lead("fetched_at").over(Window.partitionBy("symbol").orderBy("fetched_at", "fetch_id"))
    periods = starts.select(
        "symbol",
        F.col("fetched_at").alias("valid_from"),
        next_start.alias("valid_to"),
        "fetch_id",
        *_FIELDS,
    )
    return with_book_to_market(periods)


def fundamentals_at_close(prices: DataFrame, parsed: DataFrame) -> DataFrame:
    """Every close beside the symbol's latest fundamentals fetched before the trading day ended in New York.

    An as-of join without a range condition: each symbol's responses, reduced to the last
    one of a day, and its closes form one series by date, along which the last response is
    carried on. Output: symbol, date, close, fetch_id, fetched_at, the three fields,
    equity, book_to_market; fundamentals are NULL before the first response.
    """
    response = ["fetch_id", "fetched_at", *_FIELDS]
    last = F.max_by(F.struct(*response), F.struct("fetched_at", "fetch_id")).alias("response")
    known = parsed.groupBy("symbol", epoch_ms_to_date(F.unix_millis("fetched_at")).alias("date")).agg(last)
    rows = known.unionByName(prices.select("symbol", "date", "close", F.lit(True).alias("priced")), allowMissingColumns=True)
    so_far = Window.partitionBy("symbol").orderBy(F.col("date"), F.col("priced").asc_nulls_first())
    rows = rows.withColumn("response", F.last("response", ignorenulls=True).over(so_far)).where("priced")
    return with_book_to_market(rows.select("symbol", "date", "close", "response.*"))


def eligible_fundamentals(
    fundamentals: DataFrame, min_bm: float = MIN_BOOK_TO_MARKET, min_cap: float = MIN_MARKET_CAP, by=()
) -> DataFrame:
    """Symbols usable for size and value sorts: |book_to_market| > min_bm and market_cap > min_cap."""
    return fundamentals.where(
        (F.abs("book_to_market") > F.lit(min_bm)) & (F.col("market_cap") > F.lit(min_cap))
    ).select(*by, "symbol", "market_cap", "book_to_market")
