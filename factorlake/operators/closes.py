"""Daily close table: merging landed candles, sector calendars and the missing-close rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.functions import date_to_epoch_ms
from factorlake.operators.universe import UNIVERSE_CLEAN_SQL
from factorlake.sources.payloads import PARSED_CANDLES_SQL

# Check SQL (DuckDB dialect) of the close table and its derived queries.
DAILY_CLOSES_SQL = f"""
SELECT symbol, date, close, fetch_id
FROM ({PARSED_CANDLES_SQL})
WHERE close IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

CANDLE_REVISIONS_SQL = f"""
WITH known AS (SELECT * FROM ({PARSED_CANDLES_SQL}) WHERE close IS NOT NULL),
final AS (SELECT symbol, date, close AS final_close FROM ({DAILY_CLOSES_SQL}))
SELECT k.symbol, k.date, count(DISTINCT fetch_id) AS n_responses, count(DISTINCT close) AS n_values,
       min(close) AS min_close, max(close) AS max_close, any_value(f.final_close) AS final_close
FROM known k JOIN final f USING (symbol, date)
GROUP BY k.symbol, k.date
HAVING count(DISTINCT close) >= 2
"""

SYMBOL_COVERAGE_SQL = f"""
WITH clean AS ({UNIVERSE_CLEAN_SQL}),
cand AS (SELECT c.sector, d.symbol, d.date, d.close FROM ({DAILY_CLOSES_SQL}) d JOIN clean c USING (symbol)),
cal AS (SELECT sector, count(DISTINCT date) AS calendar_days FROM cand GROUP BY sector),
per AS (SELECT sector, symbol, count(*) AS closes, min(date) AS first_date, max(date) AS last_date
        FROM cand GROUP BY sector, symbol)
SELECT per.sector, symbol, closes, calendar_days, calendar_days - closes AS missing,
       calendar_days - closes <= 10 AS kept, first_date, last_date
FROM per JOIN cal USING (sector)
"""

SECTOR_PRICES_SQL = f"""
WITH clean AS ({UNIVERSE_CLEAN_SQL}),
kept AS (SELECT symbol FROM ({SYMBOL_COVERAGE_SQL}) WHERE kept)
SELECT c.sector, d.symbol, d.date, d.close
FROM ({DAILY_CLOSES_SQL}) d JOIN clean c USING (symbol) JOIN kept USING (symbol)
"""

LATEST_PRICES_SQL = f"""
SELECT symbol, max(date) AS date, arg_max(close, date) AS close
FROM ({SECTOR_PRICES_SQL}) WHERE close IS NOT NULL GROUP BY symbol
"""

LATEST_DATE_SQL = f"""
SELECT max(date) AS latest_date,
       epoch_ms(CAST(max(date) AS TIMESTAMP) AT TIME ZONE 'America/New_York') AS epoch_ms
FROM ({SECTOR_PRICES_SQL})
"""

HEALTH_CARE_PRICES_SQL = f"""
SELECT * FROM ({SECTOR_PRICES_SQL}) WHERE sector = 'Health_Care'
"""

WIDE_CELLS_SQL = f"""
WITH p AS ({SECTOR_PRICES_SQL}),
dates AS (SELECT DISTINCT sector, date FROM p),
syms AS (SELECT DISTINCT sector, symbol FROM p)
SELECT s.sector, s.symbol, d.date, p.close
FROM syms s JOIN dates d USING (sector)
LEFT JOIN p ON p.sector = s.sector AND p.symbol = s.symbol AND p.date = d.date
"""

LATEST_CLOSE_ALL_SQL = f"""
SELECT symbol, max(date) AS date, arg_max(close, date) AS close FROM ({DAILY_CLOSES_SQL}) GROUP BY symbol
"""

# A symbol missing more closes than this on its sector's calendar is dropped.
MAX_MISSING = 10


def _latest_response_order():
    """Ordering of responses: later fetched_at first, then larger fetch_id."""
    return F.struct(F.col("fetched_at"), F.col("fetch_id"))


def latest_closes(candles: DataFrame, by=()) -> DataFrame:
    """One row per (symbol, date): the non-NULL close of the latest response, with fetch_id and fetched_at.

    ``candles`` are rows of ``candle_rows`` or ``parse_candles``. The latest
    response is the one with the greatest fetched_at, ties to the larger
    fetch_id. The aggregate combines map-side, so a symbol polled many times a
    day shrinks to one row per date before the shuffle. ``by`` adds grouping
    keys (such as a back-test run date) in front of (symbol, date).
    """
    by = list(by)
    known = candles.where(F.col("close").isNotNull())
    winner = F.max_by(F.struct("close", "fetch_id", "fetched_at"), _latest_response_order())
    return known.groupBy(*by, "symbol", "date").agg(winner.alias("_w")).select(*by, "symbol", "date", "_w.*")


def daily_closes(candles: DataFrame, by=()) -> DataFrame:
    """One close per (symbol, date), that of the latest response: symbol, date, close, fetch_id."""
    return latest_closes(candles, by).drop("fetched_at")


def merge_closes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert candle rows into a stored close table keyed by (symbol, date).

    ``stored`` holds symbol, date, close, fetch_id, fetched_at; ``incoming``
    holds candle rows. The result keeps, per key, the close of the latest
    response, so applying the same rows twice, or in any order, gives the same
    table.
    """
    cols = ["symbol", "date", "close", "fetch_id", "fetched_at"]
    return latest_closes(stored.select(*cols).unionByName(incoming.select(*cols)))


def candle_revisions(candles: DataFrame) -> DataFrame:
    """Trading days whose close differs between landed responses.

    One aggregate per (symbol, date) gives the counts, the range and the
    close kept by ``daily_closes``. Output: symbol, date, n_responses,
    n_values, min_close, max_close, final_close.
    """
    known = candles.where(F.col("close").isNotNull())
    per_day = known.groupBy("symbol", "date").agg(
        F.count_distinct("fetch_id").alias("n_responses"),
        F.count_distinct("close").alias("n_values"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.max_by("close", _latest_response_order()).alias("final_close"),
    )
    return per_day.where(F.col("n_values") >= 2)


def sector_candidates(closes: DataFrame, clean_universe: DataFrame, start=None, end=None, by=()) -> DataFrame:
    """Closes of listed symbols within ``[start, end)``, tagged with their sector."""
    df = closes
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("date") < F.lit(end).cast("date"))
    return df.join(clean_universe, "symbol").select(*by, "sector", "symbol", "date", "close")


def symbol_coverage(candidate_closes: DataFrame, max_missing: int = MAX_MISSING, by=()) -> DataFrame:
    """Per candidate symbol: closes, its sector's calendar size, missing and kept.

    A sector's calendar is the set of dates on which any of its candidates has
    a close. Output: sector, symbol, closes, calendar_days, missing, kept,
    first_date, last_date.
    """
    by = list(by)
    calendars = candidate_closes.groupBy(*by, "sector").agg(F.count_distinct("date").alias("calendar_days"))
    per_symbol = candidate_closes.groupBy(*by, "sector", "symbol").agg(
        F.count(F.lit(1)).alias("closes"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    missing = F.col("calendar_days") - F.col("closes")
    return per_symbol.join(calendars, [*by, "sector"]).select(
        *by, "sector", "symbol", "closes", "calendar_days",
        missing.alias("missing"),
        (missing <= F.lit(max_missing)).alias("kept"),
        "first_date", "last_date",
    )


def calendar_gaps(candidate_closes: DataFrame, clean_universe: DataFrame) -> DataFrame:
    """Every gap in a listed symbol's closes: sector, symbol, first_date, last_date, missing.

    Missing dates that follow each other on the sector's calendar form one gap. A
    symbol without any close misses the whole calendar. Gaps are read off the
    distance between neighbouring closes, so missing dates are never listed singly.
    """
    sector = Window.partitionBy("sector")
    in_order = sector.orderBy("date")
    days = candidate_closes.select("sector", "date").distinct()
    calendar = days.select(
        "sector", "date",
        F.row_number().over(in_order).alias("place"),
        F.lag("date").over(in_order).alias("before"),
        F.lead("date").over(in_order).alias("after"),
        F.min("date").over(sector).alias("opening"),
    )
    # One row past the calendar's end closes each symbol's last gap.
    ends = days.groupBy("sector").agg(
        (F.count("*") + 1).cast("int").alias("place"), F.max("date").alias("before"), F.min("date").alias("opening")
    )
    cols = ["sector", "symbol", "place", "before", "after", "opening"]
    closing = clean_universe.join(ends, "sector").withColumn("after", F.lit(None).cast("date"))
    rows = candidate_closes.join(calendar, ["sector", "date"]).select(*cols).unionByName(closing.select(*cols))
    by_place = Window.partitionBy("sector", "symbol").orderBy("place")
    return rows.select(
        "sector", "symbol",
        F.coalesce(F.lag("after").over(by_place), "opening").alias("first_date"),
        F.col("before").alias("last_date"),
        (F.col("place") - F.lag("place", 1, 0).over(by_place) - 1).cast("bigint").alias("missing"),
    ).where("missing > 0")


def sector_prices(candidate_closes: DataFrame, max_missing: int = MAX_MISSING, by=()) -> DataFrame:
    """Closes of the candidates that pass the missing-close rule: sector, symbol, date, close."""
    by = list(by)
    kept = symbol_coverage(candidate_closes, max_missing, by).where("kept").select(*by, "symbol")
    return candidate_closes.join(kept, [*by, "symbol"], "left_semi").select(*by, "sector", "symbol", "date", "close")


def latest_prices(prices: DataFrame, by=()) -> DataFrame:
    """Each symbol's last known close: symbol, date, close."""
    known = prices.where(F.col("close").isNotNull())
    return known.groupBy(*by, "symbol").agg(
        F.max("date").alias("date"), F.max_by("close", "date").alias("close")
    )


def latest_date(prices: DataFrame) -> DataFrame:
    """Greatest date of a close table and its epoch milliseconds at New York midnight."""
    last = prices.agg(F.max("date").alias("latest_date"))
    return last.select("latest_date", date_to_epoch_ms("latest_date").alias("epoch_ms"))
