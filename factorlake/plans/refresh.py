"""The scheduled refresh: landed responses to stored fundamentals and sector closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.operators.closes import (
    DAILY_CLOSES_SQL,
    MAX_MISSING,
    SECTOR_PRICES_SQL,
    daily_closes,
    sector_candidates,
    sector_prices,
)
from factorlake.operators.fundamentals import FUNDAMENTALS_SNAPSHOT_SQL, latest_fundamentals
from factorlake.operators.universe import UNIVERSE_CLEAN_SQL, universe_clean
from factorlake.session import materialize
from factorlake.sources.payloads import (
    CANDLE_REJECTS_SQL,
    FUNDAMENTAL_REJECTS_SQL,
    candle_outcomes,
    candle_rejects,
    candle_rows,
    fundamental_outcomes,
    fundamental_rejects,
    parse_fundamentals,
)
from factorlake.sources.store import Store

MANIFEST_SCHEMA = "dataset string, sector string, rows bigint"
PRICES_SCHEMA = "sector string, symbol string, date date, close double"
FUNDAMENTALS_SCHEMA = (
    "symbol string, sector string, fetch_id bigint, fetched_at timestamp, market_cap double, "
    "book_value_per_share double, shares_outstanding double, equity double, book_to_market double"
)

# Check SQL (DuckDB dialect) of the refresh manifest and the quality report.
MANIFEST_SQL = f"""
SELECT 'fundamentals' AS dataset, CAST(NULL AS VARCHAR) AS sector, count(*) AS rows
FROM ({FUNDAMENTALS_SNAPSHOT_SQL})
UNION ALL
SELECT 'prices', sector, count(*) FROM ({SECTOR_PRICES_SQL}) GROUP BY sector
"""

QUALITY_REPORT_SQL = f"""
WITH clean AS ({UNIVERSE_CLEAN_SQL}),
f AS (SELECT symbol FROM ({FUNDAMENTALS_SNAPSHOT_SQL})),
c AS (SELECT DISTINCT symbol FROM ({DAILY_CLOSES_SQL})),
k AS (SELECT symbol, count(*) AS n FROM ({SECTOR_PRICES_SQL}) GROUP BY symbol),
fr AS (SELECT cl.sector, count(DISTINCT r.fetch_id) AS n
       FROM ({FUNDAMENTAL_REJECTS_SQL}) r JOIN clean cl USING (symbol) GROUP BY cl.sector),
cr AS (SELECT cl.sector, count(DISTINCT r.fetch_id) AS n
       FROM ({CANDLE_REJECTS_SQL}) r JOIN clean cl USING (symbol) GROUP BY cl.sector),
per AS (
  SELECT clean.sector, count(*) AS listed, count(f.symbol) AS with_fundamentals,
         count(c.symbol) AS with_closes, count(k.symbol) AS kept, coalesce(sum(k.n), 0) AS closes
  FROM clean LEFT JOIN f USING (symbol) LEFT JOIN c USING (symbol) LEFT JOIN k USING (symbol)
  GROUP BY clean.sector)
SELECT per.sector, listed, with_fundamentals, with_closes, kept, CAST(closes AS BIGINT) AS closes,
       coalesce(fr.n, 0) AS fundamental_rejects, coalesce(cr.n, 0) AS candle_rejects
FROM per LEFT JOIN fr USING (sector) LEFT JOIN cr USING (sector)
"""


def refresh_fundamentals(universe: DataFrame, fundamental_payloads: DataFrame, as_of=None) -> DataFrame:
    """Latest valid response per listed symbol, with equity and book-to-market."""
    return latest_fundamentals(parse_fundamentals(fundamental_payloads), universe_clean(universe), as_of)


def refresh_sector_prices(
    universe: DataFrame,
    candle_payloads: DataFrame,
    start=None,
    end=None,
    max_missing: int = MAX_MISSING,
    sector: str | None = None,
) -> DataFrame:
    """Closes of listed symbols that pass their sector's missing-close rule.

    With ``sector`` only that sector is computed; its calendar and rule only
    involve its own symbols, so the rows equal those of a full refresh.
    Output: sector, symbol, date, close.
    """
    clean = universe_clean(universe)
    if sector is not None:
        clean = clean.where(F.col("sector") == F.lit(sector))
    return sector_prices(sector_candidates(stored_closes(candle_payloads), clean, start, end), max_missing)


def stored_closes(candle_payloads: DataFrame) -> DataFrame:
    """The merged close table, written once: payloads are parsed once, and only merged closes are joined."""
    return materialize(daily_closes(candle_rows(candle_payloads)))


def quarantine(fundamental_payloads: DataFrame | None, candle_payloads: DataFrame | None) -> DataFrame:
    """Unusable responses of both feeds: source, fetch_id, symbol, fetched_at, reason."""
    parts = []
    if fundamental_payloads is not None:
        parts.append(fundamental_rejects(fundamental_payloads).withColumn("source", F.lit("fundamentals")))
    if candle_payloads is not None:
        parts.append(candle_rejects(candle_payloads).withColumn("source", F.lit("candles")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", "fetch_id", "symbol", "fetched_at", "reason")


def _fundamentals(universe: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The snapshot and the feed's rejects from one parse."""
    latest, rejects = fundamental_outcomes(responses)
    return latest_fundamentals(latest, universe_clean(universe)), rejects.withColumn("source", F.lit("fundamentals"))


def _prices(universe: DataFrame, responses: DataFrame, start, end, max_missing: int) -> tuple[DataFrame, DataFrame]:
    """The kept closes and the feed's rejects from one parse."""
    closes, rejects = candle_outcomes(responses)
    candidates = sector_candidates(closes, universe_clean(universe), start, end)
    return sector_prices(candidates, max_missing), rejects.withColumn("source", F.lit("candles"))


def store_fundamentals(universe: DataFrame, fundamental_payloads: DataFrame, location: str) -> DataFrame:
    """Quarantine invalid responses, replace the stored fundamentals under ``location`` and return them."""
    store = Store(universe.sparkSession, location)
    snapshot, rejects = _fundamentals(universe, fundamental_payloads)
    written = store.write("fundamentals", snapshot) | store.write("quarantine", rejects, F.col("source"))
    store.commit(written)
    return store.read("fundamentals", FUNDAMENTALS_SCHEMA)


def store_sector_prices(
    universe: DataFrame, candle_payloads: DataFrame, location: str, start=None, end=None, max_missing: int = MAX_MISSING
) -> DataFrame:
    """Quarantine rejected responses, replace the sectors' stored closes under ``location`` and return those written."""
    store = Store(universe.sparkSession, location)
    prices, rejects = _prices(universe, candle_payloads, start, end, max_missing)
    closes = store.write("prices", prices, F.col("sector"))
    store.commit(closes | store.write("quarantine", rejects, F.col("source")))
    return store.read("prices", PRICES_SCHEMA, [sector for _, sector in closes])


def refresh_market_data(
    spark: SparkSession,
    universe: DataFrame,
    fundamental_payloads: DataFrame,
    candle_payloads: DataFrame,
    location: str,
    start=None,
    end=None,
    max_missing: int = MAX_MISSING,
) -> DataFrame:
    """Run the full refresh into the store at ``location`` and return its manifest.

    Writes ``quarantine`` (rejected responses by source), ``fundamentals`` (replaced as a
    whole), ``prices`` (by sector; only sectors with kept symbols are replaced, others
    stay) and the ``manifest`` (dataset, sector, rows). All appear at once: until the last
    step readers get the tables of the refresh before, also if this one stops half-way.
    """
    store = Store(spark, location)
    snapshot, invalid = _fundamentals(universe, fundamental_payloads)
    prices, rejected = _prices(universe, candle_payloads, start, end, max_missing)
    written = store.write("fundamentals", snapshot) | store.write("prices", prices, F.col("sector"))
    written |= store.write("quarantine", invalid.unionByName(rejected), F.col("source"))

    def counted(table: str, sector) -> DataFrame:
        rows = store.read(table, "sector string", written=written)
        return rows.groupBy(sector.alias("sector")).agg(F.count("*").alias("rows")).select(F.lit(table).alias("dataset"), "sector", "rows")

    total = counted("fundamentals", F.lit(None).cast("string")).unionByName(counted("prices", F.col("sector")))
    written |= store.write("manifest", total.coalesce(1))
    store.commit(written, replaced=("quarantine",))
    return store.read("manifest", MANIFEST_SCHEMA)


def stored_tables(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Stored fundamentals and closes, without sectors that the latest refresh didn't write."""
    store = Store(spark, location)
    written = store.read("manifest", MANIFEST_SCHEMA).where("dataset = 'prices'").select("sector").collect()
    return store.read("fundamentals", FUNDAMENTALS_SCHEMA), store.read("prices", PRICES_SCHEMA, {r["sector"] for r in written})


def refresh_one_sector(
    spark: SparkSession,
    universe: DataFrame,
    candle_payloads: DataFrame,
    sector: str,
    location: str,
    start=None,
    end=None,
    max_missing: int = MAX_MISSING,
) -> DataFrame:
    """Recompute and replace one sector's closes in the store at ``location``.

    Returns the sector's rows. With no kept symbol nothing is stored and other
    sectors' parts are never touched.
    """
    store = Store(spark, location)
    rows = refresh_sector_prices(universe, candle_payloads, start, end, max_missing, sector)
    written = store.write("prices", rows, F.col("sector"))
    if not written:
        return spark.createDataFrame([], PRICES_SCHEMA)
    store.commit(written)
    return store.read("prices", PRICES_SCHEMA, [sector])
