"""Ticker-list cleaning: one symbol, one sector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.functions import canonical_symbol, normalize_sector


# Check SQL (DuckDB dialect) over the landed ``universe`` table, used as an
# independent check of the operators below.
UNIVERSE_LINES_SQL = """
SELECT replace(lower(trim(symbol)), '/', '.') AS symbol,
       regexp_replace(sector, '[ -]', '_', 'g') AS sector
FROM universe
"""

UNIVERSE_CLEAN_SQL = f"""
WITH lines AS ({UNIVERSE_LINES_SQL})
SELECT symbol, min(sector) AS sector
FROM lines
WHERE sector IS NOT NULL AND sector <> ''
GROUP BY symbol
HAVING count(DISTINCT sector) = 1
"""

UNIVERSE_KEY_VIOLATIONS_SQL = f"""
WITH lines AS ({UNIVERSE_LINES_SQL})
SELECT symbol,
       count(*) AS lines,
       count(DISTINCT CASE WHEN sector <> '' THEN sector END) AS sectors,
       count(DISTINCT CASE WHEN sector <> '' THEN sector END) > 1 AS conflicting
FROM lines
GROUP BY symbol
HAVING count(*) >= 2
"""

SECTOR_LIST_SQL = f"""
WITH clean AS ({UNIVERSE_CLEAN_SQL})
SELECT sector, count(*) AS symbols FROM clean GROUP BY sector
"""

HEALTH_CARE_MEMBERS_SQL = f"""
WITH clean AS ({UNIVERSE_CLEAN_SQL})
SELECT symbol FROM clean WHERE sector = 'Health_Care'
"""


def _normalized_lines(universe: DataFrame) -> DataFrame:
    return universe.select(
        canonical_symbol("symbol").alias("symbol"),
        normalize_sector("sector").alias("sector"),
    )


def universe_clean(universe: DataFrame) -> DataFrame:
    """One row per canonical symbol with a single normalized sector.

    Lines with a NULL or empty sector are dropped; a symbol whose remaining
    lines name two or more sectors is left out. Output: symbol, sector.
    """
    lines = _normalized_lines(universe).where(F.col("sector").isNotNull() & (F.col("sector") != ""))
    return (
        lines.groupBy("symbol")
        .agg(F.min("sector").alias("sector"), F.max("sector").alias("_other"))
        .where(F.col("sector") == F.col("_other"))
        .select("symbol", "sector")
    )


def universe_key_violations(universe: DataFrame) -> DataFrame:
    """Symbols listed on two or more lines, with their count of distinct sectors.

    Output: symbol, lines, sectors (distinct non-empty normalized sectors),
    conflicting (sectors > 1).
    """
    lines = _normalized_lines(universe)
    sector = F.when(F.col("sector") != "", F.col("sector"))
    return (
        lines.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(sector).alias("sectors"))
        .where(F.col("lines") >= 2)
        .select("symbol", "lines", "sectors", (F.col("sectors") > 1).alias("conflicting"))
    )


def sector_list(clean_universe: DataFrame) -> DataFrame:
    """Distinct sectors of the cleaned universe with their number of symbols."""
    return clean_universe.groupBy("sector").agg(F.count(F.lit(1)).alias("symbols"))


def sector_members(clean_universe: DataFrame, sector) -> DataFrame:
    """Symbols of one normalized sector; none for an unknown, empty or NULL sector."""
    if sector is None:
        return clean_universe.where(F.lit(False)).select("symbol")
    return clean_universe.where(F.col("sector") == F.lit(sector)).select("symbol")
