"""Legacy wide sector tables: one row per date, one column per ticker.

Ticker columns use the canonical symbol, with SQL-keyword tickers wrapped in
underscores ('all' is stored as '_all_').
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.functions import escape_keyword, unescape_keyword


def long_to_wide(prices: DataFrame) -> DataFrame:
    """All sectors' wide tables stacked: sector, date and one column per ticker with its close or NULL."""
    tickers = sorted(t for names in sector_tickers(prices).values() for t in names)
    return prices.withColumn("_t", escape_keyword("symbol")).groupBy("sector", "date").pivot("_t", tickers).agg(F.first("close"))


def sector_tickers(prices: DataFrame) -> dict[str, list[str]]:
    """Ticker column names per sector (one name per stored symbol)."""
    rows = prices.select("sector", escape_keyword("symbol").alias("t")).distinct().collect()
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r["sector"], []).append(r["t"])
    return {s: sorted(ts) for s, ts in out.items()}


def wide_sector_tables(prices: DataFrame) -> dict[str, DataFrame]:
    """Build each sector's wide table (date plus one column per ticker) from long closes."""
    tables = {}
    for sector, tickers in sector_tickers(prices).items():
        rows = prices.where(F.col("sector") == F.lit(sector)).withColumn("_t", escape_keyword("symbol"))
        tables[sector] = rows.groupBy("date").pivot("_t", tickers).agg(F.first("close"))
    return tables


def export_wide_tables(prices: DataFrame, location: str) -> DataFrame:
    """Write each sector's wide table under ``location/<sector>`` and return the catalogue of ticker columns.

    ``prices`` should be a written table, since every sector reads it. Output:
    sector, symbol, column_name, dates (rows of the table), closes (values in the column).
    """
    for sector, table in wide_sector_tables(prices).items():
        table.write.mode("overwrite").parquet(f"{location.rstrip('/')}/{sector}")
    dates = prices.groupBy("sector").agg(F.count_distinct("date").alias("dates"))
    columns = prices.groupBy("sector", "symbol").agg(F.count("close").alias("closes"))
    return columns.join(dates, "sector").select("sector", "symbol", escape_keyword("symbol").alias("column_name"), "dates", "closes")


def wide_to_long(tables: dict[str, DataFrame]) -> DataFrame:
    """Unpivot wide sector tables into (sector, symbol, date, close), NULL cells kept."""
    parts = []
    for sector, table in tables.items():
        tickers = [c for c in table.columns if c != "date"]
        if not tickers:
            continue
        long = table.unpivot(["date"], [F.col(f"`{t}`").alias(t) for t in tickers], "ticker", "close")
        parts.append(
            long.select(
                F.lit(sector).alias("sector"),
                unescape_keyword("ticker").alias("symbol"),
                "date",
                F.col("close").cast("double").alias("close"),
            )
        )
    if not parts:
        raise ValueError("no wide tables with ticker columns")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
