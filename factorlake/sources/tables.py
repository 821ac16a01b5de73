"""Declared schemas and readers of the landed input tables.

Every reader declares its schema instead of inferring it, so a scan reads only
the columns a plan needs and a drifting file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.functions import nan_to_null, normalize_sector

UNIVERSE_SCHEMA = "symbol string, sector string, security_name string"

FUNDAMENTAL_PAYLOADS_SCHEMA = (
    "fetch_id bigint, symbol string, fetched_at timestamp, landed_at timestamp, payload string"
)

CANDLE_REQUEST_TYPE = (
    "struct<period_type: string, period: int, frequency_type: string, frequency: int, "
    "start_date: bigint, end_date: bigint>"
)

CANDLE_PAYLOADS_SCHEMA = (
    "fetch_id bigint, symbol string, fetched_at timestamp, landed_at timestamp, "
    f"request {CANDLE_REQUEST_TYPE}, payload string"
)

INDEX_LEVELS_SCHEMA = (
    "index_symbol string, trade_date date, open double, high double, low double, "
    "close double, adj_close double, volume bigint"
)

TBILL_RATES_SCHEMA = (
    "rate_date date, wk4_bank_discount double, wk4_coupon_equiv double, "
    "wk13_bank_discount double, wk13_coupon_equiv double, wk26_bank_discount double, "
    "wk26_coupon_equiv double, wk52_bank_discount double, wk52_coupon_equiv double"
)

CORPORATE_ACTIONS_SCHEMA = (
    "action_id bigint, revision bigint, symbol string, action_type string, ex_date date, "
    "cash_amount double, split_ratio double, cancelled boolean, landed_at timestamp"
)

SCHEMAS = {
    "universe": UNIVERSE_SCHEMA,
    "fundamental_payloads": FUNDAMENTAL_PAYLOADS_SCHEMA,
    "candle_payloads": CANDLE_PAYLOADS_SCHEMA,
    "index_levels": INDEX_LEVELS_SCHEMA,
    "tbill_rates": TBILL_RATES_SCHEMA,
    "corporate_actions": CORPORATE_ACTIONS_SCHEMA,
}

# Index series that make up the market portfolio.
MARKET_INDEX_NAMES = ("^NDX", "^NYA", "^XMI")


# Check SQL (DuckDB dialect) of the default index and bill-rate readers.
MARKET_INDEX_CLOSES_SQL = """
SELECT DISTINCT index_symbol AS index_name, trade_date AS date,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close
FROM index_levels
WHERE index_symbol IN ('^NDX', '^NYA', '^XMI')
"""

WK52_BANK_DISCOUNT_SQL = """
SELECT DISTINCT rate_date AS date,
       CASE WHEN isnan(wk52_bank_discount) THEN NULL ELSE wk52_bank_discount END AS rate
FROM tbill_rates
"""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Tables whose rows carry JSON text that is parsed per row.
PAYLOAD_TABLES = ("fundamental_payloads", "candle_payloads")


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores over all cores.

    A small file stored as one row group is read by one task, which would
    then parse every payload alone. Large tables have many splits already and
    are returned unchanged, so no big table is ever shuffled here.
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) read the scan as planned.
        return df
    if splits < parallelism:
        return df.repartition(parallelism)
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table under ``root`` with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    if name in PAYLOAD_TABLES:
        df = spread_small_scan(df)
    return df


def read_universe(spark: SparkSession, path: str) -> DataFrame:
    """Read a ticker list delivered as CSV, by the names in its header: Symbol and Sector, in any order.

    One row per record: symbol exactly as delivered, and sector with '_' for each space
    and hyphen, NULL if empty. Quoted values may hold commas, line breaks and doubled
    quotes. Fails with an error that names a missing column.
    """
    raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    missing = [name for name in ("Symbol", "Sector") if name not in raw.columns]
    if missing:
        raise ValueError(f"the ticker list {path} has no column {' and no column '.join(missing)}")
    return raw.select(F.col("Symbol").alias("symbol"), F.nullif(normalize_sector("Sector"), F.lit("")).alias("sector"))


def read_index_levels(
    index_levels: DataFrame,
    names=MARKET_INDEX_NAMES,
    start=None,
    end=None,
) -> DataFrame:
    """Daily closes of the named indices in ``[start, end)``.

    One row per (index_name, date); identical repeated rows collapse and a NaN
    close reads as NULL. Names compare exactly.
    """
    df = index_levels.where(F.col("index_symbol").isin(*names))
    if start is not None:
        df = df.where(F.col("trade_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("trade_date") < F.lit(end).cast("date"))
    return df.select(
        F.col("index_symbol").alias("index_name"),
        F.col("trade_date").alias("date"),
        nan_to_null("close").alias("close"),
    ).distinct()


def read_tbill(tbill_rates: DataFrame, column: str = "wk52_bank_discount", start=None, end=None) -> DataFrame:
    """One bill-rate series as (date, rate), a percent figure; repeats collapse."""
    df = tbill_rates
    if start is not None:
        df = df.where(F.col("rate_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("rate_date") < F.lit(end).cast("date"))
    return df.select(
        F.col("rate_date").alias("date"),
        nan_to_null(F.col(column)).alias("rate"),
    ).distinct()
