"""Incremental merge of landed candle responses into a stored close table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorlake.functions import utc_date
from factorlake.operators.closes import merge_closes
from factorlake.sources.payloads import candle_outcomes
from factorlake.sources.sinks import quarantine_batch
from factorlake.sources.store import Store

STORED_CLOSES_SCHEMA = "symbol string, date date, close double, fetch_id bigint, fetched_at timestamp"
RUNS_PER_MONTH = 1_000_000


def landing_month(c="landed_at"):
    """UTC month of a timestamp as one integer (year * 12 + month - 1)."""
    d = utc_date(c)
    return F.year(d) * 12 + F.month(d) - 1


def landing_batches(candle_payloads: DataFrame) -> list[int]:
    """Batch keys in landing order: the distinct UTC landing months."""
    return sorted(r["b"] for r in candle_payloads.select(landing_month().alias("b")).distinct().collect())


def trading_month():
    """The month of a close, the part of the stored table that it lies in."""
    return F.date_format("date", "yyyy-MM")


def apply_batch(store: Store, batch: DataFrame, version: int, quarantine: str, key: str, number: int) -> DataFrame:
    """Merge a batch of responses into the stored closes as version ``version``, with one parse.

    Unusable responses go to ``quarantine`` first. Only months for which the batch has
    closes are read, merged and written; returns their merged closes.
    """
    closes, rejects = candle_outcomes(batch)
    quarantine_batch(rejects, quarantine, key, number)
    months = [r[0] for r in closes.select(trading_month()).distinct().collect()]
    merged = merge_closes(store.read("closes", STORED_CLOSES_SCHEMA, months, before=version), closes)
    written = store.write("closes", merged, trading_month())
    store.commit(written, version)
    return store.read("closes", STORED_CLOSES_SCHEMA, months)


def price_history_upsert(spark: SparkSession, candle_payloads: DataFrame, location: str) -> DataFrame:
    """Apply landed responses month by month of landing and return the stored table.

    ``candle_payloads`` is the whole landed table. A later run goes on with the last
    applied month, since more rows may have landed in it, and keeps earlier months.
    The merge keeps the latest response per (symbol, date), so re-applying a month
    changes nothing else. A month's rejects are replaced as a whole, before the table
    is committed, so a stop in between loses none. Output: symbol, date, close,
    fetch_id.
    """
    base = location.rstrip("/")
    store = Store(spark, f"{base}/store")
    # A version is its month followed by a run number.
    last = max(store.versions(), default=-1)
    for month in landing_batches(candle_payloads):
        if month >= last // RUNS_PER_MONTH:
            version = max(last + 1, month * RUNS_PER_MONTH)
            batch = candle_payloads.where(landing_month() == F.lit(month))
            apply_batch(store, batch, version, f"{base}/quarantine", "month", month)
    return store.read("closes", STORED_CLOSES_SCHEMA).select("symbol", "date", "close", "fetch_id")
