"""Streaming ingest, upserts, quarantine and monitoring of the vendor feeds.

Each job reads a payload table as a file stream, keeps its progress in a
checkpoint folder and stores its result so that a stopped query restarted on
the same checkpoint ends with the same table:

* upserts run in ``foreachBatch``: micro-batch ``k`` merges into version ``k``
  of a store built from version ``k - 1``, so a replayed batch rewrites the
  same version from the same input, and only the months or days for which a
  batch has rows are read and written;
* appends (quarantine) go through Spark's exactly-once file sink after a
  streaming de-duplication on the response id;
* the monitors keep each response once, by day of fetch, and a summary of each
  day, so late rows count wherever they belong and no streaming state grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorlake.functions import hour_start_utc, utc_date
from factorlake.operators.closes import latest_prices
from factorlake.operators.fundamentals import with_book_to_market
from factorlake.plans.upsert import STORED_CLOSES_SCHEMA, apply_batch, trading_month
from factorlake.sources.payloads import (
    CANDLE_REJECTS_SQL,
    FUNDAMENTAL_REJECTS_SQL,
    PARSED_FUNDAMENTALS_SQL,
    candle_reject_rows,
    fundamental_outcomes,
    fundamental_reject_rows,
)
from factorlake.sources.sinks import hadoop_path, quarantine_batch
from factorlake.sources.store import Store
from factorlake.sources.tables import SCHEMAS, table_path

STORED_FUNDAMENTALS_SCHEMA = (
    "symbol string, fetch_id bigint, fetched_at timestamp, market_cap double, "
    "book_value_per_share double, shares_outstanding double"
)
LATEST_CLOSE_SCHEMA = "symbol string, date date, close double"
RESPONSES_SCHEMA = "source string, fetch_id bigint, fetched_at timestamp, landed_at timestamp"
WINDOWS_SCHEMA = "source string, window_start timestamp, responses bigint, late bigint, max_delay_seconds double"
SPANS_SCHEMA = "source string, first timestamp, last timestamp, responses bigint"
SILENCE = 30 * 60  # seconds without a response that end a session

# Check SQL (DuckDB dialect) of the final tables the streams maintain.
FUNDAMENTALS_LATEST_ANY_SQL = f"""
SELECT symbol, fetch_id, fetched_at, market_cap, book_value_per_share, shares_outstanding,
       book_value_per_share * shares_outstanding AS equity,
       CASE WHEN market_cap <> 0 THEN book_value_per_share * shares_outstanding / market_cap END AS book_to_market
FROM ({PARSED_FUNDAMENTALS_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

QUARANTINE_SQL = f"""
SELECT 'fundamentals' AS source, fetch_id, symbol, fetched_at, reason FROM ({FUNDAMENTAL_REJECTS_SQL})
UNION ALL
SELECT 'candles', fetch_id, symbol, fetched_at, reason FROM ({CANDLE_REJECTS_SQL})
"""

DELAY_WINDOWS_SQL = """
WITH r AS (
  SELECT DISTINCT 'fundamentals' AS source, fetch_id, fetched_at, landed_at FROM fundamental_payloads
  UNION ALL
  SELECT DISTINCT 'candles', fetch_id, fetched_at, landed_at FROM candle_payloads),
d AS (SELECT *, (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 AS delay FROM r)
SELECT source, time_bucket(INTERVAL 1 HOUR, fetched_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       count(*) AS responses, count(*) FILTER (WHERE delay > 3600) AS late, max(delay) AS max_delay_seconds
FROM d GROUP BY ALL
"""

FEED_OUTAGES_SQL = """
WITH r AS (
  SELECT DISTINCT 'fundamentals' AS source, fetch_id, fetched_at FROM fundamental_payloads
  UNION ALL
  SELECT DISTINCT 'candles', fetch_id, fetched_at FROM candle_payloads),
b AS (SELECT *, coalesce(epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w) > 1800000000, true) AS begins
      FROM r WINDOW w AS (PARTITION BY source ORDER BY fetched_at, fetch_id)),
n AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY source ORDER BY fetched_at, fetch_id) AS session FROM b),
s AS (SELECT source, min(fetched_at) AS session_start, max(fetched_at) AS session_end, count(*) AS responses
      FROM n GROUP BY source, session)
SELECT *, (epoch_us(lead(session_start) OVER (PARTITION BY source ORDER BY session_start)) - epoch_us(session_end)) / 1e6
         AS silence_seconds
FROM s
"""


def feed_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed payload table read as a stream: a folder of Parquet files, or one file.

    New files landing in the folder are picked up in later micro-batches,
    oldest first. A single file is streamed from its folder with a file-name
    filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, hpath = hadoop_path(spark, path)
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_candles(stream: DataFrame, location: str) -> Store:
    """Merge a candle-payload stream into the stored close table under ``location``."""
    base = location.rstrip("/")
    store = Store(stream.sparkSession, f"{base}/store")

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_batch(store, batch, batch_id, f"{base}/quarantine", "batch", batch_id)

    _run(stream.writeStream.foreachBatch(apply), f"{base}/_checkpoint")
    return store


def candle_stream_ingest(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Stream the candle feed under ``root`` into a close table: symbol, date, close, fetch_id."""
    store = ingest_candles(feed_stream(spark, table_path(root, "candle_payloads"), "candle_payloads"), location)
    return store.read("closes", STORED_CLOSES_SCHEMA).select("symbol", "date", "close", "fetch_id")


def upsert_fundamentals(stream: DataFrame, location: str) -> DataFrame:
    """Keep the latest valid fundamentals per symbol from a fundamentals-payload stream."""
    base = location.rstrip("/")
    store = Store(stream.sparkSession, f"{base}/store")
    cols = ["fetch_id", "fetched_at", "market_cap", "book_value_per_share", "shares_outstanding"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        valid, rejects = fundamental_outcomes(batch)
        both = store.read("fundamentals", STORED_FUNDAMENTALS_SCHEMA, before=batch_id).unionByName(valid)
        latest = F.max_by(F.struct(*cols), F.struct("fetched_at", "fetch_id"))
        quarantine_batch(rejects, f"{base}/quarantine", "batch", batch_id)
        store.commit(store.write("fundamentals", both.groupBy("symbol").agg(latest.alias("_r")).select("symbol", "_r.*")), batch_id)

    _run(stream.writeStream.foreachBatch(apply), f"{base}/_checkpoint")
    return store.read("fundamentals", STORED_FUNDAMENTALS_SCHEMA)


def fundamentals_stream_upsert(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Stream the fundamentals feed under ``root`` into the latest-per-symbol table."""
    stream = feed_stream(spark, table_path(root, "fundamental_payloads"), "fundamental_payloads")
    return with_book_to_market(upsert_fundamentals(stream, location))


def reject_stream(fundamentals: DataFrame | None, candles: DataFrame | None) -> DataFrame:
    """Unusable responses of one or both payload streams, each (source, fetch_id) once."""
    parts = []
    if fundamentals is not None:
        parts.append(fundamental_rejects_stream(fundamentals))
    if candles is not None:
        parts.append(candle_rejects_stream(candles))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["source", "fetch_id"])


def fundamental_rejects_stream(stream: DataFrame) -> DataFrame:
    """Rejected fundamentals responses of a stream, tagged with their source."""
    return fundamental_reject_rows(stream).select(F.lit("fundamentals").alias("source"), "*")


def candle_rejects_stream(stream: DataFrame) -> DataFrame:
    """Rejected price-history responses of a stream, tagged with their source."""
    return candle_reject_rows(stream).select(F.lit("candles").alias("source"), "*")


def payload_stream_quarantine(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Append each unusable response of both feeds once to a quarantine table."""
    base = location.rstrip("/")
    rejects = reject_stream(
        feed_stream(spark, table_path(root, "fundamental_payloads"), "fundamental_payloads"),
        feed_stream(spark, table_path(root, "candle_payloads"), "candle_payloads"),
    )
    writer = rejects.writeStream.format("parquet").option("path", f"{base}/quarantine").outputMode("append")
    _run(writer, f"{base}/_checkpoint")
    return spark.read.schema(
        "source string, fetch_id bigint, symbol string, fetched_at timestamp, reason string"
    ).parquet(f"{base}/quarantine")


def latest_close_view(stream: DataFrame, location: str) -> DataFrame:
    """Maintain the close table and, per batch, each symbol's latest known close."""
    base = location.rstrip("/")
    closes, latest = (Store(stream.sparkSession, f"{base}/{name}") for name in ("store", "latest"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        merged = apply_batch(closes, batch, batch_id, f"{base}/quarantine", "batch", batch_id)
        # A restated close replaces the one in view, which lies in a month merged again.
        merged = merged.select("symbol", "date", "close").withColumn("month", trading_month())
        view = latest.read("latest", LATEST_CLOSE_SCHEMA, before=batch_id).withColumn("month", trading_month())
        view = view.join(merged.select("month").distinct(), "month", "left_anti")
        latest.commit(latest.write("latest", latest_prices(merged.unionByName(view))), batch_id)

    _run(stream.writeStream.foreachBatch(apply), f"{base}/_checkpoint")
    return latest.read("latest", LATEST_CLOSE_SCHEMA)


def streaming_latest_close(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Latest known close per symbol from the candle stream under ``root``."""
    stream = feed_stream(spark, table_path(root, "candle_payloads"), "candle_payloads")
    return latest_close_view(stream, location)


def response_stream(fundamentals: DataFrame, candles: DataFrame) -> DataFrame:
    """The responses of both payload streams without their payloads: source, fetch_id, fetched_at, landed_at."""
    def responses(df: DataFrame, source: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), "fetch_id", "fetched_at", "landed_at")

    return responses(fundamentals, "fundamentals").unionByName(responses(candles, "candles"))


def landed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds under ``root`` as one stream of responses."""
    return response_stream(*[feed_stream(spark, table_path(root, name), name) for name in ("fundamental_payloads", "candle_payloads")])


def summarize_days(stream: DataFrame, location: str, summarize, schema: str) -> DataFrame:
    """Keep every response of a stream once, by UTC day of fetch, and ``summarize`` the days that get rows.

    ``summarize`` turns responses into rows of ``schema`` that never mix days. Returns the
    summaries of all days.
    """
    base = location.rstrip("/")
    store = Store(stream.sparkSession, f"{base}/store")
    day = F.col("day").cast("string")

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", utc_date("fetched_at"))
        days = [str(r["day"]) for r in rows.select("day").distinct().collect()]
        stored = store.read("responses", RESPONSES_SCHEMA, days, before=batch_id).withColumn("day", utc_date("fetched_at"))
        once = stored.unionByName(rows).dropDuplicates(["day", "source", "fetch_id"])
        written = store.write("responses", once, day)
        responses = store.read("responses", RESPONSES_SCHEMA, written=written).withColumn("day", utc_date("fetched_at"))
        store.commit(written | store.write("days", summarize(responses), day), batch_id)

    _run(stream.writeStream.foreachBatch(apply), f"{base}/_checkpoint")
    return store.read("days", schema)


def delay_windows(responses: DataFrame) -> DataFrame:
    """Per day, feed and UTC hour of fetch time: responses, late ones and the greatest delay."""
    delay = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1e6)
    return responses.groupBy("day", "source", hour_start_utc("fetched_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(delay > 3600, 1)).alias("late"),
        F.max(delay).alias("max_delay_seconds"),
    )


def landing_delay_windows(spark: SparkSession, root: str, location: str) -> DataFrame:
    """Hourly response counts and landing delays of both feeds, kept in a stored table."""
    return summarize_days(landed_responses(spark, root), location, delay_windows, WINDOWS_SCHEMA)


def response_spans(responses: DataFrame, gap: int = SILENCE) -> DataFrame:
    """First, last and number of a feed's responses in each slot of ``gap`` seconds.

    Responses within a slot are never further apart than the gap, so sessions can be
    told from the spans alone.
    """
    slot = F.floor(F.unix_micros("fetched_at") / F.lit(gap * 1_000_000))
    return responses.groupBy("day", "source", slot.alias("slot")).agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"), F.count("*").alias("responses")
    ).drop("slot")


def sessions(spans: DataFrame, gap: int = SILENCE) -> DataFrame:
    """Sessions of responses per feed, each ended by more than ``gap`` seconds without one, and the silence after it.

    Output: source, session_start, session_end, responses, silence_seconds (NULL for the last).
    """
    in_order = Window.partitionBy("source").orderBy("first")

    def seconds(later, earlier):
        return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)

    begins = F.coalesce(seconds(F.col("first"), F.lag("last").over(in_order)) > gap, F.lit(True))
    numbered = spans.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(in_order))
    found = numbered.groupBy("source", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("responses").alias("responses")
    )
    following = F.lead("session_start").over(Window.partitionBy("source").orderBy("session_start"))
    return found.select("source", "session_start", "session_end", "responses", seconds(following, F.col("session_end")).alias("silence_seconds"))


def feed_outages(spark: SparkSession, root: str, location: str, gap: int = SILENCE) -> DataFrame:
    """Sessions of responses of both feeds and how long each feed then stayed silent.

    A response that lands late starts, lengthens or joins sessions like any other.
    """
    spans = summarize_days(landed_responses(spark, root), location, lambda rows: response_spans(rows, gap), SPANS_SCHEMA)
    return sessions(spans, gap)
