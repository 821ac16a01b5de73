"""Validation and flattening of landed vendor responses.

Each response is classified in one narrow projection: a reason when it cannot
be used, or its typed fields when it can. Parsing is per row (no shuffle); the
only shuffles are the ``distinct`` steps that collapse repeated deliveries of a
``fetch_id``, and they run on the small typed rows, never on the JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.functions import canonical_symbol, epoch_ms_to_date, nan_to_null
from factorlake.session import materialize

_ANY_OBJECT = "map<string,string>"

FUNDAMENTAL_MEMBER_TYPE = (
    "struct<fundamental: struct<marketCap: double, bookValuePerShare: double, "
    "sharesOutstanding: double>>"
)

CANDLE_PAYLOAD_TYPE = (
    "struct<candles: array<struct<open: double, high: double, low: double, close: double, "
    "volume: bigint, datetime: bigint>>, empty: boolean>"
)

# Check SQL (DuckDB dialect) over the landed payload tables, an independent
# check of the parsers below. Bare NaN tokens are rewritten to null first,
# since DuckDB's JSON reader rejects them.
FUNDAMENTAL_CLASSES_SQL = r"""
WITH docs AS (
  SELECT fetch_id, symbol AS requested, replace(lower(trim(symbol)), '/', '.') AS symbol,
         fetched_at, payload,
         regexp_replace(payload, ':\s*NaN(\s*[,}\]])', ':null\1', 'g') AS doc,
         '$."' || symbol || '"' AS member
  FROM fundamental_payloads),
checked AS (
  SELECT * EXCLUDE (doc), doc AS raw,
         coalesce(CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END, false) AS is_object
  FROM docs),
typed AS (SELECT *, CASE WHEN is_object THEN raw END AS doc FROM checked)
SELECT fetch_id, symbol, fetched_at,
  CASE WHEN payload IS NULL THEN 'null_payload'
       WHEN NOT is_object THEN 'malformed'
       WHEN NOT json_exists(doc, member) AND json_exists(doc, '$.keys') THEN 'connection_failure'
       WHEN NOT json_exists(doc, member) THEN 'unknown_symbol'
       WHEN json_type(doc, member || '.fundamental') IS DISTINCT FROM 'OBJECT' THEN 'no_fundamental'
  END AS reason,
  CASE WHEN is_object AND json_type(doc, member || '.fundamental.marketCap') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN json_extract(doc, member || '.fundamental.marketCap')::DOUBLE END AS market_cap,
  CASE WHEN is_object AND json_type(doc, member || '.fundamental.bookValuePerShare') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN json_extract(doc, member || '.fundamental.bookValuePerShare')::DOUBLE END AS book_value_per_share,
  CASE WHEN is_object AND json_type(doc, member || '.fundamental.sharesOutstanding') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN json_extract(doc, member || '.fundamental.sharesOutstanding')::DOUBLE END AS shares_outstanding
FROM typed
"""

PARSED_FUNDAMENTALS_SQL = f"""
SELECT DISTINCT fetch_id, symbol, fetched_at, market_cap, book_value_per_share, shares_outstanding
FROM ({FUNDAMENTAL_CLASSES_SQL}) WHERE reason IS NULL
"""

FUNDAMENTAL_REJECTS_SQL = f"""
SELECT DISTINCT fetch_id, symbol, fetched_at, reason
FROM ({FUNDAMENTAL_CLASSES_SQL}) WHERE reason IS NOT NULL
"""

CANDLE_CLASSES_SQL = r"""
WITH docs AS (
  SELECT fetch_id, replace(lower(trim(symbol)), '/', '.') AS symbol, fetched_at, payload,
         regexp_replace(payload, ':\s*NaN(\s*[,}\]])', ':null\1', 'g') AS doc
  FROM candle_payloads),
checked AS (
  SELECT * EXCLUDE (doc), doc AS raw,
         coalesce(CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END, false) AS is_object
  FROM docs),
typed AS (SELECT *, CASE WHEN is_object THEN raw END AS doc FROM checked)
SELECT fetch_id, symbol, fetched_at, doc,
  CASE WHEN payload IS NULL THEN 'null_payload'
       WHEN NOT is_object THEN 'malformed'
       WHEN json_type(doc, '$.candles') IS DISTINCT FROM 'ARRAY' THEN 'vendor_error'
       WHEN coalesce(json_extract_string(doc, '$.empty') = 'true', false)
            OR json_array_length(doc, '$.candles') = 0 THEN 'empty'
  END AS reason
FROM typed
"""

CANDLE_REJECTS_SQL = f"""
SELECT DISTINCT fetch_id, symbol, fetched_at, reason
FROM ({CANDLE_CLASSES_SQL}) WHERE reason IS NOT NULL
"""

PARSED_CANDLES_SQL = f"""
WITH valid AS (
  SELECT fetch_id, symbol, fetched_at, json_extract(doc, '$.candles[*]') AS candles
  FROM ({CANDLE_CLASSES_SQL}) WHERE reason IS NULL),
items AS (
  SELECT fetch_id, symbol, fetched_at, unnest(candles) AS c, generate_subscripts(candles, 1) AS pos
  FROM valid),
fields AS (
  SELECT fetch_id, symbol, fetched_at, pos,
    CAST(to_timestamp(CAST(c->>'datetime' AS BIGINT) / 1000.0) AT TIME ZONE 'America/New_York' AS DATE) AS date,
    CASE WHEN json_type(c, '$.open') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(c->>'open' AS DOUBLE) END AS open,
    CASE WHEN json_type(c, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(c->>'high' AS DOUBLE) END AS high,
    CASE WHEN json_type(c, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(c->>'low' AS DOUBLE) END AS low,
    CASE WHEN json_type(c, '$.close') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(c->>'close' AS DOUBLE) END AS close,
    CASE WHEN json_type(c, '$.volume') IN ('BIGINT', 'UBIGINT') THEN CAST(c->>'volume' AS BIGINT) END AS volume
  FROM items)
SELECT fetch_id, symbol, fetched_at, date, open, high, low, close, volume
FROM fields
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fetch_id, date ORDER BY pos DESC) = 1
"""

FUNDAMENTAL_REASONS = ("null_payload", "malformed", "connection_failure", "unknown_symbol", "no_fundamental")
CANDLE_REASONS = ("null_payload", "malformed", "vendor_error", "empty")


def _rows_where(df: DataFrame, keep: Column, *cols: Column) -> DataFrame:
    """Rows of ``df`` where ``keep`` holds, projected to ``cols``, without a Filter node.

    A Filter on a column derived from a parsed payload would be pushed below
    the projection with the parse substituted into it, so every payload would
    be parsed again (and before the scan is spread over the cores). Emitting a
    one-element array only where ``keep`` holds and exploding it keeps the
    decision inside the projection, next to the single parse.
    """
    row = F.struct(*cols)
    return df.select(F.inline(F.when(keep, F.array(row))))


def _is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object (NaN tokens allowed)."""
    return F.from_json(text, _ANY_OBJECT).isNotNull()


def classify_fundamentals(payloads: DataFrame) -> DataFrame:
    """Every fundamentals response with its reason (NULL when valid) and fields.

    A response is valid when the payload is a JSON object with a member named
    exactly as the requested symbol whose value holds an object 'fundamental'.
    Output: fetch_id, symbol (canonical), fetched_at, landed_at, reason,
    market_cap, book_value_per_share, shares_outstanding.
    """
    top = F.from_json(F.col("payload"), _ANY_OBJECT)
    df = payloads.select(
        "fetch_id", "symbol", "fetched_at", "landed_at", "payload", top.alias("_top")
    )
    has_member = F.map_contains_key(F.col("_top"), F.col("symbol"))
    member = F.from_json(F.col("_top")[F.col("symbol")], FUNDAMENTAL_MEMBER_TYPE)
    df = df.withColumn("_fund", F.when(has_member, member.getField("fundamental")))
    reason = (
        F.when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(F.col("_top").isNull(), F.lit("malformed"))
        .when(~has_member & F.map_contains_key(F.col("_top"), F.lit("keys")), F.lit("connection_failure"))
        .when(~has_member, F.lit("unknown_symbol"))
        .when(F.col("_fund").isNull(), F.lit("no_fundamental"))
    )
    return df.select(
        "fetch_id",
        canonical_symbol("symbol").alias("symbol"),
        "fetched_at",
        "landed_at",
        reason.alias("reason"),
        nan_to_null(F.col("_fund.marketCap")).alias("market_cap"),
        nan_to_null(F.col("_fund.bookValuePerShare")).alias("book_value_per_share"),
        nan_to_null(F.col("_fund.sharesOutstanding")).alias("shares_outstanding"),
    )


def valid_fundamentals(payloads: DataFrame) -> DataFrame:
    """Typed rows of valid fundamentals responses, repeated deliveries not collapsed."""
    c = classify_fundamentals(payloads)
    cols = ["fetch_id", "symbol", "fetched_at", "market_cap", "book_value_per_share", "shares_outstanding"]
    return _rows_where(c, F.col("reason").isNull(), *[F.col(x) for x in cols])


def parse_fundamentals(payloads: DataFrame) -> DataFrame:
    """One typed row per distinct fetch_id with a valid fundamentals response."""
    return valid_fundamentals(payloads).distinct()


def fundamental_reject_rows(payloads: DataFrame) -> DataFrame:
    """Unusable fundamentals responses with their reason, repeated deliveries not collapsed."""
    c = classify_fundamentals(payloads)
    cols = [F.col(x) for x in ("fetch_id", "symbol", "fetched_at", "reason")]
    return _rows_where(c, F.col("reason").isNotNull(), *cols)


def fundamental_rejects(payloads: DataFrame) -> DataFrame:
    """One row per distinct fetch_id whose fundamentals response is unusable, with its reason."""
    return fundamental_reject_rows(payloads).distinct()


def classify_candles(payloads: DataFrame) -> DataFrame:
    """Every price-history response with its parsed payload ``_p`` and reason (NULL when valid)."""
    parsed = F.from_json(F.col("payload"), CANDLE_PAYLOAD_TYPE)
    df = payloads.select(
        "fetch_id", "symbol", "fetched_at", "landed_at", "payload", parsed.alias("_p")
    )
    candles = F.col("_p.candles")
    reason = (
        F.when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(candles.isNull() & ~_is_json_object(F.col("payload")), F.lit("malformed"))
        .when(candles.isNull(), F.lit("vendor_error"))
        .when(F.coalesce(F.col("_p.empty"), F.lit(False)) | (F.size(candles) == 0), F.lit("empty"))
    )
    return df.withColumn("reason", reason)


def candle_reject_rows(payloads: DataFrame) -> DataFrame:
    """Price-history responses without usable candles, repeated deliveries not collapsed."""
    c = classify_candles(payloads)
    cols = [F.col("fetch_id"), canonical_symbol("symbol").alias("symbol"), F.col("fetched_at"), F.col("reason")]
    return _rows_where(c, F.col("reason").isNotNull(), *cols)


def candle_rejects(payloads: DataFrame) -> DataFrame:
    """One row per distinct fetch_id whose price-history response has no usable candles."""
    return candle_reject_rows(payloads).distinct()


def _candles_by_date(candles: Column) -> Column:
    """The response's candles keyed by New York trading date, sorted by (date, array position)."""
    keyed = F.transform(
        candles,
        lambda c, i: F.struct(
            epoch_ms_to_date(c.getField("datetime")).alias("date"),
            i.alias("pos"),
            c.getField("open").alias("open"),
            c.getField("high").alias("high"),
            c.getField("low").alias("low"),
            c.getField("close").alias("close"),
            c.getField("volume").alias("volume"),
        ),
    )
    return F.array_sort(F.filter(keyed, lambda x: x.getField("date").isNotNull()))


def _last_of_each_date(sorted_col: str) -> Column:
    """Keep the last candle of each date from a column sorted by (date, position).

    The sorted array is a projected column, so the look-ahead at the next
    element is a plain array access and the whole step is linear in the
    response's length.
    """
    arr = F.col(sorted_col)
    return F.filter(arr, lambda x, i: ~F.get(arr, i + 1).getField("date").eqNullSafe(x.getField("date")))


def candle_rows(payloads: DataFrame) -> DataFrame:
    """One row per valid response and trading date, repeated deliveries not yet collapsed.

    Within a response a date given twice keeps the later candle, decided
    inside the row without a shuffle. Columns: fetch_id, symbol (canonical),
    fetched_at, landed_at, date, open, high, low, close, volume. Repeated
    deliveries of a fetch_id give identical rows, which merges by latest
    response are insensitive to.
    """
    df = classify_candles(payloads)
    valid = F.col("reason").isNull()
    df = df.select(
        "fetch_id",
        canonical_symbol("symbol").alias("symbol"),
        "fetched_at",
        "landed_at",
        F.when(valid, _candles_by_date(F.col("_p.candles"))).alias("_sorted"),
    )
    df = df.select(
        "fetch_id", "symbol", "fetched_at", "landed_at", F.inline(_last_of_each_date("_sorted"))
    )
    return df.select(
        "fetch_id", "symbol", "fetched_at", "landed_at", "date",
        nan_to_null("open").alias("open"),
        nan_to_null("high").alias("high"),
        nan_to_null("low").alias("low"),
        nan_to_null("close").alias("close"),
        "volume",
    )


def parse_candles(payloads: DataFrame) -> DataFrame:
    """One typed row per distinct fetch_id and trading date of its valid response."""
    return candle_rows(payloads).drop("landed_at").distinct()


def fundamental_outcomes(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One parse of the feed for both results: each symbol's latest valid response, and all unusable ones.

    The stored result has one row per symbol for valid responses and one per fetch_id
    for the others, merged in one aggregate. Returns rows as ``parse_fundamentals``
    and as ``fundamental_rejects``.
    """
    fields = ["market_cap", "book_value_per_share", "shares_outstanding"]
    best = F.max_by(F.struct("fetch_id", "fetched_at", "reason", *fields), F.struct("fetched_at", "fetch_id"))
    return _split(classify_fundamentals(payloads), ["symbol"], best, ["fetch_id", "symbol", "fetched_at", *fields])


def candle_outcomes(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One parse of the feed for both results: the latest known close per symbol and date, and all unusable responses.

    Returns symbol, date, close, fetch_id and fetched_at, and rows as ``candle_rejects``.
    """
    df = classify_candles(payloads)
    df = df.select(
        "fetch_id", canonical_symbol("symbol").alias("symbol"), "fetched_at", "reason",
        F.when(F.col("reason").isNull(), _candles_by_date(F.col("_p.candles"))).alias("_sorted"),
    )
    known = F.filter(_last_of_each_date("_sorted"), lambda c: nan_to_null(c["close"]).isNotNull())
    closes = F.transform(known, lambda c: F.struct(c["date"].alias("date"), c["close"].alias("close")))
    nothing = F.array(F.struct(F.lit(None).cast("date").alias("date"), F.lit(None).cast("double").alias("close")))
    rows = df.select("fetch_id", "symbol", "fetched_at", "reason", F.inline(F.when(F.col("reason").isNull(), closes).otherwise(nothing)))
    best = F.max_by(F.struct("close", "fetch_id", "fetched_at", "reason"), F.struct("fetched_at", "fetch_id"))
    return _split(rows, ["symbol", "date"], best, ["symbol", "date", "close", "fetch_id", "fetched_at"])


def _split(rows: DataFrame, keys: list[str], best: Column, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Merge valid rows by key and rejected ones by response, store both as one table and return its two halves."""
    rejected = F.when(F.col("reason").isNotNull(), F.col("fetch_id")).alias("_rejected")
    merged = materialize(rows.groupBy(*keys, rejected).agg(best.alias("_best")).select(*keys, "_rejected", "_best.*"))
    rejects = merged.where("_rejected IS NOT NULL").select("fetch_id", "symbol", "fetched_at", "reason")
    return merged.where("_rejected IS NULL").select(*columns), rejects
