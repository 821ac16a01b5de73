"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation, and none depends on the session or host time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tickers that are SQL keywords; legacy wide tables store them as column
# names wrapped in underscores, e.g. "all" becomes "_all_".
SQL_KEYWORD_SYMBOLS = ("all", "asc", "else", "for", "on")

NEW_YORK = "America/New_York"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def canonical_symbol(c) -> Column:
    """Trim white space, lower-case and write class shares with a dot: ' BRK/B' -> 'brk.b'."""
    return F.replace(F.lower(F.btrim(_col(c), F.lit(" \t\n\r\f\v"))), F.lit("/"), F.lit("."))


def normalize_sector(c) -> Column:
    """Each space and each hyphen becomes '_': 'Non-Energy Minerals' -> 'Non_Energy_Minerals'."""
    return F.regexp_replace(_col(c), "[ -]", "_")


def escape_keyword(c) -> Column:
    """Wrap SQL-keyword tickers in underscores, as legacy wide tables name them."""
    c = _col(c)
    return F.when(c.isin(*SQL_KEYWORD_SYMBOLS), F.concat(F.lit("_"), c, F.lit("_"))).otherwise(c)


def unescape_keyword(c) -> Column:
    """Inverse of ``escape_keyword``."""
    c = _col(c)
    escaped = [f"_{k}_" for k in SQL_KEYWORD_SYMBOLS]
    return F.when(c.isin(*escaped), F.regexp_extract(c, "^_(.*)_$", 1)).otherwise(c)


def nan_to_null(c) -> Column:
    """Treat NaN as missing, as the vendor's JSON NaN means 'no value'."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def epoch_ms_to_date(c, tz: str = NEW_YORK) -> Column:
    """Calendar date in ``tz`` of an epoch-milliseconds instant.

    The instant is built as a zone-less UTC wall clock and converted to the
    target zone, so the result never depends on the session time zone.
    """
    utc_wall = F.timestamp_add("MILLISECOND", _col(c), _epoch_ntz())
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall))


def date_to_epoch_ms(c, tz: str = NEW_YORK) -> Column:
    """Epoch milliseconds of midnight in ``tz`` on a date (2021-10-19 -> 1634616000000)."""
    c = _col(c)
    ts = F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.lit(0), F.lit(0), F.lit(0), F.lit(tz))
    return F.unix_millis(ts)


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))


def hour_start_utc(c) -> Column:
    """Start of the UTC hour containing a timestamp."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def daily_rate(c, days: int = 360, percent: bool = False) -> Column:
    """Daily return compounding to an annual rate: (1 + x) ** (1 / days) - 1.

    With ``percent`` the rate is a percent figure and is divided by 100 first.
    """
    x = _col(c) / F.lit(100.0) if percent else _col(c)
    return F.pow(F.lit(1.0) + x, F.lit(1.0 / days)) - F.lit(1.0)


def round_half_even(c, places: int = 2) -> Column:
    """Round to ``places`` decimals the way NumPy does: rint(x * 10**p) / 10**p."""
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)
