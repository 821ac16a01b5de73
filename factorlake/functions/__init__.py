"""Column-level functions shared by the operators."""

from factorlake.functions.columns import (
    SQL_KEYWORD_SYMBOLS,
    canonical_symbol,
    daily_rate,
    date_to_epoch_ms,
    epoch_ms_to_date,
    escape_keyword,
    hour_start_utc,
    nan_to_null,
    normalize_sector,
    round_half_even,
    unescape_keyword,
    utc_date,
)

__all__ = [
    "SQL_KEYWORD_SYMBOLS",
    "canonical_symbol",
    "daily_rate",
    "date_to_epoch_ms",
    "epoch_ms_to_date",
    "escape_keyword",
    "hour_start_utc",
    "nan_to_null",
    "normalize_sector",
    "round_half_even",
    "unescape_keyword",
    "utc_date",
]
