"""Handing a stated set of queries to every task, in blocks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUERY_BYTES = 8_000_000


def query_blocks(queries: DataFrame, key: str, most_bytes: int = QUERY_BYTES) -> Iterator[list[tuple]]:
    """The distinct (key, text) rows with a text, in lists of about ``most_bytes`` of text; one empty list if there are none.

    Tasks hold one list at a time, so a larger set means more passes, not more memory.
    """
    rows = queries.where(F.col("text").isNotNull()).select(key, "text").distinct()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / most_bytes))
    for block in range(blocks):
        chosen = rows.where(F.pmod(F.xxhash64(key, "text"), F.lit(blocks)) == block)
        yield sorted(map(tuple, chosen.collect()), key=lambda row: (str(row[0]), row[1]))
