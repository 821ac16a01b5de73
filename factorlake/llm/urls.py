"""Filtering pages by lists of URL rules, without joining pages and lists.

A rule names a host and a path prefix, such as example.com/en/, and fits the host,
all its subdomains and every path below. All keys of this form that occur in the
corpus are its key universe. A cascade of Bloom filters answers exactly for this
universe whether a key is listed: the first filter holds the listed keys, the
second the unlisted keys that the first lets through, the third the listed keys
that the second lets through, and so on until none are left. Applying it takes
only column expressions; the filters travel as scalar subqueries.

Defined results: a null URL, or one without "://", has an empty host and path and
fits no rule; unlisted URLs are allowed; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.session import materialize

WORD_BITS = 64
MOST_FILTER_BITS = 2**30  # a filter is sent to every task; 128 MB hold about 50 million rules
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def _first(n: Column) -> Column:
    """1 to n; nothing if n is 0."""
    return F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def candidate_keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Every rule that could fit, longest first: the host's endings of at most ``labels`` labels by the path's first folders."""
    parts, steps = F.split(host, r"\."), F.split(path, "/")
    endings = F.transform(_first(F.least(F.size(parts), F.lit(labels))), lambda n: F.array_join(F.slice(parts, -n, n), "."))
    starts = F.transform(_first(F.least(F.size(steps) - 1, F.lit(folders))), lambda n: F.concat(F.array_join(F.slice(steps, F.lit(1), n), "/"), F.lit("/")))
    keys = F.flatten(F.transform(endings, lambda e: F.transform(starts, lambda s: F.concat(e, s))))
    return F.reverse(F.transform(F.array_sort(F.transform(keys, lambda k: F.struct(F.length(k), k.alias("key")))), lambda x: x["key"]))


@dataclass
class Filter:
    """A Bloom filter as a one-row DataFrame holding its bits in longs."""

    bits: int
    hashes: int
    seed: int
    row: DataFrame = field(repr=False)

    @staticmethod
    def positions(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(seed * 64 + h), key), F.lit(bits)) for h in range(hashes)]

    @staticmethod
    def bits_needed(count: int, false_rate: float) -> int:
        return max(1, math.ceil(count * max(1, round(-math.log2(false_rate))) / math.log(2) / WORD_BITS)) * WORD_BITS

    @classmethod
    def of(cls, keys: DataFrame, count: int, false_rate: float, seed: int) -> Filter:
        hashes = max(1, round(-math.log2(false_rate)))
        bits = cls.bits_needed(count, false_rate)
        if bits > MOST_FILTER_BITS:
            raise ValueError(f"{count} keys need a filter of {bits} bits; at most {MOST_FILTER_BITS} are sent to every task")
        spots = keys.select(F.explode(F.array(*cls.positions(F.col("key"), bits, hashes, seed))).alias("spot"))
        set_bits = spots.select(
            F.floor(F.col("spot") / WORD_BITS).alias("word"),
            F.expr(f"shiftleft(1L, cast(spot % {WORD_BITS} as int))").alias("bits"),
        )
        dense = set_bits.union(keys.sparkSession.range(bits // WORD_BITS).select("id", F.lit(0).cast("long"))).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        row = dense.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("words"))
        return cls(bits, hashes, seed, materialize(row))

    def passes(self, key: Column, words: Column) -> Column:
        hit = F.lit(True)
        for spot in self.positions(key, self.bits, self.hashes, self.seed):
            word = F.element_at(words, (F.floor(spot / WORD_BITS) + 1).cast("int"))
            hit = hit & (F.getbit(word, (spot % WORD_BITS).cast("int")) == 1)
        return hit


class Cascade:
    """Exact membership in ``listed`` for all keys of ``listed`` and ``others``, two disjoint one-column tables."""

    def __init__(self, listed: DataFrame, others: DataFrame, seed: int = 1):
        inside, outside = materialize(listed), materialize(others)
        n_inside, n_outside = inside.count(), outside.count()
        # The first filter lets about as many unlisted keys through as there are listed ones.
        false_rate = min(0.5, max(n_inside, 1) / max(n_outside, 1) / 2)
        self.filters: list[Filter] = []
        while n_inside:
            level = Filter.of(inside, n_inside, false_rate, seed + len(self.filters))
            self.filters.append(level)
            passed = materialize(outside.where(level.passes(F.col("key"), level.row.scalar())))
            inside, outside, n_inside, n_outside, false_rate = passed, inside, passed.count(), n_inside, 0.5

    def columns(self, name: str) -> dict[str, Column]:
        """The filters as columns to add before ``lists`` is used."""
        return {f"{name}{i}": f.row.scalar() for i, f in enumerate(self.filters)}

    def lists(self, name: str, key: Column) -> Column:
        """Whether a key is listed: the first filter that stops it tells, or the last one if none does."""
        verdict = F.lit(len(self.filters) % 2 == 1)
        for i, level in reversed(list(enumerate(self.filters))):
            verdict = F.when(level.passes(key, F.col(f"{name}{i}")), verdict).otherwise(F.lit(i % 2 == 1))
        return verdict


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Each page's host, path, longest fitting rule and verdict.

    ``rules`` has host, path (ending in /) and action (allow or block), each host
    and path once.
    """
    listed = materialize(rules.select(F.concat("host", "path").alias("key"), "action", F.size(F.split("host", r"\.")).alias("labels"), (F.size(F.split("path", "/")) - 1).alias("folders")))
    most = listed.agg(F.max("labels"), F.max("folders")).first()
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    keyed = parsed.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), most[0] or 0, most[1] or 0))

    universe = keyed.select(F.explode("keys").alias("key")).distinct()
    known = Cascade(listed.select("key"), universe.join(listed, "key", "left_anti"))
    blocked = Cascade(listed.where("action = 'block'").select("key"), listed.where("action <> 'block'").select("key"), seed=101)
    ruled = keyed.withColumns(known.columns("known") | blocked.columns("blocked"))
    ruled = ruled.withColumn("rule", F.get(F.filter("keys", lambda k: known.lists("known", k)), F.lit(0)))
    verdict = F.when(F.col("rule").isNotNull() & blocked.lists("blocked", F.col("rule")), "block").otherwise("allow")
    return ruled.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
