"""A uniform shuffle of a corpus into shards of exact, equal size.

How many documents each stored partition sends to each shard is drawn first, from
the multivariate hypergeometric law that a uniform shuffle of all documents would
follow. Each partition then permutes its documents and deals them out by these
counts, and each shard permutes what it received. Shard sizes are exact, and no
step needs all documents in one place.

Defined results: a null text counts as empty; shard sizes differ by one document
at most; repeated rows are documents of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.llm.mixing import key_slice, random_key
from factorlake.session import materialize

TEAM = 1000  # partitions whose shares are drawn together


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """Good items among ``drawn`` ones, by inversion around the mode; for populations of any size."""
    low, high = max(0, drawn - bad), min(good, drawn)
    total = good + bad
    if low == high:
        return low
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (total + 2)))
    reach = 40 + int(12 * (drawn * (good / total) * (bad / total)) ** 0.5)
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    step = np.log(good - k[:-1]) + np.log(drawn - k[:-1]) - np.log(k[1:]) - np.log(bad - drawn + k[1:])
    logs = np.concatenate([[0.0], step.cumsum()])
    mass = np.exp(logs - logs.max()).cumsum()
    return int(k[np.searchsorted(mass, rng.random() * mass[-1], side="right")])


def communication_matrix(rows: list[int], room: list[int], seed: int | list[int]) -> list[list[int]]:
    """How many rows each partition sends to each shard, of which each takes as many as it has room for."""
    rng = np.random.default_rng(seed)
    matrix = []
    for n in rows:
        sent, left = [], sum(room)
        for free in room:
            left -= free
            sent.append(hypergeometric(rng, free, left, n - sum(sent)))
        room = [free - x for free, x in zip(room, sent)]
        matrix.append(sent)
    return matrix


def shard_bounds(counts: DataFrame, shards: int, seed: int) -> DataFrame:
    """Per partition (home): after how many of its permuted rows each shard's share ends (bounds).

    ``counts`` has home and n. The driver draws what groups of partitions send to each
    shard, and a task for each group divides that among the group's partitions, which
    follows the same law as drawing for all partitions at once.
    """
    grouped = counts.withColumn("team", F.floor(F.col("home") / TEAM))
    teams = sorted(map(tuple, grouped.groupBy("team").agg(F.sum("n")).collect()))
    total = sum(n for _, n in teams)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    sent = communication_matrix([n for _, n in teams], room, seed)
    rooms = counts.sparkSession.createDataFrame([(team, row) for (team, _), row in zip(teams, sent)], "team long, room array<long>")

    def divide(homes: pd.DataFrame) -> pd.DataFrame:
        homes = homes.sort_values("home")
        matrix = communication_matrix(homes["n"].tolist(), homes["room"].iat[0].tolist(), [seed, int(homes["team"].iat[0])])
        return pd.DataFrame({"home": homes["home"], "bounds": [np.cumsum(row) for row in matrix]})

    return grouped.join(rooms, "team").groupBy("team").applyInPandas(divide, "home int, bounds array<long>")


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 29) -> DataFrame:
    """Every document's shard and its slot there, with its size in bytes plus one.

    Only one row count for each thousand stored partitions reaches the driver.
    """
    identity = [F.col("doc_id"), F.col("size"), F.col("text_crc32")]
    text = F.coalesce(F.col("text"), F.lit(""))
    thin = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    thin = materialize(thin.withColumn("home", F.spark_partition_id()))

    counts = materialize(thin.groupBy("home").agg(F.count("*").alias("n")))
    rows = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    bounds = materialize(shard_bounds(counts, shards, seed))

    permuted = Window.partitionBy("home").orderBy(random_key(*identity, seed=seed), *identity)
    dealt = thin.withColumn("place", F.row_number().over(permuted)).join(bounds, "home")
    dealt = dealt.select(*identity, F.size(F.filter("bounds", lambda b: b < F.col("place"))).alias("shard"))
    received = dealt.withColumn("key", random_key(*identity, seed=seed + 1)).withColumn("slice", key_slice(F.col("key"), rows))
    received = materialize(received)

    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = received.groupBy("shard", "slice").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = Window.partitionBy("shard", "slice").orderBy("key", *identity)
    return received.join(slices, ["shard", "slice"]).select(
        *identity,
        F.lit("rows").alias("law"),
        "shard",
        (F.col("before") + F.row_number().over(within) - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
