"""Mixing the sources of a corpus to target weights.

Every document gets a hash-random key. Within its source, documents are taken in
key order until the source's budget of words is used up; a budget above the
source's size takes all of it once or more and then starts over. The place where
a budget ends is found with distributed prefix sums: words are summed over slices
of the key range, and only the slice in which the budget ends is ordered.

Defined results: a null text has no words; a null source is a source of its own,
the last; rows that are repeated whole share a key and are cut alike; an empty
table gives an empty mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorlake.llm.words import WORD_PATTERN
from factorlake.session import materialize

KEY_BITS = 62
WEIGHTS = (5.0, 2.0, 1.0)


def random_key(*columns: Column, seed: int) -> Column:
    """A hash-random long from 0 to 2**62 - 1 for each distinct row."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - KEY_BITS)


def key_slice(key: Column, rows: int) -> Column:
    """The slice of the key range that a key lies in.

    There are about as many slices as a slice has rows, so that neither the rows
    of a slice nor the list of slices outgrows a task.
    """
    return F.floor(key / F.lit(2.0**KEY_BITS) * math.ceil(math.sqrt(max(rows, 1)))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, repeats: float = 2.0) -> DataFrame:
    """Each source's target: ``share`` of all words, split by weight, none above ``repeats`` times its size.

    ``sizes`` has one row per source (mix_source, source_size). Sources get the
    weights in turn, in code-point order. What a full source can't take goes to
    the others by weight; the common level of the others is the highest that any
    number of full sources leaves.
    """
    turn = F.row_number().over(Window.orderBy(F.col("mix_source").asc_nulls_last())) - 1
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("mix_source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
        .withColumn("most", repeats * F.col("source_size").cast("double"))
        .withColumn("level", (share * F.sum("source_size").over(everything) - full) / open_weight)
        .withColumn("target", F.least(F.col("most"), F.max("level").over(everything) * F.col("weight")))
        .select("mix_source", "source_size", "target")
    )


def mixing_plan(sized: DataFrame, **targets) -> DataFrame:
    """Per source: its size, target, full passes, and the key and words at which the last pass ends.

    ``sized`` is a stored table of mix_source, mix_key and size.
    """
    rows = sized.count()
    sliced = sized.withColumn("slice", key_slice(F.col("mix_key"), rows))
    sums = materialize(sliced.groupBy("mix_source", "slice").agg(F.sum("size").alias("words")))
    plan = (
        source_targets(sums.groupBy("mix_source").agg(F.sum("words").alias("source_size")), **targets)
        .withColumn("passes", F.coalesce(F.floor(F.try_divide(F.round("target"), F.col("source_size"))), F.lit(0)).cast("long"))
        .withColumn("rest", F.round("target").cast("long") - F.col("passes") * F.col("source_size"))
    )
    plan = materialize(plan)
    so_far = Window.partitionBy("mix_source").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("words").over(so_far.orderBy("slice")), F.lit(0))
    last_slices = (
        sums.withColumn("before", before)
        .join(plan.select(F.col("mix_source").alias("s"), "rest"), F.col("mix_source").eqNullSafe(F.col("s")))
        .where("before <= rest and rest < before + words")
        .select("s", F.col("slice").alias("last_slice"), "before", "rest")
    )
    # Equal keys are one step: repeated rows are cut alike.
    steps = (
        sliced.join(last_slices, F.col("mix_source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("last_slice")))
        .groupBy("mix_source", "mix_key")
        .agg(F.sum("size").alias("words"), F.count("*").alias("copies"), F.first("before").alias("before"), F.first("rest").alias("rest"))
        .withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(so_far.orderBy("mix_key")), F.lit(0)))
        .where("before <= rest and rest < before + words")
        .select(F.col("mix_source").alias("s"), F.col("mix_key").alias("last_key"), F.floor((F.col("rest") - F.col("before")) / F.col("copies")).alias("last_words"))
    )
    # Stored, so that Spark knows how small it is and needn't shuffle documents to their source's row.
    return materialize(plan.join(steps, F.col("mix_source").eqNullSafe(F.col("s")), "left").drop("s"))


def with_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``docs`` beside their source's row of the plan; the plan has a row per source, so Spark may broadcast it by its size."""
    side = plan.withColumnRenamed("mix_source", "plan_source")
    return docs.join(side, F.col("mix_source").eqNullSafe(F.col("plan_source"))).drop("plan_source")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _sized(docs: DataFrame, seed: int, *more: Column) -> DataFrame:
    return docs.select(
        *more,
        F.col("source").alias("mix_source"),
        random_key(F.col("doc_id"), F.col("text"), seed=seed).alias("mix_key"),
        word_count(F.col("text")).alias("size"),
    )


def mix_sizes(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """How many words the mix takes of every document, and its source's size and target."""
    sized = materialize(_sized(docs, seed, F.col("doc_id")))
    in_last = F.when(F.col("mix_key") < F.col("last_key"), F.col("size")).when(F.col("mix_key") == F.col("last_key"), F.col("last_words")).otherwise(0)
    return with_plan(sized, mixing_plan(sized, **targets)).select(
        "doc_id",
        F.col("mix_source").alias("source"),
        "size",
        "source_size",
        "target",
        (F.col("passes") * F.col("size") + F.coalesce(in_last, F.lit(0))).cast("long").alias("taken"),
    )


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its n-th word."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])", (words + 1).cast("int"))
    return F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")


def mix_documents(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """The mixed corpus: documents repeated or left out as the targets ask.

    The document at which a source's budget ends is cut after its last word
    within the budget, so that the budget is met exactly.
    """
    plan = mixing_plan(materialize(_sized(docs, seed)), **targets)
    keyed = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
        F.col("source").alias("mix_source"),
        random_key(F.col("doc_id"), F.col("text"), seed=seed).alias("mix_key"),
    )
    whole = F.col("passes") + F.coalesce((F.col("mix_key") < F.col("last_key")).cast("long"), F.lit(0))
    cut = F.when((F.col("mix_key") == F.col("last_key")) & (F.col("last_words") > 0), F.array(F.col("last_words"))).otherwise(F.array().cast("array<long>"))
    copies = F.concat(F.array_repeat(F.lit(-1).cast("long"), whole.cast("int")), cut)
    rows = with_plan(keyed, plan).select("doc", F.explode(copies).alias("words"))
    text = F.when(F.col("words") < 0, F.col("doc.text")).otherwise(first_words(F.col("doc.text"), F.col("words")))
    return rows.select(*[(text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])
