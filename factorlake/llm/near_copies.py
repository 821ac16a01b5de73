"""Joining documents whose word shingles are similar, and the groups of copies they form.

The similarity of two texts is the Jaccard index of their sets of five-word
shingles. Equal texts are joined by hash first and count as one text. The others go
through chosen-path joins: texts follow sampled shingles from bucket to bucket. A
shingle is chosen by least hash, with hashes that all texts share, so that similar texts
mostly choose alike; texts that chose the same shingles so far share a bucket. Each of
several independent runs begins with two shingles. A bucket that is still large is split
again, each text following four more shingles into as many smaller buckets, so that a
similar pair stays together in one of them at any depth. In the last buckets all pairs
are compared by their whole sets. A large bucket that shingles can't break up is a group
of near copies, and is compared in tiles of bounded size.

Defined results: letter case and white space don't count. A text of one to four
words is one shingle. Null texts and texts without a word link with nothing. Extra
columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.llm.graph import component_roots
from factorlake.llm.tiles import TILE, groups, in_tiles, sides
from factorlake.llm.urls import MOST_FILTER_BITS, Filter
from factorlake.llm.words import blocks, limit_batches, numbered_words, window_hashes, word_hashes
from factorlake.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
FIRST_LEVELS = 2  # shingles that texts share at least to be compared
WAYS = 4  # shingles that a text follows out of a large bucket; a pair at the threshold misses all with a chance of 0.2**4
SLOTS = FIRST_LEVELS + WAYS
DENSE = 4_000_000  # cells of a comparison's matrix held at once


def runs_needed(recall: float) -> int:
    """Independent runs that find a pair at the threshold with probability ``recall``, also if a large bucket is split on the way."""
    return math.ceil(math.log(1 - recall) / math.log(1 - SIMILARITY**FIRST_LEVELS * (1 - (1 - SIMILARITY) ** WAYS)))


def shingle_sets(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts as 32-bit hashes, ordered by text, and their number per text."""
    ids, lengths, words = numbered_words([text.lower() for text in block])
    hashes = word_hashes(words)[ids] if len(ids) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(block)), lengths)
    windows = window_hashes(hashes, SHINGLE_WORDS)
    inside = np.flatnonzero(owner[: len(windows)] == owner[SHINGLE_WORDS - 1 :]) if len(windows) else np.zeros(0, np.int64)
    owners, shingles = [owner[inside]], [windows[inside]]
    starts = lengths.cumsum() - lengths
    for i in np.flatnonzero((lengths > 0) & (lengths < SHINGLE_WORDS)):
        owners.append(np.array([i]))
        shingles.append(window_hashes(hashes[starts[i] : starts[i] + lengths[i]], int(lengths[i])))
    keys = np.unique((np.concatenate(owners).astype(np.uint64) << np.uint64(32)) | (np.concatenate(shingles) >> np.uint64(32)))
    return (keys & np.uint64(2**32 - 1)).astype(np.uint32), np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=len(block))


def chosen_shingles(shingles: np.ndarray, sizes: np.ndarray, slots: int) -> np.ndarray:
    """Per text (row) and slot (a level of a run), the hash of the chosen shingle."""
    out = np.zeros((len(sizes), slots), np.uint32)
    starts = (sizes.cumsum() - sizes)[sizes > 0]
    factors = np.random.default_rng(5).integers(0, 2**31, (slots, 2)).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    for slot, (factor, shift) in enumerate(factors):
        if len(starts):
            mixed = (shingles ^ shift) * factor
            out[sizes > 0, slot] = np.minimum.reduceat(mixed ^ (mixed >> np.uint32(15)), starts)
    return out.view(np.int32)


def _choices(slots: int):
    """A text's chosen shingles by slot; none if it has no word."""

    def choose(texts: pd.Series) -> pd.Series:
        chosen = []
        for block in blocks(texts):
            shingles, sizes = shingle_sets(block)
            chosen += [row[: slots * (size > 0)] for row, size in zip(chosen_shingles(shingles, sizes, slots), sizes)]
        return pd.Series(chosen, dtype=object)

    return F.pandas_udf(choose, "array<int>")


def _whole_sets():
    """A text's set of shingles as bytes."""

    def collect(texts: pd.Series) -> pd.Series:
        sets = []
        for block in blocks(texts):
            shingles, sizes = shingle_sets(block)
            sets += [s.tobytes() for s in np.split(shingles, sizes.cumsum()[:-1])]
        return pd.Series(sets, dtype=object)

    return F.pandas_udf(collect, "binary")


def _membership(keys: DataFrame) -> Callable[[Column], Column]:
    """Tells of a key whether it may be among ``keys``, a one-column table; false alarms are rare.

    A Bloom filter decides, if it is small enough for every task; else every key may be.
    """
    count = keys.count()
    if Filter.bits_needed(count, 0.02) > MOST_FILTER_BITS:
        return lambda key: F.lit(True)
    bloom = Filter.of(keys.toDF("key"), count, 0.02, seed=7)
    return lambda key: bloom.passes(key, bloom.row.scalar())


def _probably_in(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Fewer rows to shuffle before a join: those whose key may be in ``keys``."""
    return rows.where(_membership(keys.select(on))(F.col(on)))


def _followed(choices: DataFrame, level: int, runs: int) -> DataFrame:
    """Each row's paths (child) beyond its bucket: one for each shingle that its text follows at this level."""
    first = (F.col("run") + level) % runs * SLOTS + FIRST_LEVELS  # each level of a run has choices of its own
    ways = [F.xxhash64("path", F.lit(way), F.get("chosen", first + way)) for way in range(WAYS)]
    return choices.select("text_id", "run", "path", "size", F.explode(F.array(*ways)).alias("child"))


def _buckets(choices: DataFrame, runs: int) -> DataFrame:
    """Texts (text_id) and the buckets (bucket) in which they meet others, with the bucket's size.

    A bucket that doesn't fit a tile is split along more shingles, if that leaves fewer
    pairs to compare. A large group of near copies stays together: its pairs are links.
    """
    rows = choices.select("text_id", "chosen", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    rows = rows.withColumn("path", F.xxhash64("run", *[F.get("chosen", F.col("run") * SLOTS + level) for level in range(FIRST_LEVELS)]))
    found, level, split = [], 0, None
    while level == 0 or split is not None:
        rows = materialize(rows.select("text_id", "run", "path"))
        # Buckets with the same texts are compared once; sums of their texts' hashes tell them.
        sums = [F.sum(F.shiftright(F.xxhash64("text_id", F.lit(k)), 20)).alias(f"sum{k}") for k in (0, 1)]
        sizes = materialize(rows.groupBy("path").agg(F.count("*").alias("size"), *sums).where("size > 1"))
        large, split = sizes.where(F.col("size") > TILE).select("path", "size"), None
        if level < runs and not large.isEmpty():
            members = materialize(_probably_in(rows, large, "path").join(large, "path"))
            members = _followed(members.join(_probably_in(choices, members.select("text_id").distinct(), "text_id"), "text_id"), level, runs)
            members = materialize(members)
            pairs = members.groupBy("path", "size", "child").count().groupBy("path", "size").agg(F.sum(F.col("count") * F.col("count")).alias("pairs"))
            split = materialize(pairs.where("pairs < 0.5 * size * size").select("path"))
            split = None if split.isEmpty() else split
        whole = sizes if split is None else sizes.join(split, "path", "left_anti")
        kept = materialize(whole.groupBy("size", "sum0", "sum1").agg(F.min("path").alias("path")).select("path", "size"))
        found.append(_probably_in(rows, kept, "path").join(kept, "path").select("text_id", F.col("path").alias("bucket"), "size"))
        if split is not None:
            rows = members.join(split, "path").select("text_id", "run", F.col("child").alias("path"))
        level += 1
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each left set shares with each right one."""
    out = np.zeros((len(left), len(right)), np.float32)
    a, b = np.concatenate(left), np.concatenate(right)
    if left is right:  # only shingles of two or more sets count
        common, times = np.unique(a, return_counts=True)
        common = common[times > 1]
    else:
        common = np.intersect1d(a, b)
    cells = []
    for sets, items in ((left, a), (right, b)):
        place = np.searchsorted(common, items).clip(max=max(len(common) - 1, 0))
        hit = common[place] == items if len(common) else np.zeros(len(items), bool)
        cells.append((np.repeat(np.arange(len(sets)), [len(s) for s in sets])[hit], place[hit]))
    width = max(1, DENSE // max(len(left), len(right)))
    for start in range(0, len(common), width):
        sides = []
        for n, (row, place) in zip((len(left), len(right)), cells):
            now = (place >= start) & (place < start + width)
            side = np.zeros((n, min(width, len(common) - start)), np.float32)
            side[row[now], place[now] - start] = 1
            sides.append(side)
        out += sides[0] @ sides[1].T
    return out


def _earlier(left: pd.Series, right: pd.Series, bucket: int) -> np.ndarray:
    """Which pairs meet in an earlier bucket too and are counted there."""
    met = np.zeros((len(left), len(right)), bool)
    sides = [[set(b[b < bucket].tolist()) for b in side] for side in (left, right)]
    for other in set().union(*sides[0]) & set().union(*sides[1]):
        met |= np.outer(*[[other in s for s in side] for side in sides])
    return met


def bucket_links(texts: pd.DataFrame, bucket: int) -> pd.DataFrame:
    """Compares the texts of one tile of a bucket: per text, its links counted here and a text it is connected with."""
    texts = texts.drop_duplicates("text_id").reset_index(drop=True)
    sets = [np.frombuffer(s, np.uint32) for s in texts["shingles"]]
    left, right = sides(texts)
    sizes = np.array([len(s) for s in sets], np.float64)
    left_sets = [sets[i] for i in left]
    shared = shared_counts(left_sets, left_sets if left is right else [sets[i] for i in right])
    if left is right:
        np.fill_diagonal(shared, sizes)
    linked = shared >= SIMILARITY * (sizes[left][:, None] + sizes[right] - shared) - 1e-6
    linked &= left[:, None] != right
    if not linked.any():
        return texts.iloc[:0][["text_id"]].assign(links=0, near=0)
    # The smallest text reached by links within the tile.
    ids = texts["text_id"].to_numpy()
    near, before = ids.copy(), None
    largest = np.iinfo(np.int64).max
    while before is None or (near != before).any():
        before = near.copy()
        np.minimum.at(near, left, np.where(linked, near[right], largest).min(axis=1))
        np.minimum.at(near, right, np.where(linked, near[left][:, None], largest).min(axis=0))
    linked &= ~_earlier(texts["buckets"].iloc[left], texts["buckets"].iloc[right], bucket)
    links = np.zeros(len(ids), np.int64)
    links[left] += linked.sum(axis=1)
    if left is not right:
        links[right] += linked.sum(axis=0)
    touched = (links > 0) | (near != ids)
    return pd.DataFrame({"text_id": ids, "links": links, "near": near})[touched]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for tile in groups(batches, ["bucket", "tile"]):
        yield bucket_links(tile, tile["bucket"].iat[0])


def text_links(choices: DataFrame, docs: DataFrame, recall: float) -> DataFrame:
    """Per distinct text and tile: links (links) and a text of the same group (near).

    ``choices`` has text_id, first_id and chosen, once for each distinct text;
    ``docs`` has text_id, doc_id and text of all documents. Whole sets are made only
    of texts that meet others.
    """
    buckets = materialize(_buckets(choices.select("text_id", "chosen"), runs_needed(recall)))
    places = buckets.groupBy("text_id").agg(F.collect_list(F.struct("bucket", "size")).alias("places"))
    places = materialize(places.join(choices.select("text_id", "first_id"), "text_id"))
    rows = (
        _probably_in(docs, places, "text_id")
        .select("text_id", "doc_id", _whole_sets()("text").alias("shingles"))
        .join(places, "text_id")
        .where(F.col("doc_id").eqNullSafe(F.col("first_id")))
        .withColumn("buckets", F.col("places.bucket"))
        .select("text_id", "shingles", "buckets", F.inline("places"))
    )
    rows = in_tiles(rows, "bucket", F.col("size"), "text_id")
    return materialize(rows.mapInPandas(_compare, "text_id long, links long, near long"))


def find_near_copies(docs: DataFrame, recall: float = 0.995) -> DataFrame:
    """Every document's group of copies.

    Returns doc_id, text_hash, class_id (the smallest doc_id of the group, itself if
    it has no copy), n_copies (documents with the same text) and n_links (other
    texts that its text is similar to).
    """
    limit_batches(docs.sparkSession)
    slots = runs_needed(recall) * SLOTS
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    sketched = materialize(hashed.select("doc_id", "text_hash", _choices(slots)("text").alias("chosen")))
    wordless = F.size("chosen") == 0
    # A text is known by its hash; its sets are taken from its first document.
    texts = materialize(sketched.where(~wordless).groupBy("text_hash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies")))
    choices = sketched.select("text_hash", "doc_id", "chosen").join(texts.select("text_hash", "first_id"), "text_hash")
    choices = materialize(choices.where(F.col("doc_id").eqNullSafe(F.col("first_id"))).select(F.col("text_hash").alias("text_id"), "first_id", "chosen"))

    links = text_links(choices, hashed.withColumnRenamed("text_hash", "text_id"), recall)
    roots = component_roots(links.select(F.col("text_id").alias("a"), F.col("near").alias("b")))
    counts = links.groupBy("text_id").agg(F.sum("links").alias("n_links"))
    grouped = (
        texts.join(roots.withColumnRenamed("node", "text_hash"), "text_hash", "left")
        .join(counts.withColumnRenamed("text_id", "text_hash"), "text_hash", "left")
        .withColumn("root", F.coalesce("root", "text_hash"))
    )
    grouped = materialize(grouped)
    classes = grouped.groupBy("root").agg(F.min("first_id").alias("class_id"))
    grouped = grouped.join(classes, "root").select("text_hash", "class_id", "n_copies", "n_links")
    known = sketched.select("doc_id", "text_hash", wordless.alias("wordless"))
    alone = F.col("wordless") | F.col("class_id").isNull()
    return known.join(grouped, "text_hash", "left").select(
        "doc_id",
        "text_hash",
        F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(alone, F.lit(1)).otherwise(F.col("n_copies")).cast("long").alias("n_copies"),
        F.when(alone, F.lit(0)).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without copies: of each group the one with the smallest doc_id stays, once."""
    found = find_near_copies(docs)
    stays = F.col("doc_id").eqNullSafe(F.col("class_id"))
    dropped = materialize(found.where(~stays).select("doc_id", "text_hash").distinct())
    repeated = materialize(found.where(stays).groupBy("doc_id", "text_hash").count().where("count > 1").drop("count"))
    gone = dropped.union(repeated)
    # Whole documents are one column here, so none of their own columns can clash.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    key = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("text_hash"))
    # Only texts that may go are shuffled; all others stay where they are.
    may_go = _membership(gone.select(F.xxhash64("doc_id", "text_hash")))(F.xxhash64("doc.doc_id", F.xxhash64("doc.text")))
    stay = rows.where(~may_go).union(rows.where(may_go).join(gone, key, "left_anti"))
    if not repeated.isEmpty():
        once = rows.join(repeated, key, "left_semi").withColumns({"id": F.col("doc.doc_id"), "text": F.col("doc.text")})
        stay = stay.union(once.dropDuplicates(["id", "text"]).select("doc"))
    return stay.select(*[F.col("doc")[c].alias(c) for c in docs.columns])
