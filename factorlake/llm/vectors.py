"""Near duplicates among embeddings, by a neighbour graph that refines itself.

Random hyperplanes deal the vectors into small groups, in which each finds its
first neighbours. Then neighbours of a vector are compared with each other, which
again and again finds nearer ones (NN-descent). Vectors whose whole list lies above
the threshold get longer lists. An audit compares a sample with all vectors; while
it finds too few of a vector's true links, more groups and rounds follow. If these don't
suffice, whole groups are compared, coarser each time, in the end all vectors with each
other, so that the search never ends with too few links. Links above the
threshold form components, and within each component all links are counted.

Defined results: vectors that are null, zero or hold null or non-finite components
link with nothing, as do vectors of different length. Rows that repeat a vec_id
count as one vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.llm.graph import component_roots
from factorlake.llm.tiles import TILE, groups, in_tiles, sides
from factorlake.session import materialize

COSINE = 0.9
NEIGHBOURS = 8
GROUP = 512  # vectors per group of the start, on average
HUB = 256  # neighbours of a vector that are compared at once
AUDITED = 1024  # vectors per sample, about
MOST_SAMPLES = 16  # samples compared at once
LEAST_LINKED = 200  # vectors with links that an audit needs
RECALL = 0.98
MOST_ROUNDS = 6  # after these, whole groups are compared


def unit_vector(values) -> bytes | None:
    """The vector scaled to length 1, as doubles; None if it can't link."""
    if values is None:
        return None
    vector = np.array(values, dtype=np.float64)
    largest = np.abs(vector).max(initial=0.0)
    if not np.isfinite(vector).all() or not largest:
        return None
    vector /= largest  # keeps squares from overflowing
    return (vector / np.linalg.norm(vector)).tobytes()


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


def _bits(count: int) -> int:
    return max(0, math.ceil(math.log2(max(count, 1) / GROUP)))


def _coded(vectors: DataFrame, bits: int, seed: int) -> DataFrame:
    """The vectors with the side of ``bits`` random hyperplanes on which they lie, as a code."""

    def code(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = np.zeros(len(batch), np.int64)
            lengths = batch.map(len).to_numpy()
            for length in np.unique(lengths):
                planes = np.random.default_rng([seed, int(length)]).standard_normal((length // 8, bits))
                signs = _matrix(batch[lengths == length]) @ planes > 0
                out[lengths == length] = (signs << np.arange(bits)).sum(axis=1) + (int(length) << 32)
            yield pd.Series(out)

    return materialize(vectors.withColumn("code", F.pandas_udf(code, "long")("vector")))


def _hyperplane_groups(vectors: DataFrame, count: int, seed: int) -> DataFrame:
    """First lists: each vector's nearest within a random group of similar direction."""
    coded = _coded(vectors, _bits(count), seed)
    sizes = coded.groupBy("code").count()
    # Larger groups are dealt into random parts: enough to find some near neighbours.
    part = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.ceil(F.col("count") / TILE))
    dealt = coded.join(sizes, "code").select(F.xxhash64("code", part).alias("center"), "vec_id", "vector", F.lit(NEIGHBOURS).alias("room"))
    return _nearest(dealt)


def _nearest(rows: DataFrame) -> DataFrame:
    """Within each center's rows, links from every vector to its ``room`` nearest."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups(batches, ["center"]):
            group = group.drop_duplicates("vec_id")
            if len(group) < 2:
                continue
            ids, matrix = group["vec_id"].to_numpy(), _matrix(group["vector"])
            cosines = matrix @ matrix.T
            np.fill_diagonal(cosines, -2)
            room = min(int(group["room"].max()), len(ids) - 1)
            best = np.argpartition(-cosines, room - 1, axis=1)[:, :room]
            yield pd.DataFrame({"vec_id": np.repeat(ids, room), "near": ids[best].ravel(), "cosine": np.take_along_axis(cosines, best, 1).ravel()})

    rows = rows.repartition("center").sortWithinPartitions("center")
    return rows.mapInPandas(compare, "vec_id long, near long, cosine double")


def _best(links: DataFrame, lengths: int) -> DataFrame:
    """Each vector's nearest; lists that lie above the threshold as a whole may be longer."""
    by_cosine = Window.partitionBy("vec_id").orderBy(F.desc("cosine"), "near")
    ranked = links.distinct().withColumn("rank", F.row_number().over(by_cosine))
    return ranked.where((F.col("rank") <= NEIGHBOURS) | ((F.col("rank") <= lengths) & (F.col("cosine") >= COSINE))).drop("rank")


def _descend(vectors: DataFrame, links: DataFrame) -> DataFrame:
    """Compares the neighbours of every vector, in both directions, with each other."""
    around = links.select(F.col("vec_id").alias("center"), F.col("near").alias("vec_id"))
    around = around.union(links.select(F.col("near").alias("center"), "vec_id")).distinct()
    hubs = around.groupBy("center").count()
    part = F.pmod(F.xxhash64("vec_id", "center"), F.ceil(F.col("count") / HUB))
    dealt = around.join(hubs, "center").select(F.xxhash64("center", part).alias("center"), "vec_id")
    return _nearest(dealt.join(vectors, "vec_id").withColumn("room", F.lit(2)))


def _connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links every vector of a tile to the smallest one that it reaches there."""
    for tile in groups(batches, ["code", "tile"]):
        left, right = sides(tile)
        ids, matrix = tile["vec_id"].to_numpy(), _matrix(tile["vector"])
        row, column = np.nonzero(matrix[left] @ matrix[right].T >= COSINE)
        a, b = left[row], right[column]
        near, before = ids.copy(), None
        while before is None or (near != before).any():
            before = near.copy()
            np.minimum.at(near, a, before[b])
            np.minimum.at(near, b, before[a])
        yield pd.DataFrame({"a": ids, "b": near})[near != ids]


def _whole_groups(vectors: DataFrame, bits: int, seed: int) -> DataFrame:
    """Connects all linked vectors that lie on the same sides of ``bits`` hyperplanes; without any, all linked ones."""
    coded = _coded(vectors, bits, seed)
    members = coded.join(coded.groupBy("code").count(), "code")
    return materialize(in_tiles(members, "code", F.col("count"), "vec_id").mapInPandas(_connect, "a long, b long"))


def _recall(vectors: DataFrame, roots: DataFrame, count: int) -> float:
    """The share of a vector's true links that lie within its component, on average over a sample of linked vectors.

    Members of very large components are averaged apart, so that they can't hide what
    small groups lost; the lower average counts. Samples are drawn until enough other
    vectors with links are among them, or all vectors were.
    """
    sizes = roots.groupBy("root").agg((F.count("*") > max(TILE, count / 100)).alias("crowded"))
    rooted = vectors.join(roots.join(sizes, "root").withColumnRenamed("node", "vec_id"), "vec_id", "left")
    rooted = materialize(rooted.select("vec_id", "vector", F.coalesce("root", "vec_id").alias("root"), F.coalesce("crowded", F.lit(False)).alias("crowded")))
    parts = max(1, count // AUDITED)
    shares = {True: [], False: []}
    done = 0
    while done < parts and len(shares[False]) < LEAST_LINKED:
        more = min(done + 1, MOST_SAMPLES)  # the samples grow, since links may be rare
        sample = rooted.where(F.pmod(F.xxhash64("vec_id", F.lit(11)), F.lit(parts)).between(done, done + more - 1)).toPandas()
        done += more
        links = _true_links(rooted, sample).groupBy("vec_id").agg(F.sum("inside") / F.sum("links")).toPandas()
        crowded = links["vec_id"].isin(sample["vec_id"][sample["crowded"]])
        for kind in shares:
            shares[kind] += links.iloc[:, 1][crowded == kind].tolist()
    return min((float(np.mean(s)) for s in shares.values() if s), default=1.0)


def _true_links(rooted: DataFrame, sample: pd.DataFrame) -> DataFrame:
    """Parts of each sampled vector's links to all vectors, and how many of them lie within its component."""
    pieces = sample.groupby([sample["vector"].map(len), np.arange(len(sample)) // AUDITED])
    compared = [(length, part["vec_id"].to_numpy(), part["root"].to_numpy(), _matrix(part["vector"])) for (length, _), part in pieces]

    def count_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            by_length = {length: (part, _matrix(part["vector"])) for length, part in batch.groupby(batch["vector"].map(len))}
            for length, ids, roots, matrix in compared:
                if length in by_length:
                    part, others = by_length[length]
                    linked = others @ matrix.T >= COSINE
                    linked &= part["vec_id"].to_numpy()[:, None] != ids
                    inside = linked & (part["root"].to_numpy()[:, None] == roots)
                    yield pd.DataFrame({"vec_id": ids, "links": linked.sum(axis=0), "inside": inside.sum(axis=0)}).query("links > 0")

    return rooted.mapInPandas(count_links, "vec_id long, links long, inside long")


def _count_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for tile in groups(batches, ["root", "tile"]):
        left, right = sides(tile)
        ids, matrix = tile["vec_id"].to_numpy(), _matrix(tile["vector"])
        linked = matrix[left] @ matrix[right].T >= COSINE
        linked &= ids[left][:, None] != ids[right]
        yield pd.DataFrame({"vec_id": ids[left], "links": linked.sum(axis=1)})
        if left is not right:
            yield pd.DataFrame({"vec_id": ids[right], "links": linked.sum(axis=0)})


def find_near_vectors(embeddings: DataFrame) -> DataFrame:
    """Per vector: its links, its component and whether it is the one to keep."""
    unit = F.pandas_udf(lambda rows: rows.map(unit_vector), "binary")
    stored = materialize(embeddings.select("vec_id", unit("embedding").alias("vector")))
    vectors = materialize(stored.where("vec_id is not null and vector is not null").dropDuplicates(["vec_id"]))
    count = vectors.count()

    links = _hyperplane_groups(vectors, count, seed=0)
    for step in range(1, MOST_ROUNDS + 1):
        links = materialize(_best(links.union(_hyperplane_groups(vectors, count, seed=step)), NEIGHBOURS * 2**step))
        links = materialize(_best(links.union(_descend(vectors, links)), NEIGHBOURS * 2**step))
        roots = materialize(component_roots(links.where(F.col("cosine") >= COSINE).select(F.col("vec_id").alias("a"), F.col("near").alias("b"))))
        if _recall(vectors, roots, count) >= RECALL:
            break
    else:
        for bits in range(_bits(count), -1, -1):
            more = _whole_groups(vectors, bits, seed=MOST_ROUNDS + 1 + bits)
            roots = materialize(component_roots(more.union(roots.select("node", "root"))))
            if bits and _recall(vectors, roots, count) >= RECALL:
                break

    sizes = roots.groupBy("root").count()
    members = roots.join(sizes, "root").join(vectors, F.col("node") == F.col("vec_id")).select("root", "count", "vec_id", "vector")
    counted = in_tiles(members, "root", F.col("count"), "vec_id").drop("count").mapInPandas(_count_links, "vec_id long, links long")
    n_links = counted.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("root", "vec_id")
    return (
        stored.select("vec_id")
        .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .join(n_links, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
    )
