"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A run of three letters is the
product of its letters' vectors, each shifted by its place; a text is the sum of
its runs. A language's prototype is the sum of its training texts' vectors, and a
text gets the language whose prototype has the highest cosine with it.

Defined results: a null text, or one without letters, is "und" with score 0, as
is every text if nothing was learned; other scores are the cosine, at least 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.llm.words import limit_batches, scrambled
from factorlake.session import materialize

DIMENSIONS = 512
RUN = 3
UNKNOWN = "und"
CACHED_RUNS = 60_000
CODE_BITS = 21  # a Unicode code point


@lru_cache(1)
def _letters() -> np.ndarray:
    """By code point: itself if it is a letter, else 0."""
    return np.fromiter((i if chr(i).isalpha() else 0 for i in range(0x110000)), np.uint64, 0x110000)


def letter_runs(text: str) -> np.ndarray:
    """Codes of all runs of three letters; whatever lies between words counts as one blank."""
    codes = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = codes[(codes > 0) | np.concatenate([[True], codes[:-1] > 0])]
    if not codes.any():
        return np.zeros(0, np.uint64)
    out = np.zeros(len(codes) - RUN + 1, np.uint64)
    for k in range(RUN):
        out = (out << np.uint64(CODE_BITS)) | codes[k : len(codes) - RUN + 1 + k]
    return out


def run_vectors(runs: np.ndarray) -> np.ndarray:
    """The vectors of runs, from seeded letter vectors; as bits, a product is an exclusive or."""
    words = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = np.zeros((len(runs), len(words)), np.uint64)
    for k in range(RUN):
        letters = (runs >> np.uint64(CODE_BITS * k)) & np.uint64(2**CODE_BITS - 1)
        bits ^= np.roll(scrambled(letters[:, None] * np.uint64(len(words)) + words), k, axis=1)
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


class Profiler:
    """Text vectors, with the vectors of known runs kept."""

    def __init__(self):
        self.rows: dict[int, int] = {}
        self.vectors = np.zeros((CACHED_RUNS, DIMENSIONS), np.float32)

    def _known(self, runs: np.ndarray) -> np.ndarray:
        new = [r for r in runs.tolist() if r not in self.rows]
        if len(self.rows) + len(new) > CACHED_RUNS:
            self.rows.clear()
            new = runs.tolist()
            if len(new) > CACHED_RUNS:
                return run_vectors(runs)
        if new:
            start = len(self.rows)
            self.vectors[start : start + len(new)] = run_vectors(np.array(new, np.uint64))
            self.rows.update(zip(new, range(start, start + len(new))))
        return self.vectors[[self.rows[r] for r in runs.tolist()]]

    def profile(self, text: str | None) -> bytes | None:
        """The text's vector scaled to signed bytes; None if it has no letter."""
        runs, counts = np.unique(letter_runs(text or ""), return_counts=True)
        if not len(runs):
            return None
        total = sum(counts[i : i + CACHED_RUNS].astype(np.float32) @ self._known(runs[i : i + CACHED_RUNS]) for i in range(0, len(runs), CACHED_RUNS))
        return np.round(total * (127 / max(1.0, np.abs(total).max()))).astype(np.int8).tobytes()


def _profiles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    profiler = Profiler()
    for texts in batches:
        yield pd.Series([profiler.profile(t if isinstance(t, str) else None) for t in texts], dtype=object)


def profile_of(text: Column) -> Column:
    return F.pandas_udf(_profiles, "binary")(text)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _matrix(profiles: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(profiles), np.int8).reshape(len(profiles), DIMENSIONS).astype(np.float32)


def learn_prototypes(profiled: DataFrame) -> dict[str, np.ndarray]:
    """One prototype per language from rows of lang and profile.

    Tasks add up their own rows first; the driver gets one vector per language.
    """

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                yield pd.DataFrame({"lang": [lang], "total": [_unit(_matrix(rows["profile"])).sum(axis=0).astype(float).tolist()]})

    known = profiled.where("lang is not null and profile is not null").select("lang", "profile")
    sums = known.mapInPandas(partial, "lang string, total array<double>").select("lang", F.posexplode("total")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
    rows = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "x"))).alias("xs")).orderBy("lang").collect()
    return {r["lang"]: np.array([x["x"] for x in r["xs"]]) for r in rows}


def predict(profile: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct of lang and score."""
    names, matrix = np.array([*prototypes, UNKNOWN]), _unit(np.array([*prototypes.values(), np.zeros(DIMENSIONS)]))

    def nearest(profiles: pd.Series) -> pd.DataFrame:
        known = profiles.notna().to_numpy()
        best, score = np.full(len(profiles), len(names) - 1), np.zeros(len(profiles))
        if known.any() and prototypes:
            cosines = _unit(_matrix(profiles[known])) @ matrix[:-1].T
            best[known], score[known] = cosines.argmax(axis=1), cosines.max(axis=1).clip(0, 1)
        return pd.DataFrame({"lang": names[best], "score": score})

    return F.pandas_udf(nearest, "lang string, score double")(profile)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predicted languages of all documents, learned from three quarters of them."""
    limit_batches(docs.sparkSession)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    profiled = materialize(docs.select("doc_id", "lang", held_out.alias("held_out"), profile_of(F.col("text")).alias("profile")))
    prototypes = learn_prototypes(profiled.where("not held_out"))
    found = profiled.select("doc_id", "held_out", predict(F.col("profile"), prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
