"""Finding stretches of text that repeat with a fixed period, and collapsing them.

A run is a stretch of consecutive words in which words one period apart are the
same, which is at least four periods (and six words) long and which no neighbouring
word extends. The search is a sparse program over diagonals, one for each lag: a word
whose earlier occurrence lies some lag back lengthens that lag's match, and a match
that ends with sufficient length is a run.

Single words recur so often that their earlier occurrences would be quadratic in
number. So each word is looked up together with the words after it, in windows that
grow threefold with the lags searched. A window at least as long as the lag has its
nearest earlier occurrence exactly one period back while a run lasts, so one cell for
each word is enough, and only words whose window occurs twice are looked at again with
longer windows. The work is n log n for any text, also for one word repeated throughout.

Defined results: words are cut at ASCII white space and compared exactly; a null or
empty text has no runs; repeated rows are documents of their own; extra columns are
ignored by ``find_runs`` and kept by ``collapse_documents``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.llm.words import blocks, limit_batches, numbered, scrambled

LEAST_PERIODS, LEAST_WORDS = 4, 6
FOUND = "starts array<long>, lengths array<long>, periods array<long>, collapsed string"


def _joined(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """A hash of three neighbouring windows; their order counts."""
    return scrambled(scrambled(a, 1) + scrambled(b, 2) * np.uint64(3) + scrambled(c, 3) * np.uint64(5))


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """Places whose hash occurs at least twice, in order; a few others may be among them."""
    bits = np.uint64(len(hashes).bit_length())
    ordered = np.sort((hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64))
    same = (ordered[1:] ^ ordered[:-1]) >> bits == 0
    both = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    return np.sort((ordered[both] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64))


def word_runs(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all runs in texts of numbered words that lie one after the other.

    Starts count from the first text's first word. Runs are ordered by start, then period.
    """
    found = [np.zeros((3, 0), np.int64)]
    below, window, longest = 0, 3, int(lengths.max(initial=0))  # lags over ``below`` and up to ``window`` are searched
    if longest >= LEAST_WORDS:
        owner = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
        hashes = scrambled(ids.astype(np.uint64) | owner << np.uint64(32))  # texts share no hash
        hashes = _joined(hashes[:-2], hashes[1:-1], hashes[2:])
        places = _repeated(hashes)
    while below < longest // LEAST_PERIODS and len(places):
        # The cell of each place: the lag to the nearest earlier occurrence of its window.
        order = places[np.argsort(hashes[places], kind="stable")]
        again = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
        at, lag = order[again + 1], order[again + 1] - order[again]
        near = (lag > below) & (lag <= window)
        at, lag = at[near], lag[near]
        order = np.argsort(at)
        at, lag = at[order], lag[order]
        # Neighbouring cells of one diagonal lengthen its match; where it breaks, it ends.
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(lag) != 0))
        first, last = np.concatenate([[0], breaks + 1])[: len(at)], np.concatenate([breaks, [len(at) - 1]])[: len(at)]
        start, period = at[first] - lag[first], lag[first]
        length = at[last] + window - start
        enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([start, length, period])[:, enough])
        # A window three times as long can occur twice only where its three parts do.
        known = np.zeros(len(hashes), bool)
        known[places] = True
        places = places[places + 2 * window < len(hashes)]
        places = places[known[places + window] & known[places + 2 * window]]
        hashes[places] = _joined(hashes[places], hashes[places + window], hashes[places + 2 * window])
        below, window = window, 3 * window
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _search_block(block: list[bytes]) -> list[tuple]:
    """Per text: starts, lengths and periods of its runs, and its words without repetitions."""
    split = [text.split() for text in block]
    ids, lengths, _ = numbered(split)
    start, length, period = word_runs(ids, lengths)
    first_words = lengths.cumsum() - lengths
    owner = np.searchsorted(first_words, start, side="right") - 1
    depth = np.zeros(len(ids) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    kept = depth.cumsum() == 0
    places = np.searchsorted(owner, np.arange(len(block) + 1))
    out = []
    for i, words in enumerate(split):
        low, high = places[i], places[i + 1]
        if low < high:
            at = first_words[i]
            words = [words[k] for k in np.flatnonzero(kept[at : at + lengths[i]])]
            out.append((start[low:high] - at, length[low:high], period[low:high], b" ".join(words).decode()))
        else:
            out.append(((), (), (), b" ".join(words).decode()))
    return out


def _search():
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = [row for block in blocks(texts) for row in _search_block(block)]
        return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])

    return F.pandas_udf(search, FOUND)


def find_runs(docs: DataFrame) -> DataFrame:
    """Per document: its runs and its text without repetitions.

    Returns doc_id, runs (start and length in words, and period; ordered by start, then
    period) and collapsed (the words joined by single spaces; of each run only the first
    period stays).
    """
    limit_batches(docs.sparkSession)
    found = docs.select("doc_id", _search()("text").alias("found"))
    runs = F.arrays_zip(F.col("found.starts").alias("start"), F.col("found.lengths").alias("length"), F.col("found.periods").alias("period"))
    return found.select("doc_id", runs.cast("array<struct<start:long,length:long,period:long>>").alias("runs"), F.col("found.collapsed").alias("collapsed"))


def collapse_documents(docs: DataFrame) -> DataFrame:
    """The documents with every run cut to its first period; texts without a run stay as they are."""
    limit_batches(docs.sparkSession)
    found = _search()(docs["text"])
    text = F.when(F.size(found["starts"]) > 0, found["collapsed"]).otherwise(docs["text"])
    return docs.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def most_repeated(runs: Column) -> Column:
    """The run with most periods, compared exactly; of equal ones the first."""

    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), better)


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Per document: the number of its runs, the most repeated one, and digests of all runs and of the collapsed text.

    Returns doc_id, n_runs, start, length, period, exponent_milli (periods in the run,
    in thousandths), runs_sha256 (of a line ``start,length,period`` for each run) and
    collapsed_sha256.
    """
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = find_runs(docs).withColumn("best", most_repeated(F.col("runs")))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
