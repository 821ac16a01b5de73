"""Finding and cutting out passages of test sets in training documents.

Every window of ten words of a test item is a phrase, and a document word inside any
occurrence of a phrase is contaminated. The documents of a task are indexed in shards of
bounded size: phrases are searched back to front through a wavelet tree of the words
before each sorted suffix, occurrences are located through sampled places, and the
spans of all occurrences are merged. A word that no test item has can't lie in an
occurrence, so each shard's index holds only the stretches of a text between such
words that are long enough for a phrase. Documents are read once and never shuffled.

Defined results: words are runs of digits, letters and non-ASCII characters, A-Z in lower
case. An item of fewer words than a window, but not none, is one phrase. Null and empty
texts have no words; null test texts are ignored, repeated items count once. Repeated
documents are judged one by one. Extra columns are ignored by ``find_test_passages``
and kept by ``cut_test_passages``.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.fm_index import PhraseIndex
from factorlake.llm.query_sets import QUERY_BYTES, query_blocks
from factorlake.llm.words import blocks, limit_batches, plain_words

WINDOW_WORDS = 10
SHARD_BYTES = 8_000_000
FOUND = "n_words long, starts array<int>, ends array<int>, items array<string>"
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class Phrases:
    """The windows of some test items (id, text) as numbers, and the items of each."""

    def __init__(self, items: list[tuple], window: int):
        self.numbers: dict[bytes, int] = {}
        self.names = [str(name) for name, _ in items]
        windows: dict[tuple, list[int]] = {}
        for item, (_, text) in enumerate(items):
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_words(text.encode())]
            for start in range(max(len(words) - window, 0) + 1 if words else 0):
                owners = windows.setdefault(tuple(words[start : start + window]), [])
                if owners[-1:] != [item]:
                    owners.append(item)
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.words = np.zeros((len(windows), window), np.int64)
        for row, phrase in zip(self.words, windows):
            row[window - len(phrase) :] = phrase
        self.item_ends = np.array([len(owners) for owners in windows.values()], np.int64).cumsum()
        self.items = np.array([item for owners in windows.values() for item in owners], np.int64)
        self.shortest = int(self.lengths.min(initial=window))


def _expanded(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each low up to its high, and which range each is of."""
    sizes = high - low
    which = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(which)) - np.repeat(sizes.cumsum() - sizes, sizes) + low[which], which


def search_shard(split: list[list[bytes]], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts split into words that lie one after the other: which words are hit, and the pairs of text and item found."""
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    numbers = phrases.numbers
    words = np.fromiter((numbers.get(w, 0) for text in split for w in text), np.int64, int(lengths.sum()))
    owner = np.repeat(np.arange(len(split)), lengths)
    # Stretches of one text without a foreign word.
    known = words > 0
    begins = known & np.concatenate([[True], ~known[:-1] | (owner[1:] != owner[:-1])])[: len(words)]
    ends = known & np.concatenate([~known[1:] | (owner[1:] != owner[:-1]), [True]])[: len(words)]
    first, after = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    long_enough = after - first >= phrases.shortest
    first, after = first[long_enough], after[long_enough]
    hits = np.zeros(len(words) + 1, np.int64)
    pairs = np.zeros((2, 0), np.int64)
    if len(first) and len(phrases.words):
        places, _ = _expanded(first, after + 1)  # with one more place for the separator
        separators = (after - first + 1).cumsum() - 1
        symbols = words[np.minimum(places, len(words) - 1)]
        symbols[separators] = 0
        index = PhraseIndex(symbols, len(numbers))
        which, low, high = index.search(phrases.words)
        rows, of = _expanded(low, high)
        found, phrase = places[index.locate(rows)], which[of]
        np.add.at(hits, found, 1)
        np.add.at(hits, found + phrases.lengths[phrase], -1)
        pairs = np.unique(np.stack([owner[found], phrase]), axis=1)
        item, of = _expanded(phrases.item_ends[pairs[1]] - np.diff(phrases.item_ends, prepend=0)[pairs[1]], phrases.item_ends[pairs[1]])
        pairs = np.unique(np.stack([pairs[0][of], phrases.items[item]]), axis=1)
    return hits[:-1].cumsum() > 0, pairs[0], pairs[1]


def _search(phrases: Phrases):
    """Per text: its number of words, the merged spans of words that are hit, here or before, and the items found."""

    def search(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for block in blocks(texts, SHARD_BYTES):
            split = [plain_words(text) for text in block]
            hit, owner, item = search_shard(split, phrases)
            cuts = np.searchsorted(owner, np.arange(len(split) + 1))
            at = 0
            for i, words in enumerate(split):
                mine = hit[at : at + len(words)]
                at += len(words)
                for start, end in zip(starts.iat[len(rows)], ends.iat[len(rows)]):
                    mine[start:end] = True
                edges = np.flatnonzero(np.diff(mine, prepend=False, append=False)) if mine.any() else np.zeros(0, np.int64)
                rows.append((len(words), edges[::2], edges[1::2], [phrases.names[k] for k in item[cuts[i] : cuts[i + 1]]]))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return F.pandas_udf(search, FOUND)


def _with_passages(docs: DataFrame, tests: DataFrame, key: str, window: int, most_bytes: int) -> DataFrame:
    """doc (the whole document) and found (see FOUND)."""
    limit_batches(docs.sparkSession)
    nothing = F.array().cast("array<int>")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    found = {"starts": nothing, "ends": nothing, "items": F.array().cast("array<string>")}
    for block in query_blocks(tests, key, most_bytes):  # a large set of tests takes several searches, each adding its spans
        rows = rows.select("doc", found["items"].alias("items"), _search(Phrases(block, window))("doc.text", found["starts"], found["ends"]).alias("found"))
        found = {"starts": F.col("found.starts"), "ends": F.col("found.ends"), "items": F.concat("items", "found.items")}
    items = F.array_sort(F.array_distinct(found["items"]))
    return rows.select("doc", F.col("found.n_words").alias("n_words"), found["starts"].alias("starts"), found["ends"].alias("ends"), items.alias("items"))


def find_test_passages(docs: DataFrame, tests: DataFrame, key: str = "item_id", window: int = WINDOW_WORDS, most_bytes: int = QUERY_BYTES) -> DataFrame:
    """Per document: the passages that it shares with test items.

    ``tests`` has an id column (``key``) and text. Returns doc_id, n_words, spans (from
    start up to before end, in words, merged) and items (ids as strings, in their order).
    """
    spans = F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"))
    return _with_passages(docs, tests, key, window, most_bytes).select("doc.doc_id", "n_words", spans.alias("spans"), "items")


def _cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    out = []
    for text, first, after in zip(texts, starts, ends):
        places = [m.span() for m in PLAIN_WORD.finditer(text)]
        pieces, at = [], 0
        for start, end in zip(first, after):
            pieces.append(text[at : places[start][0]])
            at = places[end - 1][1]
        out.append("".join([*pieces, text[at:]]))
    return pd.Series(out, dtype=object)


def cut_test_passages(docs: DataFrame, tests: DataFrame, key: str = "item_id", window: int = WINDOW_WORDS, most_bytes: int = QUERY_BYTES) -> DataFrame:
    """The documents without the passages that they share with test items; other documents stay as they are."""
    rows = _with_passages(docs, tests, key, window, most_bytes)
    text = F.when(F.size("starts") > 0, F.pandas_udf(_cut, "string")(F.coalesce("doc.text", F.lit("")), "starts", "ends")).otherwise(F.col("doc.text"))
    return rows.select(*[(text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])


def summarize_test_passages(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """Per document: n_words, n_hit (words within shared passages), n_items, items_sha256 (of the items' ids, joined by commas) and contaminated."""
    n_hit = F.reduce("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return find_test_passages(docs, tests).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
