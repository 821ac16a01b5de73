"""Ranked lexical search: the best documents for each of a set of query texts.

A document's score for a query sums an impact for each query term that it holds; an
impact grows with the term's rarity and its share of the document. Documents stay
where they are: a first pass keeps, of every document, the query terms it holds, and
counts the documents of each term; a second pass searches the documents of each
partition and hands on its best ones, from which the best of all are chosen.

A partition's postings are indexed in segments of bounded size, one list for each term
with the highest impacts first. The lists of a query are read in step, from the top,
without ever looking up a document ("no random access"). What has been read gives each
document a lower bound of its score; the last impact read of each list that hasn't
shown the document yet gives the upper bound. Documents whose upper bound falls below
the k-th best lower bound, in this segment or an earlier one, are out. Reading ends when
the bounds of all others have met, so members, order, ties and scores are exact.

Defined results: terms are runs of digits, letters and non-ASCII characters, A-Z in lower
case; terms that a query repeats count each time. Null texts and texts without a term
match nothing and aren't counted. Equal scores are ordered by doc_id. Repeated documents
rank one by one; a repeated query counts once, and a query id with several texts gets a
ranking for each. Documents without an id count, but aren't ranked. Extra columns are
ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorlake.llm.query_sets import QUERY_BYTES, query_blocks
from factorlake.llm.words import blocks, limit_batches, plain_words
from factorlake.session import materialize

SEGMENT_POSTINGS = 2_000_000
FIRST_READ = 64  # postings of each list in the first step; every step reads twice as many as the last
PARTS = 32  # in so many parts a query's candidates are ranked before they meet
POSTINGS = "n_terms long, terms array<int>, times array<int>"


def _count_terms(numbers: dict[bytes, int]):
    """Per text: its number of terms, and the query terms it holds with how often it does."""

    def count(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for block in blocks(texts):
            split = [plain_words(text) for text in block]
            lengths = np.fromiter(map(len, split), np.int64, len(split))
            ids = np.fromiter((numbers.get(w, -1) for words in split for w in words), np.int64, int(lengths.sum()))
            owner = np.repeat(np.arange(len(split)), lengths)[ids >= 0]
            keys, times = np.unique(owner << 32 | ids[ids >= 0], return_counts=True)
            cuts = np.searchsorted(keys >> 32, np.arange(1, len(split)))
            terms = (keys & (2**32 - 1)).astype(np.int32)
            rows += zip(lengths, np.split(terms, cuts), np.split(times.astype(np.int32), cuts))
        return pd.DataFrame(rows, columns=["n_terms", "terms", "times"])

    return F.pandas_udf(count, POSTINGS)


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def term_shares(times: np.ndarray, n_terms: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """How much of a term's weight a document earns: more for each time it holds the term, less if it is long."""
    length = 100 - 25 + 25 * n_terms * documents // all_terms
    return 1_000_000_000 * times // (1000 * times + 12 * length)


class Segment:
    """Postings of some documents: for each term a list of documents and impacts, highest impacts first."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_docs: int, n_terms: int):
        order = np.lexsort((-impacts, terms))
        self.docs, self.impacts, self.n_docs = docs[order], impacts[order], n_docs
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def best(self, query: dict[int, int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the k best for a query (term: times), ties included, none under ``least``."""
        lists = [(self.starts[t], self.starts[t + 1], times) for t, times in query.items() if self.starts[t] < self.starts[t + 1]]
        lower = np.zeros(self.n_docs, np.int64)
        seen = np.zeros((len(lists), self.n_docs), bool)
        left = np.arange(self.n_docs)  # documents that may still be among the best
        depth, step = 0, FIRST_READ
        while len(left) and lists:
            ceilings = np.zeros(len(lists), np.int64)  # no unread posting of a list exceeds its ceiling
            for i, (start, end, times) in enumerate(lists):
                low, high = min(start + depth, end), min(start + depth + step, end)
                docs = self.docs[low:high]
                lower[docs] += times * self.impacts[low:high]
                seen[i, docs] = True
                if high < end:
                    ceilings[i] = times * self.impacts[high]
            depth, step = depth + step, 2 * step
            scores = lower[left]
            if len(left) >= k:
                least = max(least, int(np.partition(scores, len(left) - k)[len(left) - k]))
            upper = scores + ceilings.sum() - ceilings @ seen[:, left]
            may = upper >= least
            left = left[may]
            if (upper[may] == scores[may]).all():
                break
        return (left, lower[left]) if lists else (left[:0], lower[:0])


def _best_of_partition(queries: list[dict[int, int]], weights: np.ndarray, documents: int, all_terms: int, k: int):
    """Reads a partition's postings and hands on the k best documents for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = np.zeros(0, np.int64)
        best = [(empty, empty)] * len(queries)

        def add(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, terms, times = (table.column(c).combine_chunks() for c in ("doc_id", "terms", "times"))
            ids, n_terms = ids.to_numpy(zero_copy_only=False), table.column("n_terms").to_numpy()
            docs = np.repeat(np.arange(len(ids)), np.diff(terms.offsets.to_numpy()))
            terms, times = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            impacts = weights[terms] * term_shares(times, n_terms[docs], documents, all_terms)
            segment = Segment(docs, terms, impacts, len(ids), len(weights))
            for i, query in enumerate(queries):
                known, scores = best[i]
                found, more = segment.best(query, k, int(scores[-1]) if len(scores) == k else 1)
                known, scores = np.concatenate([known, ids[found]]), np.concatenate([scores, more])
                order = np.lexsort((known, -scores))[:k]
                best[i] = known[order], scores[order]

        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += len(batch.column("terms").flatten())
            if postings >= SEGMENT_POSTINGS:
                add(held)
                held, postings = [], 0
        if postings:
            add(held)
        found = [np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in best])]
        found += [np.concatenate([side[n] for side in best]) if best else empty for n in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["query", "doc_id", "score"])

    return search


def _rank(rows: DataFrame, k: int, *groups) -> DataFrame:
    order = Window.partitionBy("query", *groups).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _rank_block(docs: DataFrame, block: list[tuple], key: str, key_type: str, k: int) -> DataFrame:
    counted = [Counter(plain_words(text.encode())) for _, text in block]
    numbers = {term: i for i, term in enumerate(dict.fromkeys(t for terms in counted for t in terms))}
    postings = materialize(docs.select("doc_id", _count_terms(numbers)("text").alias("found")).select("doc_id", "found.*").where("n_terms > 0"))
    documents, all_terms = postings.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row for each query term at most
    weights = np.array([term_weight(documents, holding.get(i, 0)) for i in range(len(numbers))], np.int64)
    queries = [{numbers[term]: times for term, times in terms.items()} for terms in counted]
    search = _best_of_partition(queries, weights, documents, all_terms, k)
    found = postings.where((F.size("terms") > 0) & F.col("doc_id").isNotNull()).mapInArrow(search, "query long, doc_id long, score long")
    ranked = _rank(_rank(found, k, F.pmod("doc_id", F.lit(PARTS))), k)
    names = docs.sparkSession.createDataFrame([(i, row[0]) for i, row in enumerate(block)], f"number long, {key} {key_type}")
    return ranked.join(F.broadcast(names), F.col("query") == F.col("number")).select(key, F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, key: str = "item_id", k: int = 20, most_bytes: int = QUERY_BYTES) -> DataFrame:
    """The k best documents for each query.

    ``queries`` has an id column (``key``) and text. Returns the id, rank (from 1), doc_id
    and score; documents that hold no term of a query, or only terms without weight, aren't ranked.
    """
    limit_batches(docs.sparkSession)
    found = None
    for block in query_blocks(queries, key, most_bytes):
        ranked = _rank_block(docs, block, key, queries.schema[key].dataType.simpleString(), k)
        found = ranked if found is None else found.union(ranked)
    return found
