"""Ranked search against scores of all documents, on small texts made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from factorlake.llm import search

RNG = np.random.default_rng(9)
WORDS = [f"w{i}" for i in range(60)]
CHANCES = 1 / np.arange(1, 61) / sum(1 / np.arange(1, 61))


def _text(n):
    return " ".join(RNG.choice(WORDS, n, p=CHANCES))


TEXTS = [None, "", "...", *(_text(int(n)) for n in RNG.integers(1, 80, 400)), _text(20_000)]
TEXTS += TEXTS[5:10] * 12 + [TEXTS[20].upper().replace(" ", "_-")]
QUERIES = [(i, _text(5 + 3 * i)) for i in range(8)] + [(50, None), (51, ""), (52, "unknown words"), (53, "w59 unknown W59, w58"), (53, "w57")]
QUERIES += [QUERIES[0]]


def _terms(text):
    return [t.lower() for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def _plain(texts, query, k):
    counted = [Counter(_terms(t)) for t in texts]
    n_docs, n_terms = sum(1 for c in counted if c), sum(c.total() for c in counted)
    scores = []
    for i, c in enumerate(counted):
        score = 0
        for t in _terms(query):
            if c[t]:
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(1 for o in counted if o[t]) + 1)))
                m = 100 - 25 + (25 * c.total() * n_docs) // n_terms
                score += w * ((1000000000 * c[t]) // (1000 * c[t] + 12 * m))
        if score > 0:
            scores.append((-score, i))
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumns({"score": search.F.lit("x"), "rank": search.F.lit(None)}).repartition(5)


@pytest.mark.parametrize("most_bytes, postings", [(10**6, 10**6), (200, 300)])
def test_ranks_as_a_full_scoring_does(spark, docs, monkeypatch, most_bytes, postings):
    monkeypatch.setattr(search, "SEGMENT_POSTINGS", postings)
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    found = {}
    for r in search.rank_documents(docs, queries, most_bytes=most_bytes).collect():
        found.setdefault(r["item_id"], []).append((r["rank"], r["doc_id"], r["score"]))
    for item, text in QUERIES[:-3]:
        assert sorted(found.get(item, [])) == _plain(TEXTS, text, 20), item
    assert sorted(found[53]) == sorted(_plain(TEXTS, QUERIES[-3][1], 20) + _plain(TEXTS, "w57", 20))


def test_reading_stops_early_and_stays_exact():
    rng = np.random.default_rng(1)
    n = 20_000
    docs, terms = np.tile(np.arange(n), 4), np.repeat(np.arange(4), n)
    impacts = (rng.pareto(1.5, 4 * n) * 1000).astype(np.int64)
    segment = search.Segment(docs, terms, impacts, n, 4)
    found, scores = segment.best({0: 1, 1: 2, 3: 1}, 10, 1)
    want = impacts[:n] + 2 * impacts[n : 2 * n] + impacts[3 * n :]
    assert sorted(scores)[::-1][:10] == sorted(want)[::-1][:10] and (want[found] == scores).all()


def test_no_queries_and_no_documents(spark, docs):
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    assert search.rank_documents(docs, queries.limit(0)).count() == 0
    assert search.rank_documents(docs.limit(0), queries).count() == 0
