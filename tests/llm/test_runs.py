"""The search for repetitions against a plain search over all periods, on small texts made up for the tests."""

import hashlib
from fractions import Fraction

import numpy as np
import pytest

from factorlake.llm import runs


def _plain_runs(words):
    """All runs, by comparing every word with the one each period before."""
    found = {}
    n = len(words)
    for q in range(1, n // 4 + 1):
        i = q
        while i < n:
            j = i
            while j < n and words[j] == words[j - q]:
                j += 1
            start, length = i - q, j - i + q
            if j > i and length >= max(6, 4 * q):
                found.setdefault((start, length), q)  # the smallest period comes first
            i = j + 1
    return sorted((s, l, q) for (s, l), q in found.items())


def _texts():
    rng = np.random.default_rng(3)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "x " * 3000, "a b a b b " * 40, "ab a b\n" * 9 + "ab a"]
    for k in range(2, 60):  # few distinct words, so that runs of many periods meet and overlap
        texts.append(" ".join(rng.choice(list("abc"[: 2 + k % 2]), 5 * k)))
        unit = " ".join(rng.choice(list("abcdefgh"), 1 + k))
        texts.append("start " + f"{unit} " * (3 + k % 4) + unit[: k % 7 + 1] + " end " + "é " * (k % 9))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept", i) for i, t in enumerate(_texts())]
    rows.append(rows[20])
    return spark.createDataFrame(rows, "doc_id long, text string, runs string, length long").repartition(3)


def test_finds_the_runs_of_a_plain_search(docs):
    found = {r["doc_id"]: r for r in runs.find_runs(docs).collect()}
    for i, text in enumerate(_texts()):
        words = (text or "").split()
        want = _plain_runs(words)
        assert [tuple(r) for r in found[i]["runs"]] == want, text
        kept = [w for k, w in enumerate(words) if not any(s + q <= k < s + l for s, l, q in want)]
        assert found[i]["collapsed"] == " ".join(kept)


def test_summary_names_the_run_with_most_periods(docs):
    rows = runs.summarize_runs(docs).collect()
    assert len(rows) == len(_texts()) + 1
    for r in rows:
        want = _plain_runs((_texts()[r["doc_id"]] or "").split())
        best = max(want, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]), default=(None,) * 3)
        assert (r["n_runs"], r["start"], r["length"], r["period"]) == (len(want), *best)
        assert r["exponent_milli"] == (1000 * best[1] // best[2] if want else None)
        assert r["runs_sha256"] == hashlib.sha256("".join(f"{s},{l},{q}\n" for s, l, q in want).encode()).hexdigest()


def test_collapsing_keeps_other_columns_and_texts_without_runs(docs):
    rows = {r["doc_id"]: r for r in runs.collapse_documents(docs).collect()}
    assert rows[2]["text"] == " \t\n" and rows[0]["text"] is None and rows[7]["text"] == "x"
    assert rows[7]["runs"] == "kept" and rows[7]["length"] == 7


def test_long_text_of_one_word_and_empty_table(spark, docs):
    long = np.zeros(300_000, np.int64)
    assert [x.tolist() for x in runs.word_runs(long, np.array([len(long)]))] == [[0], [len(long)], [1]]
    assert runs.summarize_runs(docs.limit(0)).count() == 0
