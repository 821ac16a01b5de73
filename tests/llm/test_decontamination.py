"""The search for test passages against plain comparisons of words, on small texts made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

from factorlake.llm import decontamination
from factorlake.llm.fm_index import PhraseIndex, suffix_order

RNG = np.random.default_rng(8)


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _text(n, words="abcdefghij"):
    return " ".join(RNG.choice(list(words), n)) if n else ""


ITEMS = [(i, _text(n)) for i, n in enumerate([12, 10, 9, 3, 30, 0, 11])]
ITEMS += [(100, ITEMS[0][1].upper()), (101, None), (102, "é-É ñ"), (103, "..."), ITEMS[0]]
TEXTS = [None, "", "?!", ITEMS[0][1], f"zz {ITEMS[0][1]}, {ITEMS[4][1]}. yy", ITEMS[1][1][:-2], "x É é É ñ", "é É ñ é É ñ"]
TEXTS += [_text(40 * k) for k in range(12)] + [_text(3000, "ab") + " " + ITEMS[1][1].replace(" ", "\n* ")] + [_text(40, "xyz")] * 3
TEXTS += [TEXTS[4]] * 5


def _plain(text):
    words = _words(text)
    hit, items = set(), set()
    for item, other in ITEMS:
        other = _words(other)
        for s in range(max(len(other) - 10, 0) + 1 if other else 0):
            phrase = other[s : s + 10]
            for i in range(len(words) - len(phrase) + 1):
                if words[i : i + len(phrase)] == phrase:
                    hit.update(range(i, i + len(phrase)))
                    items.add(str(item))
    return len(words), len(hit), sorted(items)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, items string, n_words long").repartition(3)


@pytest.fixture(scope="module")
def tests(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.mark.parametrize("most_bytes", [10**6, 100])  # all items at once, or in several searches
def test_finds_what_plain_comparison_finds(docs, tests, most_bytes):
    for r in decontamination.find_test_passages(docs, tests, most_bytes=most_bytes).collect():
        n_words, n_hit, items = _plain(TEXTS[r["doc_id"]])
        assert (r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), r["items"]) == (n_words, n_hit, items)


def test_summary(docs, tests):
    rows = decontamination.summarize_test_passages(docs, tests).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        n_words, n_hit, items = _plain(TEXTS[r["doc_id"]])
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        assert tuple(r)[1:] == (n_words, n_hit, len(items), digest, n_hit > 0)


def test_cut_passages_leave_the_rest(docs, tests):
    rows = {r["doc_id"]: r for r in decontamination.cut_test_passages(docs, tests).collect()}
    assert rows[0]["text"] is None and rows[2]["text"] == "?!" and rows[3]["text"] == ""
    assert rows[6]["text"] == "x É " and rows[6]["items"] == "kept" and rows[6]["n_words"] == 6
    assert rows[len(TEXTS) - 6]["text"] == TEXTS[-6]


def test_no_tests_and_no_documents(docs, tests):
    assert {r["n_hit"] for r in decontamination.summarize_test_passages(docs, tests.limit(0)).collect()} == {0}
    assert decontamination.summarize_test_passages(docs.limit(0), tests).count() == 0


def test_index_finds_every_place():
    for n, most in [(1, 1), (64, 1), (200, 2), (5000, 3), (5000, 40)]:
        symbols = RNG.integers(0, most + 1, n)
        symbols[-1] = 0
        text = symbols.tolist()
        ended = [text[i : text.index(0, i)] for i in range(n)]
        assert [ended[i] for i in suffix_order(symbols)] == sorted(ended)
        index = PhraseIndex(symbols, most)
        phrases = RNG.integers(1, most + 1, (50, 3))
        phrases[::5, 0] = 0
        which, low, high = index.search(phrases)
        found = {int(w): sorted(index.locate(np.arange(a, b)).tolist()) for w, a, b in zip(which, low, high)}
        for k, phrase in enumerate(phrases.tolist()):
            phrase = [w for w in phrase if w]
            assert found.get(k, []) == [i for i in range(n) if text[i : i + len(phrase)] == phrase]
