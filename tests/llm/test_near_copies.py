"""Near copies in groups below and above the size of a tile, against comparisons of all pairs; texts made up for the tests."""

import numpy as np
import pytest

from factorlake.llm import near_copies

WORDS = 500


def _group(seed, size, changed):
    """Texts that each replace some words of one text by words of their own, and which shingles of it each keeps."""
    rng = np.random.default_rng(seed)
    base = np.array([f"g{seed}w{i}" for i in range(WORDS)], object)
    texts, kept = [], np.ones((size, WORDS - 4), np.float32)
    for t in range(size):
        words = base.copy()
        for place in rng.choice(np.arange(4, WORDS, 9), changed, replace=False):
            words[place] = f"g{seed}t{t}p{place}"
            kept[t, max(0, place - 4) : place + 1] = 0
        texts.append(" ".join(words))
    return texts, kept


def _links(kept):
    shared = kept @ kept.T
    return (shared >= 0.8 * (2 * (WORDS - 4) - shared) - 1e-6).sum(axis=1) - 1


@pytest.mark.parametrize("size", [900, 2500])
def test_large_groups_stay_whole(spark, size):
    texts, kept = _group(size, size, 5)  # similar by 0.81 or a little more
    want = _links(kept)
    alone = [f"other{i} " * 3 + " ".join(texts[i].split()[:30]) for i in range(50)]  # share a passage, but little else
    rows = spark.createDataFrame(list(enumerate(texts + alone)), "doc_id long, text string").repartition(8)
    found = {r["doc_id"]: r for r in near_copies.find_near_copies(rows).collect()}
    assert {found[i]["class_id"] for i in range(size)} == {0}
    links = np.array([found[i]["n_links"] for i in range(size)])
    assert (links <= want).all() and links.sum() >= 0.99 * want.sum() > 0
    assert all(found[i]["class_id"] >= size for i in range(size, size + 50))


def test_large_buckets_of_different_texts_are_split(spark, monkeypatch):
    """Texts that share most of one long passage but differ otherwise, and pairs of near copies among them."""
    monkeypatch.setattr(near_copies, "TILE", 40)
    rng = np.random.default_rng(5)
    common = " ".join(f"c{i}" for i in range(300))
    own = [" ".join(rng.choice([f"o{i}" for i in range(5000)], 220)) for _ in range(400)]
    texts = [f"{common} {t}" for t in own] + [f"{common} {t} more" for t in own[:200]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r for r in near_copies.find_near_copies(rows).collect()}
    assert sum(found[400 + i]["class_id"] == found[i]["class_id"] == i for i in range(200)) >= 197
    assert all(found[i]["class_id"] == i and found[i]["n_links"] == 0 for i in range(200, 400))


def test_no_column_of_the_documents_clashes(spark):
    names = "doc_id long, text string, copy_id string, text_hash long, doc string, size long"
    docs = spark.createDataFrame([(1, "a b c d e f", "x", 1, "y", 2), (2, "a b c d e f", "x", 1, "y", 2), (3, None, "x", 1, "y", 2)], names)
    kept = near_copies.keep_one_of_each(docs.union(docs.where("doc_id = 1")))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 3]
