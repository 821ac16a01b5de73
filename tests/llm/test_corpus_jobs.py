"""The corpus jobs against brute force, on small rows made up for the tests, odd ones included."""

import os
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from factorlake.llm import katz, languages, mixing, near_copies, packing, pii, quality, sharding, urls, vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, target string"
WORDS = [f"w{i}" for i in range(400)]


def _text(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null and empty texts, null columns, a very long text, copies, and a column whose name the jobs use themselves."""
    texts = [None, "", "one two", _text(0, 20_000), *[_text(i, 60 + i) for i in range(1, 30)]]
    texts += [texts[5], texts[5] + " changed", texts[9].upper()]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


def _rows(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_mix_meets_each_target(docs):
    found = _rows(mixing.mix_sizes(docs))
    assert len(found) == docs.count() and found[0]["size"] == 0
    total = sum(r["size"] for r in found.values())
    by_source = {}
    for r in found.values():
        assert r["taken"] <= 2 * r["size"]
        by_source.setdefault(r["source"], []).append(r)
    for rows in by_source.values():
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= 1
    assert abs(sum(rows[0]["target"] for rows in by_source.values()) - 1.5 * total) < 1
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r["text"] or "").split()) for r in mixed.collect()) == sum(r["taken"] for r in found.values())


@pytest.mark.parametrize("team", [1000, 2])  # partitions drawn for at once, or in several groups
def test_shards_are_exact_and_gapless(docs, monkeypatch, team):
    monkeypatch.setattr(sharding, "TEAM", team)
    docs = docs.union(docs.where("doc_id = 3"))  # a repeated row is a document of its own
    rows = sharding.shuffle_into_shards(docs, shards=5).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_hypergeometric_draws_have_the_right_mean():
    rng = np.random.default_rng(1)
    assert abs(np.mean([sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4000)]) - 6) < 0.15


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack_documents(docs, length=256).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append(p)
    for parts in sequences.values():
        parts.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in parts] == [sum(q["length"] for q in parts[:i]) for i in range(len(parts))]
        assert sum(p["length"] for p in parts) <= 256
    for doc_id, row in _rows(docs).items():
        ids = np.array(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        assert sum(p["length"] for p in own) == len(ids)
        assert all(p["ids_crc32"] == zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes()) for p in own)


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(2)
    places, penalties = [0, *np.cumsum(rng.integers(1, 5, 9)).tolist()], [0.0, *rng.integers(0, 6, 9).tolist()]

    def cost(cuts):
        stops = [0, *cuts, 9]
        gaps = [places[b] - places[a] for a, b in zip(stops, stops[1:])]
        return sum(8 - g for g in gaps) + sum(penalties[c] for c in stops[1:]) if max(gaps) <= 8 else 1e9

    best = min(cost(c) for n in range(9) for c in combinations(range(1, 9), n))
    assert cost(packing.best_cuts(places, penalties, 8)[:-1]) == best


def test_personal_data():
    # Made up for the test: no real person, card or secret.
    text = 'é bob@mail.example.com, 10.0.0.256 10.0.0.25; 4111 1111 1111 1111 +1 (555) 555-0100 token = "abcdef0123456789" GB82 WEST 1234 5698 7654 32'
    base, added = pii.find_spans(text)
    assert [(k, text[s:e]) for k, s, e in base] == [("email", "bob@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]
    assert {k for k, _, _ in added} == {"secret", "iban"}
    assert pii.redact("mail a@b.co now") == "mail <EMAIL> now" and pii.redact(None) is None
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for odd in ("a@b@c.d.e x@y", "..@a.b@c.d", "@a.b", "a@b..c q@r.s."):
        assert [s[1:] for s in pii.base_spans(odd) if s[0] == "email"] == [m.span() for m in email.finditer(odd)]
    pii.find_spans("1" * 300_000 + "a" * 300_000)  # in linear time


def test_bank_accounts_before_other_words():
    # Made up for the test: published sample numbers, no real accounts.
    for text in ("IBAN BE68539007547034 BIC GKCCBEBB", "BE68 5390 0754 7034 12 May", "ID12 ABCD BE68539007547034", "BE68539007547034 AT611904300234573201"):
        found = [text[s:e].replace(" ", "") for k, s, e in pii.find_spans(text)[1] if k == "iban"]
        assert found == [n for n in ("BE68539007547034", "AT611904300234573201") if n in text.replace(" ", "")]


def test_long_secrets_go_as_a_whole():
    # Made up for the test: no real secrets; the second one holds digits that pass as a card number.
    for secret in ("ab1_" * 200, "ab1_" * 100 + "x4111111111111111x" + "ab1_" * 100):
        assert pii.redact(f"token={secret} end") == "token=<SECRET> end"
    pii.find_spans("token=" + "a" * 300_000 + "=:" * 100_000)  # in linear time


def test_quality_counts_and_cutoffs(spark, docs):
    labels = spark.createDataFrame([(5, 1, 0), (999, 0, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    found = _rows(quality.judge_documents(docs, labels))
    for doc_id, row in _rows(docs).items():
        words = (row["text"] or "").split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(words) < 1000 else set()
        assert (found[doc_id]["n_words"], found[doc_id]["n_repeat_words"]) == (len(words), len(covered))
        assert found[doc_id]["kept"] == (len(words) >= 20)  # too few labels for any cutoff
    assert quality.tail_probability(1, 3, 0.5) == pytest.approx(0.5)


@pytest.mark.parametrize("labelled", [60, 600])
def test_quality_cutoffs_catch_bad_documents_and_spare_good_ones(spark, labelled):
    """Small strata share their cutoffs; in both cases nearly all planted documents full of symbols go, labelled or not."""
    rng = np.random.default_rng(2)
    rows, truth = [], []
    for i in range(4 * labelled + 400):
        bad = i % 8 == 0
        words = rng.choice(WORDS, 60)
        marks = rng.random(60) < (0.5 if bad else 0.02)
        rows.append((i, " ".join(np.where(marks, "#*", words)), ("en", "de", "fr", "es")[i % 4 if i % 8 else i // 8 % 4]))
        truth.append((i, 0 if bad else 1, 0))
    labels = spark.createDataFrame(truth[: 4 * labelled], "doc_id long, quality int, toxic int")
    found = _rows(quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels))
    kept = [found[i]["kept"] for i, _, _ in truth]
    assert sum(k for k, (_, good, _) in zip(kept, truth) if not good) <= 0.03 * len(truth) / 8
    assert sum(not k for k, (_, good, _) in zip(kept, truth) if good) <= 0.02 * len(truth)
    for i, text, _ in rows[:50]:
        chars = [len(text.replace(" ", "")), sum(text.count(c) for c in "#*$%&|<>")]
        assert [found[i]["word_chars"], found[i]["n_symbols"], found[i]["n_dup_lines"]] == [*chars, 0]


def test_shares_follow_the_law_of_a_uniform_shuffle(spark, monkeypatch):
    """Mean and variance of what one of six partitions sends to a shard, drawn in groups of two."""
    monkeypatch.setattr(sharding, "TEAM", 2)
    counts = spark.createDataFrame([(h, 30) for h in range(6)], "home int, n long").coalesce(1)
    drawn = np.array([r["bounds"] for seed in range(40) for r in sharding.shard_bounds(counts, 3, seed).collect()])
    first = np.diff(drawn, axis=1, prepend=0)
    assert (first.sum(axis=1) == 30).all() and (first.reshape(40, 6, 3).sum(axis=1) == 60).all()
    want = 30 * (1 / 3) * (2 / 3) * (180 - 30) / (180 - 1)
    assert abs(first.mean() - 10) < 1e-9 and abs(first.var() - want) < 0.2 * want


def test_strata_are_pooled_until_labels_suffice():
    assert quality.pool_strata({"a": 900, "b": 300, "c": 250}, 0.02, 0.05) == [["a"], ["b"], ["c"]]
    assert quality.pool_strata({"a": 900, "b": 120, "c": 100}, 0.02, 0.05) == [["a"], ["c", "b"]]
    assert quality.pool_strata({"a": 220, "b": 40, "c": 30}, 0.02, 0.05) == [["c", "b", "a"]]
    assert quality.pool_strata({}, 0.02, 0.05) == []


def test_mix_plan_shuffles_no_documents(docs):
    """Documents meet their source's row of the plan where they are."""
    plan = mixing.mix_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_languages_are_told_apart(spark):
    alphabets = {"aa": "abcdefg", "bb": "ghijklm"}
    rng = np.random.default_rng(3)
    rows = [(i, " ".join("".join(rng.choice(list(alphabets[lang]), 5)) for _ in range(40)), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    rows += [(100, None, "aa"), (101, "12 !!", None)]
    found = _rows(languages.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[:40])
    assert found[100]["lang_pred"] == found[101]["lang_pred"] == "und"


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("net", "/", "block")], "host string, path string, action string")
    cases = {None: None, "a.com/x/": None, "http://A.com/x/1": "a.com/x/", "http://b.a.com/x/y/?q": "a.com/x/", "http://a.com/xy": "com/", "http://n.net": None, "s://n.net/#": "net/"}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    found = {r["page_id"]: r for r in urls.judge_urls(pages, rules).collect()}
    assert [found[i]["rule"] for i in range(len(cases))] == list(cases.values())
    assert [found[i]["verdict"] for i in (2, 4, 5, 6)] == ["block", "allow", "allow", "block"]


def test_near_copies(docs):
    found = _rows(near_copies.find_near_copies(docs))
    assert found[5]["class_id"] == found[33]["class_id"] == found[34]["class_id"] == 5 and found[35]["class_id"] == 9
    assert found[5]["n_links"] == 1 and found[0]["class_id"] == 0 and found[1]["class_id"] == 1
    kept = near_copies.keep_one_of_each(docs.union(docs.where("doc_id = 7")))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(33))


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    centers = rng.standard_normal((40, 16))
    matrix = np.repeat(centers, 5, axis=0) + 0.15 * rng.standard_normal((200, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] + [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [None] * 16)]
    found = {r["vec_id"]: r for r in vectors.find_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert [found[i]["n_links"] for i in range(204)] == [*links, 0, 0, 0, 0]


def test_large_groups_hide_no_lost_links(spark):
    """One group holds most vectors and is found; of the pairs beside it none is."""
    rng = np.random.default_rng(7)
    matrix = np.concatenate([np.repeat(rng.standard_normal((1, 32)), 1500, axis=0), np.repeat(rng.standard_normal((50, 32)), 2, axis=0)])
    rows = [(i, vectors.unit_vector(v)) for i, v in enumerate(matrix)]
    roots = spark.createDataFrame([(i, 0) for i in range(1500)], "node long, root long")
    assert vectors._recall(spark.createDataFrame(rows, "vec_id long, vector binary"), roots, len(rows)) < 0.1


def test_vector_search_goes_on_until_links_are_found(spark, monkeypatch):
    """The neighbour lists find nothing here; the result is whole all the same."""
    best = vectors._best
    monkeypatch.setattr(vectors, "_best", lambda links, lengths: best(links, lengths).limit(0))
    monkeypatch.setattr(vectors, "MOST_ROUNDS", 1)
    matrix = np.repeat(np.random.default_rng(8).standard_normal((700, 32)), 2, axis=0)
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    found = vectors.find_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert all(r["n_links"] == 1 and r["component_id"] == r["vec_id"] // 2 * 2 for r in found)


def _katz(trained):
    """The backoff model over plain dictionaries: P(token | context)."""
    counts = [Counter() for _ in range(katz.ORDER + 1)]
    for text in trained:
        tokens = ["^"] * (katz.ORDER - 1) + text
        for i in range(katz.ORDER - 1, len(tokens)):
            for n in range(1, katz.ORDER + 1):
                counts[n][tuple(tokens[i - n + 1 : i + 1])] += 1
    keep = [katz.discounts(Counter(c.values())) for c in counts]
    followers = defaultdict(dict)
    for n in range(2, katz.ORDER + 1):
        for gram, count in counts[n].items():
            followers[gram[:-1]][gram[-1]] = count
    size = sum(counts[1].values()) + 0.5 * (len(counts[1]) + 1)

    @cache
    def weight(context):
        seen, total = followers[context], sum(followers[context].values())
        left = 1 - sum(keep[len(context) + 1][min(c, 6)] * c for c in seen.values()) / (total + 1)
        return left / (1 - sum(probability(context[1:], w) for w in seen)), total

    @cache
    def probability(context, token):
        if not context:
            return (counts[1][(token,)] + 0.5) / size
        if not followers.get(context):
            return probability(context[1:], token)
        left, total = weight(context)
        count = followers[context].get(token, 0)
        return keep[len(context) + 1][min(count, 6)] * count / (total + 1) if count else left * probability(context[1:], token)

    return probability, [w for (w,) in counts[1]]


@pytest.mark.parametrize("bucket", [katz.BUCKET, 40])
def test_backoff_model_keeps_all_counts(spark, monkeypatch, bucket):
    """Scores equal those of a model over dictionaries, also if common contexts are spread over buckets."""
    monkeypatch.setattr(katz, "BUCKET", bucket)
    monkeypatch.setattr(katz, "BLOCK_BYTES", 2000)
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.5, 60) % 50) for _ in range(150)] + ["", None, "w1 new words"]
    found = _rows(katz.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)))
    tokens = [[*(t or "").split(), "$"] for t in texts]
    probability, words = _katz([t for i, t in enumerate(tokens) if not found[i]["held_out"]])
    for context in ((), ("w1",), ("w1", "w2"), ("^", "w1", "w1"), ("w2", "w1", "w1")):
        assert sum(probability(context, w) for w in [*words, "unseen"]) == pytest.approx(1)
    for i, text in enumerate(tokens):
        padded = ["^"] * (katz.ORDER - 1) + text
        score = sum(np.log10(probability(tuple(padded[k : k + katz.ORDER - 1]), w)) for k, w in enumerate(text))
        assert found[i]["score"] == pytest.approx(score, rel=1e-4)


def test_three_tokens_of_context_count(spark):
    rows = [(i, "a x y b" if i % 2 else "c x y d") for i in range(300)]
    found = _rows(katz.score_texts(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(r["score"] > -0.45 for r in found.values())  # only the first token is open, at one in two


def test_tokens_after_unique_contexts_are_not_looked_up(monkeypatch):
    """A word that occurs once settles all longer n-grams with it: only the text's start is asked for."""
    looked_up, factorize, size = [], pd.factorize, 1000
    monkeypatch.setattr(pd, "factorize", lambda values: looked_up.append(len(values)) or factorize(values))
    row = {
        "block": 0,
        "held_out": [False],
        "lengths": np.array([size], np.int32).tobytes(),
        "tokens": katz.packed(np.arange(size, dtype=np.int32)),
        "words": katz.word_hashes([b"w%d" % i for i in range(size)]).tobytes(),
    }
    counts = {"length": 1, "bucket": 0, "count": katz.packed(np.ones(size, np.int64)), "shared": katz.packed(np.zeros(size, bool))}
    level = katz.Level(np.ones(katz.DISCOUNTED + 2), np.zeros(0, np.uint64), np.zeros((0, katz.DISCOUNTED + 1)))
    requests = katz._climb(row, pd.DataFrame([counts]), [level], katz.Corpus(size, 1, 1, katz.BUCKET, size))
    assert len(katz.unpacked(requests["gram"], np.uint64)) == 1 and sum(looked_up) == 1


def test_texts_of_any_length_are_scored(docs):
    found = _rows(katz.score_texts(docs))
    assert found[0]["n_tokens"] == 1 and found[3]["n_tokens"] == 20_001 and all(r["score"] < 0 for r in found.values())


def test_empty_tables(docs):
    none = docs.limit(0)
    assert mixing.mix_sizes(none).count() == pii.detect_personal_data(none).count() == packing.pack_documents(none).count() == 0
    assert near_copies.find_near_copies(none).count() == sharding.shuffle_into_shards(none).count() == languages.identify_languages(none).count() == 0
    assert katz.score_texts(none).count() == 0
