"""Scoring texts with a Katz backoff language model learned from the same corpus.

A token's probability follows the three tokens before it. N-grams seen in training
have Good-Turing discounted counts; what the discounts leave in a context goes to the
tokens not seen there, in proportion to their probability after one token less, and so
on down to single words. Backoff weights make every context's probabilities add up to
one. No count is pruned.

The counts of all n-grams lie in tables. For each length of n-grams, blocks of texts
list their distinct ones, which are dealt into buckets by context; each bucket adds up
the counts and answers every block. Very common contexts are spread over several
buckets. A context that only one block has is settled within that block.

Defined results: a null or empty text is its end token alone; the tokens before a text
are one start mark; words without training count share the chance of one unseen word.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.words import blocks, limit_batches, numbered_words, scrambled, word_hashes
from factorlake.session import materialize, new_run_dir

ORDER = 4  # tokens of the longest n-grams
DISCOUNTED = 5  # counts up to this are discounted
BLOCK_BYTES = 6_000_000
BUCKET = 1_000_000  # n-grams per bucket, about; contexts seen more often are spread
END = word_hashes([b"\n"])  # no word contains white space
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MOST_BUCKETS = 100_000  # Spark's limit for stored tables
START = 1  # the context of a text's first token
# Bits of an n-gram's hash that tell it from others of the same context: fewer for contexts that
# training saw less than RARE times. A bucket has about a million n-grams at most, so in both
# cases about one in a million is taken for another.
RARE, RARE_FOLLOWER, FOLLOWER = 4096, np.uint64(2**32 - 1), np.uint64(2**40 - 1)


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: all lowest bytes first, then the next ones, so that unused bytes take no room."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T), 1) if len(values) else b""


def unpacked(parts: Iterable[bytes], kind: type) -> np.ndarray:
    """The numbers of all parts, one after the other."""
    width = np.dtype(kind).itemsize
    plain = [np.frombuffer(zstandard.decompress(p), np.uint8).reshape(width, -1).T.ravel() for p in parts if p]
    return np.concatenate(plain).view(kind) if plain else np.zeros(0, kind)


def first_places(place: np.ndarray, size: int) -> np.ndarray:
    """Where each of ``size`` distinct values appears first; ``place`` has each value's place among them."""
    first = np.empty(size, np.int64)
    first[place[::-1]] = np.arange(len(place))[::-1]
    return first


def token_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of texts: their tokens as places in the block's list of distinct words.

    ``docs`` has doc_id, text and held_out.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = []

        def texts() -> Iterator[str | None]:
            for batch in batches:
                ids = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None)
                read.extend(zip(ids, batch["held_out"].astype(bool), batch["home"]))
                yield from batch["text"]

        for n, block in enumerate(blocks(texts(), BLOCK_BYTES)):
            doc_ids, held_out, home = zip(*read[: len(block)])
            del read[: len(block)]
            ids, lengths, words = numbered_words([t.lower() for t in block])  # of bytes: A-Z only
            tokens = np.insert(ids, lengths.cumsum(), len(words)).astype(np.int32)
            seen = ~np.array(held_out)
            yield pd.DataFrame(
                {
                    "block": [(int(home[0]) << 32) + n],
                    "doc_ids": [list(doc_ids)],
                    "held_out": [list(held_out)],
                    "lengths": [(lengths + 1).astype(np.int32).tobytes()],
                    "tokens": [packed(tokens)],
                    "words": [np.concatenate([word_hashes(words), END]).tobytes()],
                    "n_tokens": [len(tokens)],
                    "n_trained": [int((lengths + 1)[seen].sum())],
                    "n_texts": [int(seen.sum())],
                }
            )

    schema = f"block long, doc_ids array<{key}>, held_out array<boolean>, lengths binary, tokens binary, words binary, n_tokens long, n_trained long, n_texts long"
    return docs.select("doc_id", "text", "held_out", F.spark_partition_id().alias("home")).mapInPandas(tokenize, schema)


def discounts(times: dict[int, int]) -> np.ndarray:
    """By count: the share of it that Good-Turing keeps; ``times`` tells how many n-grams have each count.

    Where too few n-grams tell, half an occurrence goes.
    """
    keep = np.ones(DISCOUNTED + 2)
    n = [times.get(r, 0) for r in range(DISCOUNTED + 2)]
    cut = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        good = (r + 1) * n[r + 1] / n[r] / r if n[r] else 0.0
        kept = (good - cut) / (1 - cut) if cut < 1 else 0.0
        keep[r] = kept if 0 < kept < 1 else (r - 0.5) / r
    return keep


def context_sums(of: np.ndarray, count: np.ndarray, lower: np.ndarray, size: int) -> np.ndarray:
    """Per context: tokens by discounted count, then the lower probability of the followers that training saw.

    ``of`` is the context's place for each distinct n-gram.
    """
    sums = np.zeros((size, DISCOUNTED + 1))
    for r in range(1, DISCOUNTED + 1):
        sums[:, r - 1] = r * np.bincount(of[count == r], minlength=size)
    sums[:, -1] = np.bincount(of, np.where(count > 0, lower, 0), size)
    return sums


def count_times(count: np.ndarray) -> np.ndarray:
    """How many distinct n-grams have each count; the last place is for all larger ones."""
    return np.bincount(count.clip(max=DISCOUNTED + 2), minlength=DISCOUNTED + 3)


@dataclass
class Followers:
    """N-grams (one per row, repeated ones included) with what training saw of them and of their contexts."""

    count: np.ndarray
    shared: np.ndarray  # whether several rows have the n-gram
    context: np.ndarray  # place among contexts
    contexts: np.ndarray
    sums: np.ndarray  # per context
    times: np.ndarray

    @classmethod
    def of(cls, context: np.ndarray, gram: np.ndarray, n: np.ndarray, lower: np.ndarray) -> Followers:
        """Only rows that training saw (``n`` above 0) need their lower probability."""
        place, found = pd.factorize(gram)
        first = first_places(place, len(found))
        count = np.bincount(place, n, len(first)).astype(np.int64)
        of, contexts = pd.factorize(context[first])
        trained, seen_lower = n > 0, np.zeros(len(first))
        seen_lower[place[trained]] = lower[trained]
        sums = context_sums(of, count, seen_lower, len(contexts))
        return cls(count[place], (np.bincount(place, minlength=len(first)) > 1)[place], of[place], contexts, sums, count_times(count))


def probabilities(count: np.ndarray, total: np.ndarray, sums: np.ndarray, lower: np.ndarray, keep: np.ndarray) -> np.ndarray:
    """Of n-grams: the discounted share of their context, or if unseen what the context leaves, by lower probability.

    ``sums`` has rows for the unseen ones only. One unseen event is kept free in every
    context, so that some mass is always left.
    """
    out = keep[count.clip(max=DISCOUNTED + 1)] * count / (total + 1)
    new = count == 0
    # Not by "@", which would start threads of its own beside Spark's tasks.
    left = (1 + np.einsum("ij,j->i", sums[:, :-1], 1 - keep[1 : DISCOUNTED + 1])) / (total[new] + 1)
    out[new] = left / np.maximum(1 - sums[:, -1], 1e-12) * lower[new]
    return out


@dataclass
class Level:
    """What all blocks know of the n-grams of one length: discounts, and the sums of contexts that were spread."""

    keep: np.ndarray
    contexts: np.ndarray
    sums: np.ndarray


@dataclass
class Corpus:
    trained: int  # tokens
    texts: int
    buckets: int
    bucket_size: int
    distinct: int = 0  # words


def _requests(context: np.ndarray, gram: np.ndarray, total: np.ndarray, asked: np.ndarray, corpus: Corpus) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the n-grams to ask for, in order of their buckets; the buckets; and whether their contexts are spread."""
    places = np.flatnonzero(asked)
    key, spread = context[places], total[places] > corpus.bucket_size
    wide = places[spread]
    parts = (2 * total[wide] // corpus.bucket_size + 1).astype(np.uint64)
    key[spread] = scrambled(context[wide] + gram[wide] % parts)
    # Sorted by the key's upper bits, with the place in the lower ones: faster than sorting places by key.
    low = np.uint64(2 ** len(places).bit_length() - 1)
    order = np.sort(key & ~low | np.arange(len(places), dtype=np.uint64)) & low
    bucket = ((key[order] >> np.uint64(32)) * np.uint64(corpus.buckets)) >> np.uint64(32)
    return places[order], bucket.astype(np.int64), spread[order]


def _climb(row, answers: pd.DataFrame, levels: list[Level], corpus: Corpus):
    """Goes up through all n-gram lengths that are answered.

    Returns each token's probability and its word's training count, or, while lengths
    are left, the block's requests for the next one.

    Once a token's context occurs nowhere else in the corpus, its n-grams of this length and
    of all longer ones don't either, so their counts are known. Only the other tokens are looked up.
    """
    lengths, words = np.frombuffer(row["lengths"], np.int32), np.frombuffer(row["words"], np.uint64)
    tokens = unpacked([row["tokens"]], np.int32)
    starts = lengths.cumsum() - lengths
    is_start = np.zeros(len(tokens) + 1, bool)
    is_start[[*starts, len(tokens)]] = True
    seen = np.repeat(~np.array(row["held_out"], bool), lengths)
    lower, known = np.zeros(len(tokens)), None

    at, of = np.arange(len(tokens)), np.zeros(len(tokens), np.int64)  # tokens to look up, and their contexts' places in these:
    context, total, shared = np.zeros(1, np.uint64), np.array([corpus.trained]), np.ones(1, bool)
    for order in range(1, ORDER + 1):
        place = tokens if order == 1 else pd.factorize(of * len(words) + tokens[at])[0]
        times = np.bincount(place)
        first = first_places(place, len(times))
        own, own_lower = of[first], lower[at[first]]
        own_context, own_total, asked = context[own], total[own], shared[own]
        gram = scrambled(own_context * np.uint64(0xD6E8FEB86659FD93) + words[tokens[at[first]]])
        n = np.bincount(place[seen[at]], minlength=len(gram))
        places, bucket, spread = _requests(own_context, gram, own_total, asked, corpus)
        alone = np.flatnonzero(~asked)
        single = seen.copy()  # of the tokens not looked up, those that training saw: once
        single[at] = False
        if order > len(levels):
            local = count_times(n[alone])
            local[1] += single.sum()
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
            rows = []
            for start, end in zip(cuts, [*cuts[1:], len(bucket)]):
                asking = places[start:end]
                heads = np.flatnonzero(np.diff(own_context[asking], prepend=~own_context[asking[:1]]))
                rows.append(
                    {
                        "bucket": bucket[start],
                        "block": row["block"],
                        "context": packed(np.diff(own_context[asking[heads]], prepend=np.uint64(0))),  # in order but for spread ones: small steps
                        "followers": packed(np.diff(heads, append=len(asking)).astype(np.int32)),
                        "gram": packed(gram[asking] if order == 1 else gram[asking] & np.where(own_total[asking] < RARE, RARE_FOLLOWER, FOLLOWER)),
                        "n": packed(n[asking].astype(np.int32)),
                        "lower": packed(own_lower[asking][n[asking] > 0].astype(np.float32)),
                        "spread": np.unique(own_context[asking][spread[start:end]]).tobytes(),
                        "times": (local * (start == 0)).tobytes(),
                    }
                )
            return pd.DataFrame(rows)
        level, mine = levels[order - 1], answers[answers["length"] == order].sort_values("bucket")
        count, met = n, np.zeros(len(gram), bool)
        sums = context_sums(own[alone], n[alone], own_lower[alone], len(context))
        count[places] = unpacked(mine["count"], np.int64)
        met[places] = unpacked(mine["shared"], bool)
        if order == 1:
            p = (count + 0.5) / (corpus.trained + 0.5 * (corpus.distinct + 1))
            known = count[place]
        else:
            new = count == 0
            left = np.zeros((len(gram), DISCOUNTED + 1), np.float32)
            left[places[new[places]]] = unpacked(mine["sums"], np.float32).reshape(-1, DISCOUNTED + 1)
            left[alone] = sums[own[alone]]
            wide = places[spread]
            if len(wide):
                left[wide] = level.sums[np.searchsorted(level.contexts, own_context[wide])]
            p = probabilities(count, own_total, left[new].astype(float), own_lower, level.keep)
            lower[single] = level.keep[1] / 2
        lower[at] = p[place]
        more = met | (times > 1)
        go_on = more[place] & ~is_start[at + 1]
        at = np.concatenate([at[go_on] + 1, starts])
        of = np.concatenate([(more.cumsum() - 1)[place[go_on]], np.full(len(starts), more.sum())])
        context, total, shared = np.append(gram[more], np.uint64(START)), np.append(count[more], corpus.texts), np.append(met[more], True)
    return lower, known


REQUEST = "bucket long, block long, context binary, followers binary, gram binary, n binary, lower binary, spread binary, times binary"
ANSWER = "length int, bucket long, block long, count binary, shared binary, sums binary, times binary, spread binary, spread_sums binary"


def _answers(requests: DataFrame, length: int) -> DataFrame:
    """For every request: counts of its n-grams in the whole corpus, and what their contexts leave to unseen ones."""

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        contexts = [unpacked([steps], np.uint64).cumsum(dtype=np.uint64) for steps in asked["context"]]
        context = np.repeat(np.concatenate(contexts), unpacked(asked["followers"], np.int32))
        grams = [unpacked([g], np.uint64) for g in asked["gram"]]
        gram = scrambled(context) + np.concatenate(grams)
        n = unpacked(asked["n"], np.int32)
        lower = np.zeros(len(n))
        lower[n > 0] = unpacked(asked["lower"], np.float32)
        found = Followers.of(context, gram, n, lower)
        times = found.times + np.frombuffer(b"".join(asked["times"]), np.int64).reshape(len(asked), -1).sum(axis=0)
        spread = np.unique(np.frombuffer(b"".join(asked["spread"]), np.uint64))
        rows, start = [], 0
        for block, size in zip(asked["block"], map(len, grams)):
            part = slice(start, start + size)
            start += size
            new = found.context[part][found.count[part] == 0]
            sums = packed(found.sums[new].astype(np.float32).ravel())
            rows.append((length, asked["bucket"].iat[0], block, packed(found.count[part]), packed(found.shared[part]), sums, None, None, None))
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in ANSWER.split(", ")])
        out.loc[0, ["times", "spread", "spread_sums"]] = [times.tobytes(), spread.tobytes(), found.sums[pd.Index(found.contexts).get_indexer(spread)].tobytes()]
        return out

    return requests.groupBy("bucket").applyInPandas(answer, ANSWER)


def _level(answers: DataFrame) -> tuple[Level, int]:
    """The discounts and spread contexts of one length, from a few numbers per bucket; and its distinct n-grams."""
    told = answers.where("times is not null").select("times", "spread", "spread_sums").toPandas()
    times = np.frombuffer(b"".join(told["times"]), np.int64).reshape(-1, DISCOUNTED + 3).sum(axis=0)
    contexts, place = np.unique(np.frombuffer(b"".join(told["spread"]), np.uint64), return_inverse=True)
    sums = np.zeros((len(contexts), DISCOUNTED + 1))
    np.add.at(sums, place, np.frombuffer(b"".join(told["spread_sums"]), np.float64).reshape(-1, DISCOUNTED + 1))
    return Level(discounts(dict(enumerate(times.tolist()))), contexts, sums), int(times[1:].sum())


def _by_block(table: DataFrame) -> DataFrame:
    """The table, stored in buckets by block, so that later stages needn't shuffle it."""
    spark = table.sparkSession
    buckets = min(max(int(spark.conf.get("spark.sql.shuffle.partitions")), table.rdd.getNumPartitions()), MOST_BUCKETS)
    name = f"token_blocks_{uuid.uuid4().hex}"
    table.repartition(buckets, "block").write.bucketBy(buckets, "block").option("path", new_run_dir(spark, "token_blocks")).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its entry in the catalog: the files lie at a path of their own
    return stored


def _stored(table: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """The table, stored; what was shuffled for it isn't kept."""
    conf = table.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return store(table)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts, by the backoff model and by smoothed single words; a fifth is held out."""
    limit_batches(docs.sparkSession)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    token_table = _stored(token_blocks(docs.withColumn("held_out", held_out)), _by_block)
    tokens, trained, texts = token_table.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_tokens", "n_trained", "n_texts")]).first()
    corpus, levels = Corpus(trained, texts, max(16, tokens // BUCKET), BUCKET), []

    def ask(row: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        return _climb(row.iloc[0], answers, levels, corpus)

    def score(row: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = row.iloc[0]
        probability, count = _climb(row, answers, levels, corpus)
        lengths = np.frombuffer(row["lengths"], np.int32)
        starts = lengths.cumsum() - lengths
        return pd.DataFrame(
            {
                "doc_id": row["doc_ids"],
                "held_out": row["held_out"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
                "train_tokens": corpus.trained,
                "base_score": np.add.reduceat(np.log10((count + 0.5) / (corpus.trained + 0.5 * (corpus.distinct + 1))), starts),
                "score": np.add.reduceat(np.log10(probability), starts),
            }
        )

    texts_by_block = token_table.drop("n_tokens", "n_trained", "n_texts").groupBy("block")
    answers = docs.sparkSession.createDataFrame([], ANSWER)
    for length in range(1, ORDER + 1):
        requests = texts_by_block.cogroup(answers.drop("times", "spread", "spread_sums").groupBy("block")).applyInPandas(ask, REQUEST)
        found = _stored(_answers(requests, length))
        level, distinct = _level(found)
        if length == 1:
            corpus.distinct = distinct
        levels.append(level)
        answers = answers.union(found)
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return texts_by_block.cogroup(answers.drop("times", "spread", "spread_sums").groupBy("block")).applyInPandas(score, schema)
