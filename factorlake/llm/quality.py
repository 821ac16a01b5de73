"""Quality rules whose cutoffs are chosen so that few good documents are lost.

Every document gets a few signals (shares between 0 and 1). A rule rejects a
document with a signal above its cutoff. Rules are tried from lenient to strict on
labelled documents, for each stratum by itself, and one counts as safe while an exact
binomial test shows that all its cutoffs together reject at most the allowed share of good
documents. Which rules are tried, and in which order, follows from the documents not
labelled good alone, so their number needs no correction; the error is split evenly over
the strata. Strata with too few labels are judged as one.

Defined results: a null or empty text has no words and fails the base rule; if
all labels together are too few, or a stratum has no good one, only the base rule
applies; labels without a document are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorlake.llm.words import blocks, limit_batches, numbered_words, scrambled, window_hashes
from factorlake.session import materialize

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
NOT_UPPER = bytes(b for b in range(256) if not 65 <= b <= 90)
REPEAT_WINDOW = 8
GRID = 100  # cutoffs are multiples of 1 / GRID
PURITIES = tuple(k / 100 for k in range(98, 20, -3))  # see candidate_rules
LEAST_BAD = 4  # documents labelled bad above a cutoff, and a tenth of all, for it to be tried

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, n_lines long"
# Each signal is one count as a share of another.
SIGNALS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def _lines(text: bytes) -> tuple[int, int]:
    """Lines holding a word, and how many of them equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _repeated_words(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per text, the words inside windows that occur in it twice or more."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    covered = np.zeros(len(ids) + 1, np.int64)
    windows = window_hashes(scrambled(ids), REPEAT_WINDOW)
    if len(windows):
        inside = np.flatnonzero(owner[: len(windows)] == owner[REPEAT_WINDOW - 1 :])
        keys = windows[inside] ^ scrambled(owner[inside], 1)
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        starts = inside[twice]
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + REPEAT_WINDOW, -1)
    return np.bincount(owner, covered.cumsum()[:-1] > 0, len(lengths)).astype(np.int64)


def count_text(texts: pd.Series) -> pd.DataFrame:
    """The counts behind base rule and signals, for whole texts."""
    parts = []
    for block in blocks(texts):
        ids, lengths, _ = numbered_words(block)
        n_lines, n_dup_lines = zip(*map(_lines, block))
        parts.append(
            pd.DataFrame(
                {
                    "n_words": lengths,
                    "word_chars": [len(t.translate(None, WHITE_SPACE + CONTINUATION_BYTES)) for t in block],
                    "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in block],
                    "n_dup_lines": n_dup_lines,
                    "n_repeat_words": _repeated_words(ids, lengths),
                    "n_upper": [len(t.translate(None, NOT_UPPER)) for t in block],
                    "n_lines": n_lines,
                }
            )
        )
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=[c.split()[0] for c in COUNTS.split(", ")], dtype="int64")


def text_counts(text: Column) -> Column:
    return F.pandas_udf(count_text, COUNTS)(text)


def base_failed(counts: Column) -> Column:
    """Fewer than 20 words, or over 30 % of them in repeated windows."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def _level(counts: Column, signal: str) -> Column:
    """The signal in steps of the grid; rejected by cutoff c if it is above c."""
    share = F.try_divide(*[counts[name] for name in SIGNALS[signal]])
    return F.coalesce(F.ceil(F.least(share, F.lit(1.0)) * GRID), F.lit(0)).cast("int")


def tail_probability(hits: int, trials: int, share: float) -> float:
    """Exact P(X <= hits) for X binomial with ``trials`` and ``share``."""
    if hits >= trials:
        return 1.0
    k = np.arange(hits + 1)
    steps = np.concatenate([[0.0], np.log(trials - k[:-1]) - np.log(k[:-1] + 1) + math.log(share / (1 - share))])
    logs = trials * math.log1p(-share) + steps.cumsum()
    return float(np.exp(logs).sum())


def labels_needed(allowed: float, error: float, groups: int) -> int:
    """Good labels with which a rule that rejects none of them counts as safe."""
    return math.ceil(math.log(error / groups) / math.log(1 - allowed))


def pool_strata(good: dict[str, int], allowed: float, error: float) -> list[list[str]]:
    """Groups of strata that get their cutoffs together, each with enough good labels if there are enough at all.

    Strata with few labels form one group; if that is still too small, the next larger stratum joins it.
    """
    alone, pool = sorted(good, key=lambda s: (-good[s], s)), []
    while alone:
        needed = labels_needed(allowed, error, len(alone) + bool(pool))
        if good[alone[-1]] >= needed and (not pool or sum(good[s] for s in pool) >= needed):
            break
        pool.append(alone.pop())
    return [[s] for s in alone] + [pool] * bool(pool)


def candidate_rules(histogram: pd.DataFrame) -> list[dict[str, int]]:
    """Rules from lenient to strict, each with a cutoff for every signal that tells bad documents.

    ``histogram`` has signal, level, others (documents not labelled good) and bad (those
    labelled bad). Above a cutoff that only bad documents exceed, those labelled bad are
    most frequent among the others; each rule takes the lowest cutoffs at which they are
    still nearly as frequent, and the next rule asks for less. No good label has a say.
    """
    purity = {}
    for signal, group in histogram.groupby("signal"):
        others, bad = (np.bincount(group["level"], group[c], GRID + 1)[::-1].cumsum()[::-1][1:] for c in ("others", "bad"))
        purity[signal] = np.where(bad >= max(LEAST_BAD, 0.1 * group["bad"].sum()), bad / np.maximum(others, 1), 0)
    most = max((p.max() for p in purity.values()), default=0)
    if not most:
        return []
    return [{signal: int(np.argmax(p >= share * most)) for signal, p in purity.items() if (p >= share * most).any()} for share in PURITIES]


def safest_gain(good: int, lost: list[int], caught: list[int], allowed: float, error: float) -> int | None:
    """The place of the safe rule that catches most bad documents for the good ones it costs, if any.

    Rules are tested in their order until one isn't safe, so the error needs no correction for their number.
    """
    best, gain = None, 0
    for place, (bad, fine) in enumerate(zip(caught, lost)):
        if tail_probability(fine, good, allowed) > error:
            break
        if bad - 10 * fine > gain:
            best, gain = place, bad - 10 * fine
    return best


def _above(levels: Column, rule: dict[str, int]) -> Column:
    verdict = F.lit(False)
    for signal, cutoff in sorted(rule.items()):
        verdict = verdict | (levels[signal] > cutoff)
    return verdict


def fit_cutoffs(counted: DataFrame, labels: DataFrame, allowed: float = 0.02, error: float = 0.05) -> dict[tuple[str, str], int]:
    """Cutoffs by (stratum, signal) from all labelled documents.

    ``counted`` has doc_id, stratum (few distinct values, never null) and counts. Each
    stratum, or pool of strata with few labels, loses at most the share ``allowed`` of its
    good documents to all signals together, with probability 1 - ``error`` for all at
    once. Only histograms of 101 levels and sums for each rule reach the driver.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    levels = F.struct(*[_level(F.col("counts"), s).alias(s) for s in SIGNALS]).alias("levels")
    rows = counted.where(~base_failed(F.col("counts"))).select("doc_id", "stratum", levels).join(known, "doc_id", "left")
    rows = materialize(rows.select("stratum", "levels", "quality"))
    good = dict(rows.where("quality = 1").groupBy("stratum").count().collect())
    groups = pool_strata(good, allowed, error)
    each = F.array(*[F.struct(F.lit(s).alias("signal"), F.col("levels")[s].alias("level")) for s in SIGNALS])
    histogram = rows.where("quality is null or quality <> 1").select("stratum", "quality", F.inline(each)).groupBy("stratum", "signal", "level")
    histogram = histogram.agg(F.count("*").alias("others"), F.count("quality").alias("bad")).toPandas()
    rules = [candidate_rules(histogram[histogram["stratum"].isin(group)]) for group in groups]
    cutoffs = {}
    for group, tried in zip(groups, rules):
        if not tried:
            continue
        hits = [F.sum((_above(F.col("levels"), rule) & wanted).cast("long")) for wanted in (F.col("quality") == 1, F.col("quality") != 1) for rule in tried]
        sums = [n or 0 for n in rows.where(F.col("quality").isNotNull() & F.col("stratum").isin(group)).agg(*hits).first()]
        best = safest_gain(sum(good[s] for s in group), sums[: len(tried)], sums[len(tried) :], allowed, error / len(groups))
        if best is not None:
            cutoffs |= {(stratum, signal): cutoff for stratum in group for signal, cutoff in tried[best].items()}
    return cutoffs


def rejected(stratum: Column, counts: Column, cutoffs: dict[tuple[str, str], int]) -> Column:
    """Whether the base rule or a cutoff of the document's stratum rejects it."""
    verdict = base_failed(counts)
    for (name, signal), cutoff in sorted(cutoffs.items()):
        verdict = verdict | ((stratum == name) & (_level(counts, signal) > cutoff))
    return verdict


def stratum_of(lang: Column) -> Column:
    return F.coalesce(lang, F.lit(""))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document with its counts, the base rule's and the final verdict."""
    limit_batches(docs.sparkSession)
    counted = materialize(docs.select("doc_id", stratum_of(F.col("lang")).alias("stratum"), text_counts(F.col("text")).alias("counts")))
    cutoffs = fit_cutoffs(counted, labels)
    counts = F.col("counts")
    return counted.select(
        "doc_id",
        *[f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed(counts).alias("base_failed"),
        (~rejected(F.col("stratum"), counts, cutoffs)).alias("kept"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns.

    Texts are counted twice, once for the cutoffs and once for the verdict,
    which costs less than shuffling them to join the verdicts.
    """
    limit_batches(docs.sparkSession)
    counted = docs.select("doc_id", stratum_of(docs["lang"]).alias("stratum"), text_counts(docs["text"]).alias("counts"))
    cutoffs = fit_cutoffs(counted, labels)  # reads them once
    return docs.where(~rejected(stratum_of(docs["lang"]), text_counts(docs["text"]), cutoffs))
