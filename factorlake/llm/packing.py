"""Packing tokenised documents, in order, into training sequences of fixed length.

The documents of a partition form one stream of tokens. A dynamic program cuts it
into windows that fit a sequence, choosing cuts at document ends (free), sentence
ends (a small penalty) or, only inside very long sentences, anywhere (a larger
one), so that padding plus penalties is least. Since padding is linear in a
window's length, the best previous cut is the front of a monotone queue, and the
program takes time in proportion to the number of places to cut.

Defined results: a null or empty text is its end token alone; an empty table
gives no pieces; repeated rows are documents of their own. Each partition ends
with one sequence that may be short.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorlake.llm.words import blocks, limit_batches

SENTENCE_PENALTY = 4.0  # in tokens of padding
SPLIT_PENALTY = 64.0
SPLIT_EVERY = 32  # inside sentences longer than SPLIT_OVER there is a place to cut at each of so many tokens
SPLIT_OVER = 256
SENTENCE_ENDS = (".", "!", "?")
STREAM_TOKENS = 2_000_000  # with so many tokens waiting, finished windows are handed on
CACHED_CHUNKS = 1_500_000  # about 400 bytes each, in every worker

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class ChunkEncoder:
    """Token ids of texts by way of a cache of their space-separated chunks.

    It holds for tokenizers that never join text across white space. New chunks go
    together through the tokenizer's own normalizer and pre-tokenizer, and every
    new piece through its model. Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_json: str, cached_chunks: int = CACHED_CHUNKS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cached_chunks = cached_chunks
        self.chunks: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _learn_singly(self, new: Iterable[bytes]) -> None:
        for chunk in new:
            self.chunks[chunk] = array("I", self.tokenizer.encode(chunk.decode(), add_special_tokens=False).ids).tobytes()

    def _learn(self, new: list[bytes]) -> None:
        text = b" ".join(new).decode()
        if len(text.split()) != len(new):  # white space beyond ASCII, which the tokenizer may cut at
            odd = {chunk for chunk in new if len(chunk.decode().split()) != 1}
            self._learn_singly(odd)
            return self._learn([chunk for chunk in new if chunk not in odd]) if len(odd) < len(new) else None
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        ends = list(accumulate(len(chunk) + 1 for chunk in text.split(" ")))
        if len(ends) != len(new):  # the normalizer made white space of something else
            return self._learn_singly(new)
        ids, pieces, tokenize = [b""] * len(new), self.pieces, self.tokenizer.model.tokenize
        at, end = 0, ends[0]
        for piece, (start, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
            while start >= end:
                at += 1
                end = ends[at]
            known = pieces.get(piece)
            if known is None:
                known = pieces[piece] = array("I", [t.id for t in tokenize(piece)]).tobytes()
            ids[at] += known
        self.chunks.update(zip(new, ids))

    def encode(self, block: list[bytes]) -> list[bytes]:
        """The ids of each text."""
        split = [text.split() for text in block]
        found = set().union(*split)
        if len(self.chunks) > self.cached_chunks:  # those of this block stay, as they are likely to return
            self.chunks = {chunk: self.chunks[chunk] for chunk in found.intersection(self.chunks)}
            self.pieces.clear()
        new = found.difference(self.chunks)
        if any(s in text for text in block for s in self.special):
            special = {c for c in new if any(s in c for s in self.special)}
            self._learn_singly(special)
            new -= special
        foreign = [c for c in new if not c.isascii()]
        for some in (foreign, list(new.difference(foreign))):
            if some:
                self._learn(some)
        known = self.chunks.__getitem__
        return [b"".join(map(known, words)) for words in split]


def sentence_ends(encoder: ChunkEncoder) -> np.ndarray:
    """By id: whether the token ends a sentence."""
    ends = np.zeros(encoder.tokenizer.get_vocab_size() + 1, bool)
    for ids in encoder.encode([f"a{mark}".encode() for mark in SENTENCE_ENDS]):
        ends[np.frombuffer(ids, "<u4")[-1]] = True
    return ends


@lru_cache(1)
def shared_encoder(tokenizer_json: str, cached_chunks: int) -> ChunkEncoder:
    """One encoder per process, so that later tasks find its cache filled."""
    return ChunkEncoder(tokenizer_json, cached_chunks)


def places_to_cut(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a document may be cut, with penalties; its end is the last place and free."""
    stops = np.flatnonzero(ends[ids[:-1]]) + 1
    gaps = np.diff(np.concatenate([[0], stops, [len(ids)]]))
    inner = [
        np.arange(start + SPLIT_EVERY, start + gap, SPLIT_EVERY)
        for start, gap in zip(np.concatenate([[0], stops])[gaps > SPLIT_OVER], gaps[gaps > SPLIT_OVER])
    ]
    splits = np.concatenate([np.zeros(0, np.int64), *inner])
    places = np.concatenate([stops[stops < len(ids)], splits, [len(ids)]])
    penalties = np.concatenate([np.full((stops < len(ids)).sum(), SENTENCE_PENALTY), np.full(len(splits), SPLIT_PENALTY), [0.0]])
    order = np.argsort(places, kind="stable")
    return places[order], penalties[order]


def best_cuts(places: list[int], penalties: list[float], length: int) -> list[int]:
    """Indices into ``places`` (from 0, the start) of the cheapest cuts; gaps are at most ``length``.

    A window from i to j costs its padding, length - (places[j] - places[i]), and
    the penalty of j. Candidates i stay in a queue ordered by cost + place.
    """
    back, queue = [0] * len(places), deque([(0.0 + places[0], 0)])
    for j in range(1, len(places)):
        here = places[j]
        while places[queue[0][1]] < here - length:
            queue.popleft()
        value, back[j] = queue[0]
        value += length + penalties[j]  # cost of j plus its place
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(j)
        j = back[j]
    return cuts[::-1]


class Stream:
    """Documents that wait for their cuts, and the pieces of the windows that are settled."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.docs: deque = deque()  # keys, ids, tokens already packed
        self.places, self.penalties = [0], [0.0]  # counted from the first token that waits

    def add(self, key, ids: np.ndarray, ends: np.ndarray) -> None:
        places, penalties = places_to_cut(ids, ends)
        self.places += (places + self.places[-1]).tolist()
        self.penalties += penalties.tolist()
        self.docs.append([key, ids, 0])

    def settle(self, last: bool) -> Iterator[tuple]:
        """Pieces of the finished windows; unless it is the last call, the end of the stream waits on."""
        cuts = best_cuts(self.places, self.penalties, self.length)
        cuts = cuts if last else cuts[: -max(2, len(cuts) // 8)]
        done = 0
        for cut in cuts:
            offset, room = 0, self.places[cut] - done
            while room:
                key, ids, start = self.docs[0]
                n = min(room, len(ids) - start)
                yield key, start, n, zlib.crc32(ids[start : start + n].tobytes()), len(ids), self.sequence, offset
                offset, room = offset + n, room - n
                self.docs[0][2] += n
                if start + n == len(ids):
                    self.docs.popleft()
            self.sequence, done = self.sequence + 1, self.places[cut]
        if cuts:
            self.places = [p - done for p in self.places[cuts[-1] :]]
            self.penalties = self.penalties[cuts[-1] :]


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, length: int = 4096, end_id: int = 2, cached_chunks: int = CACHED_CHUNKS
) -> DataFrame:
    """The pieces of all documents, each in one sequence of at most ``length`` tokens.

    Documents keep the order in which they are stored. ``tokenizer_file`` defaults
    to word_bpe_49k.json in the folder that TOKENIZER_DIR names. With fewer
    ``cached_chunks``, workers need less memory and more time.
    """
    limit_batches(docs.sparkSession)
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    key_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, stream = shared_encoder(tokenizer_json, cached_chunks), None
        ends = sentence_ends(encoder)
        end = np.array([end_id], "<u4").tobytes()
        frame = lambda rows: pd.DataFrame(rows, columns=["doc_id", *[c.split()[0] for c in PIECES.split(", ")]])
        for batch in batches:
            keys = iter(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None))
            if len(batch):
                stream = stream or Stream(length, int(batch["home"].iat[0]) << 36)
            for block in blocks(batch["text"]):
                for ids in encoder.encode(block):
                    stream.add(next(keys), np.frombuffer(ids + end, "<u4"), ends)
                if stream.places[-1] >= STREAM_TOKENS:
                    yield frame(list(stream.settle(last=False)))
        if stream:
            yield frame(list(stream.settle(last=True)))

    streams = docs.select("doc_id", "text", F.spark_partition_id().alias("home"))
    return streams.mapInPandas(pack, f"doc_id {key_type}, {PIECES}")
