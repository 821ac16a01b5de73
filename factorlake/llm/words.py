"""Splitting texts into words inside tasks, in blocks of bounded size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import xxhash
from pyspark.sql import SparkSession

# Words are runs of anything but ASCII white space; bytes.split() cuts UTF-8 text at exactly these.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1_000_000
BATCH_BYTES = 4_000_000
# Bytes of UTF-8 text: digits and letters stay, letters in lower case, other ASCII characters become spaces.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of bounded size, however long they are.

    Spark's usual bound of 10,000 rows lets a worker's memory grow with the length of the texts.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def blocks(texts: Iterable[str | None], size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The texts as UTF-8 (null: empty), in order, in lists of about ``size`` bytes or one text."""
    block, held = [], 0
    for text in texts:
        block.append(text.encode() if isinstance(text, str) else b"")
        held += len(block[-1])
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def plain_words(text: bytes) -> list[bytes]:
    """The words of a text without punctuation: runs of digits, letters and anything beyond ASCII, with A-Z in lower case."""
    return text.translate(PLAIN).split()


def numbered_words(block: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Each word's number within the block, the words per text, and the distinct words by number."""
    return numbered(text.split() for text in block)


def numbered(split: Iterable[list[bytes]]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The same for texts that are split already, or one by one when they are read."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    ids = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in split]
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.concatenate([np.zeros(0, np.int64), *ids]), lengths, list(numbers)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes that are the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def scrambled(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective mixing of 64-bit integers, so that sums and products of them look random."""
    x = x.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` neighbouring items; order counts."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + n]
    return scrambled(out)
