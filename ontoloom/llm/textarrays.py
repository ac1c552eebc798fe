"""Whole columns of text as flat numpy arrays: words, their hashes and the
positions of document ends, computed for many documents at once.

Texts are joined with newlines into one byte array. A word is a run of bytes
of a given class, so every step is a vector operation over the bytes and no
Python code runs per word. Hashes are 64-bit and equal for equal words in any
task, run or machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_ROWS = 1000
SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C55)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C55, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)

#: Bytes that are not white space; ASCII letters, digits and all non-ASCII bytes.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

AS_IS = np.arange(256, dtype=np.uint8)
LOWER_ASCII = AS_IS.copy()
LOWER_ASCII[0x41:0x5B] += 32

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def use_small_batches(spark: SparkSession) -> None:
    """Hand Python at most BATCH_ROWS documents at a time, so that long texts fit in memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        both = []
        for base in (_BASE, _BASE_INVERSE):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        _powers = tuple(both)
    return _powers


@dataclass
class Texts:
    """Documents in one byte array, a newline before and after each."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    fold: np.ndarray
    sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.start)

    def hash_spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal bytes, after folding, have equal hashes."""
        up, down = powers(len(self.data) + 1)
        if self.sums is None:
            table = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)[self.fold]
            self.sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(table[self.data] * up[: len(self.data)], out=self.sums[1:])
        return mix((self.sums[end] - self.sums[start]) * down[start])


@dataclass
class Words:
    """Words of all documents in order; document i has words first[i] to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of n words and a mask of the runs that stay inside a document."""
        size = max(0, len(self.hash) - n + 1)
        h = np.zeros(size, np.uint64)
        for i in range(n):
            h = h * _BASE + self.hash[i : i + size]
        doc = self.doc
        return mix(h), doc[:size] == doc[n - 1 :] if size else np.zeros(0, bool)


def pack(texts: pa.Array, fold: np.ndarray = AS_IS) -> Texts:
    """Join a string array; a null counts as an empty text. Hashes see bytes as `fold` maps them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    length = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    edge = pa.array([""], pa.large_string())
    rows = pa.concat_arrays([edge, texts, edge])
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows), pa.scalar("\n", pa.large_string()))
    data = np.frombuffer(joined.cast(pa.large_binary()).buffers()[2], np.uint8, int(length.sum()) + len(texts) + 1)
    end = np.cumsum(length + 1)
    return Texts(data, end - length, end, fold)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about max_bytes of text each, at least one row each."""
    length = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(length) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return ((a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def find_words(texts: Texts, is_word: np.ndarray) -> Words:
    """Split documents into runs of bytes of a class."""
    inside = is_word[texts.data]
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = change[0::2], change[1::2]
    first = np.append(np.searchsorted(start, texts.start), len(start))
    return Words(start, end, texts.hash_spans(start, end), first)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Mask of the keys that occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def per_group(op: np.ufunc, values: np.ndarray, first: np.ndarray, empty: float) -> np.ndarray:
    """Reduce values of consecutive groups; group i holds first[i] to first[i + 1], and may be empty."""
    full = first[1:] > first[:-1]
    out = np.full(len(first) - 1, empty, values.dtype)
    if full.any():
        out[full] = op.reduceat(values, first[:-1][full])
    return out
