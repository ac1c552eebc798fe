"""Finding benchmark items in documents, also when they were edited.

Comparing every item with every passage by edit distance is out of reach, so
passages are first embedded such that few edits change few positions: a walk
moves over the words, copying the current one at each step and advancing by a
coin flip that depends on the step and the word. After an edit two walks soon
fall into step again. Hashes of a few sampled steps, repeated with several
samples, then collide for similar passages. Candidates are verified by exact
edit distance.

Document windows begin half a window apart or closer, item windows at every
word, so that some pair of windows is always aligned.

Items too short for a window are looked up as they are, by a hash of their
whole run of words: an edit to a few words soon makes ordinary text of them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .textarrays import ALPHANUMERIC, LOWER_ASCII, Words, find_words, mix, pack, slices

log = logging.getLogger(__name__)

LEAST_WORDS = 8
SAMPLES = 16
SAMPLED_STEPS = 4
REACH = 8
FILTER_BITS = 22
BLOCK_BYTES = 64 << 20
RESULT = "array<struct<item_id: bigint, edits: int, first_word: bigint, last_word: bigint>>"

_PLAIN = np.where(ALPHANUMERIC, LOWER_ASCII, 0x20).astype(np.uint8)


@dataclass
class WindowIndex:
    """Sampled hashes of item windows of one length, sorted, with their items and offsets."""

    width: int
    stride: int
    hashes: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    seen: np.ndarray


@dataclass
class RunIndex:
    """Hashes of the short items of one length in words, sorted, with their items."""

    width: int
    hashes: np.ndarray
    item: np.ndarray


@dataclass
class Items:
    """Benchmark items: ids, plain texts, lengths in words, and indexes for each length of windows and short items."""

    ids: np.ndarray
    plain: list[bytes]
    n_words: np.ndarray
    indexes: list[WindowIndex]
    short: list[RunIndex]


def _window(n_words: int) -> tuple[int, int]:
    """Width and stride of document windows, both powers of two, such that one always lies within an item."""
    width = LEAST_WORDS
    while 3 * width - 1 <= n_words:
        width *= 2
    return width, min(width // 2, 1 << (n_words - width + 1).bit_length() - 1)


def _plain(data: np.ndarray) -> bytes:
    """Lower-case words with single spaces between."""
    return b" ".join(_PLAIN[data].tobytes().split())


def sampled_hashes(words: Words, width: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows, and a row of their sampled hashes for each sample."""
    start = np.arange(0, len(words.hash))
    doc_start, doc_end = (np.repeat(x, np.diff(words.first)) for x in (words.first[:-1], words.first[1:]))
    start = start[((start - doc_start) % stride == 0) & (start + width <= doc_end)]
    steps = width  # a walk gets half as far, so it seldom waits at the window's end
    rng = np.random.default_rng(width)
    factors = rng.integers(1, 1 << 63, (SAMPLES, steps), np.uint64) * np.uint64(2) + np.uint64(1)
    # Each sample reads steps close together: one edit then spoils few of the samples.
    reach = min(steps, REACH)
    chosen = np.zeros((SAMPLES, steps), bool)
    for row, begin in zip(chosen, np.linspace(0, steps - reach, SAMPLES).astype(int)):
        row[begin + rng.choice(reach, SAMPLED_STEPS, False)] = True
    coins = rng.integers(1, 1 << 63, steps, np.uint64) * np.uint64(2) + np.uint64(1)
    hashes = np.repeat(np.arange(1, SAMPLES + 1, dtype=np.uint64)[:, None], len(start), 1)
    # The walk moves over pairs of words: it may rest on one word for many steps, and "the" alone says little.
    pairs = words.grams(2)[0]
    at, last = start.copy(), start + width - 2
    for step in range(steps):
        word = pairs[at]
        for sample in np.flatnonzero(chosen[:, step]):
            hashes[sample] += word * factors[sample, step]
        at += (word * coins[step] >> np.uint64(63)).astype(np.int64)
        np.minimum(at, last, out=at)
    return start, mix(hashes)


def index_items(ids: list[int], texts: list[str], shortest: int) -> Items:
    """Index the windows of all items of at least LEAST_WORDS words, and the whole of those from `shortest` words on."""
    packed = pack(pa.array(texts, pa.string()), LOWER_ASCII)
    words = find_words(packed, ALPHANUMERIC)
    n_words = np.diff(words.first)
    windows = [_window(n) if n >= LEAST_WORDS else (0, 0) for n in n_words.tolist()]
    indexes = []
    for width, stride in sorted(set(windows) - {(0, 0)}):
        start, hashes = sampled_hashes(words, width, 1)
        item = np.searchsorted(words.first, start, "right") - 1
        ours = np.array([w == (width, stride) for w in windows])[item]
        item, offset, flat = item[ours], (start - words.first[item])[ours], hashes[:, ours].ravel()
        order = np.argsort(flat, kind="stable")
        seen = np.zeros(1 << FILTER_BITS, bool)
        seen[flat >> np.uint64(64 - FILTER_BITS)] = True
        indexes.append(WindowIndex(width, stride, flat[order], np.tile(item, SAMPLES)[order], np.tile(offset, SAMPLES)[order], seen))
    short = []
    for width in range(shortest, LEAST_WORDS):
        item = np.flatnonzero(n_words == width)
        if len(item):
            hashes = words.grams(width)[0][words.first[item]]
            order = np.argsort(hashes, kind="stable")
            short.append(RunIndex(width, hashes[order], item[order]))
    plain = [_plain(packed.data[a:b]) for a, b in zip(packed.start, packed.end)]
    return Items(np.array(ids, np.int64), plain, n_words, indexes, short)


def _pairs(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in `wanted`, in `ordered`) of all pairs of equal hashes."""
    low, high = np.searchsorted(ordered, wanted), np.searchsorted(ordered, wanted, "right")
    n = high - low
    return np.repeat(np.arange(len(wanted)), n), np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def short_items(words: Words, items: Items) -> np.ndarray:
    """Rows of document, short item and the word where the document first holds the item word for word."""
    found = [np.zeros((0, 3), np.int64)]
    for index in items.short:
        hashes, whole = words.grams(index.width)
        start = np.flatnonzero(whole)
        at, entry = _pairs(index.hashes, hashes[start])
        places = np.stack([words.doc[start[at]], index.item[entry], start[at]], 1)
        found.append(places[np.unique(places[:, :2], axis=0, return_index=True)[1]])
    return np.concatenate(found)


def candidates(words: Words, items: Items) -> np.ndarray:
    """Distinct rows of document, item and the word where the item would begin."""
    found = [np.zeros((0, 3), np.int64)]
    for index in items.indexes:
        start, hashes = sampled_hashes(words, index.width, index.stride)
        sample, at = np.nonzero(index.seen[hashes >> np.uint64(64 - FILTER_BITS)])
        h = hashes[sample, at]
        of, entry = _pairs(index.hashes, h)
        begin = start[at[of]]
        found.append(np.stack([np.searchsorted(words.first, begin, "right") - 1, index.item[entry], begin - index.offset[entry]], 1))
    return np.unique(np.concatenate(found), axis=0)


def edits_within(item: bytes, passage: bytes) -> int:
    """Edit distance between an item and the most similar part of a passage.

    The differences within one column of the distance table are kept as bits
    of two long integers, so each passage character costs a few operations.
    """
    if item in passage:
        return 0
    where: dict[int, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    every, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = every, 0, len(item)
    best = distance
    for c in passage:
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(diagonal | up) & every, up & diagonal
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1 & every, less << 1 & every
        up, down = less | ~(diagonal | more) & every, more & diagonal
        best = min(best, distance)
    return best


def find_items(texts: pa.Array, items: Items, tolerance: float) -> pa.Array:
    """The items that each text holds with at most `tolerance` edits per character; short ones without any."""
    out: list[list[dict]] = []
    for a, b in slices(texts):
        packed = pack(texts[a:b], LOWER_ASCII)
        words = find_words(packed, ALPHANUMERIC)
        here: list[dict[int, dict]] = [{} for _ in range(b - a)]
        tried: dict[tuple, int] = {}
        for doc, item, begin in candidates(words, items).tolist():
            size = int(items.n_words[item])
            slack = int(size * tolerance) + 2
            known = here[doc].get(item)
            if known and known["edits"] == 0 or begin - tried.get((doc, item), -size) <= slack // 2:
                continue  # the same place, seen from another window
            tried[doc, item] = begin
            low, high = max(begin - slack, int(words.first[doc])), min(begin + size + slack, int(words.first[doc + 1]))
            edits = edits_within(items.plain[item], _plain(packed.data[words.start[low] : words.end[high - 1]]))
            if edits <= tolerance * len(items.plain[item]) and (not known or edits < known["edits"]):
                first = max(begin, low) - int(words.first[doc])
                here[doc][item] = {"item_id": int(items.ids[item]), "edits": edits, "first_word": first, "last_word": first + size - 1}
        for doc, item, begin in short_items(words, items).tolist():
            first = begin - int(words.first[doc])
            last = first + int(items.n_words[item]) - 1
            here[doc][item] = {"item_id": int(items.ids[item]), "edits": 0, "first_word": first, "last_word": last}
        out += [list(x.values()) for x in here]
    kind = pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("first_word", pa.int64()), ("last_word", pa.int64())])
    return pa.array(out, pa.list_(kind))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, tolerance: float = 0.2, text: str = "text",
                      shortest: int = 4) -> Column:
    """The benchmark items (item_id, text) found in each document's whole text, as an array.

    A match has the item's id, its edit distance to the most similar passage,
    and the words where that begins and ends. Words are compared without ASCII
    case and punctuation. `tolerance` is the number of edits allowed per
    character. Items are indexed in blocks of bounded size, each compared with
    all documents in the same pass. Null texts match nothing, and null items
    match no text.

    Items of fewer than 8 words match only word for word. Those of fewer than
    `shortest` words are left out, since ordinary text holds such runs by
    chance; their number is logged as a warning.
    """
    spark = documents.sparkSession
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    shortest, left_out = min(max(shortest, 1), LEAST_WORDS), 0

    def matches(block: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        index = index_items(rows["item_id"].to_pylist(), rows["text"].to_pylist(), shortest)
        nonlocal left_out
        left_out += int((index.n_words < shortest).sum())
        shared = spark.sparkContext.broadcast(index)

        @F.arrow_udf(RESULT)
        def found(texts: pa.Array) -> pa.Array:
            return find_items(texts, shared.value, tolerance)

        return found(text)

    found = F.concat(*[matches(b) for b in range(blocks)])
    if left_out:
        log.warning("benchmark items of fewer than %d words, not searched: %d", shortest, left_out)
    return found
