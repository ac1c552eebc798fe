"""How the tokens of two tokenizers lie over each other, counted over a whole corpus.

Both tokenizers cut the same bytes. Two tokens are linked where they share
bytes, and the question for every link is in how many documents of the corpus
that pair of tokens is linked, and whether it is the most frequent pair of its
first token. The pairs of all documents don't fit in memory, so they are
counted by external spilling:

1. Each task encodes its documents in blocks and writes the block's pairs as
   sorted, compressed runs, dealt into parts by the first token. A run keeps
   which documents hold each pair.
2. One task per part merges its runs with a heap. Pairs come in order of the
   first token, so once a token is past, its counts and their maximum are known
   and go back to the runs that asked.
3. Each block adds up the counts that came back for its documents.

What moves between tasks is one number per pair and block, and each run once.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from .running import stored
from .textarrays import pack, slices
from .token_files import TextEncoder

BLOCK_BYTES = 8 << 20
RUN_PAIRS = 1 << 15
#: Pairs gathered before a merge step.
MERGE_PAIRS = 1 << 19

RUNS = "block bigint, run int, part int, low bigint, pairs binary, sizes binary, holders binary, links binary, figures binary"
FIGURES = {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string()}


def _packed(array: np.ndarray) -> bytes:
    return zstandard.compress(array.tobytes(), 3)


def _unpacked(data: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype)


class TokenBytes:
    """The bytes of each token id of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.begin = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        ends = np.cumsum(size)
        return self.data[np.repeat(self.begin[ids] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]


def byte_level_tokens(definition: str) -> TokenBytes:
    """Token bytes of a byte-level vocabulary, which writes each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = json.loads(definition)["model"]["vocab"]
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        if all(c in byte for c in token):  # added tokens are never used
            tokens[i] = bytes(byte[c] for c in token)
    return TokenBytes(tokens)


def piece_tokens(model: SentencePieceProcessor) -> TokenBytes:
    """Token bytes of a vocabulary of pieces, which writes spaces as U+2581 and single bytes as <0xHH>."""
    return TokenBytes([
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(map(model.id_to_piece, range(model.vocab_size())))
    ])


class Pair:
    """Both tokenizers with their vocabularies: A, byte-level, and B, of pieces."""

    def __init__(self, definition: str, model: bytes):
        self.a = TextEncoder(definition)
        self.a.tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_proto=model)
        self.a_bytes, self.b_bytes = byte_level_tokens(definition), piece_tokens(self.b)
        numbers = [str(i) for i in range(max(len(self.a_bytes.size), len(self.b_bytes.size)))]
        self.digits = pa.array([n + mark for mark in ",|;" for n in numbers])


@cache
def shared_pair(definition: str, model: bytes) -> Pair:
    """One pair of tokenizers per Python process."""
    return Pair(definition, model)


def _ends(size: np.ndarray) -> np.ndarray:
    """Mask over all bytes of the last byte of each token."""
    out = np.zeros(int(size.sum()), bool)
    out[np.cumsum(size) - 1] = True
    return out


def align(texts: pa.Array, pair: Pair) -> tuple[dict[str, np.ndarray | list[str]], np.ndarray, np.ndarray]:
    """Figures of each text, and for each link its pair of ids (A in the upper half) and its text.

    A text is empty here if it is null or if the tokens of one side don't join
    to its bytes.
    """
    n = len(texts)
    spaced = pc.binary_join_element_wise("", pc.fill_null(texts, ""), " ")
    ids_a, ids_b = pair.a.encode(spaced), [np.array(x, np.int64) for x in pair.b.encode(pc.fill_null(texts, "").to_pylist(), num_threads=1)]
    data = pack(spaced)
    kept = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) > 0
    for vocabulary, ids in ((pair.a_bytes, ids_a), (pair.b_bytes, ids_b)):
        owner = np.repeat(np.arange(n), [len(x) for x in ids])
        flat = np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.int64)
        size = np.bincount(owner, vocabulary.size[flat], n).astype(np.int64)
        same = size == data.end - data.start
        joined, ends = vocabulary.joined(flat), np.cumsum(size)
        for i in np.flatnonzero(same & kept).tolist():
            same[i] = np.array_equal(joined[ends[i] - size[i] : ends[i]], data.data[data.start[i] : data.end[i]])
        kept &= same
    chosen = np.flatnonzero(kept).tolist()
    count_a, count_b = (np.array([len(ids[i]) if k else 0 for i, k in enumerate(kept)], np.int64) for ids in (ids_a, ids_b))
    a, b = (np.concatenate([np.zeros(0, np.int64), *[ids[i] for i in chosen]]).astype(np.int64) for ids in (ids_a, ids_b))
    ends_a, ends_b = _ends(pair.a_bytes.size[a]), _ends(pair.b_bytes.size[b])
    # Two tokens share the bytes between two neighbouring ends of either side, and each such stretch is one link.
    stretch = np.flatnonzero(ends_a | ends_b)
    at_a, at_b = np.cumsum(ends_a)[stretch] - ends_a[stretch], np.cumsum(ends_b)[stretch] - ends_b[stretch]
    owner = np.repeat(np.arange(n), count_a)[at_a]
    closes = (ends_a & ends_b)[stretch]  # both sides end: a group is complete
    last_a, last_b = at_a[closes], at_b[closes]
    figures = {
        "n_a": count_a, "n_b": count_b, "n_groups": np.bincount(owner[closes], minlength=n), "n_links": np.bincount(owner, minlength=n),
        "groups_sha256": _group_digests(a, b, last_a, last_b, count_a + count_b, pair.digits),
    }
    return figures, a[at_a] << 32 | b[at_b], owner


def _group_digests(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, tokens: np.ndarray, digits: pa.Array) -> list[str]:
    """SHA-256 of each text's groups, written as `a1,a2|b1;a3|b2`; empty for a text without tokens."""
    size, marks = len(digits) // 3, np.zeros(len(a) + len(b), np.int64)
    group_a, group_b = (np.repeat(np.arange(len(last)), np.diff(last, prepend=-1)) for last in (last_a, last_b))
    # Within the joined order, A's tokens come after all B tokens of earlier groups, and B's after all A tokens of their own.
    place_a = np.arange(len(a)) + np.append(0, last_b + 1)[group_a]
    place_b = np.arange(len(b)) + last_a[group_b] + 1
    marks[place_a], marks[place_b] = a, b
    marks[place_a[last_a]] += size
    marks[place_b[last_b]] += 2 * size
    words = digits.take(pa.array(marks)).cast(pa.large_string())
    offsets = pa.array(np.append(0, np.cumsum(tokens)), pa.int64())
    texts = pc.binary_join(pa.LargeListArray.from_arrays(offsets, words), pa.scalar("", pa.large_string()))
    return [hashlib.sha256(t[:-1].encode()).hexdigest() if t else "" for t in texts.to_pylist()]


def _runs(block: int, keys: np.ndarray, docs: np.ndarray, links: np.ndarray, figures: list[dict], parts: int) -> Iterator[pa.RecordBatch]:
    """One block's rows: the figures of its documents, and runs of pairs in order with the documents that hold them."""
    schema = pa.schema([("block", pa.int64()), ("run", pa.int32()), ("part", pa.int32()), ("low", pa.int64()),
                        *[(n, pa.binary()) for n in ("pairs", "sizes", "holders", "links", "figures")]])
    table = pa.concat_tables([pa.table(f, pa.schema(FIGURES.items())) for f in figures]).combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    yield pa.RecordBatch.from_pylist([{"block": block, "run": -1, "figures": sink.getvalue().to_pybytes()}], schema)
    part = (keys >> 32) % parts
    order = np.argsort(keys, kind="stable")
    order = order[np.argsort(part[order].astype(np.uint16 if parts <= 1 << 16 else np.int64), kind="stable")]
    keys, docs, links, part = keys[order], docs[order], links[order], part[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    begins = np.flatnonzero(np.diff(part[first], prepend=-1))
    cuts = np.unique(np.concatenate([begins, np.arange(0, len(first), RUN_PAIRS), [len(first)]]).astype(np.int64))
    ends = np.append(first, len(keys))
    for run, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        s = slice(ends[a], ends[b])
        yield pa.RecordBatch.from_pylist([{
            "block": block, "run": run, "part": int(part[ends[a]]), "low": int(keys[ends[a]]), "pairs": _packed(keys[first[a:b]]),
            "sizes": _packed(np.diff(ends[a : b + 1]).astype("<i4")), "holders": _packed(docs[s].astype("<i4")), "links": _packed(links[s].astype("<i4")),
        }], schema)


def spill_pairs(documents: DataFrame, definition: str, model: bytes, parts: int) -> DataFrame:
    """Encode all documents (doc_id, text) and store their figures and runs of pairs in the shared folder."""
    shared = documents.sparkSession.sparkContext.broadcast((definition, model))  # two vocabulary files

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, block = shared_pair(*shared.value), TaskContext.get().partitionId() << 32
        figures, found, documents, size = [], [], 0, 0
        for batch in batches:
            for a, b in slices(batch["text"]):
                texts = batch["text"][a:b]
                figure, keys, owner = align(texts, pair)
                figures.append({"doc_id": batch["doc_id"][a:b]} | figure)
                order = np.argsort(keys, kind="stable")
                keys, owner = keys[order], owner[order]
                new = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))) if len(keys) else np.zeros(0, np.int64)
                found.append((keys[new], owner[new] + documents, np.diff(np.append(new, len(keys)))))
                documents, size = documents + len(texts), size + (pc.sum(pc.binary_length(texts)).as_py() or 0)
                if size >= BLOCK_BYTES:
                    yield from _runs(block, *map(np.concatenate, zip(*found)), figures, parts)
                    figures, found, documents, size, block = [], [], 0, 0, block + 1
        if figures:
            yield from _runs(block, *map(np.concatenate, zip(*found)), figures, parts)

    return stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(spill, RUNS), "pair_runs")


def count_pairs(runs: Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Merge runs that come in order of their first pair; yields each run again with its pairs' counts, once they are known.

    A run is (first pair, block, run, pairs, documents with each pair in its
    block). It comes back as (block, run, documents with each pair anywhere,
    whether no pair of the same A token has more).
    """
    waiting: list[tuple] = []  # heap by last pair: (last pair, number, block, run, pairs, sizes, counts, best, place)
    number, gathered = 0, 0

    def settle(before: int) -> Iterator[tuple]:
        """Count all pairs of A tokens below `before` and let go of the runs that are complete."""
        spans = [np.searchsorted(w[4], before << 32) for w in waiting]
        parts = [slice(w[8][0], end) for w, end in zip(waiting, spans)]
        keys = np.concatenate([w[4][s] for w, s in zip(waiting, parts)])
        if len(keys):
            distinct, place = np.unique(keys, return_inverse=True)
            counts = np.bincount(place, np.concatenate([w[5][s] for w, s in zip(waiting, parts)])).astype(np.int64)
            token = distinct >> 32
            first = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
            best = counts == np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(token))))
            at = 0
            for w, s, end in zip(waiting, parts, spans):
                mine = place[at : at + s.stop - s.start]
                w[6][s], w[7][s], w[8][0] = counts[mine], best[mine], end
                at += len(mine)
        while waiting and waiting[0][0] >> 32 < before:
            _, _, block, run, _, _, counts, best, _ = heapq.heappop(waiting)
            yield block, run, counts, best

    for low, block, run, pairs, sizes in runs:
        if gathered >= MERGE_PAIRS:
            yield from settle(low >> 32)
            gathered = 0
        heapq.heappush(waiting, (int(pairs[-1]), number, block, run, pairs, sizes, np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool), [0]))
        number, gathered = number + 1, gathered + len(pairs)
    if waiting:
        yield from settle(1 << 30)  # above any token id


def token_links(documents: DataFrame, byte_level: str, pieces: str, parts: int | None = None) -> DataFrame:
    """Align two tokenizers over all documents (doc_id, text); one row per document.

    `byte_level` and `pieces` are the paths of a byte-level tokenizer definition
    (A), which gets each text with a space before it, and of a model of pieces
    (B), which adds that space itself. `n_a` and `n_b` count tokens, `n_links`
    the pairs of tokens that share bytes, and `n_groups` the stretches between
    places where both sides end. `n_best` counts the links whose pair is the most
    frequent one of its A token, ties included, and `count_sum` adds up in how
    many documents each link's pair occurs. `groups_sha256` is a digest of the
    groups' ids. Null and empty texts, and those that a tokenizer changes, have
    no tokens. Repeated rows count as documents of their own.

    `parts` is the number of tasks that count pairs, by default the session's
    number of shuffle partitions.
    """
    spark = documents.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spill_pairs(documents, Path(byte_level).read_text(), Path(pieces).read_bytes(), parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs() -> Iterator[tuple]:
            for batch in batches:
                for low, block, run, pairs, sizes in zip(*(batch[n].to_pylist() for n in ("low", "block", "run", "pairs", "sizes"))):
                    yield low, block, run, _unpacked(pairs, "<i8"), _unpacked(sizes, "<i4")

        for _, merged in groupby(runs(), lambda r: (r[0] >> 32) % parts):
            for block, run, counts, best in count_pairs(merged):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.array([run], pa.int32()), pa.array([_packed(counts)]), pa.array([_packed(best)])], ["block", "run", "counts", "best"])

    runs = rows.where("run >= 0").select("part", "low", "block", "run", "pairs", "sizes")
    counted = runs.repartitionById(parts, "part").sortWithinPartitions("part", "low", "block").mapInArrow(
        count, "block bigint, run int, counts binary, best binary")
    back = rows.select("block", "run", "sizes", "holders", "links", "figures").unionByName(counted, allowMissingColumns=True)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        figures, best_links, sums, asked = None, None, None, None

        def block_rows() -> Iterator[pa.RecordBatch]:
            for batch in figures.append_column("n_best", pa.array(best_links)).append_column("count_sum", pa.array(sums)).to_batches():
                yield batch.select([*list(FIGURES)[:-1], "n_best", "count_sum", "groups_sha256"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["run"] < 0:  # a new block
                    if figures is not None:
                        yield from block_rows()
                    figures = pa.ipc.open_stream(row["figures"]).read_all()
                    best_links, sums = (np.zeros(len(figures), np.int64) for _ in range(2))
                elif row["counts"] is None:
                    asked = row
                else:
                    sizes, holders, links = (_unpacked(asked[n], "<i4") for n in ("sizes", "holders", "links"))
                    counts, best = np.repeat(_unpacked(row["counts"], "<i8"), sizes), np.repeat(_unpacked(row["best"], "?"), sizes)
                    np.add.at(sums, holders, counts * links)
                    np.add.at(best_links, holders, links * best)
        if figures is not None:
            yield from block_rows()

    columns = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    return back.repartition("block").sortWithinPartitions("block", "run", F.col("counts").isNotNull()).mapInArrow(add_up, columns)
