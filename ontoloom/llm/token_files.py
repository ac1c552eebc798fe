"""Token ids of a corpus in compressed binary files that many readers can share.

A file holds whole documents in id order. One frequency table serves all its
blocks. Each block of tokens is coded on its own and has a checksum, and the
index says where it begins and which token it starts with, so blocks can be read
in parallel or from the middle.

Layout: magic, coded blocks, the index as JSON, the arrays it describes
(document ids, which of them are null, document lengths, symbols, frequencies),
the lengths of both (8 bytes each), magic. All numbers are little-endian.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .rans import FrequencyTable, decode, encode, scaled_table, slot_index
from .shared_files import new_file, read_file, write_with_manifest

MAGIC = b"TOKRANS1"
END_ID = 0
BLOCK_TOKENS = 1 << 20
FILE_TOKENS = 1 << 24
REMEMBERED_WORDS = 1 << 20
SIGNS = ".,;:!?"
MANIFEST = "part int, number int, name string, documents bigint, tokens bigint"
ARRAYS = {"ids": "<i8", "null_ids": "u1", "lengths": "<i8", "symbols": "<u4", "frequencies": "<u4"}


class TextEncoder:
    """Encodes whole texts with the tokenizers library, remembering words it has seen.

    Byte-level tokenizers with the usual split pattern begin a new piece at
    every space or line end that follows a word, and between a word and a sign
    after it. The ids of such a text are those of its words, each with the
    space or line end before it, so every word is encoded once. Texts with
    white space in a row or with special tokens, and all texts for other kinds
    of tokenizers, are encoded whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_word = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not (
            split.get("add_prefix_space") or parts.get("normalizer") or parts["model"].get("dropout"))
        special = [re.escape(t["content"]) for t in parts.get("added_tokens", [])]
        self.whole = "|".join([r"[\s\v\x{85}\p{Z}]{2}", *special])
        self.known: dict[str, bytes] = {}
        self.signs = dict(zip(SIGNS, self._ids(list(SIGNS))))

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words; those of a word with a sign at its end are made of both parts."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known = self.known
        new = {w for w in words if w not in known}
        signed = {w for w in new if w[-1:] in self.signs and w[:-1].isalpha()}
        plain = (new - signed) | {w[:-1] for w in signed if w[:-1] not in known}
        # ASCII letters are their own byte-level form, with the space before them as \u0120: the model alone can take them.
        letters = [w for w in plain if w.isascii() and w.isalpha()]
        merge = self.tokenizer.model.tokenize
        known.update({w: array("I", [t.id for t in merge("\u0120" + w)]).tobytes() for w in letters})
        plain = list(plain.difference(letters))
        known.update(zip(plain, self._ids([w if w.startswith("\n") else " " + w for w in plain])))
        known.update({w: known[w[:-1]] + self.signs[w[-1]] for w in signed})

    def _by_word(self, texts: pa.Array) -> list[np.ndarray]:
        # Every text gets a line end in front, whose one token is taken off again.
        lines = pc.replace_substring(pc.binary_join_element_wise("", texts, "\n"), "\n", " \n")
        split = pc.split_pattern(lines, " ")
        words = pc.dictionary_encode(split.flatten())
        distinct = words.dictionary.to_pylist()
        self._learn(distinct)
        ids = [self.known[w] for w in distinct]
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begin, flat = np.cumsum(size) - size, np.frombuffer(b"".join(ids), "<u4")
        word = words.indices.to_numpy()
        first = split.offsets.to_numpy() - split.offsets[0].as_py()
        n = size[word]
        n[first[:-1]] = 0  # nothing stands before the first line end
        ends = np.append(0, np.cumsum(n))
        tokens = flat[np.repeat(begin[word] - ends[:-1], n) + np.arange(ends[-1])]
        return [tokens[a + 1 : b] for a, b in zip(ends[first[:-1]].tolist(), ends[first[1:]].tolist())]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text; none for a null."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False) if self.by_word else np.ones(len(texts), bool)
        out = self._by_word(texts) if not whole.all() else [None] * len(texts)
        at = np.flatnonzero(whole)
        for i, ids in zip(at.tolist(), self._ids(texts.take(pa.array(at)).to_pylist())):
            out[i] = np.frombuffer(ids, "<u4")
        return out


@cache
def shared_encoder(definition: str) -> TextEncoder:
    """One encoder per Python process, so that later tasks know the words of earlier ones."""
    return TextEncoder(definition)


def write_file(folder: str, name: str, ids: list[int | None], documents: list[np.ndarray], block_tokens: int) -> int:
    """Write one file of whole documents and return its number of tokens."""
    tokens = np.concatenate([*documents, np.zeros(0, np.uint32)])
    table = scaled_table(tokens)
    arrays = {
        "ids": [i or 0 for i in ids], "null_ids": [i is None for i in ids], "lengths": [len(d) for d in documents],
        "symbols": table.symbols, "frequencies": table.frequency,
    }
    with new_file(folder, name) as out:
        out.write(MAGIC)
        blocks, at = [], len(MAGIC)
        for begin in range(0, len(tokens), block_tokens):
            block = tokens[begin : begin + block_tokens]
            data = encode(block, table)
            blocks.append({"at": at, "bytes": len(data), "first_token": begin, "tokens": len(block), "crc32": zlib.crc32(data)})
            at += len(data)
            out.write(data)
        index = json.dumps({"bits": table.bits, "blocks": blocks, "sizes": {n: len(a) for n, a in arrays.items()}}).encode()
        packed = b"".join(np.asarray(a).astype(ARRAYS[n]).tobytes() for n, a in arrays.items())
        out.write(index + packed + np.array([len(index), len(packed)], "<i8").tobytes() + MAGIC)
    return len(tokens)


def read_documents(folder: str, name: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Ids and tokens of a file's documents in order, decoding one block at a time."""
    with read_file(folder, name) as file:
        tail = 16 + len(MAGIC)
        ending = file.read_at(tail, file.size() - tail)
        if ending[16:] != MAGIC:
            raise ValueError(f"{name} is not a complete token file")
        n_index, n_packed = np.frombuffer(ending[:16], "<i8").tolist()
        rest = file.read_at(n_index + n_packed, file.size() - tail - n_index - n_packed)
        index, at, arrays = json.loads(rest[:n_index]), n_index, {}
        for key, kind in ARRAYS.items():
            arrays[key] = np.frombuffer(rest, kind, index["sizes"][key], at)
            at += arrays[key].nbytes
        table = FrequencyTable(arrays["symbols"], arrays["frequencies"], index["bits"])
        slots = slot_index(table)
        blocks, ready = iter(index["blocks"]), np.zeros(0, np.uint32)
        for doc_id, null, length in zip(*(arrays[k].tolist() for k in ("ids", "null_ids", "lengths"))):
            parts, missing = [ready[:length]], length - len(ready)
            ready = ready[length:]
            while missing > 0:
                b = next(blocks)
                data = file.read_at(b["bytes"], b["at"])
                if zlib.crc32(data) != b["crc32"]:
                    raise ValueError(f"block at byte {b['at']} of {name} is damaged")
                block = decode(data, b["tokens"], table, slots)
                parts.append(block[:missing])
                ready, missing = block[missing:], missing - len(block)
            yield None if null else doc_id, np.concatenate(parts)


def write_tokens(documents: DataFrame, tokenizer: str, folder: str, file_tokens: int = FILE_TOKENS,
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Tokenize documents (doc_id, text) into files below `folder`, in ascending doc_id order, and return the manifest.

    `tokenizer` is the JSON definition of a tokenizer. Every document ends with
    id 0; a null text has only that. Documents that share an id are ordered by
    a hash of their text, and null ids come first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, size = TaskContext.get().partitionId(), 0, 0
        encoder, end = shared_encoder(shared.value), np.array([END_ID], np.uint32)
        ids, tokens = [], []

        def flush() -> pa.RecordBatch:
            name = f"tokens-{part:06d}-{number:05d}.bin"
            row = [part, number, name, len(ids), write_file(folder, name, ids, tokens, block_tokens)]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(row, (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()))],
                ["part", "number", "name", "documents", "tokens"])

        for batch in batches:
            for doc_id, encoded in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids.append(doc_id)
                tokens.append(np.append(encoded, end))
                size += len(tokens[-1])
                if size >= file_tokens:
                    yield flush()
                    ids, tokens, number, size = [], [], number + 1, 0
        if ids:
            yield flush()

    order = ["doc_id", "_text_hash"]
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_text_hash"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    return write_with_manifest(rows, folder, write, MANIFEST)


def read_tokens(manifest: DataFrame, folder: str, with_ids: bool = True) -> DataFrame:
    """Documents of the files in a manifest: doc_id, `start`, `n_tokens`, `ids_crc32` and, if wanted, `ids`.

    `start` counts the tokens of all documents before. The checksum is over
    the ids as 32-bit integers.
    """
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.select("name", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()}
    kinds |= {"ids": pa.list_(pa.int64())} if with_ids else {}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_batch = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds.values())], list(kinds))
        for batch in batches:
            for name, start in zip(batch["name"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                for doc_id, ids in read_documents(folder, name):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids), *[ids] * with_ids))
                    start += len(ids)
                    if len(rows) == 1000:
                        yield as_batch(rows)
                        rows = []
                if rows:
                    yield as_batch(rows)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    return files.repartition(max(1, manifest.count())).mapInArrow(read, schema)  # a task for each file
