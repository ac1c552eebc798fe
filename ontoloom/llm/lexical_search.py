"""Ranked lexical search over a whole corpus with pair-bound MaxScore.

The index holds the documents in blocks, each with its own posting lists. For a
set of queries, a second table keeps the lists of their terms and, for each
pair of terms that a query combines, the intersection of both lists with the
largest score that any one document gets from the pair. This joint maximum is
often far below the sum of the terms' own maxima, since few documents are best
for both.

A query works through its pairs from strong to weak. Once the joint maxima of
the pairs left can't lift a document over the worst result so far, documents
without a score are skipped, and those with one only stay while they can still
win. Skipping changes no result: ties are kept until the last pair.

Scores are integers, so they are the same on every machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .running import stored
from .textarrays import ALPHANUMERIC, LOWER_ASCII, find_words, pack, per_group, slices

#: A block ends at so many documents, or postings.
BLOCK_DOCUMENTS = 1 << 13
BLOCK_POSTINGS = 1 << 20
#: Queries are searched in groups of about so many characters.
GROUP_CHARACTERS = 1 << 24

INDEX = "documents bigint, words bigint, doc_ids array<bigint>, lengths binary, terms binary, first binary, docs binary, counts binary"
LISTS = "doc_ids array<bigint>, first binary, docs binary, impacts binary, joint binary"


def _arrays(*arrays: np.ndarray) -> list[pa.Array]:
    return [pa.array([a.tobytes()], pa.binary()) for a in arrays]


def _array(row: dict, name: str, dtype: str) -> np.ndarray:
    return np.frombuffer(row[name].as_py(), dtype)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch[name][i] for name in batch.schema.names}


def _in_order(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by key, then document, for documents in ascending order, and where new (key, document) pairs begin in it."""
    order = np.argsort(keys, kind="stable")
    key, doc = keys[order], docs[order]
    new = np.ones(len(order), bool)
    new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    return order, np.flatnonzero(new)


def build_index(documents: DataFrame) -> DataFrame:
    """Posting lists of all documents (doc_id, text), one row per block of documents, stored in the shared folder.

    Terms are runs of ASCII letters, digits and non-ASCII characters, compared
    without ASCII case and kept as 64-bit hashes. Documents without a term,
    null texts included, are not in the index. Repeated rows are documents of
    their own.
    """

    def block(parts: list[tuple]) -> pa.RecordBatch:
        ids, lengths, terms, docs, counts = zip(*parts)
        at = np.cumsum([0, *map(len, lengths)])
        lengths, terms, counts = map(np.concatenate, (lengths, terms, counts))
        docs = np.concatenate([d + a for d, a in zip(docs, at)]).astype(np.int32)
        order = np.argsort(terms, kind="stable")
        terms = terms[order]
        first = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
        lists = _arrays(lengths.astype("<i8"), terms[first], np.append(first, len(terms)).astype("<i4"), docs[order], counts[order].astype("<i4"))
        ids = pa.concat_arrays(ids)
        return pa.RecordBatch.from_arrays(
            [pa.array([len(lengths)]), pa.array([int(lengths.sum())]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *lists],
            ["documents", "words", "doc_ids", "lengths", "terms", "first", "docs", "counts"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, documents, postings = [], 0, 0
        for batch in batches:
            for a, b in slices(batch["text"]):
                words = find_words(pack(batch["text"][a:b], LOWER_ASCII), ALPHANUMERIC)
                n = np.diff(words.first)
                full = n > 0
                if not full.any():
                    continue
                order, begin = _in_order(words.hash, words.doc)
                place = np.cumsum(full) - 1
                chosen = order[begin]
                ids = batch["doc_id"][a:b].filter(pa.array(full))
                parts.append((ids, n[full], words.hash[chosen], place[words.doc[chosen]], np.diff(np.append(begin, len(order)))))
                documents, postings = documents + len(ids), postings + len(begin)
                if documents >= BLOCK_DOCUMENTS or postings >= BLOCK_POSTINGS:
                    yield block(parts)
                    parts, documents, postings = [], 0, 0
        if parts:
            yield block(parts)

    return stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX), "search_index")


@dataclass
class Queries:
    """Queries as pairs of terms: pair i of a query has places 2 * i and 2 * i + 1 in `term`, of which the last may be void."""

    texts: list[str]
    term: np.ndarray  # place in `terms`, -1 for none
    weight: np.ndarray  # weight of the term times its number in the query
    first: np.ndarray  # query i has pairs first[i] to first[i + 1]
    terms: np.ndarray  # sorted hashes


def _query_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(pack(pa.array(texts, pa.string()), LOWER_ASCII), ALPHANUMERIC)
    return words.hash, words.doc


def documents_with(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents of the index each of the sorted hashed terms occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms), np.int64)
        for row in _rows(batches):
            held, first = _array(row, "terms", "<u8"), _array(row, "first", "<i4")
            at = np.minimum(np.searchsorted(held, terms), len(held) - 1)
            found += np.where(held[at] == terms, np.diff(first)[at], 0)
        full = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(found[full])], ["term", "n"])

    counts = index.select("terms", "first").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(terms), np.int64)
    out[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return out


def pair_terms(texts: list[str], terms: np.ndarray, with_term: np.ndarray, documents: int) -> Queries:
    """Weigh the terms of each query by rarity and pair them, the two heaviest first."""
    rarity = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in with_term.tolist()], np.int64)
    hashes, owner = _query_words(texts)
    order, begin = _in_order(hashes, owner)
    place, owner = np.searchsorted(terms, hashes[order[begin]]), owner[order[begin]]
    weight = rarity[place] * np.diff(np.append(begin, len(order)))
    rank = np.lexsort((place, -weight, owner))
    place, weight, owner = place[rank], weight[rank], owner[rank]
    size = np.bincount(owner, minlength=len(texts))
    pairs = (size + 1) // 2
    first = np.append(0, np.cumsum(pairs))
    at = 2 * first[owner] + np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
    term, weights = np.full(2 * first[-1], -1), np.zeros(2 * first[-1], np.int64)
    term[at], weights[at] = place, weight
    return Queries(texts, term, weights, first, terms)


def pair_lists(index: DataFrame, queries: Queries, documents: int, words: int) -> DataFrame:
    """For each block the impacts of the queries' terms and the joint maximum of each pair, stored in the shared folder.

    An impact is what one document gets from a term of weight 1.
    """
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def joint_maxima(first: np.ndarray, docs: np.ndarray, impacts: np.ndarray, most: np.ndarray, q: Queries) -> np.ndarray:
        out = np.zeros(len(q.term) // 2, np.int64)
        for pair, (a, b, wa, wb) in enumerate(zip(q.term[::2].tolist(), q.term[1::2].tolist(), q.weight[::2].tolist(), q.weight[1::2].tolist())):
            out[pair] = max(wa * most[a], wb * most[b] if b >= 0 else 0)
            if b >= 0 and most[a] and most[b]:
                (short, ws), (long, wl) = sorted(((a, wa), (b, wb)), key=lambda x: first[x[0] + 1] - first[x[0]])
                s, t = slice(first[short], first[short + 1]), slice(first[long], first[long + 1])
                at = np.minimum(np.searchsorted(docs[t], docs[s]), first[long + 1] - first[long] - 1)
                both = docs[t][at] == docs[s]  # the intersection of both lists
                if both.any():
                    out[pair] = max(out[pair], int((ws * impacts[s][both] + wl * impacts[t][at[both]]).max()))
        return out

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        for row in _rows(batches):
            held, first, docs, counts = (_array(row, n, t) for n, t in (("terms", "<u8"), ("first", "<i4"), ("docs", "<i4"), ("counts", "<i4")))
            at = np.minimum(np.searchsorted(held, q.terms), len(held) - 1)
            size = np.where(held[at] == q.terms, np.diff(first)[at], 0)
            begin = np.append(0, np.cumsum(size))
            chosen = np.repeat(first[at] - begin[:-1], size) + np.arange(begin[-1])
            docs, tf = docs[chosen], counts[chosen].astype(np.int64)
            length = 75 + 25 * _array(row, "lengths", "<i8")[docs] * documents // words
            impacts = 1_000_000_000 * tf // (1000 * tf + 12 * length)
            most = np.zeros(len(size), np.int64)
            most[size > 0] = np.maximum.reduceat(impacts, begin[:-1][size > 0]) if len(impacts) else 0
            joint = joint_maxima(begin, docs, impacts, most.tolist(), q)
            ids = row["doc_ids"].values
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *_arrays(begin, docs, impacts, joint)],
                ["doc_ids", "first", "docs", "impacts", "joint"])

    return stored(index.mapInArrow(narrow, LISTS), "pair_lists")


def _best(docs: np.ndarray, scores: np.ndarray, ids: pa.Array, k: int) -> np.ndarray:
    """Places of the k best scores; of equal ones, those with the smallest ids, null last."""
    if len(docs) > k:
        kept = scores >= np.partition(scores, -k)[-k]
        places = np.flatnonzero(kept)
    else:
        places = np.arange(len(docs))
    chosen = ids.take(pa.array(docs[places]))
    order = np.lexsort((chosen.fill_null(0).to_numpy(), chosen.is_null().to_numpy(zero_copy_only=False), -scores[places]))
    return places[order[:k]]


def search_block(first: np.ndarray, docs: np.ndarray, impacts: np.ndarray, joint: np.ndarray, terms: np.ndarray, weights: np.ndarray,
                 documents: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block, with their scores, that can be among the k best of a query and score `least` or more.

    `joint` has the joint maximum of each of the query's pairs in this block.
    """
    left, scores, candidates = int(joint.sum()), np.zeros(documents, np.int64), None
    for pair in np.argsort(-joint, kind="stable").tolist():
        if candidates is None and left < least:  # documents without a score can't win any more
            candidates = np.flatnonzero(scores)
        if candidates is not None:
            candidates = candidates[scores[candidates] + left >= least]
            if not len(candidates):
                break
        for place in (2 * pair, 2 * pair + 1):
            term, weight = terms[place], weights[place]
            listed = slice(first[term], first[term + 1]) if term >= 0 else slice(0, 0)
            if listed.start == listed.stop:
                continue
            if candidates is None:
                scores[docs[listed]] += weight * impacts[listed]
            else:
                at = np.minimum(np.searchsorted(docs[listed], candidates), listed.stop - listed.start - 1)
                scores[candidates] += np.where(docs[listed][at] == candidates, weight * impacts[listed][at], 0)
        left -= int(joint[pair])
        held = scores if candidates is None else scores[candidates]
        if len(held) >= k:
            least = max(least, int(np.partition(held, -k)[-k]))
    found = np.flatnonzero(scores) if candidates is None else candidates
    found = found[scores[found] >= max(least, 1)]
    return found, scores[found]


def _highest(kept: np.ndarray, new: np.ndarray, k: int) -> np.ndarray:
    """The k highest of two arrays of scores."""
    both = np.append(kept, new)
    return np.partition(both, -k)[-k:] if len(both) > k else both


def _first_k(rows: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first k rows of each query, with their rank; tasks drop what can't be among them before the shuffle."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)


def least_scores(lists: DataFrame, queries: Queries, k: int) -> np.ndarray:
    """For each query a score that k documents reach: the k-th highest joint maximum over all blocks, 0 with fewer blocks."""
    first = queries.first

    def strongest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * (len(first) - 1)
        for row in _rows(batches):
            joint = per_group(np.maximum, _array(row, "joint", "<i8"), first, 0)
            best = [_highest(b, j, k) for b, j in zip(best, joint)]
        query = np.repeat(np.arange(len(best)), [len(b) for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(np.concatenate([np.zeros(0, np.int64), *best]))], ["query", "score"])

    ranked = _first_k(lists.select("joint").mapInArrow(strongest, "query bigint, score bigint"), k, F.desc("score"))
    found = ranked.where(F.col("rank") == k).select("query", "score").toArrow()
    out = np.zeros(len(first) - 1, np.int64)
    out[found["query"].to_numpy()] = found["score"].to_numpy()
    return out


def _search_group(index: DataFrame, items: pa.Table, documents: int, words: int, k: int) -> DataFrame:
    """The k best documents of each query of one group: `query` (its place in the group), `rank`, `doc_id` and `score`."""
    spark, texts = index.sparkSession, items["text"].to_pylist()
    terms = np.unique(_query_words(texts)[0])
    queries = pair_terms(texts, terms, documents_with(index, terms), documents)
    lists = pair_lists(index, queries, documents, words)
    shared = spark.sparkContext.broadcast((queries, least_scores(lists, queries, k)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q, least = shared.value
        best = [np.zeros(0, np.int64)] * len(q.texts)
        for row in _rows(batches):
            first, docs, impacts, joint = (_array(row, n, t) for n, t in (("first", "<i8"), ("docs", "<i4"), ("impacts", "<i8"), ("joint", "<i8")))
            ids = row["doc_ids"].values
            for i, (a, b) in enumerate(zip(q.first[:-1].tolist(), q.first[1:].tolist())):
                reached = max(int(least[i]), int(best[i].min()) if len(best[i]) == k else 0)
                found, scores = search_block(first, docs, impacts, joint[a:b], q.term[2 * a : 2 * b], q.weight[2 * a : 2 * b], len(ids), k, reached)
                if not len(found):
                    continue
                top = _best(found, scores, ids, k)
                best[i] = _highest(best[i], scores[top], k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(top), i)), ids.take(pa.array(found[top])), pa.array(scores[top])], ["query", "doc_id", "score"])

    found = lists.mapInArrow(search, "query bigint, doc_id bigint, score bigint")
    return _first_k(found, k, F.desc("score"), F.asc_nulls_last("doc_id"))


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents (doc_id, text) of each query (item_id, text): `item_id`, `rank` from 1, `doc_id` and `score`.

    The score of a document sums weight * (10^9 * tf div (1000 * tf + 12 * m))
    over the query's terms, repeats included. tf counts the term in the
    document, m grows with the document's length, and a term's weight falls with
    the number of documents that hold it. Only scores above 0 count; equal ones
    are ranked by ascending doc_id, null last. A query without a known term has
    no rows, and neither has a null text. Equal rows of `queries` count once.
    """
    spark = documents.sparkSession
    index = build_index(documents)
    totals = index.agg(F.sum("documents"), F.sum("words")).first()
    wanted = stored(queries.where(F.col("text").isNotNull()).select("item_id", "text").distinct(), "queries")
    groups = (wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_CHARACTERS + 1
    found = []
    for group in range(groups if totals[0] else 0):
        items = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).toArrow()
        if len(items):
            names = spark.createDataFrame(pa.table({"query": np.arange(len(items)), "item_id": items["item_id"]}))
            ranked = _search_group(index, items, *totals, k)
            found.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return wanted.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    return reduce(DataFrame.unionByName, found)
