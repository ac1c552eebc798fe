"""Near-duplicate documents by consistent weighted sampling.

A document is a set of five-word shingles, each weighted by how rare its words
are in the corpus; a shingle that occurs again counts as another one. Weighted
samples of two documents agree with a probability equal to their weighted
Jaccard similarity, so documents that share a whole band of samples are
candidates. Candidates are verified on their full texts, and verified links
are joined to classes.

Texts that share a band are a bucket. Each is first compared with the central
text of its buckets, and what is similar becomes one class. Buckets that then
hold one class are done. In all others every text is compared with every text of
another class, so no link is lost, however large the bucket. These comparisons
are matrix products over blocks of texts, so memory is bounded and blocks are
spread over tasks, but their number grows with the square of such a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.closure import connected_components
from ..operators.sizing import join_spread
from .running import stored
from .textarrays import ALPHANUMERIC, LOWER_ASCII, find_words, mix, pack, per_group, repeated, slices

SHINGLE = 5
BANDS = 14
BAND_SAMPLES = 4
IDF_BITS = 20
SAMPLES = BANDS * BAND_SAMPLES
PAIRS_A_TEXT = 1000
#: Central texts that each text is compared with at first.
COMPARED = 3
#: Larger buckets are compared in blocks of about this many texts.
BLOCK_TEXTS = 500
#: Texts of small buckets that are handed to Python together.
BATCH_TEXTS = 250
#: Cells of the matrices that hold a part of the shingles of two blocks.
MATRIX_CELLS = 1 << 21

DRAWS = 1 << 16


@cache
def _draws() -> np.ndarray:
    """For each sample the random numbers of every hashed shingle: 1 / r, beta, r, and log c - r."""
    rng = np.random.default_rng(7)
    shape = SAMPLES, DRAWS
    r, c, beta = (f(*p, size=shape).astype(np.float32) for f, p in ((rng.gamma, (2, 1)), (rng.gamma, (2, 1)), (rng.uniform, (0, 1))))
    return np.stack([1 / r, beta, r, np.log(c) - r], axis=1)


def texts_with(documents: DataFrame, keys: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, int]:
    """In how many texts each hashed key occurs, and the number of texts.

    `keys` gives the owners and 64-bit hashes of the keys of some texts. Tasks
    add up their own documents first; at most one row per bucket comes to
    Spark's driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(1 << IDF_BITS, np.int64), 0
        for batch in batches:
            column = batch["text"]
            texts += len(column) - column.null_count
            for a, b in slices(column):
                owner, hashes = keys(column[a:b])
                pairs = np.unique(owner << IDF_BITS | (hashes >> np.uint64(64 - IDF_BITS)).astype(np.int64))
                seen += np.bincount(pairs & ((1 << IDF_BITS) - 1), minlength=len(seen))
        full = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(full, -1)), pa.array(np.append(seen[full], texts))], ["bucket", "n"])

    counts = documents.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    bucket, n = counts["bucket"].to_numpy(), counts["n"].to_numpy()
    found = np.zeros(1 << IDF_BITS)
    found[bucket[bucket >= 0]] = n[bucket >= 0]
    return found, int(n[bucket < 0].sum())


def word_rarity(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of each hashed word over all documents, from 1 (in every one) to 2 (in one).

    The narrow range keeps an edited copy similar to its original even though
    edits mostly put rare words in the place of common ones.
    """

    def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = find_words(pack(texts, LOWER_ASCII), ALPHANUMERIC)
        return words.doc, words.hash

    with_word, texts = texts_with(documents, words_of)
    return (2 - np.log(with_word + 1) / np.log(texts + 2)).astype(np.float32)


def shingles(texts: pa.Array, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their weights, and where each text's shingles begin.

    A shingle weighs the sum of its words' rarities: were words independent,
    that would be its own inverse document frequency. A text of one to four
    words is a single shingle.
    """
    words = find_words(pack(texts, LOWER_ASCII), ALPHANUMERIC)
    doc, rare = words.doc, rarity[words.hash >> np.uint64(64 - IDF_BITS)]
    n = np.diff(words.first)
    grams, whole = words.grams(SHINGLE)
    weight = np.zeros(len(grams), np.float32)
    for i in range(SHINGLE):
        weight += rare[i : i + len(grams)]
    at = np.flatnonzero(whole)
    grams, weight, owner = grams[at], weight[at], doc[at]
    short = np.flatnonzero((n > 0) & (n < SHINGLE))
    if len(short):
        place = np.arange(len(doc)) - words.first[doc]
        spread = mix(words.hash + place.astype(np.uint64))
        extra = per_group(np.add, spread, words.first, 0)[short]
        order = np.argsort(np.append(owner, short), kind="stable")
        grams = np.append(grams, mix(extra))[order]
        weight = np.append(weight, per_group(np.add, rare, words.first, 0)[short])[order]
        owner = np.append(owner, short)[order]
    key = grams ^ mix(owner.astype(np.uint64) + np.uint64(1))
    again = np.flatnonzero(repeated(key))
    if len(again):
        order = again[np.argsort(key[again], kind="stable")]
        new = np.append(True, key[order][1:] != key[order][:-1])
        occurrence = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        grams[order] = np.where(occurrence > 0, mix(grams[order] + occurrence.astype(np.uint64)), grams[order])
    return grams, weight, np.searchsorted(owner, np.arange(len(texts) + 1))


def signatures(texts: pa.Array, rarity: np.ndarray) -> pa.Array:
    """The samples of each text, two bytes each; null for a text without words.

    For each sample every shingle draws a value that depends on its hash and
    weight alone, and the smallest stands for the text.
    """
    parts, present = [np.zeros((0, SAMPLES), np.uint16)], [np.zeros(0, bool)]
    for a, b in slices(texts, 1 << 19):
        grams, weight, first = shingles(texts[a:b], rarity)
        log_weight, column = np.log(np.maximum(weight, 1e-6)), (grams >> np.uint64(48)).astype(np.intp)
        out = np.zeros((b - a, SAMPLES), np.uint16)
        for k, (rate, beta, r, log_c) in enumerate(_draws()):
            beta = beta[column]
            drawn = log_c[column] - r[column] * (np.floor(log_weight * rate[column] + beta) - beta)
            lowest = per_group(np.minimum, drawn, first, 0).view(np.uint32)
            out[:, k] = mix(lowest.astype(np.uint64)) >> np.uint64(48)
        parts.append(out)
        present.append(np.diff(first) > 0)
    flat, full = np.concatenate(parts), np.concatenate(present)
    rows = pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * SAMPLES), len(flat), [None, pa.py_buffer(flat.tobytes())]).cast(pa.binary())
    return pc.if_else(pa.array(full), rows, pa.scalar(None, pa.binary()))


def sampled(signature: pa.Array) -> np.ndarray:
    """Signatures without nulls as a matrix, one row of samples per text."""
    return np.frombuffer(b"".join(signature.to_pylist()), np.uint16).reshape(len(signature), SAMPLES)


def band_hashes(signature: pa.Array) -> pa.Array:
    """A hash of each band's samples for each text."""
    samples = sampled(signature).astype(np.uint64).reshape(-1, BANDS, BAND_SAMPLES)
    out = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(samples), 0)
    for k in range(BAND_SAMPLES):
        out = mix(out * np.uint64(31) + samples[:, :, k])
    offsets = pa.array(np.arange(len(out) + 1, dtype=np.int32) * BANDS)
    return pa.ListArray.from_arrays(offsets, pa.array(out.ravel().view(np.int64)))


def similarities(left: pa.Array, right: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts; 0 if both have no words."""
    out = np.zeros(len(left))
    for a, b in slices(left):
        n, sides = b - a, [shingles(x[a:b], rarity) for x in (left, right)]
        owner = np.concatenate([np.repeat(np.arange(n), np.diff(first)) for _, _, first in sides])
        weight = np.concatenate([w for _, w, _ in sides])
        shared = repeated(np.concatenate([g for g, _, _ in sides]) ^ mix(owner.astype(np.uint64) + np.uint64(1)))
        both, total = np.bincount(owner, weight * shared, n) / 2, np.bincount(owner, weight, n)
        out[a:b] = both / np.maximum(total - both, 1e-9)
    return out


def shared_weights(owner: np.ndarray, grams: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """The weight of the shingles that each two of n texts share, as a matrix."""
    at = np.flatnonzero(repeated(grams))
    column = np.unique(grams[at], return_inverse=True)[1]
    at, column = at[np.argsort(column)], np.sort(column)
    out, width = np.zeros((n, n)), max(1, MATRIX_CELLS // n)
    for low in range(0, column[-1] + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        here = np.zeros((n, min(width, column[-1] + 1 - low)))
        weighted = np.zeros_like(here)
        here[owner[at[a:b]], column[a:b] - low] = 1
        weighted[owner[at[a:b]], column[a:b] - low] = weight[at[a:b]]
        out += weighted @ here.T
    return out


def joined_classes(bucket: np.ndarray, grp: np.ndarray, texts: pa.Array, rarity: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Classes that similar texts of a bucket join, each with the smallest class that it is joined to.

    All texts of a bucket are compared with all of its other classes. Rows are ordered by bucket.
    """
    parts = [shingles(texts[a:b], rarity) for a, b in slices(texts)]
    grams, weight = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    first = np.append(0, np.cumsum(np.concatenate([np.diff(p[2]) for p in parts])))
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    found = [(grp[:0], grp[:0])]
    for a, b in zip(cuts, np.append(cuts[1:], len(bucket))):
        classes, label = np.unique(grp[a:b], return_inverse=True)
        if len(classes) == 1:
            continue
        owner, span = np.repeat(np.arange(b - a), np.diff(first[a : b + 1])), slice(first[a], first[b])
        both, total = shared_weights(owner, grams[span], weight[span], b - a), np.bincount(owner, weight[span], b - a)
        left, right = np.nonzero(both >= threshold * np.maximum(total[:, None] + total - both, 1e-9))
        least, before = np.arange(len(classes)), None
        while before is None or (least != before).any():
            before = least.copy()
            np.minimum.at(least, label[left], before[label[right]])
        found.append((classes[least < np.arange(len(classes))], classes[least[least < np.arange(len(classes))]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def mixed_buckets(texts: DataFrame) -> DataFrame:
    """Rows (node, grp, band, n) of the buckets that hold several classes, n texts each.

    `texts` has `node`, `signature` and class `grp`.
    """

    @F.arrow_udf("array<bigint>")
    def bands(signature: pa.Array) -> pa.Array:
        return band_hashes(signature)

    member = texts.select("node", "grp", F.explode(bands("signature")).alias("band"))
    buckets = member.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("grp").alias("least"), F.max("grp").alias("most"))
    return stored(member.join(buckets.where("least != most").select("band", "n"), "band"), "buckets")


def pairs_to_compare(member: DataFrame) -> DataFrame:
    """Pairs (node, other) that are compared first, at most COMPARED for each text of `mixed_buckets`.

    `other` is the text of a bucket that shares most buckets with many texts,
    which in a group of edited copies is the original. Of several, those come
    first that are central in most buckets of the text. Whatever these pairs
    leave apart is compared by `links_between_classes`.
    """
    ranked = member.join(member.groupBy("node").agg(F.sum("n").alias("company")), "node")
    central = ranked.groupBy("band").agg(F.max_by("node", F.struct("company", "node")).alias("other"))
    met = member.join(central, "band").where("node != other").groupBy("node", "other").agg(F.count(F.lit(1)).alias("times"))
    best = met.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("times", "other")), asc=False).alias("met"))
    return best.select("node", F.explode(F.slice("met", 1, COMPARED)["other"]).alias("other"))


def links_between_classes(member: DataFrame, content: DataFrame, joined: Callable) -> DataFrame:
    """Pairs (a, b) of classes with similar texts in a bucket, from comparing all texts of `mixed_buckets`.

    A bucket of more than BLOCK_TEXTS texts is cut into blocks, and each two
    blocks are compared in a task of their own.
    """
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS)
    dealt = member.withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = stored(
        dealt.where((blocks == 1) | (F.col("block") != F.col("other")))
        .select("node", "grp", F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("bucket")),
        "blocks",
    )
    batches = dealt.count() // BATCH_TEXTS + 1

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("bucket").combine_chunks()
        a, b = joined(rows["bucket"].to_numpy(), rows["grp"].to_numpy(), pa.concat_arrays(rows["text"].chunks))
        return pa.table({"a": a, "b": b})

    batch = F.pmod("bucket", F.lit(batches)).alias("batch")
    return dealt.join(content, "node").select("bucket", "grp", "text", batch).groupBy("batch").applyInArrow(compare, "a bigint, b bigint").distinct()


def similar_pairs(pairs: DataFrame, content: DataFrame, similarity: Callable, threshold: float) -> DataFrame:
    """The pairs (node, other) whose texts have at least this similarity.

    A text that many others are compared with is repeated for every
    PAIRS_A_TEXT of them, so that no task gets them all.
    """
    copies = F.floor(F.col("pairs") / PAIRS_A_TEXT)
    counts = pairs.groupBy("other").agg(F.count(F.lit(1)).alias("pairs"))
    others = content.withColumnRenamed("node", "other").join(counts, "other").select(
        "other", F.col("text").alias("other_text"), F.explode(F.sequence(F.lit(0), copies)).alias("copy"))
    dealt = join_spread(pairs, counts, "other", pairs.count()).withColumn("copy", F.pmod(F.xxhash64("node"), copies + 1))
    return (
        dealt.join(content, "node").join(others, ["other", "copy"])
        .where(similarity("text", "other_text") >= threshold).select(F.col("node").alias("a"), F.col("other").alias("b"))
    )


def near_duplicate_classes(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document (doc_id, text): `doc_id`, `node` (a hash of the text), `grp` and `class_id`.

    Documents with equal texts share a class, and so do those linked by a chain
    of texts of weighted similarity `threshold` or more. `class_id` is the
    smallest doc_id of the class, and `grp` its smallest node, which differs
    between classes even where documents share an id. A null text is in no
    class but its own document's, whose id it gets; its node and grp are null.
    """
    spark = documents.sparkSession
    rarity = spark.sparkContext.broadcast(word_rarity(documents))

    @F.arrow_udf("binary")
    def signature(texts: pa.Array) -> pa.Array:
        return signatures(texts, rarity.value)

    @F.arrow_udf("double")
    def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(similarities(left, right, rarity.value))

    node = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    texts = stored(
        documents.where(F.col("text").isNotNull()).select("doc_id", node.alias("node"), signature("text").alias("signature"))
        .groupBy("node").agg(F.min("doc_id").alias("first_id"), F.any_value("signature").alias("signature")),
        "texts",
    )
    named = documents.select("doc_id", node.alias("node"), "text")

    def content(nodes: DataFrame) -> DataFrame:
        wanted = nodes.distinct().join(texts.select("node", "first_id"), "node")
        found = named.join(wanted, (named["node"] == wanted["node"]) & named["doc_id"].eqNullSafe(wanted["first_id"]))
        return stored(found.select(named["node"], "text").dropDuplicates(["node"]), "candidates")

    def classes_by(links: DataFrame, of: DataFrame) -> DataFrame:
        groups = connected_components(links.select(F.explode(F.array("a", "b")).alias("node")), links)
        return stored(of.join(groups, "node", "left").withColumn("grp", F.coalesce("grp", "node")), "classes")

    signed = texts.where(F.col("signature").isNotNull()).select("node", "signature")
    member = mixed_buckets(signed.withColumn("grp", F.col("node")))
    whole = content(member.select("node"))
    links = stored(similar_pairs(stored(pairs_to_compare(member), "pairs"), whole, similarity, threshold), "links")

    def joined(bucket: np.ndarray, grp: np.ndarray, rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return joined_classes(bucket, grp, rows, rarity.value, threshold)

    more = stored(links_between_classes(mixed_buckets(classes_by(links, signed)), whole, joined), "links")
    grouped = classes_by(links.unionByName(more), texts.select("node", "first_id"))
    least = grouped.groupBy("grp").agg(F.min("first_id").alias("class_id"))
    classes = join_spread(grouped, least, "grp", texts.count()).select("node", "grp", "class_id")
    return (
        documents.select("doc_id", node.alias("node")).join(classes, "node", "left")
        .select("doc_id", "node", "grp", F.coalesce("class_id", "doc_id").alias("class_id"))
    )


def without_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Whole documents, one of each class: the one with the smallest doc_id.

    Of exactly repeated rows one stays. Documents with a null text all stay.
    Other columns may have any names.
    """
    classes = near_duplicate_classes(documents, threshold).where(F.col("grp").isNotNull())
    chosen = (
        classes.groupBy("grp", "doc_id", "node").agg(F.count("*").alias("rows"))
        .groupBy("grp").agg(F.min(F.struct("doc_id", "node", "rows")).alias("c"))
        .select("c.doc_id", "c.node", "c.rows")
    )
    whole = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), F.col("text").isNull().alias("no_text"))
    found = whole.join(chosen, whole["id"].eqNullSafe(chosen["doc_id"]) & (whole["text_hash"] == chosen["node"]))
    repeated = found.where("rows > 1").dropDuplicates(["id", "text_hash"])
    kept = found.where("rows = 1").select("document").unionByName(repeated.select("document")).unionByName(whole.where("no_text").select("document"))
    return kept.select("document.*")
