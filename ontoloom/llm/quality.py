"""Quality rules: repetition counts, and a likelihood ratio between trusted and raw text.

Two multinomial distributions over hashed runs of four bytes are counted, one
from trusted documents and one from the whole corpus. A document's score is
the mean log ratio of its runs' probabilities, so length does not matter:
markup debris, shouting and tables are common in the raw corpus only and
score low. The threshold follows from the trusted documents' own scores and
is applied to every document alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small
from .running import stored
from .textarrays import NON_SPACE, Texts, find_words, mix, pack, per_group, repeated, slices

GRAM_BYTES = 4
BUCKET_BITS = 20
WINDOW = 5
NORMAL_5TH = 1.645  # standard deviations from a normal distribution's middle to its 5th percentile
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = "struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ", llr: double>"

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


def gram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed four-byte runs of all texts, and where each text's runs begin. A text's edges count as line ends."""
    runs = np.ndarray(max(0, len(texts.data) - GRAM_BYTES + 1), "<u4", texts.data, 0, (1,))
    buckets = runs * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
    inside = np.ones(len(buckets), bool)
    for i in range(1, GRAM_BYTES - 1):  # runs that begin so close to a text's end reach into the next
        ends = texts.end - i
        inside[ends[(ends >= 0) & (ends < len(buckets))]] = False
    before = np.append(0, np.cumsum(inside))
    return buckets[inside], before[np.minimum(np.append(texts.start - 1, len(buckets)), len(buckets))]


def base_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Words, characters, symbols and repetitions of each text; see `quality_scores`."""
    words = find_words(texts, NON_SPACE)
    n, doc = len(texts), words.doc
    characters = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))  # all bytes but those that go on a character
    symbols = np.append(0, np.cumsum(_SYMBOL[texts.data]))
    per_text = lambda values: np.bincount(doc, values, n).astype(np.int64)

    grams, whole = words.grams(WINDOW)
    key = grams ^ mix(doc[: len(grams)].astype(np.uint64) + np.uint64(1))
    again = np.zeros(len(grams), bool)
    again[whole] = repeated(key[whole])
    opened = np.zeros(len(doc) + 1, np.int64)
    at = np.flatnonzero(again)
    np.add.at(opened, at, 1)
    np.add.at(opened, at + WINDOW, -1)

    breaks = np.flatnonzero(texts.data == 0x0A)
    begin, end = breaks[:-1] + 1, breaks[1:]
    with_word = np.searchsorted(words.start, end) > np.searchsorted(words.start, begin)
    begin, end = begin[with_word], end[with_word]
    line_doc = np.searchsorted(texts.start, begin, "right") - 1
    line = texts.hash_spans(begin, end) ^ mix(line_doc.astype(np.uint64) + np.uint64(1))
    _, earliest = np.unique(line, return_index=True)
    later = np.ones(len(line), bool)
    later[earliest] = False
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_text(characters[words.end] - characters[words.start]),
        "n_symbols": symbols[texts.end] - symbols[texts.start],
        "n_dup_lines": np.bincount(line_doc[later], minlength=n),
        "n_repeat_words": per_text(np.cumsum(opened)[:-1] > 0),
    }


def count_grams(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of each bucket in trusted documents and in all, from columns text and trusted.

    Tasks add up their own documents first. At most one row per bucket comes
    to Spark's driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            texts, trusted = batch["text"], batch["trusted"].to_numpy(zero_copy_only=False).astype(bool)
            for a, b in slices(texts):
                buckets, first = gram_buckets(pack(texts[a:b]))
                seen[1] += np.bincount(buckets, minlength=seen.shape[1])
                seen[0] += np.bincount(buckets[np.repeat(trusted[a:b], np.diff(first))], minlength=seen.shape[1])
        full = np.flatnonzero(seen[1])
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(seen[0][full]), pa.array(seen[1][full])],
                                         ["bucket", "trusted", "raw"])

    found = (
        documents.select("text", "trusted").mapInArrow(count, "bucket bigint, trusted bigint, raw bigint")
        .groupBy("bucket").agg(F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw")).toArrow()
    )
    out = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for row, name in zip(out, ("trusted", "raw")):
        row[found["bucket"].to_numpy()] = found[name].to_numpy()
    return out[0], out[1]


def log_ratio(trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of each bucket's probability in trusted text over that in raw text, with half a count added to each."""
    share = lambda n: (n + 0.5) / (n.sum() + 0.5 * len(n))
    return np.log(share(trusted) / share(raw)).astype(np.float32)


def measure(texts: pa.Array, ratio: np.ndarray) -> pa.Array:
    """Counts and mean log ratio of each text."""
    parts = []
    for a, b in slices(texts):
        packed = pack(texts[a:b])
        buckets, first = gram_buckets(packed)
        total = per_group(np.add, ratio[buckets].astype(np.float64), first, 0.0)
        parts.append(base_counts(packed) | {"llr": total / np.maximum(np.diff(first), 1)})
    names = [*COUNTS, "llr"]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[c] for p in parts]) if parts else [], pa.float64() if c == "llr" else pa.int64()) for c in names],
        names,
    )


def quality_scores(documents: DataFrame, trusted_ids: DataFrame, tolerance: float = 10.0) -> DataFrame:
    """Judge every document (doc_id, text): its counts, `llr`, `base_failed` and `kept`.

    Counts: `n_words`, `word_chars` in words, `n_symbols` of ``#*$%&|<>``,
    `n_dup_lines` equal to an earlier line, and `n_repeat_words` in runs of
    five words that the text holds twice or more. The base rule fails texts of
    fewer than 10 words and those with over 20% repeated words. The others are
    kept unless `llr` lies over `tolerance` deviations below the median of the
    trusted documents, whose ids `trusted_ids` lists. The deviation is taken
    from their median and 5th percentile, so bad documents among them do not
    widen it while they are fewer than one in twenty, and a language that
    scores lower than most still counts. A null text has no words. Without
    trusted documents the base rule alone decides.
    """
    spark = documents.sparkSession
    ids = broadcast_if_small(trusted_ids.select("doc_id").distinct().withColumn("_trusted", F.lit(True)))
    marked = documents.select("doc_id", "text").join(ids, "doc_id", "left").select(
        "doc_id", "text", F.coalesce("_trusted", F.lit(False)).alias("trusted")
    )
    ratio = spark.sparkContext.broadcast(log_ratio(*count_grams(marked)))

    @F.arrow_udf(MEASURES)
    def measures(texts: pa.Array) -> pa.Array:
        return measure(texts, ratio.value)

    measured = marked.select("doc_id", "trusted", measures("text").alias("m")).select("doc_id", "trusted", "m.*")
    scored = stored(measured, "quality").withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    )
    # Exact percentiles of rounded scores: few distinct values to count, and the same result however rows are spread.
    typical = scored.where("trusted and not base_failed").agg(F.percentile(F.round("llr", 3), [0.05, 0.5]).alias("llr")).first()["llr"]
    lowest = float("-inf")
    if typical:
        low, middle = typical
        lowest = middle - tolerance * max((middle - low) / NORMAL_5TH, 1e-3)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("llr") >= lowest)).drop("trusted")
