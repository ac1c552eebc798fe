"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document
finishes at a virtual time: the words its source has sent up to and including
it, divided by the source's weight. Sorting all documents by that time
interleaves the sources in proportion to their weights at every point, and
cutting the order at the budget gives the mix. A source that is too small
repeats its documents in further passes, up to a limit; once it is used up,
the others share its part by weight.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .running import running_totals, stored

WORD = r"[^\x20\x09-\x0D]+"
UNIT = ["source", "doc_id", "text_hash"]


def sized(documents: DataFrame) -> DataFrame:
    """Source, id, text hash and number of words of each document; a null text has none."""
    return documents.select(
        "source", "doc_id", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )


def cycled_weights(sources: list[str | None], cycle: tuple[float, ...]) -> dict[str | None, float]:
    """Weights dealt in turn to the sources by code point, a null source last."""
    return {s: cycle[i % len(cycle)] for i, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}


def mix_targets(sizes: Mapping, weights: Mapping, budget: float, max_passes: int) -> dict:
    """Words due to each source: the budget by weight, at most max_passes times its size.

    What a full source can't take is shared again by weight among the others.
    """
    targets, open_sources = {}, {s for s in sizes if sizes[s] and weights[s] > 0}
    while open_sources:
        share = (budget - sum(targets.values())) / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * share > max_passes * sizes[s]}
        if not full:
            targets |= {s: weights[s] * share for s in open_sources}
            break
        targets |= {s: float(max_passes * sizes[s]) for s in full}
        open_sources -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def mix_copies(rows: DataFrame, sizes: Mapping, weights: Mapping, budget: int, max_passes: int = 3,
               seed: int = 17) -> DataFrame:
    """How often the mix takes each document: source, doc_id, text_hash and `copies`.

    `rows` are as from `sized`, and `sizes` holds the words of each source.
    Rows alike in source, id and text are taken together. Documents that the
    mix leaves out, and those without words, are missing from the result.
    """
    units = (
        rows.where(F.col("size") > 0).groupBy(*UNIT).agg(F.sum("size").alias("size"))
        .withColumn("turn", F.xxhash64(F.lit(seed), "doc_id", "text_hash"))
    )
    queued = running_totals(units, ["source", "turn", "doc_id", "text_hash"], {"before": "size"})
    begin, facts = 0, []
    for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):  # the order of the queues: nulls first
        if sizes[s]:
            facts.append((s, begin, sizes[s], float(weights[s])))
        begin += sizes[s]
    sources = rows.sparkSession.createDataFrame(facts, "of string, begin long, source_size long, weight double")
    copies = (
        queued.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("of")))  # one row per source
        .where(F.col("weight") > 0)
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))))
        .withColumn("sent", F.col("pass") * F.col("source_size") + F.col("before") - F.col("begin") + F.col("size"))
        .select(*UNIT, "size", (F.col("sent") / F.col("weight")).alias("finish"))
    )
    in_order = running_totals(copies, ["finish", *UNIT], {"mixed": "size"})
    taken = in_order.where(F.col("mixed") + F.col("size") / 2 <= budget)
    return taken.groupBy(*UNIT).agg(F.count("*").alias("copies"))


def source_sizes(rows: DataFrame) -> dict[str | None, int]:
    """Words of each source. One row per source comes to Spark's driver."""
    return {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()}


def _with_copies(rows: DataFrame, text_hash, copies: DataFrame, how: str) -> DataFrame:
    """Join rows with the copies of their unit, as `_copies`."""
    unit = copies.select(*[F.col(c).alias(f"_{c}") for c in (*UNIT, "copies")])
    same = rows["source"].eqNullSafe(unit["_source"]) & rows["doc_id"].eqNullSafe(unit["_doc_id"])
    return rows.join(unit, same & (text_hash == unit["_text_hash"]), how)


def mixed_words(documents: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), max_passes: int = 3) -> DataFrame:
    """One row per document: its `size` in words, its source's size and target, and the words `taken` from it.

    Sources are weighted by `cycle` in turn. The budget is the number of words
    that there are, and no document is taken more than `max_passes` times.
    """
    rows = stored(sized(documents), "sizes")
    sizes = source_sizes(rows)
    weights, budget = cycled_weights(list(sizes), cycle), sum(sizes.values())
    targets = mix_targets(sizes, weights, budget, max_passes)
    sources = rows.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s]) for s in sizes], "_of string, source_size long, target double")
    found = _with_copies(rows, rows["text_hash"], mix_copies(rows, sizes, weights, budget, max_passes), "left")
    return found.join(F.broadcast(sources), found["source"].eqNullSafe(sources["_of"]), "left").select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.coalesce("_copies", F.lit(0))).alias("taken"))


def mixed_documents(documents: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), max_passes: int = 3) -> DataFrame:
    """The mix itself: whole documents, each as often as the mix takes it.

    The budget is the number of words that there are. Columns stay as they are,
    whatever their names. Documents without words are not taken.
    """
    rows = stored(sized(documents), "sizes")
    sizes = source_sizes(rows)
    copies = mix_copies(rows, sizes, cycled_weights(list(sizes), cycle), sum(sizes.values()), max_passes)
    # Whole documents travel in one column, so their own columns may have any names.
    whole = documents.select(F.struct("*").alias("document"), "doc_id", "source", F.xxhash64("text").alias("text_hash"))
    found = _with_copies(whole, whole["text_hash"], copies, "inner")
    return found.select("document", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select("document.*")
