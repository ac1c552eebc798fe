"""Contiguous shards of nearly equal size, for documents in key order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .running import running_totals

#: Bytes that a document takes in a shard besides its text.
OVERHEAD = 8


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text; a null has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def balanced_shards(rows: DataFrame, order_by: list[str], size: str, shards: int) -> DataFrame:
    """Cut ordered rows into `shards` runs whose sums of `size` are nearly equal.

    Adds `shard` (0 to shards - 1) and `slot`, the row's place in its shard
    from 0 without gaps. A row belongs to the shard that holds its middle
    byte, so a shard misses the equal share by less than one row at each end.
    Fewer rows than shards leave some shards empty; rows of no size at all go
    to shard 0. Column names beginning with an underscore are reserved.
    """
    placed = running_totals(rows.withColumn("_one", F.lit(1)), order_by, {"_start": size, "_index": "_one"})
    total = rows.agg(F.sum(size)).first()[0] or 1
    middle = (F.col("_start") + F.col(size) / 2) / F.lit(total / shards)
    placed = placed.withColumn("shard", F.least(F.floor(middle), F.lit(shards - 1)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("_index").alias("_first"))  # one row per shard
    return (
        placed.join(F.broadcast(first), "shard")
        .withColumn("slot", F.col("_index") - F.col("_first"))
        .drop("_start", "_index", "_first", "_one")
    )


def measured(documents: DataFrame) -> DataFrame:
    """Id, stored size and text checksum of each document: all that sharding needs of it."""
    return documents.select(
        "doc_id",
        (text_bytes() + OVERHEAD).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )


def document_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of each document, ordered by id: one narrow row per document.

    Rows that repeat an id are ordered by their text's checksum. Null ids come
    first, a null text counts as empty.
    """
    return balanced_shards(measured(documents), ["doc_id", "text_crc32"], "size", shards)


def with_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Whole documents with their `shard`, found by comparing ids with the shards' first ids.

    Only the first key of each shard goes through Spark's driver, and the texts
    are not shuffled. Exact copies of a row stay in one shard. A column named
    `shard` is replaced.
    """
    key = lambda: F.struct(F.col("doc_id").cast("long"), F.crc32(F.coalesce("text", F.lit(""))))
    first = (
        document_shards(documents, shards)
        .groupBy("shard").agg(F.min(F.struct("doc_id", "text_crc32")).alias("key")).orderBy("shard").collect()
    )
    begins = [F.struct(F.lit(r.key.doc_id).cast("long"), F.lit(r.key.text_crc32).cast("long")) for r in first[1:]]
    names = F.array(*[F.lit(r.shard) for r in first] or [F.lit(0)])
    passed = sum(((b <= key()).cast("int") for b in begins), F.lit(0))
    return documents.withColumn("shard", F.element_at(names, passed + 1))
