"""Readers for the register tables and the stored triples tables."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.terms import TRIPLE_COLUMNS
from ..session import scratch_path


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as `<name>.parquet`."""
    return spark.read.parquet(table_path(base_dir, name))


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new scratch folder and return it as read back.

    For wide rows with nested lists this takes a fraction of the room of a checkpoint.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quads(spark: SparkSession, base_dir: str, name: str, graphs: Iterable[str] | None = None) -> DataFrame:
    """A stored triples table with its graph column, optionally limited to some graphs.

    The graph filter is a plain predicate on the scan, so Parquet row groups
    of other graphs are skipped.
    """
    df = read_table(spark, base_dir, name).select("graph", *TRIPLE_COLUMNS)
    if graphs is not None:
        df = df.filter(F.col("graph").isin(list(graphs)))
    return df


def triples(spark: SparkSession, base_dir: str, name: str, graphs: Iterable[str] | None = None) -> DataFrame:
    """Triples of a stored table with the graph dropped (not yet de-duplicated)."""
    if name == "kb_statements":
        return read_table(spark, base_dir, name).select(*TRIPLE_COLUMNS)
    return quads(spark, base_dir, name, graphs).select(*TRIPLE_COLUMNS)


def merged_graph(spark: SparkSession, base_dir: str, names=("ontology_triples", "release_triples")) -> DataFrame:
    """The set of distinct triples of several stored tables, graph ignored.

    De-duplication is an aggregate on all six columns, so filters on any
    column that callers add later are pushed below it into the scans.
    """
    parts = [triples(spark, base_dir, n) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def stored_triples(g: DataFrame, name: str, path: str | None = None, moved: bool = True) -> DataFrame:
    """Write a triples table to `path`, or to a new scratch folder, and return it as read back.

    Later steps then scan only the columns and predicates that they need.
    """
    path = path or scratch_path(g.sparkSession, name)
    write_triples(g.select(*TRIPLE_COLUMNS), path, moved=moved)
    return g.sparkSession.read.parquet(path)


def write_triples(g: DataFrame, path: str, partition_by_graph: bool = False, moved: bool = True) -> None:
    """Write a triples (or quads) table laid out for predicate and subject lookups.

    Rows are range-partitioned and sorted by (p, s), so Parquet row-group
    statistics let later scans skip everything but the predicates they filter
    on; the composite range key splits a hot predicate such as rdf:type over
    many files. Unless rows are `moved`, each task sorts and writes its own: this
    saves shuffling the graph, and scans skip pages within every file instead of
    whole files. Files are compressed with Zstandard, which shortens the many
    hashes in blank-node labels. Quads can also be partitioned into one folder per graph.
    Refuses to write over existing data.
    """
    out = (g.repartitionByRange("p", "s") if moved else g).sortWithinPartitions("p", "s")
    w = out.write.mode("errorifexists").option("compression", "zstd")
    if partition_by_graph:
        w = w.partitionBy("graph")
    w.parquet(path)
