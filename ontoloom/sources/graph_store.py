"""A store of named graphs kept as versioned Parquet folders.

Each named graph has its own folder. Publishing writes the new content to a
new version folder and then writes a commit marker naming it; readers take
the latest committed version of every graph. Replacing one graph therefore
never touches the others, an empty new graph still replaces the old content,
a publish that stops half-way leaves the previous version current, and no
data is overwritten or deleted (old versions can be expired separately).
"""

from __future__ import annotations

import hashlib
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.terms import TRIPLE_COLUMNS

QUAD_SCHEMA = T.StructType(
    [T.StructField("graph", T.StringType(), False)]
    + [T.StructField(c, T.StringType(), False) for c in TRIPLE_COLUMNS]
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def graph_folder(store_path: str, graph: str) -> str:
    """The folder of one named graph: a stable digest of its IRI."""
    return os.path.join(store_path, "g" + hashlib.sha256(graph.encode("utf-8")).hexdigest()[:24])


def _commits(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    fs, root = _fs(spark, folder)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("_commit_"):
            version, attempt = name[len("_commit_"):].split("_", 1)
            out.append((int(version), attempt))
    return sorted(out)


def write_graph_version(new: DataFrame, store_path: str, graph: str) -> int:
    """Write a new version of one named graph and commit it; returns the version number."""
    spark = new.sparkSession
    folder = graph_folder(store_path, graph)
    commits = _commits(spark, folder)
    version = (commits[-1][0] + 1) if commits else 1
    attempt = f"v{version:09d}-{uuid.uuid4().hex}"
    quads = new.select(F.lit(graph).alias("graph"), *TRIPLE_COLUMNS).distinct()
    quads.write.parquet(os.path.join(folder, attempt))
    fs, _ = _fs(spark, folder)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, f"_commit_{version:09d}_{attempt}"))
    fs.create(marker, True).close()
    return version


def read_graph(spark: SparkSession, store_path: str, graph: str) -> DataFrame | None:
    """Triples of the latest version of one named graph; None if it has no version."""
    folder = graph_folder(store_path, graph)
    commits = _commits(spark, folder)
    if not commits:
        return None
    return spark.read.schema(QUAD_SCHEMA).parquet(os.path.join(folder, commits[-1][1])).select(*TRIPLE_COLUMNS)


def write_if_changed(new: DataFrame, store_path: str, graph: str) -> bool:
    """Write a new version of one named graph, unless its distinct triples are those of the latest version."""
    old = read_graph(new.sparkSession, store_path, graph)
    if old is not None:
        sides = new.select(*TRIPLE_COLUMNS, F.lit(1).alias("side")).unionByName(old.withColumn("side", F.lit(2)))
        if sides.groupBy(*TRIPLE_COLUMNS).agg(F.count_distinct("side").alias("n")).where("n = 1").isEmpty():
            return False
    write_graph_version(new, store_path, graph)
    return True


def record_folder(store_path: str, graph: str, version: int) -> str:
    """Where the validation record of one version of a graph is kept."""
    return os.path.join(store_path, "validation", os.path.basename(graph_folder(store_path, graph)), f"v{version:09d}")


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Quads (graph plus triple columns) of the latest committed version of every graph."""
    fs, root = _fs(spark, store_path)
    frames = []
    if fs.exists(root):
        for st in fs.listStatus(root):
            if not st.isDirectory():
                continue
            folder = os.path.join(store_path, st.getPath().getName())
            commits = _commits(spark, folder)
            if commits:
                frames.append(spark.read.schema(QUAD_SCHEMA).parquet(os.path.join(folder, commits[-1][1])))
    if not frames:
        return spark.createDataFrame([], QUAD_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), frames)


def import_quads(quads: DataFrame, store_path: str) -> list[str]:
    """Publish every graph of a quads table as its own named graph; returns the graph IRIs.

    The graph names are one small row per graph.
    """
    names = [r.graph for r in quads.select("graph").distinct().collect()]
    for g in names:
        write_graph_version(quads.where(F.col("graph") == g).select(*TRIPLE_COLUMNS), store_path, g)
    return names
