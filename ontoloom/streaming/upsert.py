"""Current-state product table kept by merging register exports.

The state lives in a folder as two Parquet tables per committed version:
`winners` (one row per id: the winning version's ordered key and columns)
and `versions` (distinct (id, changed_at, export_ts) pairs). Because the winner
is a max and versions are a set, merging is idempotent and order-independent:
replaying an export or a micro-batch after a stop neither loses nor
doubles versions.

A version stores only the rows merged into it. Every MERGED_VERSIONS-th one
also takes in those before it, every MERGED_VERSIONS squared-th one takes in
these larger ones, and so on. A row is thus written again a number of times
that grows with the logarithm of the number of merges, and the state is read
from few folders.

A version is written to a new attempt folder, named after the first and last
version that it takes in, and committed by a marker
file naming that attempt after both tables are complete, so a run that stops
half-way leaves the previous version as the current one, and nothing is
ever overwritten or deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.register import CHANGE_KEYS, WINNER_KEYS

#: So many versions are taken together into one.
MERGED_VERSIONS = 8

STATE_COLUMNS = ["id", "record_kind", "w_nbr", "name", "changed_at", "export_ts", "versions"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def _commits(spark: SparkSession, state_path: str) -> list[tuple[int, str]]:
    """(version, attempt folder) of every commit marker, in version order."""
    fs, root = _fs(spark, state_path)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("_commit_"):
            version, attempt = name[len("_commit_"):].split("_", 1)
            out.append((int(version), attempt))
    return sorted(out)


def _commit(spark: SparkSession, state_path: str, version: int, attempt: str) -> None:
    fs, _ = _fs(spark, state_path)
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(os.path.join(state_path, f"_commit_{version:09d}_{attempt}"))
    fs.create(marker, True).close()


def _parts(commits: dict[int, str], last: int) -> list[tuple[int, str]]:
    """(first version, attempt folder) of the stored parts that make up the state of version `last`, newest first."""
    out = []
    while last >= 0:
        names = commits[last].split("-")
        first = int(names[1]) if len(names) == 3 else 0  # a folder without a first version holds the whole state
        out.append((first, commits[last]))
        last = first - 1
    return out


def _read_parts(spark: SparkSession, state_path: str, parts: list[tuple[int, str]]) -> tuple[DataFrame, DataFrame]:
    """Winners and versions of some parts; an id may be in several."""
    winners, versions = (spark.read.parquet(*[os.path.join(state_path, attempt, name) for _, attempt in parts]) for name in ("winners", "versions"))
    return winners, versions


def _as_candidates(rows: DataFrame) -> DataFrame:
    return rows.select("id", F.struct(*WINNER_KEYS, "record_kind").alias("w"))


def _winners(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("id").agg(F.max("w").alias("w"))


def merge_rows(spark: SparkSession, state_path: str, rows: DataFrame) -> int:
    """Merge register rows onto the latest state, commit the result and return its version number.

    Rows that were merged before change nothing, so a batch may be merged again.
    """
    commits = dict(_commits(spark, state_path))
    target = max(commits, default=-1) + 1
    span = 1
    while (target + 1) % (span * MERGED_VERSIONS) == 0:
        span *= MERGED_VERSIONS
    first = target + 1 - span
    ends = target - 1
    taken = []
    for start, attempt in _parts(commits, target - 1):
        if ends < first:
            break
        taken.append((start, attempt))
        ends = start - 1
    cand = _as_candidates(rows)
    pairs = rows.select("id", *CHANGE_KEYS)
    if taken:
        first = taken[-1][0]
        winners, versions = _read_parts(spark, state_path, taken)
        cand = cand.unionByName(winners.select("id", "w"))
        pairs = pairs.unionByName(versions)
    attempt = f"v{target:09d}-{first:09d}-{uuid.uuid4().hex}"
    d = os.path.join(state_path, attempt)
    _winners(cand).write.parquet(os.path.join(d, "winners"))
    pairs.distinct().write.parquet(os.path.join(d, "versions"))
    _commit(spark, state_path, target, attempt)
    return target


def state_table(spark: SparkSession, state_path: str) -> DataFrame:
    """The current-state product table of the latest committed version."""
    commits = dict(_commits(spark, state_path))
    if not commits:
        raise FileNotFoundError(f"no committed state in {state_path}")
    winners, versions = _read_parts(spark, state_path, _parts(commits, max(commits)))
    counts = versions.distinct().groupBy("id").agg(F.count(F.lit(1)).cast("long").alias("versions"))
    return _winners(winners).join(counts, "id").select(
        "id", "w.record_kind", "w.w_nbr", "w.name", "w.changed_at", "w.export_ts", "versions"
    )


def upsert_exports(records: DataFrame, state_path: str, one_by_one: bool = False) -> DataFrame:
    """Merge all given rows into the stored state and return the state table.

    Rows of an export may arrive late or more than once: the merge is a maximum
    and a set union, so the order does not matter and nothing counts twice. A
    run that was stopped is simply repeated. `one_by_one` commits a version per
    export instead of one for all.
    """
    spark = records.sparkSession
    if one_by_one:
        # One timestamp per export: a short, bounded list.
        for (stamp,) in records.select("export_ts").distinct().orderBy("export_ts").collect():
            merge_rows(spark, state_path, records.where(F.col("export_ts").eqNullSafe(F.lit(stamp))))
    else:
        merge_rows(spark, state_path, records)
    return state_table(spark, state_path)


def stream_upsert(spark: SparkSession, source_dir: str, file_glob: str, schema, state_path: str,
                  checkpoint_path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Keep the state table current while register files arrive as a stream.

    Each micro-batch is merged onto the latest state by `foreachBatch`, whoever
    wrote that; a batch replayed after a restart from the checkpoint changes
    nothing. Runs until the available files are consumed and returns the state
    table.
    """
    stream = (
        spark.readStream.format("parquet").schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(source_dir)
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_rows(batch.sparkSession, state_path, batch)

    q = (
        stream.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return state_table(spark, state_path)
