"""Deliveries and versions over time, and linked groups, against plain Python replays."""

import csv
import os
from collections import defaultdict
from datetime import datetime
from functools import partial

import pytest
from conftest import data_dir, rows
from pyspark.sql import functions as F

from ontoloom.functions import vocab as V
from ontoloom.functions.terms import TRIPLE_COLUMNS
from ontoloom.operators import closure, history
from ontoloom.operators.closure import connected_components
from ontoloom.operators.sizing import join_spread
from ontoloom.plans import delivery_jobs, io_jobs
from ontoloom.sources import graph_store


def components(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def replay(folder, spark):
    """The log of all deliveries, and the last graph, from one set of triples per delivery."""
    lines = spark.read.parquet(f"{folder}/export_lines.parquet").select("file_name", "line_no", "line", "delivery_id").collect()
    manifest = {r.file_name: r.delivery_id for r in spark.read.parquet(f"{folder}/delivery_manifest.parquet").collect()}
    files = defaultdict(list)
    for r in lines:
        files[r.file_name].append(r)
    of_delivery = {**{f: max(r.delivery_id for r in rs) for f, rs in files.items()}, **manifest}
    graph, log = set(), []
    for delivery in sorted({r.delivery_id for r in lines} | set(manifest.values())):
        accepted = all(any(r.line_no > 1 for r in files[f]) for f, d in of_delivery.items() if d == delivery)
        mine = [r for r in lines if r.delivery_id == delivery and r.file_name.startswith("products_") and r.file_name.endswith(".csv")]
        before = graph
        if accepted and mine:
            graph = set()
            for r in mine:
                text = r.line.removesuffix("\r")
                cells = next(csv.reader([text], delimiter=";")) if text else [""]
                if r.line_no == 1 or len(cells) != 16:
                    continue
                key, kind, name = (None if cells[i] in V.NULL_TOKENS else cells[i] for i in (0, 7, 8))
                if key is None or name is None:
                    continue
                kind = {"A": "audio", "V": "video"}.get(kind, kind)
                subject = V.PRODUCT + key.strip()
                graph |= {(subject, V.RDF_TYPE, V.PPP + (kind or V.DEFAULT_PRODUCT_CLASS), "iri", "", ""),
                          (subject, V.SCHEMA_NAME, name.strip(), "literal", V.RDF_LANGSTRING, "de")}
        log.append((delivery, accepted, len(graph), len(graph - before), len(before - graph)))
    return log, graph


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_delivery_sync_equals_a_replay(spark, tmp_out, scale):
    store, refused = os.path.join(tmp_out, "store"), os.path.join(tmp_out, "refused")
    found = rows(delivery_jobs.delivery_sync(spark, data_dir(scale), store, refused))
    log, graph = replay(data_dir(scale), spark)
    assert found == log
    assert {tuple(r) for r in graph_store.read_graph(spark, store, V.GRAPH_PRODUCTS).collect()} == graph
    assert {r.delivery_id for r in spark.read.parquet(refused).collect()} == {d for d, accepted, *_ in log if not accepted}


def test_a_refused_delivery_leaves_the_stored_graph_alone(spark, tmp_out):
    """The deliveries are made up: the second one misses a file, the third repeats the first."""
    line = lambda file, no, d, text: (file, no, text, d, datetime(2026, 1, 1))
    product = lambda name: f"p1;1;1;1;1;1;1;REGULAR;{name};;;;;N;;"
    first = [line("products_1.csv", 1, 1, "header"), line("products_1.csv", 2, 1, product("Alpha"))]
    second = [line("products_2.csv", 1, 2, "header"), line("products_2.csv", 2, 2, product("Beta"))]
    third = [line("products_3.csv", 1, 3, "header"), line("products_3.csv", 2, 3, product("Alpha"))]
    store = os.path.join(tmp_out, "store")

    def sync(name, lines, listed):
        folder = os.path.join(tmp_out, name)
        spark.createDataFrame(lines, "file_name string, line_no long, line string, delivery_id long, delivered_at timestamp").write.parquet(f"{folder}/export_lines.parquet")
        spark.createDataFrame(listed, "file_name string, delivery_id long").write.parquet(f"{folder}/delivery_manifest.parquet")
        log = rows(delivery_jobs.delivery_sync(spark, folder, store))
        versions = [n for d in os.listdir(store) for n in os.listdir(os.path.join(store, d)) if n.startswith("_commit_")]
        return log, len(versions), {r.o for r in graph_store.read_graph(spark, store, V.GRAPH_PRODUCTS).collect()}

    listed = [("products_1.csv", 1), ("products_2.csv", 2), ("codes_2.csv", 2)]
    names = {V.PPP + "REGULAR", "Alpha"}
    assert sync("a", first, listed[:1]) == ([(1, True, 2, 2, 0)], 1, names)
    assert sync("b", first + second, listed) == ([(1, True, 2, 2, 0), (2, False, 2, 0, 0)], 1, names)
    assert sync("c", first + second + third, listed)[0][2] == (3, True, 2, 0, 0)
    late = second + [line("codes_2.csv", 2, 2, "x")]
    assert sync("d", first + late, listed) == ([(1, True, 2, 2, 0), (2, True, 2, 1, 1)], 2, {V.PPP + "REGULAR", "Beta"})


def test_presence_spans(spark):
    seen = {"a": [1, 2, 3], "b": [1, 3, 4], "c": [4], "d": [2]}
    frame = spark.createDataFrame([(k, s) for k, steps in seen.items() for s in steps * 2], "k string, step int")
    spans = history.presence_spans(frame, ["k"], "step")
    assert rows(spans) == [("a", 1, 3), ("b", 1, 1), ("b", 3, 4), ("c", 4, 4), ("d", 2, 2)]
    assert rows(history.step_changes(spans, 4)) == [(1, 2, 0), (2, 1, 1), (3, 1, 1), (4, 1, 1)]
    assert rows(history.state_at(spans, 3)) == [("a",), ("b",)]


def test_field_changes_across_months_and_nulls(spark):
    day = lambda *d: datetime(2026, *d)
    versions = [("x", day(1, 1), "a", None), ("x", day(1, 2), "a", "n"), ("x", day(4, 1), "b", "n"), ("x", day(4, 2), "b", None), ("y", day(1, 1), "a", "a")]
    found = history.field_changes(spark.createDataFrame(versions, "id string, at timestamp, f string, g string"), "id", "at", ["f", "g"])
    assert sorted(found.collect()) == [("x", day(1, 2), "g", None, "n"), ("x", day(4, 1), "f", "a", "b"), ("x", day(4, 2), "g", "n", None)]


LINKS = {
    "chain": [(i * 37 % 211, (i + 1) * 37 % 211) for i in range(200)],
    "star around a large node": [(999, i) for i in range(300)],
    "two stars joined late": [(0, i) for i in range(2, 90)] + [(500, i) for i in range(501, 590)] + [(89, 589), (7, 7)],
    "none": [],
}


@pytest.mark.parametrize("one_task", [0, 10**6])
@pytest.mark.parametrize("name", LINKS)
def test_connected_components(spark, monkeypatch, name, one_task):
    monkeypatch.setattr(closure, "join_spread", partial(join_spread, one_task=one_task))
    links = spark.createDataFrame(LINKS[name], "a long, b long")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).unionByName(spark.createDataFrame([(-5,)], "node long"))
    assert dict(rows(connected_components(nodes, links))) == components(LINKS[name]) | {-5: -5}


def test_a_hot_key_stays_spread_over_tasks(spark):
    frame = spark.range(40_000, numPartitions=4).select("id", F.when(F.col("id") % 4 < 3, 0).otherwise(F.col("id")).alias("k"))
    values = spark.range(0, 30_000, 3).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    joined = join_spread(frame, values, "k", 40_000, one_task=1000)
    assert rows(joined.select("id", "k", "v")) == rows(frame.join(values, "k", "left").select("id", "k", "v"))
    hot = joined.where("k = 0").groupBy(F.spark_partition_id()).count().collect()
    assert len(hot) == 4 and max(r["count"] for r in hot) == 7_500


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_identity_clusters(spark, scale):
    published = spark.read.parquet(f"{data_dir(scale)}/release_triples.parquet").select(*TRIPLE_COLUMNS)
    merged = published.unionByName(io_jobs.turtle_corpus_ingest(spark, data_dir(scale)).select(*TRIPLE_COLUMNS))
    links = [(r.s, r.o) for r in merged.where(F.col("p") == V.OWL_SAMEAS).collect() if r.o_kind == "iri" and not r.s.startswith("_:")]
    groups = defaultdict(list)
    for iri, entity in components(links).items():
        groups[entity].append(iri)
    own = (V.SUBSTANCE, V.COMPANY)
    want = sorted((i, e, len(iris), sum(x.startswith(own) for x in iris)) for e, iris in groups.items() for i in iris)
    assert want and rows(io_jobs.identity_clusters(spark, data_dir(scale))) == want


def test_rows_without_a_key_stay_where_they_are(spark):
    """A join must not gather them in the task of the null key."""
    key = F.when(F.col("id") % 10 == 0, F.col("id"))
    frame = spark.range(0, 40_000, 1, 4).select("id", key.alias("k"))
    values = spark.range(0, 40_000, 20).select(F.col("id").alias("k"), F.lit("v").alias("v"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_spread(frame, values, "k", 40_000, one_task=1000).withColumn("part", F.spark_partition_id())
        assert joined.where("k IS NULL").groupBy("part").count().agg(F.max("count")).first()[0] == 9000
        assert (joined.count(), joined.where("v IS NOT NULL").count()) == (40_000, 2000)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
