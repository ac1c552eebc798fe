"""Hand-made graphs for closure, rules, updates and patterns."""

import pytest
from conftest import rows, triples_df

from ontoloom.functions import vocab as V
from ontoloom.operators import closure, inference

A, B, C, D = (V.PPP + x for x in "ABCD")
P, Q = V.PPP + "P", V.PPP + "Q"


def sub(s, o):
    return (s, V.RDFS_SUBCLASSOF, o, "iri", "", "")


def typ(s, o):
    return (s, V.RDF_TYPE, o, "iri", "", "")


def test_closure_two_cycle_reaches_itself(spark):
    edges = spark.createDataFrame([(A, B), (B, A)], "start string, end string")
    assert rows(closure.transitive_closure(edges)) == sorted([(A, B), (B, A), (A, A), (B, B)])


def test_closure_depth_is_shortest(spark):
    edges = spark.createDataFrame([(A, B), (B, C), (C, D), (A, D)], "start string, end string")
    got = {(s, e): d for s, e, d in rows(transitive_closure_with_depth(edges))}
    assert got[(A, D)] == 1 and got[(A, C)] == 2 and got[(B, D)] == 2
    assert (A, A) not in got


def transitive_closure_with_depth(edges):
    return closure.transitive_closure(edges, with_depth=True)


def test_closure_long_chain_is_complete(spark):
    n = 40
    edges = spark.createDataFrame([(f"n{i}", f"n{i + 1}") for i in range(n)], "start string, end string")
    assert closure.transitive_closure(edges).count() == n * (n + 1) // 2


def test_infer_types_adds_ancestors_only_once(spark):
    g = triples_df(spark, [sub(B, A), sub(C, B), sub(A, "_:r"), typ("x", C), typ("y", B), typ("x", A)])
    got = rows(inference.infer_types(g))
    assert got == sorted([
        ("x", V.RDF_TYPE, B, "iri", "", ""),
        ("x", V.RDF_TYPE, "_:r", "bnode", "", ""),
        ("y", V.RDF_TYPE, A, "iri", "", ""),
        ("y", V.RDF_TYPE, "_:r", "bnode", "", ""),
    ])


def test_inverse_is_one_way(spark):
    g = triples_df(spark, [
        (P, V.OWL_INVERSEOF, Q, "iri", "", ""),
        ("a", P, "b", "iri", "", ""),
        ("c", Q, "d", "iri", "", ""),
        ("e", P, "text", "literal", V.XSD_STRING, ""),
    ])
    assert rows(inference.infer_inverse(g)) == [("b", Q, "a", "iri", "", "")]


def _names(spark, data):
    return triples_df(spark, data)


def test_annotation_rewrite_moves_descriptions_of_named_subjects(spark):
    name = ("x", V.SCHEMA_NAME, "X", "literal", V.RDF_LANGSTRING, "en")
    dx = ("x", V.SCHEMA_DESCRIPTION, "about x", "literal", V.RDF_LANGSTRING, "en")
    dy = ("y", V.SCHEMA_DESCRIPTION, "about y", "literal", V.RDF_LANGSTRING, "en")
    g = _names(spark, [name, dx, dy])
    deleted, inserted = inference.annotation_update(g)
    assert rows(deleted) == sorted([name, dx])
    assert {r.p for r in inserted.collect()} == {V.RDFS_LABEL, V.RDFS_COMMENT}


def test_annotation_rewrite_without_names_moves_every_description(spark):
    dy = ("y", V.SCHEMA_DESCRIPTION, "about y", "literal", V.RDF_LANGSTRING, "en")
    deleted, inserted = inference.annotation_update(_names(spark, [dy]))
    assert rows(deleted) == [dy]
    assert rows(inserted) == [("y", V.RDFS_COMMENT, "about y", "literal", V.RDF_LANGSTRING, "en")]


def test_list_items_in_order_and_cycle_raises(spark):
    nil = V.RDF_NIL
    lst = [
        ("_:l1", V.RDF_FIRST, "a", "literal", V.XSD_STRING, ""), ("_:l1", V.RDF_REST, "_:l2", "bnode", "", ""),
        ("_:l2", V.RDF_FIRST, "b", "literal", V.XSD_STRING, ""), ("_:l2", V.RDF_REST, nil, "iri", "", ""),
    ]
    heads = spark.createDataFrame([("_:l1",)], "head string")
    assert rows(closure.list_items(triples_df(spark, lst), heads)) == [("_:l1", 0, "a"), ("_:l1", 1, "b")]
    cyc = lst[:3] + [("_:l2", V.RDF_REST, "_:l1", "bnode", "", "")]
    with pytest.raises(ValueError):
        closure.list_items(triples_df(spark, cyc), heads).collect()


def test_connected_components_smallest_label(spark):
    nodes = spark.createDataFrame([(x,) for x in ["_:c", "_:b", "_:a", "_:z"]], "node string")
    links = spark.createDataFrame([("_:c", "_:b"), ("_:b", "_:a")], "a string, b string")
    assert rows(closure.connected_components(nodes, links)) == sorted(
        [("_:a", "_:a"), ("_:b", "_:a"), ("_:c", "_:a"), ("_:z", "_:z")])


def test_connected_components_long_chain(spark):
    n = 200
    nodes = spark.createDataFrame([(f"_:n{i:04d}",) for i in range(n)], "node string")
    links = spark.createDataFrame([(f"_:n{i + 1:04d}", f"_:n{i:04d}") for i in range(n - 1)], "a string, b string")
    got = closure.connected_components(nodes, links)
    assert got.where("grp <> '_:n0000'").count() == 0 and got.count() == n


def test_blank_node_groups_match_union_find(spark):
    from conftest import data_dir

    from ontoloom.plans import io_jobs
    from ontoloom.sources.tables import merged_graph
    g = merged_graph(spark, data_dir("sf0.01"))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent.setdefault(parent[x], parent[x])
            x = parent[x]
        return x

    for r in g.where("s LIKE '\\\\_:%' OR o_kind = 'bnode'").collect():
        s_b = r.s.startswith("_:")
        o_b = r.o_kind == "bnode"
        if s_b:
            find(r.s)
        if o_b:
            find(r.o)
        if s_b and o_b:
            a, b = find(r.s), find(r.o)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    expected = sorted((x, min(group)) for group in members.values() for x in group)
    assert rows(io_jobs.blank_node_groups(spark, data_dir("sf0.01"))) == expected


def test_term_functions(spark):
    from pyspark.sql import functions as F

    from ontoloom.functions import terms as T
    df = triples_df(spark, [
        ("s", P, "H301", "literal", V.RDF_LANGSTRING, "mul"),
        ("s", P, "_:b", "bnode", "", ""),
        ("s", P, "P301 + P310", "literal", V.XSD_STRING, ""),
    ]).select(T.term().alias("t"))
    out = df.select(
        T.term_str("t").alias("str"), T.term_lang("t").alias("lang"), T.term_kind("t").alias("kind"),
        T.term_regex("t", r"^(EUH|H)\d{3}$").alias("m"),
        T.term_iri(F.concat(F.lit(V.GHS), T.term_str("t"))).alias("iri"),
        T.term_typed(T.term_str("t"), V.XSD_STRING).alias("typed"), T.term_bound("t").alias("bound"),
    ).collect()
    by_kind = {r.kind: r for r in out}
    assert by_kind["bnode"].str is None and by_kind["bnode"].m is None and by_kind["bnode"].iri is None
    lit = [r for r in out if r.str == "H301"][0]
    assert lit.lang == "mul" and lit.m is True and lit.iri.value == V.GHS + "H301" and lit.typed.dt == V.XSD_STRING
    bad = [r for r in out if r.str == "P301 + P310"][0]
    assert bad.iri is None and bad.lang == "" and all(r.bound for r in out)
