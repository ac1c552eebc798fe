"""Reports over register, deliveries and published facts against plain Python readings of the odd tables."""

import re
from collections import defaultdict

import pytest
from conftest import data_dir, rows, triples_df

from ontoloom.functions import vocab as V
from ontoloom.functions.terms import TRIPLE_COLUMNS
from ontoloom.operators import inference, patterns
from ontoloom.operators import register as R
from ontoloom.plans import catalogue_jobs, export_jobs, register_jobs
from ontoloom.session import cut_lineage
from ontoloom.sources.tables import merged_graph, read_table, triples


def test_same_product_check(spark):
    bases, contents = {}, defaultdict(set)
    for r in R.current_records(read_table(spark, data_dir("odd"), "register_records"), columns=["w_nbr", "ingredients"]).collect():
        found = re.fullmatch(r"([A-Z]-[0-9]+)(-[0-9]+)?", (r.w_nbr or "").strip())
        bases[r.id] = found and found[1]
        contents[r.id] |= {k for i in r.ingredients or [] for k in i.substance_keys or [] if k is not None}
    expected = []
    for x, base in bases.items():
        alike = {y for y in bases if contents[y] == contents[x]}
        near = {y for y in bases if base and bases[y] == base}
        expected.append((x, base, len(near) if base else None, len(near & alike) if base else None, len(alike)))
    assert rows(register_jobs.same_product_check(spark, data_dir("odd"))) == sorted(expected)


def test_delivery_quality_report(spark):
    cells, conflicts = defaultdict(list), defaultdict(lambda: defaultdict(set))
    for r in export_jobs._products(spark, data_dir("odd")).collect():
        for c in V.PRODUCT_EXPORT_COLUMNS:
            cells[r.delivery_id, c].append(r[c])
            if r[c] is not None and (r.NK_PRODUCT or "").strip():
                conflicts[r.delivery_id, c][r.NK_PRODUCT.strip()].add(r[c])
    expected = [
        (*k, len(v), v.count(None), sum(x is not None and x != x.strip() for x in v), len(set(v) - {None}),
         sum(len(found) > 1 for found in conflicts[k].values()))
        for k, v in cells.items()
    ]
    assert rows(export_jobs.delivery_quality_report(spark, data_dir("odd"))) == sorted(expected)


def test_readable_facts(spark):
    names = defaultdict(list)
    for t in merged_graph(spark, data_dir("odd")).where("o_kind = 'literal'").collect():
        if t.p in (V.RDFS_LABEL, V.SCHEMA_NAME) and t.o.strip() and not t.s.startswith("_:"):
            names[t.s].append((2 * (t.o_lang.lower() != "de") + (t.p == V.SCHEMA_NAME), t.o.strip()))

    def shown(x):
        return min(names[x])[1] if names.get(x) else x
    expected = [
        (*t, shown(t.s), shown(t.p), t.o.strip() if t.o_kind == "literal" else shown(t.o))
        for t in triples(spark, data_dir("odd"), "release_triples").distinct().collect()
    ]
    assert rows(catalogue_jobs.readable_facts(spark, data_dir("odd"))) == sorted(expected)


def test_rules_feed_each_other_until_nothing_new_follows(spark):
    def t(s, p, o):
        return (s, p, o, "bnode" if o.startswith("_:") else "iri", "", "")
    given = [
        t("isKindOf", V.RDFS_SUBPROPERTYOF, V.RDFS_SUBCLASSOF), t("A", "isKindOf", "B"), t("x", V.RDF_TYPE, "A"),
        t(V.RDF_TYPE, V.OWL_INVERSEOF, "hasMember"), t("q", V.RDFS_SUBPROPERTYOF, "_:unnamed"), t("x", "q", "y"),
    ]
    found = inference.infer_all(triples_df(spark, given))
    new = [t("A", V.RDFS_SUBCLASSOF, "B"), t("x", V.RDF_TYPE, "B"), t("A", "hasMember", "x"), t("B", "hasMember", "x")]
    assert rows(found) == sorted(given + new)
    assert rows(inference.infer_all(found)) == rows(found)


def test_inference_stores_each_fact_once(spark, monkeypatch):
    stored = []

    def noted(df):
        found = cut_lineage(df)
        if found.columns == TRIPLE_COLUMNS:
            stored.append(found.where("p IN ('knows', 'knownBy', 'meets')").count())
        return found

    monkeypatch.setattr(inference, "cut_lineage", noted)
    schema = [("knows", V.OWL_INVERSEOF, "knownBy", "iri", "", ""), ("knownBy", V.RDFS_SUBPROPERTYOF, "meets", "iri", "", "")]
    found = inference.infer_all(triples_df(spark, schema + [(f"a{i}", "knows", f"b{i}", "iri", "", "") for i in range(10)]))
    assert found.count() == 32 and sum(stored) == 30


def test_optional_match_with_unbound_variables(spark):
    left = [("a", 1, "l1"), ("a", None, "l2"), (None, 2, "l3"), ("z", None, "l4"), ("b", 9, "l5")]
    right = [("a", 1, "r1"), ("a", 2, "r2"), ("b", 2, "r3")]
    expected = []
    for x, y, tag in left:
        found = [r for r in right if x in (None, r[0]) and y in (None, r[1])]
        expected += [(r[0], r[1], tag, r[2]) for r in found] or [(x, y, tag, None)]
    lf = spark.createDataFrame(left, "x string, y int, tag string")
    matched = patterns.optional_match_unbound(lf, spark.createDataFrame(right, "x string, y int, value string"), ["x", "y"])
    assert sorted(map(tuple, matched.collect()), key=str) == sorted(expected, key=str)
    with pytest.raises(Exception, match="needs a bound variable"):
        patterns.optional_match_unbound(lf.selectExpr("string(null) x", "int(null) y"), matched.select("x", "y", "value"), ["x", "y"]).collect()
