"""Shape checks, catalogue cells, register state and plan properties."""

import pytest
from conftest import data_dir, rows, triples_df
from pyspark.sql import functions as F

from ontoloom.functions import vocab as V
from ontoloom.operators import catalogue as C
from ontoloom.operators import validation as VAL
from ontoloom.operators.register import current_state
from ontoloom.plans import inference_jobs, register_jobs, validation_jobs
from ontoloom.sources.tables import read_table
from ontoloom.streaming.upsert import upsert_exports

SH = V.SH
QV = V.SCHEMA_QUANTITATIVEVALUE


def _shape(spark, extra):
    base = [
        ("ex:S", V.RDF_TYPE, SH + "NodeShape", "iri", "", ""),
        ("ex:S", SH + "targetClass", QV, "iri", "", ""),
        ("ex:S", SH + "property", "_:ps", "bnode", "", ""),
        ("_:ps", SH + "path", V.SCHEMA_VALUE, "iri", "", ""),
        ("_:ps", SH + "message", "bad value", "literal", V.RDF_LANGSTRING, "en"),
    ]
    return triples_df(spark, base + extra)


def _q(node, value, kind="literal", dt=V.XSD_INTEGER):
    return [(node, V.RDF_TYPE, QV, "iri", "", ""), (node, V.SCHEMA_VALUE, value, kind, dt, "")]


def test_min_exclusive_zero_fraction_string_iri(spark):
    data = _q("q1", "0") + _q("q2", "0.01", dt=V.XSD_DECIMAL) + _q("q3", "5", dt=V.XSD_STRING) + _q("q4", V.PPP + "x", "iri", "")
    shapes = _shape(spark, [("_:ps", SH + "minExclusive", "0", "literal", V.XSD_INTEGER, "")])
    v = VAL.validate(triples_df(spark, data), shapes)
    assert sorted(r.focus for r in v.collect()) == ["q1", "q3", "q4"]
    assert {r.message for r in v.collect()} == {"bad value"}


def test_min_count_counts_nodes_without_values(spark):
    data = [("q1", V.RDF_TYPE, QV, "iri", "", "")] + _q("q2", "3")
    shapes = _shape(spark, [("_:ps", SH + "minCount", "1", "literal", V.XSD_INTEGER, "")])
    v = VAL.validate(triples_df(spark, data), shapes).collect()
    assert [(r.focus, r.component, r.value) for r in v] == [("q1", SH + "MinCountConstraintComponent", None)]


def test_unique_lang_one_violation_per_tag(spark):
    names = [("c", V.SCHEMA_VALUE, f"n{i}", "literal", V.RDF_LANGSTRING, "en") for i in range(3)]
    names += [("c", V.SCHEMA_VALUE, f"u{i}", "literal", V.XSD_STRING, "") for i in range(2)]
    data = [("c", V.RDF_TYPE, QV, "iri", "", "")] + names
    shapes = _shape(spark, [("_:ps", SH + "uniqueLang", "true", "literal", V.XSD_BOOLEAN, "")])
    assert VAL.validate(triples_df(spark, data), shapes).count() == 1


def test_qualified_language_range_accepts_subtags(spark):
    data = [("c", V.RDF_TYPE, QV, "iri", "", ""), ("c", V.SCHEMA_VALUE, "Name", "literal", V.RDF_LANGSTRING, "en-GB")]
    shapes = _shape(spark, [
        ("_:ps", SH + "qualifiedMinCount", "1", "literal", V.XSD_INTEGER, ""),
        ("_:ps", SH + "qualifiedValueShape", "_:sub", "bnode", "", ""),
        ("_:sub", SH + "languageIn", "_:l", "bnode", "", ""),
        ("_:l", V.RDF_FIRST, "en", "literal", V.XSD_STRING, ""),
        ("_:l", V.RDF_REST, V.RDF_NIL, "iri", "", ""),
    ])
    assert VAL.validate(triples_df(spark, data), shapes).count() == 0


def test_undefined_node_shape_conforms_and_cycles_raise(spark):
    data = _q("q1", "1")
    undefined = _shape(spark, [("_:ps", SH + "node", "ex:Missing", "iri", "", "")])
    assert VAL.validate(triples_df(spark, data), undefined).count() == 0
    cyclic = _shape(spark, [("_:ps", SH + "node", "ex:S", "iri", "", "")])
    with pytest.raises(ValueError):
        VAL.validate(triples_df(spark, data), cyclic).count()


def test_pattern_end_is_end_of_text(spark):
    data = [("p", V.RDF_TYPE, QV, "iri", "", ""), ("p", V.SCHEMA_VALUE, "W-1234\n", "literal", V.XSD_STRING, ""),
            ("r", V.RDF_TYPE, QV, "iri", "", ""), ("r", V.SCHEMA_VALUE, "W-1234-12", "literal", V.XSD_STRING, "")]
    shapes = _shape(spark, [("_:ps", SH + "pattern", "^[A-Z]-[0-9]{4}(-[0-9]{1,2})?$", "literal", V.XSD_STRING, "")])
    assert [r.focus for r in VAL.validate(triples_df(spark, data), shapes).collect()] == ["p"]


def test_single_checks_agree_with_release_engine_on_shared_graph(spark):
    d = data_dir("sf0.001")
    from ontoloom.sources.tables import merged_graph
    g = merged_graph(spark, d)
    shapes = validation_jobs.shapes_graph(spark, d)
    v = VAL.validate(g, shapes)
    engine = {(r.focus, r.value) for r in v.where(F.col("component") == SH + "InConstraintComponent").collect()}
    single = {(r.focus, r.value) for r in validation_jobs.in_list_check(spark, d).collect()}
    assert engine == single


def test_language_pivot_drops_region_tags(spark):
    g = triples_df(spark, [
        ("s", V.RDFS_LABEL, " Haus ", "literal", V.RDF_LANGSTRING, "de"),
        ("s", V.RDFS_LABEL, "Hüsli", "literal", V.RDF_LANGSTRING, "de-CH"),
        ("s", V.RDFS_LABEL, "house", "literal", V.XSD_STRING, ""),
    ])
    r = g.groupBy("s").agg(*C.pivot_columns("label", V.RDFS_LABEL)).collect()[0]
    assert (r.label_de, r.label_nolang, r.label_en) == ("Haus", "house", "")


def test_expression_text_forms(spark):
    g = triples_df(spark, [
        ("_:r", V.RDF_TYPE, V.OWL_RESTRICTION, "iri", "", ""),
        ("_:r2", V.RDF_TYPE, V.OWL_RESTRICTION, "iri", "", ""),
        ("_:r2", V.OWL + "onProperty", V.PPP + "p", "iri", "", ""),
        ("_:r2", V.OWL + "cardinality", "0", "literal", V.XSD + "nonNegativeInteger", ""),
    ])
    nodes = spark.createDataFrame([("_:r",), ("_:r2",), ("_:x",)], "node string")
    got = dict(rows(C.describe_expressions(g, nodes)))
    assert got == {"_:r": "Restriction", "_:r2": f"Restriction(onProperty {V.PPP}p; cardinality 0)",
                   "_:x": "AnonymousClassExpression"}


def test_upsert_batch_incremental_and_rerun_agree(spark, tmp_out):
    records = read_table(spark, data_dir("odd"), "register_records")
    batch = rows(current_state(records))
    state = tmp_out + "/state"
    assert rows(upsert_exports(records, state, one_by_one=True)) == batch
    assert rows(upsert_exports(records, state)) == batch
    # Half the exports first, then the rest: the same table.
    first = sorted(r[0] for r in records.select("export_ts").distinct().collect())[:3]
    state2 = tmp_out + "/state2"
    upsert_exports(records.where(records.export_ts.isin(first)), state2)
    assert rows(upsert_exports(records, state2)) == batch


def test_upsert_matches_reference_sql_on_odd(spark):
    import duckdb
    d = data_dir("odd")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW register_records AS SELECT * FROM '{d}/register_records.parquet'")
    exp = sorted(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v else v for v in r)
                 for r in con.execute(register_jobs.DELIVERY_UPSERT_SQL).fetchall())
    assert rows(register_jobs.delivery_stream_upsert(spark, d)) == exp


def test_instance_types_plan_has_no_cartesian_product_and_pushes_predicate(spark):
    df = inference_jobs.class_instance_counts(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters" in plan and "rdf-syntax-ns#type" in plan


def test_catalogue_cells_agree_with_the_split_and_pivot_jobs(spark):
    from ontoloom.plans import catalogue_jobs
    d = data_dir("sf0.01")
    cat = {r.class_iri: r for r in catalogue_jobs.class_catalogue(spark, d).collect()}
    split = catalogue_jobs.named_anonymous_split(spark, d).where(F.col("predicate") == V.RDFS_SUBCLASSOF)
    for r in split.collect():
        assert (cat[r.class_iri].subClassOf_named, cat[r.class_iri].subClassOf_anonymous) == (r.named, r.anonymous)
    pivot = {r.s: r for r in catalogue_jobs.language_pivot(spark, d).collect()}
    for iri, row in cat.items():
        if iri in pivot:
            assert row.label_de == pivot[iri].label_de and row.label_nolang == pivot[iri].label_nolang
    assert list(cat) == sorted(cat)


def test_stream_upsert_restarts_without_losing_or_doubling(spark, tmp_out):
    from ontoloom.streaming.upsert import stream_upsert
    records = read_table(spark, data_dir("odd"), "register_records")
    expected = rows(current_state(records))
    import os

    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    src = tmp_out + "/src"
    os.makedirs(src)
    table = pq.read_table(os.path.join(data_dir("odd"), "register_records.parquet"))
    stamps = sorted(set(table.column("export_ts").to_pylist()))

    def deliver(ts, name):
        pq.write_table(table.filter(pc.equal(table.column("export_ts"), ts)), f"{src}/{name}.parquet")

    # Deliver the exports as separate files, later ones first, the last one after a restart.
    for i, ts in enumerate(reversed(stamps[:-1])):
        deliver(ts, f"part{i:02d}")
    state, ckpt = tmp_out + "/state", tmp_out + "/ckpt"

    def run():
        return stream_upsert(spark, src, "*.parquet", records.schema, state, ckpt)

    partial = rows(run())
    assert partial != expected
    assert rows(run()) == partial
    deliver(stamps[-1], "part99")
    assert rows(run()) == expected


def test_ingredient_trees_match_a_python_reading_up_to_blank_labels(spark):
    import re as _re

    import pyarrow.parquet as pq

    from ontoloom.plans import register_jobs
    d = data_dir("odd")
    table = pq.read_table(f"{d}/register_records.parquet").to_pylist()
    best = {}
    for r in table:
        k = (r["changed_at"], r["export_ts"])
        if r["id"] not in best or k > best[r["id"]]:
            best[r["id"]] = k
    ws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    expected = set()
    for r in table:
        if (r["changed_at"], r["export_ts"]) != best[r["id"]]:
            continue
        product = V.PRODUCT + r["id"].strip(ws)
        for pos, ing in enumerate(r["ingredients"]):
            subs = tuple(sorted({V.SUBSTANCE + k for k in (ing["substance_keys"] or []) if k is not None}))
            qty = []
            for field, unit in (("in_percent", V.UNIT + "PERCENT"), ("in_gramm_per_litre", V.UNIT + "GM-PER-L")):
                t = (ing[field] or "").strip(ws) if ing[field] is not None else None
                if t is not None and _re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t):
                    qty.append((t, V.XSD_DECIMAL if "." in t else V.XSD_INTEGER, unit))
            expected.add((product, pos, subs, tuple(sorted(qty))))
    g = register_jobs.ingredient_tree_triples(spark, d).collect()
    by_s = {}
    for t in g:
        by_s.setdefault(t.s, []).append(t)
    got = set()
    for t in g:
        if t.p != V.PPP + "ingredient":
            continue
        node = by_s.get(t.o, [])
        subs = tuple(sorted(x.o for x in node if x.p == V.PPP + "substance"))
        qty = []
        for x in node:
            if x.p == V.PPP + "share":
                q = {y.p: y for y in by_s[x.o]}
                qty.append((q[V.SCHEMA_VALUE].o, q[V.SCHEMA_VALUE].o_dt, q[V.SCHEMA_UNITCODE].o))
        got.add((t.s, t.o, subs, tuple(sorted(qty))))
    # Blank labels are open: compare each product's ingredient contents as a multiset.
    def contents(rows_):
        out = {}
        for prod, _, subs, qty in rows_:
            out.setdefault(prod, []).append((subs, qty))
        return {k: sorted(v) for k, v in out.items()}
    assert contents(got) == contents(expected)


def test_constraint_names_are_kept_whole(spark):
    name = "made" + "Up" * 150
    shapes = triples_df(spark, [
        ("ex:shape", VAL.SH_PROPERTY, "ex:ps", "iri", "", ""),
        ("ex:ps", V.SH + name, "1", "literal", V.XSD_INTEGER, ""),
        ("ex:ps", V.SH + "qualifiedValueShape", "ex:nested", "iri", "", ""),
        ("ex:nested", V.SH + name, "2", "literal", V.XSD_INTEGER, ""),
    ])
    found = VAL.constraint_rows(shapes).select("component", "parameter")
    assert rows(found) == [(name, "1"), ("qualifiedValueShape", name + "=2")]
