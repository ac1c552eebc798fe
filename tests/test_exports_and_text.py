"""Export line parsing, Turtle decoding and text round trips."""

import csv
import re

import duckdb
import pytest
from conftest import data_dir, rows, triples_df
from pyspark.sql import functions as F

from ontoloom.functions import vocab as V
from ontoloom.functions.terms import compact_iri, expand_name, strip_text
from ontoloom.plans import export_jobs, io_jobs
from ontoloom.sources import export as X
from ontoloom.sources import rdf_text, turtle
from ontoloom.sources.tables import merged_graph, read_table, triples


def _python_fields(line):
    t = line[:-1] if line.endswith("\r") else line
    return next(csv.reader([t], delimiter=";", quotechar='"')) if t else [""]


def test_quoted_split_matches_csv_module_on_made_up_lines(spark):
    # Lines made up for the test: quoting, doubled quotes, empty fields, CR endings.
    lines = ['a;"b;c";d', '"x""y";z\r', ';;', '', '"unterminated;rest', 'p;"q"tail;r', '"";""""']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.f for r in df.select(X.quoted_split(X.without_final_cr("line")).alias("f")).collect()]
    assert got == [_python_fields(x) for x in lines]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quoted_split_matches_csv_module_on_exports(spark, scale):
    df = read_table(spark, data_dir(scale), "export_lines")
    for r in df.select("line", X.quoted_split(X.without_final_cr("line")).alias("f")).collect():
        assert r.f == _python_fields(r.line)


def test_strip_text_removes_unicode_space_only_at_ends(spark):
    df = spark.createDataFrame([(" \t a  b　\n",), ("​x",)], "v string")
    assert [r.t for r in df.select(strip_text("v").alias("t")).collect()] == ["a  b", "​x"]


def test_product_graph_reference_cases(spark):
    # Rows made up for the test: one id with two types and one name; a null and a blank name.
    lines = ["NK_PRODUCT;wNbr;NK_PI_Product;NK_SP_PRODUCT;NK_PRODUCT_IND;ID;CODE;TYPE;NAME;admissionnumber;"
             "producingCountryPrimaryKey;exhaustionDeadline;soldoutDeadline;isSalePermission;packageInsert;terminationReason"]
    row = "{id};W;;;;1;;{t};{n};;;;;Y;;"
    lines += [row.format(id="P1", t="REGULAR", n="Alpha"), row.format(id="P1 ", t="A", n="Alpha"),
              row.format(id="P2", t="NULL", n="NULL"), row.format(id="P3", t="", n="  ")]
    df = spark.createDataFrame(
        [("products_20260101_00000.csv", i + 1, x, 20260101) for i, x in enumerate(lines)],
        "file_name string, line_no long, line string, delivery_id long")
    from ontoloom.operators.mapping import product_graph
    prods = export_jobs.typed_products(X.product_columns(X.data_lines(df)))
    got = rows(product_graph(prods))
    p1, p3 = V.PRODUCT + "P1", V.PRODUCT + "P3"
    assert got == sorted([
        (p1, V.RDF_TYPE, V.PPP + "REGULAR", "iri", "", ""),
        (p1, V.RDF_TYPE, V.PPP + "audio", "iri", "", ""),
        (p1, V.SCHEMA_NAME, "Alpha", "literal", V.RDF_LANGSTRING, "de"),
        (p3, V.RDF_TYPE, V.PPP + "PlantProtectionProduct", "iri", "", ""),
        (p3, V.SCHEMA_NAME, "", "literal", V.RDF_LANGSTRING, "de"),
    ])


def test_processed_csv_reads_back_the_same_rows(spark, tmp_out):
    d = data_dir("odd")
    expected = rows(export_jobs.processed_export(spark, d).drop("delivery_id"))
    assert rows(export_jobs.processed_export_csv(spark, d, tmp_out + "/csv")) == expected


def test_prefix_expand_inverts_compact(spark):
    d = data_dir("sf0.001")
    c = io_free_compact(spark, d)
    back = c.where(F.col("compact").isNotNull()).select("iri", expand_name("compact").alias("again"))
    assert back.where(F.col("iri") != F.col("again")).count() == 0


def io_free_compact(spark, d):
    g = merged_graph(spark, d)
    return g.select(F.col("p").alias("iri")).distinct().withColumn("compact", compact_iri("iri"))


TTL_OK = """# made-up document for the test
@prefix : <https://ppp.example.org/> .
@prefix : <https://ppp.example.org/> .
@prefix schema: <http://schema.org/> .
:a a :Thing ;
    schema:name "A \\"quoted\\" name"@DE-ch , '''multi
line # not a comment ; <x>'''^^schema:Text ;
    :n 12 , -3.5 , true ;
    :p [ :q _:b1 ; ] ;
    :list ( :x "y" ) .
_:b1 :r :a .
"""


def test_turtle_decoder_reads_the_supported_syntax():
    got = turtle.parse_document(TTL_OK, "doc.ttl")
    preds = {t[1] for t in got}
    assert V.RDF_TYPE in preds and V.RDF_FIRST in preds and V.RDF_REST in preds
    names = {t[2]: t for t in got if t[1] == V.SCHEMA_NAME}
    assert names['A "quoted" name'][5] == "de-ch"
    assert any(t[4] == V.XSD_DECIMAL and t[2] == "-3.5" for t in got)
    assert any(t[4] == V.XSD_BOOLEAN for t in got)
    assert len([t for t in got if t[0] == V.PPP + "a"]) == 8


@pytest.mark.parametrize("text,fragment", [
    ('@prefix : <http://x/> .\n:a :b "open .\n', "unterminated"),
    ("@prefix : <http://x/> .\n:a :b :c\n", "expected '.'"),
    ("@prefix : <http://x/> .\n:a zz:b :c .\n", "undefined prefix"),
])
def test_turtle_decoder_reports_broken_documents(text, fragment):
    with pytest.raises(turtle.TurtleError, match=re.escape(fragment)):
        turtle.parse_document(text, "bad.ttl")


def test_same_blank_label_in_two_files_gives_two_nodes(spark):
    docs = spark.createDataFrame(
        [("a.ttl", "_:b <http://x/p> <http://x/o> ."), ("b.ttl", "_:b <http://x/p> <http://x/o> ."),
         ("surrogate.ttl", r'<http://x/s> <http://x/p> "\uD83D" .'),
         ("empty.ttl", ""), ("bad.ttl", "<http://x/s> <http://x/p> .")], "path string, content string")
    parsed = turtle.parse_documents(docs)
    assert rows(turtle.syntax_audit(parsed).select("path", "ok")) == [
        ("a.ttl", True), ("b.ttl", True), ("bad.ttl", False), ("empty.ttl", True), ("surrogate.ttl", False)]
    assert turtle.ingested_triples(parsed, strict=False).select("s").distinct().count() == 2
    with pytest.raises(turtle.TurtleError):
        turtle.ingested_triples(parsed, strict=True)


def _relabel(df, col="s"):
    return F.when(F.col(col).startswith("_:"), F.regexp_replace(F.col(col), r"^_:d[0-9a-f]+_", "_:")).otherwise(F.col(col))


def test_ntriples_round_trip_is_exact(spark, tmp_out):
    # Literals made up for the test: quotes, backslashes, line breaks, tabs and non-ASCII text.
    data = [
        ("_:x", V.PPP + "p", 'a "q" \\ back\\nslash\nline\r\tend', "literal", V.XSD_STRING, ""),
        (V.PPP + "s", V.PPP + "p", "Grüße", "literal", V.RDF_LANGSTRING, "de-CH"),
        (V.PPP + "s", V.PPP + "p", "_:x", "bnode", "", ""),
        (V.PPP + "s", V.PPP + "n", "1.50", "literal", V.XSD_DECIMAL, ""),
    ]
    g = triples_df(spark, data)
    rdf_text.write_ntriples(g, tmp_out + "/nt")
    back = rdf_text.read_ntriples(spark, tmp_out + "/nt")
    relabel = g.select(
        F.when(F.col("s").startswith("_:"), rdf_text.bnode_label(F.col("s"))).otherwise(F.col("s")).alias("s"), "p",
        F.when(F.col("o_kind") == "bnode", rdf_text.bnode_label(F.col("o"))).otherwise(F.col("o")).alias("o"),
        "o_kind", "o_dt", "o_lang")
    assert rows(back) == rows(relabel)


def test_turtle_export_round_trip_on_tables(spark, tmp_out):
    g = merged_graph(spark, data_dir("sf0.001"))
    rdf_text.write_turtle(g, tmp_out + "/ttl", rows_per_file=2000)
    back = rdf_text.read_turtle(spark, tmp_out + "/ttl")
    back = back.select(_relabel(back, "s").alias("s"), "p",
                       F.when(F.col("o_kind") == "bnode", _relabel(back, "o")).otherwise(F.col("o")).alias("o"),
                       "o_kind", "o_dt", "o_lang")
    expected = g.select(
        F.when(F.col("s").startswith("_:"), rdf_text.bnode_label(F.col("s"))).otherwise(F.col("s")).alias("s"), "p",
        F.when(F.col("o_kind") == "bnode", rdf_text.bnode_label(F.col("o"))).otherwise(F.col("o")).alias("o"),
        "o_kind", "o_dt", "o_lang")
    assert rows(back) == rows(expected)
    files = rdf_text.turtle_part_files((tmp_out + "/ttl").replace("file:", ""))
    assert len(files) >= 2
    assert all(open(f, encoding="utf-8").read().startswith("@prefix") for f in files)


def test_turtle_export_spreads_a_subject_with_many_triples(spark, tmp_out):
    ex = "http://example.org/"
    data = [(ex + "hot", f"{ex}p{i % 3}", str(i), "literal", V.XSD_STRING, "") for i in range(600)]
    data += [(f"{ex}s{i}", ex + "p0", ex + "hot", "iri", "", "") for i in range(250)]
    data += [(f"_:n{i}", ex + "next", f"_:n{i + 1}", "bnode", "", "") for i in range(20)]
    g = triples_df(spark, data)
    n_files = rdf_text.write_turtle(g, tmp_out + "/ttl", rows_per_file=100)
    contents = [open(f, encoding="utf-8").read() for f in rdf_text.turtle_part_files(tmp_out + "/ttl")]
    triples = [[ln for ln in c.splitlines() if not ln.startswith("@prefix")] for c in contents]
    assert len(contents) == n_files == 10 and max(map(len, triples)) == 100
    assert sorted(sum("_:" in ln for ln in t) for t in triples) == [0] * 9 + [20]
    back = rdf_text.read_turtle(spark, tmp_out + "/ttl")
    assert rows(back.where("o_kind != 'bnode'")) == sorted(data[:850])


def test_corpus_ingest_skips_broken_documents(spark):
    d = data_dir("sf0.001")
    audit = {r.path: r.ok for r in io_jobs.turtle_syntax_audit(spark, d).collect()}
    assert False in audit.values() and True in audit.values()
    assert io_jobs.turtle_corpus_ingest(spark, d).count() > 0
    with pytest.raises(turtle.TurtleError):
        io_jobs.turtle_corpus_ingest(spark, d, strict=True).count()


def test_release_triples_have_no_untyped_literals(spark):
    d = data_dir("sf0.001")
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM '{d}/release_triples.parquet' WHERE o_kind='literal' AND o_dt=''").fetchone()[0]
    assert n == triples(spark, d, "release_triples").where("o_kind='literal' AND o_dt=''").count()


def test_product_code_links_match_a_python_reading(spark):
    d = data_dir("odd")
    con = duckdb.connect()
    lines = [x for t in ("export_lines", "code_corrections")
             for x in con.execute(f"SELECT file_name, line_no, line, delivery_id FROM '{d}/{t}.parquet'").fetchall()]
    latest = max(x[3] for x in lines if x[0].startswith("codes_") and x[0].endswith(".csv"))
    nulls = set(V.NULL_TOKENS)
    pred = {"CodeR": V.PPP + "hasHazardStatement", "CodeS": V.PPP + "hasPrecautionaryStatement"}
    expected = set()
    for f, n, line, dlv in lines:
        if not (f.startswith("codes_") and f.endswith(".csv")) or n <= 1 or dlv != latest:
            continue
        flds = _python_fields(line)
        if len(flds) != 9:
            continue
        pid, ctype, code = (None if flds[i] in nulls else flds[i] for i in (0, 2, 4))
        if pid is None or ctype not in pred or code is None:
            continue
        code = code.strip()
        if code == "" or re.search(r'[\s<>"{}|^`\\]', code):
            continue
        expected.add((V.PRODUCT + pid.strip(), pred[ctype], V.GHS + code, "iri", "", ""))
    assert set(rows(export_jobs.product_code_links(spark, d))) == expected


def test_register_xml_records_and_child_tables(spark, tmp_out):
    from ontoloom.sources import register_xml as RX
    # A small register export made up for the test.
    xml = """<Register>
<Product id="P1"><name> Alpha </name><wNbr>W-0001</wNbr>
  <Ingredient><substance>5001</substance><inPercent>1,5</inPercent></Ingredient>
  <Ingredient><substance>5002</substance><inPercent>0</inPercent></Ingredient>
</Product>
<Product id="p1"><name>Beta</name><wNbr>007</wNbr></Product>
</Register>
"""
    import os
    os.makedirs(tmp_out + "/xml", exist_ok=True)
    with open(tmp_out + "/xml/export.xml", "w", encoding="utf-8") as fh:
        fh.write(xml)
    recs = RX.read_register_xml(spark, tmp_out + "/xml", "Product")
    assert sorted(r["_id"] for r in recs.select("_id").collect()) == ["P1", "p1"]
    assert "_id" in RX.scalar_columns(recs) and "Ingredient" not in RX.scalar_columns(recs)
    ing = RX.child_table(recs, ["_id"], "Ingredient", "ingredient_pos")
    got = rows(ing.select("_id", "ingredient_pos", F.col("substance").cast("string"), F.col("inPercent").cast("string")))
    assert got == [("P1", 0, "5001", "1,5"), ("P1", 1, "5002", "0")]


def test_field_mapping_graph_matches_a_python_reading(spark):
    d = data_dir("odd")
    con = duckdb.connect()
    lines = con.execute(f"SELECT file_name, line_no, line, delivery_id FROM '{d}/export_lines.parquet'").fetchall()
    is_product = [x for x in lines if x[0].startswith("products_") and x[0].endswith(".csv")]
    latest = max(x[3] for x in is_product)
    nulls = set(V.NULL_TOKENS)
    ws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    expected = set()
    for f, n, line, dlv in is_product:
        if n <= 1 or dlv != latest:
            continue
        flds = _python_fields(line)
        if len(flds) != 16:
            continue
        pid, rid, name = (None if flds[i] in nulls else flds[i] for i in (0, 5, 8))
        if pid is None:
            continue
        s = V.PRODUCT + pid.strip(ws)
        expected.add((s, V.RDF_TYPE, V.PPP + "PlantProtectionProduct", "iri", "", ""))
        if rid is not None:
            expected.add((s, V.SCHEMA_IDENTIFIER, rid.strip(ws), "literal", V.XSD_STRING, ""))
        if name is not None:
            for lang in ("de", "fr", "it", "en"):
                expected.add((s, V.SCHEMA_NAME, name.strip(ws), "literal", V.RDF_LANGSTRING, lang))
    assert set(rows(export_jobs.field_mapping_graph(spark, d))) == expected


WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _product_lines(folder):
    con = duckdb.connect()
    out = []
    for f, n, line, dlv in con.execute(
            f"SELECT file_name, line_no, line, delivery_id FROM '{folder}/export_lines.parquet'").fetchall():
        if f.startswith("products_") and f.endswith(".csv") and n > 1:
            out.append((f, n, line, dlv, _python_fields(line)))
    return out


def test_export_jobs_match_a_python_reading(spark):
    d = data_dir("odd")
    lines = _product_lines(d)
    nulls = set(V.NULL_TOKENS)
    recode_type = {"A": "audio", "V": "video"}

    def tok(x):
        return None if x in nulls else x

    good = [(f, n, dlv, fl) for f, n, _, dlv, fl in lines if len(fl) == 16]
    kept = [(f, n, dlv, fl) for f, n, dlv, fl in good if tok(fl[0]) is not None and tok(fl[8]) is not None]

    exp_types, exp_names, exp_default = set(), set(), set()
    for f, n, dlv, fl in kept:
        s = V.PRODUCT + fl[0].strip(WS)
        t = tok(fl[7])
        cls = recode_type.get(t, t) if t is not None else "PlantProtectionProduct"
        exp_types.add((s, V.RDF_TYPE, V.PPP + cls, "iri", "", ""))
        exp_names.add((s, V.SCHEMA_NAME, fl[8].strip(WS), "literal", V.RDF_LANGSTRING, "de"))
        exp_default.add((f, n, cls, V.PPP + cls))
    assert set(rows(export_jobs.product_type_triples(spark, d))) == exp_types
    assert set(rows(export_jobs.product_name_triples(spark, d))) == exp_names
    assert set(rows(export_jobs.default_product_type(spark, d))) == exp_default
    assert set(rows(export_jobs.required_fields_filter(spark, d))) == {(f, n, fl[0], fl[8]) for f, n, _, fl in kept}

    latest = max(dlv for _, _, _, dlv, _ in lines)
    graph = set()
    for f, n, dlv, fl in kept:
        if dlv == latest:
            s = V.PRODUCT + fl[0].strip(WS)
            t = tok(fl[7])
            cls = recode_type.get(t, t) if t is not None else "PlantProtectionProduct"
            graph |= {(s, V.RDF_TYPE, V.PPP + cls, "iri", "", ""),
                      (s, V.SCHEMA_NAME, fl[8].strip(WS), "literal", V.RDF_LANGSTRING, "de")}
    assert set(rows(export_jobs.export_to_product_graph(spark, d))) == graph
    top = sorted(graph)[:3]
    assert rows(export_jobs.preview_rows(spark, d)) == [t + (i,) for i, t in enumerate(top)]

    reasons = {}
    for f, n, _, _, fl in lines:
        reasons[(f, n)] = ("field_count" if len(fl) != 16 else "missing_id" if tok(fl[0]) is None
                           else "missing_name" if tok(fl[8]) is None else None)
    assert dict(((r[0], r[1]), r[2]) for r in rows(export_jobs.export_row_quarantine(spark, d))) == reasons

    recode_sale = {"Y": "true", "N": "false"}
    exp_recode = set()
    for f, n, dlv, fl in good:
        t, sp = tok(fl[7]), tok(fl[13])
        exp_recode.add((f, n, recode_type.get(t, t) if t else t, recode_sale.get(sp, sp) if sp else sp))
    assert set(rows(export_jobs.value_recode(spark, d))) == exp_recode

    ids = {}
    for f, n, dlv, fl in good:
        if tok(fl[0]) is not None:
            ids.setdefault(dlv, set()).add(fl[0].strip(WS))
    ds = sorted(ids)
    exp_diff = {(b, len(ids[b]), len(ids[b] - ids[a]), len(ids[a] - ids[b])) for a, b in zip(ds, ds[1:])}
    assert set(rows(export_jobs.delivery_snapshot_diff(spark, d))) == exp_diff

    exact = {}
    for f, n, line, dlv, _ in lines:
        t = line[:-1] if line.endswith("\r") else line
        pid = t.split(";", 1)[0].strip(WS)
        if pid not in ("", "NULL"):
            exact.setdefault(dlv, set()).add(pid)
    for dlv, approx in rows(export_jobs.distinct_products_approx(spark, d)):
        assert abs(approx - len(exact[dlv])) <= 0.05 * len(exact[dlv])


def test_code_export_quarantine_matches_a_python_reading(spark):
    d = data_dir("odd")
    con = duckdb.connect()
    nulls = set(V.NULL_TOKENS)
    expected = {}
    for f, n, line in con.execute(f"SELECT file_name, line_no, line FROM '{d}/export_lines.parquet'").fetchall():
        if not (f.startswith("codes_") and f.endswith(".csv")) or n <= 1:
            continue
        fl = _python_fields(line)
        expected[(f, n)] = ("field_count" if len(fl) != 9 else "missing_id" if fl[0] in nulls
                            else "missing_code" if fl[4] in nulls else None)
    got = {(r[0], r[1]): r[2] for r in rows(export_jobs.code_export_quarantine(spark, d))}
    assert got == expected


def test_turtle_export_is_repeatable(spark, tmp_out):
    g = merged_graph(spark, data_dir("sf0.001"))
    contents = []
    for run in ("a", "b"):
        rdf_text.write_turtle(g, f"{tmp_out}/{run}", rows_per_file=1500)
        files = rdf_text.turtle_part_files(f"{tmp_out}/{run}")
        contents.append({f.split("/")[-2]: open(f, encoding="utf-8").read() for f in files})
    assert contents[0] == contents[1] and len(contents[0]) >= 2
    first = next(iter(contents[0].values())).splitlines()
    assert first[0].startswith("@prefix") and any(" ;" in ln for ln in first) and any(" a " in ln for ln in first)
