"""Text formats with every escape, long lists, and register states fed in several ways."""

import tracemalloc

import pyarrow as pa
import pytest
from conftest import data_dir, rows, triples_df

from ontoloom.functions import vocab as V
from ontoloom.operators.closure import list_items
from ontoloom.operators.register import current_state
from ontoloom.operators.validation import numeric_above
from ontoloom.plans import register_jobs
from ontoloom.sources.rdf_text import read_ntriples, write_ntriples
from ontoloom.sources import turtle
from ontoloom.sources.turtle import TurtleError, parse_document
from ontoloom.streaming.upsert import merge_rows, state_table, upsert_exports
from pyspark.sql import functions as F


def test_ntriples_round_trip_of_unusual_characters(spark, tmp_path):
    texts = ["a\u0085b", "a\u2028b\u2029", "tab\tnew\nline\r", 'quote " and \\ and \\n', "\\u0041", "\b\f", "é😀", "", " # no comment ."]
    g = triples_df(spark, [("http://x/s", "http://x/p", t, "literal", V.XSD_STRING, "") for t in texts])
    write_ntriples(g, str(tmp_path / "out"))
    assert rows(read_ntriples(spark, str(tmp_path / "out"))) == rows(g)


def test_ntriples_escapes_and_bad_lines(spark, tmp_path):
    (tmp_path / "a.nt").write_text(r'<http://x/s> <http://x/p> "\u00FC \U0001F600 \\u0041 \u005Cn \b\f\'" .' + "\n# comment\n\n")
    assert [r.o for r in read_ntriples(spark, str(tmp_path / "a.nt")).collect()] == ["ü 😀 \\u0041 \\n \b\f'"]
    for i, bad in enumerate(["<http://x/s> <http://x/p> .", '<http://x/s> <http://x/p> "open .', '<http://x/s> "p" "o" .', r'<a:s> <a:p> "\q" .']):
        (tmp_path / f"bad{i}.nt").write_text(bad + "\n")
        with pytest.raises(Exception, match="not an N-Triples line"):
            read_ntriples(spark, str(tmp_path / f"bad{i}.nt")).collect()


@pytest.mark.parametrize("text, subject, value", [
    ("@base <http://x/a/> . <b> <p> <../c> .", "http://x/a/b", "http://x/c"),
    ("BASE <http://x/> <b> <p> <#f> .", "http://x/b", "http://x/#f"),
    ("@base <http://x/a> . @prefix e: <http://y/ns#> . @prefix f: <#> . e:a e:p f:b .", "http://y/ns#a", "http://x/a#b"),
    (r"<http://x/\u00e9> <http://x/p> 1 .", "http://x/é", "1"),
    (r"@prefix e: <http://x/> . e:a\,b e:p e:%C3%A9.", "http://x/a,b", "http://x/%C3%A9"),
    ("@prefix e: <http://x/> . e:a.b e:p e:c.", "http://x/a.b", "http://x/c"),
])
def test_valid_turtle(text, subject, value):
    (triple,) = parse_document(text, "f.ttl")
    assert (triple[0], triple[2]) == (subject, value)


@pytest.mark.parametrize("text", ["[] .", "@prefix e: <http://x/> . e:a%zz e:p 1 .", "@base e:x .", "<a> <b> .",
                                  r'<a:s> <a:p> "\u12" .', r'<a:s> <a:p> "\uD83D" .', r'<a:s> <a:p> "\U00110000" .', r'<a:s> <a:p> "\u+123" .'])
def test_invalid_turtle(text):
    with pytest.raises(TurtleError):
        parse_document(text, "f.ttl")


def test_deeply_nested_turtle():
    depth = 3000
    assert len(parse_document("<a:s> <a:p> " + "[ <a:p> " * depth + "1" + " ]" * depth + " .", "f.ttl")) == depth + 1


def test_list_of_many_cells_and_cycles(spark):
    n = 3000
    cells = [(f"_:c{i}", V.RDF_FIRST, str(i), "literal", V.XSD_STRING, "") for i in range(n)]
    cells += [(f"_:c{i}", V.RDF_REST, f"_:c{i + 1}" if i + 1 < n else V.RDF_NIL, "bnode", "", "") for i in range(n)]
    g = triples_df(spark, cells)
    heads = spark.createDataFrame([("_:c0",), (f"_:c{n - 2}",)], "head string")
    out = rows(list_items(g, heads))
    assert out == sorted([("_:c0", i, str(i)) for i in range(n)] + [(f"_:c{n - 2}", i, str(n - 2 + i)) for i in range(2)])
    ring = triples_df(spark, [c for i in range(3) for c in (
        (f"_:r{i}", V.RDF_FIRST, "x", "literal", V.XSD_STRING, ""), (f"_:r{i}", V.RDF_REST, f"_:r{(i + 1) % 3}", "bnode", "", ""))])
    with pytest.raises(ValueError, match="earlier cell"):
        list_items(ring, spark.createDataFrame([("_:r0",)], "head string"))


def test_nan_is_not_above_a_bound(spark):
    g = spark.createDataFrame([("NaN", False), ("INF", True), ("0", False), ("0.5", True)], "o string, expected boolean")
    above = numeric_above(F.col("o"), F.lit("literal"), F.lit("http://www.w3.org/2001/XMLSchema#double"), F.lit("0"))
    assert all(r.expected == r.above for r in g.withColumn("above", above).collect())


def test_late_rows_of_a_merged_export_are_kept(spark, tmp_path):
    records = spark.read.parquet(data_dir("sf0.001") + "/register_records.parquet")
    state = str(tmp_path / "state")
    half = F.pmod(F.xxhash64("id"), F.lit(2)) == 0
    upsert_exports(records.where(half), state)
    assert rows(upsert_exports(records, state)) == rows(current_state(records))


def test_stream_continues_a_batch_state_from_a_table_folder(spark, tmp_path):
    records = spark.read.parquet(data_dir("sf0.001") + "/register_records.parquet")
    half = F.pmod(F.xxhash64("id"), F.lit(2)) == 0
    state = str(tmp_path / "state")
    upsert_exports(records.where(half), state)
    records.where(~half).repartition(3).write.parquet(str(tmp_path / "data/register_records.parquet"))
    out = register_jobs.delivery_stream_upsert(spark, str(tmp_path / "data"), state, str(tmp_path / "checkpoint"))
    assert rows(out) == rows(current_state(records))


def test_decoding_a_large_document_takes_little_memory():
    """Neither all tokens nor all triples of a document are Python objects at the same time."""
    text = "".join(f'<a:s{i}> <a:p> "value {i}" ;\n <a:q> <a:o{i}> .\n' for i in range(60_000))
    tracemalloc.start()
    try:
        batches = turtle._parse_batches(iter([pa.RecordBatch.from_pydict({"path": ["f.ttl"], "content": [text]})]))
        assert sum(b.num_rows for b in batches) == 120_001
        assert tracemalloc.get_traced_memory()[1] < 15 * len(text)
    finally:
        tracemalloc.stop()


def test_documents_reach_python_in_small_batches(spark, monkeypatch):
    def sizes(batches, lower_tags):
        for batch in batches:
            yield turtle._packed([(str(batch.nbytes), True, None, None, None, None, None, None, None)])

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    monkeypatch.setattr(turtle, "_parse_batches", sizes)
    docs = spark.range(64).select(F.format_string("f%d", "id").alias("path"), F.repeat(F.lit("# text\n"), 150_000).alias("content"))
    assert max(int(r.path) for r in turtle.parse_documents(docs).collect()) < turtle.BATCH_BYTES + 2_000_000


def test_merges_write_little_beyond_their_own_rows(spark, tmp_path):
    records = spark.read.parquet(data_dir("sf0.001") + "/register_records.parquet").cache()
    state = tmp_path / "state"
    for i in range(18):
        merge_rows(spark, str(state), records.where(F.pmod(F.xxhash64("id", "changed_at"), F.lit(18)) == i))
    assert rows(state_table(spark, str(state))) == rows(current_state(records))
    written = sum(spark.read.parquet(str(d / "versions")).count() for d in state.glob("v*"))
    assert written <= 2 * records.select("id", "changed_at", "export_ts").distinct().count()


def test_triples_of_a_long_document_are_held_in_less_memory_than_its_text():
    text = "".join(f"<https://example.org/subject/{i}> <https://example.org/knows> <https://example.org/object/{i}> .\n" for i in range(100_000))
    batch = pa.RecordBatch.from_pydict({"path": ["long.ttl"], "content": [text]})
    before = pa.total_allocated_bytes()
    found = turtle._parse_batches(iter([batch]))
    first = next(found)
    assert pa.total_allocated_bytes() - before < len(text) / 2
    rest = list(found)
    assert first.num_rows + sum(b.num_rows for b in rest) == 100_001
    assert rest[-2]["s"][-1].as_py() == "https://example.org/subject/99999"
