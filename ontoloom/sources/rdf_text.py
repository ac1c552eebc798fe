"""Text serialisations of triples tables: N-Triples and sorted Turtle.

Both writers are column expressions plus `write.text`, so every executor
writes its own part files. N-Triples is line-based and splittable, which
makes it the exchange format for large graphs; the Turtle export groups
triples by subject for people and for diffing between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import vocab as V
from ..functions.terms import TRIPLE_COLUMNS, col_
from ..operators.blank_nodes import blank_node_groups
from ..operators.ordering import global_rank
from ..session import cut_lineage
from . import turtle


def escape_string(c) -> Column:
    """Escape a literal body for a double-quoted string: backslash, quote, LF and CR."""
    c = col_(c)
    for a, b in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def unescape_string(c) -> Column:
    """The text that a string with the standard escapes stands for.

    Every backslash in the escaped text starts an escape, so splitting on
    escaped backslashes first leaves pieces whose remaining escapes cannot
    overlap. Numeric escapes are split off next, since what they stand for
    must not be read as the beginning of another escape.
    """
    def plain(x: Column) -> Column:
        for a, b in (("\\n", "\n"), ("\\r", "\r"), ("\\t", "\t"), ("\\b", "\b"), ("\\f", "\f"), ('\\"', '"'), ("\\'", "'")):
            x = F.replace(x, F.lit(a), F.lit(b))
        return x

    def numeric(x: Column, i: Column) -> Column:
        short = F.concat(F.decode(F.unhex(F.substring(x, 2, 4)), "UTF-16BE"), plain(F.substring(x, 6, 1 << 30)))
        long = F.concat(F.decode(F.unhex(F.substring(x, 2, 8)), "UTF-32"), plain(F.substring(x, 10, 1 << 30)))
        return F.when(i == 0, plain(x)).when(x.startswith("u"), short).otherwise(long)

    def piece(x: Column) -> Column:
        return F.array_join(F.transform(F.split(x, r"\\(?=[uU])", -1), numeric), "")
    return F.array_join(F.transform(F.split(col_(c), r"\\\\", -1), piece), "\\")


def bnode_label(c) -> Column:
    """A label safe for both formats, one-to-one with the original label."""
    return F.concat(F.lit("_:b"), F.substring(F.sha2(col_(c), 256), 1, 40))


def _nt_resource(o: Column, kind: Column) -> Column:
    return F.when(kind == "bnode", bnode_label(o)).otherwise(F.concat(F.lit("<"), o, F.lit(">")))


def _nt_object() -> Column:
    lit = F.concat(
        F.lit('"'), escape_string("o"), F.lit('"'),
        F.when(F.col("o_lang") != "", F.concat(F.lit("@"), F.col("o_lang")))
        .when((F.col("o_dt") != "") & (F.col("o_dt") != V.XSD_STRING), F.concat(F.lit("^^<"), F.col("o_dt"), F.lit(">")))
        .otherwise(F.lit("")),
    )
    return F.when(F.col("o_kind") == "literal", lit).otherwise(_nt_resource(F.col("o"), F.col("o_kind")))


def _subject_kind() -> Column:
    return F.when(F.col("s").startswith("_:"), F.lit("bnode")).otherwise(F.lit("iri"))


def ntriples_lines(g: DataFrame) -> DataFrame:
    line = F.concat_ws(" ", _nt_resource(F.col("s"), _subject_kind()), F.concat(F.lit("<"), F.col("p"), F.lit(">")), _nt_object(), F.lit("."))
    return g.select(line.alias("value"))


def write_ntriples(g: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One triple per line, standard escapes, uncompressed (splittable) text files."""
    ntriples_lines(g).write.mode(mode).text(path)


_NT_LINE = r"(?s)^\s*(<[^>]*>|_:\S+)\s+<([^>]*)>\s+(.*?)\s*\.\s*\z"
_NT_LIT = r'(?s)^"((?:[^"\\]++|\\[tbnrf"\'\\]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*+)"(?:@([A-Za-z0-9-]+)|\^\^<([^>]*)>)?\z'


def read_ntriples(spark: SparkSession, path: str) -> DataFrame:
    """Parse N-Triples text files back into the triples table; a line that is no triple raises an error."""
    t = spark.read.text(path).where(~F.col("value").rlike(r"(?s)^\s*(#.*)?\z"))
    s = F.regexp_extract("value", _NT_LINE, 1)
    p = F.regexp_extract("value", _NT_LINE, 2)
    o = F.regexp_extract("value", _NT_LINE, 3)
    valid = (p != "") & (o.rlike(r"^(<[^>]*>|_:\S+)\z") | o.rlike(_NT_LIT))
    checked = F.when(valid, p).otherwise(F.raise_error(F.concat(F.lit("not an N-Triples line: "), "value")))
    parts = t.select(s.alias("s_raw"), checked.alias("p"), o.alias("o_raw"))
    kind = F.when(F.col("o_raw").startswith("<"), "iri").when(F.col("o_raw").startswith("_:"), "bnode").otherwise("literal")
    body = F.regexp_extract("o_raw", _NT_LIT, 1)
    lang = F.regexp_extract("o_raw", _NT_LIT, 2)
    dt = F.regexp_extract("o_raw", _NT_LIT, 3)
    return parts.select(
        F.when(F.col("s_raw").startswith("<"), F.expr("substring(s_raw, 2, length(s_raw) - 2)")).otherwise(F.col("s_raw")).alias("s"),
        "p",
        F.when(kind == "iri", F.expr("substring(o_raw, 2, length(o_raw) - 2)"))
        .when(kind == "bnode", F.col("o_raw")).otherwise(unescape_string(body)).alias("o"),
        kind.alias("o_kind"),
        F.when(kind != "literal", F.lit(""))
        .when(lang != "", F.lit(V.RDF_LANGSTRING))
        .when(dt != "", dt).otherwise(F.lit(V.XSD_STRING)).alias("o_dt"),
        F.when(kind == "literal", lang).otherwise(F.lit("")).alias("o_lang"),
    )


# ---------------------------------------------------------------------------
# Turtle


def _pname(c: Column) -> Column:
    """Prefixed name when a namespace fits and the local part is a plain name, else <iri>."""
    expr = None
    for prefix, ns in sorted(V.PREFIXES.items(), key=lambda kv: -len(kv[1])):
        rest = F.substring(c, len(ns) + 1, 1 << 30)
        cond = c.startswith(ns)
        val = F.when(rest.rlike(r"^([A-Za-z0-9_][A-Za-z0-9_-]*)?\z"), F.concat(F.lit(prefix + ":"), rest))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return F.coalesce(expr, F.concat(F.lit("<"), c, F.lit(">")))


def _ttl_object() -> Column:
    lit = F.concat(
        F.lit('"'), escape_string("o"), F.lit('"'),
        F.when(F.col("o_lang") != "", F.concat(F.lit("@"), F.col("o_lang")))
        .when((F.col("o_dt") != "") & (F.col("o_dt") != V.XSD_STRING), F.concat(F.lit("^^"), _pname(F.col("o_dt"))))
        .otherwise(F.lit("")),
    )
    return (
        F.when(F.col("o_kind") == "literal", lit)
        .when(F.col("o_kind") == "bnode", bnode_label(F.col("o")))
        .otherwise(_pname(F.col("o")))
    )


def prefix_header() -> list[str]:
    return [f"@prefix {k}: <{v}> ." for k, v in V.PREFIXES.items()]


def write_turtle(g: DataFrame, path: str, rows_per_file: int = 500_000) -> int:
    """Write sorted Turtle files; returns the number of files.

    Triples without blank nodes are ranked by subject, predicate and object
    and cut into files of `rows_per_file`, so a subject with very many triples
    goes on in the next file. Those with blank nodes follow in files of their
    own, chosen by blank-node group: a group of linked blank nodes (whose
    labels are local to a file) stays in one file. Within a file, triples are
    sorted by subject, predicate and object, and each line
    ends with ',', ';' or '.' depending on the next line, computed with
    lead/lag over the file's sorted rows rather than by collecting a
    subject's triples into one row. Every file starts with the prefixes.
    The same input gives the same files.
    """
    g = cut_lineage(g.select(*TRIPLE_COLUMNS).distinct())  # read once to count, to rank and to write
    spark = g.sparkSession
    ordk = ["s", "p", "o", "o_kind", "o_dt", "o_lang"]
    blank = F.col("s").startswith("_:") | (F.col("o_kind") == "bnode")
    n = g.agg(F.count_if(~blank).alias("plain"), F.count_if(blank).alias("blank")).first()
    n_plain, n_blank = (-(-x // rows_per_file) for x in n)
    n_files = max(1, n_plain + n_blank)
    plain = global_rank(g.where(~blank), ordk).withColumn("file", F.floor(F.col("pos") / rows_per_file).cast("int"))
    groups = blank_node_groups(g)
    sg = groups.select(F.col("node").alias("s"), F.col("grp").alias("s_grp"))
    og = groups.select(F.col("node").alias("o"), F.col("grp").alias("o_grp"))
    grouped = (
        g.where(blank).join(sg, "s", "left")
        .join(og.withColumn("o_kind", F.lit("bnode")), ["o", "o_kind"], "left")
        .withColumn("file", (n_plain + F.pmod(F.xxhash64(F.coalesce("s_grp", "o_grp")), F.lit(max(1, n_blank)))).cast("int"))
    )
    keyed = plain.select("file", *ordk).unionByName(grouped.select("file", *ordk))
    w = Window.partitionBy("file", "section").orderBy(*ordk)
    s_txt = F.when(F.col("s").startswith("_:"), bnode_label(F.col("s"))).otherwise(_pname(F.col("s")))
    p_txt = F.when(F.col("p") == V.RDF_TYPE, F.lit("a")).otherwise(_pname(F.col("p")))
    prev_s, prev_p = F.lag("s").over(w), F.lag("p").over(w)
    next_s, next_p = F.lead("s").over(w), F.lead("p").over(w)
    head = (
        F.when(prev_s.isNull() | (prev_s != F.col("s")), F.concat_ws(" ", s_txt, p_txt, _ttl_object()))
        .when(prev_p != F.col("p"), F.concat(F.lit("    "), p_txt, F.lit(" "), _ttl_object()))
        .otherwise(F.concat(F.lit("        "), _ttl_object()))
    )
    tail = (
        F.when((next_s == F.col("s")) & (next_p == F.col("p")), F.lit(" ,"))
        .when(next_s == F.col("s"), F.lit(" ;"))
        .otherwise(F.lit(" ."))
    )
    data = keyed.select("file", F.lit(1).alias("section"), *ordk, F.lit(None).cast("string").alias("hv"))
    lines = F.array(*[F.struct(F.lit(i).alias("idx"), F.lit(line).alias("hv")) for i, line in enumerate(prefix_header())])
    header = spark.range(n_files).select(F.col("id").cast("int").alias("file"), F.inline(lines)).select(
        "file", F.lit(0).alias("section"), F.format_string("%06d", "idx").alias("s"),
        *[F.lit("").alias(c) for c in ordk[1:]], "hv")
    # One shuffle: header and data rows of a file meet in the same task.
    rows = data.unionByName(header).repartition(n_files, "file")
    value = F.when(F.col("section") == 0, F.col("hv")).otherwise(F.concat(head, tail))
    out = rows.select("file", "section", *ordk, value.alias("value")).sortWithinPartitions("file", "section", *ordk)
    out.select("file", "value").write.mode("errorifexists").partitionBy("file").text(path)
    return n_files


def read_turtle_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, content) rows, one per Turtle file below a folder."""
    return (
        spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))
    )


def read_turtle(spark: SparkSession, path: str) -> DataFrame:
    """Triples of every Turtle file below a folder, tags as written; invalid files fail the load."""
    return turtle.ingested_triples(turtle.parse_documents(read_turtle_files(spark, path), lower_tags=False), strict=True)


def turtle_part_files(path: str) -> list[str]:
    out = []
    for root, _, files in os.walk(path):
        out += [os.path.join(root, f) for f in files if f.startswith("part-")]
    return sorted(out)
