"""Reading and writing graphs as text: Turtle corpora, N-Triples exchange
files, sorted Turtle exports and canonical orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vocab as V
from ..functions.terms import TRIPLE_COLUMNS
from ..operators import blank_nodes
from ..operators.closure import connected_components
from ..operators.inference import infer_all
from ..operators.ordering import global_rank
from ..operators.sizing import join_spread
from ..session import cut_lineage, scratch_path
from ..sources import rdf_text, turtle
from ..sources.tables import merged_graph, read_table, triples


def _parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return turtle.parse_documents(read_table(spark, data_dir, "rdf_documents"))


def turtle_syntax_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One syntax status per Turtle document; the decoder keeps going after a failure."""
    return turtle.syntax_audit(_parsed_documents(spark, data_dir))


def require_valid_documents(audit: DataFrame) -> None:
    """Stop a build when any document failed the syntax check (no documents is a pass)."""
    bad = audit.where(~F.col("ok"))
    if not bad.isEmpty():
        names = [r.path for r in bad.select("path").orderBy("path").limit(20).collect()]
        raise turtle.TurtleError("Turtle syntax errors in: " + ", ".join(names))


def turtle_corpus_ingest(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Triples of the valid Turtle documents, blank nodes local to each document.

    With `strict`, any invalid document fails the whole load.
    """
    parsed = cut_lineage(_parsed_documents(spark, data_dir))
    return turtle.ingested_triples(parsed, strict=strict)


def merged_graph_reasoning(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Ontology, published products and all Turtle files as one graph with everything that follows from it.

    The result is also written as sorted Turtle files, to a new scratch folder by default.
    """
    curated = triples(spark, data_dir, "ontology_triples", [V.GRAPH_ONTOLOGY, V.GRAPH_GHS])
    files = turtle_corpus_ingest(spark, data_dir).select(*TRIPLE_COLUMNS)
    g = infer_all(curated.unionByName(triples(spark, data_dir, "release_triples")).unionByName(files))
    rdf_text.write_turtle(g, path or scratch_path(spark, "turtle"))
    return g


#: Namespaces whose IRIs name register entries.
REGISTER_ENTRIES = (V.SUBSTANCE, V.COMPANY)


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which IRIs name the same entity by the identity links of the published graph and of all Turtle files.

    Links hold in both directions and along chains. `entity` is the smallest IRI
    of an entity, `n_iris` its number of IRIs, and `n_register` how many of
    those are substances or companies of the register: above 1, the links merge
    different register entries.
    """
    merged = triples(spark, data_dir, "release_triples").unionByName(turtle_corpus_ingest(spark, data_dir).select(*TRIPLE_COLUMNS))
    links = cut_lineage(
        merged.where((F.col("p") == V.OWL_SAMEAS) & (F.col("o_kind") == "iri") & ~F.col("s").startswith("_:"))
        .select(F.col("s").alias("a"), F.col("o").alias("b")).distinct()
    )
    clusters = cut_lineage(connected_components(links.select(F.explode(F.array("a", "b")).alias("node")), links))
    in_register = F.col("node").startswith(REGISTER_ENTRIES[0]) | F.col("node").startswith(REGISTER_ENTRIES[1])
    sizes = clusters.groupBy("grp").agg(F.count(F.lit(1)).alias("n_iris"), F.count_if(in_register).alias("n_register"))
    found = join_spread(clusters, sizes, "grp", clusters.count())
    return found.select(F.col("node").alias("iri"), F.col("grp").alias("entity"), "n_iris", "n_register")


def ntriples_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the published graph as N-Triples and read it back."""
    g = triples(spark, data_dir, "release_triples").distinct()
    out = path or scratch_path(spark, "ntriples")
    rdf_text.write_ntriples(g, out)
    return rdf_text.read_ntriples(spark, out).distinct()


def sorted_turtle_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the merged graph as sorted, prefixed Turtle files and parse them back."""
    g = merged_graph(spark, data_dir)
    out = path or scratch_path(spark, "turtle")
    rdf_text.write_turtle(g, out)
    return rdf_text.read_turtle(spark, out)


def turtle_with_split_groups(g: DataFrame, path: str, base: str, rows_per_file: int = 500_000) -> DataFrame:
    """Write Turtle files and read them back. Groups of linked blank nodes that are too large for one file are split.

    Their blank nodes have IRIs below `base` in the files and are blank nodes again in the result.
    """
    prefix = blank_nodes.unused_prefix(g, base)
    rdf_text.write_turtle(blank_nodes.name_large_groups(g, prefix, rows_per_file), path, rows_per_file)
    return blank_nodes.iris_as_blank_nodes(rdf_text.read_turtle(g.sparkSession, path), prefix)


def blank_node_iris(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The merged graph with an IRI in place of each blank node, so that its parts can be loaded apart.

    The graph is also written as Turtle files, in which only groups too large
    for one file have such IRIs, and the files are read back as a check.
    """
    g = cut_lineage(merged_graph(spark, data_dir))
    base = V.PPP + ".well-known/genid/"
    restored = turtle_with_split_groups(g, path or scratch_path(spark, "turtle"), base)
    if restored.count() != g.count():
        raise RuntimeError("the Turtle files don't hold the same number of triples as the graph")
    return blank_nodes.blank_nodes_as_iris(g, blank_nodes.unused_prefix(g, base))


def canonical_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct published triple with its rank in code-point order of all columns."""
    g = triples(spark, data_dir, "release_triples").distinct()
    return global_rank(g, TRIPLE_COLUMNS).select(*TRIPLE_COLUMNS, "pos")


CANONICAL_ORDER_SQL = """
WITH g AS (SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM release_triples)
SELECT s, p, o, o_kind, o_dt, o_lang, row_number() OVER (ORDER BY s, p, o, o_kind, o_dt, o_lang) - 1 AS pos FROM g
"""


def blank_node_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each blank node with the smallest label of its linked group."""
    return blank_nodes.blank_node_groups(merged_graph(spark, data_dir))


BLANK_NODE_GROUPS_SQL = """
WITH RECURSIVE g AS (
  SELECT DISTINCT s, p, o, o_kind FROM (
    SELECT s, p, o, o_kind FROM ontology_triples UNION ALL SELECT s, p, o, o_kind FROM release_triples)
), nodes AS (
  SELECT s AS n FROM g WHERE starts_with(s, '_:') UNION SELECT o FROM g WHERE o_kind = 'bnode'
), links AS (
  SELECT s AS a, o AS b FROM g WHERE starts_with(s, '_:') AND o_kind = 'bnode' AND s <> o
  UNION SELECT o, s FROM g WHERE starts_with(s, '_:') AND o_kind = 'bnode' AND s <> o
), reach(a, b) AS (
  SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
), low AS (SELECT a, min(b) AS m FROM reach GROUP BY a)
SELECT n AS node, CASE WHEN low.m IS NOT NULL AND low.m < n THEN low.m ELSE n END AS grp
FROM nodes LEFT JOIN low ON low.a = nodes.n
"""
