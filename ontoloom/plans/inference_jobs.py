"""Jobs over the merged curated and published graph: counts, closure and rules.

Every job reads `ontology_triples` and `release_triples` from a data folder
and treats them as one set of triples with the graph column dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vocab as V
from ..functions.terms import TRIPLE_COLUMNS, kind_of
from ..operators import graphs, inference
from ..sources.tables import merged_graph, triples, write_triples


def class_instance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many instances each class has, counting inherited classes once."""
    g = merged_graph(spark, data_dir)
    types = inference.instance_types(g)
    return types.groupBy(F.col("cls").alias("class")).agg(F.count(F.lit(1)).alias("n_instances"))


CLASS_INSTANCE_COUNTS_SQL = """
WITH RECURSIVE g AS (
  SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM (
    SELECT s, p, o, o_kind, o_dt, o_lang FROM ontology_triples
    UNION ALL SELECT s, p, o, o_kind, o_dt, o_lang FROM release_triples)
), edges AS (
  SELECT DISTINCT s AS a, o AS b FROM g
  WHERE p = 'http://www.w3.org/2000/01/rdf-schema#subClassOf' AND o_kind <> 'literal'
), clo(a, b) AS (
  SELECT a, b FROM edges
  UNION
  SELECT clo.a, edges.b FROM clo JOIN edges ON clo.b = edges.a
), typed AS (
  SELECT DISTINCT s AS x, o AS c FROM g
  WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o_kind <> 'literal'
), all_types AS (
  SELECT x, c FROM typed
  UNION SELECT typed.x, clo.b FROM typed JOIN clo ON typed.c = clo.a
)
SELECT c AS class, count(DISTINCT x) AS n_instances FROM all_types GROUP BY c
"""


def subclass_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (start, end) class pair joined by one or more subclass edges."""
    return inference.subclass_closure(merged_graph(spark, data_dir))


SUBCLASS_CLOSURE_SQL = """
WITH RECURSIVE g AS (
  SELECT DISTINCT s, p, o, o_kind FROM (
    SELECT s, p, o, o_kind FROM ontology_triples UNION ALL SELECT s, p, o, o_kind FROM release_triples)
), edges AS (
  SELECT DISTINCT s AS a, o AS b FROM g
  WHERE p = 'http://www.w3.org/2000/01/rdf-schema#subClassOf' AND o_kind <> 'literal'
), clo(a, b) AS (
  SELECT a, b FROM edges
  UNION
  SELECT clo.a, edges.b FROM clo JOIN edges ON clo.b = edges.a
)
SELECT a AS "start", b AS "end" FROM clo
"""


def type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """rdf:type triples for every ancestor class, not already in the graph."""
    return inference.infer_types(merged_graph(spark, data_dir))


TYPE_INFERENCE_SQL = """
WITH RECURSIVE g AS (
  SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM (
    SELECT s, p, o, o_kind, o_dt, o_lang FROM ontology_triples
    UNION ALL SELECT s, p, o, o_kind, o_dt, o_lang FROM release_triples)
), edges AS (
  SELECT DISTINCT s AS a, o AS b FROM g
  WHERE p = 'http://www.w3.org/2000/01/rdf-schema#subClassOf' AND o_kind <> 'literal'
), clo(a, b) AS (
  SELECT a, b FROM edges
  UNION
  SELECT clo.a, edges.b FROM clo JOIN edges ON clo.b = edges.a
), inf AS (
  SELECT DISTINCT g.s, g.p, clo.b AS o,
         CASE WHEN clo.b LIKE '\\_:%' ESCAPE '\\' THEN 'bnode' ELSE 'iri' END AS o_kind,
         '' AS o_dt, '' AS o_lang
  FROM g JOIN clo ON g.o = clo.a
  WHERE g.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND g.o_kind <> 'literal'
)
SELECT * FROM inf EXCEPT SELECT * FROM g
"""


def inverse_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse facts of declared owl:inverseOf axioms, stated direction only."""
    return inference.infer_inverse(merged_graph(spark, data_dir))


INVERSE_INFERENCE_SQL = """
WITH g AS (
  SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM (
    SELECT s, p, o, o_kind, o_dt, o_lang FROM ontology_triples
    UNION ALL SELECT s, p, o, o_kind, o_dt, o_lang FROM release_triples)
), ax AS (
  SELECT DISTINCT s AS prop, o AS inv FROM g
  WHERE p = 'http://www.w3.org/2002/07/owl#inverseOf' AND o_kind <> 'literal'
), inf AS (
  SELECT DISTINCT g.o AS s, ax.inv AS p, g.s AS o,
         CASE WHEN g.s LIKE '\\_:%' ESCAPE '\\' THEN 'bnode' ELSE 'iri' END AS o_kind,
         '' AS o_dt, '' AS o_lang
  FROM g JOIN ax ON g.p = ax.prop WHERE g.o_kind <> 'literal'
)
SELECT * FROM inf EXCEPT SELECT * FROM g
"""


def subproperty_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts copied up the sub-property hierarchy, not already in the graph."""
    return inference.infer_subproperties(merged_graph(spark, data_dir))


def annotation_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed triples of the schema.org to RDFS annotation rewrite."""
    g = merged_graph(spark, data_dir)
    _, removed, added = graphs.delete_insert(g, *inference.annotation_update(g))
    return removed.withColumn("change", F.lit("deleted")).unionByName(added.withColumn("change", F.lit("inserted")))


def delete_insert_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The updated graph after RDFS labels and comments become schema.org names
    and descriptions, matched once against the old graph."""
    g = merged_graph(spark, data_dir)
    old = g.where(F.col("p").isin(V.RDFS_LABEL, V.RDFS_COMMENT))
    new = old.withColumn(
        "p", F.when(F.col("p") == V.RDFS_LABEL, F.lit(V.SCHEMA_NAME)).otherwise(F.lit(V.SCHEMA_DESCRIPTION))
    )
    updated, _, _ = graphs.delete_insert(g, old, new)
    return updated


def insert_new_triples(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Insert the constructed inverse facts and count only the really new ones.

    One row: graph size before, distinct candidates, triples added, size after.
    When `output_path` is given the enlarged graph is written there.
    """
    g = merged_graph(spark, data_dir)
    candidates = (
        inference.facts_with_inverse(g).where(F.col("o_kind") != "literal").select(
            F.col("o").alias("s"), F.col("inv").alias("p"), F.col("s").alias("o"),
            kind_of("s").alias("o_kind"), F.lit("").alias("o_dt"), F.lit("").alias("o_lang"),
        ).distinct()
    )
    new_g, added = graphs.insert_triples(g, candidates)
    if output_path:
        write_triples(new_g, output_path)
    # One aggregate over tagged rows gives all three counts.
    tagged = (
        g.select(F.lit(1).alias("k"))
        .unionByName(candidates.select(F.lit(2).alias("k")))
        .unionByName(added.select(F.lit(3).alias("k")))
    )
    counts = tagged.agg(*[F.count(F.when(F.col("k") == i, 1)).alias(n)
                          for i, n in ((1, "n_before"), (2, "n_candidates"), (3, "n_added"))])
    return counts.select("n_before", "n_candidates", "n_added", (F.col("n_before") + F.col("n_added")).alias("n_after"))


def graph_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merge-only build: every distinct triple of both tables once."""
    return merged_graph(spark, data_dir)


GRAPH_UNION_SQL = """
SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM (
  SELECT s, p, o, o_kind, o_dt, o_lang FROM ontology_triples
  UNION ALL SELECT s, p, o, o_kind, o_dt, o_lang FROM release_triples)
"""


def triple_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct triples of each input table and of their union."""
    onto = triples(spark, data_dir, "ontology_triples").withColumn("src", F.lit(1))
    rel = triples(spark, data_dir, "release_triples").withColumn("src", F.lit(2))
    both = onto.unionByName(rel)
    # One pass: per distinct triple, which tables hold it.
    per_triple = both.groupBy(*TRIPLE_COLUMNS).agg(
        F.max((F.col("src") == 1).cast("int")).alias("in_o"),
        F.max((F.col("src") == 2).cast("int")).alias("in_r"),
    )
    totals = per_triple.agg(
        F.sum("in_o").cast("long").alias("ontology_triples"),
        F.sum("in_r").cast("long").alias("release_triples"),
        F.count(F.lit(1)).alias("union"),
    )
    return totals.select(
        F.expr("stack(3, 'ontology_triples', ontology_triples, 'release_triples', release_triples, 'union', `union`)")
        .alias("source", "n_triples")
    ).select("source", F.coalesce(F.col("n_triples"), F.lit(0).cast("long")).alias("n_triples"))


TRIPLE_COUNT_SQL = """
SELECT 'ontology_triples' AS source, count(*) AS n_triples FROM (
  SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM ontology_triples)
UNION ALL
SELECT 'release_triples', count(*) FROM (SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM release_triples)
UNION ALL
SELECT 'union', count(*) FROM (
  SELECT s, p, o, o_kind, o_dt, o_lang FROM ontology_triples
  UNION SELECT s, p, o, o_kind, o_dt, o_lang FROM release_triples)
"""


def rule_sequence(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Apply inverse, schema_to_rdfs and subclass once each; counts per rule.

    When `output_path` is given the final graph is written there as Parquet.
    """
    g = merged_graph(spark, data_dir)
    rules = [(name, inference.RULES.get(name)) for name in ("inverse", "schema_to_rdfs", "subclass")]
    final, stats = graphs.apply_rules(g, rules)
    if output_path:
        write_triples(final, output_path)
    return graphs.rule_stats_frame(spark, stats)


_GRAPH_SQL = """
  SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM (
    SELECT s, p, o, o_kind, o_dt, o_lang FROM ontology_triples
    UNION ALL SELECT s, p, o, o_kind, o_dt, o_lang FROM release_triples)"""

SUBPROPERTY_INFERENCE_SQL = f"""
WITH RECURSIVE g AS ({_GRAPH_SQL}
), edges AS (
  SELECT DISTINCT s AS a, o AS b FROM g
  WHERE p = 'http://www.w3.org/2000/01/rdf-schema#subPropertyOf' AND o_kind <> 'literal'
), clo(a, b) AS (
  SELECT a, b FROM edges UNION SELECT clo.a, edges.b FROM clo JOIN edges ON clo.b = edges.a
), inf AS (
  SELECT DISTINCT g.s, clo.b AS p, g.o, g.o_kind, g.o_dt, g.o_lang FROM g JOIN clo ON g.p = clo.a
)
SELECT * FROM inf EXCEPT SELECT * FROM g
"""

DELETE_INSERT_UPDATE_SQL = f"""
WITH g AS ({_GRAPH_SQL}
), old AS (
  SELECT * FROM g WHERE p IN ('http://www.w3.org/2000/01/rdf-schema#label', 'http://www.w3.org/2000/01/rdf-schema#comment')
), new AS (
  SELECT s, CASE WHEN p = 'http://www.w3.org/2000/01/rdf-schema#label' THEN 'http://schema.org/name'
                 ELSE 'http://schema.org/description' END AS p, o, o_kind, o_dt, o_lang FROM old
)
(SELECT * FROM g EXCEPT SELECT * FROM old) UNION SELECT * FROM new
"""

ANNOTATION_REWRITE_SQL = f"""
WITH g AS ({_GRAPH_SQL}
), names AS (SELECT * FROM g WHERE p = 'http://schema.org/name'
), descs AS (SELECT * FROM g WHERE p = 'http://schema.org/description'
), moved AS (
  SELECT * FROM descs WHERE s IN (SELECT s FROM names) OR NOT EXISTS (SELECT 1 FROM names)
), del AS (SELECT * FROM names UNION SELECT * FROM moved
), ins AS (
  SELECT s, CASE WHEN p = 'http://schema.org/name' THEN 'http://www.w3.org/2000/01/rdf-schema#label'
                 ELSE 'http://www.w3.org/2000/01/rdf-schema#comment' END AS p, o, o_kind, o_dt, o_lang FROM del
)
SELECT *, 'deleted' AS change FROM (SELECT * FROM del EXCEPT SELECT * FROM ins)
UNION ALL
SELECT *, 'inserted' FROM (SELECT * FROM ins EXCEPT SELECT * FROM g)
"""

INSERT_NEW_TRIPLES_SQL = f"""
WITH g AS ({_GRAPH_SQL}
), ax AS (
  SELECT DISTINCT s AS prop, o AS inv FROM g WHERE p = 'http://www.w3.org/2002/07/owl#inverseOf' AND o_kind <> 'literal'
), cand AS (
  SELECT DISTINCT g.o AS s, ax.inv AS p, g.s AS o,
         CASE WHEN g.s LIKE '\\_:%' ESCAPE '\\' THEN 'bnode' ELSE 'iri' END AS o_kind, '' AS o_dt, '' AS o_lang
  FROM g JOIN ax ON g.p = ax.prop WHERE g.o_kind <> 'literal'
), added AS (SELECT * FROM cand EXCEPT SELECT * FROM g)
SELECT (SELECT count(*) FROM g) AS n_before, (SELECT count(*) FROM cand) AS n_candidates,
       (SELECT count(*) FROM added) AS n_added, (SELECT count(*) FROM g) + (SELECT count(*) FROM added) AS n_after
"""

RULE_SEQUENCE_SQL = f"""
WITH RECURSIVE b AS ({_GRAPH_SQL}
), ax AS (
  SELECT DISTINCT s AS prop, o AS inv FROM b WHERE p = 'http://www.w3.org/2002/07/owl#inverseOf' AND o_kind <> 'literal'
), inv AS (
  SELECT DISTINCT b.o AS s, ax.inv AS p, b.s AS o,
         CASE WHEN starts_with(b.s, '_:') THEN 'bnode' ELSE 'iri' END AS o_kind, '' AS o_dt, '' AS o_lang
  FROM b JOIN ax ON b.p = ax.prop WHERE b.o_kind <> 'literal'
), added1 AS (SELECT * FROM inv EXCEPT SELECT * FROM b
), g1 AS (SELECT * FROM b UNION SELECT * FROM inv
), names AS (SELECT * FROM g1 WHERE p = 'http://schema.org/name'
), moved AS (
  SELECT * FROM g1 WHERE p = 'http://schema.org/description'
    AND (s IN (SELECT s FROM names) OR NOT EXISTS (SELECT 1 FROM names))
), del AS (SELECT * FROM names UNION SELECT * FROM moved
), ins AS (
  SELECT s, CASE WHEN p = 'http://schema.org/name' THEN 'http://www.w3.org/2000/01/rdf-schema#label'
                 ELSE 'http://www.w3.org/2000/01/rdf-schema#comment' END AS p, o, o_kind, o_dt, o_lang FROM del
), removed2 AS (SELECT * FROM del EXCEPT SELECT * FROM ins
), added2 AS (SELECT * FROM ins EXCEPT SELECT * FROM g1
), g2 AS ((SELECT * FROM g1 EXCEPT SELECT * FROM removed2) UNION SELECT * FROM ins
), edges AS (
  SELECT DISTINCT s AS a, o AS c FROM g2
  WHERE p = 'http://www.w3.org/2000/01/rdf-schema#subClassOf' AND o_kind <> 'literal'
), clo(a, c) AS (
  SELECT a, c FROM edges UNION SELECT clo.a, edges.c FROM clo JOIN edges ON clo.c = edges.a
), inferred AS (
  SELECT DISTINCT g2.s, g2.p, clo.c AS o, CASE WHEN starts_with(clo.c, '_:') THEN 'bnode' ELSE 'iri' END AS o_kind,
         '' AS o_dt, '' AS o_lang
  FROM g2 JOIN clo ON g2.o = clo.a
  WHERE g2.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND g2.o_kind <> 'literal'
), added3 AS (SELECT * FROM inferred EXCEPT SELECT * FROM g2
)
SELECT 1 AS position, 'inverse' AS rule, (SELECT count(*) FROM added1) AS added, 0 AS removed
UNION ALL SELECT 2, 'schema_to_rdfs', (SELECT count(*) FROM added2), (SELECT count(*) FROM removed2)
UNION ALL SELECT 3, 'subclass', (SELECT count(*) FROM added3), 0
"""
