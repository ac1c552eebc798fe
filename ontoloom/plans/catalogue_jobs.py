"""Catalogues, reports and term utilities over the curated and published graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vocab as V
from ..functions.terms import TRIPLE_COLUMNS, WS_SQL, compact_iri, expand_name, join_distinct, strip_text, term_text
from ..operators import catalogue as C
from ..operators.closure import list_items as unroll_lists
from ..operators.ordering import global_rank
from ..operators.sizing import join_spread
from ..session import cut_lineage
from ..sources.export import csv_sink
from ..sources.tables import merged_graph, triples


def _onto(spark: SparkSession, data_dir: str, graphs=None) -> DataFrame:
    return triples(spark, data_dir, "ontology_triples", graphs).distinct()


def select_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named classes of the class model within its namespace."""
    return C.select_classes(_onto(spark, data_dir), V.WORKSHOP_DEF)


def _german_names(g: DataFrame) -> DataFrame:
    """(iri, text): the best name of each IRI: German label, German name, any label, any name; the smallest of several."""
    german = F.lower("o_lang") == "de"
    label = F.col("p") == V.RDFS_LABEL
    rank = F.when(german & label, 0).when(german, 1).when(label, 2).otherwise(3)
    named = g.where(F.col("p").isin(V.RDFS_LABEL, V.SCHEMA_NAME) & (F.col("o_kind") == "literal") & ~F.col("s").startswith("_:"))
    best = named.select(F.col("s").alias("iri"), F.struct(rank.alias("rank"), strip_text("o").alias("text")).alias("name")).where("name.text != ''")
    return best.groupBy("iri").agg(F.min("name")["text"].alias("text"))


def readable_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published triple with German names in place of its IRIs, or another name or the IRI itself where none exists."""
    facts = cut_lineage(triples(spark, data_dir, "release_triples").distinct())
    names = cut_lineage(_german_names(merged_graph(spark, data_dir)))
    n = facts.count()
    out = facts.withColumn("iri", F.when(F.col("o_kind") == "iri", F.col("o")))
    for key in ("s", "p", "iri"):
        out = join_spread(out, names.select(F.col("iri").alias(key), F.col("text").alias(f"{key}_name")), key, n)
    return out.select(
        *TRIPLE_COLUMNS, F.coalesce("s_name", "s").alias("s_text"), F.coalesce("p_name", "p").alias("p_text"),
        F.when(F.col("o_kind") == "literal", strip_text("o")).otherwise(F.coalesce("iri_name", "o")).alias("o_text"))


def distinct_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct see-also links of each class, joined into one cell."""
    g = _onto(spark, data_dir)
    classes = C.select_classes(g, V.WORKSHOP_DEF)
    links = g.where(F.col("p") == V.RDFS_SEEALSO).groupBy(F.col("s").alias("class_iri")).agg(
        join_distinct(term_text()).alias("see_also"))
    return classes.join(links, "class_iri", "left").select("class_iri", F.coalesce("see_also", F.lit("")).alias("see_also"))


def language_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """rdfs:label values of every labelled subject, one column per language."""
    g = _onto(spark, data_dir).where(F.col("p") == V.RDFS_LABEL)
    out = g.groupBy("s").agg(*C.pivot_columns("label", V.RDFS_LABEL))
    return out.select("s", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in out.columns if c != "s"])


def first_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest object per restriction node and restriction predicate, or null."""
    g = _onto(spark, data_dir)
    nodes = g.where((F.col("p") == V.RDF_TYPE) & (F.col("o") == V.OWL_RESTRICTION)).select(F.col("s").alias("node")).distinct()
    fv = C.first_values(g, nodes)
    return fv.select("node", F.concat(F.lit(V.OWL), F.col("part")).alias("predicate"), "value")


def list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """RDF lists of class expressions and shape parameters, unrolled in order."""
    g = _onto(spark, data_dir)
    return unroll_lists(g, C.list_heads(g))


def anonymous_class_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short descriptions of anonymous class expressions."""
    g = _onto(spark, data_dir)
    return C.describe_expressions(g, C.expression_nodes(g))


def named_anonymous_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and predicate: named objects and described anonymous objects."""
    g = _onto(spark, data_dir)
    classes = C.select_classes(g, V.WORKSHOP_DEF)
    desc = C.describe_expressions(g, C.expression_nodes(g))
    preds = classes.select("class_iri", F.explode(F.array(*[F.lit(p) for p in C.EXPRESSION_PREDICATES])).alias("predicate"))
    facts = g.where(F.col("p").isin(C.EXPRESSION_PREDICATES)).join(
        desc.select(F.col("node").alias("o"), F.col("text").alias("anon")), "o", "left")
    agg = facts.groupBy(F.col("s").alias("class_iri"), F.col("p").alias("predicate")).agg(
        join_distinct(F.when(F.col("o_kind") != "bnode", term_text())).alias("named"),
        join_distinct(F.when(F.col("o_kind") == "bnode", F.col("anon"))).alias("anonymous"))
    return preds.join(agg, ["class_iri", "predicate"], "left").select(
        "class_iri", "predicate", F.coalesce("named", F.lit("")).alias("named"),
        F.coalesce("anonymous", F.lit("")).alias("anonymous"))


def class_catalogue(spark: SparkSession, data_dir: str, csv_path: str | None = None) -> DataFrame:
    """The 34-column class catalogue of the class model; written as CSV when a path is given."""
    g = _onto(spark, data_dir, [V.GRAPH_WORKSHOP])
    cat = C.class_catalogue(g, V.WORKSHOP_DEF)
    if csv_path:
        csv_sink(cat, csv_path)
    return cat


def product_hazard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's linked hazard statements with code and names in four languages."""
    links = triples(spark, data_dir, "release_triples").where(F.col("p") == V.PPP + "hasHazardStatement").select(
        F.col("s").alias("product"), F.col("o").alias("statement")).distinct()
    ghs = _onto(spark, data_dir, [V.GRAPH_GHS])
    codes = ghs.where(F.col("p") == V.SCHEMA_IDENTIFIER).groupBy(F.col("s").alias("statement")).agg(F.min("o").alias("code"))
    names = ghs.where((F.col("p") == V.SCHEMA_NAME) & (F.col("o_kind") == "literal")).groupBy(
        F.col("s").alias("statement")).agg(
        *[join_distinct(F.when(F.lower("o_lang") == lg, strip_text("o"))).alias(f"name_{lg}") for lg in V.CATALOGUE_LANGUAGES])
    out = links.join(codes, "statement", "left").join(names, "statement", "left")
    return out.select("product", "statement", "code",
                      *[F.coalesce(F.col(f"name_{lg}"), F.lit("")).alias(f"name_{lg}") for lg in V.CATALOGUE_LANGUAGES])


def predicate_statistics_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per predicate: exact triple count and HyperLogLog estimates of distinct subjects and objects."""
    g = merged_graph(spark, data_dir)
    obj = F.concat_ws("\u0001", "o", "o_kind", "o_dt", "o_lang")
    return g.groupBy("p").agg(
        F.count(F.lit(1)).alias("n_triples"),
        F.approx_count_distinct("s", rsd).cast("double").alias("approx_subjects"),
        F.approx_count_distinct(obj, rsd).cast("double").alias("approx_objects"),
    )


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hazard vocabulary's identifiers in code-point order of code, then subject."""
    ghs = _onto(spark, data_dir, [V.GRAPH_GHS])
    ids = ghs.where(F.col("p") == V.SCHEMA_IDENTIFIER).select("s", F.col("o").alias("code")).distinct()
    return global_rank(ids, ["code", "s"]).select("pos", "s", "code")


def term_display_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display text of each distinct object term."""
    g = triples(spark, data_dir, "ontology_triples")
    return g.select("o", "o_kind", "o_dt", "o_lang").distinct().withColumn("text", term_text())


def _iris(spark: SparkSession, data_dir: str) -> DataFrame:
    g = merged_graph(spark, data_dir)
    return (
        g.where(~F.col("s").startswith("_:")).select(F.col("s").alias("iri"))
        .unionByName(g.select(F.col("p").alias("iri")))
        .unionByName(g.where(F.col("o_kind") == "iri").select(F.col("o").alias("iri")))
        .distinct()
    )


def prefix_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every IRI of the graph with its prefixed name, longest namespace first."""
    return _iris(spark, data_dir).withColumn("compact", compact_iri("iri"))


def prefix_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefixed names expanded back into IRIs with the same prefix map."""
    names = prefix_compact(spark, data_dir).where(F.col("compact").isNotNull()).select(F.col("compact").alias("name")).distinct()
    return names.withColumn("iri", expand_name("name"))


DANGLING_PREDICATES = [V.GHS + "hasPart", V.PPP + "hasHazardStatement", V.PPP + "hasPrecautionaryStatement",
                       V.PPP + "substance", V.PPP + "permissionHolder"]


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """IRI objects of reference predicates that are never a subject in the graph."""
    g = merged_graph(spark, data_dir)
    refs = g.where(F.col("p").isin(DANGLING_PREDICATES) & (F.col("o_kind") == "iri")).select(
        F.col("p").alias("predicate"), F.col("o").alias("target"), "s")
    subjects = g.select(F.col("s").alias("target")).distinct()
    missing = refs.join(subjects, "target", "left_anti")
    return missing.groupBy("predicate", "target").agg(F.count_distinct("s").alias("n_subjects"))


# Reference SQL (DuckDB) for the catalogue and report jobs.
_SQL_WS = WS_SQL
_SQL_TEXT = f"CASE WHEN o_kind = 'literal' THEN regexp_replace(o, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g') ELSE o END"

SELECT_CLASSES_SQL = """
SELECT DISTINCT s AS class_iri FROM ontology_triples
WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o = 'http://www.w3.org/2002/07/owl#Class'
  AND s NOT LIKE '\\_:%' ESCAPE '\\' AND starts_with(s, 'https://ws-model.example.org/def/')
"""

DISTINCT_SEE_ALSO_SQL = f"""
WITH c AS ({SELECT_CLASSES_SQL}),
l AS (
  SELECT s, string_agg(DISTINCT t, chr(10) || '---' || chr(10) ORDER BY t) AS see_also
  FROM (SELECT s, {_SQL_TEXT} AS t FROM ontology_triples WHERE p = 'http://www.w3.org/2000/01/rdf-schema#seeAlso')
  GROUP BY s
)
SELECT c.class_iri, coalesce(l.see_also, '') AS see_also FROM c LEFT JOIN l ON l.s = c.class_iri
"""

TERM_DISPLAY_TEXT_SQL = f"""
SELECT DISTINCT o, o_kind, o_dt, o_lang, {_SQL_TEXT} AS text FROM ontology_triples
"""

ORDER_ROWS_SQL = """
WITH ids AS (
  SELECT DISTINCT s, o AS code FROM ontology_triples
  WHERE graph = 'https://ppp.example.org/graph/ghs' AND p = 'http://schema.org/identifier'
)
SELECT row_number() OVER (ORDER BY code, s) - 1 AS pos, s, code FROM ids
"""

DANGLING_REFERENCES_SQL = """
WITH g AS (
  SELECT DISTINCT s, p, o, o_kind FROM (
    SELECT s, p, o, o_kind FROM ontology_triples UNION ALL SELECT s, p, o, o_kind FROM release_triples)
)
SELECT p AS predicate, o AS target, count(DISTINCT s) AS n_subjects FROM g
WHERE o_kind = 'iri' AND p IN ('https://ppp.example.org/ghs/hasPart', 'https://ppp.example.org/hasHazardStatement',
      'https://ppp.example.org/hasPrecautionaryStatement', 'https://ppp.example.org/substance',
      'https://ppp.example.org/permissionHolder')
  AND o NOT IN (SELECT s FROM g)
GROUP BY p, o
"""

_SEP = "chr(10) || '---' || chr(10)"

LANGUAGE_PIVOT_SQL = f"""
WITH l AS (
  SELECT DISTINCT s, o, o_kind, o_dt, o_lang FROM ontology_triples WHERE p = 'http://www.w3.org/2000/01/rdf-schema#label'
), v AS (SELECT s, o_kind, lower(o_lang) AS lg, {_SQL_TEXT} AS t FROM l)
SELECT s,
  coalesce(string_agg(DISTINCT t, {_SEP} ORDER BY t) FILTER (WHERE o_kind = 'literal' AND lg = 'de' AND t <> ''), '') AS label_de,
  coalesce(string_agg(DISTINCT t, {_SEP} ORDER BY t) FILTER (WHERE o_kind = 'literal' AND lg = 'en' AND t <> ''), '') AS label_en,
  coalesce(string_agg(DISTINCT t, {_SEP} ORDER BY t) FILTER (WHERE o_kind = 'literal' AND lg = 'fr' AND t <> ''), '') AS label_fr,
  coalesce(string_agg(DISTINCT t, {_SEP} ORDER BY t) FILTER (WHERE o_kind = 'literal' AND lg = 'it' AND t <> ''), '') AS label_it,
  coalesce(string_agg(DISTINCT t, {_SEP} ORDER BY t) FILTER (WHERE o_kind = 'literal' AND lg = '' AND t <> ''), '') AS label_nolang
FROM v GROUP BY s
"""

FIRST_VALUE_SQL = f"""
WITH g AS (SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM ontology_triples),
nodes AS (SELECT DISTINCT s AS node FROM g WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
          AND o = 'http://www.w3.org/2002/07/owl#Restriction'),
preds(predicate) AS (VALUES ('http://www.w3.org/2002/07/owl#onProperty'), ('http://www.w3.org/2002/07/owl#cardinality'),
  ('http://www.w3.org/2002/07/owl#minCardinality'), ('http://www.w3.org/2002/07/owl#maxCardinality'),
  ('http://www.w3.org/2002/07/owl#allValuesFrom'), ('http://www.w3.org/2002/07/owl#someValuesFrom')),
v AS (SELECT s, p, {_SQL_TEXT} AS t FROM g)
SELECT n.node, preds.predicate, min(v.t) AS value
FROM nodes n CROSS JOIN preds LEFT JOIN v ON v.s = n.node AND v.p = preds.predicate
GROUP BY n.node, preds.predicate
"""

PRODUCT_HAZARD_LABELS_SQL = f"""
WITH links AS (
  SELECT DISTINCT s AS product, o AS statement FROM release_triples WHERE p = 'https://ppp.example.org/hasHazardStatement'
), ghs AS (
  SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM ontology_triples WHERE graph = 'https://ppp.example.org/graph/ghs'
), codes AS (
  SELECT s, min(o) AS code FROM ghs WHERE p = 'http://schema.org/identifier' GROUP BY s
), n AS (
  SELECT s, lower(o_lang) AS lg, {_SQL_TEXT} AS t FROM ghs WHERE p = 'http://schema.org/name' AND o_kind = 'literal'
), names AS (
  SELECT s,
    string_agg(DISTINCT t, {_SEP} ORDER BY t) FILTER (WHERE lg = 'de') AS de,
    string_agg(DISTINCT t, {_SEP} ORDER BY t) FILTER (WHERE lg = 'en') AS en,
    string_agg(DISTINCT t, {_SEP} ORDER BY t) FILTER (WHERE lg = 'fr') AS fr,
    string_agg(DISTINCT t, {_SEP} ORDER BY t) FILTER (WHERE lg = 'it') AS it
  FROM n GROUP BY s
)
SELECT l.product, l.statement, codes.code, coalesce(names.de, '') AS name_de, coalesce(names.en, '') AS name_en,
       coalesce(names.fr, '') AS name_fr, coalesce(names.it, '') AS name_it
FROM links l LEFT JOIN codes ON codes.s = l.statement LEFT JOIN names ON names.s = l.statement
"""

LIST_ITEMS_SQL = f"""
WITH RECURSIVE g AS (SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM ontology_triples),
heads AS (
  SELECT DISTINCT o AS head FROM g WHERE o_kind <> 'literal' AND p IN (
    'http://www.w3.org/2002/07/owl#unionOf', 'http://www.w3.org/2002/07/owl#intersectionOf',
    'http://www.w3.org/2002/07/owl#oneOf', 'http://www.w3.org/ns/shacl#in', 'http://www.w3.org/ns/shacl#languageIn')
),
cells AS (
  SELECT s AS cell,
         min({_SQL_TEXT}) FILTER (WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#first') AS item,
         min(o) FILTER (WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#rest' AND o_kind <> 'literal') AS nxt
  FROM g WHERE p IN ('http://www.w3.org/1999/02/22-rdf-syntax-ns#first', 'http://www.w3.org/1999/02/22-rdf-syntax-ns#rest')
  GROUP BY s
  HAVING count(*) FILTER (WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#first') > 0
),
walk(head, pos, cell) AS (
  SELECT head, 0, head FROM heads
  UNION ALL
  SELECT w.head, w.pos + 1, c.nxt FROM walk w JOIN cells c ON c.cell = w.cell
  WHERE c.nxt IS NOT NULL AND c.nxt <> 'http://www.w3.org/1999/02/22-rdf-syntax-ns#nil'
    AND w.pos < (SELECT count(*) FROM cells)
)
SELECT w.head, CAST(w.pos AS INTEGER) AS pos, c.item FROM walk w JOIN cells c ON c.cell = w.cell
"""


STATEMENT_LINKS = [V.PPP + "hasHazardStatement", V.PPP + "hasPrecautionaryStatement"]


def hazard_link_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published product: hazard and precautionary statement links, and how many
    point to statements that the hazard vocabulary does not define."""
    links = triples(spark, data_dir, "release_triples").where(
        F.col("p").isin(STATEMENT_LINKS) & (F.col("o_kind") == "iri")
    ).select(F.col("s").alias("product"), "p", F.col("o").alias("statement")).distinct()
    defined = _onto(spark, data_dir, [V.GRAPH_GHS]).select(F.col("s").alias("statement")).distinct() \
        .withColumn("defined", F.lit(True))
    j = links.join(defined, "statement", "left")
    return j.groupBy("product").agg(
        F.count(F.when(F.col("p") == STATEMENT_LINKS[0], 1)).alias("n_hazard_links"),
        F.count(F.when(F.col("p") == STATEMENT_LINKS[1], 1)).alias("n_precaution_links"),
        F.count(F.when(F.col("defined").isNull(), 1)).alias("n_undefined"),
    )


HAZARD_LINK_COVERAGE_SQL = """
WITH links AS (
  SELECT DISTINCT s AS product, p, o AS statement FROM release_triples
  WHERE p IN ('https://ppp.example.org/hasHazardStatement', 'https://ppp.example.org/hasPrecautionaryStatement')
    AND o_kind = 'iri'
), defined AS (
  SELECT DISTINCT s FROM ontology_triples WHERE graph = 'https://ppp.example.org/graph/ghs'
)
SELECT product,
       count(*) FILTER (WHERE p = 'https://ppp.example.org/hasHazardStatement') AS n_hazard_links,
       count(*) FILTER (WHERE p = 'https://ppp.example.org/hasPrecautionaryStatement') AS n_precaution_links,
       count(*) FILTER (WHERE statement NOT IN (SELECT s FROM defined)) AS n_undefined
FROM links GROUP BY product
"""


def graph_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per named graph of the curated and published tables: distinct triples, subjects and predicates."""
    from ..sources.tables import quads
    q = quads(spark, data_dir, "ontology_triples").unionByName(quads(spark, data_dir, "release_triples")).distinct()
    return q.groupBy("graph").agg(
        F.count(F.lit(1)).alias("n_triples"),
        F.count_distinct("s").alias("n_subjects"),
        F.count_distinct("p").alias("n_predicates"),
    )


GRAPH_STATISTICS_SQL = """
WITH q AS (
  SELECT DISTINCT graph, s, p, o, o_kind, o_dt, o_lang FROM (
    SELECT graph, s, p, o, o_kind, o_dt, o_lang FROM ontology_triples
    UNION ALL SELECT graph, s, p, o, o_kind, o_dt, o_lang FROM release_triples)
)
SELECT graph, count(*) AS n_triples, count(DISTINCT s) AS n_subjects, count(DISTINCT p) AS n_predicates
FROM q GROUP BY graph
"""

_BY_LENGTH = sorted(V.PREFIXES.items(), key=lambda kv: -len(kv[1]))
_COMPACT_CASES = "\n".join(
    f"    WHEN starts_with(iri, '{ns}') THEN CASE WHEN regexp_matches(substr(iri, {len(ns) + 1}), '^[A-Za-z0-9_-]*$')"
    f" THEN '{pfx}:' || substr(iri, {len(ns) + 1}) END"
    for pfx, ns in _BY_LENGTH
)

PREFIX_COMPACT_SQL = f"""
WITH g AS (
  SELECT DISTINCT s, p, o, o_kind FROM (
    SELECT s, p, o, o_kind FROM ontology_triples UNION ALL SELECT s, p, o, o_kind FROM release_triples)
), iris AS (
  SELECT s AS iri FROM g WHERE NOT starts_with(s, '_:')
  UNION SELECT p FROM g
  UNION SELECT o FROM g WHERE o_kind = 'iri'
)
SELECT iri, CASE
{_COMPACT_CASES}
  END AS compact
FROM iris
"""

_EXPAND_CASES = "\n".join(f"    WHEN '{pfx}' THEN '{ns}'" for pfx, ns in V.PREFIXES.items())

PREFIX_EXPAND_SQL = f"""
WITH c AS ({PREFIX_COMPACT_SQL}),
n AS (SELECT DISTINCT compact AS name FROM c WHERE compact IS NOT NULL)
SELECT name, CASE split_part(name, ':', 1)
{_EXPAND_CASES}
  END || substr(name, strpos(name, ':') + 1) AS iri
FROM n
"""

_OWL = "http://www.w3.org/2002/07/owl#"
_PART_SQL = ",\n    ".join(
    f"(SELECT '{part} ' || v FROM fv WHERE fv.s = n.node AND fv.p = '{_OWL}{part}')"
    for part in ("onProperty", "cardinality", "minCardinality", "maxCardinality", "allValuesFrom", "someValuesFrom")
)

ANONYMOUS_CLASS_TEXT_SQL = f"""
WITH li AS ({LIST_ITEMS_SQL}),
lt AS (SELECT head, string_agg(item, ', ' ORDER BY pos) AS ltext FROM li GROUP BY head),
g AS (SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM ontology_triples),
nodes AS (
  SELECT DISTINCT o AS node FROM g WHERE o_kind = 'bnode' AND p IN (
    'http://www.w3.org/2000/01/rdf-schema#subClassOf', '{_OWL}equivalentClass', '{_OWL}disjointWith')
),
fv AS (SELECT s, p, min({_SQL_TEXT}) AS v FROM g WHERE starts_with(p, '{_OWL}') GROUP BY s, p),
heads AS (
  SELECT s AS node,
    min(o) FILTER (WHERE p = '{_OWL}unionOf') AS hu,
    min(o) FILTER (WHERE p = '{_OWL}oneOf') AS ho,
    min(o) FILTER (WHERE p = '{_OWL}intersectionOf') AS hi
  FROM g GROUP BY s
),
d AS (
  SELECT n.node,
    n.node IN (SELECT s FROM g WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
               AND o = '{_OWL}Restriction') AS is_restr,
    concat_ws('; ',
    {_PART_SQL}) AS parts,
    h.hu, h.ho, h.hi
  FROM nodes n LEFT JOIN heads h ON h.node = n.node
)
SELECT d.node, CASE
    WHEN is_restr THEN CASE WHEN parts <> '' THEN 'Restriction(' || parts || ')' ELSE 'Restriction' END
    WHEN hu IS NOT NULL THEN 'unionOf(' || coalesce((SELECT ltext FROM lt WHERE lt.head = hu), '') || ')'
    WHEN ho IS NOT NULL THEN 'oneOf(' || coalesce((SELECT ltext FROM lt WHERE lt.head = ho), '') || ')'
    WHEN hi IS NOT NULL THEN 'intersectionOf(' || coalesce((SELECT ltext FROM lt WHERE lt.head = hi), '') || ')'
    ELSE 'AnonymousClassExpression' END AS text
FROM d
"""

_EXPR_PREDS = ["http://www.w3.org/2000/01/rdf-schema#subClassOf", _OWL + "disjointWith", _OWL + "equivalentClass"]

NAMED_ANONYMOUS_SPLIT_SQL = f"""
WITH a AS ({ANONYMOUS_CLASS_TEXT_SQL}),
c AS ({SELECT_CLASSES_SQL}),
preds(predicate) AS (VALUES {", ".join(f"('{p}')" for p in _EXPR_PREDS)}),
g AS (SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM ontology_triples),
f AS (
  SELECT g.s, g.p, CASE WHEN g.o_kind <> 'bnode' THEN {_SQL_TEXT} END AS named,
         CASE WHEN g.o_kind = 'bnode' THEN a.text END AS anon
  FROM g LEFT JOIN a ON a.node = g.o WHERE g.p IN (SELECT predicate FROM preds)
),
agg AS (
  SELECT s, p, string_agg(DISTINCT named, {_SEP} ORDER BY named) AS named,
         string_agg(DISTINCT anon, {_SEP} ORDER BY anon) AS anonymous
  FROM f GROUP BY s, p
)
SELECT c.class_iri, preds.predicate, coalesce(agg.named, '') AS named, coalesce(agg.anonymous, '') AS anonymous
FROM c CROSS JOIN preds LEFT JOIN agg ON agg.s = c.class_iri AND agg.p = preds.predicate
"""


def _pivot_sql(prefix: str, predicate: str) -> str:
    cols = []
    for lang in ["de", "en", "fr", "it", None]:
        cond = "o_kind = 'literal' AND " + (f"lower(o_lang) = '{lang}'" if lang else "o_lang = ''")
        cols.append(f"coalesce(string_agg(DISTINCT t, {_SEP} ORDER BY t) FILTER "
                    f"(WHERE p = '{predicate}' AND {cond} AND t <> ''), '') AS {prefix}_{lang or 'nolang'}")
    return ",\n  ".join(cols)


_RDFS = "http://www.w3.org/2000/01/rdf-schema#"
_SKOS = "http://www.w3.org/2004/02/skos/core#"


def _joined_sql(name: str, predicate: str, column: str) -> str:
    return f"coalesce(string_agg(DISTINCT {column}, {_SEP} ORDER BY {column}) FILTER (WHERE p = '{predicate}'), '') AS {name}"


CLASS_CATALOGUE_SQL = f"""
WITH a AS ({ANONYMOUS_CLASS_TEXT_SQL}),
w AS (SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM ontology_triples WHERE graph = 'https://ppp.example.org/graph/workshop'),
c AS (
  SELECT DISTINCT s AS class_iri FROM w
  WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o = '{_OWL}Class'
    AND NOT starts_with(s, '_:') AND starts_with(s, 'https://ws-model.example.org/def/')
),
f AS (
  SELECT w.s, w.p, w.o_kind, w.o_lang, {_SQL_TEXT} AS t,
         CASE WHEN w.o_kind <> 'bnode' THEN {_SQL_TEXT} END AS named,
         CASE WHEN w.o_kind = 'bnode' THEN a.text END AS anon
  FROM w LEFT JOIN a ON a.node = w.o WHERE w.s IN (SELECT class_iri FROM c)
),
agg AS (
  SELECT s,
  {_pivot_sql("label", _RDFS + "label")},
  {_pivot_sql("comment", _RDFS + "comment")},
  {_pivot_sql("scopeNote", _SKOS + "scopeNote")},
  {_joined_sql("seeAlso", _RDFS + "seeAlso", "t")},
  {_joined_sql("isDefinedBy", _RDFS + "isDefinedBy", "t")},
  {_joined_sql("subClassOf_named", _RDFS + "subClassOf", "named")},
  {_joined_sql("subClassOf_anonymous", _RDFS + "subClassOf", "anon")},
  {_joined_sql("disjointWith_named", _OWL + "disjointWith", "named")},
  {_joined_sql("disjointWith_anonymous", _OWL + "disjointWith", "anon")},
  {_joined_sql("equivalentClass_named", _OWL + "equivalentClass", "named")},
  {_joined_sql("equivalentClass_anonymous", _OWL + "equivalentClass", "anon")},
  {_pivot_sql("altLabel", _SKOS + "altLabel")},
  {_pivot_sql("definition", _SKOS + "definition")}
  FROM f GROUP BY s
)
SELECT c.class_iri, agg.* EXCLUDE (s) FROM c LEFT JOIN agg ON agg.s = c.class_iri
"""
