"""Pattern-matching jobs over the merged graph and the knowledge-base dump,
and the hazard vocabulary built from that dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vocab as V
from ..functions.terms import TRIPLE_COLUMNS, anchored, iri_safe, triple
from ..operators import inference, patterns, vocabulary as G
from ..session import cut_lineage
from ..sources import rdf_text
from ..sources.tables import merged_graph, triples


def _kb(spark: SparkSession, data_dir: str) -> DataFrame:
    return triples(spark, data_dir, "kb_statements").distinct()


def triple_pattern_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """(?x :permissionHolder ?h): every product and its permission holder."""
    g = merged_graph(spark, data_dir)
    return g.where(F.col("p") == V.PPP + "permissionHolder").select(
        F.col("s").alias("x"), F.col("o").alias("h"), F.col("o_kind").alias("h_kind")
    ).distinct()


TRIPLE_PATTERN_MATCH_SQL = """
SELECT DISTINCT s AS x, o AS h, o_kind AS h_kind FROM (
  SELECT s, p, o, o_kind FROM ontology_triples UNION ALL SELECT s, p, o, o_kind FROM release_triples)
WHERE p = 'https://ppp.example.org/permissionHolder'
"""


def pattern_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain product - ingredient node - substance - substance names."""
    g = merged_graph(spark, data_dir)
    ing = g.where((F.col("p") == V.PPP + "ingredient") & (F.col("o_kind") != "literal")).select(
        F.col("s").alias("product"), F.col("o").alias("ingredient"))
    sub = g.where((F.col("p") == V.PPP + "substance") & (F.col("o_kind") != "literal")).select(
        F.col("s").alias("ingredient"), F.col("o").alias("substance"))
    names = g.where(F.col("p") == V.SCHEMA_NAME).select(
        F.col("s").alias("substance"), F.col("o").alias("name"), F.col("o_lang").alias("name_lang"))
    return patterns.join_patterns(ing, sub, names).select("product", "ingredient", "substance", "name", "name_lang").distinct()


def predicate_variable_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """(?prop owl:inverseOf ?inv) (?s ?prop ?o): the predicate comes from another pattern."""
    g = merged_graph(spark, data_dir)
    return inference.facts_with_inverse(g).select("s", "prop", "o", "o_kind", "inv").distinct()


def optional_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """OPTIONAL names, then OPTIONAL descriptions bound through the name's subject."""
    g = merged_graph(spark, data_dir)
    names = g.where(F.col("p") == V.SCHEMA_NAME).select("s", F.col("o").alias("name"), F.col("o_lang").alias("name_lang"))
    descs = g.where(F.col("p") == V.SCHEMA_DESCRIPTION).select(
        "s", F.col("o").alias("description"), F.col("o_lang").alias("description_lang"))
    if names.isEmpty():
        return descs.select("s", F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("name_lang"),
                            "description", "description_lang").distinct()
    return patterns.optional_match(names, descs, ["s"]).select(
        "s", "name", "name_lang", "description", "description_lang").distinct()


def label_or_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed subject with its labels, or its schema.org names where it has no label, else null.

    The second optional pattern binds only what the first has left open.
    """
    g = merged_graph(spark, data_dir)
    subjects = patterns.match(g, p=V.RDF_TYPE, s_var="s").distinct()
    labelled = patterns.optional_match(subjects, patterns.match(g, p=V.RDFS_LABEL, s_var="s", o_var="text").distinct(), ["s"])
    names = patterns.match(g, p=V.SCHEMA_NAME, s_var="s", o_var="text").distinct()
    return patterns.optional_match_unbound(labelled, names, ["s", "text"])


LABEL_OR_NAME_SQL = """
WITH g AS (SELECT s, p, o FROM ontology_triples UNION SELECT s, p, o FROM release_triples),
x AS (SELECT DISTINCT s FROM g WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'),
l AS (SELECT s, o FROM g WHERE p = 'http://www.w3.org/2000/01/rdf-schema#label')
SELECT x.s, coalesce(l.o, n.o) AS text FROM x LEFT JOIN l ON l.s = x.s
LEFT JOIN g n ON n.s = x.s AND n.p = 'http://schema.org/name' AND l.o IS NULL
"""


def not_exists_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts with a declared inverse whose inverse fact is missing."""
    g = merged_graph(spark, data_dir)
    sol = inference.facts_with_inverse(g)
    back = g.where(F.col("o_kind") != "literal").select(
        F.col("s").alias("b_s"), F.col("p").alias("b_p"), F.col("o").alias("b_o"))
    cond = (sol["o"] == back["b_s"]) & (sol["inv"] == back["b_p"]) & (sol["s"] == back["b_o"]) & (sol["o_kind"] != "literal")
    return patterns.not_exists(sol, back, cond).select("s", "prop", "o", "o_kind", "inv").distinct()


def has_triple_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymous superclasses that are typed owl:Restriction."""
    g = merged_graph(spark, data_dir)
    sol = g.where((F.col("p") == V.RDFS_SUBCLASSOF) & (F.col("o_kind") == "bnode")).select(
        F.col("s").alias("c"), F.col("o").alias("b"))
    restr = g.where((F.col("p") == V.RDF_TYPE) & (F.col("o") == V.OWL_RESTRICTION) & (F.col("o_kind") == "iri")).select(
        F.col("s").alias("r"))
    return patterns.has_triple(sol, restr, sol["b"] == restr["r"]).distinct()


HAS_TRIPLE_FILTER_SQL = """
WITH g AS (
  SELECT DISTINCT s, p, o, o_kind FROM (
    SELECT s, p, o, o_kind FROM ontology_triples UNION ALL SELECT s, p, o, o_kind FROM release_triples)
)
SELECT DISTINCT a.s AS c, a.o AS b FROM g a
WHERE a.p = 'http://www.w3.org/2000/01/rdf-schema#subClassOf' AND a.o_kind = 'bnode'
  AND EXISTS (SELECT 1 FROM g r WHERE r.s = a.o AND r.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
              AND r.o = 'http://www.w3.org/2002/07/owl#Restriction' AND r.o_kind = 'iri')
"""


def solution_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes tagged exactly `mul` whose text has the hazard statement form."""
    k = _kb(spark, data_dir)
    c = k.where((F.col("p") == G.P1813) & (F.col("o_kind") == "literal") & (F.col("o_lang") == "mul"))
    return c.where(F.col("o").rlike(anchored(G.HAZARD_CODE))).select(
        F.col("s").alias("item"), F.col("o").alias("code")).distinct()


SOLUTION_FILTER_SQL = """
SELECT DISTINCT s AS item, o AS code FROM kb_statements
WHERE p = 'http://kb.example.org/prop/direct/P1813' AND o_kind = 'literal' AND o_lang = 'mul'
  AND regexp_matches(o, '^(EUH|H)\\d{3}[A-Za-z]{0,3}([+].+)?$')
"""


def bind_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code text and the vocabulary IRI minted from it, unbound when not a valid IRI."""
    k = _kb(spark, data_dir)
    c = k.where((F.col("p") == G.P1813) & (F.col("o_kind") == "literal") & (F.col("o_lang") == "mul"))
    return c.select(
        F.col("s").alias("item"), F.col("o").alias("code"),
        F.when(iri_safe("o"), F.concat(F.lit(V.GHS), F.col("o"))).alias("subject"),
    ).distinct()


BIND_VALUE_SQL = """
SELECT DISTINCT s AS item, o AS code,
       CASE WHEN regexp_matches(o, '[\\s<>"{}|^`\\\\]') THEN NULL ELSE 'https://ppp.example.org/ghs/' || o END AS subject
FROM kb_statements
WHERE p = 'http://kb.example.org/prop/direct/P1813' AND o_kind = 'literal' AND o_lang = 'mul'
"""


def project_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazard items and codes, once per official name (a bag, duplicates kept)."""
    k = _kb(spark, data_dir)
    items = G.items_of(k, G.HAZARD_ITEM)
    codes = k.where(F.col("p") == G.P1813).select(F.col("s").alias("item"), F.col("o").alias("code"))
    names = k.where(F.col("p") == G.P1448).select(F.col("s").alias("item"))
    return patterns.join_patterns(items, codes, names).select("item", "code")


PROJECT_SOLUTIONS_SQL = """
WITH k AS (SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM kb_statements)
SELECT i.s AS item, c.o AS code
FROM k i JOIN k c ON c.s = i.s JOIN k n ON n.s = i.s
WHERE i.p = 'http://kb.example.org/prop/direct/P31' AND i.o = 'http://kb.example.org/entity/Q28360'
  AND i.o_kind <> 'literal'
  AND c.p = 'http://kb.example.org/prop/direct/P1813' AND n.p = 'http://kb.example.org/prop/direct/P1448'
"""


def construct_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and identifier templates filled for precautionary items; invalid subjects skipped."""
    k = _kb(spark, data_dir)
    items = G.items_of(k, G.PRECAUTION_ITEM)
    codes = k.where(F.col("p") == G.P1813).select(F.col("s").alias("item"), F.col("o").alias("code"))
    sol = patterns.join_patterns(items, codes).withColumn(
        "S", F.when(iri_safe("code"), F.concat(F.lit(V.GHS), F.col("code"))))
    return patterns.construct(sol, [
        F.when(F.col("S").isNotNull(), triple(F.col("S"), V.RDF_TYPE, F.lit(V.GHS + "PrecautionaryStatement"))),
        F.when(F.col("S").isNotNull(), triple(F.col("S"), V.SCHEMA_IDENTIFIER, F.col("code"), "literal", V.XSD_STRING, "")),
    ])


def hazard_pictograms_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.extract_pictograms(_kb(spark, data_dir))


def hazard_statements_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.extract_hazard_statements(_kb(spark, data_dir))


def precautions_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.extract_precautions(_kb(spark, data_dir))


def combined_codes_split(spark: SparkSession, data_dir: str) -> DataFrame:
    k = _kb(spark, data_dir)
    return G.split_combined_codes(G.extract_hazard_statements(k).unionByName(G.extract_precautions(k)))


def hazard_vocabulary(spark: SparkSession, data_dir: str, output_path: str | None = None,
                      turtle_path: str | None = None) -> DataFrame:
    """Pictograms, statements and precautions with combined codes cleaned.

    With `output_path` the vocabulary is written as the hazard named graph
    (a `graph` column plus the triple columns). With `turtle_path` it is also
    exported as Turtle and read back; a read-back that differs raises.
    """
    k = _kb(spark, data_dir)
    statements = G.split_combined_codes(G.extract_hazard_statements(k).unionByName(G.extract_precautions(k)))
    vocab = G.extract_pictograms(k).unionByName(statements).select(*TRIPLE_COLUMNS).distinct()
    if output_path or turtle_path:
        vocab = cut_lineage(vocab)
    if output_path:
        vocab.select(F.lit(V.GRAPH_GHS).alias("graph"), *TRIPLE_COLUMNS).write.mode("errorifexists").parquet(output_path)
    if turtle_path:
        rdf_text.write_turtle(vocab, turtle_path)
        back = rdf_text.read_turtle(spark, turtle_path)
        if not (back.exceptAll(vocab).isEmpty() and vocab.exceptAll(back).isEmpty()):
            raise ValueError("the hazard vocabulary's Turtle export does not read back to the same graph")
    return vocab


# Reference SQL (DuckDB) for the pattern jobs over the merged graph.
_MERGED_SQL = """
WITH g AS (
  SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM (
    SELECT s, p, o, o_kind, o_dt, o_lang FROM ontology_triples
    UNION ALL SELECT s, p, o, o_kind, o_dt, o_lang FROM release_triples)
), ax AS (
  SELECT DISTINCT s AS prop, o AS inv FROM g WHERE p = 'http://www.w3.org/2002/07/owl#inverseOf' AND o_kind <> 'literal'
), sol AS (
  SELECT g.s, ax.prop, g.o, g.o_kind, ax.inv FROM g JOIN ax ON g.p = ax.prop
)"""

PREDICATE_VARIABLE_JOIN_SQL = _MERGED_SQL + """
SELECT DISTINCT s, prop, o, o_kind, inv FROM sol
"""

NOT_EXISTS_FILTER_SQL = _MERGED_SQL + """
SELECT DISTINCT s, prop, o, o_kind, inv FROM sol
WHERE o_kind = 'literal' OR NOT EXISTS (
  SELECT 1 FROM g b WHERE b.s = sol.o AND b.p = sol.inv AND b.o = sol.s AND b.o_kind <> 'literal')
"""

PATTERN_JOIN_SQL = _MERGED_SQL + """
SELECT DISTINCT a.s AS product, a.o AS ingredient, b.o AS substance, c.o AS name, c.o_lang AS name_lang
FROM g a JOIN g b ON b.s = a.o JOIN g c ON c.s = b.o
WHERE a.p = 'https://ppp.example.org/ingredient' AND a.o_kind <> 'literal'
  AND b.p = 'https://ppp.example.org/substance' AND b.o_kind <> 'literal'
  AND c.p = 'http://schema.org/name'
"""

OPTIONAL_MATCH_SQL = _MERGED_SQL + """
, n AS (SELECT DISTINCT s, o AS name, o_lang AS name_lang FROM g WHERE p = 'http://schema.org/name')
, d AS (SELECT DISTINCT s, o AS description, o_lang AS description_lang FROM g WHERE p = 'http://schema.org/description')
SELECT DISTINCT n.s, n.name, n.name_lang, d.description, d.description_lang FROM n LEFT JOIN d ON d.s = n.s
"""

# Reference SQL (DuckDB) for the hazard vocabulary extraction.
_KB_SQL = r"""
WITH k AS (SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM kb_statements),
codes AS (
  SELECT s AS item, o AS code FROM k
  WHERE p = 'http://kb.example.org/prop/direct/P1813' AND o_kind = 'literal' AND o_lang = 'mul'
    AND NOT regexp_matches(o, '[\s<>"{}|^`\\]')
),
names AS (
  SELECT s AS item, o, o_kind, o_dt, o_lang FROM k
  WHERE p = 'http://kb.example.org/prop/direct/P1448' AND o_kind = 'literal' AND o_lang IN ('de', 'en', 'fr', 'it')
)"""


def _statements_sql(item_class: str, pattern: str, out_class: str) -> str:
    return _KB_SQL + f"""
, subj AS (
  SELECT DISTINCT c.item, c.code, 'https://ppp.example.org/ghs/' || c.code AS S FROM codes c
  WHERE regexp_matches(c.code, '{pattern}')
    AND c.item IN (SELECT s FROM k WHERE p = 'http://kb.example.org/prop/direct/P31' AND o = '{item_class}' AND o_kind <> 'literal')
    AND c.item IN (SELECT item FROM names)
)
SELECT S AS s, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AS p, '{out_class}' AS o, 'iri' AS o_kind, '' AS o_dt, '' AS o_lang FROM subj
UNION SELECT S, 'http://schema.org/identifier', code, 'literal', 'http://www.w3.org/2001/XMLSchema#string', '' FROM subj
UNION SELECT subj.S, 'http://schema.org/name', n.o, n.o_kind, n.o_dt, n.o_lang FROM subj JOIN names n ON n.item = subj.item
"""


HAZARD_STATEMENTS_SQL = _statements_sql(
    G.HAZARD_ITEM, r"^(EUH|H)\d{3}[A-Za-z]{0,3}([+].+)?$", V.GHS + "HazardStatement")
PRECAUTIONS_SQL = _statements_sql(G.PRECAUTION_ITEM, r"^P\d{3}([+].+)?$", V.GHS + "PrecautionaryStatement")

HAZARD_PICTOGRAMS_SQL = _KB_SQL + """
, images AS (SELECT s AS item, o, o_kind, o_dt, o_lang FROM k WHERE p = 'http://kb.example.org/prop/direct/P2910')
, subj AS (
  SELECT DISTINCT c.item, c.code, 'https://ppp.example.org/ghs/' || c.code AS S FROM codes c
  WHERE c.item IN (SELECT s FROM k WHERE p = 'http://kb.example.org/prop/direct/P31'
                   AND o = 'http://kb.example.org/entity/Q19360817' AND o_kind <> 'literal')
    AND c.item IN (SELECT item FROM names) AND c.item IN (SELECT item FROM images)
)
SELECT S AS s, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AS p, 'https://ppp.example.org/ghs/HazardPictogram' AS o,
       'iri' AS o_kind, '' AS o_dt, '' AS o_lang FROM subj
UNION SELECT S, 'http://schema.org/identifier', code, 'literal', 'http://www.w3.org/2001/XMLSchema#string', '' FROM subj
UNION SELECT subj.S, 'http://schema.org/name', n.o, n.o_kind, n.o_dt, n.o_lang FROM subj JOIN names n ON n.item = subj.item
UNION SELECT subj.S, 'http://schema.org/image', i.o, i.o_kind, i.o_dt, i.o_lang FROM subj JOIN images i ON i.item = subj.item
"""

COMBINED_CODES_SPLIT_SQL = f"""
WITH st AS (
  ({HAZARD_STATEMENTS_SQL}) UNION ({PRECAUTIONS_SQL})
), moved AS (
  SELECT DISTINCT s AS old, o AS code,
         'https://ppp.example.org/ghs/' || regexp_replace(o, '[+\\[\\]]', '', 'g')
           || CASE WHEN regexp_matches(o, '\\[.*\\]') THEN 'opt' ELSE '' END AS new
  FROM st WHERE p = 'http://schema.org/identifier' AND contains(o, '+')
)
SELECT DISTINCT coalesce(m.new, st.s) AS s, st.p,
  CASE WHEN m.new IS NOT NULL AND st.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
            AND st.o = 'https://ppp.example.org/ghs/HazardStatement' THEN 'https://ppp.example.org/ghs/HazardStatementCombination'
       WHEN m.new IS NOT NULL AND st.p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type'
            AND st.o = 'https://ppp.example.org/ghs/PrecautionaryStatement' THEN 'https://ppp.example.org/ghs/PrecautionaryStatementCombination'
       ELSE st.o END AS o,
  st.o_kind, st.o_dt, st.o_lang
FROM st LEFT JOIN (SELECT DISTINCT old, new FROM moved) m ON m.old = st.s
UNION
SELECT DISTINCT new, 'https://ppp.example.org/ghs/hasPart', 'https://ppp.example.org/ghs/' || part, 'iri', '', ''
FROM (SELECT new, unnest(regexp_extract_all(code, '(EUH|H|P)\\d{{3}}[A-Za-z]{{0,3}}', 0)) AS part FROM moved)
"""

HAZARD_VOCABULARY_SQL = f"""
({HAZARD_PICTOGRAMS_SQL}) UNION ({COMBINED_CODES_SPLIT_SQL})
"""

CONSTRUCT_TRIPLES_SQL = r"""
WITH k AS (SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM kb_statements),
sol AS (
  SELECT c.o AS code FROM k i JOIN k c ON c.s = i.s
  WHERE i.p = 'http://kb.example.org/prop/direct/P31' AND i.o = 'http://kb.example.org/entity/Q2467204'
    AND i.o_kind <> 'literal' AND c.p = 'http://kb.example.org/prop/direct/P1813'
    AND NOT regexp_matches(c.o, '[\s<>"{}|^`\\]')
)
SELECT DISTINCT 'https://ppp.example.org/ghs/' || code AS s, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AS p,
       'https://ppp.example.org/ghs/PrecautionaryStatement' AS o, 'iri' AS o_kind, '' AS o_dt, '' AS o_lang FROM sol
UNION
SELECT DISTINCT 'https://ppp.example.org/ghs/' || code, 'http://schema.org/identifier', code, 'literal',
       'http://www.w3.org/2001/XMLSchema#string', '' FROM sol
"""
