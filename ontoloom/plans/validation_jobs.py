"""Constraint checks over the merged graph, and validation of the release.

The single-constraint jobs check one component each with the parameters of
the stored shapes; `release_validation` evaluates every stored shape against
the full release graph with constraints read as data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import vocab as V
from ..functions.terms import WS_SQL, anchored, lang_matches
from ..operators import inference, validation as VAL
from ..sources.tables import merged_graph, triples

PRODUCT = V.PPP + "Product"
SUBSTANCE_CLASS = V.PPP + "Substance"
ADMISSION = V.PPP + "federalAdmissionNumber"
INGREDIENT = V.PPP + "ingredient"
DOCUMENTED = [V.OWL_CLASS, V.OWL_OBJECTPROPERTY, V.OWL_DATATYPEPROPERTY]
ADMISSION_PATTERN = r"^[A-Z]-[0-9]{4}(-[0-9]{1,2})?$"
UNITS_ALLOWED = [V.UNIT + "PERCENT", V.UNIT + "GM-PER-L"]


def _graph_and_types(spark: SparkSession, data_dir: str):
    g = merged_graph(spark, data_dir)
    return g, inference.instance_types(g)


def shapes_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return triples(spark, data_dir, "ontology_triples", [V.GRAPH_SHAPES]).distinct()


def _values(g: DataFrame, types: DataFrame, classes: list[str], path: str) -> DataFrame:
    return VAL.property_values(g, VAL.instances_of(types, classes), path)


def shape_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(shape, focus) for every targeted shape: instances of its target classes or subclasses."""
    g, types = _graph_and_types(spark, data_dir)
    return VAL.focus_nodes(shapes_graph(spark, data_dir), types)


def property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission numbers of every product, keeping products without one."""
    g, types = _graph_and_types(spark, data_dir)
    return _values(g, types, [PRODUCT], ADMISSION).distinct()


def _count_check(g, types, specs, keep) -> DataFrame:
    out = None
    for shape, classes, path, limit in specs:
        vals = _values(g, types, classes, path)
        term = F.when(F.col("value").isNotNull(), F.struct("value", "value_kind", "value_dt", "value_lang"))
        n = vals.groupBy("focus").agg(F.count_distinct(term).alias("n_values"))
        part = n.where(keep(F.col("n_values"), limit)).select(
            F.lit(shape).alias("shape"), "focus", F.lit(path).alias("path"), F.col("n_values").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out


def min_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focus nodes with fewer values than the minimum count, zero included."""
    g, types = _graph_and_types(spark, data_dir)
    specs = [
        (V.SHAPES + "3", [PRODUCT], ADMISSION, 1),
        (V.SHAPES + "3", [PRODUCT], INGREDIENT, 1),
        (V.SHAPES + "5", [V.SCHEMA_QUANTITATIVEVALUE], V.SCHEMA_UNITCODE, 1),
    ]
    return _count_check(g, types, specs, lambda n, m: n < m)


def max_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Focus nodes with more values than allowed; a maximum of zero forbids the property."""
    g, types = _graph_and_types(spark, data_dir)
    specs = [
        (V.SHAPES + "2", DOCUMENTED, V.RDFS_LABEL, 0),
        (V.SHAPES + "2", DOCUMENTED, V.RDFS_COMMENT, 0),
        (V.SHAPES + "3", [PRODUCT], ADMISSION, 1),
        (V.SHAPES + "5", [V.SCHEMA_QUANTITATIVEVALUE], V.SCHEMA_UNITCODE, 1),
    ]
    return _count_check(g, types, specs, lambda n, m: n > m)


def datatype_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission numbers that are not plain xsd:string literals."""
    g, types = _graph_and_types(spark, data_dir)
    v = _values(g, types, [PRODUCT], ADMISSION).where(F.col("value").isNotNull())
    ok = (F.col("value_kind") == "literal") & (F.col("value_dt") == V.XSD_STRING) & (F.col("value_lang") == "")
    return v.where(~ok).select("focus", "value", "value_kind", "value_dt", "value_lang").distinct()


def admission_number_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission numbers that do not match letter-dash-four digits[-one or two digits]."""
    g, types = _graph_and_types(spark, data_dir)
    v = _values(g, types, [PRODUCT], ADMISSION).where(F.col("value").isNotNull())
    bad = (F.col("value_kind") == "bnode") | ~F.col("value").rlike(anchored(ADMISSION_PATTERN))
    return v.where(bad).select("focus", "value", "value_kind").distinct()


def class_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substance references of ingredient nodes that are not Substance instances."""
    g, types = _graph_and_types(spark, data_dir)
    focus = g.where((F.col("p") == INGREDIENT) & (F.col("o_kind") != "literal")).select(F.col("o").alias("focus")).distinct()
    v = VAL.property_values(g, focus, V.PPP + "substance").where(F.col("value").isNotNull())
    subs = VAL.instances_of(types, [SUBSTANCE_CLASS]).select(F.col("focus").alias("value"))
    ok = v.where(F.col("value_kind") != "literal").join(subs, "value", "left_semi")
    bad = v.join(ok.select("focus", "value", "value_kind").distinct(), ["focus", "value", "value_kind"], "left_anti")
    return bad.select("focus", "value", "value_kind").distinct()


def node_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingredients of products that do not conform to the ingredient shape."""
    g, types = _graph_and_types(spark, data_dir)
    v = _values(g, types, [PRODUCT], INGREDIENT).where(F.col("value").isNotNull()).select("focus", "value", "value_kind")
    nodes = v.where(F.col("value_kind") != "literal").select(F.col("value").alias("node")).distinct()
    subs = VAL.instances_of(types, [SUBSTANCE_CLASS]).select(F.col("focus").alias("sub"))
    sub_vals = g.where(F.col("p") == V.PPP + "substance").select(
        F.col("s").alias("node"), F.struct("o", "o_kind", "o_dt", "o_lang").alias("t"), F.col("o").alias("sub"),
        F.col("o_kind").alias("k"))
    sub_stats = nodes.join(sub_vals, "node", "left").join(
        subs.withColumn("is_sub", F.lit(True)), "sub", "left").groupBy("node").agg(
        F.count_distinct(F.when(F.col("sub").isNotNull(), F.col("t"))).alias("n_sub"),
        F.max(F.when(F.col("k") != "literal", F.coalesce("is_sub", F.lit(False))).otherwise(F.lit(False))).alias("sub_ok"))
    shares = g.where(F.col("p") == V.PPP + "share").select(F.col("s").alias("node")).distinct().withColumn("has_share", F.lit(True))
    good = sub_stats.join(shares, "node", "left").where(
        (F.col("n_sub") == 1) & F.col("sub_ok") & F.coalesce("has_share", F.lit(False))).select(F.col("node").alias("value"))
    return v.join(good, "value", "left_anti").select("focus", "value").distinct()


def in_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity units that are not one of the listed unit IRIs."""
    g, types = _graph_and_types(spark, data_dir)
    v = _values(g, types, [V.SCHEMA_QUANTITATIVEVALUE], V.SCHEMA_UNITCODE).where(F.col("value").isNotNull())
    ok = (F.col("value_kind") == "iri") & F.col("value").isin(UNITS_ALLOWED)
    return v.where(~ok).select("focus", "value", "value_kind").distinct()


def min_exclusive_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity values that are not numbers strictly above zero."""
    g, types = _graph_and_types(spark, data_dir)
    v = _values(g, types, [V.SCHEMA_QUANTITATIVEVALUE], V.SCHEMA_VALUE).where(F.col("value").isNotNull())
    ok = VAL.numeric_above(F.col("value"), F.col("value_kind"), F.col("value_dt"), F.lit("0"))
    return v.where(~ok).select("focus", "value", "value_dt").distinct()


def unique_lang_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented terms with two or more names or descriptions under one language tag."""
    g, types = _graph_and_types(spark, data_dir)
    focus = VAL.instances_of(types, DOCUMENTED)
    out = None
    for path in (V.SCHEMA_NAME, V.SCHEMA_DESCRIPTION):
        v = VAL.property_values(g, focus, path).where((F.col("value_kind") == "literal") & (F.col("value_lang") != ""))
        d = v.groupBy("focus", F.lower("value_lang").alias("tag")).agg(
            F.count_distinct(F.struct("value", "value_kind", "value_dt", "value_lang")).alias("n_values"))
        part = d.where(F.col("n_values") >= 2).select("focus", F.lit(path).alias("path"), "tag", F.col("n_values").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out


def language_in_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each name of a documented term with whether its tag is in the 'en' range."""
    g, types = _graph_and_types(spark, data_dir)
    v = VAL.property_values(g, VAL.instances_of(types, DOCUMENTED), V.SCHEMA_NAME).where(F.col("value").isNotNull())
    in_range = (F.col("value_kind") == "literal") & (F.col("value_lang") != "") & lang_matches("value_lang", "en")
    return v.select("focus", "value", F.col("value_lang").alias("tag"), in_range.alias("in_range")).distinct()


def qualified_min_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented terms without an English name ('en' or 'en-…')."""
    g, types = _graph_and_types(spark, data_dir)
    v = VAL.property_values(g, VAL.instances_of(types, DOCUMENTED), V.SCHEMA_NAME)
    t = F.struct("value", "value_kind", "value_dt", "value_lang")
    conf = (F.col("value_kind") == "literal") & (F.col("value_lang") != "") & lang_matches("value_lang", "en")
    agg = v.groupBy("focus").agg(
        F.count_distinct(F.when(conf, t)).alias("n_conforming"),
        F.count_distinct(F.when(F.col("value").isNotNull(), t)).alias("n_names"))
    return agg.where(F.col("n_conforming") < 1).select("focus", F.col("n_conforming").cast("long"), F.col("n_names").cast("long"))


def min_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names that are empty, or blank nodes."""
    g, types = _graph_and_types(spark, data_dir)
    v = _values(g, types, [PRODUCT], V.SCHEMA_NAME).where(F.col("value").isNotNull())
    bad = (F.col("value_kind") == "bnode") | (F.length("value") < 1)
    return v.where(bad).select("focus", "value", "value_kind").distinct()


def constraint_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per constraint parameter of the stored shapes."""
    rows = VAL.constraint_rows(shapes_graph(spark, data_dir))
    return rows.select("shape", "targets", "path", "component", "parameter", "message")


# Reference SQL (DuckDB) over the stored tables: the merged graph, the
# subclass closure and every instance's types, shared by the checks below.
MERGED_TYPES_SQL = """
WITH RECURSIVE g AS (
  SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM (
    SELECT s, p, o, o_kind, o_dt, o_lang FROM ontology_triples
    UNION ALL SELECT s, p, o, o_kind, o_dt, o_lang FROM release_triples)
), edges AS (
  SELECT DISTINCT s AS a, o AS b FROM g
  WHERE p = 'http://www.w3.org/2000/01/rdf-schema#subClassOf' AND o_kind <> 'literal'
), clo(a, b) AS (
  SELECT a, b FROM edges UNION SELECT clo.a, edges.b FROM clo JOIN edges ON clo.b = edges.a
), typed AS (
  SELECT DISTINCT s AS x, o AS c FROM g
  WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND o_kind <> 'literal'
), types AS (
  SELECT x, c FROM typed UNION SELECT typed.x, clo.b FROM typed JOIN clo ON typed.c = clo.a
)"""

PRODUCT_ADMISSION_VALUES_SQL = MERGED_TYPES_SQL + """
, focus AS (SELECT DISTINCT x AS focus FROM types WHERE c = 'https://ppp.example.org/Product')
SELECT DISTINCT f.focus, g.o AS value, g.o_kind AS value_kind, g.o_dt AS value_dt, g.o_lang AS value_lang
FROM focus f LEFT JOIN g ON g.s = f.focus AND g.p = 'https://ppp.example.org/federalAdmissionNumber'
"""

SHAPE_TARGETS_SQL = MERGED_TYPES_SQL + """
, tgt AS (
  SELECT DISTINCT s AS shape, o AS c FROM ontology_triples
  WHERE graph = 'https://ppp.example.org/graph/shapes' AND p = 'http://www.w3.org/ns/shacl#targetClass'
)
SELECT DISTINCT tgt.shape, types.x AS focus FROM tgt JOIN types ON types.c = tgt.c
"""

ADMISSION_DATATYPE_FAILURES_SQL = MERGED_TYPES_SQL + """
, focus AS (SELECT DISTINCT x AS focus FROM types WHERE c = 'https://ppp.example.org/Product')
SELECT DISTINCT f.focus, g.o AS value, g.o_kind AS value_kind, g.o_dt AS value_dt, g.o_lang AS value_lang
FROM focus f JOIN g ON g.s = f.focus AND g.p = 'https://ppp.example.org/federalAdmissionNumber'
WHERE NOT (g.o_kind = 'literal' AND g.o_dt = 'http://www.w3.org/2001/XMLSchema#string' AND g.o_lang = '')
"""

ADMISSION_PATTERN_FAILURES_SQL = MERGED_TYPES_SQL + """
, focus AS (SELECT DISTINCT x AS focus FROM types WHERE c = 'https://ppp.example.org/Product')
SELECT DISTINCT f.focus, g.o AS value, g.o_kind AS value_kind
FROM focus f JOIN g ON g.s = f.focus AND g.p = 'https://ppp.example.org/federalAdmissionNumber'
WHERE g.o_kind = 'bnode' OR NOT regexp_matches(g.o, '^[A-Z]-[0-9]{4}(-[0-9]{1,2})?$')
"""

UNIT_LIST_FAILURES_SQL = MERGED_TYPES_SQL + """
, focus AS (SELECT DISTINCT x AS focus FROM types WHERE c = 'http://schema.org/QuantitativeValue')
SELECT DISTINCT f.focus, g.o AS value, g.o_kind AS value_kind
FROM focus f JOIN g ON g.s = f.focus AND g.p = 'http://schema.org/unitCode'
WHERE NOT (g.o_kind = 'iri' AND g.o IN ('http://qudt.org/vocab/unit/PERCENT', 'http://qudt.org/vocab/unit/GM-PER-L'))
"""

EMPTY_PRODUCT_NAMES_SQL = MERGED_TYPES_SQL + """
, focus AS (SELECT DISTINCT x AS focus FROM types WHERE c = 'https://ppp.example.org/Product')
SELECT DISTINCT f.focus, g.o AS value, g.o_kind AS value_kind
FROM focus f JOIN g ON g.s = f.focus AND g.p = 'http://schema.org/name'
WHERE g.o_kind = 'bnode' OR length(g.o) < 1
"""

MIN_COUNT_FAILURES_SQL = MERGED_TYPES_SQL + """
, spec(shape, c, path) AS (VALUES
  ('https://ppp.example.org/shapes/3', 'https://ppp.example.org/Product', 'https://ppp.example.org/federalAdmissionNumber'),
  ('https://ppp.example.org/shapes/3', 'https://ppp.example.org/Product', 'https://ppp.example.org/ingredient'),
  ('https://ppp.example.org/shapes/5', 'http://schema.org/QuantitativeValue', 'http://schema.org/unitCode'))
, focus AS (SELECT DISTINCT spec.shape, spec.path, types.x AS focus FROM spec JOIN types ON types.c = spec.c)
SELECT f.shape, f.focus, f.path,
       count(DISTINCT CASE WHEN g.o IS NOT NULL THEN (g.o, g.o_kind, g.o_dt, g.o_lang) END) AS n_values
FROM focus f LEFT JOIN g ON g.s = f.focus AND g.p = f.path
GROUP BY f.shape, f.focus, f.path
HAVING count(DISTINCT CASE WHEN g.o IS NOT NULL THEN (g.o, g.o_kind, g.o_dt, g.o_lang) END) < 1
"""

MAX_COUNT_FAILURES_SQL = MERGED_TYPES_SQL + """
, spec(shape, c, path, lim) AS (VALUES
  ('https://ppp.example.org/shapes/2', 'http://www.w3.org/2002/07/owl#Class', 'http://www.w3.org/2000/01/rdf-schema#label', 0),
  ('https://ppp.example.org/shapes/2', 'http://www.w3.org/2002/07/owl#ObjectProperty', 'http://www.w3.org/2000/01/rdf-schema#label', 0),
  ('https://ppp.example.org/shapes/2', 'http://www.w3.org/2002/07/owl#DatatypeProperty', 'http://www.w3.org/2000/01/rdf-schema#label', 0),
  ('https://ppp.example.org/shapes/2', 'http://www.w3.org/2002/07/owl#Class', 'http://www.w3.org/2000/01/rdf-schema#comment', 0),
  ('https://ppp.example.org/shapes/2', 'http://www.w3.org/2002/07/owl#ObjectProperty', 'http://www.w3.org/2000/01/rdf-schema#comment', 0),
  ('https://ppp.example.org/shapes/2', 'http://www.w3.org/2002/07/owl#DatatypeProperty', 'http://www.w3.org/2000/01/rdf-schema#comment', 0),
  ('https://ppp.example.org/shapes/3', 'https://ppp.example.org/Product', 'https://ppp.example.org/federalAdmissionNumber', 1),
  ('https://ppp.example.org/shapes/5', 'http://schema.org/QuantitativeValue', 'http://schema.org/unitCode', 1))
, focus AS (SELECT DISTINCT spec.shape, spec.path, spec.lim, types.x AS focus FROM spec JOIN types ON types.c = spec.c)
SELECT f.shape, f.focus, f.path, count(DISTINCT (g.o, g.o_kind, g.o_dt, g.o_lang)) AS n_values
FROM focus f JOIN g ON g.s = f.focus AND g.p = f.path
GROUP BY f.shape, f.focus, f.path, f.lim
HAVING count(DISTINCT (g.o, g.o_kind, g.o_dt, g.o_lang)) > f.lim
"""

_DOCUMENTED_FOCUS_SQL = """
, focus AS (SELECT DISTINCT x AS focus FROM types WHERE c IN ('http://www.w3.org/2002/07/owl#Class',
            'http://www.w3.org/2002/07/owl#ObjectProperty', 'http://www.w3.org/2002/07/owl#DatatypeProperty'))"""

UNIQUE_LANG_FAILURES_SQL = MERGED_TYPES_SQL + _DOCUMENTED_FOCUS_SQL + """
SELECT f.focus, g.p AS path, lower(g.o_lang) AS tag, count(DISTINCT (g.o, g.o_kind, g.o_dt, g.o_lang)) AS n_values
FROM focus f JOIN g ON g.s = f.focus AND g.p IN ('http://schema.org/name', 'http://schema.org/description')
WHERE g.o_kind = 'literal' AND g.o_lang <> ''
GROUP BY f.focus, g.p, lower(g.o_lang)
HAVING count(DISTINCT (g.o, g.o_kind, g.o_dt, g.o_lang)) >= 2
"""

ENGLISH_NAME_FAILURES_SQL = MERGED_TYPES_SQL + _DOCUMENTED_FOCUS_SQL + """
, v AS (
  SELECT f.focus, g.o, g.o_kind, g.o_dt, g.o_lang,
         g.o_kind = 'literal' AND g.o_lang <> '' AND (lower(g.o_lang) = 'en' OR starts_with(lower(g.o_lang), 'en-')) AS conf
  FROM focus f LEFT JOIN g ON g.s = f.focus AND g.p = 'http://schema.org/name'
)
SELECT focus, count(DISTINCT CASE WHEN conf THEN (o, o_kind, o_dt, o_lang) END) AS n_conforming,
       count(DISTINCT CASE WHEN o IS NOT NULL THEN (o, o_kind, o_dt, o_lang) END) AS n_names
FROM v GROUP BY focus
HAVING count(DISTINCT CASE WHEN conf THEN (o, o_kind, o_dt, o_lang) END) < 1
"""

NAME_LANGUAGE_RANGE_SQL = MERGED_TYPES_SQL + _DOCUMENTED_FOCUS_SQL + """
SELECT DISTINCT f.focus, g.o AS value, g.o_lang AS tag,
       g.o_kind = 'literal' AND g.o_lang <> '' AND (lower(g.o_lang) = 'en' OR starts_with(lower(g.o_lang), 'en-')) AS in_range
FROM focus f JOIN g ON g.s = f.focus AND g.p = 'http://schema.org/name'
"""

SUBSTANCE_CLASS_FAILURES_SQL = MERGED_TYPES_SQL + """
, focus AS (SELECT DISTINCT o AS focus FROM g WHERE p = 'https://ppp.example.org/ingredient' AND o_kind <> 'literal')
, subs AS (SELECT DISTINCT x FROM types WHERE c = 'https://ppp.example.org/Substance')
SELECT DISTINCT f.focus, g.o AS value, g.o_kind AS value_kind
FROM focus f JOIN g ON g.s = f.focus AND g.p = 'https://ppp.example.org/substance'
WHERE NOT (g.o_kind <> 'literal' AND g.o IN (SELECT x FROM subs))
"""

_NUMERIC_DTS = ", ".join(f"'{d}'" for d in V.NUMERIC_DATATYPES)
_INTEGER_DTS = ", ".join(f"'{d}'" for d in V.INTEGER_DATATYPES)

QUANTITY_VALUE_FAILURES_SQL = MERGED_TYPES_SQL + f"""
, focus AS (SELECT DISTINCT x AS focus FROM types WHERE c = 'http://schema.org/QuantitativeValue')
, v AS (
  SELECT f.focus, g.o, g.o_kind, g.o_dt FROM focus f
  JOIN g ON g.s = f.focus AND g.p = 'http://schema.org/value'
)
SELECT DISTINCT focus, o AS value, o_dt AS value_dt FROM v
WHERE NOT coalesce(
  o_kind = 'literal' AND o_dt IN ({_NUMERIC_DTS}) AND CASE
    WHEN o_dt IN ({_INTEGER_DTS}) THEN regexp_matches(o, '^[+-]?[0-9]+$')
    WHEN o_dt = 'http://www.w3.org/2001/XMLSchema#decimal' THEN regexp_matches(o, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
    ELSE regexp_matches(o, '^([+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|[+-]?INF|NaN)$') END
  AND TRY_CAST(o AS DOUBLE) > 0, false)
"""

INGREDIENT_NODE_FAILURES_SQL = MERGED_TYPES_SQL + """
, focus AS (SELECT DISTINCT x AS focus FROM types WHERE c = 'https://ppp.example.org/Product')
, v AS (
  SELECT DISTINCT f.focus, g.o AS value, g.o_kind FROM focus f JOIN g ON g.s = f.focus AND g.p = 'https://ppp.example.org/ingredient'
)
, subs AS (SELECT DISTINCT x FROM types WHERE c = 'https://ppp.example.org/Substance')
, good AS (
  SELECT n.value FROM (SELECT DISTINCT value FROM v WHERE o_kind <> 'literal') n
  JOIN g s ON s.s = n.value AND s.p = 'https://ppp.example.org/substance'
  WHERE EXISTS (SELECT 1 FROM g sh WHERE sh.s = n.value AND sh.p = 'https://ppp.example.org/share')
  GROUP BY n.value
  HAVING count(DISTINCT (s.o, s.o_kind, s.o_dt, s.o_lang)) = 1
     AND bool_and(s.o_kind <> 'literal' AND s.o IN (SELECT x FROM subs))
)
SELECT DISTINCT focus, value FROM v WHERE value NOT IN (SELECT value FROM good)
"""

_SH = "http://www.w3.org/ns/shacl#"
_SQL_WS = WS_SQL

CONSTRAINT_TABLE_SQL = f"""
WITH RECURSIVE sh AS (
  SELECT DISTINCT s, p, o, o_kind, o_dt, o_lang FROM ontology_triples WHERE graph = 'https://ppp.example.org/graph/shapes'
), heads AS (
  SELECT DISTINCT o AS head FROM sh WHERE p IN ('{_SH}in', '{_SH}languageIn') AND o_kind <> 'literal'
), cells AS (
  SELECT s AS cell,
         min(CASE WHEN o_kind = 'literal' THEN regexp_replace(o, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g') ELSE o END)
           FILTER (WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#first') AS item,
         min(o) FILTER (WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#rest' AND o_kind <> 'literal') AS nxt
  FROM sh WHERE p IN ('http://www.w3.org/1999/02/22-rdf-syntax-ns#first', 'http://www.w3.org/1999/02/22-rdf-syntax-ns#rest')
  GROUP BY s HAVING count(*) FILTER (WHERE p = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#first') > 0
), walk(head, pos, cell) AS (
  SELECT head, 0, head FROM heads
  UNION ALL
  SELECT w.head, w.pos + 1, c.nxt FROM walk w JOIN cells c ON c.cell = w.cell
  WHERE c.nxt IS NOT NULL AND c.nxt <> 'http://www.w3.org/1999/02/22-rdf-syntax-ns#nil'
    AND w.pos < (SELECT count(*) FROM cells)
), lt AS (
  SELECT w.head, string_agg(c.item, ', ' ORDER BY w.pos) AS ltext FROM walk w JOIN cells c ON c.cell = w.cell GROUP BY w.head
), props AS (SELECT s AS shape, o AS ps FROM sh WHERE p = '{_SH}property'
), targets AS (SELECT s AS shape, string_agg(o, ', ' ORDER BY o) AS targets FROM sh WHERE p = '{_SH}targetClass' GROUP BY s
), paths AS (SELECT s AS ps, o AS path FROM sh WHERE p = '{_SH}path'
), msgs AS (SELECT s AS ps, min(o) AS message FROM sh WHERE p = '{_SH}message' GROUP BY s
), params AS (
  SELECT s AS ps, substr(p, {len(_SH) + 1}) AS component, o AS param FROM sh
  WHERE starts_with(p, '{_SH}') AND p NOT IN ('{_SH}path', '{_SH}message', '{_SH}name')
), sub AS (
  SELECT sh.s AS sub, string_agg(substr(sh.p, {len(_SH) + 1}) || '=' || coalesce(lt.ltext, sh.o), '; '
                                 ORDER BY substr(sh.p, {len(_SH) + 1}) || '=' || coalesce(lt.ltext, sh.o)) AS subtext
  FROM sh LEFT JOIN lt ON lt.head = sh.o WHERE starts_with(sh.p, '{_SH}') GROUP BY sh.s
)
SELECT pr.shape, coalesce(t.targets, '') AS targets, pa.path, prm.component,
  CASE WHEN lt.ltext IS NOT NULL THEN lt.ltext WHEN prm.component = 'qualifiedValueShape' THEN sub.subtext
       ELSE prm.param END AS parameter,
  coalesce(m.message, '') AS message
FROM params prm JOIN props pr ON pr.ps = prm.ps
LEFT JOIN paths pa ON pa.ps = prm.ps LEFT JOIN msgs m ON m.ps = prm.ps LEFT JOIN targets t ON t.shape = pr.shape
LEFT JOIN lt ON lt.head = prm.param LEFT JOIN sub ON sub.sub = prm.param
"""
