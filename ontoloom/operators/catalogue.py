"""Documentation catalogues of class models: pivots, joined cells and
descriptions of anonymous class expressions.

Every multi-valued cell is distinct values sorted by code point and joined
by the cell separator. Per-class columns come from one `groupBy` of
conditional aggregates, not one job per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import vocab as V
from ..functions.terms import join_distinct, strip_text, term_text
from .closure import list_items

RESTRICTION_PARTS = ["onProperty", "cardinality", "minCardinality", "maxCardinality", "allValuesFrom", "someValuesFrom"]
LIST_PREDICATES = [V.OWL + "unionOf", V.OWL + "intersectionOf", V.OWL + "oneOf", V.SH + "in", V.SH + "languageIn"]
EXPRESSION_PREDICATES = [V.RDFS_SUBCLASSOF, V.OWL + "equivalentClass", V.OWL + "disjointWith"]


def select_classes(g: DataFrame, namespace: str | None = None) -> DataFrame:
    """Distinct named owl:Class subjects, optionally within one namespace."""
    c = g.where((F.col("p") == V.RDF_TYPE) & (F.col("o") == V.OWL_CLASS) & ~F.col("s").startswith("_:"))
    if namespace:
        c = c.where(F.col("s").startswith(namespace))
    return c.select(F.col("s").alias("class_iri")).distinct()


def lang_cell(lang: str | None) -> Column:
    """Condition for a literal of one language (lower-cased tag equal) or untagged (None)."""
    lit = F.col("o_kind") == "literal"
    if lang is None:
        return lit & (F.col("o_lang") == "")
    return lit & (F.lower("o_lang") == lang)


def pivot_columns(prefix: str, predicate: str, langs=V.CATALOGUE_LANGUAGES) -> list[Column]:
    """Aggregates X_de, X_en, X_fr, X_it, X_nolang of stripped, non-empty literals of one predicate."""
    txt = strip_text("o")
    cols = []
    for lang in list(langs) + [None]:
        cond = (F.col("p") == predicate) & lang_cell(lang) & (txt != "")
        cols.append(join_distinct(F.when(cond, txt)).alias(f"{prefix}_{lang or 'nolang'}"))
    return cols


def first_values(g: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, part, value): smallest object text per restriction part, null when absent."""
    parts = F.array(*[F.lit(p) for p in RESTRICTION_PARTS])
    pairs = nodes.select("node", F.explode(parts).alias("part"))
    vals = g.where(F.col("p").isin([V.OWL + p for p in RESTRICTION_PARTS])).select(
        F.col("s").alias("node"), F.substr("p", F.lit(len(V.OWL) + 1)).alias("part"), term_text().alias("t"))
    return pairs.join(vals, ["node", "part"], "left").groupBy("node", "part").agg(F.min("t").alias("value"))


def list_heads(g: DataFrame) -> DataFrame:
    return g.where(F.col("p").isin(LIST_PREDICATES) & (F.col("o_kind") != "literal")).select(
        F.col("o").alias("head")).distinct()


def list_text(items: DataFrame) -> DataFrame:
    """(head, ltext): list items in order joined by ', '."""
    return items.groupBy("head").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "item"))), lambda x: x["item"]), ", ").alias("ltext"))


def describe_expressions(g: DataFrame, nodes: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """(node, text) for anonymous class expressions; first matching form wins, not recursive."""
    items = list_items(g, list_heads(g)) if items is None else items
    lt = list_text(items)
    is_restr = g.where((F.col("p") == V.RDF_TYPE) & (F.col("o") == V.OWL_RESTRICTION)).select(
        F.col("s").alias("node")).distinct().withColumn("restr", F.lit(True))
    fv = first_values(g, nodes).groupBy("node").agg(
        *[F.max(F.when(F.col("part") == p, F.col("value"))).alias(p) for p in RESTRICTION_PARTS])
    parts = F.concat_ws("; ", *[F.when(F.col(p).isNotNull(), F.concat(F.lit(p + " "), F.col(p))) for p in RESTRICTION_PARTS])
    heads = g.where(F.col("p").isin(V.OWL + "unionOf", V.OWL + "oneOf", V.OWL + "intersectionOf")).groupBy(
        F.col("s").alias("node")).pivot("p", [V.OWL + "unionOf", V.OWL + "oneOf", V.OWL + "intersectionOf"]).agg(F.min("o"))
    heads = heads.toDF("node", "h_union", "h_one", "h_inter")
    j = (
        nodes.join(is_restr, "node", "left").join(fv, "node", "left").join(heads, "node", "left")
        .join(lt.select(F.col("head").alias("h_union"), F.col("ltext").alias("t_union")), "h_union", "left")
        .join(lt.select(F.col("head").alias("h_one"), F.col("ltext").alias("t_one")), "h_one", "left")
        .join(lt.select(F.col("head").alias("h_inter"), F.col("ltext").alias("t_inter")), "h_inter", "left")
    )
    text = (
        F.when(F.col("restr").isNotNull(),
               F.when(parts != "", F.concat(F.lit("Restriction("), parts, F.lit(")"))).otherwise(F.lit("Restriction")))
        .when(F.col("h_union").isNotNull(), F.concat(F.lit("unionOf("), F.coalesce("t_union", F.lit("")), F.lit(")")))
        .when(F.col("h_one").isNotNull(), F.concat(F.lit("oneOf("), F.coalesce("t_one", F.lit("")), F.lit(")")))
        .when(F.col("h_inter").isNotNull(), F.concat(F.lit("intersectionOf("), F.coalesce("t_inter", F.lit("")), F.lit(")")))
        .otherwise(F.lit("AnonymousClassExpression"))
    )
    return j.select("node", text.alias("text"))


def expression_nodes(g: DataFrame) -> DataFrame:
    return g.where(F.col("p").isin(EXPRESSION_PREDICATES) & (F.col("o_kind") == "bnode")).select(
        F.col("o").alias("node")).distinct()


def class_catalogue(g: DataFrame, namespace: str, scope_note: str = V.SKOS + "scopeNote") -> DataFrame:
    """One row per class with 34 text columns, sorted by class IRI."""
    classes = select_classes(g, namespace)
    desc = describe_expressions(g, expression_nodes(g))
    facts = g.join(classes.withColumnRenamed("class_iri", "s"), "s", "left_semi")
    facts = facts.join(desc.select(F.col("node").alias("o"), F.col("text").alias("anon")), "o", "left")
    named = F.when(F.col("o_kind") != "bnode", term_text())
    anon = F.when(F.col("o_kind") == "bnode", F.col("anon"))
    aggs = (
        pivot_columns("label", V.RDFS_LABEL)
        + pivot_columns("comment", V.RDFS_COMMENT)
        + pivot_columns("scopeNote", scope_note)
        + [join_distinct(F.when(F.col("p") == V.RDFS_SEEALSO, term_text())).alias("seeAlso"),
           join_distinct(F.when(F.col("p") == V.RDFS_ISDEFINEDBY, term_text())).alias("isDefinedBy")]
    )
    for name, pred in (("subClassOf", V.RDFS_SUBCLASSOF), ("disjointWith", V.OWL + "disjointWith"),
                       ("equivalentClass", V.OWL + "equivalentClass")):
        aggs.append(join_distinct(F.when(F.col("p") == pred, named)).alias(f"{name}_named"))
        aggs.append(join_distinct(F.when(F.col("p") == pred, anon)).alias(f"{name}_anonymous"))
    aggs += pivot_columns("altLabel", V.SKOS + "altLabel") + pivot_columns("definition", V.SKOS + "definition")
    per_class = facts.groupBy(F.col("s").alias("class_iri")).agg(*aggs)
    cols = [a for a in per_class.columns if a != "class_iri"]
    out = classes.join(per_class, "class_iri", "left").select(
        "class_iri", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols])
    return out.orderBy("class_iri")
