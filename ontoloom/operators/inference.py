"""Forward-chaining rules over triples tables: inverse properties, class
hierarchies, sub-properties and the schema.org to RDFS annotation rewrite.

Each `*_rule` returns a change for `graphs.apply_rules`; each
`infer_*` returns only the inferred triples that are not yet in the graph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import vocab as V
from ..functions.terms import TRIPLE_COLUMNS, kind_of
from ..session import cut_lineage
from .closure import transitive_closure
from .graphs import Inferred
from .sizing import broadcast_if_small


def _new_only(g: DataFrame, inferred: DataFrame, predicates: DataFrame) -> DataFrame:
    """Distinct inferred triples that the graph lacks.

    `predicates` (p) are those that inferred triples can have. Only triples with
    one of them are compared, so most of the graph isn't shuffled.
    """
    known = g.select(*TRIPLE_COLUMNS).join(broadcast_if_small(predicates.distinct()), "p", "left_semi")
    return inferred.distinct().join(known, TRIPLE_COLUMNS, "left_anti")


def subclass_edges(g: DataFrame) -> DataFrame:
    """(start, end) for each rdfs:subClassOf triple whose object is not a literal."""
    return (
        g.where((F.col("p") == V.RDFS_SUBCLASSOF) & (F.col("o_kind") != "literal"))
        .select(F.col("s").alias("start"), F.col("o").alias("end"))
    )


def subclass_closure(g: DataFrame) -> DataFrame:
    """All (start, end) class pairs joined by one or more subclass edges."""
    return transitive_closure(subclass_edges(g))


def ancestors_by_class(closure: DataFrame) -> DataFrame:
    """Closure pairs renamed for a join on the instance's class; size-checked broadcast."""
    return broadcast_if_small(closure.select(F.col("start").alias("cls"), F.col("end").alias("anc")))


def instance_types(g: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Distinct (x, cls) with x typed cls directly or through subclass edges.

    The instance side is never shuffled by class: the closure (a function of
    the ontology only) is broadcast when it is small, and the result is made
    distinct on (x, cls), which spreads hot classes across partitions.
    """
    closure = subclass_closure(g) if closure is None else closure
    typed = g.where((F.col("p") == V.RDF_TYPE) & (F.col("o_kind") != "literal")).select(
        F.col("s").alias("x"), F.col("o").alias("cls")
    )
    up = typed.join(ancestors_by_class(closure), "cls").select("x", F.col("anc").alias("cls"))
    return typed.unionByName(up).distinct()


def stated_types(g: DataFrame) -> DataFrame:
    """Distinct (x, cls) of the rdf:type triples as stated.

    For a graph that the subclass rule has already been applied to, these are
    all of its instance types, so no closure has to be computed again.
    """
    return g.where((F.col("p") == V.RDF_TYPE) & (F.col("o_kind") != "literal")).select(
        F.col("s").alias("x"), F.col("o").alias("cls")
    ).distinct()


def infer_types(g: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """rdf:type triples for every ancestor class that are not yet in the graph."""
    closure = subclass_closure(g) if closure is None else closure
    typed = g.where((F.col("p") == V.RDF_TYPE) & (F.col("o_kind") != "literal")).select(
        F.col("s").alias("x"), F.col("o").alias("cls")
    )
    inferred = typed.join(ancestors_by_class(closure), "cls").select(
        F.col("x").alias("s"),
        F.lit(V.RDF_TYPE).alias("p"),
        F.col("anc").alias("o"),
        kind_of("anc").alias("o_kind"),
        F.lit("").alias("o_dt"),
        F.lit("").alias("o_lang"),
    )
    # Inferred and stated non-literal types share p, o_dt and o_lang, so the
    # anti-join needs only (s, o, o_kind) as its key.
    existing = g.where((F.col("p") == V.RDF_TYPE) & (F.col("o_kind") != "literal")).select("s", "o", "o_kind")
    return inferred.distinct().join(existing, ["s", "o", "o_kind"], "left_anti").select(*TRIPLE_COLUMNS)


def type_rule(g: DataFrame) -> Inferred:
    return Inferred(infer_types(g))


def inverse_axioms(g: DataFrame) -> DataFrame:
    """(prop, inv) for each `prop owl:inverseOf inv`, in the stated direction only."""
    return (
        g.where((F.col("p") == V.OWL_INVERSEOF) & (F.col("o_kind") != "literal"))
        .select(F.col("s").alias("prop"), F.col("o").alias("inv"))
        .distinct()
    )


def facts_with_inverse(g: DataFrame) -> DataFrame:
    """Solutions of (?prop owl:inverseOf ?inv) (?s ?prop ?o): a join on the predicate.

    The axiom side is bounded by the number of properties and is broadcast
    after a size check, so the fact side is filtered map-side, not shuffled.
    """
    ax = broadcast_if_small(inverse_axioms(g))
    return g.join(ax, g["p"] == ax["prop"]).select("s", "prop", "o", "o_kind", "o_dt", "o_lang", "inv")


def infer_inverse(g: DataFrame) -> DataFrame:
    """For `P owl:inverseOf Q` and `s P o` (o not a literal), infer `o Q s` if missing."""
    sol = facts_with_inverse(g).where(F.col("o_kind") != "literal")
    inferred = sol.select(
        F.col("o").alias("s"),
        F.col("inv").alias("p"),
        F.col("s").alias("o"),
        kind_of("s").alias("o_kind"),
        F.lit("").alias("o_dt"),
        F.lit("").alias("o_lang"),
    )
    return _new_only(g, inferred, inverse_axioms(g).select(F.col("inv").alias("p")))


def inverse_rule(g: DataFrame) -> Inferred:
    return Inferred(infer_inverse(g))


def subproperty_closure(g: DataFrame) -> DataFrame:
    edges = g.where((F.col("p") == V.RDFS_SUBPROPERTYOF) & (F.col("o_kind") != "literal")).select(
        F.col("s").alias("start"), F.col("o").alias("end")
    )
    return transitive_closure(edges)


def infer_subproperties(g: DataFrame) -> DataFrame:
    """Copy each fact up to every super-property, object term unchanged."""
    sup = broadcast_if_small(subproperty_closure(g).select(F.col("start").alias("p"), F.col("end").alias("q")))
    inferred = g.join(sup, "p").select("s", F.col("q").alias("p"), "o", "o_kind", "o_dt", "o_lang")
    return _new_only(g, inferred, sup.select(F.col("q").alias("p")))


def subproperty_rule(g: DataFrame) -> Inferred:
    return Inferred(infer_subproperties(g))


def annotation_update(g: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(deleted, inserted) of the schema.org name/description to RDFS rewrite.

    Names always move. A description moves only when its subject has a name,
    or, when the graph has no names at all, every description moves (the
    optional description pattern then extends the one empty solution).
    """
    names = g.where(F.col("p") == V.SCHEMA_NAME)
    descs = g.where(F.col("p") == V.SCHEMA_DESCRIPTION)
    named = names.select("s").distinct()
    if names.isEmpty():
        moved = descs
    else:
        moved = descs.join(named, "s", "left_semi")
    deleted = names.unionByName(moved)
    inserted = deleted.withColumn(
        "p", F.when(F.col("p") == V.SCHEMA_NAME, F.lit(V.RDFS_LABEL)).otherwise(F.lit(V.RDFS_COMMENT))
    )
    return deleted.select(*TRIPLE_COLUMNS), inserted.select(*TRIPLE_COLUMNS)


def annotation_rule(g: DataFrame):
    return annotation_update(g)


def infer_all(g: DataFrame) -> DataFrame:
    """The graph with all subclass, sub-property and inverse facts, until nothing new follows.

    Inferred facts are input for every rule, also those that state new
    subclasses or properties. Property statements about blank nodes or
    literals infer nothing, since a predicate must be an IRI. After the first
    round, rules read only the facts found last, unless these state new
    subclasses or properties, from which more may follow for older facts.
    """
    known = fresh = cut_lineage(g.select(*TRIPLE_COLUMNS).distinct())
    schema = [V.RDFS_SUBCLASSOF, V.RDFS_SUBPROPERTYOF, V.OWL_INVERSEOF]
    stated = True
    while True:
        if stated:
            fresh = known
            usable = cut_lineage(known.where(F.col("p").isin(schema) & ((F.col("p") == V.RDFS_SUBCLASSOF) | (F.col("o_kind") == "iri"))))
            sup = broadcast_if_small(cut_lineage(subproperty_closure(usable)).select(F.col("start").alias("p"), F.col("end").alias("q")))
            inverse = broadcast_if_small(inverse_axioms(usable).withColumnRenamed("prop", "p"))
            above = ancestors_by_class(cut_lineage(subclass_closure(usable)))
            predicates = cut_lineage(
                sup.select(F.col("q").alias("p")).unionByName(inverse.select(F.col("inv").alias("p")))
                .unionByName(above.select(F.lit(V.RDF_TYPE).alias("p"))).distinct())
        copied = fresh.join(sup, "p").select("s", F.col("q").alias("p"), "o", "o_kind", "o_dt", "o_lang")
        resources = fresh.where(F.col("o_kind") != "literal")
        turned = resources.join(inverse, "p").select(
            F.col("o").alias("s"), F.col("inv").alias("p"), *_resource(F.col("s")))
        typed = resources.where(F.col("p") == V.RDF_TYPE).withColumnRenamed("o", "cls").join(above, "cls").select(
            "s", "p", *_resource(F.col("anc")))
        fresh = cut_lineage(_new_only(known, copied.unionByName(turned).unionByName(typed), predicates))
        if fresh.isEmpty():
            return known
        known = known.unionByName(fresh)
        stated = not fresh.where(F.col("p").isin(schema)).isEmpty()


def _resource(node: Column) -> list[Column]:
    """Object columns of a triple that links to an IRI or blank node."""
    return [node.alias("o"), kind_of(node).alias("o_kind"), F.lit("").alias("o_dt"), F.lit("").alias("o_lang")]


RULES = {
    "inverse": inverse_rule,
    "schema_to_rdfs": annotation_rule,
    "subclass": type_rule,
    "subproperty": subproperty_rule,
}
