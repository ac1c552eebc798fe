"""Comparing releases: blank nodes without lasting names, counted class memberships, changed violations."""

import random

import pytest
from conftest import rows, triples_df
from pyspark.sql import functions as F

from ontoloom.functions import vocab as V
from ontoloom.operators import inference, memberships
from ontoloom.operators import validation as VAL
from ontoloom.session import cut_lineage
from ontoloom.sources import rdf_text


def iri(s, p, o):
    return (s, p, o, "bnode" if o.startswith("_:") else "iri", "", "")


def text(s, p, o):
    return (s, p, o, "literal", V.XSD_STRING, "")


def product(x, labels, amounts):
    """A product with one ingredient per amount, each nested two deep."""
    out = []
    for label, amount in zip(labels, amounts):
        out += [iri(x, "part", f"_:{label}"), iri(f"_:{label}", "amount", f"_:{label}q"), text(f"_:{label}q", "value", amount)]
    return out


def other_label(c):
    return F.when(F.col(c).startswith("_:"), rdf_text.bnode_label(c)).otherwise(F.col(c))


def test_counted_memberships_follow_any_changes(spark):
    """Random types and hierarchies, cycles included: stored memberships with changes equal a fresh inference."""
    rng = random.Random(5)
    classes = "ABCDEF"

    def made():
        types = {(f"x{rng.randrange(8)}", rng.choice(classes)) for _ in range(12)}
        edges = {(rng.choice(classes), rng.choice(classes)) for _ in range(6)}
        g = triples_df(spark, [iri(x, V.RDF_TYPE, c) for x, c in types] + [iri(a, V.RDFS_SUBCLASSOF, b) for a, b in edges])
        return g, inference.stated_types(g), inference.subclass_closure(g)

    _, types, closure = made()
    stored = cut_lineage(memberships.counted_memberships(types, closure))
    for _ in range(3):
        g, new_types, new_closure = made()
        old = set(rows(stored.select("x", "class")))
        changes = cut_lineage(memberships.changed_reasons(types, new_types, closure, new_closure))
        listed = rows(memberships.gained_and_lost(stored, changes))
        stored = cut_lineage(memberships.updated_memberships(stored, changes))
        fresh = set(rows(inference.instance_types(g)))
        assert set(rows(stored.select("x", "class"))) == fresh
        assert listed == sorted([(*m, "gained") for m in fresh - old] + [(*m, "lost") for m in old - fresh])
        types, closure = new_types, new_closure


def test_triples_that_no_check_reads_affect_no_node(spark):
    shapes = triples_df(spark, [
        iri("shape", VAL.SH_TARGETCLASS, "C"), iri("shape", VAL.SH_PROPERTY, "_:ps"), iri("_:ps", VAL.SH_PATH, "part"),
        iri("_:ps", V.SH + "class", "D"),
    ])
    same = [iri("a", V.RDF_TYPE, "C"), iri("a", "part", "d"), iri("b", V.RDF_TYPE, "C"), iri("b", "part", "e"), iri("d", V.RDF_TYPE, "D")]
    before = triples_df(spark, [*same, text("a", "note", "old"), iri("c", V.RDF_TYPE, "other")])
    after = triples_df(spark, [*same, text("a", "note", "new"), iri("e", V.RDF_TYPE, "D")])
    assert rows(VAL.affected_nodes(before, after, shapes)) == [("b",), ("e",)]
