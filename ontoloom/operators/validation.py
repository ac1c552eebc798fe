"""Shape constraints over triples tables (SHACL Core subset).

Constraints are data: `constraint_rows` flattens the shape triples into one
row per (node shape, property shape, parameter). Validation joins those rows
to focus nodes and their values once, then evaluates every component of the
same kind in one pass (counts share one aggregate), so the number of Spark
jobs does not grow with the number of constraints.

Violation rows: (focus, shape, path, component, value, severity, message).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import vocab as V
from ..functions.terms import TRIPLE_COLUMNS, anchored
from .closure import list_items, transitive_closure
from .graphs import as_graph
from .inference import instance_types, stated_types
from ..session import cut_lineage
from .sizing import broadcast_if_small

SH_PROPERTY = V.SH + "property"
SH_PATH = V.SH + "path"
SH_MESSAGE = V.SH + "message"
SH_NAME = V.SH + "name"
SH_TARGETCLASS = V.SH + "targetClass"
SH_VIOLATION = V.SH + "Violation"

# Parameter local name to the SHACL component it belongs to.
COMPONENTS = {
    "minCount": "MinCountConstraintComponent",
    "maxCount": "MaxCountConstraintComponent",
    "datatype": "DatatypeConstraintComponent",
    "pattern": "PatternConstraintComponent",
    "in": "InConstraintComponent",
    "minExclusive": "MinExclusiveConstraintComponent",
    "uniqueLang": "UniqueLangConstraintComponent",
    "qualifiedMinCount": "QualifiedMinCountConstraintComponent",
    "qualifiedValueShape": "QualifiedMinCountConstraintComponent",
    "node": "NodeConstraintComponent",
    "class": "ClassConstraintComponent",
    "languageIn": "LanguageInConstraintComponent",
    "minLength": "MinLengthConstraintComponent",
}

# Shape terms that are no constraints: structure, targets and texts for readers.
DESCRIPTIVE = ["property", "path", "targetClass", "message", "name", "description", "order", "group"]

VIOLATION_COLUMNS = ["focus", "shape", "path", "component", "value", "severity", "message"]

# Lexical forms of the datatypes a datatype constraint can check.
LEXICAL_FORMS = {
    V.XSD_INTEGER: r"^[+-]?[0-9]+\z",
    V.XSD_DECIMAL: r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z",
    V.XSD + "double": r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?INF|NaN)\z",
    V.XSD + "float": r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?INF|NaN)\z",
    V.XSD_BOOLEAN: r"^(true|false|1|0)\z",
    V.XSD_DATE: r"^-?[0-9]{4,}-[0-9]{2}-[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?\z",
}


def component_iri(local: Column) -> Column:
    m = F.create_map(*[x for kv in COMPONENTS.items() for x in (F.lit(kv[0]), F.lit(V.SH + kv[1]))])
    return F.try_element_at(m, local)


def well_formed(dt: Column, text: Column) -> Column:
    """True when the text is a valid lexical form of the datatype (unknown datatypes pass)."""
    expr = None
    for d, rx in LEXICAL_FORMS.items():
        cond = dt == d
        val = text.rlike(rx)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    for d in V.INTEGER_DATATYPES:
        if d not in LEXICAL_FORMS:
            expr = expr.when(dt == d, text.rlike(LEXICAL_FORMS[V.XSD_INTEGER]))
    return expr.otherwise(F.lit(True))


def numeric_value(o: Column, kind: Column, dt: Column) -> Column:
    """The number of a well-formed numeric literal, else null (not comparable)."""
    ok = (kind == "literal") & dt.isin(V.NUMERIC_DATATYPES) & well_formed(dt, o)
    return F.when(ok, o.try_cast("double"))


def numeric_above(o: Column, kind: Column, dt: Column, bound: Column) -> Column:
    """True only for numeric literals strictly greater than the bound; null and NaN count as false."""
    number = numeric_value(o, kind, dt)
    return F.coalesce((number > bound.try_cast("double")) & ~F.isnan(number), F.lit(False))


# ---------------------------------------------------------------------------
# Focus nodes and values


def instances_of(types: DataFrame, classes: list[str]) -> DataFrame:
    """Distinct x typed with any of the classes or their subclasses."""
    return types.where(F.col("cls").isin(classes)).select(F.col("x").alias("focus")).distinct()


def property_values(g: DataFrame, focus: DataFrame, path: str) -> DataFrame:
    """Values of one predicate per focus node; a focus node without values keeps one null row."""
    vals = g.where(F.col("p") == path).select(
        F.col("s").alias("focus"), F.col("o").alias("value"), F.col("o_kind").alias("value_kind"),
        F.col("o_dt").alias("value_dt"), F.col("o_lang").alias("value_lang"),
    )
    return focus.join(vals, "focus", "left")


# ---------------------------------------------------------------------------
# Constraint table


def shape_lists(shapes: DataFrame) -> DataFrame:
    """List items (head, pos, item, item_o, item_kind, ...) of sh:in and sh:languageIn lists."""
    heads = shapes.where(F.col("p").isin(V.SH + "in", V.SH + "languageIn") & (F.col("o_kind") != "literal")).select(
        F.col("o").alias("head")
    ).distinct()
    return list_items(shapes, heads, terms=True)


def constraint_rows(shapes: DataFrame, lists: DataFrame | None = None) -> DataFrame:
    """One row per (node shape, property shape, parameter) with display text and raw term.

    Columns: shape, targets, ps, path, component (parameter local name),
    parameter (text; lists joined by ', '; a qualified value shape as
    `name=list`), param_o, param_kind, message.
    """
    lists = shape_lists(shapes) if lists is None else lists
    list_text = lists.groupBy("head").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "item"))), lambda x: x["item"]), ", ").alias("ltext")
    )
    node_shapes = shapes.where(F.col("p") == SH_PROPERTY).select(F.col("s").alias("shape"), F.col("o").alias("ps"))
    targets = shapes.where(F.col("p") == SH_TARGETCLASS).groupBy(F.col("s").alias("shape")).agg(
        F.array_join(F.array_sort(F.collect_set("o")), ", ").alias("targets")
    )
    paths = shapes.where(F.col("p") == SH_PATH).select(F.col("s").alias("ps"), F.col("o").alias("path"))
    messages = shapes.where(F.col("p") == SH_MESSAGE).groupBy(F.col("s").alias("ps")).agg(F.min("o").alias("message"))
    params = shapes.where(
        F.col("p").startswith(V.SH) & ~F.col("p").isin(SH_PATH, SH_MESSAGE, SH_NAME)
    ).select(
        F.col("s").alias("ps"),
        F.substr("p", F.lit(len(V.SH) + 1)).alias("component"),
        F.col("o").alias("param_o"), F.col("o_kind").alias("param_kind"),
    )
    # A nested shape (qualifiedValueShape) is described by its own parameters.
    sub = shapes.where(F.col("p").startswith(V.SH)).select(
        F.col("s").alias("sub"), F.substr("p", F.lit(len(V.SH) + 1)).alias("sub_name"), F.col("o").alias("sub_o")
    ).join(list_text.withColumnRenamed("head", "sub_o"), "sub_o", "left").groupBy("sub").agg(
        F.array_join(F.array_sort(F.collect_list(F.concat("sub_name", F.lit("="), F.coalesce("ltext", "sub_o")))), "; ").alias("subtext")
    )
    rows = (
        params.join(node_shapes, "ps")
        .join(paths, "ps", "left")
        .join(messages, "ps", "left")
        .join(targets, "shape", "left")
        .join(list_text, F.col("param_o") == F.col("head"), "left")
        .join(sub, F.col("param_o") == F.col("sub"), "left")
    )
    return rows.select(
        "shape", F.coalesce("targets", F.lit("")).alias("targets"), "ps", "path", "component",
        F.when(F.col("ltext").isNotNull(), F.col("ltext"))
        .when(F.col("component") == "qualifiedValueShape", F.col("subtext"))
        .otherwise(F.col("param_o")).alias("parameter"),
        "param_o", "param_kind", F.coalesce("message", F.lit("")).alias("message"),
    )


# ---------------------------------------------------------------------------
# Validation


def _violations(df: DataFrame, value: Column | None) -> DataFrame:
    return df.select(
        "focus", "shape", "path", component_iri(F.col("component")).alias("component"),
        (value if value is not None else F.lit(None).cast("string")).alias("value"),
        F.lit(SH_VIOLATION).alias("severity"),
        F.when(F.col("message") != "", F.col("message")).alias("message"),
    )


def node_references(shapes: DataFrame) -> DataFrame:
    """(shape, referenced shape) for sh:node parameters of property shapes."""
    props = shapes.where(F.col("p") == SH_PROPERTY).select(F.col("s").alias("shape"), F.col("o").alias("ps"))
    refs = shapes.where(F.col("p") == V.SH + "node").select(F.col("s").alias("ps"), F.col("o").alias("ref"))
    return props.join(refs, "ps").select("shape", "ref").distinct()


def check_acyclic(shapes: DataFrame) -> None:
    """Raise when a shape reaches itself through sh:node references.

    References to shapes that are not defined end every path, so only
    references between defined shapes are followed.
    """
    defined = shapes.select(F.col("s").alias("ref")).distinct()
    refs = node_references(shapes).join(defined, "ref", "left_semi")
    if refs.isEmpty():
        return
    clo = transitive_closure(refs.select(F.col("shape").alias("start"), F.col("ref").alias("end")))
    if not clo.where(F.col("start") == F.col("end")).isEmpty():
        raise ValueError("shapes reference each other in a cycle through sh:node")


def check_supported(shapes: DataFrame) -> None:
    """Raise when the shapes hold a parameter that `validate` would leave unchecked.

    A qualified value shape may only restrict languages.
    """
    used = shapes.where(F.col("p").startswith(V.SH))
    known = [V.SH + c for c in (*COMPONENTS, *DESCRIPTIVE)]
    qualified = used.where(F.col("p") == V.SH + "qualifiedValueShape").select(F.col("o").alias("s"))
    unknown = used.where(~F.col("p").isin(known)).select("p").unionByName(
        used.where(F.col("p") != V.SH + "languageIn").join(qualified, "s", "left_semi").select("p"))
    names = sorted(r.p for r in unknown.distinct().collect())  # one row per kind of parameter
    if names:
        raise ValueError("shape parameters that cannot be checked: " + ", ".join(names))


def validate(g: DataFrame, shapes: DataFrame, types: DataFrame | None = None,
             focus: DataFrame | None = None, depth: int = 0) -> DataFrame:
    """All violations of the data graph against the shapes graph.

    `focus` (shape, focus) overrides the targets; nested sh:node checks use
    it to validate value nodes against the referenced shape, one pass per
    level of nesting.
    """
    if depth == 0:
        check_supported(shapes)
        check_acyclic(shapes)
    # Types and values feed several components: materialise each once.
    types = cut_lineage(instance_types(g)) if types is None else types
    lists = broadcast_if_small(cut_lineage(shape_lists(shapes)))
    ct = broadcast_if_small(cut_lineage(constraint_rows(shapes, lists)))
    if focus is None:
        tgt = broadcast_if_small(shapes.where(F.col("p") == SH_TARGETCLASS).select(
            F.col("s").alias("shape"), F.col("o").alias("cls")))
        focus = types.join(tgt, "cls").select("shape", F.col("x").alias("focus")).distinct()
    pshapes = ct.select("shape", "ps", "path", "message").distinct()
    paths = broadcast_if_small(ct.select(F.col("path").alias("p")).distinct())
    gv = g.join(paths, "p", "left_semi").select(
        F.col("s").alias("focus"), F.col("p").alias("path"), F.col("o").alias("value"),
        F.col("o_kind").alias("kind"), F.col("o_dt").alias("dt"), F.col("o_lang").alias("lang"),
    )
    fp = focus.join(pshapes, "shape")
    vals = cut_lineage(fp.join(gv, ["focus", "path"], "left"))

    per_value = vals.where(F.col("value").isNotNull()).join(
        ct.where(F.col("component").isin("datatype", "pattern", "minExclusive", "class", "minLength", "node", "in", "languageIn"))
        .select("shape", "ps", "component", "param_o"), ["shape", "ps"])
    out = []

    # Count-based components share one aggregate per (focus, property shape).
    limits = ct.where(F.col("component").isin("minCount", "maxCount")).select("shape", "ps", "component", "param_o")
    counts = vals.join(limits, ["shape", "ps"], "left_semi").groupBy("shape", "ps", "path", "message", "focus").agg(
        F.count_distinct(F.when(F.col("value").isNotNull(), F.struct("value", "kind", "dt", "lang"))).alias("n"))
    cnt = counts.join(limits, ["shape", "ps"])
    lim = F.col("param_o").try_cast("long")
    out.append(_violations(cnt.where(
        ((F.col("component") == "minCount") & (F.col("n") < lim)) | ((F.col("component") == "maxCount") & (F.col("n") > lim))
    ), None))

    # Per-value components.
    bad = (
        F.when(F.col("component") == "datatype",
               ~((F.col("kind") == "literal") & (F.col("dt") == F.col("param_o"))
                 & ((F.col("lang") == "") | (F.col("dt") == V.RDF_LANGSTRING))
                 & well_formed(F.col("dt"), F.col("value"))))
        .when(F.col("component") == "minExclusive", ~numeric_above(F.col("value"), F.col("kind"), F.col("dt"), F.col("param_o")))
        .when(F.col("component") == "minLength",
              (F.col("kind") == "bnode") | (F.length("value") < F.col("param_o").try_cast("int")))
        .otherwise(F.lit(False))
    )
    simple = per_value.where(F.col("component").isin("datatype", "minExclusive", "minLength"))
    out.append(_violations(simple.where(bad), F.col("value")))

    # Patterns: each distinct pattern is a constant regex, compiled once.
    for (pat,) in ct.where(F.col("component") == "pattern").select("param_o").distinct().collect():
        pv = per_value.where((F.col("component") == "pattern") & (F.col("param_o") == pat))
        out.append(_violations(pv.where((F.col("kind") == "bnode") | ~F.col("value").rlike(anchored(pat))), F.col("value")))

    # sh:in: term equality against the list items.
    items = lists.select(F.col("head").alias("param_o"), F.col("item_o").alias("value"), F.col("item_kind").alias("kind"),
                         F.col("item_dt").alias("dt"), F.col("item_lang").alias("lang"))
    inv = per_value.where(F.col("component") == "in")
    out.append(_violations(inv.join(items, ["param_o", "value", "kind", "dt", "lang"], "left_anti"), F.col("value")))

    # sh:languageIn on the values themselves.
    ranges = lists.select(F.col("head").alias("param_o"), F.col("item").alias("range"))
    li = per_value.where(F.col("component") == "languageIn")
    matched = li.join(ranges, "param_o").where(
        (F.col("kind") == "literal") & (F.col("lang") != "")
        & ((F.lower("lang") == F.lower("range")) | F.lower("lang").startswith(F.concat(F.lower("range"), F.lit("-"))))
    ).select("shape", "ps", "focus", "value", "kind", "dt", "lang").distinct()
    out.append(_violations(li.join(matched, ["shape", "ps", "focus", "value", "kind", "dt", "lang"], "left_anti"), F.col("value")))

    # sh:class: the value must be an instance of the class (literals fail).
    cv = per_value.where(F.col("component") == "class")
    is_inst = types.select(F.col("x").alias("value"), F.col("cls").alias("param_o"), F.lit(True).alias("resource"))
    out.append(_violations(cv.withColumn("resource", F.col("kind") != "literal").join(
        is_inst, ["value", "param_o", "resource"], "left_anti"), F.col("value")))

    # uniqueLang: one violation per tag used by two or more values.
    ul = vals.where((F.col("kind") == "literal") & (F.col("lang") != "")).join(
        ct.where((F.col("component") == "uniqueLang") & (F.col("param_o") == "true")).select("shape", "ps", "component"),
        ["shape", "ps"])
    dup = ul.groupBy("shape", "ps", "path", "message", "component", "focus", F.lower("lang").alias("tag")).agg(
        F.count_distinct(F.struct("value", "kind", "dt", "lang")).alias("n")).where(F.col("n") >= 2)
    out.append(_violations(dup, None))

    # Qualified counts over a nested languageIn shape.
    qshape = ct.where(F.col("component") == "qualifiedValueShape").select("shape", "ps", F.col("param_o").alias("sub"))
    qmin = ct.where(F.col("component") == "qualifiedMinCount").select("shape", "ps", "component", F.col("param_o").alias("qmin"))
    sub_ranges = shapes.where(F.col("p") == V.SH + "languageIn").select(F.col("s").alias("sub"), F.col("o").alias("param_o")) \
        .join(ranges, "param_o").select("sub", "range")
    qv = vals.join(qshape, ["shape", "ps"]).join(qmin, ["shape", "ps"])
    conf = qv.join(sub_ranges, "sub").where(
        (F.col("kind") == "literal") & (F.col("lang") != "")
        & ((F.lower("lang") == F.lower("range")) | F.lower("lang").startswith(F.concat(F.lower("range"), F.lit("-"))))
    ).groupBy("shape", "ps", "focus").agg(F.count_distinct(F.struct("value", "kind", "dt", "lang")).alias("nc"))
    qcount = qv.select("shape", "ps", "path", "message", "component", "focus", "qmin").distinct().join(
        conf, ["shape", "ps", "focus"], "left")
    out.append(_violations(qcount.where(F.coalesce("nc", F.lit(0)) < F.col("qmin").try_cast("long")), None))

    # sh:node: values must conform to the referenced shape; an undefined shape conforms.
    nv = per_value.where(F.col("component") == "node")
    defined = shapes.select(F.col("s").alias("param_o")).distinct()
    nv_def = nv.join(defined, "param_o", "left_semi")
    if not nv_def.isEmpty():
        sub_focus = nv_def.select(F.col("param_o").alias("shape"), F.col("value").alias("focus")).distinct()
        nested = validate(g, shapes, types, sub_focus, depth + 1).select(
            F.col("shape").alias("param_o"), F.col("focus").alias("value")).distinct()
        out.append(_violations(nv_def.join(nested, ["param_o", "value"], "left_semi"), F.col("value")))

    return reduce(lambda a, b: a.unionByName(b), out).select(*VIOLATION_COLUMNS)


def _read_by_checks(g: DataFrame, shapes: DataFrame) -> DataFrame:
    """The triples that can decide a check: values on checked paths, and types that are targets or asked of values."""
    paths = broadcast_if_small(shapes.where(F.col("p") == SH_PATH).select(F.col("o").alias("p")).distinct())
    classes = broadcast_if_small(shapes.where(F.col("p").isin(SH_TARGETCLASS, V.SH + "class")).select("o").distinct())
    typed = g.where(F.col("p") == V.RDF_TYPE).join(classes, "o", "left_semi")
    return as_graph(g.join(paths, "p", "left_semi")).unionByName(as_graph(typed))


def changed_subjects(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct subjects (focus) whose triples differ between two graphs without repeated triples.

    Triples are combined into 128 bits of hash a subject, in which those of both
    graphs cancel out, so that one short row a subject is shuffled.
    """
    sides = as_graph(before).unionByName(as_graph(after))
    sums = [F.bit_xor(F.xxhash64(F.lit(seed), *TRIPLE_COLUMNS)).alias(f"h{seed}") for seed in (1, 2)]
    return sides.groupBy(F.col("s").alias("focus")).agg(*sums).where("h1 != 0 OR h2 != 0").select("focus")


def affected_nodes(before: DataFrame, after: DataFrame, shapes: DataFrame) -> DataFrame:
    """Distinct nodes (focus) whose checks can end differently in two graphs.

    These are the subjects of changed triples that checks read, and the nodes
    that have one of them as a value whose class or shape is checked: one step for
    the class of a value, and one more for each level of nested shapes.
    """
    looks_at_value = shapes.where(F.col("p").isin(V.SH + "class", V.SH + "node")).select("s")
    paths = broadcast_if_small(
        shapes.where(F.col("p") == SH_PATH).join(looks_at_value, "s", "left_semi").select(F.col("o").alias("p")).distinct())
    # A link that only the old graph has is a changed triple of its subject.
    links = (
        after.where(F.col("o_kind") != "literal").join(paths, "p", "left_semi")
        .select(F.col("s").alias("focus"), F.col("o").alias("value"))
    )
    reached = new = cut_lineage(changed_subjects(_read_by_checks(before, shapes), _read_by_checks(after, shapes)))
    # Shapes without cycles nest at most as deep as they have references.
    for _ in range(node_references(shapes).count() + 1):
        above = links.join(new.withColumnRenamed("focus", "value"), "value", "left_semi").select("focus").distinct()
        new = cut_lineage(above.join(reached, "focus", "left_anti"))
        if new.isEmpty():
            break
        reached = reached.unionByName(new)
    return reached


def violation_changes(violations: DataFrame, before: DataFrame, after: DataFrame, shapes: DataFrame) -> DataFrame:
    """(focus, shape, path, component, n_before, n_after) where the numbers of violations differ.

    `violations` are those of `before`. Only nodes affected by a changed triple
    are validated in `after`; the others keep theirs. Both graphs hold all
    inferred types and no triple twice. Blank nodes keep no name between graphs and count together
    under focus ''.
    """
    affected = affected_nodes(before, after, shapes)
    types = cut_lineage(stated_types(after))
    focus = cut_lineage(focus_nodes(shapes, types).join(affected, "focus", "left_semi"))
    fresh = validate(after, shapes, types, focus)

    def numbered(found: DataFrame, n_before: int, n_after: int) -> DataFrame:
        return found.select(
            F.when(F.col("focus").startswith("_:"), F.lit("")).otherwise(F.col("focus")).alias("focus"),
            "shape", "path", "component", F.lit(n_before).alias("b"), F.lit(n_after).alias("a"))

    lasting = violations.join(affected, "focus", "left_anti")
    return (
        numbered(violations, 1, 0).unionByName(numbered(lasting, 0, 1)).unionByName(numbered(fresh, 0, 1))
        .groupBy("focus", "shape", "path", "component")
        .agg(F.sum("b").alias("n_before"), F.sum("a").alias("n_after")).where("n_before != n_after")
    )


def focus_nodes(shapes: DataFrame, types: DataFrame) -> DataFrame:
    """(shape, focus) for every targeted shape."""
    tgt = broadcast_if_small(shapes.where(F.col("p") == SH_TARGETCLASS).select(F.col("s").alias("shape"), F.col("o").alias("cls")))
    return types.join(tgt, "cls").select("shape", F.col("x").alias("focus")).distinct()


def quality_summary(constraints: DataFrame, focus: DataFrame, violations: DataFrame) -> DataFrame:
    """Per (shape, component): focus nodes checked and focus nodes failing."""
    comps = constraints.select("shape", component_iri(F.col("component")).alias("component")).distinct()
    checked = focus.groupBy("shape").agg(F.count(F.lit(1)).alias("n_checked"))
    failing = violations.groupBy("shape", "component").agg(F.count_distinct("focus").alias("n_failing"))
    return comps.join(checked, "shape", "left").join(failing, ["shape", "component"], "left").select(
        "shape", "component",
        F.coalesce("n_checked", F.lit(0)).cast("long").alias("n_checked"),
        F.coalesce("n_failing", F.lit(0)).cast("long").alias("n_failing"),
    )


__all__ = [
    "COMPONENTS", "constraint_rows", "validate", "focus_nodes", "quality_summary", "instances_of",
    "property_values", "numeric_above", "well_formed",
]
