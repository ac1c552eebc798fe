"""Column expressions over RDF terms held in flat (o, o_kind, o_dt, o_lang) columns.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import vocab as V

TRIPLE_COLUMNS = ["s", "p", "o", "o_kind", "o_dt", "o_lang"]

# Unicode white space as str.isspace() sees it (Java's \s covers ASCII only).
WS = (
    r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same white-space set for DuckDB's regular expressions in reference SQL.
WS_SQL = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove Unicode white space from both ends; inner spaces are kept."""
    return F.regexp_replace(col_(c), f"^{WS}+|{WS}+\\z", "")


def mint_iri(namespace: str, c) -> Column:
    """Namespace plus the key stripped of white space; no case folding or encoding."""
    return F.concat(F.lit(namespace), strip_text(c))


def term_text(o="o", kind="o_kind") -> Column:
    """Display text: the IRI, the stripped literal, or the blank-node label."""
    return F.when(col_(kind) == "literal", strip_text(o)).otherwise(col_(o))


def is_resource(kind="o_kind") -> Column:
    return col_(kind) != "literal"


def kind_of(node) -> Column:
    """Kind of a subject-position node: bnode when it carries a `_:` label."""
    return F.when(col_(node).startswith("_:"), F.lit("bnode")).otherwise(F.lit("iri"))


def iri_safe(c) -> Column:
    """True when the text can be an IRI: no white space or forbidden characters."""
    return ~col_(c).rlike(V.IRI_FORBIDDEN_CLASS)


def lang_matches(tag, rng: str) -> Column:
    """Basic language-range match: `en` accepts `en` and `en-…`, any case."""
    t = F.lower(col_(tag))
    r = rng.lower()
    return (t == r) | t.startswith(r + "-")


def anchored(pattern: str) -> str:
    """Make `$` mean the very end of the text, as in XPath/SPARQL regex.

    Java's `$` also matches before a final line break; `\\z` does not.
    """
    out = []
    i = 0
    in_class = False
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(pattern[i:i + 2])
            i += 2
            continue
        if ch == "[":
            in_class = True
        elif ch == "]":
            in_class = False
        elif ch == "$" and not in_class:
            out.append(r"\z")
            i += 1
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def literal(value: Column, dt: str = "", lang: str = "") -> dict:
    return {"o": value, "o_kind": F.lit("literal"), "o_dt": F.lit(dt), "o_lang": F.lit(lang)}


def triple(s: Column, p, o: Column, kind="iri", dt="", lang="") -> Column:
    """A struct of the six triple columns, for use inside `inline(array(...))`."""
    def lit_or_col(v):
        return v if isinstance(v, Column) else F.lit(v)
    return F.struct(
        col_(s).alias("s"),
        lit_or_col(p).alias("p"),
        o.alias("o"),
        lit_or_col(kind).alias("o_kind"),
        lit_or_col(dt).alias("o_dt"),
        lit_or_col(lang).alias("o_lang"),
    )


def compact_iri(c, prefixes: dict | None = None) -> Column:
    """Prefixed name for an IRI, longest namespace first; null when none fits.

    The local part must be empty or only letters, digits, `_` and `-`.
    """
    prefixes = prefixes or V.PREFIXES
    c = col_(c)
    expr = None
    for prefix, ns in sorted(prefixes.items(), key=lambda kv: -len(kv[1])):
        rest = F.substring(c, len(ns) + 1, 1 << 30)
        cond = c.startswith(ns)
        val = F.when(rest.rlike(r"^[A-Za-z0-9_-]*\z"), F.concat(F.lit(prefix + ":"), rest))
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def expand_name(c, prefixes: dict | None = None) -> Column:
    """Full IRI for a prefixed name: the namespace of the part before the first `:`."""
    prefixes = prefixes or V.PREFIXES
    c = col_(c)
    pfx = F.substring_index(c, ":", 1)
    mapping = F.create_map(*[x for kv in prefixes.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    local = F.substring(c, F.length(pfx) + 2, 1 << 30)
    return F.when(F.instr(c, ":") > 0, F.concat(F.try_element_at(mapping, pfx), local))


def null_tokens(c, tokens=None) -> Column:
    """Null when the raw text equals one of the missing-value markers."""
    tokens = V.NULL_TOKENS if tokens is None else tokens
    return F.when(~col_(c).isin(tokens), col_(c))


def join_distinct(c) -> Column:
    """Aggregate: distinct values sorted by code point, joined by the cell separator."""
    return F.coalesce(
        F.array_join(F.array_sort(F.collect_set(c)), V.CELL_SEPARATOR), F.lit("")
    )


# ---------------------------------------------------------------------------
# Terms bound to variables: struct<value, kind, dt, lang>, null when unbound.


def term(o="o", kind="o_kind", dt="o_dt", lang="o_lang") -> Column:
    """A bound term from flat object columns."""
    return F.struct(col_(o).alias("value"), col_(kind).alias("kind"), col_(dt).alias("dt"), col_(lang).alias("lang"))


def term_str(t) -> Column:
    """STR: the lexical form or IRI text without tag; null for blank nodes and unbound terms."""
    t = col_(t)
    return F.when(t["kind"] != "bnode", t["value"])


def term_lang(t) -> Column:
    """LANG: the tag of a literal ('' when untagged); null for non-literals."""
    t = col_(t)
    return F.when(t["kind"] == "literal", t["lang"])


def term_concat(*parts) -> Column:
    """CONCAT of the string forms; null (unbound) when any part is."""
    return F.concat(*[term_str(p) if isinstance(p, str) else p for p in parts])


def term_iri(c) -> Column:
    """IRI(text): an IRI term, kept verbatim (a `+` stays); unbound when the text is not a valid IRI."""
    c = col_(c)
    return F.when(c.isNotNull() & iri_safe(c), F.struct(c.alias("value"), F.lit("iri").alias("kind"),
                                                        F.lit("").alias("dt"), F.lit("").alias("lang")))


def term_typed(c, dt: str) -> Column:
    """STRDT(text, datatype): a typed literal; unbound when the text is."""
    c = col_(c)
    return F.when(c.isNotNull(), F.struct(c.alias("value"), F.lit("literal").alias("kind"),
                                          F.lit(dt).alias("dt"), F.lit("").alias("lang")))


def term_regex(t, pattern: str) -> Column:
    """REGEX: case-sensitive search on the string form, `$` the very end; null (an error) for blank nodes."""
    return term_str(t).rlike(anchored(pattern))


def term_bound(t) -> Column:
    """BOUND."""
    return col_(t).isNotNull()


def term_kind(t) -> Column:
    """iri, bnode or literal; null when unbound."""
    return col_(t)["kind"]
