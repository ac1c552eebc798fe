"""Graph patterns as DataFrame operations.

A solution table has one column per variable. Patterns are matched with
filters on the flat triple columns (so constant positions reach the Parquet
scan) and combined with equi-joins on shared variables. When a variable in
object position joins a subject position, the object must not be a literal.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.terms import TRIPLE_COLUMNS


def match(g: DataFrame, s=None, p=None, o=None, *, s_var: str | None = None, o_var: str | None = None,
          p_var: str | None = None, o_term: bool = False) -> DataFrame:
    """Match one pattern. Constants filter, variables become columns.

    With `o_term`, the object variable also brings `<o_var>_kind`, `_dt` and
    `_lang` columns.
    """
    cond = F.lit(True)
    if s is not None:
        cond = cond & (F.col("s") == s)
    if p is not None:
        cond = cond & (F.col("p") == p)
    if o is not None:
        cond = cond & (F.col("o") == o) & (F.col("o_kind") != "literal")
    cols = []
    if s_var:
        cols.append(F.col("s").alias(s_var))
    if p_var:
        cols.append(F.col("p").alias(p_var))
    if o_var:
        cols.append(F.col("o").alias(o_var))
        if o_term:
            cols += [F.col("o_kind").alias(f"{o_var}_kind"), F.col("o_dt").alias(f"{o_var}_dt"),
                     F.col("o_lang").alias(f"{o_var}_lang")]
    return g.where(cond).select(*cols)


def join_patterns(*sols: DataFrame) -> DataFrame:
    """Inner join of solutions on their shared variables; duplicates are kept.

    Patterns that share no variable would need a cross product; they are
    refused, and should be joined through a connecting pattern instead.
    """
    out = sols[0]
    for s in sols[1:]:
        shared = [c for c in out.columns if c in s.columns]
        if not shared:
            raise ValueError("patterns share no variable; refusing a cross product")
        out = out.join(s, shared, "inner")
    return out


def optional_match(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Left join on variables that are bound on the left side."""
    return left.join(right, on, "left")


def optional_match_unbound(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Optional match where `left` leaves some of the shared variables `on` unbound (null) in some rows.

    An unbound variable agrees with any value and takes it from the match.
    Rows are split by which variables they bind, and each kind has an equi-join
    on those. A row that binds none of them would match all of `right`; it
    raises an error instead. `right` binds all variables in every row.
    """
    rest = [c for c in right.columns if c not in on]
    none = reduce(and_, [F.col(c).isNull() for c in on])
    # One expression, so that the error can't be moved away from its condition.
    refused = F.when(none, F.raise_error("an optional match needs a bound variable in every row").cast("boolean")).otherwise(False)
    parts = [left.where(refused).select("*", *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in rest])]
    for n in range(1, len(on) + 1):
        for bound in combinations(on, n):
            free = [c for c in on if c not in bound]
            kind = reduce(and_, [F.col(c).isNotNull() if c in bound else F.col(c).isNull() for c in on])
            found = right.select(*bound, F.struct(F.lit(True), *free, *rest).alias("_match"))
            joined = left.where(kind).join(found, list(bound), "left")
            parts.append(joined.select(
                *[F.col("_match")[c].alias(c) if c in free else F.col(c) for c in left.columns],
                *[F.col("_match")[c].alias(c) for c in rest]))
    return reduce(DataFrame.unionByName, parts)


def not_exists(sol: DataFrame, pattern: DataFrame, cond: Column) -> DataFrame:
    """Keep solutions with no correlated match."""
    return sol.join(pattern, cond, "left_anti")


def has_triple(sol: DataFrame, g: DataFrame, cond: Column) -> DataFrame:
    """Keep solutions for which a correlated triple is in the graph."""
    return sol.join(g, cond, "left_semi")


def construct(sol: DataFrame, templates: list[Column]) -> DataFrame:
    """Fill triple templates per solution; templates with a null term or literal subject are skipped."""
    out = sol.select(F.inline(F.array(*templates)))
    ok = F.col("s").isNotNull() & F.col("p").isNotNull() & F.col("o").isNotNull()
    return out.where(ok).select(*TRIPLE_COLUMNS).distinct()
