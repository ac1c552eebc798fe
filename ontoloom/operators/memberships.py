"""Class memberships kept up to date by counting their reasons.

`x` belongs to a class once for each stated type that is the class or reaches
it through subclass statements. Changes of types or subclass statements add or
take away reasons, and a membership ends only with its last one, so the types
of unchanged instances are never inferred again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .inference import ancestors_by_class


def _signed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows in only one of two tables of distinct rows, with n = 1 if new and -1 if gone."""
    both = after.withColumn("n", F.lit(1)).unionByName(before.withColumn("n", F.lit(-1)))
    return both.groupBy(*before.columns).agg(F.sum("n").alias("n")).where("n != 0")


def _climbed(types: DataFrame, closure: DataFrame) -> DataFrame:
    """(x, class, n) for each stated type and each other class that it reaches."""
    return types.join(ancestors_by_class(closure.where("start != end")), "cls").select("x", F.col("anc").alias("class"), "n")


def counted_memberships(types: DataFrame, closure: DataFrame) -> DataFrame:
    """(x, class, reasons) from distinct stated types (x, cls) and the subclass closure (start, end)."""
    stated = types.select("x", "cls", F.lit(1).alias("n"))
    return (
        stated.withColumnRenamed("cls", "class").unionByName(_climbed(stated, closure))
        .groupBy("x", "class").agg(F.sum("n").alias("reasons"))
    )


def changed_reasons(types_before: DataFrame, types_after: DataFrame, closure_before: DataFrame, closure_after: DataFrame) -> DataFrame:
    """(x, class, change) where the number of reasons differs.

    Changed types climb the new hierarchy; unchanged and old types climb only
    the paths that are new or gone.
    """
    types = _signed(types_before, types_after)
    paths = _signed(closure_before.where("start != end"), closure_after.where("start != end"))
    moved = types_before.join(paths.withColumnRenamed("start", "cls"), "cls").select("x", F.col("end").alias("class"), "n")
    return (
        types.withColumnRenamed("cls", "class").unionByName(_climbed(types, closure_after)).unionByName(moved)
        .groupBy("x", "class").agg(F.sum("n").alias("change")).where("change != 0")
    )


def updated_memberships(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored memberships with changed numbers of reasons; those without any reason left are gone."""
    return (
        stored.unionByName(changes.withColumnRenamed("change", "reasons"))
        .groupBy("x", "class").agg(F.sum("reasons").alias("reasons")).where("reasons > 0")
    )


def gained_and_lost(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """(x, class, change) of memberships that begin ('gained') or end ('lost') with the changes."""
    had = F.coalesce("reasons", F.lit(0))
    has = had + F.col("change")
    return (
        changes.join(stored, ["x", "class"], "left").where((had > 0) != (has > 0))
        .select("x", "class", F.when(has > 0, F.lit("gained")).otherwise(F.lit("lost")).alias("change"))
    )
