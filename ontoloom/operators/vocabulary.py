"""Hazard vocabulary extraction from a knowledge-base dump held as triples.

Each extraction is a star pattern around an item. Instead of joining every
pattern into one wide solution (names x images x codes per item), the item
set that satisfies all required patterns is found first with semi-joins, and
each output triple kind is then produced by one join from the minted
subjects, so the work stays linear in the matched triples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import vocab as V
from ..functions.terms import TRIPLE_COLUMNS, anchored, iri_safe

P31 = V.KBT + "P31"
P1813 = V.KBT + "P1813"
P1448 = V.KBT + "P1448"
P2910 = V.KBT + "P2910"

PICTOGRAM_ITEM = V.KB + "Q19360817"
HAZARD_ITEM = V.KB + "Q28360"
PRECAUTION_ITEM = V.KB + "Q2467204"

HAZARD_CODE = r"^(EUH|H)\d{3}[A-Za-z]{0,3}([+].+)?$"
PRECAUTION_CODE = r"^P\d{3}([+].+)?$"
CODE_PART = r"(EUH|H|P)\d{3}[A-Za-z]{0,3}"
NAME_LANGS = ["de", "en", "fr", "it"]


def items_of(k: DataFrame, cls: str) -> DataFrame:
    return k.where((F.col("p") == P31) & (F.col("o") == cls) & (F.col("o_kind") != "literal")).select(
        F.col("s").alias("item")
    ).distinct()


def mul_codes(k: DataFrame, pattern: str | None = None) -> DataFrame:
    """(item, code, S) for literal codes tagged exactly `mul` that form a valid IRI."""
    c = k.where((F.col("p") == P1813) & (F.col("o_kind") == "literal") & (F.col("o_lang") == "mul"))
    if pattern is not None:
        c = c.where(F.col("o").rlike(anchored(pattern)))
    return c.where(iri_safe("o")).select(
        F.col("s").alias("item"), F.col("o").alias("code"), F.concat(F.lit(V.GHS), F.col("o")).alias("S")
    ).distinct()


def item_names(k: DataFrame) -> DataFrame:
    return k.where(
        (F.col("p") == P1448) & (F.col("o_kind") == "literal") & F.col("o_lang").isin(NAME_LANGS)
    ).select(F.col("s").alias("item"), "o", "o_kind", "o_dt", "o_lang")


def _term_triples(subjects: DataFrame, terms: DataFrame, p: str) -> DataFrame:
    return subjects.join(terms, "item").select(F.col("S").alias("s"), F.lit(p).alias("p"), "o", "o_kind", "o_dt", "o_lang")


def _typed(subjects: DataFrame, cls: str) -> DataFrame:
    type_t = subjects.select(F.col("S").alias("s"), F.lit(V.RDF_TYPE).alias("p"), F.lit(cls).alias("o"),
                             F.lit("iri").alias("o_kind"), F.lit("").alias("o_dt"), F.lit("").alias("o_lang"))
    ident = subjects.select(F.col("S").alias("s"), F.lit(V.SCHEMA_IDENTIFIER).alias("p"), F.col("code").alias("o"),
                            F.lit("literal").alias("o_kind"), F.lit(V.XSD_STRING).alias("o_dt"), F.lit("").alias("o_lang"))
    return type_t.unionByName(ident)


def extract_statements(k: DataFrame, item_class: str, pattern: str, out_class: str) -> DataFrame:
    """Statements of one item class whose mul-tagged code matches the pattern, with names."""
    names = item_names(k)
    codes = mul_codes(k, pattern).join(items_of(k, item_class), "item", "left_semi")
    subjects = codes.join(names.select("item").distinct(), "item", "left_semi")
    return _typed(subjects, out_class).unionByName(_term_triples(subjects, names, V.SCHEMA_NAME)).distinct()


def extract_pictograms(k: DataFrame) -> DataFrame:
    """Pictogram items with code, image and names; image copied as it is."""
    names = item_names(k)
    images = k.where(F.col("p") == P2910).select(F.col("s").alias("item"), "o", "o_kind", "o_dt", "o_lang")
    subjects = (
        mul_codes(k).join(items_of(k, PICTOGRAM_ITEM), "item", "left_semi")
        .join(names.select("item").distinct(), "item", "left_semi")
        .join(images.select("item").distinct(), "item", "left_semi")
    )
    return (
        _typed(subjects, V.GHS + "HazardPictogram")
        .unionByName(_term_triples(subjects, images, V.SCHEMA_IMAGE))
        .unionByName(_term_triples(subjects, names, V.SCHEMA_NAME))
        .distinct()
    )


def extract_hazard_statements(k: DataFrame) -> DataFrame:
    return extract_statements(k, HAZARD_ITEM, HAZARD_CODE, V.GHS + "HazardStatement")


def extract_precautions(k: DataFrame) -> DataFrame:
    return extract_statements(k, PRECAUTION_ITEM, PRECAUTION_CODE, V.GHS + "PrecautionaryStatement")


def cleaned_code_iri(code: Column) -> Column:
    """ghs: plus the code without '+', '[' and ']', plus 'opt' for a bracketed part."""
    base = F.concat(F.lit(V.GHS), F.regexp_replace(code, r"[+\[\]]", ""))
    return F.when(code.rlike(r"\[.*\]"), F.concat(base, F.lit("opt"))).otherwise(base)


def split_combined_codes(g: DataFrame) -> DataFrame:
    """Move combined statements to cleaned IRIs, retype them, and link their parts."""
    ids = g.where(F.col("p") == V.SCHEMA_IDENTIFIER).select(F.col("s").alias("old"), F.col("o").alias("code"))
    combined = ids.where(F.col("code").contains("+")).select("old", "code", cleaned_code_iri(F.col("code")).alias("new"))
    moved_subjects = combined.select("old", "new").distinct()
    j = g.join(moved_subjects, g["s"] == moved_subjects["old"], "left")
    retype = (
        F.when((F.col("p") == V.RDF_TYPE) & (F.col("o") == V.GHS + "HazardStatement"), F.lit(V.GHS + "HazardStatementCombination"))
        .when((F.col("p") == V.RDF_TYPE) & (F.col("o") == V.GHS + "PrecautionaryStatement"), F.lit(V.GHS + "PrecautionaryStatementCombination"))
        .otherwise(F.col("o"))
    )
    moved = j.select(
        F.coalesce(F.col("new"), F.col("s")).alias("s"), "p",
        F.when(F.col("new").isNotNull(), retype).otherwise(F.col("o")).alias("o"),
        "o_kind", "o_dt", "o_lang",
    )
    parts = combined.select("new", F.explode(F.regexp_extract_all("code", F.lit(CODE_PART), 0)).alias("part")).select(
        F.col("new").alias("s"), F.lit(V.GHS + "hasPart").alias("p"), F.concat(F.lit(V.GHS), F.col("part")).alias("o"),
        F.lit("iri").alias("o_kind"), F.lit("").alias("o_dt"), F.lit("").alias("o_lang"),
    )
    return moved.unionByName(parts).select(*TRIPLE_COLUMNS).distinct()
