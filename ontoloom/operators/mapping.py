"""Tables to triples: minting IRIs and emitting typed, tagged and linked terms.

Every mapping is one scan with `inline(array(struct, ...))`, so a row turns
into its triples inside one code-generated stage; only the final `distinct`
shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import vocab as V
from ..functions.terms import TRIPLE_COLUMNS, col_, mint_iri, strip_text, triple


def emit(df: DataFrame, structs: list[Column], keep: Sequence[str] = ()) -> DataFrame:
    """Triples from a list of triple structs per row, after the columns to `keep`; null or partly null structs emit nothing."""
    out = df.select(*keep, F.inline(F.array(*structs)))
    return out.where(F.col("s").isNotNull() & F.col("p").isNotNull() & F.col("o").isNotNull()).select(*keep, *TRIPLE_COLUMNS)


def type_triple(subject: Column, class_ns: str, type_col: Column) -> Column:
    """rdf:type with the class named by the (untrimmed) cell."""
    return triple(subject, V.RDF_TYPE, F.concat(F.lit(class_ns), type_col))


def lang_triple(subject: Column, p: str, value: Column, lang: str) -> Column:
    """A language-tagged literal; null values emit nothing."""
    return F.when(value.isNotNull(), triple(subject, p, value, "literal", V.RDF_LANGSTRING, lang))


def typed_triple(subject: Column, p: str, value: Column, dt: str) -> Column:
    return F.when(value.isNotNull(), triple(subject, p, value, "literal", dt, ""))


def link_triple(subject: Column, p: str, target: Column) -> Column:
    return F.when(target.isNotNull(), triple(subject, p, target, "iri"))


def product_triples(products: DataFrame, id_col: str = "NK_PRODUCT", name_col: str = "NAME",
                    type_col: str = "TYPE", keep: Sequence[str] = ()) -> DataFrame:
    """The type and German name of each product row, not yet distinct, after the columns to `keep`.

    Rows without id or name are dropped before trimming; a missing type gets
    the default product class.
    """
    kept = products.dropna(subset=[id_col, name_col])
    subject = mint_iri(V.PRODUCT, id_col)
    cls = F.coalesce(col_(type_col), F.lit(V.DEFAULT_PRODUCT_CLASS))
    return emit(kept, [
        type_triple(subject, V.PPP, cls),
        lang_triple(subject, V.SCHEMA_NAME, strip_text(name_col), "de"),
    ], keep)


def product_graph(products: DataFrame, id_col: str = "NK_PRODUCT", name_col: str = "NAME",
                  type_col: str = "TYPE") -> DataFrame:
    """Products to triples: one subject per stripped id; rows sharing an id merge into one subject."""
    return product_triples(products, id_col, name_col, type_col).distinct()


def iso_date(c) -> Column:
    """ISO date text from YYYY-MM-DD, DD.MM.YYYY or 'YYYY-MM-DD 00:00:00.000'; else null."""
    t = col_(c)
    parsed = F.coalesce(
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(t, "yyyy-MM-dd")),
        F.when(t.rlike(r"^\d{2}\.\d{2}\.\d{4}\z"), F.try_to_date(t, "dd.MM.yyyy")),
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} 00:00:00\.000\z"), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")),
    )
    return F.date_format(parsed, "yyyy-MM-dd")


def decimal_literal(c) -> tuple[Column, Column]:
    """(lexical form, datatype) for text that is a plain decimal number, else nulls."""
    t = strip_text(c)
    ok = t.rlike(r"^-?[0-9]+(\.[0-9]+)?\z")
    dt = F.when(ok, F.when(t.contains("."), F.lit(V.XSD_DECIMAL)).otherwise(F.lit(V.XSD_INTEGER)))
    return F.when(ok, t), dt


def blank_node(*parts: Column) -> Column:
    """A stable blank-node label derived from its parent key and path."""
    return F.concat(F.lit("_:n"), F.substring(F.sha2(F.concat_ws("\u0001", *parts), 256), 1, 32))


def mapped_graph(df: DataFrame, subject: Column, cls: str | None, mapping: list[tuple[str, str, str | None]]) -> DataFrame:
    """Triples from field-mapping rows (field, property, language tag or None).

    Each row maps one column to one property: with a tag the stripped value
    becomes a language-tagged literal, without one an xsd:string literal; a
    field may appear in several rows (one per language). `cls`, when given,
    types every subject. Null values emit nothing; the result is distinct.
    """
    structs = [triple(subject, V.RDF_TYPE, F.lit(cls))] if cls else []
    for field, prop, lang in mapping:
        value = F.when(F.col(field).isNotNull(), strip_text(field))
        structs.append(lang_triple(subject, prop, value, lang) if lang else typed_triple(subject, prop, value, V.XSD_STRING))
    return emit(df.where(subject.isNotNull()), structs).distinct()
