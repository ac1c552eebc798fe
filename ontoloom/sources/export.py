"""Raw `;`-separated register exports held one physical line per row.

A delivery arrives as product and code CSV files. They are stored as rows of
(file_name, line_no, line, delivery_id, delivered_at), so every step below
is a column expression over many lines at once: no file is parsed on the
driver and no line is handled in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import vocab as V
from ..functions.terms import col_, null_tokens

PRODUCT_FILE = r"^products_.*\.csv\z"
CODE_FILE = r"^codes_.*\.csv\z"

# One field at the start of the line or after a separator: a double-quoted
# field (`""` is a quote, text after the closing quote is kept) or plain text.
# Possessive quantifiers keep long fields from backtracking.
_FIELD = r'(?:^|(?<=;))("(?:[^"]++|"")*+(?:"|\z)[^;]*+|[^;]*+)(?:;|\z)'
_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"?(.*)\z'


def without_final_cr(c) -> Column:
    """The line with one trailing carriage return removed."""
    return F.regexp_replace(col_(c), r"\r\z", "")


def plain_fields(c, sep: str = ";") -> Column:
    """Number of pieces of a plain split that ignores quotes (an empty line has 1)."""
    return F.size(F.split(col_(c), sep, -1))


def quoted_split(c) -> Column:
    """Split on `;` with double-quote quoting: quotes removed, `""` is a quote."""
    raw = F.regexp_extract_all(col_(c), F.lit(_FIELD), 1)

    def unquote(f: Column) -> Column:
        return F.when(
            f.startswith('"'),
            F.concat(
                F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(f, _QUOTED, 2),
            ),
        ).otherwise(f)

    return F.transform(raw, unquote)


def data_lines(export_lines: DataFrame, file_pattern: str = PRODUCT_FILE) -> DataFrame:
    """Data lines (line_no > 1) of matching files, trailing CR removed, fields split.

    Adds `text` (the line without its final CR), `fields` (array of strings)
    and `n_fields`.
    """
    return (
        export_lines.where(F.col("file_name").rlike(file_pattern) & (F.col("line_no") > 1))
        .withColumn("text", without_final_cr("line"))
        .withColumn("fields", quoted_split("text"))
        .withColumn("n_fields", F.size("fields"))
    )


def latest_delivery(export_lines: DataFrame, file_pattern: str = PRODUCT_FILE) -> DataFrame:
    """Lines of the greatest delivery_id among matching files.

    The greatest id is one scalar; filtering on it as a literal lets the scan
    skip row groups of older deliveries.
    """
    latest = (
        export_lines.where(F.col("file_name").rlike(file_pattern))
        .agg(F.max("delivery_id").alias("d"))
        .first()["d"]
    )
    return export_lines.where(F.col("delivery_id") == F.lit(latest))


def product_record_schema() -> T.StructType:
    """Explicit all-string schema of a product export line."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in V.PRODUCT_EXPORT_COLUMNS])


def product_columns(lines: DataFrame, tokens: bool = True) -> DataFrame:
    """Columns of 16-field product lines by the explicit all-string schema, null tokens applied."""
    schema = product_record_schema()
    cols = []
    for i, field in enumerate(schema.fields):
        v = F.get(F.col("fields"), i)
        cols.append((null_tokens(v) if tokens else v).cast(field.dataType).alias(field.name))
    return lines.where(F.col("n_fields") == len(schema.fields)).select("*", *cols)


def quarantine_rows(lines: DataFrame) -> DataFrame:
    """Tag product data lines with a reject reason; null means good.

    First match wins: wrong quote-aware field count, missing id, missing name
    (null tokens, tested on the raw field, so a blank name is good).
    """
    n = len(V.PRODUCT_EXPORT_COLUMNS)
    nid = null_tokens(F.get(F.col("fields"), 0))
    nname = null_tokens(F.get(F.col("fields"), 8))
    reason = (
        F.when(F.col("n_fields") != n, F.lit("field_count"))
        .when(nid.isNull(), F.lit("missing_id"))
        .when(nname.isNull(), F.lit("missing_name"))
    )
    return lines.withColumn("reason", reason)


def recode(c, mapping: dict) -> Column:
    """Recode values by a fixed map; unmapped values keep their text, nulls stay null."""
    m = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.coalesce(F.try_element_at(m, col_(c)), col_(c))


def rename_columns(df: DataFrame, mapping: dict) -> DataFrame:
    """Rename all columns at once; unknown names pass through unchanged."""
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def header_names(export_lines: DataFrame) -> DataFrame:
    """(header, position, raw_name) for the header line of every file."""
    heads = export_lines.where(F.col("line_no") == 1).select(without_final_cr("line").alias("header")).distinct()
    return heads.select("header", F.posexplode(F.split("header", ";", -1)).alias("position", "raw_name"))


def csv_scan(spark: SparkSession, path: str, sep: str = ",", schema: T.StructType | None = None,
             multi_line: bool = True) -> DataFrame:
    """Read CSV with a header and `"` quoting; all columns are strings unless a schema is given."""
    reader = (
        spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
        .option("multiLine", multi_line).option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).option("mode", "FAILFAST")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def csv_sink(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write UTF-8 CSV with a header and `,` separator; nulls as empty fields, spaces kept."""
    w = (
        df.write.mode(mode).option("header", True).option("sep", ",").option("quote", '"')
        .option("escape", '"').option("encoding", "UTF-8").option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
