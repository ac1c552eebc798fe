"""Jobs over the raw product and code exports: audits, cleaning and the
product graph of a delivery.

All jobs read the `export_lines` table (and `delivery_manifest` for the
audit) from a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..functions import vocab as V
from ..functions.terms import TRIPLE_COLUMNS, iri_safe, mint_iri, null_tokens, strip_text
from ..operators.mapping import emit, lang_triple, mapped_graph, product_graph, triple
from ..session import scratch_path
from ..sources import export as X
from ..sources.tables import read_table, write_triples


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")


def _products(spark: SparkSession, data_dir: str, latest: bool = False) -> DataFrame:
    lines = _lines(spark, data_dir)
    if latest:
        lines = X.latest_delivery(lines)
    return X.product_columns(X.data_lines(lines))


def typed_products(products: DataFrame) -> DataFrame:
    return products.withColumn("TYPE", X.recode("TYPE", V.VALUE_RECODES["product_type"]))


def export_to_product_graph(spark: SparkSession, data_dir: str, output_path: str | None = None,
                            rejected_path: str | None = None) -> DataFrame:
    """The product graph of the latest delivery: types and German names per product id.

    Lines with a wrong field count are quarantined (written to `rejected_path`
    when given); the graph is written to `output_path` when given.
    """
    lines = X.quarantine_rows(X.data_lines(X.latest_delivery(_lines(spark, data_dir))))
    if rejected_path:
        lines.where(F.col("reason") == "field_count").select("file_name", "line_no", "line", "reason") \
            .write.mode("errorifexists").parquet(rejected_path)
    products = typed_products(X.product_columns(lines.where(F.col("n_fields") == 16)))
    g = product_graph(products)
    if output_path:
        write_triples(g, output_path)
    return g


def product_type_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """rdf:type triples of every kept product line, all deliveries."""
    p = typed_products(_products(spark, data_dir)).dropna(subset=["NK_PRODUCT", "NAME"])
    cls = F.coalesce(F.col("TYPE"), F.lit(V.DEFAULT_PRODUCT_CLASS))
    return emit(p, [triple(mint_iri(V.PRODUCT, "NK_PRODUCT"), V.RDF_TYPE, F.concat(F.lit(V.PPP), cls))]).distinct()


def product_name_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """German name literals of every kept product line, all deliveries."""
    p = _products(spark, data_dir).dropna(subset=["NK_PRODUCT", "NAME"])
    return emit(p, [lang_triple(mint_iri(V.PRODUCT, "NK_PRODUCT"), V.SCHEMA_NAME, strip_text("NAME"), "de")]).distinct()


def default_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product class per kept line, PlantProtectionProduct when the type is missing."""
    p = typed_products(_products(spark, data_dir)).dropna(subset=["NK_PRODUCT", "NAME"])
    cls = F.coalesce(F.col("TYPE"), F.lit(V.DEFAULT_PRODUCT_CLASS))
    return p.select("file_name", "line_no", cls.alias("product_class"), F.concat(F.lit(V.PPP), cls).alias("class_iri"))


def required_fields_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that have a product id and a name, tested on the raw fields."""
    lines = X.data_lines(_lines(spark, data_dir)).where(F.col("n_fields") == 16)
    kept = lines.where(null_tokens(F.get(F.col("fields"), 0)).isNotNull() & null_tokens(F.get(F.col("fields"), 8)).isNotNull())
    return kept.select("file_name", "line_no", F.get(F.col("fields"), 0).alias("product_id"), F.get(F.col("fields"), 8).alias("product_name"))


def null_token_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line and column: the raw field and its value with null tokens as nulls."""
    lines = X.data_lines(_lines(spark, data_dir)).where(F.col("n_fields") == 16)
    names = F.array(*[F.lit(c) for c in V.PRODUCT_EXPORT_COLUMNS])
    pairs = lines.select("file_name", "line_no", F.inline(F.arrays_zip(names.alias("column"), F.col("fields").alias("raw"))))
    return pairs.select("file_name", "line_no", "column", "raw", null_tokens("raw").alias("value"))


def column_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header position of every file with its raw and renamed name."""
    m = F.create_map(*[x for kv in V.COLUMN_RENAMES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    h = X.header_names(_lines(spark, data_dir))
    return h.select("header", F.col("position").cast("int"), "raw_name",
                    F.coalesce(F.try_element_at(m, F.col("raw_name")), F.col("raw_name")).alias("name"))


def value_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product type and sale permission recoded by the fixed value map."""
    p = _products(spark, data_dir)
    return p.select(
        "file_name", "line_no",
        X.recode("TYPE", V.VALUE_RECODES["product_type"]).alias("product_type"),
        X.recode("isSalePermission", V.VALUE_RECODES["sale_permission"]).alias("sale_permission"),
    )


PROCESSED_COLUMNS = [V.COLUMN_RENAMES[c] for c in V.PRODUCT_EXPORT_COLUMNS]


def processed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed product lines: null tokens, renamed columns and recoded values, as strings."""
    p = _products(spark, data_dir)
    renamed = X.rename_columns(p.select("file_name", "line_no", "delivery_id", *V.PRODUCT_EXPORT_COLUMNS), V.COLUMN_RENAMES)
    for col, mapping in V.VALUE_RECODES.items():
        renamed = renamed.withColumn(col, X.recode(col, mapping))
    return renamed


def processed_export_csv(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the processed export as CSV, one file set per delivery, and read it back.

    Without `output_path` a new folder below the checkpoint folder is used.
    """
    out = output_path or scratch_path(spark, "processed-export")
    X.csv_sink(processed_export(spark, data_dir), out, partition_by=["delivery_id"])
    schema = T.StructType(
        [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in PROCESSED_COLUMNS]
        + [T.StructField("delivery_id", T.LongType())]
    )
    back = X.csv_scan(spark, out, sep=",", schema=schema)
    return back.select("file_name", "line_no", *PROCESSED_COLUMNS)


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, padded, distinct and contradictory values per delivery and column of the product files.

    A product id has contradictory values in a column if two of its lines in the
    delivery differ there. Equal values are counted before they are shuffled,
    so a large delivery or a frequent value doesn't gather in one task.
    """
    cells = _products(spark, data_dir).select(
        "delivery_id", strip_text("NK_PRODUCT").alias("id"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in V.PRODUCT_EXPORT_COLUMNS])))
    values = cells.groupBy("delivery_id", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = values.groupBy("delivery_id", "column").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_missing"),
        F.sum(F.when(F.col("value") != strip_text("value"), F.col("n")).otherwise(0)).alias("n_padded"),
        F.count("value").alias("n_values"))
    conflicts = (
        cells.where("id != ''").groupBy("delivery_id", "column", "id").agg(F.min("value").alias("least"), F.max("value").alias("most"))
        .groupBy("delivery_id", "column").agg(F.count_if(F.col("least") != F.col("most")).alias("n_conflicts"))
    )
    return counts.join(conflicts, ["delivery_id", "column"], "left").select(
        "delivery_id", "column", "n_rows", "n_missing", "n_padded", "n_values", F.coalesce("n_conflicts", F.lit(0)).alias("n_conflicts"))


def export_field_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, header included, whose plain `;` split gives the wrong number of fields."""
    lines = _lines(spark, data_dir)
    expected = (
        F.when(F.col("file_name").startswith("products_"), F.lit(16))
        .when(F.col("file_name").startswith("codes_"), F.lit(9))
    )
    n = X.plain_fields(X.without_final_cr("line"))
    return (
        lines.select("file_name", "line_no", n.alias("n_fields"), expected.alias("expected"))
        .where(F.col("expected").isNotNull() & (F.col("n_fields") != F.col("expected")))
        .select("file_name", "line_no", F.col("n_fields").cast("int"))
    )


EXPORT_FIELD_COUNT_AUDIT_SQL = """
WITH l AS (
  SELECT file_name, line_no,
         CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS t,
         CASE WHEN file_name LIKE 'products\\_%' ESCAPE '\\' THEN 16
              WHEN file_name LIKE 'codes\\_%' ESCAPE '\\' THEN 9 END AS expected
  FROM export_lines
)
SELECT file_name, line_no, CAST(length(t) - length(replace(t, ';', '')) + 1 AS INTEGER) AS n_fields
FROM l
WHERE expected IS NOT NULL AND length(t) - length(replace(t, ';', '')) + 1 <> expected
"""


def export_row_quarantine(spark: SparkSession, data_dir: str, good_path: str | None = None,
                          rejected_path: str | None = None) -> DataFrame:
    """Reject reason per product data line (null when good).

    With paths given, good rows and rejected rows (with the raw line) are
    written as two tables.
    """
    q = X.quarantine_rows(X.data_lines(_lines(spark, data_dir)))
    if good_path:
        X.product_columns(q.where(F.col("reason").isNull())).drop("fields", "text", "n_fields", "reason") \
            .write.mode("errorifexists").parquet(good_path)
    if rejected_path:
        q.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason") \
            .write.mode("errorifexists").parquet(rejected_path)
    return q.select("file_name", "line_no", "reason")


def code_export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject reason per code data line (null when good), all code files.

    First match wins: a quote-aware split that does not give 9 fields, a
    missing product id, a missing code (null tokens on the raw fields).
    """
    lines = X.data_lines(_lines(spark, data_dir), X.CODE_FILE)
    n = len(V.CODE_EXPORT_COLUMNS)
    reason = (
        F.when(F.col("n_fields") != n, F.lit("field_count"))
        .when(null_tokens(F.get(F.col("fields"), 0)).isNull(), F.lit("missing_id"))
        .when(null_tokens(F.get(F.col("fields"), 4)).isNull(), F.lit("missing_code"))
    )
    return lines.select("file_name", "line_no", reason.alias("reason"))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed or delivered file: present, non-empty, and whether its delivery passes."""
    manifest = read_table(spark, data_dir, "delivery_manifest").select(
        "file_name", F.col("delivery_id").alias("m_delivery"), F.lit(True).alias("listed")
    )
    per_file = _lines(spark, data_dir).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("line_no") > 1, 1)).alias("n_data"),
        F.max("delivery_id").alias("l_delivery"),
    )
    files = manifest.join(per_file, "file_name", "full_outer").select(
        "file_name",
        F.coalesce("m_delivery", "l_delivery").alias("delivery_id"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce(F.col("n_lines") > 0, F.lit(False)).alias("delivered"),
        F.col("n_data").alias("n_rows"),
    ).withColumn("ok", F.col("delivered") & F.coalesce(F.col("n_rows") > 0, F.lit(False)))
    batch = files.groupBy("delivery_id").agg(F.bool_and("ok").alias("batch_ok"))
    return files.join(batch, "delivery_id", "left").select(
        "file_name", "delivery_id", "listed", "delivered", "n_rows", "ok", "batch_ok"
    )


DELIVERY_AUDIT_SQL = """
WITH f AS (
  SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE line_no > 1) AS n_data,
         max(delivery_id) AS l_delivery
  FROM export_lines GROUP BY file_name
), j AS (
  SELECT coalesce(m.file_name, f.file_name) AS file_name,
         coalesce(m.delivery_id, f.l_delivery) AS delivery_id,
         m.file_name IS NOT NULL AS listed,
         coalesce(f.n_lines > 0, false) AS delivered,
         f.n_data AS n_rows
  FROM delivery_manifest m FULL OUTER JOIN f ON m.file_name = f.file_name
), o AS (
  SELECT *, delivered AND coalesce(n_rows > 0, false) AS ok FROM j
)
SELECT file_name, delivery_id, listed, delivered, n_rows, ok,
       bool_and(ok) OVER (PARTITION BY delivery_id) AS batch_ok
FROM o
"""


def require_deliveries_ok(audit: DataFrame) -> None:
    """Fail the delivery run when any delivery's batch failed, naming missing files."""
    bad = audit.where(~F.col("batch_ok")).select("delivery_id", "file_name", "delivered", "n_rows")
    if not bad.isEmpty():
        faulty = bad.where(~F.col("delivered") | (F.col("n_rows") == 0))
        sample = [f"{r.delivery_id}:{r.file_name}" for r in faulty.orderBy("delivery_id", "file_name").limit(20).collect()]
        raise RuntimeError(f"delivery check failed: {faulty.count()} missing or empty files, first " + ", ".join(sample))


def deliver_exports(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The processed exports of a delivery run, which fails before it writes if any delivery is incomplete."""
    require_deliveries_ok(delivery_audit(spark, data_dir))
    return processed_export_csv(spark, data_dir, output_path)


def distinct_products_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct product ids per delivery (HyperLogLog++, partial aggregation)."""
    lines = _lines(spark, data_dir).where(F.col("file_name").rlike(X.PRODUCT_FILE) & (F.col("line_no") > 1))
    pid = strip_text(F.substring_index(X.without_final_cr("line"), ";", 1))
    return (
        lines.select("delivery_id", pid.alias("pid"))
        .where((F.col("pid") != "") & (F.col("pid") != "NULL"))
        .groupBy("delivery_id")
        .agg(F.approx_count_distinct("pid", rsd).cast("double").alias("approx_products"))
    )


def delivery_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that appear, disappear or stay between consecutive product deliveries."""
    p = _products(spark, data_dir)
    ids = p.where(F.col("NK_PRODUCT").isNotNull()).select("delivery_id", strip_text("NK_PRODUCT").alias("pid")).distinct()
    deliveries = ids.select("delivery_id").distinct()
    # The delivery list is one row per delivery date: a tiny, bounded table.
    w = Window.orderBy("delivery_id")
    pairs = deliveries.withColumn("prev_id", F.lag("delivery_id").over(w)).where(F.col("prev_id").isNotNull())
    cur = ids.join(F.broadcast(pairs), "delivery_id").select("delivery_id", "pid", F.lit(1).alias("in_cur"), F.lit(0).alias("in_prev"))
    prev = ids.join(F.broadcast(pairs.select(F.col("prev_id").alias("delivery_id"), F.col("delivery_id").alias("next_id"))), "delivery_id") \
        .select(F.col("next_id").alias("delivery_id"), "pid", F.lit(0).alias("in_cur"), F.lit(1).alias("in_prev"))
    flags = cur.unionByName(prev).groupBy("delivery_id", "pid").agg(F.max("in_cur").alias("c"), F.max("in_prev").alias("p"))
    return flags.groupBy("delivery_id").agg(
        F.sum("c").cast("long").alias("n_ids"),
        F.sum(F.when((F.col("c") == 1) & (F.col("p") == 0), 1).otherwise(0)).cast("long").alias("n_new"),
        F.sum(F.when((F.col("c") == 0) & (F.col("p") == 1), 1).otherwise(0)).cast("long").alias("n_gone"),
    )


# Field-mapping rows of the product export: (field, property, language tag).
FIELD_MAPPING = [
    ("ID", V.SCHEMA_IDENTIFIER, None),
    ("NAME", V.SCHEMA_NAME, "de"),
    ("NAME", V.SCHEMA_NAME, "fr"),
    ("NAME", V.SCHEMA_NAME, "it"),
    ("NAME", V.SCHEMA_NAME, "en"),
]


def field_mapping_graph(spark: SparkSession, data_dir: str, mapping=None) -> DataFrame:
    """Latest delivery mapped by field-mapping rows: identifier and four-language names."""
    p = _products(spark, data_dir, latest=True).where(F.col("NK_PRODUCT").isNotNull())
    return mapped_graph(p, mint_iri(V.PRODUCT, "NK_PRODUCT"), V.PPP + V.DEFAULT_PRODUCT_CLASS, mapping or FIELD_MAPPING)


CODE_LINK_PREDICATES = {
    "CodeR": V.PPP + "hasHazardStatement",
    "CodeS": V.PPP + "hasPrecautionaryStatement",
}


def product_code_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazard and precautionary statement links from the latest delivery's code files, corrected files included.

    Code lines with 9 quote-aware fields, a product id and a code of type
    CodeR (hazard statement) or CodeS (precautionary statement) link the
    product to the statement `ghs:` + stripped code. Codes that cannot form
    an IRI are left out.
    """
    delivered = _lines(spark, data_dir).unionByName(read_table(spark, data_dir, "code_corrections"))
    lines = X.data_lines(X.latest_delivery(delivered, X.CODE_FILE), X.CODE_FILE)
    lines = lines.where(F.col("n_fields") == len(V.CODE_EXPORT_COLUMNS))
    cols = {name: null_tokens(F.get(F.col("fields"), i)) for i, name in enumerate(V.CODE_EXPORT_COLUMNS)}
    pred = F.create_map(*[x for kv in CODE_LINK_PREDICATES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    code = strip_text(cols["CODE"])
    links = lines.select(
        mint_iri(V.PRODUCT, cols["NK_PRODUCT"]).alias("s"),
        F.try_element_at(pred, cols["CODE_TYPE"]).alias("p"),
        F.concat(F.lit(V.GHS), code).alias("o"),
        code.alias("code"),
    ).where(F.col("s").isNotNull() & F.col("p").isNotNull() & (F.col("code") != "") & iri_safe("code"))
    return links.select("s", "p", "o", F.lit("iri").alias("o_kind"), F.lit("").alias("o_dt"), F.lit("").alias("o_lang")).distinct()


def preview_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first triples of the new product graph in code-point order, numbered from 0."""
    g = export_to_product_graph(spark, data_dir)
    top = g.orderBy(*TRIPLE_COLUMNS).limit(n)
    w = Window.orderBy(*TRIPLE_COLUMNS)
    return top.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))

_RENAME_CASES = "\n".join(f"    WHEN '{raw}' THEN '{name}'" for raw, name in V.COLUMN_RENAMES.items())

COLUMN_RENAME_SQL = f"""
WITH h AS (
  SELECT DISTINCT CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS header
  FROM export_lines WHERE line_no = 1
), p AS (
  SELECT header, unnest(string_split(header, ';')) AS raw_name,
         unnest(range(0, len(string_split(header, ';')))) AS position FROM h
)
SELECT header, CAST(position AS INTEGER) AS position, raw_name,
  CASE raw_name
{_RENAME_CASES}
    ELSE raw_name END AS name
FROM p
"""
