"""Jobs over the whole series of deliveries and register versions: bringing the
graph up to date, and what changed in each product."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import vocab as V
from ..functions.terms import TRIPLE_COLUMNS
from ..operators import history
from ..operators.mapping import product_triples
from ..session import cut_lineage, scratch_path
from ..sources import export as X, graph_store
from ..sources.tables import read_table
from . import export_jobs

log = logging.getLogger(__name__)


def refused_files(audit: DataFrame) -> DataFrame:
    """The files for which a delivery is refused: missing, or without a data line."""
    return audit.where(~F.col("ok")).select(
        "delivery_id", "file_name", F.when(F.col("delivered"), "no data lines").otherwise("missing").alias("reason"))


def delivery_sync(spark: SparkSession, data_dir: str, store_path: str | None = None, refused_path: str | None = None) -> DataFrame:
    """Bring the product graph up to date delivery by delivery and log what each one adds and removes.

    A delivery is accepted if all its files are there and have data. Its product
    files then replace the whole graph; refused deliveries, and those without
    product files, leave it as it is. The graph after the last delivery is
    published in the graph store at `store_path` unless it is there already, and
    the files that made deliveries fail are written to `refused_path` (new
    folders below the checkpoint folder by default).
    """
    lines = read_table(spark, data_dir, "export_lines")
    audit = cut_lineage(export_jobs.delivery_audit(spark, data_dir))
    refused_path = refused_path or scratch_path(spark, "refused-files")
    refused_files(audit).write.mode("errorifexists").parquet(refused_path)
    refused = spark.read.parquet(refused_path)
    for r in refused.orderBy("delivery_id", "file_name").limit(20).collect():
        log.warning("delivery %s refused: %s %s", r.delivery_id, r.file_name, r.reason)

    products = F.coalesce(F.bool_or(F.col("file_name").rlike(X.PRODUCT_FILE)), F.lit(False))
    deliveries = (
        lines.groupBy("delivery_id").agg(products.alias("has_products"))
        .join(audit.groupBy("delivery_id").agg(F.bool_and("ok").alias("ok")), "delivery_id", "full_outer")
        .select("delivery_id", F.coalesce("ok", F.lit(True)).alias("accepted"),
                (F.coalesce("ok", F.lit(True)) & F.coalesce("has_products", F.lit(False))).alias("applied"))
    )
    # One row per delivery date, so these windows stay small.
    in_order = Window.orderBy("delivery_id")
    deliveries = cut_lineage(deliveries.withColumn("step", F.sum(F.col("applied").cast("int")).over(in_order).cast("int")))
    steps = deliveries.where("applied").select("delivery_id", "step")
    last = steps.agg(F.max("step")).first()[0] or 0

    kept = X.data_lines(lines.join(F.broadcast(steps), "delivery_id"))
    snapshots = product_triples(export_jobs.typed_products(X.product_columns(kept)), keep=["step"])
    spans = cut_lineage(history.presence_spans(snapshots, TRIPLE_COLUMNS, "step"))
    if last:
        graph_store.write_if_changed(history.state_at(spans, last), store_path or scratch_path(spark, "product-store"), V.GRAPH_PRODUCTS)

    changes = deliveries.join(history.step_changes(spans, last), "step", "left")
    n = {c: F.when(F.col("applied"), F.coalesce(c, F.lit(0))).otherwise(0).cast("long") for c in ("n_added", "n_removed")}
    return changes.withColumns(n).select(
        "delivery_id", "accepted", F.sum(F.col("n_added") - F.col("n_removed")).over(in_order).alias("n_triples"), "n_added", "n_removed")


#: Fields of a register record whose changes are listed, besides the key lists below.
LOGGED_FIELDS = [
    "record_kind", "w_nbr", "name", "admission_number", "producing_country_key", "exhaustion_deadline",
    "soldout_deadline", "is_sale_permission", "package_insert", "termination_reason",
]
#: Lists of keys, each compared as one text.
LOGGED_KEYS = {
    "permission_holder_keys": "permission_holder_keys",
    "substance_keys": "flatten(transform(ingredients, x -> coalesce(x.substance_keys, array())))",
    "culture_keys": "flatten(transform(indications, x -> coalesce(x.culture.primary_key, array())))",
    "pest_keys": "flatten(transform(indications, x -> coalesce(x.pest.primary_key, array())))",
}


def product_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in each register product over time: field, old value, new value and date of change.

    Rows with the same id and date of change are one version; of these the
    latest export counts, and its greatest value where rows differ. Key lists
    are compared as sorted sets. A product's first version has no changes.
    """
    records = read_table(spark, data_dir, "register_records")
    keys = {n: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.expr(e)))), ",") for n, e in LOGGED_KEYS.items()}
    texts = records.select("id", "changed_at", "export_ts", *[F.col(f).cast("string").alias(f) for f in LOGGED_FIELDS],
                           *[F.coalesce(c, F.lit("")).alias(n) for n, c in keys.items()])
    fields = [*LOGGED_FIELDS, *LOGGED_KEYS]
    versions = texts.groupBy("id", "changed_at").agg(*[F.max(F.struct("export_ts", f))[f].alias(f) for f in fields])
    return history.field_changes(versions, "id", "changed_at", fields)


PRODUCT_CHANGE_LOG_SQL = """
WITH t AS (
  SELECT id, changed_at, export_ts, record_kind, w_nbr, name, admission_number, producing_country_key,
         exhaustion_deadline, soldout_deadline, CAST(is_sale_permission AS VARCHAR) AS is_sale_permission,
         package_insert, termination_reason,
         permission_holder_keys AS holders,
         flatten(list_transform(ingredients, lambda x: coalesce(x.substance_keys, []))) AS substances,
         flatten(list_transform(indications, lambda x: list_transform(coalesce(x.culture, []), lambda y: y.primary_key))) AS cultures,
         flatten(list_transform(indications, lambda x: list_transform(coalesce(x.pest, []), lambda y: y.primary_key))) AS pests
  FROM register_records
), f AS (
  UNPIVOT (
    SELECT id, changed_at, export_ts, rank() OVER (PARTITION BY id, changed_at ORDER BY export_ts DESC) AS age,
           coalesce('=' || record_kind, '') AS record_kind, coalesce('=' || w_nbr, '') AS w_nbr, coalesce('=' || name, '') AS name,
           coalesce('=' || admission_number, '') AS admission_number,
           coalesce('=' || producing_country_key, '') AS producing_country_key,
           coalesce('=' || exhaustion_deadline, '') AS exhaustion_deadline,
           coalesce('=' || soldout_deadline, '') AS soldout_deadline,
           coalesce('=' || is_sale_permission, '') AS is_sale_permission,
           coalesce('=' || package_insert, '') AS package_insert,
           coalesce('=' || termination_reason, '') AS termination_reason,
           '=' || coalesce(array_to_string(list_sort(list_distinct(holders)), ','), '') AS permission_holder_keys,
           '=' || coalesce(array_to_string(list_sort(list_distinct(substances)), ','), '') AS substance_keys,
           '=' || coalesce(array_to_string(list_sort(list_distinct(cultures)), ','), '') AS culture_keys,
           '=' || coalesce(array_to_string(list_sort(list_distinct(pests)), ','), '') AS pest_keys
    FROM t
  ) ON COLUMNS(* EXCLUDE (id, changed_at, export_ts, age)) INTO NAME field VALUE v
), w AS (
  SELECT id, changed_at, field, max(v) AS v FROM f WHERE age = 1 GROUP BY ALL
), p AS (
  SELECT *, lag(v) OVER (PARTITION BY id, field ORDER BY changed_at) AS u FROM w
)
SELECT id, changed_at, field, CASE WHEN u <> '' THEN substr(u, 2) END AS old_value, CASE WHEN v <> '' THEN substr(v, 2) END AS new_value
FROM p WHERE u IS NOT NULL AND u <> v
"""
