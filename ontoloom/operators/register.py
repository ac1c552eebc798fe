"""The nested register export: current versions, flattening and mapping.

Register records come as one row per exported record version, with nested
ingredient and indication lists. Current-state selection is an aggregate
(max of an ordered key) followed by a join back, never a window over a
whole id, so one hot id with many rows does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import vocab as V
from ..functions.terms import strip_text

# Version order of a register id: later change, then later export, then the
# greater name and w_nbr (nulls lowest).
WINNER_KEYS = ["changed_at", "export_ts", "name", "w_nbr"]
CHANGE_KEYS = ["changed_at", "export_ts"]
#: Records that a task maps to triples, of which there are about a hundred each.
RECORDS_A_TASK = 5000


def winning_keys(records: DataFrame, keys: list[str] = WINNER_KEYS) -> DataFrame:
    """(id, *keys) of the winning version per id: max of the ordered key struct.

    `max` is algebraic, so the partial aggregate runs map-side and a hot id
    costs one row per partition in the shuffle.
    """
    best = records.groupBy("id").agg(F.max(F.struct(*keys)).alias("_k"))
    return best.select("id", *[F.col("_k")[k].alias(k) for k in keys])


def current_records(records: DataFrame, keys: list[str] = WINNER_KEYS, columns: list[str] | None = None) -> DataFrame:
    """All rows of the winning version per id (several when tied rows differ).

    Only `columns` (all when None) are carried, so the join back and the
    de-duplication of exact repeats do not move the whole nested record.
    The join is on the id and the version keys, so rows of a hot id spread
    over its versions.
    """
    if columns is not None:
        keep = ["id"] + [k for k in keys if k not in columns] + [c for c in columns if c != "id"]
        records = records.select(*keep)
    # Exact copies collapse map-side before any row is shuffled to the join.
    records = records.dropDuplicates()
    win = winning_keys(records, keys).withColumnRenamed("id", "_id")
    for k in keys:
        win = win.withColumnRenamed(k, f"_w_{k}")
    cond = records["id"] == win["_id"]
    for k in keys:
        cond = cond & records[k].eqNullSafe(win[f"_w_{k}"])
    return records.join(win, cond, "left_semi")


def dealt_by_product(records: DataFrame) -> DataFrame:
    """Stored records with stripped ids, all of a product in one task.

    Triples that are mapped from them and keep the `id` can be made distinct
    where they are. They take many times the room of the records in a shuffle,
    so tasks get a limited number of records.
    """
    tasks = max(records.sparkSession.sparkContext.defaultParallelism, records.count() // RECORDS_A_TASK + 1)
    return records.withColumn("id", strip_text("id")).repartition(tasks, "id")


def current_state(records: DataFrame) -> DataFrame:
    """One row per id: the winning version's columns and the number of versions."""
    pick = F.max(F.struct(*WINNER_KEYS, "record_kind")).alias("_w")
    winners = records.groupBy("id").agg(pick)
    versions = records.select("id", *CHANGE_KEYS).distinct().groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    return winners.join(versions, "id").select(
        "id",
        F.col("_w.record_kind").alias("record_kind"),
        F.col("_w.w_nbr").alias("w_nbr"),
        F.col("_w.name").alias("name"),
        F.col("_w.changed_at").alias("changed_at"),
        F.col("_w.export_ts").alias("export_ts"),
        F.col("versions").cast("long"),
    )


def ingredients(records: DataFrame) -> DataFrame:
    """One row per record and ingredient, with its 0-based position."""
    return records.select(
        "id", "export_ts", "changed_at",
        F.posexplode("ingredients").alias("ingredient_pos", "ing"),
    ).withColumn("ingredient_pos", F.col("ingredient_pos").cast("int"))


def ingredient_substances(records: DataFrame) -> DataFrame:
    """Ingredient rows flattened per substance key; an empty key list gives one null key."""
    ing = ingredients(records)
    return ing.select(
        "id", "export_ts", "changed_at", "ingredient_pos",
        F.col("ing.substance_type").alias("substance_type"),
        F.posexplode_outer("ing.substance_keys").alias("substance_pos", "substance_key"),
        F.col("ing.in_percent").alias("in_percent"),
        F.col("ing.in_gramm_per_litre").alias("in_gramm_per_litre"),
    ).withColumn("substance_pos", F.col("substance_pos").cast("int")).select(
        "id", "export_ts", "changed_at", "ingredient_pos", "substance_type", "substance_pos",
        "substance_key", "in_percent", "in_gramm_per_litre",
    )


def indications(records: DataFrame) -> DataFrame:
    """One row per record and indication, with its 0-based position."""
    return records.select(
        "id", "export_ts", "changed_at",
        F.posexplode("indications").alias("indication_pos", "ind"),
    ).withColumn("indication_pos", F.col("indication_pos").cast("int"))


def latest_codes(code_lists: DataFrame) -> DataFrame:
    """The code_lists row with the greatest changed_at per (meta_name, primary_key)."""
    best = code_lists.groupBy("meta_name", "primary_key").agg(F.max("changed_at").alias("_c"))
    return code_lists.join(
        best,
        (code_lists["meta_name"] == best["meta_name"]) & (code_lists["primary_key"] == best["primary_key"])
        & (code_lists["changed_at"] == best["_c"]),
        "left_semi",
    ).dropDuplicates(["meta_name", "primary_key", "changed_at"])


def code_descriptions(codes: DataFrame) -> DataFrame:
    """(meta_name, primary_key, lang, value, code) per description; lang lower-cased, value stripped."""
    d = codes.select("meta_name", "primary_key", F.explode("descriptions").alias("d"))
    return d.select(
        "meta_name", "primary_key",
        F.lower(F.col("d.language")).alias("lang"),
        strip_text(F.col("d.value")).alias("value"),
        F.col("d.code").alias("code"),
    )


def german_names(codes: DataFrame, meta_name: str) -> DataFrame:
    """(primary_key, name_de): smallest stripped non-empty German description of a code list."""
    d = code_descriptions(codes.where(F.col("meta_name") == meta_name))
    return d.where((F.col("lang") == "de") & (F.col("value") != "")).groupBy("primary_key").agg(
        F.min("value").alias("name_de")
    )


def decimal_text(c) -> Column:
    """True when the stripped text is an optional '-', digits, optional '.' and digits."""
    return strip_text(c).rlike(r"^-?[0-9]+(\.[0-9]+)?\z")


UNITS = [
    ("in_percent", "percent", V.UNIT + "PERCENT"),
    ("in_gramm_per_litre", "g/l", V.UNIT + "GM-PER-L"),
]
