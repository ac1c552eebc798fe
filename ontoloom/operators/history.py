"""How rows change over successive snapshots or versions.

`presence_spans` turns many full snapshots into one row per stretch of
snapshots that a row stays in, so every comparison between neighbours, and the
state after any of them, comes from one pass over the data instead of one
comparison per snapshot. `field_changes` lists what differs between a record's
successive versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def presence_spans(snapshots: DataFrame, keys: list[str], step: str) -> DataFrame:
    """One row per distinct `keys` and unbroken run of steps: `keys`, `since` and `until` (both included).

    `step` numbers the snapshots 1, 2, 3, ... without gaps. Repeated rows count
    once. Tasks first collapse their own rows to a set of steps, so a row that
    is repeated very often costs no more in the shuffle than any other.
    """
    runs = snapshots.groupBy(*keys).agg(F.sort_array(F.collect_set(step)).alias("_steps"))
    at = F.col("_steps")
    begins = F.filter(at, lambda x, i: (i == 0) | (F.get(at, i - 1) < x - 1))
    ends = F.filter(at, lambda x, i: (i == F.size(at) - 1) | (F.get(at, i + 1) > x + 1))
    return runs.select(*keys, F.inline(F.arrays_zip(begins.alias("since"), ends.alias("until"))))


def step_changes(spans: DataFrame, last_step: int) -> DataFrame:
    """Rows added and removed at each step that changes anything: `step`, `n_added`, `n_removed`."""
    events = spans.select(F.inline(F.array(
        F.struct(F.col("since").alias("step"), F.lit(1).alias("added"), F.lit(0).alias("removed")),
        F.struct((F.col("until") + 1).alias("step"), F.lit(0).alias("added"), F.lit(1).alias("removed")),
    ))).where(F.col("step") <= last_step)
    return events.groupBy("step").agg(F.sum("added").alias("n_added"), F.sum("removed").alias("n_removed"))


def state_at(spans: DataFrame, step: int) -> DataFrame:
    """The rows of one snapshot."""
    return spans.where((F.col("since") <= step) & (F.col("until") >= step)).drop("since", "until")


def field_changes(versions: DataFrame, key: str, order: str, fields: list[str]) -> DataFrame:
    """Fields that differ from the record's previous version: `key`, `order`, `field`, `old_value`, `new_value`.

    `versions` has one row per `key` and timestamp `order`, with string
    `fields`. Null equals null. Versions are compared within calendar months
    first, and each month's first version with the last one of an earlier
    month, so the versions of one record are spread over tasks however many
    there are.
    """
    v = versions.select(key, order, F.trunc(order, "month").alias("_month"), F.array(*fields).alias("_values"))
    within = Window.partitionBy(key, "_month").orderBy(order)
    months = v.groupBy(key, "_month").agg(F.max_by("_values", order).alias("_last"))
    earlier = months.select(key, "_month", F.lag("_last").over(Window.partitionBy(key).orderBy("_month")).alias("_earlier"))
    compared = v.withColumn("_before", F.lag("_values").over(within)).join(earlier, [key, "_month"]) \
        .withColumn("_before", F.coalesce("_before", "_earlier")).where(F.col("_before").isNotNull())
    pairs = F.array(*[
        F.struct(F.lit(f).alias("field"), F.get("_before", F.lit(i)).alias("old_value"), F.get("_values", F.lit(i)).alias("new_value"))
        for i, f in enumerate(fields)
    ])
    return compared.select(key, order, F.inline(F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))))
