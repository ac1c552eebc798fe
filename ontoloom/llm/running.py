"""Running totals over a globally ordered table, without one task seeing it all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared scratch folder and read it back, so that later steps don't compute it again."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def running_totals(rows: DataFrame, order_by: list[str], totals: dict[str, str]) -> DataFrame:
    """Add to each row the sums over all rows before it.

    `totals` maps new column names to the columns summed. Rows are ordered by
    `order_by`, nulls first; equal rows keep the order they were read in, so a
    key that many rows share is still split over partitions. The rows are
    range-partitioned and written to the shared scratch folder once. Each
    partition then adds up its own rows, and the partitions' totals (one row
    per partition) give where each begins. An empty table gives no rows.
    """
    dealt = rows.withColumn("_read", F.monotonically_increasing_id()).repartitionByRange(*order_by, "_read")
    ordered = stored(dealt.withColumn("_part", F.spark_partition_id()), "ordered")
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier_rows = Window.partitionBy("_part").orderBy(*order_by, "_read").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("_part").agg(*[F.sum(c).alias(f"_{n}") for n, c in totals.items()])
    parts = parts.select("_part", *[F.coalesce(F.sum(f"_{n}").over(earlier_parts), F.lit(0)).alias(f"_{n}") for n in totals])
    return (
        ordered.withColumns({n: F.coalesce(F.sum(c).over(earlier_rows), F.lit(0)) for n, c in totals.items()})
        .join(F.broadcast(parts), "_part")
        .withColumns({n: F.col(n) + F.col(f"_{n}") for n in totals})
        .drop("_part", "_read", *[f"_{n}" for n in totals])
    )
