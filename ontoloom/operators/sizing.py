"""Size checks that guard broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join may broadcast after counting it: about
# 100-200 MB for rows of two or three IRIs, well inside executor memory.
BROADCAST_MAX_ROWS = 1_000_000

# A key is hot if it has more than this share of all rows, so there are at most as many hot keys as its inverse.
HOT_SHARE = 1 / 1000

# Tables up to this size are joined as they are: one task can take all their rows.
ONE_TASK_ROWS = 1_000_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when the frame holds at most `max_rows` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only for a side whose row count is checked to be small.

    Larger sides are left to the planner (sort-merge join, adaptive skew split).
    Use this on materialised frames, since the check runs the frame once.
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def join_spread(rows: DataFrame, values: DataFrame, key: str, n_rows: int, one_task: int = ONE_TASK_ROWS) -> DataFrame:
    """Left join of `rows` with `values`, which has one row per `key`, without one task getting all rows of a hot key.

    Keys with more than HOT_SHARE of the `n_rows` rows are at most
    1 / HOT_SHARE in number. Their values are broadcast and their rows stay
    where they are, as do rows without a key, which have no value; only the
    others are shuffled. With `one_task` rows or fewer
    there is nothing to spread.
    """
    if n_rows <= one_task:
        return rows.join(values, key, "left")
    hot = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > max(1, n_rows * HOT_SHARE)).select(key, F.lit(True).alias("_hot"))
    marked = rows.join(F.broadcast(hot), key, "left")
    stays = F.col("_hot").isNotNull() | F.col(key).isNull()
    at_hot = marked.where(stays).drop("_hot").join(F.broadcast(values.join(F.broadcast(hot.select(key)), key)), key, "left")
    return marked.where(~stays).drop("_hot").join(values, key, "left").unionByName(at_hot)
