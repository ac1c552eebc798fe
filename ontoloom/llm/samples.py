"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labelled: DataFrame, key: str, label: str, text: str, per_label: int) -> tuple[list, list[str]]:
    """Labels and texts of about `per_label` documents of each label, for training on Spark's driver.

    Documents are chosen by a hash of their key, so the same table always gives
    the same sample and a rare label is not crowded out by a common one. Rows
    without label or text are left out.
    """
    known = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    counts = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    if not counts:
        return [], []
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == value, per_label / n).otherwise(share)
    draw = F.pmod(F.xxhash64(F.lit(3), key), F.lit(1 << 30)) / (1 << 30)
    table = known.where(draw < share).select(key, label, text).toArrow().sort_by([(key, "ascending"), (text, "ascending")])
    return table[label].to_pylist(), table[text].to_pylist()
