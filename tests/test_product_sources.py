"""Product data from several sources, on small register records made up for the tests and on the stored tables."""

from datetime import datetime

import duckdb
import pytest
from conftest import data_dir, rows

from ontoloom.functions import vocab as V
from ontoloom.plans import register_jobs
from pyspark.sql import functions as F

EMPTY = {"id": "p1 ", "record_kind": "Product", "changed_at": datetime(2026, 1, 2), "export_ts": datetime(2026, 1, 3),
         **{c: [] for c in ("product_categories", "formulation_codes", "danger_symbols", "signal_words", "code_r", "code_s",
                            "permission_holder_keys", "ingredients", "indications")}}
CODES = [("CodeR", "r1", "H300"), ("CodeR", "r2", "not an iri"), ("CodeR", "r3", None), ("CodeS", "r1", " P101 ")]


@pytest.fixture
def register(spark, tmp_out):
    """A data folder with the given register records and the codes above."""
    def write(*records):
        for table, found in (
            ("register_records", [EMPTY | r for r in records]),
            ("code_lists", [{"meta_name": m, "primary_key": k, "parent_keys": [], "changed_at": datetime(2026, 1, 1),
                             "descriptions": [{"value": "x", "language": "de", "code": c}]} for m, k, c in CODES]),
        ):
            schema = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").schema
            spark.createDataFrame([[r.get(f.name) for f in schema] for r in found], schema).write.parquet(f"{tmp_out}/{table}.parquet")
        return tmp_out
    return write


def test_register_graph_holds_triples_of_one_product_once(spark, register, tmp_out):
    records = [{"id": i, "ingredients": [{"substance_keys": ["s", "s"], "in_percent": "5"}]} for i in ("p1", " p1")]
    folder = register(*records)
    spark.read.parquet(f"{data_dir('sf0.001')}/permission_holders.parquet").limit(0).write.parquet(f"{folder}/permission_holders.parquet")
    found = register_jobs.register_graph_build(spark, folder)
    assert found.where(F.col("s").startswith(V.PRODUCT) | F.col("s").startswith("_:")).count() == 7
    assert found.count() == found.distinct().count()
