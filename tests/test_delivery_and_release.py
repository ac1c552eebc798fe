"""Steps that a run must take besides returning its result: refuse, write and report."""

import logging

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from ontoloom.functions import vocab as V
from ontoloom.operators import validation
from ontoloom.plans import export_jobs

AUDIT = "file_name string, delivery_id long, delivered boolean, n_rows long, batch_ok boolean"


def test_incomplete_delivery_stops_the_run(spark):
    good = ("products_1.csv", 1, True, 5, True)
    export_jobs.require_deliveries_ok(spark.createDataFrame([good], AUDIT))
    rows = [good, ("products_2.csv", 2, True, 5, False), ("codes_2.csv", 2, False, None, False), ("codes_3.csv", 3, True, 0, False)]
    with pytest.raises(RuntimeError, match="2 missing or empty files, first 2:codes_2.csv, 3:codes_3.csv"):
        export_jobs.require_deliveries_ok(spark.createDataFrame(rows, AUDIT))


def test_delivery_run_writes_nothing_when_files_are_missing(spark, tmp_path):
    with pytest.raises(RuntimeError, match="delivery check failed"):
        export_jobs.deliver_exports(spark, data_dir("sf0.001"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def _shapes(spark, *parameters):
    rows = [("ex:S", V.SH + "targetClass", "ex:C", "iri", "", ""), ("ex:S", V.SH + "property", "_:p", "bnode", "", ""),
            ("_:p", V.SH + "path", "ex:name", "iri", "", ""), *parameters]
    return spark.createDataFrame(rows, "s string, p string, o string, o_kind string, o_dt string, o_lang string")


def test_unknown_shape_parameters_raise(spark):
    shapes = _shapes(spark, ("_:p", V.SH + "maxLength", "5", "literal", V.XSD_INTEGER, ""))
    with pytest.raises(ValueError, match="maxLength"):
        validation.validate(shapes, shapes)
    nested = _shapes(spark, ("_:p", V.SH + "qualifiedValueShape", "_:q", "bnode", "", ""),
                     ("_:q", V.SH + "minLength", "5", "literal", V.XSD_INTEGER, ""))
    with pytest.raises(ValueError, match="minLength"):
        validation.validate(nested, nested)


def test_tagged_texts_pass_a_tagged_datatype(spark):
    shapes = _shapes(spark, ("_:p", V.SH + "datatype", V.RDF_LANGSTRING, "iri", "", ""))
    g = spark.createDataFrame([
        ("ex:a", V.RDF_TYPE, "ex:C", "iri", "", ""), ("ex:a", "ex:name", "Name", "literal", V.RDF_LANGSTRING, "de"),
        ("ex:b", V.RDF_TYPE, "ex:C", "iri", "", ""), ("ex:b", "ex:name", "Name", "literal", V.XSD_STRING, "")], shapes.schema)
    assert [r.focus for r in validation.validate(g, shapes).select(F.col("focus")).collect()] == ["ex:b"]
