"""The register graph holds every field, and publishing records what was checked."""

from conftest import data_dir

from ontoloom.functions import vocab as V
from ontoloom.operators import register as R
from ontoloom.plans import register_jobs
from pyspark.sql import functions as F


def test_register_graph_holds_every_code_and_linked_substance(spark):
    data = data_dir("sf0.001")
    graph = register_jobs.register_graph_build(spark, data).cache()
    objects = {r.o for r in graph.select("o").distinct().collect()}
    subjects = {r.s for r in graph.select("s").distinct().collect()}
    records = [r.asDict(recursive=True) for r in R.current_records(spark.read.parquet(f"{data}/register_records.parquet")).collect()]
    code = lambda meta, key: f"{V.PPP}code/{meta}/{key}"
    expected = set()
    for r in records:
        expected |= {code(meta, k) for field, meta, _ in register_jobs.PRODUCT_CODES for k in r[field] or [] if k}
        expected |= {r[f].strip() for f in ("admission_number", "package_insert", "termination_reason") if (r[f] or "").strip()}
        for i in r["ingredients"] or []:
            expected |= {V.SUBSTANCE + k for k in i["substance_keys"] or [] if k} | {i["substance_type"]} - {None}
        for i in r["indications"] or []:
            expected |= {code("Obligation", k) for k in i["obligation_keys"] or [] if k}
            expected |= {code("ApplicationArea", k) for k in i["application_area_keys"] or [] if k}
            expected |= {code(m, i[f]) for f, m in (("measure_key", "Measure"), ("time_measure_key", "TimeMeasure")) if i[f]}
            for field, meta in (("culture", "Culture"), ("pest", "Pest")):
                expected |= {code(meta, x["primary_key"]) for x in i[field] or [] if x["primary_key"]}
                expected |= {code("AdditionalText", x["additional_text_key"]) for x in i[field] or [] if x["additional_text_key"]}
    assert expected and expected <= objects
    known = {V.SUBSTANCE + r.primary_key for r in spark.read.parquet(f"{data}/code_lists.parquet").where("meta_name = 'Substance'").collect()}
    assert {o for o in objects if o.startswith(V.SUBSTANCE)} & known <= subjects
