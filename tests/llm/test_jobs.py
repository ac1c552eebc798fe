"""The ready-made jobs and the pipeline over the stored tables: columns, rows and held-out parts."""

import zlib

import pytest
from conftest import data_dir

import corpus_pipeline
from ontoloom.llm import jobs

COLUMNS = {
    jobs.archive_pages: ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
    jobs.document_toxicity: ["doc_id", "held_out", "score", "predicted"],
    jobs.document_quality: ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    jobs.source_mix: ["doc_id", "size", "source_size", "target", "taken"],
}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda j: j.__name__)
def test_jobs_return_a_row_for_each_row_of_their_table(spark, job):
    folder = data_dir("sf0.001")
    found, table = job(spark, folder), "pages" if job is jobs.archive_pages else "documents"
    assert found.columns[: len(COLUMNS[job])] == COLUMNS[job]
    assert found.count() == spark.read.parquet(f"{folder}/{table}.parquet").count()
    if "held_out" in found.columns:
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found.select("doc_id", "held_out").collect())


def test_pipeline_keeps_the_columns_of_documents(spark):
    documents = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    shards = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert shards.columns[: len(documents.columns)] == documents.columns and 0 < shards.count()
    assert shards.select("doc_id").distinct().join(documents, "doc_id").count() == shards.select("doc_id").distinct().count()
