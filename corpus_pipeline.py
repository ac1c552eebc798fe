"""From raw documents to training shards.

Each stage takes (spark, docs, data_dir) and works on what the stage before it
kept. All but the last return documents with their columns unchanged. `run`
writes every stage's result to the shared scratch folder and reads it back, so
a lost executor costs part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontoloom.llm import decontamination, jobs, language_id, mixing, near_dedup, sharding
from ontoloom.llm.textarrays import use_small_batches
from ontoloom.session import scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the language model, trained on the labelled ones, rejects."""
    use_small_batches(spark)
    model = language_id.train_language_model(docs)
    return docs.where(~language_id.identify(docs, model)["rejected"])


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    use_small_batches(spark)
    return near_dedup.without_near_duplicates(docs)


def unseen_by_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited or not."""
    matches = decontamination.benchmark_matches(docs, jobs.table(spark, data_dir, "benchmark"))
    return docs.where(F.size(matches) == 0)


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their weights; documents of small sources may be taken up to three times."""
    return mixing.mixed_documents(docs, jobs.SOURCE_WEIGHTS)


def training_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document a shard, such that shards hold nearly equal bytes."""
    return sharding.with_shards(docs, jobs.SHARDS)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", distinct_documents),
    ("benchmark", unseen_by_benchmark),
    ("mix", weighted_mix),
    ("shards", training_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents table and return the sharded mix."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
