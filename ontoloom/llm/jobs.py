"""Ready-made jobs over a folder of Parquet tables: documents, labels, pages, benchmark.

Each job applies one operator of this package with its usual parameters to a
whole table and returns a narrow row per document or page.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from . import decontamination, language_id, lexical_search, license_scan, main_text, mixing, near_dedup, quality, sharding, token_alignment, token_files, toxicity, warc
from .textarrays import use_small_batches

SHARDS = 24
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(parts: int, part: int) -> Column:
    """True for documents kept back from training, by a checksum of their id; null ids count as the text "null"."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))) % parts == part


def first_columns(rows: DataFrame, *names: str) -> DataFrame:
    """The named columns first, then the others."""
    return rows.select(*names, *[c for c in rows.columns if c not in names])


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and return what the archives say about each."""
    folder = scratch_path(spark, "warc")
    manifest = warc.write_archives(table(spark, data_dir, "pages"), folder)
    found = warc.read_archives(manifest, folder, with_payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model trained on three quarters of the labelled ones."""
    documents = table(spark, data_dir, "documents").withColumn("held_out", held_out(4, 2))
    model = language_id.train_language_model(documents.where("not held_out"))
    return documents.select("doc_id", "held_out", language_id.identify(documents, model).alias("r")).select("doc_id", "held_out", "r.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document and its offending sentences, by a model trained on four fifths of the labels."""
    documents = table(spark, data_dir, "documents").withColumn("held_out", held_out(5, 0))
    labels = table(spark, data_dir, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.train_toxicity_model(toxicity.labelled_documents(documents.where("not held_out"), labels))
    scored = documents.select("doc_id", "held_out", toxicity.score_toxicity(documents, model).alias("r")).select("doc_id", "held_out", "r.*")
    return first_columns(scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")), "doc_id", "held_out", "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicate_classes(table(spark, data_dir, "documents")).select("doc_id", "class_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts, likelihood ratio and verdict for each document; documents labelled good are trusted."""
    trusted = table(spark, data_dir, "labels").where("quality = 1")
    judged = quality.quality_scores(table(spark, data_dir, "documents"), trusted)
    return first_columns(judged, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document, for shards of nearly equal bytes."""
    placed = sharding.document_shards(table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its edit distance and place."""
    documents = table(spark, data_dir, "documents")
    matches = decontamination.benchmark_matches(documents, table(spark, data_dir, "benchmark"))
    return documents.select("doc_id", F.explode(matches).alias("m")).select("doc_id", "m.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    mixed = mixing.mixed_words(table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return first_columns(mixed, "doc_id", "size", "source_size", "target", "taken")


def token_index(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize all documents into compressed files and return each one's place and checksum in them.

    `tokenizer` is the path of a tokenizer definition; by default a byte-level
    one in the folder that the environment variable TOKENIZER_DIR names.
    """
    definition = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)).read_text()
    folder = scratch_path(spark, "tokens")
    manifest = token_files.write_tokens(table(spark, data_dir, "documents"), definition, folder)
    return token_files.read_tokens(manifest, folder, with_ids=False)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page and its length in characters."""
    pages = table(spark, data_dir, "pages")
    return pages.select("page_id", "url", main_text.extract_main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level tokenizer and one of pieces cut each document, and how usual its pairs of tokens are.

    `tokenizers` is the folder of both definitions, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment.token_links(table(spark, data_dir, "documents"), os.path.join(folder, TOKENIZER), os.path.join(folder, PIECES))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
