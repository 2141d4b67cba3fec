"""Corpus queries: each applies one operator to its whole table in a folder of
Parquet tables and returns the result per document or conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.completion_packing import pack_by_completion
from emberlake.llm.decontamination import find_leaks
from emberlake.llm.divergence import source_divergence
from emberlake.llm.lm_scoring import score_fluency, train_language_model
from emberlake.llm.packing import pack_documents
from emberlake.llm.quality_ledger import fails, store_ledger
from emberlake.llm.sharding import assign_shards
from emberlake.llm.simhash_dedup import near_duplicate_groups
from emberlake.llm.substring_dedup import remove_repeated_passages
from emberlake.llm.token_files import read_token_index, write_token_files
from emberlake.llm.toxicity import score_toxicity, train_toxicity
from emberlake.llm.vector_clusters import cluster_vectors
from emberlake.session import run_folder
from emberlake.sources.tables import read_table


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of 50 words known from an
    earlier one are gone."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of each document: SimHash over four-word shingles,
    linked at up to four differing bits."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), capacity=2048, end_id=1)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document.  A third of the ids is held out: their labels
    are not learned from, so they show how good the scores are."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    machine = train_toxicity(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    return score_toxicity(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document in a shuffle over 40 shards whose row
    counts differ by at most one."""
    return assign_shards(read_table(spark, tables_dir, "documents"), shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of each document, read from the ledger
    that this run stores."""
    ledger = store_ledger(read_table(spark, tables_dir, "documents"), run_folder(spark, "quality-ledger"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails("base").alias("base_failed"),
        (~fails("v2")).alias("kept"),
        "failures",
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to compressed plane files, and return
    what reading them back finds."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, end_id=0)
    return read_token_index(spark, path)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the most similar window."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return find_leaks(docs, items).drop("text_key")


def fluency_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of each document under a model of all of them."""
    docs = read_table(spark, tables_dir, "documents")
    return score_fluency(docs, *train_language_model(docs))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of each embedding after three rounds with 16 centroids."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"), clusters=16, rounds=3)


def densest_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in as few sequences of 2048 tokens as can be found."""
    return pack_by_completion(read_table(spark, tables_dir, "documents"), capacity=2048, end_id=0)


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
