"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, from Parquet, and all but the last
return the columns of ``documents``:

    python corpus_pipeline.py TABLES_DIR

Null texts count as empty.  Empty texts are kept once, as copies of one another, and
columns beyond those of ``documents`` are carried along whatever their names.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.llm.columns import set_aside
from emberlake.llm.decontamination import drop_leaked
from emberlake.llm.packing import pack_documents
from emberlake.llm.simhash_dedup import drop_near_duplicates
from emberlake.llm.substring_dedup import ADDED, remove_repeated_passages
from emberlake.llm.toxicity import drop_toxic, train_toxicity
from emberlake.session import run_folder
from emberlake.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, tables_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def remove_known_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages known from earlier ones; those that consisted
    of nothing else go."""

    def cut_texts(rest: DataFrame) -> DataFrame:
        return remove_repeated_passages(rest).filter("n_removed = 0 OR n_removed < n_words").drop(*ADDED)

    cut = set_aside(docs, ADDED.__contains__, cut_texts)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_leaked(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each piece of each document, and where it lies in sequences
    of 2048 tokens."""
    return pack_documents(docs, capacity=2048, end_id=1, with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_known_passages),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_folder(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).show()
