"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, as it wrote them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhawk.llm import decontaminate, jaccard_join, language_id, line_dedup, packing
from ledgerhawk.session import scratch_dir


def keep_identified_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language can't be told."""
    return language_id.keep_identified(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that an earlier line has already, exactly or but for one edit.

    Short lines stay: brackets, headings and answers belong to their text however often they occur.
    """
    return line_dedup.remove_repeated_lines(docs, line_dedup.LEAST_CHARS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("keep identified languages", keep_identified_languages),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("pack sequences", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``; each result is written to the shared scratch folder and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    base = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{base}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
