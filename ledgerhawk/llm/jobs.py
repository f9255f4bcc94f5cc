"""Text jobs over a folder of input tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhawk.llm import class_model, decontaminate, jaccard_join, language_id, license_scan, line_dedup, line_quality, packing, token_alignment, token_count, token_files, toxicity
from ledgerhawk.session import scratch_dir


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures every document and says which to keep once bad lines are gone."""
    return line_quality.clean_documents(_read(spark, folder, "documents")).drop("clean_text")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into sequences of 2048 tokens: where each piece lies, with a digest of its ids."""
    return packing.piece_digests(packing.pack_documents(_read(spark, folder, "documents")))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document with a class-based language model learned from six in seven of them."""
    return class_model.score_texts(_read(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, also with other numbers, names or units."""
    return decontaminate.find_contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by its text, its declared language and its source."""
    return language_id.identify_languages(language_id.of_documents(_read(spark, folder, "documents")))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, by its text, markup and address."""
    return language_id.identify_languages(language_id.of_pages(_read(spark, folder, "pages"))).withColumnRenamed("doc_id", "page_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds 1024 tokens."""
    return token_count.count_tokens(_read(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    return license_scan.scan_licenses(_read(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the documents that repeats an earlier one exactly or but for one edit."""
    return line_dedup.find_repeated_lines(_read(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.near_duplicates(_read(spark, folder, "documents"))


def binary_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids as binary files, reads them back and gives each document's place and digest."""
    files = token_files.write_tokens(_read(spark, folder, "documents"), scratch_dir(spark, "tokens"))
    return token_files.token_digests(token_files.read_tokens(files))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document, and how common their links are."""
    return token_alignment.align_tokens(_read(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of four in five documents."""
    docs = _read(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.learn(docs, _read(spark, folder, "labels")))
