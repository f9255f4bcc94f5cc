"""Finds license names and texts in documents by diagonal voting.

Every run of k words of every document is hashed and joined with the positions
of the same run in the license templates.  Runs of one copy of a template lie
on one diagonal (position in the document less position in the template), so
diagonals gather votes.  Words put in or left out move the rest of a copy to a
near diagonal; such neighbours are merged before the span is verified by the
share of the template that it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhawk.llm.license_texts import PHRASES, TEXTS
from ledgerhawk.llm.text import let, split_words, window_hashes
from ledgerhawk.session import ensure_checkpoint_dir

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASE_RUN, TEXT_RUN = 2, 5
#: Diagonals so near to the one before belong to one copy.
NEAR = 3
#: The share of a license text's words that a copy must cover.
LEAST_COVERED = 0.7


def license_words(text: Column) -> Column:
    """The lower-case words of a text: runs of digits, letters and characters beyond ASCII."""
    return split_words(F.lower(F.coalesce(text.cast("string"), F.lit(""))), SEPARATORS, None)


def runs(words: Column) -> Column:
    """The hashes of all short runs of words, then those of all long ones; their lengths keep them apart."""
    return F.concat(window_hashes(words, PHRASE_RUN), window_hashes(words, TEXT_RUN))


def short_runs(words: Column) -> Column:
    """How many of the runs are short."""
    return F.greatest(F.size(words) - PHRASE_RUN + 1, F.lit(0))


def template_runs(spark: SparkSession) -> DataFrame:
    """The runs of all templates; their number is fixed by the library's own list of texts."""
    listed = [(i, label, text, exact, PHRASE_RUN if exact else TEXT_RUN) for i, (label, text, exact) in enumerate(
        [(label, phrase, True) for phrase, label in PHRASES.items()] + [(label, text, False) for label, text in TEXTS]
    )]
    templates = spark.createDataFrame(listed, "template int, label string, text string, exact boolean, run int")
    placed = templates.withColumn("words", license_words(F.col("text"))).withColumn("length", F.size("words"))
    columns = ("template", "label", "exact", "length", "run")
    return placed.select(*columns, F.posexplode(window_hashes(F.col("words"), PHRASE_RUN)).alias("template_at", "hash")).where("exact").unionByName(
        placed.select(*columns, F.posexplode(window_hashes(F.col("words"), TEXT_RUN)).alias("template_at", "hash")).where("not exact")
    )


def find_copies(docs: DataFrame) -> DataFrame:
    """Copies of the templates in ``docs`` (doc_id, text): doc_id, label, exact, first_word and the share covered."""
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = let(license_words(F.col("text")), lambda w: F.struct(short_runs(w).alias("short"), runs(w).alias("hashes")))
    exploded = docs.select("doc_id", hashed.alias("runs")).select("doc_id", "runs.short", F.posexplode("runs.hashes").alias("nth", "hash"))
    at = F.when(F.col("exact"), F.col("nth")).otherwise(F.col("nth") - F.col("short"))
    votes = exploded.join(F.broadcast(template_runs(docs.sparkSession)), "hash").groupBy(
        "doc_id", "template", "label", "exact", "length", "run", (at - F.col("template_at")).alias("diagonal")
    ).agg(F.collect_set("template_at").alias("places")).checkpoint()  # the few votes; else the texts are hashed again for each use
    phrases = votes.where(F.col("exact") & (F.size("places") == F.col("length") - F.col("run") + 1)).select(
        "doc_id", "label", "exact", F.col("diagonal").alias("first_word"), F.lit(1.0).alias("covered")
    )
    in_order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > NEAR, F.lit(True))
    merged = votes.where(~F.col("exact")).withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(in_order)).groupBy(
        "doc_id", "template", "label", "exact", "length", "run", "copy"
    ).agg(F.min("diagonal").alias("first_word"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
    words = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.col("run") - 1))))
    texts = merged.select("doc_id", "label", "exact", F.greatest("first_word", F.lit(0)).alias("first_word"), (F.size(words) / F.col("length")).alias("covered"))
    return phrases.unionByName(texts.where(F.col("covered") >= LEAST_COVERED))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licenses named or quoted in each of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places where a license's name stands),
    first_word and last_word (the least and greatest of these, words from 0),
    base_labels, labels (also those of quoted texts; sorted and comma-joined)
    and score, the greatest share of a template that was found.  A null or
    empty text has no words and no labels.  Rows that repeat a doc_id are one
    document, whose words and places are those of all its distinct texts.
    """
    counted = docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("n_words"))
    exact = F.col("exact")
    found = find_copies(docs.select("doc_id", "text")).groupBy("doc_id").agg(
        F.count(F.when(exact, 1)).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).cast("bigint").alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(exact, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("covered").alias("score"),
    )
    return counted.join(found, "doc_id", "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
