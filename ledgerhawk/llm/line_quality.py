"""Cleans texts line by line, then rejects documents that lose too much of their text.

Each line is judged on its own: by its punctuation, by signs of a menu and by
phrases of web boilerplate.  Lines that fail are removed.  All of it is one
pass of column expressions over the documents, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.llm.text import BETWEEN_WORDS, let, split_words, window_hashes

#: A document is rejected when lines with more than this share of its characters fail.
MOST_LOST = 0.5
#: A text of fewer words fails.
LEAST_WORDS = 20
#: Repeated passages of so many words count, and may hold this share of a text's words.
REPEAT_WORDS, MOST_REPEATED_PERCENT = 8, 30

#: Phrases that mark a line as part of a page's frame.
BOILERPLATE = (
    "enable javascript", "cookie policy", "accept cookies", "privacy policy", "terms of use", "terms of service",
    "all rights reserved", "click here", "read more", "sign up", "log in", "subscribe to", "lorem ipsum", "skip to content",
)
#: A word with marks that prose doesn't have, or with a mark said twice or more.
ODD_MARKS = r"[#*$%&<>{}\\^~=_@]+(?=[\x20\x09-\x0D]|$)|([!?])\1+"
SEPARATORS = r"[|»›•·]"
MOST_ODD, MOST_SEPARATORS = 0.2, 0.2


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def line_passes(line: Column) -> Column:
    """Whether a line reads as prose; a blank line does."""
    words = _count(line, r"[^\x20\x09-\x0D]+")
    odd = _count(line, ODD_MARKS) > F.greatest(F.lit(1), words * MOST_ODD)
    menu = _count(line, SEPARATORS) > F.greatest(F.lit(2), words * MOST_SEPARATORS)
    boilerplate = F.lower(line).rlike("|".join(BOILERPLATE))
    return ~(odd | menu | boilerplate)


def repeated_words(words: Column, width: int = REPEAT_WORDS) -> Column:
    """How many words lie in runs of ``width`` words that occur more than once in the text."""
    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        again = let(placed, lambda p: F.filter(p, lambda x, i: F.get(p, i - 1)["hash"].eqNullSafe(x["hash"]) | F.get(p, i + 1)["hash"].eqNullSafe(x["hash"])))
        starts = F.array_sort(F.transform(again, lambda x: x["at"]))
        state = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(
            starts, state,
            lambda s, at: F.struct((s["n"] + at + width - F.greatest(s["end"], at)).alias("n"), (at + width).alias("end")),
            lambda s: s["n"],
        )

    return let(window_hashes(words, width), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def clean_documents(docs: DataFrame) -> DataFrame:
    """Cleans ``docs`` (doc_id, text) and judges each.

    Returns doc_id, the measures of the whole text (n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words), base_failed (too short, or too
    much repeated), kept, the share of characters lost, and clean_text, the
    lines that pass.  A null or empty text has no words and fails.  Repeated
    rows are judged each.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    measured = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text",
        let(split_words(F.col("text")), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("words"),
        let(F.split("text", "\n"), lambda lines: F.struct(
            let(F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
            F.array_join(F.filter(lines, line_passes), "\n").alias("clean_text"),
        )).alias("lines"),
    )
    n_words, repeats = F.col("words.n_words").cast("bigint"), F.col("words.n_repeat_words").cast("bigint")
    judged = measured.select(
        "doc_id", n_words.alias("n_words"),
        F.length(F.regexp_replace("text", BETWEEN_WORDS, "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.col("lines.n_dup_lines").cast("bigint").alias("n_dup_lines"), repeats.alias("n_repeat_words"),
        ((n_words < LEAST_WORDS) | (100 * repeats > MOST_REPEATED_PERCENT * n_words)).alias("base_failed"),
        F.when(F.length("text") > 0, 1 - F.length("lines.clean_text") / F.length("text")).otherwise(0.0).alias("lost"),
        F.col("lines.clean_text").alias("clean_text"),
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= MOST_LOST))
