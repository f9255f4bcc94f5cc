"""Finds benchmark questions in documents, also with other numbers, names or units filled in.

Numbers, names and units become typed placeholders, one for each whole number
and each run of name words.  Windows of the resulting template words are hashed
and joined with those of the benchmark.  Windows that match at one offset, or at
neighbouring ones if words were put in or left out, belong to one copy of the
item; it counts if it covers enough of the item and if its slots are consistent,
that is, if the same value of the item always has the same value in the document.

A capital at the start of a sentence may begin a name or any other word, so
documents have a placeholder there.  Items are also read in lower case, to match
documents without capitals.  An item that is shorter than a window says too
little without its values, so it must occur word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.llm.text import let, split_words, window_hashes

WINDOW_WORDS = 8
PIECE_WINDOWS = 32
#: The share of an item's windows that a document must hold.
LEAST_SHARE = 0.5
#: Benchmarks of up to so many windows (24 MB) are sent to every executor; larger ones are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

UNITS = (
    "mm", "cm", "m", "km", "g", "kg", "mg", "lb", "oz", "ml", "l", "s", "sec", "min", "h", "hr", "hours", "minutes", "seconds", "days",
    "miles", "feet", "inches", "meters", "metres", "grams", "pounds", "dollars", "euros", "cents", "percent",
)
#: A capitalised word within a sentence; NAME marks it when letters are lower-cased.
NAMES, NAME = r"(?<=[\p{Ll}\p{N},;]\x20)(?=\p{Lu}\p{Ll})", "\x01"
#: Any other capitalised word: it starts a sentence, and may be a name.
STARTS, START = r"(?<![\p{L}\p{N}\x01\x02])(?=\p{Lu}\p{Ll})", "\x03"
#: What parts the digits of one number, and the words of one name; JOINT takes its place.
IN_NUMBER, IN_NAME, JOINT = r"(?<=\p{N})[.,](?=\p{N})", r"(\p{Lu}\p{Ll}\p{L}*)[\x20\-](?=\p{Lu}\p{Ll})", "\x02"
SEPARATORS = r"[^\p{L}\p{N}\x01-\x03]+"


def marked_words(text: Column) -> Column:
    """The lower-case words of a text, names with a mark before them; a whole number or name is one word."""
    joined = F.regexp_replace(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), IN_NUMBER, JOINT), IN_NAME, f"$1{JOINT}")
    marked = F.regexp_replace(F.regexp_replace(joined, NAMES, NAME), STARTS, START)
    return split_words(F.lower(marked), SEPARATORS, None)


def is_slot(word: Column) -> Column:
    """Whether a marked word is a number, a name or a unit whose value must be consistent; the start of a sentence may be no name."""
    return ((word < ":") & ~word.startswith(START)) | word.isin(*UNITS)


def template_word(word: Column) -> Column:
    """A marked word, or the placeholder of its kind."""
    return F.when(word < ":", F.when(word >= "0", "<number>").otherwise("<name>")).when(word.isin(*UNITS), "<unit>").otherwise(word)


def pieces(words: Column) -> Column:
    """``words`` in overlapping pieces of PIECE_WINDOWS windows, each with the place where it starts.

    The row of a window holds its piece, not the whole text, so that work and
    memory grow in line with a text's length.
    """
    def cut(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS, F.lit(PIECE_WINDOWS))
        length = PIECE_WINDOWS + WINDOW_WORDS - 1
        return F.when(F.size(words) >= WINDOW_WORDS, F.transform(starts, lambda s: F.struct(s.alias("start"), F.slice(words, s + 1, length).alias("words"))))

    return let(words, cut)


def template_windows(texts: DataFrame, *keep: str) -> DataFrame:
    """A row for each window of ``texts``: its template's hash, its place ``at`` in the text, and its piece with its place there."""
    cut = texts.select(*keep, F.inline(pieces(marked_words(F.col("text")))))
    hashes = window_hashes(F.transform("words", template_word), WINDOW_WORDS)
    return cut.select(*keep, "start", "words", F.posexplode(hashes).alias("within", "hash")).withColumn("at", F.col("start") + F.col("within"))


def slots() -> Column:
    """The window's slots in their places, null for other words."""
    return F.transform(F.slice("words", F.col("within") + 1, WINDOW_WORDS), lambda w: F.when(is_slot(w), w))


def item_readings(benchmark: DataFrame) -> DataFrame:
    """Each item (item_id, text) as it is written and in lower case."""
    readings = F.array_distinct(F.array(F.col("text").cast("string"), F.lower(F.col("text").cast("string"))))
    return benchmark.select("item_id", "text").distinct().select("item_id", F.posexplode(readings).alias("reading", "text"))


def exact_words(text: Column) -> Column:
    """The lower-case words of a text, without placeholders."""
    return split_words(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+", None)


def find_short_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """The items of fewer words than a window that ``docs`` hold word for word, or None if there are no such items."""
    whole = benchmark.where(F.size(marked_words(F.col("text"))) < WINDOW_WORDS).select("item_id", exact_words(F.col("text")).alias("words"))
    sizes = [r.size for r in whole.select(F.size("words").alias("size")).distinct().collect() if r.size]
    if not sizes:
        return None

    def hashes(words: Column, size: int) -> Column:
        return F.transform(window_hashes(words, size), lambda h, i: F.struct(F.lit(size).alias("size"), h.alias("hash"), i.alias("at")))

    def windows(words: Column) -> Column:
        return let(words, lambda w: F.flatten(F.array(*(hashes(w, n) for n in sizes))))

    items = whole.select("item_id", F.size("words").alias("words"), F.inline(windows(F.col("words")))).where("size = words").select("item_id", "size", "hash").distinct()
    found = docs.select("doc_id", F.inline(windows(exact_words(F.col("text"))))).join(items, ["size", "hash"])
    return found.groupBy("doc_id", "item_id").agg(F.lit(1.0).alias("share"), F.min("at").alias("first_word"))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items (item_id, text) that ``docs`` (doc_id, text) hold.

    Returns doc_id, item_id, share (of the item's windows) and first_word (of
    the match, words counted from 0), one row for each document and item.
    A number or name counts as one word.  Items of fewer words than a window
    match only word for word, and first_word then counts each part of a number
    or name.  Null or empty texts match nothing.  Repeated rows of a document
    or an item count once.
    """
    item = ["item_id", "reading"]
    items = template_windows(item_readings(benchmark), *item).select(*item, "hash", F.col("at").alias("item_at"), slots().alias("item_slots"))
    sizes = items.groupBy(item).agg(F.countDistinct("item_at").alias("windows"))
    items = items.join(F.broadcast(sizes), item)
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    offset = F.col("at") - F.col("item_at")
    hits = template_windows(docs, "doc_id").join(items, "hash").select(
        "doc_id", *item, "windows", offset.alias("offset"), "item_at",
        F.filter(F.arrays_zip(F.col("item_slots").alias("item"), slots().alias("doc")), lambda x: x["item"].isNotNull() & x["doc"].isNotNull()).alias("slots"),
    )
    # Offsets of one copy are judged alone and with their neighbours: each lies in two ranges that overlap by half.
    reach = F.ceil(F.col("windows") / 8) + 1
    near = F.floor(F.col("offset") / reach)
    ranges = F.array(F.struct(F.lit(True).alias("alone"), F.col("offset").alias("range")), *(F.struct(F.lit(False).alias("alone"), (near + i).alias("range")) for i in (0, 1)))
    copies = hits.select("*", F.inline(ranges)).groupBy("doc_id", *item, "windows", "alone", "range").agg(
        F.countDistinct("item_at").alias("matched"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
        F.min(F.struct("item_at", "offset"))["offset"].alias("offset"),
    )
    consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda x: x["item"])))
    found = (
        copies.where(consistent & (F.col("matched") >= LEAST_SHARE * F.col("windows")))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct((F.col("matched") / F.col("windows")).alias("share"), F.col("offset").alias("first_word"))).alias("best"))
        .select("doc_id", "item_id", "best.share", "best.first_word")
    )
    short = find_short_items(docs, benchmark)
    return found if short is None else found.unionByName(short)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = find_contamination(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
