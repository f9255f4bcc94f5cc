"""Spelling variants: words that differ by one letter, grouped under the commonest form.

A word is a path in two tries, one read from its first letter and one from its
last.  The node where a prefix ends and the node where a suffix begins say
together where a word was split.  Two words that differ by one replaced letter
share the pair of nodes around it; a word with one letter more shares the pair
that is left when that letter is skipped with a split of the shorter word.  So
one grouping by pairs of node numbers finds all near words.  A pair fixes all
letters but one, so that a group has at most one word for each letter of the
alphabet and one more, however large the corpus is.

A node's number is a 64-bit hash of the path to it: every task numbers alike,
without a table of nodes.  Two of a billion words would share a wrong pair with
odds of about one in thirty.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhawk.session import ensure_checkpoint_dir

LETTERS = "[A-Za-zÀ-ÿ]+"
LEAST_CHARS, LEAST_COUNT = 5, 3
#: A form must be so many times as common as its variant.
FORM_RATIO = 2
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 120_000
#: Splits of words in one batch of rows.
BATCH_SPLITS = 100_000

#: What a split leaves out: nothing, a letter equal to the one before it, or another letter.
INTACT, SKIPPED_REPEAT, SKIPPED = 0, 1, 2
SPLITS = "before bigint, after bigint, word_no bigint, skips int"

_STEP, _STIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _stir(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _STIR
    x = (x ^ (x >> np.uint64(29))) * _STEP
    return x ^ (x >> np.uint64(32))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words_of, held = re.compile(LETTERS).findall, Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            if text.is_valid:
                held.update(words_of(text.as_py().lower().decode()))  # lower() of bytes changes A-Z only
            if len(held) > HELD_WORDS:
                yield counted()
                held.clear()
    yield counted()


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word (word, n) occurs in the column text; A-Z count as a-z."""
    found = docs.select(F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(_count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def node_numbers(letters: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the trie nodes at each place of each word, its end included: of the prefix before it, and of the suffix after it.

    ``letters`` holds the words' code points one after another.
    """
    ends = np.cumsum(lengths)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(int(lengths.max(initial=0)), _STEP)]), dtype=np.uint64)
    place = np.arange(len(letters)) - np.repeat(ends - lengths, lengths)
    left = np.repeat(lengths, lengths) - 1 - place
    value = _stir(letters.astype(np.uint64) + np.uint64(1))
    forward = np.concatenate([[np.uint64(0)], np.cumsum(value * powers[place], dtype=np.uint64)])
    backward = np.concatenate([[np.uint64(0)], np.cumsum(value * powers[left], dtype=np.uint64)])
    word = np.repeat(np.arange(len(lengths)), lengths + 1)
    at = np.arange(len(word)) - word  # each word has one place more than letters
    return _stir(forward[at] - forward[(ends - lengths)[word]]), _stir(backward[ends[word]] - backward[at])


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All splits of words (word, word_no): intact at every place, and with each letter skipped."""

    def rows(words: list[str], numbers: list[int]) -> Iterator[pa.RecordBatch]:
        lengths = np.array([len(w) for w in words])
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        before, after = node_numbers(letters, lengths)
        word = np.repeat(np.arange(len(words)), lengths)
        at = np.arange(len(letters)) + word
        repeats = np.concatenate([[False], letters[1:] == letters[:-1]]) & (np.concatenate([[-1], word[:-1]]) == word)
        number = np.array(numbers, np.int64)
        columns = (
            np.concatenate([before, before[at]]).view(np.int64),
            np.concatenate([after, after[at + 1]]).view(np.int64),
            np.concatenate([np.repeat(number, lengths + 1), number[word]]),
            np.concatenate([np.full(len(before), INTACT), np.where(repeats, SKIPPED_REPEAT, SKIPPED)]).astype(np.int32),
        )
        whole = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["before", "after", "word_no", "skips"])
        for start in range(0, whole.num_rows, BATCH_SPLITS):
            yield whole.slice(start, BATCH_SPLITS)

    for batch in batches:
        words, numbers, letters = [], [], 0
        for word, number in zip(batch.column(0), batch.column(1)):
            words.append(word.as_py())
            numbers.append(number.as_py())
            letters += len(words[-1])
            if letters > BATCH_SPLITS:
                yield from rows(words, numbers)
                words, numbers, letters = [], [], 0
        if words:
            yield from rows(words, numbers)


def near_words(numbered: DataFrame) -> DataFrame:
    """For each word (word, word_no) that has near words: how many (n_near), and the least number among them (nearest)."""
    member = F.struct("word_no", "skips")
    pairs = numbered.select("word", "word_no").mapInArrow(_split, SPLITS).groupBy("before", "after").agg(F.sort_array(F.collect_list(member)).alias("all"))
    parted = pairs.where(F.size("all") > 1).select(
        "all",
        F.filter("all", lambda m: m.skips != INTACT).alias("skipped"),
        F.filter("all", lambda m: m.skips == SKIPPED).alias("longer"),  # once for each run of a letter: skipping any of them leaves the same word
        F.get(F.filter("all", lambda m: m.skips == INTACT), F.lit(0)).word_no.alias("intact"),
    )
    each = parted.select("skipped", "longer", "intact", F.explode("all").alias("own"))
    shorter = F.when(F.col("own.skips") == SKIPPED, F.col("intact"))
    other = F.get("skipped", F.when(F.get("skipped", F.lit(0)).word_no == F.col("own.word_no"), 1).otherwise(0)).word_no
    whole = F.col("own.skips") == INTACT
    found = each.select(
        F.col("own.word_no").alias("word_no"),
        F.when(whole, F.size("longer")).otherwise(F.size("skipped") - 1 + shorter.isNotNull().cast("int")).alias("near"),
        F.when(whole, F.get("longer", F.lit(0)).word_no).otherwise(F.least(other, shorter)).alias("nearest"),
    )
    return found.where("near > 0").groupBy("word_no").agg(F.sum("near").alias("n_near"), F.min("nearest").alias("nearest"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``forms`` (word_no, form_no) followed to the end: word_no and root_no.

    Each round doubles the steps that a link spans.  A form is at least twice
    as common as its variant, so that six rounds reach the end of any chain.
    """
    links = forms.select("word_no", F.col("form_no").alias("root_no"), F.lit(True).alias("moved")).checkpoint()
    while not links.where("moved").isEmpty():
        further = links.select(F.col("word_no").alias("root_no"), F.col("root_no").alias("next"))
        links = links.join(further, "root_no", "left").select(
            "word_no", F.coalesce("next", "root_no").alias("root_no"), F.col("next").isNotNull().alias("moved")
        ).checkpoint()
    return links.select("word_no", "root_no")


def group_variants(docs: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of the column text with their near words, which differ by one letter put in, left out or replaced.

    Words are runs of Latin letters, with A-Z as a-z, of at least
    ``least_chars`` letters that occur at least ``least_count`` times.  A
    word's form is its commonest near word (of equally common ones the first
    in code-point order), if that is at least twice as common.  Returns word,
    form, root (where forms lead to; the word itself if it has none), n,
    n_near and form_n.  Null texts have no words; repeated rows count each time.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = count_words(docs).where((F.col("n") >= least_count) & (F.char_length("word") >= least_chars))
    # Numbers rise from the commonest word to the rarest, so that the least one among near words is the form.
    words = known.orderBy(F.col("n").desc(), "word").withColumn("word_no", F.monotonically_increasing_id()).checkpoint()
    near = words.join(near_words(words), "word_no", "left")
    forms = words.select(F.col("word").alias("form"), F.col("n").alias("form_n"), F.col("word_no").alias("nearest"))
    formed = near.join(forms, "nearest", "left").withColumn("fits", F.coalesce(F.col("form_n") >= FORM_RATIO * F.col("n"), F.lit(False))).checkpoint()
    roots = last_forms(formed.where("fits").select("word_no", F.col("nearest").alias("form_no")))
    named = roots.join(words.select(F.col("word_no").alias("root_no"), F.col("word").alias("root")), "root_no").select("word_no", "root")
    return formed.join(named, "word_no", "left").select(
        "word", F.when(F.col("fits"), F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(F.col("fits"), F.col("form_n")).alias("form_n"),
    )
