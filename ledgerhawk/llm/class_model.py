"""Scores texts with a class-based bigram model whose classes come from exchange clustering.

The probability of a word is that of its class after the class before, times
that of the word within its class.  The most frequent words are clustered one
by one; all others go with their ending, so that every word has a class.
Exchange clustering moves one of these units at a time to the class that makes
the training text most probable.

Spark counts words and pairs of units over all training texts.  The clustering
itself sees a table of pair counts whose size is fixed by the number of units.
Word counts may be many: those of the most frequent words go to every worker,
and those of the rest are joined.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhawk.session import ensure_checkpoint_dir

#: Units of the clustering: so many frequent words, and so many groups of endings for the others.
OWN_UNITS, ENDINGS = 1024, 1024
ENDING_BYTES = 3
CLASSES = 64
SWEEPS = 6
#: Frequent words whose counts every worker holds.
HELD_WORDS = 200_000
#: Words that a task counts before it passes them on.
COUNTED = 1_000_000
END = b""  # stands for the end of a text; no word is empty

COUNTS = "word binary, n bigint"
PAIRS = "pair int, n bigint"
PARTS = "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, logs double, fixed double, word binary, n bigint"


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, with A-Z as a-z, and the end."""
    return [*(text or b"").lower().split(), END]


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in seven, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _rows(*columns, names: str) -> pa.RecordBatch:
    schema = {"COUNTS": [("word", pa.binary()), ("n", pa.int64())], "PAIRS": [("pair", pa.int32()), ("n", pa.int64())]}[names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, schema)], names=[n for n, _ in schema])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(tokens(text.as_py()))
            if len(counts) > COUNTED:
                yield _rows(list(counts), list(counts.values()), names="COUNTS")
                counts = Counter()
    if counts:
        yield _rows(list(counts), list(counts.values()), names="COUNTS")


@dataclass
class Units:
    """The frequent words by rank with their counts; the first ``OWN_UNITS`` are units of their own."""

    rank: dict[bytes, int]

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's rank, or -1, and its unit."""
        get = self.rank.get
        ranks = np.array([get(w, -1) for w in words], np.int64)
        units = ranks.copy()
        for i in np.flatnonzero((ranks < 0) | (ranks >= OWN_UNITS)).tolist():
            units[i] = OWN_UNITS + zlib.crc32(words[i][-ENDING_BYTES:]) % ENDINGS
        return ranks, units


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each unit, from the counts ``pairs[a, b]`` of unit b after unit a.

    Each unit in turn moves to the class where the training text's likelihood
    is greatest, with all others where they are, until none moves or the
    sweeps are over.
    """
    def log(x):
        return x * np.log(np.maximum(x, 1e-300))

    pairs = pairs.astype(np.float64)
    left, right = pairs.sum(axis=1), pairs.sum(axis=0)
    order = np.argsort(-(left + right), kind="stable")
    of = np.empty(len(pairs), np.int64)
    of[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    sums = np.stack([member.T @ left, member.T @ right])
    for _ in range(sweeps):
        moved = 0
        for u in order[(left + right)[order] > 0]:
            old, own = of[u], pairs[u, u]
            after = np.bincount(of, pairs[u], classes)
            before = np.bincount(of, pairs[:, u], classes)
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            sums[0, old] -= left[u]
            sums[1, old] -= right[u]
            diagonal, rows, columns = np.diag(table), table + after, table + before[:, None]
            gain = (log(rows) - log(table)).sum(axis=1) + (log(columns) - log(table)).sum(axis=0)
            gain -= log(diagonal + after) + log(diagonal + before) - log(diagonal)
            gain += log(diagonal + after + before + own)
            gain -= log(sums[0] + left[u]) - log(sums[0]) + log(sums[1] + right[u]) - log(sums[1])
            new = int(np.argmax(gain))
            if gain[new] <= gain[old] + 1e-9:
                new = old
            of[u] = new
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            sums[0, new] += left[u]
            sums[1, new] += right[u]
            moved += new != old
        if not moved:
            break
    return of


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores ``docs`` (doc_id, text) with a model learned from those that aren't held out.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (those
    seen in training), train_tokens, base_score (log10 probability by smoothed
    word frequencies), score (log10 probability by the class model) and
    perplexity (by the class model, per token).  A null or empty text is its
    end alone; repeated rows are scored each.  Without training texts, both
    models know nothing and give each token the same probability.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").cast("binary").alias("text"), held_out().alias("held_out"))
    training = texts.where(~F.col("held_out")).select("text")
    counts = training.mapInArrow(_count_words, COUNTS).groupBy("word").agg(F.sum("n").alias("n")).checkpoint()

    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = counts.orderBy(F.desc("n"), "word").limit(HELD_WORDS).collect()
    held = np.array([r.n for r in frequent], np.int64)
    units = spark.sparkContext.broadcast(Units({bytes(r.word): i for i, r in enumerate(frequent)}))
    size = OWN_UNITS + ENDINGS

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size * size, np.int32)
        for batch in batches:
            for text in batch.column(0):
                found = units.value.of([END, *tokens(text.as_py())])[1]
                np.add.at(table, found[:-1] * size + found[1:], 1)
        at = np.flatnonzero(table)
        yield _rows(at.astype(np.int32), table[at].astype(np.int64), names="PAIRS")

    counted = training.mapInArrow(count_pairs, PAIRS).groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size, np.int64)
    pairs[counted.column("pair").to_numpy()] = counted.column("n").to_numpy()
    pairs = pairs.reshape(size, size)
    of = exchange(pairs)

    # The probability of a class after another, and what words of a class share: all its tokens, words and one unknown word.
    member = np.eye(CLASSES)[of]
    class_pairs, class_tokens = member.T @ pairs @ member, member.T @ pairs.sum(axis=0)
    share = (class_tokens + 1) / (class_tokens.sum() + CLASSES)
    step = np.log10((class_pairs + share) / (class_pairs.sum(axis=1, keepdims=True) + 1))
    own = [bytes(r.word) for r in frequent[:OWN_UNITS]]
    ending = F.crc32(F.substring("word", -ENDING_BYTES, ENDING_BYTES)) % ENDINGS
    words_of = np.bincount(of[: len(own)], minlength=CLASSES)
    for r in counts.groupBy(ending.alias("ending")).agg(F.count(F.lit(1)).alias("n")).collect():
        words_of[of[OWN_UNITS + r.ending]] += r.n
    for word in own:  # they were counted with their ending too
        words_of[of[OWN_UNITS + zlib.crc32(word[-ENDING_BYTES:]) % ENDINGS]] -= 1
    within = np.log10(class_tokens + words_of + 1)
    count_logs = np.log10(held + 1.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        row = TaskContext.get().partitionId() << 40
        names = [x.split()[0] for x in PARTS.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.int64()]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for doc, text, out in zip(*(part.column(i).to_pylist() for i in range(3))):
                    words = tokens(text)
                    ranks, found = units.value.of(words)
                    classes, known = of[found], ranks[ranks >= 0]
                    fixed = step[np.concatenate([of[:1] if not own else of[units.value.of([END])[1]], classes[:-1]]), classes].sum() - within[classes].sum()
                    rows.append((row, doc, out, len(words), len(known), count_logs[known].sum(), fixed, None, None))
                    rare = Counter(words[i] for i in np.flatnonzero(ranks < 0).tolist())
                    rows += [(row, None, None, None, None, None, None, word, n) for word, n in rare.items()]
                    row += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    parts = texts.select("doc_id", "text", "held_out").mapInArrow(score, PARTS)
    rare = counts.select("word", F.col("n").alias("seen"))
    joined = parts.join(rare, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.coalesce(F.sum(F.when(F.col("seen") > 0, F.col("n"))), F.lit(0))).alias("n_known"),
        (F.max("logs") + F.coalesce(F.sum(F.col("n") * F.log10(F.col("seen") + 1)), F.lit(0.0))).alias("logs"),
        F.max("fixed").alias("fixed"),
    )
    score_ = F.col("logs") + F.col("fixed")
    return joined.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        score_.alias("score"), F.pow(F.lit(10.0), -score_ / F.col("n_tokens")).alias("perplexity"),
    )
