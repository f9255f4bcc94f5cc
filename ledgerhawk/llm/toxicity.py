"""Toxic documents, told by how much better a dictionary of toxic text compresses them than one of ordinary text.

Both dictionaries hold the commonest words of ordinary text.  The toxic one
also has the words that toxic documents use far more often, where the ordinary
one has filler.  So a window of text compresses to the same length with both,
unless it has toxic words: then the toxic dictionary saves a few bytes.

The words are counted in Spark, in a sample of labelled documents.  Another
part of the sample weighs a document's figures (how many windows save two,
three or four bytes, how large their share is, and the mean saving).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.session import ensure_checkpoint_dir

#: Labelled documents of each class to learn from; with fewer, all are taken.
SAMPLE = 20_000
#: One in so many documents of the sample weighs the figures; the others give the dictionaries.
WEIGHING = 4
COMMON_BYTES, TOXIC_WORDS = 60_000, 2_000
#: A toxic word is so many times as frequent in toxic documents, with a deviance that chance hardly gives.
LEAST_RATIO, LEAST_DEVIANCE = 4, 16
SAVED = (2, 3, 4)
#: A window: up to eight words, or pieces of words of up to 40 letters.
WINDOWS = r"(?:\S{1,40}\s*){1,8}"
SEARCH = dict(window_log=18, chain_log=16, hash_log=16, search_log=4, min_match=5, target_length=8, strategy=zstandard.STRATEGY_BTLAZY2)
PLAIN = dict(write_content_size=0, write_checksum=0, write_dict_id=0)


@dataclass
class Model:
    """Text of the two dictionaries, and the weight of each figure, the last for the constant."""

    common: bytes
    toxic: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(2 * len(SAVED) + 2))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    how = zstandard.ZstdCompressionParameters(**SEARCH, **PLAIN)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=how)


class Savings:
    """Bytes that the toxic dictionary saves in each window of a text."""

    def __init__(self, model: Model):
        filler = np.random.Generator(np.random.PCG64(7)).integers(1, 9, len(model.toxic), np.uint8).tobytes()
        self.ordinary, self.toxic = (_compressor(model.common + end).compress for end in (filler, model.toxic))
        self.windows = re.compile(WINDOWS).findall

    def __call__(self, text: str | None) -> np.ndarray:
        windows = [f" {w} ".encode() for w in self.windows((text or "").lower())]
        return np.array([len(self.ordinary(w)) - len(self.toxic(w)) for w in windows], np.int64)

    def figures(self, text: str | None) -> list[float]:
        saved = self(text)
        if not len(saved):
            return [0.0] * (2 * len(SAVED) + 1)
        many = [np.count_nonzero(saved >= least) for least in SAVED]
        return [*np.log1p(many), *(n / len(saved) for n in many), saved.mean()]


def _weigh(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """The figures of each text, with the row's first column."""
    savings = Savings(model)
    for batch in batches:
        figures = [savings.figures(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(figures, pa.list_(pa.float64()))], names=["key", "figures"])


def _likelihood(figures: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(figures @ weights[:-1] + weights[-1], -30, 30)))


def fit_weights(figures: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with weights held towards nought."""
    columns = np.column_stack([figures, np.ones(len(figures))])
    held = np.append(np.ones(figures.shape[1]), 1e-3)
    weights = np.zeros(columns.shape[1])
    for _ in range(25):
        p = _likelihood(figures, weights)
        slope = columns.T @ (p - toxic) + held * weights
        weights = weights - np.linalg.solve((columns * (p * (1 - p))[:, None]).T @ columns + np.diag(held), slope)
    return weights


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Learns from documents whose label (doc_id, toxic) isn't held out, at most ``sample`` of each class, chosen by a hash.

    A document with several labels is toxic if one says so.  Without toxic
    documents all scores are near nought.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    one_each = usable.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = [one_each.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(sample) for kind in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The sample's size is bounded, so that its ids can go to every task.
    rows = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").withColumn("weighing", F.pmod(order, F.lit(1 << 20)) % WEIGHING == 0).checkpoint()

    counted = rows.where(~F.col("weighing"))
    totals = counted.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary")).first()
    words = counted.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))).alias("word"))
    words = words.groupBy("word").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).checkpoint()
    common = [r.word for r in words.where("b > 0").orderBy(F.col("b").desc(), "word").limit(COMMON_BYTES // 4).collect()]
    of_toxic, of_ordinary = F.lit(float(max(1, totals.toxic))), F.lit(float(max(1, totals.ordinary)))

    def share(n: Column, of: Column, whole: Column) -> Column:
        """What ``n`` adds to the deviance from the word's share in all documents."""
        return F.when(n > 0, n * F.log(n / of / (whole / (of_toxic + of_ordinary)))).otherwise(0.0)

    a, b = F.col("a"), F.col("b")
    deviance = 2 * (share(a, of_toxic, a + b) + share(b, of_ordinary, a + b)
                    + share(of_toxic - a, of_toxic, of_toxic + of_ordinary - a - b) + share(of_ordinary - b, of_ordinary, of_toxic + of_ordinary - a - b))
    telling = words.where((a / of_toxic > LEAST_RATIO * b / of_ordinary) & (deviance >= LEAST_DEVIANCE))
    toxic = [r.word for r in telling.orderBy(deviance.desc(), "word").limit(TOXIC_WORDS).collect()]
    # What lies nearest the end of a dictionary costs least to refer to.
    model = Model(*(f" {' '.join(reversed(found))} ".encode()[-COMMON_BYTES:] for found in (common, toxic)))

    weighed = rows.where("weighing").select("toxic", "text").mapInArrow(partial(_weigh, model=model), "key int, figures array<double>").collect()
    if weighed:
        model.weights = fit_weights(np.array([r.figures for r in weighed]), np.array([r.key for r in weighed]))
    return model


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in _weigh(batches, model):
        figures = np.array(batch.column(1).to_pylist(), np.float64).reshape(batch.num_rows, -1)
        scores = _likelihood(figures, model.weights) if batch.num_rows else np.empty(0)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """How likely each whole text of ``docs`` (doc_id, text) is toxic.

    Returns for each row doc_id, held_out (its label was not learned from),
    score from 0 to 1 and predicted, 1 from a score of 0.5.  Null and empty
    texts have no windows and get the score of a text without toxic words.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    scored = texts.mapInArrow(partial(_score, model=model), "doc_id bigint, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
