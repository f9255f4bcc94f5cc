"""Identifies the language of documents by weighing several kinds of evidence.

Bayes' rule combines the likelihood of the text under a model of three-letter
runs for each language; the language that markup declares; and how often the
languages occur at the document's host.  A host's frequencies are smoothed by
those of its address suffix, and these by those of all documents, so that a
small host leans on its surroundings.  The frequencies come from one grouped
aggregation over all documents.

The models of runs are fitted on a bounded sample of the rows that declare each
language, however rare it is; everything else uses all rows.  A declared
language that is another one under a wrong name gives itself away: a more common
language's model then explains it as well as its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.session import ensure_checkpoint_dir

#: About so many rows of each declared language are sampled to fit its model of runs.
SAMPLE_ROWS = 2000
#: Fewer rows than these can't teach a language.
LEAST_ROWS = 4
RUN_BITS = 15
#: Runs overlap and so repeat evidence: the text's log-likelihood counts for this part.
TEXT_WEIGHT = 0.1
#: How often a declared language is right.
DECLARED_RIGHT = 0.9
#: Documents' worth of its surroundings that a host or suffix starts with.
PRIOR_DOCS = 20.0
LEAST_CONFIDENCE = 0.5

RUNS = "language string, half boolean, run int, n bigint"
EVIDENCE = "doc_id bigint, declared string, suffix string, host string, letters bigint, fit array<double>"

#: Letters in lower case; all else is a blank.
_LETTER = np.full(256, 32, np.uint32)
_LETTER[ord("a") : ord("z") + 1] = _LETTER[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[128:] = np.arange(128, 256)


def letter_runs(text: str | None) -> tuple[np.ndarray, int]:
    """The hashed three-byte runs of a text's letters, without those within blanks, and the number of letters."""
    letters = _LETTER[np.frombuffer((text or "").lower().encode("utf-8"), np.uint8)]
    padded = np.concatenate([[np.uint32(32)], letters, [np.uint32(32)]])
    runs = padded[:-2] | padded[1:-1] << np.uint32(8) | padded[2:] << np.uint32(16)
    runs = runs[padded[1:-1] != 32]
    return (runs * np.uint32(2_654_435_761)) >> np.uint32(32 - RUN_BITS), len(runs)


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, bool], np.ndarray] = {}
    for batch in batches:
        for language, half, text in zip(*(c.to_pylist() for c in batch.columns)):
            own = counts.setdefault((language, half), np.zeros(1 << RUN_BITS, np.int64))
            own += np.bincount(letter_runs(text)[0], minlength=1 << RUN_BITS)
    for (language, half), own in counts.items():
        at = np.flatnonzero(own)
        columns = [pa.array([language] * len(at), pa.string()), pa.array([half] * len(at), pa.bool_()), pa.array(at, pa.int32()), pa.array(own[at])]
        yield pa.RecordBatch.from_arrays(columns, names=["language", "half", "run", "n"])


def sample_languages(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``rows`` rows of each language in ``labelled`` (doc_id, text, declared), or all if it has fewer.

    A row is taken if its hash lies below its language's share, so no rows are
    sorted or brought together.  Adds half, which deals the sample in two.
    """
    common = labelled.where(F.col("declared").isNotNull()).groupBy("declared").count().where(F.col("count") >= LEAST_ROWS).collect()  # a short row for each language
    share = F.create_map(*(F.lit(x) for r in common for x in (r.declared, min(1.0, rows / r["count"])))) if common else F.lit(None).cast("map<string,double>")
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30))
    taken = labelled.where(chance / (1 << 30) < F.try_element_at(share, F.col("declared")))
    return taken.select("declared", (F.pmod(F.xxhash64("text", "doc_id"), F.lit(2)) == 0).alias("half"), "text")


def _log_shares(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 0.5) / (counts + 0.5).sum())


def fit_runs(labelled: DataFrame) -> dict[str, np.ndarray]:
    """For each language in ``labelled`` (doc_id, text, declared), the log-probability of each run.

    A language counts if what half its sample teaches explains the other half
    better than every more common language does; else it is one of those under
    a wrong name.
    """
    found = sample_languages(labelled).mapInArrow(_count_runs, RUNS).groupBy("language", "half", "run").agg(F.sum("n").alias("n")).toPandas()
    counts: dict[str, np.ndarray] = {}
    for (language, half), own in found.groupby(["language", "half"]):
        counts.setdefault(language, np.zeros((2, 1 << RUN_BITS)))[int(half), own.run] = own.n
    models: dict[str, np.ndarray] = {}
    for language, (first, second) in sorted(counts.items(), key=lambda x: (-x[1].sum(), x[0])):
        own = first @ _log_shares(second) + second @ _log_shares(first)
        if all(own > (first + second) @ other for other in models.values()):
            models[language] = _log_shares(first + second)
    return dict(sorted(models.items()))


def _log_sum(values: list[Column]) -> Column:
    """The logarithm of a sum, from the logarithms of its parts."""
    most = F.greatest(*values) if len(values) > 1 else values[0]
    return most + F.log(reduce(lambda a, b: a + b, (F.exp(v - most) for v in values)))


def identify_languages(docs: DataFrame, models: dict[str, np.ndarray] | None = None) -> DataFrame:
    """The language of each of ``docs`` (doc_id, text, declared, suffix, host).

    ``declared``, ``suffix`` and ``host`` may be null or empty: that evidence
    is then missing.  Returns doc_id, language, confidence (its posterior
    probability) and kept: false if the text has no letter or no language
    reaches a confidence of one half.  Repeated rows are judged each.  Without
    any row that declares a language, none can be told and nothing is kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    models = fit_runs(docs) if models is None else models
    if not models:
        return docs.select(F.col("doc_id").cast("bigint"), F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("kept"))
    languages, table = list(models), np.stack(list(models.values()), axis=1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, fits = [], []
            for text in batch.column(4):
                runs, n = letter_runs(text.as_py())
                fit = np.bincount(runs, minlength=1 << RUN_BITS) @ table if n > 1 << RUN_BITS else table[runs].sum(axis=0)
                letters.append(n)
                fits.append((fit - fit.max()) * TEXT_WEIGHT)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(letters, pa.int64()), pa.array(fits, pa.list_(pa.float64()))], names=[x.split()[0] for x in EVIDENCE.split(", ")])

    place = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("suffix", "host")]
    given = docs.select(F.col("doc_id").cast("bigint"), F.col("declared").cast("string"), *place, F.col("text").cast("string"))
    evidence = given.mapInArrow(weigh, EVIDENCE).checkpoint()

    each = range(len(languages))
    by_text = [F.col("fit")[i] for i in each]
    share = [F.exp(f - _log_sum(by_text)) for f in by_text]
    hosts = evidence.where("letters > 0").groupBy("suffix", "host").agg(*(F.sum(share[i]).alias(f"host_{i}") for i in each))
    suffixes = hosts.groupBy("suffix").agg(*(F.sum(f"host_{i}").alias(f"suffix_{i}") for i in each))
    totals = suffixes.agg(*(F.coalesce(F.sum(f"suffix_{i}"), F.lit(0.0)) for i in each)).first()

    def smoothed(kind: str, i: int, wider: Column) -> Column:
        own = [F.coalesce(F.col(f"{kind}_{j}"), F.lit(0.0)) for j in each]
        return (own[i] + PRIOR_DOCS * wider) / (reduce(lambda a, b: a + b, own) + PRIOR_DOCS)

    overall = [(t + 1) / (sum(totals) + len(languages)) for t in totals]
    joined = evidence.join(hosts.withColumn("known_host", F.lit(True)), ["suffix", "host"], "left").join(suffixes, "suffix", "left")
    wrong = (1 - DECLARED_RIGHT) / max(1, len(languages) - 1)
    scores = [
        F.col("fit")[i]
        + F.log(smoothed("host", i, smoothed("suffix", i, F.lit(overall[i]))))
        + F.when(F.col("declared") == languages[i], np.log(DECLARED_RIGHT)).when(F.col("declared").isin(languages), np.log(wrong or DECLARED_RIGHT)).otherwise(0.0)
        for i in each
    ]
    judged = joined.select("doc_id", "letters", F.array(*scores).alias("scores"))
    best = F.array_max("scores")
    confidence = F.exp(best - _log_sum([F.col("scores")[i] for i in each]))
    named = F.get(F.array(*map(F.lit, languages)), (F.array_position("scores", best) - 1).cast("int"))
    return judged.select(
        "doc_id", F.when(F.col("letters") > 0, named).alias("language"), confidence.alias("confidence"),
        ((F.col("letters") > 0) & (confidence >= LEAST_CONFIDENCE)).alias("kept"),
    )


def of_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang, source) as evidence: lang is the declared language, source the host."""
    return docs.select("doc_id", "text", F.col("lang").alias("declared"), F.regexp_extract("source", r"\.([A-Za-z]+)$", 1).alias("suffix"), F.col("source").alias("host"))


def of_pages(pages: DataFrame) -> DataFrame:
    """Web ``pages`` (page_id, url, html) as evidence; a two-letter folder that begins the path counts as suffix."""
    host = F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1)
    folder = F.regexp_extract("url", r"^[a-z]+://[^/]+/([a-z]{2})(?:[/?#]|$)", 1)
    text = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style|head)\b.*?</\1>|<!--.*?-->", " "), r"<[^>]*>|&\w+;", " ")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]{2})", 1)
    return pages.select(
        F.col("page_id").alias("doc_id"), text.alias("text"), F.nullif(F.lower(declared), F.lit("")).alias("declared"),
        F.when(folder != "", folder).otherwise(F.regexp_extract(host, r"\.([a-z]+)$", 1)).alias("suffix"), host.alias("host"),
    )


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang, source) without those whose language can't be told."""
    rejected = identify_languages(of_documents(docs)).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
