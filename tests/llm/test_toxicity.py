"""Toxicity scores on held-out rows; the texts, with made-up rude words among ordinary ones, are invented for the tests."""

import random
import zlib

import numpy as np
import pytest

from ledgerhawk.llm import toxicity

WORDS = "the of and river stone green house walks never under bright morning paper table seven again quiet".split()
RUDE = "snargle blorft grumpkin vexxle drobnik".split()
SCHEMA = "doc_id long, text string, toxic string, score string"


def made_up_rows(n: int = 1200):
    pick = random.Random(11)
    for i in range(n):
        toxic = i % 5 == 0
        words = [pick.choice(WORDS) + pick.choice(["", "", "er", "ing"]) for _ in range(pick.randint(20, 120))]
        for _ in range(pick.randint(2, 6) if toxic else 0):
            words.insert(pick.randrange(len(words)), pick.choice(RUDE))
        yield i, " ".join(words), toxic


@pytest.fixture(scope="module")
def learned(spark):
    rows = list(made_up_rows())
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t, _ in rows], SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, int(toxic)) for i, _, toxic in rows] + [(None, 1), (5, None), (10**6, 1)], "doc_id long, toxic int")
    return rows, docs, labels, toxicity.learn(docs, labels)


def test_held_out_documents_are_told_apart(learned):
    rows, docs, _, model = learned
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    held = [(i, toxic) for i, _, toxic in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert {i for i, r in found.items() if r.held_out} == {i for i, _ in held}
    assert np.mean([found[i].predicted == toxic for i, toxic in held]) > 0.97
    assert all(found[i].predicted == (found[i].score >= 0.5) for i, _ in held)


def test_labels_of_held_out_documents_change_nothing(spark, learned):
    rows, docs, labels, model = learned
    turned = labels.withColumn("toxic", toxicity.F.when(toxicity.held_out(labels.doc_id), 1 - labels.toxic).otherwise(labels.toxic))
    again = toxicity.learn(docs, turned)
    assert (again.common, again.toxic) == (model.common, model.toxic) and np.allclose(again.weights, model.weights)


def test_odd_texts_and_no_labels(spark, learned):
    model = learned[-1]
    odd = [(1, None, None, None), (2, "", None, None), (3, "x" * 300_000, None, None), (None, "blorft " * 50, None, None), (4, "漢字" * 50, None, None)]
    found = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(odd, SCHEMA), model).collect()}
    assert found[1].score == found[2].score and found[None].predicted == 1 and found[None].held_out is False
    assert {found[i].predicted for i in (1, 2, 3, 4)} == {0}
    no_docs, no_labels = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, toxic int")
    untaught = toxicity.learn(no_docs, no_labels)
    assert toxicity.score_toxicity(no_docs, untaught).count() == 0
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(spark.createDataFrame(odd, SCHEMA), untaught).collect())
