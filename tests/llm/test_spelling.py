"""Spelling variants against a plain comparison of all words; the words are made up for the tests."""

import random
from collections import Counter

import pytest

from ledgerhawk.llm import spelling

SCHEMA = "doc_id long, text string, word string, n long"


def made_up_texts() -> list[str | None]:
    pick = random.Random(5)
    words = ["".join(pick.choice("abcé") for _ in range(pick.randint(4, 7))) for _ in range(300)]
    words += ["letter", "leter", "lettter", "better", "bettor", "Letter", "ÉTUDES", "Études", "x" * 3000, "x" * 2999]
    return [None, "", "12 -- 漢字"] + [" ".join(pick.choice(words) + pick.choice(["", ",", "1x"]) for _ in range(400)) for _ in range(12)] + ["chains " * 40 + "chain " * 15 + "chaiin " * 5 + ("x" * 3000 + " ") * 9 + ("x" * 2999 + ".") * 3]


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts):
    ascii_lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n, run = Counter(), ""
    for c in "\n".join(t or "" for t in texts).translate(ascii_lower) + "\n":
        if "a" <= c <= "z" or "À" <= c <= "ÿ":
            run += c
        else:
            n[run] += 1
            run = ""
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    neighbours = {w: [v for v in n if abs(len(v) - len(w)) < 2 and near(v, w)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x), default=None) for w, v in neighbours.items()}
    form = {w: b if b and n[b] >= 2 * n[w] else None for w, b in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {w: (form[w], root(w), n[w], len(neighbours[w]), n.get(form[w])) for w in n}


def test_variants_equal_comparison_of_all_words(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)] + [(None, None, None, None)], SCHEMA).repartition(3)
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(docs).collect()}
    assert found == expected(texts)
    assert found["x" * 2999][:2] == ("x" * 3000, "x" * 3000)
    assert found["chaiin"][:2] == ("chain", "chains")


def test_forms_are_followed_to_the_end(spark):
    spelling.ensure_checkpoint_dir(spark)
    chain = spark.createDataFrame([(i, i - 1) for i in range(1, 40)], "word_no long, form_no long")
    assert {(r.word_no, r.root_no) for r in spelling.last_forms(chain).collect()} == {(i, 0) for i in range(1, 40)}


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, "one two", "w", 1)]])
def test_no_words(spark, rows):
    assert spelling.group_variants(spark.createDataFrame(rows, SCHEMA)).count() == 0
