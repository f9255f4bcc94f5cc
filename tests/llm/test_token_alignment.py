"""Token alignment against a walk over decoded bytes; the texts are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyarrow.parquet import ParquetFile

from ledgerhawk.llm import token_alignment
from ledgerhawk.llm.encoding import tokenizer_path

SCHEMA = "doc_id long, text string, block long, pairs string, count long"


@pytest.fixture(scope="module")
def aligner():
    return token_alignment.Aligner(tokenizer_path(token_alignment.BYTE_TOKENIZER), tokenizer_path(token_alignment.PIECE_TOKENIZER))


def made_up_texts(n: int, pieces: int) -> list[str]:
    pick = random.Random(3)
    parts = [*"abc .\n'e é漢🙂▁\t|\x1cñ9\x00", " the", " of", "ing ", "  ", " <|endoftext|>", " </s>", "tion"]
    return ["".join(pick.choice(parts) for _ in range(pick.randint(0, pieces))) for _ in range(n)]


def walked(aligner, text):
    """Groups of ids, found by walking both token lists byte by byte over the whole text."""
    if not text:
        return []
    a, b, raw = aligner.byte_level.encode(" " + text, add_special_tokens=False).ids, aligner.pieces.encode(text), (" " + text).encode()
    if any(b"".join(of[i] for i in ids) != raw for of, ids in ((aligner.bytes_a, a), (aligner.bytes_b, b))):
        return []
    owner = [[k for k, i in enumerate(ids) for _ in of[i]] for of, ids in ((aligner.bytes_a, a), (aligner.bytes_b, b))]
    groups, start = [], 0
    for end in range(1, len(raw) + 1):
        if end == len(raw) or all(o[end] != o[end - 1] for o in owner):
            groups.append(tuple([ids[k] for k in sorted({*o[start:end]})] for o, ids in zip(owner, (a, b))))
            start = end
    return groups


def as_text(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_words_align_as_whole_texts_do(aligner):
    words = token_alignment.AlignedWords(aligner)
    texts = made_up_texts(4000, 14)
    for text, numbers in zip(texts, words.numbers(texts)):
        assert ";".join(words.held[i][0] for i in numbers) == as_text(walked(aligner, text)), repr(text)


def test_figures_equal_counts_over_all_documents(spark, aligner, monkeypatch):
    texts = [None, "", " ", "a▁b", "漢字 " * 30, "Word word", "Word word", "ab" * 30_000] + made_up_texts(60, 200)
    monkeypatch.setattr(token_alignment, "BLOCK_DOCS", 7)
    docs = spark.createDataFrame([(i, t, 1, "p", 2) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs).collect()}

    groups = [walked(aligner, t) for t in texts]
    links = [[(a, b) for of_a, of_b in g for a in of_a for b in of_b] for g in groups]
    count, highest = Counter(pair for of_doc in links for pair in {*of_doc}), defaultdict(int)
    for (a, _), n in count.items():
        highest[a] = max(highest[a], n)
    for i, (g, of_doc) in enumerate(zip(groups, links)):
        assert found[i] == (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(of_doc), sum(count[p] == highest[p[0]] for p in of_doc),
            sum(count[p] for p in of_doc), hashlib.sha256(as_text(g).encode()).hexdigest() if g else "",
        ), repr(texts[i])


def test_each_block_is_stored_in_a_file_of_its_own(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_alignment, "scratch_dir", lambda spark, name: str(tmp_path / name))
    n_docs = 2 * token_alignment.BLOCK_DOCS + 1
    docs = spark.range(0, n_docs, 1, 1).selectExpr("id AS doc_id", "concat('text ', id % 9) AS text")
    assert token_alignment.align_tokens(docs).count() == n_docs
    assert [ParquetFile(f).metadata.num_rows for f in tmp_path.glob("*/*.parquet")] == [1, 1, 1]


def test_rows_without_ids_and_no_rows(spark):
    rows = [(None, "one", 1, "p", 2), (None, None, None, None, None), (3, "one", 1, "p", 2), (3, "one", 1, "p", 2)]
    found = token_alignment.align_tokens(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in found) == [(0, 0, 0), (0, 1, 3), (3, 1, 3), (3, 1, 3)]
    assert token_alignment.align_tokens(spark.createDataFrame([], SCHEMA)).count() == 0
