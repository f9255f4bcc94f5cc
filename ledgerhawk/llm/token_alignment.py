"""Aligning two tokenizers: which tokens of one cover the same text as which tokens of the other.

The spans that both tokenizers report give the places where a token of each
ends.  Spans can't tell places inside a character, where byte-level tokens and
byte-fallback pieces may end.  So in words with characters of several bytes the
tokens' decoded bytes refine those places.

Neither tokenizer joins letters across a single blank.  A text is therefore
aligned word by word, and a worker remembers the words that it has aligned.

How often two ids are linked in the whole corpus is counted in blocks of
documents: a block lists its distinct id pairs once, asks for their counts, and
works out its documents' sums from them.  So only distinct pairs of a block are
shuffled, not those of every document.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhawk.llm.encoding import byte_letters, tokenizer_path
from ledgerhawk.session import scratch_dir

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: New words after which a worker forgets those that have not come since the last time (twice as many take about 250 MB).
REMEMBERED = 250_000
#: Words and texts that are aligned at once.
BATCH_WORDS, BATCH_DOCS = 5_000, 200
#: Words that a tokenizer gets as one text.
WORDS_TOGETHER = 50
#: A block ends after so many documents or letters.
BLOCK_DOCS, BLOCK_CHARS = 5_000, 8_000_000

BLOCKS = (
    "doc_id array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, groups_sha256 array<string>, "
    "entry_ends array<bigint>, entry_pair array<int>, entry_links array<int>, pairs array<bigint>, pair_docs array<bigint>"
)
ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
#: Splits at a blank between two letters or signs: no token of either tokenizer reaches over it.
words_of = re.compile(r"(?<=\S) (?=\S)").split


@dataclass(frozen=True)
class Aligned:
    """Aligned texts: the groups of each in writing, its tokens of either side, groups and links, and all texts' links as pairs of ids in 64 bits.

    A text that a tokenizer's tokens don't give back has no tokens.
    """

    written: np.ndarray
    sizes: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, parts: list[Aligned]) -> Aligned:
        return cls(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("written", "sizes", "links")))

    def __getitem__(self, row: int) -> tuple[str, np.ndarray]:
        return self.written[row], self.sizes[row]

    def take(self, rows: np.ndarray) -> Aligned:
        sizes = self.sizes[rows]
        return Aligned(self.written[rows], sizes, self.links[_ranges((np.cumsum(self.sizes[:, 3]) - self.sizes[:, 3])[rows], sizes[:, 3])])


NONE_ALIGNED = Aligned(np.empty(0, object), np.empty((0, 4), np.int64), np.empty(0, np.int64))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The whole numbers from each start on, as many as its length, one range after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _names(columns: str) -> list[str]:
    return [c.split(" ")[0] for c in columns.split(", ")]


class Aligner:
    """Groups of token ids of a byte-level tokenizer and a piece tokenizer that cover the same bytes."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.byte_level, self.pieces = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
        self.byte_level.encode_special_tokens = True  # their strings in a text are ordinary text
        with open(byte_path, encoding="utf-8") as source:
            vocabulary = json.load(source)["model"]["vocab"]
        byte_of = {letter: b for b, letter in byte_letters().items()}
        self.bytes_a = [b""] * (1 + max(vocabulary.values()))
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else b""
        self.bytes_b = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.lengths_a, self.lengths_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        ids = [str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.written = np.array([i + after for after in (",", "|", ";") for i in ids], object).reshape(3, -1)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str]) -> Aligned:
        """Aligns a blank and then each text.  Texts that are words are put together, since the tokenizers take long texts faster."""
        together = []
        for at in range(0, len(texts), WORDS_TOGETHER):
            part = texts[at : at + WORDS_TOGETHER]
            together += [part] if words_of(" ".join(part)) == part else [[t] for t in part]
        return self._align(together) if texts else NONE_ALIGNED

    def _align(self, together: list[list[str]]) -> Aligned:
        lines = [" ".join(part) for part in together]
        encoded_a = [self.byte_level.encode(" " + line, add_special_tokens=False) for line in lines]
        encoded_b = self.pieces.encode(lines, return_type="offset_mapping", num_threads=1)
        lists_a, lists_b = [a.ids for a in encoded_a], [b["ids"] for b in encoded_b]
        raw = [b" " + t.encode() for part in together for t in part]
        sides = ((self.bytes_a, lists_a), (self.bytes_b, lists_b))
        if any(b"".join([of[i] for ids in lists for i in ids]) != b"".join(raw) for of, lists in sides):
            return Aligned.of([self._align_unsure(part, [(of, lists[k]) for of, lists in sides]) for k, part in enumerate(together)])

        (ids_a, n_a), (ids_b, n_b) = _flat(lists_a), _flat(lists_b)
        sizes = np.array([1 + len(line.encode()) for line in lines])
        starts, plain = np.cumsum(sizes) - sizes, np.array([line.isascii() for line in lines])
        # Spans tell where tokens end, but not inside a character of several bytes; there, the tokens' decoded bytes do.
        spans_a = np.array([end for a in encoded_a for _, end in a.offsets]) + np.repeat(starts, n_a)
        spans_b = np.array([end + 1 for b in encoded_b for _, end in b["offsets"]]) + np.repeat(starts, n_b)
        ends_a = np.where(np.repeat(plain, n_a), spans_a, np.cumsum(self.lengths_a[ids_a]))
        ends_b = np.where(np.repeat(plain, n_b), spans_b, np.cumsum(self.lengths_b[ids_b]))

        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        # Each group is written as its A ids and then its B ids.
        place_a = np.arange(len(ids_a)) + (np.cumsum(in_b) - in_b)[group_a]
        place_b = np.arange(len(ids_b)) + np.cumsum(in_a)[group_b]
        written = np.empty(len(ids_a) + len(ids_b), object)
        written[place_a] = self.written[np.append(group_a[1:] != group_a[:-1], True).astype(int), ids_a]
        written[place_b] = self.written[2 * np.append(group_b[1:] != group_b[:-1], True), ids_b]

        with_each = in_b[group_a]
        links = np.repeat(ids_a, with_each) << 32 | ids_b[_ranges((np.cumsum(in_b) - in_b)[group_a], with_each)]

        # Where each text's tokens, groups and links end.
        text_ends = np.cumsum([len(r) for r in raw])
        last_a, last_b = (np.searchsorted(ends, text_ends, "right") for ends in (ends_a, ends_b))
        figures = np.stack([last_a, last_b, group_a[last_a - 1] + 1, np.cumsum(with_each)[last_a - 1]], axis=1)
        written, ends = written.tolist(), (last_a + last_b).tolist()
        texts = np.array(["".join(written[i:k])[:-1] for i, k in zip([0, *ends], ends)], object)
        return Aligned(texts, np.diff(figures, axis=0, prepend=0), links)

    def _align_unsure(self, part: list[str], sides: list[tuple[list[bytes], list[int]]]) -> Aligned:
        """Aligns texts anew on their own, unless they are one text that its tokens don't give back."""
        if all(b"".join([of[i] for i in ids]) == (" " + " ".join(part)).encode() for of, ids in sides):
            return self._align([part])
        if len(part) > 1:
            return self._align([[t] for t in part])
        return Aligned(np.array([""], object), np.zeros((1, 4), np.int64), NONE_ALIGNED.links)


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), np.int64), np.array([len(one) for one in lists])


class AlignedWords(dict):
    """Numbers words as they come; a word's number is its place in ``held``."""

    def __init__(self, to: Aligner):
        super().__init__()
        self.aligner, self.parts, self.size, self.misfits = to, [NONE_ALIGNED], 0, set()
        self.earlier, self.earlier_held = {}, NONE_ALIGNED

    @property
    def held(self) -> Aligned:
        if len(self.parts) > 1:
            self.parts = [Aligned.of(self.parts)]
        return self.parts[0]

    def _hold(self, aligned: Aligned) -> range:
        numbers = range(self.size, self.size + len(aligned.sizes))
        self.misfits.update((self.size + np.flatnonzero(aligned.sizes[:, 0] == 0)).tolist())
        self.parts.append(aligned)
        self.size = numbers.stop
        return numbers

    def numbers(self, texts: list[str | None]) -> list[list[int]]:
        """The numbers of each text's words; none if the text is null or empty, or its tokens don't give it back."""
        words = [words_of(t) if t else [] for t in texts]
        new = set(chain.from_iterable(words)).difference(self)
        again = [w for w in new if w in self.earlier]
        if again:
            self.update(zip(again, self._hold(self.earlier_held.take(np.array([self.earlier[w] for w in again])))))
        new = sorted(new.difference(again), key=str.isascii)  # so that few plain words stand with others
        for at in range(0, len(new), BATCH_WORDS):
            part = new[at : at + BATCH_WORDS]
            self.update(zip(part, self._hold(self.aligner.align(part))))
        found = [list(map(self.__getitem__, of_text)) for of_text in words]
        for k, of_text in enumerate(found if self.misfits else ()):
            if not self.misfits.isdisjoint(of_text):  # a text counts as a whole
                whole = self.aligner.align([texts[k]])
                found[k] = list(self._hold(whole)) if whole.sizes[0, 0] else []
        return found

    def forget(self) -> None:
        """Starts afresh, but takes over words that come again from what it held."""
        self.earlier, self.earlier_held = dict(self), self.held
        self.clear()
        self.parts, self.size, self.misfits = [NONE_ALIGNED], 0, set()


@lru_cache(maxsize=1)
def aligned_words(byte_path: str, piece_path: str) -> AlignedWords:
    """One memory of words for each worker process, kept between tasks."""
    return AlignedWords(Aligner(byte_path, piece_path))


def _block(words: AlignedWords, doc_ids: list[int | None], numbers: list[list[int]]) -> pa.RecordBatch:
    """One row for a block of documents: their figures, their id pairs, and how many of them hold each pair."""
    held = words.held
    digests = [hashlib.sha256(";".join(held.written[n].tolist()).encode()).hexdigest() if n else "" for n in numbers]
    (word, n_words), is_used = _flat(numbers), np.zeros(words.size, bool)
    is_used[word] = True
    doc, word, used = np.repeat(np.arange(len(numbers)), n_words), (np.cumsum(is_used) - 1)[word], held.take(np.flatnonzero(is_used))
    figures = [np.bincount(doc, used.sizes[word, k], len(numbers)).astype(np.int64) for k in range(4)]

    pairs, pair = np.unique(used.links, return_inverse=True)
    n = used.sizes[:, 3]
    linked = pair[_ranges((np.cumsum(n) - n)[word], n[word])]
    entries, links = np.unique(np.repeat(doc, n[word]) * max(1, len(pairs)) + linked, return_counts=True)
    doc, pair = np.divmod(entries, max(1, len(pairs)))
    columns = [
        doc_ids, *figures, digests, np.searchsorted(doc, np.arange(len(numbers)), "right"),
        pair.astype(np.int32), links.astype(np.int32), pairs, np.bincount(pair, minlength=len(pairs)),
    ]
    types = [pa.int64()] * 5 + [pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    arrays = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c, t)) for c, t in zip(columns, types)]
    return pa.RecordBatch.from_arrays(arrays, names=_names(BLOCKS))


def _align(batches: Iterator[pa.RecordBatch], byte_path: str, piece_path: str) -> Iterator[pa.RecordBatch]:
    words = aligned_words(byte_path, piece_path)
    doc_ids, numbers, chars = [], [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_DOCS):
            part = batch.slice(at, BATCH_DOCS)
            texts = part.column(1).to_pylist()
            doc_ids += part.column(0).to_pylist()
            numbers += words.numbers(texts)
            chars += sum(len(t or "") for t in texts)
            if len(doc_ids) >= BLOCK_DOCS or chars >= BLOCK_CHARS or words.size > REMEMBERED:
                yield _block(words, doc_ids, numbers)
                doc_ids, numbers, chars = [], [], 0
                if words.size > REMEMBERED:
                    words.forget()
    if doc_ids:
        yield _block(words, doc_ids, numbers)


def _sum_counts(blocks: pa.Table, told: pa.Table) -> pa.Table:
    """The sums over each document's links, from the corpus-wide counts of its block's pairs."""
    block = {name: blocks.column(name).chunk(0)[0].values for name in blocks.column_names if name != "block"}
    ends, pair, links = (block[name].to_numpy() for name in ("entry_ends", "entry_pair", "entry_links"))
    doc = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    order = np.argsort(told.column("pair").to_numpy())  # the places of a block's pairs are those in ascending order
    sums = [np.zeros(len(ends), np.int64) for _ in range(2)]
    for total, name in zip(sums, ("best", "count")):
        np.add.at(total, doc, links * told.column(name).to_numpy()[order][pair])
    figures = [block[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
    return pa.table([*figures, *map(pa.array, sums), block["groups_sha256"]], names=_names(ALIGNED))


def align_tokens(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Aligns the tokens of every text in ``docs`` (doc_id, text) by a byte-level tokenizer A and a piece tokenizer B.

    Places where tokens of both end cut a text into groups.  Each token of A
    is linked with each token of B in its group.  A pair of ids counts once
    for each document that links it.  Returns for each row doc_id, n_a, n_b,
    n_groups, n_links, n_best (links whose count is the highest of their A id,
    ties included), count_sum (the counts of all links) and groups_sha256, the
    SHA-256 of the groups as text: ``a1,a2|b1;a3|b2,b3``.  Null and empty
    texts, and those that a tokenizer's tokens don't give back, have no tokens.
    """
    spark = docs.sparkSession
    encode = partial(_align, byte_path=byte_path or tokenizer_path(BYTE_TOKENIZER), piece_path=piece_path or tokenizer_path(PIECE_TOKENIZER))
    path = scratch_dir(spark, "aligned-blocks")
    found = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(encode, BLOCKS)
    # One block a file: Parquet keeps a hundred rows in memory before it looks at their size, and reads as many at once.
    found.withColumn("block", F.monotonically_increasing_id()).write.option("maxRecordsPerFile", 1).parquet(path)
    blocks = spark.read.parquet(path)

    listed = blocks.select(F.explode(F.arrays_zip("pairs", "pair_docs")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.pair_docs").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))  # an A id has at most one pair for each B id
    counts = listed.select("pair", "count", (F.col("count") == highest).cast("bigint").alias("best"))
    asked = blocks.select("block", F.explode("pairs").alias("pair")).join(counts, "pair")
    figures = spark.read.parquet(path).drop("pairs", "pair_docs")
    return figures.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(_sum_counts, ALIGNED)
