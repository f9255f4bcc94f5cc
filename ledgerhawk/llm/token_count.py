"""Counts the tokens of texts with a transducer compiled from a byte-level BPE vocabulary.

The transducer reads a word byte by byte.  Its state is the last token at each
of the latest bytes, as many as the longest token has.  From it and the next
byte follows the token that now comes last, and so the number of tokens
emitted; at the word's end, that is the word's number of tokens.  Which tokens
can follow each other is compiled when a text first needs it.  Time and memory
grow in line with a word's length.

A text is cut into chunks at single blanks.  No token spans such a cut, so the
state there is always the same, and a chunk's state map is just its count:
the maps compose by addition, in one scan over the chunks of many texts.
Chunks that came before are not read again.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhawk.llm.encoding import byte_letters, tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
LIMIT = 1024
#: The published pattern that parts a text into words before byte-level BPE.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Chunks, words and pairs of tokens that a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Longer chunks and words hardly come again and aren't remembered.
REMEMBERED_CHARS = 100
NEVER = 1 << 60

COUNTS = "doc_id bigint, n_bytes bigint, n_tokens bigint"


class Transducer:
    """Token counts of words, by transitions that are compiled on demand."""

    def __init__(self, vocabulary: set[str], merges: dict[tuple[str, str], int]):
        self.vocabulary, self.merges = vocabulary, merges
        self.endings = {token[at:] for token in vocabulary for at in range(len(token))}
        self.edges: dict[str, tuple[list, list]] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.counts: dict[str, int] = {}

    def forget(self) -> None:
        """Makes room once too much is remembered."""
        for remembered in (self.fits, self.counts):
            if len(remembered) > REMEMBERED:
                remembered.clear()

    def _edges(self, token: str) -> tuple[list, list]:
        """How a token forms: (rank of the next merge, leftmost part so far) for each step, and the same with the rightmost part."""
        parts, left, right = list(token), [], []
        while len(parts) > 1:
            rank, at = min((self.merges.get(pair, NEVER), i) for i, pair in enumerate(zip(parts, parts[1:])))
            left.append((rank, parts[0]))
            right.append((rank, parts[-1]))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [*left, (NEVER, token)], [*right, (NEVER, token)]

    def adjoin(self, left: str, right: str) -> bool:
        """Whether two tokens can stand side by side: no merge across their border comes up while they form."""
        found = self.fits.get((left, right))
        if found is None:
            a, b = (self.edges.get(t) or self.edges.setdefault(t, self._edges(t)) for t in (left, right))
            found = self.fits[left, right] = self._form(a[1], b[0])
        return found

    def _form(self, left: list, right: list) -> bool:
        i = j = 0
        while True:
            (next_left, x), (next_right, y) = left[i], right[j]
            across = self.merges.get((x, y), NEVER)
            if across < next_left and across <= next_right:  # of equal ranks, the leftmost merge comes first
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def count(self, word: str) -> int:
        """The tokens of a word, given as byte letters."""
        found = self.counts.get(word)
        if found is None:
            found = self._read(word)
            if len(word) <= REMEMBERED_CHARS:
                self.counts[word] = found
        return found

    def _read(self, word: str) -> int:
        last, emitted = [""], [0]  # for each number of letters read
        for end in range(1, len(word) + 1):
            token = self._last_token(word, end, last)
            last.append(token)
            emitted.append(emitted[end - len(token)] + 1)
        return emitted[-1]

    def _last_token(self, word: str, end: int, last: list[str]) -> str:
        """The token that comes last once ``end`` letters are read.

        It ends here and can follow the last token of what was read before it;
        there is exactly one.
        """
        start = end - 1
        while (token := word[start:end]) in self.endings:
            if token in self.vocabulary and (not start or self.adjoin(last[start], token)):
                return sys.intern(token)
            start -= 1
        raise ValueError(f"the vocabulary lacks the byte letter {word[end - 1]!r}")


class Irregular(Exception):
    """A cut beside other white space, where a token may span it."""


class ChunkCounts(dict):
    """The tokens of the chunks between single blanks, worked out once for each; ``lead`` is the blank before them."""

    def __init__(self, lead: str, count_words):
        super().__init__()
        self.lead, self.count_words = lead, count_words

    def __missing__(self, chunk: str) -> int:
        if self.lead and not chunk or chunk[:1].isspace() or chunk[-1:].isspace():
            raise Irregular
        found = self.count_words(self.lead + chunk)
        if len(chunk) <= REMEMBERED_CHARS:
            self[chunk] = found
        return found


class TokenCounter:
    """Token counts of texts, chunk by chunk."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as source:
            spec = json.load(source)
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"])
        self.transducer = Transducer(set(spec["model"]["vocab"]), {p: i for i, p in enumerate(pairs)})
        special = [x["content"] for x in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.words, self.letters = regex.compile(WORDS).findall, byte_letters()
        self.first, self.later = ChunkCounts("", self.count_words), ChunkCounts(" ", self.count_words)

    def count_words(self, text: str) -> int:
        """The tokens of a text without special tokens, word by word."""
        words = (w.encode("utf-8").decode("latin-1").translate(self.letters) for w in self.words(text))
        return sum(map(self.transducer.count, words))

    def chunk_maps(self, text: str) -> list[int]:
        """The state maps of a text's chunks; a text with longer runs of white space is one chunk."""
        try:
            first, *rest = text.split(" ")
            later = self.later
            return [self.first[first], *[later[x] for x in rest]]
        except Irregular:
            return [self.count_words(text)]

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        if len(self.later) > REMEMBERED:
            self.first.clear()
            self.later.clear()
        self.transducer.forget()
        maps, ends, extra = [], [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            parts = [text]
            if self.special and self.special.search(text):  # each is one token, and the text around it stands alone
                parts = self.special.split(text)
                extra[i] = len(parts) - 1
            for part in parts:
                maps += self.chunk_maps(part)
            ends.append(len(maps))
        before = np.concatenate([[0], np.cumsum(np.array(maps, np.int64))])  # the scan that composes the chunks' maps
        return np.diff(before[[0, *ends]]) + extra


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """One counter for each worker process, kept between tasks."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = LIMIT) -> DataFrame:
    """The UTF-8 bytes and tokens of each of ``docs`` (doc_id, text), and whether these exceed ``limit`` tokens.

    A null or empty text has none.  Special strings inside a text count as one
    token each, as the tokenizer itself reads them.  Repeated rows are counted
    each; an empty table gives no rows.
    """
    path = tokenizer or tokenizer_path(BYTE_TOKENIZER)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [x or "" for x in part.column(1).to_pylist()]
                sizes = pa.array([len(x.encode("utf-8")) for x in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), sizes, pa.array(counter.count(texts), pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(count, COUNTS)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
