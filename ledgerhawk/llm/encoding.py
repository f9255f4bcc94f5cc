"""Token ids of texts, by a tokenizer that drops white space and so treats each word on its own."""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np

WORD_TOKENIZER = "word_bpe_49k.json"
#: The tokenizer's pattern for the parts of a word.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
WORD_END = "</w>"
#: Words whose ids a worker remembers before it starts afresh (about 120 MB).
REMEMBERED = 600_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file of a tokenizer in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class Latin:
    """Ids of words in Latin letters, by the tokenizer's own merges in a faster implementation.

    That one ranks byte strings, so that the end of a word becomes a byte that
    no UTF-8 text holds, and joins any last byte to it before all else.
    """

    END = b"\xff"

    def __init__(self, path: str):
        import regex
        import tiktoken

        with open(path, encoding="utf-8") as source:
            model = json.load(source)["model"]
        byte_of = {letter: b for b, letter in byte_letters().items()}

        def raw(token: str) -> bytes:
            end = token.endswith(WORD_END)
            return bytes(byte_of[c] for c in (token[: -len(WORD_END)] if end else token)) + self.END * end

        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        order = [*(bytes([b]) for b in range(256)), *(bytes([b]) + self.END for b in range(255)), *(raw(a + b) for a, b in pairs)]
        ranks = {token: rank for rank, token in enumerate(dict.fromkeys(order))}
        self.ids = {ranks[raw(token)]: i for token, i in model["vocab"].items() if raw(token) in ranks}
        self.encode = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece
        self.parts = regex.compile(WORD_PARTS).findall

    def __call__(self, word: str) -> list[int]:
        ids = self.ids
        return [ids[r] for part in self.parts(word.lower()) for r in self.encode(part.encode() + self.END)]


class WordEncoder(dict):
    """Ids of words as bytes (unsigned 32-bit, little-endian), worked out once for each word.

    The ids equal those of the tokenizer on the whole text, because no token
    spans a blank.  Most words of a corpus repeat, so that looking them up
    takes a fraction of the tokenizer's time.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.latin = Tokenizer.from_file(path), Latin(path)

    def __missing__(self, word: str) -> bytes:
        if word and (max(word) >= "ɐ" or "<|" in word):  # other scripts, combining marks and special tokens
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        else:
            ids = self.latin(word)
        found = self[word] = array("I", ids).tobytes()
        return found

    def encode(self, text: str | None, end_id: int) -> np.ndarray:
        """The ids of a text and then ``end_id``; a null text is an empty one."""
        if len(self) > REMEMBERED:
            self.clear()
        ids = [self[w] for w in (text or "").replace("\n", " ").split(" ")]
        ids.append(end_id.to_bytes(4, "little"))
        return np.frombuffer(b"".join(ids), "<u4")


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, kept between tasks."""
    return WordEncoder(path)
