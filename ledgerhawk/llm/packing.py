"""Packs tokenized documents into training sequences of one length with little padding.

Best-fit decreasing: overlong documents are first cut into full windows; the
remainders, longest first, each go to the open window that they fill best,
found in a segment tree indexed by remaining capacity.  Gaps that no whole
remainder fits are then closed by cutting up the emptiest windows.

Spark deals out the documents; each task packs its own in groups of a bounded
number of tokens, so nothing is shuffled and a lost task can be run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhawk.llm.encoding import WORD_TOKENIZER, tokenizer_path, word_encoder

WINDOW = 2048
END_ID = 1
#: Tokens that a task holds and packs at a time (64 MB of ids).
GROUP_TOKENS = 16_000_000
#: Gaps of fewer tokens stay as padding; documents aren't cut for them.
SMALL_GAP = 16

PIECES = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree over the capacities that are on offer."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: dict[int, list[int]] = {}

    def _add(self, room: int, change: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += change
            at >>= 1

    def put(self, window: int, room: int) -> None:
        if room:
            self.by_room.setdefault(room, []).append(window)
            self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The open window with the least room that is at least ``need``, and that room."""
        count, at = self.count, need + self.leaves
        if not count[at]:
            while at > 1 and (at & 1 or not count[at + 1]):  # up, until there is something to the right
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:  # down, to the leftmost
                at *= 2
                if not count[at]:
                    at += 1
        room = at - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room


def best_fit(lengths: list[int], capacity: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of (document, start, length); every token of every document lies in one of them."""
    windows: list[list[tuple[int, int, int]]] = []
    rest = []
    for doc, n in enumerate(lengths):
        full = n - n % capacity
        windows += [[(doc, at, capacity)] for at in range(0, full, capacity)]
        if n > full:
            rest.append((n - full, doc, full))
    rest.sort(key=lambda x: (-x[0], x[1]))
    first, room_of, open_windows = len(windows), [], OpenWindows(capacity)
    for n, doc, start in rest:
        found = open_windows.take(n)
        if found is None:
            found = len(room_of), capacity
            room_of.append(capacity)
            windows.append([])
        window, room = found
        windows[first + window].append((doc, start, n))
        room_of[window] = room - n
        open_windows.put(window, room - n)
    return windows[:first] + close_gaps(windows[first:], room_of)


def close_gaps(windows: list[list[tuple[int, int, int]]], rooms: list[int]) -> list[list[tuple[int, int, int]]]:
    """Cuts up the emptiest windows to fill the others' gaps; all but one then have small gaps at most."""
    order = sorted(range(len(windows)), key=lambda w: (rooms[w], w))
    low, high = 0, len(order) - 1
    while low < high:
        target, donor = order[low], order[high]
        if rooms[target] < SMALL_GAP:
            low += 1
        elif not windows[donor]:
            high -= 1
        else:
            doc, start, n = windows[donor].pop()
            moved = min(n, rooms[target])
            windows[target].append((doc, start + n - moved, moved))
            rooms[target] -= moved
            rooms[donor] += moved
            if moved < n:
                windows[donor].append((doc, start, n - moved))
    return [w for w in windows if w]


def pack_group(doc_ids: list, ids: list[np.ndarray], first_sequence: int, capacity: int) -> tuple[pa.RecordBatch, int]:
    """The rows of one packed group, and the number of its sequences."""
    windows = best_fit([len(x) for x in ids], capacity)
    rows = [
        (doc_ids[doc], start, ids[doc][start : start + n].tobytes(), len(ids[doc]), first_sequence + w, offset)
        for w, pieces in enumerate(windows)
        for (doc, start, n), offset in zip(pieces, np.cumsum([0, *(p[2] for p in pieces)]).tolist())
    ]
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    names = ("doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset")
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=list(names)), len(windows)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID, capacity: int = WINDOW) -> DataFrame:
    """Packs ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Each document's ids end with ``end_id``; a null or empty text is that id
    alone.  Returns a row for each piece: its document, where it starts there,
    its ids (unsigned 32-bit, little-endian), the document's number of tokens,
    its sequence and its offset there.  Offsets have no gaps; repeated rows
    are packed as often as they occur; an empty table gives no rows.
    """
    path = tokenizer or tokenizer_path(WORD_TOKENIZER)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        sequence = TaskContext.get().partitionId() << 40
        held_docs, held, tokens = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                held_docs += part.column(0).to_pylist()
                new = [encoder.encode(text, end_id) for text in part.column(1).to_pylist()]
                held += new
                tokens += sum(map(len, new))
                if tokens >= GROUP_TOKENS:
                    packed, n = pack_group(held_docs, held, sequence, capacity)
                    yield packed
                    sequence += n
                    held_docs, held, tokens = [], [], 0
        if held:
            yield pack_group(held_docs, held, sequence, capacity)[0]

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with their length and the CRC-32 of their ids in place of the ids."""
    return pieces.select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
