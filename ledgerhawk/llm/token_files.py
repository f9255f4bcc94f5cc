"""Writes token ids as compact binary files in document order, and reads them back.

A file holds the ids of consecutive documents in blocks of a fixed number of
ids.  Each block is transposed into bit planes (all lowest bits, all second
bits, ...), and each plane is compressed with zstandard; the high planes of
ordinary text are nearly constant and shrink to almost nothing.

Layout: the compressed planes one after another; then the index (zstandard):
the number of documents, ids and planes, the documents' ids and first tokens,
and the length of every plane; then the index's length in 8 bytes.

Spark sorts the documents by range, and each task writes its own files, so no
task sees more than its share.  File names hold the task attempt: a task that
is run again writes new files, and only those of the attempt that succeeded
are listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhawk.llm.encoding import WORD_TOKENIZER, tokenizer_path, word_encoder

BLOCK_IDS = 65_536
#: A file ends with the document that brings it to so many ids (64 MB in memory).
FILE_IDS = 16_000_000
END_ID = 2
NO_DOC_ID = np.iinfo(np.int64).min  # stands for a null doc_id

FILES = "part int, number int, path string, n_docs bigint, n_ids bigint"
TOKENS = "doc_id bigint, start bigint, ids binary"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The bit planes of a block of 32-bit ids, lowest bit first, up to the highest that is in use."""
    lanes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    width = max(1, int(ids.max(initial=0)).bit_length())
    return [np.packbits(lanes[bit // 8] & np.uint8(1 << bit % 8)).tobytes() for bit in range(width)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The block of ``n`` ids that ``planes`` came from."""
    lanes = np.zeros((4, n), np.uint8)
    for bit, plane in enumerate(planes):
        lanes[bit // 8] |= np.unpackbits(np.frombuffer(plane, np.uint8), count=n) << np.uint8(bit % 8)
    return np.ascontiguousarray(lanes.T).view("<u4").ravel()


def write_file(out, doc_ids: list, ids: list[np.ndarray]) -> None:
    """Writes one file's documents to the open stream ``out``."""
    pack, joined, sizes, planes_of = zstandard.ZstdCompressor(level=1), np.concatenate(ids), [], []
    for at in range(0, len(joined), BLOCK_IDS):
        planes = [pack.compress(x) for x in to_planes(joined[at : at + BLOCK_IDS])]
        out.write(b"".join(planes))
        sizes += map(len, planes)
        planes_of.append(len(planes))
    known = [NO_DOC_ID if x is None else x for x in doc_ids]
    starts = [0, *accumulate(map(len, ids))]
    index = pack.compress(np.array([len(ids), len(joined), *known, *starts, *planes_of, *sizes], "<i8").tobytes())
    out.write(index + len(index).to_bytes(8, "little"))


def read_file(source) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Each document of an open file: its id, the ids before it in the file, and its own."""
    unpack, size = zstandard.ZstdDecompressor(), source.size()
    source.seek(size - 8)
    length = int.from_bytes(source.read(8), "little")
    source.seek(size - 8 - length)
    index = np.frombuffer(unpack.decompress(source.read(length)), "<i8")
    docs, total = index[:2].tolist()
    doc_ids, starts, rest = index[2 : 2 + docs], index[2 + docs : 3 + 2 * docs], index[3 + 2 * docs :]
    blocks = -(-total // BLOCK_IDS)
    planes_of, sizes = rest[:blocks].tolist(), iter(rest[blocks:].tolist())
    source.seek(0)
    ids = np.empty(total, "<u4")
    for block, planes in enumerate(planes_of):
        at = block * BLOCK_IDS
        n = min(BLOCK_IDS, total - at)
        ids[at : at + n] = from_planes([unpack.decompress(source.read(next(sizes))) for _ in range(planes)], n)
    for doc, start, end in zip(doc_ids.tolist(), starts[:-1].tolist(), starts[1:].tolist()):
        yield None if doc == NO_DOC_ID else doc, start, ids[start:end]


def write_tokens(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Tokenizes ``docs`` (doc_id, text) and writes their ids to ``folder`` in ascending doc_id order.

    ``folder`` must be one that all executors share.  Each document's ids end
    with ``end_id``; a null or empty text is that id alone.  Null doc_ids come
    first; documents with one doc_id follow each other by text.  Returns the
    list of files: their order, path, documents, ids and the ids before them.
    """
    from pyarrow import fs

    path = tokenizer or tokenizer_path(WORD_TOKENIZER)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(path), TaskContext.get()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        files, doc_ids, ids, held = [], [], [], 0

        def close() -> None:
            name = f"tokens-{task.partitionId():06d}-{len(files):04d}-{task.taskAttemptId()}.bin"
            with store.open_output_stream(f"{base}/{name}") as out:
                write_file(out, doc_ids, ids)
            files.append((task.partitionId(), len(files), f"{folder.rstrip('/')}/{name}", len(ids), held))

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    doc_ids.append(doc)
                    ids.append(encoder.encode(text, end_id))
                    held += len(ids[-1])
                    if held >= FILE_IDS:
                        close()
                        doc_ids, ids, held = [], [], 0
        if ids:
            close()
        if files:
            kinds = (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64())
            names = ["part", "number", "path", "n_docs", "n_ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*files), kinds)], names=names)

    ordered = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).repartitionByRange("doc_id")
    files = sorted(ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, FILES).collect())
    before = accumulate((f.n_ids for f in files), initial=0)
    return docs.sparkSession.createDataFrame([(*f, b) for f, b in zip(files, before)], f"{FILES}, ids_before bigint")


def read_tokens(files: DataFrame) -> DataFrame:
    """The documents in ``files``, as write_tokens lists them: doc_id, start (ids before it in all files) and ids."""
    from pyarrow import fs

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, path = fs.FileSystem.from_uri(name)
                with store.open_input_file(path) as source:
                    rows = []
                    for doc, start, ids in read_file(source):
                        rows.append((doc, before + start, ids.tobytes()))
                        if len(rows) == 1000:
                            yield _token_rows(rows)
                            rows = []
                    if rows:
                        yield _token_rows(rows)

    n = max(1, files.count())
    return files.select("path", "ids_before").repartition(n).mapInArrow(read, TOKENS)


def _token_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "start", "ids"])


def token_digests(tokens: DataFrame) -> DataFrame:
    """The documents with their number of ids and the CRC-32 of these in place of the ids."""
    return tokens.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
