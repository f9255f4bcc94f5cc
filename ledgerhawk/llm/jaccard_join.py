"""Near-duplicate documents: all links of Jaccard similarity 0.8 or more between sets of word shingles.

1. Documents with the same set are one node, so that copies cost nothing more.
2. Min-hash keys bring documents that may be similar into one family.  Two sets
   of similarity 0.8 share one of the 28 keys but for about 4 in 10 million.
3. A family is compared in tiles of bounded size.  In a tile, documents are
   ordered by size, so that only a band of sizes is looked at; bitmaps of hashed
   shingles bound the overlap from above; what passes is decided by an exact
   intersection of the sorted sets.  A document that is linked already isn't
   compared again, so that a tile gives at most one link for each document.
4. The links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhawk.operators.components import connected_components
from ledgerhawk.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
KEYS, HASHES_PER_KEY = 28, 4
#: Documents of a family in one block; a tile holds one block or two.
BLOCK_DOCS = 2000
MOST_BITS = 16_384

SETS = "doc_id bigint, n_shingles bigint, set_id binary, keys array<bigint>"
LINKS = "a bigint, b bigint"

_random = np.random.Generator(np.random.PCG64(20_240_601))
_ODD = _random.integers(0, 1 << 63, 2 + SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_INVERSE = np.uint64(pow(int(_ODD[0]), -1, 1 << 64))
_MIN_HASH = (_random.integers(0, 1 << 31, KEYS * HASHES_PER_KEY, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_powers = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash's base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        size = max(1 << 17, 1 << n.bit_length())
        for name, base in (("up", _ODD[0]), ("down", _INVERSE)):
            _powers[name] = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)]), dtype=np.uint64)
    return _powers["up"], _powers["down"]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[1]
    return x ^ (x >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, with A-Z as a-z."""
    letters = np.frombuffer(text.lower(), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _BLANK[letters], [True]])))
    starts, ends = edges[::2], edges[1::2]
    up, down = _power(len(letters) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * up[: len(letters)], dtype=np.uint64)])
    return _mix((sums[ends] - sums[starts]) * down[starts])


def shingles(text: bytes | None) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles; of a text of fewer words, one hash of them all."""
    words = word_hashes(text) if text else np.empty(0, np.uint64)
    if not len(words):
        return words
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    joined = np.full(n, width, np.uint64)
    for i in range(width):
        joined += words[i : i + n] * _ODD[2 + i]
    return np.unique(_mix(joined))


def min_hash_keys(found: np.ndarray) -> np.ndarray:
    """Keys of which similar sets share one almost surely."""
    least = np.full(len(_MIN_HASH), 0xFFFFFFFF, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, (short[at : at + 4096] * _MIN_HASH).min(axis=1), out=least)
    least = least.reshape(KEYS, HASHES_PER_KEY).astype(np.uint64)
    return _mix((least * _ODD[:HASHES_PER_KEY]).sum(axis=1, dtype=np.uint64) + np.arange(KEYS, dtype=np.uint64)).view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part, sizes, set_ids, keys = batch.slice(at, 2000), [], [], []
            for text in part.column(1):
                found = shingles(text.as_py())
                sizes.append(len(found))
                digest = (found.sum(dtype=np.uint64), _mix(found * _ODD[2]).sum(dtype=np.uint64), np.uint64(len(found)))
                set_ids.append(np.array(digest).tobytes() if len(found) else None)
                keys.append(min_hash_keys(found) if len(found) else np.empty(0, np.int64))
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(set_ids, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))],
                names=["doc_id", "n_shingles", "set_id", "keys"],
            )


def tile_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all sets which are similar, directly or through others; one fewer than each group has sets."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, sets = sizes[order], [sets[i] for i in order]
    bits = min(MOST_BITS, 1 << int(4 * np.median(sizes)).bit_length())
    bitmaps = np.zeros((len(sets), max(1, bits // 64)), np.uint64)
    for i, found in enumerate(sets):
        at = (found % np.uint64(bits)).astype(np.int64)
        np.bitwise_or.at(bitmaps[i], at // 64, np.uint64(1) << (at % 64).astype(np.uint64))
    links, left = [], np.arange(len(sets))
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            x = reached.pop()
            n = sizes[x]
            low, high = np.searchsorted(sizes[left], [-(-n * SIMILAR_PERCENT // 100), n * 100 // SIMILAR_PERCENT + 1])
            near = left[low:high]
            if not len(near):
                continue
            theirs, own = bitmaps[near], bitmaps[x]
            most = np.minimum(n - np.bitwise_count(own & ~theirs).sum(axis=1, dtype=np.int64), sizes[near] - np.bitwise_count(theirs & ~own).sum(axis=1, dtype=np.int64))
            found = []
            for at in np.flatnonzero((100 + SIMILAR_PERCENT) * most >= SIMILAR_PERCENT * (n + sizes[near])):
                y = int(near[at])
                where = np.searchsorted(sets[x], sets[y])
                common = np.count_nonzero(sets[x][np.minimum(where, n - 1)] == sets[y])
                if 100 * common >= SIMILAR_PERCENT * (n + sizes[y] - common):
                    found.append(low + at)
                    reached.append(y)
                    links.append((int(order[x]), int(order[y])))
            left = np.delete(left, found)
    return links


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each tile; a tile's rows (tile, doc_id, text) follow each other."""
    tile, docs, sets = None, [], []

    def found() -> pa.RecordBatch:
        links = [(docs[a], docs[b]) for a, b in tile_links(sets)] if len(docs) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    for batch in batches:
        for own, doc, text in zip(*(batch.column(i) for i in range(3))):
            if own.as_py() != tile:
                if docs:
                    yield found()
                tile, docs, sets = own.as_py(), [], []
            docs.append(doc.as_py())
            sets.append(shingles(text.as_py()))
    if docs:
        yield found()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups ``docs`` (doc_id, text) by similarity of their word shingles.

    Returns doc_id, n_shingles and component_id, the least doc_id that links
    lead to.  A null, empty or blank text has no shingles and stands alone.
    Rows that repeat a doc_id count as one document if their texts agree; a
    row without a doc_id takes part in no link, and its component is null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").cast("binary").alias("text"))
    sets = texts.mapInArrow(_describe, SETS).checkpoint()
    nodes = sets.where(F.col("set_id").isNotNull()).groupBy("set_id").agg(F.min("doc_id").alias("node"), F.any_value("keys").alias("keys"))
    nodes = nodes.where(F.col("node").isNotNull())

    keyed = nodes.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("last")).where(F.col("a") != F.col("last")).select("key", "a")
    families = connected_components(keyed.join(shared, "key").select("a", F.col("node").alias("b")))

    blocks = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = families.join(blocks, "component").select("node", "component", block.alias("own"), other.alias("other"))
    tile = F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
    dealt = placed.select("node", tile.alias("tile")).join(texts.withColumnRenamed("doc_id", "node"), "node")
    tiles = dealt.select("tile", "node", "text").repartition("tile").sortWithinPartitions("tile")
    groups = connected_components(tiles.mapInArrow(_compare, LINKS))

    of_set = nodes.select("set_id", "node").join(groups, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    return sets.drop("keys").join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are near copies of one with a lesser doc_id in their group."""
    copies = near_duplicates(docs).where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
