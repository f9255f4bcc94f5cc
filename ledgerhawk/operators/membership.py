"""Narrows a large table to the keys of a small batch before the two are joined.

A join by key would shuffle the whole table to find the few keys that a batch
shares with it.  Instead the batch's keys become a Bloom filter: a few bits for
each key, set at places that its hash gives.  The filter is small enough for
every executor to hold, so the table's rows are tested where they are read, and
hardly any but the shared ones reach the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: With two bits set for each key, one in seventy other keys passes the filter.
BITS_PER_KEY = 16
#: The filter is held in blocks of as many bits as Spark's bitmap functions use.
BLOCK_BITS = 32_768
#: Filters above this size aren't broadcast.
MOST_BYTES = 128 << 20


def _bits(key: str) -> list[Column]:
    """Two places within a key's block."""
    return [F.pmod(F.xxhash64(F.lit(seed), F.col(key).cast("string")), F.lit(BLOCK_BITS)) for seed in (1, 2)]


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(0), F.col(key).cast("string")), F.lit(blocks))


def _is_set(bits: Column, place: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (place % 8).cast("int")) == 1


def possible_members(table: DataFrame, key: str, batch: DataFrame, most_bytes: int = MOST_BYTES) -> DataFrame:
    """The rows of ``table`` whose ``key`` may occur in ``batch``: all that do, and few others.

    Null keys never occur.  An empty batch leaves no rows.  A batch whose filter
    would exceed ``most_bytes`` leaves the table as it is, for the join to sort out.
    """
    blocks = -(-batch.count() * BITS_PER_KEY // BLOCK_BITS)
    if blocks * BLOCK_BITS // 8 > most_bytes:
        return table
    places = batch.where(F.col(key).isNotNull()).select(_block(key, max(blocks, 1)).alias("_block"), F.explode(F.array(*_bits(key))).alias("_place"))
    bitmaps = places.groupBy("_block").agg(F.bitmap_construct_agg("_place").alias("_bits"))
    tested = table.withColumn("_block", _block(key, max(blocks, 1))).join(F.broadcast(bitmaps), "_block")
    first, second = _bits(key)
    return tested.where(_is_set(F.col("_bits"), first) & _is_set(F.col("_bits"), second)).select(table.columns)
