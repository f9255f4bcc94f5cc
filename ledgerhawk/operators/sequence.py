"""Neighbours in a per-key time order, safe against keys with very many rows.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task; a
corporate card's holder can own a tenth of all transactions, and adaptive
execution does not split a window partition.  Here every key is split into
time buckets and windowed per (key, bucket).  Only a bucket's first and last
few rows can have neighbours in another bucket; those edge rows (a few per
bucket, however full it is) are windowed again per key.

Most questions only concern neighbours at most so many seconds away.  For them
the few rows that near a bucket's border are also copied into the bucket beyond
it, so that the rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhawk.functions import wall_seconds

#: Long enough for most keys to have far more rows in a bucket than lie at its edges.
BUCKET_SECONDS = 7 * 86400
#: Buckets whose borders are bridged by copies; few rows lie near the border of a day.
COPIED_BUCKET_SECONDS = 86400


def prev_name(col: str, i: int) -> str:
    return f"prev{i}_{col}"


def next_name(col: str, i: int) -> str:
    return f"next{i}_{col}"


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(wall_seconds(ts) / F.lit(seconds))


def with_neighbours(df: DataFrame, key: str, order_cols: Sequence[str], cols: Sequence[str], n_prev: int, n_next: int) -> DataFrame:
    """Add ``prev{i}_{c}`` (i = 1..n_prev) and ``next{i}_{c}`` (i = 1..n_next) for each column c.

    Rows are ordered per ``key`` by ``order_cols``, of which the first is a time.
    Rows without a key have no neighbours; they are spread over all tasks.
    """
    has_key = F.col(key).isNotNull()
    base_cols = df.columns
    back = [(c, i) for c in cols for i in range(1, n_prev + 1)]
    ahead = [(c, i) for c in cols for i in range(1, n_next + 1)]
    out_cols = [prev_name(*x) for x in back] + [next_name(*x) for x in ahead]

    def neighbours(w: Window, prefix: str = "") -> list[Column]:
        return [F.lag(*x).over(w).alias(prefix + prev_name(*x)) for x in back] + [F.lead(*x).over(w).alias(prefix + next_name(*x)) for x in ahead]

    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order_cols)
    whole_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    apart = F.when(~has_key, F.xxhash64(*order_cols))
    bucket = F.coalesce(apart, _bucket(F.col(order_cols[0]), BUCKET_SECONDS))
    placed = df.withColumn("_bucket", bucket).select(
        "*", *neighbours(in_bucket), F.row_number().over(in_bucket).alias("_from_start"), F.count(F.lit(1)).over(whole_bucket).alias("_rows"),
    ).withColumn("_from_end", F.col("_rows") - F.col("_from_start") + 1)
    m = max(n_prev, n_next)
    is_edge = (F.col("_from_start") <= m) | (F.col("_from_end") <= m)

    across = Window.partitionBy(key, apart).orderBy(*order_cols)
    stitched = placed.where(is_edge).select("*", *neighbours(across, "_across_"))

    def right(name: str, beyond: Column) -> Column:
        return F.when(beyond, F.col("_across_" + name)).otherwise(F.col(name)).alias(name)

    fixed = [right(prev_name(*x), F.col("_from_start") <= n_prev) for x in back] + [right(next_name(*x), F.col("_from_end") <= n_next) for x in ahead]
    return placed.where(~is_edge).select(*base_cols, *out_cols).unionByName(stitched.select(*base_cols, *fixed))


def _own_bucket(key: str, order_cols: Sequence[str]) -> Column:
    """The bucket of a row; rows without a key are spread over all tasks."""
    apart = F.when(F.col(key).isNull(), F.xxhash64(*order_cols))
    return F.coalesce(apart, _bucket(F.col(order_cols[0]), COPIED_BUCKET_SECONDS))


def _with_copies(df: DataFrame, key: str, order_cols: Sequence[str], before: int, after: int) -> DataFrame:
    """Add ``_bucket``, each row also appearing in the next one if needed there as one of the ``before`` seconds before it, and likewise after."""
    own, of_day = F.col("_bucket"), F.pmod(F.col("_second"), F.lit(COPIED_BUCKET_SECONDS))
    has_key = F.col(key).isNotNull()
    to_next = has_key & (of_day >= COPIED_BUCKET_SECONDS - before)
    to_last = has_key & (of_day < after)
    buckets = F.when(to_next & to_last, F.array(own - 1, own, own + 1)).when(to_next, F.array(own, own + 1)).when(
        to_last, F.array(own - 1, own)
    ).otherwise(F.array(own))
    placed = df.withColumn("_second", wall_seconds(order_cols[0])).withColumn("_bucket", _own_bucket(key, order_cols))
    return placed.select(*df.columns, F.explode(buckets).alias("_bucket"))


def with_near_neighbours(
    df: DataFrame, key: str, order_cols: Sequence[str], cols: Sequence[str], n_prev: int, n_next: int, before: int, after: int
) -> DataFrame:
    """Like :func:`with_neighbours`, for neighbours at most ``before`` seconds earlier or ``after`` seconds later.

    Those further away may be given or null.
    """
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order_cols)
    back = [F.lag(c, i).over(in_bucket).alias(prev_name(c, i)) for c in cols for i in range(1, n_prev + 1)]
    ahead = [F.lead(c, i).over(in_bucket).alias(next_name(c, i)) for c in cols for i in range(1, n_next + 1)]
    placed = _with_copies(df, key, order_cols, before, after).select("*", *back, *ahead)
    return placed.where(F.col("_bucket").eqNullSafe(_own_bucket(key, order_cols))).drop("_bucket")


def other_value_within(df: DataFrame, key: str, ts: str, value: str, seconds: int, out: str = "other_within") -> DataFrame:
    """Flag rows for which the same key has a row in [ts - seconds, ts] with a different ``value``.

    Another value in the row's own second shows in that second's least and
    greatest value.  Otherwise the latest second that had another value counts;
    it is carried along while the value stays the same, so the time taken grows
    with the rows, however many fall within ``seconds``.  Rows in the last
    ``seconds`` of a time bucket are also copied, as context only, into the
    next one, so that nothing is looked up outside a (key, bucket) partition.
    Rows without a value aren't context, and their flag is null.
    """
    both = _with_copies(df, key, [ts], seconds, 0).withColumn("_sec", wall_seconds(ts))
    by_time = Window.partitionBy(key, "_bucket", F.col(value).isNull()).orderBy("_sec")
    same_second = by_time.rangeBetween(Window.currentRow, Window.currentRow)
    seen = both.select("*", F.min(value).over(same_second).alias("_lo"), F.max(value).over(same_second).alias("_hi"))
    changed = (F.lag("_lo").over(by_time) != F.col("_lo")) | (F.lag("_hi").over(by_time) != F.col("_lo"))
    marked = seen.withColumn("_other", F.when(changed, F.lag("_sec").over(by_time)))
    carried = marked.withColumn("_other", F.last("_other", ignorenulls=True).over(by_time)).where(F.col("_bucket").eqNullSafe(_own_bucket(key, [ts])))
    recent = F.coalesce(F.col("_sec") - F.col("_other") <= seconds, F.lit(False))
    found = (F.col("_lo") != F.col(value)) | (F.col("_hi") != F.col(value)) | recent
    return carried.withColumn(out, F.when(F.col(value).isNotNull(), found)).drop("_sec", "_bucket", "_lo", "_hi", "_other")
