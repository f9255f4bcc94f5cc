"""Looking around in a key's time order: rows without a key, and keys with very many rows within an hour."""

import time

from pyspark.sql import functions as F

from ledgerhawk.operators.sequence import other_value_within, with_near_neighbours, with_neighbours


def test_rows_without_a_key_have_no_neighbours(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4)], "key string, id int")
    timed = rows.withColumn("t", F.timestamp_seconds("id").cast("timestamp_ntz"))
    found = with_neighbours(timed, "key", ["t", "id"], ["id"], 1, 1).select("id", "prev1_id", "next1_id").collect()
    assert sorted(tuple(r) for r in found) == [(1, None, 2), (2, 1, None), (3, None, None), (4, None, None)]


def test_near_neighbours_need_one_shuffle(spark):
    """Neighbours across midnight are found although each row is shuffled once."""
    minutes = [0, 1, 1435, 1441, 1445, 1446, 2950, 9000]
    rows = spark.createDataFrame([(k, i) for k in ("a", None) for i in minutes], "key string, id int")
    timed = rows.withColumn("t", F.timestamp_seconds(F.col("id") * 60).cast("timestamp_ntz"))
    near = with_near_neighbours(timed, "key", ["t", "id"], ["id"], 2, 1, 1200, 3600)
    found = {r.id: (r.prev2_id, r.prev1_id, r.next1_id) for r in near.where("key is not null").collect()}
    assert found.keys() == set(minutes) and near.count() == 2 * len(minutes)
    assert found[1435][2] == 1441 and found[1441][1] == 1435 and found[1445][:2] == (1435, 1441)
    assert found[0] == (None, None, 1) and found[9000] == (None, None, None)
    assert near.where("key is null and (prev1_id is not null or next1_id is not null)").count() == 0
    assert near._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_other_values_of_a_busy_key(spark):
    """A million rows in each hour: time that grows with their square would take hours."""
    values = F.when(F.col("id") % 1_000_000 == 0, "rare").otherwise("usual")
    rows = spark.range(2_000_000).select(
        F.lit("a").alias("key"), F.timestamp_seconds((F.col("id") / 277).cast("long")).cast("timestamp_ntz").alias("t"), values.alias("value"), "id",
    )
    start = time.monotonic()
    found = other_value_within(rows, "key", "t", "value", 60).where("other_within").agg(F.count(F.lit(1)), F.min("id"), F.max("id")).first()
    assert time.monotonic() - start < 120
    # Each rare value shows for its own second and the 60 after it; of its own second, all rows count.
    near = [i for i in range(2_000_000) if any(0 <= i // 277 - rare // 277 <= 60 for rare in (0, 1_000_000))]
    assert tuple(found) == (len(near), near[0], near[-1])
