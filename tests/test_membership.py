"""A table narrowed to a batch's keys keeps every shared key and few others."""

from ledgerhawk.operators.membership import possible_members


def test_shared_keys_stay_and_few_others(spark):
    table = spark.range(50_000).selectExpr("concat('t', id) AS trans_id", "id AS n").unionByName(spark.createDataFrame([(None, -1)], "trans_id string, n long"))
    batch = spark.range(49_000, 52_000).selectExpr("concat('t', id) AS trans_id").unionByName(spark.createDataFrame([(None,), ("t49000",)], "trans_id string"))
    found = [r.n for r in possible_members(table, "trans_id", batch).collect()]
    assert len(found) == len(set(found)) and set(found) >= set(range(49_000, 50_000))
    assert -1 not in found and len(found) < 1000 + 0.03 * 49_000


def test_empty_and_very_large_batches(spark):
    table = spark.range(100).selectExpr("cast(id AS string) AS trans_id")
    assert possible_members(table, "trans_id", table.limit(0)).count() == 0
    assert possible_members(table.limit(0), "trans_id", table).count() == 0
    assert possible_members(table, "trans_id", table.limit(5), most_bytes=0).count() == 100


def test_the_table_is_not_shuffled(spark, tmp_path):
    spark.range(1000).selectExpr("cast(id AS string) AS trans_id").write.parquet(f"{tmp_path}/table")
    table = spark.read.parquet(f"{tmp_path}/table")
    plan = possible_members(table, "trans_id", spark.range(10).selectExpr("cast(id AS string) AS trans_id"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange" not in plan[: plan.index("FileScan")]
