"""Activity reports over the transaction facts and the enriched transactions.

All are group-bys whose aggregates combine partially before the shuffle
(counts, sums, min/max, HyperLogLog sketches), so a hot card, terminal or
city never sends its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The logarithm of the number of registers in a sketch of distinct values.
SKETCH_BITS = 14
#: Percentiles are first looked for in ranges of amounts of this width.
RANGE_WIDTH = 1000


def _success() -> Column:
    return F.col("oper_result") == "SUCCESS"


def _success_amount() -> Column:
    return F.coalesce(F.sum(F.when(F.col("oper_result") == "SUCCESS", F.col("amt"))), F.lit(0)).cast("decimal(19,2)")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def terminal_daily_activity(facts: DataFrame) -> DataFrame:
    return facts.groupBy("terminal", F.to_date("trans_date").alias("day")).agg(
        F.count(F.lit(1)).alias("ops"),
        _count_if(F.col("oper_result") == "SUCCESS").alias("successes"),
        _count_if(F.col("oper_result") == "REJECT").alias("rejects"),
        _success_amount().alias("success_amount"),
        F.count_distinct("card_num").alias("distinct_cards"),
    )


def card_daily_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("card_num", F.to_date("trans_date").alias("day")).agg(
        F.count(F.lit(1)).alias("ops"),
        _count_if(F.col("oper_result") == "REJECT").alias("rejects"),
        _success_amount().alias("success_amount"),
        F.count_distinct("terminal").alias("terminals"),
    )


def reject_rate_by_terminal_type(enriched: DataFrame) -> DataFrame:
    out = enriched.groupBy(F.to_date("trans_date").alias("day"), "terminal_type").agg(
        F.count(F.lit(1)).alias("ops"), _count_if(F.col("oper_result") == "REJECT").alias("rejects")
    )
    return out.withColumn("reject_rate", F.col("rejects") / F.col("ops"))


def hourly_city_volume(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("terminal_city", F.hour("trans_date").alias("hour")).agg(
        F.count(F.lit(1)).alias("ops"), _success_amount().alias("success_amount")
    )


def expired_documents_usage(enriched: DataFrame) -> DataFrame:
    t = F.col("trans_date")
    return enriched.groupBy(F.to_date(t).alias("day")).agg(
        F.count(F.lit(1)).alias("ops"),
        _count_if(F.col("passport_valid_to").cast("timestamp_ntz") < t).alias("expired_passport"),
        _count_if(
            F.col("account_num").isNotNull()
            & (F.col("valid_to").isNull() | (F.col("valid_to").cast("timestamp_ntz") < t))
        ).alias("ended_contract"),
        _count_if(F.col("account_num").isNull()).alias("unknown_account"),
    )


def client_monthly_summary(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("client_id").isNotNull()).groupBy(
        "client_id", F.trunc(F.to_date("trans_date"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("ops"),
        _count_if(F.col("oper_result") == "SUCCESS").alias("successes"),
        _success_amount().alias("success_amount"),
        F.count_distinct("terminal_city").alias("cities"),
        F.count_distinct("card_num").alias("cards"),
    )


def blacklisted_active_clients(enriched: DataFrame) -> DataFrame:
    rows = enriched.where(
        F.col("client_id").isNotNull()
        & F.col("blacklist_entry_dt").isNotNull()
        & (F.col("blacklist_entry_dt") <= F.to_date("trans_date"))
    )
    return rows.groupBy("client_id", "passport_num").agg(
        F.min("blacklist_entry_dt").alias("first_entry_dt"),
        F.count(F.lit(1)).alias("ops_after"),
        F.min("trans_date").alias("first_after"),
        F.max("trans_date").alias("last_after"),
        _success_amount().alias("success_amount"),
    )


def accounts_expiring_soon(account_history: DataFrame, enriched: DataFrame, day: str = "2025-03-19") -> DataFrame:
    d = F.lit(day).cast("date")
    latest = account_history.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("account_num").orderBy(F.col("effective_from_dt").desc()))
    ).where(F.col("_rn") == 1)
    expiring = latest.where(
        (F.col("deleted_flg") == 0) & (F.col("valid_to") > d) & (F.col("valid_to") <= F.date_add(d, 30))
    ).select("account_num", "client", "valid_to")
    tday = F.to_date("trans_date")
    recent = enriched.where((tday > F.date_sub(d, 7)) & (tday <= d) & F.col("account_num").isNotNull()).groupBy(
        "account_num"
    ).agg(F.count(F.lit(1)).alias("recent_ops"))
    return expiring.join(recent, "account_num", "left").select(
        "account_num", "client", "valid_to", F.coalesce("recent_ops", F.lit(0)).cast("bigint").alias("recent_ops")
    )


def top_cards_by_spend_per_city(enriched: DataFrame, k: int = 3) -> DataFrame:
    spend = (
        enriched.where(_success() & F.col("terminal_city").isNotNull() & F.col("card_num").isNotNull())
        .groupBy("terminal_city", "card_num")
        .agg(F.sum("amt").cast("decimal(19,2)").alias("spend"))
    )
    # One row per (city, card) after the partial aggregation; the ranking window sees cards, not transactions.
    w = Window.partitionBy("terminal_city").orderBy(F.col("spend").desc(), F.col("card_num").asc())
    return spend.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "terminal_city", "rank", "card_num", "spend"
    )


def amount_percentiles(facts: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact percentiles: the least amount with at least q of the group's rows at or below it.

    Rows are first reduced to one count per (oper_type, amount), and these to
    one per range of amounts.  A running count over the few ranges says how
    many rows lie before each; within a range, the count runs on from there.
    So no task sees more distinct amounts of a type than one range holds.
    """
    ok = facts.where(_success())
    per_value = ok.groupBy("oper_type", "amt").agg(F.count(F.lit(1)).alias("n")).withColumn("range", F.floor(F.col("amt") / RANGE_WIDTH))
    whole = Window.partitionBy("kind")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = per_value.groupBy(F.col("oper_type").alias("kind"), "range").agg(F.sum("n").alias("n"))
    placed = ranges.select("kind", F.col("range").alias("part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(whole).alias("total"))
    w = Window.partitionBy("oper_type", "range").orderBy("amt").rowsBetween(Window.unboundedPreceding, 0)
    same = F.col("oper_type").eqNullSafe(F.col("kind")) & F.col("range").eqNullSafe(F.col("part"))
    cum = per_value.join(placed, same).withColumn("cum", F.col("before") + F.sum("n").over(w))
    aggs = [
        F.min(F.when(F.col("cum") >= F.lit(q) * F.col("total"), F.col("amt"))).alias(f"p{int(round(q * 100))}")
        for q in qs
    ]
    return cum.groupBy("oper_type").agg(
        F.sum("n").cast("bigint").alias("ops"), F.min("amt").alias("min_amt"), *aggs, F.max("amt").alias("max_amt")
    ).select("oper_type", "ops", "min_amt", "p50", "p90", "p99", "max_amt")


def approx_amount_quantiles(facts: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Quantile estimates from a mergeable sketch: relative rank error about 1 / accuracy."""
    q = F.percentile_approx(F.col("amt").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return facts.where(_success()).groupBy("oper_type").agg(q.alias("q")).select(
        "oper_type", F.col("q")[0].alias("est_p50"), F.col("q")[1].alias("est_p90"), F.col("q")[2].alias("est_p99")
    )


def _estimated_distinct(column: str) -> Column:
    """Distinct values with an error near one percent; the sketch of a small group stays small."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_BITS)).cast("double")


def approx_distinct_cards_per_terminal_day(facts: DataFrame) -> DataFrame:
    return facts.groupBy("terminal", F.to_date("trans_date").alias("day")).agg(
        _estimated_distinct("card_num").alias("est_cards")
    )


def approx_distinct_clients_per_city_day(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("client_id").isNotNull()).groupBy(
        "terminal_city", F.to_date("trans_date").alias("day")
    ).agg(_estimated_distinct("client_id").alias("est_clients"))


def heavy_terminals(facts: DataFrame, share: float = 0.01) -> DataFrame:
    """Terminals carrying at least ``share`` of all rows.

    Counting per terminal is a partially aggregated group-by: memory per task is
    bounded by the number of distinct terminals in its partition and spills
    beyond that; the answer, at most 1 / share terminals, is exact.
    """
    per = facts.groupBy("terminal").agg(F.count(F.lit(1)).alias("n"))
    total = per.agg(F.sum("n")).scalar()
    return (
        per.select("terminal", (F.col("n") / total).alias("est_share"))
        .where(F.col("terminal").isNotNull() & (F.col("est_share") >= F.lit(share)))
    )


# Reference statements in DuckDB SQL over the loaded facts (given as a subquery).
def terminal_daily_activity_sql(facts_sql: str) -> str:
    return f"""
SELECT terminal, CAST(trans_date AS DATE) AS day, count(*) AS ops,
       count(*) FILTER (WHERE oper_result = 'SUCCESS') AS successes,
       count(*) FILTER (WHERE oper_result = 'REJECT') AS rejects,
       CAST(coalesce(sum(amt) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS DECIMAL(19,2)) AS success_amount,
       count(DISTINCT card_num) AS distinct_cards
FROM ({facts_sql}) f GROUP BY 1, 2
"""


def card_daily_totals_sql(facts_sql: str) -> str:
    return f"""
SELECT card_num, CAST(trans_date AS DATE) AS day, count(*) AS ops,
       count(*) FILTER (WHERE oper_result = 'REJECT') AS rejects,
       CAST(coalesce(sum(amt) FILTER (WHERE oper_result = 'SUCCESS'), 0) AS DECIMAL(19,2)) AS success_amount,
       count(DISTINCT terminal) AS terminals
FROM ({facts_sql}) f GROUP BY 1, 2
"""


def amount_percentiles_sql(facts_sql: str) -> str:
    return f"""
SELECT oper_type, count(*) AS ops, min(amt) AS min_amt,
       quantile_disc(amt, 0.5) AS p50, quantile_disc(amt, 0.9) AS p90, quantile_disc(amt, 0.99) AS p99,
       max(amt) AS max_amt
FROM ({facts_sql}) f WHERE oper_result = 'SUCCESS' GROUP BY oper_type
"""
