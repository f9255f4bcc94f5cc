"""What analysts work from: cases of related findings, and terminals where card data may have been stolen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhawk.session import ensure_checkpoint_dir


def fraud_cases(findings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Group each client's findings into cases; more than 24 hours without a finding end a case.

    ``findings`` has trans_id, trans_date, client_id, rule, amt and terminal.
    Findings of one calendar day are never 24 hours apart, so cases are told
    from one row per client and day, and a client's findings are never ordered
    in one task.
    """
    ensure_checkpoint_dir(findings.sparkSession)
    findings = findings.where(F.col("client_id").isNotNull()).select(
        "trans_id", "trans_date", "client_id", "rule", "amt", "terminal", F.to_date("trans_date").alias("day")
    ).checkpoint()
    by_day = Window.partitionBy("client_id").orderBy("day")
    days = findings.groupBy("client_id", "day").agg(F.min("trans_date").alias("first"), F.max("trans_date").alias("last"))
    opens = F.col("first") > F.lag("last").over(by_day) + F.expr("INTERVAL 24 HOURS")
    days = days.withColumn("opens", F.coalesce(opens.cast("int"), F.lit(0))).select(
        "client_id", "day", F.sum("opens").over(by_day).alias("case")
    )
    reviewed = findings.join(verdicts.select("trans_id", "verdict"), "trans_id", "left")
    return reviewed.join(days, ["client_id", "day"]).groupBy("client_id", "case").agg(
        F.min("trans_date").alias("case_start"),
        F.max("trans_date").alias("case_end"),
        F.count(F.lit(1)).alias("findings"),
        F.array_join(F.array_sort(F.collect_set("rule")), ",").alias("rules"),
        F.sum("amt").cast("decimal(19,2)").alias("amount"),
        F.count_distinct("terminal").alias("terminals"),
        F.count(F.when(F.col("verdict") == "fraud", 1)).alias("confirmed"),
        F.count(F.when(F.col("verdict") == "legit", 1)).alias("cleared"),
        F.count(F.when(F.col("verdict").isNull(), 1)).alias("unreviewed"),
    ).drop("case")


def compromise_points(facts: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Terminals that defrauded cards had visited on a day before that of their first confirmed fraud.

    Visits are reduced to one row per terminal, card and day before any join,
    so a card or terminal with many operations weighs no more than its days.
    """
    used = facts.where(F.col("card_num").isNotNull())
    confirmed = verdicts.where(F.col("verdict") == "fraud").select("trans_id")
    defrauded = used.join(confirmed, "trans_id", "left_semi").groupBy("card_num").agg(
        F.to_date(F.min("trans_date")).alias("fraud_day")
    )
    visits = used.where(F.col("terminal").isNotNull()).groupBy("terminal", "card_num", F.to_date("trans_date").alias("day")).agg(
        F.min("trans_date").alias("first"), F.max("trans_date").alias("last")
    )
    before = F.col("day") < F.col("fraud_day")
    per_card = visits.join(defrauded, "card_num", "left").groupBy("terminal", "card_num").agg(
        F.min(F.when(before, F.col("first"))).alias("first"), F.max(F.when(before, F.col("last"))).alias("last")
    )
    exposed = per_card.groupBy("terminal").agg(
        F.count(F.lit(1)).alias("cards"), F.count("first").alias("exposed_cards"),
        F.min("first").alias("first_exposure"), F.max("last").alias("last_exposure"),
    ).where("exposed_cards > 0")
    share = F.col("exposed_cards") / F.col("cards")
    return exposed.select("terminal", "cards", "exposed_cards", share.alias("share"), "first_exposure", "last_exposure")


# Reference statement in DuckDB SQL over the loaded facts and standing verdicts (given as subqueries).
def compromise_points_sql(facts_sql: str, verdicts_sql: str) -> str:
    return f"""
WITH used AS (SELECT * FROM ({facts_sql}) f WHERE card_num IS NOT NULL),
defrauded AS (
    SELECT card_num, min(trans_date) AS fraud_at FROM used JOIN ({verdicts_sql}) v USING (trans_id)
    WHERE verdict = 'fraud' GROUP BY 1),
visits AS (
    SELECT terminal, card_num, trans_date, CAST(trans_date AS DATE) < CAST(fraud_at AS DATE) AS exposed
    FROM used LEFT JOIN defrauded USING (card_num) WHERE terminal IS NOT NULL)
SELECT terminal, count(DISTINCT card_num) AS cards, count(DISTINCT card_num) FILTER (WHERE exposed) AS exposed_cards,
       count(DISTINCT card_num) FILTER (WHERE exposed) / count(DISTINCT card_num) AS share,
       min(trans_date) FILTER (WHERE exposed) AS first_exposure, max(trans_date) FILTER (WHERE exposed) AS last_exposure
FROM visits GROUP BY 1 HAVING count(*) FILTER (WHERE exposed) > 0
"""
