"""Fraud rules, first-match labels and the fraud report.

Coded rules (the report as it has always been built):

* R1 passport blacklisted (entry date not after the cutoff) or expired before it;
* R2 contract not in force: ``valid_to`` NULL or before the cutoff, unknown cards included;
* R3 the client's next transaction is in another city less than an hour later
  (the earlier one is flagged);
* R4 a success after two rejections, amounts not increasing, within 20 minutes.

Task-statement variants: R5 flags the later transaction of a city hop within
3,599 seconds, and R6 needs ``min_ops`` operations, strictly decreasing, all
rejected but the last, within 20 minutes.

``cutoff`` is a Column: a literal for one report, or ``trans_date`` to judge
each transaction's documents at its own time.  Dates compare as midnight.
Client order is per client by (trans_date, trans_id); rows without a client
never take part in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.functions import full_name, shift_days
from ledgerhawk.functions.constants import EVENT_TYPES
from ledgerhawk.operators.sequence import next_name, other_value_within, prev_name, with_near_neighbours, with_neighbours

DEFAULT_CUTOFF = "2025-03-20 00:00:00"
NEIGHBOUR_COLS = ["terminal_city", "trans_date", "oper_result", "amt"]
HOP_SECONDS = 3599    # another city strictly less than an hour before
GUESS_SECONDS = 20 * 60
NEXT_SECONDS = 60 * 60
REPORT_COLUMNS = ["event_dt", "passport", "fio", "phone", "event_type", "report_dt"]


def _minutes(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(n))


def cutoff_literal(cutoff: str = DEFAULT_CUTOFF) -> Column:
    return F.lit(cutoff).cast("timestamp_ntz")


def _midnight(d: str) -> Column:
    return F.col(d).cast("timestamp_ntz")


def client_sequence(enriched: DataFrame, n_prev: int = 2) -> DataFrame:
    """All rows, with the next transaction and ``n_prev`` previous ones per client.

    Rows without a client have NULL neighbours: the unknown cards all share the
    NULL client and must never form a sequence.
    """
    return with_neighbours(enriched, "client_id", ["trans_date", "trans_id"], NEIGHBOUR_COLS, n_prev, 1)


def near_sequence(enriched: DataFrame, n_prev: int = 2) -> DataFrame:
    """:func:`client_sequence` for the rules, which only look at neighbours within 20 minutes before or an hour after."""
    return with_near_neighbours(enriched, "client_id", ["trans_date", "trans_id"], NEIGHBOUR_COLS, n_prev, 1, GUESS_SECONDS, NEXT_SECONDS)


def passport_flags(cutoff: Column) -> tuple[Column, Column]:
    blacklisted = F.coalesce(_midnight("blacklist_entry_dt") <= cutoff, F.lit(False))
    expired = F.coalesce(_midnight("passport_valid_to") < cutoff, F.lit(False))
    return blacklisted, expired


def r1(cutoff: Column) -> Column:
    blacklisted, expired = passport_flags(cutoff)
    return blacklisted | expired


def r2(cutoff: Column) -> Column:
    return F.col("valid_to").isNull() | (_midnight("valid_to") < cutoff)


def r3() -> Column:
    nxt_city = F.col(next_name("terminal_city", 1))
    nxt_time = F.col(next_name("trans_date", 1))
    return F.coalesce(
        F.col("terminal_city").isNotNull()
        & nxt_city.isNotNull()
        & (F.col("terminal_city") != nxt_city)
        & ((nxt_time - F.col("trans_date")) < _minutes(60)),
        F.lit(False),
    )


def r4() -> Column:
    p1, p2 = F.col(prev_name("amt", 1)), F.col(prev_name("amt", 2))
    return F.coalesce(
        (F.col("oper_result") == "SUCCESS")
        & (F.col(prev_name("oper_result", 1)) == "REJECT")
        & (F.col(prev_name("oper_result", 2)) == "REJECT")
        & (F.col("amt") <= p1)
        & (p1 <= p2)
        & ((F.col("trans_date") - F.col(prev_name("trans_date", 2))) < _minutes(20)),
        F.lit(False),
    )


def r6(min_ops: int = 4) -> Column:
    k = min_ops - 1
    cond = F.col("oper_result") == "SUCCESS"
    later = F.col("amt")
    for i in range(1, k + 1):
        earlier = F.col(prev_name("amt", i))
        cond = cond & (F.col(prev_name("oper_result", i)) == "REJECT") & (earlier > later)
        later = earlier
    cond = cond & ((F.col("trans_date") - F.col(prev_name("trans_date", k))) < _minutes(20))
    return F.coalesce(cond, F.lit(False))


def _first_match(conds: list[tuple[str, Column]]) -> Column:
    out = None
    for name, cond in conds:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def event_type(rule: Column) -> Column:
    out = None
    for name, text in EVENT_TYPES.items():
        out = F.when(rule == name, F.lit(text)) if out is None else out.when(rule == name, F.lit(text))
    return out


def _judge_documents(enriched: DataFrame, cutoff: Column) -> DataFrame:
    """Add the first rule on documents, before the sequence step, which then needn't carry their dates."""
    return enriched.withColumn("_documents", _first_match([("R1", r1(cutoff)), ("R2", r2(cutoff))]))


def label(enriched: DataFrame, cutoff: Column) -> DataFrame:
    """Every enriched row with its first coded rule (``rule`` NULL when none)."""
    seq = near_sequence(_judge_documents(enriched, cutoff), 2)
    rule = F.coalesce("_documents", _first_match([("R3", r3()), ("R4", r4())]))
    return seq.withColumn("rule", rule).withColumn("event_type", event_type(F.col("rule"))).drop("_documents")


def label_spec(
    enriched: DataFrame, cutoff: Column, min_ops: int = 4
) -> DataFrame:
    """Every enriched row with its first task-statement rule: R1, R2, then R5 (as R3), then R6 (as R4)."""
    hops = other_value_within(_judge_documents(enriched, cutoff), "client_id", "trans_date", "terminal_city", HOP_SECONDS, "_r5")
    seq = near_sequence(hops, max(2, min_ops - 1))
    r5 = F.col("client_id").isNotNull() & F.coalesce("_r5", F.lit(False))
    rule = F.coalesce("_documents", _first_match([("R3", r5), ("R4", r6(min_ops))]))
    return seq.withColumn("rule", rule).withColumn("event_type", event_type(F.col("rule"))).drop("_r5", "_documents")


def fraud_labels(enriched: DataFrame, cutoff: Column) -> DataFrame:
    return label(enriched, cutoff).where(F.col("rule").isNotNull()).select(
        "trans_id", "trans_date", "client_id", "rule", "event_type"
    )


def report_rows(labelled: DataFrame) -> DataFrame:
    """The six report columns of labelled rows; fio keeps the blanks of NULL parts."""
    return labelled.where(F.col("rule").isNotNull()).select(
        F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        full_name("last_name", "first_name", "patronymic").alias("fio"),
        "phone",
        "event_type",
        shift_days("trans_date", 1).alias("report_dt"),
    )


def fraud_report(enriched: DataFrame, cutoff: Column) -> DataFrame:
    return report_rows(label(enriched, cutoff))


def fraud_report_spec(
    enriched: DataFrame, cutoff: Column, min_ops: int = 4
) -> DataFrame:
    return report_rows(label_spec(enriched, cutoff, min_ops))


def fraud_passport(enriched: DataFrame, cutoff: Column) -> DataFrame:
    blacklisted, expired = passport_flags(cutoff)
    return enriched.where(F.col("client_id").isNotNull() & (blacklisted | expired)).select(
        "trans_id", "trans_date", "client_id", "passport_num",
        blacklisted.alias("blacklisted"), expired.alias("expired"),
    )


def fraud_contract(enriched: DataFrame, cutoff: Column) -> DataFrame:
    return enriched.where(r2(cutoff)).select("trans_id", "trans_date", "card_num", "account_num", "valid_to")


def city_hops(enriched: DataFrame) -> DataFrame:
    seq = near_sequence(enriched, 0).where(F.col("client_id").isNotNull())
    return seq.where(r3()).select(
        "trans_id", "trans_date", "client_id", "terminal_city",
        F.col(next_name("terminal_city", 1)).alias("next_city"),
        F.col(next_name("trans_date", 1)).alias("next_trans_date"),
    )


def amount_guesses(enriched: DataFrame) -> DataFrame:
    seq = near_sequence(enriched, 2).where(F.col("client_id").isNotNull())
    return seq.where(r4()).select(
        "trans_id", "trans_date", "client_id", "amt",
        F.col(prev_name("amt", 1)).alias("prev_amt"), F.col(prev_name("amt", 2)).alias("prev2_amt"),
    )


def city_hop_spec_flags(enriched: DataFrame) -> DataFrame:
    """Rows whose client used another city within the 3,599 seconds before (or at) their time."""
    rows = enriched.where(F.col("client_id").isNotNull() & F.col("terminal_city").isNotNull()).select(
        "trans_id", "trans_date", "client_id", "terminal_city"
    )
    flagged = other_value_within(rows, "client_id", "trans_date", "terminal_city", HOP_SECONDS, "_hop")
    return flagged.where("_hop").select("trans_id", "trans_date", "client_id", "terminal_city")


def amount_guesses_spec(enriched: DataFrame, min_ops: int = 4) -> DataFrame:
    k = min_ops - 1
    seq = near_sequence(enriched, k).where(F.col("client_id").isNotNull())
    return seq.where(r6(min_ops)).select(
        "trans_id", "trans_date", "client_id", "amt", F.col(prev_name("trans_date", k)).alias("first_trans_date")
    )


def transaction_neighbours(enriched: DataFrame) -> DataFrame:
    seq = client_sequence(enriched, 2).where(F.col("client_id").isNotNull())
    return seq.select(
        "trans_id",
        "client_id",
        F.col(next_name("terminal_city", 1)).alias("next_city"),
        F.col(next_name("trans_date", 1)).alias("next_trans_date"),
        F.col(prev_name("oper_result", 1)).alias("prev_result"),
        F.col(prev_name("amt", 1)).alias("prev_amt"),
        F.col(prev_name("oper_result", 2)).alias("prev2_result"),
        F.col(prev_name("amt", 2)).alias("prev2_amt"),
        F.col(prev_name("trans_date", 2)).alias("prev2_trans_date"),
    )
