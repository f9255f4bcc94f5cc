"""Point-in-time enrichment of transactions with the versions in force at their time.

Each lookup takes, among the versions of the looked-up key, the one with the
latest start not after the transaction time, tombstones included; keys compare
after trimming.  Spark has no as-of join, so versions become validity intervals
``[start, next start)`` and the lookup becomes an equi-join on the key with a
range condition: each transaction matches at most one interval, so no row is
multiplied and no window over the fact table is needed.

The card -> account -> client chain (and the client's blacklist entry) is
composed once, on the dimension side, into a *card timeline*: per card, the
sub-intervals over which card, account and client versions are all constant.
The transaction table, by far the largest, then shuffles at most twice: by
terminal for the terminal history, while its rows are still narrow, and by card
for the timeline.  Skewed cards or
terminals are split by adaptive execution's skew-join handling; the dimension
sides are small enough to be broadcast whenever the optimizer measures them so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENRICHED_COLUMNS = [
    "trans_id", "trans_date", "amt", "oper_type", "oper_result", "card_num", "terminal",
    "terminal_type", "terminal_city", "account_num", "valid_to", "client_id", "last_name",
    "first_name", "patronymic", "passport_num", "passport_valid_to", "phone", "blacklist_entry_dt",
]

CLIENT_COLUMNS = ["client_id", "last_name", "first_name", "patronymic", "passport_num", "passport_valid_to", "phone"]


def intervals(history: DataFrame, key: str, lookup_key: str = "lk") -> DataFrame:
    """Validity interval [iv_from, iv_to) of each version; iv_to NULL means open.

    Keys that differ only in blanks are one key; of its versions with one start, one counts.
    """
    trimmed = history.withColumn(lookup_key, F.trim(F.col(key)))
    order = Window.partitionBy(lookup_key).orderBy("effective_from_dt", key)
    first = F.row_number().over(Window.partitionBy(lookup_key, "effective_from_dt").orderBy(key))
    one_each = trimmed.withColumn("_nth", first).where(F.col("_nth") == 1).drop("_nth")
    nxt = F.lead("effective_from_dt").over(order)
    return one_each.select(
        "*",
        F.col("effective_from_dt").alias("iv_from"),
        nxt.alias("iv_to"),
    )


def _covers(iv_from: Column, iv_to: Column, t: Column) -> Column:
    return (iv_from <= t) & (iv_to.isNull() | (t < iv_to))


def _overlaps(a_from: Column, a_to: Column, b_from: Column, b_to: Column) -> Column:
    return (a_to.isNull() | (b_from < a_to)) & (b_to.isNull() | (a_from < b_to))


def _compose(outer: DataFrame, inner: DataFrame, ref: str, keep: list[str]) -> DataFrame:
    """Split each outer interval by the inner versions of the key it refers to.

    ``outer`` has ``s``, ``e`` and the reference column ``ref``; ``inner`` has
    ``lk`` (trimmed key), ``iv_from``, ``iv_to`` and the ``keep`` columns.  The
    part of an outer interval before the inner key's first version, or all of
    it when the key is unknown, gets NULL inner columns.
    """
    o = outer.withColumn("_ref", F.trim(F.col(ref)))
    matched = o.join(
        inner.select("lk", "iv_from", "iv_to", *keep),
        (o["_ref"] == inner["lk"]) & _overlaps(o["s"], o["e"], inner["iv_from"], inner["iv_to"]),
    ).select(
        *[o[c] for c in outer.columns if c not in ("s", "e")],
        F.greatest(o["s"], inner["iv_from"]).alias("s"),
        F.when(o["e"].isNull(), inner["iv_to"]).when(inner["iv_to"].isNull(), o["e"]).otherwise(
            F.least(o["e"], inner["iv_to"])
        ).alias("e"),
        *[inner[c] for c in keep],
    )
    first = inner.groupBy("lk").agg(F.min("iv_from").alias("first_from"))
    head = o.join(first, o["_ref"] == first["lk"], "left").where(
        F.col("first_from").isNull() | (o["s"] < F.col("first_from"))
    ).select(
        *[o[c] for c in outer.columns if c not in ("s", "e")],
        o["s"],
        F.when(F.col("first_from").isNull(), o["e"]).when(o["e"].isNull(), F.col("first_from")).otherwise(
            F.least(o["e"], F.col("first_from"))
        ).alias("e"),
        *[F.lit(None).cast(inner.schema[c].dataType).alias(c) for c in keep],
    )
    return matched.unionByName(head)


def card_timeline(
    card_history: DataFrame,
    account_history: DataFrame,
    client_history: DataFrame,
    blacklist_first: DataFrame,
) -> DataFrame:
    """Per trimmed card number, intervals [s, e) with the card, account and client data in force.

    ``blacklist_first`` has one row per passport with its earliest entry date.
    All joins here run on the dimension tables, which are far smaller than the
    transaction table.
    """
    cards = intervals(card_history, "card_num").select(
        F.col("lk").alias("card_key"), F.col("iv_from").alias("s"), F.col("iv_to").alias("e"), "account_num"
    )
    accounts = intervals(account_history, "account_num").select(
        "lk", "iv_from", "iv_to", F.col("account_num").alias("acct_key"), "valid_to", "client"
    )
    clients = intervals(client_history, "client_id").join(blacklist_first, "passport_num", "left")
    with_account = _compose(cards, accounts, "account_num", ["acct_key", "valid_to", "client"])
    # The account_num reported is the card version's, whether or not the account is known.
    with_client = _compose(
        with_account.drop("_ref", "acct_key"), clients, "client",
        [*CLIENT_COLUMNS, "blacklist_entry_dt"],
    )
    return with_client.drop("_ref", "client")


def terminal_intervals(terminal_history: DataFrame) -> DataFrame:
    return intervals(terminal_history, "terminal_id").select(
        F.col("lk").alias("term_key"), "iv_from", "iv_to", "terminal_type", "terminal_city"
    )


def enrich_transactions(
    facts: DataFrame,
    card_history: DataFrame,
    account_history: DataFrame,
    client_history: DataFrame,
    terminal_history: DataFrame,
    blacklist_first: DataFrame,
) -> DataFrame:
    """Attach to every transaction the versions in force at its time; rows are never dropped or multiplied."""
    timeline = card_timeline(card_history, account_history, client_history, blacklist_first)
    tx = facts.select(
        "trans_id", "trans_date", "amt", "oper_type", "oper_result", "card_num", "terminal",
        F.trim("card_num").alias("_card"), F.trim("terminal").alias("_term"),
    )
    terms = terminal_intervals(terminal_history)
    placed = tx.join(
        terms,
        (tx["_term"] == terms["term_key"]) & _covers(terms["iv_from"], terms["iv_to"], tx["trans_date"]),
        "left",
    ).select(*tx.columns, "terminal_type", "terminal_city")
    enriched = placed.join(
        timeline,
        (placed["_card"] == timeline["card_key"]) & _covers(timeline["s"], timeline["e"], placed["trans_date"]),
        "left",
    )
    return enriched.select(*ENRICHED_COLUMNS)
