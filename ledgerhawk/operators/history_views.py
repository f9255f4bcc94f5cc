"""Views over the type-2 histories: point-in-time tables, current directories and change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhawk.functions import full_name, watermark_seed
from ledgerhawk.operators.history import latest_versions

CLIENT_ATTRS = ["last_name", "first_name", "patronymic", "date_of_birth", "passport_num", "passport_valid_to", "phone"]


def as_of(history: DataFrame, key: str, t: str) -> DataFrame:
    """The version in force at ``t`` for every key: greatest start not after t, if it is not a tombstone."""
    ts = F.lit(t).cast("timestamp_ntz")
    upto = history.where(F.col("effective_from_dt") <= ts).drop("effective_to_dt")
    return latest_versions(upto, key).where(F.col("deleted_flg") == 0)


def clients_as_of(client_history: DataFrame, t: str = "2025-03-05 12:00:00") -> DataFrame:
    return as_of(client_history, "client_id", t).select("client_id", *CLIENT_ATTRS, "effective_from_dt")


def current_card_directory(card_history: DataFrame, account_history: DataFrame, client_history: DataFrame) -> DataFrame:
    """Live cards with their current account, contract end and holder; a deleted client leaves its id but no personal data."""
    cards = latest_versions(card_history.drop("effective_to_dt"), "card_num").where(F.col("deleted_flg") == 0)
    accts = latest_versions(account_history.drop("effective_to_dt"), "account_num").where(F.col("deleted_flg") == 0)
    clients = latest_versions(client_history.drop("effective_to_dt"), "client_id").where(F.col("deleted_flg") == 0)
    out = cards.select("card_num", "account_num").join(
        accts.select("account_num", "valid_to", F.col("client").alias("client_id")), "account_num", "left"
    ).join(clients.select("client_id", "last_name", "first_name", "patronymic", "passport_num", "phone",
                          F.lit(True).alias("_live")), "client_id", "left")
    return out.select(
        "card_num",
        "account_num",
        "valid_to",
        "client_id",
        F.when(F.col("_live"), full_name("last_name", "first_name", "patronymic")).alias("fio"),
        "passport_num",
        "phone",
    )


def _consecutive_live(history: DataFrame, key: str, cols: list[str]) -> DataFrame:
    w = Window.partitionBy(key).orderBy("effective_from_dt")
    prev = [F.lag(c).over(w).alias("p_" + c) for c in cols]
    pairs = history.select(key, "effective_from_dt", "deleted_flg", *cols, F.lag("deleted_flg").over(w).alias("p_del"), *prev)
    return pairs.where((F.col("deleted_flg") == 0) & (F.col("p_del") == 0))


def client_attribute_changes(client_history: DataFrame) -> DataFrame:
    """One row per attribute that differs between consecutive live versions of a client."""
    pairs = _consecutive_live(client_history, "client_id", CLIENT_ATTRS)

    def text(name: str, attr: str) -> F.Column:
        col = F.col(name)
        return F.date_format(col, "yyyy-MM-dd") if attr in ("date_of_birth", "passport_valid_to") else col

    changes = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("p_" + c)), F.struct(
            F.lit(c).alias("attribute"), text("p_" + c, c).alias("old_value"), text(c, c).alias("new_value")
        ))
        for c in CLIENT_ATTRS
    ])
    return pairs.select("client_id", F.col("effective_from_dt").alias("changed_at"), F.explode(changes).alias("ch")).where(
        F.col("ch").isNotNull()
    ).select("client_id", "changed_at", "ch.attribute", "ch.old_value", "ch.new_value")


def terminal_moves(terminal_history: DataFrame) -> DataFrame:
    pairs = _consecutive_live(terminal_history, "terminal_id", ["terminal_city"])
    return pairs.where(~F.col("terminal_city").eqNullSafe(F.col("p_terminal_city"))).select(
        "terminal_id", F.col("effective_from_dt").alias("moved_at"),
        F.col("p_terminal_city").alias("old_city"), F.col("terminal_city").alias("new_city"),
    )


def _first_start(history: DataFrame, key: str) -> DataFrame:
    return history.groupBy(F.trim(F.col(key)).alias("_k")).agg(F.min("effective_from_dt").alias("_first"))


def unknown_card_transactions(facts: DataFrame, card_history: DataFrame, card_dumps: DataFrame) -> DataFrame:
    """Transactions whose card has no version started by their time; ever_known tells if any read listed it."""
    first = _first_start(card_history, "card_num")
    known = card_dumps.select(F.trim("card_num").alias("_k")).distinct().withColumn("ever_known", F.lit(True))
    tx = facts.withColumn("_k", F.col("card_num"))
    out = tx.join(first, "_k", "left").where(
        F.col("card_num").isNull() | F.col("_first").isNull() | (F.col("_first") > F.col("trans_date"))
    )
    return out.join(known, "_k", "left").select(
        "trans_id", "trans_date", "card_num", "amt", F.coalesce("ever_known", F.lit(False)).alias("ever_known")
    )


def unknown_terminal_transactions(facts: DataFrame, terminal_history: DataFrame, terminal_snapshots: DataFrame) -> DataFrame:
    first = _first_start(terminal_history, "terminal_id")
    listed = terminal_snapshots.select(F.col("terminal_id").alias("_k")).distinct().withColumn("ever_listed", F.lit(True))
    tx = facts.withColumn("_k", F.col("terminal"))
    out = tx.join(first, "_k", "left").where(
        F.col("terminal").isNull() | F.col("_first").isNull() | (F.col("_first") > F.col("trans_date"))
    )
    return out.join(listed, "_k", "left").select(
        "trans_id", "trans_date", "terminal", F.coalesce("ever_listed", F.lit(False)).alias("ever_listed")
    )


def final_watermarks(dump_maxima: dict[str, DataFrame], facts: DataFrame, blacklist_facts: DataFrame) -> DataFrame:
    """High-water mark per source after all runs: the greatest change time taken, or the seed.

    ``dump_maxima`` maps a dump source to a one-row DataFrame holding the greatest
    change time its runs took (``c``).
    """
    parts = [m.select(F.lit(src).alias("source"), F.col("c").alias("last_update")) for src, m in dump_maxima.items()]
    parts.append(facts.agg(F.max("trans_date").alias("last_update")).select(F.lit("transactions").alias("source"), "last_update"))
    parts.append(
        blacklist_facts.agg(F.max("entry_dt").cast("timestamp_ntz").alias("last_update")).select(
            F.lit("blacklist").alias("source"), "last_update"
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", F.greatest(watermark_seed(), F.coalesce("last_update", watermark_seed())).alias("last_update"))
