"""Checks and comparisons of the daily source reads, before they reach the histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhawk.functions import change_time, file_day, phone_digits, trim_key
from ledgerhawk.operators.history import TERMINAL_ATTRS, extract_changed


def latest_read(dump: DataFrame) -> DataFrame:
    """Rows of the most recent read (greatest dump_date)."""
    last = dump.agg(F.max("dump_date").alias("dump_date"))
    return dump.join(F.broadcast(last), "dump_date")


def shared_values(clients: DataFrame, value: F.Column, name: str) -> DataFrame:
    """Values held by more than one client, with the sorted holder ids."""
    pairs = clients.select(value.alias(name), "client_id").where(F.col(name).isNotNull()).distinct()
    return pairs.groupBy(name).agg(
        F.count(F.lit(1)).alias("holders"), F.sort_array(F.collect_list("client_id")).alias("client_ids")
    ).where(F.col("holders") > 1)


def shared_passports(client_dumps: DataFrame) -> DataFrame:
    return shared_values(latest_read(client_dumps), F.col("passport_num"), "passport_num")


def shared_phones(client_dumps: DataFrame) -> DataFrame:
    return shared_values(latest_read(client_dumps), phone_digits("phone"), "phone_digits")


def referential_check(client_dumps: DataFrame, account_dumps: DataFrame, card_dumps: DataFrame) -> DataFrame:
    """Cards whose account, and accounts whose client, is absent from the same day's read."""
    accounts = account_dumps.select("dump_date", F.col("account").alias("ref")).distinct()
    clients = client_dumps.select("dump_date", F.col("client_id").alias("ref")).distinct()
    cards = card_dumps.select("dump_date", F.col("card_num").alias("key_value"), F.col("account").alias("ref"))
    accts = account_dumps.select("dump_date", F.col("account").alias("key_value"), F.col("client").alias("ref"))
    bad_cards = cards.join(accounts, ["dump_date", "ref"], "left_anti").select(
        "dump_date", F.lit("card_without_account").alias("kind"), "key_value", F.col("ref").alias("missing_ref")
    )
    bad_accts = accts.join(clients, ["dump_date", "ref"], "left_anti").select(
        "dump_date", F.lit("account_without_client").alias("kind"), "key_value", F.col("ref").alias("missing_ref")
    )
    return bad_cards.unionByName(bad_accts)


def deleted_keys(client_dumps, account_dumps, card_dumps, terminal_snapshots) -> DataFrame:
    """Keys present on a source's previous read day and absent on the next one."""
    inputs = [
        ("clients", client_dumps.select(F.col("client_id").alias("key_value"), F.col("dump_date").alias("day"))),
        ("accounts", account_dumps.select(F.col("account").alias("key_value"), F.col("dump_date").alias("day"))),
        ("cards", card_dumps.select(trim_key("card_num").alias("key_value"), F.col("dump_date").alias("day"))),
        (
            "terminals",
            terminal_snapshots.select(F.col("terminal_id").alias("key_value"), file_day("source_file").alias("day")),
        ),
    ]
    out = None
    for source, keys in inputs:
        keys = keys.where(F.col("key_value").isNotNull() & F.col("day").isNotNull()).distinct()
        days = keys.select("day").distinct()
        # One row per read day: the per-source calendar is tiny.
        steps = days.withColumn("next_day", F.lead("day").over(Window.orderBy("day"))).where(F.col("next_day").isNotNull())
        before = keys.join(F.broadcast(steps), "day")
        after = keys.select("key_value", F.col("day").alias("next_day"))
        gone = before.join(after, ["key_value", "next_day"], "left_anti").select(
            F.lit(source).alias("source"), "key_value", F.col("next_day").alias("business_day"),
            F.col("day").alias("previous_day"),
        )
        out = gone if out is None else out.unionByName(gone)
    return out


def snapshot_diff(terminal_snapshots: DataFrame) -> DataFrame:
    """New, removed and changed terminals between consecutive snapshot files."""
    rows = terminal_snapshots.select(
        "terminal_id", *TERMINAL_ATTRS, file_day("source_file").alias("day")
    ).where(F.col("terminal_id").isNotNull() & F.col("day").isNotNull()).distinct()
    listing = rows.groupBy("terminal_id", "day").agg(
        F.sort_array(F.collect_set(F.struct(*TERMINAL_ATTRS))).alias("listing")
    )
    days = rows.select("day").distinct()
    steps = F.broadcast(days.withColumn("previous_day", F.lag("day").over(Window.orderBy("day"))))
    cur = listing.join(steps, "day")
    prev = listing.select("terminal_id", F.col("day").alias("previous_day"), F.col("listing").alias("prev_listing"))
    both = cur.join(prev, ["terminal_id", "previous_day"], "full")
    # Rows only on the previous day need their own business day: the next snapshot day.
    nxt = F.broadcast(days.withColumn("next_day", F.lead("day").over(Window.orderBy("day"))).select(
        F.col("day").alias("previous_day"), "next_day"
    ))
    both = both.join(nxt, "previous_day", "left")
    business_day = F.coalesce(F.col("day"), F.col("next_day"))
    change = (
        F.when(F.col("prev_listing").isNull(), F.lit("new"))
        .when(F.col("listing").isNull(), F.lit("removed"))
        .when(F.col("listing") != F.col("prev_listing"), F.lit("changed"))
    )
    return both.select(
        business_day.alias("business_day"), "terminal_id", change.alias("change"), "previous_day"
    ).where(F.col("change").isNotNull() & F.col("business_day").isNotNull())


def extract_changed_rows(dump: DataFrame, day: str, watermark: str, columns: list) -> DataFrame:
    """One day's read, keeping rows changed strictly after the watermark (pushable filter)."""
    w = F.lit(watermark).cast("timestamp_ntz")
    read = dump.where(F.col("dump_date") == F.lit(day).cast("date"))
    return extract_changed(read, w).select(*columns, change_time().alias("change_dt"))


# Reference statements in DuckDB SQL over the raw reads.
SHARED_PASSPORTS_SQL = """
WITH last AS (SELECT * FROM client_dumps WHERE dump_date = (SELECT max(dump_date) FROM client_dumps))
SELECT passport_num, count(DISTINCT client_id) AS holders, list_sort(list(DISTINCT client_id)) AS client_ids
FROM last WHERE passport_num IS NOT NULL GROUP BY passport_num HAVING count(DISTINCT client_id) > 1
"""

SHARED_PHONES_SQL = """
WITH last AS (SELECT * FROM client_dumps WHERE dump_date = (SELECT max(dump_date) FROM client_dumps)),
d AS (SELECT client_id, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM last),
n AS (SELECT client_id, CASE WHEN length(d) = 11 AND d LIKE '8%' THEN '7' || substr(d, 2) ELSE d END AS phone_digits FROM d)
SELECT phone_digits, count(DISTINCT client_id) AS holders, list_sort(list(DISTINCT client_id)) AS client_ids
FROM n WHERE phone_digits IS NOT NULL AND phone_digits <> '' GROUP BY phone_digits HAVING count(DISTINCT client_id) > 1
"""

REFERENTIAL_CHECK_SQL = """
SELECT c.dump_date, 'card_without_account' AS kind, c.card_num AS key_value, c.account AS missing_ref
FROM card_dumps c WHERE NOT EXISTS (SELECT 1 FROM account_dumps a WHERE a.dump_date = c.dump_date AND a.account = c.account)
UNION ALL
SELECT a.dump_date, 'account_without_client', a.account, a.client
FROM account_dumps a WHERE NOT EXISTS (SELECT 1 FROM client_dumps k WHERE k.dump_date = a.dump_date AND k.client_id = a.client)
"""


def extract_changed_sql(table: str, columns: str, day: str, watermark: str) -> str:
    return f"""
SELECT {columns}, coalesce(update_dt, create_dt) AS change_dt FROM {table}
WHERE dump_date = DATE '{day}' AND coalesce(update_dt, create_dt) > TIMESTAMP '{watermark}'
"""
