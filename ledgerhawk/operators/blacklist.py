"""The passport blacklist fact table.

Blacklist files are cumulative within a month, so the same entry is listed in
many files.  The fact table keeps one row per (passport_num, entry_dt), with the
first file day that listed it; passports are kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhawk.functions import file_day


def load_blacklist(blacklist: DataFrame) -> DataFrame:
    """Distinct blacklist entries with the first file day that listed them.

    The partial aggregation collapses the repeated entries of cumulative files
    before the shuffle.
    """
    return (
        blacklist.where(F.col("passport_num").isNotNull() & F.col("entry_dt").isNotNull())
        .groupBy("passport_num", "entry_dt")
        .agg(F.min(file_day("source_file")).alias("first_listed"))
    )


def first_entries(blacklist_facts: DataFrame) -> DataFrame:
    """Earliest entry date per passport, the value the fraud rules look up."""
    return blacklist_facts.groupBy("passport_num").agg(F.min("entry_dt").alias("blacklist_entry_dt"))


def blacklist_status(blacklist_facts: DataFrame, client_history: DataFrame) -> DataFrame:
    """Per blacklisted passport: entry dates, first listing and how many clients hold it."""
    holders = (
        client_history.where(F.col("passport_num").isNotNull())
        .groupBy("passport_num")
        .agg(F.count_distinct("client_id").alias("holders"))
    )
    per_passport = blacklist_facts.groupBy("passport_num").agg(
        F.min("entry_dt").alias("first_entry_dt"),
        F.max("entry_dt").alias("last_entry_dt"),
        F.count_distinct("entry_dt").alias("entries"),
        F.min("first_listed").alias("first_listed"),
    )
    return per_passport.join(holders, "passport_num", "left").select(
        "passport_num",
        "first_entry_dt",
        "last_entry_dt",
        "entries",
        "first_listed",
        F.coalesce("holders", F.lit(0)).cast("bigint").alias("holders"),
    )


# Reference statement in DuckDB SQL over the raw blacklist files.
LOADED_BLACKLIST_SQL = r"""
SELECT passport_num, entry_dt,
       min(CAST(try_strptime(regexp_extract(source_file, '_([0-9]{8})\.[A-Za-z]+$', 1), '%d%m%Y') AS DATE)) AS first_listed
FROM passport_blacklist WHERE passport_num IS NOT NULL AND entry_dt IS NOT NULL GROUP BY 1, 2
"""
