"""Tables from the workbooks that the bank's branches send: what each branch listed, and when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.functions import blank_to_null, file_day
from ledgerhawk.operators.history import TERMINAL_ATTRS, TERMINAL_KEY
from ledgerhawk.sources.workbooks import day_cell


def _branch() -> Column:
    """The folder that a workbook lies in."""
    return F.element_at(F.split("path", "/"), -2)


def _data_rows(sheets: DataFrame) -> DataFrame:
    return sheets.where(F.col("problem").isNull() & (F.col("row_no") > 1))


def branch_terminals(sheets: DataFrame) -> DataFrame:
    """Each distinct terminal row of each branch, with the first and last day and the number of files that list it.

    ``sheets`` are rows of terminal workbooks: id, type, city and address.
    Empty text is null; rows without an id don't count.  A file that was
    delivered twice under one path counts once.
    """
    names = [TERMINAL_KEY, *TERMINAL_ATTRS]
    cells = [blank_to_null(F.get("cells", F.lit(i))).alias(name) for i, name in enumerate(names)]
    listed = _data_rows(sheets).select("path", _branch().alias("branch"), *cells).where(F.col(TERMINAL_KEY).isNotNull()).distinct()
    day = file_day("path")
    return listed.groupBy("branch", *names).agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count(F.lit(1)).alias("files"))


def without_blanks(passport: Column | str) -> Column:
    """A passport number without any white space; null if nothing is left."""
    return blank_to_null(F.regexp_replace(passport, r"(?U)\s+", ""))


def branch_blacklist(sheets: DataFrame) -> DataFrame:
    """Each passport that a branch's workbooks list: its first entry date, and how many branches list it.

    ``sheets`` are rows of blacklist workbooks: entry date and passport.
    """
    entries = _data_rows(sheets).select(
        _branch().alias("branch"), day_cell(F.get("cells", F.lit(0))).alias("entry_dt"), without_blanks(F.get("cells", F.lit(1))).alias("passport_num")
    ).where(F.col("entry_dt").isNotNull() & F.col("passport_num").isNotNull())
    per_branch = entries.groupBy("passport_num", "branch").agg(F.min("entry_dt").alias("entry_dt"))
    return per_branch.groupBy("passport_num").agg(F.min("entry_dt").alias("first_entry_dt"), F.count(F.lit(1)).alias("branches"))


def reconcile_blacklists(register: DataFrame, central: DataFrame, clients: DataFrame, enriched: DataFrame) -> DataFrame:
    """The branches' register against the central blacklist, with each passport's holders and its use since its first entry."""
    passport = without_blanks("passport_num").alias("passport_num")
    listed = central.select(passport).distinct().withColumn("in_central", F.lit(True))
    holders = clients.select(passport, "client_id").groupBy("passport_num").agg(F.count_distinct("client_id").alias("holders"))
    # Counted by day first, so that a passport with very many operations has few rows to join.
    used = enriched.groupBy(passport, F.to_date("trans_date").alias("day")).agg(F.count(F.lit(1)).alias("ops"))
    since = used.join(register, "passport_num").where(F.col("day") >= F.col("first_entry_dt")).groupBy("passport_num").agg(F.sum("ops").alias("ops_since"))
    found = register.join(listed, "passport_num", "left").join(holders, "passport_num", "left").join(since, "passport_num", "left")
    return found.select(
        "passport_num", "first_entry_dt", "branches", F.coalesce("in_central", F.lit(False)).alias("in_central"),
        F.coalesce("holders", F.lit(0)).cast("bigint").alias("holders"), F.coalesce("ops_since", F.lit(0)).cast("bigint").alias("ops_since"),
    )
