"""Checks for auditors: histories against the last read of their sources, and reports as they were known on a past day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.functions import blank_to_null, file_day
from ledgerhawk.operators.history import DumpSpec, TERMINAL_ATTRS, TERMINAL_KEY


def _attributes(names: Sequence[str]) -> Column:
    return F.struct(*names).alias("attributes")


def last_dump(dump: DataFrame, spec: DumpSpec) -> DataFrame:
    """Keys (key_value) and attributes of a source's latest read."""
    latest = dump.agg(F.max("dump_date").alias("dump_date"))  # one row
    rows = dump.join(F.broadcast(latest), "dump_date")
    return rows.select(spec.key_expr().alias("key_value"), F.struct(*[F.col(column).alias(name) for name, column in spec.attrs]).alias("attributes"))


def last_snapshot(terminal_snapshots: DataFrame) -> DataFrame:
    """Keys (key_value) and attributes of the latest terminal snapshot; empty text is null."""
    days = terminal_snapshots.withColumn("_day", file_day("source_file"))
    latest = days.agg(F.max("_day").alias("_day"))  # one row
    text = [blank_to_null(c).alias(c) for c in (TERMINAL_KEY, *TERMINAL_ATTRS)]
    return days.join(F.broadcast(latest), "_day").select(*text).select(F.col(TERMINAL_KEY).alias("key_value"), _attributes(TERMINAL_ATTRS))


def history_drift(source: str, history: DataFrame, key: str, attributes: Sequence[str], last_read: DataFrame) -> DataFrame:
    """Keys whose newest version disagrees with the last read of their source.

    ``last_read`` has key_value and attributes.  Both sides are reduced to one
    row for each key before they meet.  Returns source, key_value, kind
    (missing: read but not live; extra: live but not read; stale: an attribute
    differs) and the differing attributes.  A key that the last read gives with
    different attributes can't be judged and is left out.
    """
    newest = history.groupBy(F.col(key).alias("key_value")).agg(F.max_by(F.struct("deleted_flg", _attributes(attributes)), "effective_from_dt").alias("v"))
    live = newest.where("v.deleted_flg = 0").select("key_value", F.col("v.attributes").alias("kept"))
    # Nulls inside a struct count as values here, so that two rows with the same nulls are one.
    read = last_read.where("key_value is not null").groupBy("key_value").agg(F.min("attributes").alias("read"), F.max("attributes").alias("other"))
    both = live.join(read, "key_value", "full").where(F.col("read").eqNullSafe(F.col("other")))
    differs = F.array_compact(F.array(*[F.when(~F.col(f"kept.{a}").eqNullSafe(F.col(f"read.{a}")), F.lit(a)) for a in sorted(attributes)]))
    kind = F.when(F.col("kept").isNull(), "missing").when(F.col("read").isNull(), "extra").when(F.size(differs) > 0, "stale")
    judged = both.select("key_value", kind.alias("kind"), differs.alias("differs")).where("kind is not null")
    return judged.select(F.lit(source).alias("source"), "key_value", "kind", F.when(F.col("kind") == "stale", F.array_join("differs", ",")).alias("differing"))


def changed_findings(before: DataFrame, after: DataFrame, loaded: DataFrame) -> DataFrame:
    """Transactions whose rule differs between two views of the same report.

    ``before`` and ``after`` hold the labelled transactions (trans_id,
    trans_date, rule) as known then and now; ``loaded`` the trans_id of all
    transactions that were loaded then.
    """
    old = before.select("trans_id", F.col("trans_date").alias("old_date"), F.col("rule").alias("old_rule"))
    new = after.select("trans_id", F.col("trans_date").alias("new_date"), F.col("rule").alias("new_rule"))
    changed = old.join(new, "trans_id", "full").where(~F.col("old_rule").eqNullSafe(F.col("new_rule")))
    change = F.when(F.col("old_rule").isNull(), "added").when(F.col("new_rule").isNull(), "withdrawn").otherwise("relabelled")
    known = loaded.select("trans_id", F.lit(True).alias("was_loaded"))
    return changed.join(known, "trans_id", "left").select(
        "trans_id", F.coalesce("new_date", "old_date").alias("trans_date"), change.alias("change"), "old_rule", "new_rule",
        F.coalesce("was_loaded", F.lit(False)).alias("was_loaded"),
    )
