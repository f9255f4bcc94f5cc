"""Type-2 histories of clients, accounts, cards and terminals, with hard deletes.

Two ways to reach the same history are offered:

* :func:`dump_run_step` / :func:`snapshot_run_step` apply one business day to
  the stored versions, as the daily load does: incremental extract above the
  watermark, new versions, tombstones for keys gone from the source.
* :func:`replay_dump_history` / :func:`replay_snapshot_history` compute the
  history that running every business day in order would leave, in one pass of
  window functions over all daily source reads (gaps-and-islands per key).
  This is how a history is rebuilt or backfilled at scale: the work is a
  shuffle by key, never a loop over days.

Versions are stored without an end; :func:`with_validity` derives
``effective_to_dt`` as the next version's start minus one day (open versions
end 5999-12-31).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerhawk.functions import blank_to_null, change_time, file_day, open_end, shift_days, trim_key, watermark_seed
from ledgerhawk.operators.membership import possible_members


class EmptySnapshotError(ValueError):
    """Raised when a source read is empty: applying it would delete every key."""


@dataclass(frozen=True)
class DumpSpec:
    """How a daily read of a bank table maps to a history."""

    source: str
    key: str
    key_column: str
    trim: bool = False
    attrs: Sequence[tuple[str, str]] = field(default_factory=tuple)  # (history name, dump column)

    @property
    def attr_names(self) -> list[str]:
        return [a for a, _ in self.attrs]

    def key_expr(self) -> Column:
        return trim_key(self.key_column) if self.trim else F.col(self.key_column)


CLIENTS = DumpSpec(
    "clients",
    "client_id",
    "client_id",
    attrs=(
        ("last_name", "last_name"),
        ("first_name", "first_name"),
        ("patronymic", "patronymic"),
        ("date_of_birth", "date_of_birth"),
        ("passport_num", "passport_num"),
        ("passport_valid_to", "passport_valid_to"),
        ("phone", "phone"),
    ),
)
ACCOUNTS = DumpSpec("accounts", "account_num", "account", attrs=(("valid_to", "valid_to"), ("client", "client")))
CARDS = DumpSpec("cards", "card_num", "card_num", trim=True, attrs=(("account_num", "account"),))

TERMINAL_KEY = "terminal_id"
TERMINAL_ATTRS = ["terminal_type", "terminal_city", "terminal_address"]


# ---------------------------------------------------------------------------
# Shared pieces
# ---------------------------------------------------------------------------


def _read_rows(dump: DataFrame, spec: DumpSpec) -> DataFrame:
    """Key, attributes, change time ``c`` and ``dump_date`` of each read row."""
    return dump.select(
        spec.key_expr().alias(spec.key),
        *[F.col(src).alias(name) for name, src in spec.attrs],
        change_time().alias("c"),
        "dump_date",
    ).where(F.col(spec.key).isNotNull())


def _one_per_day(read_rows: DataFrame, spec: DumpSpec) -> DataFrame:
    """The read rows, one per key and day.

    They are dealt by key, which also serves every later step per key.
    """
    return read_rows.repartition(spec.key).dropDuplicates([spec.key, "dump_date"])


def prepare_dump(dump: DataFrame, spec: DumpSpec) -> DataFrame:
    return _one_per_day(_read_rows(dump, spec), spec)


def with_validity(versions: DataFrame, key: str) -> DataFrame:
    """Add ``effective_to_dt``: the next version's start minus one day, or the open end."""
    nxt = F.lead("effective_from_dt").over(Window.partitionBy(key).orderBy("effective_from_dt"))
    return versions.withColumn(
        "effective_to_dt", F.coalesce(shift_days(nxt, -1), open_end())
    )


def _runs_with_index(days: DataFrame) -> DataFrame:
    """Number runs 1..n by business day. The input is one row per business day."""
    return days.withColumn("run_idx", F.row_number().over(Window.orderBy("business_day")))


def dump_runs(calendar: DataFrame, prepared: DataFrame) -> DataFrame:
    """Runs of a dump source: days with a read and a run clock, numbered, with the watermark before each.

    The watermark before run k is the greatest change time read by runs before k
    (or the seed): each run takes the rows above it and raises it to the
    greatest change time taken, which is the greatest change time of its read.
    """
    per_day = prepared.groupBy("dump_date").agg(F.max("c").alias("max_c"))
    days = calendar.where(F.col("run_clock").isNotNull()).select("business_day", "run_clock").join(
        per_day.withColumnRenamed("dump_date", "business_day"), "business_day"
    )
    runs = _runs_with_index(days)
    before = Window.orderBy("run_idx").rowsBetween(Window.unboundedPreceding, -1)
    return runs.withColumn(
        "w_before", F.greatest(watermark_seed(), F.coalesce(F.max("max_c").over(before), watermark_seed()))
    )


def snapshot_runs(calendar: DataFrame) -> DataFrame:
    """Runs of the terminal snapshots: days with a snapshot file and a run clock, numbered."""
    days = calendar.where(F.col("run_clock").isNotNull() & F.col("terminals_file").isNotNull()).select(
        "business_day", "run_clock"
    )
    return _runs_with_index(days)


def _small(df: DataFrame) -> DataFrame:
    """Broadcast a per-day run table; its size is checked by :func:`_collect_runs` before use."""
    return F.broadcast(df)


# ---------------------------------------------------------------------------
# Dump sources (clients, accounts, cards): replay of all runs
# ---------------------------------------------------------------------------


def _exact_dump_replay(rows: DataFrame, runs_local: list[tuple], spec: DumpSpec) -> DataFrame:
    """Replay the runs one by one for each key, exactly as the daily load would.

    Used only for the rare keys whose closed-form versions come out of order
    (a change time behind an earlier tombstone, or a tombstone behind an
    earlier change).  A key has at most one row per run, so each group is
    bounded by the number of runs.
    """
    names = spec.attr_names
    key = spec.key
    run_list = [(int(i), pd.Timestamp(clock), pd.Timestamp(w)) for i, clock, w in runs_local]
    schema = rows.select(key, *names).schema
    schema = schema.add("effective_from_dt", T.TimestampNTZType()).add("deleted_flg", T.IntegerType())

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        by_run = {int(r["run_idx"]): r for r in pdf.to_dict("records")}
        versions: dict[pd.Timestamp, tuple[tuple, int]] = {}
        for run_idx, run_clock, w_before in run_list:
            row = by_run.get(run_idx)
            if row is not None:
                c = row["c"]
                if c is not None and not pd.isna(c):
                    c = pd.Timestamp(c)
                    if c > w_before and c not in versions:
                        versions[c] = (tuple(row[n] for n in names), 0)
            elif versions:
                attrs, deleted = versions[max(versions)]
                if deleted == 0 and run_clock not in versions:
                    versions[run_clock] = (attrs, 1)
        k = pdf[key].iloc[0]
        out = [(k, *attrs, start, deleted) for start, (attrs, deleted) in sorted(versions.items())]
        return pd.DataFrame(out, columns=[key, *names, "effective_from_dt", "deleted_flg"])

    return rows.select(key, *names, "c", "run_idx").groupBy(key).applyInPandas(replay, schema)


def replay_dump_history(dump: DataFrame, calendar: DataFrame, spec: DumpSpec) -> DataFrame:
    """History left by running every business day in order over a bank-table source.

    Per key, consecutive runs in which the key is present form a streak.  Every
    row read above the watermark adds a version at its change time; a streak
    that added a version ends, at the first run without the key, in a tombstone
    copying the streak's last version.  Change times only grow from run to run
    (each run takes rows above the greatest time taken before), so the closed
    form is exact whenever tombstones and changes of a key alternate in time;
    keys where they do not are replayed run by run.
    """
    key = spec.key
    names = spec.attr_names
    read_rows = _read_rows(dump, spec)
    runs = _materialize(dump_runs(calendar, read_rows))  # a row's copies don't change the day's greatest time
    runs_local = _collect_runs(runs)
    run_of_day = _small(runs.select(F.col("business_day").alias("dump_date"), "run_idx", "w_before"))
    rows = _one_per_day(read_rows, spec).join(run_of_day, "dump_date").withColumn(
        "taken", F.col("c").isNotNull() & (F.col("c") > F.col("w_before"))
    )

    by_run = Window.partitionBy(key).orderBy("run_idx")
    rows = rows.withColumn("streak", F.col("run_idx") - F.row_number().over(by_run))
    attrs = F.struct(*names)
    streaks = rows.groupBy(key, "streak").agg(
        F.max("run_idx").alias("last_run"),
        F.max(F.col("taken").cast("int")).alias("has_add"),
        F.max_by(attrs, F.when(F.col("taken"), F.col("run_idx"))).alias("last_attrs"),
    )
    next_run = _small(runs.select(F.col("run_idx").alias("tomb_run"), F.col("run_clock").alias("tomb_start")))
    tombstones = (
        streaks.where(F.col("has_add") == 1)
        .join(next_run, F.col("last_run") + 1 == F.col("tomb_run"))
        .select(
            key,
            *[F.col("last_attrs")[n].alias(n) for n in names],
            F.col("tomb_start").alias("effective_from_dt"),
            F.lit(1).alias("deleted_flg"),
            F.col("tomb_run").alias("created_run"),
        )
    )
    adds = rows.where("taken").select(
        key, *names, F.col("c").alias("effective_from_dt"), F.lit(0).alias("deleted_flg"),
        F.col("run_idx").alias("created_run"),
    )
    versions = adds.unionByName(tombstones)
    in_creation_order = Window.partitionBy(key).orderBy("created_run", "deleted_flg")
    prev_start = F.lag("effective_from_dt").over(in_creation_order)
    versions = _materialize(
        versions.withColumn("out_of_order", F.coalesce(prev_start >= F.col("effective_from_dt"), F.lit(False)))
    )
    bad_keys = versions.where("out_of_order").select(key).distinct()

    good = versions.join(bad_keys, key, "left_anti").select(key, *names, "effective_from_dt", "deleted_flg")
    if versions.where("out_of_order").limit(1).count() == 0:
        return with_validity(good, key)
    few = _one_per_day(possible_members(read_rows, key, bad_keys), spec).join(run_of_day, "dump_date")
    exact = _exact_dump_replay(few.join(bad_keys, key, "left_semi"), runs_local, spec)
    return with_validity(good.unionByName(exact), key)


def _materialize(df: DataFrame) -> DataFrame:
    """Checkpoint into the session's checkpoint folder, so the check and the result share one computation."""
    from ledgerhawk.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _collect_runs(runs: DataFrame) -> list[tuple]:
    """The run table on the driver: one row per business day."""
    return [tuple(r) for r in runs.select("run_idx", "run_clock", "w_before").orderBy("run_idx").collect()]


# ---------------------------------------------------------------------------
# Terminal snapshots: replay of all runs
# ---------------------------------------------------------------------------


def prepare_snapshots(terminal_snapshots: DataFrame) -> DataFrame:
    """Distinct snapshot rows with empty text as NULL, tagged with the file day."""
    return terminal_snapshots.select(
        F.col(TERMINAL_KEY),
        *[blank_to_null(a).alias(a) for a in TERMINAL_ATTRS],
        file_day("source_file").alias("business_day"),
    ).where(F.col(TERMINAL_KEY).isNotNull()).distinct()


def _same_attrs(prefix_a: str, prefix_b: str) -> Column:
    cond = F.lit(True)
    for a in TERMINAL_ATTRS:
        cond = cond & F.col(prefix_a + a).eqNullSafe(F.col(prefix_b + a))
    return cond


def _exact_snapshot_replay(listing: DataFrame, clocks: list[tuple]) -> DataFrame:
    """Apply the snapshots one by one for each terminal of ``listing``, exactly as the daily load would.

    Used only for terminals whose versions come out of order because a later
    day has an earlier or equal run clock.  A terminal has one row per run.
    """
    key = TERMINAL_KEY
    schema = listing.select(key, *TERMINAL_ATTRS).schema
    schema = schema.add("effective_from_dt", T.TimestampNTZType()).add("deleted_flg", T.IntegerType())

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        by_run = {int(r["run_idx"]): r for r in pdf.to_dict("records")}
        versions: dict[pd.Timestamp, tuple[tuple, int]] = {}
        for run_idx, clock in clocks:
            row = by_run.get(run_idx)
            attrs, deleted = versions[max(versions)] if versions else (None, 1)
            if row is None:
                new = None if deleted else (attrs, 1)
            else:
                listed = tuple(row[a] for a in TERMINAL_ATTRS)
                new = (listed, 0) if row["n_rows"] == 1 and (deleted or listed != attrs) else None
            if new is not None:
                versions.setdefault(pd.Timestamp(clock), new)
        out = [(pdf[key].iloc[0], *attrs, start, deleted) for start, (attrs, deleted) in versions.items()]
        return pd.DataFrame(out, columns=schema.names)

    return listing.select(key, *TERMINAL_ATTRS, "n_rows", "run_idx").groupBy(key).applyInPandas(replay, schema)


def replay_snapshot_history(terminal_snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Terminal history left by applying every snapshot file in day order.

    Per terminal and run the observation is its listing, an ambiguous listing
    (two different rows in one file: left as it is) or absence.  After dropping
    ambiguous runs, a version starts wherever the observation differs from the
    previous one: a new or changed listing, a return after absence (new
    version), or a first absence after a listing (tombstone).  Only the first
    run of each absence gap matters, so absences are materialised one per gap.
    This holds while run clocks grow from day to day; terminals with versions
    out of order are replayed run by run.
    """
    key = TERMINAL_KEY
    runs = snapshot_runs(calendar)
    listed = prepare_snapshots(terminal_snapshots).join(_small(runs.select("business_day", "run_idx")), "business_day")
    listing = listed.groupBy(key, "run_idx").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.first(a).alias(a) for a in TERMINAL_ATTRS],
    )
    by_run = Window.partitionBy(key).orderBy("run_idx")
    present = listing.withColumn("next_run", F.lead("run_idx").over(by_run))
    gaps = present.where(F.col("next_run").isNull() | (F.col("next_run") > F.col("run_idx") + 1)).select(
        key, (F.col("run_idx") + 1).alias("run_idx")
    ).join(_small(runs.select("run_idx")), "run_idx")
    obs = present.where(F.col("n_rows") == 1).select(
        key, "run_idx", F.lit("listed").alias("kind"), *TERMINAL_ATTRS
    ).unionByName(
        gaps.select(key, "run_idx", F.lit("absent").alias("kind"), *[F.lit(None).cast("string").alias(a) for a in TERMINAL_ATTRS])
    )
    obs = obs.select(
        "*",
        F.lag("kind").over(by_run).alias("p_kind"),
        *[F.lag(a).over(by_run).alias("p_" + a) for a in TERMINAL_ATTRS],
    )
    new_listing = (F.col("kind") == "listed") & (
        F.col("p_kind").isNull() | (F.col("p_kind") == "absent") | ~_same_attrs("", "p_")
    )
    tombstone = (F.col("kind") == "absent") & (F.col("p_kind") == "listed")
    versions = obs.where(new_listing | tombstone).join(
        _small(runs.select("run_idx", F.col("run_clock").alias("effective_from_dt"))), "run_idx"
    ).select(
        key,
        *[F.when(tombstone, F.col("p_" + a)).otherwise(F.col(a)).alias(a) for a in TERMINAL_ATTRS],
        "effective_from_dt",
        F.when(tombstone, 1).otherwise(0).alias("deleted_flg"),
        "run_idx",
    )
    clocks = [tuple(r) for r in runs.select("run_idx", "run_clock").orderBy("run_idx").collect()]
    if all(earlier < later for (_, earlier), (_, later) in zip(clocks, clocks[1:])):
        return with_validity(versions.drop("run_idx"), key)
    versions = _materialize(versions.withColumn("late", F.lag("effective_from_dt").over(by_run) >= F.col("effective_from_dt")))
    disordered = versions.where("late").select(key).distinct()
    exact = _exact_snapshot_replay(listing.join(disordered, key, "left_semi"), clocks)
    return with_validity(versions.drop("run_idx", "late").join(disordered, key, "left_anti").unionByName(exact), key)


# ---------------------------------------------------------------------------
# One business day, as the daily load applies it
# ---------------------------------------------------------------------------


def latest_versions(versions: DataFrame, key: str) -> DataFrame:
    """The version with the greatest start per key."""
    cols = [c for c in versions.columns if c != key]
    latest = versions.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("effective_from_dt")).alias("v"))
    return latest.select(key, *[F.col("v")[c].alias(c) for c in cols])


def extract_changed(dump_day: DataFrame, watermark: Column) -> DataFrame:
    """Rows of one source read changed strictly after the watermark.

    Written as ``update_dt > w OR (update_dt IS NULL AND create_dt > w)``, the
    form a JDBC or Parquet source can push down, rather than a COALESCE that
    no source can evaluate.
    """
    return dump_day.where(
        (F.col("update_dt") > watermark) | (F.col("update_dt").isNull() & (F.col("create_dt") > watermark))
    ).withColumn("change_dt", change_time())


def dump_run_step(
    versions: DataFrame,
    dump_day: DataFrame,
    watermark: Column,
    run_clock: Column,
    spec: DumpSpec,
    allow_empty: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Apply one day's read of a bank table to the stored versions.

    Returns the new version rows (to append) and a one-row DataFrame with the
    new watermark.  ``versions`` holds key, attributes, effective_from_dt and
    deleted_flg.  An empty read is refused unless ``allow_empty``: it would
    tombstone every live key.
    """
    key = spec.key
    names = spec.attr_names
    if not allow_empty and dump_day.isEmpty():
        raise EmptySnapshotError(f"the {spec.source} read is empty; refusing to delete every key")
    taken = extract_changed(dump_day, watermark)
    changed = prepare_dump(taken, spec).select(key, *names, F.col("c").alias("effective_from_dt"))
    adds = changed.join(versions.select(key, "effective_from_dt"), [key, "effective_from_dt"], "left_anti").withColumn(
        "deleted_flg", F.lit(0)
    )
    current = latest_versions(versions.select(key, *names, "effective_from_dt", "deleted_flg").unionByName(adds), key)
    present = prepare_dump(dump_day, spec).select(key)
    tombstones = (
        current.where(F.col("deleted_flg") == 0)
        .join(present, key, "left_anti")
        .select(key, *names, run_clock.alias("effective_from_dt"), F.lit(1).alias("deleted_flg"))
        .join(versions.select(key, "effective_from_dt"), [key, "effective_from_dt"], "left_anti")
    )
    new_watermark = taken.agg(F.max("change_dt").alias("c")).select(
        F.greatest(watermark, F.col("c")).alias("last_update")
    )
    return adds.unionByName(tombstones), new_watermark


def snapshot_run_step(
    versions: DataFrame, snapshot_day: DataFrame, run_clock: Column, allow_empty: bool = False
) -> DataFrame:
    """Apply one terminal snapshot file to the stored versions; returns the rows to append."""
    key = TERMINAL_KEY
    if not allow_empty and snapshot_day.isEmpty():
        raise EmptySnapshotError("the terminal snapshot is empty; refusing to delete every terminal")
    rows = prepare_snapshots(snapshot_day).drop("business_day").distinct()
    listing = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"), *[F.first(a).alias(a) for a in TERMINAL_ATTRS])
    current = latest_versions(versions.select(key, *TERMINAL_ATTRS, "effective_from_dt", "deleted_flg"), key)
    cur = current.select(key, *[F.col(a).alias("p_" + a) for a in TERMINAL_ATTRS], F.col("deleted_flg").alias("p_del"))
    joined = listing.where(F.col("n_rows") == 1).join(cur, key, "left")
    adds = joined.where(F.col("p_del").isNull() | (F.col("p_del") == 1) | ~_same_attrs("", "p_")).select(
        key, *TERMINAL_ATTRS, run_clock.alias("effective_from_dt"), F.lit(0).alias("deleted_flg")
    )
    gone = current.where(F.col("deleted_flg") == 0).join(listing.select(key), key, "left_anti").select(
        key, *TERMINAL_ATTRS, run_clock.alias("effective_from_dt"), F.lit(1).alias("deleted_flg")
    )
    return adds.unionByName(gone).join(versions.select(key, "effective_from_dt"), [key, "effective_from_dt"], "left_anti")


def dump_watermark(dump: DataFrame, calendar: DataFrame, spec: DumpSpec) -> DataFrame:
    """One row: the greatest change time any run of the source took (NULL if none)."""
    prepared = prepare_dump(dump, spec)
    runs = dump_runs(calendar, prepared)
    return runs.agg(F.max("max_c").alias("c"))
