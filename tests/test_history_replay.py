"""The histories equal a literal day-by-day replay, and the daily step reaches the same state."""

import os
from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from ledgerhawk.operators import history
from ledgerhawk.plans.warehouse import Warehouse
from ledgerhawk.sources.tables import read_sources


def _norm(rows):
    out = set()
    for r in rows:
        out.add(tuple(None if (x is None or (not isinstance(x, str) and pd.isna(x))) else
                      (pd.Timestamp(x).to_pydatetime() if isinstance(x, pd.Timestamp) else x) for x in r))
    return out


SPECS = {
    "client_history": ("client_dumps", "client_id", [(a, a) for a in history.CLIENTS.attr_names], False),
    "account_history": ("account_dumps", "account", [("valid_to", "valid_to"), ("client", "client")], False),
    "card_history": ("card_dumps", "card_num", [("account_num", "account")], True),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SPECS))
def test_dump_history_matches_replay(spark, scale, name):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    table, key, attrs, trim = SPECS[name]
    clocks = brute.run_clocks(pd.read_parquet(f"{d}/transaction_feed.parquet"))
    expected = _norm(brute.dump_history(pd.read_parquet(f"{d}/{table}.parquet"), key, attrs, clocks, trim))
    got = _norm(tuple(r) for r in getattr(Warehouse(read_sources(spark, d)), name).collect())
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_terminal_history_matches_replay(spark, scale):
    d = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    clocks = brute.run_clocks(pd.read_parquet(f"{d}/transaction_feed.parquet"))
    expected = _norm(brute.terminal_history(pd.read_parquet(f"{d}/terminal_snapshots.parquet"), clocks))
    got = _norm(tuple(r) for r in Warehouse(read_sources(spark, d)).terminal_history.collect())
    assert got == expected


def test_daily_steps_equal_replay(spark, sf0001):
    """Applying each day's read with the incremental step gives the replayed history."""
    w = Warehouse(read_sources(spark, sf0001))
    spec = history.ACCOUNTS
    prepared = history.prepare_dump(w.src.account_dumps, spec)
    runs = history.dump_runs(w.calendar, prepared).orderBy("run_idx").collect()
    versions = spark.createDataFrame([], "account_num string, valid_to date, client string, "
                                         "effective_from_dt timestamp_ntz, deleted_flg int")
    mark = F.lit(brute.SEED.to_pydatetime()).cast("timestamp_ntz")
    for run in runs:
        day = w.src.account_dumps.where(F.col("dump_date") == F.lit(run.business_day))
        new, wm = history.dump_run_step(versions, day, mark, F.lit(run.run_clock).cast("timestamp_ntz"), spec)
        versions = versions.unionByName(new).checkpoint()
        mark = F.lit(wm.first().last_update).cast("timestamp_ntz")
    got = _norm(tuple(r) for r in history.with_validity(versions, spec.key).collect())
    assert got == _norm(tuple(r) for r in w.account_history.collect())


@pytest.mark.parametrize("clocks", [(10, 10, 12, 13), (10, 14, 12, 13), (10, 11, 12, 13)])
def test_terminal_history_with_run_clocks_out_of_order(spark, clocks):
    """Later days may have an equal or an earlier run clock; the rows are made up for the test."""
    listings = [[("t1", "a"), ("t2", "a")], [("t1", "b"), ("t2", "a")], [("t2", "a")], [("t1", "b"), ("t2", None)]]
    rows = [(k, "POS", "city", address, f"terminals_0{day}032025.xlsx") for day, listed in enumerate(listings, 1) for k, address in listed]
    names = ["terminal_id", "terminal_type", "terminal_city", "terminal_address", "source_file"]
    days = {date(2025, 3, day): datetime(2025, 3, clock) for day, clock in enumerate(clocks, 1)}
    calendar = spark.createDataFrame([(d, c, "file") for d, c in days.items()], "business_day date, run_clock timestamp_ntz, terminals_file string")
    snapshots = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    got = [tuple(r) for r in history.replay_snapshot_history(snapshots, calendar).collect()]
    assert len(got) == len({(r[0], r[4]) for r in got})
    assert _norm(got) == _norm(brute.terminal_history(pd.DataFrame(rows, columns=names), days))
