"""Enrichment and rules equal a literal transaction-by-transaction evaluation."""

import os
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import brute
from ledgerhawk.operators import rules
from ledgerhawk.plans.warehouse import Warehouse
from ledgerhawk.sources.tables import read_sources


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    w = Warehouse(read_sources(spark, d))
    hist = {n: [tuple(r) for r in getattr(w, n).collect()]
            for n in ["card_history", "account_history", "client_history", "terminal_history"]}
    bl = pd.read_parquet(f"{d}/passport_blacklist.parquet")
    facts = brute.facts(pd.read_parquet(f"{d}/transaction_feed.parquet"))
    rows = brute.enrich(facts, hist["card_history"], hist["account_history"], hist["client_history"],
                        hist["terminal_history"], list(zip(bl.passport_num, bl.entry_dt)))
    return w, rows


COLS = ["trans_date", "amt", "card_num", "terminal", "account_num", "valid_to", "client_id", "passport_num",
        "passport_valid_to", "phone", "terminal_city", "terminal_type", "blacklist_entry_dt", "last_name"]


def test_enrichment(case):
    w, rows = case
    found = w.enriched.collect()
    assert len(found) == len(rows)
    got = {r.trans_id: r.asDict() for r in found}
    for r in rows:
        assert {c: got[r["trans_id"]][c] for c in COLS} == {c: r[c] for c in COLS}


@pytest.mark.parametrize("spec", [False, True])
def test_labels(case, spec):
    w, rows = case
    expected = brute.label(rows, datetime(2025, 3, 20), spec)
    cut = rules.cutoff_literal()
    lab = rules.label_spec(w.enriched, cut, 4) if spec else rules.label(w.enriched, cut)
    got = {r.trans_id: r.rule for r in lab.where("rule is not null").select("trans_id", "rule").collect()}
    assert got == expected


def test_labels_at_own_time(case):
    w, rows = case
    expected = brute.label(rows, "own")
    lab = rules.label(w.enriched, F.col("trans_date"))
    got = {r.trans_id: r.rule for r in lab.where("rule is not null").select("trans_id", "rule").collect()}
    assert got == expected


def test_neighbours_across_time_buckets(case):
    w, _ = case
    order = Window.partitionBy("client_id").orderBy("trans_date", "trans_id")
    known = w.enriched.where("client_id is not null")
    plain = known.select("trans_id", F.lead("terminal_city").over(order), F.lag("amt", 1).over(order), F.lag("amt", 2).over(order))
    split = rules.transaction_neighbours(w.enriched).select("trans_id", "next_city", "prev_amt", "prev2_amt")
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_report_keeps_blanks_in_names(case):
    w, _ = case
    rep = rules.fraud_report(w.enriched, rules.cutoff_literal())
    unknown = rep.where(F.col("passport").isNull()).select("fio").distinct().collect()
    assert all(r.fio == "  " for r in unknown)
