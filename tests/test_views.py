"""Views over the histories and the source reads, on small rows made up for the tests."""

from datetime import date, datetime

import pytest

from ledgerhawk.operators import activity, history_views, sources_check

JAN, FEB, MAR = datetime(2025, 1, 1), datetime(2025, 2, 1), datetime(2025, 3, 1)
FACTS = "trans_id string, trans_date timestamp_ntz, card_num string, terminal string, amt int"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_transactions_of_unknown_cards(spark):
    facts = spark.createDataFrame([("before", JAN, "k1", None, 1), ("after", MAR, "k1", None, 1), ("never", MAR, "k9", None, 1),
                                   ("unread", MAR, "k2", None, 1), ("none", MAR, None, None, 1)], FACTS)
    versions = spark.createDataFrame([("k1 ", FEB), ("k1 ", MAR)], "card_num string, effective_from_dt timestamp_ntz")
    dumps = spark.createDataFrame([("k1 ",), ("k2",), ("k2 ",)], "card_num string")
    found = history_views.unknown_card_transactions(facts, versions, dumps).select("trans_id", "ever_known")
    assert rows(found) == [("before", True), ("never", False), ("none", False), ("unread", True)]


def test_transactions_at_unknown_terminals(spark):
    facts = spark.createDataFrame([("before", JAN, None, "t1", 1), ("after", FEB, None, "t1", 1), ("none", FEB, None, None, 1)], FACTS)
    versions = spark.createDataFrame([("t1", FEB)], "terminal_id string, effective_from_dt timestamp_ntz")
    found = history_views.unknown_terminal_transactions(facts, versions, spark.createDataFrame([("t1",), ("t1",)], "terminal_id string"))
    assert rows(found.select("trans_id", "ever_listed")) == [("before", True), ("none", False)]


def test_terminal_moves_skip_deleted_versions(spark):
    versions = [("t1", "A", JAN, 0), ("t1", "B", FEB, 0), ("t1", "B", MAR, 1), ("t2", "A", JAN, 0), ("t2", "A", FEB, 1), ("t2", "B", MAR, 0), ("t3", None, JAN, 0), ("t3", "A", FEB, 0)]
    found = history_views.terminal_moves(spark.createDataFrame(versions, "terminal_id string, terminal_city string, effective_from_dt timestamp_ntz, deleted_flg int"))
    assert rows(found) == [("t1", FEB, "A", "B"), ("t3", FEB, None, "A")]


def test_changes_name_each_attribute(spark):
    names = "last_name string, first_name string, patronymic string, date_of_birth date, passport_num string, passport_valid_to date, phone string"
    versions = [("c1", "L", "F", None, date(1990, 1, 2), "p", date(2030, 1, 1), "1", JAN, 0), ("c1", "M", "F", None, date(1990, 1, 2), "p", None, "1", FEB, 0)]
    found = history_views.client_attribute_changes(spark.createDataFrame(versions, f"client_id string, {names}, effective_from_dt timestamp_ntz, deleted_flg int"))
    assert rows(found) == [("c1", FEB, "last_name", "L", "M"), ("c1", FEB, "passport_valid_to", "2030-01-01", None)]


def test_deleted_keys_are_those_missing_on_the_next_read(spark):
    first, third, fourth = date(2025, 3, 1), date(2025, 3, 3), date(2025, 3, 4)
    clients = spark.createDataFrame([("c1", first), ("c2", first), ("c2", third), ("c1", fourth)], "client_id string, dump_date date")
    accounts = spark.createDataFrame([("a1", first)], "account string, dump_date date")
    cards = spark.createDataFrame([("k1 ", first), ("k1", third)], "card_num string, dump_date date")
    terminals = spark.createDataFrame([("t1", "terminals_01032025.xlsx"), ("t2", "terminals_03032025.xlsx")], "terminal_id string, source_file string")
    assert rows(sources_check.deleted_keys(clients, accounts, cards, terminals)) == [
        ("clients", "c1", third, first), ("clients", "c2", fourth, third), ("terminals", "t1", third, first),
    ]


def test_heavy_terminals_count_rows_without_a_terminal(spark):
    facts = spark.range(100).selectExpr("CASE WHEN id < 50 THEN 'big' WHEN id < 60 THEN NULL ELSE concat('t', id) END AS terminal")
    assert rows(activity.heavy_terminals(facts, 0.05)) == [("big", 0.5)]


def test_estimates_of_distinct_cards_are_close(spark):
    facts = spark.range(20_000).selectExpr("'t' AS terminal", "TIMESTAMP_NTZ'2025-03-01 10:00:00' AS trans_date", "string(id % 5000) AS card_num")
    assert activity.approx_distinct_cards_per_terminal_day(facts).first().est_cards == pytest.approx(5000, rel=0.05)


def test_monthly_summary_and_reject_rate(spark):
    given = [("c1", MAR, "SUCCESS", 5, "A", "k1", "ATM"), ("c1", MAR, "REJECT", 7, "B", "k1", "ATM"), ("c1", FEB, "SUCCESS", 1, None, "k2", None), (None, FEB, "REJECT", 1, "A", None, None)]
    enriched = spark.createDataFrame(given, "client_id string, trans_date timestamp_ntz, oper_result string, amt int, terminal_city string, card_num string, terminal_type string")
    assert rows(activity.client_monthly_summary(enriched)) == [("c1", FEB.date(), 1, 1, 1, 0, 1), ("c1", MAR.date(), 2, 1, 5, 2, 1)]
    assert rows(activity.reject_rate_by_terminal_type(enriched)) == [(FEB.date(), None, 2, 1, 0.5), (MAR.date(), "ATM", 2, 1, 0.5)]


def test_amount_percentiles_within_and_across_ranges(spark):
    # Made-up amounts: one type's lie in three ranges, the other's in one; rejected operations don't count.
    amounts = [5] * 5 + [1500] * 3 + [1700] + [9000]
    facts = spark.createDataFrame([("A", "SUCCESS", x) for x in amounts] + [("B", "SUCCESS", 7), ("B", "REJECT", 1), (None, "SUCCESS", 3)],
                                  "oper_type string, oper_result string, amt int")
    assert rows(activity.amount_percentiles(facts)) == [("A", 10, 5, 5, 1700, 9000, 9000), ("B", 1, 7, 7, 7, 7, 7), (None, 1, 3, 3, 3, 3, 3)]
