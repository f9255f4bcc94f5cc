"""Small hand-made cases with known answers; all rows are made up for the tests."""

from datetime import datetime

from ledgerhawk.operators import asof, history_views, identity, sources_check, transactions
from ledgerhawk.operators.components import connected_components

JAN, FEB = datetime(2025, 1, 1), datetime(2025, 2, 1)


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id as a", "id + 1 as b")
    other = spark.createDataFrame([(1001, 1000), (1000, 1001), (7, 7), (None, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain.unionByName(other)).collect()}
    assert found == {n: 0 for n in range(301)} | {1000: 1000, 1001: 1000}


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_identity_clusters_through_others(spark):
    rows = [("c1", "p1", None), ("c2", "p1", "+7 900 111-22-33"), ("c3", "p2", "89001112233"), ("c4", "p9", None)]
    found = identity.identity_clusters(spark.createDataFrame(rows, "client_id string, passport_num string, phone string"))
    clusters = {r.client_id: (r.cluster_id, r.cluster_size) for r in found.collect()}
    assert clusters["c1"] == clusters["c2"] and "c4" not in clusters


def test_card_of_a_deleted_client_keeps_its_client_id(spark):
    end = "effective_to_dt timestamp_ntz"
    cards = spark.createDataFrame([("card", "acc", JAN, None, 0)], f"card_num string, account_num string, effective_from_dt timestamp_ntz, {end}, deleted_flg int")
    accounts = spark.createDataFrame([("acc", None, "c1", JAN, None, 0)], f"account_num string, valid_to date, client string, effective_from_dt timestamp_ntz, {end}, deleted_flg int")
    clients = spark.createDataFrame(
        [("c1", "L", "F", "P", "pass", "phone", JAN, FEB, 0), ("c1", "L", "F", "P", "pass", "phone", FEB, None, 1)],
        f"client_id string, last_name string, first_name string, patronymic string, passport_num string, phone string, effective_from_dt timestamp_ntz, {end}, deleted_flg int",
    )
    row = history_views.current_card_directory(cards, accounts, clients).first()
    assert (row.client_id, row.fio, row.passport_num, row.phone) == ("c1", None, None, None)


def test_snapshot_diff_tells_empty_from_missing(spark):
    rows = [("t1", "POS", "", "a", "terminals_01032025.xlsx"), ("t1", "POS", None, "a", "terminals_02032025.xlsx")]
    diff = sources_check.snapshot_diff(spark.createDataFrame(rows, "terminal_id string, terminal_type string, terminal_city string, terminal_address string, source_file string"))
    assert [r.change for r in diff.orderBy("business_day").collect()] == ["new", "changed"]


def test_keys_that_differ_in_blanks_have_one_timeline(spark):
    versions = spark.createDataFrame([("t1", JAN), ("t1 ", JAN), ("t1 ", FEB)], "terminal_id string, effective_from_dt timestamp_ntz")
    found = sorted((r.iv_from, r.iv_to) for r in asof.intervals(versions, "terminal_id").collect())
    assert found == [(JAN, FEB), (FEB, None)]


def test_lowest_line_wins_before_the_file_name(spark):
    rows = [("x", "2025-03-01 10:00:00", "1", "c", "PURCHASE", "SUCCESS", "first", "transactions_01032025.txt", 2),
            ("x", "2025-03-01 10:00:00", "1", "c", "PURCHASE", "SUCCESS", "later", "transactions_01032025.csv", 3)]
    feed = spark.createDataFrame(rows, "transaction_id string, transaction_date string, amount string, card_num string, oper_type string, oper_result string, terminal string, source_file string, line_no int")
    assert transactions.load_transactions(feed).first().terminal == "first"
