"""Card velocity and audits, on small rows made up for the tests."""

from datetime import date, datetime, timedelta

from ledgerhawk.operators import audit, history
from ledgerhawk.sources.tables import Sources, known_by

NOON = datetime(2025, 3, 1, 12)
JAN, FEB = datetime(2025, 1, 1), datetime(2025, 2, 1)
FACTS = "trans_id string, trans_date timestamp_ntz, amt decimal(9,2), card_num string, oper_result string, terminal string"
VERDICTS = "transaction_id string, verdict string, decided_at timestamp_ntz"


def after(**span):
    return NOON + timedelta(**span)


def by_id(frame):
    return {r[0]: tuple(r)[1:] for r in frame.collect()}


def test_each_kind_of_drift(spark):
    versions = [("same", "a", None, JAN, 0), ("stale", "a", None, JAN, 0), ("stale", "b", date(2025, 1, 1), FEB, 0), ("extra", "a", None, JAN, 0),
                ("back", "a", None, JAN, 0), ("back", "a", None, FEB, 1), ("gone", "a", None, JAN, 1), ("unclear", "x", None, JAN, 0), ("twice", "a", None, JAN, 0)]
    kept = spark.createDataFrame([(k, v, c, d, f) for k, c, v, d, f in versions], "account_num string, valid_to date, client string, effective_from_dt timestamp_ntz, deleted_flg int")
    last, before = date(2025, 3, 2), date(2025, 3, 1)
    read = [("same", "a", None, last), ("stale", None, None, last), ("extra", "a", None, before), ("back", "a", None, last), ("new", None, None, last),
            ("unclear", "y", None, last), ("unclear", "z", None, last), ("twice", "a", None, last), ("twice", "a", None, last)]
    dump = spark.createDataFrame([(k, v, c, d) for k, c, v, d in read], "account string, valid_to date, client string, dump_date date")
    found = audit.history_drift("accounts", kept, "account_num", history.ACCOUNTS.attr_names, audit.last_dump(dump, history.ACCOUNTS))
    assert {tuple(r) for r in found.collect()} == {
        ("accounts", "stale", "stale", "client,valid_to"), ("accounts", "extra", "extra", None), ("accounts", "back", "missing", None), ("accounts", "new", "missing", None),
    }


def test_last_snapshot_reads_empty_text_as_null(spark):
    rows = [("t1", "POS", "", "a", "terminals_02032025.xlsx"), ("t2", "POS", "x", "a", "terminals_01032025.xlsx"), ("", "POS", "x", "a", "terminals_02032025.xlsx")]
    found = audit.last_snapshot(spark.createDataFrame(rows, "terminal_id string, terminal_type string, terminal_city string, terminal_address string, source_file string"))
    assert sorted((r.key_value or "", r.attributes.terminal_city) for r in found.collect()) == [("", "x"), ("t1", None)]


def test_each_kind_of_report_change(spark):
    schema = "trans_id string, trans_date timestamp_ntz, rule string"
    before = spark.createDataFrame([("kept", NOON, "R1"), ("withdrawn", NOON, "R2"), ("relabelled", NOON, "R2")], schema)
    after_all = spark.createDataFrame([("kept", NOON, "R1"), ("relabelled", NOON, "R1"), ("added", NOON, "R3"), ("late", NOON, "R4")], schema)
    loaded = spark.createDataFrame([("kept",), ("withdrawn",), ("relabelled",), ("added",)], "trans_id string")
    assert by_id(audit.changed_findings(before, after_all, loaded)) == {
        "withdrawn": (NOON, "withdrawn", "R2", None, True), "relabelled": (NOON, "relabelled", "R2", "R1", True),
        "added": (NOON, "added", None, "R3", True), "late": (NOON, "added", None, "R4", False),
    }


def test_inputs_known_on_a_day(spark):
    files = spark.createDataFrame([("x_01032025.txt",), ("x_03032025.txt",), ("x.txt",)], "source_file string")
    reads = spark.createDataFrame([(date(2025, 3, 1),), (date(2025, 3, 2),), (date(2025, 3, 3),)], "dump_date date")
    then = known_by(Sources(files, files, files, reads, reads, reads, reads), "2025-03-02")
    assert then.transaction_feed.count() == 1 and then.card_dumps.count() == 2 and then.analyst_verdicts.count() == 3
