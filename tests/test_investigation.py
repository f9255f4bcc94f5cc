"""Cases and compromise points on small rows made up for the tests."""

from datetime import datetime
from decimal import Decimal

from ledgerhawk.operators import investigation

VERDICTS = "trans_id string, verdict string"


def test_a_case_ends_after_more_than_a_day(spark):
    rows = [("a", datetime(2025, 3, 1, 10), "c1", "R3", 5, "t1"), ("b", datetime(2025, 3, 2, 10), "c1", "R1", 7, None),
            ("c", datetime(2025, 3, 3, 10, 0, 1), "c1", "R1", 9, "t1"), ("d", datetime(2025, 3, 1, 10), None, "R2", 1, "t1")]
    findings = spark.createDataFrame([(*r[:4], Decimal(r[4]), r[5]) for r in rows],
                                     "trans_id string, trans_date timestamp_ntz, client_id string, rule string, amt decimal(15,2), terminal string")
    verdicts = spark.createDataFrame([("a", "fraud"), ("c", "legit"), ("other", "fraud")], VERDICTS)
    found = [tuple(r) for r in investigation.fraud_cases(findings, verdicts).orderBy("case_start").collect()]
    assert found == [
        ("c1", rows[0][1], rows[1][1], 2, "R1,R3", Decimal(12), 1, 1, 0, 1),
        ("c1", rows[2][1], rows[2][1], 1, "R1", Decimal(9), 1, 0, 1, 0),
    ]


def test_only_days_before_the_first_fraud_expose_a_card(spark):
    rows = [("a", datetime(2025, 3, 1, 9), "k1", "t1"), ("b", datetime(2025, 3, 1, 23), "k1", "t1"), ("c", datetime(2025, 3, 2, 1), "k1", "t2"),
            ("d", datetime(2025, 3, 2, 5), "k1", "t3"), ("e", datetime(2025, 3, 5), "k2", "t1"), ("f", datetime(2025, 3, 1), None, "t1")]
    facts = spark.createDataFrame(rows, "trans_id string, trans_date timestamp_ntz, card_num string, terminal string")
    found = investigation.compromise_points(facts, spark.createDataFrame([("d", "fraud"), ("e", "legit")], VERDICTS))
    assert [tuple(r) for r in found.collect()] == [("t1", 2, 1, 0.5, rows[0][1], rows[1][1])]
