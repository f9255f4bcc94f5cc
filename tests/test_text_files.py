"""Daily text files are read by name pattern with exact line numbers; the report export round-trips."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerhawk.sources import text_files

HEADER = "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal"


def _write(path, lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_reads_matching_files_with_line_numbers(spark, tmp_path):
    # Made-up operations: blanks kept in card numbers, Cyrillic text, empty fields.
    long_rows = [f"{i};2025-03-01 10:00:{i % 60:02d};{i},50;4276 ;PURCHASE;SUCCESS;T{i:07d}" for i in range(500)]
    _write(tmp_path / "transactions_01032025.txt", [HEADER] + long_rows)
    _write(tmp_path / "transactions_02032025.csv", [HEADER, "a1;2025-03-02 00:00:01;1,00;;ОПЛАТА;REJECT;", "a2;;;x;;;"])
    _write(tmp_path / "transactions_2032025.txt", [HEADER, "bad;name"])
    _write(tmp_path / "notes.txt", [HEADER, "other;file"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        rows = text_files.read_transaction_text_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(r.source_file, r.line_no): r for r in rows}
    assert len(rows) == 502
    assert {r.source_file for r in rows} == {"transactions_01032025.txt", "transactions_02032025.csv"}
    for i in range(500):
        r = got[("transactions_01032025.txt", i + 2)]
        assert (r.transaction_id, r.amount, r.card_num) == (str(i), f"{i},50", "4276 ")
    a1 = got[("transactions_02032025.csv", 2)]
    assert (a1.card_num, a1.oper_type, a1.terminal) == (None, "ОПЛАТА", None)
    a2 = got[("transactions_02032025.csv", 3)]
    assert (a2.transaction_id, a2.transaction_date, a2.card_num, a2.terminal) == ("a2", None, "x", None)


def _report(spark, rows):
    return spark.createDataFrame(
        rows, "event_dt timestamp_ntz, passport string, fio string, phone string, event_type string, report_dt timestamp_ntz"
    )


def test_export_round_trip_and_day_replacement(spark, tmp_path):
    t = dt.datetime
    # Made-up report rows: leading zeros, '+' signs, blanks in names, NULL and empty values.
    first = [
        (t(2025, 3, 1, 9, 0, 5), "0012 345678", "Иванов  Иван ", "+7 900 000-00-00", "R1", t(2025, 3, 2, 9, 0, 5)),
        (t(2025, 3, 1, 23, 59, 59), None, " ", "", "R3", t(2025, 3, 2, 23, 59, 59)),
        (t(2025, 3, 2, 1, 0, 0), "007", "a,b \"c\"", None, "R4", t(2025, 3, 3, 1, 0, 0)),
    ]
    out = str(tmp_path / "export")
    text_files.export_report(_report(spark, first), out)
    back = text_files.read_exported_report(spark, out)
    expected = sorted(
        (r[0].strftime("%Y-%m-%d %H:%M:%S"), r[1], r[2], r[3], r[4], r[5].strftime("%Y-%m-%d %H:%M:%S"), r[5].date())
        for r in first
    )
    assert sorted(tuple(r) for r in back.collect()) == expected
    # Exporting day 2025-03-03 again replaces that day only.
    text_files.export_report(_report(spark, [(t(2025, 3, 2, 2, 0, 0), "1", "x", "2", "R2", t(2025, 3, 3, 2, 0, 0))]), out)
    days = {r.report_day: r.n for r in text_files.read_exported_report(spark, out).groupBy("report_day").agg(F.count("*").alias("n")).collect()}
    assert days == {dt.date(2025, 3, 2): 2, dt.date(2025, 3, 3): 1}
