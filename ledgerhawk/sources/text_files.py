"""Delimited text files: the daily transaction files in, the fraud report out.

Transaction files arrive as ``transactions_DDMMYYYY.txt`` or ``.csv``: UTF-8,
one header line, then one operation per line with seven ';'-separated fields
bound by position.  :func:`read_transaction_text_files` reads every such file
under a folder and numbers the lines of each file exactly (the header is line
1), without reading any file in one piece:

* Spark's text source splits big files into blocks; ``_metadata`` gives each
  line its file and block start, and the per-partition row position
  (``monotonically_increasing_id``) orders the lines inside a block;
* the line count of each block (one row per block) gives, by a running sum in
  block order, the number of lines before the block in its file.

:func:`export_report` writes report rows as headed text files, one folder per
report day, replacing only the days it writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FEED_FIELDS = ("transaction_id", "transaction_date", "amount", "card_num", "oper_type", "oper_result", "terminal")
FEED_FILE_PATTERN = r"^transactions_[0-9]{8}\.(txt|csv)$"   # transactions_DDMMYYYY.txt or .csv
FEED_FILE_GLOB = "transactions_*.{txt,csv}"
FIELD_SEPARATOR = ";"
REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
REPORT_TEXT_SCHEMA = "event_dt string, passport string, fio string, phone string, event_type string, report_dt string, report_day date"
# Keep blanks inside values, write NULL as an empty field and '' as "".
TEXT_OPTIONS = {"header": "true", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# On reading, only an unquoted empty field is NULL; a quoted "" stays ''.  The
# CSV reader maps an empty unquoted field to its null marker, so the marker is
# set to a character that text never holds.
READ_OPTIONS = {**TEXT_OPTIONS, "nullValue": "\u0000"}


def numbered_lines(spark: SparkSession, folder: str, name_pattern: str, glob: str) -> DataFrame:
    """Every line of the files under ``folder`` whose name matches, with file name and 1-based line number."""
    raw = (
        spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(folder)
        .select(
            "value",
            F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
        )
        .where(F.col("source_file").rlike(name_pattern))
    )
    blocks = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_path", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return raw.join(offsets, ["_path", "_block"]).select(
        "value", "source_file", (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int").alias("line_no")
    )


def read_transaction_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction lines of every daily file under ``folder``, as the feed table: strings, NULL for empty fields."""
    lines = numbered_lines(spark, folder, FEED_FILE_PATTERN, FEED_FILE_GLOB).where(F.col("line_no") > 1)
    parts = F.split(F.col("value"), FIELD_SEPARATOR, -1)
    fields = [
        F.when(F.get(parts, i) == "", F.lit(None)).otherwise(F.get(parts, i)).alias(name)
        for i, name in enumerate(FEED_FIELDS)
    ]
    return lines.select(*fields, "source_file", "line_no")


def export_report(report: DataFrame, out_dir: str) -> None:
    """Write report rows as headed UTF-8 text, one folder per report day; re-exporting a day replaces its files.

    Adaptive execution deals a large day out to several tasks, each with its own file.
    """
    text = report.select(
        F.date_format("event_dt", REPORT_TIME_FORMAT).alias("event_dt"),
        "passport", "fio", "phone", "event_type",
        F.date_format("report_dt", REPORT_TIME_FORMAT).alias("report_dt"),
        F.to_date("report_dt").alias("report_day"),
    )
    (
        text.hint("rebalance", "report_day").write.partitionBy("report_day").mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").options(**TEXT_OPTIONS).csv(out_dir)
    )


def read_exported_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The exported report read back, with report_day taken from the folder names."""
    return spark.read.schema(REPORT_TEXT_SCHEMA).options(**READ_OPTIONS).csv(out_dir)
