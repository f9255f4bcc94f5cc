"""Parsing, validation and de-duplication of the daily transaction text files.

Each row of the feed is one data line of a ``transactions_DDMMYYYY`` file.  A
line is valid when its time is a real ``yyyy-MM-dd HH:mm:ss`` and its amount is
digits with an optional decimal comma and one or two decimals, below ten
million.  Invalid lines go to the quarantine; among valid lines each
``trans_id`` is loaded once, from the earliest file day and then the lowest line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhawk.functions import (
    blank_to_null,
    file_day,
    is_valid_amount_text,
    is_valid_time_text,
    parse_amount_text,
    parse_time_text,
    trim_key,
)

FACT_COLUMNS = ["trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal", "load_date"]
QUARANTINE_COLUMNS = ["source_file", "line_no", "transaction_id", "transaction_date", "amount", "reason"]


def parse_lines(feed: DataFrame) -> DataFrame:
    """Add the parsed and validated form of every feed line.

    Adds ``trans_id``, ``load_date`` (the file day), ``trans_date``, ``amt``,
    trimmed ``card_key`` and ``terminal_key``, ``valid`` and ``reason``.
    """
    date_text = blank_to_null("transaction_date")
    amount_text = blank_to_null("amount")
    valid_date = is_valid_time_text(date_text)
    valid_amount = is_valid_amount_text(amount_text)
    return feed.select(
        "*",
        F.trim("transaction_id").alias("trans_id"),
        file_day("source_file").alias("load_date"),
        parse_time_text(date_text).alias("trans_date"),
        parse_amount_text(amount_text).alias("amt"),
        trim_key("card_num").alias("card_key"),
        trim_key("terminal").alias("terminal_key"),
        (valid_date & valid_amount).alias("valid"),
        F.when(~valid_date, F.lit("bad_date")).when(~valid_amount, F.lit("bad_amount")).alias("reason"),
    )


def rank_copies(lines: DataFrame) -> DataFrame:
    """Number the valid copies of each trans_id: 1 is the copy that is loaded.

    The earliest file day wins, then the lowest line number, then the file name.
    The shuffle is by trans_id, whose copies are few, so it cannot be skewed.
    """
    order = Window.partitionBy("trans_id").orderBy("load_date", "line_no", "source_file")
    return lines.where("valid").withColumn("copy_rank", F.row_number().over(order))


def load_transactions(feed: DataFrame) -> DataFrame:
    """Typed transaction facts: one row per trans_id among the valid lines."""
    winners = rank_copies(parse_lines(feed)).where(F.col("copy_rank") == 1)
    return winners.select(
        "trans_id",
        "trans_date",
        "amt",
        F.col("card_key").alias("card_num"),
        "oper_type",
        "oper_result",
        F.col("terminal_key").alias("terminal"),
        "load_date",
    )


def quarantine_lines(feed: DataFrame) -> DataFrame:
    """Every line that fails parsing, with its raw text and the reason."""
    return parse_lines(feed).where(~F.col("valid")).select(
        "source_file", "line_no", "transaction_id", "transaction_date", "amount", "reason"
    )


def file_calendar(feed: DataFrame, terminal_snapshots: DataFrame, blacklist: DataFrame) -> DataFrame:
    """One row per business day with any feed file, its files, line counts and run clock.

    The run clock of a day is the earliest valid transaction time in that day's
    transaction file; the history loads use it as the time of the run.  Every
    input is reduced to one row per file before the days are combined, so the
    combining step is tiny.
    """
    tx_files = (
        parse_lines(feed)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("valid"), 1)).alias("valid_lines"),
            F.min(F.when(F.col("valid"), F.col("trans_date"))).alias("first_time"),
        )
        .withColumn("business_day", file_day("source_file"))
        .groupBy("business_day")
        .agg(
            F.min("source_file").alias("transactions_file"),
            F.sum("lines").alias("transaction_lines"),
            F.sum("valid_lines").alias("valid_lines"),
            F.min("first_time").alias("run_clock"),
        )
    )
    term_files = (
        terminal_snapshots.select("source_file").distinct()
        .groupBy(file_day("source_file").alias("business_day"))
        .agg(F.min("source_file").alias("terminals_file"))
    )
    bl_files = (
        blacklist.select("source_file").distinct()
        .groupBy(file_day("source_file").alias("business_day"))
        .agg(F.min("source_file").alias("blacklist_file"))
    )
    days = tx_files.join(term_files, "business_day", "full").join(bl_files, "business_day", "full")
    return days.where(F.col("business_day").isNotNull()).select(
        "business_day",
        "transactions_file",
        "terminals_file",
        "blacklist_file",
        F.col("transaction_lines").cast("bigint").alias("transaction_lines"),
        F.col("valid_lines").cast("bigint").alias("valid_lines"),
        "run_clock",
    )


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Trans_ids delivered more than once among valid lines, and whether the copies agree."""
    ranked = rank_copies(parse_lines(feed))
    content = F.struct("trans_date", "amt", "card_key", "terminal_key", "oper_type", "oper_result")
    return (
        ranked.groupBy("trans_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.min(F.when(F.col("copy_rank") == 1, F.col("source_file"))).alias("first_file"),
            (F.count_distinct(content) == 1).alias("identical"),
        )
        .where(F.col("copies") > 1)
    )


def late_arrivals(facts: DataFrame) -> DataFrame:
    """Loaded transactions whose file day is after their own day."""
    day = F.to_date("trans_date")
    return facts.where(F.col("load_date") > day).select(
        "trans_id", "trans_date", "load_date", F.datediff("load_date", day).alias("days_late")
    )


def feed_quality(feed: DataFrame, card_dumps: DataFrame, terminal_snapshots: DataFrame) -> DataFrame:
    """Quality counters per transaction file.

    Unknown cards and terminals are found with anti-joins against the distinct
    keys of the sources, so no source is collected anywhere.
    """
    lines = parse_lines(feed)
    valid = rank_copies(lines)
    known_cards = card_dumps.select(trim_key("card_num").alias("card_key")).distinct().withColumn("card_known", F.lit(True))
    known_terms = terminal_snapshots.select(F.col("terminal_id").alias("terminal_key")).distinct().withColumn(
        "terminal_known", F.lit(True)
    )
    valid = valid.join(known_cards, "card_key", "left").join(known_terms, "terminal_key", "left")
    per_valid = valid.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.count(F.when(F.col("copy_rank") > 1, 1)).alias("repeated_lines"),
        F.count(F.when(F.to_date("trans_date") < F.col("load_date"), 1)).alias("late_lines"),
        F.count(F.when(F.col("card_num") != F.trim("card_num"), 1)).alias("padded_cards"),
        F.count(F.when(F.col("card_known").isNull(), 1)).alias("unknown_cards"),
        F.count(F.when(F.col("terminal_key").isNull(), 1)).alias("empty_terminals"),
        F.count(F.when(F.col("terminal_key").isNotNull() & F.col("terminal_known").isNull(), 1)).alias(
            "unknown_terminals"
        ),
    )
    per_file = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason") == "bad_date", 1)).alias("bad_date"),
        F.count(F.when(F.col("reason") == "bad_amount", 1)).alias("bad_amount"),
    )
    out = per_file.join(per_valid, "source_file", "left")
    counters = ["valid_lines", "repeated_lines", "late_lines", "padded_cards", "unknown_cards",
                "empty_terminals", "unknown_terminals"]
    return out.select(
        "source_file",
        "lines",
        F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"),
        "bad_date",
        "bad_amount",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counters[1:]],
    )


# Reference statements of the same rules in DuckDB SQL, over the raw feed as a
# view named transaction_feed.  Tests compare the Spark jobs with them.
PARSED_LINES_SQL = r"""
SELECT f.*,
  trim(transaction_id) AS trans_id,
  CAST(try_strptime(regexp_extract(source_file, '_([0-9]{8})\.[A-Za-z]+$', 1), '%d%m%Y') AS DATE) AS load_date,
  CASE WHEN regexp_matches(transaction_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
       THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS trans_date,
  CASE WHEN regexp_matches(amount, '^[0-9]+(,[0-9]{1,2})?$') AND length(ltrim(split_part(amount, ',', 1), '0')) <= 7
       THEN CAST(replace(amount, ',', '.') AS DECIMAL(9,2)) END AS amt,
  NULLIF(trim(card_num), '') AS card_key,
  NULLIF(trim(terminal), '') AS terminal_key
FROM transaction_feed f
"""

RANKED_COPIES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY load_date, source_file, line_no) AS copy_rank
FROM ({PARSED_LINES_SQL}) p
WHERE trans_date IS NOT NULL AND amt IS NOT NULL
"""

LOADED_TRANSACTIONS_SQL = f"""
SELECT trans_id, trans_date, amt, card_key AS card_num, oper_type, oper_result, terminal_key AS terminal, load_date
FROM ({RANKED_COPIES_SQL}) r WHERE copy_rank = 1
"""

QUARANTINED_LINES_SQL = f"""
SELECT source_file, line_no, transaction_id, transaction_date, amount,
       CASE WHEN trans_date IS NULL THEN 'bad_date' ELSE 'bad_amount' END AS reason
FROM ({PARSED_LINES_SQL}) p
WHERE trans_date IS NULL OR amt IS NULL
"""

LATE_ARRIVALS_SQL = f"""
SELECT trans_id, trans_date, load_date, CAST(date_diff('day', CAST(trans_date AS DATE), load_date) AS INTEGER) AS days_late
FROM ({LOADED_TRANSACTIONS_SQL}) t WHERE load_date > CAST(trans_date AS DATE)
"""

DUPLICATE_DELIVERIES_SQL = f"""
SELECT trans_id, count(*) AS copies, count(DISTINCT source_file) AS files,
       min(CASE WHEN copy_rank = 1 THEN source_file END) AS first_file,
       count(DISTINCT (trans_date, amt, card_key, terminal_key, oper_type, oper_result)) = 1 AS identical
FROM ({RANKED_COPIES_SQL}) r GROUP BY trans_id HAVING count(*) > 1
"""

FILE_DAY_SQL = r"CAST(try_strptime(regexp_extract(source_file, '_([0-9]{8})\.[A-Za-z]+$', 1), '%d%m%Y') AS DATE)"

FILE_CALENDAR_SQL = f"""
WITH tx AS (
  SELECT load_date AS business_day, min(source_file) AS transactions_file, count(*) AS transaction_lines,
         count(*) FILTER (WHERE trans_date IS NOT NULL AND amt IS NOT NULL) AS valid_lines,
         min(CASE WHEN amt IS NOT NULL THEN trans_date END) AS run_clock
  FROM ({PARSED_LINES_SQL}) p GROUP BY load_date),
te AS (SELECT {FILE_DAY_SQL} AS business_day, min(source_file) AS terminals_file FROM terminal_snapshots GROUP BY 1),
bl AS (SELECT {FILE_DAY_SQL} AS business_day, min(source_file) AS blacklist_file FROM passport_blacklist GROUP BY 1)
SELECT coalesce(tx.business_day, te.business_day, bl.business_day) AS business_day,
       transactions_file, terminals_file, blacklist_file, transaction_lines, valid_lines, run_clock
FROM tx FULL JOIN te ON tx.business_day = te.business_day
        FULL JOIN bl ON coalesce(tx.business_day, te.business_day) = bl.business_day
WHERE coalesce(tx.business_day, te.business_day, bl.business_day) IS NOT NULL
"""
