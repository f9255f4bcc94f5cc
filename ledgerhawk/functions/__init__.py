"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerhawk.functions.constants import OPEN_END, WATERMARK_SEED

# A time written exactly as yyyy-MM-dd HH:mm:ss.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# An amount written as digits, optionally a decimal comma and one or two digits.
# There are at most seven digits before the comma, leading zeros apart.
AMOUNT_SHAPE = r"^0*[0-9]{1,7}(,[0-9]{1,2})?$"
# The DDMMYYYY business day inside a feed file name, e.g. transactions_20022025.txt.
FILE_DAY_PATTERN = r"_([0-9]{8})\.[A-Za-z]+$"
DAY_DIGITS = r"^([0-9]{2})([0-9]{2})([0-9]{4})$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL, as in a database where '' is NULL."""
    c = col_of(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def trim_key(c: Column | str) -> Column:
    """Key text with surrounding blanks removed; empty becomes NULL."""
    return blank_to_null(F.trim(col_of(c)))


def file_day(source_file: Column | str) -> Column:
    """Business day of a feed file: the DDMMYYYY in its name, as a date."""
    text = F.regexp_replace(F.regexp_extract(col_of(source_file), FILE_DAY_PATTERN, 1), DAY_DIGITS, "$3-$2-$1")
    return text.try_cast("date")


def is_valid_time_text(c: Column | str) -> Column:
    """True when the text is a real time written yyyy-MM-dd HH:mm:ss."""
    return parse_time_text(c).isNotNull()


def parse_time_text(c: Column | str) -> Column:
    """The zone-less timestamp that the text gives, NULL unless it is a real time written yyyy-MM-dd HH:mm:ss."""
    c = col_of(c)
    return F.when(c.rlike(TIME_SHAPE), c.try_cast("timestamp_ntz"))


def is_valid_amount_text(c: Column | str) -> Column:
    """True for digits with an optional decimal comma and one or two decimals, below 10,000,000."""
    c = col_of(c)
    return c.isNotNull() & c.rlike(AMOUNT_SHAPE)


def parse_amount_text(c: Column | str) -> Column:
    """Read a decimal-comma amount such as 1046,4 exactly as decimal(9,2)."""
    c = col_of(c)
    return F.when(is_valid_amount_text(c), F.translate(c, ",", ".").cast("decimal(9,2)"))


def change_time(update_dt: Column | str = "update_dt", create_dt: Column | str = "create_dt") -> Column:
    """Change time of a source row: its update time, else its creation time."""
    return F.coalesce(col_of(update_dt), col_of(create_dt))


def shift_days(ts: Column | str, days: int) -> Column:
    """Add whole days to a timestamp, keeping the time of day."""
    return col_of(ts) + F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(days))


def full_name(last: Column | str, first: Column | str, patronymic: Column | str) -> Column:
    """Name parts joined by single spaces, a NULL part counting as empty text."""
    parts = [F.coalesce(col_of(p), F.lit("")) for p in (last, first, patronymic)]
    return F.concat_ws(" ", *parts)


def phone_digits(phone: Column | str) -> Column:
    """Digits of a phone; an 11-digit number starting with 8 is rewritten to start with 7."""
    d = F.regexp_replace(col_of(phone), "[^0-9]", "")
    d = F.when((F.length(d) == 11) & d.startswith("8"), F.concat(F.lit("7"), F.substring(d, 2, 10))).otherwise(d)
    return F.when(d != "", d)


def wall_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less timestamp, independent of the session zone."""
    ts = col_of(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts).cast("long")


def open_end() -> Column:
    """The open end of a history version, 5999-12-31 00:00:00."""
    return F.lit(OPEN_END).cast("timestamp_ntz")


def watermark_seed() -> Column:
    """The first watermark of every source, 1899-01-01 00:00:00."""
    return F.lit(WATERMARK_SEED).cast("timestamp_ntz")


__all__ = [
    "OPEN_END",
    "WATERMARK_SEED",
    "blank_to_null",
    "change_time",
    "file_day",
    "full_name",
    "is_valid_amount_text",
    "is_valid_time_text",
    "open_end",
    "parse_amount_text",
    "parse_time_text",
    "phone_digits",
    "shift_days",
    "trim_key",
    "wall_seconds",
    "watermark_seed",
]
