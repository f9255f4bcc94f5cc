"""The raw inputs of the warehouse load, read from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhawk.functions import file_day

SOURCE_TABLES = (
    "transaction_feed",
    "terminal_snapshots",
    "passport_blacklist",
    "client_dumps",
    "account_dumps",
    "card_dumps",
    "analyst_verdicts",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """One DataFrame per raw input; each read lazily, pruned and filtered by the plans that use it."""

    transaction_feed: DataFrame
    terminal_snapshots: DataFrame
    passport_blacklist: DataFrame
    client_dumps: DataFrame
    account_dumps: DataFrame
    card_dumps: DataFrame
    analyst_verdicts: DataFrame


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    return Sources(**{name: read_table(spark, data_dir, name) for name in SOURCE_TABLES})


def known_by(sources: Sources, day: str) -> Sources:
    """The inputs as they were at the end of a business day: no later file and no later source read."""
    last = F.lit(day).cast("date")
    files = {name: getattr(sources, name).where(file_day("source_file") <= last) for name in ("transaction_feed", "terminal_snapshots", "passport_blacklist")}
    reads = {name: getattr(sources, name).where(F.col("dump_date") <= last) for name in ("client_dumps", "account_dumps", "card_dumps")}
    return replace(sources, **files, **reads)
