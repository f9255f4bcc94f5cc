"""Rows of many small .xlsx workbooks, read in parallel.

A workbook is a zip archive of XML parts.  Each task reads whole files one by
one and each sheet row by row, so that it holds one file's bytes and its shared
texts at a time.  Adaptive execution deals the files to tasks by their size.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHEET_ROWS = "path string, row_no int, cells array<string>, problem string"
BATCH_ROWS = 5_000
BROKEN = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, LookupError, ValueError, RuntimeError, EOFError, OSError)
_REFERENCE = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _first_sheet(book: zipfile.ZipFile) -> tuple[str, str | None]:
    """The parts that hold the first sheet that the workbook lists, and the shared texts if there are any."""
    listed = ElementTree.fromstring(book.read("xl/workbook.xml")).find("{*}sheets/{*}sheet")
    if listed is None:
        raise ValueError("no sheet")
    links = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels")).findall("{*}Relationship")
    parts = {link.get("Id"): posixpath.join("/xl", link.get("Target")).lstrip("/") for link in links}
    shared = [parts[link.get("Id")] for link in links if link.get("Type", "").endswith("/sharedStrings")]
    return parts[listed.get(_REFERENCE)], shared[0] if shared else None


def _text(element: ElementTree.Element) -> str:
    """A text in one piece or in runs of different fonts; readings for pronunciation don't count."""
    return "".join([t.text or "" for t in (*element.findall("{*}t"), *element.findall("{*}r/{*}t"))])


def _column(place: str) -> int:
    """The number of a cell's column, from 0: A1 is in column 0, AB7 in column 27."""
    number = 0
    for letter in re.match("[A-Z]+", place)[0]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def sheet_rows(content: bytes, columns: int) -> Iterator[list[str | None]]:
    """The first ``columns`` cells of each row of a workbook's first sheet, as text; a cell without a value is None."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        sheet, shared_part = _first_sheet(book)
        shared = []
        if shared_part:
            for _, element in ElementTree.iterparse(book.open(shared_part)):
                if element.tag.endswith("}si"):
                    shared.append(_text(element))
                    element.clear()
        for _, row in ElementTree.iterparse(book.open(sheet)):
            if not row.tag.endswith("}row"):
                continue
            cells, column = [None] * columns, -1
            for cell in row.findall("{*}c"):
                column = _column(cell.get("r")) if cell.get("r") else column + 1
                inline, value = cell.find("{*}is"), cell.findtext("{*}v")
                if column < columns:
                    cells[column] = _text(inline) if inline is not None else shared[int(value)] if cell.get("t") == "s" and value else value
            row.clear()
            yield cells


def _read(batches: Iterator[pa.RecordBatch], columns: int) -> Iterator[pa.RecordBatch]:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.string(), pa.int32(), pa.list_(pa.string()), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=["path", "row_no", "cells", "problem"])

    rows = []
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            path, before = path.as_py(), len(rows)
            try:
                rows += [(path, number, cells, None) for number, cells in enumerate(sheet_rows(content.as_py() or b"", columns), 1)]
            except BROKEN as problem:
                rows[before:] = [(path, None, None, f"{type(problem).__name__}: {problem}")]
            while len(rows) > BATCH_ROWS:
                yield batch_of(rows[:BATCH_ROWS])
                del rows[:BATCH_ROWS]
    if rows:
        yield batch_of(rows)


def read_workbooks(files: DataFrame, columns: int) -> DataFrame:
    """Rows of the first sheet of each workbook in ``files`` (path, content).

    Returns path, row_no from 1 (the header row), cells (``columns`` texts)
    and problem.  A file that can't be read gives one row, with only its path
    and problem; the rest are read all the same.
    """
    # A rebalanced table has partitions of about the same size, however the files came.
    dealt = files.select(F.col("path").cast("string"), F.col("content").cast("binary")).hint("rebalance")
    return dealt.mapInArrow(lambda batches: _read(batches, columns), SHEET_ROWS)


def find_workbooks(spark: SparkSession, folder: str, name_pattern: str) -> DataFrame:
    """Workbooks (path, content) below a folder whose names match a pattern such as ``terminals_*.xlsx``."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", name_pattern).load(folder)
    return found.select("path", "content")


def day_cell(cell: Column) -> Column:
    """The date of a cell with a day number in the 1900 system, which counts a 29 February 1900 that never was."""
    number = F.floor(cell.try_cast("double")).cast("int")
    return F.when(number > 0, F.date_add(F.lit("1899-12-30").cast("date"), number + (number < 60).cast("int")))
