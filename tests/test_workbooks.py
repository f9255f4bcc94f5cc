"""Reading .xlsx workbooks, on small files made up for the tests."""

import io
import os
import zipfile
from datetime import date, datetime

import pytest

from ledgerhawk.operators import branches
from ledgerhawk.plans import jobs
from ledgerhawk.sources.workbooks import find_workbooks, read_workbooks, sheet_rows

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: str, shared: str | None = None, target: str = "worksheets/data.xml") -> bytes:
    """A workbook whose first listed sheet is its second link; ``rows`` and ``shared`` are XML."""
    links = {"a": ("worksheet", "worksheets/notes.xml"), "b": ("worksheet", target)} | ({"c": ("sharedStrings", "texts.xml")} if shared else {})
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets><sheet name="x" sheetId="9" r:id="b"/><sheet name="notes" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships xmlns='http://schemas.openxmlformats.org/package/2006/relationships'>"
        + "".join(f'<Relationship Id="{i}" Type="{LINKS}/{kind}" Target="{to}"/>' for i, (kind, to) in links.items()) + "</Relationships>",
        "xl/worksheets/notes.xml": f'<worksheet {MAIN}><sheetData><row><c t="str"><v>note</v></c></row></sheetData></worksheet>',
        "xl/worksheets/data.xml": f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>",
    }
    if shared:
        parts["xl/texts.xml"] = f"<sst {MAIN}>{shared}</sst>"
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as book:
        for name, xml in parts.items():
            book.writestr(name, xml)
    return packed.getvalue()


def line(*cells):
    return "<row>" + "".join("<c/>" if c is None else f'<c t="inlineStr"><is><t>{c}</t></is></c>' for c in cells) + "</row>"


def test_cells_keep_their_places_and_text():
    shared = "<si><t>A &amp; B </t></si><si><r><t>two </t></r><r><t>fonts</t></r><rPh><t>no</t></rPh></si>"
    rows = '<row/><row r="5"><c r="B5" t="s"><v>0</v></c><c r="D5"><v>45663</v></c><c r="AB5"><v>1</v></c></row><row><c t="s"><v>1</v></c><c t="s"/><c t="inlineStr"><is><t/></is></c></row>'
    assert list(sheet_rows(workbook(rows, shared, "/xl/worksheets/data.xml"), 4)) == [[None] * 4, [None, "A & B ", None, "45663"], ["two fonts", None, "", None]]


def test_unreadable_files_are_set_aside(spark):
    whole = workbook(line("id") + line("t1"))
    files = [("b/1.xlsx", whole), ("b/2.xlsx", b"no archive"), ("b/3.xlsx", whole[:200]), ("b/4.xlsx", None), ("b/5.xlsx", workbook('<row><c t="s"><v>7</v></c></row>')),
             ("b/6.xlsx", workbook("<row>")), ("b/7.xlsx", workbook("", target="worksheets/gone.xml"))]
    found = read_workbooks(spark.createDataFrame(files, "path string, content binary"), 1).collect()
    assert [(r.path, r.row_no, r.cells) for r in found if not r.problem] == [("b/1.xlsx", 1, ["id"]), ("b/1.xlsx", 2, ["t1"])]
    assert sorted(r.path for r in found if r.problem) == [f"b/{i}.xlsx" for i in range(2, 8)]


def test_workbooks_are_found_by_name(spark, tmp_path):
    (tmp_path / "b1").mkdir()
    for name in ("b1/terminals_01012025.xlsx", "b1/other.xlsx"):
        (tmp_path / name).write_bytes(workbook(line("id")))
    assert [os.path.basename(r.path) for r in find_workbooks(spark, str(tmp_path), "terminals_*.xlsx").collect()] == ["terminals_01012025.xlsx"]


def test_branch_terminals_count_files_and_days(spark):
    head, first = line("id", "type", "city", "address"), line("t1", "POS", "", "Main &amp; Co ")
    files = [("b1/terminals_05012025.xlsx", workbook(head + first + first)), ("b1/terminals_04012025.xlsx", workbook(head + first + line(None, "POS", "x", "y"))),
             ("b2/terminals_04012025.xlsx", workbook(head + line("t1", "POS", None, "Main &amp; Co "))), ("b2/terminals_06012025.xlsx", workbook(head))]
    found = branches.branch_terminals(read_workbooks(spark.createDataFrame(files + files[:1], "path string, content binary"), 4))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("b1", "t1", "POS", None, "Main & Co ", date(2025, 1, 4), date(2025, 1, 5), 2), ("b2", "t1", "POS", None, "Main & Co ", date(2025, 1, 4), date(2025, 1, 4), 1),
    ]


def test_blacklists_are_reconciled_without_blanks(spark):
    def entry(day, passport):
        return f'<row><c s="1"><v>{day}</v></c><c t="inlineStr"><is><t>{passport}</t></is></c></row>'

    head = line("date", "passport")
    files = [("b1/passport_blacklist_05012025.xlsx", workbook(head + entry(45663, "0012 345") + entry(45661, "0012345") + entry("", "9"))),
             ("b2/passport_blacklist_05012025.xlsx", workbook(head + entry(45662.5, "0012345") + entry(45662, "777")))]
    register = branches.branch_blacklist(read_workbooks(spark.createDataFrame(files, "path string, content binary"), 2))
    central = spark.createDataFrame([("00 12345",)], "passport_num string")
    clients = spark.createDataFrame([("c1", "0012345"), ("c1", "0012 345"), ("c2", "0012345"), ("c3", None)], "client_id string, passport_num string")
    used = spark.createDataFrame([("0012345", datetime(2025, 1, 4)), ("0012 345", datetime(2025, 2, 1, 5)), ("0012345", datetime(2025, 1, 3, 23)), (None, datetime(2025, 2, 1))], "passport_num string, trans_date timestamp_ntz")
    assert {tuple(r) for r in branches.reconcile_blacklists(register, central, clients, used).collect()} == {
        ("0012345", date(2025, 1, 4), 2, True, 2, 2), ("777", date(2025, 1, 5), 1, False, 0, 0),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_workbook_tables_are_read_whole(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    for table in ("terminal_workbooks", "blacklist_workbooks"):
        files = spark.read.parquet(f"{folder}/{table}.parquet")
        rows = sum(book.read(sheet).count(b"<row") - 1 for book, sheet in _first_parts(files))
        assert read_workbooks(files, 4).where("row_no > 1").count() == rows > 0
    found = [sorted(map(str, jobs.load_branch_terminals(spark, folder).collect())) for _ in range(2)]
    assert found[0] == found[1] != []


def _first_parts(files):
    """Each readable workbook and the part that holds its first sheet, found by plain text search."""
    for r in files.collect():
        try:
            book = zipfile.ZipFile(io.BytesIO(r.content))
        except zipfile.BadZipFile:
            continue
        link = book.read("xl/workbook.xml").split(b'r:id="')[1].split(b'"')[0]
        target = book.read("xl/_rels/workbook.xml.rels").split(b'Id="' + link + b'"')[1].split(b'Target="')[1].split(b'"')[0].decode()
        yield book, target.lstrip("/") if target.startswith("/") else f"xl/{target}"
