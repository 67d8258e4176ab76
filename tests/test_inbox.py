"""Received files as raw bytes: which lines they hold, and which faults keep them out."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import zipfile
from decimal import Decimal

import pytest

from ledgerlens.plans.ingest import load_inbox
from ledgerlens.sinks.tables import TableStore
from ledgerlens.sources.inbox import csv_cells, csv_read_errors, xlsx_read_errors
from ledgerlens.sources.xlsx_ledgers import workbook_rows
from ledgers import rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"


def workbook(sheet: str, settings: str = "", shared: str = "<si><t>Revenue</t></si>", sheet_name: str = "one.xml") -> bytes:
    """A made-up workbook with the given rows; style 1 shows dates."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}">{settings}<sheets>'
                   '<sheet name="Any" sheetId="7" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PACKAGE}">'
                   f'<Relationship Id="a" Type="{REL}/worksheet" Target="one.xml"/>'
                   f'<Relationship Id="b" Type="{REL}/sharedStrings" Target="texts.xml"/>'
                   f'<Relationship Id="c" Type="{REL}/styles" Target="styles.xml"/></Relationships>')
        z.writestr(f"xl/{sheet_name}", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData></worksheet>')
        z.writestr("xl/texts.xml", f'<sst xmlns="{MAIN}">{shared}</sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
                   '</cellXfs></styleSheet>')
    return buf.getvalue()


def cell(text: str, extra: str = "") -> str:
    return f'<c t="inlineStr" {extra}><is><t>{text}</t></is></c>'


HEADER = f"<row>{cell('Category')}{cell(' Amount ')}{cell('Date')}</row>"
BOOK = workbook(HEADER + '<row><c t="s"><v>0</v></c><c><v>1193.0999999999999</v></c><c s="1"><v>45658</v></c></row>'
                + '<row><c s="0"/></row><row r="9"><c r="B9"><v>5</v></c></row>')


FILES = "file_id bigint, business_id bigint, file_name string, content binary"


@pytest.mark.parametrize("lines_a_block", [1, 3, 10_000])
def test_random_records_read_back_as_written(spark, lines_a_block):
    rng = random.Random(3)
    pieces = ["a", " ", ",", '"', "\n", "\r\n", "\\", "é", "x y"]
    tables, files = {}, []
    for n in range(300):
        tables[n] = [["".join(rng.choices(pieces, k=rng.randint(1, 5))) for _ in range(rng.randint(2, 4))] for _ in range(4)]
        out = io.StringIO()
        csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator=rng.choice(["\n", "\r\n"])).writerows(tables[n])
        files.append((n, 1, "a.csv", bytearray(out.getvalue().encode())))
    got = {n: [] for n in tables}
    for r in csv_cells(spark.createDataFrame(files, FILES), lines_a_block).orderBy("record_no").collect():
        got[r.file_id].append(r.cells)
    assert got == tables


FAULTS = [
    (None, [(0, "empty", None, None)]),
    (b"", [(0, "empty", None, None)]),
    (b"\n \t\n\r\n", [(0, "empty", None, None)]),
    ("Café,1\n".encode("latin-1"), [(0, "encoding", None, None)]),
    (b'a,b\n1,"2\n3,4\n', [(0, "open_quote", None, None)]),
    (b'a,b\n1,"2"""\n', []),
    (b'a,b\n1\n\n"x\ny",2,3\n4,5,6', [(4, "too_wide", 3, 2), (6, "too_wide", 3, 2)]),
    (b'\xef\xbb\xbf"a",b\r\n1,"ends in \\"\r\n2,it is 5" wide\r\n', []),
]


def test_faults_of_csv_files(spark):
    files = [(n, 1, "a.csv", None if content is None else bytearray(content)) for n, (content, _) in enumerate(FAULTS)]
    got = rows(csv_read_errors(spark.createDataFrame(files, FILES)), "file_id", "line_no", "reason", "fields",
               "header_fields", order=("file_id", "line_no"))
    assert got == [(n, *fault) for n, (_, faults) in enumerate(FAULTS) for fault in faults]


def test_cells_without_references_and_both_date_systems():
    assert workbook_rows(BOOK) == [(1, {0: "Category", 1: " Amount ", 2: "Date"}),
                                   (2, {0: "Revenue", 1: "1193.1", 2: "2025-01-01"}), (3, {}), (9, {1: "5"})]
    day = '<row><c s="1"><v>1</v></c><c s="1"><v>61.5</v></c></row>'
    assert workbook_rows(workbook(day)) == [(1, {0: "1900-01-01", 1: "1900-03-01"})]
    assert workbook_rows(workbook(day, '<workbookPr date1904="1"/>')) == [(1, {0: "1904-01-02", 1: "1904-03-02"})]


def test_intake_keeps_whole_good_files_and_reasons_of_the_others(spark, tmp_path):
    wide = ",".join(f"x{i}" for i in range(70))
    files = [
        (1, 7, "a.CSV", f"{wide},Category,Amount,Amount\n{',' * 70} REVENUE ,5.555,9\n{',' * 70}\n".encode()),
        (2, 7, "b.csv", b"Category,Amount\nExpense,1\nExpense,1,2\n"),
        (3, 8, "c.csv", b"category,Amount\nExpense,1\n"),
        (4, 8, "d.xlsx", BOOK),
        (5, 8, "e.xlsx", BOOK[:-30]),
        (6, 8, "f.xlsx", workbook(HEADER, sheet_name="other.xml")),
        (7, 8, "g.xlsx", workbook(HEADER + "<row>")),
        (8, 8, "h.xlsx", None),
        (9, 8, "notes.txt", b"Category,Amount\nExpense,1\n"),
        (10, 8, "no extension", None),
    ]
    inbox = spark.createDataFrame([(*f[:3], None if f[3] is None else bytearray(f[3])) for f in files],
                                  "file_id bigint, business_id bigint, file_name string, content binary")
    inbox.write.parquet(str(tmp_path / "inbox_files.parquet"))
    store = TableStore(spark, str(tmp_path / "store"))
    got = rows(load_inbox(spark, str(tmp_path), store), "file_id", "line_no", "business_id", "txn_date", "category",
               "amount", "amount_valid", order=("file_id", "line_no"))
    assert got == [(1, 2, 7, None, "revenue", Decimal("5.56"), True), (1, 3, 7, None, "nan", Decimal("0.00"), False),
                   (4, 2, 8, dt.date(2025, 1, 1), "revenue", Decimal("1193.10"), True),
                   (4, 9, 8, None, "nan", Decimal("5.00"), True)]
    assert rows(store.read("rejected_files"), "file_id", "reason", order=("file_id",)) == [
        (2, "too_wide"), (3, "missing_columns"), (5, "damaged"), (6, "no_sheet"), (7, "bad_xml"), (8, "empty")]
    assert rows(csv_read_errors(inbox), "file_id", "line_no", "reason", "fields", "header_fields") == [
        (2, 3, "too_wide", 3, 2)]
    assert rows(xlsx_read_errors(inbox), "file_id", "reason", order=("file_id",)) == [
        (5, "damaged"), (6, "no_sheet"), (7, "bad_xml"), (8, "empty")]
