"""File readers: CSV folders with differing headers, workbooks, and PDF page text."""

from __future__ import annotations

import gzip
import io
import zipfile
from ledgerlens.sources.pdf_text import extract_pdf_text
from ledgerlens.sources.xlsx_ledgers import read_xlsx_ledgers, xlsx_read_errors
from ledgers import rows

# Made-up ledger files for the tests.
CSV_FILES = {
    "11.csv": "Date,Category,Amount,Description\n2025-01-01,Revenue,100,Sales\n2025-01-02,Expense, 7 ,NA\n",
    "12.csv": (" Description , Amount ,Category,Date,Notes\n"
               "\"Rent, shop\",\"1,200\",Expense,2025-01-02,x\n\n"
               "null,5,expense,,\n"),
    "13.csv": "Category,Amount\n",
    "14.csv": "Date,Category,Amount,Description\n2025-01-03,Expense,7,\"two\nlines\"\n2025-01-04,Revenue,1,x,extra\n",
}


def _workbook(rows_: list[list], shared_every_other: bool = True) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared, xml_rows = [], []
    for r, values in enumerate(rows_, start=1):
        cells = []
        for c, v in enumerate(values):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, int):
                cells.append(f'<c r="{ref}" s="1"><v>{v}</v></c>')
            elif shared_every_other and r % 2:
                shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="A" sheetId="1" r:id="rId1"/><sheet name="B" sheetId="2" r:id="rId2"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId2" Type="{rel}/worksheet" Target="worksheets/sheet2.xml"/>'
                   '</Relationships>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{main}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml",
                   f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is>'
                   '</c></row></sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">'
                   + "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{main}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
                   '</cellXfs></styleSheet>')
    return buf.getvalue()


def test_workbooks_first_sheet_only(spark, tmp_path):
    book = _workbook([["Category", " Amount ", "Date", "Description"],
                      ["Revenue", "100", 45658, "Sales"],          # 45658 is 2025-01-01 as a date serial
                      ["Expense", "N/A", "4/9/2025", None],
                      [None, None, None, None],
                      ["Expense", " 12.5 ", None, "Rent"]])
    (tmp_path / "21.xlsx").write_bytes(book)
    (tmp_path / "22.XLSX").write_bytes(b"not a zip file")
    got = rows(read_xlsx_ledgers(spark, str(tmp_path)), "upload_id", "line_no", "date_text", "category_text",
               "amount_text", "description", order=("line_no",))
    assert got == [(21, 2, "2025-01-01", "Revenue", "100", "Sales"),
                   (21, 3, "4/9/2025", "Expense", None, None),
                   (21, 5, None, "Expense", " 12.5 ", "Rent")]
    assert [u for (u,) in rows(xlsx_read_errors(spark, str(tmp_path)), "upload_id")] == [22]


def test_pdf_pages_joined_in_order(spark):
    uploads = spark.createDataFrame(
        [(1, 1, "statement.PDF", None, 1, None), (2, 1, "scan.pdf", None, 1, None), (3, 1, "a.csv", None, 1, "x")],
        "upload_id bigint, business_id bigint, file_name string, uploaded_at timestamp_ntz, "
        "byte_size bigint, header_line string")
    long_page = "अ" * 2990 + "\n" + "z" * 20
    pages = spark.createDataFrame([(1, 2, "second"), (1, 1, long_page), (1, 3, None), (2, 1, ""), (3, 1, "csv")],
                                  "upload_id bigint, page_no int, page_text string")
    got = {r["upload_id"]: r for r in extract_pdf_text(uploads, pages).collect()}
    assert set(got) == {1, 2}
    assert got[1]["text"] == long_page + "second"
    assert got[1]["preview"] == (long_page + "second")[:3000]
    assert (got[1]["n_pages"], got[1]["n_text_pages"]) == (3, 2)
    assert (got[2]["text"], got[2]["n_pages"], got[2]["n_text_pages"]) == ("", 1, 0)
