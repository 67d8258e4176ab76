"""Reading uploaded Excel workbooks (first sheet, first row as header).

Spark has no spreadsheet source, so workbooks are listed with the
``binaryFile`` source and each file is decoded in a ``mapInPandas`` task with
the standard library (an .xlsx file is a zip of XML parts).  Only the cells
under the Date, Category, Amount and Description headers are kept, as raw
text; shared and inline strings, sparse rows, missing cell references and
dates of both date systems are handled.  A file that cannot be decoded becomes one error row.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.csv_ledgers import KEY_FROM_NAME, LEDGER_FIELDS
from ledgerlens.tasks import ship_with_tasks

MISSING = {"", "NA", "N/A", "null"}
# Built-in number formats that display dates (ECMA-376 part 1, 18.8.30).
BUILTIN_DATE_FORMATS = {14, 15, 16, 17, 22}
# Where these parts lie when the workbook does not say.
USUAL_PARTS = (("sharedStrings", "xl/sharedStrings.xml"), ("styles", "xl/styles.xml"))
XLSX_SCHEMA = ("upload_id bigint, line_no int, date_text string, category_text string, "
               "amount_text string, description string, error string")


class Unreadable(ValueError):
    """A file that cannot be used, with a short ``reason``."""

    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def _col_index(ref: str) -> int:
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el: ET.Element) -> str:
    """The text of a string item, without the reading aids of East Asian scripts."""
    return "".join(t.text or "" for t in [*el.findall("{*}t"), *el.findall("{*}r/{*}t")])


def _open(content: bytes | None) -> zipfile.ZipFile:
    """The archive, once every entry has proved to unpack."""
    if not content:
        raise Unreadable("empty")
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        damaged = z.testzip()
    except Exception:  # each compression method fails in its own way
        damaged = True
    if damaged:
        raise Unreadable("damaged")
    return z


def _xml(z: zipfile.ZipFile, part: str) -> ET.Element:
    try:
        return ET.fromstring(z.read(part))
    except (ET.ParseError, LookupError, ValueError):  # not well-formed, or in an unknown encoding
        raise Unreadable("bad_xml") from None


def _related(z: zipfile.ZipFile, part: str) -> list[tuple[str, str, str]]:
    """(id, kind, part name) of the parts that ``part`` refers to."""
    folder, name = posixpath.split(part)
    listing = posixpath.join(folder, "_rels", f"{name}.rels")
    if listing not in z.namelist():
        return []
    try:
        found = ET.fromstring(z.read(listing)).findall("{*}Relationship")
    except ET.ParseError:
        return []
    return [(r.get("Id", ""), r.get("Type", "").rsplit("/", 1)[-1],
             posixpath.normpath(posixpath.join("/", folder, r.get("Target", ""))).lstrip("/")) for r in found]


def _shows_date(code: str) -> bool:
    """True for a number format with a year, month or day; ``m`` beside hours or seconds means minutes."""
    letters = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search("[yd]", letters)) or ("m" in letters and not re.search("[hs]", letters))


def _date_styles(styles: ET.Element) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    custom = {int(f.get("numFmtId")): _shows_date(f.get("formatCode", "")) for f in styles.findall("{*}numFmts/{*}numFmt")}
    formats = [int(xf.get("numFmtId", "0")) for xf in styles.findall("{*}cellXfs/{*}xf")]
    return {i for i, f in enumerate(formats) if custom.get(f, f in BUILTIN_DATE_FORMATS)}


def _number(text: str) -> str:
    """The shortest decimal text of a stored number: 1193.0999999999999 is 1193.1."""
    try:
        value = Decimal(repr(float(text)))
    except ValueError:
        return text
    return f"{value:f}".removesuffix(".0") if value.is_finite() else text


def _date(text: str, from_1904: bool) -> str:
    """The day a serial number shows; the 1900 system counts a 29 February 1900 that never was."""
    try:
        days = int(float(text))
        first = dt.date(1904, 1, 1) if from_1904 else dt.date(1899, 12, 30 if days > 60 else 31)
        return (first + dt.timedelta(days=days)).isoformat()
    except (ValueError, OverflowError):
        return text


def workbook_rows(content: bytes | None) -> list[tuple[int, dict[int, str]]]:
    """(row number, {column index: cell text}) for the first sheet of a workbook.

    Rows and cells without a reference follow the one before them.  Raises
    Unreadable with reason empty, damaged, no_sheet or bad_xml.
    """
    z = _open(content)
    parts = set(z.namelist())
    main = next((part for _, kind, part in _related(z, "") if kind == "officeDocument"), "xl/workbook.xml")
    if main not in parts:
        raise Unreadable("no_sheet")
    book, related = _xml(z, main), _related(z, main)
    listed = book.find("{*}sheets/{*}sheet")
    ids = [] if listed is None else [value for name, value in listed.items() if name.endswith("}id")]
    path = next((part for rid, _, part in related if rid in ids), None)
    if path not in parts:
        raise Unreadable("no_sheet")
    sheet = _xml(z, path)
    of_kind = {kind: part for kind, part in [*USUAL_PARTS, *(r[1:] for r in related)] if part in parts}
    shared = [_text(si) for si in _xml(z, of_kind["sharedStrings"]).findall("{*}si")] if "sharedStrings" in of_kind else []
    dates = _date_styles(_xml(z, of_kind["styles"])) if "styles" in of_kind else set()
    settings = book.find("{*}workbookPr")
    from_1904 = settings is not None and settings.get("date1904") in ("1", "true")

    def cell_text(c: ET.Element) -> str | None:
        kind, value = c.get("t", "n"), c.findtext("{*}v")
        if kind == "inlineStr":
            inline = c.find("{*}is")
            return None if inline is None else _text(inline)
        if not value:
            return None
        if kind == "s":
            return shared[int(value)] if int(value) < len(shared) else None
        if kind == "b":
            return "TRUE" if value == "1" else "FALSE"
        if kind == "d":
            return value[:10]
        if kind == "n":
            return _date(value, from_1904) if int(c.get("s", "0")) in dates else _number(value)
        return value

    rows, number = [], 0
    for row in sheet.findall("{*}sheetData/{*}row"):
        number, at, cells = int(row.get("r", number + 1)), -1, {}
        for c in row.findall("{*}c"):
            at = _col_index(c.get("r")) if c.get("r") else at + 1
            text = cell_text(c)
            if text is not None:
                cells[at] = text
        rows.append((number, cells))
    return rows


def _ledger_lines(upload_id, content: bytes) -> list[dict]:
    rows = workbook_rows(content)
    if not rows:
        return []
    names = {idx: name.strip() for idx, name in sorted(rows[0][1].items(), reverse=True)}
    # A name in the usual spelling counts before one that differs in case.
    pos = {name.lower(): idx for idx, name in names.items()} | {
        name.lower(): idx for idx, name in names.items() if name.istitle()}
    out = []
    for number, cells in rows[1:]:
        if not cells:
            continue
        rec = {"upload_id": upload_id, "line_no": number, "error": None}
        for field, name in LEDGER_FIELDS.items():
            v = cells.get(pos[name]) if name in pos else None
            rec[field] = None if v is None or v in MISSING else v
        out.append(rec)
    return out


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["upload_id", "line_no", "date_text", "category_text", "amount_text", "description", "error"]
    for pdf in batches:
        for upload_id, content in zip(pdf["upload_id"], pdf["content"]):
            try:
                out = _ledger_lines(upload_id, content)
            except Exception as exc:  # a broken workbook is reported, not raised
                out = [{"upload_id": upload_id, "line_no": None, "error": f"{type(exc).__name__}: {exc}"}]
            yield pd.DataFrame({c: pd.Series([r.get(c) for r in out], dtype=object) for c in cols})


def decode_workbooks(spark: SparkSession, path: str, key_pattern: str = KEY_FROM_NAME) -> DataFrame:
    """Ledger lines and error rows (error not null) of every workbook under ``path``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xX]").load(path)
             .select(F.regexp_extract("path", r"([^/]*)$", 1).alias("_name"), "content")
             .select(F.regexp_extract("_name", key_pattern, 1).try_cast("bigint").alias("upload_id"), "content"))
    return files.mapInPandas(_decode, XLSX_SCHEMA)


def read_xlsx_ledgers(spark: SparkSession, path: str, key_pattern: str = KEY_FROM_NAME) -> DataFrame:
    """upload_id, line_no, date_text, category_text, amount_text, description per data row."""
    return decode_workbooks(spark, path, key_pattern).filter(F.col("error").isNull()).drop("error")


def xlsx_read_errors(spark: SparkSession, path: str, key_pattern: str = KEY_FROM_NAME) -> DataFrame:
    return decode_workbooks(spark, path, key_pattern).filter(F.col("error").isNotNull()).select("upload_id", "error")


ship_with_tasks(__name__)
