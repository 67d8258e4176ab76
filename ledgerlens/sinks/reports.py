"""Report files: UTF-8 text and text-only A4 PDF documents.

Each text report is its own file in its own folder, written by the task that
holds its row.  PDF rendering is a per-report byte layout (built-in
Helvetica, like the product's own PDFs), done in ``mapInPandas`` over the
already split pages; the documents are stored as a binary column in Parquet,
the only binary file format Spark writes at scale.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.reports import CHARS_PER_LINE, safe_file_stem
from ledgerlens.tasks import ship_with_tasks

# A4 in points, and the text layout of a page: left margin, first baseline, leading.
PAGE_WIDTH = 595.2756
PAGE_HEIGHT = 841.8898
LEFT = 40
TOP_OFFSET = 50
LEADING = 14


def _pdf_escape(line: str) -> bytes:
    raw = line.encode("cp1252", errors="replace")
    return raw.replace(b"\\", b"\\\\").replace(b"(", b"\\(").replace(b")", b"\\)")


def render_pdf(pages: list[list[str]]) -> bytes:
    """A minimal PDF 1.4 document with one text page per list of lines.

    Characters outside Windows-1252 are replaced, as a built-in font has no glyphs
    for other scripts.
    """
    objects: list[bytes] = []
    n_pages = max(len(pages), 1)
    pages = pages or [[]]
    page_ids = [4 + 2 * i for i in range(n_pages)]
    objects.append(b"<< /Type /Catalog /Pages 2 0 R >>")
    kids = b" ".join(b"%d 0 R" % pid for pid in page_ids)
    objects.append(b"<< /Type /Pages /Kids [%s] /Count %d >>" % (kids, n_pages))
    objects.append(b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica /Encoding /WinAnsiEncoding >>")
    for i, lines in enumerate(pages):
        stream = [b"BT /F1 10 Tf %d TL %d %.4f Td" % (LEADING, LEFT, PAGE_HEIGHT - TOP_OFFSET)]
        for j, line in enumerate(lines):
            stream.append((b"(" if j == 0 else b"T* (") + _pdf_escape(line[:CHARS_PER_LINE]) + b") Tj")
        stream.append(b"ET")
        content = b"\n".join(stream)
        objects.append(b"<< /Type /Page /Parent 2 0 R /MediaBox [0 0 %.4f %.4f] "
                       b"/Resources << /Font << /F1 3 0 R >> >> /Contents %d 0 R >>"
                       % (PAGE_WIDTH, PAGE_HEIGHT, page_ids[i] + 1))
        objects.append(b"<< /Length %d >>\nstream\n" % len(content) + content + b"\nendstream")
    out = bytearray(b"%PDF-1.4\n")
    offsets = []
    for num, body in enumerate(objects, start=1):
        offsets.append(len(out))
        out += b"%d 0 obj\n" % num + body + b"\nendobj\n"
    xref = len(out)
    out += b"xref\n0 %d\n0000000000 65535 f \n" % (len(objects) + 1)
    for off in offsets:
        out += b"%010d 00000 n \n" % off
    out += b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (len(objects) + 1, xref)
    return bytes(out)


def pages_in(pdf: Column) -> Column:
    """How many pages a document of ``render_pdf`` has, counted in its bytes."""
    return F.regexp_count(F.decode(pdf, "ISO-8859-1"), F.lit("\n<< /Type /Page /Parent ")).cast("int")


PDF_SCHEMA = "key bigint, n_pages int, pdf binary"
# Documents whose lines a Python task holds as objects at a time.
DOCS_AT_ONCE = 200
# How Spark names the folder of a null key.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def pdf_documents(pages: DataFrame, key: str = "request_id") -> DataFrame:
    """key, file_name-free PDF bytes from ``report_pages`` rows (key, page, line_no, text).

    Pages are gathered per report (a report has a bounded number of lines)
    and rendered in Python tasks, one document per row.
    """
    per_doc = (pages.groupBy(key)
               .agg(F.sort_array(F.collect_list(F.struct("page", "line_no", "text"))).alias("lines"))
               .select(F.col(key).alias("key"), "lines"))

    return per_doc.mapInArrow(render_documents, PDF_SCHEMA).withColumnRenamed("key", key)


def render_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """key, n_pages and pdf from rows of key and lines, DOCS_AT_ONCE at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, DOCS_AT_ONCE):
            part = batch.slice(at, DOCS_AT_ONCE)
            docs, counts = [], []
            # Whole columns become Python values at once; line by line this takes longer than the rendering.
            lines = part.column("lines")
            items = pa.Table.from_struct_array(lines.flatten())
            numbered = zip(items.column("page").to_pylist(), items.column("text").to_pylist())
            for length in lines.value_lengths().to_pylist():
                by_page: dict[int, list[str]] = {}
                for page, text in islice(numbered, length or 0):
                    by_page.setdefault(page, []).append(text or "")
                ordered = [by_page[p] for p in sorted(by_page)]
                docs.append(render_pdf(ordered))
                counts.append(len(ordered))
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(counts, pa.int32()), pa.array(docs, pa.binary())],
                                             names=["key", "n_pages", "pdf"])


def _shared_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as a folder of the file system that all machines mount, or None if it lies in another store."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _write_files(reports: DataFrame, folder: str, key: str) -> None:
    """One file per report by plain file calls.

    Spark's writer starts a process for every file and folder on a mounted file system, to set permissions.
    Folders made in one parent wait for each other, so each task makes them in a folder of its own and moves
    them into place with their file.  A report thus appears when it is complete, and a repeated task replaces
    it by the same text.
    """
    os.makedirs(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = os.path.join(folder, f"_{uuid.uuid4().hex}")
        os.mkdir(own)
        unfinished = os.path.join(own, "report")
        for batch in batches:
            for name, text in zip(batch.column(key), batch.column("text")):
                value = quote(str(name.as_py()), safe=" ") if name.is_valid else NULL_FOLDER
                content = (text.as_py() or "").encode() + b"\n"
                place = os.path.join(folder, f"{key}={value}")
                # Different reports of one key keep files of their own.
                file_name = f"report-{zlib.crc32(content):08x}.txt"
                os.mkdir(unfinished)
                with open(os.path.join(unfinished, file_name), "wb") as file:
                    file.write(content)
                try:
                    os.rename(unfinished, place)
                except OSError:  # The key has a folder with a report already.
                    os.replace(os.path.join(unfinished, file_name), os.path.join(place, file_name))
                    os.rmdir(unfinished)
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], names=["files"])
        os.rmdir(own)

    reports.mapInArrow(write, "files bigint").agg(F.sum("files")).collect()
    with open(os.path.join(folder, "_SUCCESS"), "wb"):
        pass


def write_text_reports(reports: DataFrame, out_dir: str, key: str = "request_id") -> DataFrame:
    """Writes one UTF-8 file per report under ``out_dir/<key>=<id>/``.

    Returns what was written, one row per report: key, file_name (a safe
    name from the company), the report's folder and its size in bytes (the
    text and its final newline).  The manifest comes from the reports
    themselves, so no folder listing is needed however many reports there are.
    """
    spark = reports.sparkSession
    writers = max(spark.sparkContext.defaultParallelism,
                  int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Writing a file costs far more than its bytes, so reports are spread over
    # every core (a fixed count: adaptive execution would merge these small
    # rows back into one task); each report still lands in exactly one task.
    spread = reports.select(key, "text").repartition(writers, key)
    folder = _shared_folder(spark, out_dir)
    if folder:
        _write_files(spread, folder, key)
    else:
        # Tasks put their own files in place; by default one thread would do it for all at the end.
        (spread.write.mode("errorifexists").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
         .partitionBy(key).text(out_dir))
    return reports.select(
        key, F.concat(safe_file_stem(F.col("company_name")), F.lit("_report.txt")).alias("file_name"),
        F.concat(F.lit(f"{out_dir.rstrip('/')}/{key}="), F.col(key).cast("string")).alias("folder"),
        (F.octet_length("text") + 1).cast("bigint").alias("bytes"))


def read_text_reports(spark, out_dir: str) -> DataFrame:
    """Reads written text reports back: key column and the whole text of each file."""
    return spark.read.text(out_dir, wholetext=True).withColumnRenamed("value", "text")


def write_pdf_reports(reports: DataFrame, pages: DataFrame, out_dir: str, key: str = "request_id") -> DataFrame:
    """Renders and writes each report's PDF (Parquet with a binary column); returns it read back."""
    docs = pdf_documents(pages, key)
    names = reports.select(key, F.concat(safe_file_stem(F.col("company_name")), F.lit("_report.pdf"))
                           .alias("file_name"))
    docs.join(names, key).select(key, "file_name", "n_pages", "pdf").write.mode("errorifexists").parquet(out_dir)
    return reports.sparkSession.read.parquet(out_dir)


ship_with_tasks(__name__)
