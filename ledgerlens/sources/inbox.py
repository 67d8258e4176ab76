"""Ledger files just received, kept as raw bytes in a table: their lines, and what is wrong with them.

Tasks only decode bytes.  CSV content becomes lines and then records (see
``csv_records``), spread over many tasks even if one file is huge; workbooks are
unpacked file by file.  Either way a file becomes rows of cells, and headers, widths
and faults are looked at with ordinary joins and aggregates.

Spark's own CSV source skips over faults that an owner should hear of: another
encoding, a quote never closed, records wider than their header.

Defined results for odd input: null content and files without a record are ``empty``; a
file of another type is ignored; repeated rows are read each.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import REQUIRED_COLUMNS
from ledgerlens.functions.text import file_type, strip_ws
from ledgerlens.sources.csv_ledgers import BYTE_ORDER_MARK, LEDGER_FIELDS
from ledgerlens.sources.csv_records import csv_records, with_header
from ledgerlens.sources.xlsx_ledgers import Unreadable, workbook_rows
from ledgerlens.tasks import ship_with_tasks

LINES_A_BLOCK = 10_000
# A received file: repeated rows share the file_id and differ in ``copy``.
FILE = ("file_id", "copy", "business_id", "file_name")
CELLS = (*FILE, "reason", "line_no", "record_no", "cells")


def _received(files: DataFrame, kind: str) -> DataFrame:
    return (files.filter(file_type(F.col("file_name")) == kind)
            .select("file_id", F.monotonically_increasing_id().alias("copy"), "business_id", "file_name", "content"))


def csv_cells(files: DataFrame, lines_a_block: int = LINES_A_BLOCK) -> DataFrame:
    """The records of all received CSV files; a file that cannot be read has one more row with the reason."""
    received = _received(files, "csv").withColumn("text", F.col("content").cast("string"))
    known = F.coalesce(F.is_valid_utf8("text"), F.lit(True))
    whole = F.when(F.col("text").startswith(BYTE_ORDER_MARK), F.substr("text", F.lit(2))).otherwise(F.col("text"))
    keys = list(FILE[:2])
    lines = (received.filter(known).select(*keys, F.posexplode(F.split(whole, "\n")).alias("nth", "line"))
             .withColumn("block", F.floor(F.col("nth") / lines_a_block)))
    records = csv_records(lines, keys)
    read = records.groupBy(*keys).agg(F.count_if(F.col("cells").isNull()).alias("open"))
    of_file = received.select(*FILE, known.alias("known"))
    reason = F.when(~F.col("known"), "encoding").when(F.col("open") > 0, "open_quote").when(F.col("open").isNull(), "empty")
    faulty = (of_file.join(read, keys, "left").withColumn("reason", reason).filter("reason is not null")
              .select(*FILE, "reason", *[F.lit(None).cast(t).alias(c) for c, t in (
                  ("line_no", "bigint"), ("record_no", "bigint"), ("cells", "array<string>"))]))
    return (records.filter("cells is not null").join(of_file, keys).withColumn("reason", F.lit(None).cast("string"))
            .select(*CELLS).unionByName(faulty))


def sheet_cells(files: DataFrame) -> DataFrame:
    """The rows of the first sheet of all received workbooks, or one row with the reason why there are none."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch.itertuples(index=False):
                try:
                    rows = [(None, number, place, [cells.get(i) for i in range(max(cells, default=-1) + 1)])
                            for place, (number, cells) in enumerate(workbook_rows(file.content), 1)
                            if place == 1 or any(cells.values())]
                except Unreadable as problem:
                    rows = [(problem.reason, None, None, None)]
                yield pd.DataFrame([(*file[:4], *row) for row in rows], columns=list(CELLS), dtype=object)

    return _received(files, "xlsx").mapInPandas(read, "file_id bigint, copy bigint, business_id bigint, file_name string, "
                                                "reason string, line_no bigint, record_no bigint, cells array<string>")


def too_wide(cells: DataFrame) -> DataFrame:
    """Records with more fields than the header of their file."""
    data = with_header(cells.filter("cells is not null"), FILE[:2])
    return data.filter(F.size("cells") > F.size("header"))


def csv_read_errors(files: DataFrame) -> DataFrame:
    """Received CSV files that cannot be read (line_no 0), and records with more fields than their header."""
    cells = csv_cells(files)
    faulty = cells.join(cells.filter("reason is not null").select(*FILE[:2]), list(FILE[:2]), "left_anti")
    shown = lambda rows, line, reason, fields, header: rows.select(
        "file_id", line.cast("int").alias("line_no"), "business_id", "file_name", reason.alias("reason"),
        fields.cast("int").alias("fields"), header.cast("int").alias("header_fields"))
    nothing = F.lit(None)
    return (shown(too_wide(faulty), F.col("line_no"), F.lit("too_wide"), F.size("cells"), F.size("header"))
            .unionByName(shown(cells.filter("reason is not null"), F.lit(0), F.col("reason"), nothing, nothing)))


def xlsx_read_errors(files: DataFrame) -> DataFrame:
    """Received workbooks that cannot be decoded: empty, damaged, no_sheet or bad_xml."""
    return sheet_cells(files).filter("reason is not null").select("file_id", "business_id", "file_name", "reason")


def rejected_files(csv: DataFrame, sheets: DataFrame) -> DataFrame:
    """file_id, copy, business_id, reason of every file that is left out.

    Part of a ledger misleads, so a file with any problem is left out whole.
    """
    both = csv.unionByName(sheets)
    names = F.transform("cells", strip_ws)
    lacking = both.filter("record_no = 1").filter(~F.coalesce(F.arrays_overlap(names, F.array(F.lit(REQUIRED_COLUMNS[0])))
                                                             & F.arrays_overlap(names, F.array(F.lit(REQUIRED_COLUMNS[1]))), F.lit(False)))
    headless = both.groupBy(*FILE[:3]).agg(F.max("record_no").alias("n"), F.max("reason").alias("r")).filter("n is null and r is null")
    order = F.struct(F.col("place"), F.col("reason"))
    ranked = lambda rows, place, reason: rows.select(*FILE[:3], F.lit(place).alias("place"), reason.alias("reason"))
    return (ranked(both.filter("reason is not null"), 1, F.col("reason"))
            .unionByName(ranked(too_wide(csv), 2, F.lit("too_wide")))
            .unionByName(ranked(lacking, 3, F.lit("missing_columns")))
            .unionByName(ranked(headless, 3, F.lit("missing_columns")))
            .groupBy(*FILE[:3]).agg(F.min(order).getField("reason").alias("reason")))


def ledger_cells(cells: DataFrame, rejected: DataFrame) -> DataFrame:
    """file_id, line_no, business_id and the four raw ledger cells of all lines of good files."""
    data = with_header(cells.join(rejected.select(*FILE[:2]), list(FILE[:2]), "left_anti"), FILE[:2])
    names = F.transform("header", strip_ws)
    cell = lambda name: F.get("cells", F.nullif(F.array_position(names, name), F.lit(0)).cast("int") - 1)
    return data.select("file_id", F.col("line_no").cast("int").alias("line_no"), "business_id",
                       *[cell(name.capitalize()).alias(out) for out, name in LEDGER_FIELDS.items()])


ship_with_tasks(__name__)
