"""Batch jobs that materialise the clean ledger and the scorecard.

``ingest_ledger_uploads`` is the entry job of the health check: it triages
uploads (rejected ones go to a quarantine table with their reason), cleans
the lines of accepted uploads and writes the clean ledger partitioned by a
bounded business bucket.  ``incremental_ledger_load`` keeps the same table
current by loading only lines that arrived after the last completed run.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import CLEAN_COLUMNS, clean_ledger, typed_cells
from ledgerlens.operators.scoring import SCORECARD_COLUMNS, business_scorecard
from ledgerlens.plans.inputs import LedgerInputs
from ledgerlens.sinks.tables import TableStore, business_part, workspace_dir
from ledgerlens.sources.inbox import csv_cells, ledger_cells, rejected_files, sheet_cells
from ledgerlens.sources.uploads import rejected_uploads

CLEAN_LEDGER = "clean_ledger"
QUARANTINE = "rejected_uploads"
SCORECARD = "scorecard"
INCREMENTAL_LEDGER = "clean_ledger_incremental"
BUSINESS_PARTS = 64

CLEAN_SCHEMA = ("entry_id bigint, upload_id bigint, business_id bigint, line_no int, txn_date date, "
                "category string, amount decimal(18,2), amount_valid boolean, description string")
INCREMENTAL_SCHEMA = CLEAN_SCHEMA + ", business_part int"


def run_scope(base_dir: str) -> str:
    """A folder name per input folder, so jobs over different inputs never mix."""
    stem = re.sub(r"[^A-Za-z0-9._-]", "_", base_dir.rstrip("/").rsplit("/", 1)[-1]) or "root"
    digest = hashlib.sha1(base_dir.encode("utf-8")).hexdigest()[:10]
    return f"{stem}-{digest}"


def store_for(spark: SparkSession, base_dir: str) -> TableStore:
    return TableStore(spark, f"{workspace_dir(spark)}/tables/{run_scope(base_dir)}")


def write_clean_ledger(store: TableStore, ledger: DataFrame, name: str = CLEAN_LEDGER) -> DataFrame:
    """Writes a clean ledger partitioned by business bucket, sorted by business inside files."""
    out = ledger.withColumn("business_part", business_part(BUSINESS_PARTS))
    written = store.write(name, out, partition_by=["business_part"], rebalance_by=["business_part"],
                          sort_by=["business_part", "business_id", "entry_id"])
    return written.select(*CLEAN_COLUMNS)


def read_clean_ledger(store: TableStore, business_ids: list[int] | None = None) -> DataFrame:
    """The newest written clean ledger, optionally only some businesses.

    For a list of businesses, their bucket numbers are computed with the same
    hash as the writer, so partition pruning reads only those bucket folders,
    and the business_id filter is pushed into the Parquet scan, where files
    sorted by business make row-group statistics effective.
    """
    table = store.read(CLEAN_LEDGER)
    if business_ids is None:
        return table.select(*CLEAN_COLUMNS)
    ids = store.spark.createDataFrame([(int(b),) for b in business_ids], "business_id bigint")
    parts = sorted({r[0] for r in ids.select(business_part(BUSINESS_PARTS)).collect()})
    return (table.filter(F.col("business_part").isin(parts) & F.col("business_id").isin(list(business_ids)))
            .select(*CLEAN_COLUMNS))


def run_ingest(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Triage uploads, quarantine rejected ones, write and return the clean ledger table."""
    inputs = LedgerInputs(spark, base_dir)
    store = store or store_for(spark, base_dir)
    store.write(QUARANTINE, rejected_uploads(inputs.uploads))
    return write_clean_ledger(store, clean_ledger(inputs.uploads, inputs.entries, whole_lines=True))


def load_inbox(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean lines of newly received files, written as a table; rejected files go to another, with their reason."""
    store = store or store_for(spark, base_dir)
    files = LedgerInputs(spark, base_dir).inbox_files
    csv, sheets = store.write("inbox_csv", csv_cells(files)), store.write("inbox_sheets", sheet_cells(files))
    rejected = store.write("rejected_files", rejected_files(csv, sheets))
    return store.write("inbox_ledger", ledger_cells(csv.unionByName(sheets), rejected).select(
        "file_id", "line_no", "business_id", *typed_cells()))


def run_scorecard(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Ingest first, then score the written clean ledger and write the scorecard table."""
    store = store or store_for(spark, base_dir)
    ledger = run_ingest(spark, base_dir, store)
    return store.write(SCORECARD, business_scorecard(ledger).select(*SCORECARD_COLUMNS))


def incremental_load(spark: SparkSession, base_dir: str, store: TableStore | None = None,
                     up_to=None) -> DataFrame:
    """Appends the clean form of lines loaded after the last completed run, up to ``up_to``.

    Each run covers the loaded_at window (previous high-water mark, up_to].
    Its rows are written as a new segment and only then is the segment's
    commit record (with the new high-water mark) written, so a run stopped
    midway leaves nothing visible and its rerun starts from the same mark.
    Copies of an entry are removed inside the window and against the entries
    already in the table.  Lines of rejected uploads never enter.  Returns the
    whole table after the run.
    """
    inputs = LedgerInputs(spark, base_dir)
    store = store or store_for(spark, base_dir)
    segments = store.segments(INCREMENTAL_LEDGER)
    marks = [s["high_water"] for s in segments if s.get("high_water")]
    low = max(marks) if marks else None
    entries = inputs.entries
    ts_type = entries.schema["loaded_at"].dataType.simpleString()
    if up_to is None:
        up_to = entries.agg(F.max("loaded_at")).first()[0]
    if up_to is not None and (low is None or str(up_to) > low):
        window = entries.filter(F.col("loaded_at") <= F.lit(str(up_to)).cast(ts_type))
        if low is not None:
            window = window.filter(F.col("loaded_at") > F.lit(low).cast(ts_type))
        rows = clean_ledger(inputs.uploads, window).withColumn(
            "business_part", business_part(BUSINESS_PARTS))
        if segments:
            loaded = store.read_segments(INCREMENTAL_LEDGER, INCREMENTAL_SCHEMA)
            rows = rows.join(loaded.select("business_part", "business_id", "entry_id"),
                             ["business_part", "business_id", "entry_id"], "left_anti")
        store.append_segment(INCREMENTAL_LEDGER, rows, {"high_water": str(up_to), "low_water": low or ""},
                             partition_by=["business_part"], rebalance_by=["business_part"])
    return store.read_segments(INCREMENTAL_LEDGER, INCREMENTAL_SCHEMA).select(*CLEAN_COLUMNS)
