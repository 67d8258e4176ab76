"""Upload triage: file type, header names and the ledger acceptance check.

Every uploaded file is one row of ``uploads`` with its name and, for
spreadsheets, the header row as written.  These operators decide which files
the ledger job reads, which it rejects (and why), and which are documents.
All of them are narrow projections of the uploads table, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DOCUMENT_FILE_TYPES, LEDGER_FILE_TYPES, REQUIRED_COLUMNS
from ledgerlens.functions.text import file_type, header_names, strip_ws


def _names_or_empty(header_line: Column) -> Column:
    return F.coalesce(header_names(header_line), F.array().cast("array<string>"))


def _missing_required(names: Column) -> Column:
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return F.filter(required, lambda c: ~F.array_contains(names, c))


def with_upload_checks(uploads: DataFrame) -> DataFrame:
    """Adds file_type, is_spreadsheet, header names and the acceptance flag."""
    names = _names_or_empty(F.col("header_line"))
    ft = file_type(F.col("file_name"))
    return (uploads
            .withColumn("file_type", ft)
            .withColumn("_names", names)
            .withColumn("is_spreadsheet", F.coalesce(ft.isin(*LEDGER_FILE_TYPES), F.lit(False)))
            .withColumn("missing_required", _missing_required(F.col("_names")))
            .withColumn("accepted", F.col("is_spreadsheet") & (F.size("missing_required") == 0))
            .withColumn("has_date", F.array_contains("_names", "Date"))
            .withColumn("has_description", F.array_contains("_names", "Description")))


def accepted_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads the ledger job reads: csv or xlsx with Category and Amount in the header.

    Columns: upload_id, business_id, has_date, has_description.
    """
    return (with_upload_checks(uploads)
            .filter(F.col("accepted"))
            .select("upload_id", "business_id", "has_date", "has_description"))


def upload_manifest(uploads: DataFrame) -> DataFrame:
    """Every upload with its detected type and whether the ledger job reads it.

    status: ledger, rejected, document or unsupported; reason says why a file
    is rejected (no_header, missing_columns) or unsupported (file_type);
    missing lists the required header names a spreadsheet lacks.
    """
    u = with_upload_checks(uploads)
    blank_header = F.col("header_line").isNull() | (strip_ws(F.col("header_line")) == "")
    is_doc = F.coalesce(F.col("file_type").isin(*DOCUMENT_FILE_TYPES), F.lit(False))
    status = (F.when(F.col("accepted"), "ledger")
               .when(F.col("is_spreadsheet"), "rejected")
               .when(is_doc, "document")
               .otherwise("unsupported"))
    reason = (F.when(F.col("accepted") | is_doc, F.lit(None).cast("string"))
               .when(F.col("is_spreadsheet"), F.when(blank_header, "no_header").otherwise("missing_columns"))
               .otherwise("file_type"))
    return u.select(
        "upload_id", "business_id", "file_type",
        status.alias("status"), reason.alias("reason"),
        F.when(F.col("is_spreadsheet"), F.col("missing_required")).alias("missing"))


def rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Spreadsheet uploads that fail the header check, with their reason (the quarantine)."""
    return (upload_manifest(uploads)
            .filter(F.col("status") == "rejected")
            .join(uploads.select("upload_id", "file_name", "header_line"), "upload_id")
            .select("upload_id", "business_id", "file_name", "header_line", "reason", "missing"))


def normalize_headers(uploads: DataFrame) -> DataFrame:
    """Spreadsheet header names with surrounding white space removed, case kept."""
    u = with_upload_checks(uploads).filter(F.col("is_spreadsheet") & F.col("header_line").isNotNull())
    return u.select("upload_id", F.col("_names").alias("names"),
                    F.size("_names").cast("int").alias("n_names"))


def validate_columns(uploads: DataFrame) -> DataFrame:
    """Required Category and Amount, optional Date and Description, per spreadsheet upload."""
    return (with_upload_checks(uploads)
            .filter(F.col("is_spreadsheet"))
            .select("upload_id", "accepted", "missing_required", "has_date", "has_description"))
