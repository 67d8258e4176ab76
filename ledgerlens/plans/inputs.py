"""The input tables of the health check, read from one folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.cleaning import clean_ledger

TABLE_NAMES = ("businesses", "uploads", "ledger_entries", "pdf_pages", "model_replies",
               "report_requests", "industry_norms", "phrases", "inbox_files")


@dataclass
class LedgerInputs:
    """Lazy readers for ``<base_dir>/<table>.parquet``.

    Reading is lazy: each query scans only the columns and row groups its
    plan needs (column pruning and filter pushdown reach the Parquet scan).
    """

    spark: SparkSession
    base_dir: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base_dir.rstrip('/')}/{name}.parquet")

    @property
    def businesses(self) -> DataFrame:
        return self.table("businesses")

    @property
    def uploads(self) -> DataFrame:
        return self.table("uploads")

    @property
    def entries(self) -> DataFrame:
        return self.table("ledger_entries")

    @property
    def pdf_pages(self) -> DataFrame:
        return self.table("pdf_pages")

    @property
    def model_replies(self) -> DataFrame:
        return self.table("model_replies")

    @property
    def report_requests(self) -> DataFrame:
        return self.table("report_requests")

    @property
    def norms(self) -> DataFrame:
        return self.table("industry_norms")

    @property
    def phrases(self) -> DataFrame:
        return self.table("phrases")

    @property
    def inbox_files(self) -> DataFrame:
        return self.table("inbox_files")

    @cached_property
    def ledger(self) -> DataFrame:
        """The clean ledger, as a lazy plan over the raw tables."""
        return clean_ledger(self.uploads, self.entries)

    def ledger_with(self, *extra: str) -> DataFrame:
        return clean_ledger(self.uploads, self.entries, extra)
