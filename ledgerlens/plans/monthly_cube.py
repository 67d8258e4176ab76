"""Monthly totals per business and category, kept current load by load.

All ledger lines loaded on one day are a load.  A run takes the loads since the last
run, recomputes the business months that hold a line of them, and appends these as one
segment of the cube; all other months stay as they were written.  A month's newest
segment counts.  The segment's commit record, written last, names the loads it covers,
so a run that stops midway leaves nothing visible and a repeated run does nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import MONEY_SUM
from ledgerlens.functions import month_start
from ledgerlens.operators.cleaning import clean_ledger
from ledgerlens.plans.ingest import store_for
from ledgerlens.plans.inputs import LedgerInputs
from ledgerlens.sinks.tables import TableStore

CUBE = "monthly_cube"
CUBE_SCHEMA = ("business_id bigint, month date, category string, total decimal(28,2), lines bigint, loads bigint, "
               "last_load date, segment string")
MONTH = ["business_id", "month"]


def changed_months(uploads: DataFrame, entries: DataFrame, after, up_to) -> DataFrame:
    """Cube rows of the business months that hold a line first loaded after one day and up to another.

    ``after`` may be None for the first run.  Only the history of businesses with new
    lines is read beyond the load itself.
    """
    loaded = F.to_date("loaded_at")
    entries = entries.filter(loaded <= F.lit(up_to))
    if after is not None:
        entries = entries.join(entries.filter(loaded > F.lit(after)).select("business_id").distinct(), "business_id", "left_semi")
    parts = (clean_ledger(uploads, entries, ("loaded_at",)).filter("txn_date is not null")
             .groupBy("business_id", month_start(F.col("txn_date")).alias("month"), "category", loaded.alias("load"))
             .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("lines")))
    months = parts.groupBy(*MONTH).agg(F.countDistinct("load").alias("loads"), F.max("load").alias("last_load"))
    if after is not None:
        months = months.filter(F.col("last_load") > F.lit(after))
    totals = parts.groupBy(*MONTH, "category").agg(F.sum("total").cast(MONEY_SUM).alias("total"), F.sum("lines").alias("lines"))
    return totals.join(months, MONTH).select(*MONTH, "category", "total", "lines", "loads", "last_load")


def current_cube(store: TableStore) -> DataFrame:
    """The newest rows of every business month."""
    written = store.read_segments(CUBE, CUBE_SCHEMA, keep_segment=True)
    newest = written.groupBy(*MONTH).agg(F.max("segment").alias("segment"))
    return written.join(newest, [*MONTH, "segment"], "left_semi").drop("segment")


def refresh_cube(uploads: DataFrame, entries: DataFrame, store: TableStore, up_to=None) -> DataFrame:
    """Takes all loads not yet in the cube, or those up to the day ``up_to``, and returns the cube."""
    after = max((s["last_load"] for s in store.segments(CUBE)), default=None)
    if up_to is None:
        up_to = entries.agg(F.max(F.to_date("loaded_at"))).first()[0]
    if up_to is not None and (after is None or str(up_to) > after):
        store.append_segment(CUBE, changed_months(uploads, entries, after, str(up_to)), {"last_load": up_to},
                             rebalance_by=["business_id"])
    return current_cube(store)


def refresh_monthly_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals per business and category, after the loads since the last run."""
    i = LedgerInputs(spark, base_dir)
    return refresh_cube(i.uploads, i.entries, store_for(spark, base_dir))
