"""Structured Streaming: keep the clean ledger, monthly summary and scorecard current.

Ledger lines arrive continuously into the entries folder (a file source),
uploads are a static table.  Each stream:

* drops redelivered copies by entry_id, however late a copy comes and
  whatever loaded_at it carries.  No line is dropped for being late, so there
  is no watermark; the ids seen so far are kept in RocksDB on the executors'
  disks and in the checkpoint, not in memory;
* keeps only lines of accepted uploads (a stream-static semi join) and types
  them with the batch cleaning rules, before they move to where copies are dropped.

Aggregation state is keyed by business (and month) and never evicted, so a line
about an old month still updates it.

Sinks are restart-safe: the clean ledger uses the file sink (exactly once
through its commit log); aggregates are written in update mode by
``foreachBatch`` as an append-only change log tagged with the batch id, and
readers take the newest row per key.  A batch replayed after a failure writes
identical rows with the same batch id, so replays never double count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import EXPENSE, MONEY_SUM, REVENUE
from ledgerlens.functions import month_label, month_start
from ledgerlens.operators.cleaning import CLEAN_COLUMNS, clean_lines
from ledgerlens.operators.scoring import SCORECARD_COLUMNS, scorecard_from_totals
from ledgerlens.plans.ingest import run_scope
from ledgerlens.sinks.tables import workspace_dir
from ledgerlens.sources.uploads import accepted_uploads

# Bump when the layout of a stream's state or sink changes, so a new layout
# never resumes from an old checkpoint.
STREAM_LAYOUT = "v3"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_root(spark: SparkSession, base_dir: str, name: str) -> str:
    return f"{workspace_dir(spark)}/streams/{run_scope(base_dir)}/{name}-{STREAM_LAYOUT}"


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of a Parquet folder, or of one file in it, as files arrive."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        # A single local file: watch its folder for files of that name.
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def clean_line_stream(spark: SparkSession, entries_path: str, uploads: DataFrame,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of clean ledger lines (with loaded_at) from an entries folder."""
    raw = parquet_stream(spark, entries_path, max_files_per_trigger)
    accepted = accepted_uploads(uploads).select("upload_id")
    lines = clean_lines(raw.join(accepted, "upload_id", "left_semi"), extra=("loaded_at",))
    return lines.dropDuplicates(["entry_id"])


def _run(spark: SparkSession, writer, root: str) -> None:
    """Processes everything available now, then stops; a rerun resumes from the checkpoint."""
    before = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:  # A query copies the settings when it starts.
        query = writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_PROVIDER, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest version of each key in a change log written by ``_upsert_log``."""
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in log.columns if c not in keys]),
                                             F.col("_batch")).alias("_v"))
    return newest.select(*keys, "_v.*").drop("_batch")


def _upsert_log(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
    return write


def run_to_log(spark: SparkSession, changes: DataFrame, root: str) -> DataFrame:
    """Runs a stream of updated keys over what has arrived and returns the log of all its changes."""
    _run(spark, changes.writeStream.outputMode("update").foreachBatch(_upsert_log(f"{root}/changes")), root)
    return spark.read.parquet(f"{root}/changes")


def clean_ledger_stream(spark: SparkSession, entries_path: str, uploads: DataFrame, root: str) -> DataFrame:
    """Runs the clean-ledger stream over what has arrived and returns the table so far."""
    lines = clean_line_stream(spark, entries_path, uploads)
    _run(spark, lines.writeStream.format("parquet").option("path", f"{root}/data").outputMode("append"), root)
    return spark.read.parquet(f"{root}/data").select(*CLEAN_COLUMNS)


def _side(category: str):
    return F.coalesce(F.sum(F.when(F.col("category") == category, F.col("amount"))), F.lit(0)).cast(MONEY_SUM)


def monthly_summary_stream(spark: SparkSession, entries_path: str, uploads: DataFrame, root: str) -> DataFrame:
    """Runs the monthly-summary stream over what has arrived and returns the current months."""
    lines = clean_line_stream(spark, entries_path, uploads)
    monthly = (lines.filter(F.col("txn_date").isNotNull())
               .groupBy("business_id", month_start(F.col("txn_date")).alias("month"))
               .agg(_side(REVENUE).alias("revenue"), _side(EXPENSE).alias("expense")))
    current = latest_per_key(run_to_log(spark, monthly, root), ["business_id", "month"])
    return current.select("business_id", "month", month_label(F.col("month")).alias("month_label"),
                          "revenue", "expense",
                          (F.col("revenue") - F.col("expense")).cast(MONEY_SUM).alias("net"))


def scorecard_stream(spark: SparkSession, entries_path: str, uploads: DataFrame, root: str) -> DataFrame:
    """Runs the scorecard stream over what has arrived and returns the current scorecards."""
    lines = clean_line_stream(spark, entries_path, uploads)
    totals = (lines.groupBy("business_id")
              .agg(_side(REVENUE).alias("revenue"), _side(EXPENSE).alias("expense")))
    current = latest_per_key(run_to_log(spark, totals, root), ["business_id"])
    current = current.withColumn("net", (F.col("revenue") - F.col("expense")).cast(MONEY_SUM))
    return scorecard_from_totals(current).select(*SCORECARD_COLUMNS)


def _inputs(spark: SparkSession, base_dir: str) -> tuple[str, DataFrame]:
    return f"{base_dir}/ledger_entries.parquet", spark.read.parquet(f"{base_dir}/uploads.parquet")


def ledger_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleans ledger lines as they arrive into the streaming clean ledger table."""
    entries, uploads = _inputs(spark, base_dir)
    return clean_ledger_stream(spark, entries, uploads, stream_root(spark, base_dir, "clean_ledger"))


def streaming_monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue, expense and net per business, updated as lines (even very late ones) arrive."""
    entries, uploads = _inputs(spark, base_dir)
    return monthly_summary_stream(spark, entries, uploads, stream_root(spark, base_dir, "monthly_summary"))


def streaming_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every business's scorecard, updated as lines arrive."""
    entries, uploads = _inputs(spark, base_dir)
    return scorecard_stream(spark, entries, uploads, stream_root(spark, base_dir, "scorecard"))
