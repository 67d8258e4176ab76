"""Streams for lenders: a grade for every uploaded file, and alerts when a business slips into deficit.

Rows may arrive in any order and any number of batches.  What a stream has learnt is
kept per key, in its checkpoint, and every batch appends the keys it changed to a log
whose newest rows count; so a restart neither loses nor repeats anything.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.config import DEFAULT_THRESHOLDS, EXPENSE, MONEY, MONEY_SUM, REVENUE
from ledgerlens.operators.cleaning import clean_lines
from ledgerlens.operators.scoring import credit_level_col, expense_ratio_col, risk_level_col
from ledgerlens.sources.uploads import accepted_uploads, with_upload_checks
from ledgerlens.streaming.jobs import latest_per_key, parquet_stream, run_to_log, stream_root

LASTING = timedelta(hours=24)


def upload_scores_stream(spark: SparkSession, uploads_path: str, entries_path: str, root: str) -> DataFrame:
    """Runs both streams over what has arrived and returns one graded row per accepted upload.

    Uploads and lines meet in one sum per upload_id, in which lines wait for their upload
    as a subtotal of three numbers, however many they are.
    """
    entry = parquet_stream(spark, entries_path).dropDuplicates(["entry_id"])
    amount = lambda side: F.when(F.col("category") == side, F.col("amount")).otherwise(0).cast(MONEY)
    of_lines = clean_lines(entry).select(
        "upload_id", F.lit(None).cast("bigint").alias("business_id"), F.lit(1).alias("line"),
        amount(REVENUE).alias("revenue"), amount(EXPENSE).alias("expense"))
    zero = F.lit(0).cast(MONEY)
    arrived = with_upload_checks(parquet_stream(spark, uploads_path)).filter("accepted").select(
        "upload_id", "business_id", F.lit(0).alias("line"), zero.alias("revenue"), zero.alias("expense"))
    sums = (of_lines.unionByName(arrived).groupBy("upload_id")
            .agg(F.max("business_id").alias("business_id"), F.sum("line").alias("lines"),
                 F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("expense").cast(MONEY_SUM).alias("expense")))
    log = run_to_log(spark, sums, root)
    known = latest_per_key(log, ["upload_id"]).filter("business_id is not null")
    net, ratio = F.col("revenue") - F.col("expense"), expense_ratio_col(F.col("revenue"), F.col("expense"))
    return known.select("upload_id", "business_id", "lines", "revenue", "expense",
                        risk_level_col(net, ratio, DEFAULT_THRESHOLDS).alias("risk_level"),
                        credit_level_col(net, ratio, DEFAULT_THRESHOLDS).alias("credit_level"))


def _signed() -> Column:
    return (F.when(F.col("category") == REVENUE, F.col("amount")).when(F.col("category") == EXPENSE, -F.col("amount"))
            .otherwise(0))


def lasting_deficits(changes: DataFrame) -> DataFrame:
    """business_id, started_at, ended_at, net of every lasting deficit, from changes (business_id, at, change).

    The balance starts at 0, so time falls into spells of surplus and deficit.  Spells that
    end within a day do not count; a deficit is reported if the spell counted before it is
    a surplus.
    """
    in_time = Window.partitionBy("business_id").orderBy("at")
    summed = changes.groupBy("business_id", "at").agg(F.sum("change").alias("change"))
    balance = summed.withColumn("net", F.sum("change").over(in_time)).withColumn("deficit", F.col("net") < 0)
    turned = F.col("deficit") != F.coalesce(F.lag("deficit").over(in_time), F.lit(False))
    spell = balance.withColumn("start", F.last(F.when(turned, F.col("at")), ignorenulls=True).over(in_time))
    # A null start is the surplus before the first change of sign, which always counts.
    begun = F.col("start").isNull() | (F.col("at") <= F.col("start") + F.lit(LASTING))
    spells = spell.groupBy("business_id", "start", "deficit").agg(F.max_by("net", F.when(begun, F.col("at"))).alias("net"))
    in_order = Window.partitionBy("business_id").orderBy(F.col("start").asc_nulls_first())
    end = F.lead("start").over(in_order)
    counted = (spells.withColumn("end", end)
               .filter(F.col("start").isNull() | F.col("end").isNull() | (F.col("end") > F.col("start") + F.lit(LASTING))))
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    return (counted.withColumn("before", F.coalesce(F.lag("deficit").over(in_order), F.lit(False)))
            .withColumn("ended_at", F.min(F.when(~F.col("deficit"), F.col("start"))).over(later))
            .filter("deficit and not before")
            .select("business_id", F.col("start").alias("started_at"), "ended_at", F.col("net").cast(MONEY_SUM).alias("net")))


def deficit_alerts_stream(spark: SparkSession, entries_path: str, uploads: DataFrame, root: str) -> DataFrame:
    """Runs the stream over what has arrived and returns the alerts that hold so far.

    A redelivered line counts at its earliest loading time, so the stream keeps that time
    per entry; the alerts follow from the balance after each loading time.
    """
    accepted = accepted_uploads(uploads).select("upload_id")
    lines = clean_lines(parquet_stream(spark, entries_path).join(accepted, "upload_id", "left_semi"), ("loaded_at",))
    first = (lines.select("entry_id", "business_id", "loaded_at", _signed().cast(MONEY).alias("change"))
             .filter("change != 0").groupBy("entry_id")
             .agg(F.first("business_id").alias("business_id"), F.min("loaded_at").alias("at"), F.first("change").alias("change")))
    return lasting_deficits(latest_per_key(run_to_log(spark, first, root), ["entry_id"]))


def stream_upload_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every uploaded ledger file graded on its own, with files and lines as two streams."""
    return upload_scores_stream(spark, f"{base_dir}/uploads.parquet", f"{base_dir}/ledger_entries.parquet",
                                stream_root(spark, base_dir, "upload_scores"))


def deficit_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per lasting deficit of a business, as its ledger lines stream in."""
    return deficit_alerts_stream(spark, f"{base_dir}/ledger_entries.parquet", spark.read.parquet(f"{base_dir}/uploads.parquet"),
                                 stream_root(spark, base_dir, "deficit_alerts"))
