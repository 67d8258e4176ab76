"""Streams and incremental loads: arrivals in several batches, late lines, redelivery, restarts."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F

import frames
from ledgerlens.operators.cleaning import CLEAN_COLUMNS, clean_ledger
from ledgerlens.plans import ingest
from ledgerlens.plans.reference_sql import reference_sql
from ledgerlens.sinks.tables import TableStore
from ledgerlens.streaming import jobs as st
from ledgers import rows, tables

T0 = dt.datetime(2025, 3, 1, 9, 0, 0)


def _arrivals(spark):
    """Three arrivals of made-up lines for two businesses; the last brings a very late
    line for January and a redelivered copy of a line from the first arrival."""
    uploads, first = tables(spark, {1: [("2025-01-05", "Revenue", "100", "a"), ("2025-01-06", "Expense", "40", "b")],
                                    2: [("2025-02-01", "Revenue", "10", "c")]}, loaded_at=T0)
    second = first.filter("entry_id = 3").withColumn("entry_id", F.lit(10).cast("bigint")) \
        .withColumn("amount_text", F.lit("5")).withColumn("date_text", F.lit("2025-02-20")) \
        .withColumn("loaded_at", F.lit(T0 + dt.timedelta(days=30)))
    late = first.filter("entry_id = 1").withColumn("entry_id", F.lit(11).cast("bigint")) \
        .withColumn("amount_text", F.lit("1000")).withColumn("loaded_at", F.lit(T0 + dt.timedelta(days=400)))
    # Copies of earlier lines, one with a new loading time, and a line loaded long before the others.
    copies = second.unionByName(first.filter("entry_id = 2").withColumn("loaded_at", F.lit(T0 + dt.timedelta(days=401))))
    old = first.filter("entry_id = 3").withColumn("entry_id", F.lit(12).cast("bigint")) \
        .withColumn("amount_text", F.lit("2")).withColumn("loaded_at", F.lit(T0 - dt.timedelta(days=90)))
    return uploads, [first, second, late.unionByName(copies).unionByName(old)]


def test_streams_update_with_late_lines_and_ignore_copies(spark, tmp_path):
    uploads, batches = _arrivals(spark)
    entries = tmp_path / "entries"
    roots = {k: str(tmp_path / k) for k in ("ledger", "monthly", "card")}
    for i, batch in enumerate(batches):
        batch.coalesce(1).write.parquet(str(entries / f"arrival={i}"))
        ledger = st.clean_ledger_stream(spark, str(entries), uploads, roots["ledger"])
        monthly = st.monthly_summary_stream(spark, str(entries), uploads, roots["monthly"])
        card = st.scorecard_stream(spark, str(entries), uploads, roots["card"])
    assert sorted(r[0] for r in ledger.select("entry_id").collect()) == [1, 2, 3, 10, 11, 12]
    got = rows(monthly, "business_id", "month", "revenue", "expense", order=("business_id", "month"))
    assert got == [(1, dt.date(2025, 1, 1), Decimal("1100.00"), Decimal("40.00")),
                   (2, dt.date(2025, 2, 1), Decimal("17.00"), Decimal("0.00"))]
    assert rows(card, "business_id", "revenue", "risk_level", order=("business_id",)) == [
        (1, Decimal("1100.00"), "Low Risk"), (2, Decimal("17.00"), "Low Risk")]
    again = st.scorecard_stream(spark, str(entries), uploads, roots["card"])  # a restart adds nothing
    assert rows(again, "business_id", "revenue", order=("business_id",)) == [
        (1, Decimal("1100.00")), (2, Decimal("17.00"))]


def test_streamed_lines_are_typed_before_copies_are_dropped(spark, tmp_path):
    # Made-up lines with empty and odd cells and without a business, every line sent twice.
    uploads, entries = tables(spark, {1: [(None, None, None, None), ("2025-02-30", "\tRevenue", "1e2", "NA")]})
    lines = entries.unionByName(entries.withColumns({"entry_id": F.lit(9).cast("bigint"), "business_id": F.lit(None).cast("bigint")}).limit(1))
    path = str(tmp_path / "entries")
    lines.unionByName(lines).write.parquet(path)
    node = st.clean_line_stream(spark, path, uploads)._jdf.queryExecution().analyzed()
    while node.nodeName() != "Deduplicate":
        node = node.children().apply(0)
    moved = {node.output().apply(i).name() for i in range(node.output().size())}
    assert moved == {*CLEAN_COLUMNS, "loaded_at"}
    got = st.clean_ledger_stream(spark, path, uploads, str(tmp_path / "ledger"))
    assert rows(got, *CLEAN_COLUMNS, order=("entry_id",)) == rows(clean_ledger(uploads, lines), *CLEAN_COLUMNS, order=("entry_id",))


def test_incremental_runs_equal_one_full_ingest(spark, odd_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    cutoffs = ["2024-01-01 00:00:00", "2025-06-01 00:00:00", "2025-06-01 00:00:00", None]
    for cut in cutoffs:
        out = ingest.incremental_load(spark, odd_dir, store, up_to=cut)
    # A stopped run leaves an uncommitted segment that nobody reads.
    out.limit(5).write.parquet(str(tmp_path / "store" / ingest.INCREMENTAL_LEDGER / "segment=stopped-run"))
    out = ingest.incremental_load(spark, odd_dir, store)
    cols, actual = frames.spark_rows(out)
    expected = frames.duck_rows(frames.duck_for(odd_dir), reference_sql("ingest_ledger_uploads"), cols)
    assert not frames.compare(actual, expected)
    assert len(store.segments(ingest.INCREMENTAL_LEDGER)) == 3


def test_incremental_run_skips_copies_loaded_later(spark, tmp_path):
    uploads, (first, _, _) = _arrivals(spark)
    store, base = TableStore(spark, str(tmp_path / "store")), tmp_path / "tables"
    uploads.write.parquet(f"{base}/uploads.parquet")
    first.write.parquet(f"{base}/ledger_entries.parquet")
    assert ingest.incremental_load(spark, str(base), store).count() == 3
    first.withColumn("loaded_at", F.lit(T0 + dt.timedelta(days=9))).write.mode("append").parquet(
        f"{base}/ledger_entries.parquet")
    assert ingest.incremental_load(spark, str(base), store).count() == 3


def test_ingest_rerun_commits_a_complete_new_version(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = ingest.run_ingest(spark, small_dir, store)
    second = ingest.run_ingest(spark, small_dir, store)
    assert first.count() == second.count()
    assert len(store.versions(ingest.CLEAN_LEDGER)) == 2
    assert store.read(ingest.QUARANTINE).filter("reason is null").count() == 0


def test_reading_some_businesses_prunes_bucket_folders(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    full = ingest.run_ingest(spark, small_dir, store)
    some = [r[0] for r in full.select("business_id").distinct().orderBy("business_id").limit(2).collect()]
    part = ingest.read_clean_ledger(store, some)
    assert part.count() == full.filter(F.col("business_id").isin(some)).count()
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*business_part", plan), plan
