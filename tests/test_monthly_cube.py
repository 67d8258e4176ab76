"""The monthly cube after any series of loads equals a full rebuild, and rewrites only touched months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import frames
from ledgerlens.plans.monthly_cube import CUBE, CUBE_SCHEMA, refresh_cube
from ledgerlens.plans.reference_sql import reference_sql
from ledgerlens.sinks.tables import TableStore
from ledgers import rows, tables

DAY = dt.datetime(2025, 3, 1, 9, 0)


def _entry(first, entry_id, days, **changed):
    made = first.filter("entry_id = 1").withColumn("entry_id", F.lit(entry_id).cast("bigint"))
    made = made.withColumn("loaded_at", F.lit(DAY + dt.timedelta(days=days)))
    for column, value in changed.items():
        made = made.withColumn(column, F.lit(value))
    return made


def test_only_touched_months_are_written(spark, tmp_path):
    uploads, first = tables(spark, {1: [("2025-01-05", "Revenue", "100", "a"), ("2025-02-06", "Expense", "40", "b")],
                                    2: [("2025-01-09", "Revenue", "10", "c")]}, loaded_at=DAY)
    # A new line for January, a copy of a February line loaded again, and a line of another load on the next day.
    copy = first.filter("entry_id = 2").withColumn("loaded_at", F.lit(DAY + dt.timedelta(days=2)))
    entries = (first.unionByName(_entry(first, 7, 2, amount_text="5")).unionByName(copy)
               .unionByName(_entry(first, 8, 3, category_text="Other", amount_text="junk")))
    store = TableStore(spark, str(tmp_path / "store"))
    refresh_cube(uploads, entries, store, up_to=DAY.date())
    cube = refresh_cube(uploads, entries, store)
    assert rows(cube, "business_id", "month", "category", "lines", "loads", "last_load", order=("business_id", "month", "category")) == [
        (1, dt.date(2025, 1, 1), "other", 1, 3, dt.date(2025, 3, 4)), (1, dt.date(2025, 1, 1), "revenue", 2, 3, dt.date(2025, 3, 4)),
        (1, dt.date(2025, 2, 1), "expense", 1, 1, dt.date(2025, 3, 1)), (2, dt.date(2025, 1, 1), "revenue", 1, 1, dt.date(2025, 3, 1))]
    written = store.read_segments(CUBE, CUBE_SCHEMA, keep_segment=True)
    second = written.filter(F.col("segment") == written.agg(F.max("segment")).first()[0])
    assert rows(second.select("business_id", "month").distinct(), "business_id", "month") == [(1, dt.date(2025, 1, 1))]
    refresh_cube(uploads, entries, store)
    assert len(store.segments(CUBE)) == 2


def test_series_of_loads_equals_a_full_rebuild(spark, odd_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    read = lambda name: spark.read.parquet(f"{odd_dir}/{name}.parquet")
    for day in ("2023-09-30", "2025-01-15", "2025-01-15", "2025-11-02", None):
        cube = refresh_cube(read("uploads"), read("ledger_entries"), store, up_to=day)
        if day == "2025-01-15":  # a stopped run leaves a segment without a commit record
            cube.limit(3).write.mode("append").parquet(str(tmp_path / "store" / CUBE / "segment=stopped"))
    cols, actual = frames.spark_rows(cube)
    problems = frames.compare(actual, frames.duck_rows(frames.duck_for(odd_dir), reference_sql("refresh_monthly_cube"), cols))
    assert not problems, problems
