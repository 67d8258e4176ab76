"""Streams for lenders: order of arrival, restarts, and what counts as a lasting deficit."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import frames
from ledgerlens.plans.reference_sql import reference_sql
from ledgerlens.streaming import lending
from ledgers import rows, tables

T0 = dt.datetime(2025, 3, 1, 9, 0)
CHANGES = "business_id bigint, at timestamp_ntz, change decimal(18,2)"


@pytest.mark.parametrize("name", ["stream_upload_scores", "deficit_alerts"])
def test_streams_end_equal_to_reference(spark, odd_dir, name):
    cols, actual = frames.spark_rows(getattr(lending, name)(spark, odd_dir))
    problems = frames.compare(actual, frames.duck_rows(frames.duck_for(odd_dir), reference_sql(name), cols))
    assert actual and not problems, problems


def test_lines_wait_for_their_upload(spark, tmp_path):
    uploads, entries = tables(spark, {1: [("junk", "Revenue", "100", "a"), ("", "Expense", "75", "b")], 2: [], 3: [("", "Revenue", "1", "")]})
    uploads = uploads.withColumn("header_line", F.when(F.col("business_id") == 3, "Value").otherwise(F.col("header_line")))
    folders = {name: str(tmp_path / name) for name in ("uploads", "entries", "root")}

    def arrive(name, df):
        df.coalesce(1).write.mode("append").parquet(folders[name])
        return rows(lending.upload_scores_stream(spark, folders["uploads"], folders["entries"], folders["root"]),
                    "upload_id", "business_id", "lines", "revenue", "expense", "risk_level", "credit_level", order=("upload_id",))

    uploads.limit(0).write.parquet(folders["uploads"])
    assert arrive("entries", entries) == []
    done = [(1001, 1, 2, Decimal("100.00"), Decimal("75.00"), "Moderate Risk", "Good"),
            (1002, 2, 0, Decimal("0.00"), Decimal("0.00"), "High Risk", "Poor")]
    assert arrive("uploads", uploads) == done
    assert arrive("entries", entries.withColumn("loaded_at", F.lit(T0 + dt.timedelta(days=500)))) == done


def plain_alerts(changes: list[tuple[float, int]]) -> list[tuple]:
    """Alerts of one business by walking through its spells; times in hours."""
    times = sorted({t for t, _ in changes})
    net_at = lambda t: sum(c for at, c in changes if at <= t)
    spells = [[False, float("-inf")]]
    for t in times:
        if (net_at(t) < 0) != spells[-1][0]:
            spells.append([net_at(t) < 0, t])
    ends = [start for _, start in spells[1:]] + [float("inf")]
    counted = [spell for spell, end in zip(spells, ends) if end - spell[1] > 24]
    return [(start, next((s for d, s in counted[i + 1:] if not d), None), net_at(start + 24))
            for i, (deficit, start) in enumerate(counted) if deficit and not counted[i - 1][0]]


def test_lasting_deficits_equal_a_walk_through_all_spells(spark):
    rng, made, expected = random.Random(2), [], []
    for business in range(60):
        changes = [(rng.choice([1, 2, 12, 24, 25, 48, 49, 72, 73, 100]) + 100 * rng.randint(0, 2), rng.randint(-9, 8)) for _ in range(12)]
        made += [(business, T0 + dt.timedelta(hours=t), Decimal(c)) for t, c in changes]
        expected += [(business, T0 + dt.timedelta(hours=s), e and T0 + dt.timedelta(hours=e), Decimal(n)) for s, e, n in plain_alerts(changes)]
    got = rows(lending.lasting_deficits(spark.createDataFrame(made, CHANGES)), "business_id", "started_at", "ended_at", "net",
               order=("business_id", "started_at"))
    assert got == expected and any(e for _, _, e, _ in got)


def test_alerts_hold_over_restarts_and_copies(spark, tmp_path):
    uploads, entries = tables(spark, {1: [("", "Expense", "5", "a"), ("", "Revenue", "9", "b"), ("", "Transfer", "99", "c")]})
    later = F.col("loaded_at") + F.make_interval(days=F.col("line_no") * 10)
    entries, folder = entries.withColumn("loaded_at", later), str(tmp_path / "entries")
    seen = []
    # The surplus arrives first; then the deficit before it; then a copy of it that was loaded earlier still.
    for part in (entries.filter("line_no = 3"), entries.filter("line_no != 3"),
                 entries.filter("line_no = 2").withColumn("loaded_at", F.lit(T0))):
        part.coalesce(1).write.mode("append").parquet(folder)
        seen.append(rows(lending.deficit_alerts_stream(spark, folder, uploads, str(tmp_path / "root")), "started_at", "net"))
    first = entries.filter("line_no = 2").first()["loaded_at"]
    assert seen == [[], [(first, Decimal("-5.00"))], [(T0, Decimal("-5.00"))]]
