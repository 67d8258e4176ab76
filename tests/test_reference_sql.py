"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

import frames
from ledgerlens.plans import queries as q
from ledgerlens.plans import reports as rp
from ledgerlens.plans import reviews as rv
from ledgerlens.plans.reference_sql import available, reference_sql
from ledgerlens.streaming import jobs as st

JOBS = {name: getattr(q, name) for name in available() if hasattr(q, name)}
JOBS |= {name: getattr(rv, name) for name in available() if hasattr(rv, name)}
JOBS["business_health_summary"] = rp.business_health_summary
JOBS["reissue_outdated_reports"] = rp.reissue_outdated_reports
STREAMS = {"ledger_stream_ingest": (st.ledger_stream_ingest, "ingest_ledger_uploads"),
           "streaming_monthly_summary": (st.streaming_monthly_summary, "monthly_summary"),
           "streaming_scorecard": (st.streaming_scorecard, "business_scorecard")}


def _check(spark, base, job, sql_name):
    cols, actual = frames.spark_rows(job(spark, base))
    expected = frames.duck_rows(frames.duck_for(base), reference_sql(sql_name), cols)
    problems = frames.compare(actual, expected)
    assert not problems, problems


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_on_sample(spark, small_dir, name):
    _check(spark, small_dir, JOBS[name], name)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    _check(spark, odd_dir, JOBS[name], name)


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_streams_end_equal_to_batch(spark, odd_dir, name):
    job, sql_name = STREAMS[name]
    _check(spark, odd_dir, job, sql_name)
