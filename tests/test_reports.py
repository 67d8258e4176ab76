"""Report text, pages, text files and PDF documents."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow as pa
from pyspark.sql import functions as F
from ledgerlens.operators import requests as req
from ledgerlens.plans import reports as rp
from ledgerlens.plans.ingest import store_for
from ledgerlens.sinks import reports as sink
from ledgers import rows

REQUESTS = "request_id bigint, business_id bigint, requested_at timestamp_ntz, company_name string, " \
           "industry string, horizon_months int, language string"
NORMS = "industry string, expense_ratio double, profit_margin double"
PHRASES = "language string, phrase_key string, text string"


def test_text_files_start_no_process_each(spark, tmp_path):
    reports = spark.range(400).selectExpr("id AS request_id", "'Shop' AS company_name", "concat('Report ', id) AS text")
    sink.write_text_reports(reports, str(tmp_path / "text"))
    files = list((tmp_path / "text").glob("request_id=*/*"))
    assert len(files) == 400 and not list((tmp_path / "text").rglob("*.crc"))
    back = sink.read_text_reports(spark, str(tmp_path / "text"))
    assert back.filter("text = concat('Report ', request_id, '\n')").count() == 400


def test_reports_of_one_key_keep_files_of_their_own(spark, tmp_path):
    reports = spark.createDataFrame([(1, "Shop", "First"), (1, "Shop", "Second"), (1, "Shop", "First"), (2, "Shop", None)],
                                    "request_id bigint, company_name string, text string")
    sink.write_text_reports(reports, str(tmp_path / "text"))
    files = sorted((f.parent.name, f.read_text()) for f in (tmp_path / "text").glob("*/*"))
    assert files == [("request_id=1", "First\n"), ("request_id=1", "Second\n"), ("request_id=2", "\n")]
    assert sorted(f.name for f in (tmp_path / "text").iterdir()) == ["_SUCCESS", "request_id=1", "request_id=2"]


def test_few_documents_are_held_at_a_time():
    lines = [{"page": 1, "line_no": 1, "text": "Report"}]
    batch = pa.RecordBatch.from_pydict({"key": range(1000), "lines": [lines] * 1000})
    sizes = [part.num_rows for part in sink.render_documents([batch])]
    assert sum(sizes) == 1000 and max(sizes) <= 200


def _pdf_pages_text(pdf: bytes) -> list[list[str]]:
    """The text shown on each page of a PDF written by the report writer (uncompressed streams)."""
    pages = []
    for stream in re.findall(rb"stream\n(.*?)\nendstream", pdf, re.S):
        lines = []
        for raw in re.findall(rb"\(((?:\\.|[^\\)])*)\) Tj", stream):
            text = re.sub(rb"\\(.)", rb"\1", raw)
            lines.append(text.decode("latin-1"))
        pages.append(lines)
    return pages


def test_whole_job_stores_every_table_and_one_report_per_request(spark, small_dir):
    reports = rp.business_health_report(spark, small_dir)
    store = store_for(spark, small_dir)
    for name in ("clean_ledger", "rejected_uploads", "pdf_text", "scorecard", "monthly_summary", "latest_months",
                 "expense_heads", "requested_forecasts", "requested_benchmarks", "request_insights", "advice", "products"):
        assert store.read(name).count() > 0, name
    scored = store.read("request_resolution").join(store.read("scorecard"), "business_id")
    assert reports.count() == scored.count()
    one = reports.orderBy("request_id").first()
    grades = store.read("scorecard").filter(F.col("business_id") == one["business_id"]).first()
    lines = one["text"].split("\n")
    assert lines[1] == f"Prepared for {one['company_name']}"
    assert f"Lending risk: {grades['risk_level']}" in lines and f"Credit standing: {grades['credit_level']}" in lines


def test_written_pdfs_hold_all_lines(spark, small_dir):
    got = rp.pdf_report_pages(spark, small_dir).collect()
    assert got and all(r["pages"] == -(-r["lines"] // 53) for r in got)
    assert all(r["core_lines"] <= r["lines"] and r["cut_lines"] <= r["lines"] for r in got)


def test_each_request_gets_two_named_products_with_a_reason(spark, small_dir):
    got = rp.explained_products(spark, small_dir).collect()
    assert {r["position"] for r in got} == {1, 2} and all(r["name"] and r["reason"] for r in got)
    assert len({(r["request_id"], r["position"]) for r in got}) == len(got)


def test_outdated_requests_see_only_lines_of_their_time(spark):
    at = lambda day: dt.datetime(2026, 1, day)
    ledger = spark.createDataFrame(
        [(7, at(1), "revenue", 100), (7, at(3), "expense", 95), (7, at(3), "tax", 5), (8, at(1), "tax", 1)],
        "business_id bigint, loaded_at timestamp_ntz, category string, amount int")
    requests = spark.createDataFrame(
        [(1, 7, at(1), None), (2, 7, at(3), None), (3, 7, dt.datetime(2025, 1, 1), None), (4, 8, at(9), None), (5, 7, at(2), None)],
        "request_id bigint, business_id bigint, requested_at timestamp_ntz, language string")
    got = rows(req.outdated_requests(requests, ledger), "request_id", "revenue_then", "expense_then", "risk_then",
               "credit_then", "revenue_now", "expense_now", "risk_now", "credit_now", order=("request_id",))
    assert got == [(n, 100, 0, "Low Risk", "Good", 100, 95, "High Risk", "Fair") for n in (1, 5)]
