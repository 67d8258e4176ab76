"""Report jobs: the health summary, report texts, pages and files, and the whole pipeline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_HORIZON
from ledgerlens.operators import comparison as cmp
from ledgerlens.operators import forecasting as fc
from ledgerlens.operators import insights as ins
from ledgerlens.operators import replies as rep
from ledgerlens.operators import reports as rpt
from ledgerlens.operators import requests as req
from ledgerlens.operators import scoring as sc
from ledgerlens.operators import summaries as sm
from ledgerlens.plans import ingest
from ledgerlens.plans.inputs import LedgerInputs
from ledgerlens.sinks import reports as sink
from ledgerlens.sinks.tables import TableStore, new_version, workspace_dir
from ledgerlens.sources.pdf_text import extract_pdf_text


def health_summary(scorecard: DataFrame, businesses: DataFrame, comparison: DataFrame,
                   outlook: DataFrame, biggest: DataFrame, products: DataFrame) -> DataFrame:
    """One row per scored business: grades, industry standing, outlook, biggest cost, first product."""
    statuses = (comparison.groupBy("business_id")
                .agg(F.max(F.when(F.col("metric") == cmp.EXPENSE_RATIO, F.col("status"))).alias("expense_status"),
                     F.max(F.when(F.col("metric") == cmp.PROFIT_MARGIN, F.col("status"))).alias("margin_status")))
    first = products.filter(F.col("position") == 1).select("business_id", "product")
    return (scorecard.select("business_id", "revenue", "expense", "net", "risk_level", "credit_level")
            .join(businesses.select("business_id", "company_name", "industry"), "business_id", "left")
            .join(statuses, "business_id", "left")
            .join(outlook, "business_id", "left")
            .join(biggest.select("business_id", F.col("head").alias("biggest_head")), "business_id", "left")
            .join(first, "business_id", "left")
            .select("business_id", "company_name", "industry", "revenue", "expense", "net", "risk_level",
                    "credit_level", "expense_status", "margin_status", "outlook", "biggest_head", "product"))


@dataclass
class ReportParts:
    """Every intermediate table of the report job."""

    resolution: DataFrame
    scorecard: DataFrame
    monthly: DataFrame
    latest: DataFrame
    forecast: DataFrame
    benchmarks: DataFrame
    insights: DataFrame
    reports: DataFrame


def report_parts(i: LedgerInputs, ledger: DataFrame, store: TableStore, requests: DataFrame | None = None,
                 keep_parts: bool = False) -> ReportParts:
    """Builds every report input from a clean ledger (raw plan or written table).

    The ledger is read once, into the (business, month, category) cube, which is
    written.  The other parts are small and follow from it in one plan; with
    ``keep_parts`` each of them is stored as a table of its own.  ``requests`` are
    those to report on, by default all.
    """
    keep = store.write if keep_parts else lambda name, part: part
    cube = store.write("ledger_cube", sm.ledger_cube(ledger))
    scorecard = keep("scorecard", sc.scorecard_from_totals(sm.totals_from_cube(cube)))
    requests = i.report_requests if requests is None else requests
    resolution = keep("request_resolution", req.report_request_resolution(requests, i.norms))
    monthly = keep("monthly_summary", sm.monthly_from_cube(cube))
    latest = keep("latest_months", sm.latest_months(monthly))
    sums = fc.trend_sums(fc.month_index(fc.history_from_cube(cube)))
    forecast = keep("requested_forecasts", req.requested_forecasts(resolution, sums))
    benchmarks = keep("requested_benchmarks", req.requested_benchmarks(resolution, scorecard, i.norms))
    insights = keep("request_insights", request_insights(resolution, scorecard, i.model_replies, i.phrases))
    reports = rpt.report_text(resolution, scorecard, latest, forecast, benchmarks, insights, i.phrases)
    return ReportParts(resolution, scorecard, monthly, latest, forecast, benchmarks, insights, reports)


def request_insights(resolution: DataFrame, scorecard: DataFrame, replies: DataFrame,
                     phrases: DataFrame) -> DataFrame:
    """request_id, text: the business's usable model answer, else the rule-based
    narrative in the request's language."""
    chosen = rep.resolve_insights(replies).select("business_id", "origin", F.col("text").alias("_model_text"))
    req_rows = resolution.select("request_id", "business_id", "language").join(scorecard, "business_id")
    narrative = ins.insight_narrative(req_rows, phrases, F.col("language"), key="request_id")
    return (req_rows.select("request_id", "business_id")
            .join(chosen, "business_id", "left")
            .join(narrative.select("request_id", F.col("text").alias("_narrative")), "request_id", "left")
            .select("request_id",
                    F.when(F.col("origin") == "model", F.col("_model_text"))
                     .otherwise(F.col("_narrative")).alias("text")))


def business_health_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per business: grades, industry standing, outlook, biggest cost and first product."""
    i = LedgerInputs(spark, base_dir)
    store = ingest.store_for(spark, base_dir)
    heads = store.write("head_cube", sm.head_cube(i.ledger, i.uploads))
    cube = sm.cube_from_heads(heads)
    scorecard = store.write("scorecard", sc.scorecard_from_totals(sm.totals_from_cube(cube)))
    comparison = cmp.industry_comparison(scorecard, i.businesses, i.norms)
    summary = fc.forecast_summary(fc.forecast_next_months(fc.history_from_cube(cube), DEFAULT_HORIZON))
    outlook = fc.forecast_outlook(summary)
    biggest = sm.biggest_head_from_cube(heads)
    products = ins.product_recommendations(scorecard)
    return health_summary(scorecard, i.businesses, comparison, outlook, biggest, products)


def report_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The plain-text health report of every report request."""
    i = LedgerInputs(spark, base_dir)
    return report_parts(i, i.ledger, ingest.store_for(spark, base_dir)).reports


def report_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report split into printed pages of 53 lines, lines cut to 120 characters."""
    return rpt.report_pages(report_text(spark, base_dir))


def _output_dir(spark: SparkSession, base_dir: str, what: str) -> str:
    return f"{workspace_dir(spark)}/reports/{ingest.run_scope(base_dir)}/{what}-{new_version()}"


def _stored_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report texts written to the table store once, so writers and manifests reuse them."""
    store = ingest.store_for(spark, base_dir)
    i = LedgerInputs(spark, base_dir)
    return store.write("report_text", report_parts(i, i.ledger, store).reports)


def write_text_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one UTF-8 text file per report request into a new output folder; return what was written."""
    reports = _stored_reports(spark, base_dir)
    return sink.write_text_reports(reports, _output_dir(spark, base_dir, "text"))


def write_pdf_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Render every report as a text-only A4 PDF and write them to a new output folder."""
    reports = _stored_reports(spark, base_dir)
    return sink.write_pdf_reports(reports, rpt.report_pages(reports), _output_dir(spark, base_dir, "pdf"))


def pdf_report_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one PDF per report request; return the pages of each written file and the lines it should hold."""
    i = LedgerInputs(spark, base_dir)
    store = ingest.store_for(spark, base_dir)
    parts = report_parts(i, i.ledger, store)
    reports = store.write("report_text", parts.reports)
    written = sink.write_pdf_reports(reports, rpt.report_pages(reports), _output_dir(spark, base_dir, "pdf"))
    counts = rpt.line_counts(reports, parts.resolution, parts.scorecard, parts.latest, parts.forecast)
    return (written.select("request_id", sink.pages_in(F.col("pdf")).alias("pages")).join(counts, "request_id")
            .select("request_id", "pages", "lines", "core_lines", "cut_lines"))


def reissue_outdated_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write anew the text reports whose figures changed after their request; return old and new figures."""
    i = LedgerInputs(spark, base_dir)
    store = ingest.store_for(spark, base_dir)
    ledger = store.write("dated_ledger", i.ledger_with("loaded_at"))
    outdated = store.write("outdated_reports", req.outdated_requests(i.report_requests, ledger))
    requests = i.report_requests.join(outdated.select("request_id"), "request_id", "left_semi")
    reports = store.write("reissued_text", report_parts(i, ledger, store, requests).reports)
    sink.write_text_reports(reports, _output_dir(spark, base_dir, "reissued"))
    return outdated


def explained_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two finance products per report request, in its language, each with the reason why it suits."""
    i = LedgerInputs(spark, base_dir)
    resolution = req.report_request_resolution(i.report_requests, i.norms)
    return req.explained_products(resolution, ins.product_recommendations(sc.business_scorecard(i.ledger)), i.phrases)


def business_health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job, from uploads to a written report per request.

    Ingests once (clean ledger and quarantine written), then builds every
    downstream table from the written clean ledger instead of re-cleaning the
    raw lines, stores each of them with the text of uploaded statements and the
    advice, and writes text and PDF reports.  Returns the stored report texts.
    """
    i = LedgerInputs(spark, base_dir)
    store: TableStore = ingest.store_for(spark, base_dir)
    ledger = ingest.run_ingest(spark, base_dir, store)
    store.write("pdf_text", extract_pdf_text(i.uploads, i.pdf_pages))
    parts = report_parts(i, ledger, store, keep_parts=True)
    store.write("expense_heads", sm.expense_heads(ledger, i.uploads))
    store.write("advice", req.localized_advice(
        parts.resolution, ins.action_recommendations(parts.scorecard), i.phrases))
    store.write("products", req.explained_products(
        parts.resolution, ins.product_recommendations(parts.scorecard), i.phrases))
    reports = store.write("report_text", parts.reports)
    sink.write_text_reports(reports, _output_dir(spark, base_dir, "text"))
    sink.write_pdf_reports(reports, rpt.report_pages(reports), _output_dir(spark, base_dir, "pdf"))
    return reports
