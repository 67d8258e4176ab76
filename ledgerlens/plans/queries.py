"""Named jobs of the health check over a folder of input tables.

Every function takes ``(spark, base_dir)`` (plus optional parameters with the
product's defaults) and returns a lazy DataFrame; only the jobs that must
persist something (ingest, scorecard, incremental load, streams, report
files) run actions.  Each reads the raw tables and builds its plan from the
operators, so Catalyst prunes every scan to the columns that job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_HORIZON, LATEST_MONTHS, TOP_HEADS
from ledgerlens.operators import cleaning as cl
from ledgerlens.operators import comparison as cmp
from ledgerlens.operators import forecasting as fc
from ledgerlens.operators import requests as req
from ledgerlens.operators import scoring as sc
from ledgerlens.operators import summaries as sm
from ledgerlens.plans import ingest
from ledgerlens.plans.inputs import LedgerInputs
from ledgerlens.sources import inbox
from ledgerlens.sources import pdf_text as pdf
from ledgerlens.sources import uploads as up

DEFAULT_CUTOFF = "2026-01-01 00:00:00"


def _in(spark: SparkSession, base_dir: str) -> LedgerInputs:
    return LedgerInputs(spark, base_dir)


def _scorecard(i: LedgerInputs) -> DataFrame:
    return sc.business_scorecard(i.ledger)


# -- uploads and ingest -----------------------------------------------------------------

def ingest_ledger_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triage uploads, quarantine rejected ones, and write and return the clean ledger table."""
    return ingest.run_ingest(spark, base_dir)


def upload_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every upload with its file type and whether the ledger job reads, rejects or only files it."""
    return up.upload_manifest(_in(spark, base_dir).uploads)


def normalize_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed header names of every spreadsheet upload, to see what each file calls its columns."""
    return up.normalize_headers(_in(spark, base_dir).uploads)


def validate_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each spreadsheet upload has the required Category and Amount columns, and Date and Description."""
    return up.validate_columns(_in(spark, base_dir).uploads)


def extract_pdf_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The joined page text and a preview of every uploaded PDF statement."""
    i = _in(spark, base_dir)
    return pdf.extract_pdf_text(i.uploads, i.pdf_pages)


def incremental_ledger_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append lines loaded since the last completed run to the clean ledger table and return the table."""
    return ingest.incremental_load(spark, base_dir)


def csv_read_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received CSV files that cannot be read, and their records wider than the header."""
    return inbox.csv_read_errors(_in(spark, base_dir).inbox_files)


def xlsx_read_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received workbooks that cannot be decoded, with the reason."""
    return inbox.xlsx_read_errors(_in(spark, base_dir).inbox_files)


def load_inbox_ledgers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean ledger lines of newly received files; files with a fault are kept aside with their reason."""
    return ingest.load_inbox(spark, base_dir)


def ledger_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable amounts, dates and categories per accepted upload, so owners can fix their files."""
    i = _in(spark, base_dir)
    return cl.ledger_quality_profile(i.uploads, i.entries)


def normalize_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean category of every ledger line and whether it counts as revenue or expense."""
    i = _in(spark, base_dir)
    return cl.normalize_category(i.uploads, i.entries)


def coerce_amount(spark: SparkSession, base_dir: str, on_invalid: str = "zero") -> DataFrame:
    """The parsed money amount of every ledger line; unparseable ones are 0 (or dropped)."""
    i = _in(spark, base_dir)
    return cl.coerce_amount(i.uploads, i.entries, on_invalid)


def parse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transaction date of every ledger line, or null when it is not a real date in an accepted format."""
    i = _in(spark, base_dir)
    return cl.parse_dates(i.uploads, i.entries)


def filter_categories(spark: SparkSession, base_dir: str, categories=("revenue", "expense")) -> DataFrame:
    """The clean ledger's revenue and expense lines, for views that ignore transfers and the rest."""
    return cl.filter_categories(_in(spark, base_dir).ledger, categories)


def month_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar month and its display labels of every dated ledger line."""
    return cl.month_bucket(_in(spark, base_dir).ledger)


def repeated_line_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identical lines recorded more than once by a business, to check for double entry."""
    return cl.repeated_line_audit(_in(spark, base_dir).ledger)


def late_restatement_impact(spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Business months whose figures changed after ``cutoff`` because lines arrived late."""
    return cl.late_restatement_impact(_in(spark, base_dir).ledger_with("loaded_at"), cutoff)


def upload_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many days after their transaction date each business's lines arrive."""
    return cl.upload_arrival_lag(_in(spark, base_dir).ledger_with("loaded_at"))


def report_request_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report requests resolved to the name, industry, horizon and language the report uses."""
    i = _in(spark, base_dir)
    return req.report_request_resolution(i.report_requests, i.norms)


# -- totals and grades --------------------------------------------------------------------

def ledger_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, expense and net of every business over its whole ledger."""
    return sc.ledger_totals(_in(spark, base_dir).ledger)


def financial_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expense ratio, profit margin and expense percentage of every business."""
    return sc.financial_ratios(sc.ledger_totals(_in(spark, base_dir).ledger))


def burn_runway(spark: SparkSession, base_dir: str) -> DataFrame:
    """Burn rate and rough runway of every business, as the advice rules use them."""
    return sc.burn_runway(sc.ledger_totals(_in(spark, base_dir).ledger))


def surplus_deficit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every business ends in surplus or deficit, and by how much."""
    return sc.surplus_deficit(sc.ledger_totals(_in(spark, base_dir).ledger))


def cash_flow_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive, negative or break-even cash flow of every business."""
    return sc.cash_flow_status(sc.ledger_totals(_in(spark, base_dir).ledger))


def risk_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """The risk grade of every business."""
    return sc.risk_level(sc.ledger_totals(_in(spark, base_dir).ledger))


def credit_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """The creditworthiness grade of every business."""
    return sc.credit_level(sc.ledger_totals(_in(spark, base_dir).ledger))


def business_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest, then write and return the scorecard: totals, ratio, grades, cash flow and position."""
    return ingest.run_scorecard(spark, base_dir)


def risk_credit_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Businesses and their totals by industry, risk grade and credit grade, for a lender's portfolio view."""
    i = _in(spark, base_dir)
    return sc.risk_credit_matrix(_scorecard(i), i.businesses)


def industry_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals and counts of high-risk, poor-credit and loss-making businesses per industry."""
    i = _in(spark, base_dir)
    return sc.industry_rollup(_scorecard(i), i.businesses)


def monthly_risk_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk and credit grades of every business month, to show how grades move."""
    return sc.monthly_risk_grades(sm.monthly_summary(_in(spark, base_dir).ledger))


def risk_grade_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months in which a business's risk grade changed from its previous month, as an early warning."""
    grades = sc.monthly_risk_grades(sm.monthly_summary(_in(spark, base_dir).ledger))
    return sc.risk_grade_transitions(grades)


def scorecard_as_of(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_CUTOFF) -> DataFrame:
    """The scorecard from only the lines that had arrived by ``as_of``, to audit past decisions."""
    i = _in(spark, base_dir)
    entries = i.entries
    ts_type = entries.schema["loaded_at"].dataType.simpleString()
    arrived = entries.filter(F.col("loaded_at") <= F.lit(as_of).cast(ts_type))
    return sc.business_scorecard(cl.clean_ledger(i.uploads, arrived))


# -- monthly views ------------------------------------------------------------------------

def monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, expense and net of every business month that has dated lines."""
    return sm.monthly_summary(_in(spark, base_dir).ledger)


def category_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals of every category of every business, in long form."""
    return sm.category_trend(_in(spark, base_dir).ledger)


def category_trend_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly category trend as one wide table, one column per category."""
    return sm.category_trend_pivot(sm.category_trend(_in(spark, base_dir).ledger))


def latest_months(spark: SparkSession, base_dir: str, n: int = LATEST_MONTHS) -> DataFrame:
    """The ``n`` most recent months of every business's monthly summary."""
    return sm.latest_months(sm.monthly_summary(_in(spark, base_dir).ledger), n)


def portfolio_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, expense and net of all businesses together per month."""
    return sm.portfolio_monthly_totals(sm.monthly_summary(_in(spark, base_dir).ledger))


# -- expense heads ------------------------------------------------------------------------

def expense_heads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every business's spending per expense head, ranked from largest."""
    i = _in(spark, base_dir)
    return sm.expense_heads(i.ledger, i.uploads)


def head_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals of every business's expense heads, to show which costs grow."""
    i = _in(spark, base_dir)
    return sm.head_trend(i.ledger, i.uploads)


def top_expense_heads(spark: SparkSession, base_dir: str, k: int = TOP_HEADS) -> DataFrame:
    """The ``k`` largest expense heads of every business."""
    i = _in(spark, base_dir)
    return sm.top_expense_heads(i.ledger, i.uploads, k)


def biggest_expense_head(spark: SparkSession, base_dir: str) -> DataFrame:
    """The largest expense head of every business."""
    i = _in(spark, base_dir)
    return sm.biggest_expense_head(i.ledger, i.uploads)


def cost_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost band, biggest head and budgeting tip of every business with expenses."""
    i = _in(spark, base_dir)
    return sm.cost_suggestions(i.ledger, i.uploads)


def expense_head_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each expense head's share of its business's total expense."""
    i = _in(spark, base_dir)
    ledger = i.ledger
    return sm.expense_head_shares(sm.expense_head_totals(ledger, i.uploads), sc.ledger_totals(ledger))


def portfolio_top_expense_heads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten largest expense heads across the businesses of each industry."""
    i = _in(spark, base_dir)
    return sm.portfolio_top_expense_heads(sm.expense_head_totals(i.ledger, i.uploads), i.businesses)


# -- forecasts ----------------------------------------------------------------------------

def _history(i: LedgerInputs) -> DataFrame:
    return fc.forecast_history(i.ledger)


def forecast_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue and expense the trend forecast learns from."""
    return _history(_in(spark, base_dir))


def month_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The time axis of the trend fit: history months numbered 0, 1, 2, ... per business."""
    return fc.month_index(_history(_in(spark, base_dir))).select("business_id", "month", "t")


def trend_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares revenue and expense trend lines of every business."""
    return fc.trend_fit(_history(_in(spark, base_dir)))


def forecast_calendar(spark: SparkSession, base_dir: str, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """The months a ``horizon``-month forecast covers for every business."""
    return fc.forecast_calendar(_history(_in(spark, base_dir)), horizon)


def forecast_next_months(spark: SparkSession, base_dir: str, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Revenue, expense and net forecast for the next ``horizon`` months, never below zero."""
    return fc.forecast_next_months(_history(_in(spark, base_dir)), horizon)


def forecast_summary(spark: SparkSession, base_dir: str, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Average and total forecast net and average forecast revenue of every business."""
    return fc.forecast_summary(fc.forecast_next_months(_history(_in(spark, base_dir)), horizon))


def forecast_outlook(spark: SparkSession, base_dir: str, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Deficit, low margin or healthy outlook of every business's forecast."""
    summary = fc.forecast_summary(fc.forecast_next_months(_history(_in(spark, base_dir)), horizon))
    return fc.forecast_outlook(summary)


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the trend would have predicted each business's latest month."""
    return fc.forecast_backtest(_history(_in(spark, base_dir)))


def outlook_by_industry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Businesses by industry and forecast outlook, to see which sectors face deficits."""
    i = _in(spark, base_dir)
    summary = fc.forecast_summary(fc.forecast_next_months(_history(i), DEFAULT_HORIZON))
    return fc.outlook_by_industry(summary, i.businesses)


def requested_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The forecast each report request asked for, at its own horizon."""
    i = _in(spark, base_dir)
    resolution = req.report_request_resolution(i.report_requests, i.norms)
    sums = fc.trend_sums(fc.month_index(_history(i)))
    return req.requested_forecasts(resolution, sums)


# -- industry comparison ------------------------------------------------------------------

def attach_industry_norms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every registered business with its industry's norm ratio and margin."""
    i = _in(spark, base_dir)
    return cmp.attach_industry_norms(i.businesses, i.norms)


def _comparison(i: LedgerInputs) -> DataFrame:
    return cmp.industry_comparison(_scorecard(i), i.businesses, i.norms)


def industry_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each business's expense ratio and margin graded against its industry's norms."""
    return _comparison(_in(spark, base_dir))


def requested_benchmarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The industry comparison each report request asked for, against the chosen industry."""
    i = _in(spark, base_dir)
    resolution = req.report_request_resolution(i.report_requests, i.norms)
    return req.requested_benchmarks(resolution, _scorecard(i), i.norms)


def benchmark_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Businesses per industry, metric and comparison status."""
    i = _in(spark, base_dir)
    return cmp.benchmark_status_counts(_comparison(i), i.businesses)


def industry_peer_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each business's rank and percentile among its industry peers."""
    i = _in(spark, base_dir)
    return cmp.industry_peer_percentiles(_comparison(i), i.businesses)


def industry_ratio_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles of the expense ratio and margin per industry, as data-driven norms."""
    i = _in(spark, base_dir)
    return cmp.industry_ratio_quantiles(_scorecard(i), i.businesses)


# -- advice -------------------------------------------------------------------------------
