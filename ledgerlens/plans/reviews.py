"""Named reviews of ledgers over a folder of input tables: refunds, budgets, buffers, breaks and subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import budgets, head_groups, portfolio, refunds, resends, trend_breaks as breaks
from ledgerlens.operators import forecasting as fc
from ledgerlens.operators import scoring as sc
from ledgerlens.operators import summaries as sm
from ledgerlens.plans.ingest import store_for
from ledgerlens.plans.inputs import LedgerInputs
from ledgerlens.sources import pdf_text


def pdf_statement_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated money lines read from the text of uploaded PDF statements."""
    i = LedgerInputs(spark, base_dir)
    return pdf_text.pdf_statement_lines(i.uploads, i.pdf_pages)


def resent_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months that a business sent in more than one file, and the lines each later file repeats, adds or lacks."""
    i = LedgerInputs(spark, base_dir)
    return resends.resent_months(i.ledger, i.uploads)


def refund_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refunds and reversed entries with the earlier line they take back."""
    lines = refunds.refund_lines(LedgerInputs(spark, base_dir).ledger)
    return refunds.match_refunds(store_for(spark, base_dir).write("refund_lines", lines))


def cash_buffer(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many days of expenses each business's surplus covers, and its tightest day."""
    return budgets.cash_buffer(LedgerInputs(spark, base_dir).ledger)


def weekly_budget_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly spending per expense head against the average of the twelve weeks before."""
    i = LedgerInputs(spark, base_dir)
    return budgets.weekly_budget_variance(sm.head_lines(i.ledger, i.uploads))


def merged_expense_heads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expense heads of each business grouped where they differ only in spelling."""
    i = LedgerInputs(spark, base_dir)
    return head_groups.merged_expense_heads(sm.expense_head_totals(i.ledger, i.uploads))


def trend_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stretches of months in which each business's revenue and expense follow one trend."""
    return breaks.trend_breaks(fc.forecast_history(LedgerInputs(spark, base_dir).ledger))


def portfolio_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of the portfolio for every choice among industry, risk grade and month."""
    i = LedgerInputs(spark, base_dir)
    cube = store_for(spark, base_dir).write("ledger_cube", sm.ledger_cube(i.ledger))
    return portfolio.portfolio_subtotals(
        sm.monthly_from_cube(cube), sc.scorecard_from_totals(sm.totals_from_cube(cube)), i.businesses)


def period_head_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many different expense heads each industry used in any span of months, from stored monthly summaries."""
    i = LedgerInputs(spark, base_dir)
    months = sm.head_months(i.ledger, i.uploads)
    return portfolio.period_head_counts(store_for(spark, base_dir).write("head_sketches", portfolio.head_sketches(months, i.businesses)))
