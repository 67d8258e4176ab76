"""Physical plans: pruned scans, no Python in analytic jobs, no single-partition steps."""

from __future__ import annotations

import pytest

from ledgerlens.plans import queries as q
from ledgerlens.plans import reports as rp
from ledgerlens.plans import reviews as rv
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _main_plan(df) -> str:
    """The formatted plan without its scalar subqueries (small lookups such as the phrasebook)."""
    text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return text.split("===== Subqueries =====")[0]


def _moved(node) -> list[list[str]]:
    """The column types of every exchange in a physical plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.initialPlan()
    types = [[node.output().apply(i).dataType().simpleString() for i in range(node.output().size())]]
    below = [node.children().apply(i) for i in range(node.children().size())]
    return (types if node.nodeName() == "Exchange" else []) + [t for child in below for t in _moved(child)]


def test_report_text_stays_in_the_jvm(spark, small_dir):
    plan = _plan(rp.report_text(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_totals_scan_reads_only_needed_columns(spark, small_dir):
    plan = q.ledger_totals(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "ledger_entries.parquet" in line]
    assert scans and all("description" not in s and "date_text" not in s for s in scans)


def test_ledger_lines_move_as_dates_and_amounts(spark, small_dir):
    moved = _moved(rv.trend_breaks(spark, small_dir)._jdf.queryExecution().executedPlan())
    assert any("date" in types and "decimal(18,2)" in types for types in moved)
    assert all(types.count("string") <= 1 for types in moved), moved  # the category


@pytest.mark.parametrize("job", [q.cost_suggestions, q.industry_peer_percentiles, q.forecast_backtest,
                                 q.category_trend_pivot, rp.business_health_summary, rp.report_text])
def test_the_raw_ledger_is_scanned_at_most_once(spark, small_dir, job):
    """Jobs that store an aggregate first have no raw scan left in the plan they return."""
    plan = _plan(job(spark, small_dir))
    assert sum("ledger_entries.parquet" in line for line in plan.splitlines()) <= 1


def test_top_heads_limit_runs_before_the_shuffle(spark, small_dir):
    df = q.top_expense_heads(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_files_are_compared_after_one_count_of_the_ledger(spark, small_dir):
    df = rv.resent_months(spark, small_dir)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert sum("ledger_entries.parquet" in line for line in final.splitlines()) == 1
