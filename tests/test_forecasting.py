"""Trend forecasts: hand-worked histories, floors, gaps, year ends and exact continuation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning as cl
from ledgerlens.operators import forecasting as fc
from ledgers import SAMPLE_ROWS, rows, tables

# case: (months, revenues, expenses, first forecast month, forecast revenue, forecast expense, outlook)
CASES = {
    "gap": (["2025-01", "2025-02", "2025-06"], [100, 200, 300], [0, 0, 0], "2025-07",
            [400, 500, 600], [0, 0, 0], "healthy"),
    "floor": (["2025-01", "2025-02"], [300, 100], [50, 60], "2025-03", [0, 0, 0], [70, 80, 90], "deficit"),
    "year_end": (["2025-11", "2025-12"], [1000, 1000], [950, 950], "2026-01",
                 [1000, 1000, 1000], [950, 950, 950], "low_margin"),
    "both_floored": (["2025-01", "2025-02"], [300, 100], [300, 100], "2025-03", [0, 0, 0], [0, 0, 0], "healthy"),
    "one_month": (["2025-01"], [100], [50], None, None, None, None),
}


@pytest.fixture(scope="module")
def history(spark):
    ledgers = {}
    for i, (months, revs, exps, *_r) in enumerate(CASES.values(), start=1):
        lines = []
        for m, r, e in zip(months, revs, exps):
            lines += [(f"{m}-10", "Revenue", str(r), "s"), (f"{m}-11", "Expense", str(e), "c")]
        ledgers[i] = lines
    ledgers[99] = SAMPLE_ROWS
    uploads, entries = tables(spark, ledgers)
    return fc.forecast_history(cl.clean_ledger(uploads, entries)).cache()


def test_cases(history):
    forecast = fc.forecast_next_months(history, 3)
    outlook = dict(rows(fc.forecast_outlook(fc.forecast_summary(forecast)), "business_id", "outlook"))
    for i, (name, (_m, _r, _e, first, revs, exps, look)) in enumerate(CASES.items(), start=1):
        got = rows(forecast.filter(F.col("business_id") == i), "step", "month", "forecast_revenue",
                   "forecast_expense", "forecast_net", order=("step",))
        if first is None:
            assert got == [] and i not in outlook, name
            continue
        assert got[0][1] == dt.date.fromisoformat(first + "-01"), name
        assert [g[2] for g in got] == pytest.approx(revs, abs=1e-6), name
        assert [g[3] for g in got] == pytest.approx(exps, abs=1e-6), name
        assert [g[4] for g in got] == pytest.approx([r - e for r, e in zip(revs, exps)], abs=1e-6), name
        assert outlook[i] == look, name


def test_sample_trend_and_summary(history):
    fit = rows(fc.trend_fit(history).filter("business_id = 99"), "n", "revenue_slope", "revenue_intercept",
               "expense_slope", "expense_intercept")
    assert fit == [(4, 22000.0, 164500.0, 4500.0, 68000.0)]
    forecast = fc.forecast_next_months(history, 3).filter("business_id = 99")
    assert [r for (r,) in rows(forecast, "forecast_revenue", order=("step",))] == [252500.0, 274500.0, 296500.0]
    assert [e for (e,) in rows(forecast, "forecast_expense", order=("step",))] == [86000.0, 90500.0, 95000.0]
    summary = rows(fc.forecast_summary(forecast), "avg_net", "total_net")
    assert summary == [(184000.0, 552000.0)]
    assert rows(fc.forecast_calendar(history.filter("business_id = 99"), 4), "month", order=("step",)) == [
        (dt.date(2025, 5, 1),), (dt.date(2025, 6, 1),), (dt.date(2025, 7, 1),), (dt.date(2025, 8, 1),)]


def test_backtest_holds_out_the_last_month(history):
    bt = rows(fc.forecast_backtest(history).filter("business_id = 99"), "month", "predicted_revenue",
              "abs_error_revenue")
    # fit on 165000, 185000, 210000: slope 22500, intercept 164166.67, so t = 3 gives 231666.67
    assert bt[0][0] == dt.date(2025, 4, 1)
    assert bt[0][1] == pytest.approx(231666.6666667)
    assert bt[0][2] == pytest.approx(1666.6666667)


def test_exactly_linear_history_continues_exactly(spark):
    revs = [1234.56 + 789.01 * t for t in range(7)]
    lines = [(f"2024-{m:02d}-05", "Revenue", f"{r:.2f}", "s") for m, r in zip(range(1, 8), revs)]
    uploads, entries = tables(spark, {5: lines})
    forecast = fc.forecast_next_months(fc.forecast_history(cl.clean_ledger(uploads, entries)), 6)
    got = [r for (r,) in rows(forecast, "forecast_revenue", order=("step",))]
    assert got == [round(1234.56 + 789.01 * t, 2) for t in range(7, 13)]
