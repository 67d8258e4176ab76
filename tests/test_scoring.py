"""Grades, advice and industry comparison at every threshold."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerlens.operators import cleaning as cl
from ledgerlens.operators import comparison as cmp
from ledgerlens.operators import scoring as sc
from ledgerlens.operators import summaries as sm
from ledgers import SAMPLE_ROWS, rows, side_rows, tables

# case: (revenue, expense, cash flow, risk, credit, cost band, actions, reasons)
GRADES = {
    "under_70": ("1000", "699", "positive", "Low Risk", "Good", "controlled",
                 ["working_capital", "cash_buffer"], ["healthy"]),
    "at_70": ("1000", "700", "positive", "Moderate Risk", "Good", "moderate",
              ["track_budgets", "working_capital", "cash_buffer"], ["generic"]),
    "at_80": ("1000", "800", "positive", "Moderate Risk", "Fair", "moderate",
              ["track_budgets", "working_capital", "cash_buffer"], ["generic"]),
    "at_85": ("1000", "850", "positive", "Moderate Risk", "Fair", "high",
              ["cut_costs", "working_capital", "cash_buffer"], ["high_cost"]),
    "at_90": ("1000", "900", "positive", "Moderate Risk", "Fair", "high",
              ["cut_costs", "working_capital", "cash_buffer"], ["high_cost"]),
    "over_90": ("1000", "901", "positive", "High Risk", "Fair", "high",
                ["cut_costs", "improve_margin", "working_capital", "cash_buffer"], ["high_cost"]),
    "even": ("1000", "1000", "break_even", "High Risk", "Poor", "high",
             ["cut_costs", "improve_margin", "working_capital", "cash_buffer"], ["high_cost"]),
    "loss": ("1000", "1200", "negative", "High Risk", "Poor", "high",
             ["cut_costs", "restore_profit", "working_capital", "cash_buffer"], ["net_loss", "high_cost"]),
    "no_revenue": ("0", "500", "negative", "High Risk", "Poor", "controlled",
                   ["cut_costs", "restore_profit", "cash_buffer"], ["net_loss", "high_cost"]),
    "no_cost": ("1000", "0", "positive", "Low Risk", "Good", "controlled", ["cash_buffer"], ["healthy"]),
    "all_zero": ("0", "0", "break_even", "High Risk", "Poor", "controlled",
                 ["cut_costs", "improve_margin", "cash_buffer"], ["high_cost"]),
    "refunds": ("-100", "-300", "positive", "High Risk", "Fair", "controlled",
                ["cut_costs", "improve_margin", "cash_buffer"], ["high_cost"]),
}
IDS = {name: i + 1 for i, name in enumerate(GRADES)}


@pytest.fixture(scope="module")
def graded(spark):
    uploads, entries = tables(spark, {IDS[n]: side_rows(v[0], v[1]) for n, v in GRADES.items()})
    ledger = cl.clean_ledger(uploads, entries).cache()
    return uploads, ledger


def _by_business(df, col):
    out: dict[int, list] = {}
    for bid, v in rows(df, "business_id", col, order=("business_id", "position")):
        out.setdefault(bid, []).append(v)
    return out


def test_grades(graded):
    _, ledger = graded
    card = {r["business_id"]: r for r in sc.business_scorecard(ledger).collect()}
    for name, (_, _, flow, risk, credit, *_rest) in GRADES.items():
        r = card[IDS[name]]
        assert (r["cash_flow"], r["risk_level"], r["credit_level"]) == (flow, risk, credit), name
        assert r["position"] == ("surplus" if flow != "negative" else "deficit"), name


def test_ratios_fall_back_without_revenue(graded):
    _, ledger = graded
    ratios = {b: (er, pm, pct) for b, er, pm, pct in rows(
        sc.financial_ratios(sc.ledger_totals(ledger)), "business_id", "expense_ratio", "profit_margin", "expense_pct")}
    assert ratios[IDS["no_revenue"]] == (1.0, 0.0, 0.0)
    assert ratios[IDS["at_85"]] == pytest.approx((0.85, 0.15, 85.0))
    burn = {b: (br, rw) for b, br, rw in rows(sc.burn_runway(sc.ledger_totals(ledger)),
                                               "business_id", "burn_rate", "runway_months")}
    assert burn[IDS["under_70"]] == (Decimal("699.00"), pytest.approx(301 / 699))
    assert burn[IDS["loss"]][1] == 0.0


# case: (industry, revenue, expense, expense status, margin status)
COMPARISON = {
    "at_ratio_norm": ("Retail", "1000", "750", "Good", "Good"),
    "at_margin_norm": ("Retail", "1000", "800", "Average", "Good"),
    "in_both_bands": ("Retail", "1000", "810", "Average", "Average"),
    "float_edge": ("Retail", "1000", "820", "Average", "Low"),
    "at_band_end": ("Retail", "1000", "825", "Average", "Low"),
    "past_band": ("Retail", "1000", "826", "High", "Low"),
    "restaurant_edge": ("Restaurant", "1000", "892", "Average", "Average"),
    "it_edge": ("IT Services", "1000", "685", "High", "Average"),
    "factory_edge": ("Manufacturing", "1000", "770", "Average", "Average"),
    "no_revenue": ("Retail", "0", "500", "Good", "Low"),
    "negative_revenue": ("Retail", "-100", "50", "Good", "Good"),
    "unknown_industry": ("retail", "1000", "500", None, None),
}


def test_industry_comparison(spark):
    ids = {n: i + 1 for i, n in enumerate(COMPARISON)}
    uploads, entries = tables(spark, {ids[n]: side_rows(v[1], v[2]) for n, v in COMPARISON.items()})
    businesses = spark.createDataFrame([(ids[n], n, v[0]) for n, v in COMPARISON.items()],
                                       "business_id bigint, company_name string, industry string")
    norms = spark.createDataFrame([("Retail", 0.75, 0.20), ("Restaurant", 0.85, 0.12),
                                   ("IT Services", 0.60, 0.35), ("Manufacturing", 0.70, 0.25)],
                                  "industry string, expense_ratio double, profit_margin double")
    card = sc.business_scorecard(cl.clean_ledger(uploads, entries))
    got = {}
    for bid, metric, status in rows(cmp.industry_comparison(card, businesses, norms), "business_id", "metric", "status"):
        got[(bid, metric)] = status
    for name, (_, _, _, ratio_status, margin_status) in COMPARISON.items():
        assert got[(ids[name], "Expense Ratio")] == ratio_status, name
        assert got[(ids[name], "Profit Margin")] == margin_status, name
    attached = rows(cmp.attach_industry_norms(businesses, norms), "business_id", "norm_expense_ratio",
                    order=("business_id",))
    assert attached[ids["unknown_industry"] - 1] == (ids["unknown_industry"], None)


def test_sample_business(spark):
    uploads, entries = tables(spark, {7: SAMPLE_ROWS})
    ledger = cl.clean_ledger(uploads, entries)
    card = sc.business_scorecard(ledger).first()
    assert (card["revenue"], card["expense"], card["net"]) == (Decimal("790000.00"), Decimal("299000.00"),
                                                                Decimal("491000.00"))
    assert (card["risk_level"], card["credit_level"], card["cash_flow"]) == ("Low Risk", "Good", "positive")
    heads = rows(sm.expense_heads(ledger, uploads), "head", "total", order=("rank",))
    assert [(h, int(t)) for h, t in heads] == [("Rent", 124000), ("Salaries", 111000), ("Utilities", 20000),
                                               ("Marketing", 15000), ("Transport", 14000),
                                               ("Electricity", 8000), ("Internet", 7000)]
    top = rows(sm.top_expense_heads(ledger, uploads, 3), "head", order=("rank",))
    assert [h for (h,) in top] == ["Rent", "Salaries", "Utilities"]
    assert rows(sm.biggest_expense_head(ledger, uploads), "head") == [("Rent",)]
