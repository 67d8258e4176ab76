"""Properties: results do not depend on row order, partitioning or other businesses."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators import cleaning as cl
from ledgerlens.operators import forecasting as fc
from ledgerlens.operators import scoring as sc
from ledgerlens.operators import summaries as sm
from ledgers import rows, tables

CATEGORIES = ["Revenue", "Expense", " expense ", "Transfer", "", None, "REVENUE\t"]
AMOUNTS = ["100", "-20.5", "1,000", "3e2", "0.005", "abc", None, " 7 "]
DATES = ["2025-01-03", "2025-02-28", "3/15/2025", "2025-02-30", None, "2024-12-31"]

line = st.tuples(st.sampled_from(DATES), st.sampled_from(CATEGORIES), st.sampled_from(AMOUNTS),
                 st.sampled_from(["Rent", "rent", None, "Fuel "]))
ledgers = st.dictionaries(st.integers(1, 6), st.lists(line, min_size=1, max_size=12), min_size=1, max_size=4)


def _views(uploads, entries):
    ledger = cl.clean_ledger(uploads, entries)
    return (sorted(rows(sc.business_scorecard(ledger), "business_id", "revenue", "expense", "risk_level")),
            sorted(rows(sm.monthly_summary(ledger), "business_id", "month", "revenue", "expense")),
            sorted(rows(fc.forecast_next_months(fc.forecast_history(ledger)), "business_id", "step",
                        "forecast_revenue", "forecast_expense")))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(ledgers, st.randoms(use_true_random=False))
def test_order_and_partitioning_change_nothing(spark, data, rnd):
    uploads, entries = tables(spark, data)
    base = _views(uploads, entries)
    shuffled = spark.createDataFrame(rnd.sample(entries.collect(), entries.count()), entries.schema)
    assert _views(uploads, shuffled.repartition(rnd.randint(1, 7))) == base


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(ledgers)
def test_one_business_never_affects_another(spark, data):
    uploads, entries = tables(spark, data)
    together = _views(uploads, entries)
    for bid in data:
        u, e = tables(spark, {bid: data[bid]})
        alone = _views(u, e)
        for part, whole in zip(alone, together):
            mine = [r for r in whole if r[0] == bid]
            assert [r[1:] for r in part] == [r[1:] for r in mine]


def test_months_add_up_to_totals_when_all_dates_are_valid(spark):
    rnd = random.Random(3)
    lines = [(f"2025-{rnd.randint(1, 12):02d}-{rnd.randint(1, 28):02d}", rnd.choice(["Revenue", "Expense", "Tax"]),
              f"{rnd.randint(-500, 5000)}.{rnd.randint(0, 99):02d}", "x") for _ in range(300)]
    uploads, entries = tables(spark, {1: lines, 2: lines[:40]})
    ledger = cl.clean_ledger(uploads, entries)
    totals = {b: (r, e) for b, r, e in rows(sc.ledger_totals(ledger), "business_id", "revenue", "expense")}
    months: dict[int, list] = {}
    for b, r, e in rows(sm.monthly_summary(ledger), "business_id", "revenue", "expense"):
        acc = months.setdefault(b, [0, 0])
        acc[0] += r
        acc[1] += e
    assert {b: tuple(v) for b, v in months.items()} == totals
