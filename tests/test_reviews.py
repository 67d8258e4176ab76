"""Reviews whose result SQL does not state, against plain versions on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.operators.head_groups import merged_expense_heads
from ledgerlens.operators.portfolio import head_sketches, period_head_counts
from ledgerlens.operators.refunds import refund_matches, settle
from ledgerlens.operators.resends import resent_months
from ledgerlens.operators.trend_breaks import best_cuts, trend_breaks
from ledgerlens.sources.pdf_text import pdf_statement_lines
from ledgers import UPLOADS, rows

DAY = dt.date(2025, 1, 1)
LEDGER = "entry_id bigint, business_id bigint, txn_date date, category string, amount decimal(18,2), description string"


def alike(a: str, b: str) -> bool:
    a, b = (" ".join(x.lower().split()) for x in (a, b))
    if a == b:
        return True
    if min(len(a), len(b)) < 5 or re.sub("[^0-9]", "", a) != re.sub("[^0-9]", "", b):
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:]


def test_many_refund_groups_are_settled_in_one_go():
    # Made-up groups of one original and one refund; the batches cut a group apart.
    n = 3000
    lines = pa.RecordBatch.from_pydict({
        "item": np.repeat(np.arange(n), 2), "run": np.zeros(2 * n, np.int64), "entry_id": np.arange(2 * n),
        "business_id": np.ones(2 * n, np.int64), "day": pa.array([5] * 2 * n, pa.int32()), "cents": [7, -7] * n})
    settled = list(settle([lines.slice(0, 2001), lines.slice(2001)]))
    assert len(settled) <= 3
    got = [row for part in settled for row in part.to_pylist()]
    assert [(r["entry_id"], r["original_entry_id"]) for r in got] == [(2 * i + 1, 2 * i) for i in range(n)]


def test_heads_alike_in_spelling_form_groups(spark):
    rng, heads = random.Random(6), {}
    for business in (1, 2):
        names = {"Office rent", "OFFICE  rent ", "Ofice rent", "Office rant", "Invoice 12", "Invoice 13", "Tea", "Tee", "", " "}
        names |= {"".join(rng.choices("ab1", k=rng.randint(4, 7))) for _ in range(60)}
        names |= {"long chain" + "x" * i for i in range(15)}
        heads |= {(business, name): Decimal(rng.randint(-3, 9)) for name in names}
    got = merged_expense_heads(spark.createDataFrame([(*k, v) for k, v in heads.items()],
                                                     "business_id bigint, head string, total decimal(28,2)"))
    group = {k: k for k in heads}
    for a, b in itertools.combinations(heads, 2):
        if a[0] == b[0] and group[a] != group[b] and alike(a[1], b[1]):
            old, new = group[a], group[b]
            group = {k: new if g == old else g for k, g in group.items()}
    members = {g: [k for k in heads if group[k] == g] for g in set(group.values())}
    expected = {(*k, v, min(m, key=lambda x: (-heads[x], x[1]))[1], len(m), sum(heads[x] for x in m))
                for k, v in heads.items() for m in [members[group[k]]]}
    got = set(rows(got, "business_id", "head", "total", "group_head", "group_size", "group_total"))
    assert (got - expected, expected - got) == (set(), set())


def plain_cuts(t, y):
    def error(a, b):
        fit = np.polyfit(t[a:b], y[a:b], 1)
        return float(((np.polyval(fit, t[a:b]) - y[a:b]) ** 2).sum())

    n, slack, found = len(t), 1e-12 * float(y @ y), []
    for k in range(n // 3):
        for cuts in itertools.combinations(range(3, n - 2), k):
            edges = [0, *cuts, n]
            if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                cost = sum(error(a, b) for a, b in zip(edges, edges[1:])) + 3 * np.log(n) * error(0, n) / (n - 2) * k
                found.append((cost, k, list(cuts)))
    least = min(found)[0]
    return min((k, cuts) for cost, k, cuts in found if cost <= least + slack)[1]


def test_breaks_equal_trying_every_cut():
    rng = np.random.default_rng(3)
    for n in [6, 7, 9, 10, 12] * 6:
        t, at = np.arange(n, dtype=float), rng.integers(2, n - 1)
        y = np.where(t < at, 5 * t, 90 - 7 * t) * 1000 + rng.choice([0, 300, 9000]) * rng.standard_normal(n)
        assert best_cuts(t, y) == best_cuts(t, y * 64) == plain_cuts(t, y)
    assert best_cuts(np.arange(9.0), np.full(9, 7.25)) == [] == best_cuts(np.arange(5.0), np.array([0, 9, 0, 9, 0.0]))


def test_segments_carry_dates_and_slopes(spark):
    months = [dt.date(2024, m, 1) for m in range(1, 11)]
    history = [(5, m, Decimal(100 * i if i < 5 else 2000 - 50 * i), Decimal(7)) for i, m in enumerate(months)]
    got = trend_breaks(spark.createDataFrame(history, "business_id bigint, month date, revenue decimal(28,2), expense decimal(28,2)"))
    assert [(*r[:6], round(r[6], 6)) for r in rows(got, *got.columns, order=("series", "segment"))] == [
        (5, "expense", 1, months[0], months[9], 10, 0), (5, "revenue", 1, months[0], months[4], 5, 100),
        (5, "revenue", 2, months[5], months[9], 5, -50)]


def test_refunds_choose_one_after_the_other(spark):
    rng, lines = random.Random(9), []
    for n in range(700):
        lines.append((n, rng.choice([1, 1, 1, 2]), DAY + dt.timedelta(days=rng.choice([rng.randint(0, 60), rng.randint(200, 300)])),
                      rng.choice(["revenue", "expense", "transfer"]), Decimal(rng.choice([5, 5, 7, 9, 12, 0, -5, -7, -9])),
                      rng.choice(["a", "a ", None, ""])))
    expected, taken = {}, set()
    for entry, business, day, category, amount, text in sorted(lines, key=lambda r: (r[2], r[0])):
        if amount < 0 and category != "transfer":
            fits = [r for r in lines if r[1] == business and r[3] == category and r[5] == text and r[4] >= -amount
                    and 0 <= (day - r[2]).days <= 30 and r[0] not in taken]
            best = max(fits, key=lambda r: (r[4] == -amount, r[2], r[0]), default=None)
            expected[entry] = (best and best[0], best and best[2])
            taken.add(best and best[0])
    got = rows(refund_matches(spark.createDataFrame(lines, LEDGER)), "entry_id", "original_entry_id", "original_date")
    assert {e: (o, d) for e, o, d in got} == expected and len(got) == len(expected)


def test_each_file_is_compared_with_the_one_before_it(spark):
    # Made-up lines with equal ones within and across files; some have no business, date, category or text.
    rng, files = random.Random(4), defaultdict(Counter)
    sent = {upload: rng.choice([None, dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)]) for upload in range(1, 9)}
    lines = [(rng.randint(1, 8), rng.choice([1, 1, 2, None]), rng.choice([None, DAY, DAY, dt.date(2025, 1, 9), dt.date(2025, 2, 1)]),
              rng.choice(["expense", None]), Decimal(rng.randint(1, 2)), rng.choice(["a", "a ", None])) for _ in range(500)]
    for upload, business, day, *cells in lines:
        if business and day:
            files[business, day.replace(day=1), upload][day, *cells] += 1
    expected = []
    for (business, month), group in itertools.groupby(
            sorted(files, key=lambda f: (*f[:2], sent[f[2]] or dt.datetime.min, f[2])), key=lambda f: f[:2]):
        for (*_, old), (*_, new) in itertools.pairwise(group):
            a, b = files[business, month, old], files[business, month, new]
            expected.append((new, month, business, old, (a & b).total(), (b - a).total(), (a - b).total()))
    ledger = spark.createDataFrame(lines, "upload_id bigint, business_id bigint, txn_date date, category string, amount decimal(18,2), description string")
    uploads = spark.createDataFrame([*sent.items()] * 2, "upload_id bigint, uploaded_at timestamp")
    got = resent_months(ledger, uploads)
    assert sorted(map(tuple, got.collect())) == sorted(expected) and any(r[4] for r in expected)
    assert resent_months(ledger.limit(0), uploads).count() == 0


def test_spans_are_answered_from_monthly_sketches(spark):
    rng = random.Random(1)
    used = [(b, f"head {rng.randint(0, 40_000 if b == 1 else 25)}", dt.date(2025, m, 1)) for b in (1, 2, 3) for m in (1, 2, 5)
            for _ in range(12_000 if b == 1 else 9)]
    businesses = spark.createDataFrame([(1, "Retail"), (2, None), (3, None)], "business_id bigint, industry string")
    sketches = head_sketches(spark.createDataFrame(used, "business_id bigint, head string, month date"), businesses)
    got = {tuple(r[:3]): r[3] for r in period_head_counts(sketches).collect()}
    assert len(got) == 12
    for (industry, start, end), heads in got.items():
        true = len({h for b, h, m in used if (b == 1) == (industry == "Retail") and start <= m <= end})
        assert abs(heads - true) <= int(0.05 * true)


def test_statement_lines_of_pdf_pages(spark):
    uploads = spark.createDataFrame([(1, 7, "a.PDF", dt.datetime(2025, 3, 1), 1, None), (2, 7, "b.csv", dt.datetime(2025, 3, 1), 1, "x")], UPLOADS)
    text = ("Statement\r\n 04/09 opening  payment 23,434.00 \r\n01/03 x 5.00 -6.10\n02/03 चाय 1.00\n31/02 a 1.00\n29/02 a 1.00\n"
            "1/03 a 1.00\n01/03 a 1,23.00\n01/03 a 12345678901234567.00\n01/03 2.00\n01/03 a 1.0")
    pages = spark.createDataFrame([(1, 3, text), (1, 4, None), (2, 1, "01/03 a 1.00")], "upload_id bigint, page_no int, page_text string")
    got = rows(pdf_statement_lines(uploads, pages), "line_no", "txn_date", "description", "amount", order=("line_no",))
    assert got == [(2, dt.date(2024, 9, 4), "opening  payment", Decimal("23434.00")), (3, dt.date(2025, 3, 1), "x 5.00", Decimal("-6.10")),
                   (4, dt.date(2024, 3, 2), "चाय", Decimal("1.00")), (5, None, "a", Decimal("1.00")), (6, dt.date(2024, 2, 29), "a", Decimal("1.00"))]
