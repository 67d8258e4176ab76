"""Cleaning rules: categories, amounts, dates, acceptance, and the dirty-ledger totals."""

from __future__ import annotations

from decimal import Decimal

import datetime as dt
from pyspark.sql import functions as F

from ledgerlens.functions import file_type, parse_amount, parse_date, strip_ws
from ledgerlens.operators import cleaning as cl
from ledgerlens.operators import scoring as sc
from ledgerlens.operators import summaries as sm
from ledgerlens.operators import forecasting as fc
from ledgerlens.sources import uploads as up
from ledgers import DIRTY_HEADER, DIRTY_ROWS, rows, tables


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_amounts_parse_plain_numerals_only(spark):
    raw = ["1000", " 831 ", "1.2e+04", "2.675", "-2.675", ".5", "+3", "5.",
           "1,200", "(50)", "₹8900", "inf", "1e20", "NA", "", None, "12.5.3", "-",
           "9999999999999999.99", "12345678901234567", "9999999999999999.995", "abc"]
    got = _one(spark, parse_amount, raw)
    want = [Decimal("1000.00"), Decimal("831.00"), Decimal("12000.00"), Decimal("2.68"), Decimal("-2.68"),
            Decimal("0.50"), Decimal("3.00"), Decimal("5.00"),
            None, None, None, None, None, None, None, None, None, None,
            Decimal("9999999999999999.99"), None, None, None]
    assert got == want


def test_dates_iso_or_us_and_real_only(spark):
    raw = ["2025-01-05", " 2025-01-03 ", "4/9/2025", "04/09/2025", "12/31/2024", "2025-02-30",
           "31/31/2024", "00/00/0000", "2025-1-5", "yesterday", "", None, "2024-02-29"]
    got = _one(spark, parse_date, raw)
    want = [dt.date(2025, 1, 5), dt.date(2025, 1, 3), dt.date(2025, 4, 9), dt.date(2025, 4, 9),
            dt.date(2024, 12, 31), None, None, None, None, None, None, None, dt.date(2024, 2, 29)]
    assert got == want


def test_dates_are_cast_not_parsed_by_pattern(spark):
    plan = spark.createDataFrame([], "v string").select(parse_date(F.col("v")))._jdf.queryExecution().analyzed().toString()
    assert "cast" in plan and "to_date" not in plan and "gettimestamp" not in plan.lower()


def test_whole_lines_give_the_same_ledger_with_one_value_per_copy(spark):
    uploads, entries = tables(spark, {7: [*DIRTY_ROWS, (None, None, None, None)]}, header=DIRTY_HEADER)
    copies = entries.unionByName(entries)
    by_column = cl.clean_ledger(uploads, copies, ["loaded_at"])
    whole = cl.clean_ledger(uploads, copies, ["loaded_at"], whole_lines=True)
    assert whole.schema == by_column.schema
    assert sorted(whole.collect(), key=lambda r: r.entry_id) == sorted(by_column.collect(), key=lambda r: r.entry_id)
    assert whole.count() == entries.count()


def test_copies_of_odd_lines_count_once(spark):
    # Made-up lines: empty cells, a line without business, a file that was not accepted, every line sent twice.
    uploads, entries = tables(spark, {1: [(None, None, None, None), ("2025-02-30", "\tRevenue", "1e2", "NA")], 2: [("4/9/2025", "Loan", "x", " ")]})
    uploads = uploads.withColumn("header_line", F.when(F.col("business_id") == 1, F.col("header_line")))
    lost = entries.withColumns({"entry_id": F.col("entry_id") + 10, "business_id": F.lit(None).cast("bigint")})
    lines = entries.unionByName(lost)
    got = cl.clean_ledger(uploads, lines.unionByName(lines))
    empty, undated = ("nan", Decimal("0.00"), False, None), ("revenue", Decimal("100.00"), True, None)
    assert rows(got, *cl.CLEAN_COLUMNS, order=("entry_id",)) == [
        (1, 1001, 1, 2, None, *empty), (2, 1001, 1, 3, None, *undated),
        (11, 1001, None, 2, None, *empty), (12, 1001, None, 3, None, *undated)]
    assert cl.clean_ledger(uploads, lines.limit(0)).count() == 0


def test_category_trims_unicode_space_and_lowercases(spark):
    raw = ["\tExpense", "revenue ", " Revenue ", "EXPENSE", "Expenses", "Revenue/Expense",
           "NA", "N/A", "null", "", None, " "]
    got = _one(spark, cl.clean_category, raw)
    assert got == ["expense", "revenue", "revenue", "expense", "expenses", "revenue/expense",
                   "nan", "nan", "nan", "nan", "nan", ""]


def test_strip_keeps_inner_space_and_byte_order_mark(spark):
    assert _one(spark, strip_ws, ["  a  b\t", "﻿Date "]) == ["a  b", "﻿Date"]


def test_file_type_after_last_dot(spark):
    got = _one(spark, file_type, ["a.CSV", "ledger.v2.2024.xlsx", "noext", "statement.PDF", "x.", None])
    assert got == ["csv", "xlsx", None, "pdf", "", None]


def test_upload_manifest_statuses(spark):
    uploads = spark.createDataFrame([
        (1, 1, "a.csv", None, 1, "Date,Category,Amount,Description"),
        (2, 1, "b.XLSX", None, 1, " Date , Category ,Amount"),
        (3, 1, "c.csv", None, 1, "date,category,amount,description"),
        (4, 1, "d.csv", None, 1, None),
        (5, 1, "e.pdf", None, 1, None),
        (6, 1, "f.png", None, 1, None),
        (7, 1, "g.csv", None, 1, "Date,Type,Value,Description"),
        (8, 1, "h", None, 1, "Category,Amount"),
        (9, 1, "i.csv", None, 1, "   "),
    ], "upload_id bigint, business_id bigint, file_name string, uploaded_at timestamp_ntz, "
       "byte_size bigint, header_line string")
    got = rows(up.upload_manifest(uploads), "upload_id", "file_type", "status", "reason", "missing",
               order=("upload_id",))
    assert got == [
        (1, "csv", "ledger", None, []),
        (2, "xlsx", "ledger", None, []),
        (3, "csv", "rejected", "missing_columns", ["Category", "Amount"]),
        (4, "csv", "rejected", "no_header", ["Category", "Amount"]),
        (5, "pdf", "document", None, None),
        (6, "png", "unsupported", "file_type", None),
        (7, "csv", "rejected", "missing_columns", ["Category", "Amount"]),
        (8, None, "unsupported", "file_type", None),
        (9, "csv", "rejected", "no_header", ["Category", "Amount"]),
    ]
    checks = rows(up.validate_columns(uploads), "upload_id", "accepted", "has_date", "has_description",
                  order=("upload_id",))
    assert checks[:2] == [(1, True, True, True), (2, True, True, False)]


def test_dirty_ledger(spark):
    uploads, entries = tables(spark, {1: DIRTY_ROWS}, header=DIRTY_HEADER)
    ledger = cl.clean_ledger(uploads, entries)
    assert rows(sc.ledger_totals(ledger), "revenue", "expense", "net") == [
        (Decimal("1400.00"), Decimal("450.00"), Decimal("950.00"))]
    monthly = rows(sm.monthly_summary(ledger), "month", "revenue", "expense", order=("month",))
    assert [(m.month, float(r), float(e)) for m, r, e in monthly] == [
        (1, 1000.0, 450.0), (2, 0.0, 0.0), (3, 0.0, 0.0), (4, 0.0, 0.0), (5, -100.0, 0.0)]
    cats = sorted(r[0] for r in sm.category_trend(ledger).select("category").distinct().collect())
    assert cats == ["expense", "nan", "revenue", "transfer"]
    hist = fc.month_index(fc.forecast_history(ledger))
    assert [(m.month, t) for m, t in rows(hist, "month", "t", order=("month",))] == [(1, 0), (2, 1), (5, 2)]
    heads = rows(sm.expense_heads(ledger, uploads), "head", "total", "rank", order=("rank",))
    assert heads == [("Rent", Decimal("200.00"), 1), ("rent", Decimal("200.00"), 2),
                     ("Power", Decimal("0.00"), 3)]


def test_redelivered_entry_counts_once_and_rejected_upload_never(spark):
    uploads, entries = tables(spark, {1: [("2025-01-01", "Revenue", "10", "a"),
                                          ("2025-01-01", "Revenue", "10", "a")]})
    copy = entries.filter("entry_id = 1")
    rejected_upload = spark.createDataFrame(
        [(99, 1, "x.csv", None, 1, "Date,Type,Value")], uploads.schema)
    rejected_line = entries.filter("entry_id = 2").withColumn("entry_id", F.lit(3).cast("bigint")) \
        .withColumn("upload_id", F.lit(99).cast("bigint"))
    ledger = cl.clean_ledger(uploads.unionByName(rejected_upload), entries.unionByName(copy).unionByName(rejected_line))
    assert sorted(r[0] for r in ledger.select("entry_id").collect()) == [1, 2]
    assert rows(sc.ledger_totals(ledger), "revenue") == [(Decimal("20.00"),)]
    profile = rows(cl.ledger_quality_profile(uploads.unionByName(rejected_upload),
                                             entries.unionByName(copy)), "upload_id", "lines", "redelivered")
    assert profile == [(1001, 2, 1)]


def test_upload_without_description_column_counts_under_expense(spark):
    uploads, entries = tables(spark, {1: [("2025-01-01", "Expense", "10", None),
                                          ("2025-01-02", "Expense", "5", None)]},
                              header="Date,Category,Amount")
    ledger = cl.clean_ledger(uploads, entries)
    assert rows(sm.expense_heads(ledger, uploads), "head", "total", "rank") == [("expense", Decimal("15.00"), 1)]


def test_coerce_amount_drop_and_parse_dates(spark):
    uploads, entries = tables(spark, {1: DIRTY_ROWS}, header=DIRTY_HEADER)
    kept = cl.coerce_amount(uploads, entries, "drop")
    assert kept.count() == len(DIRTY_ROWS) - 1
    assert cl.parse_dates(uploads, entries).filter("not date_valid").count() == 1


def test_pivot_keeps_odd_category_names(spark):
    uploads, entries = tables(spark, {1: [("2025-01-05", "a.b", "1", "x"), ("2025-01-06", "we`ird", "2", "x"),
                                          ("2025-02-06", " ", "3", "x"), ("2025-02-07", "Revenue", "4", "x")]})
    wide = sm.category_trend_pivot(sm.category_trend(cl.clean_ledger(uploads, entries)))
    assert wide.columns == ["business_id", "month_key", "total_", "total_a.b", "total_revenue", "total_we`ird"]
    got = {r["month_key"]: tuple(r)[2:] for r in wide.collect()}
    assert got == {"2025-01": (Decimal("0.00"), Decimal("1.00"), Decimal("0.00"), Decimal("2.00")),
                   "2025-02": (Decimal("3.00"), Decimal("0.00"), Decimal("4.00"), Decimal("0.00"))}


def test_pivot_takes_any_number_of_categories(spark):
    trend = spark.range(1200).selectExpr("1L business_id", "'2025-01' month_key", "concat('c', id) category",
                                         "cast(id as decimal(28,2)) total")
    (row,) = sm.category_trend_pivot(trend).collect()
    assert len(row) == 1202 and row["total_c1199"] == 1199


def test_head_trend_by_hand(spark):
    uploads, entries = tables(spark, {1: [("2025-01-05", "Expense", "10", "rent"), ("2025-01-09", "Expense", "5", "rent"),
                                          ("2025-02-01", "Expense", "1", "rent"), ("2025-02-01", "Expense", "9", "fuel"),
                                          ("junk", "Expense", "90", "fuel"), ("2025-02-01", "Revenue", "7", "fuel")]})
    got = rows(sm.head_trend(cl.clean_ledger(uploads, entries), uploads), "head", "month", "total", "rank",
               order=("head", "month"))
    assert got == [("fuel", dt.date(2025, 2, 1), Decimal("9.00"), 1), ("rent", dt.date(2025, 1, 1), Decimal("15.00"), 2),
                   ("rent", dt.date(2025, 2, 1), Decimal("1.00"), 2)]


def test_upload_arrival_lag_by_hand(spark):
    uploads, entries = tables(spark, {1: [("2025-05-01", "Revenue", "1", "a"), ("2025-05-30", "Expense", "1", "b"),
                                          ("2025-01-01", "Expense", "1", "c"), ("junk", "Revenue", "1", "d")]})
    # every line arrives at 2025-06-01 12:00, so the lags are 31, 2 and 151 days; the undated line is left out
    ledger = cl.clean_ledger(uploads, entries, ("loaded_at",))
    got = rows(cl.upload_arrival_lag(ledger), "business_id", "dated_lines", "median_lag_days", "p90_lag_days",
               "max_lag_days", "late_lines")
    assert got == [(1, 3, 31, 151, 151, 1)]
