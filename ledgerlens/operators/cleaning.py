"""From raw uploaded ledger lines to the clean, typed ledger.

``ledger_entries`` holds one row per data line of every spreadsheet upload,
with the cells as raw text.  The clean ledger keeps the lines of accepted
uploads only, counts a redelivered ``entry_id`` once, and types each cell:

* category: trimmed of Unicode white space and lower-cased; 'nan' when missing;
* amount: an exact ``decimal(18,2)``, 0 (flagged invalid) when unparseable;
* txn_date: yyyy-MM-dd or M/d/yyyy when a real date, else null;
* description: unchanged, null when missing.

Plan shape: the accepted-upload filter is a semi join against a projection of
``uploads`` (broadcast by the planner only while its estimated size is under
the broadcast threshold, a shuffle join beyond it), then redelivered copies
are removed by an aggregate on ``entry_id``: partially inside each task, then
after one hash exchange on ``entry_id``.  Cells are typed before all that, as
dates and amounts take less room in an exchange than their texts.  Distinct ids spread evenly however
skewed businesses are, and a hot group of copies is collapsed before the
exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import EXPENSE, MONEY, MONEY_SUM, REVENUE
from ledgerlens.functions import (missing_token, month_key, month_label, month_start,
                                  null_if_missing, parse_amount, parse_date, strip_ws)
from ledgerlens.operators.ranking import discrete_percentiles
from ledgerlens.sources.uploads import accepted_uploads

CLEAN_COLUMNS = ("entry_id", "upload_id", "business_id", "line_no", "txn_date",
                 "category", "amount", "amount_valid", "description")


def clean_category(raw: Column) -> Column:
    """Trimmed lower-case category; 'nan' for a missing cell."""
    return F.when(missing_token(raw), F.lit("nan")).otherwise(F.lower(strip_ws(raw)))


def accepted_entries(uploads: DataFrame, entries: DataFrame, whole_lines: bool = False) -> DataFrame:
    """Lines of accepted uploads, raw or typed, one per entry_id, with the earliest ``loaded_at`` of its copies.

    Duplicate removal keeps its map-side partial step: a line redelivered
    many times (even a third of all rows) is collapsed inside every task
    before the exchange on entry_id, so no task receives the whole group.
    With ``whole_lines`` a line's cells pass it as one value, which is faster for
    jobs that use all columns; otherwise unused columns are never read.
    """
    accepted = accepted_uploads(uploads).select("upload_id")
    kept = {"loaded_at": F.min}
    lines = entries.join(accepted, "upload_id", "left_semi").groupBy("entry_id")
    if whole_lines:
        cells = F.struct(*[c for c in entries.columns if c not in ("entry_id", *kept)])
        return (lines.agg(F.first(cells).alias("_line"), *[f(c).alias(c) for c, f in kept.items() if c in entries.columns])
                .select("*", "_line.*").select(*entries.columns))
    return (lines.agg(*[kept.get(c, F.first)(c).alias(c) for c in entries.columns if c != "entry_id"])
            .select(*entries.columns))


def typed_cells() -> list[Column]:
    """txn_date, category, amount, amount_valid and description from a line's raw cells."""
    amount = parse_amount(null_if_missing(F.col("amount_text")))
    return [parse_date(null_if_missing(F.col("date_text"))).alias("txn_date"),
            clean_category(F.col("category_text")).alias("category"),
            F.coalesce(amount, F.lit(0).cast(MONEY)).alias("amount"),
            amount.isNotNull().alias("amount_valid"),
            null_if_missing(F.col("description")).alias("description")]


def clean_lines(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Types the raw cells of ledger lines (a narrow projection, no shuffle)."""
    return raw.select("entry_id", "upload_id", "business_id", "line_no", *typed_cells(), *extra)


def clean_ledger(uploads: DataFrame, entries: DataFrame, extra: Sequence[str] = (),
                 whole_lines: bool = False) -> DataFrame:
    """The clean ledger: one typed row per distinct entry_id of an accepted upload.

    ``extra`` carries raw columns along (such as ``loaded_at``); ``whole_lines``
    suits jobs that use all columns (see ``accepted_entries``).
    """
    return accepted_entries(uploads, clean_lines(entries, extra), whole_lines)


def normalize_category(uploads: DataFrame, entries: DataFrame) -> DataFrame:
    """entry_id, category, is_revenue, is_expense for every clean ledger line."""
    raw = accepted_entries(uploads, entries)
    cat = clean_category(F.col("category_text"))
    return raw.select("entry_id", cat.alias("category"),
                      (cat == REVENUE).alias("is_revenue"), (cat == EXPENSE).alias("is_expense"))


def coerce_amount(uploads: DataFrame, entries: DataFrame, on_invalid: str = "zero") -> DataFrame:
    """entry_id, amount, amount_valid; an invalid amount is 0 ('zero') or dropped ('drop')."""
    if on_invalid not in ("zero", "drop"):
        raise ValueError("on_invalid must be 'zero' or 'drop'")
    raw = accepted_entries(uploads, entries)
    amount = parse_amount(null_if_missing(F.col("amount_text")))
    out = raw.select("entry_id", F.coalesce(amount, F.lit(0).cast(MONEY)).alias("amount"),
                     amount.isNotNull().alias("amount_valid"))
    return out.filter("amount_valid") if on_invalid == "drop" else out


def parse_dates(uploads: DataFrame, entries: DataFrame, drop_invalid: bool = False) -> DataFrame:
    """entry_id, txn_date, date_valid; undated lines are kept unless drop_invalid."""
    raw = accepted_entries(uploads, entries)
    d = parse_date(null_if_missing(F.col("date_text")))
    out = raw.select("entry_id", d.alias("txn_date"), d.isNotNull().alias("date_valid"))
    return out.filter("date_valid") if drop_invalid else out


def filter_categories(ledger: DataFrame, categories: Sequence[str] = (REVENUE, EXPENSE)) -> DataFrame:
    """Clean ledger rows whose category is in ``categories`` (a pushed-down filter)."""
    return (ledger.filter(F.col("category").isin(*categories))
            .select("entry_id", "business_id", "txn_date", "category", "amount", "description"))


def month_bucket(ledger: DataFrame) -> DataFrame:
    """Calendar month and its display labels for each dated clean ledger row."""
    m = month_start(F.col("txn_date"))
    return (ledger.filter(F.col("txn_date").isNotNull())
            .select("entry_id", m.alias("month"), month_label(m).alias("month_label"),
                    month_key(m).alias("month_key")))


def ledger_quality_profile(uploads: DataFrame, entries: DataFrame) -> DataFrame:
    """Per accepted upload: lines, redelivered copies and unusable cells.

    Two exchanges: one on entry_id (counting copies while removing them), one
    on upload_id over already-reduced per-line flags with partial aggregation.
    """
    accepted = accepted_uploads(uploads).select("upload_id")
    raw = entries.join(accepted, "upload_id", "left_semi")
    per_line = (raw.groupBy("entry_id")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.first("upload_id").alias("upload_id"),
                     F.first("business_id").alias("business_id"),
                     F.first("date_text").alias("date_text"),
                     F.first("category_text").alias("category_text"),
                     F.first("amount_text").alias("amount_text"),
                     F.first("description").alias("description")))
    cat = clean_category(F.col("category_text"))
    flags = per_line.select(
        "upload_id", "business_id", "copies",
        parse_amount(null_if_missing(F.col("amount_text"))).isNull().alias("bad_amount"),
        parse_date(null_if_missing(F.col("date_text"))).isNull().alias("bad_date"),
        (~cat.isin(REVENUE, EXPENSE)).alias("other_category"),
        null_if_missing(F.col("description")).isNull().alias("no_description"))

    def n(c: str) -> Column:
        return F.count_if(F.col(c)).alias(c)

    return (flags.groupBy("upload_id", "business_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.col("copies") - 1).cast("bigint").alias("redelivered"),
                 n("bad_amount"), n("bad_date"), n("other_category"), n("no_description")))


def repeated_line_audit(ledger: DataFrame) -> DataFrame:
    """Identical (date, category, amount, description) lines on two or more entries of a business."""
    keys = ["business_id", "txn_date", "category", "amount", "description"]
    return (ledger.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("upload_id").alias("uploads"))
            .filter(F.col("copies") >= 2))


def _side_sum(category: str, extra: Column | None = None) -> Column:
    cond = F.col("category") == category
    if extra is not None:
        cond = cond & extra
    return F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)).cast(MONEY_SUM)


def late_restatement_impact(ledger: DataFrame, cutoff) -> DataFrame:
    """Business months whose revenue or expense changed by lines loaded after ``cutoff``.

    ``ledger`` is the clean ledger carrying ``loaded_at``.
    """
    ts_type = ledger.schema["loaded_at"].dataType.simpleString()
    before = F.col("loaded_at") <= F.lit(cutoff).cast(ts_type)
    out = (ledger.filter(F.col("txn_date").isNotNull())
           .groupBy("business_id", month_start(F.col("txn_date")).alias("month"))
           .agg(_side_sum(REVENUE, before).alias("revenue_at_cutoff"),
                _side_sum(EXPENSE, before).alias("expense_at_cutoff"),
                _side_sum(REVENUE).alias("revenue_final"),
                _side_sum(EXPENSE).alias("expense_final")))
    return out.filter((F.col("revenue_at_cutoff") != F.col("revenue_final"))
                      | (F.col("expense_at_cutoff") != F.col("expense_final")))


def upload_arrival_lag(ledger: DataFrame, late_days: int = 90) -> DataFrame:
    """How long after its transaction date each business's dated lines arrive.

    ``ledger`` is the clean ledger carrying ``loaded_at``.  Per business:
    dated_lines, the median, 90th percentile and largest lag in days, and
    late_lines arriving more than ``late_days`` after their date.  All figures
    are exact and come from the number of lines per lag.
    """
    lag = F.datediff(F.to_date(F.col("loaded_at")), F.col("txn_date"))
    dated = ledger.filter(F.col("txn_date").isNotNull()).select("business_id", lag.alias("lag"))
    totals = dated.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("dated_lines"), F.max("lag").alias("max_lag_days"),
        F.count_if(F.col("lag") > late_days).alias("late_lines"))
    middle = discrete_percentiles(dated, ["business_id"], "lag", {"median_lag_days": 50, "p90_lag_days": 90})
    return totals.join(middle, "business_id", "left").select(
        "business_id", "dated_lines", "median_lag_days", "p90_lag_days", "max_lag_days", "late_lines")
