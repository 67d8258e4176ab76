"""Monthly views and the expense breakdown.

Monthly figures are hash aggregates on (business, month) with map-side partial
sums.  Expense heads are aggregated on (business, head) first, so ranking
windows only ever see one row per head.  Top-k cuts are written as
``row_number() <= k``, which Spark plans as a per-task group limit before
the shuffle: a task forwards at most k rows per business however large the
business is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.config import (DEFAULT_THRESHOLDS, EXPENSE, LATEST_MONTHS, MONEY_SUM, MONEY_TOTAL,
                               REVENUE, TOP_HEADS, Thresholds)
from ledgerlens.functions import month_key, month_label, month_start
from ledgerlens.operators.ranking import rank_within_groups
from ledgerlens.operators.scoring import expense_pct_col
from ledgerlens.sinks.tables import workspace_dir
from ledgerlens.sources.uploads import accepted_uploads


def _sum_of(category: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("category") == category, F.col("amount"))),
                      F.lit(0)).cast(MONEY_SUM)


def monthly_summary(ledger: DataFrame) -> DataFrame:
    """Revenue, expense and net per business and observed month (dated rows only).

    A month holding only other categories is a row of zeros; months without
    dated rows are absent.
    """
    return (ledger.filter(F.col("txn_date").isNotNull())
            .groupBy("business_id", month_start(F.col("txn_date")).alias("month"))
            .agg(_sum_of(REVENUE).alias("revenue"), _sum_of(EXPENSE).alias("expense"))
            .select("business_id", "month", month_label(F.col("month")).alias("month_label"),
                    "revenue", "expense",
                    (F.col("revenue") - F.col("expense")).cast(MONEY_SUM).alias("net")))


def ledger_cube(ledger: DataFrame) -> DataFrame:
    """business_id, month (null for undated lines), category, total, lines.

    One pass over the clean ledger that every business- and month-level
    figure can be derived from exactly (decimal sums of sums): totals,
    monthly summary, forecast history and category trend.  It has one row
    per business, month and category that occur, so it is small next to the
    ledger and worth writing once when a job needs several of those views.
    """
    return (ledger.groupBy("business_id", month_start(F.col("txn_date")).alias("month"), "category")
            .agg(F.sum("amount").cast(MONEY_SUM).alias("total"), F.count(F.lit(1)).alias("lines")))


def head_cube(ledger: DataFrame, uploads: DataFrame) -> DataFrame:
    """business_id, month, category, head, total, lines: the ledger cube split by expense head.

    The head is null for other categories and for expenses without a named head.
    ``cube_from_heads`` sums it up to the ledger cube, so a job that needs both
    months and heads cleans the ledger once.
    """
    return (with_heads(ledger, uploads)
            .groupBy("business_id", month_start(F.col("txn_date")).alias("month"), "category", "head")
            .agg(F.sum("amount").cast(MONEY_SUM).alias("total"), F.count(F.lit(1)).alias("lines")))


def cube_from_heads(heads: DataFrame) -> DataFrame:
    """The same rows as ``ledger_cube`` of the ledger that the head cube was built from."""
    return (heads.groupBy("business_id", "month", "category")
            .agg(F.sum("total").cast(MONEY_SUM).alias("total"), F.sum("lines").alias("lines")))


def _cube_side(category: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("category") == category, F.col("total"))),
                      F.lit(0)).cast(MONEY_SUM)


def totals_from_cube(cube: DataFrame) -> DataFrame:
    """The same rows as ``ledger_totals`` of the ledger the cube was built from."""
    return (cube.groupBy("business_id")
            .agg(_cube_side(REVENUE).alias("revenue"), _cube_side(EXPENSE).alias("expense"))
            .withColumn("net", (F.col("revenue") - F.col("expense")).cast(MONEY_SUM)))


def monthly_from_cube(cube: DataFrame) -> DataFrame:
    """The same rows as ``monthly_summary`` of the ledger the cube was built from."""
    return (cube.filter(F.col("month").isNotNull())
            .groupBy("business_id", "month")
            .agg(_cube_side(REVENUE).alias("revenue"), _cube_side(EXPENSE).alias("expense"))
            .select("business_id", "month", month_label(F.col("month")).alias("month_label"),
                    "revenue", "expense",
                    (F.col("revenue") - F.col("expense")).cast(MONEY_SUM).alias("net")))


def category_trend(ledger: DataFrame) -> DataFrame:
    """Long form: total per business, 'yyyy-MM' month and clean category that occur together."""
    return (ledger.filter(F.col("txn_date").isNotNull())
            .groupBy("business_id", month_key(F.col("txn_date")).alias("month_key"), "category")
            .agg(F.sum("amount").cast(MONEY_SUM).alias("total")))


def category_trend_pivot(trend: DataFrame, categories: Sequence[str] | None = None) -> DataFrame:
    """Wide form of ``category_trend``: a column ``total_<category>`` per category, empty cells 0.

    Without ``categories`` the distinct categories, which become column names,
    are found with one distinct job over the trend, which is checkpointed for it.
    For open-ended categories use the long form.
    """
    if categories is None:
        workspace_dir(trend.sparkSession)
        trend = trend.checkpoint()
        categories = [r["category"] for r in trend.select("category").distinct().orderBy("category").collect()]
    categories = list(categories)
    wide = (trend.groupBy("business_id", "month_key")
            .pivot("category", categories)
            .agg(F.sum("total")))
    # Pivoted columns come in the order of ``categories``; renaming them by
    # position avoids parsing category text (dots, backticks) as column names.
    slots = [f"_c{i}" for i in range(len(categories))]
    wide = wide.toDF("business_id", "month_key", *slots)
    cols = [F.coalesce(F.col(s), F.lit(0)).cast(MONEY_SUM).alias(f"total_{c}") for s, c in zip(slots, categories)]
    return wide.select("business_id", "month_key", *cols)


def latest_months(monthly: DataFrame, n: int = LATEST_MONTHS) -> DataFrame:
    """The n most recent observed months of each business (by date, not label)."""
    w = Window.partitionBy("business_id").orderBy(F.col("month").desc())
    return (monthly.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= n)
            .select("business_id", "month", "revenue", "expense", "net"))


def portfolio_monthly_totals(monthly: DataFrame) -> DataFrame:
    """All businesses together per month, with the number of businesses active."""
    return (monthly.groupBy("month")
            .agg(F.count(F.lit(1)).alias("businesses"),
                 F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
                 F.sum("expense").cast(MONEY_TOTAL).alias("expense"),
                 F.sum("net").cast(MONEY_TOTAL).alias("net")))


# -- expense heads ----------------------------------------------------------------------

def with_heads(ledger: DataFrame, uploads: DataFrame) -> DataFrame:
    """business_id, category, head, amount, txn_date of clean ledger rows.

    The head of an expense is its description exactly as stored, or 'expense' where
    the upload's header has no Description column.  Other rows have no head.
    """
    desc_flag = accepted_uploads(uploads).select("upload_id", "has_description")
    head = F.when(F.col("has_description"), F.col("description")).otherwise(F.lit(EXPENSE))
    return (ledger.join(desc_flag, "upload_id", "left")
            .select("business_id", "category", F.when(F.col("category") == EXPENSE, head).alias("head"),
                    "amount", "txn_date"))


def head_lines(ledger: DataFrame, uploads: DataFrame) -> DataFrame:
    """business_id, head, amount, txn_date of clean expense rows that have a head."""
    return (with_heads(ledger.filter(F.col("category") == EXPENSE), uploads)
            .filter(F.col("head").isNotNull()).drop("category"))


def head_months(ledger: DataFrame, uploads: DataFrame) -> DataFrame:
    """business_id, head, month: the months in which each head occurs."""
    return (head_lines(ledger, uploads).filter("txn_date is not null")
            .select("business_id", "head", month_start(F.col("txn_date")).alias("month")))


def expense_head_totals(ledger: DataFrame, uploads: DataFrame) -> DataFrame:
    """Unranked business_id, head, total over clean expense rows."""
    return (head_lines(ledger, uploads).groupBy("business_id", "head")
            .agg(F.sum("amount").cast(MONEY_SUM).alias("total")))


def _head_order() -> list[Column]:
    return [F.col("total").desc(), F.col("head").asc()]


def expense_heads(ledger: DataFrame, uploads: DataFrame) -> DataFrame:
    """business_id, head, total, rank: heads ranked by total descending, ties by head.

    The ranking is split across tasks (see ``ranking.rank_within_groups``),
    which checkpoints the aggregated heads once when this is called.
    """
    totals = expense_head_totals(ledger, uploads)
    return _ranked(totals)


def _ranked(totals: DataFrame) -> DataFrame:
    return rank_within_groups(totals, ["business_id"], _head_order(), "rank").withColumn("rank", F.col("rank").cast("int"))


def head_trend(ledger: DataFrame, uploads: DataFrame) -> DataFrame:
    """business_id, head, month, total, rank: each head's monthly totals and its overall rank.

    Undated lines count towards the rank but have no month.  The monthly totals
    are checkpointed, so the ledger is read once.
    """
    workspace_dir(ledger.sparkSession)
    monthly = (head_lines(ledger, uploads)
               .groupBy("business_id", "head", month_start(F.col("txn_date")).alias("month"))
               .agg(F.sum("amount").cast(MONEY_SUM).alias("total")).checkpoint())
    totals = monthly.groupBy("business_id", "head").agg(F.sum("total").cast(MONEY_SUM).alias("total"))
    ranks = _ranked(totals).drop("total")
    return (monthly.filter(F.col("month").isNotNull()).join(ranks, ["business_id", "head"])
            .select("business_id", "head", "month", "total", "rank"))


def top_expense_heads_from_totals(totals: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("business_id").orderBy(*_head_order())
    return (totals.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("business_id", "head", "total", "rank"))


def top_expense_heads(ledger: DataFrame, uploads: DataFrame, k: int = TOP_HEADS) -> DataFrame:
    """The k largest heads of each business (no 'other' bucket)."""
    return top_expense_heads_from_totals(expense_head_totals(ledger, uploads), k)


def biggest_expense_head(ledger: DataFrame, uploads: DataFrame) -> DataFrame:
    """The single largest head of each business, ties broken by head ascending."""
    return (top_expense_heads_from_totals(expense_head_totals(ledger, uploads), 1)
            .select("business_id", "head", "total"))


def biggest_head_from_cube(heads: DataFrame) -> DataFrame:
    """The same rows as ``biggest_expense_head`` of the ledger that the head cube was built from."""
    totals = (heads.filter(F.col("head").isNotNull()).groupBy("business_id", "head")
              .agg(F.sum("total").cast(MONEY_SUM).alias("total")))
    return top_expense_heads_from_totals(totals, 1).select("business_id", "head", "total")


def expense_head_shares(heads: DataFrame, totals: DataFrame) -> DataFrame:
    """Each head's share of its business's total expense (null when that expense is 0)."""
    exp = totals.select("business_id", F.col("expense").alias("_expense"))
    share = F.when(F.col("_expense") != 0, F.col("total").cast("double") / F.col("_expense").cast("double"))
    return (heads.join(exp, "business_id", "left")
            .select("business_id", "head", "total", share.alias("share")))


def portfolio_top_expense_heads(heads: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """The k heads with the largest spending across the businesses of each industry."""
    per_industry = (heads.join(businesses.select("business_id", "industry"), "business_id", "left")
                    .groupBy("industry", "head")
                    .agg(F.sum("total").cast(MONEY_TOTAL).alias("total"),
                         F.count(F.lit(1)).alias("businesses")))
    w = Window.partitionBy("industry").orderBy(*_head_order())
    return (per_industry.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("industry", "head", "total", "businesses", "rank"))


def cost_suggestions(ledger: DataFrame, uploads: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Cost band, biggest head with its amount, and a budgeting tip per business with expenses.

    Positions are fixed (1 band, 2 biggest head, 3 budgeting tip); position 2
    is absent when the business has no named head.  The ledger is read once: its
    heads are summed first, so a large business is spread over its heads.
    """
    per_head = (with_heads(ledger.filter(F.col("category").isin(REVENUE, EXPENSE)), uploads)
                .groupBy("business_id", "category", "head").agg(F.sum("amount").cast(MONEY_SUM).alias("total")))
    # The smallest pair is the largest total, and among equal totals the first head.
    largest = F.min(F.when(F.col("head").isNotNull(), F.struct((-F.col("total")).alias("minus"), "head")))
    base = (per_head.groupBy("business_id")
            .agg(_cube_side(REVENUE).alias("revenue"), _cube_side(EXPENSE).alias("expense"),
                 F.count_if(F.col("category") == EXPENSE).alias("costs"), largest.alias("biggest"))
            .filter("costs > 0")
            .withColumn("_head", F.col("biggest.head"))
            .withColumn("_total", (-F.col("biggest.minus")).cast(MONEY_SUM)))
    pct = expense_pct_col(F.col("revenue"), F.col("expense"))
    band = (F.when(pct >= th.high_cost_pct, "high")
             .when(pct >= th.moderate_cost_pct, "moderate")
             .otherwise("controlled"))
    none_s, none_m = F.lit(None).cast("string"), F.lit(None).cast(MONEY_SUM)

    def item(pos: int, code, head, amount) -> Column:
        return F.struct(F.lit(pos).alias("position"), code.alias("code"),
                        head.alias("head"), amount.alias("amount"))

    items = F.array_compact(F.array(
        item(1, band, none_s, none_m),
        F.when(F.col("_head").isNotNull(), item(2, F.lit("biggest_head"), F.col("_head"), F.col("_total"))),
        item(3, F.lit("set_budgets"), none_s, none_m)))
    return base.select("business_id", F.inline(items))
