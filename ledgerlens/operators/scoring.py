"""Totals, ratios and the risk and credit grades of each business.

``ledger_totals`` is a single hash aggregate on ``business_id`` with map-side
partial sums, so a business holding a large share of all lines costs one
partial row per task before the shuffle.  Everything else here is a
projection of that one-row-per-business table.  Ratios are computed in double
precision from exact decimal sums; grades compare the unrounded doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.config import DEFAULT_THRESHOLDS, EXPENSE, MONEY_SUM, MONEY_TOTAL, REVENUE, Thresholds


def _sum_of(category: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("category") == category, F.col("amount"))),
                      F.lit(0)).cast(MONEY_SUM)


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """business_id, revenue, expense, net over the whole clean ledger (dated or not)."""
    return (ledger.groupBy("business_id")
            .agg(_sum_of(REVENUE).alias("revenue"), _sum_of(EXPENSE).alias("expense"))
            .withColumn("net", (F.col("revenue") - F.col("expense")).cast(MONEY_SUM)))


# -- column rules, shared by the whole-ledger and per-month grades -----------------

def expense_ratio_col(revenue: Column, expense: Column) -> Column:
    """expense / revenue in double when revenue > 0, else 1.0."""
    return F.when(revenue > 0, expense.cast("double") / revenue.cast("double")).otherwise(F.lit(1.0))


def profit_margin_col(revenue: Column, net: Column) -> Column:
    """net / revenue in double when revenue > 0, else 0.0."""
    return F.when(revenue > 0, net.cast("double") / revenue.cast("double")).otherwise(F.lit(0.0))


def expense_pct_col(revenue: Column, expense: Column) -> Column:
    """(expense / revenue) * 100 when revenue > 0, else 0.0 (used by the cost band)."""
    return F.when(revenue > 0, expense.cast("double") / revenue.cast("double") * 100.0).otherwise(F.lit(0.0))


def risk_level_col(net: Column, ratio: Column, th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    return (F.when((net > 0) & (ratio < th.low_risk_ratio), "Low Risk")
             .when((net > 0) & (ratio <= th.moderate_risk_ratio), "Moderate Risk")
             .otherwise("High Risk"))


def credit_level_col(net: Column, ratio: Column, th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    return (F.when((net > 0) & (ratio < th.good_credit_ratio), "Good")
             .when(net > 0, "Fair")
             .otherwise("Poor"))


def cash_flow_col(net: Column) -> Column:
    return F.when(net > 0, "positive").when(net < 0, "negative").otherwise("break_even")


def position_col(net: Column) -> Column:
    return F.when(net >= 0, "surplus").otherwise("deficit")


# -- per-business operators ---------------------------------------------------------

def financial_ratios(totals: DataFrame) -> DataFrame:
    r, e, n = F.col("revenue"), F.col("expense"), F.col("net")
    return totals.select("business_id", expense_ratio_col(r, e).alias("expense_ratio"),
                         profit_margin_col(r, n).alias("profit_margin"),
                         expense_pct_col(r, e).alias("expense_pct"))


def burn_runway(totals: DataFrame) -> DataFrame:
    """Burn is total expense; runway is net / expense when both are positive, else 0."""
    e, n = F.col("expense"), F.col("net")
    runway = F.when((n > 0) & (e > 0), n.cast("double") / e.cast("double")).otherwise(F.lit(0.0))
    return totals.select("business_id", e.cast(MONEY_SUM).alias("burn_rate"), runway.alias("runway_months"))


def surplus_deficit(totals: DataFrame) -> DataFrame:
    n = F.col("net")
    return totals.select("business_id", position_col(n).alias("position"),
                         F.abs(n).cast(MONEY_SUM).alias("amount"))


def cash_flow_status(totals: DataFrame) -> DataFrame:
    return totals.select("business_id", cash_flow_col(F.col("net")).alias("status"))


def risk_level(totals: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    ratio = expense_ratio_col(F.col("revenue"), F.col("expense"))
    return totals.select("business_id", risk_level_col(F.col("net"), ratio, th).alias("risk_level"))


def credit_level(totals: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    ratio = expense_ratio_col(F.col("revenue"), F.col("expense"))
    return totals.select("business_id", credit_level_col(F.col("net"), ratio, th).alias("credit_level"))


SCORECARD_COLUMNS = ("business_id", "revenue", "expense", "net", "expense_ratio",
                     "risk_level", "credit_level", "cash_flow", "position")


def scorecard_from_totals(totals: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Grades and positions projected from ledger totals (no shuffle)."""
    r, e, n = F.col("revenue"), F.col("expense"), F.col("net")
    ratio = expense_ratio_col(r, e)
    return totals.select(
        "business_id", "revenue", "expense", "net", ratio.alias("expense_ratio"),
        risk_level_col(n, ratio, th).alias("risk_level"),
        credit_level_col(n, ratio, th).alias("credit_level"),
        cash_flow_col(n).alias("cash_flow"), position_col(n).alias("position"))


def business_scorecard(ledger: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The financial overview and risk and credit assessment of every business."""
    return scorecard_from_totals(ledger_totals(ledger), th)


# -- portfolio views -------------------------------------------------------------------

def _with_industry(scorecard: DataFrame, businesses: DataFrame) -> DataFrame:
    """Scorecard rows with the registered industry as stored (null when unregistered)."""
    return scorecard.join(businesses.select("business_id", "industry"), "business_id", "left")


def risk_credit_matrix(scorecard: DataFrame, businesses: DataFrame) -> DataFrame:
    """Businesses and their totals by industry, risk level and credit level."""
    return (_with_industry(scorecard, businesses)
            .groupBy("industry", "risk_level", "credit_level")
            .agg(F.count(F.lit(1)).alias("businesses"),
                 F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
                 F.sum("expense").cast(MONEY_TOTAL).alias("expense")))


def industry_rollup(scorecard: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per-industry totals and counts of high-risk, poor-credit and loss-making businesses."""
    return (_with_industry(scorecard, businesses)
            .groupBy("industry")
            .agg(F.count(F.lit(1)).alias("businesses"),
                 F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
                 F.sum("expense").cast(MONEY_TOTAL).alias("expense"),
                 F.sum("net").cast(MONEY_TOTAL).alias("net"),
                 F.count_if(F.col("risk_level") == "High Risk").alias("high_risk"),
                 F.count_if(F.col("credit_level") == "Poor").alias("poor_credit"),
                 F.count_if(F.col("net") < 0).alias("in_deficit")))


def monthly_risk_grades(monthly: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Risk and credit grades of each business month, as if it were the whole ledger."""
    ratio = expense_ratio_col(F.col("revenue"), F.col("expense"))
    n = F.col("net")
    return monthly.select("business_id", "month", ratio.alias("expense_ratio"),
                          risk_level_col(n, ratio, th).alias("risk_level"),
                          credit_level_col(n, ratio, th).alias("credit_level"))


_RISK_SEVERITY = (("Low Risk", 0), ("Moderate Risk", 1), ("High Risk", 2))


def _severity(c: Column) -> Column:
    expr = F.when(c == _RISK_SEVERITY[0][0], _RISK_SEVERITY[0][1])
    for name, v in _RISK_SEVERITY[1:]:
        expr = expr.when(c == name, v)
    return expr


def risk_grade_transitions(grades: DataFrame) -> DataFrame:
    """Months whose risk grade differs from the business's previous observed month.

    The window is partitioned by business over already-aggregated months, so
    even the largest business contributes only one row per month here.
    """
    w = Window.partitionBy("business_id").orderBy("month")
    prev = grades.select("business_id", "month", "risk_level",
                         F.lag("month").over(w).alias("previous_month"),
                         F.lag("risk_level").over(w).alias("previous_risk"))
    changed = prev.filter(F.col("previous_month").isNotNull()
                          & (F.col("risk_level") != F.col("previous_risk")))
    worse = _severity(F.col("risk_level")) > _severity(F.col("previous_risk"))
    return changed.select("business_id", "month", "previous_month", "previous_risk", "risk_level",
                          F.coalesce(worse, F.lit(False)).alias("worsened"))
