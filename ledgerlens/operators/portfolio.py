"""Views of the whole portfolio: subtotals over every choice of columns, and distinct heads over any period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.config import MONEY_TOTAL
from ledgerlens.operators.ranking import join_null_safe

# Sketches are exact up to 2**13 heads; beyond, their error is about 1.1% (one standard deviation).
SKETCH_SIZE = 13


def portfolio_subtotals(monthly: DataFrame, scorecard: DataFrame, businesses: DataFrame) -> DataFrame:
    """Revenue, expense, net and businesses for all eight choices among industry, risk_level and month.

    A by_ column tells whether its column was chosen, and so a null industry from a subtotal.
    """
    chosen = {"by_industry": "industry", "by_risk": "risk_level", "by_month": "month"}
    rows = (monthly.join(scorecard.select("business_id", "risk_level"), "business_id")
            .join(businesses.select("business_id", "industry"), "business_id", "left"))
    sums = [F.sum(c).cast(MONEY_TOTAL).alias(c) for c in ("revenue", "expense", "net")]
    return (rows.cube(*chosen.values())
            .agg(*[(F.grouping(c) == 0).alias(by) for by, c in chosen.items()],
                 F.count_distinct("business_id").alias("businesses"), *sums)
            .select(*chosen, *chosen.values(), "businesses", "revenue", "expense", "net"))


def head_sketches(head_months: DataFrame, businesses: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """industry, month, sketch: a summary of bounded size of the expense heads used."""
    return (head_months.join(businesses.select("business_id", "industry"), "business_id", "left")
            .groupBy("industry", "month").agg(F.theta_sketch_agg("head", size).alias("sketch")))


def period_head_counts(sketches: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """industry, from_month, to_month, heads for every span of months, from the monthly sketches alone."""
    starts = sketches.select("industry", F.col("month").alias("from_month"))
    spans = join_null_safe(starts, sketches, ["industry"], "inner").filter("from_month <= month")
    so_far = (Window.partitionBy("industry", "from_month").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return spans.select("industry", "from_month", F.col("month").alias("to_month"), F.theta_sketch_estimate(
        F.theta_union_agg("sketch", size).over(so_far)).cast("bigint").alias("heads"))
