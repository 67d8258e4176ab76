"""Per-business linear trend forecasts of monthly revenue and expense.

Each business's history is its observed months (revenue or expense lines
only), numbered t = 0, 1, ... in date order so calendar gaps collapse.  Two
ordinary least-squares lines (revenue on t, expense on t) are fitted per
business from three exact sums: n, S = sum(y) and T = sum(t * y).  With those,

    slope      = 6 (2T - (n-1) S) / (n (n^2 - 1))
    intercept  = (2 (2n-1) S - 6T) / (n (n + 1))
    y(n-1+h)   = ((n^2-1) S + 3 (n-1+2h) (2T - (n-1) S)) / (n (n^2 - 1))

Numerators stay exact decimals; only the final division is in double, so
results do not depend on partitioning and an exactly linear history is
continued exactly.  The fit is a grouped aggregate, not a model per business:
one shuffle on (business, month), one window over those monthly rows (at
most one row per calendar month for any business), and the sums reuse that
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.config import (DEFAULT_HORIZON, DEFAULT_THRESHOLDS, EXPENSE, MONEY_SUM, REVENUE,
                               Thresholds)
from ledgerlens.functions import month_start

_SIDES = ("revenue", "expense")


def _side(category: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("category") == category, F.col("amount"))),
                      F.lit(0)).cast(MONEY_SUM)


def forecast_history(ledger: DataFrame) -> DataFrame:
    """Monthly revenue and expense of dated revenue/expense lines; businesses with >= 2 months."""
    monthly = (ledger.filter(F.col("txn_date").isNotNull() & F.col("category").isin(REVENUE, EXPENSE))
               .groupBy("business_id", month_start(F.col("txn_date")).alias("month"))
               .agg(_side(REVENUE).alias("revenue"), _side(EXPENSE).alias("expense")))
    n = F.count(F.lit(1)).over(Window.partitionBy("business_id"))
    return monthly.withColumn("_n", n).filter(F.col("_n") >= 2).drop("_n")


def history_from_cube(cube: DataFrame) -> DataFrame:
    """The same rows as ``forecast_history`` of the ledger a ``ledger_cube`` was built from."""
    sides = cube.filter(F.col("month").isNotNull() & F.col("category").isin(REVENUE, EXPENSE))
    monthly = (sides.groupBy("business_id", "month")
               .agg(*[F.coalesce(F.sum(F.when(F.col("category") == c, F.col("total"))), F.lit(0))
                      .cast(MONEY_SUM).alias(c) for c in _SIDES]))
    n = F.count(F.lit(1)).over(Window.partitionBy("business_id"))
    return monthly.withColumn("_n", n).filter(F.col("_n") >= 2).drop("_n")


def month_index(history: DataFrame) -> DataFrame:
    """Adds t: the number of the business's history months before this one."""
    w = Window.partitionBy("business_id").orderBy("month")
    return history.withColumn("t", (F.row_number().over(w) - 1).cast("int"))


def trend_sums(indexed: DataFrame) -> DataFrame:
    """business_id, n, last_month and the exact sums S and T of each side."""
    aggs = [F.count(F.lit(1)).cast("int").alias("n"), F.max("month").alias("last_month")]
    for side in _SIDES:
        aggs.append(F.sum(side).alias(f"s_{side}"))
        aggs.append(F.sum(F.col("t") * F.col(side)).alias(f"t_{side}"))
    return indexed.groupBy("business_id").agg(*aggs)


def _d(c: Column) -> Column:
    return c.cast("double")


def _slope(n: Column, s: Column, t: Column) -> Column:
    num = (t * 2 - s * (n - 1)) * 6
    return _d(num) / (_d(n) * (_d(n) * _d(n) - 1))


def _intercept(n: Column, s: Column, t: Column) -> Column:
    num = s * (n * 4 - 2) - t * 6
    return _d(num) / _d(n * (n + 1))


def _predict(n: Column, s: Column, t: Column, h: Column) -> Column:
    """Fitted value at t = n - 1 + h, floored at 0."""
    num = s * (n * n - 1) + (t * 2 - s * (n - 1)) * ((n - 1 + h * 2) * 3)
    return F.greatest(_d(num) / (_d(n) * (_d(n) * _d(n) - 1)), F.lit(0.0))


def trend_fit(history: DataFrame) -> DataFrame:
    """Slope and intercept of the revenue and expense lines of every business."""
    sums = trend_sums(month_index(history))
    n = F.col("n")
    cols = ["business_id", "n"]
    for side in _SIDES:
        s, t = F.col(f"s_{side}"), F.col(f"t_{side}")
        cols += [_slope(n, s, t).alias(f"{side}_slope"), _intercept(n, s, t).alias(f"{side}_intercept")]
    return sums.select(*cols)


def forecast_calendar(history: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """business_id, step, month: the horizon month starts after each last history month."""
    last = history.groupBy("business_id").agg(F.max("month").alias("_last"))
    return (last.select("business_id", "_last",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
            .select("business_id", F.col("step").cast("int").alias("step"),
                    F.add_months("_last", F.col("step")).alias("month")))


def extend_trend(sums: DataFrame, horizon: Column) -> DataFrame:
    """Forecast rows from ``trend_sums`` rows and a per-row horizon column.

    Returns the input's columns except the sums, plus step, month,
    forecast_revenue, forecast_expense and forecast_net.
    """
    stepped = (sums.withColumn("step", F.explode(F.sequence(F.lit(1), horizon)))
               .withColumn("step", F.col("step").cast("int")))
    n, h = F.col("n"), F.col("step")
    rev = _predict(n, F.col("s_revenue"), F.col("t_revenue"), h)
    exp = _predict(n, F.col("s_expense"), F.col("t_expense"), h)
    internal = ["n", "last_month", "s_revenue", "t_revenue", "s_expense", "t_expense", "step"]
    keep = [c for c in sums.columns if c not in internal]
    return (stepped.select(*keep, "step", F.add_months("last_month", h).alias("month"),
                           rev.alias("forecast_revenue"), exp.alias("forecast_expense"))
            .withColumn("forecast_net", F.col("forecast_revenue") - F.col("forecast_expense")))


def forecast_next_months(history: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """business_id, step, month and the floored revenue, expense and net forecasts."""
    sums = trend_sums(month_index(history))
    return extend_trend(sums, F.lit(horizon)).select(
        "business_id", "step", "month", "forecast_revenue", "forecast_expense", "forecast_net")


def forecast_summary(forecast: DataFrame) -> DataFrame:
    """Average and total forecast net, and average forecast revenue, per business."""
    return (forecast.groupBy("business_id")
            .agg(F.avg("forecast_net").alias("avg_net"), F.sum("forecast_net").alias("total_net"),
                 F.avg("forecast_revenue").alias("avg_revenue")))


def outlook_col(avg_net: Column, avg_revenue: Column, th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    return (F.when(avg_net < 0, "deficit")
             .when(avg_net < F.lit(th.outlook_low_margin) * avg_revenue, "low_margin")
             .otherwise("healthy"))


def forecast_outlook(summary: DataFrame, th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """deficit, low_margin or healthy (an all-zero forecast is healthy)."""
    return summary.select("business_id", outlook_col(F.col("avg_net"), F.col("avg_revenue"), th).alias("outlook"))


def forecast_backtest(history: DataFrame) -> DataFrame:
    """Predict each business's latest history month from the months before it (n >= 3).

    One grouping yields both the sums that the trend is fitted to and the month kept back.
    """
    indexed = month_index(history).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("business_id")))
    usable = indexed.filter(F.col("_n") >= 3)
    before = lambda value: F.when(F.col("t") < F.col("_n") - 1, value)
    last = lambda value: F.max(F.when(F.col("t") == F.col("_n") - 1, F.col(value)))
    fitted = usable.groupBy("business_id").agg(
        F.count(before(F.lit(1))).cast("int").alias("n"), last("month").alias("month"),
        *[F.sum(before(F.col(s))).alias(f"s_{s}") for s in _SIDES],
        *[F.sum(before(F.col("t") * F.col(s))).alias(f"t_{s}") for s in _SIDES],
        *[last(s).alias(f"actual_{s}") for s in _SIDES])
    out = fitted.select("*", *[
        _predict(F.col("n"), F.col(f"s_{s}"), F.col(f"t_{s}"), F.lit(1)).alias(f"predicted_{s}") for s in _SIDES])
    return out.select(
        "business_id", "month", "actual_revenue", "predicted_revenue", "actual_expense", "predicted_expense",
        F.abs(_d(F.col("actual_revenue")) - F.col("predicted_revenue")).alias("abs_error_revenue"),
        F.abs(_d(F.col("actual_expense")) - F.col("predicted_expense")).alias("abs_error_expense"))


def outlook_by_industry(summary: DataFrame, businesses: DataFrame,
                        th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Businesses and the sum of their avg_net by industry and outlook."""
    rows = summary.select("business_id", "avg_net",
                          outlook_col(F.col("avg_net"), F.col("avg_revenue"), th).alias("outlook"))
    return (rows.join(businesses.select("business_id", "industry"), "business_id", "left")
            .groupBy("industry", "outlook")
            .agg(F.count(F.lit(1)).alias("businesses"), F.sum("avg_net").alias("avg_net_sum")))
