"""Day-to-day control of money: how long a surplus lasts, and weekly spending against its budget."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.config import EXPENSE, MONEY_SUM, REVENUE

BUFFER_WINDOW = 90
SHORT_BUFFER, AMPLE_BUFFER = 30, 60
BUDGET_WEEKS = 12


def cash_buffer(ledger: DataFrame) -> DataFrame:
    """Per business its balance, tightest day, and how many days of recent expenses the balance covers."""
    amount = lambda side: F.sum(F.when(F.col("category") == side, F.col("amount")).otherwise(0)).cast(MONEY_SUM)
    days = (ledger.filter(F.col("category").isin(REVENUE, EXPENSE) & F.col("txn_date").isNotNull())
            .groupBy("business_id", "txn_date").agg(amount(REVENUE).alias("revenue"), amount(EXPENSE).alias("expense")))
    whole, in_time = Window.partitionBy("business_id"), Window.partitionBy("business_id").orderBy("txn_date")
    known = (days.withColumn("balance", F.sum(F.col("revenue") - F.col("expense")).over(in_time).cast(MONEY_SUM))
             .withColumn("last_date", F.max("txn_date").over(whole))
             .withColumn("days", F.least(F.lit(BUFFER_WINDOW), F.datediff("last_date", F.min("txn_date").over(whole)) + 1)))
    recent = F.col("txn_date") > F.date_sub("last_date", F.col("days"))
    told = known.groupBy("business_id", "last_date", "days").agg(
        F.max_by("balance", "txn_date").alias("balance"), F.min(F.struct("balance", "txn_date")).alias("lowest"),
        F.sum(F.when(recent, F.col("expense")).otherwise(0)).alias("spent"))
    daily = F.col("spent").cast("double") / F.col("days")
    covered = F.when(F.col("balance") <= 0, 0.0).when(F.col("daily_expense") > 0, F.col("balance").cast("double") / F.col("daily_expense"))
    status = (F.when(F.col("buffer_days") < SHORT_BUFFER, "short").when(F.col("buffer_days") <= AMPLE_BUFFER, "adequate")
              .otherwise("ample"))
    return (told.withColumn("daily_expense", daily).withColumn("buffer_days", covered)
            .select("business_id", "last_date", "balance", F.col("lowest.balance").alias("lowest_balance"),
                    F.col("lowest.txn_date").alias("lowest_date"), "daily_expense", "buffer_days", status.alias("status")))


def weekly_budget_variance(head_lines: DataFrame) -> DataFrame:
    """Spending per business, head and week against the average of the head's twelve weeks before.

    ``head_lines``: business_id, head, txn_date, amount.  Without twelve weeks of history there is no budget.
    """
    week = F.date_trunc("week", "txn_date").cast("date")
    spent = (head_lines.filter("txn_date is not null").groupBy("business_id", "head", week.alias("week"))
             .agg(F.sum("amount").cast(MONEY_SUM).alias("spent")))
    number = F.floor(F.datediff("week", F.lit("1970-01-05").cast("date")) / 7)
    recent = Window.partitionBy("business_id", "head").orderBy("number").rangeBetween(-BUDGET_WEEKS, -1)
    first = spent.groupBy("business_id").agg(F.min("week").alias("first_week"))
    budget = F.round(F.coalesce(F.sum("spent").over(recent), F.lit(0)) / BUDGET_WEEKS, 2).cast(MONEY_SUM)
    return (spent.withColumn("number", number).withColumn("budget", budget).join(first, "business_id")
            .withColumn("budget", F.when(F.datediff("week", "first_week") >= 7 * BUDGET_WEEKS, F.col("budget")))
            .select("business_id", "head", "week", "spent", "budget", (F.col("spent") - F.col("budget")).cast(MONEY_SUM).alias("variance")))
