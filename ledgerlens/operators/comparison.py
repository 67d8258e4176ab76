"""Industry norms and the comparison of each business against them.

Norms are an ordinary join: Spark broadcasts them while their measured size is
under its threshold, and shuffles beyond it.  Peer ranks inside an industry use the split ranking of
``ledgerlens.operators.ranking``: an industry is a very large group (a few
industries hold nearly all businesses), so a plain window per industry would
put each of them in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_THRESHOLDS, Thresholds
from ledgerlens.operators.ranking import count_smaller_within_groups, join_null_safe
from ledgerlens.operators.scoring import expense_ratio_col, profit_margin_col
from ledgerlens.sinks.tables import workspace_dir

EXPENSE_RATIO = "Expense Ratio"
PROFIT_MARGIN = "Profit Margin"


def _norms(norms: DataFrame) -> DataFrame:
    return norms.select("industry", F.col("expense_ratio").alias("norm_expense_ratio"),
                        F.col("profit_margin").alias("norm_profit_margin"))


def attach_norms(df: DataFrame, norms: DataFrame, industry_col: str = "industry") -> DataFrame:
    """Left-joins norm_expense_ratio and norm_profit_margin on an exact industry match."""
    n = _norms(norms).withColumnRenamed("industry", "_norm_industry")
    return df.join(n, df[industry_col] == n["_norm_industry"], "left").drop("_norm_industry")


def attach_industry_norms(businesses: DataFrame, norms: DataFrame) -> DataFrame:
    """Every registered business with its industry's norms (null when none matches exactly)."""
    return attach_norms(businesses.select("business_id", "industry"), norms).select(
        "business_id", "industry", "norm_expense_ratio", "norm_profit_margin")


def ratio_status(value: Column, norm: Column, th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Lower is better: Good within the norm, Average within the band, else High."""
    return (F.when(norm.isNull(), F.lit(None).cast("string"))
             .when(value <= norm, "Good")
             .when(value <= norm * F.lit(th.ratio_band), "Average")
             .otherwise("High"))


def margin_status(value: Column, norm: Column, th: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Higher is better: Good at or above the norm, Average within the band, else Low."""
    return (F.when(norm.isNull(), F.lit(None).cast("string"))
             .when(value >= norm, "Good")
             .when(value >= norm * F.lit(th.margin_band), "Average")
             .otherwise("Low"))


def comparison_rows(df: DataFrame, keys: list[str], th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Two rows per input row (Expense Ratio, Profit Margin): metric, value, norm, status.

    ``df`` carries revenue, expense, net and the two norm columns.  Values
    are computed whenever revenue is not 0 (negative revenue included).
    """
    r = F.col("revenue")
    nz = r != 0
    ratio = F.when(nz, F.col("expense").cast("double") / r.cast("double")).otherwise(F.lit(0.0))
    margin = F.when(nz, F.col("net").cast("double") / r.cast("double")).otherwise(F.lit(0.0))
    nr, nm = F.col("norm_expense_ratio"), F.col("norm_profit_margin")
    rows = F.array(
        F.struct(F.lit(EXPENSE_RATIO).alias("metric"), ratio.alias("value"), nr.alias("norm"),
                 ratio_status(ratio, nr, th).alias("status")),
        F.struct(F.lit(PROFIT_MARGIN).alias("metric"), margin.alias("value"), nm.alias("norm"),
                 margin_status(margin, nm, th).alias("status")))
    return df.select(*keys, F.inline(rows))


def industry_comparison(scorecard: DataFrame, businesses: DataFrame, norms: DataFrame,
                        th: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """business_id, metric, value, norm, status for businesses with a scorecard and a registration."""
    base = scorecard.select("business_id", "revenue", "expense", "net").join(
        businesses.select("business_id", "industry"), "business_id")
    return comparison_rows(attach_norms(base, norms), ["business_id"], th)


def benchmark_status_counts(comparison: DataFrame, businesses: DataFrame) -> DataFrame:
    """Businesses per registered industry, metric and comparison status."""
    return (comparison.join(businesses.select("business_id", "industry"), "business_id", "left")
            .groupBy("industry", "metric", "status")
            .agg(F.count(F.lit(1)).alias("businesses")))


def industry_peer_percentiles(comparison: DataFrame, businesses: DataFrame) -> DataFrame:
    """Rank and percentile of each business's expense ratio and margin among its industry peers.

    Peers are the compared businesses whose industry has a norm.  Rank is
    1 + the number of peers with a strictly smaller value (ties share a rank).
    Both metrics are ranked in one split-ranking pass, grouped by industry
    and metric, then brought back to one row per business; the values are
    checkpointed first, so the ledger behind them is read once.
    """
    workspace_dir(comparison.sparkSession)
    values = (comparison.filter(F.col("norm").isNotNull())
              .join(businesses.select("business_id", "industry"), "business_id")
              .select("business_id", "industry", "metric", "value").checkpoint())
    peers = values.filter(F.col("metric") == EXPENSE_RATIO).groupBy("industry").agg(
        F.count(F.lit(1)).alias("peers"))
    ranked = count_smaller_within_groups(values, ["industry", "metric"], "value", "_smaller")
    per_business = (ranked.groupBy("business_id", "industry")
                    .agg(F.max(F.when(F.col("metric") == EXPENSE_RATIO, F.col("_smaller"))).alias("_ratio_smaller"),
                         F.max(F.when(F.col("metric") == PROFIT_MARGIN, F.col("_smaller"))).alias("_margin_smaller")))
    out = join_null_safe(per_business, peers, ["industry"], "inner")

    def pct(smaller: Column) -> Column:
        return F.when(F.col("peers") > 1, smaller.cast("double") / (F.col("peers") - 1).cast("double")) \
                .otherwise(F.lit(0.0))

    return out.select(
        "business_id", "industry", "peers",
        (F.col("_ratio_smaller") + 1).cast("bigint").alias("ratio_rank"),
        pct(F.col("_ratio_smaller")).alias("ratio_pct"),
        (F.col("_margin_smaller") + 1).cast("bigint").alias("margin_rank"),
        pct(F.col("_margin_smaller")).alias("margin_pct"))


def industry_ratio_quantiles(scorecard: DataFrame, businesses: DataFrame,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of expense ratio and profit margin per registered industry.

    ``percentile_approx`` merges fixed-size summaries across tasks, so a very
    large industry never gathers in one place; its position error is at most
    n / accuracy, and small groups are exact.
    """
    vals = (scorecard.select("business_id",
                             expense_ratio_col(F.col("revenue"), F.col("expense")).alias("ratio"),
                             profit_margin_col(F.col("revenue"), F.col("net")).alias("margin"))
            .join(businesses.select("business_id", "industry"), "business_id", "left"))
    qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    agg = vals.groupBy("industry").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ratio", qs, accuracy).alias("_r"),
        F.percentile_approx("margin", qs, accuracy).alias("_m"))
    return agg.select("industry", "n",
                      *[F.col("_r")[i].alias(f"ratio_q{q}") for i, q in enumerate((25, 50, 75))],
                      *[F.col("_m")[i].alias(f"margin_q{q}") for i, q in enumerate((25, 50, 75))])
