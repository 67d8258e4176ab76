"""Exact ranking inside groups that may be very large.

A window partitioned by the group key sends each whole group to one task.
When one business (or one industry) holds a large share of the rows, that
task becomes the whole job.  These helpers compute the same numbers with the
group split across tasks:

1. range-partition on (group, order): a large group spans many partitions,
   each holding a contiguous slice of its order;
2. number rows inside each (partition, group) block: blocks are at most one
   range partition large, so this window is evenly spread;
3. sum each block (a tiny aggregate, one row per block) and take, per group,
   the running total of earlier blocks: that table has at most one row per
   range partition for any group;
4. join the block offsets back and add them to the local numbers.

Block ids come from ``spark_partition_id()`` after a sampled range exchange,
and steps 2 and 3 both read them.  Two plans would each sample their own
boundaries, so the ranged rows are checkpointed once (to the reliable
checkpoint folder, which also cuts lineage) and both steps read that copy:
every row keeps exactly one block, even when tasks are retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.sinks.tables import workspace_dir


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Equi-join on ``keys`` where null matches null; keeps the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for k in keys:
        eq = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = eq if cond is None else cond & eq
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prefix_sum_within_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                             weight: Column, out_col: str,
                             num_partitions: int | None = None) -> DataFrame:
    """Adds ``out_col``: the sum of ``weight`` over the rows of the same group
    that come strictly earlier in ``order`` (which must be a total order
    within the group).

    Runs one job when called: the range-partitioned rows are checkpointed.
    """
    n = _partitions(df, num_partitions)
    workspace_dir(df.sparkSession)  # makes sure a checkpoint folder is configured
    ranged = (df.withColumn("_w", weight)
              .repartitionByRange(n, *[F.col(c) for c in group_cols], *order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    local_w = (Window.partitionBy("_part", *group_cols).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("_before", F.coalesce(F.sum("_w").over(local_w), F.lit(0)))
    blocks = local.groupBy("_part", *group_cols).agg(F.sum("_w").alias("_block"))
    offset_w = (Window.partitionBy(*group_cols).orderBy("_part")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("_part", *group_cols,
                            F.coalesce(F.sum("_block").over(offset_w), F.lit(0)).alias("_offset"))
    joined = join_null_safe(local, offsets, ["_part", *group_cols], "inner")
    return (joined.withColumn(out_col, F.col("_offset") + F.col("_before"))
            .drop("_part", "_w", "_before", "_offset"))


def rank_within_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                       rank_col: str, num_partitions: int | None = None) -> DataFrame:
    """Adds ``rank_col`` (bigint) = 1, 2, ... in ``order`` within each group, as row_number does."""
    out = prefix_sum_within_groups(df, group_cols, order, F.lit(1), "_n", num_partitions)
    return out.withColumn(rank_col, F.col("_n") + 1).drop("_n")


def count_smaller_within_groups(df: DataFrame, group_cols: Sequence[str], value_col: str,
                                out_col: str, num_partitions: int | None = None) -> DataFrame:
    """Adds ``out_col``: the number of rows of the same group with a strictly smaller value.

    Equal values are first collapsed to one row with their count, so a value
    shared by many rows never forms one oversized block.  Rows with a null
    value get null.
    """
    keys = [*group_cols, value_col]
    distinct = (df.filter(F.col(value_col).isNotNull())
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt")))
    smaller = prefix_sum_within_groups(distinct, group_cols, [F.col(value_col).asc()],
                                       F.col("_cnt"), out_col, num_partitions).drop("_cnt")
    return join_null_safe(df, smaller, keys, "left")


def discrete_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                         percents: dict[str, int]) -> DataFrame:
    """Per group and named percentage, the smallest value that at least so many percent do not exceed.

    Exact at any size: equal values are counted first, so the running totals see
    one row per distinct value.  Meant for whole days or milliseconds, which take
    few distinct values.  Nulls are left out.
    """
    counted = df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*group_cols)
    summed = (counted.withColumn("_upto", F.sum("_n").over(group.orderBy(value_col)))
              .withColumn("_all", F.sum("_n").over(group)))
    return summed.groupBy(*group_cols).agg(*[
        F.min(F.when(100 * F.col("_upto") >= percent * F.col("_all"), F.col(value_col))).alias(name)
        for name, percent in percents.items()])
