"""Split ranking equals a plain window, also for one huge group and many ties."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.operators.ranking import (count_smaller_within_groups, prefix_sum_within_groups,
                                          rank_within_groups)


def _data(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        group = 0 if i < 2000 else rnd.randint(1, 40)          # one group holds two thirds
        total = rnd.choice([0, 0, 0, 5, 10, rnd.randint(0, 500)])  # heavy ties
        rows.append((group, f"h{i:05d}", total))
    rows.append((None, "null-group", 3))
    return spark.createDataFrame(rows, "g int, head string, total int")


def _key(r):
    return tuple((v is None, v) for v in r)


def test_rank_matches_row_number(spark):
    df = _data(spark)
    order = [F.col("total").desc(), F.col("head").asc()]
    split = rank_within_groups(df, ["g"], order, "rank", num_partitions=16)
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    cols = ["g", "head", "total", "rank"]
    assert sorted(split.select(cols).collect(), key=_key) == sorted(plain.select(cols).collect(), key=_key)


def test_count_smaller_matches_rank(spark):
    df = _data(spark)
    split = count_smaller_within_groups(df, ["g"], "total", "smaller", num_partitions=16)
    plain = df.withColumn("smaller", F.rank().over(Window.partitionBy("g").orderBy("total")) - 1)
    got = sorted(((r["g"], r["head"], r["smaller"]) for r in split.collect()), key=_key)
    want = sorted(((r["g"], r["head"], r["smaller"]) for r in plain.collect()), key=_key)
    assert got == want


def test_positions_may_exceed_the_int_range(spark):
    df = spark.range(12).select((F.col("id") % 2).alias("g"), "id", F.lit(2**31).alias("w"))
    got = prefix_sum_within_groups(df, ["g"], [F.col("id")], F.col("w"), "before", num_partitions=4)
    assert {(r.id, r.before) for r in got.collect()} == {(i, i // 2 * 2**31) for i in range(12)}
    assert dict(rank_within_groups(df, ["g"], [F.col("id")], "rank").dtypes)["rank"] == "bigint"
