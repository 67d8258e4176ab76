"""Refunds and reversed entries matched with the earlier lines they take back.

A refund looks for an original of the same business, category and description on its own
day or up to thirty days before.  Days are the buckets of an equi-join, so originals
without a refund in reach drop out before anything is grouped.  Refunds choose one after
the other, so refund days at most thirty days apart are settled together; a longer gap
separates them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.config import EXPENSE, MONEY, REVENUE
from ledgerlens.tasks import ship_with_tasks

REACH_DAYS = 30
CHOSEN = "entry_id bigint, business_id bigint, day int, cents bigint, original_entry_id bigint, original_day int"
GROUP = ("item", "run")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in order of GROUP, many groups at a time and none of them cut apart."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        item, run = (batch.column(c).to_numpy() for c in GROUP)
        start = int(np.argmax((item == item[-1]) & (run == run[-1])))
        if start or (held and any(held[-1].column(c)[-1] != batch.column(c)[0] for c in GROUP)):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def choose_originals(day: np.ndarray, cents: np.ndarray) -> Iterator[tuple[int, int]]:
    """Places of each refund and of the original it takes, or -1, in one group in order of day and entry."""
    originals = np.flatnonzero(cents > 0)
    dated, amounts, free = day[originals], cents[originals], np.ones(len(originals), bool)
    for refund in np.flatnonzero(cents < 0):
        amount = -cents[refund]
        low, high = np.searchsorted(dated, [day[refund] - REACH_DAYS, day[refund] + 1])
        fits = free[low:high] & (amounts[low:high] >= amount)
        exact = fits & (amounts[low:high] == amount)
        places = np.flatnonzero(exact if exact.any() else fits)
        if len(places):
            free[low + places[-1]] = False
        yield refund, originals[low + places[-1]] if len(places) else -1


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every refund of the sorted lines with the entry and day of its original."""
    for lines in whole_groups(batches):
        item, run, day, cents, entry = (lines.column(c).to_numpy() for c in (*GROUP, "day", "cents", "entry_id"))
        starts = np.flatnonzero((np.diff(item) != 0) | (np.diff(run) != 0)) + 1
        pairs = [(low + refund, low + original if original >= 0 else -1)
                 for low, high in zip([0, *starts], [*starts, len(item)])
                 for refund, original in choose_originals(day[low:high], cents[low:high])]
        refunds, originals = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        none = originals < 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(entry[refunds]), pa.array(lines.column("business_id").to_numpy()[refunds]), pa.array(day[refunds]),
             pa.array(cents[refunds]), pa.array(entry[originals], mask=none), pa.array(day[originals], mask=none)],
            names=["entry_id", "business_id", "day", "cents", "original_entry_id", "original_day"])


def refund_lines(ledger: DataFrame) -> DataFrame:
    """The dated revenue and expense lines that can be refunds or originals; ``item`` stands for what must be equal."""
    return (ledger.filter(F.col("category").isin(REVENUE, EXPENSE) & F.col("txn_date").isNotNull() & (F.col("amount") != 0))
            .select("entry_id", "business_id", F.unix_date("txn_date").alias("day"), (F.col("amount") * 100).cast("bigint").alias("cents"),
                    F.xxhash64("business_id", "category", F.col("description").isNull(), "description").alias("item")))


def match_refunds(lines: DataFrame) -> DataFrame:
    """Every refund of ``refund_lines`` with the entry it takes back, or nulls; no entry is taken twice.

    The lines are read twice.
    """
    by_day = Window.partitionBy("item").orderBy("day")
    apart = F.col("day") - F.lag("day").over(by_day) > REACH_DAYS
    runs = (lines.filter("cents < 0").select("item", "day").distinct()
            .withColumn("run", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(by_day)))
    reach = runs.select("item", "run", F.explode(F.sequence(F.col("day") - REACH_DAYS, "day")).alias("day")).distinct()
    # A fixed number of partitions: adaptive execution would merge these small rows, which take long, into few tasks.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = (lines.join(reach, ["item", "day"]).repartition(tasks, *GROUP).sortWithinPartitions(*GROUP, "day", "entry_id")
              .mapInArrow(settle, CHOSEN))
    return chosen.select("entry_id", "business_id", F.date_from_unix_date("day").alias("txn_date"),
                         (F.col("cents").cast("decimal(20,0)") / 100).cast(MONEY).alias("amount"), "original_entry_id",
                         F.date_from_unix_date("original_day").alias("original_date"))


def refund_matches(ledger: DataFrame) -> DataFrame:
    """Every refund of a clean ledger with the entry it takes back, or nulls."""
    return match_refunds(refund_lines(ledger))


ship_with_tasks(__name__)
