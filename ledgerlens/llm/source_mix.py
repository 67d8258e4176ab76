"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents, in a fixed shuffled order, form one stream of words
that is cut into blocks of equal size.  A schedule of slots decides which
source delivers next: slot i maps the i-th golden-ratio point of [0, 1) through
the cumulative slot shares of the sources, so at every moment each source has
delivered close to its share.  The r-th slot of a source takes its r-th block,
starting again when the stream is used up.

Targets: sources in code-point order (null last) weigh 3, 1, 2, 3, 1, 2, ... and
share 150% of all words; no target exceeds twice its source, and what is over is
shared by weight among the others.

Everything is a DataFrame operation.  Positions in a stream and ranks of slots
use range-partitioned running sums, so one source may hold any share of the
rows.  Only the table of sources (one row each) is ordered in a single task.

Defined results for odd input: null or blank texts have size 0 and take no part
(taken 0); an empty table gives an empty result; repeated rows are separate
documents of equal standing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.text import as_row, words_of
from ledgerlens.operators.ranking import prefix_sum_within_groups, rank_within_groups

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 2_000
# Multiplying by GOLDEN modulo 2**31 steps by the golden ratio in whole numbers.
GOLDEN, MODULUS = 1_327_217_885, 2**31
CELLS_PER_SOURCE = 16


def source_targets(sizes: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per source: source_size, target, its number of blocks, and its span [low, high) of [0, 1).

    Filling by weight until every capped source is at its cap leaves the others at
    ``level * weight``; in order of cap / weight the capped sources come first.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    n = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = (total.withColumn("n", n)
               .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in WEIGHTS]), F.col("n") % len(WEIGHTS)))
               .withColumn("cap", F.lit(float(MOST_REPEATS)) * F.col("source_size")))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "n")
    before, after = (by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing))
    level = ((F.lit(TOTAL_SHARE) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    leveled = weighed.withColumn("level", level)
    settled = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    filled = (leveled.withColumn("target", F.least(F.col("cap"), F.coalesce(settled, F.lit(0.0)) * F.col("weight")))
              .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / F.lit(block_words))).cast("long"))
              .withColumn("slots", F.when(F.col("source_size") > 0,
                                          F.col("target") * F.col("blocks") / F.col("source_size")).otherwise(0.0)))
    upto = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    all_slots = F.sum("slots").over(everything)
    return (filled.withColumn("all_slots", all_slots)
            .withColumn("high", F.sum("slots").over(upto) / F.greatest(F.col("all_slots"), F.lit(1e-9)))
            .withColumn("low", F.col("high") - F.col("slots") / F.greatest(F.col("all_slots"), F.lit(1e-9)))
            .select("source", "n", "source_size", "target", "blocks", "slots", "low", "high"))


def schedule(targets: DataFrame) -> DataFrame:
    """The slots: source number ``n``, ``slot`` (place in the mix) and ``turn`` (rank within the source).

    Points and sources meet in an equi-join on cells of [0, 1): a source with a
    large share covers many cells, so its slots are spread over many keys.  A small
    source can be hit less often than its target needs; the turns it lacks are added
    where even spacing puts them.
    """
    size = targets.agg(F.coalesce(F.sum("slots"), F.lit(0.0)), F.count(F.lit(1))).first()
    # A few slots more than asked for, so that few turns are lacking.
    n_slots, cells = int(size[0] * 1.01) + 4 * size[1] + 16, max(1, CELLS_PER_SOURCE * size[1])
    points = (targets.sparkSession.range(n_slots if size[0] else 0).withColumnRenamed("id", "slot")
              .withColumn("u", (F.col("slot") % MODULUS) * GOLDEN % MODULUS / F.lit(float(MODULUS)))
              .withColumn("cell", F.floor(F.col("u") * cells)))
    spans = (targets.filter("slots > 0")
             .select("n", "low", "high", F.explode(F.sequence(
                 F.greatest(F.lit(0), F.floor(F.col("low") * cells)), F.floor(F.col("high") * cells))).alias("cell")))
    hit = points.join(spans, "cell").filter("u >= low and u < high").select("n", "slot")
    ranked = rank_within_groups(hit, ["n"], [F.col("slot")], "turn").withColumn("turn", F.col("turn") - 1)
    had, needed = F.coalesce("had", F.lit(0)), F.ceil("slots")
    lacking = (targets.join(ranked.groupBy("n").agg(F.count(F.lit(1)).alias("had")), "n", "left")
               .filter(had < needed)
               .select("n", F.explode(F.sequence(had, needed - 1)).alias("turn"), "slots")
               .select("n", F.floor((F.col("turn") + 0.5) / F.ceil("slots") * F.lit(float(size[0]))).alias("slot"),
                       F.col("turn").cast("int").alias("turn")))
    return ranked.unionByName(lacking)


def _block_start(block: Column) -> Column:
    """First word of a block: blocks of one source differ by at most one word."""
    return F.floor(block * F.col("source_size") / F.col("blocks"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document: id, source, size, source_size, target, taken, and the slot it first appears in."""
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                        F.size(words_of(F.col(text_col))).cast("long").alias("size"),
                        F.xxhash64(F.col(id_col), F.col(text_col)).alias("shuffled"))
    placed = prefix_sum_within_groups(
        sizes, ["source"], [F.col("shuffled"), F.col("id"), F.col("size")], F.col("size"), "start")
    placed = placed.withColumn("copy", F.monotonically_increasing_id()).checkpoint()
    targets = source_targets(placed, block_words).checkpoint()
    # How often, and from which slot on, each block is taken; the last turn of a source stops at its target.
    turns = (schedule(targets).join(targets, "n")
             .withColumn("block", F.col("turn") % F.col("blocks"))
             .withColumn("gone", F.floor(F.col("turn") / F.col("blocks")) * F.col("source_size"))
             .withColumn("first", _block_start(F.col("block")))
             .withColumn("last", F.least(_block_start(F.col("block") + 1),
                                         F.floor(F.col("target")) - F.col("gone")))
             .filter("last > first").select("n", "block", "slot", "first", "last"))
    spread = (placed.join(targets, placed["source"].eqNullSafe(targets["source"])).drop(targets["source"])
              .filter("size > 0")
              .withColumn("block", F.explode(F.sequence(
                  F.floor(F.col("start") * F.col("blocks") / F.col("source_size")),
                  F.floor((F.col("start") + F.col("size") - 1) * F.col("blocks") / F.col("source_size")) + 1)))
              .select("copy", "n", "block", "start", (F.col("start") + F.col("size")).alias("end")))
    overlap = F.least("end", "last") - F.greatest("start", "first")
    taken = (spread.join(turns, ["n", "block"]).withColumn("words", overlap).filter("words > 0")
             .groupBy("copy").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot")))
    return (placed.join(taken, "copy", "left")
            .join(targets.select(F.col("source").alias("of"), "source_size", "target"),
                  F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot", "shuffled"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """The documents of the mix with their own columns, each as often as the mix takes (part of) it."""
    key = F.xxhash64(f"row.`{id_col}`", f"row.`{text_col}`")
    copies = (mix_sources(docs, id_col, text_col, source_col).filter("taken > 0")
              .groupBy(F.col("shuffled").alias("key"))
              .agg(F.sum(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("copies")))
    rows = as_row(docs).withColumn("key", key).dropDuplicates(["key"])
    return rows.join(copies, "key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
