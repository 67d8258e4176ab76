"""Expense heads that differ only in spelling, brought together as one cost.

Two heads of a business are alike if they read the same apart from case and white space,
or if one character was inserted, deleted or replaced and their digits agree.  Heads are
cut into four pieces; one wrong character leaves the other three as they are, so alike
heads meet in an equi-join on what surrounds one piece, and the edit distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import MONEY_TOTAL
from ledgerlens.functions import strip_ws
from ledgerlens.functions.text import UNICODE_WHITE_SPACE
from ledgerlens.sinks.tables import workspace_dir

LEAST_LENGTH = 5
PIECES = 4
WHITE_RUN = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in UNICODE_WHITE_SPACE) + "]+"


def spelling_form(head: Column) -> Column:
    """Lower case, without outer white space, inner runs of it as one space."""
    return F.regexp_replace(strip_ws(F.lower(head)), WHITE_RUN, " ")


def _surroundings(form: Column, length: Column) -> Column:
    """One hash per piece of a text of ``length``, of all that stands before and after the piece."""
    cut = lambda i: F.floor(length * i / PIECES).cast("int")
    return F.array(*[F.xxhash64(F.lit(i), length, F.left(form, cut(i)), F.right(form, (length - cut(i + 1)).cast("int")))
                     for i in range(PIECES)])


def alike_forms(forms: DataFrame) -> DataFrame:
    """business_id, a, b: forms of one business that are one edit apart and have the same digits."""
    length = F.length("form")
    long = forms.filter(length >= LEAST_LENGTH).withColumn("digits", F.regexp_replace("form", "[^0-9]", ""))
    keys = ["business_id", "digits", "around"]
    short = long.select("business_id", "digits", F.col("form").alias("a"), F.explode(_surroundings(F.col("form"), length)).alias("around"))
    other = long.select("business_id", "digits", F.col("form").alias("b"), F.explode(F.concat(
        _surroundings(F.col("form"), length), _surroundings(F.col("form"), length - 1))).alias("around"))
    once = (F.length("a") < F.length("b")) | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b")))
    return short.join(other, keys).filter(once & (F.levenshtein("a", "b", 1) == 1)).select("business_id", "a", "b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """business_id, form, first: the least form reachable over links, for every linked form.

    Each round takes the least name among neighbours and then that name's own, which
    shortens long chains quickly.
    """
    both = links.union(links.select("business_id", "b", "a")).toDF("business_id", "form", "near").checkpoint()
    names = both.groupBy("business_id", "form").agg(F.least("form", F.min("near")).alias("first")).checkpoint()
    while True:
        name_of = lambda column: names.select("business_id", F.col("form").alias(column), F.col("first").alias("next"))
        around = both.join(name_of("near"), ["business_id", "near"]).groupBy("business_id", "form").agg(F.min("next").alias("least"))
        lower = names.join(around, ["business_id", "form"]).withColumn("via", F.least("first", "least"))
        step = (lower.join(name_of("via"), ["business_id", "via"])
                .select("business_id", "form", F.least("via", "next").alias("now"), "first").checkpoint())
        names = step.select("business_id", "form", F.col("now").alias("first"))
        if step.filter("now != first").isEmpty():
            return names


def merged_expense_heads(heads: DataFrame) -> DataFrame:
    """business_id, head, total, group_head, group_size, group_total for every expense head."""
    workspace_dir(heads.sparkSession)
    known = heads.select("business_id", "head", "total", spelling_form(F.col("head")).alias("form")).checkpoint()
    groups = linked_groups(alike_forms(known.select("business_id", "form").distinct()))
    placed = known.join(groups, ["business_id", "form"], "left").withColumn("group", F.coalesce("first", "form"))
    largest = F.min(F.struct((-F.col("total")).alias("less"), "head")).getField("head")
    totals = placed.groupBy("business_id", "group").agg(
        largest.alias("group_head"), F.count(F.lit(1)).alias("group_size"), F.sum("total").cast(MONEY_TOTAL).alias("group_total"))
    return placed.join(totals, ["business_id", "group"]).select(
        "business_id", "head", "total", "group_head", "group_size", "group_total")
