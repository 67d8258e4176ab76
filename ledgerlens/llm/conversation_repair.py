"""Conversations repaired with the fewest edits, so that user and assistant take turns.

A good conversation may begin with a system turn; after that every user turn is
followed by an assistant turn.  Turns can be kept (cost 0), given the role that is due
(2) or deleted (3), and empty turns can be inserted (2).  Blank and repeated turns must
go, and a turn that ends in mid-sentence costs 1 more if it stays.  The audit lists the
edits by their initials; among the cheapest repairs the one with the least audit counts.

The conversation so far matters only through its last role, so a repair is a path
through four states.  It is found by divide and conquer: costs from the start to the
middle and from the end back to the middle meet in the states that a cheapest repair can
cross; the crossing with the least audit is taken, and both halves are repaired on their
own.  Only two vectors of four costs are held at any time.

A conversation of any length is split over tasks: positions come from a range
partitioned ranking, and blocks of turns are joined by what each block costs from state
to state.  Texts are never gathered.

Defined results for odd input: a null text is blank, a null role is due for another;
turns without a number come first; turns with the same number are ordered by role and
text; equal turns after the first are repeated ones; other columns are ignored; an empty
table gives empty results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.text import ASCII_SPACE
from ledgerlens.operators.ranking import join_null_safe, rank_within_groups
from ledgerlens.sinks.tables import TableStore

BLOCK = 65_536
DELETE, INSERT, REROLE, CUT_SHORT = 3, 2, 2, 1
# The role last seen: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
DUE = (USER, USER, ASSISTANT, USER)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
GOOD_PAIRS = {"su", "ua", "au"}
END = (0, 4, 2, 0)  # what is still to be inserted after the last turn

Costs = tuple[float, ...]


def edits_of(turn: tuple[str, str], state: int, after: Costs, here: Costs | None = None) -> list[tuple[str, float, int]]:
    """(edit, cost to the end, next state) of everything that can be done before or with a turn.

    A turn is its role's initial and its fault.  Inserting is offered where ``here``, the
    costs before this turn, is known.
    """
    role, fault = turn
    edits = [("D", DELETE + after[state], state)]
    if here:
        edits.append(("I", INSERT + here[DUE[state]], DUE[state]))
    if fault not in "bd":
        extra = CUT_SHORT if fault == "t" else 0
        if (state, role) in KEPT:
            edits.append(("K", extra + after[KEPT[state, role]], KEPT[state, role]))
        edits.append(("R", REROLE + extra + after[DUE[state]], DUE[state]))
    return edits


def back_over(turn: tuple[str, str], after: Costs) -> Costs:
    """Costs to the end from every state before a turn, given those after it."""
    plain = [min(cost for _, cost, _ in edits_of(turn, state, after)) for state in STATES]
    user = min(plain[USER], INSERT + plain[ASSISTANT])
    return min(plain[START], INSERT + user), min(plain[SYSTEM], INSERT + user), user, min(
        plain[ASSISTANT], INSERT + plain[USER])


def on_over(turn: tuple[str, str], before: Costs) -> Costs:
    """Costs from the start to every state after a turn, given those before it."""
    user = min(before[USER], INSERT + min(before[START], before[SYSTEM], before[ASSISTANT]))
    reached = [before[START], before[SYSTEM], user, min(before[ASSISTANT], INSERT + user)]
    costs = [inf] * 4
    for state in STATES:
        for _, cost, to in edits_of(turn, state, (0,) * 4):
            costs[to] = min(costs[to], reached[state] + cost)
    return tuple(costs)


def least_edit(turn: tuple[str, str], state: int, after: Costs, here: Costs) -> tuple[str, int]:
    """The first edit by its initial among the cheapest, and the state it leads to."""
    return next((edit, to) for edit, cost, to in edits_of(turn, state, after, here) if cost == here[state])


def crossings(turns: list[tuple[str, str]], after: Costs) -> list[int]:
    """For every state before the turns, the state in which the repair with the least audit leaves them."""
    crossing = list(STATES)
    for turn in reversed(turns):
        here, old, crossing = back_over(turn, after), crossing, []
        for state in STATES:
            edit, state = least_edit(turn, state, after, here)
            while edit == "I":
                edit, state = least_edit(turn, state, after, here)
            crossing.append(old[state])
        after = here
    return crossing


def repair(turns: list[tuple[str, str]], start: int, after: Costs) -> list[list[tuple[str, int]]]:
    """Per turn its edits, each with the state it leads to; inserted turns come before the turn's own edit."""
    if len(turns) == 1:
        here, steps = back_over(turns[0], after), [("I", start)]
        while steps[-1][0] == "I":
            steps.append(least_edit(turns[0], steps[-1][1], after, here))
        return [steps[1:]]
    first, second = turns[:len(turns) // 2], turns[len(turns) // 2:]
    back, on = after, tuple(0 if state == start else inf for state in STATES)
    for turn in reversed(second):
        back = back_over(turn, back)
    for turn in first:
        on = on_over(turn, on)
    whole = [a + b for a, b in zip(on, back)]
    best = [state for state in STATES if whole[state] == min(whole)]
    middle = best[0] if len(best) == 1 else crossings(first, back)[start]
    only = tuple(cost if state == middle else inf for state, cost in enumerate(back))
    return repair(first, start, only) + repair(second, middle, after)


def repaired_block(roles: str, faults: str, start: int, after: Costs, last: bool) -> tuple[str, int, list[list[dict]]]:
    """Audit, cost, and per turn its edits with the roles they give."""
    turns = list(zip(roles, faults))
    steps = repair(turns, start, after)
    while last and END[steps[-1][-1][1]]:
        steps[-1].append(("I", DUE[steps[-1][-1][1]]))
    cost = sum({"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit] + (edit in "KR" and fault == "t") * CUT_SHORT
               for fault, some in zip(faults, steps) for edit, _ in some)
    named = [[{"edit": edit, "role": NAMES[to] if edit in "IR" else None} for edit, to in some] for some in steps]
    return "".join(edit for some in steps for edit, _ in some), cost, named


class Repaired(NamedTuple):
    """``turns``: the repaired conversations, one row per turn.  ``conversations``: faults and edits of each."""

    turns: DataFrame
    conversations: DataFrame


def _marked_blocks(ordered: DataFrame, block: int) -> DataFrame:
    """conv, block, roles, faults: one letter per turn for its role and one for its first fault."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = ordered.select("conv", "place", F.xxhash64(role, text).alias("said"), F.left(role, F.lit(1)).alias("initial"),
                          F.right(F.rtrim(text, F.lit(ASCII_SPACE)), F.lit(1)).alias("last"))
    first = said.groupBy("conv", "said").agg(F.min("place").alias("place")).select("conv", "place", F.lit(True).alias("new"))
    fault = (F.when(F.col("last") == "", "b").when(F.col("new").isNull(), "d")
             .when(~F.col("last").isin(".", "!", "?"), "t").otherwise("-"))
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    in_order = F.array_sort(F.collect_list(F.struct("place", initial.alias("role"), fault.alias("fault"))))
    letters = lambda name: F.array_join(F.transform("marks", lambda x: x[name]), "").alias(f"{name}s")
    return (join_null_safe(said, first, ["conv", "place"], "left")
            .groupBy("conv", F.floor((F.col("place") - 1) / block).alias("block")).agg(in_order.alias("marks"))
            .select("conv", "block", letters("role"), letters("fault")))


def _block_bounds(blocks: DataFrame) -> DataFrame:
    """conv, block, start, after: in which state each block begins, and the costs that follow it.

    Only conversations of several blocks are looked at.  Gathered are a few numbers per block.
    """
    conv = blocks.schema["conv"].dataType.simpleString()
    long = join_null_safe(blocks, blocks.filter("block = 1").select("conv"), ["conv"], "left_semi")

    def through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs = []
            for roles, faults in zip(batch["roles"].to_pylist(), batch["faults"].to_pylist()):
                ends = [tuple(0 if state == end else inf for state in STATES) for end in STATES]
                for turn in reversed(list(zip(roles, faults))):
                    ends = [back_over(turn, after) for after in ends]
                costs.append([cost for after in ends for cost in after])
            yield pa.RecordBatch.from_arrays([batch["conv"], batch["block"], pa.array(costs, pa.list_(pa.float64()))],
                                             names=["conv", "block", "costs"])

    def follow(group: pa.Table) -> pa.Table:
        group, after, found = group.sort_by([("block", "descending")]), END, []
        for costs in group["costs"].to_pylist():
            found.append(after)
            after = tuple(min(costs[4 * end + state] + after[end] for end in STATES) for state in STATES)
        return group.select(["conv", "block"]).append_column("after", pa.array(map(list, found), pa.list_(pa.float64())))

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [crossings(list(zip(roles, faults)), tuple(after)) for roles, faults, after in zip(
                batch["roles"].to_pylist(), batch["faults"].to_pylist(), batch["after"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["conv"], batch["block"], batch["after"], pa.array(found, pa.list_(pa.int32()))],
                names=["conv", "block", "after", "crossing"])

    def begin(group: pa.Table) -> pa.Table:
        group, starts = group.sort_by("block"), [START]
        for crossing in group["crossing"].to_pylist():
            starts.append(crossing[starts[-1]])
        return group.select(["conv", "block", "after"]).append_column("start", pa.array(starts[:-1], pa.int32()))

    key = f"conv {conv}, block bigint"
    after = (long.mapInArrow(through, f"{key}, costs array<double>").groupBy("conv")
             .applyInArrow(follow, f"{key}, after array<double>"))
    return (join_null_safe(long, after, ["conv", "block"], "inner")
            .mapInArrow(cross, f"{key}, after array<double>, crossing array<int>").groupBy("conv")
            .applyInArrow(begin, f"{key}, after array<double>, start int"))


def repair_conversations(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", block: int = BLOCK) -> Repaired:
    """Repairs every conversation; ``conversations`` has a row for each that has turns.

    turns: the conversation, place and step (their order), edit, role, text.
    conversations: gaps in the turn numbers, blank, duplicate and truncated turns, illegal
    (neighbours whose roles do not follow each other), cost and audit.
    """
    store = TableStore.default(rows.sparkSession, "llm")
    named = rows.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                        F.col(text_col).alias("text"))
    order = [F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first()]
    ordered = store.write("ordered_turns", rank_within_groups(named, ["conv"], order, "place"))
    blocks = store.write("turn_marks", _marked_blocks(ordered, block))
    conv = blocks.schema["conv"].dataType.simpleString()
    bounded = join_null_safe(blocks, _block_bounds(blocks), ["conv", "block"], "left")
    by_block = Window.partitionBy("conv").orderBy("block")
    bounded = (bounded.withColumn("before", F.lag(F.right("roles", F.lit(1))).over(by_block))
               .withColumn("last", F.lead("block").over(by_block).isNull()))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repaired = lru_cache(100_000)(repaired_block)  # short conversations repeat the same few patterns
        for batch in batches:
            made = []
            for row in batch.to_pylist():
                roles, faults = row["roles"], row["faults"]
                audit, cost, edits = repaired(roles, faults, row["start"] or START, tuple(row["after"] or END), row["last"])
                seen = (row["before"] or "") + roles
                made.append({"conv": row["conv"], "block": row["block"], "blank": faults.count("b"),
                             "duplicate": faults.count("d"), "truncated": faults.count("t"),
                             "illegal": sum(a + b not in GOOD_PAIRS for a, b in zip(seen, seen[1:])),
                             "cost": cost, "audit": audit, "edits": edits})
            if made:
                yield pa.RecordBatch.from_pylist(made, pa.schema([
                    batch.schema.field("conv"), ("block", pa.int64()),
                    *[(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")],
                    ("audit", pa.string()), ("edits", pa.list_(pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string())]))))]))

    solved = store.write("turn_edits", bounded.mapInArrow(
        solve, f"conv {conv}, block bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
               "audit string, edits array<array<struct<edit:string,role:string>>>"))
    steps = (solved.select("conv", "block", F.posexplode("edits").alias("nth", "steps"))
             .select("conv", (F.col("block") * block + F.col("nth") + 1).alias("place"), "steps"))
    turns = (join_null_safe(ordered.select("conv", "place", F.col("role").alias("own"), "text"), steps, ["conv", "place"], "inner")
             .select("conv", "place", "own", "text", F.posexplode("steps").alias("step", "x")).filter("x.edit != 'D'")
             .select(F.col("conv").alias(conv_col), "place", "step", "x.edit", F.coalesce("x.role", "own").alias("role"),
                     F.when(F.col("x.edit") == "I", "").otherwise(F.col("text")).alias("text")))
    gaps = ordered.groupBy("conv").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "audit"))), lambda x: x["audit"]), "")
    told = solved.groupBy("conv").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
                                      audit.alias("audit"))
    return Repaired(turns, join_null_safe(gaps, told, ["conv"], "inner").withColumnRenamed("conv", conv_col))


def text_digests(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """conversation, sha256 of its ``role:text`` lines in order.

    A digest needs all text of a conversation in order, so one task reads it, as a
    stream in sorted order that is never held as a whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, made, now, found = None, None, None, []
        for batch in batches:
            kind = batch.schema.field(0).type
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if made is None or conv != now:
                    if made is not None:
                        found.append((now, made.hexdigest()))
                    now, made = conv, hashlib.sha256()
                else:
                    made.update(b"\n")
                made.update(line.as_py().encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array([c for c, _ in found], kind), pa.array([d for _, d in found], pa.string())], names=[conv_col, "sha256"])
            found = []
        if made is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([made.hexdigest()])], names=[conv_col, "sha256"])

    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    conv = turns.schema[conv_col].dataType.simpleString()
    return (turns.select(conv_col, "place", "step", line.alias("line")).repartition(conv_col)
            .sortWithinPartitions(conv_col, "place", "step").select(conv_col, "line")
            .mapInArrow(digest, f"{conv_col} {conv}, sha256 string"))
