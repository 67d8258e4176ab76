"""Conversation repair against a search over all repairs; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from ledgerlens.llm.conversation_repair import END, START, repair_conversations, repaired_block, text_digests

TURNS = "conv_id bigint, turn int, role string, text string, text_hash string"
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(roles: str, faults: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair, by trying everything from every turn and last role on."""

    @cache
    def onward(i: int, last: str, inserted: int) -> tuple[float, str]:
        due, found = DUE[last], []
        if i == len(roles):
            found.append((0, "") if last in ("", "a") else (float("inf"), ""))
        else:
            ways = [("D", 3, last)]
            if faults[i] not in "bd":
                cut = faults[i] == "t"
                ways += [("R", 2 + cut, due)] + [("K", cut, roles[i])] * (roles[i] == due or roles[i] + last == "s")
            for edit, cost, now in ways:
                rest = onward(i + 1, now, 0)
                found.append((cost + rest[0], edit + rest[1]))
        if inserted < 3:
            rest = onward(i, due, inserted + 1)
            found.append((2 + rest[0], "I" + rest[1]))
        return min(found)

    return onward(0, "", 0)


def test_repair_is_cheapest_with_the_least_audit():
    rng = random.Random(13)
    for _ in range(3000):
        n = rng.randint(1, 14)
        roles, faults = "".join(rng.choices("suao", k=n)), "".join(rng.choices("---tbd", k=n))
        audit, cost, _ = repaired_block(roles, faults, START, END, True)
        assert (cost, audit) == cheapest(roles, faults), (roles, faults)


def conversations():
    rng, rows = random.Random(4), []
    for conv in range(40):
        for turn in range(rng.randint(1, 25)):
            role = rng.choice(["user", "assistant", "assistant", "user", "system", "tool", None])
            text = rng.choice([None, "", " \n", "Yes.", "And then", "Why? ", f"Turn {turn}.", "é" * 9 + "!"])
            rows.append((conv or None, rng.choice([turn, turn, turn * 2, None]), role, text, "clash"))
    return rows + rows[:10]


def test_blocks_join_to_the_same_repair(spark):
    df = spark.createDataFrame(conversations(), TURNS)
    whole, cut = repair_conversations(df), repair_conversations(df, block=3)
    order = lambda r: (r.conv_id is not None, r.conv_id)
    told = sorted(whole.conversations.collect(), key=order)
    assert told == sorted(cut.conversations.collect(), key=order) and len(told) == 40
    digests = dict(map(tuple, text_digests(whole.turns).collect()))
    assert digests == dict(map(tuple, text_digests(cut.turns).collect()))
    lines = {}
    for r in sorted(whole.turns.collect(), key=lambda r: (r.place, r.step)):
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv, turns in lines.items():
        assert digests[conv] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
        initials = "".join(r[0] for r, _ in turns).removeprefix("s")
        assert initials == "ua" * (len(initials) // 2)


def test_faults_of_one_conversation(spark):
    rows = [(7, None, "system", "Be kind.", ""), (7, 1, "user", "Hello?", ""), (7, 2, "user", "Hello?", ""),
            (7, 5, "assistant", "Good", ""), (7, 6, "user", " ", "")]
    got = repair_conversations(spark.createDataFrame(rows, TURNS)).conversations.first()
    assert tuple(got) == (7, 2, 1, 1, 1, 1, 7, "KKDKD")


def test_empty_table(spark):
    repaired = repair_conversations(spark.createDataFrame([], TURNS))
    assert repaired.turns.count() == repaired.conversations.count() == 0 == text_digests(repaired.turns).count()
