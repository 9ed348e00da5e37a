"""Repaired conversations against a search over all edits. All turns are made up for the test."""

import hashlib
import heapq
import random

from cellforge.llm.chat_repair import ChatRepair, repaired_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, block string, message int"
ROLES = ["system", "user", "user", "assistant", "assistant", "tool", None, ""]
TEXTS = ["Yes.", "no", "Why?", "", " \n", None, "Go! ", "half a sent", "x.\x85", "Fine."]


def search(rows):
    """The cheapest edits of (role, text) rows, the first in ASCII order among equals, and the lines that they leave."""
    faults = []
    for k, (role, text) in enumerate(rows):
        said = text.strip(" \t\n\x0b\x0c\r")
        faults.append("gone" if not said or (role, text) in rows[:k] else "cut" if said[-1] not in ".!?" else "")
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, k, last, lines = heapq.heappop(heap)
        if (k, last) in done:
            continue
        done.add((k, last))
        if k == len(rows) and last in ("", "a"):
            return cost, audit, "\n".join(lines)
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        edits = [("I", k, role, 2, f"{role}:") for role in ("user", "assistant")]
        if k < len(rows):
            heapq.heappush(heap, (cost + 3, audit + "D", k + 1, last, lines))
            if faults[k] != "gone":
                role, text = rows[k]
                late = faults[k] == "cut"
                edits += [("K", k + 1, role, late, f"{role}:{text}")] + [("R", k + 1, new, 2 + late, f"{new}:{text}") for new in ("user", "assistant")]
        for edit, then, role, price, line in edits:
            if role[:1] and role[0] in follows:
                heapq.heappush(heap, (cost + price, audit + edit, then, role[0], (*lines, line)))


def ordered(rows):
    filled = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    return [(role, text) for turn, role, text in sorted(filled, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))]


def test_short_and_long_conversations_match_a_search(spark):
    dice = random.Random(2)
    chats = {k: [(dice.choice([None, *range(9)]), dice.choice(ROLES), dice.choice(TEXTS)) for _ in range(dice.randint(1, 9))] for k in range(300)}
    chats[500] = [(k, dice.choice(ROLES), f"{dice.choice(TEXTS)} {k}{dice.choice('.?,')}") for k in range(700)]
    chats[501] = [(3, "user", "Same.")] * 400 + [(4, "assistant", "Other.")]
    table = spark.createDataFrame([(k, *row, "x", None) for k, rows in chats.items() for row in rows], SCHEMA).repartition(5)
    wanted = spark.createDataFrame([(k,) for k in [*chats, 999]], "conv_id bigint")
    rows = {row["conv_id"]: row for row in repaired_conversations(table, wanted).collect()}
    assert len(rows) == len(chats) + 1
    for k, turns in chats.items():
        cost, audit, text = search(ordered(turns))
        assert (rows[k]["cost"], rows[k]["audit"]) == (cost, audit)
        assert rows[k]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[999])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_repaired_turns_are_sound(spark):
    rows = [(1, 5, "user", "Hello?"), (1, 9, "user", "Anyone?"), (1, 9, "user", "Anyone?"), (1, None, "system", "Be kind.")]
    repair = ChatRepair(spark.createDataFrame([(*row, "x", None) for row in rows], SCHEMA))
    report = repair.report().first()
    assert (report["gaps"], report["duplicate"], report["illegal"]) == (3, 1, 2)
    turns = repair.turns().orderBy("block", "at", "step").collect()
    assert [(t["role"], t["text"]) for t in turns] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Anyone?")]
    assert (report["cost"], report["audit"]) == (5, "KKRD")


def test_no_turns_give_no_repairs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repaired_conversations(empty, empty).count() == 0
    assert ChatRepair(empty).turns().count() == 0
