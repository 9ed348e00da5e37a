"""Repair of conversations whose turns are blank, repeated, cut off or out of order, by the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn. What remains to be paid from a row
on depends only on which role came last, so a conversation is solved backwards over four states. Its rows are dealt into blocks of
about the square root of the longest conversation. Only the costs at block borders are stored; each block is solved again from its
border while the edits are read off forwards. No task holds more than one block's rows or one conversation's borders.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellforge.session import stage_table

BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
LEAST_BLOCK = 64
FAR = 1 << 50

# States: nothing yet, after a system turn, after a user turn, after an assistant turn. Sound conversations end in 0 or 3.
NEXT = (2, 2, 3, 2)
KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None), "o": (None, None, None, None)}
SOUND = {"su", "ua", "au"}

Costs = tuple[int, int, int, int]


def with_inserts(costs: list[int]) -> Costs:
    """State costs when turns may be inserted first."""
    user, assistant = min(costs[2], INSERT + costs[3]), min(costs[3], INSERT + costs[2])
    return min(costs[0], INSERT + user), min(costs[1], INSERT + user), user, assistant


END = with_inserts([0, FAR, FAR, 0])


def before(row: str, after: Costs) -> Costs:
    """State costs before a row, from those after it.

    A row is a letter: s, u, a or o (other) for its role, in upper case when its text is cut off; or a digit when it must go.
    """
    costs = [DELETE + cost for cost in after]
    if row.isalpha():
        cut, kept = CUT_OFF * row.isupper(), KEPT[row.lower()]
        for state in range(4):
            costs[state] = min(costs[state], cut + REROLE + after[NEXT[state]])
            if kept[state] is not None:
                costs[state] = min(costs[state], cut + after[kept[state]])
    return with_inserts(costs)


@lru_cache(maxsize=50_000)
def crossing(rows: str) -> list[int]:
    """The least cost of a block for each state before it and each state after it."""
    ends = [tuple(0 if k == end else FAR for k in range(4)) for end in range(4)]
    for row in reversed(rows):
        ends = [before(row, costs) for costs in ends]
    return [min(FAR, ends[end][state]) for state in range(4) for end in range(4)]


@lru_cache(maxsize=50_000)
def walked(rows: str, after: Costs) -> tuple[list[int], list[str]]:
    """For each state before a block: the state after it, and the first of the cheapest edits in ASCII order.

    Edits are D (delete), u and a (insert a user or assistant turn), K (keep), U and A (give the row that role).
    """
    costs = [after]
    for row in reversed(rows):
        costs.append(before(row, costs[-1]))
    costs.reverse()
    exits, scripts = [], []
    for state in range(4):
        edits = []
        for k, row in enumerate(rows):
            left, then = costs[k], costs[k + 1]
            while DELETE + then[state] != left[state] and INSERT + left[NEXT[state]] == left[state]:
                state = NEXT[state]
                edits.append("  ua"[state])
            if DELETE + then[state] == left[state]:
                edits.append("D")
                continue
            kept = KEPT[row.lower()][state]
            if kept is not None and CUT_OFF * row.isupper() + then[kept] == left[state]:
                edits.append("K")
                state = kept
            else:
                state = NEXT[state]
                edits.append("  UA"[state])
        exits.append(state)
        scripts.append("".join(edits))
    return exits, scripts


@F.pandas_udf(T.ArrayType(T.LongType()))
def _crossings(rows: pd.Series) -> pd.Series:
    return rows.map(crossing)


@F.pandas_udf(T.ArrayType(T.ArrayType(T.LongType())))
def _borders(blocks: pd.Series) -> pd.Series:
    """The state costs after each block of a conversation, from the blocks' crossings in order; the first entry stands before all."""

    def solve(crossings):
        borders = [END]
        for costs in reversed(crossings):
            after = borders[-1]
            borders.append(tuple(min(int(costs[4 * state + end]) + after[end] for end in range(4)) for state in range(4)))
        return [list(costs) for costs in reversed(borders)]

    return blocks.map(solve)


@F.pandas_udf(T.StructType().add("exits", T.ArrayType(T.IntegerType())).add("scripts", T.ArrayType(T.StringType())))
def _walks(rows: pd.Series, after: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([walked(codes, tuple(map(int, costs))) for codes, costs in zip(rows, after)], columns=["exits", "scripts"])


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _states(blocks: pd.Series) -> pd.Series:
    """The state before each block of a conversation, and the one after the last."""

    def follow(exits):
        states = [0]
        for out in exits:
            states.append(int(out[states[-1]]))
        return states

    return blocks.map(follow)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 digests of each conversation's lines, joined by newlines. The lines come in order and are never held together."""
    current, digest = None, None
    for batch in batches:
        done = []
        for name, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if name != current or digest is None:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = name, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.int64()), pa.array([d for _, d in done])], ["conv_id", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def in_order(*columns: str) -> list[Column]:
    """Lists of the columns' values for each conversation, in block order."""
    rows = F.sort_array(F.collect_list(F.struct("block", *columns)))
    return [rows[name].alias(name) for name in ("block", *columns)]


class ChatRepair:
    """Edits for a table of turns (conv_id, turn, role, text).

    A conversation's rows stand in order of turn, nulls first, then role and text. Null roles and texts count as one blank. Blank
    rows and repeats of an earlier role and text are deleted. A kept row whose text doesn't end in ``.``, ``!`` or ``?`` costs 1.
    Roles count by their first letter: s, u, a or another. Rows without a conv_id are left out; extra columns are not read.
    """

    def __init__(self, turns: DataFrame) -> None:
        self.rows = turns.select(
            F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
            F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
        ).where("conv_id is not null").withColumn("message", F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)))
        self.marked = stage_table(self._marked())
        self.edits = stage_table(self._edits())

    def _marked(self) -> DataFrame:
        """Rows without their texts, numbered in order, each with its role's letter and its fault."""
        said = F.rtrim("text", F.lit(BLANKS))
        letter = F.substring("role", 1, 1)
        light = self.rows.select(
            "conv_id", "turn", "role", F.substring("text", 1, 60).alias("start"), "message", F.monotonically_increasing_id().alias("copy"),
            F.when(letter.isin("s", "u", "a"), letter).otherwise("o").alias("letter"),
            (said == "").alias("blank"), (~F.substring(said, -1, 1).isin(".", "!", "?")).alias("cut_off"),
        )
        # Copies have places of their own, so that even equal rows can be dealt to several tasks.
        order = ["conv_id", "turn", "role", "start", "message", "copy"]
        placed = stage_table(light.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).drop("role", "start", "copy"))
        first = placed.groupBy("conv_id", "message").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
        fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("cut_off"), "truncated")
        return placed.join(first, "place", "left").select("conv_id", "turn", "place", "message", "letter", fault.alias("fault"))

    def _edits(self) -> DataFrame:
        """One row for each block: conv_id, block, letters, messages, cost (of the whole conversation) and the script of its edits."""
        longest = self.marked.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
        size = max(LEAST_BLOCK, isqrt(longest))
        code = F.when(F.col("fault").isin("blank", "duplicate"), F.translate("letter", "suao", "0123")).when(F.col("fault") == "truncated", F.upper("letter")).otherwise(F.col("letter"))
        rows = self.marked.select("conv_id", "message", "place", code.alias("code"), F.expr(f"place div {size}").alias("block"))
        held = F.sort_array(F.collect_list(F.struct("place", "code", "message")))
        blocks = rows.groupBy("conv_id", "block").agg(held.alias("held")).select(
            "conv_id", "block", F.array_join(F.transform("held", lambda r: r["code"]), "").alias("codes"), F.transform("held", lambda r: r["message"]).alias("messages"))
        blocks = stage_table(blocks)
        costs = blocks.select("conv_id", "block", _crossings("codes").alias("crossing")).groupBy("conv_id").agg(*in_order("crossing"))
        costs = costs.select("conv_id", "block", _borders("crossing").alias("after")).select(
            "conv_id", F.col("after")[0][0].alias("cost"), F.explode(F.arrays_zip("block", F.slice("after", 2, F.size("block")).alias("after"))).alias("one"))
        costs = costs.select("conv_id", "cost", "one.block", "one.after")
        walks = stage_table(blocks.join(costs, ["conv_id", "block"]).withColumn("walk", _walks("codes", "after")).select("*", "walk.exits", "walk.scripts").drop("walk", "after"))
        states = walks.groupBy("conv_id").agg(*in_order("exits")).select("conv_id", "block", _states("exits").alias("states"))
        states = states.select("conv_id", F.element_at("states", -1).alias("end"), F.element_at("block", -1).alias("last"), F.explode(F.arrays_zip("block", F.slice("states", 1, F.size("block")).alias("state"))).alias("one"))
        states = states.select("conv_id", "one.block", "one.state", F.when(F.col("one.block") == F.col("last"), F.element_at(F.array(F.lit(""), F.lit("ua"), F.lit("a"), F.lit("")), F.col("end") + 1)).otherwise("").alias("tail"))
        script = F.concat(F.col("scripts")[F.col("state")], "tail")
        return walks.join(states, ["conv_id", "block"]).select("conv_id", "block", "codes", "messages", "cost", script.alias("script"))

    def report(self) -> DataFrame:
        """For each conversation: gaps in its turns, rows by fault, neighbours whose roles can't follow each other, cost, and edits.

        ``audit`` has the edits' initials: D (delete), I (insert), K (keep), R (change the role).
        """
        faults = {name: F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")}
        turns = self.marked.groupBy("conv_id", "turn").agg(*faults.values()).groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"), *(F.sum(name).alias(name) for name in faults))
        roles = F.lower(F.translate("codes", "0123", "suao"))
        wrong = F.aggregate(F.sequence(F.lit(1), F.length(roles)), F.lit(0).cast("bigint"), lambda n, k: n + F.when((k > 1) & ~F.substring(roles, k - 1, 2).isin(*SOUND), 1).otherwise(0))
        blocks = self.edits.select("conv_id", "block", "cost", "script", wrong.alias("wrong"), F.substring(roles, 1, 1).alias("head"), F.substring(roles, -1, 1).alias("foot"))
        whole = blocks.groupBy("conv_id").agg(F.max("cost").alias("cost"), F.sum("wrong").alias("wrong"), *in_order("script", "head", "foot"))
        borders = F.zip_with(F.slice("foot", 1, F.size("foot") - 1), F.slice("head", 2, F.size("head")), lambda a, b: F.concat(a, b))
        illegal = F.col("wrong") + F.size(F.filter(borders, lambda pair: ~pair.isin(*SOUND)))
        audit = F.translate(F.array_join("script", ""), "uaUA", "IIRR")
        return turns.join(whole.select("conv_id", illegal.cast("bigint").alias("illegal"), "cost", audit.alias("audit")), "conv_id")

    def turns(self) -> DataFrame:
        """The repaired conversations: conv_id, place and step (their order), role and text."""
        pieces = F.regexp_extract_all("script", F.lit("[ua]*[DKUA](?:[ua]+$)?"), F.lit(0))
        edits = self.edits.select("conv_id", "block", F.posexplode(F.arrays_zip(pieces.alias("edits"), "messages")).alias("at", "one"))
        edits = edits.select("conv_id", "block", "at", "one.edits", F.col("one.messages").alias("message")).where("edits != 'D'")
        # A message that stays is the first of its copies, so each has one row on both sides.
        texts = self.rows.groupBy("conv_id", "message").agg(F.first("role").alias("role"), F.first("text").alias("text"))
        steps = edits.join(texts, ["conv_id", "message"]).select("conv_id", "block", "at", "role", "text", F.posexplode(F.split("edits", "")).alias("step", "edit")).where("edit not in ('', 'D')")
        role = F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role"))
        text = F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text"))
        return steps.select("conv_id", "block", "at", "step", role.alias("role"), text.alias("text"))

    def digests(self) -> DataFrame:
        """The SHA-256 digest of each repaired conversation's ``role:text`` lines; none for those without turns."""
        lines = self.turns().select("conv_id", F.concat_ws(":", "role", "text").alias("line"), "block", "at", "step")
        return lines.repartition("conv_id").sortWithinPartitions("conv_id", "block", "at", "step").select("conv_id", "line").mapInArrow(_digests, "conv_id bigint, repaired_sha256 string")


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every conv_id of ``conversations``: the repair's report and a digest of the repaired text.

    Conversations without a row in ``turns`` have zeros, no edits and the digest of an empty text.
    """
    repair = ChatRepair(turns)
    found = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id is not null").distinct().join(repair.report(), "conv_id", "left").join(repair.digests(), "conv_id", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers), F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("repaired_sha256"))
