"""Repair of conversations with blank, repeated or cut-off turns and roles out of order."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache
from math import isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# A sound conversation has an optional system turn, then user and assistant by turns. A state says
# what stands so far: nothing, a system turn, a user turn or an assistant turn. NEXT has the state
# after each role that may follow, DUE the role that an inserted or renamed turn gets.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
DUE = ["u", "u", "a", "u"]
NAMES = {"u": "user", "a": "assistant"}

# What each edit costs: keep, rename the role, delete or insert a turn; and to leave a cut-off turn in.
KEEP, RENAME, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5

Costs = tuple[int, int, int, int]

# Costs of the inserts that complete a conversation, from each state.
END: Costs = (0, 2 * INSERT, INSERT, 0)

# The edits up to the one that takes a turn; those of the last turn include the inserts after it.
EDITS = re.compile("I*[DKR](?:I*$)?")

# Turns whose order is found in one task.
BLOCK = 4096

SPACE = " \t\n\x0b\x0c\r"


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of each edit that takes this turn; a turn is its role's initial and its fault."""
    role, fault = turn
    yield "D", DELETE, state
    if fault not in "bd":
        left_in = CUT_OFF if fault == "t" else 0
        if role in NEXT[state]:
            yield "K", KEEP + left_in, NEXT[state][role]
        yield "R", RENAME + left_in, NEXT[state][DUE[state]]


@cache
def costs_before(turn: str, after: Costs) -> Costs:
    """The least cost from each state before a turn, given the costs after it. At most two inserts stand before a turn."""
    found = [min(cost + after[to] for _, cost, to in _edits(turn, state)) for state in range(4)]
    for _ in range(2):
        found = [min(cost, INSERT + found[NEXT[state][DUE[state]]]) for state, cost in enumerate(found)]
    return tuple(found)


@cache
def first_edits(turn: str, state: int, after: Costs) -> tuple[str, int, int]:
    """The ASCII-least cheapest edits up to and with the one that takes the turn; their cost and the next state."""
    before, letters, spent = costs_before(turn, after), "", 0
    while True:
        given = NEXT[state][DUE[state]]
        tight = [(e, cost, to) for e, cost, to in _edits(turn, state) if cost + after[to] == before[state]]
        if INSERT + before[given] == before[state]:
            tight.append(("I", INSERT, given))
        edit, cost, state = min(tight)
        letters, spent = letters + edit, spent + cost
        if edit != "I":
            return letters, spent, state


def _level(costs: Costs) -> Costs:
    """Costs above the least of them: only differences decide, and few different ones occur."""
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation, two characters a turn (see `_edits`).

    Costs are found from the end backwards, but kept only at about sqrt(n) checkpoints. Walking
    forward, those of one block at a time are computed again from the checkpoint at its end.
    """
    n = len(turns) // 2
    size = isqrt(n) or 1
    turn = lambda i: turns[2 * i : 2 * i + 2]
    checkpoints, costs = {}, END
    for i in range(n - 1, -1, -1):
        if i == n - 1 or (i + 1) % size == 0:
            checkpoints[i] = costs
        costs = _level(costs_before(turn(i), costs))
    letters, total, state = [], 0, 0
    for start in range(0, n, size):
        end = min(start + size, n)
        after = [checkpoints[end - 1]]
        for i in range(end - 1, start, -1):
            after.append(_level(costs_before(turn(i), after[-1])))
        for i in range(start, end):
            edits, cost, state = first_edits(turn(i), state, after.pop())
            letters.append(edits)
            total += cost
    return total + END[state], "".join(letters) + "I" * (END[state] // INSERT)


COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]


@F.pandas_udf(StructType([*(StructField(c, LongType()) for c in COUNTS), StructField("audit", StringType())]))
def _repair(turns: pd.Series) -> pd.DataFrame:
    rows = []
    for t in turns:
        roles, faults = t[::2], t[1::2]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))
        rows.append([*(faults.count(f) for f in "bdt"), illegal, *cheapest_edits(t)])
    return pd.DataFrame(rows, columns=[*COUNTS, "audit"])


def _role() -> Column:
    return F.coalesce("role", F.lit(""))


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _digest() -> Column:
    """Tells turns with different roles or texts apart, and orders those that share a turn number."""
    return F.unhex(F.md5(F.concat(F.length(_role()).cast("string"), F.lit(":"), _role(), _text())))


def repair_conversations(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """How to repair each conversation of `turns` (conv_id, turn, role, text) at the least cost.

    One row for each conv_id: gaps, the turn numbers missing between its first and last; how many turns
    are blank, duplicate (role and text stood earlier) or truncated (no closing mark), each counted by
    its first fault; illegal, neighbours whose roles may not follow each other; cost and audit of the
    cheapest edits. audit has one letter an edit: Keep, Rename the role, Delete, Insert an empty turn;
    of equally cheap ones, the first in ASCII order.

    Turns go by number, null first, and by digest where numbers repeat. A null role or text counts as empty;
    a null conv_id is a conversation of its own. An empty table gives no rows; other columns are ignored.

    A turn is reduced to two characters before a conversation comes together, so its row is about as long
    as its audit. Until then a long conversation is spread over blocks of turn numbers.
    """
    kept = F.rtrim(_text(), F.lit(SPACE))
    fault = F.when(kept == "", "b").when(F.right(kept, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t")
    initial = F.when(_role() == "", " ").otherwise(F.substring(_role(), 1, 1))
    rows = turns.select("conv_id", F.struct("turn").alias("at"), F.floor(F.col("turn") / block).alias("block"), _digest().alias("digest"), initial.alias("initial"), fault.alias("fault"))
    texts = rows.groupBy("conv_id", "block", "digest", "initial", "fault").agg(F.sort_array(F.collect_list("at")).alias("places"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("block")) > 1
    texts = texts.withColumn("earlier", earlier)
    found = lambda i: F.when((F.col("fault") != "b") & (F.col("earlier") | (i > 0)), "d").otherwise(F.col("fault"))
    coded = F.transform("places", lambda p, i: F.struct(p["turn"].alias("turn"), F.col("digest"), i.alias("copy"), F.concat("initial", found(i)).alias("code")))
    blocks = texts.groupBy("conv_id", "block").agg(F.sort_array(F.flatten(F.collect_list(coded))).alias("turns"))
    numbers = F.filter(F.transform("turns", lambda t: t["turn"]), lambda n: n.isNotNull())
    blocks = blocks.select(
        "conv_id", F.struct("block", F.array_join(F.transform("turns", lambda t: t["code"]), "").alias("codes")).alias("part"),
        F.array_min(numbers).alias("first"), F.array_max(numbers).alias("last"), F.size(F.array_distinct(numbers)).alias("numbers"))
    whole = blocks.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("part")), lambda p: p["codes"]), "").alias("codes"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("numbers"), F.lit(0)).cast("bigint").alias("gaps"))
    return whole.select("conv_id", "gaps", _repair("codes").alias("found")).select("conv_id", "gaps", "found.*")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, role, text) of the turns that stand after `repairs`, the result of `repair_conversations`.

    Each partition has whole conversations one after the other, each in order. Turns stream by,
    sorted by Spark, so a long conversation needs no more memory than a short one.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", F.lit(1).alias("part"), "turn", _digest().alias("digest"), _role().alias("role"), _text().alias("text"))
    plans = repairs.select("conv_id", F.lit(0).alias("part"), F.col("audit").alias("text"))
    both = rows.unionByName(plans, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "digest")

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, state = iter(()), 0
        for batch in batches:
            left = []
            for conv, part, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part == 0:
                    edits, state = EDITS.finditer(text), 0
                    continue
                for edit in next(edits)[0]:
                    if edit != "D":
                        name = role if edit == "K" else NAMES[DUE[state]]
                        left.append((conv, name, "" if edit == "I" else text))
                        state = NEXT[state][name[0]]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in left], kind) for i, kind in enumerate((batch.schema.field("conv_id").type, pa.string(), pa.string()))], ["conv_id", "role", "text"])

    return both.select("conv_id", "part", "role", "text").mapInArrow(edited, f"conv_id {kind}, role string, text string")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines `role:text`, for turns in the order of `repaired_turns`."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, form = None, None, None
        for batch in batches:
            done, form = [], batch.schema.field("conv_id").type
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if digest is None or conv != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield _pairs(done, form)
        if digest is not None:
            yield _pairs([(current, digest.hexdigest())], form)

    return repaired.mapInArrow(digests, f"conv_id {kind}, sha256 string")


def _pairs(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "sha256"])
