"""Repair the turn structure of chat conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn and then pairs of a user and an assistant turn.
Roles count by their first letter. Each turn is kept (K), given the role that is due (R, cost 2) or deleted (D,
cost 3), and turns without text are inserted (I, cost 2). Turns that are blank or repeat an earlier turn's role and
text must be deleted; one that does not end in a full stop, exclamation or question mark costs 1 more unless deleted.

Turns become symbols of role and fault, and equal neighbours one run. What a run costs from every state to every
other is a min-plus power of its symbol's matrix, put together from cached squares. With the costs of all that
follows a run known, the edits are unrolled from the start; of equally cheap ones the ASCII-least string is taken.

A conversation is read in order of turn, turns without a number first, and turns of one number by role and text. A
null role or text is one space, and so an unknown role or a blank text; null conv_ids are one conversation. A task
reads a conversation as a stream and holds some 20 bytes a turn of it, never its texts. Further columns are ignored,
and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state a kept turn leads to, by state and the first letter of its role.
FOLLOWS = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER,
}
# The state that a user or assistant turn leads to, and what must still be inserted at the end.
DUE = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
ENDINGS = ["", "II", "I", ""]
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# Symbols of turns: role letter and fault. Turns that must be deleted are alike.
COMPLETE, CUT_OFF, REMOVED = range(3)
WHITE_SPACE = " \t\n\x0b\x0c\r"

Costs = tuple[int, ...]

PLAN_FIELDS = [
    ("turns", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
    ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
]
PLAN_SCHEMA = "turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


@cache
def ways(letter: str, fault: int) -> list[list[tuple[str, int, int]]]:
    """From every state, the ways past one turn as (edits, cost, next state), in ASCII order."""
    found = []
    for state in range(4):
        own, at = [], state
        for inserted in range(3):
            edits, cost = "I" * inserted, INSERT * inserted
            own.append((edits + "D", cost + DELETE, at))
            if fault != REMOVED:
                cost += TRUNCATED * (fault == CUT_OFF)
                own.append((edits + "R", cost + RELABEL, DUE[at]))
                if (at, letter) in FOLLOWS:
                    own.append((edits + "K", cost, FOLLOWS[at, letter]))
            at = DUE[at]
        found.append(sorted(own))
    return found


@cache
def power(letter: str, fault: int, exponent: int) -> tuple[dict[int, int], ...]:
    """Least costs from state to state over 2^exponent turns of one symbol."""
    def least(steps: Iterable[tuple[int, int]]) -> dict[int, int]:
        costs: dict[int, int] = {}
        for to, cost in steps:
            costs[to] = min(cost, costs.get(to, cost))
        return costs

    if not exponent:
        return tuple(least((to, cost) for _, cost, to in own) for own in ways(letter, fault))
    half = power(letter, fault, exponent - 1)
    return tuple(
        least((to, first + second) for via, first in own.items() for to, second in half[via].items()) for own in half
    )


def before_run(symbol: tuple[str, int], count: int, after: Costs) -> Costs:
    """Least costs from every state to the end, before a run, from those after it."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            after = tuple(min(cost + after[to] for to, cost in own.items()) for own in power(*symbol, exponent))
    return after


def unroll(symbol: tuple[str, int], count: int, state: int, after: Costs, edits: list[str]) -> int:
    """Add a run's cheapest, then ASCII-least edits to the list; return the state after it.

    No turn's edits begin with another choice for the same turn, so the least choice at each turn gives
    the least string.
    """
    if count == 1:
        own = ways(*symbol)[state]
        least = min(cost + after[to] for _, cost, to in own)
        chosen, _, state = next(w for w in own if w[1] + after[w[2]] == least)
        edits.append(chosen)
        return state
    half = 1 << (count - 1).bit_length() - 1
    state = unroll(symbol, half, state, before_run(symbol, count - half, after), edits)
    return unroll(symbol, count - half, state, after, edits)


def cheapest_edits(symbols: Iterable[tuple[str, int]]) -> tuple[int, str]:
    """Cost and edits that make a conversation well-formed."""
    runs = [(symbol, sum(1 for _ in own)) for symbol, own in groupby(symbols)]
    costs = [tuple(INSERT * len(e) for e in ENDINGS)]
    for symbol, count in reversed(runs):
        costs.append(before_run(symbol, count, costs[-1]))
    total, state, edits = costs.pop()[START], START, []
    for symbol, count in runs:
        state = unroll(symbol, count, state, costs.pop(), edits)
    return total, "".join(edits) + ENDINGS[state]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _plan(turns: Iterable[tuple]) -> tuple:
    """What is wrong with a conversation, and its edits, from (conv_id, turn, letter, blank, complete, content)."""
    letters, flaws, contents = [], bytearray(), array("q")
    low = high = None
    numbers = 0
    for _, turn, letter, blank, complete, content in turns:
        if turn is not None and turn != high:
            low, high, numbers = (turn if low is None else low), turn, numbers + 1
        letters.append(letter)
        flaws.append(REMOVED if blank else COMPLETE if complete else CUT_OFF)
        contents.append(content)
    fault = np.frombuffer(flaws, np.uint8)
    repeated = np.ones(len(letters), bool)
    repeated[np.unique(np.frombuffer(contents, np.int64), return_index=True)[1]] = False
    blank = fault == REMOVED
    repeated &= ~blank
    fault = np.where(repeated, REMOVED, fault)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:]))
    cost, audit = cheapest_edits(
        ("", REMOVED) if f == REMOVED else (letter, f) for letter, f in zip(letters, fault.tolist())
    )
    gaps = 0 if low is None else high - low + 1 - numbers
    counts = (int(blank.sum()), int(repeated.sum()), int((fault == CUT_OFF).sum()))
    return len(letters), gaps, *counts, illegal, cost, audit


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 2_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _plans(batches: Iterator[pa.RecordBatch], key: pa.DataType) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", key), *PLAN_FIELDS])
    yield from _batches(((k, *_plan(turns)) for k, turns in groupby(_rows(batches), itemgetter(0))), schema)


def _repaired(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The repaired turns (edit, role, text) of a conversation, from its edits and then its turns in order."""
    edits, state = next(rows)[1], START
    for edit in edits:
        if edit == "I":
            state = DUE[state]
            yield edit, ROLES[state], ""
            continue
        _, _, role, text = next(rows)
        if edit == "K":
            state = FOLLOWS[state, role[:1]]
            yield edit, role, text
        elif edit == "R":
            state = DUE[state]
            yield edit, ROLES[state], text


def _turns_out(batches: Iterator[pa.RecordBatch], key: pa.DataType) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", key), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    conversations = groupby(_rows(batches), itemgetter(0))
    yield from _batches(((k, i, *turn) for k, rows in conversations for i, turn in enumerate(_repaired(rows))), schema)


def _digests_out(batches: Iterator[pa.RecordBatch], key: pa.DataType) -> Iterator[pa.RecordBatch]:
    def digest(rows: Iterator[tuple]) -> str:
        found, gap = hashlib.sha256(), b""
        for _, role, text in _repaired(rows):
            found.update(gap + f"{role}:{text}".encode())
            gap = b"\n"
        return found.hexdigest()

    schema = pa.schema([("conv_id", key), ("repaired_sha256", pa.string())])
    yield from _batches(((k, digest(rows)) for k, rows in groupby(_rows(batches), itemgetter(0))), schema)


def _turns(conversations: DataFrame) -> DataFrame:
    """The turns with what decides their order."""
    def filled(name: str) -> F.Column:
        return F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)

    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"))
    return turns.withColumns({"head": F.left("text", F.lit(64)), "content": F.xxhash64("role", "text")})


ORDER = ["conv_id", "turn", "role", "head", "content"]


def _key(conversations: DataFrame) -> tuple[pa.DataType, str]:
    """The type of conv_id for Arrow and for Spark."""
    from pyspark.sql.pandas.types import to_arrow_type

    kind = conversations.schema["conv_id"].dataType
    return to_arrow_type(kind), f"conv_id {kind.simpleString()}"


def repair_plans(conversations: DataFrame) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text): how many turns it has and turn numbers it lacks,
    how many turns are blank, duplicate or truncated (the first that applies), how many neighbours break the order
    of roles, and the cost and letters of the cheapest edits."""
    arrow, spark = _key(conversations)
    stripped = F.rtrim("text", F.lit(WHITE_SPACE))
    return (
        _turns(conversations)
        .select(*ORDER, (stripped == "").alias("blank"), F.right(stripped, F.lit(1)).isin(".", "!", "?").alias("complete"))
        .repartition("conv_id").sortWithinPartitions(*ORDER)
        .select("conv_id", "turn", F.left("role", F.lit(1)).alias("letter"), "blank", "complete", "content")
        .mapInArrow(lambda batches: _plans(batches, arrow), f"{spark}, {PLAN_SCHEMA}")
    )


def _with_plans(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """Every conversation's edits followed by its turns, in order, in one partition."""
    none = F.lit(None).cast("string")
    turns = _turns(conversations).withColumn("audit", none)
    first = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), *[none.alias(c) for c in ("role", "text", "head")],
                         F.lit(None).cast("long").alias("content"), "audit")
    return (
        turns.unionByName(first).repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER[1:])
        .select("conv_id", "audit", "role", "text")
    )


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, position from 0, the edit (K, R or I), role and text."""
    arrow, spark = _key(conversations)
    schema = f"{spark}, position long, edit string, role string, text string"
    return _with_plans(conversations, plans).mapInArrow(lambda batches: _turns_out(batches, arrow), schema)


def repaired_digests(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation, written as lines of role:text."""
    arrow, spark = _key(conversations)
    return _with_plans(conversations, plans).mapInArrow(
        lambda batches: _digests_out(batches, arrow), f"{spark}, repaired_sha256 string"
    )
