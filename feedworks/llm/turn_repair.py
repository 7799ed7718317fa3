"""Repair of conversations whose turns are out of order, missing or damaged.

A repaired conversation may open with a system turn; after it, user and
assistant turns alternate and end with the assistant.  Rows are kept, given
another role, deleted, or joined by inserted turns, at the least total cost.

The progress of a conversation has four states: nothing yet, a system turn, a
user turn, an assistant turn.  One vector of four costs leads forward from the
start to the middle row, another backward from the end; where their sum is
smallest, the best repair crosses the middle.  Both halves are then solved in
the same way, so a repair takes no more memory than its conversation.  Of
equally cheap repairs the one whose edits' letters sort first wins; for that,
the forward vector also ranks its states by the letters that lead to them.

Rows are ordered by turn, those without one first, and then by role and text.  A
row is blank if its text has no character but ASCII white space, a duplicate if
an earlier row has its role and text, and truncated if it ends without a full
stop, exclamation or question mark; only the first of these counts.  Nulls in
role and text count as empty; a role without a letter can't be kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
NAMES = {"u": "user", "a": "assistant"}

# The state that each role's initial leads to.  A conversation may end in states 0 and 3.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)
END_OF_ROWS = ("", "end")

RESULT = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired_sha256 string"
)


def turn_after(state: int) -> str:
    """The initial of the turn that an insertion or a new role gives."""
    return "a" if state == 2 else "u"


@lru_cache(maxsize=64)
def moves(initial: str, fault: str) -> dict[tuple[int, int], tuple[int, str]]:
    """(state before, state after): the least cost and letters for one row and the insertions before it."""
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(4):
        state = before
        for inserted in range(3):
            cost, letters, stays = inserted * COSTS[INSERT], inserted * INSERT, fault == "truncated"
            options = []
            if fault == "end":
                options = [(3, 0, "")] if state in ENDS else []
            else:
                options.append((state, COSTS[DELETE], DELETE))
                if fault not in ("blank", "duplicate"):
                    options.append((NEXT[state][turn_after(state)], COSTS[REROLE] + stays * TRUNCATED_COST, REROLE))
                    if initial in NEXT[state]:
                        options.append((NEXT[state][initial], COSTS[KEEP] + stays * TRUNCATED_COST, KEEP))
            for after, more, letter in options:
                way = (cost + more, letters + letter)
                found[before, after] = min(way, found.get((before, after), way))
            state = NEXT[state][turn_after(state)]
    return found


def _forward(rows: list[tuple[str, str]], state: int) -> dict[int, tuple[int, int]]:
    """For each state after the rows: the least cost, and its rank by the letters that lead to it."""
    vector = {state: (0, 0)}
    for row in rows:
        best: dict[int, tuple[int, tuple[int, str]]] = {}
        for (before, after), (cost, letters) in moves(*row).items():
            if before in vector:
                way = (vector[before][0] + cost, (vector[before][1], letters))
                best[after] = min(way, best.get(after, way))
        order = sorted({path for _, path in best.values()})
        vector = {after: (cost, order.index(path)) for after, (cost, path) in best.items()}
    return vector


def _backward(rows: list[tuple[str, str]], state: int) -> dict[int, int]:
    """For each state before the rows: the least cost to end in ``state``."""
    vector = {state: 0}
    for row in reversed(rows):
        best: dict[int, int] = {}
        for (before, after), (cost, _) in moves(*row).items():
            if after in vector:
                best[before] = min(vector[after] + cost, best.get(before, vector[after] + cost))
        vector = best
    return vector


def cheapest_edits(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """The cost and letters of the best repair of rows given as (role's initial, fault)."""
    rows = [*rows, END_OF_ROWS]
    cost, letters, todo = 0, [], [(0, len(rows), 0, 3)]
    while todo:
        start, stop, first, last = todo.pop()
        if stop - start == 1:
            more, own = moves(*rows[start])[first, last]
            cost += more
            letters.append(own)
            continue
        middle = (start + stop) // 2
        ahead, behind = _forward(rows[start:middle], first), _backward(rows[middle:stop], last)
        crossing = min(ahead.keys() & behind.keys(), key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
        todo += [(middle, stop, crossing, last), (start, middle, first, crossing)]
    return cost, "".join(letters)


def repaired(turns: list[tuple[str, str]], letters: str) -> Iterator[tuple[str, str]]:
    """The (role, text) turns that the edits leave."""
    state, rows = 0, iter(turns)
    for letter in letters:
        role, text = ("", "") if letter == INSERT else next(rows)
        if letter == DELETE:
            continue
        initial = role[:1] if letter == KEEP else turn_after(state)
        yield role if letter == KEEP else NAMES[initial], text
        state = NEXT[state][initial]


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn, or an empty string."""
    found, seen = [], set()
    for turn in turns:
        text = turn[1].rstrip(SPACE)
        found.append("blank" if not text else "duplicate" if turn in seen else "truncated" if text[-1] not in ".!?" else "")
        seen.add(turn)
    return found


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """All columns of a conversation's report but its id."""
    known = [n for n in numbers if n is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    wrong, initials = faults(turns), [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    cost, audit = cheapest_edits(list(zip(initials, wrong, strict=True)))
    text = "\n".join(f"{role}:{text}" for role, text in repaired(turns, audit))
    counts = (wrong.count(fault) for fault in ("blank", "duplicate", "truncated"))
    return gaps, *counts, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and best repair of every conversation, by conv_id.

    ``turns`` holds conv_id, turn, role and text; ``conversations`` names all
    conv_ids, and one without turns gives zeros and an empty repair.
    """
    names = conversations.select("conv_id").distinct().selectExpr(
        "conv_id", "false as present", "cast(null as bigint) as turn", "'' as role", "'' as text"
    )
    rows = turns.select(
        "conv_id", F.lit(True).alias("present"), F.col("turn").cast("bigint"), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    )
    schema = pa.schema([(n, pa.string() if kind == "string" else pa.int64()) for n, kind in (c.split() for c in RESULT.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        held: list[tuple] = []

        def table() -> pa.RecordBatch:
            columns = zip(*held, strict=True) if held else [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for conversation, own in groupby(every, itemgetter(0)):
            own = [row[2:] for row in own if row[1]]
            held.append((conversation, *repair([turn for turn, _, _ in own], [(role, text) for _, role, text in own])))
            if len(held) == 1000:
                yield table()
                held.clear()
        yield table()

    ordered = names.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, RESULT)
