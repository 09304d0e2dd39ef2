"""Least-cost repair of conversations: turns are kept, given another role, deleted or inserted until roles alternate.

A sound conversation is empty, or an optional system turn followed by pairs of user and assistant turns.  The edits
form a lattice: its columns lie between turns, its rows are the roles that may come last.  A bidirectional Dijkstra
search runs from both ends until no cheaper or equally cheap path can be missing, and of all cheapest paths the one with
the alphabetically first audit (the edits' letters in order) is taken.

Turns stay distributed: repeated turns are collapsed before any shuffle, the search sees one letter for each turn,
and texts only stream through the task that writes their conversation out, in order.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightcast.llm.storage import stored

# Costs of the edits; a turn that stays although its text breaks off adds one more.
RENAME, DELETE, INSERT, BROKEN_OFF = 2, 3, 2, 1
# What a conversation can end with so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
# Letters that stand for turns in the search: must go, or the role's initial, in upper case if the text breaks off.
MUST_GO = "x"


def _next_roles(last: int) -> int:
    """The role that an inserted or renamed turn takes after ``last``."""
    return ASSISTANT if last == USER else USER


class _Lattice:
    """Edges between (turns consumed, last role) for one conversation; runs of turns that must go are one step."""

    def __init__(self, turns: str):
        self.steps = re.findall(f"{MUST_GO}+|.", turns)
        self.goals = (len(self.steps), NOTHING), (len(self.steps), ASSISTANT)

    def _step(self, i: int, last: int) -> Iterator[tuple[str, int, int]]:
        """(letter, cost, role that comes last) for each way to consume step ``i``."""
        turn = self.steps[i]
        yield "D", DELETE * len(turn), last
        if turn[0] == MUST_GO:
            return
        extra = BROKEN_OFF if turn.isupper() else 0
        role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(turn.lower())
        if role == _next_roles(last) or role == SYSTEM and last == NOTHING:
            yield "K", extra, role
        yield "R", RENAME + extra, _next_roles(last)

    def after(self, node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
        i, last = node
        yield "I", INSERT, (i, _next_roles(last))
        if i < len(self.steps):
            for letter, cost, role in self._step(i, last):
                yield letter, cost, (i + 1, role)

    def before(self, node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
        i, role = node
        for last in range(4):
            if _next_roles(last) == role:
                yield "I", INSERT, (i, last)
            for letter, cost, reached in self._step(i - 1, last) if i else ():
                if reached == role:
                    yield letter, cost, (i - 1, last)


class _Search:
    """One side of the search: settled nodes in order with their distance from where it began."""

    def __init__(self, starts: Iterable[tuple[int, int]], edges):
        self.heap = [(0, node) for node in starts]
        self.edges, self.settled = edges, {}

    @property
    def nearest(self) -> float:
        while self.heap and self.heap[0][1] in self.settled:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self, other: _Search) -> float:
        """Settle the nearest node; the cost of the cheapest path that it completes with ``other``."""
        distance, node = heapq.heappop(self.heap)
        self.settled[node] = distance
        best = distance + other.settled.get(node, float("inf"))
        for _, cost, neighbour in self.edges(node):
            best = min(best, distance + cost + other.settled.get(neighbour, float("inf")))
            if neighbour not in self.settled:
                heapq.heappush(self.heap, (distance + cost, neighbour))
        return best


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, audit) of the cheapest edits for ``turns``, one letter each; of equal costs the first audit by ASCII."""
    lattice = _Lattice(turns)
    forward, backward = _Search([(0, NOTHING)], lattice.after), _Search(lattice.goals, lattice.before)
    best = float("inf")
    while forward.nearest + backward.nearest <= best:  # also finishes paths that are equally cheap
        side, other = (forward, backward) if forward.nearest <= backward.nearest else (backward, forward)
        best = min(best, side.settle(other))

    def leads_on(done: int, node: tuple[int, int]) -> bool:
        """Whether a cheapest path goes through ``node`` at the cost ``done``."""
        return node in useful and forward.settled[node] == done or done + backward.settled.get(node, best + 1) == best

    useful: set[tuple[int, int]] = set()  # nodes settled from the start that lie on a cheapest path
    for node, distance in reversed(forward.settled.items()):
        if any(leads_on(distance + cost, reached) for _, cost, reached in lattice.after(node)):
            useful.add(node)
    audit, done, nodes = [], 0, {(0, NOTHING)}
    while not (done == best and nodes & set(lattice.goals)):
        edges = [(letter, cost, node[0], reached) for node in nodes for letter, cost, reached in lattice.after(node)
                 if leads_on(done + cost, reached)]
        letter, cost, i, _ = min(edges)
        audit.append(letter * (len(lattice.steps[i]) if letter == "D" else 1))
        done, nodes = done + cost, {edge[3] for edge in edges if edge[0] == letter}
    return int(best), "".join(audit)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _examine(turns: Iterable[tuple]) -> tuple:
    """Faults and cheapest edits of one conversation from (conversation, turn, role, digest, ending, copies) rows."""
    seen, numbers, letters, faults, illegal, last = set(), set(), [], Counter(), 0, None
    for _, turn, role, digest, ending, copies in turns:
        numbers.add(turn)
        repeated = (role, digest) in seen
        seen.add((role, digest))
        fault = "blank" if not ending else "duplicate" if repeated else "truncated" if ending not in ".!?" else None
        initial = role[:1]
        faults[fault] += 1
        faults["blank" if fault == "blank" else "duplicate"] += copies - 1
        illegal += last is not None and last + initial not in ("su", "ua", "au")
        illegal += copies - 1
        known = initial if initial in ("s", "u", "a") else "o"
        letters.append(MUST_GO if fault in ("blank", "duplicate") else known.upper() if fault else known)
        letters.append(MUST_GO * (copies - 1))
        last = initial
    numbers.discard(None)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *cheapest_edits("".join(letters)))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _batches(rows: Iterable[tuple], types: list[tuple[str, pa.DataType]], size: int = 2000) -> Iterator[pa.RecordBatch]:
    schema, held = pa.schema(types), []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def collapsed_turns(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Stored rows (conversation, turn, role, text, digest, ending, copies) with equal rows counted once.

    Null roles and texts count as one space.  ``ending`` is the last character that is not ASCII white space.
    """
    rows = df.select(F.col(conversation).alias("conversation"), F.col(turn).cast("bigint").alias("turn"),
                     F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    rows = rows.groupBy("conversation", "turn", "role", "text").agg(F.count("*").alias("copies"))
    ending = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    return stored(rows.select("conversation", "turn", "role", "text", F.unhex(F.md5("text")).alias("digest"),
                              ending.alias("ending"), "copies"), "conversation-turns")


def _in_order(df: DataFrame, *first: str) -> DataFrame:
    return df.repartition("conversation").sortWithinPartitions("conversation", *first, F.asc_nulls_first("turn"),
                                                               "role", "digest")


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``turns`` (see :func:`collapsed_turns`).

    Turns are taken by number, nulls first, then role.  Each has one fault at most: ``blank``, ``duplicate`` (role and
    text seen earlier) or ``truncated`` (no sentence end).  ``illegal`` counts neighbours whose roles cannot follow each
    other, ``gaps`` missing turn numbers.  ``audit`` holds one letter for each edit: Keep, Rerole, Delete, Insert.
    """
    key = turns.schema["conversation"].dataType.simpleString()

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            rows = groupby(_rows(_chained(first, batches)), itemgetter(0))
            types = [("conversation", first.schema.field(0).type), *[(name, pa.int64()) for name in COUNTS],
                     ("audit", pa.string())]
            yield from _batches(((conversation, *_examine(group)) for conversation, group in rows), types)

    slim = _in_order(turns.select("conversation", "turn", "role", "digest", "ending", "copies"))
    return slim.mapInArrow(examine, f"conversation {key}, {', '.join(f'{name} bigint' for name in COUNTS)}, audit string")


def _chained(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def _repair(audit: str, turns: Iterable[tuple]) -> Iterator[tuple[str, str]]:
    """(role, text) of the repaired conversation from its audit and its (role, text, copies) turns in order."""
    turns, last, left = iter(turns), NOTHING, 0
    role = text = ""
    for letter in audit:
        if letter != "I":
            if not left:
                role, text, left = next(turns)
            left -= 1
        if letter == "D":
            continue
        if letter == "K":
            last = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            yield role, text
        else:
            last = _next_roles(last)
            yield "user" if last == USER else "assistant", text if letter == "R" else ""


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns (conversation, position, role, text) that are left or made by the edits in ``repairs``.

    Each conversation lies in one partition, its turns in order.
    """
    key = turns.schema["conversation"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            types = [("conversation", first.schema.field(0).type), ("position", pa.int64()), ("role", pa.string()),
                     ("text", pa.string())]
            yield from _batches(_applied(_rows(_chained(first, batches))), types)

    audits = repairs.select("conversation", "audit", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"),
                            F.lit(b"").alias("digest"), F.lit("").alias("text"), F.lit(0).cast("bigint").alias("copies"))
    rows = audits.unionByName(turns.drop("ending"), allowMissingColumns=True)
    rows = _in_order(rows, F.desc_nulls_last("audit"))  # the audit comes first, then the turns
    return rows.select("conversation", "audit", "role", "text", "copies").mapInArrow(
        apply, f"conversation {key}, position bigint, role string, text string")


def _applied(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, group in groupby(rows, itemgetter(0)):
        audit = next(group)[1]
        for position, (role, text) in enumerate(_repair(audit, (row[2:] for row in group))):
            yield conversation, position, role, text


def text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, taken while :func:`repaired_turns` writes them in order."""
    key = repaired.schema["conversation"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            types = [("conversation", first.schema.field(0).type), ("sha256", pa.string())]
            yield from _batches(_digests(_rows(_chained(first, batches))), types)

    return repaired.mapInArrow(digest, f"conversation {key}, sha256 string")


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, group in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256()
        for _, position, role, text in group:
            digest.update(f"{chr(10) * (position > 0)}{role}:{text}".encode())
        yield conversation, digest.hexdigest()
