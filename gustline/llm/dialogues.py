"""Repairs the structure of conversations with the cheapest edits, found by iterative-deepening A*.

A sound conversation has an optional system turn, then user and assistant by turns, or nothing at all.  Edits keep,
rerole or delete a turn, or insert an empty one.  The search goes through the edits depth first in ASCII order under a
cost bound that rises until a path is accepted, so the first accepted path is the cheapest and, among equals, the least
as text.  States that failed are kept with the budget they failed at.  Long conversations are searched in blocks of
turns: of the paths to each state between blocks only the best one can be part of the answer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that each role initial leads to from each state.
NEXT = {
    START: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
ACCEPTED = (START, ASSISTANT)
NAMES = {USER: "user", ASSISTANT: "assistant"}
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
SOUND_PAIRS = ("su", "ua", "au")
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt "
NOT_BLANK = re.compile(r"[^\x20\x09-\x0D]")
BLOCK = 32
HELD_BYTES = 16_000_000
REPORTED = 1000
REPORT = (
    "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
REPAIRED = "conv_id string, position long, role string, text string"


def cheapest_edits(turns: list[tuple[str, str]], state: int, goal: int | None) -> tuple[int, str] | None:
    """Cost and edits of the best path over (role initial, fault) turns from a state to the goal, if there is one.

    Without a goal the path must end in an accepted state and may insert turns at the end.
    """
    least = [0]
    for _, fault in reversed(turns):
        least.append(least[-1] + {BLANK: DELETE_COST, DUPLICATE: DELETE_COST, TRUNCATED: min(TRUNCATED_COST, DELETE_COST), SOUND: 0}[fault])
    least.reverse()
    failed: dict[tuple[int, int], int] = {}
    beyond = 0

    def search(at: int, state: int, budget: int) -> str | None:
        nonlocal beyond
        if budget < least[at]:
            beyond = min(beyond, least[at] - budget)
            return None
        if at == len(turns) and (state in ACCEPTED if goal is None else state == goal):
            return ""
        if failed.get((at, state), -1) >= budget:
            beyond = min(beyond, 1)
            return None
        for edit, cost, after, step in edits(at, state):
            path = search(after, step, budget - cost)
            if path is not None:
                return edit + path
        failed[at, state] = budget
        return None

    def edits(at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        other = ASSISTANT if state == USER else USER
        inserted = ("I", INSERT_COST, at, other)
        if at == len(turns):
            if goal is None:
                yield inserted
            return
        initial, fault = turns[at]
        yield "D", DELETE_COST, at + 1, state
        yield inserted
        if fault in (TRUNCATED, SOUND):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            if initial in NEXT[state]:
                yield "K", extra, at + 1, NEXT[state][initial]
            yield "R", REROLE_COST + extra, at + 1, other

    bound, most = least[0], DELETE_COST * len(turns) + 2 * INSERT_COST
    while bound <= most:
        beyond = most + 1
        path = search(0, state, bound)
        if path is not None:
            return bound, path
        bound += beyond
    return None


def reachable(turns: list[tuple[str, str]], state: int) -> list[int]:
    """States that some path over the turns can end in."""
    opened = state == START and any(initial == "s" and fault in (TRUNCATED, SOUND) for initial, fault in turns)
    return [*([START] if state == START else []), *([SYSTEM] if state == SYSTEM or opened else []), USER, ASSISTANT]


def best_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits of the best repair of a whole conversation.

    Paths up to the end of a block hold equally many edits of turns and end with one, so none continues another and
    their order is that of the whole paths.
    """
    paths: list[tuple[int, int]] = [(START, 0)]
    steps: list[dict[int, tuple[int, str]]] = []
    last = max(len(turns) - 1, 0) // BLOCK * BLOCK
    for start in range(0, last, BLOCK):
        block, found = turns[start : start + BLOCK], []
        for rank, (state, cost) in enumerate(paths):
            for goal in reachable(block, state):
                part = cheapest_edits(block, state, goal)
                if part:
                    found.append((cost + part[0], rank, part[1], state, goal))
        best = {goal: min(f for f in found if f[4] == goal) for goal in {f[4] for f in found}}
        steps.append({goal: (state, edits) for goal, (_, _, edits, state, _) in best.items()})
        paths = [(goal, best[goal][0]) for goal in sorted(best, key=lambda goal: best[goal][1:3])]
    ends = [(rank, state, cost, cheapest_edits(turns[last:], state, None)) for rank, (state, cost) in enumerate(paths)]
    cost, _, edits, state = min((cost + end[0], rank, end[1], state) for rank, state, cost, end in ends if end)
    parts = [edits]
    for step in reversed(steps):
        state, edits = step[state]
        parts.append(edits)
    return cost, "".join(reversed(parts))


class Conversation:
    """Turns of one conversation, added in order.  Texts beyond a bound wait in a temporary file of the task."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id = conv_id
        self.turns: list[tuple[str, str]] = []
        self.roles: list[tuple[str, int]] = []
        self.texts = SpooledTemporaryFile(HELD_BYTES)
        self.seen: set[bytes] = set()
        self.first = self.last = None
        self.numbers = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        data = text.encode()
        digest = hashlib.blake2b(role.encode() + b"\0" + data, digest_size=16).digest()
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = BLANK if not end else DUPLICATE if digest in self.seen else SOUND if end in ".!?" else TRUNCATED
        self.seen.add(digest)
        self.illegal += bool(self.turns) and self.turns[-1][0] + role[:1] not in SOUND_PAIRS
        self.turns.append((role[:1], fault))
        self.roles.append((role, len(data)))
        self.texts.write(data)
        if turn is not None and turn != self.last:
            self.numbers += 1
            self.first, self.last = turn if self.first is None else self.first, turn

    def repaired(self, edits: str) -> Iterator[tuple[str, bytes]]:
        """Role and UTF-8 text of the turns after the edits."""
        self.texts.seek(0)
        rows, state = iter(self.roles), START
        for edit in edits:
            role, text = next(rows) if edit != "I" else ("", 0)
            data = self.texts.read(text)
            if edit != "D":
                state = NEXT[state][role[:1]] if edit == "K" else ASSISTANT if state == USER else USER
                yield role if edit == "K" else NAMES[state], data

    def report(self) -> tuple:
        cost, edits = best_edits(self.turns)
        digest = hashlib.sha256()
        for i, (role, data) in enumerate(self.repaired(edits)):
            digest.update(b"\n" * (i > 0) + role.encode() + b":")
            digest.update(data)
        counts = [sum(fault == kind for _, fault in self.turns) for kind in (BLANK, DUPLICATE, TRUNCATED)]
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return self.conv_id, gaps, *counts, self.illegal, cost, edits, digest.hexdigest()


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Conversation]:
    """Conversations from (conv_id, turn, role, text) rows in their order."""
    current = None
    for batch in batches:
        for conv_id, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or conv_id != current.conv_id:
                if current:
                    yield current
                current = Conversation(conv_id)
            current.add(turn, role or "", text or "")
    if current:
        yield current


def record_batch(rows: Sequence[tuple], schema: str) -> pa.RecordBatch:
    """Rows of long and string columns as an Arrow batch."""
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    arrays = [pa.array(column, pa.int64() if kind == "long" else pa.string()) for column, kind in zip(zip(*rows), kinds)]
    return pa.RecordBatch.from_arrays(arrays, list(names))


def with_ids(turns: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` on the turns of each conversation, together and in order; equal turn numbers are ordered by role and text."""
    columns = ["conv_id", "turn", "role", "text"]
    rows = turns.select(F.col("conv_id").cast("string"), F.col("turn").cast("long"), "role", "text")
    done = work(rows.repartition("conv_id").sortWithinPartitions(*columns))
    return done.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation among (conv_id, turn, role, text) rows.

    Per conversation: missing turn numbers, turns that are blank, repeat an earlier one or end without a full stop,
    neighbours whose roles do not follow each other, the cost and initials of the edits (Delete, Insert, Keep, Rerole),
    and a digest of the repaired ``role:text`` lines.  A null role or text counts as empty, null turn numbers come first.
    One task handles a conversation; it keeps some 200 bytes a turn, and texts beyond a bound in a temporary file.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched((c.report() for c in conversations(batches)), REPORTED):
            yield record_batch(rows, REPORT)

    return with_ids(turns, lambda rows: rows.mapInArrow(report, REPORT))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after its cheapest repair: conv_id, position from 0, role, text."""

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for conversation in conversations(batches):
            for position, (role, data) in enumerate(conversation.repaired(best_edits(conversation.turns)[1])):
                rows.append((conversation.conv_id, position, role, data.decode()))
                held += len(data) + 100
                if held > HELD_BYTES:
                    yield record_batch(rows, REPAIRED)
                    rows, held = [], 0
        if rows:
            yield record_batch(rows, REPAIRED)

    return with_ids(turns, lambda rows: rows.mapInArrow(repair, REPAIRED))
