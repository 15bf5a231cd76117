"""Repair the turn structure of damaged chats with the fewest, cheapest edits.

A chat is sound if its roles read: perhaps one system turn, then user and
assistant in turn, ending with the assistant. Rows are kept, given another
role or deleted, and empty turns may be inserted. Rows without content and
repeated ones must go; texts that stop in mid-sentence cost extra if they stay.

The role pattern has four states. Hirschberg's divide and conquer finds the
cheapest edits: costs from the start and costs to the end, four numbers each,
meet at the middle row; the crossing state splits the chat into two smaller
ones. No table of all rows by states is kept. Of equally cheap repairs, the one
whose edit letters come first in the alphabet is taken. To know it at a
crossing, the forward pass also ranks the edit strings that lead to each
state: no such string begins another one, so later edits never change the rank.

Rows are taken by ``turn``, nulls first; ties follow role and text. A null role
or text counts as one space, and repeated rows as duplicates.
"""

from __future__ import annotations

import hashlib
import pickle
import re
import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.batches import batches_of, rows_of

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
USER, ASSISTANT = "user", "assistant"

# States of the role pattern: nothing yet, after the system turn, after a user turn, after an answer.
START, SYSTEM, ASKED, ANSWERED = STATES = range(4)
ENDS = (START, ANSWERED)
# The user or assistant turn that may follow each state, and the state it leads to.
NEXT_ROLE = (USER, USER, ASSISTANT, USER)
NEXT_STATE = (ASKED, ASKED, ANSWERED, ASKED)

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_LAST_SIGN = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
SENTENCE_ENDS = ".!?"

# Bytes of one chat's rows that a task holds in memory; longer chats wait in its scratch file.
HELD_BYTES = 64 << 20

EDIT_DDL = ("conv_id bigint, turn bigint, edit string, fault string, role_before string, "
            "role string, text string")
_EDIT_TYPE = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), *[
    (name, pa.string()) for name in ("edit", "fault", "role_before", "role", "text")]])


class Step(NamedTuple):
    """One way past a row: perhaps insertions, then what happens to the row itself."""

    before: int
    after: int
    cost: int
    edits: str


@lru_cache(maxsize=None)
def steps(initial: str, fault: str | None) -> tuple[Step, ...]:
    """All sensible ways past a row with this role initial and fault."""
    found = []
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for before in STATES:
        state, inserted = before, ""
        for _ in range(3):
            cost = COST[INSERT] * len(inserted)
            found.append(Step(before, state, cost + COST[DELETE], inserted + DELETE))
            if fault not in (BLANK, DUPLICATE):
                found.append(Step(before, NEXT_STATE[state], cost + COST[REROLE] + extra,
                                  inserted + REROLE))
                if initial == NEXT_ROLE[state][0]:
                    found.append(Step(before, NEXT_STATE[state], cost + extra, inserted + KEEP))
                if initial == "s" and state == START:
                    found.append(Step(before, SYSTEM, cost + extra, inserted + KEEP))
            state, inserted = NEXT_STATE[state], inserted + INSERT
    return tuple(found)


def ending(state: int, ends: Iterable[int]) -> str | None:
    """Insertions that lead from a state to one of ``ends`` after the last row."""
    for count in range(3):
        if state in ends:
            return INSERT * count
        state = NEXT_STATE[state]
    return None


def costs_from(start: int, rows: list[tuple]) -> list[tuple[float, int]]:
    """Per state after the last row: the least cost of getting there, and the rank
    of the first cheapest edit string among those of all states."""
    reached = [(0.0 if s == start else inf, 0) for s in STATES]
    for row in rows:
        best: list[tuple] = [(inf, 0, "")] * 4
        for before, after, cost, edits in steps(*row):
            total, rank = reached[before]
            if total < inf and (total + cost, rank, edits) < best[after]:
                best[after] = (total + cost, rank, edits)
        order = sorted(STATES, key=lambda s: best[s][1:])
        reached = [(best[s][0], order.index(s)) for s in STATES]
    return reached


def costs_to(ends: Iterable[int], rows: list[tuple], closing: bool) -> list[float]:
    """Per state before the first row: the least cost of reaching one of ``ends``."""
    left = [inf] * 4
    for state in STATES:
        tail = ending(state, ends) if closing else ("" if state in ends else None)
        if tail is not None:
            left[state] = float(COST[INSERT] * len(tail))
    for row in reversed(rows):
        before = [inf] * 4
        for step in steps(*row):
            before[step.before] = min(before[step.before], step.cost + left[step.after])
        left = before
    return left


def cheapest_edits(rows: list[tuple], start: int = START, ends: tuple[int, ...] = ENDS,
                   closing: bool = True) -> Iterator[str]:
    """Edits per row, insertions before it included, then those after the last row.

    ``rows`` holds a role initial and a fault each. ``closing`` allows insertions
    after the last row.
    """
    work = [(0, len(rows), start, ends, closing)]
    while work:
        low, high, start, ends, closing = work.pop()
        if high == low:
            if closing:
                yield ending(start, ends)
            continue
        if high - low == 1 and not closing:
            yield min((s.cost, s.edits) for s in steps(*rows[low])
                      if s.before == start and s.after in ends)[1]
            continue
        middle = high if high - low == 1 else (low + high) // 2
        forward = costs_from(start, rows[low:middle])
        backward = costs_to(ends, rows[middle:high], closing)
        crossing = min(STATES, key=lambda s: (forward[s][0] + backward[s], forward[s][1]))
        work.append((middle, high, crossing, ends, closing))
        work.append((low, middle, start, (crossing,), False))


def fault_of(role: str, text: str, seen: set[bytes]) -> str | None:
    """The first fault of a row; remembers its role and text."""
    last = _LAST_SIGN.search(text)
    if not last:
        return BLANK
    mark = hashlib.blake2b(f"{role}\0{text}".encode(), digest_size=16).digest()
    if mark in seen:
        return DUPLICATE
    seen.add(mark)
    return None if last[0] in SENTENCE_ENDS else TRUNCATED


def repair(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Edits of one chat in order, as ``(turn, edit, fault, role before, role, text)``.

    ``turns`` holds ``(turn, role, text)``. Inserted turns have no turn number and
    an empty text; deleted rows keep their role and text, for the record.
    """
    seen: set[bytes] = set()
    rows: list[tuple] = []
    with tempfile.SpooledTemporaryFile(max_size=HELD_BYTES) as held:
        for turn in turns:
            pickle.dump(turn, held)
            rows.append((turn[1][:1], fault_of(turn[1], turn[2], seen)))
        held.seek(0)
        state = START
        for number, edits in enumerate(cheapest_edits(rows)):
            for edit in edits:
                if edit == INSERT:
                    yield None, edit, None, None, NEXT_ROLE[state], ""
                    state = NEXT_STATE[state]
                    continue
                turn, role, text = pickle.load(held)
                initial, fault = rows[number]
                kept_system = edit == KEEP and initial == "s"
                yield turn, edit, fault, role, NEXT_ROLE[state] if edit == REROLE else role, text
                if edit != DELETE:
                    state = SYSTEM if kept_system else NEXT_STATE[state]


def repair_chats(turns: DataFrame) -> DataFrame:
    """Every edit of every chat, in order within each partition.

    One row per original row and insertion: ``conv_id``, ``turn``, the ``edit``
    letter, the row's first ``fault``, its ``role_before``, ``role`` and ``text``.
    All but deleted rows make up the repaired chat.

    One task reads a chat, as its turns depend on each other. It keeps some
    hundred bytes a row; texts beyond ``HELD_BYTES`` wait in a scratch file that
    the task deletes.
    """
    ready = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                         *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    ordered = ready.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chats = groupby(rows_of(batches), key=lambda row: row[0])
        return batches_of(((conv_id, *edit) for conv_id, group in chats
                         for edit in repair(row[1:] for row in group)), _EDIT_TYPE)

    return ordered.mapInArrow(mend, EDIT_DDL)


REPORT_DDL = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
              "illegal bigint, cost bigint, audit string, repaired_sha256 string")
_REPORT_TYPE = pa.schema([("conv_id", pa.int64()), *[
    (name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
    ("audit", pa.string()), ("repaired_sha256", pa.string())])


def report(edits: Iterable[tuple]) -> tuple:
    """Counts, cost, edit letters and digest of one chat, from its edits."""
    faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
    first = last = before = None
    numbers = illegal = cost = written = 0
    audit, digest = [], hashlib.sha256()
    for turn, edit, fault, role_before, role, text in edits:
        audit.append(edit)
        cost += COST[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
        if edit != INSERT:
            if fault:
                faults[fault] += 1
            illegal += before is not None and before + role_before[:1] not in ("su", "ua", "au")
            before = role_before[:1]
            if turn is not None and turn != last:
                numbers, last = numbers + 1, turn
                first = turn if first is None else first
        if edit != DELETE:
            digest.update(f"{chr(10) if written else ''}{role}:{text}".encode())
            written += 1
    gaps = 0 if last is None else last - first + 1 - numbers
    return gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def repair_report(edits: DataFrame, chats: DataFrame | None = None) -> DataFrame:
    """One row per chat from the edits of :func:`repair_chats`.

    Gives missing turn numbers (``gaps``), rows by fault, neighbours whose roles
    don't follow each other (``illegal``), the cost, the edit letters (``audit``)
    and a digest of the repaired chat. Chats named by the ``conv_id`` of ``chats``
    that have no row left are reported as empty.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chats = groupby(rows_of(batches), key=lambda row: row[0])
        return batches_of(((conv_id, *report(row[1:] for row in group))
                         for conv_id, group in chats), _REPORT_TYPE)

    found = edits.mapInArrow(summarise, REPORT_DDL)
    if chats is None:
        return found
    empty = dict(zip(found.columns[1:], report([])))
    named = chats.select(F.col("conv_id").alias("_named")).distinct()
    return named.join(found, F.col("_named").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_named").alias("conv_id"),
        *[F.coalesce(name, F.lit(value)).alias(name) for name, value in empty.items()])
