"""Format chats as training windows of whole turns within a token budget.

A running sum of turn tokens decides where a window ends: before the turn
that would pass the budget. Every window begins with the conversation's
opening system turn and with as many of the turns just before it as the
history budget allows, so that each answer is learnt in its context. Only
assistant texts are learnt, each in one window: repeated turns are masked.

Turns are marked with control strings. The same strings inside a text get a
backslash after their first character, one more than they already have, so
that a reader can tell them apart and restore the text exactly.

Turns are taken by ``turn``, nulls first; ties follow role and text. A null
role or text counts as an empty one. A turn longer than the budget stands
alone in a window that is too long: no text is cut. The system turn is left out
of a window in which it leaves no room for the turn that opens it.

Tokens are those of the piece encoder, with all line breaks and blanks.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.transducer import encode_text
from tallyspark.llm.vocabulary import read_vocabulary

BUDGET_TOKENS = 2048
HISTORY_TOKENS = 512
LEARNT_ROLE = "assistant"

OPEN, CLOSE = "<s>", "</s>"
# Strings that chat templates and tokenizers read as control marks.
CONTROL = (OPEN, CLOSE, "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|")
_FIRST = re.compile("|".join(
    f"(?<={re.escape(c[0])})(?=\\\\*{re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile("|".join(
    f"(?<={re.escape(c[0])})\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROL))
# Tokens that the marks and the role of a turn take besides its text.
MARK_TOKENS = 4

WINDOW_DDL = ("conv_id bigint, window bigint, n_turns int, n_repeated int, n_tokens bigint, "
              "formatted string, learnt array<struct<start:int,end:int>>")
_WINDOW_TYPE = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int64()), ("n_turns", pa.int32()),
    ("n_repeated", pa.int32()), ("n_tokens", pa.int64()), ("formatted", pa.string()),
    ("learnt", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int


def escape(text: str) -> str:
    """Make control strings in a text harmless."""
    return _FIRST.sub(r"\\", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub("", text)


def cut_windows(turns: Iterator[Turn], budget: int, history: int
                ) -> Iterator[tuple[list[Turn], int]]:
    """Windows of one conversation, as their turns and how many of these are repeated.

    Only the turns of one window are held at a time.
    """
    system: list[Turn] = []
    before: deque[Turn] = deque()
    window: list[Turn] = []
    repeated = used = kept = 0
    for number, turn in enumerate(turns):
        if window and used + turn.tokens > budget:
            yield window, repeated
            lead = system if turn.tokens + sum(t.tokens for t in system) <= budget else []
            room = min(history, budget - turn.tokens - sum(t.tokens for t in lead))
            while before and kept > room:
                kept -= before.popleft().tokens
            window = [*lead, *before]
            repeated, used = len(window), kept + sum(t.tokens for t in lead)
        window.append(turn)
        used += turn.tokens
        if number == 0 and turn.role == "system":
            system = [turn]
            continue
        before.append(turn)
        kept += turn.tokens
        while before and kept > history:
            kept -= before.popleft().tokens
    if window:
        yield window, repeated


def format_window(turns: list[Turn], repeated: int) -> tuple[str, list[dict[str, int]]]:
    """The text of a window and the spans of it that are learnt, in characters."""
    parts, spans, at = [], [], 0
    for number, turn in enumerate(turns):
        head, body = f"{OPEN}{escape(turn.role)}\n", escape(turn.text)
        if turn.role == LEARNT_ROLE and number >= repeated:
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of the turns of a formatted window."""
    turns = [t.removeprefix(OPEN).partition("\n") for t in formatted.split(CLOSE)[:-1]]
    return [(unescape(role), unescape(text)) for role, _, text in turns]


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Turn]]:
    for batch in batches:
        yield from ((c, Turn(r, t, n)) for c, r, t, n in
                    zip(*(column.to_pylist() for column in batch.columns)))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def chat_windows(turns: DataFrame, budget: int = BUDGET_TOKENS, history: int = HISTORY_TOKENS,
                 model: str | None = None) -> DataFrame:
    """Training windows of every conversation, in order within each partition.

    Returns one row per window: ``conv_id``, its number, its turns, how many of
    them only repeat earlier ones, its tokens, the formatted text and the
    spans to learn. Tokens are those of the texts plus a few for the marks.

    Rows are shuffled by conversation and sorted, then read as a stream, so a
    conversation of any length needs the memory of one window.
    """
    ready = turns.select(
        "conv_id", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), "turn")
    ordered = (ready.repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    counted = ordered.select(
        "conv_id", "role", "text",
        (F.size(encode_text(F.col("text"), read_vocabulary(model))) + MARK_TOKENS).alias("tokens"))

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, group in groupby(_turns(batches), key=lambda row: row[0]):
                windows = cut_windows((turn for _, turn in group), budget, history)
                for number, (window, repeated) in enumerate(windows):
                    text, spans = format_window(window, repeated)
                    yield (conv_id, number, len(window), repeated,
                           sum(t.tokens for t in window), text, spans)

        return _batches(rows(), _WINDOW_TYPE)

    return counted.mapInArrow(form, WINDOW_DDL)


def window_digests(windows: DataFrame) -> DataFrame:
    """Read the windows of :func:`chat_windows` back, as one row per conversation.

    Gives the number of turns, a digest of all roles and texts, the length and
    digest of what is learnt, and the characters of all windows. Each text is
    restored from the formatted windows, repeated turns being passed over.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = (row for batch in batches for row in batch.to_pylist())

        def rows() -> Iterator[tuple]:
            for conv_id, group in groupby(windows, key=lambda row: row["conv_id"]):
                everything, learnt = hashlib.sha256(), hashlib.sha256()
                n_turns = n_learnt = n_formatted = 0
                for window in group:
                    text = window["formatted"]
                    n_formatted += len(text)
                    for role, body in read_turns(text)[window["n_repeated"]:]:
                        everything.update(f"{role}\n{body}\n".encode())
                        n_turns += 1
                    for span in window["learnt"]:
                        body = unescape(text[span["start"]:span["end"]])
                        learnt.update(body.encode())
                        n_learnt += len(body)
                yield (conv_id, n_turns, everything.hexdigest(), n_learnt,
                       learnt.hexdigest(), n_formatted)

        return _batches(rows(), pa.schema([
            ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
            ("formatted_chars", pa.int64())]))

    return windows.mapInArrow(
        read, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
              "loss_sha256 string, formatted_chars bigint")
