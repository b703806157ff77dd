"""Formatting conversations with a chat template that is treated as a black box.

A template is any function from a list of turns to a string.  To learn which
characters belong to which turn, the first one, two, three, ... turns are
rendered and each output is compared with the one before: what was added is the
span of the new turn.  If an output does not begin with the one before, the
template rewrites history, and the place where they part is reported.  Rendering
a turn once more with a marker for its text shows where the text itself lies.

A template that formats a turn without regard to those long before it can be
declared so; long conversations are then rendered over a moving context of turns,
which takes less time.  The joined spans must equal the whole conversation rendered
at once, or else every prefix is rendered in full.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Turn(NamedTuple):
    role: str
    text: str


Render = Callable[[list[Turn]], str]

#: Strings that structure the output of :func:`marked_turns`.
START, COLON, END = "### ", ": ", "</turn>\n"

#: A private-use character that stands for a text while its place is sought.
MARKER = ""

#: Turns that are rendered before a new one by :func:`marked_turns`, which formats each turn by itself.
CONTEXT = 16

_CONTROL = re.compile(r"###|</turn>")
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.|<(?!/turn>))*)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with control strings broken by a backslash and backslashes doubled."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def marked_turns(turns: list[Turn]) -> str:
    """``### role: text</turn>`` for every turn, texts and roles escaped."""
    return "".join(
        f"{START}{escape(t.role).replace(':', chr(92) + ':')}{COLON}{escape(t.text)}{END}" for t in turns
    )


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a string made by :func:`marked_turns`."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append(Turn(unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


class Rendering(NamedTuple):
    """A formatted conversation with the spans (start, end) of its turns and texts."""

    formatted: str
    turns: list[tuple[int, int]]
    texts: list[tuple[int, int]]
    rewritten_at: int | None


def _common(a: str, b: str) -> int:
    """Length of the longest common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
    return low


def _successive(turns: list[Turn], render: Render, context: int) -> Rendering:
    output, spans, texts, rewritten = "", [], [], None
    for i, turn in enumerate(turns):
        seen = turns[max(0, i - context) : i]
        before, after = render(seen) if seen else "", render([*seen, turn])
        same = len(before) if after.startswith(before) else _common(before, after)
        if same < len(before) and rewritten is None:
            rewritten = i
        added = after[same:]
        probe = render([*seen, Turn(turn.role, MARKER)])[same:]
        head, found, tail = probe.partition(MARKER)
        start = len(output) - (len(before) - same)
        output = output[:start] + added
        spans.append((start, len(output)))
        if found and added.startswith(head) and added.endswith(tail):
            texts.append((start + len(head), len(output) - len(tail)))
        else:
            texts.append((start, start))
    return Rendering(output, spans, texts, rewritten)


def render_conversation(turns: list[Turn], render: Render = marked_turns, context: int | None = None) -> Rendering:
    """Render ``turns`` and locate each turn and its text in the output.

    ``rewritten_at`` is the first turn that changed what was rendered before it.
    A text that the template leaves out has an empty span.  ``context`` declares
    that a turn's output depends on no more than so many turns before it.
    """
    found = _successive(turns, render, len(turns) if context is None else context)
    if context is not None and len(turns) > context and found.formatted != render(turns):
        found = _successive(turns, render, len(turns))
    return found


def format_conversations(
    conversations: DataFrame,
    render: Render = marked_turns,
    trained_role: str = "assistant",
    context: int | None = None,
) -> DataFrame:
    """One row per conversation of a table ``conv_id, turn, role, text``.

    Returns ``conv_id, n_turns, formatted, loss_spans, rewritten_at``.  The loss
    spans are the character ranges (``start``, ``end``) of the texts of
    ``trained_role``.  Turns come by ``turn``, then role and text; repeated rows
    are turns of their own.  Null roles and texts count as empty, and rows with a
    null id form one conversation.  ``context`` is that of :func:`render_conversation`.
    """

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def formatted(groups: list[tuple[object, list[Turn]]]) -> pa.RecordBatch:
            found = [render_conversation(turns, render, context) for _, turns in groups]
            spans = [
                [{"start": a, "end": b} for t, (a, b) in zip(turns, f.texts) if t.role == trained_role]
                for (_, turns), f in zip(groups, found)
            ]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([g for g, _ in groups], kind),
                    pa.array([len(t) for _, t in groups], pa.int64()),
                    pa.array([f.formatted for f in found], pa.string()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array([f.rewritten_at for f in found], pa.int32()),
                ],
                names=["conv_id", "n_turns", "formatted", "loss_spans", "rewritten_at"],
            )

        open_: list[tuple[object, list[Turn]]] = []
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if not open_ or open_[-1][0] != conv:
                    if len(open_) > 500:
                        yield formatted(open_)
                        open_ = []
                    open_.append((conv, []))
                open_[-1][1].append(Turn(role, text))
        if open_:
            yield formatted(open_)

    kind = conversations.schema["conv_id"].dataType.simpleString()
    turns = conversations.select(
        "conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    )
    return (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(
            task,
            f"conv_id {kind}, n_turns long, formatted string,"
            " loss_spans array<struct<start: long, end: long>>, rewritten_at int",
        )
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of the formatted conversations, read back from the output.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_sha256`` and ``loss_chars`` all text under the loss mask, unescaped.
    ``formatted_chars`` is the length of the output.
    """

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, chars, losses, sizes = [], [], [], []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                whole = "".join(f"{t.role}\n{t.text}\n" for t in read_turns(text))
                turns.append(hashlib.sha256(whole.encode()).hexdigest())
                chars.append(len(loss))
                losses.append(hashlib.sha256(loss.encode()).hexdigest())
                sizes.append(len(text))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id"), batch.column("n_turns"), pa.array(turns, pa.string()),
                    pa.array(chars, pa.int64()), pa.array(losses, pa.string()), pa.array(sizes, pa.int64()),
                ],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"],
            )

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return format_conversations(conversations, context=CONTEXT).mapInArrow(
        task,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long",
    )
