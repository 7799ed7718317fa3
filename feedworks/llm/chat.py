"""Chat formatting that treats the template as a black box.

A template is any function from a list of turns to one string.  To learn where
each turn lies in the output, growing prefixes of a conversation are rendered
and each output is compared with the one before: what is new belongs to the
newest turn.  If an output does not continue the one before, the template
rewrites history, and the conversation is marked so instead of being trained on
with wrong spans.  Rendering a turn once more with one-character texts shows
which part of its span is its text.

A conversation is one string, so its turns meet in one row; they are ordered by
turn number (missing ones first), then role and text.  Repeated rows are
repeated turns, and null roles and texts are empty.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.batches import slices

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

FORMATTED = (
    "conv_id bigint, formatted string, spans array<struct<start: bigint, end: bigint>>, "
    "loss array<struct<start: bigint, end: bigint>>, rewrites_history boolean"
)


def escape(text: str) -> str:
    """The text with its control strings made harmless.

    Each gets a backslash after its first character, on top of those that are
    there already, and loses it when it is read back.
    """
    return re.sub(r"<(?=\\*/?s>)|\[(?=\\*/?INST\])", r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return re.sub(r"(<)\\(?=\\*/?s>)|(\[)\\(?=\\*/?INST\])", lambda m: m[1] or m[2], text)


@lru_cache(maxsize=64)
def _marked_turn(turn: Turn) -> str:
    """One turn as the default template writes it; prefixes render the same turns again and again."""
    return f"<s>[INST]{escape(turn[0])}[/INST]{escape(turn[1])}</s>"


def marked_turns(turns: list[Turn]) -> str:
    """The default template: every turn is ``<s>[INST]role[/INST]text</s>``."""
    return "".join(map(_marked_turn, turns))


def read_marked_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` wrote."""
    found = (turn.removeprefix("<s>[INST]").split("[/INST]", 1) for turn in formatted.split("</s>")[:-1])
    return [(unescape(role), unescape(text)) for role, text in found]


@dataclass
class Rendered:
    """A formatted conversation with the span of each turn and of each turn's text."""

    text: str
    turns: list[tuple[int, int]]
    contents: list[tuple[int, int]]
    rewrites_history: bool = False


def _content(before: list[Turn], turn: Turn, template: Template, known: str, piece: str) -> tuple[int, int]:
    """Where a turn's text lies within its piece of output."""
    one, other = (template([*before, (turn[0], probe)])[len(known) :] for probe in "01")
    start = next((i for i, (a, b) in enumerate(zip(one, other, strict=False)) if a != b), len(piece))
    return start, max(start, len(piece) - max(0, len(one) - start - 1))


def render(turns: list[Turn], template: Template = marked_turns, appends: bool | None = None) -> Rendered:
    """Formats a conversation by rendering its prefixes.

    The work grows with the square of a long conversation, unless the template
    is declared to write each turn the same whatever came before, as the default
    one does: with ``appends``, a turn's piece is found from the turn before it
    alone.
    """
    appends = template is marked_turns if appends is None else appends

    def pieces(local: bool) -> Rendered | None:
        text, spans, contents = "", [], []
        for i, turn in enumerate(turns):
            before = turns[i - 1 : i] if local and i else turns[:i]
            known = text if len(before) == i else template(before)
            output = template([*before, turn])
            if not output.startswith(known):
                return None
            piece, at = output[len(known) :], len(text)
            start, end = _content(before, turn, template, known, piece)
            spans.append((at, at + len(piece)))
            contents.append((at + start, at + end))
            text = output if len(before) == i else text + piece
        return Rendered(text, spans, contents)

    whole = template(turns)
    if appends:
        found = pieces(local=True)
        if found and found.text == whole:
            return found
    return pieces(local=False) or Rendered(whole, [], [], True)


def format_conversations(
    conversations: DataFrame, template: Template = marked_turns, loss_role: str = "assistant"
) -> DataFrame:
    """One row per conversation: the formatted text, each turn's span, and the spans to learn from.

    Spans are in code points.  Both lists are empty if the template rewrites history.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in slices(batches):
            rows = []
            for turns in batch.column(1).to_pylist():
                done = render([(t["role"], t["text"]) for t in turns], template)
                loss = [c for c, t in zip(done.contents, turns, strict=False) if t["role"] == loss_role]
                rows.append(
                    (done.text, *([{"start": a, "end": b} for a, b in x] for x in (done.turns, loss)), done.rewrites_history)
                )
            text, spans, losses, rewrites = zip(*rows, strict=True)
            arrays = [batch.column(0), pa.array(text), pa.array(spans, span), pa.array(losses, span), pa.array(rewrites)]
            yield pa.RecordBatch.from_arrays(arrays, ["conv_id", "formatted", "spans", "loss", "rewrites_history"])

    return grouped.mapInArrow(run, FORMATTED)


def formatting_report(conversations: DataFrame) -> DataFrame:
    """Per conversation, read back from the formatted text: its turns and the text to learn from, as digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for batch in slices(batches):
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = read_marked_turns(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in row["loss"])
                every = "".join(f"{role}\n{content}\n" for role, content in turns)
                digests = [hashlib.sha256(x.encode()).hexdigest() for x in (every, loss)]
                rows.append((row["conv_id"], len(turns), digests[0], len(loss), digests[1], len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return format_conversations(conversations).select("conv_id", "formatted", "loss").mapInArrow(run, schema)
