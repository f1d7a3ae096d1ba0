"""Chat formatting that is proved by reading it back.

A conversation becomes one string, turn by turn::

    <s>role
    text</s>

A text may itself hold ``<s>`` or ``</s>``.  Each rendering is therefore
parsed again by the grammar that readers use, and turns that do not come back
as they went in are escaped until all do: a backslash goes behind the ``<`` of
each control string, and of each one that already has backslashes there.
Text without such strings is never touched, and removing one backslash
restores the others exactly.  A line break in a role is written ``<br>``, and
``<br>`` in a role is escaped like a control string.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

OPEN, CLOSE = "<s>", "</s>"
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>", re.DOTALL)
_CONTROL = re.compile(r"<(\\*)(/?s>)")
_ESCAPED = re.compile(r"<\\(\\*)(/?s>)")
_BREAK, _ESCAPED_BREAK = re.compile(r"<(\\*)br>"), re.compile(r"<\\(\\*)br>")

FORMATTED = "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>, escaped_turns long"


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1\2", text)


def escape_role(role: str) -> str:
    return _BREAK.sub(r"<\\\1br>", escape(role)).replace("\n", "<br>")


def unescape_role(role: str) -> str:
    return _ESCAPED_BREAK.sub(r"<\1br>", unescape(role.replace("<br>", "\n")))


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Role, text, and the span of the text in ``formatted``, of each turn.
    Fails on anything between turns."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape_role(found[1]), unescape(found[2]), *found.span(2)))
        at = found.end()
    return turns


def _renders(role: str, text: str) -> bool:
    """True if a turn written as it is reads back the same."""
    try:
        return [t[:2] for t in parse(f"{OPEN}{role}\n{text}{CLOSE}")] == [(role, text)]
    except ValueError:
        return False


def render(turns: list[tuple[str, str]]) -> tuple[str, int]:
    """The formatted conversation and the number of turns that needed escapes."""
    written, escaped = [], 0
    for role, text in turns:
        plain = _renders(role, text)
        escaped += not plain
        written.append(f"{OPEN}{role}\n{text}{CLOSE}" if plain else f"{OPEN}{escape_role(role)}\n{escape(text)}{CLOSE}")
    formatted = "".join(written)
    if [t[:2] for t in parse(formatted)] != turns:
        raise ValueError("a conversation does not read back as it was written")
    return formatted, escaped


def format_conversations(rows: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row for each conversation of ``rows`` (conv_id, turn, role, text).

    Turns go by ``turn``, equal ones by role and text, null ones first; a
    repeated row is a turn of its own.  Null roles and texts are empty, and
    rows without conv_id form one conversation.  ``loss_spans`` are the
    characters to train on: the texts of the role ``learn``.  Other columns
    are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns")):
                formatted, escaped = render([(t["role"], t["text"]) for t in turns.as_py()])
                spans = [{"start": a, "end": b} for role, _, a, b in parse(formatted) if role == learn]
                out.append((conv, formatted, spans, escaped))
            if out:
                conv, formatted, spans, escaped = zip(*out)
                spans = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                yield pa.RecordBatch.from_arrays([pa.array(conv, pa.int64()), pa.array(formatted, pa.string()), spans, pa.array(escaped, pa.int64())],
                                                 names=["conv_id", "formatted", "loss_spans", "escaped_turns"])

    return grouped.mapInArrow(run, FORMATTED)


def describe_formatted(formatted: DataFrame) -> DataFrame:
    """Turns and trained text of formatted conversations, as read back from
    them, by length and SHA-256: equal digests mean that nothing was lost."""
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, escaped_turns long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv, text, spans, escaped in zip(*(batch.column(i).to_pylist() for i in range(4))):
                turns = parse(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                told = "".join(f"{role}\n{said}\n" for role, said, *_ in turns)
                out.append((conv, len(turns), hashlib.sha256(told.encode()).hexdigest(), len(loss),
                            hashlib.sha256(loss.encode()).hexdigest(), len(text), escaped))
            if out:
                names = [c.split()[0] for c in schema.split(", ")]
                kinds = [pa.string() if "string" in c else pa.int64() for c in schema.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return formatted.select("conv_id", "formatted", "loss_spans", "escaped_turns").mapInArrow(run, schema)
