"""Chat formatting with a grammar round trip.

A conversation is rendered as turns, each ``### role: text</turn>`` and a newline. The
rendered text is parsed again by the grammar, and turns that do not come back as they
were (because their text holds a marker, or looks escaped) are escaped and checked
again. So ordinary texts stay as they are and every conversation can be recovered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "### ", ": ", "</turn>"
ASSISTANT = "assistant"

#: Backslashes before a marker or the end: doubled by escaping, and one more before a marker.
#: A match begins where a run of them begins and never gives one back, so long runs are read once.
_ESCAPE = {m: re.compile(rf"(?<!\\)(\\*+)({'|'.join(map(re.escape, m))}|\Z)") for m in ((OPEN, MIDDLE, CLOSE), (OPEN, CLOSE))}
_ROLE, _TEXT = _ESCAPE

Turn = tuple[str, str]
Span = tuple[int, int]


def escape(text: str, markers: tuple[str, ...] = _TEXT) -> str:
    return _ESCAPE[markers].sub(lambda m: m[1] * 2 + "\\" * bool(m[2]) + m[2], text)


def unescape(text: str, markers: tuple[str, ...] = _TEXT) -> str:
    return _ESCAPE[markers].sub(lambda m: "\\" * (len(m[1]) // 2) + m[2], text)


def _next(text: str, at: int, markers: tuple[str, ...]) -> tuple[str, int]:
    """The next marker that is not escaped, and its place; ("", end) without one."""
    for m in _ESCAPE[markers].finditer(text, at):
        if m[2] and len(m[1]) % 2 == 0:
            return m[2], m.start(2)
    return "", len(text)


def parse(formatted: str) -> list[tuple[str, str, Span]] | None:
    """(role, text, place of the text) of each turn, or None when the grammar does not hold."""
    turns, at = [], 0
    while at < len(formatted):
        if not formatted.startswith(OPEN, at):
            return None
        marker, middle = _next(formatted, at + len(OPEN), _ROLE)
        if marker != MIDDLE:
            return None
        start = middle + len(MIDDLE)
        marker, end = _next(formatted, start, _TEXT)
        if marker != CLOSE or not formatted.startswith("\n", end + len(CLOSE)):
            return None
        turns.append((unescape(formatted[at + len(OPEN):middle], _ROLE), unescape(formatted[start:end]), (start, end)))
        at = end + len(CLOSE) + 1
    return turns


def _render(turns: list[Turn], escaped: list[bool]) -> str:
    return "".join(f"{OPEN}{escape(r, _ROLE) if e else r}{MIDDLE}{escape(t) if e else t}{CLOSE}\n" for (r, t), e in zip(turns, escaped))


def _comes_back(turns: list[Turn], formatted: str) -> bool:
    found = parse(formatted)
    return found is not None and [(r, t) for r, t, _ in found] == turns


def render(turns: list[Turn]) -> str:
    """The conversation as text that ``parse`` turns back into exactly these turns."""
    escaped = [not _comes_back([t], _render([t], [False])) for t in turns]
    formatted = _render(turns, escaped)
    while not _comes_back(turns, formatted):
        if all(escaped):
            raise ValueError("a fully escaped conversation does not parse back")
        escaped = [True] * len(turns)
        formatted = _render(turns, escaped)
    return formatted


def format_conversations(rows: DataFrame) -> DataFrame:
    """conv_id, formatted text and loss_spans: the places (start, end; in characters) of
    assistant texts, the only ones a model should learn to write.

    ``rows`` has conv_id, turn, role and text, a row per turn. Turns are in order of
    ``turn``, rows with the same one by role and text; null roles and texts count as empty.
    Repeated rows are turns of their own, and rows without a conv_id are one conversation.
    Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [render([(t["role"], t["text"]) for t in turns]) for turns in batch.column(1).to_pylist()]
            spans = [[{"start": a, "end": b} for role, _, (a, b) in parse(t) if role == ASSISTANT] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["conv_id", "formatted", "loss_spans"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .mapInArrow(run, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>"))


def read_back_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted texts hold, read from them alone: number of turns, a digest of
    all roles and texts, and length and digest of the text under the loss spans."""
    def row(text: str, spans: list[dict]) -> dict:
        turns = parse(text)
        loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
        return {"n_turns": len(turns), "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t, _ in turns).encode()).hexdigest(),
                "loss_chars": len(loss), "loss_sha256": hashlib.sha256(loss.encode()).hexdigest(), "formatted_chars": len(text)}

    kinds = pa.schema([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.RecordBatch.from_pylist([row(t, s) for t, s in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())], kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], ["conv_id", *kinds.names])

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
