"""Chat formatting that reads back exactly.

Every turn becomes one stretch of text that a small grammar delimits:

    user       [INST] text [/INST]
    system     <<SYS>>NL text NL<</SYS>>
    assistant  blank text blank </s>
    others     <<ROLE>>role<<TEXT>>text<</ROLE>>

A rendered turn is parsed again at once and compared with its source.  If it
reads back differently, because the text holds control strings of the template
or escaped ones, one more backslash goes behind the first character of each of
them; the parser takes one backslash away.  No unescaped control string is left
then, so the second reading must agree; if it did not, rendering would fail.

Rows are rendered wherever they lie; only reading a conversation back needs its
turns together, and then they stream through one task in order, holding one
turn at a time.

Defined cases: null texts and roles count as empty.  Turns are ordered by turn
number (null first), then role, then text; repeated rows are repeated turns.
Rows without a conv_id form one conversation without an id.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
FORMS = {"user": ("[INST] ", " [/INST]"), "system": ("<<SYS>>\n", "\n<</SYS>>"), LEARNED_ROLE: (" ", " </s>")}

#: Control strings, with any backslashes behind their first character.
CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|/?s>|</?SYS>>|</?ROLE>>|<TEXT>>)")
TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]"
    r"|<<SYS>>\n(?P<system>.*?)\n<</SYS>>"
    r"|<<ROLE>>(?P<role>.*?)<<TEXT>>(?P<other>.*?)<</ROLE>>"
    r"| (?P<assistant>.*?) </s>",
    re.DOTALL,
)


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def _rendered(role: str, text: str) -> str:
    if role in FORMS:
        before, after = FORMS[role]
        return before + text + after
    return f"<<ROLE>>{role}<<TEXT>>{text}<</ROLE>>"


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text; raises if it isn't one."""
    turns, at = [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn starts at position {at}")
        kind, at = found.lastgroup, found.end()
        role = unescape(found["role"]) if kind == "other" else kind
        turns.append((role, unescape(found[kind])))
    return turns


def render(role: str | None, text: str | None) -> str:
    """One formatted turn, escaped until it reads back as given."""
    source = (role or "", text or "")
    role, text = source
    for _ in range(2):
        formatted = _rendered(role, text)
        if _reads_back(formatted, source):
            return formatted
        role, text = role if role in FORMS else escape(role), escape(text)
    raise ValueError("an escaped turn does not read back")


def _reads_back(formatted: str, source: tuple[str, str]) -> bool:
    try:
        return parse(formatted) == [source]
    except ValueError:
        return False


def format_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, formatted, learned) per row: its part of the
    conversation's text, and whether the text inside is learned (loss mask)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in ("conv_id", "turn", "role")),
                    pa.array([render(r, t) for r, t in zip(roles, texts)], pa.string()),
                    pa.array([r == LEARNED_ROLE for r in roles], pa.bool_()),
                ],
                ["conv_id", "turn", "role", "formatted", "learned"],
            )

    return conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")
    ).mapInArrow(run, "conv_id long, turn long, role string, formatted string, learned boolean")


class _Digest:
    """What reading one conversation back, part by part, has shown so far."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str) -> None:
        self.chars += len(formatted)
        for role, text in parse(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
            if role == LEARNED_ROLE:
                self.loss_chars += len(text)
                self.loss.update(text.encode())

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars)


READ_BACK = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def read_back(parts: DataFrame) -> DataFrame:
    """Parse formatted conversations and summarize each: its turns, and the
    text under the loss mask."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in READ_BACK.split(", ")]
        digest = None
        for batch in batches:
            done = []
            for conv_id, part in zip(batch.column("conv_id").to_pylist(), batch.column("formatted").to_pylist()):
                if digest is None or digest.conv_id != conv_id:
                    done += [digest.row()] if digest else []
                    digest = _Digest(conv_id)
                digest.add(part)
            yield _table(done, names)
        if digest:
            yield _table([digest.row()], names)

    ordered = parts.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted")
    return ordered.select("conv_id", "formatted").mapInArrow(run, READ_BACK)


def _table(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    kinds = [pa.string() if n.endswith("sha256") else pa.int64() for n in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
