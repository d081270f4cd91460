"""Formats chat records of different layouts as training text with a loss mask, and reads it back.

A record is JSON.  The set of its nested field paths is hashed, and this schema fingerprint
selects a declared mapping from the layout to turns of a role and a text.  A new layout needs
one more entry in LAYOUTS.  Turns are written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``.  Control strings inside a text are escaped so that none of them can end a turn,
and reading back restores the text exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


class Fields(NamedTuple):
    """A layout with one field per turn, as (role, field); fields given together are joined by a blank line."""

    turns: tuple[tuple[str, str | tuple[str, ...]], ...]


class Listed(NamedTuple):
    """A layout with a list of turns: its field, the fields of role and text in it, and other names of roles."""

    field: str
    role: str
    text: str
    roles: dict[str, str] = {}


NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
LAYOUTS: list[Fields | Listed] = [
    Fields((("user", "prompt"), ("assistant", "response"))),
    Fields((("user", "prompt"), ("assistant", "completion"))),
    Fields((("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Fields((("user", "question"), ("assistant", "answer"))),
    Fields((("user", "instruction"), ("assistant", "output"))),
    Fields((("user", ("instruction", "input")), ("assistant", "output"))),
    Listed("messages", "role", "content"),
    Listed("conversations", "from", "value", NAMES),
]


def field_paths(value: Any, path: str = "") -> Iterator[str]:
    """The paths of all fields below ``value``; the entries of a list share one path."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield f"{path}.{name}"
            yield from field_paths(inner, f"{path}.{name}")
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, path + "[]")


def schema_fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()[:16]


def _paths_of(layout: Fields | Listed) -> list[set[str]]:
    """The path sets under which a layout appears; an empty list has no inner fields."""
    if isinstance(layout, Listed):
        return [{f".{layout.field}"}, {f".{layout.field}", *(f".{layout.field}[].{x}" for x in (layout.role, layout.text))}]
    fields = [f for _, f in layout.turns]
    return [{f".{x}" for f in fields for x in ((f,) if isinstance(f, str) else f)}]


MAPPINGS = {schema_fingerprint(paths): layout for layout in LAYOUTS for paths in _paths_of(layout)}


def _text(value: Any) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def turns_of(record: str | None) -> list[tuple[str, str]] | None:
    """(role, text) of each turn; None for a null record, invalid JSON or an unknown layout."""
    try:
        value = json.loads(record or "")
    except ValueError:
        return None
    layout = MAPPINGS.get(schema_fingerprint(field_paths(value))) if isinstance(value, dict) else None
    if isinstance(layout, Fields):
        return [(role, "\n\n".join(filter(None, (_text(value[x]) for x in ((f,) if isinstance(f, str) else f)))))
                for role, f in layout.turns]
    if not isinstance(layout, Listed) or not isinstance(value[layout.field], list):
        return None
    turns = value[layout.field]
    if not all(isinstance(t, dict) for t in turns):
        return None
    named = lambda t: _text(t.get(layout.role))
    return [(layout.roles.get(named(t), named(t)), _text(t.get(layout.text))) for t in turns]


def escape(text: str) -> str:
    """``text`` without "<|": each gets a backslash after the "<", as do those that already look so."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text and the (from, to) places in it of the texts that count for the loss."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body, tail = f"{START}{_role_line(role)}\n", escape(text), f"{END}\n"
        if role == TRAINED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, tail]
        at += len(head) + len(body) + len(tail)
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a text that ``format_turns`` wrote."""
    out = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.removesuffix(f"{END}\n").partition("\n")
        out.append((_role(role), unescape(text)))
    return out


SPANS = "array<struct<start:int,stop:int>>"


def format_chat(record: Column) -> Column:
    """A struct of ``text`` and ``loss`` (places of the assistant's texts, in code points).

    A record that is null, not JSON or of no declared layout gives nulls, one without turns an empty text.
    """

    @F.arrow_udf(f"text string, loss {SPANS}")
    def formatted(records: pa.Array) -> pa.Array:
        rows = []
        for record in records.to_pylist():
            turns = turns_of(record)
            text, spans = (None, None) if turns is None else format_turns(turns)
            rows.append({"text": text, "loss": None if spans is None else [{"start": a, "stop": b} for a, b in spans]})
        span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
        return pa.array(rows, pa.struct([("text", pa.string()), ("loss", pa.list_(span))]))

    return formatted(record)


def read_chat(text: Column, loss: Column) -> Column:
    """What a formatted text holds: ``turns`` (role and text) and ``trained``, the texts under the loss mask; null for null."""

    @F.arrow_udf("turns array<struct<role:string,text:string>>, trained array<string>")
    def parsed(texts: pa.Array, masks: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts.to_pylist(), masks.to_pylist()):
            rows.append({"turns": None, "trained": None} if text is None else {
                "turns": [{"role": r, "text": t} for r, t in parse_turns(text)],
                "trained": [unescape(text[s["start"]:s["stop"]]) for s in spans or []]})
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.array(rows, pa.struct([("turns", pa.list_(turn)), ("trained", pa.list_(pa.string()))]))

    return parsed(text, loss)
