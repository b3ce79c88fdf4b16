"""Chat formatting: records of any known layout into one marked-up training text.

Chat data comes as prompt and response, as instruction, input and output, or as
lists of messages under various names. The nested field paths of a record are
hashed; the fingerprint selects the declarative mapping that reads its turns.
Markers separate turns, and control strings inside texts are escaped so that they
can be neither mistaken for markers nor lost.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import DataFrame

START, END = "<|turn|>", "<|end|>\n"
#: Control strings of common chat templates, cut after their first character; backslashes in between mark escapes.
CONTROL = r"(\|\w+\|>|/?s>|/?INST\]|/?SYS>)"
PLAIN, ESCAPED = re.compile(r"([<\[])(\\*)" + CONTROL), re.compile(r"([<\[])\\(\\*)" + CONTROL)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """How to read turns: ``turns`` is a list of (role, fields whose texts are joined), or a list field with role and text fields."""

    name: str
    required: frozenset[str]
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    items: tuple[str, str, str] | None = None


LAYOUTS = (
    Layout("messages", frozenset({"messages"}), items=("messages", "role", "content")),
    Layout("conversations", frozenset({"conversations"}), items=("conversations", "from", "value")),
    Layout("instruction", frozenset({"instruction", "output"}), turns=(
        ("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout("prompt", frozenset({"prompt", "response"}), turns=(
        ("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    Layout("completion", frozenset({"prompt", "completion"}), turns=(
        ("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",)))),
)


def field_paths(value: object, at: str = "") -> set[str]:
    """Paths of all nested fields; elements of a list share theirs."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in ({f"{at}{k}"} | field_paths(v, f"{at}{k}."))}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, f"{at}[].")}
    return set()


def schema_fingerprint(paths: set[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)))


class LayoutSelector:
    """Layouts by schema fingerprint; each new fingerprint is resolved once."""

    def __init__(self, layouts: tuple[Layout, ...] = LAYOUTS):
        self.layouts, self.known = layouts, {}

    def __call__(self, record: object) -> Layout | None:
        paths = field_paths(record)
        key = schema_fingerprint(paths)
        if key not in self.known:
            self.known[key] = next((x for x in self.layouts if x.required <= paths), None)
        return self.known[key]


def canonical_turns(record: dict, layout: Layout) -> list[tuple[str, str]]:
    """(role, text) in order. Absent optional fields make no turn; null texts are empty."""
    if layout.items:
        items, role, text = layout.items
        turns = [(x.get(role) or "", x.get(text) or "") for x in record[items] or [] if isinstance(x, dict)]
    else:
        turns = [(role, "\n".join(str(record[f]) for f in fields if record.get(f)))
                 for role, fields in layout.turns if any(f in record for f in fields)]
    return [(ROLES.get(str(role), str(role)), str(text)) for role, text in turns]


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The marked-up text, and the spans in it that a model learns to write: the assistant's texts."""
    out, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{json.dumps(escape(role), ensure_ascii=False)[1:-1]}\n", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a marked-up text; the inverse of :func:`render`."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, body = part.partition("\n")
        turns.append((unescape(json.loads(f'"{role}"')), unescape(body.removesuffix(END))))
    return turns


def learned_text(formatted: str, spans: list[tuple[int, int]]) -> str:
    """What lies under the loss mask, unescaped."""
    return "".join(unescape(formatted[start:end]) for start, end in spans)


def format_chats(records: DataFrame) -> DataFrame:
    """Format ``records`` (conv_id, record: a JSON object as text), one row each.

    Returns conv_id, layout (null for records of no known layout, which have
    an empty ``formatted``, and for null or broken JSON), formatted, and the loss
    mask as loss_starts and loss_ends, in characters. Other columns are ignored.
    """

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        select = LayoutSelector()
        for batch in batches:
            rows = []
            for conv, text in zip(batch["conv_id"], batch["record"]):
                try:
                    record = json.loads(text or "null")
                except ValueError:
                    record = None
                layout = select(record) if isinstance(record, dict) else None
                out, spans = render(canonical_turns(record, layout)) if layout else ("", [])
                rows.append((conv, layout and layout.name, out, [s for s, _ in spans], [e for _, e in spans]))
            yield pd.DataFrame(rows, columns=["conv_id", "layout", "formatted", "loss_starts", "loss_ends"])

    return records.select("conv_id", "record").mapInPandas(
        formatted, "conv_id long, layout string, formatted string, loss_starts array<int>, loss_ends array<int>")
