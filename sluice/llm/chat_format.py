"""Chat records of different layouts as one template with a loss mask.

The nested field paths of a record form its fingerprint, which selects a declarative mapping from
fields to turns. So prompt and completion pairs, instructions and message lists can be mixed in one
column of JSON records. Turns are written one by one, as a conversation may be very long; their
texts in order are the formatted conversation.

The template marks turns by control strings. Where a text contains one itself, a backslash goes
after its first character, and one more where there are some already; :func:`read_turn` takes one
away again. Only texts of assistants count for the loss.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

# What stands before and after the text of each role, and of any other role after its name.
MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s> ", " </s>"), "system": ("<<SYS>> ", " <</SYS>>")}
OTHER = ("<<ROLE>> ", " <<TEXT>> ", " <</ROLE>>")
_REST = r"(/?INST\]|/?s>|</?SYS>>|</?ROLE>>|<TEXT>>)"
_CONTROL, _ESCAPED = re.compile(r"([\[<])(\\*)" + _REST), re.compile(r"([\[<])\\(\\*)" + _REST)
LEARNED_ROLE = "assistant"

# Each layout: for every turn the role, as a fixed name or a path, and the paths of its text, whose
# values are joined by an empty line. Paths through a list ("[]") give one turn per element.
LAYOUTS = (
    (("role", ("text",)),),
    (("messages[].role", ("messages[].content",)),),
    (("conversations[].from", ("conversations[].value",)),),
    (("=user", ("prompt",)), ("=assistant", ("completion",))),
    (("=user", ("prompt",)), ("=assistant", ("response",))),
    (("=user", ("instruction",)), ("=assistant", ("output",))),
    (("=user", ("instruction", "input")), ("=assistant", ("output",))),
    (("=system", ("system",)), ("=user", ("instruction", "input")), ("=assistant", ("output",))),
)
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value: Any, at: str = "") -> set[str]:
    """Nested field paths of a parsed record; lists add ``[]``."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in field_paths(v, f"{at}.{k}" if at else k)}
    if isinstance(value, list):
        return {p for v in value for p in field_paths(v, at + "[]")} or {at + "[]"}
    return {at}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _fields(layout) -> set[str]:
    return {p for role, texts in layout for p in (role, *texts) if not p.startswith("=")}


MAPPINGS = {fingerprint(_fields(layout)): layout for layout in LAYOUTS}
_KNOWN = set().union(*map(_fields, LAYOUTS))


def turns_of(record: Any) -> list[tuple[str, str]] | None:
    """(role, text) of each turn, or None for an unknown layout. Fields that no layout uses don't count."""
    layout = MAPPINGS.get(fingerprint(field_paths(record) & _KNOWN)) if isinstance(record, dict) else None
    if layout is None:
        return None
    turns = []
    for role, texts in layout:
        lists = [p.partition("[].")[0] for p in texts if "[]." in p]
        for part in record[lists[0]] if lists else [record]:
            get = lambda p: part.get(p.partition("[].")[2] or p) if isinstance(part, dict) else None
            name = role[1:] if role.startswith("=") else str(get(role) or "")
            turns.append((ROLE_NAMES.get(name, name), "\n\n".join(str(v) for p in texts if (v := get(p)))))
    return turns


class Turn(NamedTuple):
    formatted: str
    loss_start: int
    loss_end: int


def write_turn(role: str, text: str) -> Turn:
    """The formatted turn, and the characters of it that count for the loss."""
    escape = lambda t: _CONTROL.sub(r"\1\\\2\3", t)
    before, after = MARKS.get(role) or (OTHER[0] + escape(role) + OTHER[1], OTHER[2])
    inner = escape(text)
    end = len(before) + len(inner)
    return Turn(before + inner + after, len(before) if role == LEARNED_ROLE else end, end)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    for role, (before, after) in MARKS.items():
        if formatted.startswith(before):
            return role, unescape(formatted[len(before):-len(after)])
    name, _, text = formatted[len(OTHER[0]):-len(OTHER[2])].partition(OTHER[1])
    return unescape(name), unescape(text)


def format_chats(records: DataFrame, id_col: str = "conv_id", order_col: str = "turn", record_col: str = "record") -> DataFrame:
    """One row per turn: the id, the order column, ``part`` (the turn within its record), ``formatted``,
    ``loss_start`` and ``loss_end``.

    Null texts and roles count as empty. A record that is null, no JSON or of unknown layout gives one
    row with a null ``formatted``, so nothing is lost unseen. Repeated rows give their turns again."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for i, text in enumerate(batch.column(2).to_pylist()):
                try:
                    turns = turns_of(json.loads(text or "null"))
                except ValueError:
                    turns = None
                rows += [(i, k, *write_turn(*t)) for k, t in enumerate(turns)] if turns is not None else [(i, 0, None, None, None)]
            at = pa.array([r[0] for r in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array([r[1] for r in rows], pa.int32()),
                 pa.array([r[2] for r in rows], pa.string()), *(pa.array([r[k] for r in rows], pa.int32()) for k in (3, 4))],
                names=[id_col, order_col, "part", "formatted", "loss_start", "loss_end"])

    kinds = [f"`{c}` {records.schema[c].dataType.simpleString()}" for c in (id_col, order_col)]
    return records.select(id_col, order_col, record_col).mapInArrow(
        write, f"{', '.join(kinds)}, part int, formatted string, loss_start int, loss_end int")


def conversation_digests(turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn") -> DataFrame:
    """Reads formatted turns back and sums up each conversation: ``n_turns``, ``turns_sha256`` over role
    and text of each turn, ``loss_chars`` and ``loss_sha256`` over the learned texts, ``formatted_chars``.

    A conversation is read in order as a stream, so its length needs no memory. Equal positions are
    read in the order of their texts."""
    names = [id_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    id_type = turns.schema[id_col].dataType
    arrow_types = [to_arrow_type(id_type), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch.column(c).to_pylist() for c in (id_col, "formatted", "loss_start", "loss_end")))

        def batch_of(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate(arrow_types)], names=names)

        done: list[tuple] = []
        current: Any = rows  # no id equals it
        n = loss_chars = chars = 0
        all_turns, loss = hashlib.sha256(), hashlib.sha256()
        for conversation, formatted, start, end in rows():
            if current is rows or conversation != current:
                if current is not rows:
                    done.append((current, n, all_turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                current, n, loss_chars, chars = conversation, 0, 0, 0
                all_turns, loss = hashlib.sha256(), hashlib.sha256()
                if len(done) >= 1000:
                    yield batch_of(done)
                    done = []
            if formatted is None:
                continue
            role, text = read_turn(formatted)
            all_turns.update(f"{role}\n{text}\n".encode())
            learned = unescape(formatted[start:end])
            loss.update(learned.encode())
            n, loss_chars, chars = n + 1, loss_chars + len(learned), chars + len(formatted)
        if current is not rows:
            done.append((current, n, all_turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
        yield batch_of(done)

    ordered = turns.repartition(F.col(id_col)).sortWithinPartitions(id_col, order_col, "part", "formatted")
    return ordered.mapInArrow(read, f"`{id_col}` {id_type.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of conversations given as one row per turn (``conv_id``, ``turn``, ``role``, ``text``), taken
    from their formatted text."""
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    return conversation_digests(format_chats(conversations.select("conv_id", "turn", record.alias("record"))))
