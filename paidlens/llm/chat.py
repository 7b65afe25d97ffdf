r"""Conversations as training text, with placeholders for attachments and a loss mask.

A conversation is written as ``<turn ROLE>CONTENT</turn>`` after ``<turn ROLE>CONTENT</turn>``,
one line each. A turn's content is a list of typed parts. Text is written out; images, audio and
documents become numbered placeholders such as ``<image 0>``, and each is recorded with its
reference and the number of tokens that stand for it once it is expanded.

Inside roles and texts ``\``, ``<`` and ``>`` are written ``\\``, ``\l`` and ``\g``, so no text
can hold a control string, and :func:`read_turns` gives back exactly what was formatted.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

ESCAPES = {"\\": "\\\\", "<": "\\l", ">": "\\g"}
TURN = re.compile(r"<turn ([^>]*)>(.*?)</turn>\n", re.DOTALL)
PLACEHOLDER = re.compile(r"<[a-z]+ \d+>")

PART_TYPE = ("struct<kind: string, text: string, ref: string, "
             "width: int, height: int, seconds: double, pages: int>")
FORMATTED_TYPE = ("struct<formatted: string, n_turns: bigint, "
                  "loss_spans: array<struct<start: bigint, stop: bigint>>, "
                  "attachments: array<struct<place: int, turn: int, kind: string, ref: string, tokens: bigint>>>")
FORMATTED_ARROW = pa.struct([
    ("formatted", pa.string()), ("n_turns", pa.int64()),
    ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
    ("attachments", pa.list_(pa.struct([("place", pa.int32()), ("turn", pa.int32()), ("kind", pa.string()),
                                        ("ref", pa.string()), ("tokens", pa.int64())])))])


def escape(text: str) -> str:
    return re.sub(r"[\\<>]", lambda m: ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\([\\lg])", lambda m: {"\\": "\\", "l": "<", "g": ">"}[m[1]], text)


@dataclass
class Flattener:
    """Visits the parts of one conversation in order and writes them as text."""

    patch: int = 28
    audio_tokens_per_second: float = 25.0
    page_tokens: int = 1024
    trained_role: str = "assistant"
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    loss_spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def visit_turn(self, number: int, role: str, parts: list[dict]) -> None:
        self.write(f"<turn {escape(role)}>")
        for part in parts:
            visit = getattr(self, f"visit_{part['kind']}", None)
            if visit is None:
                raise ValueError(f"unknown content part: {part['kind']}")
            visit(number, role, part)
        self.write("</turn>\n")

    def visit_text(self, number: int, role: str, part: dict) -> None:
        start = self.length
        self.write(escape(part["text"] or ""))
        if role == self.trained_role:
            self.loss_spans.append({"start": start, "stop": self.length})

    def visit_image(self, number: int, role: str, part: dict) -> None:
        across, down = -(-(part["width"] or 1) // self.patch), -(-(part["height"] or 1) // self.patch)
        self.attach(number, part, across * down)

    def visit_audio(self, number: int, role: str, part: dict) -> None:
        self.attach(number, part, int(-(-(part["seconds"] or 0) * self.audio_tokens_per_second // 1)))

    def visit_document(self, number: int, role: str, part: dict) -> None:
        self.attach(number, part, (part["pages"] or 1) * self.page_tokens)

    def attach(self, number: int, part: dict, tokens: int) -> None:
        place = len(self.attachments)
        self.write(f"<{part['kind']} {place}>")
        self.attachments.append({"place": place, "turn": number, "kind": part["kind"], "ref": part["ref"], "tokens": tokens})


def text_part(text: str | Column) -> Column:
    """A plain text column as a turn's content: a list of one text part."""
    other = {"ref": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            *(F.lit(None).cast(kind).alias(name) for name, kind in other.items())))


def format_conversations(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn",
                         role: str = "role", content: str = "content") -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``n_turns``, ``loss_spans``, ``attachments``.

    ``content`` is an array of parts (see ``PART_TYPE``). Turns go by number, null first, and by
    role and content where numbers repeat; repeated rows stay. A null role counts as empty, null
    content as no parts. Spans are code points of ``formatted``, one for each text part of the
    assistant. A conversation is one training text, so it must fit in a task's memory.
    """

    @arrow_udf(FORMATTED_TYPE)
    def flatten(conversations: pa.Array) -> pa.Array:
        out = []
        for rows in conversations:
            flat = Flattener()
            for number, row in enumerate(rows.as_py()):
                flat.visit_turn(number, row["role"], row["content"])
            out.append({"formatted": "".join(flat.pieces), "n_turns": len(rows),
                        "loss_spans": flat.loss_spans, "attachments": flat.attachments})
        return pa.array(out, FORMATTED_ARROW)

    row = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                   F.coalesce(content, F.array().cast(f"array<{PART_TYPE}>")).alias("content"))
    gathered = turns.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return gathered.select(conversation, flatten("turns").alias("f")).select(conversation, "f.*")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation, without placeholders."""
    return [(unescape(role), unescape(PLACEHOLDER.sub("", text))) for role, text in TURN.findall(formatted)]


def read_back(formatted: str | Column, loss_spans: str | Column) -> Column:
    """Counts and digests of what a formatted conversation says, read from the text itself.

    ``turns_sha256`` is over role, line feed, text, line feed of each turn, and ``loss_sha256``
    over the text under the loss mask.
    """
    names = {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
             "loss_sha256": pa.string(), "formatted_chars": pa.int64()}

    @arrow_udf("struct<n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string, "
               "formatted_chars: bigint>")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, masked in zip(texts, spans):
            text = text.as_py()
            turns = read_turns(text)
            trained = "".join(unescape(text[s["start"]:s["stop"]]) for s in masked.as_py())
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            out.append({"n_turns": len(turns), "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                        "loss_chars": len(trained), "loss_sha256": hashlib.sha256(trained.encode()).hexdigest(),
                        "formatted_chars": len(text)})
        return pa.array(out, pa.struct(list(names.items())))

    return read(formatted, loss_spans)
