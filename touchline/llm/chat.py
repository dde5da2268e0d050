"""Conversations as one training text each, with a loss mask.

The content of a turn is a list of typed parts: text, image, audio or document.
A visitor turns each part into text in order: text is escaped, and attachments
become placeholders, whose references and token counts are recorded beside the
formatted text.  Only what assistants wrote is under the loss mask.

    <|turn|>user<|text|>Look: <|image|><|end|><|turn|>assistant<|text|>A cat.<|end|>

A backslash after the first character breaks up any control string inside a
text, be it of this template or of other common ones, and backslashes are
doubled; :func:`unescape` restores the text exactly.
"""

from __future__ import annotations

import functools
import hashlib
import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from touchline.llm.storage import bound_batches, shuffle_partitions

#: Strings that tokenizers or chat templates may take for control tokens.
CONTROL = ("<|", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]",
           "<start_of_turn>", "<end_of_turn>")
LEARNT_ROLE = "assistant"
#: Image tokens cover squares of this many pixels; audio and pages by length.
IMAGE_TILE = 28
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_TOKENS_PER_PAGE = 600

PARTS = ("array<struct<type:string,text:string,reference:string,width:int,height:int,"
         "seconds:double,pages:int>>")
_FORMATTED = (f"formatted string, loss array<struct<start:long,end:long>>, n_turns long, "
              "attachments array<struct<turn:long,type:string,reference:string,tokens:long>>, "
              "attachment_tokens long")

_ESCAPE = re.compile(r"\\|" + "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL))
_UNESCAPE = re.compile(r"\\(\\?)")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return _ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def text_part(text: str | Column) -> Column:
    """The content of a turn that is one plain text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"))).cast(
        "array<struct<type:string,text:string>>")


class PartVisitor:
    """Writes the parts of a turn as text and records attachments.

    Neighbouring texts are escaped as one, since a control string may begin in
    one part and end in the next.
    """

    def __init__(self) -> None:
        self.attachments: list[dict] = []

    def content(self, turn: int, parts: Iterable[dict | None]) -> str:
        pieces: list[str] = []
        texts: list[str] = []
        for part in parts:
            part = part or {}
            visit = getattr(self, f"visit_{part.get('type')}", None)
            if visit:
                pieces += escape("".join(texts)), visit(turn, part)
                texts = []
            else:
                texts.append(part.get("text") or "")
        return "".join([*pieces, escape("".join(texts))])

    def visit_image(self, turn: int, part: dict) -> str:
        tiles = [math.ceil((part.get(side) or 0) / IMAGE_TILE) for side in ("width", "height")]
        return self._attach(turn, part, max(1, tiles[0] * tiles[1]))

    def visit_audio(self, turn: int, part: dict) -> str:
        return self._attach(turn, part, max(1, math.ceil((part.get("seconds") or 0) * AUDIO_TOKENS_PER_SECOND)))

    def visit_document(self, turn: int, part: dict) -> str:
        return self._attach(turn, part, max(1, (part.get("pages") or 0) * DOCUMENT_TOKENS_PER_PAGE))

    def _attach(self, turn: int, part: dict, tokens: int) -> str:
        self.attachments.append({"turn": turn, "type": part["type"], "reference": part.get("reference"),
                                 "tokens": tokens})
        return f"<|{part['type']}|>"


class _Conversation:
    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length, self.turns, self.loss, self.visitor = 0, 0, [], PartVisitor()

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def add(self, role: str | None, parts: list | None) -> None:
        self.write(f"<|turn|>{escape(role or '')}<|text|>")
        start = self.length
        self.write(self.visitor.content(self.turns, parts or ()))
        if role == LEARNT_ROLE:
            self.loss.append({"start": start, "end": self.length})
        self.write("<|end|>")
        self.turns += 1

    def row(self) -> tuple:
        found = self.visitor.attachments
        return "".join(self.pieces), self.loss, self.turns, found, sum(a["tokens"] for a in found)


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", parts_column: str = "parts") -> DataFrame:
    """One row for each conversation: the id, the formatted text, its loss spans and attachments.

    Turns are ordered by number, nulls first; equal numbers by role and
    content.  Null roles, parts and texts are empty; unknown part types count
    as text, and bytes that are no UTF-8 become replacement marks.  Rows that repeat are turns of their own, and a null id is one
    conversation.  Spans count code points of ``formatted``.
    """
    bound_batches(turns.sparkSession)
    strings = [f.name for f in turns.schema[parts_column].dataType.elementType.fields if f.dataType == StringType()]
    parts = F.transform(parts_column, lambda part: functools.reduce(
        lambda whole, name: whole.withField(name, F.make_valid_utf8(part[name])), strings, part))
    rows = turns.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"),
                        F.make_valid_utf8(role_column).alias("role"), parts.alias("parts"))
    rows = rows.repartition(shuffle_partitions(turns), "id").sortWithinPartitions("id", "turn", "role", "parts")
    kind = turns.schema[id_column].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, made, size = [], [], 0
        schema = None

        def flush() -> pa.RecordBatch:
            columns = [pa.array(list(c), t) for c, t in zip(zip(*(m.row() for m in made)), _TYPES)]
            return pa.record_batch([pa.array(ids, schema), *columns],
                                   ["id", "formatted", "loss", "n_turns", "attachments", "attachment_tokens"])

        for batch in batches:
            schema = batch.schema.field("id").type
            for own, role, parts in zip(*(batch[c].to_pylist() for c in ("id", "role", "parts"))):
                if not made or own != ids[-1]:
                    if size > 4 << 20:
                        yield flush()
                        ids, made, size = [], [], 0
                    ids.append(own)
                    made.append(_Conversation())
                before = made[-1].length
                made[-1].add(role, parts)
                size += made[-1].length - before
        if made:
            yield flush()

    return rows.mapInArrow(run, f"id {kind}, {_FORMATTED}").withColumnRenamed("id", id_column)


_TYPES = [pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.int64(),
          pa.list_(pa.struct([("turn", pa.int64()), ("type", pa.string()), ("reference", pa.string()),
                              ("tokens", pa.int64())])), pa.int64()]


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, content) of every turn of a formatted conversation, unescaped."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def conversation_digests(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Counts and digests of what formatted conversations hold, read back from them."""
    kind = formatted.schema[id_column].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, loss in zip(batch["formatted"].to_pylist(), batch["loss"].to_pylist()):
                turns = read_turns(text)
                learnt = "".join(unescape(text[span["start"]:span["end"]]) for span in loss)
                whole = "".join(f"{role}\n{content}\n" for role, content in turns)
                rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learnt),
                             hashlib.sha256(learnt.encode()).hexdigest(), len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = [pa.array(list(c)) for c in zip(*rows)] if rows else []
            if rows:
                yield pa.record_batch([batch[id_column], *columns], [id_column, *names])

    return formatted.select(id_column, "formatted", "loss").mapInArrow(
        run, f"`{id_column}` {kind}, n_turns long, turns_sha256 string, loss_chars long, "
             "loss_sha256 string, formatted_chars long")
