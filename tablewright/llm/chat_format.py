"""Formats chat turns made of typed parts as training text, and reads the text back.

A message is a list of parts: text, image, audio or document. A visitor walks the parts
in order. Text stays text; every other part becomes a numbered placeholder, and what it
refers to and how many tokens it takes are recorded beside the text. A turn looks like
this, with ``PLACEHOLDER`` between line breaks of its own::

    ### role
    text
    </turn>

Texts may hold these control strings themselves. They then get one more backslash in
front, which reading takes away again, so every text comes back as it was. A turn's
format depends on its own row only: a conversation is the texts of its turns in order,
and no step needs it in memory at once.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a part may state about itself: text has ``text``, the others ``ref`` and their size.
PART_TYPE = (
    "array<struct<kind: string, text: string, ref: string, "
    "width: int, height: int, seconds: double, pages: int>>"
)
FORMATTED = (
    "formatted string, loss_spans array<struct<start: int, end: int>>, "
    "attachments array<struct<number: int, kind: string, ref: string, position: int, tokens: long>>, "
    "expanded_tokens long"
)
ATTACHED = ("image", "audio", "document")
CONTROL = re.compile(r"(\\*)(###|</turn>|<(?:image|audio|document) )")
ESCAPED = re.compile(r"\\(\\*(?:###|</turn>|<(?:image|audio|document) ))")
PLACEHOLDER = re.compile(r"\n<(image|audio|document) (\d+)>\n")
TURN = re.compile(r"### ([^\n]*)\n(.*?)\n</turn>\n", re.DOTALL)

# Tokens that a model's encoders make of an attachment.
IMAGE_PATCH = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 1024


def escape(text: str) -> str:
    """Put one more backslash in front of every control string."""
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


class PartVisitor:
    """Flattens the parts of one message, each by the method named for its kind."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.texts: list[str] = []
        self.text_spans: list[dict[str, int]] = []
        self.attachments: list[dict[str, Any]] = []

    def visit(self, parts: Iterable[dict[str, Any]]) -> str:
        for part in parts:
            kind = part["kind"]
            if kind not in ("text", *ATTACHED):
                raise ValueError(f"unknown kind of message part: {kind!r}")
            getattr(self, f"visit_{kind}")(part)
        self.end_text()
        return "".join(self.pieces)

    def add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def end_text(self) -> None:
        """Escape texts that follow each other as one, as a control string may span them."""
        text = escape("".join(self.texts))
        if text:
            self.text_spans.append({"start": self.length, "end": self.length + len(text)})
            self.add(text)
        self.texts = []

    def attach(self, part: dict[str, Any], tokens: int) -> None:
        self.end_text()
        number = len(self.attachments) + 1
        self.attachments.append(
            {
                "number": number,
                "kind": part["kind"],
                "ref": part["ref"],
                "position": self.length,
                "tokens": tokens,
            }
        )
        self.add(f"\n<{part['kind']} {number}>\n")

    def visit_text(self, part: dict[str, Any]) -> None:
        self.texts.append(part["text"] or "")

    def visit_image(self, part: dict[str, Any]) -> None:
        sides = (part["width"] or 0, part["height"] or 0)
        self.attach(part, math.prod(math.ceil(side / IMAGE_PATCH) for side in sides))

    def visit_audio(self, part: dict[str, Any]) -> None:
        self.attach(part, math.ceil((part["seconds"] or 0) * AUDIO_TOKENS_PER_SECOND))

    def visit_document(self, part: dict[str, Any]) -> None:
        self.attach(part, (part["pages"] or 0) * TOKENS_PER_PAGE)


def format_turn(role: str | None, parts: Iterable[dict[str, Any]] | None, learnt: bool) -> dict[str, Any]:
    """One turn's text, the spans to learn from, and its attachments, in characters of that text."""
    visitor = PartVisitor()
    visitor.add(f"### {(role or '').replace('%', '%25').replace(chr(10), '%0A')}\n")
    text = visitor.visit(() if parts is None else parts)
    return {
        "formatted": f"{text}\n</turn>\n",
        "loss_spans": visitor.text_spans if learnt else [],
        "attachments": visitor.attachments,
        "expanded_tokens": sum(a["tokens"] for a in visitor.attachments),
    }


def read_parts(text: str) -> list[dict[str, Any]]:
    """The parts of a turn's text: texts as they were, and attachments by kind and number."""
    parts, start = [], 0
    for place in PLACEHOLDER.finditer(text):
        parts.append({"kind": "text", "text": unescape(text[start : place.start()])})
        parts.append({"kind": place[1], "number": int(place[2])})
        start = place.end()
    parts.append({"kind": "text", "text": unescape(text[start:])})
    return [part for part in parts if part.get("text") != ""]


def read_turns(formatted: str) -> Iterator[tuple[str, list[dict[str, Any]]]]:
    """Role and parts of every turn in ``formatted``, which holds nothing else."""
    end = 0
    for turn in TURN.finditer(formatted):
        if turn.start() != end:
            break
        end = turn.end()
        yield turn[1].replace("%0A", "\n").replace("%25", "%"), read_parts(turn[2])
    if end != len(formatted):
        raise ValueError(f"no turn at character {end} of a formatted conversation")


def text_parts(messages: DataFrame, text: str = "text") -> DataFrame:
    """``messages`` with its ``text`` as the only part of ``parts``; a null text is empty."""
    one = F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text")))
    return messages.withColumn("parts", F.from_json(F.to_json(one), PART_TYPE)).drop(text)


def format_chats(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """``messages`` (conv_id, turn, role, parts) with the text of every turn in place of ``parts``.

    ``loss_spans`` are the characters of ``formatted`` to learn from: the texts of the role
    ``learn_from``, without marks and placeholders. ``attachments`` lists what each
    placeholder stands for, and ``expanded_tokens`` adds up their tokens. Null roles and
    parts are empty ones, repeated rows are repeated turns, and no rows give none. Columns
    named like a result give way to it.
    """
    names = [field.split(" ", 1)[0] for field in ("formatted", "loss_spans", "attachments", "expanded_tokens")]

    @F.pandas_udf(FORMATTED)
    def formatted(roles: pd.Series, parts: pd.Series) -> pd.DataFrame:
        turns = [format_turn(role, some, role == learn_from) for role, some in zip(roles, parts)]
        return pd.DataFrame(turns, columns=names)

    kept = [c for c in messages.columns if c not in (*names, "parts")]
    return messages.select(*kept, formatted("role", "parts").alias("_turn")).select(*kept, "_turn.*")


class ChatDigest:
    """Running digests of one conversation, fed with its formatted turns in order."""

    def __init__(self, conv_id: int) -> None:
        self.conv_id = conv_id
        self.turns = self.loss_chars = self.formatted_chars = 0
        self.turns_hash, self.loss_hash = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_spans: Iterable[dict[str, int]]) -> None:
        self.formatted_chars += len(formatted)
        for role, parts in read_turns(formatted):
            self.turns += 1
            text = "".join(part.get("text", "") for part in parts)
            self.turns_hash.update(f"{role}\n{text}\n".encode())
        for span in loss_spans:
            learnt = unescape(formatted[span["start"] : span["end"]])
            self.loss_chars += len(learnt)
            self.loss_hash.update(learnt.encode())

    def row(self) -> tuple[Any, ...]:
        return (
            self.conv_id,
            self.turns,
            self.turns_hash.hexdigest(),
            self.loss_chars,
            self.loss_hash.hexdigest(),
            self.formatted_chars,
        )


DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def read_back_chats(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the learnt text of each conversation, read from its format.

    Turns follow each other by ``turn``, ties by role and text. The digests run along the
    sorted turns, so a task holds one turn at a time however long a conversation is.
    """
    names = [field.split()[0] for field in DIGESTS.split(",")]

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: ChatDigest | None = None
        for batch in batches:
            done = []
            for conv_id, text, spans in zip(batch["conv_id"], batch["formatted"], batch["loss_spans"]):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.row())
                    current = ChatDigest(conv_id)
                current.add(text, spans)
            yield pd.DataFrame(done, columns=names)
        if current:
            yield pd.DataFrame([current.row()], columns=names)

    turns = formatted.filter("conv_id IS NOT NULL").repartition("conv_id")
    in_order = turns.sortWithinPartitions("conv_id", "turn", "role", "formatted")
    return in_order.select("conv_id", "formatted", "loss_spans").mapInPandas(digests, DIGESTS)
