"""The chat format read back, with texts that hold its own marks. All turns are made up."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.chat_format import (
    PART_TYPE,
    escape,
    format_chats,
    format_turn,
    read_back_chats,
    read_turns,
    text_parts,
    unescape,
)

MARKS = ["###", "### user\n", "</turn>", "\n</turn>\n", "\\", "<image 1>", "\n<audio 2>\n", "#", "<", "\n", "é", "x y"]
TEXTS = st.lists(st.sampled_from(MARKS), max_size=8).map("".join)


def part(kind, **fields):
    return dict.fromkeys(["text", "ref", "width", "height", "seconds", "pages"]) | {"kind": kind} | fields


PARTS = st.lists(
    TEXTS.map(lambda text: part("text", text=text)) | st.sampled_from(["image", "audio", "document"]).map(part),
    max_size=5,
)


@given(TEXTS)
@settings(max_examples=300, deadline=None)
def test_escaping_is_undone(text):
    assert unescape(escape(text)) == text


@given(st.lists(st.tuples(TEXTS, PARTS), max_size=4))
@settings(max_examples=300, deadline=None)
def test_turns_are_read_back(turns):
    formatted = [format_turn(role, parts, learnt=True) for role, parts in turns]
    read = list(read_turns("".join(turn["formatted"] for turn in formatted)))
    assert [role for role, _ in read] == [role for role, _ in turns]
    for (_, parts), (_, found), turn in zip(turns, read, formatted):
        # Texts in a row are one, and attachments are numbered.
        expected, number = [], 0
        for each in parts:
            if each["kind"] != "text":
                number += 1
                expected.append({"kind": each["kind"], "number": number})
            elif each["text"] and expected and expected[-1]["kind"] == "text":
                expected[-1] = {"kind": "text", "text": expected[-1]["text"] + each["text"]}
            elif each["text"]:
                expected.append({"kind": "text", "text": each["text"]})
        assert found == expected
        learnt = [unescape(turn["formatted"][s["start"] : s["end"]]) for s in turn["loss_spans"]]
        assert learnt == [p["text"] for p in expected if p["kind"] == "text"]


def test_attachments_are_recorded_in_order(spark):
    parts = [
        ("text", "look: ", None, None, None, None, None),
        ("image", None, "s3://a.png", 57, 28, None, None),
        ("audio", None, "b.wav", None, None, 1.5, None),
        ("document", None, "c.pdf", None, None, None, 2),
        ("text", "?", None, None, None, None, None),
    ]
    rows = [(1, 0, "user", parts, "kept"), (1, 1, "assistant", None, None)]
    messages = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {PART_TYPE}, formatted string")
    first, second = format_chats(messages).orderBy("turn").collect()
    assert [(a.number, a.kind, a.ref, a.tokens) for a in first.attachments] == [
        (1, "image", "s3://a.png", 3),
        (2, "audio", "b.wav", 38),
        (3, "document", "c.pdf", 2048),
    ]
    assert first.expanded_tokens == 2089 and first.loss_spans == []
    assert first.formatted[first.attachments[1].position :].startswith("\n<audio 2>\n")
    assert second.formatted == "### assistant\n\n</turn>\n"


def test_an_unknown_part_is_an_error():
    with pytest.raises(ValueError, match="video"):
        format_turn("user", [part("video")], learnt=False)


def test_digests_follow_the_turns_of_each_conversation(spark):
    rows = [(2, 1, "assistant", "b"), (2, 0, "user", None), (1, 0, None, "a\n"), (2, 1, "assistant", "b")]
    rows += [(3, turn, "assistant", "### " * 50) for turn in range(500)] + [(None, 0, "user", "x")]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(7)
    found = {row.conv_id: row for row in read_back_chats(format_chats(text_parts(messages))).collect()}
    assert set(found) == {1, 2, 3}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found[1][1:5] == (1, digest("\na\n\n"), 0, digest(""))
    assert found[2][1:5] == (3, digest("user\n\n" + "assistant\nb\n" * 2), 2, digest("bb"))
    assert found[3].n_turns == 500 and found[3].loss_chars == 100_000
    assert read_back_chats(format_chats(text_parts(messages.limit(0)))).isEmpty()
