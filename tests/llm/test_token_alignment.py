"""Token alignment against one walk along both tokenizers' tokens."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tablewright.llm import token_alignment
from tablewright.llm.token_alignment import add_agreement, align_texts

TEXTS = [
    "The cat sat on the mat.",
    "Übergrößenträger naïve 日本語 🙂 é",
    "  two  spaces\n\n\ttab <|endoftext|> </s> ",
    "unrecognisable antidisestablishmentarianism 1234567 " * 50,
    "▁ this sign stands for a space in one vocabulary",
    "a b　c​",
    "x",
    "",
    None,
    "The cat sat on the mat.",
]


def token_bytes():
    """Both tokenizers' tokens of a text as (id, bytes), from the published files."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    byte_of = {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}

    def a_tokens(text):
        ids = a.encode(f" {text}", add_special_tokens=False).ids
        return [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in ids]

    def b_tokens(text):
        pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
        return [
            (i, bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces
        ]

    return a_tokens, b_tokens


def spans(tokens):
    start = 0
    for number, part in tokens:
        yield number, start, start + len(part)
        start += len(part)


def expected_rows(texts):
    a_tokens, b_tokens = token_bytes()
    aligned = []
    for text in texts:
        a, b = (tokens(text) if text else [] for tokens in (a_tokens, b_tokens))
        whole = f" {text}".encode()
        if not all(b"".join(part for _, part in side) == whole for side in (a, b)):
            a = b = []
        a, b = list(spans(a)), list(spans(b))
        links = [(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e]
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [
            "|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b))
            for start, end in zip([0, *ends], ends)
        ]
        aligned.append((len(a), len(b), links, ";".join(groups), len(groups)))
    counts = Counter(link for row in aligned for link in row[2])
    best = {j: max(n for (_, k), n in counts.items() if k == j) for _, j in counts}
    return [
        (n_a, n_b, n, len(links), groups, sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links))
        for n_a, n_b, links, groups, n in aligned
    ]


@pytest.mark.parametrize("most_frequent, at_once", [(2**18, 1_000_000), (20, 30)])
def test_alignment_equals_brute_force(spark, monkeypatch, most_frequent, at_once):
    # The second case leaves most pairs to the join and aligns a text or two at a time.
    monkeypatch.setattr(token_alignment, "MOST_FREQUENT_PAIRS", most_frequent)
    monkeypatch.setattr(token_alignment, "CHARACTERS_AT_ONCE", at_once)
    rows = [(i % 9, text, "old") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(3)
    found = add_agreement(align_texts(docs)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"
    )
    expected = Counter((i % 9, a, b, n, *rest) for i, (a, b, n, *rest) in enumerate(expected_rows(TEXTS)))
    assert Counter(map(tuple, found.collect())) == expected


def test_no_texts(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert add_agreement(align_texts(docs)).collect()[0].count_sum == 0
    assert add_agreement(align_texts(docs.limit(0))).isEmpty()
