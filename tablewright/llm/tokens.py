"""Byte-level BPE token ids of whole texts, with a cache of words."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How the vocabulary's own tokenizer splits text before it merges bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
MAX_CACHED_WORDS = 150_000
TEXTS_AT_ONCE = 200


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class WordCachedTokenizer:
    """Encodes texts word by word, remembering the ids of words seen before.

    The split pattern always parts a text before a single space that a visible
    character follows, so the ids of a text are those of its words in a row. A
    text with two spaces in a row is encoded as a whole. So is one that holds a token
    added to the vocabulary, such as the end-of-text mark, by the published tokenizer,
    whose file lies next to the ranks.
    """

    def __init__(self, ranks_path: str) -> None:
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, number in ranks.items():
            self.lengths[number] = len(token)
        self.words: dict[str, bytes] = {}
        self.published = Tokenizer.from_file(f"{os.path.splitext(ranks_path)[0]}.json")
        added = [token.content for token in self.published.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)) or "(?!)")

    def encode_whole(self, text: str) -> bytes:
        if self.added.search(text):
            ids = self.published.encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode unseen words in one call and part the ids where the words end."""
        if len(self.words) + len(words) > MAX_CACHED_WORDS:
            self.words.clear()
        joined = []
        for word in words:
            if word[:1] == " " and not word[-1].isspace():
                joined.append(word)
            else:
                self.words[word] = self.encode_whole(word)
        if joined:
            ids = np.array(self.encoding.encode_ordinary("".join(joined)), "<u4")
            ends = np.cumsum([len(word.encode()) for word in joined])
            cuts = 4 * (np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1)
            data, start = ids.tobytes(), 0
            for word, end in zip(joined, cuts.tolist()):
                self.words[word] = data[start:end]
                start = end

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit numbers."""
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts[start : start + TEXTS_AT_ONCE]
            parts = [
                None
                if "  " in text or "\0" in text or self.added.search(text)
                else text.replace(" ", "\0 ").split("\0")
                for text in some
            ]
            self.learn(set(chain.from_iterable(p for p in parts if p)).difference(self.words))
            for text, words in zip(some, parts):
                try:
                    yield b"".join(map(self.words.__getitem__, words))
                except (KeyError, TypeError):  # forgotten meanwhile, or not to be parted
                    yield self.encode_whole(text)


@lru_cache(maxsize=1)
def word_cached_tokenizer(ranks_path: str) -> WordCachedTokenizer:
    """One tokenizer for each Python process."""
    return WordCachedTokenizer(ranks_path)
