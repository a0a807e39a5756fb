"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of one fixed, public vocabulary.
The probability of a word is the sum over all ways to write it as a row of
pieces, which a forward pass finds without listing them. A text gets the language
under which its words are likeliest.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.common import hash_sample

WORDS = re.compile(r"[^\W\d_]+")
WORD_START = "▁"
LONGEST_PIECE = 8
LONGEST_PART = 24  # longer words are scored in parts of this many characters
UNKNOWN = 1e-7  # probability of a character that no piece covers
MAX_CACHED_WORDS = 150_000
UNDETERMINED = "und"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_pieces(path: str) -> list[str]:
    """Lower-cased pieces of letters, with or without the mark of a word's start."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(k).lower() for k in range(model.get_piece_size())}
    return sorted(
        p for p in pieces if len(p) <= LONGEST_PIECE and p.lstrip(WORD_START).isalpha()
    )


class PieceTable:
    """Finds the numbers of all pieces in many words at once, by hashes of their characters."""

    BITS = 20

    def __init__(self, pieces: list[str]) -> None:
        self.size = len(pieces)
        self.tables: list[tuple[np.uint64, np.ndarray, np.ndarray]] = []
        left = [(self.hash_of(piece), number) for number, piece in enumerate(pieces)]
        multiplier = 0x9E3779B97F4A7C15
        while left:  # pieces whose slot is taken go to a further table
            hashes = np.zeros(1 << self.BITS, np.uint64)
            numbers = np.full(1 << self.BITS, self.size, np.int32)
            later = []
            for value, number in left:
                slot = (value * multiplier & (1 << 64) - 1) >> 64 - self.BITS
                if numbers[slot] == self.size:
                    hashes[slot], numbers[slot] = value, number
                else:
                    later.append((value, number))
            self.tables.append((np.uint64(multiplier), hashes, numbers))
            left, multiplier = later, multiplier * 0xD1342543DE82EF95 % (1 << 64) | 1

    @staticmethod
    def hash_of(piece: str) -> int:
        value = 0
        for character in piece:
            value = (value * 1_000_003 + ord(character) + 1) & (1 << 64) - 1
        return value

    def find(self, characters: np.ndarray) -> list[np.ndarray]:
        """For each piece length, the number of the piece that starts at each place, or ``size``."""
        found = []
        hashes = np.zeros(characters.shape, np.uint64)
        for length in range(1, LONGEST_PIECE + 1):
            width = characters.shape[1] - length + 1
            if width < 1:
                break
            hashes = hashes[:, :width] * np.uint64(1_000_003) + characters[:, length - 1 :]
            numbers = np.full(hashes.shape, self.size, np.int32)
            for multiplier, known, table in self.tables:
                slots = (hashes * multiplier) >> np.uint64(64 - self.BITS)
                numbers = np.where(known[slots] == hashes, table[slots], numbers)
            found.append(numbers)
        return found


def character_table(words: list[str], length: int) -> np.ndarray:
    """Code points plus one of words of one length, a row for each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes.reshape(-1, length).astype(np.uint64) + np.uint64(1)


def forward(found: list[np.ndarray], chances: np.ndarray, length: int) -> list[np.ndarray]:
    """Probability of the first k characters, summed over segmentations, for each k and language.

    ``chances`` has a row for each piece and a last row of zeros for "no piece".
    """
    sums = [np.ones((len(found[0]), chances.shape[1]))]
    for end in range(1, length + 1):
        total = sums[end - 1] * UNKNOWN
        for size in range(1, min(end, len(found)) + 1):
            total += sums[end - size] * chances[found[size - 1][:, end - size]]
        sums.append(total)
    return sums


def backward(found: list[np.ndarray], chances: np.ndarray, length: int) -> list[np.ndarray]:
    """Probability of the characters from k on, summed over segmentations."""
    sums = [np.ones((len(found[0]), chances.shape[1]))]
    for start in range(length - 1, -1, -1):
        total = sums[0] * UNKNOWN
        for size in range(1, min(length - start, len(found)) + 1):
            total += sums[size - 1] * chances[found[size - 1][:, start]]
        sums.insert(0, total)
    return sums


def parts_of(word: str) -> list[str]:
    marked = WORD_START + word
    return [marked[k : k + LONGEST_PART] for k in range(0, len(marked), LONGEST_PART)]


def by_length(words: list[str]) -> dict[int, list[int]]:
    groups: dict[int, list[int]] = {}
    for k, word in enumerate(words):
        groups.setdefault(len(word), []).append(k)
    return groups


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: list[str]
    chances: np.ndarray  # pieces and a last row of zeros, by languages
    table: PieceTable = field(init=False, repr=False)
    known: dict[str, int] = field(default_factory=dict, repr=False)
    scores: np.ndarray = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.table = PieceTable(self.pieces)
        self.scores = np.zeros((0, len(self.languages)))

    def __reduce__(self):
        return LanguageModel, (self.languages, self.pieces, self.chances)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        parts = [(k, part) for k, word in enumerate(words) for part in parts_of(word)]
        owners = np.array([k for k, _ in parts])
        result = np.zeros((len(words), len(self.languages)))
        for length, at in by_length([part for _, part in parts]).items():
            for start in range(0, len(at), 20_000):
                some = at[start : start + 20_000]
                found = self.table.find(character_table([parts[k][1] for k in some], length))
                sums = forward(found, self.chances, length)[length]
                np.add.at(result, owners[some], np.log(sums))
        return result

    def text_scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each text in each language, and its number of words."""
        words = [WORDS.findall(text.lower()) for text in texts]
        unseen = list(set().union(*words).difference(self.known)) if words else []
        if len(self.known) + len(unseen) > MAX_CACHED_WORDS:
            self.known, self.scores = {}, self.scores[:0]
            unseen = list(set().union(*words))
        if unseen:
            self.known.update(zip(unseen, range(len(self.known), len(self.known) + len(unseen))))
            self.scores = np.concatenate([self.scores, self.word_scores(unseen)])
        counts = np.array([len(w) for w in words], np.int64)
        totals = np.zeros((len(texts), len(self.languages)))
        for k, own in enumerate(words):
            if own:
                at = np.fromiter(map(self.known.__getitem__, own), np.int64, len(own))
                totals[k] = self.scores[at].sum(axis=0)
        return totals, counts


def fit(
    languages: list[str], words: list[dict[str, int]], pieces: list[str], rounds: int = 4
) -> LanguageModel:
    """Piece probabilities by expectation maximisation over the words of each language."""
    model = LanguageModel(languages, pieces, np.zeros((len(pieces) + 1, len(languages))))
    for k, counts in enumerate(words):
        parts: dict[str, int] = {}
        for word, n in counts.items():
            for part in parts_of(word):
                parts[part] = parts.get(part, 0) + n
        names = list(parts)
        chances = np.full((len(pieces) + 1, 1), 1 / len(pieces))
        chances[-1] = 0
        located = []
        for length, at in by_length(names).items():
            found = model.table.find(character_table([names[i] for i in at], length))
            located.append((length, found, np.array([parts[names[i]] for i in at], float)))
        for _ in range(rounds):
            expected = np.full(len(pieces) + 1, 0.01)
            for length, found, times in located:
                before = forward(found, chances, length)
                after = backward(found, chances, length)
                scale = times / before[length][:, 0]
                for size, numbers in enumerate(found, 1):
                    for start in range(length - size + 1):
                        at = numbers[:, start]
                        share = before[start][:, 0] * chances[at, 0] * after[start + size][:, 0]
                        expected += np.bincount(at, share * scale, len(expected))
            expected[-1] = 0
            chances = (expected / expected.sum())[:, None]
        model.chances[:, k] = chances[:, 0]
    return model


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    key: str = "doc_id",
    vocabulary: str | None = None,
    texts_per_language: int = 400,
    words_per_language: int = 20_000,
) -> LanguageModel:
    """Fit piece probabilities to labelled texts.

    Uses the ``texts_per_language`` texts with the lowest key hash for each
    language, and the ``words_per_language`` most frequent words in them. Rows
    without a text or a language are ignored.
    """
    labelled = labelled.dropna(subset=[language, text])
    chosen = hash_sample(labelled.select(key, language), language, texts_per_language, key)
    texts = labelled.join(F.broadcast(chosen.select(key).distinct()), key)
    words = texts.select(
        F.col(language).alias("language"),
        F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), F.lit(1))).alias("word"),
    )
    counted = frequent_words(words, words_per_language).collect()
    languages = sorted({row["language"] for row in counted})
    tables: dict[str, dict[str, int]] = {name: {} for name in languages}
    for row in counted:
        tables[row["language"]][row["word"]] = row["count"]
    pieces = read_pieces(vocabulary or default_vocabulary())
    return fit(languages, [tables[name] for name in languages], pieces)


def frequent_words(words: DataFrame, per_language: int) -> DataFrame:
    order = Window.partitionBy("language").orderBy(F.desc("count"), "word")
    ranked = words.groupBy("language", "word").count().withColumn("_n", F.row_number().over(order))
    return ranked.filter(F.col("_n") <= per_language).drop("_n")


PREDICTION = T.StructType(
    [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
)


def predict_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language given the text.

    Null texts and texts without a letter get ``und`` and 0. Columns with the new
    names are replaced; all rows and other columns stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        names, chances = [], []
        rows = [t or "" for t in texts.to_pylist()]
        for start in range(0, len(rows), 500):
            totals, counts = model.text_scores(rows[start : start + 500])
            if not model.languages:
                counts = counts * 0
            for scores, n in zip(totals, counts):
                best = int(scores.argmax()) if n else -1
                names.append(model.languages[best] if n else UNDETERMINED)
                chances.append(1 / np.exp(scores - scores[best]).sum() if n else 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(chances, pa.float64())], ["lang_pred", "score"]
        )

    others = [c for c in documents.columns if c not in ("lang_pred", "score") or c == text]
    predicted = documents.select(*others, predict(F.col(text)).alias("_predicted"))
    return predicted.select(*others, "_predicted.*")
