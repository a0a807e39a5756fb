"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled texts: one of ordinary text,
and one that also holds the words of toxic texts whose stems set these apart. A stem
is judged by evidence and not by its share of all toxic texts, so languages with few
texts have theirs, too. A word that the toxic
dictionary compresses much better than the ordinary one is a sign of toxicity.
Each window is one word within fixed ordinary text, because words repeat, so their
lengths can be remembered, and a compressor needs some room around a match. How
many bytes count as much better, and what a number of such words says about a
document, is calibrated on texts that the dictionaries haven't seen.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.common import hash_sample

LEVEL = 14  # it can refer to every place in a dictionary, which the fastest levels cannot
ORDINARY_WORDS = 8000
CONTEXT_WORDS = 5
MAX_CACHED_WORDS = 150_000
STEM_LETTERS = range(4, 16)
MOST_WORDS = 3  # of one stem in one text that are told apart


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """A compressor with a fixed dictionary that writes no headers."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        LEVEL,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)


@dataclass
class ToxicityModel:
    ordinary: bytes  # dictionary of ordinary words
    toxic: bytes  # the same words and those that set toxic text apart
    context: bytes  # stands before and behind each word
    least_saving: int = 4  # bytes from which a word is a sign
    weights: tuple[float, ...] = (-20.0, 0.0, 0.0, 0.0, 0.0)
    savings: dict[bytes, int] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        self.by_ordinary = compressor(self.ordinary)
        self.by_toxic = compressor(self.toxic)

    def __reduce__(self):
        return ToxicityModel, (
            self.ordinary, self.toxic, self.context, self.least_saving, self.weights
        )

    def text_savings(self, text: str) -> list[int]:
        """For each word, the bytes that the toxic dictionary saves over the ordinary one."""
        words = text.encode("utf-8", "surrogatepass").split()
        for word in set(words).difference(self.savings):
            if len(self.savings) >= MAX_CACHED_WORDS:
                self.savings.clear()
            window = self.context + word + self.context
            self.savings[word] = len(self.by_ordinary.compress(window)) - len(
                self.by_toxic.compress(window)
            )
        try:
            return list(map(self.savings.__getitem__, words))
        except KeyError:  # some were forgotten on the way
            return [self.saving(word) for word in words]

    def saving(self, word: bytes) -> int:
        window = self.context + word + self.context
        return len(self.by_ordinary.compress(window)) - len(self.by_toxic.compress(window))

    def score(self, savings: list[int]) -> float:
        """Probability that the text is toxic."""
        x = signs(savings, self.least_saving)
        return 1 / (1 + math.exp(-float(np.clip(np.dot(self.weights, x), -50, 50))))


def signs(savings: list[int], least: int) -> tuple[float, ...]:
    """What the calibration looks at: a constant, and the number and rate of signs.

    Both are also given with words that save one byte less, as short words save little.
    """
    found = [1.0]
    for bytes_saved in (least, least - 1):
        n = sum(saving >= bytes_saved for saving in savings)
        found += [math.log1p(n), math.log1p(1000 * n / max(1, len(savings)))]
    return tuple(found)


def logistic_weights(x: np.ndarray, y: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of a damped logistic regression, and its mean loss with the damping."""
    damping = 0.01

    def loss(weights: np.ndarray) -> float:
        margin = np.where(y == 1, 1, -1) * (x @ weights)
        return float((share * np.logaddexp(0, -margin)).sum() + damping * weights @ weights / 2)

    weights, lost = np.zeros(x.shape[1]), loss(np.zeros(x.shape[1]))
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (y - p)) - damping * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + damping * np.eye(x.shape[1])
        step = np.linalg.solve(curve, slope)
        while loss(weights + step) > lost and np.abs(step).max() > 1e-6:
            step /= 2
        if np.abs(step).max() <= 1e-6:
            break
        weights, lost = weights + step, loss(weights + step)
    return weights, lost / share.sum()


def stems(word: bytes) -> list[bytes]:
    """The beginnings of a word, shortest first, and the word."""
    letters = word.decode("utf-8", "surrogatepass")
    beginnings = [letters[:n] for n in STEM_LETTERS if n < len(letters)]
    return [*(b.encode("utf-8", "surrogatepass") for b in beginnings), word]


def stem_spread(texts: list[str]) -> Counter:
    """For each stem and number up to ``MOST_WORDS``, the texts with so many words of that stem.

    A word counts once for each word it follows. Copies are left out as in ``word_spread``.
    """
    holding: Counter = Counter()
    pairs: set[tuple[bytes, bytes]] = set()
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").split()
        own = set(zip([b"", *words], words))
        if 2 * len(own & pairs) <= len(own):
            found = Counter(stem for _, word in own for stem in stems(word))
            for stem, n in found.items():
                holding.update((stem, k) for k in range(1, min(n, MOST_WORDS) + 1))
        pairs |= own
    return holding


def evidence(in_toxic: int, in_ordinary: int, share: float) -> float:
    """How unlikely it is, in nats, that so many of the texts with a stem are toxic by chance.

    ``share`` is the share of toxic ones among all texts.
    """
    n = in_toxic + in_ordinary
    if in_toxic <= share * n:
        return 0.0
    rest = in_ordinary * math.log(in_ordinary / n / (1 - share)) if in_ordinary else 0.0
    return in_toxic * math.log(in_toxic / n / share) + rest


def word_spread(texts: list[str]) -> Counter:
    """For each word, the texts that hold it or the words it follows, whichever are fewer.

    So a word repeated in one text doesn't count much. A text made up by more than
    half of what earlier ones held is taken for a copy and not counted again.
    """
    holding: Counter = Counter()
    pairs: set[tuple[bytes, bytes]] = set()
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").split()
        own = set(zip([b"", *words], words))
        if 2 * len(own & pairs) <= len(own):
            holding.update(set(words))
        pairs |= own
    following = Counter(word for _, word in pairs)
    return Counter({word: min(n, following[word]) for word, n in holding.items()})


def build_dictionaries(learn_toxic: list[str], learn_ordinary: list[str]) -> ToxicityModel:
    """Dictionaries of both kinds of text, not calibrated yet."""
    in_toxic, in_ordinary = stem_spread(learn_toxic), stem_spread(learn_ordinary)
    share = len(learn_toxic) / max(1, len(learn_toxic) + len(learn_ordinary))
    # With so many stems tried, less evidence would come up by chance.
    least = math.log(max(1, len(in_toxic)))
    apart: dict[bytes, float] = {}
    for (stem, k), n in in_toxic.items():
        found = evidence(n, in_ordinary[stem, k], share)
        if n > 2 and found > max(least, apart.get(stem, 0)):
            apart[stem] = found
    toxic_words = {w for t in learn_toxic for w in t.encode("utf-8", "surrogatepass").split()}
    chosen = sorted(w for w in toxic_words if not apart.keys().isdisjoint(stems(w)))
    # The ends of these words are in both dictionaries, so only the stems make a difference.
    ends = {w[len(next(stem for stem in stems(w) if stem in apart)) :] for w in chosen}
    chosen += sorted(apart, key=lambda w: (apart[w], w))
    spread = word_spread(learn_ordinary)
    common = [w for w, _ in sorted(spread.items(), key=lambda x: (-x[1], x[0]))]
    common = [w for w in common if apart.keys().isdisjoint(stems(w))]
    common = common[:ORDINARY_WORDS][::-1]  # the nearest words are the cheapest to refer to
    context = b" " + b" ".join(common[-CONTEXT_WORDS:]) + b" "
    base = b" ".join(sorted(ends) + common)
    # A dictionary needs at least eight bytes.
    filler = b" " * 8
    return ToxicityModel(
        filler + base + context, filler + base + b" " + b" ".join(chosen) + context, context
    )


def fit(toxic: list[str], ordinary: list[str], toxic_share: float) -> ToxicityModel:
    """Build dictionaries from all texts.

    What their savings say about a text is calibrated with dictionaries of either half of
    the texts, each on the half that it hasn't seen.
    """
    model = build_dictionaries(toxic, ordinary)
    if len(toxic) < 2 or len(ordinary) < 2:
        return model
    savings, labels = [], []
    for seen, unseen in ((0, 1), (1, 0)):
        half = build_dictionaries(toxic[seen::2], ordinary[seen::2])
        for label, texts in ((1, toxic[unseen::2]), (0, ordinary[unseen::2])):
            savings += map(half.text_savings, texts)
            labels += [label] * len(texts)
    y = np.array(labels, float)
    share = np.where(y == 1, toxic_share / y.sum(), (1 - toxic_share) / (1 - y).sum()) * len(y)
    best = math.inf
    for least in range(2, 9):
        x = np.array([signs(s, least) for s in savings])
        weights, loss = logistic_weights(x, y, share)
        if loss < best:
            best, model.least_saving, model.weights = loss, least, tuple(weights.tolist())
    return model


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    text: str = "text",
    label: str = "toxic",
    key: str = "doc_id",
    texts_per_label: int = 1500,
) -> ToxicityModel:
    """Fit the model to the ``texts_per_label`` labelled texts with the lowest key hash for either label.

    The sample is drawn from ``labels`` alone, and one pass over ``documents`` then picks
    its texts, so no text is shuffled. Labels that are null count for nothing, and neither
    do sampled texts that are null or missing. How common toxic texts are is counted over
    all labels. Without texts of both labels, every text scores close to 0.
    """
    labels = labels.select(key, label).dropna()
    counts = {row[label]: row["count"] for row in labels.groupBy(label).count().collect()}
    chosen = hash_sample(labels, label, texts_per_label, key).dropDuplicates([key])
    texts = documents.select(key, text).dropna().join(F.broadcast(chosen), key)
    found = texts.groupBy(text).agg(F.min(F.struct(F.xxhash64(key), key, label)).alias("first"))
    rows = found.select(text, "first.*").orderBy(F.xxhash64(key), key).collect()
    toxic = [row[text] for row in rows if row[label] == 1]
    ordinary = [row[text] for row in rows if row[label] == 0]
    share = counts.get(1, 0) / max(1, counts.get(1, 0) + counts.get(0, 0))
    return fit(toxic, ordinary, min(max(share, 0.001), 0.999))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``predicted``, 1 from 0.7 on.

    Null and empty texts hold no signs and score like any text without one.
    Columns with the new names are replaced; all rows and other columns stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        found = (model.text_savings(text.as_py() or "") for text in texts)
        return pa.array([model.score(savings) for savings in found], pa.float64())

    others = [c for c in documents.columns if c not in ("score", "predicted") or c == text]
    scored = documents.select(*others, score(F.col(text)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
