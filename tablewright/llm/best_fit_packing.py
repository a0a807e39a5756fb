"""Packing documents into training sequences of a fixed number of tokens.

Only the length of a piece matters for where it fits, and there are at most
``capacity`` lengths. So Spark counts the pieces of each length, a search over
those few counts decides how sequences are filled, and Spark deals the pieces of
each length out over the places planned for that length.

The search is bin completion: it takes the longest piece left, lists the fillings
of the room beside it that no other filling dominates, and tries the tightest
first. The first descent is thus a best-fit solution. Further descents must beat
it, and a branch ends as soon as its waste rules that out.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.common import cut_lineage, task_count
from tablewright.llm.tokens import default_ranks, word_cached_tokenizer

PIECES_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids_crc32", T.LongType()),
        ]
    )
)
PLACE_TYPE = T.StructType(
    [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
)
PIECE_COLUMNS = ("piece", "start", "length", "ids_crc32", "sequence_id", "offset")


@dataclass(frozen=True)
class Filling:
    """``times`` sequences, each holding pieces of these lengths in this order."""

    lengths: tuple[int, ...]
    times: int


def fillings_beside(counts: np.ndarray, longest: int, capacity: int, width: int = 4) -> list:
    """Undominated fillings of the room beside a piece of length ``longest``, tightest first.

    A filling starts with one or two pieces and is completed with the largest
    that still fit. One that another filling could replace piece by piece, with
    longer pieces, is dominated and left out.
    """
    room = capacity - longest
    left = counts.copy()
    left[longest] -= 1
    lengths = np.flatnonzero(left[: room + 1])
    if not len(lengths):
        return [()]
    if lengths[-1] == room:
        return [(room,)]  # it dominates every other filling
    first = lengths[::-1]
    none_or = np.concatenate([[0], lengths])
    beside = np.searchsorted(lengths, room - first, side="right")
    second = none_or[beside]
    twice = (second == first) & (left[first] < 2)
    second = np.where(twice, none_or[np.maximum(beside - 1, 0)], second)
    order = np.argsort(room - first - second, kind="stable")[: 4 * width]
    found: list[tuple[int, ...]] = []
    for a, b in zip(first[order].tolist(), second[order].tolist()):
        chosen = [a, b] if b else [a]
        gap = room - a - b
        while gap >= lengths[0]:
            fits = lengths[: np.searchsorted(lengths, gap, side="right")][::-1]
            fits = (int(n) for n in fits if left[n] > chosen.count(n))
            if not (n := next(fits, 0)):
                break
            chosen.append(n)
            gap -= n
        found.append(tuple(sorted(chosen, reverse=True)))
    found = sorted(set(found), key=lambda f: (-sum(f), len(f), [-n for n in f]))
    kept: list[tuple[int, ...]] = []
    for filling in found:
        if not any(
            len(other) >= len(filling) and all(a <= b for a, b in zip(filling, other))
            for other in kept
        ):
            kept.append(filling)
    return kept[:width]


def fewest_possible(counts: np.ndarray, capacity: int) -> int:
    """No packing needs fewer sequences: by total length, and by pieces over half of one."""
    lengths = np.arange(len(counts))
    over_half = counts[capacity // 2 + 1 :].sum()
    return int(max(-(-int((lengths * counts).sum()) // capacity), over_half))


def plan_fillings(counts: np.ndarray, capacity: int, max_nodes: int = 20_000) -> list[Filling]:
    """Fillings that use up ``counts`` (pieces by length) in as few sequences as found.

    The search ends when the lower bound is met, when no branch is left, or after
    ``max_nodes`` fillings tried. It then returns the best complete solution.
    """
    counts = np.asarray(counts, np.int64).copy()
    bound = fewest_possible(counts, capacity)
    total = int((np.arange(len(counts)) * counts).sum())
    best: list[Filling] = []
    fewest = int(counts.sum()) + 1
    path: list[Filling] = []
    used = waste = nodes = 0

    def choices() -> Iterator[tuple[int, ...]]:
        longest = int(np.flatnonzero(counts)[-1])
        return iter([(longest, *f) for f in fillings_beside(counts, longest, capacity)])

    if not counts.any():
        return []
    open_choices = [choices()]
    while open_choices:
        lengths = next(open_choices[-1], None) if nodes < max_nodes or not best else None
        if lengths is None:
            open_choices.pop()
            if path:
                undone = path.pop()
                used -= undone.times
                waste -= undone.times * (capacity - sum(undone.lengths))
                np.add.at(counts, list(undone.lengths), undone.times)
            continue
        nodes += 1
        needed = {n: lengths.count(n) for n in set(lengths)}
        times = min(int(counts[n]) // k for n, k in needed.items())
        lost = times * (capacity - sum(lengths))
        if best and waste + lost > (fewest - 1) * capacity - total:
            continue  # too much waste to need fewer sequences than the best so far
        for n, k in needed.items():
            counts[n] -= k * times
        path.append(Filling(lengths, times))
        used += times
        waste += lost
        if counts.any():
            open_choices.append(choices())
            continue
        if used < fewest:
            best, fewest = list(path), used
        if fewest <= bound:
            break
        open_choices.append(iter(()))  # a leaf: step back from it
    return best


def places(fillings: list[Filling]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the pieces of each length go, in the order of (length, first rank).

    The k-th piece of a length belongs to the last entry whose key isn't above
    ``length << 40 | k``. Its sequence is the entry's base plus ``k``.
    """
    ranks: dict[int, int] = {}
    rows = []
    sequence = 0
    for filling in fillings:
        offset = 0
        for length in filling.lengths:
            rank = ranks.get(length, 0)
            rows.append(((length << 40) + rank, sequence - rank, offset))
            ranks[length] = rank + filling.times
            offset += length
        sequence += filling.times
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def cut_pieces(ids: bytes, capacity: int) -> list[dict]:
    """Pieces of at most ``capacity`` tokens. Only the first may be shorter."""
    n = len(ids) // 4
    first = n % capacity or capacity
    starts = [0, *range(first, n, capacity)]
    return [
        {
            "piece": k,
            "start": start,
            "length": end - start,
            "ids_crc32": zlib.crc32(ids[4 * start : 4 * end]),
        }
        for k, (start, end) in enumerate(zip(starts, [*starts[1:], n]))
    ]


def tokenized_pieces(
    documents: DataFrame, text: str, capacity: int, end_id: int, ranks_path: str
) -> DataFrame:
    """One row for each piece of each document, with the document's other columns."""
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf(PIECES_TYPE)
    def pieces(texts: pa.Array) -> pa.Array:
        encoded = word_cached_tokenizer(ranks_path).encode_batch(
            [t or "" for t in texts.to_pylist()]
        )
        rows = [cut_pieces(ids + end, capacity) for ids in encoded]
        fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]
        return pa.array(rows, pa.list_(pa.struct([*fields, ("ids_crc32", pa.int64())])))

    others = [c for c in documents.columns if c != text and c not in PIECE_COLUMNS]
    rows = documents.select(*others, F.explode(pieces(F.col(text))).alias("_piece"))
    return rows.select(*others, "_piece.*")


def pack_documents(
    documents: DataFrame,
    text: str = "text",
    capacity: int = 1024,
    end_id: int = 2,
    ranks_path: str | None = None,
) -> DataFrame:
    """Pack every document into as few sequences of at most ``capacity`` tokens as found.

    A document is its token ids followed by ``end_id``; a null or empty text is
    ``end_id`` alone. Only documents longer than ``capacity`` are cut. The result
    has a row for each piece: the document's columns without ``text``, and where
    the piece starts in the document (``start``), its ``length``, the crc32 of its
    ids as little-endian unsigned 32-bit numbers, and its ``offset`` in sequence
    ``sequence_id``. Columns with those names are replaced. Repeated rows are
    packed each for itself. An empty table gives an empty result.
    """
    pieces = cut_lineage(
        tokenized_pieces(documents, text, capacity, end_id, ranks_path or default_ranks())
    )
    others = [c for c in pieces.columns if c not in PIECE_COLUMNS]
    lanes = task_count(documents.sparkSession)
    lane = F.pmod(F.xxhash64(*pieces.columns), F.lit(lanes))
    pieces = pieces.withColumn("_lane", lane)

    # A length may be that of a third of all pieces, so each is numbered in lanes.
    by_lane = pieces.groupBy("length", "_lane").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_lane").rowsBetween(
        Window.unboundedPreceding, -1
    )
    lane_starts = by_lane.select(
        "length", "_lane", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")
    )
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_lane.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        counts[row["length"]] = row["n"]  # at most one row for each possible length
    keys, bases, offsets = places(plan_fillings(counts, capacity))

    @F.arrow_udf(PLACE_TYPE)
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        rank = ranks.to_numpy(zero_copy_only=False)
        wanted = (lengths.to_numpy(zero_copy_only=False) << 40) + rank
        at = np.searchsorted(keys, wanted, side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(bases[at] + rank), pa.array(offsets[at])], ["sequence_id", "offset"]
        )

    orderable = [c for c in ("doc_id", "piece", "start", "ids_crc32") if c in pieces.columns]
    in_lane = Window.partitionBy("length", "_lane").orderBy(*orderable)
    numbered = pieces.withColumn("_rank", F.row_number().over(in_lane) - 1).join(
        lane_starts, ["length", "_lane"]
    )
    placed = numbered.withColumn("_place", place("length", F.col("_first") + F.col("_rank")))
    return placed.select(
        *others, "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset"
    )
