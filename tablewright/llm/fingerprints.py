"""Document fingerprints from content-defined chunks.

A rolling gear hash of the last bytes decides where a text is cut, so an insertion
moves the cuts near it and no others. A fingerprint is the set of the chunks'
digests, each with its chunk's length, and the share of a document that another
one holds is the length of the chunks they have in common.

Cuts are normalised: below the usual chunk size a cut needs more zero bits than
above it, which keeps chunk lengths close together.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.common import task_count

SHORTEST, USUAL, LONGEST = 16, 64, 512  # bytes in a chunk
STRICT = np.uint32(0xFE000000)  # one position in 128
EASY = np.uint32(0xF8000000)  # one position in 32
LENGTH_BITS = 12
GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([value]), seed=1) for value in range(256)], np.uint32
)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the gear values of the last 32 bytes, each shifted by its age."""
    hashes = GEAR[data]
    for age in (1, 2, 4, 8, 16):
        older = hashes[:-age] << np.uint32(age)
        hashes = hashes.copy()
        hashes[age:] += older
    return hashes


def chunk_ends(data: np.ndarray) -> list[int]:
    hashes = gear_hashes(data)
    easy = np.flatnonzero((hashes & EASY) == 0)
    strict = easy[(hashes[easy] & STRICT) == 0].tolist()
    easy = easy.tolist()
    ends, start, n = [], 0, len(data)
    i = j = 0
    while n - start > SHORTEST:
        i = bisect_left(strict, start + SHORTEST - 1, i)
        if i < len(strict) and strict[i] < start + USUAL:
            end = strict[i] + 1
        else:
            j = bisect_left(easy, start + USUAL, j)
            end = easy[j] + 1 if j < len(easy) else n
            end = min(end, start + LONGEST)
        if end >= n:
            break
        ends.append(end)
        start = end
    return [*ends, n]


def chunk_set(text: str) -> np.ndarray:
    """Sorted distinct chunks: 52 bits of digest, then 12 bits of length."""
    data = text.encode("utf-8", "surrogatepass")
    if not data:
        return np.zeros(0, np.uint64)
    chunks, start = [], 0
    for end in chunk_ends(np.frombuffer(data, np.uint8)):
        digest = xxhash.xxh3_64_intdigest(data[start:end])
        chunks.append(digest >> LENGTH_BITS << LENGTH_BITS | end - start)
        start = end
    return np.unique(np.array(chunks, np.uint64))


def to_text(chunks: np.ndarray) -> str:
    return base64.b64encode(chunks.astype(">u8").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), ">u8").astype(np.uint64)


def weight(chunks: np.ndarray) -> int:
    return int((chunks & np.uint64((1 << LENGTH_BITS) - 1)).sum())


def share_held(chunks: np.ndarray, other: np.ndarray) -> float:
    """Share of ``chunks``, by length, that ``other`` holds too. An empty set is held only by another."""
    if not len(chunks):
        return float(not len(other))
    return weight(np.intersect1d(chunks, other, assume_unique=True)) / weight(chunks)


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each whole text; a null text counts as empty, whose fingerprint is empty."""
    return pa.array([to_text(chunk_set(t.as_py() or "")) for t in texts], pa.string())


@F.arrow_udf(T.DoubleType())
def containment(fingerprints: pa.Array, others: pa.Array) -> pa.Array:
    """Share of the first document that the second one holds, from their fingerprints."""
    pairs = zip(fingerprints.to_pylist(), others.to_pylist())
    return pa.array([share_held(from_text(a or ""), from_text(b or "")) for a, b in pairs])


EDIT_TYPE = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_chars", T.LongType()),
        T.StructField("edited_sha256", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("edited_fingerprint", T.StringType()),
        T.StructField("near_edited", T.DoubleType()),
        T.StructField("near_next", T.DoubleType()),
    ]
)


def compare_with_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the row before it. Rows marked ``_before`` only stand before others."""
    last_text, last_chunks = "", chunk_set("")
    for batch in batches:
        rows = []
        names = ("doc_id", "text", "_before")
        for doc_id, text, before in zip(*(batch.column(name).to_pylist() for name in names)):
            text = text or ""
            chunks = chunk_set(text)
            if not before:
                replaced = len(text) // 3
                edited = text[: len(text) - replaced] + last_text[:replaced]
                edited_chunks = chunk_set(edited)
                rows.append(
                    {
                        "doc_id": doc_id,
                        "n_chars": len(text),
                        "edited_sha256": hashlib.sha256(
                            edited.encode("utf-8", "surrogatepass")
                        ).hexdigest(),
                        "fingerprint": to_text(chunks),
                        "edited_fingerprint": to_text(edited_chunks),
                        "near_edited": share_held(chunks, edited_chunks),
                        "near_next": share_held(chunks, last_chunks),
                    }
                )
            last_text, last_chunks = text, chunks
        yield pa.RecordBatch.from_pylist(rows, schema=EDIT_SCHEMA)


EDIT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and measure how much they share.

    The edit replaces the last third of the characters by the first as many of the
    next document in descending order of ``doc_id``; the last document is followed
    by the first. ``near_edited`` and ``near_next`` are the shares of the document
    found in its edited copy and in the next document. A null text counts as empty,
    a null ``doc_id`` as the smallest; rows with one ``doc_id`` follow each other in
    the order of their texts' hashes. A table of one row follows itself.

    The texts cross the network once: they are dealt out by ranges of ``doc_id``,
    and each range also gets the row that stands before its first one.
    """
    tasks = task_count(documents.sparkSession)
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    rows = documents.select(F.col("doc_id").cast("long"), "text", number.alias("_number"))
    steps = [k / tasks for k in range(1, tasks)]
    found = rows.select("_number").approxQuantile("_number", steps, 0.2 / tasks) if steps else []
    cuts = np.array(sorted(set(found)), np.float64)

    @F.arrow_udf(T.IntegerType())
    def range_of(numbers: pa.Array) -> pa.Array:
        at = np.searchsorted(cuts, numbers.to_numpy(zero_copy_only=False).astype(float))
        return pa.array(at.astype(np.int32))

    # One row for each range: its last number.
    last_of = {
        row["_part"]: row["_last"]
        for row in rows.select("_number", range_of("_number").alias("_part"))
        .groupBy("_part")
        .agg(F.max("_number").alias("_last"))
        .collect()
    }
    filled = sorted(last_of)
    follower = {last_of[part]: filled[(k + 1) % len(filled)] for k, part in enumerate(filled)}
    own = F.struct(range_of("_number").alias("part"), F.lit(False).alias("before"))
    places = F.array(own)
    if follower:
        pairs = [F.lit(x) for pair in follower.items() for x in pair]
        next_part = F.try_element_at(F.create_map(*pairs), F.col("_number")).cast("int")
        ahead = F.struct(next_part.alias("part"), F.lit(True).alias("before"))
        places = F.when(next_part.isNotNull(), F.array(own, ahead)).otherwise(places)
    dealt = (
        rows.withColumn("_place", F.explode(places))
        .select("doc_id", "text", "_number", "_place.part", F.col("_place.before").alias("_before"))
        .repartitionById(tasks, "part")
        .sortWithinPartitions("part", F.desc("_before"), "_number", F.xxhash64("text"))
    )
    return dealt.mapInArrow(compare_with_neighbours, EDIT_TYPE)
