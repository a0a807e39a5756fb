"""Near-duplicate documents by circulant MinHash, confirmed on the full sets.

A document is the set of its five-word shingles. One permutation scatters the
shingles, a second one is shifted by one step for each coordinate of the
signature, and the minimum at each shift is a coordinate. Groups of coordinates
are buckets, and documents that share a bucket may be alike.

A bucket may hold thousands of copies, so its pairs aren't all compared. All its
members are compared with one leader. Distances between sets obey the triangle
inequality, so what is known about the leader settles nearly all other pairs. The
sets it leaves open are matched by their rarest shingles, which misses no link, and
compared in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.common import cut_lineage, join_hot_keys, likely_rows, set_aside
from tablewright.llm.components import connected_components

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 4  # two sets that share 3/4 meet in no band once in 200,000 times
BLOCK = 2048  # shingles handled at once
SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)
WORD_FACTORS = np.array(
    [xxhash.xxh64_intdigest(b"word", seed=k) | 1 for k in range(SHINGLE_WORDS)], np.uint64
)
BAND_FACTORS = np.array(
    [xxhash.xxh64_intdigest(b"band", seed=k) | 1 for k in range(ROWS)], np.uint64
)
BAND_NAMES = np.array(
    [xxhash.xxh64_intdigest(b"name", seed=k) for k in range(BANDS)], np.uint64
)

SKETCH_TYPE = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("node", T.LongType()),
        T.StructField("buckets", T.ArrayType(T.LongType())),
    ]
)


def permuted(values: np.ndarray) -> np.ndarray:
    """A fixed permutation of the unsigned 32-bit numbers."""
    values = values ^ (values >> np.uint32(16))
    values *= np.uint32(0x85EBCA6B)
    values ^= values >> np.uint32(13)
    values *= np.uint32(0xC2B2AE35)
    values ^= values >> np.uint32(16)
    return values


def mixed(values: np.ndarray) -> np.ndarray:
    """A fixed permutation of the unsigned 64-bit numbers."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles.

    Only A-Z is lower-cased, and only ASCII white space parts words. A text with
    fewer words than a shingle has one shingle, one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(len(words), SHINGLE_WORDS)
    count = len(words) - width + 1
    shingles = np.full(count, width, np.uint64)
    for k in range(width):
        shingles += mixed(hashes[k : k + count] * WORD_FACTORS[k])
    return np.unique(mixed(shingles))


def buckets_of(shingles: np.ndarray) -> np.ndarray:
    """The bucket of each band of the set's circulant signature."""
    scattered = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(SHIFTS), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(scattered), BLOCK):
        shifted = scattered[start : start + BLOCK, None] + SHIFTS
        lowest = np.minimum(lowest, permuted(shifted).min(axis=0))
    rows = mixed(lowest.reshape(BANDS, ROWS).astype(np.uint64) * BAND_FACTORS)
    return mixed(rows.sum(axis=1, dtype=np.uint64) + BAND_NAMES).view(np.int64)


def name_of(shingles: np.ndarray) -> int:
    """One signed 64-bit number for the whole set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


@F.arrow_udf(SKETCH_TYPE)
def sketch(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        shingles = shingle_set(text.as_py())
        if len(shingles):
            rows.append((len(shingles), name_of(shingles), buckets_of(shingles)))
        else:
            rows.append((0, None, None))
    sizes, names, buckets = zip(*rows) if rows else ((), (), ())
    return pa.StructArray.from_arrays(
        [
            pa.array(sizes, pa.int64()),
            pa.array(names, pa.int64()),
            pa.array(buckets, pa.list_(pa.int64())),
        ],
        SKETCH_TYPE.names,
    )


@F.arrow_udf(T.BinaryType())
def shingles_of(texts: pa.Array, nodes: pa.Array) -> pa.Array:
    """The shingles of each text if its set is the given node, else null."""
    sets = map(shingle_set, texts.to_pylist())
    named = [s.tobytes() if name_of(s) == n else None for s, n in zip(sets, nodes.to_pylist())]
    return pa.array(named, pa.binary())


@F.arrow_udf(T.ArrayType(T.LongType()))
def as_numbers(sets: pa.Array) -> pa.Array:
    return pa.array([np.frombuffer(s.as_py(), np.int64) for s in sets], pa.list_(pa.int64()))


@F.arrow_udf(T.LongType())
def shared_shingles(sets: pa.Array, others: pa.Array) -> pa.Array:
    counts = []
    for own, other in zip(sets, others):
        a, b = (np.frombuffer(s.as_py(), np.uint64) for s in (own, other))
        counts.append(len(np.intersect1d(a, b, assume_unique=True)))
    return pa.array(counts, pa.int64())


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``shared`` and ``either``, the sizes of intersection and union, to pairs (a, b).

    One ``a`` may have very many pairs, so they are dealt over 8 tasks. Its set is sent
    only to those that have some.
    """
    pairs = pairs.withColumn("_part", F.pmod(F.xxhash64("b"), F.lit(8)))
    own = sets.select(F.col("node").alias("b"), F.col("shingles").alias("_b"))
    lead = sets.select(F.col("node").alias("a"), F.col("shingles").alias("_a"))
    lead = pairs.select("a", "_part").distinct().join(lead, "a")
    rows = pairs.join(own, "b").join(lead, ["a", "_part"])
    shared = rows.select("a", "b", shared_shingles("_a", "_b").alias("shared"),
                         F.octet_length("_a").alias("_na"), F.octet_length("_b").alias("_nb"))
    return shared.select(
        "a", "b", "shared", ((F.col("_na") + F.col("_nb")) / 8 - F.col("shared")).alias("either")
    )


def links_in_cell(cell: pa.Table, percent: int) -> pa.Table:
    """Pairs of groups that a link joins, among the sets of one or two blocks.

    Sets of two blocks are compared across them, sets of one block with each other.
    """
    cell = cell.sort_by("block")
    blocks, groups = cell["block"].to_numpy(), cell["group"].to_numpy()
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in cell["shingles"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.r_[0, np.cumsum(sizes)]
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(codes.max() + 1, np.uint8)
    second = int(np.searchsorted(blocks, blocks[0], "right"))
    across = second < len(sets)
    found = set()
    for k in range(second if across else len(sets) - 1):
        others = second if across else k + 1
        own = codes[starts[k] : starts[k + 1]]
        marked[own] = 1
        hits = marked[codes[starts[others] :]]
        shared = np.add.reduceat(hits, starts[others:-1] - starts[others], dtype=np.int64)
        marked[own] = 0
        linked = 100 * shared >= percent * (sizes[k] + sizes[others:] - shared)
        for group in np.unique(groups[others:][linked & (groups[others:] != groups[k])]):
            found.add((int(groups[k]), int(group)))
    a, b = zip(*sorted(found)) if found else ((), ())
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def near_duplicate_groups(
    documents: DataFrame, text: str = "text", key: str = "doc_id", percent: int = 75
) -> DataFrame:
    """Group documents that are linked by near-duplicates.

    Two documents are linked if ``100 * shared >= percent * either`` holds for their
    shingle sets. Returns the documents without ``text``, with ``n_shingles``,
    ``component_id`` (the lowest ``key`` reachable by links) and ``kept``, true
    for the row that has it. Documents without words link with nothing. Columns with
    the new names are replaced. Rows with a null key are in groups but never name
    one unless all keys there are null. Of rows with the same key, each is kept or
    dropped like the others.
    """
    new = ("n_shingles", "component_id", "kept")
    documents, names = set_aside(documents.drop(*new), (text, key))
    others = [c for c in documents.columns if c != text]
    sketched = documents.select(*others, sketch(F.col(text)).alias("_s"))
    rows = cut_lineage(sketched.select(*others, "_s.*"))
    # Equal texts, of which there may be very many, are one node.
    nodes = rows.filter("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct(F.col(key).alias("key"), F.col("n_shingles").alias("n"),
                       F.col("buckets").alias("buckets"))).alias("_m")
    )
    nodes = cut_lineage(nodes.select("node", "_m.*"))
    members = nodes.select("node", "n", F.explode("buckets").alias("bucket"))
    leaders = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("_n"))
        .filter("_n > 1")
        .drop("_n")
    )
    members = cut_lineage(join_hot_keys(members, leaders, "bucket", salt_by=("node",), salts=8))
    led = members.filter("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b"))
    led = cut_lineage(led.distinct())

    # The texts of all nodes that share a bucket cross the network once, as sets.
    wanted = led.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = cut_lineage(wanted.join(nodes.select("node", F.col("key").alias(key)), "node"))
    texts = likely_rows(documents.select(key, text), wanted.select(key), key)
    sets = (
        texts.join(wanted, texts[key].eqNullSafe(wanted[key]))
        .select("node", shingles_of(text, "node").alias("shingles"))
        .groupBy("node")
        .agg(F.max("shingles").alias("shingles"))  # rows may share a key but not a text
    )
    sets = cut_lineage(sets)
    compared = cut_lineage(compare(led, sets))
    linked = F.lit(100) * F.col("shared") >= F.lit(percent) * F.col("either")
    links = compared.filter(linked).select("a", "b")
    groups = connected_components(links)

    loose = open_nodes(members, compared, groups, percent)
    between = cut_lineage(links_between_groups(loose, sets, percent))
    lowest = nodes.join(groups, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), "key"
    )
    if not between.isEmpty():
        joined = connected_components(between).select(
            F.col("node").alias("component"), F.col("component").alias("_joined")
        )
        lowest = join_hot_keys(lowest, joined, "component", "left", salt_by=("node",), salts=8)
        lowest = lowest.select("node", F.coalesce("_joined", "component").alias("component"), "key")
    lowest_keys = lowest.groupBy("component").agg(F.min("key").alias("component_id"))
    named = join_hot_keys(lowest, lowest_keys, "component", salt_by=("node",)).select(
        "node", "component_id"
    )
    named = cut_lineage(named)
    with_words = join_hot_keys(rows.filter("node IS NOT NULL"), named, "node", salt_by=(key,))
    without = rows.filter("node IS NULL").withColumn("component_id", F.col(key))
    result = with_words.select(*others, "n_shingles", "component_id").unionByName(
        without.select(*others, "n_shingles", "component_id")
    )
    kept = F.col(key).eqNullSafe(F.col("component_id"))
    return result.withColumn("kept", kept).withColumnsRenamed(names)


def open_nodes(
    members: DataFrame, compared: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Sets that may have a link to another group which no bucket's leader shows.

    Such a link needs a set outside the leader's group, and another one whose
    distance to the leader differs from its own by no more than a link allows.
    """
    most = 1 - percent / 100 + 1e-9
    known = compared.select(
        F.struct("a", "b").alias("_pair"), (1 - F.col("shared") / F.col("either")).alias("apart")
    )
    rows = members.filter("node != leader").withColumn("_pair", F.struct("leader", "node"))
    rows = rows.join(known, "_pair").drop("_pair")
    own = groups.select("node", F.col("component").alias("group"))
    lead = groups.select(F.col("node").alias("leader"), F.col("component").alias("_lead"))
    rows = rows.join(own, "node", "left")
    rows = join_hot_keys(rows, lead, "leader", how="left", salt_by=("node",), salts=8)
    group = F.coalesce("group", "node")
    outside = group != F.coalesce("_lead", "leader")
    rows = cut_lineage(
        rows.select("bucket", "node", "apart", group.alias("group"), outside.alias("outside"))
    )
    nearest = rows.filter("outside").groupBy("bucket").agg(F.min("apart").alias("_nearest"))
    rows = join_hot_keys(rows, nearest, "bucket", salt_by=("node",), salts=8)
    rows = rows.filter(F.col("outside") | (F.col("apart") >= F.col("_nearest") - most))
    return rows.select("node", "group").distinct()


def links_between_groups(
    nodes: DataFrame, sets: DataFrame, percent: int, block_shingles: int = 500_000
) -> DataFrame:
    """Pairs (a, b) of different groups that a link between two of their sets joins.

    If two sets of n shingles are linked, they share one of the n - ceil(n * percent /
    100) + 1 shingles that come first in any fixed order. Rarest first, sets that only
    have a common passage don't meet, however many there are.

    Sets are dealt into blocks of about ``block_shingles``, and each goes to the blocks
    that hold a set it may be linked with. The sets of two blocks are compared inside
    one task, so that only links leave it and never the pairs to compare.
    """
    shingles = sets.join(nodes, "node").select(
        "node", "group", (F.octet_length("shingles") / 8).cast("long").alias("n"),
        F.explode(as_numbers("shingles")).alias("shingle"),
    )
    common = shingles.groupBy("shingle").agg(F.count("*").alias("times")).filter("times > 1")
    repeated = join_hot_keys(shingles, common, "shingle", salt_by=("node",), salts=8)
    in_set = Window.partitionBy("node")
    # Shingles of one set alone come first and are left out, but they have their places.
    place = F.row_number().over(in_set.orderBy("times", "shingle"))
    place = place + F.col("n") - F.count("*").over(in_set)
    first = repeated.withColumn("_place", place).filter(
        F.col("_place") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    )
    first = cut_lineage(first.select("shingle", "node", "group", "n"))
    size = first.select("node", "n").distinct().agg(F.sum("n")).first()[0] or 0
    blocks = 1 + size // block_shingles
    first = first.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks)))
    places = (
        first.groupBy("shingle")
        .agg(F.sort_array(F.collect_set("block")).alias("blocks"),
             F.min("group").alias("_low"), F.max("group").alias("_high"))
        .filter("_low != _high")
        .select("shingle", "blocks")
    )
    met = join_hot_keys(first, places, "shingle", salt_by=("node",), salts=8)
    met = met.select("node", "group", "block", "blocks").distinct()
    met = met.select("node", "group", "block", F.explode("blocks").alias("other")).distinct()
    cell = F.least("block", "other") * blocks + F.greatest("block", "other")
    placed = met.select("node", "group", "block", cell.alias("cell")).join(sets, "node")
    return (
        placed.select("cell", "block", "group", "shingles")
        .groupBy("cell")
        .applyInArrow(lambda cell: links_in_cell(cell, percent), "a long, b long")
        .distinct()
    )
