"""Aligns the tokens that two tokenizers make of the same texts, in Arrow columns.

Both tokenizers cover the same bytes of a text, so a place is named by its document and
byte offset. A batch of texts becomes two flat columns of ids with the document of each;
cumulative token lengths within a document give the tokens' ends. A full join of both
columns on (document, end) cuts the text into its smallest spans. Each span lies in one
token of either side, which links the two; where both have an end, a group is complete.

How often an id pair is linked is counted in each task with a grouped Arrow table, and
Spark adds the counts up. Pairs that hold a certain share of all links can only be few, so
these are sent to every task; documents are joined to the counts of all others.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.common import cut_lineage
from tablewright.llm.tokens import SPLIT_PATTERN

# Characters of text that are aligned at once in a task.
CHARACTERS_AT_ONCE = 1_000_000
# A pair with one link in this many is frequent, so there are no more frequent pairs than this.
MOST_FREQUENT_PAIRS = 2**18
# An id pair as one number.
B_IDS = 2**20

ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "pairs array<long>, links array<long>"
)


class TokenizerPair:
    """Byte-level BPE from a file of ranks (A) and a sentencepiece model (B), with their tokens' bytes."""

    def __init__(self, ranks_path: str, model_path: str) -> None:
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=model_path)
        by_id = {number: token for token, number in ranks.items()}
        self.a_bytes = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())
        self.b_bytes = pa.array(map(self.piece_bytes, range(self.b.get_piece_size())), pa.large_binary())

    def piece_bytes(self, number: int) -> bytes:
        piece = self.b.id_to_piece(number)
        if self.b.is_byte(number):
            return bytes([int(piece[3:-1], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[pa.Array, pa.Array]:
        """Ids of a space and each text by A, and of each text by B, which adds the space itself."""
        ids = pa.large_list(pa.int32())
        a = [self.a.encode_ordinary(f" {text}") for text in texts]
        return pa.array(a, ids), pa.array(self.b.encode(texts, num_threads=1), ids)


@lru_cache(maxsize=1)
def tokenizer_pair(folder: str) -> TokenizerPair:
    """The pair for one folder of vocabulary files, once for each Python process."""
    return TokenizerPair(f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")


def token_ends(ids: pa.Array, token_bytes: pa.Array) -> pa.Table:
    """One row for each token: its document's row, its end in bytes there, and its id."""
    flat = pc.list_flatten(ids)
    parents = pc.list_parent_indices(ids)
    sizes = pc.binary_length(pc.take(token_bytes, flat))
    through = pc.cumulative_sum(pc.cast(sizes, pa.int64())).to_numpy()
    # Within a document, sums start anew: take off what came before its first token.
    firsts = ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()
    before = np.concatenate([[0], through])[firsts]
    ends = pc.subtract(pa.array(through), pc.take(pa.array(before), parents))
    return pa.table({"doc": parents, "end": ends, "id": flat})


def same_bytes(spaced: pa.Array, ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """Whether a document's tokens, joined, are a space and its text, as in ``spaced``."""
    pieces = pa.LargeListArray.from_arrays(ids.offsets, pc.take(token_bytes, ids.values))
    return pc.equal(pc.binary_join(pieces, pa.scalar(b"", pa.large_binary())), spaced)


def smallest_spans(a: pa.Table, b: pa.Table) -> pa.Table:
    """What lies between neighbouring token ends: ``a`` and ``b`` are the ids of tokens that end
    with the span, ``in_a`` and ``in_b`` those of the tokens that it lies in."""
    keys = ["doc", "end"]
    spans = a.rename_columns([*keys, "a"]).join(
        b.rename_columns([*keys, "b"]), keys, join_type="full outer", use_threads=False
    )
    spans = spans.sort_by([(key, "ascending") for key in keys]).combine_chunks()
    for side in ("a", "b"):
        spans = spans.append_column(f"in_{side}", pc.fill_null_backward(spans[side]))
    return spans


def joined(texts: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """Join runs of ``texts`` that stop at ``ends``."""
    offsets = pa.array(np.concatenate([[0], ends]), pa.int64())
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, texts), pa.scalar(separator, pa.large_string()))


def group_texts(spans: pa.Table, docs: int) -> tuple[pa.Array, np.ndarray]:
    """``a1,a2|b1;a3|b2`` for each document: its groups, with the ids of both sides; and their number."""
    ended = {side: spans[side].is_valid().to_numpy() for side in ("a", "b")}
    both = np.flatnonzero(ended["a"] & ended["b"])
    sides = [
        joined(
            pc.cast(spans[side].drop_null().combine_chunks(), pa.large_string()),
            np.cumsum(ended[side])[both],
            ",",
        )
        for side in ("a", "b")
    ]
    groups = np.bincount(spans["doc"].to_numpy()[both], minlength=docs)
    return joined(pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string())), np.cumsum(groups), ";"), groups


def align_some(doc_ids: pa.Array, texts: pa.Array, tokenizers: TokenizerPair) -> pa.Table:
    """The columns of ``ALIGNED`` for a few texts; null ones have no tokens."""
    spelled = pc.fill_null(texts, "").to_pylist()
    a, b = tokenizers.encode(spelled)
    raw = pa.array([f" {text}".encode() for text in spelled], pa.large_binary())
    whole = pc.and_(
        pc.and_(same_bytes(raw, a, tokenizers.a_bytes), same_bytes(raw, b, tokenizers.b_bytes)),
        pc.greater(pc.binary_length(raw), 1),
    )
    none = pa.table({"doc_id": doc_ids.filter(pc.invert(whole))})
    doc_ids, a, b = doc_ids.filter(whole), a.filter(whole), b.filter(whole)
    if not len(doc_ids):
        return with_all_columns(none)
    spans = smallest_spans(token_ends(a, tokenizers.a_bytes), token_ends(b, tokenizers.b_bytes))
    groups, n_groups = group_texts(spans, len(doc_ids))
    pair = pc.add(pc.multiply(pc.cast(spans["in_a"], pa.int64()), B_IDS), pc.cast(spans["in_b"], pa.int64()))
    links = pa.table({"doc": spans["doc"], "pair": pair}).group_by(["doc", "pair"], use_threads=False)
    links = links.aggregate([([], "count_all")]).sort_by("doc").combine_chunks()
    found = np.bincount(links["doc"].to_numpy(), minlength=len(doc_ids))
    offsets = pa.array(np.concatenate([[0], np.cumsum(found)]), pa.int32())
    aligned = pa.table(
        {
            "doc_id": doc_ids,
            "n_a": pc.list_value_length(a),
            "n_b": pc.list_value_length(b),
            "n_groups": n_groups,
            "n_links": np.bincount(spans["doc"].to_numpy(), minlength=len(doc_ids)),
            "groups": groups,
            "pairs": pa.ListArray.from_arrays(offsets, links["pair"].combine_chunks()),
            "links": pa.ListArray.from_arrays(offsets, links["count_all"].combine_chunks()),
        }
    )
    return pa.concat_tables([with_all_columns(aligned), with_all_columns(none)])


ARROW_COLUMNS = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
    + [("groups", pa.string()), ("pairs", pa.list_(pa.int64())), ("links", pa.list_(pa.int64()))]
)


def with_all_columns(table: pa.Table) -> pa.Table:
    """``table`` in the shape of ``ALIGNED``; columns that it lacks are 0 or empty."""
    empty = {"groups": "", "pairs": [], "links": []}
    return pa.table(
        [
            pc.cast(table[field.name], field.type)
            if field.name in table.column_names
            else pa.array([empty.get(field.name, 0)] * len(table), field.type)
            for field in ARROW_COLUMNS
        ],
        schema=ARROW_COLUMNS,
    )


def in_small_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``CHARACTERS_AT_ONCE`` characters, or one longer text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(batch):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + CHARACTERS_AT_ONCE, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def align_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of each text by A (byte-level BPE) and B (sentencepiece) lie to each other.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, the ``groups`` as text
    with their number ``n_groups``, and ``pairs``, the linked id pairs (A's id times ``B_IDS`` plus B's),
    each with its ``links``; ``n_links`` is their sum. A text that is null or empty, or that
    a tokenizer changes, has no tokens: zeros and an empty ``groups``. Each repeated row is
    aligned for itself, and no rows give none.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizer_pair(folder)
        for batch in batches:
            for part in in_small_parts(batch):
                aligned = align_some(part["doc_id"], part["text"], tokenizers)
                yield from aligned.combine_chunks().to_batches()

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(align, ALIGNED)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How many ``links`` of the whole corpus hold each ``pair``, counted in each task first."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table({"pair": pc.list_flatten(batch["pairs"]), "n": pc.list_flatten(batch["links"])})
            counted = pairs.group_by("pair", use_threads=False).aggregate([("n", "sum")])
            yield from counted.select(["pair", "n_sum"]).rename_columns(["pair", "n"]).to_batches()

    partial = aligned.select("pairs", "links").mapInArrow(counts, "pair long, n long")
    return partial.groupBy("pair").agg(F.sum("n").alias("n"))


def add_agreement(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``count_sum`` and ``n_best`` in place of its pairs.

    ``count_sum`` adds up, over a text's links, how many links of the corpus hold the same
    pair. ``n_best`` counts the links whose pair is the most frequent one of its B id, ties
    included.
    """
    aligned = cut_lineage(aligned.withColumn("row", F.monotonically_increasing_id()))
    b_id = (F.col("pair") % B_IDS).alias("b_id")
    counts = cut_lineage(count_pairs(aligned))
    highest = counts.groupBy(b_id).agg(F.max("n").alias("highest"))
    judged = cut_lineage(
        counts.withColumn("b_id", b_id)
        .join(highest, "b_id")
        .select("pair", F.col("n"), (F.col("n") == F.col("highest")).cast("long").alias("is_best"))
    )
    all_links = aligned.select(F.sum("n_links")).scalar()
    few = F.broadcast(judged.filter(F.col("n") * MOST_FREQUENT_PAIRS >= all_links))
    rare = judged.filter(F.col("n") * MOST_FREQUENT_PAIRS < all_links)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("_link")).select(
        "row", F.col("_link.pairs").alias("pair"), F.col("_link.links").alias("links")
    )
    counted = links.join(few, "pair").unionByName(links.join(few, "pair", "left_anti").join(rare, "pair"))
    sums = counted.groupBy("row").agg(
        F.sum(F.col("links") * F.col("is_best")).alias("n_best"),
        F.sum(F.col("links") * F.col("n")).alias("count_sum"),
    )
    none = F.lit(0).cast("long")
    return (
        aligned.drop("pairs", "links")
        .join(sums, "row", "left")
        .withColumns({name: F.coalesce(name, none) for name in ("n_best", "count_sum")})
        .drop("row")
    )
