"""Which tokens of two tokenizers end together, in every document and over all of them.

Both tokenizers cut the same bytes. Where tokens of both end at the same byte,
they are linked, and the text is cut into groups of tokens that cover the same
bytes. All texts of a batch are merged in lockstep: each step moves the
pointers of every cursor at once. A document has a cursor of its own, and a long one
further cursors every ``STRIDE`` tokens, so that it doesn't keep the others waiting.

Null and empty texts have no tokens, nor have texts that a tokenizer doesn't give back byte
by byte. An empty table gives an empty result. Rows that repeat an id are aligned one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sortroute.llm.batches import cut
from sortroute.llm.byte_tokens import byte_level
from sortroute.llm.storage import stored

STRIDE = 256
#: Bytes of text that are aligned at once.
SLICE = 2 << 20
#: Id pairs that are common enough to be handed to every task, at most.
COMMON_PAIRS = 400_000
BLANK = "▁"


class ByteTokens:
    """Token ids of a byte-level tokenizer file, and the bytes of each."""

    def __init__(self, path: str) -> None:
        self.encoding = byte_level(path)
        special = {self.encoding.encode_single_token(token) for token in self.encoding.special_tokens_set}
        self.pieces = [b"" if i in special else self.encoding.decode_single_token_bytes(i) for i in range(self.encoding.n_vocab)]

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(" " + text)


class PieceTokens:
    """Token ids of a sentence-piece model that puts a blank before a text, and the bytes of each."""

    def __init__(self, path: str) -> None:
        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.vocab_size()
        self.pieces = [
            bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace(BLANK, " ").encode()
            for i, piece in enumerate(map(self.model.id_to_piece, range(size)))
        ]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


@cache
def _tokenizers(byte_path: str, piece_path: str) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(byte_path), PieceTokens(piece_path)


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the tokens of A and B that end at the same byte, in order.

    Both arrays ascend; ``starts`` are the positions in A where texts begin. One state holds the
    two pointers of every cursor. A step links the pairs that end together and moves the pointer
    that is behind, or both; cursors that have reached their end leave the state.
    """
    a = np.union1d(starts, np.arange(0, len(ends_a), STRIDE))
    a = a[a < len(ends_a)]
    stop = np.append(a[1:], len(ends_a))
    b = np.searchsorted(ends_b, np.where(a > 0, ends_a[a - 1], 0), "right")
    linked_a, linked_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        both = end_a == end_b
        linked_a.append(a[both])
        linked_b.append(b[both])
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    links_a, links_b = np.concatenate(linked_a), np.concatenate(linked_b)
    return np.sort(links_a), np.sort(links_b)


@cache
def _spelled(size: int) -> np.ndarray:
    """Each number below ``size`` followed by ``,``, ``|`` and ``;``, padded with zero bytes."""
    text = np.array([f"{i}{mark}" for i in range(size) for mark in ",|;"], "S")
    return text.view(np.uint8).reshape(len(text), -1)


def _groups(ids: tuple[np.ndarray, np.ndarray], links: tuple[np.ndarray, np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """All groups written one after another, and where each token's text ends in them.

    A group is its A ids, ``|``, its B ids, and ``;``; ids are joined by commas.
    """
    order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    for side, (own, other) in enumerate((links, links[::-1])):
        group = np.searchsorted(own, np.arange(len(ids[side])))
        between = np.append(0, other + 1)[group + side]
        mark = np.zeros(len(ids[side]), np.int64)
        mark[own] = side + 1
        order[np.arange(len(ids[side])) + between] = 3 * ids[side].astype(np.int64) + mark
    text = _spelled(size)[order]
    filled = text != 0
    return text[filled], np.cumsum(filled.sum(1))


SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, links array<long>, groups string"
NAMES = ["doc_id", "n_a", "n_b", "n_groups", "links", "groups"]


def _aligned(batch: pa.RecordBatch, a: ByteTokens, b: PieceTokens, digest: bool) -> pa.RecordBatch:
    ids, lengths, counts = ([], []), ([], []), ([], [])
    for text in batch["text"].to_pylist():
        whole = (" " + text).encode() if text else b""
        found = (a.encode(text), b.encode(text)) if text else ([], [])
        for tokens, side in zip(found, (a, b)):
            if b"".join(map(side.pieces.__getitem__, tokens)) != whole:
                found = ([], [])
        for side in (0, 1):
            ids[side].append(np.array(found[side], np.int32))
            counts[side].append(len(found[side]))
    flat = tuple(map(np.concatenate, ids))
    sizes = [np.array(list(map(len, side.pieces)), np.int64) for side in (a, b)]
    ends = [np.cumsum(size[tokens]) for size, tokens in zip(sizes, flat)]
    first_a, first_b = (np.append(0, np.cumsum(n)) for n in counts)
    links = lockstep(ends[0], ends[1], first_a[:-1])
    text, text_ends = _groups(flat, links, max(map(len, (a.pieces, b.pieces))))
    bounds = np.append(0, text_ends)[first_a + first_b]
    groups = [text[i : max(i, j - 1)].tobytes() for i, j in zip(bounds, bounds[1:])]
    if digest:
        groups = [sha256(group).hexdigest() if group else "" for group in groups]
    codes = flat[0][links[0]].astype(np.int64) * len(b.pieces) + flat[1][links[1]]
    cuts = np.searchsorted(links[0], first_a)
    columns = [
        batch["doc_id"],
        pa.array(counts[0], pa.int64()),
        pa.array(counts[1], pa.int64()),
        pa.array(np.diff(cuts), pa.int64()),
        pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(codes)),
        pa.array(groups, pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, NAMES)


def aligned(docs: DataFrame, byte_path: str, piece_path: str, digest: bool = False) -> DataFrame:
    """Each document's tokens by both tokenizers, cut where both end.

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``links`` (for each pair of tokens that
    end together, the A id times the size of B's vocabulary plus the B id) and
    ``groups``, such as ``a1,a2|b1;a3|b2,b3``, or its SHA-256 if ``digest``.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _tokenizers(byte_path, piece_path)
        for batch in batches:
            for part in cut(batch, pc.binary_length(batch["text"]), SLICE):
                yield _aligned(part, a, b, digest)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(per_batch, SCHEMA)


def link_strengths(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How usual each document's links are over all documents.

    Adds to the columns of ``aligned`` (but ``links``) ``n_links``, ``n_best`` (links whose id pair is
    the most frequent of its B id) and ``count_sum`` (how often each link's pair is linked anywhere).
    Pairs that make up a fixed part of all links are at most ``COMMON_PAIRS``; every task gets
    them and adds up most links on the spot. Links of the other pairs are shuffled. The sums of each
    document go with them under a key that no pair has, so that they are spread, too.
    """
    vocabulary = SentencePieceProcessor(model_file=piece_path).vocab_size()
    texts = stored(aligned(docs, byte_path, piece_path, digest=True).withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = texts.select("row", F.explode("links").alias("pair"))
    counts = links.groupBy("pair").agg(F.count("*").alias("n")).withColumn("b", F.col("pair") % vocabulary)
    best = counts.groupBy("b").agg(F.max("n").alias("most"))
    pairs = stored(counts.join(best, "b").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best")), "pairs")
    usual = F.col("n") > F.floor(F.lit(pairs.agg(F.sum("n")).first()[0] or 0) / COMMON_PAIRS)
    summed = (
        links.join(F.broadcast(pairs.where(usual)), "pair", "left")
        .groupBy("row", F.when(F.col("n").isNull(), F.col("pair")).otherwise(-1 - F.col("row")).alias("rare"))
        .agg(F.count("*").alias("links"), F.sum("n").alias("n"), F.sum("best").alias("best"))
    )
    rare = pairs.where(~usual).select(F.col("pair").alias("rare"), F.col("n").alias("rare_n"), F.col("best").alias("rare_best"))
    totals = summed.join(rare, "rare", "left").groupBy("row").agg(
        F.sum("links").alias("n_links"),
        F.sum(F.coalesce("best", F.col("links") * F.col("rare_best"))).alias("n_best"),
        F.sum(F.coalesce("n", F.col("links") * F.col("rare_n"))).alias("count_sum"),
    )
    sums = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return texts.join(totals, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *sums, "groups")
