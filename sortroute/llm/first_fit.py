"""Packing tokens into sequences without padding, by first-fit decreasing.

Documents are dealt into random groups, and each group is packed by itself. What
a document has beyond full sequences goes, longest first, into the first
sequence with room, found by a tournament tree over the room of all. Then the
emptiest sequences are taken apart to fill up the others, and the last one
is cut into sequences whose lengths are powers of two, which need no padding.

Null texts are empty: one token, the end mark. An empty table gives an empty
result. Rows that repeat an id, or have none, are packed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroute.llm.byte_tokens import byte_level

END = 1
#: Tokens that make a group; its last document may exceed them.
GROUP_TOKENS = 4 << 20
BATCH_TOKENS = 1 << 20

#: Item, its first token in the sequence, and how many.
Part = tuple[int, int, int]


class Tournament:
    """The room of each sequence; every inner node of the tree has the most room below it."""

    def __init__(self, leaves: int, room: int) -> None:
        self.size = 1 << max(leaves - 1, 0).bit_length()
        self.tree = [room] * (2 * self.size)

    def take(self, length: int) -> int:
        """Take ``length`` from the first sequence that has so much room; its number."""
        tree, node = self.tree, 1
        while node < self.size:
            node *= 2
            if tree[node] < length:
                node += 1
        tree[node] -= length
        leaf = node - self.size
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
        return leaf


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Items of each sequence; ``lengths`` are from 1 to ``capacity``."""
    rooms = Tournament(len(lengths), capacity)
    sequences: list[list[int]] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        at = rooms.take(int(lengths[item]))
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(item)
    return sequences


def _filled(sequences: list[list[Part]], capacity: int) -> list[list[Part]]:
    """Take the emptiest sequences apart to fill the others; only the last may have room left."""
    load = [sum(length for _, _, length in parts) for parts in sequences]
    order = sorted(range(len(sequences)), key=lambda s: -load[s])
    fill, spare = 0, len(order) - 1
    while fill < spare:
        to, source = order[fill], order[spare]
        room = capacity - load[to]
        if not room:
            fill += 1
        elif not load[source]:
            spare -= 1
        else:
            item, start, length = sequences[source].pop()
            taken = min(room, length)
            sequences[to].append((item, start, taken))
            if taken < length:
                sequences[source].append((item, start + taken, length - taken))
            load[to] += taken
            load[source] -= taken
    return [sequences[s] for s in order if load[s]]


def _by_powers_of_two(parts: list[Part]) -> Iterator[list[Part]]:
    """Cut one sequence into several whose lengths are different powers of two."""
    left = sum(length for _, _, length in parts)
    parts = parts[::-1]
    while left:
        need = 1 << (left.bit_length() - 1)
        left -= need
        sequence = []
        while need:
            item, start, length = parts.pop()
            taken = min(need, length)
            sequence.append((item, start, taken))
            if taken < length:
                parts.append((item, start + taken, length - taken))
            need -= taken
        yield sequence


def pack_group(lengths: np.ndarray, capacity: int) -> list[list[Part]]:
    """Sequences that hold every token of items of any ``lengths`` above 0 once, without padding."""
    whole, rest = np.divmod(lengths, capacity)
    full = [[(item, n * capacity, capacity)] for item in np.flatnonzero(whole).tolist() for n in range(int(whole[item]))]
    items = np.flatnonzero(rest)
    begins = (whole * capacity)[items].tolist()
    fitted = first_fit_decreasing(rest[items], capacity)
    sequences = _filled([[(int(items[i]), begins[i], int(rest[items[i]])) for i in inside] for inside in fitted], capacity)
    if sequences and sum(length for _, _, length in sequences[-1]) < capacity:
        sequences[-1:] = _by_powers_of_two(sequences[-1])
    return full + sequences


SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
KINDS = [pa.int64()] * 6 + [pa.binary()]
NAMES = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]


def _pieces(docs: list[tuple[int | None, np.ndarray]], capacity: int, sequence: int) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Rows of one packed group, and how many sequences they hold."""
    rows, size, held = [], 0, 0
    for parts in pack_group(np.array([len(ids) for _, ids in docs]), capacity):
        offset = 0
        for item, start, length in parts:
            doc_id, ids = docs[item]
            rows.append((doc_id, start, length, len(ids), sequence, offset, ids[start : start + length].tobytes()))
            offset += length
        size, held, sequence = size + offset, held + 1, sequence + 1
        if size >= BATCH_TOKENS:
            yield _batch(rows), held
            rows, size, held = [], 0, 0
    if rows:
        yield _batch(rows), held


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), KINDS)], NAMES)


def pack_first_fit(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids`` (little-endian, 32 bits each).
    Every sequence is full or has a power of two of tokens. Texts are shuffled once, by a random
    key that also orders them, so a task that is run again gives the same sequences.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, group, size = byte_level(tokenizer_path), [], 0
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                group.append((doc_id, np.append(ids, END).astype("<u4")))
                size += len(ids) + 1
                if size >= GROUP_TOKENS:
                    for rows, held in _pieces(group, capacity, sequence):
                        yield rows
                        sequence += held
                    group, size = [], 0
        for rows, _ in _pieces(group, capacity, sequence) if group else ():
            yield rows

    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.monotonically_increasing_id().alias("row"))
    dealt = keyed.repartition("row").sortWithinPartitions(F.xxhash64("row"))
    return dealt.select("doc_id", "text").mapInArrow(pack, SCHEMA)
