"""Packing documents into sequences of a fixed number of tokens, by linear grouping.

Lengths are whole numbers up to the capacity, so the numbers of pieces of each
length describe any collection in a table of bounded size. The packing is
planned on that table: large lengths are rounded up within groups of equal
cardinality, the few sizes left are combined by a linear program whose columns
are found by knapsack, the actual lengths take the rounded ones' places, and
everything else is put where it fits best. The plan says which ranks of each
length go where; Spark numbers the pieces of each length and looks their places up.

Null texts are empty: one token, the end mark. An empty table gives an empty
result. Rows that repeat an id are packed one by one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroute.llm.storage import stored
from sortroute.llm.tokens import encoder
from sortroute.llm.totals import with_running_totals

END = 1
#: Lengths above this part of the capacity are large.
SMALL_PART = 8
GROUPS = 40

#: So many sequences alike, each of (length, copies) in this order.
Run = tuple[int, tuple[tuple[int, int], ...]]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and the ids of each piece (little-endian bytes)."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer_path)
        end = np.array([END], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = ids_of.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        per_batch, "doc_id long, piece int, start long, length long, ids binary"
    )


def ids_crc32(pieces: DataFrame) -> DataFrame:
    """Replace the ids of each piece by their checksum, ``ids_crc32``."""
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))


def _best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put into one sequence, so that their worth is greatest."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for item in np.flatnonzero(worth > 1e-12):
        size = int(sizes[item])
        for at in range(size, capacity + 1, size):
            there = best[at : at + size]
            fresh = best[at - size : at - size + len(there)] + worth[item]
            better = fresh > there + 1e-12
            there[better] = fresh[better]
            last[at : at + size][better] = item
    counts, room = np.zeros(len(sizes)), int(np.argmax(best))
    while room > 0 and last[room] >= 0:
        counts[last[room]] += 1
        room -= int(sizes[last[room]])
    return counts


def _patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """Whole numbers of sequences of each pattern, rounded down from the linear program's optimum."""
    basis = np.diag(np.floor(capacity / sizes))
    used = np.linalg.solve(basis, demand)
    for _ in range(50 * len(sizes)):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        pattern = _best_pattern(sizes, worth, capacity)
        if worth @ pattern <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, pattern)
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratio))
        basis[:, out] = pattern
        used = np.maximum(np.linalg.solve(basis, demand), 0)
    return [(int(n + 1e-6), basis[:, i]) for i, n in enumerate(used) if n + 1e-6 >= 1]


def _grouped(large: list[tuple[int, int]]) -> list[list[list[int]]]:
    """Cut (length, count) pairs, longest first, into groups with equally many pieces."""
    per_group = max(1, -(-sum(n for _, n in large) // GROUPS))
    groups, room = [], 0
    for length, n in large:
        while n:
            if not room:
                groups.append([])
                room = per_group
            take = min(n, room)
            groups[-1].append([length, take])
            n, room = n - take, room - take
    return groups


def _substitute(patterns: list[tuple[int, np.ndarray]], groups: list[list[list[int]]]) -> list[Run]:
    """Fill the patterns' rounded places with actual lengths; takes them out of ``groups``."""
    runs = []
    for n, pattern in patterns:
        slots = [g for g, copies in enumerate(pattern) for _ in range(round(copies))]
        parts = []
        for g in slots:
            part, need = [], n
            while need and groups[g]:
                take = min(need, groups[g][0][1])
                part.append((groups[g][0][0], take))
                groups[g][0][1] -= take
                need -= take
                if not groups[g][0][1]:
                    groups[g].pop(0)
            parts.append(part + [(0, need)] * bool(need))
        cuts = sorted({0, *(int(c) for part in parts for c in np.cumsum([k for _, k in part]))})
        ends = [np.cumsum([k for _, k in part]) for part in parts]
        for a, b in zip(cuts, cuts[1:]):
            lengths = [part[int(np.searchsorted(end, a, "right"))][0] for part, end in zip(parts, ends)]
            runs.append((b - a, tuple((length, 1) for length in lengths if length)))
    return runs


def _best_fit(runs: list[Run], rest: dict[int, int], capacity: int) -> list[Run]:
    """Put the rest, longest first, into the fullest sequence that has room, all alike at once."""
    by_room: dict[int, list[Run]] = {}
    rooms: list[int] = []

    def keep(room: int, n: int, inside: tuple) -> None:
        if n:
            if room not in by_room:
                by_room[room] = []
                insort(rooms, room)
            by_room[room].append((n, inside))

    for n, inside in runs:
        keep(capacity - sum(length * copies for length, copies in inside), n, inside)
    for length, left in sorted(rest.items(), reverse=True):
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, n, inside = capacity, left, ()
            else:
                room = rooms[at]
                n, inside = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room], rooms[at]
            copies = room // length
            full = min(n, left // copies)
            keep(room - copies * length, full, (*inside, (length, copies)))
            left -= full * copies
            if full < n and left:
                keep(room - left * length, 1, (*inside, (length, left))) if left < copies else None
                full, left = (full + 1, 0) if left < copies else (full, left)
            if inside:
                keep(room, n - full, inside)
    return [run for room in rooms for run in by_room[room]]


def plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Sequences that hold ``counts[length]`` pieces of every length."""
    large = sorted(((length, n) for length, n in counts.items() if length * SMALL_PART > capacity), reverse=True)
    rest = {length: n for length, n in counts.items() if length * SMALL_PART <= capacity}
    runs: list[Run] = []
    if large:
        groups = _grouped(large)
        sizes = np.array([group[0][0] for group in groups])
        demand = np.array([sum(n for _, n in group) for group in groups], float)
        runs = _substitute(_patterns(sizes, demand, capacity), groups)
        for length, n in (pair for group in groups for pair in group):
            rest[length] = rest.get(length, 0) + n
    return _best_fit(runs, rest, capacity)


def places(runs: list[Run]) -> pd.DataFrame:
    """For ranges of ranks of each length: first rank, copies in a sequence, its number and the offset."""
    rows, ranks, sequence = [], {}, 0
    for n, inside in runs:
        offset = 0
        for length, copies in inside:
            rank = ranks.get(length, 0)
            rows.append((length, rank, copies, sequence, offset))
            ranks[length] = rank + n * copies
            offset += length * copies
        sequence += n
    return pd.DataFrame(rows, columns=["length", "rank", "copies", "sequence", "offset"]).sort_values(["length", "rank"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens (column ``length``).

    The driver sees the number of pieces of each length, at most ``capacity`` rows.
    Pieces are numbered without their other columns, which are shuffled only once, to meet their places.
    """
    columns = pieces.columns
    pieces = stored(pieces.withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    table = places(plan(counts, capacity))
    begins = (table["length"].to_numpy(np.int64) << 48) + table["rank"].to_numpy(np.int64)
    copies, sequence, offset, rank = (table[c].to_numpy(np.int64) for c in ("copies", "sequence", "offset", "rank"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(np.int64), number.to_numpy(np.int64)
        row = np.searchsorted(begins, (length << 48) + number, "right") - 1
        within = number - rank[row]
        return pd.DataFrame({"sequence_id": sequence[row] + within // copies[row], "offset": offset[row] + within % copies[row] * length})

    light = pieces.select("_piece", "length", F.lit(1).alias("one"))
    ranked = with_running_totals(light, "length", "one", "_piece").select("_piece", place("length", "before").alias("place"))
    return pieces.join(ranked, "_piece").select(*columns, "place.*")
