"""Words of whole Arrow columns and hashes of runs of words, by numpy.

A word is a longest run of bytes other than the ASCII blanks 0x20 and
0x09-0x0D. Work is done on the column's byte buffer, never word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b" \t\n\x0b\x0c\r"
BLOCK = 1 << 20
SLICE = 8 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _powers(base: np.uint64, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


@cache
def _usual_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(FACTOR, 2 * BLOCK), _powers(INVERSE, 2 * BLOCK)


@cache
def _byte_values() -> np.ndarray:
    return np.random.Generator(np.random.PCG64(20260301)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit polynomial hash of ``values[start:end]`` for each range.

    Ranges ascend by start and by end. ``table`` translates values first.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, first + BLOCK, "right")))
        part = values[first : ends[upto - 1]]
        up, down = _usual_powers() if len(part) < 2 * BLOCK else (_powers(FACTOR, len(part) + 1), _powers(INVERSE, len(part) + 1))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part if table is None else table[part]) * up[: len(part)], out=sums[1:])
        s, e = starts[at:upto] - first, ends[at:upto] - first
        out[at:upto] = (sums[e] - sums[s]) * down[s]
        at = upto
    return mixed(out)


class Words:
    """The words of some texts: ``data[starts[i]:ends[i]]`` are a word's bytes;
    text ``t`` has the words from ``first[t]`` up to ``first[t + 1]``."""

    def __init__(self, texts: pa.Array) -> None:
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        closed = pc.binary_join_element_wise(texts, pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary()))
        offsets = np.frombuffer(closed.buffers()[1], np.int64)[closed.offset : closed.offset + len(closed) + 1]
        self.data = np.frombuffer(closed.buffers()[2] or b"", np.uint8)[: offsets[-1]] if len(closed) else np.zeros(0, np.uint8)
        inside = np.zeros(len(self.data) + 1, np.bool_)
        inside[1:] = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = turns[::2], turns[1::2]
        self.first = np.searchsorted(self.starts, offsets)

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.starts, self.ends, _byte_values())

    def runs(self, length: int) -> np.ndarray:
        """Indexes of the words that begin a run of ``length`` words in one text."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        at = np.arange(len(self.starts))
        return at[at + length <= last]


def sliced(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece has about ``SLICE`` bytes of text, or one row."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0).cast(pa.int64()))
    piece = np.cumsum(sizes) // SLICE
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
