"""Removal of passages that an earlier document has already, by difference-cover anchors.

A window is a run of ``WINDOW`` words of one document. A word is removed if a
window over it also begins in a document with a smaller id. To find such
windows without comparing all of them, only runs of ``ANCHOR`` words that begin
at the positions ``COVER`` modulo ``PERIOD`` are hashed. Any two positions,
moved on by the same number of words below ``PERIOD``, meet the cover together, so two equal
windows always share an aligned anchor. Then only the windows around anchors
that occur elsewhere are compared whole.

A null text has no words. Rows that repeat an id are one document. A null id
counts as larger than all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortroute.llm.storage import stored
from sortroute.llm.words import Words, mixed, range_hashes, sliced

WINDOW = 13
PERIOD = 7
COVER = (1, 2, 4)
ANCHOR = WINDOW - PERIOD + 1

NO_ID = (1 << 63) - 1
KEYS = "key long, more long, id long, position int, found array<int>"


def _lists(rows: np.ndarray, values: np.ndarray, size: int) -> pa.Array:
    """``size`` lists: the sorted values of each row number."""
    order = np.lexsort((values, rows))
    offsets = np.searchsorted(rows[order], np.arange(size + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[order], pa.int32()))


def _keyed(key: np.ndarray, more: np.ndarray, ids: np.ndarray, position: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array(key.view(np.int64)), pa.array(more.view(np.int64)), pa.array(ids), pa.array(position, pa.int32()), pa.nulls(len(key), pa.list_(pa.int32()))]
    return pa.RecordBatch.from_arrays(arrays, ["key", "more", "id", "position", "found"])


def _settled(ids: np.ndarray, texts: np.ndarray, positions: np.ndarray) -> pa.RecordBatch:
    """One row for each text with what its batch shows already. Its key is random, to spread the rows."""
    found = _lists(texts, positions, len(ids))
    keep = np.flatnonzero(np.bincount(texts, minlength=len(ids)))
    key = mixed(ids[keep].view(np.uint64) + np.uint64(1)).view(np.int64)
    arrays = [pa.array(key), pa.nulls(len(keep), pa.int64()), pa.array(ids[keep]), pa.nulls(len(keep), pa.int32()), found.take(pa.array(keep))]
    return pa.RecordBatch.from_arrays(arrays, ["key", "more", "id", "position", "found"])


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts by ``keys``, and where in it each group of equal keys begins."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.ones(len(order), np.bool_)
    if len(order):
        new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    return order, np.flatnonzero(new)


def _anchors(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Anchors to compare with other batches; those found twice in this one are settled and sent once."""
    words, ids = Words(batch["text"]), np.asarray(batch["id"])
    begins, text_of = words.runs(ANCHOR), words.text_of
    place = begins - words.first[text_of[begins]]
    chosen = np.isin(place % PERIOD, COVER)
    begins, place = begins[chosen], place[chosen].astype(np.int32)
    key = range_hashes(words.hashes(), begins, begins + ANCHOR)
    texts = text_of[begins]
    order, heads = _groups(key)
    sizes = np.diff(np.append(heads, len(order)))
    again = order[np.repeat(sizes > 1, sizes)]
    first = order[heads]
    yield _settled(ids, texts[again], place[again])
    yield _keyed(key[first], np.zeros(len(first), np.uint64), ids[texts[first]], place[first])


def _windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Windows over a shared anchor; those that this batch shows in a smaller document are settled."""
    words, ids = Words(batch["text"]), np.asarray(batch["id"])
    text_of, marks = words.text_of, np.zeros(len(words.starts) + 1, np.int64)
    shared = batch["found"]
    counts = np.diff(np.asarray(shared.offsets))
    places = np.repeat(words.first[:-1], counts) + np.asarray(shared.flatten())
    places = places[places < np.repeat(words.first[1:], counts)]
    np.add.at(marks, np.maximum(places - (WINDOW - ANCHOR), 0), 1)
    np.add.at(marks, np.minimum(places + 1, len(words.starts)), -1)
    begins = words.runs(WINDOW)
    begins = begins[np.cumsum(marks)[begins] > 0]
    hashes = words.hashes()
    key, more = range_hashes(hashes, begins, begins + WINDOW), range_hashes(mixed(hashes), begins, begins + WINDOW)
    texts = text_of[begins]
    place = (begins - words.first[texts]).astype(np.int32)
    order, heads = _groups(key, more)
    sizes = np.diff(np.append(heads, len(order)))
    owner = ids[texts[order]]
    least = np.minimum.reduceat(owner, heads) if len(heads) else owner
    later = owner > np.repeat(least, sizes)
    gone, left = order[later], order[~later]
    yield _settled(ids, texts[gone], place[gone])
    yield _keyed(key[left], more[left], ids[texts[left]], place[left])


def _each_slice(work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch):
                yield from work(part)

    return run


def _by_document(found: DataFrame, places: str) -> DataFrame:
    """The distinct positions found in each document, as one sorted array."""
    each = F.coalesce("found", F.array("position"))
    return found.groupBy("id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(each)))).alias(places))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``id`` and ``removed``: positions of the windows that a document with a smaller id has too.

    ``docs`` has the columns ``id`` and ``text`` (binary). Documents without such a window are left out.
    """
    anchors = docs.mapInArrow(_each_slice(_anchors), KEYS)
    twice = F.count("*").over(Window.partitionBy("key", "more")) > 1
    shared = anchors.withColumn("twice", twice).where("twice or found is not null")
    shared = stored(_by_document(shared, "found"), "shared-anchors")
    windows = docs.join(shared, "id").mapInArrow(_each_slice(_windows), KEYS)
    least = F.min("id").over(Window.partitionBy("key", "more"))
    return stored(_by_document(windows.withColumn("least", least).where("least < id or found is not null"), "removed"), "repeated-windows")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes, gone = [], [], []
        for text, removed in zip(batch["text"], batch["removed"]):
            words = (text.as_py() or b"").split()
            n = len(words)
            if removed.is_valid:
                begins = np.asarray(removed.values)
                begins = begins[begins + WINDOW <= n]
                marks = np.zeros(n + 1, np.int64)
                np.add.at(marks, begins, 1)
                np.add.at(marks, begins + WINDOW, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(marks[:n]) == 0)]
            kept.append(b" ".join(words))
            sizes.append(n)
            gone.append(n - len(words))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each document without the passages of earlier ones: ``doc_id``, ``n_words``
    and ``n_removed`` (long), and ``kept``, its other words joined by one blank."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.col("text").cast("binary").alias("text"))
    removed = repeated_windows(texts.select("id", "text"))
    whole = texts.join(removed, "id", "left").select("doc_id", "text", "removed")
    return whole.mapInArrow(_kept, "doc_id long, n_words long, n_removed long, kept binary").withColumn("kept", F.col("kept").cast("string"))
