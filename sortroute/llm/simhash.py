"""Near-duplicate documents by SimHash and multi-index hashing.

Fingerprints of 64 bits are cut into segments. If two differ in few bits, they
differ in very few within at least one segment, so each fingerprint looks up,
segment by segment, all values within a small Hamming ball of its own, and the
matches' full distances are verified. The result is exact.

A null or empty text, or one of blanks alone, has the fingerprint zero. A text of fewer words than a
shingle is one shingle. Rows with a null id take part but their component is
named after the smallest known id, or null if there is none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sortroute.llm.components import components
from sortroute.llm.storage import stored

BITS = 64
#: Shingles hashed at a time, to bound memory on very long texts.
SHINGLES = 1 << 16
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Bit by bit the majority of the hashes of all runs of ``shingle_words`` words, A-Z lower-cased."""
    words = (text or b"").lower().split()
    n = max(1, len(words) - shingle_words + 1) if words else 0
    votes = np.zeros(BITS, np.int64)
    for at in range(0, n, SHINGLES):
        hashes = [xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in range(at, min(n, at + SHINGLES))]
        votes += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * votes > n, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return columns.mapInArrow(per_batch, "doc_id long, fingerprint long")


def _flipped(segment: int, value: Column) -> Callable[[Column], Column]:
    return lambda flips: F.struct(F.lit(segment).alias("segment"), value.bitwiseXOR(flips).alias("value"))


def near_links(prints: DataFrame, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints at ``max_bits`` or fewer differing bits.

    ``prints`` has one column, ``fingerprint``, without repeats. With radii r1, r2, ...
    that sum to ``max_bits - segments + 1``, two such fingerprints are within
    the radius of at least one segment. Fewer segments give more lookups and
    fewer false matches: three suit up to about 10^8 distinct fingerprints, two
    suit more.
    """
    spare = max_bits - segments + 1
    if spare < 0:
        raise ValueError("use at most max_bits + 1 segments")
    wide = [BITS * (i + 1) // segments - BITS * i // segments for i in range(segments)]
    radii = [spare // segments + (i < spare % segments) for i in range(segments)]
    own, near, at = [], [], 0
    for number, (width, radius) in enumerate(zip(wide, radii)):
        value = F.shiftrightunsigned("fingerprint", at).bitwiseAND(F.lit((1 << width) - 1))
        ball = [sum(1 << bit for bit in flips) for r in range(radius + 1) for flips in combinations(range(width), r)]
        own.append(F.struct(F.lit(number).alias("segment"), value.alias("value")))
        near.append(F.transform(F.array(*(F.lit(flips).cast("long") for flips in ball)), _flipped(number, value)))
        at += width
    table = prints.select(F.col("fingerprint").alias("b"), F.inline(F.array(*own)))
    lookups = prints.select(F.col("fingerprint").alias("a"), F.inline(F.concat(*near)))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return lookups.join(table, ["segment", "value"]).where(close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over pairs of
    documents whose fingerprints differ in ``max_bits`` bits or fewer. Equal
    fingerprints are searched once, so exact copies cost no pairs.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    groups = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprint-groups")
    linked = components(near_links(groups.select("fingerprint"), max_bits, segments))
    roots = groups.join(linked, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = stored(roots.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-labels")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
