"""How much a text resembles a target domain: the cross-entropy difference of two n-gram models.

The target model counts the words and word pairs of given documents, the
background model those of all. Both use one vocabulary, the same pairs and the same
smoothing, so that per word only what the models know differs. A document's score is the mean over its
words of the target's loss less the background's: the lower, the closer to the target.

The vocabulary holds every word that the target documents have at least ``LEAST_IN_TARGET`` times and that makes
up at least one in ``1 / RAREST_IN_TARGET`` of their words, however large the corpus is, and the words that make up at least one in
``1 / RAREST_WORD`` of all; likewise for pairs. The counts cover all documents, and
the shares bound both tables. Other words count as one unknown word. Words are told apart by their hashes. Null texts and texts without words score null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroute.llm.storage import stored
from sortroute.llm.words import Words, sliced

LEAST_IN_TARGET = 2
RAREST_IN_TARGET = 2e-7
RAREST_WORD = 5e-6
RAREST_PAIR = 1e-6
#: Weight of the single-word model in that of pairs, and of the even spread in that of single words, in counts.
SMOOTHING = 50.0


def _summed(keys: np.ndarray, target: np.ndarray) -> pa.RecordBatch:
    """How often each key occurs, and how often where ``target`` is set."""
    found, place = np.unique(keys, return_inverse=True)
    counts = np.bincount(place, minlength=len(found)), np.bincount(place, target, len(found))
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *(pa.array(c.astype(np.int64)) for c in counts)], ["key", "n", "n_target"])


def _frequent(counts: DataFrame, rarest: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, counts and target counts of what the target has often enough or reaches the share ``rarest``, by key."""
    counts = stored(counts.groupBy("key").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")), "counts")
    total, in_target = (n or 0 for n in counts.agg(F.sum("n"), F.sum("n_target")).first())
    often = F.col("n_target") >= max(LEAST_IN_TARGET, RAREST_IN_TARGET * in_target)
    rows = counts.where(often | (F.col("n") >= max(2.0, rarest * total))).toArrow()
    order = np.argsort(np.asarray(rows["key"]))
    return tuple(np.asarray(rows[c])[order] for c in ("key", "n", "n_target"))


def _numbers(words: Words, vocabulary: np.ndarray) -> np.ndarray:
    """Each word's place in the vocabulary; the unknown word comes after it."""
    hashes = words.hashes().view(np.int64)
    place = np.searchsorted(vocabulary, hashes)
    known = place < len(vocabulary)
    known[known] = vocabulary[place[known]] == hashes[known]
    return np.where(known, place, len(vocabulary))


def _pairs(words: Words, numbers: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of words that follow another in their text, and the code of that pair."""
    second = words.runs(2) + 1
    return second, numbers[second - 1] * (size + 1) + numbers[second]


class Model:
    """Losses in nats of single words and of frequent pairs, for one set of counts."""

    def __init__(self, singles: np.ndarray, others: int, codes: np.ndarray, pairs: np.ndarray) -> None:
        size = len(singles)
        counts = np.append(singles, others) + SMOOTHING / (size + 1)
        self.single = counts / counts.sum()
        first, second = np.divmod(codes, size + 1)
        after = np.bincount(first, pairs, size + 1)
        self.rest = SMOOTHING / (after + SMOOTHING)
        self.pair = pairs / (after[first] + SMOOTHING) + self.rest[first] * self.single[second]

    def losses(self, numbers: np.ndarray, second: np.ndarray, place: np.ndarray, known: np.ndarray) -> np.ndarray:
        chance = self.single[numbers]
        follow = self.rest[numbers[second - 1]] * chance[second]
        follow[known] = self.pair[place[known]]
        chance[second] = follow
        return -np.log(chance)


def scores(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``target_loss``, ``background_loss`` and their difference, ``score``.

    ``target`` names the documents of the target domain by ``doc_id``.
    """
    named = target.select(F.col("doc_id").cast("long").alias("_id")).distinct().withColumn("chosen", F.lit(True))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    # Stored, as both counts read it: the texts are shuffled once. The ids grow with the corpus, so no task gets them all.
    joined = texts.join(named.hint("merge"), F.col("doc_id") == F.col("_id"), "left")
    marked = stored(joined.select("text", F.coalesce("chosen", F.lit(False)).alias("chosen")), "marked-texts")
    spark = docs.sparkSession

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch):
                words = Words(part["text"])
                yield _summed(words.hashes(), np.asarray(part["chosen"].to_numpy(False), float)[words.text_of])

    words_seen = stored(marked.mapInArrow(count_words, "key long, n long, n_target long"), "word-counts")
    totals = words_seen.agg(F.sum("n"), F.sum("n_target")).first()
    vocabulary, n, n_target = _frequent(words_seen, RAREST_WORD)
    shared = spark.sparkContext.broadcast(vocabulary)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch):
                words = Words(part["text"])
                second, codes = _pairs(words, _numbers(words, shared.value), len(shared.value))
                yield _summed(codes, np.asarray(part["chosen"].to_numpy(False), float)[words.text_of[second]])

    codes, pairs, pairs_target = _frequent(marked.mapInArrow(count_pairs, "key long, n long, n_target long"), RAREST_PAIR)
    background = Model(n, (totals[0] or 0) - n.sum(), codes, pairs)
    models = spark.sparkContext.broadcast((vocabulary, codes, Model(n_target, (totals[1] or 0) - n_target.sum(), codes, pairs_target), background))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, codes, *both = models.value
        for batch in batches:
            for part in sliced(batch):
                words = Words(part["text"])
                numbers, sizes = _numbers(words, vocabulary), np.diff(words.first)
                second, found = _pairs(words, numbers, len(vocabulary))
                place = np.searchsorted(codes, found)
                known = place < len(codes)
                known[known] = codes[place[known]] == found[known]
                sums = [np.bincount(words.text_of, model.losses(numbers, second, place, known), len(sizes)) for model in both]
                means = [pa.array(s / np.maximum(sizes, 1), mask=sizes == 0) for s in sums]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sizes, pa.int64()), *means], ["doc_id", "n_words", "target_loss", "background_loss"])

    scored = texts.mapInArrow(score, "doc_id long, n_words long, target_loss double, background_loss double")
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))
