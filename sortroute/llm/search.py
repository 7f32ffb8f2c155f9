"""Ranked search by the Best Position Algorithm.

Each block of documents has, for every term of the queries, its documents by
falling impact. A query reads its terms' lists in parallel. Whatever document
it meets is looked up in all its lists at once, which also marks its place in each.
The best position of a list is the last one up to which every place is marked. No unseen
document can score more than the impacts at the best positions together, so reading
stops once that sum is strictly below the score of the last place.

Queries are a stated set: their terms go to every task, in blocks of bounded size.
Null and empty texts have no terms and are never found, nor do such queries find
anything. An empty table gives an empty result. Rows that repeat an id, or have none,
are ranked one by one; equal scores go by id, none last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortroute.llm.batches import cut
from sortroute.llm.storage import stored
from sortroute.llm.words import Words, sliced

#: Bytes of query text that are searched for at once.
QUERY_BYTES = 4 << 20
#: Postings that make a block; its last document may exceed them.
BLOCK = 1 << 20
FIRST_READ = 64
NO_ID = (1 << 63) - 1

#: Every byte by what it is in a term: letters in lower case, digits and all beyond ASCII as they are, else a blank.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def _terms_only(texts: pa.Array) -> pa.Array:
    """Texts whose words are their terms."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer(data.to_pybytes().translate(TERM_BYTES) if data else b"")
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, offsets, plain], offset=texts.offset)


def _postings(batch: pa.RecordBatch, wanted: np.ndarray) -> pa.RecordBatch:
    """Number of terms of each text, and which of the ``wanted`` ones (sorted hashes) it has how often."""
    words = Words(batch["text"])
    hashes = words.hashes()
    term = np.minimum(np.searchsorted(wanted, hashes), max(len(wanted) - 1, 0))
    found = np.flatnonzero(wanted[term] == hashes) if len(wanted) else np.zeros(0, np.int64)
    keys, times = np.unique(words.text_of[found] * len(wanted) + term[found], return_counts=True)
    offsets = pa.array(np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(wanted)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (keys % max(len(wanted), 1), times)]
    return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(words.first), pa.int64()), *lists], ["doc_id", "n", "terms", "times"])


def postings(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (terms in the text), ``terms`` (places in ``wanted``) and ``times`` of each document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = pa.RecordBatch.from_arrays([batch["doc_id"], _terms_only(batch["text"])], ["doc_id", "text"])
            for part in sliced(plain):
                yield _postings(part, wanted)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(scan, "doc_id long, n long, terms array<int>, times array<int>")


class Lists:
    """Impact lists of one block: ``docs[start[t]:start[t + 1]]`` have term t, by falling impact."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int) -> None:
        by_impact = np.lexsort((doc, -impact, term))
        self.n_docs, self.docs, self.impacts = n_docs, doc[by_impact], impact[by_impact]
        self.start = np.searchsorted(term[by_impact], np.arange(n_terms + 1))
        keys = term[by_impact] * n_docs + self.docs
        self.place = np.argsort(keys, kind="stable")
        self.keys = keys[self.place]
        self.marked = np.full(len(doc), -1)
        self.seen = np.full(n_docs, -1)

    def look_up(self, terms: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Direct access: summed impacts of ``docs`` over ``terms``, and their places in the lists."""
        wanted = terms[:, None] * self.n_docs + docs
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        held, place = self.keys[at] == wanted, self.place[at]
        return np.where(held, self.impacts[place], 0).sum(0), place[held]


class Best:
    """The best ``k`` documents of a query so far: highest score, then smallest id."""

    def __init__(self, k: int) -> None:
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= max(self.last, 1)
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, ids[good])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]

    @property
    def last(self) -> int:
        """The score that a document needs at least to get in."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 0


def read_best(lists: Lists, terms: np.ndarray, ids: np.ndarray, query: int, best: Best) -> int:
    """Read a query's lists from the top until no unseen document can enter ``best``.

    Returns how many places were read in each list.
    """
    start, end = lists.start[terms], lists.start[terms + 1]
    terms, start, end = terms[end > start], start[end > start], end[end > start]
    position, depth, step = start.copy(), 0, FIRST_READ
    while len(terms):
        reads = [lists.docs[s + depth : min(s + depth + step, e)] for s, e in zip(start, end)]
        fresh = np.unique(np.concatenate(reads))
        fresh = fresh[lists.seen[fresh] != query]
        lists.seen[fresh] = query
        scores, places = lists.look_up(terms, fresh)
        lists.marked[places] = query
        best.add(scores, ids[fresh])
        depth, step = depth + step, 2 * step
        position = np.array([_first_unmarked(lists.marked, p, e, query) for p, e in zip(position, end)])
        bound = np.where(position < end, lists.impacts[np.maximum(position - 1, start)], 0).sum()
        if bound < max(best.last, 1):
            break
    return depth


def _first_unmarked(marked: np.ndarray, at: int, end: int, query: int) -> int:
    while at < end:
        part = marked[at : min(at + 1024, end)] != query
        if part.any():
            return at + int(part.argmax())
        at += len(part)
    return end


def _search_block(queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, best: list[Best]) -> object:
    """A function that takes a block of postings and improves ``best``, one entry for each query."""

    def search(block: pa.RecordBatch) -> None:
        counts = np.diff(np.asarray(block["terms"].offsets))
        doc = np.repeat(np.arange(block.num_rows), counts)
        term, times = (np.asarray(block[c].flatten()).astype(np.int64) for c in ("terms", "times"))
        length = 50 + 50 * np.asarray(block["n"]) * n_docs // n_terms
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
        ids = np.asarray(pc.fill_null(block["doc_id"], NO_ID))
        if len(doc):
            lists = Lists(doc, term, impact, block.num_rows, len(weights))
            for query, terms in enumerate(queries):
                read_best(lists, terms, ids, query, best[query])

    return search


def top_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that score highest for each row of ``queries`` (``item_id``, ``text``).

    A document's score sums, over the query's different terms that it has, the term's weight (the
    rarer, the higher) times a part that rises with the term's count and falls with the text's
    length. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; scores are above 0.
    """
    queries = queries.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    size = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    found = [_top_for(docs, queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b), k) for b in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _top_for(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    rows = queries.toArrow()
    words = Words(_terms_only(rows["text"].combine_chunks()))
    wanted, term = np.unique(words.hashes(), return_inverse=True)
    terms = [np.unique(term[a:b]) for a, b in zip(words.first, words.first[1:])]
    items = rows["item_id"].to_pylist()

    table = stored(postings(docs, wanted), "postings")
    n_docs, n_terms = table.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(wanted), np.int64)
    for row in table.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in terms]
        search_block = _search_block(terms, weights, n_docs, max(n_terms, 1), best)
        for batch in batches:
            for block in cut(batch, pc.list_value_length(batch["terms"]), BLOCK):
                search_block(block)
        ids = np.concatenate([b.ids for b in best]) if best else np.zeros(0, np.int64)
        query = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        scores = np.concatenate([b.scores for b in best]) if best else ids
        columns = [pa.array(query, pa.int32()), pa.array([items[q] for q in query], pa.int64()), pa.array(ids, mask=ids == NO_ID), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, ["query", "item_id", "doc_id", "score"])

    best = table.mapInArrow(search, "query int, item_id long, doc_id long, score long").withColumn("share", F.spark_partition_id() % 256)
    order = (F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    for groups in (("query", "share"), ("query",)):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")
