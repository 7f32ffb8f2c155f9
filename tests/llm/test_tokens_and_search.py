"""Ranked search, tokenizer alignment and packing without padding, against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sortroute.llm import alignment, first_fit, hot, search

BYTE_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def _texts():
    draw = random.Random(8)
    words = [f"w{i}" for i in range(200)] + ["The", "the", "THE", "naïve", "it's", "x-y", "日本語", "ÄRGER", "<s>", "a  b"]
    texts = [" ".join(draw.choices(words, weights=range(len(words), 0, -1), k=draw.randint(1, 90))) for _ in range(60)]
    odd = [None, "", " ", "\n\n", "....", "▁ is a mark", "<|endoftext|> here", "\x00\x01", "🙂🙃" * 5, "zz" * 3000, " ".join(draw.choices(words, k=4000))]
    return [*texts, *texts[:3], *texts[:1] * 5, *odd]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with further columns whose names the operators use inside."""
    schema = "doc_id long, text string, row string, pair string, n string, terms string, query string, length string"
    rows = [(i, text, "a", "b", "c", "d", "e", "f") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, schema).repartition(3).cache()


def _ranked(texts, item, k):
    """Scores by the formula, all documents against one item."""
    counts = {i: Counter(TERM.findall(text.translate(LOWER))) for i, text in enumerate(texts) if text}
    counts = {i: c for i, c in counts.items() if c}
    n, total = len(counts), sum(c.total() for c in counts.values())
    holders = Counter(term for c in counts.values() for term in c)
    found = []
    for i, c in counts.items():
        size = 50 + 50 * c.total() * n // total
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in TERM.findall((item or "").translate(LOWER)) if t in c}
        score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * size)) for t, w in weights.items())
        found += [(-score, i)] if score > 0 else []
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)]


def test_search_equals_scoring_every_document(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 300)
    monkeypatch.setattr(search, "FIRST_READ", 2)
    items = [texts[5], "the w1 w2", "W190 w191 日本語", "no such", None, "", "the", texts[-1]]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = defaultdict(list)
    for row in search.top_documents(docs, table, k=7).collect():
        found[row.item_id].append((row["rank"], row.doc_id, row.score))
    assert {i: sorted(rows) for i, rows in found.items()} == {i: want for i, item in enumerate(items) if (want := _ranked(texts, item, 7))}


def test_search_stops_before_the_end_of_long_lists():
    draw = np.random.default_rng(3)
    n = 20_000
    impact = np.concatenate([draw.permutation(n) + 1, draw.permutation(n) + 1]) ** 3
    lists = search.Lists(np.tile(np.arange(n), 2), np.repeat([0, 1], n), impact, n, 2)
    best = search.Best(5)
    depth = search.read_best(lists, np.array([0, 1]), np.arange(n), 0, best)
    assert depth < n / 2
    assert best.scores.tolist() == sorted(impact[:n] + impact[n:], reverse=True)[:5]


def test_search_in_blocks_of_queries(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, f"w{i} the") for i in range(12)], "item_id long, text string")
    whole = {tuple(r) for r in search.top_documents(docs, items, 3).collect()}
    monkeypatch.setattr(search, "QUERY_BYTES", 30)
    assert {tuple(r) for r in search.top_documents(docs, items, 3).collect()} == whole


def test_lockstep_links_tokens_that_end_together(monkeypatch):
    monkeypatch.setattr(alignment, "STRIDE", 4)
    draw = np.random.default_rng(1)
    ends = [np.append(np.flatnonzero(draw.random(500) < p), 500) for p in (0.3, 0.5)]
    a, b = alignment.lockstep(*ends, np.array([0, 7, 7, 90]))
    assert ends[0][a].tolist() == ends[1][b].tolist() == np.intersect1d(*ends).tolist()


def _plain_alignment(texts):
    """Tokens, links and groups of each text by dictionaries of byte offsets."""
    byte_tokenizer, pieces = Tokenizer.from_file(BYTE_TOKENIZER), SentencePieceProcessor(model_file=PIECE_TOKENIZER)
    byte_tokenizer.encode_special_tokens = True
    found = {}
    for i, text in enumerate(texts):
        encoded = byte_tokenizer.encode(" " + (text or ""), add_special_tokens=False)
        ids_b = pieces.encode(text or "")
        parts = [pieces.id_to_piece(b) for b in ids_b]
        bytes_b = [bytes.fromhex(p[3:5]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in parts]
        if not text or b"".join(bytes_b) != (" " + text).encode():
            found[i] = ([], [], [], "")
            continue
        reached = byte_tokenizer.decode(encoded.ids, skip_special_tokens=False)
        assert reached == " " + text
        ends_a, at = {}, 0
        for k, (token, letters) in enumerate(zip(encoded.ids, encoded.tokens)):
            at += len(letters)
            ends_a[at] = k
        at, last_a, last_b, links, groups = 0, 0, 0, [], []
        for k, part in enumerate(bytes_b):
            at += len(part)
            if at in ends_a:
                links.append((encoded.ids[ends_a[at]], ids_b[k]))
                groups.append(",".join(map(str, encoded.ids[last_a : ends_a[at] + 1])) + "|" + ",".join(map(str, ids_b[last_b : k + 1])))
                last_a, last_b = ends_a[at] + 1, k + 1
        found[i] = (encoded.ids, ids_b, links, ";".join(groups))
    return found


@pytest.mark.parametrize("common", [alignment.COMMON_PAIRS, 20])
def test_alignment_and_link_counts(docs, texts, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    expected = _plain_alignment(texts)
    counts = Counter(link for _, _, links, _ in expected.values() for link in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    groups = {r.doc_id: r.groups for r in alignment.aligned(docs, BYTE_TOKENIZER, PIECE_TOKENIZER).collect()}
    assert groups == {i: text for i, (*_, text) in expected.items()}
    for row in alignment.link_strengths(docs, BYTE_TOKENIZER, PIECE_TOKENIZER).collect():
        a, b, links, _ = expected[row.doc_id]
        sums = (sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links))
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum) == (len(a), len(b), len(links), len(links), *sums)


def test_packing_without_padding(docs, texts, monkeypatch):
    monkeypatch.setattr(first_fit, "GROUP_TOKENS", 3000)
    monkeypatch.setattr(first_fit, "BATCH_TOKENS", 500)
    tokenizer, capacity = Tokenizer.from_file(BYTE_TOKENIZER), 128
    found, sequences = defaultdict(dict), defaultdict(list)
    for row in first_fit.pack_first_fit(docs, BYTE_TOKENIZER, capacity).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        found[row.doc_id][row.start] = ids
        sequences[row.sequence_id].append((row.offset, row.length))
        assert len(ids) == row.length and row.doc_tokens == len(tokenizer.encode(texts[row.doc_id] or "").ids) + 1
    for i, text in enumerate(texts):
        assert [t for _, ids in sorted(found[i].items()) for t in ids] == [*tokenizer.encode(text or "").ids, first_fit.END]
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]]
        assert ends[-1] == capacity or int(ends[-1]).bit_count() == 1


def test_first_fit_decreasing_takes_the_first_sequence_with_room():
    draw = np.random.default_rng(2)
    lengths = draw.integers(1, 101, 400)
    rooms, expected = [], []
    for item in np.argsort(-lengths, kind="stable").tolist():
        at = next((i for i, room in enumerate(rooms) if room >= lengths[item]), len(rooms))
        if at == len(rooms):
            rooms.append(100)
            expected.append([])
        rooms[at] -= lengths[item]
        expected[at].append(item)
    assert first_fit.first_fit_decreasing(lengths, 100) == expected


def test_empty_tables_null_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    none = spark.createDataFrame([], schema)
    odd = spark.createDataFrame([(None, "some words")] * 2 + [(1, "some words")] * 2 + [(1, "other words"), (None, None)], schema)
    items = spark.createDataFrame([(1, "some"), (1, "some"), (None, "some")], "item_id long, text string")
    for run, rows in (
        (lambda d: first_fit.pack_first_fit(d, BYTE_TOKENIZER), 6),
        (lambda d: alignment.link_strengths(d, BYTE_TOKENIZER, PIECE_TOKENIZER), 6),
        (lambda d: search.top_documents(d, items), 12),
    ):
        assert run(none).count() == 0
        assert run(odd).count() >= rows
    assert search.top_documents(odd, items.limit(0)).count() == 0


def test_joins_on_hot_keys_lose_nothing(spark, monkeypatch):
    monkeypatch.setattr(hot, "MOST_HOT", 3)
    rows = spark.range(1000).selectExpr("id", "if(id % 3 = 0, 0, id % 50) as k")
    counted = rows.groupBy("k").count().where("k % 2 = 0")
    found = hot.join_counted(rows, counted, ["k"], "count")
    assert sorted(r.id for r in found.collect()) == sorted(r.id for r in rows.where("k % 2 = 0").collect())
