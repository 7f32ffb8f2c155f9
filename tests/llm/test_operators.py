"""Every operator against a plain version on small tables. All texts, numbers and addresses are made up for the tests."""

from __future__ import annotations

import gzip
import os
import random
import textwrap
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from sortroute.llm import archives, domain_fit, fingerprints, jobs, license_texts, licenses, mixing, packing, passages, private_data, quality, simhash
from sortroute.llm.components import components

SCHEMA = "doc_id long, text string, source string, n_chars long, id string, length string, key string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark, texts, sources=("a",)):
    """Documents numbered from 0, with further columns whose names the operators use inside."""
    rows = [(i, text, sources[i % len(sources)], len(text or ""), "x", "y", "z") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _texts():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["The", "end.", "Öl"]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(40)]
    texts += [texts[3], texts[3] + " more", "\n".join([texts[4], texts[5]]), texts[6].replace(" ", "\t")]
    return [*texts, None, "", " \n ", "one", "same " * 200, " ".join(draw.choices(words, k=3000)), "a\x1cb c d"]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return _table(spark, texts, ("a", "b", None)).cache()


def _words(text):
    return (text or "").encode().split()


def test_empty_tables_and_null_ids(spark):
    none = _table(spark, [])
    odd = spark.createDataFrame([(None, None, None, None, None, None, None)] * 2 + [(1, "word " * 20, None, None, None, None, None)] * 2, SCHEMA)
    field = private_data.Field({})
    target = none.select("doc_id")
    for run in (
        mixing.mix, mixing.mixed_documents, quality.judged, simhash.near_duplicates, passages.without_repeated_passages,
        fingerprints.fingerprinted, lambda d: private_data.found_spans(d, field), lambda d: private_data.redacted(d, field),
        lambda d: packing.pack(packing.token_pieces(d, TOKENIZER, 16), 16), lambda d: domain_fit.scores(d, target),
    ):
        assert run(none).count() == 0
        assert run(odd).count() >= 2
    assert licenses.found_licenses(none).count() == licenses.found_licenses(odd).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(2).shuffle(order)
    links = [*zip(order, order[1:]), (100, 101), (101, 100), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 60), 0), 101: 100}


def test_near_links_finds_every_pair(spark):
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(60)}
    prints |= {p ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6))) for p in prints}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    for segments in (2, 3, 4):
        links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4, segments)
        assert {tuple(r) for r in links.collect()} == expected


def test_near_duplicates_keep_copies_together(docs, texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert len(found) == len(texts)
    assert found[40].component_id == found[3].component_id == 3
    blank = [i for i, text in enumerate(texts) if not _words(text)]
    assert {(found[i].fingerprint, found[i].component_id) for i in blank} == {(0, min(blank))}


def test_repeated_passages(docs, texts):
    size, first = passages.WINDOW, {}
    for i, text in enumerate(texts):
        words = _words(text)
        for at in range(len(words) - size + 1):
            first.setdefault(tuple(words[at : at + size]), i)
    for row in passages.without_repeated_passages(docs).collect():
        words = _words(texts[row.doc_id])
        gone = {at + k for at in range(len(words) - size + 1) if first[tuple(words[at : at + size])] < row.doc_id for k in range(size)}
        kept = b" ".join(word for i, word in enumerate(words) if i not in gone).decode()
        assert (row.n_words, row.n_removed, row.kept) == (len(words), len(gone), kept)


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.mix(docs).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for row in rows:
        assert row["size"] == len(_words(texts[row.doc_id])) and row.taken <= 2 * row["size"]
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        targets[row.source] = row.target
    assert all(abs(taken[s] - targets[s]) <= 0.5 and targets[s] <= 2 * sizes[s] for s in sizes)
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-6
    mixed = Counter()
    for row in mixing.mixed_documents(docs).collect():
        mixed[row.source] += len(_words(row.text))
        assert row.n_chars == len(row.text)
    assert mixed == +taken


def test_packing_places_every_token_once(docs, texts):
    tokenizer, capacity = Tokenizer.from_file(TOKENIZER), 256
    pieces = packing.pack(packing.ids_crc32(packing.token_pieces(docs, TOKENIZER, capacity)), capacity).collect()
    expected, found, sequences = {}, {}, {}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END], "<u4")
        for at in range(0, len(ids), capacity):
            expected[i, at] = zlib.crc32(ids[at : at + capacity].tobytes())
    for row in pieces:
        found[row.doc_id, row.start] = row.ids_crc32
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert found == expected
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert ends[-1] <= capacity and [offset for offset, _ in sorted(places)] == [0, *ends[:-1]]


def test_plan_is_close_to_the_bound():
    draw = random.Random(1)
    counts = Counter(min(4096, int(draw.lognormvariate(6, 1.2)) + 1) for _ in range(20_000))
    runs = packing.plan(dict(counts), 4096)
    packed = Counter()
    for n, inside in runs:
        for length, copies in inside:
            packed[length] += n * copies
    assert packed == counts
    assert sum(n for n, _ in runs) <= 1.01 * sum(length * n for length, n in counts.items()) / 4096 + 1


def test_quality_counts_and_boilerplate(spark):
    line = "Read our terms of use before you go on"
    own = [" ".join(f"n{i}x{k}" for k in range(60)) for i in range(40)]
    texts = [f"{line}\n{text}" for text in own] + [own[0]] * 40 + ["\n".join([line] * 2 + [f"only {i} words" for i in range(3)])] + ["a b c a b c"]
    rows = {r.doc_id: r for r in quality.judged(_table(spark, texts)).collect()}
    assert all(rows[i].kept and rows[i].lost_words == 9 for i in range(40))
    assert all(rows[i].kept and rows[i].lost_words == 0 for i in range(40, 80))
    assert rows[80].n_dup_lines == 1 and rows[80].base_failed and not rows[80].kept
    assert (rows[81].n_words, rows[81].n_repeat_words, rows[81].word_chars) == (6, 6, 6)
    mostly = [f"{text}\n" + "\n".join([line] * 9) for text in ("short %d" % i for i in range(40))]
    rest = quality.judged(_table(spark, [f"{line}\n{text}" for text in own] + mostly)).where("doc_id >= 40").collect()
    assert not any(r.base_failed and r.kept for r in rest)


def test_blocks_of_fixed_lines_are_boilerplate_wherever_they_stand(spark):
    top, end = ["Home", "About us", "Sign in here"], ["All rights reserved", "Contact"]
    own = ["\n".join(" ".join(f"n{i}x{k}y{j}" for k in range(20)) for j in range(3)) for i in range(40)]
    texts = ["\n".join([*top, text, *end]) for text in own]
    rows = {r.doc_id: r for r in quality.judged(_table(spark, texts)).collect()}
    assert all(rows[i].kept and rows[i].lost_words == 10 and rows[i].cleaned == own[i] for i in range(40))


def _plain_verdicts(texts, sources, limit=quality.LIMIT):
    """Boilerplate lines and verdicts one document at a time: id to (lost words, base failed, kept, cleaned text)."""
    holders = {}
    normal = lambda line: " ".join(line.lower().split())
    for text, source in zip(texts, sources):
        for line in {*map(normal, (text or "").split("\n"))} - {""}:
            holders.setdefault((source, line), set()).add(text)
    found = {}
    for i, (text, source) in enumerate(zip(texts, sources)):
        words = (text or "").split()
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        again = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
        own = [line for line in (text or "").split("\n") if len(holders.get((source, normal(line)), ())) < limit]
        lost = len(words) - len(" ".join(own).split())
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        found[i] = (lost, failed, not failed and 100 * (len(words) - lost) >= 20 * len(words), None if text is None else "\n".join(own))
    return found


def _check_verdicts(spark, texts, sources):
    table = spark.createDataFrame([(i, text, source) for i, (text, source) in enumerate(zip(texts, sources))], "doc_id long, text string, source string")
    expected = _plain_verdicts(texts, sources)
    assert {r.doc_id: (r.lost_words, r.base_failed, r.kept, r.cleaned) for r in quality.judged(table).collect()} == expected
    assert {r.doc_id: r.text for r in quality.accepted(table).collect()} == {i: clean for i, (*_, kept, clean) in expected.items() if kept}
    return expected


def test_stub_pages_are_rejected_for_their_shared_footer(spark):
    footer = [" ".join(f"footer{k}w{j}" for j in range(8)) for k in range(12)]
    texts = ["\n".join([" ".join(f"own{i}w{j}" for j in range(12)), *footer]) for i in range(200)]
    assert not any(kept for _, _, kept, _ in _check_verdicts(spark, texts, ["a"] * 200).values())


def test_copies_count_as_one_document_beside_a_shared_footer(spark):
    footer = "Read our  TERMS of use before you go on"
    own = ["\n".join(" ".join(f"n{i}x{k}y{j}" for k in range(20)) for j in range(3)) for i in range(60)]
    texts = [f"{text}\n{footer}" for text in [own[0]] * 300 + own] + [own[1], f"{own[2]}\n\n{footer.lower()}", None, "", "a b c a b c", "same words here " * 40]
    found = _check_verdicts(spark, texts, [None if i % 7 == 0 else "a" for i in range(len(texts))])
    assert found[1][0] == 9 and found[1][2]


def test_rules_and_field_find_personal_data(spark):
    draw = random.Random(4)
    texts = [f"call +1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)} or write to b.{i}@mail.example.com from 10.{i}.0.1" for i in range(60)]
    table = _table(spark, texts)
    field = private_data.learned(table)
    text = "ring (743) 555-3824, not 2024-01-02; c@d.example and 4111 1111 1111 1111, not 4111 1111 1111 1112"
    fixed, added = private_data.all_spans(text, field)
    assert [(text[a:b], kind) for a, b, kind in fixed] == [("c@d.example", "email"), ("4111 1111 1111 1111", "card")]
    assert [(text[a:b], kind) for a, b, kind in added] == [("(743) 555-3824", "phone")]
    first = private_data.redacted(table, field).where("doc_id = 0").first()
    assert first.text == "call [phone] or write to [email] from [ip]" and first.n_chars == len(first.text)


def test_fingerprints_tell_edits(spark):
    text = "First line, as it was.\nSecond line stays.\n\nAnother section here."
    rows = fingerprints.fingerprinted(_table(spark, [text, text.replace("was", "is"), text, text + " "])).orderBy("doc_id")
    prints = [r.fingerprint for r in rows.collect()]
    assert prints[0] == prints[2] and len(set(prints)) == 3
    pair = spark.createDataFrame([(text, text.replace("was", "is"))], "a string, b string")
    trees = pair.select(fingerprints.tree(pair.a).alias("a"), fingerprints.tree(pair.b).alias("b"))
    assert trees.select(fingerprints.edited_paragraphs(trees.a, trees.b)).first()[0] == [0]


def test_domain_fit_on_held_out_documents(spark):
    draw = random.Random(6)
    good, bad = [f"g{i}" for i in range(50)], [f"b{i}" for i in range(50)]
    texts = [" ".join(draw.choices(good if i % 2 else bad, k=80) + draw.choices(good + bad, k=40)) for i in range(200)]
    table = _table(spark, texts)
    rows = domain_fit.scores(table, table.where("doc_id % 2 = 1 and doc_id < 100").select("doc_id")).where("doc_id >= 100").collect()
    assert max(r.score for r in rows if r.doc_id % 2) < min(r.score for r in rows if not r.doc_id % 2)


def test_domain_fit_learns_from_all_labelled_documents(spark, tmp_path):
    """The texts are made up; ``late`` stands only in the last of 20,100 good documents."""
    n = 20_100
    docs = spark.range(n).selectExpr("id as doc_id", f"if(id >= {n - 1}, repeat('late ', 50), 'word') as text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.selectExpr("doc_id", "1 as quality", "0 as toxic").write.parquet(str(tmp_path / "labels.parquet"))
    rows = jobs.score_domain_fit(spark, str(tmp_path))
    assert rows.where("abs(score) > 1e-9").count() == 0


def test_target_terms_stay_known_in_a_large_corpus(spark, monkeypatch):
    """Words that the target has often enough count, however small their share of all words."""
    draw = random.Random(3)
    others = [" ".join(draw.choices([f"z{i}" for i in range(30)], k=30)) for _ in range(1000)]
    table = _table(spark, ["common words here anise"] * 100 + others)
    found = []
    for share in (1e-9, 0.01):
        monkeypatch.setattr(domain_fit, "RAREST_WORD", share)
        monkeypatch.setattr(domain_fit, "RAREST_PAIR", share)
        rows = domain_fit.scores(table, table.where("doc_id < 99").select("doc_id"))
        found.append(rows.where("doc_id = 99").first().target_loss)
    assert found[0] == pytest.approx(found[1], abs=0.01)


def test_licences(spark):
    wrapped = textwrap.fill(license_texts.MIT, 60)
    texts = [
        "Some text.\nlicensed under the APACHE License, version 2.0", "Released under the MIT License.", "The license of the city is under review.", None,
        "Copyright 2024 Some Authors. Licensed under the Apache License, Version 2.0.", wrapped, f"About us. {wrapped} And more.\n" + "other words " * 50,
        "# " + textwrap.fill(license_texts.GNU.format(""), 50).replace("\n", "\n# "), "", license_texts.BSD_3, license_texts.BSD_2, "MIT", "word " * 30_000 + license_texts.MPL_2,
    ]
    found = {(r.doc_id, r.license): r for r in licenses.found_licenses(_table(spark, texts)).collect()}
    names = {0: "Apache-2.0", 1: "MIT", 4: "Apache-2.0", 5: "MIT", 6: "MIT", 7: "GPL-3.0", 9: "BSD-3-Clause", 10: "BSD-2-Clause", 12: "MPL-2.0"}
    assert set(found) == set(names.items())
    assert [found[i, names[i]].position for i in (0, 4, 6, 12)] == [2, 4, 2, 30_000]


def test_archive_records(spark):
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<title>T &amp; U</title><p>Caf\xe9<p>two<script>x</script><a href='/n'>n</a>"
    rows = spark.createDataFrame([("<urn:uuid:1>", "http://a.example/", "2026-03-01T00:00:00Z", page), (None, None, None, None), ("<urn:uuid:2>", None, None, None)], "response_id string, target_uri string, date string, content binary")
    found = {(r.response_id, r.type): r for r in archives.derived_records(rows).collect()}
    assert len(found) == 4
    text = found["<urn:uuid:1>", "conversion"]
    assert text.block == "Café\ntwo n" and text.payload_digest == archives.digest(page.partition(b"\r\n\r\n")[2])
    assert "title: T & U\r\noutlink: /n\r\n" in found["<urn:uuid:1>", "metadata"].block
    head, _, body = bytes(text.record).partition(b"\r\n\r\n")
    assert b"WARC-Refers-To: <urn:uuid:1>" in head and f"Content-Length: {len(body) - 4}".encode() in head


def test_archive_records_of_encoded_bodies():
    page = b"<title>T</title><p>Some text<a href='/n'>n</a>" * 3
    raw = zlib.compressobj(wbits=-15)
    packed = {"gzip": gzip.compress(page[:50]) + gzip.compress(page[50:]), "deflate": zlib.compress(page), "Deflate": raw.compress(page) + raw.flush(), "identity": page}
    plain = [row[7] for row in archives.derived("<urn:uuid:1>", None, None, b"HTTP/1.1 200 OK\r\n\r\n" + page)]
    for name, body in packed.items():
        chunks = b"".join(b"%x;a=b\r\n%s\r\n" % (len(part), part) for part in (body[:20], body[20:])) + b"0\r\n\r\n"
        head = f"HTTP/1.1 200 OK\r\nContent-Encoding: {name}\r\nTransfer-Encoding: chunked\r\n\r\n".encode()
        for stored in (chunks, body, page):
            metadata, conversion = archives.derived("<urn:uuid:1>", None, None, head + stored)
            assert conversion[7] == plain[1] and "title: T\r\noutlink: /n\r\n" in metadata[7]
            assert conversion[5] == archives.digest(page if stored is page else body)


@pytest.mark.parametrize("part", ["<a ", "<script ", "<script>", "<!--", "<title>", "<title ", "<p ", "</", "<a href", "<a href= ", "</script "])
def test_broken_pages_take_time_in_proportion(part):
    page = b"HTTP/1.1 200 OK\r\n\r\n<p>start</p>" + part.encode() * (1_000_000 // len(part))
    for end in (b"", b">"):
        began = time.process_time()
        *_, conversion = archives.derived("<urn:uuid:1>", None, None, page + end)
        assert conversion[7].startswith("start") and time.process_time() - began < 5


def test_bodies_that_expand_too_far_stay_as_they_are(monkeypatch):
    monkeypatch.setattr(archives, "MOST_EXPANDED", 1000)
    for size, read in ((1000, "x" * 1000), (1001, None)):
        body = gzip.compress(b"x" * size)
        *_, conversion = archives.derived("<urn:uuid:1>", None, None, b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n" + body)
        assert (conversion[7] == read) == (read is not None)
