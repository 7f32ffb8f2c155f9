"""Personal data in texts: exact rules, and a semi-Markov random field for what they miss.

The rules find e-mail addresses, IP addresses, payment cards and phone numbers in
their usual forms, and their spans always stand. The field looks at *regions*: runs of
words that hold digits or an at sign. Every stretch of a region is a candidate
segment, scored as a whole by its shape, number of digits, check digit and
neighbours; dynamic programming over segments of bounded length chooses boundaries and kinds together. It
learns from the spans that the rules find in a bounded sample of documents and
from the same spans rewritten in other usual forms. Its spans are added where they don't overlap
the rules'.

Offsets are code points, the end exclusive. Null texts are empty.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Most atoms (digit runs, letter runs, single marks) in a segment.
LONGEST = 24
#: Documents and regions that the field learns from at most.
SAMPLE_DOCUMENTS = 2000
SAMPLE_REGIONS = 4000

#: start, end, kind
Span = tuple[int, int, str]

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKED = re.compile(r"[0-9@]")
ATOM = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done, "email"
        else:
            done = at + 1
        at = text.find("@", done)


def rule_spans(text: str) -> list[Span]:
    """What the rules find, by kind in the order of ``KINDS``, then by start."""
    found = list(_emails(text)) if "@" in text else []
    if not MARKED.search(text):
        return found
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [(*m.span(), "card") for m in CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Longest runs of words that hold a digit or an at sign, with one blank between them."""
    start = end = -2
    mark = MARKED.search(text)
    while mark:
        left = max(text.rfind(c, max(end, 0), mark.start()) for c in " \n\t\r\x0b\x0c") + 1
        left = max(left, end, 0)
        right = mark.end()
        while right < len(text) and not text[right].isspace():
            right += 1
        if left == end + 1 and text[end] == " ":
            end = right
        else:
            if start >= 0:
                yield start, end
            start, end = left, right
        mark = MARKED.search(text, right)
    if start >= 0:
        yield start, end


@lru_cache(100_000)
def _features(segment: str, before: str, after: str) -> tuple[str, ...]:
    """What describes a segment as a whole, and the kinds of characters around it."""
    digits = _digits(segment)
    shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]", "9", segment))
    parts = segment.split(".")
    four = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
    address = segment.count("@") == 1 and DOMAIN.fullmatch(segment.partition("@")[2]) and all(c in LOCAL for c in segment.partition("@")[0]) and segment[0] != "@"
    return (
        "any",
        f"digits {min(len(digits), 20)}",
        f"address {bool(address)}",
        f"four parts {four}",
        f"check digit {len(digits) >= 13 and luhn(digits)} {len(digits) >= 13}",
        f"shape {shape[:40] if '@' not in shape else '@'}",
        f"marks {''.join(sorted(set(shape) - set('a9')))[:8]}",
        f"letters {'a' in shape}",
        f"before {before}",
        f"after {after}",
    )


def _around(character: str) -> str:
    return "0" if character.isdigit() else "a" if character.isalpha() else character if character in "@+(-." else ""


@lru_cache(10_000)
def candidates(region: str) -> tuple[int, list[tuple[int, int, int, int, tuple[str, ...]]]]:
    """Number of atoms, and for each segment that may be personal data: first
    atom, end atom, start, end and features."""
    cuts = [m.start() for m in ATOM.finditer(region)] + [len(region)]
    found = []
    for i, start in enumerate(cuts[:-1]):
        if not (region[start].isalnum() or region[start] in "+("):
            continue
        digits = at_signs = 0
        for j in range(i + 1, min(len(cuts), i + 1 + LONGEST)):
            last = region[cuts[j - 1] : cuts[j]]
            digits += len(last) if last[0] in "0123456789" else 0
            at_signs += last == "@"
            if digits > 19 and not at_signs or at_signs > 1:
                break
            if last[-1].isalnum() and (at_signs or digits >= 4):
                around = _around(region[start - 1 : start]), _around(region[cuts[j] : cuts[j] + 1])
                found.append((i, j, start, cuts[j], _features(region[start : cuts[j]], *around)))
    return len(cuts) - 1, found


class Field:
    """Weights of features by kind, and of one kind following another in a region."""

    def __init__(self, weights: dict[tuple[str, str], float]) -> None:
        self.weights = weights
        self.known: dict[tuple[str, ...], list[float]] = {}

    def scores(self, features: tuple[str, ...]) -> list[float]:
        if features not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[features] = [sum(self.weights.get((kind, f), 0.0) for f in features) for kind in KINDS]
        return self.known[features]

    def follows(self, last: str, kind: str) -> float:
        return self.weights.get((kind, f"follows {last}"), 0.0)

    def best(self, region: str) -> list[Span]:
        """The spans of the most probable segmentation."""
        size, segments = candidates(region)
        if not any(max(self.scores(s[4])) > 0 for s in segments):
            return []
        by_end = defaultdict(list)
        for segment in segments:
            by_end[segment[1]].append(segment)
        best: list[dict[str, tuple[float, tuple | None]]] = [{"": (0.0, None)}]
        for j in range(1, size + 1):
            here = dict(best[j - 1])
            for i, _, start, end, features in by_end[j]:
                for kind, own in zip(KINDS, self.scores(features)):
                    score, last = max((total + self.follows(last, kind), last) for last, (total, _) in best[i].items())
                    if score + own > here.get(kind, (-math.inf,))[0]:
                        here[kind] = score + own, ((start, end, kind), best[i][last][1])
            best.append(here)
        chain, found = max(best[size].values(), key=lambda x: x[0])[1], []
        while chain:
            found.append(chain[0])
            chain = chain[1]
        return found[::-1]


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top if top == -math.inf else top + math.log(sum(math.exp(v - top) for v in values))


def _expected(field: Field, region: str) -> dict[tuple[str, str], float]:
    """How often the field expects each feature in a region, over all segmentations."""
    size, segments = candidates(region)
    states = ("", *KINDS)
    ahead = [dict.fromkeys(states, -math.inf) for _ in range(size + 1)]
    after = [dict.fromkeys(states, 0.0 if j == size else -math.inf) for j in range(size + 1)]
    ahead[0][""] = 0.0
    by_end, by_start = defaultdict(list), defaultdict(list)
    for s in segments:
        by_end[s[1]].append(s)
        by_start[s[0]].append(s)
    for j in range(1, size + 1):
        terms = {state: [ahead[j - 1][state]] for state in states}
        for i, _, _, _, features in by_end[j]:
            for kind, own in zip(KINDS, field.scores(features)):
                terms[kind].append(own + _log_sum([ahead[i][last] + field.follows(last, kind) for last in states]))
        ahead[j] = {state: _log_sum(v) for state, v in terms.items()}
    for i in range(size - 1, -1, -1):
        terms = {state: [after[i + 1][state]] for state in states}
        for _, j, _, _, features in by_start[i]:
            for kind, own in zip(KINDS, field.scores(features)):
                for last in states:
                    terms[last].append(field.follows(last, kind) + own + after[j][kind])
        after[i] = {state: _log_sum(v) for state, v in terms.items()}
    total, out = after[0][""], defaultdict(float)
    for i, j, _, _, features in segments:
        for kind, own in zip(KINDS, field.scores(features)):
            for last in states:
                p = math.exp(min(0.0, ahead[i][last] + field.follows(last, kind) + own + after[j][kind] - total))
                if p > 1e-6:
                    out[kind, f"follows {last}"] += p
                    for f in features:
                        out[kind, f] += p
    return out


def _seen(region: str, spans: list[Span]) -> dict[tuple[str, str], float]:
    by_place = {(start, end): features for _, _, start, end, features in candidates(region)[1]}
    out, last = defaultdict(float), ""
    for start, end, kind in spans:
        for f in (f"follows {last}", *by_place[start, end]):
            out[kind, f] += 1
        last = kind
    return out


def other_forms(text: str, kind: str) -> list[str]:
    """The same phone or card number as people also write it."""
    digits = _digits(text)
    if kind == "phone" and len(digits) == 11:
        a, b, c = digits[1:4], digits[4:7], digits[7:]
        return [f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{digits[0]}-{a}-{b}-{c}", f"{a}.{b}.{c}"]
    if kind == "card" and len(digits) == 16:
        return [mark.join(digits[i : i + 4] for i in range(0, 16, 4)) for mark in (".", " ", "-")]
    return []


#: Made-up numbers of everyday texts that are no personal data.
PLAIN_NUMBERS = (
    "2024-01-02", "12:30:45 2024-01-02", "2024-01-02T12:30:45", "02.01.2024 12:30", "1998-2004", "1,234,567.89",
    "10 000 000", "1234567890", "1234 5678", "3.14159265", "100-200 300-400", "978-3-16-148410-0", "1/2/2024 10:15",
)


def examples(text: str) -> Iterator[tuple[str, list[Span]]]:
    """Regions with the rules' spans in them, also in other forms. Regions that a span crosses are left out."""
    spans = sorted(rule_spans(text))
    for start, end in regions(text):
        if end - start > 200:
            continue
        inside = [(a, b, kind) for a, b, kind in spans if a < end and b > start]
        if any(a < start or b > end for a, b, _ in inside) or any(x[1] > y[0] for x, y in zip(inside, inside[1:])):
            continue
        region = text[start:end]
        yield region, [(a - start, b - start, kind) for a, b, kind in inside]
        if len(inside) == 1:
            a, b, kind = inside[0][0] - start, inside[0][1] - start, inside[0][2]
            for form in other_forms(region[a:b], kind):
                yield region[:a] + form + region[b:], [(a, a + len(form), kind)]


def learn(pairs: list[tuple[str, list[Span]]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-4) -> Field:
    """Fit the field by stochastic gradient on the likelihood of the given spans."""
    weights: dict[tuple[str, str], float] = defaultdict(float)
    known = [(region, seen) for region, spans in pairs if {s[:2] for s in spans} <= {c[2:4] for c in candidates(region)[1]} for seen in [_seen(region, spans)]]
    for n in range(rounds):
        for region, seen in known:
            gradient = _expected(Field(weights), region)
            for key in gradient.keys() | seen.keys():
                weights[key] += rate / (1 + n / 2) * (seen.get(key, 0.0) - gradient.get(key, 0.0) - decay * weights[key])
    return Field(dict(weights))


def learned(docs: DataFrame) -> Field:
    """A field fitted on a random sample of the documents with digits or at signs.

    The sample is drawn by hash, before anything is sorted, so it stays small on any corpus.
    At most ``SAMPLE_DOCUMENTS`` documents give at most ``SAMPLE_REGIONS`` regions;
    regions of one shape count at most four times.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = {region: None for text in batch["text"] for start, end in regions(text.as_py()) if end - start <= 200 for region in [text.as_py()[max(0, start - 1) : end + 1]]}
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["region"])

    share = min(1.0, 10 * SAMPLE_DOCUMENTS / max(1, docs.count()))
    drawn = docs.select("text", F.xxhash64("text").alias("order")).where(F.shiftrightunsigned("order", 11) < share * 2.0**53)
    sample = drawn.where(F.col("text").rlike("[0-9@]")).orderBy("order").limit(SAMPLE_DOCUMENTS).select("text").mapInArrow(found, "region string")
    texts = [row.region for row in sample.select("region").distinct().orderBy(F.xxhash64("region"), "region").limit(SAMPLE_REGIONS).collect()]
    by_shape = {(number, ()): (number, []) for number in PLAIN_NUMBERS}
    for text in texts:
        for region, spans in examples(text):
            shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]", "9", region))
            by_shape.setdefault((shape, tuple(spans), sum(map(int, _digits(region))) % 4), (region, spans))
    return learn(list(by_shape.values()))


def all_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """The rules' spans, and those that the field adds."""
    fixed = rule_spans(text)
    added, taken = [], sorted((a, b) for a, b, _ in fixed)
    for start, end in regions(text):
        for a, b, kind in field.best(text[start:end]):
            if not any(x < start + b and y > start + a for x, y in taken):
                added.append((start + a, start + b, kind))
    return fixed, added


SPAN = "array<struct<start:int,end:int,kind:string>>"
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))


def _marked() -> Column:
    """The text if it has a digit or an at sign, else null: only these texts go to Python."""
    return F.when(F.col("text").rlike("[0-9@]"), F.col("text"))


def found_spans(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """``doc_id`` with ``fixed`` and ``added``, arrays of (start, end, kind): the
    rules' spans, in the order of ``rule_spans``, and the field's.

    The field is fitted on ``docs`` unless given.
    """
    weights = (field or learned(docs)).weights

    @F.arrow_udf(f"struct<fixed:{SPAN},added:{SPAN}>")
    def find(texts: pa.Array) -> pa.Array:
        field = Field(weights)
        both = [all_spans(text.as_py(), field) if text.is_valid else ([], []) for text in texts]
        named = [[[{"start": a, "end": b, "kind": kind} for a, b, kind in pair[i]] for pair in both] for i in (0, 1)]
        return pa.StructArray.from_arrays([pa.array(spans, SPANS) for spans in named], ["fixed", "added"])

    return docs.select(F.col("doc_id").cast("long"), find(_marked()).alias("spans")).select("doc_id", "spans.*")


def redact(text: str, field: Field) -> str:
    """The text with each span, or run of overlapping spans, replaced by its kind in brackets."""
    parts, done = [], 0
    for start, end, kind in sorted(sum(all_spans(text, field), [])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redacted(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """The documents without their personal data. ``n_chars``, if there is one, follows the text."""
    weights = (field or learned(docs)).weights

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        field = Field(weights)
        return pa.array([redact(text.as_py(), field) if text.is_valid else None for text in texts], pa.string())

    rows = docs.withColumn("text", F.coalesce(clean(_marked()), "text"))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows
