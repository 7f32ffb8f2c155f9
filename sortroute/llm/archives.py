"""Derived records for web archives: from each response, linked metadata and plain text.

A response gives a ``metadata`` record with its HTTP headers, title and links,
and a ``conversion`` record with its text. Both keep the response's target and date, refer to it
by its record id and carry its payload digest. Ids of derived records
follow from the response's, so a rerun writes the same records.

Bodies are read without their transfer and content encodings: chunked, gzip and deflate. Bodies in other
encodings, such as br, must be decoded before. Some crawlers store decoded bodies under the headers as they
came, so a body that isn't in the encoding its headers name is read as it is. So is one that would expand to
more than ``MOST_EXPANDED`` bytes. Pages are read from left to right, in time proportional to their size, however broken.

Records are complete WARC 1.1 records; put one after another they are a valid file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDING = re.compile(r"<(?:(!--)|(script|style|noscript|template|head|title)\b)", re.IGNORECASE)
BREAK = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|section|article|header|footer|nav|blockquote|pre|hr)\b[^>]*>", re.IGNORECASE)
TAG = re.compile(r"<[!/?a-zA-Z][^>]*>")
TITLE = re.compile(r"<title[^>]*>", re.IGNORECASE)
ANCHOR = re.compile(r"<a\b[^>]*>", re.IGNORECASE)
TARGET = re.compile(r"\bhref\s*=\s*[\"']?([^\"'\s>]+)", re.IGNORECASE)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.IGNORECASE)
CHUNK = re.compile(rb"([0-9a-fA-F]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
DEFLATED = ("gzip", "x-gzip", "deflate")
#: Bytes that a compressed body may expand to.
MOST_EXPANDED = 256 << 20

COLUMNS = "response_id string, record_id string, type string, target_uri string, content_type string, payload_digest string, block_digest string, block string, record binary"


def digest(block: bytes) -> str:
    """SHA-1 in base 32, as archives label their blocks."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


@cache
def _end_of(name: str) -> re.Pattern[str]:
    return re.compile("-->" if name == "!--" else rf"</{name} ?>", re.IGNORECASE)


def _shown(html: str) -> str:
    """The page without comments, scripts and the like. What is never closed stays."""
    parts, at, unclosed = [], 0, set()
    for begin in HIDING.finditer(html):
        name = (begin[1] or begin[2]).lower()
        if begin.start() < at or name in unclosed:
            continue
        if end := _end_of(name).search(html, begin.end()):
            parts.append(html[at : begin.start()])
            at = end.end()
        else:
            unclosed.add(name)
    return " ".join([*parts, html[at:]])


def _with_tags(html: str) -> tuple[str, str]:
    """The page up to its last tag, and the rest."""
    end = html.rfind(">") + 1
    return html[:end], html[end:]


def plain_text(html: str) -> str:
    """The visible text, one line for each block, blanks joined."""
    tagged, rest = _with_tags(_shown(re.sub(r"\s+", " ", html)))
    text = unescape(TAG.sub("", BREAK.sub("\n", tagged)) + rest)
    return "\n".join(filter(None, (" ".join(line.split()) for line in text.split("\n"))))


def _title(html: str) -> str | None:
    if begin := TITLE.search(html):
        end = re.compile("</title", re.IGNORECASE).search(html, begin.end())
        return html[begin.end() : end.start()] if end else None
    return None


def _joined(body: bytes) -> bytes:
    """The data of a chunked body; if it is cut off, what there is."""
    parts, at = [], 0
    while size := CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            break
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length + 2
    else:
        if at < len(body):
            return body
    return b"".join(parts)


def _inflated(body: bytes) -> bytes:
    """The data of a gzip or deflate body; if it is cut off, what there is."""
    for kind in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        parts, rest, room = [], body, MOST_EXPANDED
        try:
            while rest:
                stream = zlib.decompressobj(kind)
                parts.append(stream.decompress(rest, room + 1))
                rest, room = stream.unused_data, room - len(parts[-1])
                if room < 0:
                    return body
        except zlib.error:
            if not any(parts):
                continue
        return b"".join(parts)
    return body


def _encodings(lines: list[str], header: str) -> list[str]:
    """The encodings that a header names, the last one applied first."""
    values = [value for name, _, value in (line.partition(":") for line in lines) if name.strip().lower() == header]
    return [name.strip().lower() for name in ",".join(values).split(",")][::-1]


def _split(content: bytes) -> tuple[list[str], str, bytes]:
    """Header lines, text and body of an HTTP response. The body keeps its content encoding, as payload digests cover it."""
    head, _, body = content.partition(b"\r\n\r\n")
    lines = head.decode("latin-1").split("\r\n")
    for name in _encodings(lines, "transfer-encoding"):
        body = _joined(body) if name == "chunked" else _inflated(body) if name in DEFLATED else body
    plain = body
    for name in _encodings(lines, "content-encoding"):
        plain = _inflated(plain) if name in DEFLATED else plain
    kind = next((line for line in lines if line.lower().startswith("content-type:")), "")
    charset = CHARSET.search(kind) or CHARSET.search(plain[:1024].decode("latin-1"))
    try:
        text = plain.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = plain.decode("utf-8", "replace")
    return lines, text, body


def _one_line(text: str) -> str:
    return " ".join(text.split())


def derived(response_id: str, target_uri: str | None, date: str | None, content: bytes | None) -> Iterator[tuple]:
    """The metadata and the conversion record of one response, as rows of ``COLUMNS``."""
    lines, html, body = _split(content or b"")
    tagged, _ = _with_tags(html)
    title = _title(tagged)
    links = [link[1] for anchor in ANCHOR.finditer(tagged) if (link := TARGET.search(anchor[0]))]
    fields = [("http-status-line", lines[0]), *((f"http-header-{name.strip().lower()}", value) for name, mark, value in (line.partition(":") for line in lines[1:]) if mark)]
    fields += [("title", unescape(title))] if title is not None else []
    fields += [("outlink", unescape(link)) for link in dict.fromkeys(links)]
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{name}: {_one_line(value)}\r\n" for name, value in fields)),
        "conversion": ("text/plain; charset=utf-8", plain_text(html)),
    }
    for kind, (content_type, block) in blocks.items():
        data = block.encode("utf-8", "replace")
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {response_id}')}>"
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_id,
            "WARC-Refers-To": response_id,
            "WARC-Target-URI": target_uri,
            "WARC-Date": date,
            "WARC-Payload-Digest": digest(body),
            "WARC-Block-Digest": digest(data),
            "Content-Type": content_type,
            "Content-Length": str(len(data)),
        }
        head = "WARC/1.1\r\n" + "".join(f"{name}: {_one_line(value)}\r\n" for name, value in headers.items() if value)
        record = head.encode("utf-8", "replace") + b"\r\n" + data + b"\r\n\r\n"
        yield response_id, record_id, kind, target_uri, content_type, digest(body), digest(data), block, record


def derived_records(responses: DataFrame) -> DataFrame:
    """Two rows for each response, with the columns ``COLUMNS``.

    ``responses`` has ``response_id`` (the record id, in angle brackets), ``target_uri``, ``date`` (ISO text)
    and ``content`` (binary: the HTTP response with its headers). Responses without an id are left out, as nothing could refer
    to them; null contents are empty. Repeated responses give repeated records.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 8 + [pa.binary()]
        names = [column.split()[0] for column in COLUMNS.split(", ")]
        for batch in batches:
            rows = [row for response in zip(*(column.to_pylist() for column in batch.columns)) for row in derived(*response)]
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    columns = responses.where("response_id is not null").select("response_id", "target_uri", "date", F.col("content").cast("binary"))
    return columns.mapInArrow(convert, COLUMNS)
