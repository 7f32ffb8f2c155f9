"""Fetching the live feed: a Spark data source with one partition per window.

Each planned window is one input partition, so fetches run in parallel on
executors. A partition asks the feed for its window, bounds sent as local
ISO time, and retries a failed attempt (non-2xx status, a body that is not
a JSON array, or no whole answer within the timeout) after each delay in turn
(by default 1, 2, 4, 8 and 16 minutes). Every attempt becomes one raw
response row, shaped like the stored ``feed_pages``; when all attempts fail
the window's rows show only failures, so landing reports the batch as
failed and never as empty. The delays hold an executor slot, so they are
options.

A second source streams the windows themselves, hour by hour up to the current
one. Its offset is the last window end, so a restarted stream goes on where it
stopped. It fetches nothing: windows must be registered first, and the ledger gives them their ids.
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from sortroute.functions.columns import to_local_iso

SOURCE_NAME = "parcel_feed"
WINDOW_SOURCE_NAME = "parcel_feed_windows"
RESPONSE_SCHEMA = "job_ref long, page_no int, attempt int, http_status int, fetched_at timestamp, body string"
# Waits before each retry of a failed fetch, in seconds (1, 2, 4, 8, 16 minutes).
DEFAULT_RETRY_DELAYS = (60, 120, 240, 480, 960)
DEFAULT_TIMEOUT_S = 30.0
NO_ANSWER = 0
CHUNK = 1 << 16


class Window(InputPartition):
    def __init__(self, job_ref: int, date_from: str, date_to: str):
        self.job_ref = job_ref
        self.date_from = date_from
        self.date_to = date_to


def _is_array(body: str) -> bool:
    try:
        return isinstance(json.loads(body), list)
    except (TypeError, ValueError):
        return False


def _read_until(response, deadline: float) -> bytes:
    """The whole answer, piece by piece; a timeout if it isn't there by ``deadline``."""
    parts = []
    while part := response.read1(CHUNK):
        parts.append(part)
        if time.monotonic() > deadline:
            raise TimeoutError("the answer took too long")
    return b"".join(parts)


def fetch_window(url_template: str, window: Window, timeout: float, delays, sleep=time.sleep):
    """Fetch one window with retries; yields one response tuple per attempt."""
    url = url_template.format(
        dateFrom=urllib.parse.quote(window.date_from), dateTo=urllib.parse.quote(window.date_to), job_ref=window.job_ref
    )
    waits = list(delays)
    for attempt in range(1, len(waits) + 2):
        status, body = NO_ANSWER, ""
        try:
            deadline = time.monotonic() + timeout
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                status = getattr(resp, "status", None) or 200
                body = _read_until(resp, deadline).decode("utf-8")
        except urllib.error.HTTPError as err:
            status, body = err.code, err.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException, UnicodeDecodeError) as err:
            status, body = NO_ANSWER, str(err)
        fetched = datetime.now(timezone.utc)
        yield (window.job_ref, 0, attempt, status, fetched, body)
        if 200 <= status <= 299 and _is_array(body):
            return
        if attempt <= len(waits):
            sleep(waits[attempt - 1])


def _options(options):
    delays = json.loads(options.get("retry_delays", json.dumps(list(DEFAULT_RETRY_DELAYS))))
    return options["url"], float(options.get("timeout", DEFAULT_TIMEOUT_S)), delays


class FeedReader(DataSourceReader):
    def __init__(self, options):
        self.url, self.timeout, self.delays = _options(options)
        self.windows = json.loads(options.get("windows", "[]"))

    def partitions(self):
        return [Window(w["job_ref"], w["dateFrom"], w["dateTo"]) for w in self.windows]

    def read(self, partition):
        yield from fetch_window(self.url, partition, self.timeout, self.delays)


def _hour_pieces(start: datetime, end: datetime):
    """[start, end) cut at UTC hours (the planning of a stream offset range)."""
    out, cur = [], start
    while cur < end:
        nxt = min(cur.replace(minute=0, second=0, microsecond=0) + timedelta(hours=1), end)
        out.append((cur, nxt))
        cur = nxt
    return out


class WindowStreamReader(DataSourceStreamReader):
    """Offsets are window ends; each micro-batch plans the hours since the last one."""

    def __init__(self, options):
        self.start = options["start"]
        self.now = options.get("now")

    def initialOffset(self):
        return {"end": self.start}

    def latestOffset(self):
        now = datetime.fromisoformat(self.now) if self.now else datetime.now(timezone.utc)
        end = now.replace(minute=0, second=0, microsecond=0)
        return {"end": max(end, datetime.fromisoformat(self.start)).isoformat()}

    def partitions(self, start, end):
        pieces = _hour_pieces(datetime.fromisoformat(start["end"]), datetime.fromisoformat(end["end"]))
        return [Window(int(a.timestamp()), a.isoformat(), b.isoformat()) for a, b in pieces]

    def read(self, partition):
        yield partition.job_ref, datetime.fromisoformat(partition.date_from), datetime.fromisoformat(partition.date_to), "normal"

    def commit(self, end):
        return None


class WindowSource(DataSource):
    """``spark.readStream.format("parcel_feed_windows")``: options start, now. A window's id is its first second."""

    @classmethod
    def name(cls):
        return WINDOW_SOURCE_NAME

    def schema(self):
        return "window_id long, date_from timestamp, date_to timestamp, type string"

    def streamReader(self, schema):
        return WindowStreamReader(self.options)


class FeedSource(DataSource):
    """``spark.read.format("parcel_feed")``: options url, windows, timeout, retry_delays."""

    @classmethod
    def name(cls):
        return SOURCE_NAME

    def schema(self):
        return RESPONSE_SCHEMA

    def reader(self, schema):
        return FeedReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(FeedSource)
    spark.dataSource.register(WindowSource)


def fetch_windows(
    spark: SparkSession,
    url: str,
    windows: DataFrame,
    timeout: float = DEFAULT_TIMEOUT_S,
    retry_delays=DEFAULT_RETRY_DELAYS,
) -> DataFrame:
    """Fetch one response per planned window (job_ref, date_from, date_to).

    The window table is a plan of a few hours, so it is brought to the
    driver to become the source's partitions; the bounds are rendered as
    local ISO text by Spark first. ``url`` may hold {dateFrom}, {dateTo} and
    {job_ref}. Returns raw response rows (job_ref, page_no, attempt,
    http_status, fetched_at, body).
    """
    register(spark)
    rendered = windows.select(
        "job_ref", to_local_iso("date_from").alias("dateFrom"), to_local_iso("date_to").alias("dateTo")
    )
    plan = [r.asDict() for r in rendered.collect()]
    return (
        spark.read.format(SOURCE_NAME)
        .option("url", url)
        .option("windows", json.dumps(plan))
        .option("timeout", str(timeout))
        .option("retry_delays", json.dumps(list(retry_delays)))
        .load()
    )


def window_stream(spark: SparkSession, start: str, now: str | None = None) -> DataFrame:
    """A stream of the windows to fetch, hour by hour from ``start`` (ISO instant) to the current hour or ``now``."""
    register(spark)
    reader = spark.readStream.format(WINDOW_SOURCE_NAME).option("start", start)
    return (reader.option("now", now) if now else reader).load()


def save_responses(responses: DataFrame, path: str) -> DataFrame:
    """Store fetched responses once, by batch, and read them back.

    A fetch is not repeatable (the feed may answer differently), so the
    responses are written before anything is derived from them; rerunning a
    batch's fetch replaces that batch only. Returns the stored rows in the
    shape of ``feed_pages``.
    """
    from sortroute.sources.sinks import write_version

    write_version(responses_as_pages(responses), path, ["job_ref"])
    return responses.sparkSession.read.parquet(path).select(
        "page_id", "job_ref", "page_no", "attempt", "http_status", "fetched_at", "body"
    )


def responses_as_pages(responses: DataFrame) -> DataFrame:
    """Raw responses in the shape of ``feed_pages``.

    page_id is a hash of (job_ref, page_no, attempt), unique per attempt.
    """
    return responses.select(
        F.xxhash64("job_ref", "page_no", "attempt").alias("page_id"),
        "job_ref",
        "page_no",
        "attempt",
        "http_status",
        "fetched_at",
        "body",
    )


__all__ = ["fetch_windows", "register", "responses_as_pages", "save_responses", "window_stream"]
