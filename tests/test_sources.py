"""Feed fetching, landing from responses, ledger registration and versioned sinks.

Feed payloads here are made up for the tests and served from local files.
"""

from __future__ import annotations

import io
import json
import os
import tempfile
import time
import urllib.request
from datetime import datetime, timezone

from pyspark.sql import functions as F

from sortroute.functions.columns import to_utc
from sortroute.operators.timeops import plan_windows
from sortroute.sources import sinks
from sortroute.sources.feed_source import NO_ANSWER, Window, fetch_window, fetch_windows, responses_as_pages, window_stream
from sortroute.sources.ledger import ingest_windows, load_routing_maps, register_batches, register_map
from sortroute.sources.tables import UnknownTableError, dump_table, select_version
from sortroute.streaming.windows import feed_window_stream
from tests.builders import collect, ledger, t

RECORD = {"serialNumber": "X1", "logisticsPointId": 7, "logisticsPointName": "123 - a", "updatedAt": "2026-03-02T10:00:00.000+01:00"}


def _payload_dir():
    d = tempfile.mkdtemp(prefix="feed-")
    with open(os.path.join(d, "1.json"), "w") as fh:
        json.dump([RECORD, dict(RECORD, serialNumber="X2", extra=1)], fh)
    with open(os.path.join(d, "2.json"), "w") as fh:
        json.dump({"error": "upstream unavailable"}, fh)
    return d


def test_live_windows_are_registered_then_fetched_and_resumed(spark, tmp_path):
    """The stream goes on from its last window end; ids follow the ledger, whatever is restarted."""
    for k in range(31, 36):
        (tmp_path / f"{k}.json").write_text(json.dumps([dict(RECORD, serialNumber=f"S{k}")]))
    led, asked = ledger(spark, [7, 30]), []

    def fetch(windows):
        asked.extend(r.job_ref for r in windows.orderBy("job_ref").collect())
        return responses_as_pages(fetch_windows(spark, f"file://{tmp_path}/{{job_ref}}.json", windows, retry_delays=[]))

    for now in ("2026-03-02T12:05:00+00:00", "2026-03-02T12:55:00+00:00", "2026-03-02T14:00:00+00:00"):
        windows = window_stream(spark, "2026-03-02T09:20:00+00:00", now)
        landed = feed_window_stream(led, windows, fetch, str(tmp_path / "out"))
    assert asked == [31, 32, 33, 34, 35]
    begins = [int(at.timestamp()) for at in (t(2, 9, 20), t(2, 10), t(2, 11), t(2, 12), t(2, 13))]
    assert collect(landed, "job_ref", "serial_number", "window_id") == [(k, f"S{k}", at) for k, at in zip(asked, begins)]
    registered = spark.read.parquet(str(tmp_path / "out" / "batch_ledger"))
    assert collect(registered, "id") == [(k,) for k in asked]


def test_an_answer_that_trickles_in_too_long_counts_as_failed(monkeypatch):
    class Trickle(io.BytesIO):
        status = 200

        def read1(self, size=-1):
            time.sleep(0.05)
            return super().read1(2)

    monkeypatch.setattr(urllib.request, "urlopen", lambda url, timeout: Trickle(b"[1, 2, 3, 4, 5, 6]"))
    window = Window(1, "a", "b")
    assert [row[3] for row in fetch_window("http://feed.example/", window, 0.2, [0], sleep=lambda _: None)] == [NO_ANSWER] * 2
    assert [row[3] for row in fetch_window("http://feed.example/", window, 5, [0])] == [200]


def test_register_batches_round_trip(spark):
    led = ledger(spark, [1, 2], maps={5: [("100", 1)]})
    windows = spark.createDataFrame([(t(2, 10, 20), t(2, 11), "leading"), (t(2, 11), t(2, 12), "normal")], "date_from timestamp, date_to timestamp, type string")
    new = register_batches(led, windows, t(3))
    assert [r["id"] for r in new.orderBy("id").collect()] == [6, 7]
    back = ingest_windows(new)
    assert collect(back, "date_from", "date_to", "kind") == collect(
        windows.select(F.col("date_from").alias("a"), F.col("date_to").alias("b"), "type"), "a", "b", "type"
    )
    entries = spark.createDataFrame([(1, "Скопје", 4), (0, "201", 9)], "pos int, numeration string, port int")
    version = register_map(led, entries, t(3))
    assert collect(load_routing_maps(version), "job_ref", "pos", "numeration", "port") == [(6, 0, "201", 9), (6, 1, "Ско", 4)]


def test_plan_windows_modes(spark):
    led = ledger(spark, [1])
    as_of = datetime(2026, 3, 2, 12, 34, 56, tzinfo=timezone.utc)
    hourly = collect(plan_windows(spark, led, as_of, "hourly"), "date_from", "date_to", "type")
    assert hourly == [(datetime(2026, 3, 2, 11), datetime(2026, 3, 2, 12), "normal")]
    assert plan_windows(spark, led, as_of, "bootstrap").count() == 0
    boot = collect(plan_windows(spark, ledger(spark, []), as_of, "bootstrap"), "date_from", "type")
    assert boot == [(datetime(2026, 3, 2, 10, 34, 56), "leading")]
    back = plan_windows(spark, led, as_of, "backfill", days=1)
    assert back.count() == 25
    catch = plan_windows(spark, led, as_of, "catch_up")
    assert catch.agg(F.min("date_from")).first()[0] == datetime(2026, 3, 1, 2)


def test_dump_table_accepts_known_names_only(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    assert dump_table(spark, root, "batch_runs").columns == ["job_ref", "run_at", "map_ref"]
    for bad in ["batch_runs; DROP TABLE x", "Batch_runs", "../batch_runs", "events"]:
        try:
            dump_table(spark, root, bad)
        except UnknownTableError:
            continue
        raise AssertionError(bad)


def test_versioned_writes_replace_only_their_version(spark):
    out = tempfile.mkdtemp(prefix="sink-")
    path = os.path.join(out, "snap")
    a = spark.createDataFrame([(1, "A"), (2, "B")], "job_ref long, s string")
    sinks.write_version(a, path, ["job_ref"])
    sinks.write_version(spark.createDataFrame([(2, "C")], "job_ref long, s string"), path, ["job_ref"])
    assert collect(spark.read.parquet(path), "job_ref", "s") == [(1, "A"), (2, "C")]
    assert collect(select_version(spark.read.parquet(path)), "s") == [("C",)]
    log = os.path.join(out, "log")
    rows = spark.createDataFrame([(1, "x"), (2, "y")], "request_id long, v string")
    sinks.append_new(rows, log, ["request_id"])
    sinks.append_new(rows, log, ["request_id"])
    assert spark.read.parquet(log).count() == 2


def test_to_utc_on_ledger_text(spark):
    df = spark.createDataFrame([("2026-03-18T11:00:00.000+01:00",)], "x string")
    assert df.select(to_utc("x")).first()[0] == datetime(2026, 3, 18, 10)
