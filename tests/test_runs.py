"""Runs that follow one another, and batches and runs that arrive in either order.

All parcels, batches and reads are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest

from sortroute import schemas
from sortroute.functions.columns import simple_upper, to_utc
from sortroute.jobs import pipeline as jobs
from sortroute.sources import sinks
from sortroute.sources.ledger import load_routing_maps
from sortroute.sources.tables import read_table
from tests.builders import collect, heartbeats, ledger, runs, scans, t, updates

MAPS = {100: [("AAA", 1), ("BBB", 2)]}


def _page(page, job_ref, records, status=200):
    body = json.dumps([{"serialNumber": s, "logisticsPointId": 1, "logisticsPointName": n, "updatedAt": u} for s, n, u in records])
    return (page, job_ref, 1, 1, status, t(2), body if status == 200 else "{}")


def _write(df, root, name):
    df.write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))


@pytest.fixture
def root(spark, tmp_path):
    folder = str(tmp_path)
    _write(ledger(spark, [1, 2, 3], maps=MAPS), folder, "batch_ledger")
    _write(updates(spark, [(1, 0, "P1", 1, "AAA - x", t(1, 1))]), folder, "parcel_updates")
    _write(runs(spark, [(1, t(1, 3), 100)]), folder, "batch_runs")
    _write(scans(spark, []), folder, "barcode_scans")
    _write(heartbeats(spark, [("route_cache", t(1, 3))]), folder, "heartbeats")
    return folder


def _snapshots(spark, root):
    rows = sinks.without_placeholders(spark.read.parquet(os.path.join(root, "snapshots.parquet")), "serial_number")
    return collect(rows, "job_ref", "serial_number", "numeration")


def test_committed_runs_follow_one_another(spark, root):
    pages = [_page(1, 2, [("P2", "BBB - y", "2026-03-01T02:30:00Z")]), _page(2, 3, [("P1", "BBB - y", "2026-03-01T03:30:00Z")])]
    _write(spark.createDataFrame(pages, schemas.FEED_PAGES), root, "feed_pages")
    taken = []
    for hour in (5, 6, 7):
        result = jobs.next_batch_run(spark, root, f"2026-03-01T0{hour}:00:00Z")
        taken.append([r.job_ref for r in result.runs.collect()])
        result.commit(root, t(1, hour))
    assert taken == [[2], [3], []]
    assert _snapshots(spark, root) == [(2, "P1", "AAA"), (2, "P2", "BBB"), (3, "P1", "BBB"), (3, "P2", "BBB")]
    assert collect(read_table(spark, root, "batch_runs"), "job_ref") == [(1,), (2,), (3,)]
    assert collect(spark.read.parquet(os.path.join(root, "current_routes.parquet")), "serial_number", "port") == [("P1", 2), ("P2", 2)]
    assert read_table(spark, root, "parcel_updates").count() == 3


def test_failed_fetch_leaves_everything_as_it_is(spark, root):
    _write(spark.createDataFrame([_page(1, 2, [], status=500)], schemas.FEED_PAGES), root, "feed_pages")
    result = jobs.next_batch_run(spark, root, "2026-03-01T05:00:00Z")
    assert result.snapshot.count() == result.derivation.count() == 0
    assert result.blocked.first().id == 2
    result.commit(root, t(1, 5))
    assert not os.path.exists(os.path.join(root, "snapshots.parquet"))


def test_text_edges(spark):
    rows = spark.createDataFrame([("2026-03-01T00:00:00Z\n", "straße é")], "time string, word string")
    assert tuple(rows.select(to_utc("time"), simple_upper("word")).first()) == (None, "STRAßE É")
    bad = ledger(spark, extra=[(7, "sort_map", '[{"numeration":"AAA","port":"12\\n"}]', t(1))])
    assert load_routing_maps(bad).count() == 0
