"""Stretches of runs, balanced ports, stale reads, forecasts, runs in turn and backfills.

All parcels, batches and reads built here are made up for the tests.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sortroute import schemas
from sortroute.jobs import lookups, pipeline, routes, state
from sortroute.operators.balance import balance
from sortroute.plans.history import stretches_at
from sortroute.sources.sinks import without_placeholders
from sortroute.sources.tables import read_table
from tests.builders import collect, heartbeats, ledger, runs, scans, t, updates


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_stretches_repeat_to_the_snapshots(spark, small):
    stretches = state.compact_snapshot_history(spark, small).cache()
    columns = ["job_ref", "serial_number", "numeration", "updated_at"]
    every = read_table(spark, small, "batch_runs").select("job_ref")
    within = F.col("job_ref").between(F.col("from_job_ref"), F.col("to_job_ref"))
    repeated = stretches.join(every, within).select(*columns)
    snapshots = state.replay_snapshot_history(spark, small).select(*columns).cache()
    assert repeated.exceptAll(snapshots).isEmpty() and snapshots.exceptAll(repeated).isEmpty()
    one = stretches_at(stretches, 300)
    assert one.count() > 0 and one.exceptAll(snapshots.where("job_ref = 300")).isEmpty()
    numbers = {r.job_ref: n for n, r in enumerate(every.orderBy("job_ref").collect())}
    rows = stretches.collect()
    ends = {(r.serial_number, r.numeration, r.updated_at, numbers[r.to_job_ref] + 1) for r in rows}
    assert not any((r.serial_number, r.numeration, r.updated_at, numbers[r.from_job_ref]) in ends for r in rows)


def test_no_single_move_improves_the_balance(spark, small):
    rows = routes.balance_port_load(spark, small).collect()
    load = Counter()
    for r in rows:
        load[r.port] += r.parcels
    ports = {r.port for r in routes.select_map_version(spark, small).collect()} - {0}
    assert set(load) <= ports and len({r.numeration for r in rows}) == len(rows) > 0
    assert not any(load[p] + r.parcels < load[r.port] for r in rows for p in ports - {r.port})
    codes = spark.createDataFrame([("AAA", 3)], "numeration string, parcels long")
    assert balance(codes, spark.createDataFrame([], "port int")).count() == 0


def test_reads_before_a_port_change(spark, small):
    """Checked against the served intervals, read by read."""
    served = {}
    for r in routes.route_validity_intervals(spark, small).collect():
        served.setdefault(r.serial_number, []).append(r)
    run_at = {r.job_ref: r.run_at for r in read_table(spark, small, "batch_runs").collect()}
    following = {}
    reads = {}
    for r in sorted(read_table(spark, small, "barcode_scans").collect(), key=lambda r: (r.created_at, r.request_id), reverse=True):
        following[r.request_id] = reads.get(r.serial_number)
        reads[r.serial_number] = r.created_at
    expected = set()
    for r in lookups.serve_barcode_lookups(spark, small).where("status = 'ok'").collect():
        changes = [(run_at[s.from_job_ref], s.port) for s in served[r.serial_number] if run_at[s.from_job_ref] > r.created_at]
        until = following[r.request_id]
        if changes and (until is None or min(changes)[0] <= until):
            expected.add((r.request_id, r.port, min(changes)[1], min(changes)[0], until))
    got = lookups.ports_changed_after_scan(spark, small).collect()
    assert {(r.request_id, r.port, r.new_port, r.changed_at, r.next_read_at) for r in got} == expected
    assert len(got) == len(expected) > 0


def _write(df, root, name):
    df.write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))


def _page(page, job_ref, serial, name, status=200):
    record = {"serialNumber": serial, "logisticsPointId": 1, "logisticsPointName": name, "updatedAt": "2026-03-01T02:30:00Z"}
    return (page, job_ref, 1, 1, status, t(2), json.dumps([record]))


def test_runs_in_turn_store_what_the_next_one_needs(spark, tmp_path):
    root = str(tmp_path)
    _write(ledger(spark, [1, 2, 3, 5], maps={0: [("AAA", 1)], 4: [("AAA", 2)]}), root, "batch_ledger")
    _write(updates(spark, [(1, 0, "P1", 1, "AAA - x", t(1, 1))]), root, "parcel_updates")
    _write(runs(spark, [(1, t(1, 2, 10), 0)]), root, "batch_runs")
    _write(scans(spark, []), root, "barcode_scans")
    _write(heartbeats(spark, []), root, "heartbeats")
    pages = [_page(1, 2, "P2", "AAA - y"), _page(2, 3, None, "AAA - y"), _page(3, 5, "P3", "AAA - y", status=500)]
    _write(spark.createDataFrame(pages, schemas.FEED_PAGES), root, "feed_pages")
    result = pipeline.runs_in_turn(spark, root)
    columns = ("job_ref", "run_at", "map_ref", "carried", "new_rows", "total", "ports_changed")
    naive = [(j, at.replace(tzinfo=None), *rest) for j, at, *rest in [(2, t(1, 3, 10), 0, 1, 1, 2, 1), (3, t(1, 4, 10), 4, 2, 0, 2, 2)]]
    assert collect(result.report, *columns) == naive
    assert result.blocked.first().id == 5
    result.commit(root)
    assert read_table(spark, root, "heartbeats").count() == 2
    assert pipeline.runs_in_turn(spark, root).report.count() == 0


def test_backfill_can_be_run_again(spark, tmp_path):
    root = str(tmp_path)
    _write(ledger(spark, [1], maps={2: [("AAA", 7)]}), root, "batch_ledger")
    windows = [(9, t(1), t(1, 1), "normal"), (4, t(1, 1), t(1, 2), "normal"), (5, t(1, 2), t(1, 3), "normal")]
    _write(spark.createDataFrame(windows, schemas.BACKFILL_WINDOWS), root, "backfill_windows")

    def reply(number, hour, attempt, name, elapsed=5):
        bounds = [(t(1, hour + n) + timedelta(hours=1)).strftime("%Y-%m-%dT%H:%M:%S.000+01:00") for n in (0, 1)]
        return (number, *bounds, attempt, elapsed, 200, _page(0, 0, "P1", name)[-1])

    replies = [reply(1, 0, 1, "BBB - late", 30_001), reply(2, 0, 2, "BBB - x"), reply(3, 1, 6, "AAA - x"), reply(4, 2, 7, "BBB - x")]
    _write(spark.createDataFrame(replies, schemas.FEED_REPLIES), root, "feed_replies")
    for _ in range(2):
        result = pipeline.past_days(spark, root)
        assert collect(result.state, "serial_number", "window_id", "numeration", "port") == [("P1", 4, "AAA", 7)]
        result.commit(root)
        assert collect(read_table(spark, root, "batch_ledger"), "id") == [(1,), (2,), (3,), (4,), (5,)]
        landed = without_placeholders(spark.read.parquet(os.path.join(root, "backfill_updates.parquet")), "serial_number")
        assert collect(landed, "job_ref", "serial_number") == [(3, "P1"), (4, "P1")]
        rejected = spark.read.parquet(os.path.join(root, "backfill_rejected.parquet"))
        assert collect(rejected, "job_ref", "reason") == [(5, "fetch_failed")]


def test_backfilled_parcels_enter_the_state(spark, tmp_path):
    """A window without an answer waits; it neither runs as empty nor holds up the others."""
    root = str(tmp_path)
    _write(ledger(spark, [1], maps={2: [("AAA", 7)]}), root, "batch_ledger")
    _write(updates(spark, [(1, 0, "P1", 1, "AAA - x", t(1, 1))]), root, "parcel_updates")
    _write(runs(spark, [(1, t(1, 3), 2)]), root, "batch_runs")
    _write(spark.createDataFrame([], schemas.FEED_PAGES), root, "feed_pages")
    _write(scans(spark, []), root, "barcode_scans")
    _write(heartbeats(spark, []), root, "heartbeats")
    _write(spark.createDataFrame([(4, t(1), t(1, 1), "normal"), (5, t(1, 1), t(1, 2), "normal")], schemas.BACKFILL_WINDOWS), root, "backfill_windows")
    bounds = [(t(1, hour) + timedelta(hours=1)).strftime("%Y-%m-%dT%H:%M:%S.000+01:00") for hour in (1, 2)]
    _write(spark.createDataFrame([(1, *bounds, 1, 5, 200, _page(0, 0, "P9", "AAA - x")[-1])], schemas.FEED_REPLIES), root, "feed_replies")
    pipeline.past_days(spark, root).commit(root)
    taken = [pipeline.next_batch_run(spark, root, f"2026-03-0{day}T00:00:00Z").commit(root) for day in (2, 3)]
    assert taken == [[4], []]
    snapshot = without_placeholders(spark.read.parquet(os.path.join(root, "snapshots.parquet")), "serial_number")
    assert collect(snapshot, "job_ref", "serial_number") == [(4, "P1"), (4, "P9")]
    assert read_table(spark, root, "parcel_updates").count() == 2
