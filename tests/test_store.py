"""Runs from carried state against the whole history, and commits that stop after any write.

All parcels, batches and reads are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sortroute.jobs.inputs import Inputs
from sortroute.operators.runs import run_index
from sortroute.operators.updates import UPDATE_COLUMNS, valid_updates
from sortroute.plans import carried, counts, history
from sortroute.plans.intake import register_routing, register_until
from sortroute.plans.store import RunStore, as_runs
from sortroute.sources import sinks
from sortroute.sources.landing import land, landing_checks
from sortroute.sources.ledger import load_routing_maps, winning_entries
from sortroute.sources.tables import read_table
from tests.builders import collect, ledger, runs, scans, t, updates
from tests.test_properties import _case, _inputs

SNAPSHOT = ("job_ref", "serial_number", "numeration", "updated_at")
ROUTES = ("serial_number", "port", "job_ref", "map_ref", "pos")
COUNTS = ("prior_rows", "dropped_scanned", "dropped_expired", "superseded", "carried", "new_rows", "total")


@pytest.mark.parametrize("seed", [0, 3])
def test_runs_from_carried_state_equal_the_history(spark, seed):
    led, newest_rows, index, reads, _, run_rows, _, _ = _inputs(spark, seed)
    newest_rows = newest_rows.cache()
    maps = load_routing_maps(led)
    winners = winning_entries(maps).cache()
    table, first = as_runs(runs(spark, run_rows)), 8
    state, ended = carried.from_history(newest_rows, reads, run_index(runs(spark, run_rows[:first])), winners)
    stretches = collect(ended, *carried.STRETCH_COLUMNS)
    state = spark.createDataFrame(state.collect(), carried.STATE)
    snapshots = history.snapshot_history(newest_rows, reads, index).cache()
    derivations = history.route_history(newest_rows, index, maps).cache()
    evictions = {r.job_ref: r for r in counts.snapshot_eviction_counts(newest_rows, reads, index).collect()}
    for last, run in zip(table[first - 1 :], table[first:]):
        after = carried.merged(state, newest_rows.where(F.col("job_ref") == run.job_ref), reads, winners, run)
        after = spark.createDataFrame(after.collect(), after.schema)
        here = F.col("job_ref") == run.job_ref
        assert collect(carried.snapshot(after, run.job_ref), *SNAPSHOT) == collect(snapshots.where(here), *SNAPSHOT)
        columns = ("map_ref", "pos", "serial_number", "port")
        assert collect(carried.derivation(after, maps, run), *columns) == collect(derivations.where(here), *columns)
        formed = carried.counts(after).first()
        assert [formed[c] for c in COUNTS] == [evictions[run.job_ref][c] for c in COUNTS]
        stretches += collect(carried.ended_stretches(after, last.job_ref), *carried.STRETCH_COLUMNS)
        so_far = run_index(runs(spark, run_rows[: run.job_ref]))
        now = stretches + collect(carried.open_stretches(after, run.job_ref), *carried.STRETCH_COLUMNS)
        assert sorted(now) == collect(history.snapshot_stretches(newest_rows, reads, so_far), *carried.STRETCH_COLUMNS)
        state = after.select(*carried.STATE_COLUMNS)
    pieces = history.route_pieces(newest_rows, index, winners)
    assert collect(carried.served(state), *ROUTES) == collect(history.current_routes(pieces, index), *ROUTES)


def _stored(spark, root):
    """All rows of the stored tables."""
    tables = {name: read_table(spark, root, name) for name in ("parcel_updates", "batch_runs", "heartbeats")}
    for name in ("snapshots", "route_history", "current_routes"):
        tables[name] = sinks.without_placeholders(spark.read.parquet(os.path.join(root, f"{name}.parquet")), "serial_number")
    tables["stretches"] = RunStore(spark, root).stretches()
    return {name: sorted(map(str, table.select(sorted(table.columns)).collect())) for name, table in tables.items()}


class Stopped(Exception):
    """Stands for a driver that is lost."""


def test_a_commit_may_stop_after_any_write(spark, tmp_path, monkeypatch):
    rows, run_rows, scan_rows, maps = _case(2)
    done, todo = run_rows[:4], run_rows[4:6]
    write, left = DataFrameWriter.parquet, None

    def parquet(self, *args, **kwargs):
        nonlocal left
        if left == 0:
            raise Stopped
        left = left and left - 1
        write(self, *args, **kwargs)

    def prepared(name):
        root = str(tmp_path / name)
        tables = {
            "batch_ledger": ledger(spark, range(1, 13), maps=maps),
            "parcel_updates": updates(spark, [r for r in rows if r[0] <= 4]),
            "batch_runs": runs(spark, done),
            "barcode_scans": scans(spark, scan_rows or [(0, "none", t(1))]),
        }
        for table, df in tables.items():
            df.coalesce(1).write.parquet(os.path.join(root, f"{table}.parquet"))
        spark.createDataFrame([("route_cache", t(1))], "name string, seen_at timestamp").write.parquet(os.path.join(root, "heartbeats.parquet"))
        return RunStore(spark, root)

    landed = updates(spark, [r for r in rows if r[0] in (5, 6)])
    whole = prepared("whole")
    table = as_runs(runs(spark, todo))
    assert whole.take(table, landed) == [5, 6]
    expected = _stored(spark, whole.root)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    store = prepared("stopped")
    stops, writes = 0, 1
    while True:
        left = writes
        try:
            store.take(table, landed)
            break
        except Stopped:
            stops, writes = stops + 1, writes + 1
    left = None
    assert stops > 8
    assert _stored(spark, store.root) == expected
    assert store.take(table, landed) == [] and _stored(spark, store.root) == expected


def test_an_open_run_is_finished_as_of_its_own_time(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    for name, df in {
        "batch_ledger": ledger(spark, [1, 2], maps={100: [("AAA", 1)]}),
        "parcel_updates": updates(spark, [(1, 0, "P1", 1, "AAA - x", t(1))]),
        "batch_runs": runs(spark, []),
        "barcode_scans": scans(spark, []),
        "heartbeats": spark.createDataFrame([], "name string, seen_at timestamp"),
    }.items():
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    store, none = RunStore(spark, root), updates(spark, [])
    first, second = as_runs(runs(spark, [(1, t(2), 100), (2, t(9), 100)]))
    with monkeypatch.context() as stopping:
        stopping.setattr(RunStore, "_write_stretches", None)
        stopping.setattr(carried, "served", None)
        with pytest.raises(TypeError):
            store.take([first], none)
    assert store.open_run() == first and store.last_closed() is None
    later = as_runs(runs(spark, [(1, t(5), 100)])) + [second]
    assert RunStore(spark, root).take(later[1:], none) == [1, 2]
    assert collect(read_table(spark, root, "batch_runs"), "job_ref", "map_ref") == [(1, 100), (2, 100)]
    times = spark.read.parquet(store.path("batch_runs")).select(F.unix_micros("run_at")).collect()
    assert sorted(r[0] for r in times) == [first.micros, second.micros]


def _write(spark, root, **tables):
    tables = {"barcode_scans": scans(spark, []), "heartbeats": spark.createDataFrame([], "name string, seen_at timestamp")} | tables
    for name, df in tables.items():
        df.write.parquet(os.path.join(root, f"{name}.parquet"))


def test_checks_stored_at_landing_find_the_same_rows(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    old = [(1, 0, "P1", 1, "AAA - x", t(1)), (1, 0, "P1", 1, "AAA - x", t(1)), (2, 0, "P1", None, "AAA - x", t(2)), (2, 1, "P2", 1, "AAA - x", t(2))]
    new = [(3, 0, "P3", 1, "BBB - x", t(3)), (4, 0, None, 1, "BBB - x", t(3)), (4, 1, "P4", 1, "BBB - x", t(3)), (9, 0, "P9", 1, "BBB - x", t(3))]
    _write(spark, root, batch_ledger=ledger(spark, [1, 2, 3, 4, 5]), parcel_updates=updates(spark, old))
    assert landing_checks(spark, root) is None
    with monkeypatch.context() as stopping:
        stopping.setattr(sinks, "append_new", None)
        with pytest.raises(TypeError):
            land(updates(spark, new), root, [3, 4, 9])
    assert collect(Inputs(spark, root).valid, "job_ref", "serial_number") == [(1, "P1")]
    for _ in range(2):
        land(updates(spark, new), root, [3, 4, 9])
        stored = read_table(spark, root, "parcel_updates")
        assert stored.count() == len(old) + len(new)
        inputs = Inputs(spark, root)
        assert inputs.checks is not None
        assert collect(inputs.valid, *UPDATE_COLUMNS) == collect(valid_updates(stored, inputs.ledger), *UPDATE_COLUMNS)
        assert collect(inputs.valid, "job_ref", "serial_number") == [(1, "P1"), (3, "P3")]
        assert collect(inputs.batches, "job_ref") == [(1,), (3,)]
    plan = inputs.valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("logistics_point_name#") > 0 and plan.count("seq#") > 0
    assert sum("Relation" in line and "logistics_point_name" in line for line in plan.splitlines()) == 1


def test_a_loaded_routing_table_counts_at_once(spark, tmp_path, monkeypatch):
    """P2's code is only in the first new version, P3's in none of them."""
    root = str(tmp_path)
    rows = [(1, 0, "P1", 1, "AAA - x", t(1)), (1, 1, "P2", 1, "BBB - x", t(1)), (1, 2, "P3", 1, "CCC - x", t(1))]
    led = ledger(spark, [1, 2], maps={100: [("AAA", 1), ("BBB", 1), ("CCC", 1)]})
    _write(spark, root, batch_ledger=led, parcel_updates=updates(spark, rows), batch_runs=runs(spark, []))
    store, none = RunStore(spark, root), updates(spark, [])
    assert store.load_maps(t(2)) == []
    assert store.take(as_runs(runs(spark, [(1, t(2), 100)])), none) == [1]
    assert store.load_maps(t(2, 1)) == []
    for ports in ([("AAA", 2), ("AAA", 3), ("BBB", 4)], [("AAA", 5)]):
        entries = [(pos, code, port) for pos, (code, port) in enumerate(ports)]
        register_routing(spark.createDataFrame(entries, "pos int, numeration string, port int"), root, t(3))

    def served():
        return collect(spark.read.parquet(store.path("current_routes")), "serial_number", "port", "job_ref", "map_ref")

    with monkeypatch.context() as stopping:
        stopping.setattr(carried, "served", None)
        with pytest.raises(TypeError):
            store.load_maps(t(4))
    assert store.load_maps(t(4)) == [101, 102] and store.load_maps(t(5)) == []
    assert served() == [("P1", 5, 1, 102), ("P2", 4, 1, 101), ("P3", 1, 1, 100)]
    derived = sinks.without_placeholders(spark.read.parquet(store.path("route_history")), "serial_number")
    assert collect(derived.where("map_ref = 101"), "job_ref", "pos", "serial_number", "port") == [(1, 0, "P1", 2), (1, 1, "P1", 3), (1, 2, "P2", 4)]
    assert spark.read.parquet(store.path("sort_map")).count() == 7
    assert read_table(spark, root, "heartbeats").where(F.col("seen_at") == F.lit(t(4))).count() == 1

    assert store.take(as_runs(runs(spark, [(2, t(6), 102)])), none) == [2]
    assert served() == [("P1", 5, 2, 102), ("P2", 4, 1, 101), ("P3", 1, 1, 100)]
    assert store.load_maps(t(7)) == []


def test_missing_hours_are_registered_once(spark, tmp_path):
    root = str(tmp_path)
    _write(spark, root, batch_ledger=ledger(spark, [1], maps={7: [("AAA", 1)]}))
    for _ in range(2):
        register_until(spark, root, t(1, 4, 30))
        windows = Inputs(spark, root).ledger.where("type = 'ingest'").select("id", F.get_json_object("data", "$.dateTo").alias("until"))
        assert collect(windows, "id", "until") == [(1, "2026-03-01T02:00:00.000Z"), (8, "2026-03-01T03:00:00.000Z"), (9, "2026-03-01T04:00:00.000Z"), (10, "2026-03-01T04:30:00.000Z")]
