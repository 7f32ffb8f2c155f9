"""Edge cases of the routing rules on small hand-built tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sortroute.functions.columns import hour_floor, later, routing_code, to_local_iso, to_utc
from sortroute.operators import state as st
from sortroute.operators.runs import run_index
from sortroute.operators.updates import latest_in_batch, rejected_batches, valid_updates
from sortroute.plans import counts, history
from sortroute.sources.ledger import load_routing_maps, winning_entries
from tests.builders import collect, heartbeats, ledger, runs, scans, t, updates

NAME = "100 - Place - ext. 1"


def _w1(spark, rows, ids):
    return latest_in_batch(valid_updates(updates(spark, rows), ledger(spark, ids)))


def test_tie_in_batch_greatest_seq_wins(spark):
    rows = [(1, 0, "A1", 1, "111 - x", t(2)), (1, 1, "A1", 1, "222 - y", t(2))]
    newest_rows = _w1(spark, rows, [1])
    assert collect(newest_rows, "serial_number", "numeration", "seq") == [("A1", "222", 1)]


def test_rejected_batches_and_exact_copies(spark):
    rows = [
        (1, 0, "A1", 1, NAME, t(2)),
        (1, 0, "A1", 1, NAME, t(2)),  # exact copy of the row above
        (1, 1, "A1", 1, NAME, t(2)),  # same record with a new seq
        (2, 0, None, 1, NAME, t(2)),  # a null field rejects batch 2 whole
        (2, 1, "B1", 1, NAME, t(2)),
        (9, 0, "C1", 1, NAME, t(2)),  # batch 9 is not registered
    ]
    u = updates(spark, rows)
    led = ledger(spark, [1, 2])
    assert collect(valid_updates(u, led), "job_ref", "seq") == [(1, 0), (1, 1)]
    assert collect(rejected_batches(u, led), "job_ref", "reason") == [(2, "null_field"), (9, "unregistered")]


def test_routing_code_text(spark):
    df = spark.createDataFrame([("2011",), ("ab",), ("Скопје",), (" 16 - x",), ("#12",)], "n string")
    got = [r[0] for r in df.select(routing_code("n")).collect()]
    assert got == ["201", "ab", "Ско", " 16", "#12"]


def _state(spark, rows, ids, run_rows, scan_rows, maps=None):
    newest_rows = _w1(spark, rows, ids)
    index = run_index(runs(spark, run_rows))
    sc = scans(spark, scan_rows) if scan_rows else scans(spark, [(0, "none", t(1))])
    return newest_rows, index, sc


def _last(index):
    return index.where(F.col("ord") == F.col("n_runs")).select("job_ref", "run_at", "map_ref", "ord")


def test_later_batch_wins_even_with_older_time(spark):
    rows = [(1, 0, "A1", 1, "111 - x", t(2, 10)), (2, 0, "A1", 1, "222 - y", t(2, 9))]
    newest_rows, index, sc = _state(spark, rows, [1, 2], [(1, t(2, 11), 50), (2, t(2, 12), 50)], None)
    snap = st.snapshot_at(newest_rows, sc, index, _last(index))
    assert collect(snap, "job_ref", "numeration") == [(2, "222")]


def test_expiry_edge_is_inclusive(spark):
    T = t(30)
    rows = [
        (1, 0, "KEEP", 1, NAME, T - timedelta(days=21)),
        (1, 1, "DROP", 1, NAME, T - timedelta(days=21, microseconds=1)),
    ]
    newest_rows, index, sc = _state(spark, rows, [1, 2], [(1, t(9), 50), (2, T, 50)], None)
    snap = st.snapshot_at(newest_rows, sc, index, _last(index))
    assert collect(snap, "serial_number") == [("KEEP",)]


def test_scan_edge_is_inclusive_and_new_rows_always_pass(spark):
    T = t(20)
    rows = [
        (1, 0, "EDGE", 1, NAME, t(19)),
        (1, 1, "BEFORE", 1, NAME, t(19)),
        (1, 2, "LATER", 1, NAME, t(19)),
        (2, 0, "NEW", 1, NAME, t(19) - timedelta(days=30)),
    ]
    scan_rows = [
        (1, "EDGE", T - timedelta(days=7)),
        (2, "BEFORE", T - timedelta(days=7, microseconds=1)),
        (3, "LATER", T + timedelta(seconds=1)),  # after the run: ignored
        (4, "NEW", T - timedelta(days=1)),
    ]
    newest_rows, index, sc = _state(spark, rows, [1, 2], [(1, t(19, 12), 50), (2, T, 50)], scan_rows)
    snap = st.snapshot_at(newest_rows, sc, index, _last(index))
    assert collect(snap, "serial_number") == [("BEFORE",), ("LATER",), ("NEW",)]


def test_reappearance_after_scan_leaves_lookback(spark):
    rows = [(1, 0, "P", 1, NAME, t(1))]
    run_rows = [(1, t(1, 1), 50), (2, t(3), 50), (3, t(10), 50), (4, t(23), 50)]
    newest_rows, index, sc = _state(spark, rows, [1, 2, 3, 4], run_rows, [(1, "P", t(2))])
    hist = history.snapshot_history(newest_rows, sc, index)
    assert collect(hist, "job_ref") == [(1,), (3,)]
    back = counts.reappeared_parcels(newest_rows, sc, index)
    assert collect(back, "job_ref", "serial_number", "last_seen_job_ref") == [(3, "P", 1)]


def test_each_way_out_of_the_state_is_counted_once(spark):
    rows = [
        (1, 0, "SCANNED", 1, NAME, t(24)),
        (1, 1, "OLD", 1, NAME, t(3)),
        (1, 2, "AGAIN", 1, NAME, t(24)),
        (1, 3, "STAYS", 1, NAME, t(24)),
        (2, 0, "AGAIN", 1, NAME, t(24, 13)),
        (2, 1, "NEW", 1, NAME, t(24, 13)),
    ]
    newest_rows, index, sc = _state(spark, rows, [1, 2], [(1, t(24, 12), 50), (2, t(25), 50)], [(1, "SCANNED", t(24, 18))])
    got = counts.snapshot_eviction_counts(newest_rows, sc, index)
    columns = ("job_ref", "prior_rows", "dropped_scanned", "dropped_expired", "superseded", "carried", "new_rows", "total")
    assert collect(got, *columns) == [(1, 0, 0, 0, 0, 0, 4, 4), (2, 4, 1, 1, 1, 1, 2, 3)]


def test_served_port_over_time(spark):
    rows = [(1, 0, "P", 1, "AAA - x", t(2)), (3, 0, "P", 1, "BBB - y", t(2, 2))]
    led = ledger(spark, [1, 2, 3], maps={50: [("AAA", 1), ("BBB", 2)]})
    newest_rows = latest_in_batch(valid_updates(updates(spark, rows), led))
    index = run_index(runs(spark, [(n, t(2, n), 50) for n in (1, 2, 3)]))
    pieces = history.route_pieces(newest_rows, index, winning_entries(load_routing_maps(led)))
    spans = history.served_intervals(pieces, index)
    assert collect(spans, "serial_number", "port", "from_ord", "to_ord") == [("P", 1, 1, 2), ("P", 2, 3, 3)]
    for bound, port in ((1, 1), (2, 1), (3, 2)):
        assert collect(history.current_routes(pieces, index, up_to_ord=F.lit(bound)), "serial_number", "port") == [("P", port)]


def test_empty_batch_carries_state_with_evictions(spark):
    rows = [(1, 0, "A", 1, NAME, t(2)), (1, 1, "B", 1, NAME, t(2))]
    newest_rows, index, sc = _state(spark, rows, [1, 2], [(1, t(2, 1), 50), (2, t(3), 50)], [(1, "B", t(2, 12))])
    snap = st.snapshot_at(newest_rows, sc, index, _last(index))
    assert collect(snap, "job_ref", "serial_number") == [(2, "A")]


def test_persistent_route_and_duplicate_codes(spark):
    rows = [(1, 0, "OLD", 1, "777 - gone", t(2)), (1, 1, "DUP", 1, "555 - two", t(2))]
    led = ledger(spark, [1, 2], maps={50: [("777", 3), ("555", 9), ("555", 4)], 60: [("555", 9), ("555", 4)]})
    newest_rows = latest_in_batch(valid_updates(updates(spark, rows), led))
    maps = load_routing_maps(led)
    index = run_index(runs(spark, [(1, t(2, 1), 50), (2, t(2, 2), 60)]))
    pieces = history.route_pieces(newest_rows, index, winning_entries(maps))
    cur = history.current_routes(pieces, index)
    assert collect(cur, "serial_number", "port", "job_ref", "map_ref") == [("DUP", 4, 2, 60), ("OLD", 3, 1, 50)]
    derived = history.route_history(newest_rows, index, maps)
    assert collect(derived.where("job_ref = 2"), "serial_number", "port") == [("DUP", 4), ("DUP", 9)]


def test_invalid_port_rejects_the_version(spark):
    led = ledger(spark, [], maps={5: [("100", 1), ("200", "x")], 6: [("100", "7"), ("300", 0)]})
    got = collect(load_routing_maps(led), "job_ref", "pos", "numeration", "port")
    assert got == [(6, 0, "100", 7), (6, 1, "300", 0)]


def test_iso_parsing_forms(spark):
    texts = [
        "2026-03-30T14:00:00.000+02:00",
        "2026-03-30T12:00:00Z",
        "2026-03-30T12:00:00",
        "2026-03-30T12:00:00.123456789Z",
        "2026-03-30 12:00:00Z",
        "2026-02-30T12:00:00Z",
        "not a time",
    ]
    df = spark.createDataFrame([(x,) for x in texts], "s string")
    got = [r[0] for r in df.select(to_utc("s")).collect()]
    assert got[0] == got[1] == got[2] == t(30, 12).replace(tzinfo=None)
    assert got[3] is not None and got[3].microsecond == 123456
    assert got[4] is None and got[5] is None and got[6] is None


def test_local_iso_follows_daylight_saving(spark):
    from datetime import datetime, timezone

    df = spark.createDataFrame(
        [(datetime(2025, 10, 26, 0, 30, tzinfo=timezone.utc),), (datetime(2025, 10, 26, 1, 30, tzinfo=timezone.utc),)],
        "ts timestamp",
    )
    got = [r[0] for r in df.select(to_local_iso("ts")).collect()]
    assert got == ["2025-10-26T02:30:00.000+02:00", "2025-10-26T02:30:00.000+01:00"]


def test_local_iso_round_trip(spark):
    df = spark.range(0, 2000).select(
        (F.lit(t(1)).cast("timestamp") + F.make_dt_interval(F.lit(0), F.col("id") * 9, F.col("id") * 7, F.col("id") * 1.234567)).alias("ts")
    )
    back = df.select("ts", to_utc(to_local_iso("ts")).alias("back"))
    bad = back.where(F.date_trunc("millisecond", "ts") != F.col("back")).count()
    assert bad == 0


def test_a_row_never_held_back_is_one_range_with_its_own_run(spark):
    columns = "job_ref long, serial_number string, numeration string, updated_at timestamp"
    newest = spark.createDataFrame([(1, "free", "140", t(1)), (1, "scanned", "140", t(1))], columns)
    index = run_index(runs(spark, [(1, t(2), 9), (2, t(3), 9), (3, t(12), 9)]))
    ranges = history.snapshot_ranges(newest, scans(spark, [(1, "scanned", t(2, 12))]), index)
    assert collect(ranges, "serial_number", "lo", "hi") == [("free", 1, 3), ("scanned", 1, 1), ("scanned", 3, 3)]


def test_hours_and_later_instants(spark):
    at = spark.createDataFrame([(t(1, 5, 59, 59, 999_999),), (t(1, 6),), (datetime(1969, 12, 31, 22, 30, tzinfo=timezone.utc),), (None,)], "ts timestamp")
    got = at.select(F.col("ts"), hour_floor("ts").alias("hour"), F.date_trunc("hour", "ts").alias("same"), later("ts", timedelta(days=21)).alias("later")).collect()
    assert all(r.hour == r.same for r in got)
    assert [r.later for r in got] == [r.ts and r.ts + timedelta(days=21) for r in got]


def test_scan_ranges_that_touch_or_hold_each_other_are_merged(spark):
    index = run_index(runs(spark, [(n, t(n), 9) for n in range(1, 29)]))
    read = [(1, "P", t(2)), (2, "P", t(3)), (3, "P", t(11)), (4, "P", t(20)), (5, "Q", t(5))]
    merged = history.merged_exclusions(scans(spark, read), index)
    assert collect(merged, "serial_number", "first_ord", "last_ord") == [("P", 2, 18), ("P", 20, 27), ("Q", 5, 12)]
