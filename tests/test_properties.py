"""The range-based plans against literal step-by-step models on random data.

The random tables are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from sortroute.operators import timeops as tm
from sortroute.operators.runs import run_index
from sortroute.operators.state import prior_state, snapshot_at
from sortroute.operators.updates import latest_in_batch, valid_updates
from sortroute.plans import counts, history
from sortroute.sources.ledger import load_routing_maps, winning_entries
from tests.builders import collect, ledger, runs, scans, t, updates

LOOKBACK, EXPIRY, TTL = timedelta(days=7), timedelta(days=21), timedelta(minutes=80)
CODES = ["111", "222", "333", "444"]


def _case(seed):
    rnd = random.Random(seed)
    n_batches = 12
    serials = [f"S{i}" for i in range(7)]
    run_rows, at = [], t(1)
    for j in range(1, n_batches + 1):
        at = at + timedelta(days=rnd.choice([1, 2, 3, 5, 7]), minutes=rnd.randint(0, 90))
        run_rows.append((j, at, 100 if j <= n_batches // 2 else 200))
    rows, seq = [], 0
    for j in range(1, n_batches + 1):
        for s in rnd.sample(serials, rnd.randint(0, 4)):
            for _ in range(rnd.randint(1, 2)):
                seq += 1
                when = run_rows[j - 1][1] - timedelta(days=rnd.choice([0, 0, 1, 4, 25]), minutes=rnd.randint(0, 600))
                rows.append((j, seq, s, 1, rnd.choice(CODES) + " - p", when))
    scan_rows = []
    for k in range(rnd.randint(0, 12)):
        scan_rows.append((k, rnd.choice(serials), t(1) + timedelta(days=rnd.randint(0, 60), minutes=rnd.randint(0, 1440))))
    maps = {100: [("111", 1), ("222", 2), ("222", 0), ("333", 3)], 200: [("111", 5), ("444", 4), ("444", 6)]}
    return rows, run_rows, scan_rows, maps


def _model(newest_rows, run_rows, scan_rows):
    by_batch = {}
    for j, s, code, upd in newest_rows:
        by_batch.setdefault(j, {})[s] = (code, upd)
    snaps = []
    for j, at, _ in sorted(run_rows):
        prior = {}
        for _, snap in snaps:
            prior.update(snap)
        new = by_batch.get(j, {})
        cur = {}
        for s, (code, upd) in prior.items():
            if s in new:
                continue
            if any(at - LOOKBACK <= c <= at for _, ss, c in scan_rows if ss == s):
                continue
            if upd < at - EXPIRY:
                continue
            cur[s] = (code, upd)
        cur.update(new)
        snaps.append((j, cur))
    return snaps


def _routes_model(newest_rows, run_rows, maps):
    derivations = []
    for j, _, m in sorted(run_rows):
        known = {}
        for b, s, code, _ in sorted(newest_rows):
            if b <= j:
                known[s] = code
        for s, code in known.items():
            for pos, (n, port) in enumerate(maps[m]):
                if n == code:
                    derivations.append((j, m, pos, s, port))
    return derivations


def _inputs(spark, seed):
    rows, run_rows, scan_rows, maps = _case(seed)
    led = ledger(spark, range(1, 13), maps=maps)
    newest_rows = latest_in_batch(valid_updates(updates(spark, rows), led))
    index = run_index(runs(spark, run_rows))
    sc = scans(spark, scan_rows or [(0, "none", t(1))])
    newest_tuples = [(r["job_ref"], r["serial_number"], r["numeration"], r["updated_at"]) for r in newest_rows.collect()]
    return led, newest_rows, index, sc, newest_tuples, run_rows, scan_rows, maps


def _naive(ts):
    return ts.replace(tzinfo=None) if ts.tzinfo else ts


@pytest.mark.parametrize("seed", range(6))
def test_snapshot_history_equals_step_by_step(spark, seed):
    led, newest_rows, index, sc, newest_tuples, run_rows, scan_rows, _ = _inputs(spark, seed)
    newest_tuples = [(j, s, c, _naive(u).replace(tzinfo=run_rows[0][1].tzinfo)) for j, s, c, u in newest_tuples]
    expected = sorted((j, s, c) for j, snap in _model(newest_tuples, run_rows, scan_rows) for s, (c, _) in snap.items())
    got = collect(history.snapshot_history(newest_rows, sc, index), "job_ref", "serial_number", "numeration")
    assert got == expected
    last = index.where(F.col("ord") == F.col("n_runs")).select("job_ref", "run_at", "map_ref", "ord")
    final = [x for x in expected if x[0] == 12]
    assert collect(snapshot_at(newest_rows, sc, index, last), "job_ref", "serial_number", "numeration") == final
    # The prior row of every parcel comes from the newest earlier snapshot holding it.
    model = _model(newest_tuples, run_rows, scan_rows)
    newest = {}
    for j, snap in model[:-1]:
        for s in snap:
            newest[s] = j
    assert collect(prior_state(newest_rows, sc, index, last), "serial_number", "job_ref") == sorted(newest.items())
    sizes = {j: len(snap) for j, snap in model}
    got_counts = {r["job_ref"]: r["total"] for r in counts.snapshot_eviction_counts(newest_rows, sc, index).collect()}
    assert got_counts == sizes


@pytest.mark.parametrize("seed", range(4))
def test_port_load_history_equals_counting_each_snapshot(spark, seed):
    led, newest_rows, index, sc, newest_tuples, run_rows, scan_rows, maps = _inputs(spark, seed)
    newest_tuples = [(j, s, c, _naive(u).replace(tzinfo=run_rows[0][1].tzinfo)) for j, s, c, u in newest_tuples]
    version = {j: m for j, _, m in run_rows}
    expected = {}
    for j, snap in _model(newest_tuples, run_rows, scan_rows):
        winner = {}
        for n, port in maps[version[j]]:
            winner[n] = port
        for code, _ in snap.values():
            if code in winner:
                key = (j, winner[code])
                expected[key] = expected.get(key, 0) + 1
    winners = winning_entries(load_routing_maps(led))
    got = collect(history.port_load_history(newest_rows, sc, index, winners), "ord", "port", "parcels")
    assert got == sorted((j, port, n) for (j, port), n in expected.items())


@pytest.mark.parametrize("seed", range(4))
def test_route_history_and_served_routes(spark, seed):
    led, newest_rows, index, sc, newest_tuples, run_rows, scan_rows, maps = _inputs(spark, seed)
    expected = sorted(_routes_model(newest_tuples, run_rows, maps))
    m = load_routing_maps(led)
    got = collect(history.route_history(newest_rows, index, m), "job_ref", "map_ref", "pos", "serial_number", "port")
    assert got == expected
    best = {}
    for j, mp, pos, s, port in expected:
        if s not in best or (j, pos) > best[s][:2]:
            best[s] = (j, pos, port, mp)
    pieces = history.route_pieces(newest_rows, index, winning_entries(m))
    cur = collect(history.current_routes(pieces, index), "serial_number", "port", "job_ref", "map_ref")
    assert cur == sorted((s, v[2], v[0], v[3]) for s, v in best.items())


def test_split_hours_tiles_ranges(spark):
    rows = [(1, t(1, 10, 20), t(1, 12, 10)), (2, t(1, 10, 20), t(1, 10, 40)), (3, t(1, 10), t(1, 10, 40)),
            (4, t(1, 10), t(1, 10)), (5, t(1, 10), t(1, 13)), (6, t(1, 23, 59, 59, 999999), t(3, 0, 0, 0, 1))]
    df = spark.createDataFrame(rows, "k int, s timestamp, e timestamp")
    pieces = tm.split_hours(df, "s", "e").collect()
    by = {}
    for p in pieces:
        by.setdefault(p["k"], []).append((p["piece_start"], p["piece_end"], p["kind"]))
    assert [x[2] for x in sorted(by[1])] == ["leading", "normal", "trailing"]
    assert [x[2] for x in by[2]] == ["leading"]
    assert [x[2] for x in by[3]] == ["trailing"]
    assert 4 not in by
    assert [x[2] for x in sorted(by[5])] == ["normal"] * 3
    for k, (s, e) in {r[0]: (r[1], r[2]) for r in rows if r[1] < r[2]}.items():
        ps = sorted(by[k])
        assert ps[0][0] == s.replace(tzinfo=None) and ps[-1][1] == e.replace(tzinfo=None)
        assert all(a[1] == b[0] for a, b in zip(ps, ps[1:]))


def test_assign_windows_matches_brute_force(spark):
    rnd = random.Random(3)
    wins = [(i, t(2, i % 20, rnd.choice([0, 30])), t(2, i % 20 + 1, rnd.choice([0, 0, 15]))) for i in range(25)]
    rows = [(1, k, t(2, rnd.randint(0, 21), rnd.choice([0, 15, 30, 59]))) for k in range(200)]
    w = spark.createDataFrame(wins, "window_id long, date_from timestamp, date_to timestamp")
    r = spark.createDataFrame(rows, "job_ref long, seq long, updated_at timestamp")
    got = collect(tm.assign_windows(r, w), "window_id", "seq")
    exp = sorted((wi, k) for wi, a, b in wins for _, k, u in rows if a <= u <= b)
    assert got == exp
