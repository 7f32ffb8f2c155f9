"""Jobs whose output is an estimate or free-form text, checked against exact answers."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from sortroute.functions.columns import utc_date
from sortroute.jobs import lookups, reports, routes
from sortroute.jobs.inputs import Inputs
from sortroute.sources.ledger import ingest_windows


def test_distinct_estimates_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    est = reports.approx_distinct_parcels_per_point_day(spark, root)
    v = Inputs(spark, root).valid
    exact = v.groupBy("logistics_point_id", utc_date("updated_at").alias("day")).agg(
        F.countDistinct("serial_number").alias("exact")
    )
    both = exact.join(est, ["logistics_point_id", "day"], "full").collect()
    for r in both:
        assert r["exact"] is not None and r["estimate"] is not None
        if r["exact"] < 20:
            assert abs(r["estimate"] - r["exact"]) <= 1
        else:
            assert abs(r["estimate"] - r["exact"]) <= 0.05 * r["exact"]


def test_lag_quantiles_within_rank_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = {r["day"]: r for r in reports.approx_lag_quantiles(spark, root).collect()}
    i = Inputs(spark, root)
    lags = i.newest_rows.join(i.runs, "job_ref").select(
        utc_date("run_at").alias("day"),
        ((F.unix_micros("run_at") - F.unix_micros("updated_at")) / F.lit(1e6)).alias("lag"),
    )
    per_day = {}
    for r in lags.collect():
        per_day.setdefault(r["day"], []).append(r["lag"])
    assert set(per_day) == set(got)
    for day, values in per_day.items():
        values.sort()
        n = len(values)
        assert got[day]["rows"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = values[max(0, int((q - 0.01) * n + 0.999999) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n + 0.999999) - 1)]
            exact = values[max(0, int(q * n + 0.999999) - 1)]
            est = got[day][col]
            assert lo <= est <= hi or abs(est - exact) <= 0.02 * abs(exact)


def test_export_objects_together_are_the_served_routes(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = lookups.export_routes(spark, root).collect()
    served = {r["serial_number"]: r["port"] for r in routes.publish_current_routes(spark, root).collect()}
    assert all(r["status"] == "ok" for r in rows)
    merged = {}
    for r in rows:
        part = json.loads(r["routes"])
        assert not set(part) & set(merged)
        merged.update(part)
    assert merged == served
