"""Physical plans: no Python UDFs, no nested-loop joins, pushed-down filters."""

from __future__ import annotations

import inspect
import os
import re

import pytest
from pyspark.sql import DataFrame

from sortroute import session
from sortroute.jobs import lookups, pipeline, reports, routes, state
from sortroute.jobs.inputs import Inputs
from sortroute.plans import history
from sortroute.session import PARCEL_TASKS, ROWS_PER_TASK, by_parcel, fit_parcel_tasks


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def compact_snapshot_history(spark, root):
    """The table that the job of this name writes; its result is only read back from there."""
    i = Inputs(spark, root)
    return history.snapshot_stretches(i.newest_rows, i.scans, i.index)


#: Jobs that follow parcels from run to run.
FOLLOWING_PARCELS = [
    state.replay_snapshot_history,
    compact_snapshot_history,
    routes.served_port_changes_daily,
    routes.derive_route_history,
    state.drop_superseded,
    routes.active_routes,
    reports.parcel_journey,
    pipeline.ingest_pending_in_turn,
    routes.route_validity_intervals,
    state.merge_state,
    state.accumulate_snapshot,
    routes.balance_port_load,
    routes.persistent_old_routes,
    routes.port_load,
    lookups.ports_changed_after_scan,
    lookups.scan_to_route_latency,
    state.parcel_status_asof,
    state.drop_scanned,
    reports.reappeared_parcels,
]


@pytest.mark.parametrize("job", FOLLOWING_PARCELS, ids=lambda j: j.__name__)
def test_landed_rows_are_shuffled_by_parcel_only(spark, data_dir, job):
    plan = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    assert re.search(r"Exchange hashpartitioning\(serial_number#\d+, \d+\), REPARTITION_BY_NUM", plan)
    assert not re.search(r"Exchange hashpartitioning\(job_ref#\d+L, serial_number", plan)


def test_tasks_grow_with_the_landed_rows(spark):
    before = spark.conf.get(PARCEL_TASKS, None)
    try:
        fit_parcel_tasks(spark.range(20 * ROWS_PER_TASK + 1))
        assert "hashpartitioning(serial_number#" in (plan := plan_text(by_parcel(spark.range(9).selectExpr("string(id) AS serial_number"))))
        assert ", 21), REPARTITION_BY_NUM" in plan
        fit_parcel_tasks(spark.range(1))
        assert ", 8), REPARTITION_BY_NUM" in plan_text(by_parcel(spark.range(9).selectExpr("string(id) AS serial_number")))
    finally:
        spark.conf.unset(PARCEL_TASKS) if before is None else spark.conf.set(PARCEL_TASKS, before)


@pytest.fixture
def parcel_tasks(spark):
    """Puts the number of parcel tasks back that other tests go by."""
    before = spark.conf.get(PARCEL_TASKS, None)
    yield
    spark.conf.unset(PARCEL_TASKS) if before is None else spark.conf.set(PARCEL_TASKS, before)


#: Jobs whose tasks must not hold the landed rows that they read.
NOT_HOLDING_ROWS = [
    routes.served_port_changes_daily,
    routes.route_validity_intervals,
    state.drop_superseded,
    state.merge_state,
    state.accumulate_snapshot,
    routes.active_routes,
    routes.balance_port_load,
    routes.persistent_old_routes,
    routes.port_load,
    lookups.ports_changed_after_scan,
    lookups.scan_to_route_latency,
    state.parcel_status_asof,
]


@pytest.mark.parametrize("job", NOT_HOLDING_ROWS, ids=lambda j: j.__name__)
def test_many_landed_rows_go_straight_to_disk(spark, data_dir, monkeypatch, parcel_tasks, job):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    plan = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    assert set(re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan)) == {"200"}


#: Jobs that tell how long each parcel was served one port.
SERVING_STRETCHES = [
    routes.route_validity_intervals,
    lookups.ports_changed_after_scan,
    lookups.scan_to_route_latency,
]


@pytest.mark.parametrize("job", SERVING_STRETCHES, ids=lambda j: j.__name__)
def test_stretches_are_read_off_sorted_rows(spark, data_dir, job):
    """A table of all stretches would stay in the task's memory."""
    plan = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    assert not re.search(r"HashAggregate\(keys=\[serial_number#\d+, _grp#", plan)


#: Jobs that hold parcels back after a scan.
HOLDING_BACK = [
    state.drop_superseded,
    state.merge_state,
    state.accumulate_snapshot,
    routes.active_routes,
    routes.balance_port_load,
    routes.persistent_old_routes,
    routes.port_load,
    state.parcel_status_asof,
]


@pytest.mark.parametrize("job", HOLDING_BACK, ids=lambda j: j.__name__)
def test_scan_ranges_are_merged_off_sorted_rows(spark, data_dir, job):
    """A table of all merged ranges would stay in the task's memory."""
    plan = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    assert not re.search(r"HashAggregate\(keys=\[serial_number#\d+, _grp#", plan)


#: Jobs on all landed rows that count.
READING_ALL_ROWS = [
    routes.derive_route_history,
    state.drop_scanned,
    reports.reappeared_parcels,
]


@pytest.mark.parametrize("job", READING_ALL_ROWS, ids=lambda j: j.__name__)
def test_null_checks_skip_file_parts_without_nulls(spark, data_dir, job):
    plan = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [Or(Or(IsNull(serial_number),IsNull(logistics_point_id)),Or(IsNull(" in plan or "PushedFilters: [Or(Or(Or(IsNull(serial_number)" in plan
