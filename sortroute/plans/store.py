"""The stored tables of the runs, written so that a run may stop anywhere.

A journal says which runs were begun and which are closed. A run is begun with
its time and routing version, then every table is written in a way that can be repeated:
versions are replaced, and logs take only rows that they lack. The run is closed last. Whoever comes
next first finishes a run that was begun and not closed, as of the time it was begun for.

The state after each run goes to one of two folders in turn, so the state that a run
starts from stays until the run is closed.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroute import schemas
from sortroute.operators.runs import run_index
from sortroute.operators.updates import latest_in_batch, rows_that_count, valid_updates
from sortroute.plans import carried
from sortroute.plans.carried import Run
from sortroute.sources import sinks
from sortroute.sources.landing import land, landing_checks
from sortroute.sources.ledger import load_routing_maps, winning_entries
from sortroute.sources.tables import read_table, table_path

JOURNAL = "job_ref long, run_at timestamp, map_ref long, slot int, closed boolean"
#: Routing versions loaded between runs, and the last run before each.
LOADS = "map_ref long, job_ref long"


def as_runs(runs: DataFrame) -> list[Run]:
    """Run rows in order. There is one for each batch, so they fit the driver."""
    return [Run(*row) for row in runs.select("job_ref", F.unix_micros("run_at"), "map_ref").orderBy("job_ref").collect()]


class RunStore:
    """Takes runs one by one and keeps their tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def journal(self) -> DataFrame:
        """Which runs were begun and closed, and where the state after each lies."""
        if not sinks.path_exists(self.spark, self.path("run_journal")):
            return self.spark.createDataFrame([], JOURNAL)
        return self.spark.read.schema(JOURNAL).parquet(self.path("run_journal"))

    def _note(self, run: Run, slot: int, closed: bool) -> None:
        row = self.spark.range(1).select(F.lit(run.job_ref), run.at, F.lit(run.map_ref), F.lit(slot), F.lit(closed)).coalesce(1)
        row.toDF("job_ref", "run_at", "map_ref", "slot", "closed").write.mode("append").parquet(self.path("run_journal"))

    def last_closed(self) -> tuple[int, int] | None:
        """The last closed run and the slot of its state."""
        row = self.journal().where("closed").agg(F.max(F.struct("job_ref", "slot")).alias("last")).first()
        return tuple(row["last"]) if row["last"] else None

    def open_run(self) -> Run | None:
        """The run that was begun and not closed."""
        begun = self.journal().groupBy("job_ref").agg(F.min(F.struct("run_at", "map_ref")).alias("r"), F.max("closed").alias("closed"))
        runs = as_runs(begun.where("not closed").select("job_ref", "r.run_at", "r.map_ref"))
        return runs[0] if runs else None

    def state(self, slot: int) -> DataFrame:
        return self.spark.read.parquet(self.path(f"parcel_state_{slot}"))

    def stretches(self) -> DataFrame:
        """All snapshots so far: one row per parcel and stretch of runs with equal rows."""
        last, slot = self.last_closed()
        ended = self.spark.read.parquet(self.path("snapshot_stretches")).where(F.col("ended_by") <= last)
        ended = sinks.without_placeholders(ended, "serial_number").select(*carried.STRETCH_COLUMNS)
        return ended.unionByName(carried.open_stretches(self.state(slot), last))

    def _start(self) -> tuple[int | None, int]:
        """The state to go on from; made from all stored batches if there is none yet."""
        if found := self.last_closed():
            return found
        runs = read_table(self.spark, self.root, "batch_runs")
        if left := self.open_run():
            runs = runs.where(F.col("job_ref") < left.job_ref)
        if not (done := as_runs(runs)):
            self.spark.createDataFrame([], carried.STATE).write.mode("overwrite").parquet(self.path("parcel_state_0"))
            return None, 0
        ledger = read_table(self.spark, self.root, "batch_ledger")
        newest_rows = latest_in_batch(rows_that_count(read_table(self.spark, self.root, "parcel_updates"), ledger))
        winners = winning_entries(load_routing_maps(ledger))
        state, ended = carried.from_history(newest_rows, read_table(self.spark, self.root, "barcode_scans"), run_index(runs), winners)
        state.write.mode("overwrite").parquet(self.path("parcel_state_0"))
        self._write_stretches(ended, done[-1])
        self._note(done[-1], 0, closed=True)
        return done[-1].job_ref, 0

    def _write_stretches(self, ended: DataFrame, run: Run) -> None:
        by = F.lit(run.job_ref).cast("long").alias("ended_by")
        sinks.write_versions_covering(ended.select("*", by), self.path("snapshot_stretches"), ["ended_by"], self.spark.range(1).select(by))

    def _backfilled(self) -> DataFrame | None:
        """Rows of past days that a backfill left for the runs of their batches."""
        if not sinks.path_exists(self.spark, self.path("backfill_updates")):
            return None
        return sinks.without_placeholders(self.spark.read.schema(schemas.PARCEL_UPDATES).parquet(self.path("backfill_updates")), "seq")

    def take(self, runs: Iterable[Run], landed: DataFrame, heartbeat_at=None) -> list[int]:
        """Process ``runs`` in order, after a run that was left open; returns the batches taken.

        ``landed`` has the rows of their batches that aren't stored yet. Runs that are closed
        already are passed over. The route_cache heartbeat is set to ``heartbeat_at``, or else to the time of each run.
        """
        last, slot = self._start()
        left = self.open_run()
        todo = {run.job_ref: run for run in runs if last is None or run.job_ref > last}
        if left:
            todo[left.job_ref] = left
        if todo:
            land(landed, self.root, todo)
            if (backfilled := self._backfilled()) is not None:
                land(backfilled, self.root, todo)
        for _, run in sorted(todo.items()):
            self._take(run, last, slot, heartbeat_at)
            last, slot = run.job_ref, 1 - slot
        return sorted(todo)

    def _take(self, run: Run, last: int | None, slot: int, heartbeat_at) -> None:
        """Merge the run's batch into the state in ``slot`` and write all its tables."""
        self._note(run, 1 - slot, closed=False)
        ledger = read_table(self.spark, self.root, "batch_ledger")
        maps = load_routing_maps(ledger)
        batch = read_table(self.spark, self.root, "parcel_updates").where(F.col("job_ref") == run.job_ref)
        rows = latest_in_batch(valid_updates(batch, ledger, landing_checks(self.spark, self.root)))
        scans = read_table(self.spark, self.root, "barcode_scans")
        before, winners = self.state(slot).select(*carried.STATE_COLUMNS), winning_entries(maps)
        if loaded := self._loaded_after(last):
            before = carried.rerouted(before, winners.where(F.col("map_ref").isin(loaded)), last)
        carried.merged(before, rows, scans, winners, run).write.mode("overwrite").parquet(self.path(f"parcel_state_{1 - slot}"))

        state = self.state(1 - slot)
        version = self.spark.range(1).select(F.lit(run.job_ref).cast("long").alias("job_ref"), F.lit(run.map_ref).cast("long").alias("map_ref"))
        sinks.write_versions_covering(carried.snapshot(state, run.job_ref), self.path("snapshots"), ["job_ref"], version)
        sinks.write_versions_covering(carried.derivation(state, maps, run), self.path("route_history"), ["job_ref", "map_ref"], version)
        if last is not None:
            self._write_stretches(carried.ended_stretches(state, last), run)
        sinks.append_new(version.select("job_ref", run.at.alias("run_at"), "map_ref"), self.path("batch_runs"), ["job_ref"])
        self._serve(state, run.at if heartbeat_at is None else F.lit(heartbeat_at).cast("timestamp"))
        self._note(run, 1 - slot, closed=True)

    def _serve(self, state: DataFrame, seen_at: Column) -> None:
        """Put the routes of ``state`` into use, then tell their readers."""
        carried.served(state).write.mode("overwrite").parquet(self.path("current_routes"))
        seen = self.spark.range(1).select(F.lit("route_cache").alias("name"), seen_at.alias("seen_at"))
        sinks.append_new(seen, self.path("heartbeats"), ["name", "seen_at"])

    def _loaded_after(self, job_ref: int | None) -> list[int]:
        """Routing versions that were loaded between the run ``job_ref`` and the next one."""
        loads = sinks.read_stored(self.spark, self.path("map_loads"), LOADS)
        return [row.map_ref for row in loads.where(F.col("job_ref") == F.lit(job_ref)).select("map_ref").distinct().collect()]

    def load_maps(self, at: datetime) -> list[int]:
        """Load the routing versions registered since the last run, and route all known parcels by them at once.

        Returns these versions. The entries of every valid version are stored under it, and the routes that
        a new version gives under it and the last run. The served routes change with it, and the next run goes on from them. A run that was left
        open is finished first. Loading may stop anywhere; doing it again finishes it, and passes over what is loaded.
        """
        self.take([], self.spark.createDataFrame([], schemas.PARCEL_UPDATES))
        last, slot = self._start()
        maps = load_routing_maps(read_table(self.spark, self.root, "batch_ledger"))
        stored = sinks.read_stored(self.spark, self.path("sort_map"), maps.schema).select("job_ref").distinct()
        versions = {row.job_ref for row in maps.select("job_ref").distinct().collect()}
        if missing := versions - {row.job_ref for row in stored.collect()}:
            sinks.write_version(maps.where(F.col("job_ref").isin(list(missing))), self.path("sort_map"), ["job_ref"])
        if last is None:
            return []
        used = self.journal().where(F.col("job_ref") == last).agg(F.max("map_ref")).first()[0]
        loaded = self._loaded_after(last)
        new = sorted(ref for ref in versions.difference(loaded) if used is None or ref > used)
        state, winners = self.state(slot).select(*carried.STATE_COLUMNS), winning_entries(maps)
        for ref in new:
            version = self.spark.range(1).select(F.lit(ref).cast("long").alias("map_ref"), F.lit(last).cast("long").alias("job_ref"))
            routes = carried.derivation(state, maps, Run(last, 0, ref))
            sinks.write_versions_covering(routes, self.path("route_history"), ["job_ref", "map_ref"], version)
            loaded.append(ref)
            self._serve(carried.rerouted(state, winners.where(F.col("map_ref").isin(loaded)), last), F.lit(at).cast("timestamp"))
            version.write.mode("append").parquet(self.path("map_loads"))
        return new

    def report(self) -> DataFrame:
        """How the last closed run formed its snapshot."""
        last, slot = self.last_closed()
        return carried.counts(self.state(slot)).select(F.lit(last).cast("long").alias("job_ref"), "*")
