"""The ingest job and the restart after a stop.

Both extend the runs with new ones and reuse the whole-month plans: a new
run only adds one row to the (small) run table and the landed rows of its
batch, so the snapshot, derivation and served routes of the new runs come
from the same range-based plans as the history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortroute.operators.runs import run_index
from sortroute.operators.updates import latest_in_batch, rows_that_count, valid_updates
from sortroute.plans import history
from sortroute.plans.counts import snapshot_eviction_counts
from sortroute.plans.store import RunStore, as_runs
from sortroute.sources.feed import batch_verdicts, land_feed_pages
from sortroute.sources.ledger import INGEST, winning_entries

RUN_COLUMNS = ("job_ref", "run_at", "map_ref")


def unrun_batches(ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """Ingest ledger ids without a run: id."""
    return (
        ledger.where(F.col("type") == INGEST)
        .select("id")
        .join(runs.select(F.col("job_ref").alias("id")), "id", "left_anti")
    )


def newest_map(maps: DataFrame) -> DataFrame:
    """One row: map_ref = the greatest valid version."""
    return maps.agg(F.max("job_ref").alias("map_ref"))


def blocking_batch(ledger: DataFrame, runs: DataFrame, pages: DataFrame) -> DataFrame:
    """One row, column ``id``: the first unrun batch whose fetches all failed.

    Null when there is none. It and every later batch stay pending until it
    is fetched again.
    """
    failed = batch_verdicts(pages, ledger).where(F.col("reason") == "fetch_failed").select(F.col("job_ref").alias("id"))
    return unrun_batches(ledger, runs).join(failed, "id").agg(F.min("id").alias("id"))


def new_runs(ledger: DataFrame, runs: DataFrame, pages: DataFrame, maps: DataFrame, run_at, limit_one: bool = False) -> DataFrame:
    """New run rows for unrun batches in id order, stopping before a failed fetch.

    With ``limit_one`` only the smallest unrun batch is taken (and none when
    it is the failed one). Columns: job_ref, run_at, map_ref.
    """
    todo = unrun_batches(ledger, runs)
    stop = blocking_batch(ledger, runs, pages).select("id").scalar()
    todo = todo.where(stop.isNull() | (F.col("id") < stop))
    if limit_one:
        first = unrun_batches(ledger, runs).agg(F.min("id").alias("id"))
        todo = todo.join(first, "id")
    return todo.select(
        F.col("id").alias("job_ref"),
        F.lit(run_at).cast("timestamp").alias("run_at"),
        newest_map(maps).select("map_ref").scalar().alias("map_ref"),
    )


def runs_in_turn(ledger: DataFrame, runs: DataFrame, pages: DataFrame, maps: DataFrame, delay: timedelta) -> DataFrame:
    """A run of its own for every unrun batch, stopping before a failed fetch.

    Each runs ``delay`` after its batch was registered, with the greatest
    version registered by then. The ledger is small, so the ordered window
    over it is cheap. Columns: job_ref, run_at, map_ref.
    """
    stop = blocking_batch(ledger, runs, pages).select("id").scalar()
    todo = unrun_batches(ledger, runs).where(stop.isNull() | (F.col("id") < stop))
    none = F.lit(None).cast("long")
    due = ledger.join(todo, "id", "left_semi").select(F.col("id").alias("job_ref"), (F.col("created_at") + F.lit(delay)).alias("run_at"), none.alias("version"))
    versions = ledger.join(maps.select(F.col("job_ref").alias("id")).distinct(), "id").select(none.alias("job_ref"), F.col("created_at").alias("run_at"), F.col("id").alias("version"))
    so_far = Window.orderBy("run_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = due.unionByName(versions).withColumn("map_ref", F.max("version").over(so_far))
    return both.where(F.col("job_ref").isNotNull()).select(*RUN_COLUMNS)


def landed_valid(pages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed feed rows, checked by the same rules as stored rows."""
    return valid_updates(land_feed_pages(pages, ledger), ledger)


@dataclass
class RunResult:
    """Everything one or more new runs produce, as lazy DataFrames."""

    runs: DataFrame
    landed: DataFrame
    snapshot: DataFrame
    derivation: DataFrame
    routes: DataFrame
    blocked: DataFrame
    make_report: Callable[[], DataFrame]

    @property
    def report(self) -> DataFrame:
        """See ``run_report``; planned only when asked for."""
        return self.make_report()

    def commit(self, root: str, heartbeat_at=None) -> list[int]:
        """Take the runs into the stored tables below ``root``, one by one; returns their batches.

        Each run continues from the state that the one before it stored. For each, the landed rows come first, then
        the snapshot and the derivation, the run record, the served routes, and the route_cache
        heartbeat that tells readers the routes are new: at ``heartbeat_at``, or else at the run's time. A
        commit may stop anywhere; the next one finishes what it began. Without a new
        run nothing is written. The tables in ``root`` must be folders, so that rows can be added. Read
        the versions of a run with ``sinks.without_placeholders``.
        """
        store = RunStore(self.runs.sparkSession, root)
        runs = as_runs(self.runs)
        return store.take(runs, self.landed, heartbeat_at) if runs or store.open_run() else []


def run_batches(
    updates: DataFrame,
    ledger: DataFrame,
    runs: DataFrame,
    scans: DataFrame,
    pages: DataFrame,
    maps: DataFrame,
    run_at,
    limit_one: bool,
) -> RunResult:
    """Land, validate and process the next pending batch (or all of them, in id order)."""
    added = new_runs(ledger, runs, pages, maps, run_at, limit_one)
    return processed(added, updates, ledger, runs, scans, pages, maps)


def run_report(added: DataFrame, newest_rows: DataFrame, scans: DataFrame, index: DataFrame, pieces: DataFrame) -> DataFrame:
    """Per new run: its snapshot counts, and how many parcels it gave another port or their first."""
    starts = history.served_intervals(pieces, index).groupBy(F.col("from_ord").alias("ord")).agg(F.count(F.lit(1)).alias("n"))
    changed = index.select("job_ref", "ord").join(starts, "ord").select("job_ref", "n")
    counts = snapshot_eviction_counts(newest_rows, scans, index)
    joined = added.join(counts, "job_ref").join(changed, "job_ref", "left")
    return joined.withColumn("ports_changed", F.coalesce("n", F.lit(0)).cast("long")).drop("n")


def processed(
    added: DataFrame,
    updates: DataFrame,
    ledger: DataFrame,
    runs: DataFrame,
    scans: DataFrame,
    pages: DataFrame,
    maps: DataFrame,
) -> RunResult:
    """What the runs ``added`` produce after all earlier ones."""
    landed = landed_valid(pages, ledger).join(added.select("job_ref"), "job_ref", "left_semi")
    newest_rows = latest_in_batch(rows_that_count(updates, ledger).unionByName(landed))
    all_runs = runs.select(*RUN_COLUMNS).unionByName(added)
    index = run_index(all_runs)
    since = index.join(added.select("job_ref"), "job_ref").agg(F.min("ord").alias("_since"))
    pieces = history.route_pieces(newest_rows, index, winning_entries(maps))
    return RunResult(
        runs=added,
        landed=landed.drop("code"),
        snapshot=history.snapshot_history(newest_rows, scans, index, since),
        derivation=history.route_history(newest_rows, index, maps, since),
        routes=history.current_routes(pieces, index),
        blocked=blocking_batch(ledger, runs, pages),
        make_report=lambda: run_report(added, newest_rows, scans, index, pieces),
    )
