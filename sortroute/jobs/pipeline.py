"""The regular ingest job and the restart after a stop, as named jobs.

Each job returns its result as a DataFrame; ``RunResult.commit`` writes the
landed rows, snapshot, derivation, run records, routes and heartbeat to an
output folder in that order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from sortroute.functions.columns import parse_instant
from sortroute.jobs.inputs import Inputs
from sortroute.plans import backfill
from sortroute.plans import pipeline as pl

NEXT_BATCH_AT = "2026-03-30T13:05:00Z"
CATCH_UP_RUN_AT = "2026-04-01T00:30:00Z"
BACKFILL_AT = "2026-04-01T01:00:00Z"
RUN_DELAY = timedelta(minutes=10)


def next_batch_run(spark: SparkSession, root: str, run_at: str = NEXT_BATCH_AT) -> pl.RunResult:
    i = Inputs(spark, root)
    return pl.run_batches(
        i.updates, i.due_ledger, i.runs, i.scans, i.feed_pages, i.maps, parse_instant(run_at), limit_one=True
    )


def catch_up_run(spark: SparkSession, root: str, run_at: str = CATCH_UP_RUN_AT) -> pl.RunResult:
    i = Inputs(spark, root)
    return pl.run_batches(
        i.updates, i.due_ledger, i.runs, i.scans, i.feed_pages, i.maps, parse_instant(run_at), limit_one=False
    )


def process_next_batch(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot of the next pending batch, landed from the raw feed and run now."""
    return next_batch_run(spark, root).snapshot


def catch_up_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Served routes after running every pending batch up to the first failed fetch."""
    return catch_up_run(spark, root).routes.select("serial_number", "port", "job_ref")


def runs_in_turn(spark: SparkSession, root: str) -> pl.RunResult:
    i = Inputs(spark, root)
    added = pl.runs_in_turn(i.due_ledger, i.runs, i.feed_pages, i.maps, RUN_DELAY)
    return pl.processed(added, i.updates, i.due_ledger, i.runs, i.scans, i.feed_pages, i.maps)


def ingest_pending_in_turn(spark: SparkSession, root: str) -> DataFrame:
    """Every pending batch as a run of its own: what each carried, dropped and rerouted."""
    return runs_in_turn(spark, root).report


def past_days(spark: SparkSession, root: str, at: str = BACKFILL_AT) -> backfill.Backfill:
    i = Inputs(spark, root)
    return backfill.backfill(i.table("backfill_windows"), i.table("feed_replies"), i.ledger, i.maps, parse_instant(at))


def preload_past_days(spark: SparkSession, root: str) -> DataFrame:
    """The parcels still active after a backfill of past days, with their ports."""
    return past_days(spark, root).state
