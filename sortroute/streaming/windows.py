"""Continuous fetch: windows become batches of the ledger before anything is asked for."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroute.plans.backfill import numbered_windows, registrations
from sortroute.schemas import BATCH_LEDGER, FEED_PAGES
from sortroute.sources import feed, sinks
from sortroute.streaming.runner import drain, sub

LANDED = (
    "job_ref long, window_id long, seq long, serial_number string, logistics_point_id int, logistics_point_name string, updated_at timestamp"
)
REJECTED = "job_ref long, reason string, bad_records long, failed_attempts long"


def feed_window_stream(ledger: DataFrame, windows: DataFrame, fetch: Callable[[DataFrame], DataFrame], out: str) -> DataFrame:
    """Register, fetch, check and land each window of the stream ``windows``; returns all landed rows.

    A window (window_id, date_from, date_to, type) gets the next free id after those in ``ledger`` and those registered
    before, and keeps it however often its micro-batch is repeated. ``fetch`` takes registered windows with their
    ``job_ref`` and returns responses shaped like ``feed_pages``. These are stored before they are read, as
    the feed may answer differently the next time. Rejected and failed batches are listed by ``rejected_windows``.
    """
    spark = windows.sparkSession
    ledger_path, page_path = sub(out, "batch_ledger"), sub(out, "feed_pages")

    def handle(batch: DataFrame, epoch: int) -> None:
        known = ledger.unionByName(sinks.read_stored(spark, ledger_path, BATCH_LEDGER))
        sinks.write_epoch(registrations(numbered_windows(batch, known), datetime.now(timezone.utc)), ledger_path, epoch)
        registered = sinks.read_stored(spark, ledger_path, BATCH_LEDGER)
        numbered = numbered_windows(batch, registered)
        sinks.write_epoch(fetch(numbered).select(*FEED_PAGES.fieldNames()), page_path, epoch)
        pages = spark.read.schema(FEED_PAGES).parquet(page_path).where(F.col("_epoch") == epoch).drop("_epoch")
        landed = feed.land_feed_pages(pages, registered).join(numbered.select("job_ref", "window_id"), "job_ref")
        sinks.write_epoch(landed, sub(out, "landed"), epoch)
        sinks.write_epoch(feed.quarantine_feed_batches(pages, registered), sub(out, "rejected"), epoch)

    drain(windows, handle, sub(out, "checkpoint"))
    return sinks.read_stored(spark, sub(out, "landed"), LANDED)


def rejected_windows(spark, out: str) -> DataFrame:
    """The batches that landed nothing, with the reason: job_ref, reason, bad_records, failed_attempts."""
    return sinks.read_stored(spark, sub(out, "rejected"), REJECTED)
