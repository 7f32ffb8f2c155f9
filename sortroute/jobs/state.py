"""Jobs about landed rows and the parcel state kept from run to run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroute.jobs.inputs import Inputs
from sortroute.operators import state as st
from sortroute.plans import history
from sortroute.session import scratch_path


def valid_updates(spark: SparkSession, root: str) -> DataFrame:
    """Landed feed rows that count: registered, null-free batches, copies once, with code."""
    return Inputs(spark, root).valid


def latest_in_batch(spark: SparkSession, root: str) -> DataFrame:
    """Newest update per parcel within each batch, with its routing code."""
    return Inputs(spark, root).newest_rows


def replay_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot of every run, equal to taking them batch by batch."""
    i = Inputs(spark, root)
    return history.snapshot_history(i.newest_rows, i.scans, i.index)


def compact_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """The month's snapshots as stretches of runs, stored as a table and read back.

    ``plans.history.stretches_at`` reads one run's snapshot from the table.
    """
    i = Inputs(spark, root)
    stretches = history.snapshot_stretches(i.newest_rows, i.scans, i.index)
    path = scratch_path(spark, "snapshot-stretches")
    stretches.write.parquet(path)
    return spark.read.schema(stretches.schema).parquet(path)


def accumulate_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot after the last run: carried rows minus evictions, plus the batch."""
    i = Inputs(spark, root)
    return st.snapshot_at(i.newest_rows, i.scans, i.index, i.last_run)


def prior_state(spark: SparkSession, root: str) -> DataFrame:
    """Each parcel's row from the newest snapshot before the last run that holds it."""
    i = Inputs(spark, root)
    return st.prior_state(i.newest_rows, i.scans, i.index, i.last_run)


def drop_scanned(spark: SparkSession, root: str) -> DataFrame:
    """Prior rows minus parcels scanned in the 7 days up to the last run."""
    i = Inputs(spark, root)
    return st.drop_scanned(st.prior_state(i.newest_rows, i.scans, i.index, i.last_run), i.scans, i.last_run)


def drop_expired(spark: SparkSession, root: str) -> DataFrame:
    """Prior rows updated within 21 days of the last run."""
    i = Inputs(spark, root)
    return st.drop_expired(st.prior_state(i.newest_rows, i.scans, i.index, i.last_run), i.last_run)


def drop_superseded(spark: SparkSession, root: str) -> DataFrame:
    """Prior rows whose parcel the last batch does not report again."""
    i = Inputs(spark, root)
    prior = st.prior_state(i.newest_rows, i.scans, i.index, i.last_run)
    return st.drop_superseded(prior, st.batch_rows_at(i.newest_rows, i.last_run))


def merge_state(spark: SparkSession, root: str) -> DataFrame:
    """Upsert without eviction: prior rows not in the last batch plus the batch."""
    i = Inputs(spark, root)
    prior = st.prior_state(i.newest_rows, i.scans, i.index, i.last_run)
    return st.merge_state(prior, st.batch_rows_at(i.newest_rows, i.last_run), i.last_run)


def last_known_state(spark: SparkSession, root: str) -> DataFrame:
    """Last-written row of every parcel up to the last run, evicted or not."""
    i = Inputs(spark, root)
    return st.last_known_state(i.newest_rows, i.last_run)


def parcel_status_asof(spark: SparkSession, root: str) -> DataFrame:
    """Status of every known parcel at the last run: active, scanned, expired or evicted."""
    i = Inputs(spark, root)
    run = i.last_run
    known = st.last_known_state(i.newest_rows, run)
    active = st.snapshot_at(i.newest_rows, i.scans, i.index, run).select(
        "serial_number", F.lit(True).alias("_active")
    )
    recent = st.scanned_at(i.scans, run).withColumn("_scanned", F.lit(True))
    last_scan = st.last_scan_before(i.scans, run)
    t = run.select("run_at").scalar()
    status = (
        F.when(F.col("_active").isNotNull(), "active")
        .when(F.col("_scanned").isNotNull(), "scanned")
        .when(F.col("updated_at") < t - F.expr("INTERVAL 21 DAYS"), "expired")
        .otherwise("evicted")
    )
    return (
        known.join(active, "serial_number", "left")
        .join(recent, "serial_number", "left")
        .join(last_scan, "serial_number", "left")
        .select("serial_number", status.alias("status"), "numeration", "updated_at", "last_scan_at")
    )
