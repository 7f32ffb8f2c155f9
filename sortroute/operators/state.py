"""One accumulation step, taken at a chosen run.

Given the batch rows of every parcel as ranges over runs (see
``plans.history``), the state before run J and its eviction filters are
computed for that run alone, without building earlier snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortroute.functions.columns import later
from sortroute.functions.zones import EXPIRY, SCAN_LOOKBACK
from sortroute.operators.runs import locate
from sortroute.plans.history import exclusion_lists, job_ref_of, run_rows

SNAPSHOT_COLUMNS = ("job_ref", "serial_number", "numeration", "updated_at")


def prior_state(newest_rows: DataFrame, scans: DataFrame, index: DataFrame, run: DataFrame) -> DataFrame:
    """Each parcel's carried row before ``run`` (one row: ord, job_ref, run_at).

    The row is the parcel's row in the newest earlier snapshot that holds it,
    searching all earlier snapshots, and job_ref is that snapshot's run. The
    parcel's newest batch row before the run is the row; the snapshot is the
    last run of its range, before the run, at which neither expiry nor a
    recent scan held it back (its own run always holds it).
    Columns: job_ref, serial_number, numeration, updated_at.
    """
    at = run.select("ord").scalar()
    rows = run_rows(newest_rows, index).where(F.col("ord") < at).withColumn("at_ord", at)
    latest = rows.groupBy("serial_number").agg(
        F.max(F.struct("ord", "numeration", "updated_at", "at_ord")).alias("r")
    ).select("serial_number", "r.*")
    capped = locate(
        latest.withColumn("_expires", later("updated_at", EXPIRY)), "_expires", index, "cap_ord"
    )
    probe = F.least(F.col("at_ord") - 1, F.coalesce("cap_ord", F.lit(0)))
    lists = exclusion_lists(scans, index)
    hit = F.filter("excl", lambda x: (x["first_ord"] <= F.col("probe")) & (F.col("probe") <= x["last_ord"]))
    chosen = (
        capped.withColumn("probe", probe)
        .join(lists, "serial_number", "left")
        .withColumn("_hit", F.try_element_at(hit, F.lit(1)))
        .select(
            "serial_number",
            "numeration",
            "updated_at",
            F.greatest(
                F.col("ord"), F.when(F.col("_hit").isNotNull(), F.col("_hit.first_ord") - 1).otherwise(F.col("probe"))
            ).alias("snap_ord"),
        )
    )
    return chosen.select(
        job_ref_of(index, F.col("snap_ord")).alias("job_ref"), "serial_number", "numeration", "updated_at"
    )


def batch_rows_at(newest_rows: DataFrame, run: DataFrame) -> DataFrame:
    """Newest rows of the run's own batch: job_ref, serial_number, numeration, updated_at."""
    return newest_rows.where(F.col("job_ref") == run.select("job_ref").scalar()).select(*SNAPSHOT_COLUMNS)


def scanned_at(scans: DataFrame, run: DataFrame) -> DataFrame:
    """Serials with a scan in [T - 7 days, T] for the run's time T."""
    t = run.select("run_at").scalar()
    return (
        scans.where((F.col("created_at") >= t - F.lit(SCAN_LOOKBACK)) & (F.col("created_at") <= t))
        .select("serial_number")
        .distinct()
    )


def drop_scanned(prior: DataFrame, scans: DataFrame, run: DataFrame) -> DataFrame:
    """Carried rows minus parcels scanned within 7 days up to the run."""
    return prior.join(scanned_at(scans, run), "serial_number", "left_anti").select(*SNAPSHOT_COLUMNS)


def drop_expired(prior: DataFrame, run: DataFrame) -> DataFrame:
    """Carried rows updated within 21 days of the run (exactly 21 is kept)."""
    t = run.select("run_at").scalar()
    return prior.where(F.col("updated_at") >= t - F.lit(EXPIRY)).select(*SNAPSHOT_COLUMNS)


def drop_superseded(prior: DataFrame, batch: DataFrame) -> DataFrame:
    """Carried rows whose parcel the new batch does not report again."""
    return prior.join(batch.select("serial_number"), "serial_number", "left_anti").select(*SNAPSHOT_COLUMNS)


def merge_state(carried: DataFrame, batch: DataFrame, run: DataFrame) -> DataFrame:
    """Carried rows absent from the batch plus the batch, stamped with the run."""
    j = run.select("job_ref").scalar()
    rows = drop_superseded(carried, batch).unionByName(batch.select(*SNAPSHOT_COLUMNS))
    return rows.select(j.alias("job_ref"), "serial_number", "numeration", "updated_at")


def snapshot_at(newest_rows: DataFrame, scans: DataFrame, index: DataFrame, run: DataFrame) -> DataFrame:
    """S(J) for one run: carried rows that survive both filters, plus the batch."""
    prior = prior_state(newest_rows, scans, index, run)
    carried = drop_expired(drop_scanned(prior, scans, run), run)
    return merge_state(carried, batch_rows_at(newest_rows, run), run)


def last_known_state(newest_rows: DataFrame, run: DataFrame) -> DataFrame:
    """Each parcel's row from its greatest batch at or before the run.

    Scans and age remove nothing here. Columns: job_ref (the batch),
    serial_number, numeration, updated_at.
    """
    bound = run.select("job_ref").scalar()
    rows = newest_rows.where(F.col("job_ref") <= bound)
    best = rows.groupBy("serial_number").agg(
        F.max(F.struct("job_ref", "numeration", "updated_at")).alias("r")
    )
    return best.select("r.job_ref", "serial_number", "r.numeration", "r.updated_at")


def last_scan_before(scans: DataFrame, run: DataFrame) -> DataFrame:
    """Greatest scan time at or before the run, per serial."""
    t = run.select("run_at").scalar()
    return (
        scans.where(F.col("created_at") <= t)
        .groupBy("serial_number")
        .agg(F.max("created_at").alias("last_scan_at"))
    )


__all__ = [
    "Window",
    "batch_rows_at",
    "drop_expired",
    "drop_scanned",
    "drop_superseded",
    "last_known_state",
    "last_scan_before",
    "merge_state",
    "prior_state",
    "scanned_at",
    "snapshot_at",
]
