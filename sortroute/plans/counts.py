"""Per-run counts of how snapshots are formed, without listing every snapshot row.

The parcel's newest batch row before run J is its prior row at J. At J the
prior row is dropped as scanned when J lies in one of the parcel's scan
exclusion ranges, else as expired after its expiry run, else superseded
when J is the parcel's next batch, else carried. Every class is a union of
run ranges per batch row, so one pass over the batch rows (each with its
serial's exclusion array attached) emits +1/-1 events at range ends; the
events are summed per run, a table as small as the run calendar, and a
running sum over the runs gives the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortroute.functions.columns import later
from sortroute.functions.zones import EXPIRY
from sortroute.operators.runs import locate
from sortroute.plans.history import exclusion_lists, job_ref_of, run_rows

CLASSES = ["prior", "expired_all", "superseded_all", "new_rows", "scanned", "scan_expired", "scan_superseded"]
_EMPTY = "array<struct<first_ord:int,last_ord:int>>"


def rows_with_cap(newest_rows: DataFrame, scans: DataFrame, index: DataFrame) -> DataFrame:
    """Run rows with next_ord (null if none), prior_end, cap_ord and the serial's exclusions.

    [ord + 1, prior_end] are the runs at which this row is the parcel's
    prior row; cap_ord is the last run before its expiry.
    """
    rows = run_rows(newest_rows, index)
    rows = rows.withColumn(
        "next_ord", F.lead("ord").over(Window.partitionBy("serial_number").orderBy("job_ref"))
    ).withColumn("prior_end", F.coalesce(F.col("next_ord"), F.col("end_ord")))
    rows = locate(rows.withColumn("_exp", later("updated_at", EXPIRY)), "_exp", index, "cap_ord")
    rows = rows.withColumn("cap_ord", F.coalesce("cap_ord", F.lit(0)))
    lists = exclusion_lists(scans, index)
    return rows.join(lists, "serial_number", "left").withColumn(
        "excl", F.coalesce("excl", F.array().cast(_EMPTY))
    )


def _event(what: str, lo, hi, when=None):
    """Two events for the inclusive run range [lo, hi] of class ``what``."""
    ok = lo <= hi if when is None else (when & (lo <= hi))
    return [
        F.struct(F.lit(what).alias("what"), lo.alias("o"), F.lit(1).alias("d"), ok.alias("ok")),
        F.struct(F.lit(what).alias("what"), (hi + 1).alias("o"), F.lit(-1).alias("d"), ok.alias("ok")),
    ]


def snapshot_eviction_counts(newest_rows: DataFrame, scans: DataFrame, index: DataFrame) -> DataFrame:
    """Per run: prior_rows, dropped_scanned, dropped_expired, superseded, carried, new_rows, total."""
    r = rows_with_cap(newest_rows, scans, index)
    ord_, end, cap, nxt = F.col("ord"), F.col("prior_end"), F.col("cap_ord"), F.col("next_ord")
    exp_lo = F.greatest(ord_, cap) + 1
    fixed = (
        _event("prior", ord_ + 1, end)
        + _event("expired_all", exp_lo, end)
        + _event("superseded_all", nxt, nxt, nxt.isNotNull() & (cap >= nxt))
        + _event("new_rows", ord_, ord_)
    )
    base = r.select(F.explode(F.filter(F.array(*fixed), lambda e: e["ok"])).alias("e"))
    # Scan-excluded runs inside this row's prior stretch, split by class.
    overlaps = r.select(
        "ord",
        "prior_end",
        "cap_ord",
        "next_ord",
        F.explode(
            F.filter("excl", lambda x: (x["last_ord"] > F.col("ord")) & (x["first_ord"] <= F.col("prior_end")))
        ).alias("x"),
    )
    lo = F.greatest(F.col("x.first_ord"), ord_ + 1)
    hi = F.least(F.col("x.last_ord"), end)
    in_scan = (nxt >= lo) & (nxt <= hi) & (cap >= nxt)
    scan_ev = overlaps.select(
        F.explode(
            F.filter(
                F.array(
                    *_event("scanned", lo, hi),
                    *_event("scan_expired", F.greatest(lo, cap + 1), hi),
                    *_event("scan_superseded", nxt, nxt, F.coalesce(in_scan, F.lit(False))),
                ),
                lambda e: e["ok"],
            )
        ).alias("e")
    )
    events = base.unionByName(scan_ev).select("e.what", "e.o", "e.d")
    deltas = events.groupBy("o").pivot("what", CLASSES).agg(F.sum("d"))
    runs = index.select("ord")
    grid = runs.join(deltas, runs.ord == deltas.o, "left")
    order = Window.orderBy("ord").rowsBetween(Window.unboundedPreceding, 0)
    running = grid.select(
        "ord", *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(order).alias(c) for c in CLASSES]
    )
    dropped_expired = F.col("expired_all") - F.col("scan_expired")
    superseded = F.col("superseded_all") - F.col("scan_superseded")
    carried = F.col("prior") - F.col("scanned") - dropped_expired - superseded
    return running.select(
        job_ref_of(index, F.col("ord")).alias("job_ref"),
        F.col("prior").cast("long").alias("prior_rows"),
        F.col("scanned").cast("long").alias("dropped_scanned"),
        dropped_expired.cast("long").alias("dropped_expired"),
        superseded.cast("long").alias("superseded"),
        carried.cast("long").alias("carried"),
        F.col("new_rows").cast("long").alias("new_rows"),
        (carried + F.col("new_rows")).cast("long").alias("total"),
    )


def reappeared_parcels(newest_rows: DataFrame, scans: DataFrame, index: DataFrame) -> DataFrame:
    """Carried snapshot rows whose parcel was absent from the previous run's snapshot.

    Within one batch row's carried stretch only a scan exclusion can open a
    gap, so each reappearance is the run right after an exclusion range that
    ends inside the stretch. Columns: job_ref, serial_number,
    last_seen_job_ref.
    """
    r = rows_with_cap(newest_rows, scans, index).withColumn("carry_to", F.least("end_ord", "cap_ord"))
    back = r.select(
        "serial_number",
        "ord",
        F.explode(
            F.filter(
                "excl",
                lambda x: (x["last_ord"] > F.col("ord")) & (x["last_ord"] + 1 <= F.col("carry_to")),
            )
        ).alias("x"),
    )
    seen = F.greatest(F.col("ord"), F.col("x.first_ord") - 1)
    return back.select(
        job_ref_of(index, F.col("x.last_ord") + 1).alias("job_ref"),
        "serial_number",
        job_ref_of(index, seen).alias("last_seen_job_ref"),
    )


__all__ = ["reappeared_parcels", "rows_with_cap", "snapshot_eviction_counts"]
