"""The run index: processing runs in order, and instants placed among them.

A run is one processing of an ingest batch at time ``run_at`` with the
routing version ``map_ref`` in force. Runs are ordered by job_ref (run_at
grows with it) and numbered 1..n, so that stretches of runs become integer
ranges. The run table has one row per ingest batch: it grows with the time
span covered, not with the parcel volume, which is what makes the ordered
windows over it below cheap and lets Spark broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortroute.functions.columns import hour_floor


def run_index(runs: DataFrame) -> DataFrame:
    """Runs numbered in job_ref order.

    Columns: job_ref, run_at, map_ref, ord (1-based), next_run_at, n_runs,
    seg (number of the stretch of consecutive runs sharing one map_ref).
    """
    order = Window.orderBy("job_ref")
    changed = F.coalesce(F.lag("map_ref").over(order) != F.col("map_ref"), F.lit(True))
    numbered = runs.select(
        "job_ref",
        "run_at",
        "map_ref",
        F.row_number().over(order).alias("ord"),
        F.lead("run_at").over(order).alias("next_run_at"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n_runs"),
        changed.cast("int").alias("_new_seg"),
    )
    return numbered.withColumn(
        "seg", F.sum("_new_seg").over(Window.orderBy("ord"))
    ).drop("_new_seg")


def _run_buckets(index: DataFrame) -> DataFrame:
    """Each gap between consecutive runs, exploded to the UTC hours it touches.

    Turns "which run was the last one before t" into an equi-join on the hour
    of t plus a residual range test, so no nested-loop join is needed. The
    number of rows is the number of hours spanned plus the number of runs.
    Columns: _rb_ord, _rb_lo, _rb_hi, _rb_bucket.
    """
    last = F.coalesce("next_run_at", "run_at")
    return index.select(
        F.col("ord").alias("_rb_ord"),
        F.col("run_at").alias("_rb_lo"),
        F.col("next_run_at").alias("_rb_hi"),
        F.explode(
            F.sequence(hour_floor("run_at"), hour_floor(last), F.expr("INTERVAL 1 HOUR"))
        ).alias("_rb_bucket"),
    )


def locate(df: DataFrame, ts: str, index: DataFrame, out: str, strict: bool = False) -> DataFrame:
    """Add column ``out``: ord of the last run with run_at <= df[ts].

    With ``strict`` the run must be strictly earlier (run_at < ts). Null when
    no run qualifies. Each row matches at most one gap, so the row count is
    unchanged. The bucket table is as small as the run calendar, so Spark
    broadcasts it by its measured size.
    """
    lo, hi, t = F.col("_rb_lo"), F.col("_rb_hi"), F.col(ts)
    if strict:
        inside = (lo < t) & (hi.isNull() | (t <= hi))
    else:
        inside = (lo <= t) & (hi.isNull() | (t < hi))
    tail = index.where(F.col("next_run_at").isNull())
    last_ord = tail.select("ord").scalar()
    last_at = tail.select("run_at").scalar()
    after_last = (t > last_at) if strict else (t >= last_at)
    keyed = df.withColumn("_bucket", hour_floor(ts))
    joined = keyed.join(
        _run_buckets(index), (F.col("_bucket") == F.col("_rb_bucket")) & inside, "left"
    )
    return joined.select(
        *[keyed[c] for c in df.columns],
        F.coalesce(F.col("_rb_ord"), F.when(after_last, last_ord)).alias(out),
    )


def map_segments(index: DataFrame) -> DataFrame:
    """Maximal stretches of consecutive runs with the same routing version.

    Columns: seg (1-based), map_ref, seg_from (first ord), seg_to (last ord).
    """
    return index.groupBy("seg", "map_ref").agg(
        F.min("ord").alias("seg_from"), F.max("ord").alias("seg_to")
    )
