"""Audit, lineage and volume reports over the landed feed and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortroute.functions.columns import hour_floor, routing_code, utc_date
from sortroute.jobs.inputs import Inputs
from sortroute.operators.stays import dwell_times, stays
from sortroute.operators.updates import DATA_COLUMNS
from sortroute.plans import counts
from sortroute.session import by_parcel
from sortroute.sources import ledger as lg

# Sketch precision for distinct parcel estimates: relative standard error.
DISTINCT_RSD = 0.01
# Rank accuracy of the lag quantile sketch (1 / accuracy of the group size).
QUANTILE_ACCURACY = 10_000


def snapshot_eviction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per run: prior rows and how many were dropped, superseded, carried; new and total rows."""
    i = Inputs(spark, root)
    return counts.snapshot_eviction_counts(i.newest_rows, i.scans, i.index)


def reappeared_parcels(spark: SparkSession, root: str) -> DataFrame:
    """Parcels carried back into a snapshot after a scan eviction, with when last seen."""
    i = Inputs(spark, root)
    return counts.reappeared_parcels(i.newest_rows, i.scans, i.index)


def _pending(i: Inputs) -> DataFrame:
    filled = (
        counts.snapshot_eviction_counts(i.newest_rows, i.scans, i.index)
        .where(F.col("total") > 0)
        .select(F.col("job_ref").alias("id"))
    )
    ingest = i.ledger.where(F.col("type") == lg.INGEST).join(filled, "id", "left_anti")
    loaded = i.maps.select(F.col("job_ref").alias("id")).distinct()
    maps = i.ledger.where(F.col("type") == lg.SORT_MAP).join(loaded, "id", "left_anti")
    return ingest.unionByName(maps).select("id", "type", "data")


def pending_batches(spark: SparkSession, root: str) -> DataFrame:
    """Registered ingest and routing batches with no rows in their result, oldest first."""
    return _pending(Inputs(spark, root)).orderBy("id")


def refresh_status(spark: SparkSession, root: str) -> DataFrame:
    """High-water marks of snapshots, maps and derivations, the pending count, and whether routes are due."""
    i = Inputs(spark, root)
    filled = counts.snapshot_eviction_counts(i.newest_rows, i.scans, i.index).where(F.col("total") > 0)
    runs = i.index.select(F.col("ord").alias("to_ord"), "job_ref")
    derived = i.pieces.where(F.col("port").isNotNull()).join(runs, "to_ord").select(
        F.col("job_ref").alias("derived_snapshot"), F.col("map_ref").alias("derived_map")
    )
    results = filled.select(F.col("job_ref").alias("latest_snapshot"), F.col("job_ref").alias("done"))
    versions = i.maps.select(F.col("job_ref").alias("latest_map"), F.col("job_ref").alias("done")).distinct()
    marks = ("latest_snapshot", "latest_map", "derived_snapshot", "derived_map")
    # Each plan is read once: its marks and the batches it completes come in the same rows.
    done = results.unionByName(versions, allowMissingColumns=True)
    asked = i.ledger.where(F.col("type").isin(lg.INGEST, lg.SORT_MAP)).select("id")
    rows = asked.join(done, asked["id"] == done["done"], "full").unionByName(
        derived.agg(*[F.max(c).alias(c) for c in derived.columns]), allowMissingColumns=True
    )
    row = rows.agg(
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in marks],
        F.count_if(F.col("id").isNotNull() & F.col("done").isNull()).alias("pending"),
    )
    due = (F.col("pending") == 0) & (
        (F.col("latest_snapshot") > F.col("derived_snapshot")) | (F.col("latest_map") > F.col("derived_map"))
    )
    return row.withColumn("due", due)


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations that make a batch or version unusable."""
    i = Inputs(spark, root)
    u = i.updates
    checked = ("seq",) + DATA_COLUMNS
    nulls = u.select(
        "job_ref",
        F.explode(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in checked])
        ).alias("column_name"),
    ).where(F.col("column_name").isNotNull())
    not_null = nulls.groupBy("job_ref", "column_name").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("parcel_updates").alias("table_name"), F.lit("not_null").alias("rule"),
        F.col("job_ref").alias("ref"), "column_name", "n",
    )
    dup = (
        u.groupBy("job_ref", "seq").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
        .groupBy("job_ref").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("parcel_updates").alias("table_name"), F.lit("duplicate_key").alias("rule"),
                F.col("job_ref").alias("ref"), F.lit(None).cast("string").alias("column_name"), "n")
    )
    ingest_ids = i.ledger.where(F.col("type") == lg.INGEST).select(F.col("id").alias("job_ref"))
    unknown = (
        u.join(ingest_ids, "job_ref", "left_anti").groupBy("job_ref").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("parcel_updates").alias("table_name"), F.lit("unknown_batch").alias("rule"),
                F.col("job_ref").alias("ref"), F.lit(None).cast("string").alias("column_name"), "n")
    )
    none = F.lit(None).cast("string")
    job_type = i.ledger.where(~F.col("type").isin(lg.INGEST, lg.SORT_MAP) | F.col("type").isNull()).select(
        F.lit("batch_ledger").alias("table_name"), F.lit("job_type").alias("rule"), F.col("id").alias("ref"),
        none.alias("column_name"), F.lit(1).cast("long").alias("n"),
    )
    elements = lg.map_elements(i.ledger)
    bad_port = (
        elements.where(F.col("is_array") & F.col("pos").isNotNull() & ~F.col("port_ok"))
        .groupBy("job_ref").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("batch_ledger").alias("table_name"), F.lit("bad_port").alias("rule"),
                F.col("job_ref").alias("ref"), none.alias("column_name"), "n")
    )
    bad_payload = i.ledger.where(
        (F.col("type") == lg.SORT_MAP) & F.json_array_length("data").isNull()
    ).select(
        F.lit("batch_ledger").alias("table_name"), F.lit("bad_payload").alias("rule"), F.col("id").alias("ref"),
        none.alias("column_name"), F.lit(1).cast("long").alias("n"),
    )
    versions = i.maps.select(F.col("job_ref").alias("map_ref"), F.lit(True).alias("_v")).distinct()
    ingest_flag = ingest_ids.withColumn("_i", F.lit(True))
    unknown_run = (
        i.runs.join(ingest_flag, "job_ref", "left").join(versions, "map_ref", "left")
        .where(F.col("_i").isNull() | F.col("_v").isNull())
        .select(F.lit("batch_runs").alias("table_name"), F.lit("unknown_run").alias("rule"),
                F.col("job_ref").alias("ref"), none.alias("column_name"), F.lit(1).cast("long").alias("n"))
    )
    parts = [not_null, dup, unknown, job_type, bad_port, bad_payload, unknown_run]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("n", F.col("n").cast("long"))


def batch_volume_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ingest batch: rows, parcels, late rows and rows on a window bound."""
    i = Inputs(spark, root)
    w = lg.ingest_windows(i.ledger).select(F.col("id").alias("job_ref"), "date_from", "date_to")
    v = i.valid.select("job_ref", "serial_number", "updated_at").join(w, "job_ref")
    agg = v.groupBy("job_ref").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("serial_number").alias("parcels"),
        F.sum((F.col("updated_at") < F.col("date_from")).cast("long")).alias("late_rows"),
        F.sum(((F.col("updated_at") == F.col("date_from")) | (F.col("updated_at") == F.col("date_to"))).cast("long")).alias("boundary_rows"),
    )
    cols = ["rows", "parcels", "late_rows", "boundary_rows"]
    return w.join(agg, "job_ref", "left").select(
        "job_ref", "date_from", "date_to", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


def late_update_report(spark: SparkSession, root: str) -> DataFrame:
    """Batch rows that replace a newer update of the same parcel from an earlier batch."""
    newest_rows = Inputs(spark, root).newest_rows
    w = Window.partitionBy("serial_number").orderBy("job_ref")
    prev = newest_rows.select(
        "serial_number", "job_ref", "updated_at",
        F.lag("job_ref").over(w).alias("prev_job_ref"),
        F.lag("updated_at").over(w).alias("prev_updated_at"),
    )
    return prev.where(F.col("prev_job_ref").isNotNull() & (F.col("updated_at") < F.col("prev_updated_at")))


def repeated_records_across_batches(spark: SparkSession, root: str) -> DataFrame:
    """Feed records delivered by more than one batch."""
    v = Inputs(spark, root).valid
    keys = ["serial_number", "logistics_point_id", "logistics_point_name", "updated_at"]
    per_batch = v.select(*keys, "job_ref").distinct()
    g = per_batch.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("batches"), F.min("job_ref").alias("first_job_ref"), F.max("job_ref").alias("last_job_ref")
    )
    return g.where(F.col("batches") >= 2)


def point_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Points reported under more than one name, with each name's rows and time span."""
    v = Inputs(spark, root).valid
    names = v.groupBy("logistics_point_id", "logistics_point_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
    )
    multi = names.groupBy("logistics_point_id").agg(F.count(F.lit(1)).alias("_names")).where(F.col("_names") >= 2)
    return names.join(multi, "logistics_point_id").select(
        "logistics_point_id", "logistics_point_name", routing_code("logistics_point_name").alias("code"),
        "rows", "first_updated_at", "last_updated_at",
    )


def parcel_journey(spark: SparkSession, root: str) -> DataFrame:
    """Per parcel: first and last report, distinct records, points and batches, last code."""
    i = Inputs(spark, root)
    records = by_parcel(i.rows.select("serial_number", "updated_at", "logistics_point_id", "logistics_point_name")).distinct()
    agg = records.groupBy("serial_number").agg(
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("logistics_point_id").alias("points"),
    )
    last = i.newest_rows.groupBy("serial_number").agg(
        F.count(F.lit(1)).alias("batches"), F.max(F.struct("job_ref", "numeration")).alias("_l")
    )
    return agg.join(last, "serial_number").select(
        "serial_number", "first_updated_at", "last_updated_at", "records", "points", "batches",
        F.col("_l.numeration").alias("last_numeration"),
    )


def point_hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows and distinct parcels per logistics point and UTC hour."""
    v = Inputs(spark, root).valid
    return v.groupBy("logistics_point_id", hour_floor("updated_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("updates"), F.countDistinct("serial_number").alias("parcels")
    )


def top_busy_points_daily(spark: SparkSession, root: str) -> DataFrame:
    """The five busiest points of each UTC day by number of updates."""
    v = Inputs(spark, root).valid
    per = v.groupBy(utc_date("updated_at").alias("day"), "logistics_point_id").agg(F.count(F.lit(1)).alias("updates"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("updates").desc(), F.col("logistics_point_id")))
    return per.withColumn("rank", rank).where(F.col("rank") <= 5).select("day", "rank", "logistics_point_id", "updates")


def approx_distinct_parcels_per_point_day(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based estimate of distinct parcels per point and UTC day."""
    v = Inputs(spark, root).valid
    return v.groupBy("logistics_point_id", utc_date("updated_at").alias("day")).agg(
        F.approx_count_distinct("serial_number", rsd=DISTINCT_RSD).cast("double").alias("estimate")
    )


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated p50, p90 and p99 per UTC run day of the delay from update to processing run."""
    i = Inputs(spark, root)
    runs = i.runs.select("job_ref", "run_at")
    lag = i.newest_rows.join(runs, "job_ref").select(
        utc_date("run_at").alias("day"),
        ((F.unix_micros("run_at") - F.unix_micros("updated_at")) / F.lit(1e6)).alias("lag"),
    )
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lag.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "day", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def point_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    """Per point and day: how long parcels stayed until they were reported at another point."""
    return dwell_times(stays(Inputs(spark, root).valid))
