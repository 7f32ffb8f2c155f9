"""Jobs about serving barcode lookups and the freshness of the served routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroute.functions.columns import parse_instant, simple_upper, utc_date
from sortroute.jobs.inputs import Inputs
from sortroute.operators import lookup as lk
from sortroute.plans import history

FRESHNESS_AS_OF = "2026-03-12T04:21:00Z"
LOOKUP_AS_OF = "2026-03-30T13:00:00Z"
FORECAST_FROM = "2026-03-23T00:00:00Z"


def _instant(spark, text):
    return parse_instant(text)


def freshness_status(spark: SparkSession, root: str, as_of: str = FRESHNESS_AS_OF) -> DataFrame:
    """Per timer: when it expires, whether it is stale at ``as_of``, ms left."""
    i = Inputs(spark, root)
    return lk.freshness(i.heartbeats, _instant(spark, as_of))


def lookup_routes(spark: SparkSession, root: str, as_of: str = LOOKUP_AS_OF) -> DataFrame:
    """Bulk lookup of every barcode read against the current routes at ``as_of``."""
    i = Inputs(spark, root)
    routes = history.current_routes(i.pieces, i.index)
    stale = lk.cache_is_stale(i.heartbeats, _instant(spark, as_of))
    return lk.lookup_routes(i.scans.select("request_id", "serial_number"), routes, stale)


def serve_barcode_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Every barcode read answered with the port and status served at its own time."""
    i = Inputs(spark, root)
    return lk.lookups_as_of(i.scans, i.pieces, i.index)


def log_scans(spark: SparkSession, root: str) -> DataFrame:
    """The scan log written by successful lookups: one row per hit."""
    i = Inputs(spark, root)
    return lk.scan_log(lk.lookups_as_of(i.scans, i.pieces, i.index))


def lookup_outcome_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of lookup outcomes and of distinct barcodes per outcome."""
    i = Inputs(spark, root)
    answers = lk.lookups_as_of(i.scans, i.pieces, i.index)
    return answers.groupBy(utc_date("created_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("serial_number").alias("parcels")
    )


def scan_to_route_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per successful lookup: how long before the read the served port was derived.

    Two ages are reported: since the run the read saw (how fresh the cache
    was) and since the run that set the port the parcel still had (how long
    the sorter's answer had been stable).
    """
    i = Inputs(spark, root)
    hits = lk.lookups_as_of(i.scans, i.pieces, i.index, keep_run=True).where(F.col("status") == lk.OK)
    return lk.route_age(hits, history.served_intervals(i.pieces, i.index), i.index)


def ports_changed_after_scan(spark: SparkSession, root: str) -> DataFrame:
    """Successful lookups whose parcel got another port before it was read again."""
    i = Inputs(spark, root)
    reads = lk.last_reads(i.scans, i.index)
    answers = lk.lookups_as_of(reads, i.pieces, i.index, keep_run=True).where(F.col("status") == lk.OK)
    hits = answers.join(reads.select("request_id", "next_read_at"), "request_id")
    return lk.ports_changed_after(hits, history.served_intervals(i.pieces, i.index), i.index)


def forecast_port_reads(spark: SparkSession, root: str, start: str = FORECAST_FROM) -> DataFrame:
    """Reads that each sorter port should expect in every hour of the week from ``start`` on."""
    i = Inputs(spark, root)
    before = i.scans.where(F.col("created_at") < F.lit(_instant(spark, start)))
    hits = lk.lookups_as_of(before, i.pieces, i.index).where(F.col("status") == lk.OK)
    return lk.hourly_forecast(hits, _instant(spark, start))


def export_routes(spark: SparkSession, root: str, as_of: str = LOOKUP_AS_OF) -> DataFrame:
    """The serial-to-port mapping as JSON objects, or status 'stale' or 'empty'."""
    i = Inputs(spark, root)
    routes = history.current_routes(i.pieces, i.index).select("serial_number", "port")
    stale = lk.cache_is_stale(i.heartbeats, _instant(spark, as_of))
    return lk.export_routes(routes, stale)


def stale_periods(spark: SparkSession, root: str) -> DataFrame:
    """Intervals in which no run happened within 80 minutes of the previous one."""
    return lk.stale_periods(Inputs(spark, root).runs)


def unmatched_reads_report(spark: SparkSession, root: str) -> DataFrame:
    """Reads matching no known parcel, and whether trimming and upper-casing would match."""
    i = Inputs(spark, root)
    known = i.valid.select("serial_number").distinct()
    misses = i.scans.join(known, "serial_number", "left_anti")
    normalized = simple_upper(F.regexp_replace("serial_number", r"(?U)^\s+|\s+\z", ""))
    hits = known.select(F.col("serial_number").alias("normalized"), F.lit(True).alias("_m"))
    return (
        misses.withColumn("normalized", normalized)
        .join(hits, "normalized", "left")
        .select(
            "request_id",
            "serial_number",
            "created_at",
            "normalized",
            F.coalesce("_m", F.lit(False)).alias("matches_after_normalizing"),
        )
    )
