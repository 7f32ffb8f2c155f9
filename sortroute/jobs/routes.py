"""Jobs about routing tables and the routes derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroute.functions.columns import parse_instant, routing_code, utc_date
from sortroute.jobs.inputs import Inputs
from sortroute.operators import state as st
from sortroute.operators.balance import balance
from sortroute.operators.runs import locate
from sortroute.plans import history
from sortroute.sources import ledger as lg


def load_routing_maps(spark: SparkSession, root: str) -> DataFrame:
    """Every valid routing payload as versioned entries: job_ref, pos, numeration, port."""
    return Inputs(spark, root).maps


def select_map_version(spark: SparkSession, root: str) -> DataFrame:
    """Entries of the newest valid routing version."""
    return lg.select_map_version(Inputs(spark, root).maps)


def derive_route_history(spark: SparkSession, root: str) -> DataFrame:
    """Every route derivation: at each run, last known state joined to its version."""
    i = Inputs(spark, root)
    return history.route_history(i.newest_rows, i.index, i.maps, batches=i.batches)


def publish_current_routes(spark: SparkSession, root: str) -> DataFrame:
    """The served routing cache: one port per parcel from the last-written derivation."""
    i = Inputs(spark, root)
    return history.current_routes(i.pieces, i.index).drop("pos")


def _last_map_entries(i: Inputs) -> DataFrame:
    m = i.last_run.select(F.col("map_ref").alias("job_ref"))
    return i.maps.join(m, "job_ref")


def derive_routes(spark: SparkSession, root: str) -> DataFrame:
    """Last known code of each parcel joined to the version in force at the last run.

    Unmapped parcels vanish; a code with k entries gives k rows.
    """
    i = Inputs(spark, root)
    known = st.last_known_state(i.newest_rows, i.last_run)
    entries = _last_map_entries(i).select(F.col("job_ref").alias("map_ref"), "numeration", "pos", "port")
    run = i.last_run.select("job_ref").scalar()
    return known.join(entries, "numeration").select(
        run.alias("job_ref"), "map_ref", "pos", "serial_number", "port"
    )


def _active_routes(i: Inputs) -> DataFrame:
    snap = st.snapshot_at(i.newest_rows, i.scans, i.index, i.last_run)
    win = i.winners.join(i.last_run.select("map_ref"), "map_ref")
    return snap.join(win, "numeration").select("serial_number", "port", "pos")


def active_routes(spark: SparkSession, root: str) -> DataFrame:
    """One port per still-active parcel at the last run (eviction reaches routes)."""
    return _active_routes(Inputs(spark, root))


def port_load(spark: SparkSession, root: str) -> DataFrame:
    """Number of still-active parcels routed to each sorter port at the last run."""
    return _active_routes(Inputs(spark, root)).groupBy("port").agg(F.count(F.lit(1)).alias("parcels"))


def port_load_history(spark: SparkSession, root: str) -> DataFrame:
    """Active parcels per sorter port at every run: how each port's load moved."""
    i = Inputs(spark, root)
    load = history.port_load_history(i.newest_rows, i.scans, i.index, i.winners)
    runs = i.index.select("ord", "job_ref", "run_at")
    return load.join(runs, "ord").select("job_ref", "run_at", "port", "parcels")


def routing_codes(spark: SparkSession, root: str) -> DataFrame:
    """The routing code of every point name in the valid rows, with its row count."""
    v = Inputs(spark, root).valid
    return (
        v.where(F.col("logistics_point_name").isNotNull())
        .groupBy("logistics_point_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("logistics_point_name", routing_code("logistics_point_name").alias("code"), "rows")
    )


def route_validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Each parcel's served port as maximal stretches of runs."""
    i = Inputs(spark, root)
    spans = history.served_intervals(i.pieces, i.index)
    start = i.index.select(F.col("ord").alias("from_ord"), F.col("job_ref").alias("from_job_ref"), F.col("run_at").alias("from_run_at"))
    end = i.index.select(F.col("ord").alias("to_ord"), F.col("job_ref").alias("to_job_ref"))
    return spans.join(start, "from_ord").join(end, "to_ord").select(
        "serial_number", "port", "from_job_ref", "from_run_at", "to_job_ref"
    )


def served_port_changes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of the runs: parcels given a first port, and ports changed.

    Each served-port stretch after a parcel's first marks a change made by
    the run that starts it. Counts are first taken per (day, parcel) and
    then per day, so both steps combine partially before shuffling.
    Columns: day, first_routes, port_changes, parcels_changed.
    """
    i = Inputs(spark, root)
    spans = history.served_intervals(i.pieces, i.index)
    start = i.index.select(F.col("ord").alias("from_ord"), F.col("run_at").alias("from_run_at"))
    per_parcel = (
        spans.join(start, "from_ord")
        .groupBy(utc_date("from_run_at").alias("day"), "serial_number")
        .agg(
            F.count(F.when(F.col("stretch") == 1, 1)).alias("_first"),
            F.count(F.when(F.col("stretch") > 1, 1)).alias("_changes"),
        )
    )
    return per_parcel.groupBy("day").agg(
        F.sum("_first").alias("first_routes"),
        F.sum("_changes").alias("port_changes"),
        F.count(F.when(F.col("_changes") > 0, 1)).alias("parcels_changed"),
    )


ROUTES_AS_OF = "2026-03-20T12:00:00Z"


def routes_as_of(spark: SparkSession, root: str, at: str = ROUTES_AS_OF) -> DataFrame:
    """Time travel: the routes the cache served at instant ``at``."""
    i = Inputs(spark, root)
    instant = F.lit(parse_instant(at)).cast("timestamp")
    bound = i.index.where(F.col("run_at") <= instant).agg(F.max("ord")).scalar()
    return history.current_routes(i.pieces, i.index, up_to_ord=bound).drop("pos")


def persistent_old_routes(spark: SparkSession, root: str) -> DataFrame:
    """Served routes not written by the last run, flagged if the parcel is still active."""
    i = Inputs(spark, root)
    cur = history.current_routes(i.pieces, i.index)
    last = i.last_run.select("job_ref").scalar()
    active = _active_routes(i).select("serial_number", F.lit(True).alias("_a"))
    return (
        cur.where(F.col("job_ref") < last)
        .join(active, "serial_number", "left")
        .select("serial_number", "port", "job_ref", F.coalesce("_a", F.lit(False)).alias("in_active"))
    )


def reroute_impact(spark: SparkSession, root: str) -> DataFrame:
    """Parcels whose port changes when the newest valid version replaces the previous one."""
    i = Inputs(spark, root)
    versions = lg.valid_map_versions(i.maps)
    pair = versions.orderBy(F.col("map_ref").desc()).limit(1).select(
        F.col("map_ref").alias("new_ref"), F.col("prev_map_ref").alias("old_ref")
    )
    known = st.last_known_state(i.newest_rows, i.last_run).select(
        "*", pair.select("new_ref").scalar().alias("new_ref"), pair.select("old_ref").scalar().alias("old_ref")
    )
    new = i.winners.select(F.col("map_ref").alias("new_ref"), "numeration", F.col("port").alias("new_port"))
    old = i.winners.select(F.col("map_ref").alias("old_ref"), "numeration", F.col("port").alias("old_port"))
    both = known.join(new, ["new_ref", "numeration"], "left").join(old, ["old_ref", "numeration"], "left")
    return both.where(~F.col("old_port").eqNullSafe(F.col("new_port"))).select(
        "serial_number", "numeration", "old_port", "new_port"
    )


def _code_ports(maps: DataFrame) -> DataFrame:
    """Per (version, code): ports in pos order, entry count, port of the greatest pos."""
    g = maps.groupBy(F.col("job_ref").alias("map_ref"), F.col("numeration").alias("code")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "port"))).alias("_e"),
        F.count(F.lit(1)).alias("entries"),
    )
    return g.select(
        "map_ref",
        "code",
        "entries",
        F.transform("_e", lambda e: e["port"]).alias("ports"),
        F.element_at("_e", -1)["port"].alias("winner_port"),
    )


def map_version_diff(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of consecutive valid versions, codes whose ports (in pos order) changed."""
    i = Inputs(spark, root)
    pairs = lg.valid_map_versions(i.maps).where(F.col("prev_map_ref").isNotNull()).select(
        F.col("prev_map_ref").alias("from_map"), F.col("map_ref").alias("to_map")
    )
    cp = _code_ports(i.maps)
    new = pairs.join(cp.withColumnRenamed("map_ref", "to_map"), "to_map").select(
        "from_map", "to_map", "code", F.col("ports").alias("new_ports")
    )
    old = pairs.join(cp.withColumnRenamed("map_ref", "from_map"), "from_map").select(
        "from_map", "to_map", "code", F.col("ports").alias("old_ports")
    )
    empty = F.array().cast("array<int>")
    both = old.join(new, ["from_map", "to_map", "code"], "full").select(
        "from_map",
        "to_map",
        "code",
        F.coalesce("old_ports", empty).alias("old_ports"),
        F.coalesce("new_ports", empty).alias("new_ports"),
    )
    return both.where(F.col("old_ports") != F.col("new_ports"))


def code_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Codes with several entries in a valid version, and the port the cache serves."""
    cp = _code_ports(Inputs(spark, root).maps)
    return cp.where(F.col("entries") >= 2).select("map_ref", "code", "ports", "winner_port")


def unmapped_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of known parcels that the version in force at the last run does not map."""
    i = Inputs(spark, root)
    known = st.last_known_state(i.newest_rows, i.last_run)
    mapped = _last_map_entries(i).select("numeration").distinct()
    return (
        known.join(mapped, "numeration", "left_anti")
        .groupBy("numeration")
        .agg(F.count(F.lit(1)).alias("parcels"))
    )


def reroute_on_map_load(spark: SparkSession, root: str) -> DataFrame:
    """Re-route every known parcel when a version is loaded, before the next ingest run.

    For version V created at c, the state is the last known state of the
    greatest run at or before c. Each parcel range is matched to the loads
    whose run falls in it by filtering a small array of the loads' run
    numbers, so the result is produced without pairing every range with
    every version.
    """
    i = Inputs(spark, root)
    created = i.ledger.select(F.col("id").alias("map_ref"), "created_at")
    loads = locate(
        lg.valid_map_versions(i.maps).join(created, "map_ref"), "created_at", i.index, "load_ord"
    ).where(F.col("load_ord").isNotNull())
    ords = loads.agg(F.array_sort(F.collect_set("load_ord"))).scalar()
    ranges = history.known_ranges(i.newest_rows, i.index).withColumn("_ords", ords)
    hit = ranges.select(
        "serial_number",
        "numeration",
        F.explode(
            F.filter("_ords", lambda o: (o >= F.col("vis_ord")) & (o <= F.col("end_ord")))
        ).alias("load_ord"),
    )
    runs = i.index.select(F.col("ord").alias("load_ord"), "job_ref")
    entries = i.maps.select(F.col("job_ref").alias("map_ref"), "numeration", "pos", "port")
    return (
        hit.join(loads.select("load_ord", "map_ref"), "load_ord")
        .join(entries, ["map_ref", "numeration"])
        .join(runs, "load_ord")
        .select("map_ref", "job_ref", "pos", "serial_number", "port")
    )


def balance_port_load(spark: SparkSession, root: str) -> DataFrame:
    """A routing table that spreads the active parcels evenly over the newest version's ports.

    Port 0 is left out, as lookups treat it as a miss.
    """
    i = Inputs(spark, root)
    newest = lg.select_map_version(i.maps)
    active = st.snapshot_at(i.newest_rows, i.scans, i.index, i.last_run)
    codes = active.join(newest.select("numeration").distinct(), "numeration").groupBy("numeration").agg(F.count(F.lit(1)).alias("parcels"))
    return balance(codes, newest.where(F.col("port") != 0).select("port"))
