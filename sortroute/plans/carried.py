"""One run at a time from carried state: one stored row per parcel, whatever happened before.

The state after a run holds each parcel's last known row, the port served for it, and since
which run the snapshots hold that row unbroken. That is all the next run needs: it merges
the rows of its own batch and reads no older batch, snapshot or derivation. What the run
produces (snapshot, derivation, ended stretches, counts) is then read off the merged rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroute.functions.zones import EXPIRY, SCAN_LOOKBACK
from sortroute.operators.state import last_known_state
from sortroute.plans import history

STATE = (
    "serial_number string, numeration string, updated_at timestamp, batch_ref long, from_job_ref long, "
    "port int, pos int, port_job_ref long, port_map_ref long"
)
STATE_COLUMNS = tuple(column.split()[0] for column in STATE.split(", "))
STRETCH_COLUMNS = ("serial_number", "from_job_ref", "to_job_ref", "numeration", "updated_at")


@dataclass(frozen=True)
class Run:
    """A run of batch ``job_ref`` at ``micros`` after 1970, with routing version ``map_ref``."""

    job_ref: int
    micros: int
    map_ref: int | None

    @property
    def at(self) -> Column:
        return F.timestamp_micros(F.lit(self.micros))


def merged(state: DataFrame, rows: DataFrame, scans: DataFrame, winners: DataFrame, run: Run) -> DataFrame:
    """The state after ``run``, with what happened to each parcel.

    ``rows`` are the newest rows of the run's batch, one per parcel; ``winners`` the winning
    entries of the routing versions. Adds ``fate`` of the prior row (scanned, expired, superseded
    or carried; null if there is none), ``is_new``, ``ended`` (the stretch of equal snapshot
    rows that the run ends: from_job_ref, numeration, updated_at) and ``port_changed``.
    One shuffle by parcel; the routing entries are few.
    """
    new = rows.select("serial_number", F.struct("numeration", "updated_at").alias("new"))
    recent = F.col("created_at").between(run.at - F.lit(SCAN_LOOKBACK), run.at)
    scanned = scans.where(recent).select("serial_number", F.lit(True).alias("scanned")).distinct()
    entries = winners.where(F.col("map_ref") == F.lit(run.map_ref)).select(F.col("numeration").alias("code"), F.struct("port", "pos").alias("entry"))

    is_new = F.col("new").isNotNull()
    fate = (
        F.when(F.col("batch_ref").isNull(), F.lit(None))
        .when(F.col("scanned"), "scanned")
        .when(F.col("updated_at") < run.at - F.lit(EXPIRY), "expired")
        .when(is_new, "superseded")
        .otherwise("carried")
    )
    both = state.join(new, "serial_number", "full").join(scanned, "serial_number", "left")
    both = both.withColumn("fate", fate).withColumn("known", F.coalesce("new", F.struct("numeration", "updated_at")))
    held = is_new | (F.col("fate") == "carried")
    same = F.col("from_job_ref").isNotNull() & held & (F.col("known") == F.struct("numeration", "updated_at"))
    same = F.coalesce(same, F.lit(False))
    routed = both.join(entries, F.col("known.numeration") == F.col("code"), "left")
    mapped = F.col("entry").isNotNull()

    def here(now: Column, before: str) -> Column:
        return F.when(mapped, now).otherwise(F.col(before)).alias(before)

    return routed.select(
        "serial_number",
        F.col("known.numeration").alias("numeration"),
        F.col("known.updated_at").alias("updated_at"),
        F.when(is_new, F.lit(run.job_ref)).otherwise(F.col("batch_ref")).cast("long").alias("batch_ref"),
        F.when(same, F.col("from_job_ref")).when(held, F.lit(run.job_ref)).cast("long").alias("from_job_ref"),
        here(F.col("entry.port"), "port"),
        here(F.col("entry.pos"), "pos"),
        here(F.lit(run.job_ref).cast("long"), "port_job_ref"),
        here(F.lit(run.map_ref).cast("long"), "port_map_ref"),
        "fate",
        is_new.alias("is_new"),
        F.when(F.col("from_job_ref").isNotNull() & ~same, F.struct("from_job_ref", "numeration", "updated_at")).alias("ended"),
        (mapped & ~F.col("entry.port").eqNullSafe(F.col("port"))).alias("port_changed"),
    )


def rerouted(state: DataFrame, winners: DataFrame, job_ref: int) -> DataFrame:
    """The state after the run ``job_ref``, with the ports of routing versions that were loaded since.

    ``winners`` are the winning entries of these versions. The newest one that has a parcel's code counts; a
    parcel whose code none of them has keeps its port.
    """
    newest = winners.groupBy(F.col("numeration").alias("code")).agg(F.max(F.struct("map_ref", "port", "pos")).alias("entry"))
    now = {"port": F.col("entry.port"), "pos": F.col("entry.pos"), "port_job_ref": F.lit(job_ref).cast("long"), "port_map_ref": F.col("entry.map_ref")}
    mapped = F.col("entry").isNotNull()
    ports = [F.when(mapped, value).otherwise(F.col(name)).alias(name) for name, value in now.items()]
    kept = [name for name in STATE_COLUMNS if name not in now]
    return state.join(newest, F.col("numeration") == F.col("code"), "left").select(*kept, *ports).select(*STATE_COLUMNS)


def snapshot(state: DataFrame, job_ref: int) -> DataFrame:
    """The snapshot of the run that left ``state``."""
    held = state.where(F.col("from_job_ref").isNotNull())
    return held.select(F.lit(job_ref).cast("long").alias("job_ref"), "serial_number", "numeration", "updated_at")


def derivation(state: DataFrame, maps: DataFrame, run: Run) -> DataFrame:
    """The run's routes: every known parcel with all entries of its code."""
    entries = maps.where(F.col("job_ref") == F.lit(run.map_ref)).select("numeration", "pos", "port")
    routed = state.select("serial_number", "numeration").join(entries, "numeration")
    job_ref, map_ref = (F.lit(ref).cast("long").alias(name) for ref, name in ((run.job_ref, "job_ref"), (run.map_ref, "map_ref")))
    return routed.select(job_ref, map_ref, "pos", "serial_number", "port")


def served(state: DataFrame) -> DataFrame:
    """The served port of each parcel that ever had one."""
    routes = state.where(F.col("port_job_ref").isNotNull())
    return routes.select("serial_number", "port", F.col("port_job_ref").alias("job_ref"), F.col("port_map_ref").alias("map_ref"), "pos")


def ended_stretches(after: DataFrame, last: int) -> DataFrame:
    """The stretches that a run ended, after the run ``last`` before it."""
    ended = after.where(F.col("ended").isNotNull())
    return ended.select("serial_number", "ended.from_job_ref", F.lit(last).cast("long").alias("to_job_ref"), "ended.numeration", "ended.updated_at")


def open_stretches(state: DataFrame, last: int) -> DataFrame:
    """The stretches that still hold after the run ``last``."""
    held = state.where(F.col("from_job_ref").isNotNull())
    return held.select("serial_number", "from_job_ref", F.lit(last).cast("long").alias("to_job_ref"), "numeration", "updated_at")


def counts(after: DataFrame) -> DataFrame:
    """One row: how a run formed its snapshot, and how many parcels it gave another port or their first."""

    def number(of: Column, name: str) -> Column:
        return F.count(F.when(of, 1)).alias(name)

    fate = F.col("fate")
    return after.agg(
        F.count("fate").alias("prior_rows"),
        number(fate == "scanned", "dropped_scanned"),
        number(fate == "expired", "dropped_expired"),
        number(fate == "superseded", "superseded"),
        number((fate == "carried"), "carried"),
        number(F.col("is_new"), "new_rows"),
        number(F.col("is_new") | (fate == "carried"), "total"),
        number(F.col("port_changed"), "ports_changed"),
    )


def from_history(newest_rows: DataFrame, scans: DataFrame, index: DataFrame, winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The state after the last run of ``index``, and the stretches ended before, from all batches.

    Only the first run that finds no stored state needs this.
    """
    last = index.where(F.col("ord") == F.col("n_runs"))
    stretches = history.snapshot_stretches(newest_rows, scans, index)
    is_open = F.col("to_job_ref") == last.select("job_ref").scalar()
    known = last_known_state(newest_rows, last).withColumnRenamed("job_ref", "batch_ref")
    routes = history.current_routes(history.route_pieces(newest_rows, index, winners), index)
    routes = routes.withColumnsRenamed({"job_ref": "port_job_ref", "map_ref": "port_map_ref"})
    state = known.join(stretches.where(is_open).select("serial_number", "from_job_ref"), "serial_number", "left").join(routes, "serial_number", "left")
    return state.select(*STATE_COLUMNS), stretches.where(~is_open)
