"""Loading past days: planned windows become batches, and these a first state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortroute.functions.columns import iso_text
from sortroute.functions.zones import EXPIRY
from sortroute.operators.updates import latest_in_batch, with_code
from sortroute.plans.intake import append_batches
from sortroute.sources import sinks
from sortroute.sources.feed import land_feed_pages, quarantine_feed_batches
from sortroute.sources.ledger import INGEST, select_map_version, winning_entries
from sortroute.sources.replies import fetched_windows
from sortroute.sources.tables import table_path


def numbered_windows(windows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``job_ref``: the ledger id of each window, new ones after the greatest.

    A registered window is known by the ``windowId`` in its payload, so a
    rerun gives the same ids. Windows are few (hours of the past days).
    """
    known = ledger.where(F.col("type") == INGEST).select(
        F.get_json_object("data", "$.windowId").try_cast("long").alias("window_id"), F.col("id").alias("known")
    )
    known = known.where(F.col("window_id").isNotNull()).groupBy("window_id").agg(F.min("known").alias("known"))
    top = ledger.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    order = Window.partitionBy(F.col("known").isNull()).orderBy("date_from", "window_id")
    return windows.join(known, "window_id", "left").withColumn("job_ref", F.coalesce("known", top + F.row_number().over(order)).cast("long")).drop("known")


def registrations(numbered: DataFrame, at) -> DataFrame:
    """Ledger rows of numbered windows, registered at ``at``."""
    payload = F.to_json(F.struct(iso_text("date_from").alias("dateFrom"), iso_text("date_to").alias("dateTo"), "type", F.col("window_id").alias("windowId")))
    return numbered.select(F.col("job_ref").alias("id"), F.lit(INGEST).alias("type"), payload.alias("data"), F.lit(at).cast("timestamp").alias("created_at"))


def saved_answers(numbered: DataFrame, replies: DataFrame) -> DataFrame:
    """The answers that a fetch of these windows would have taken, shaped like ``feed_pages``."""
    return fetched_windows(numbered, replies).join(numbered.select("window_id", "job_ref"), "window_id").select(
        F.col("window_id").alias("page_id"), "job_ref", F.lit(0).alias("page_no"), "attempt", "http_status", F.lit(None).cast("timestamp").alias("fetched_at"), "body"
    )


@dataclass
class Backfill:
    """What a backfill produces, as lazy DataFrames."""

    registered: DataFrame
    landed: DataFrame
    rejected: DataFrame
    state: DataFrame

    def commit(self, root: str) -> None:
        """Write the landed rows by batch, the rejected and failed batches with
        their reason, the state with its routes, and the ledger rows last.

        The next runs take the new batches like any others, and their parcels enter the
        state. A rerun replaces what it wrote before and registers nothing twice; what runs have taken by then stays.
        """
        batches = self.registered.select(F.col("id").alias("job_ref"))
        sinks.write_versions_covering(self.landed, table_path(root, "backfill_updates"), ["job_ref"], batches)
        self.rejected.write.mode("overwrite").parquet(table_path(root, "backfill_rejected"))
        self.state.write.mode("overwrite").parquet(table_path(root, "backfill_routes"))
        append_batches(self.registered, root)


def backfill(windows: DataFrame, replies: DataFrame, ledger: DataFrame, maps: DataFrame, at) -> Backfill:
    """Fetch, land and merge all planned windows, registered at ``at``.

    Batches follow one another by the start of their window; a later batch's
    record of a parcel replaces earlier ones. Parcels not updated in the 21
    days before the end are left out, unless the last batch has them.
    """
    numbered = numbered_windows(windows, ledger)
    registered = registrations(numbered, at)
    pages = saved_answers(numbered, replies)
    landed = land_feed_pages(pages, registered)
    batches = numbered.select("job_ref", "date_from", "window_id")
    newest = latest_in_batch(with_code(landed)).join(batches, "job_ref").groupBy("serial_number").agg(
        F.max(F.struct("date_from", "window_id", "numeration", "updated_at")).alias("r")
    )
    oldest = windows.agg(F.max("date_to") - F.lit(EXPIRY)).scalar()
    last = windows.agg(F.max(F.struct("date_from", "window_id"))["window_id"]).scalar()
    active = newest.select("serial_number", "r.window_id", "r.numeration", "r.updated_at").where((F.col("updated_at") >= oldest) | (F.col("window_id") == last))
    ports = winning_entries(select_map_version(maps)).select("numeration", "port")
    return Backfill(registered, landed, quarantine_feed_batches(pages, registered), active.join(ports, "numeration", "left").select("serial_number", "window_id", "numeration", "updated_at", "port"))
