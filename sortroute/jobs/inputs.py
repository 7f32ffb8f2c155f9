"""Inputs of a job: the tables under one root and the frames derived from them.

Derived frames are built lazily and once per job, so a job that needs
several of them shares one plan for each; nothing is collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroute.operators.runs import run_index
from sortroute.operators.updates import checked_batches, latest_in_batch, rows_that_count, valid_batches, valid_updates
from sortroute.plans import history
from sortroute.session import fit_parcel_tasks, use_utc
from sortroute.sources.landing import landing_checks
from sortroute.sources.ledger import load_routing_maps, winning_entries
from sortroute.sources.sinks import path_exists
from sortroute.sources.tables import read_table, table_path


class Inputs:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = use_utc(spark)
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def ledger(self) -> DataFrame:
        return self.table("batch_ledger")

    @cached_property
    def due_ledger(self) -> DataFrame:
        """The ledger without backfilled windows that got no answer: they wait for another backfill."""
        path = table_path(self.root, "backfill_rejected")
        if not path_exists(self.spark, path):
            return self.ledger
        failed = self.spark.read.schema("job_ref long, reason string").parquet(path).where("reason = 'fetch_failed'")
        return self.ledger.join(failed, F.col("id") == F.col("job_ref"), "left_anti")

    @cached_property
    def updates(self) -> DataFrame:
        updates = self.table("parcel_updates")
        fit_parcel_tasks(updates)
        return updates

    @cached_property
    def runs(self) -> DataFrame:
        return self.table("batch_runs")

    @cached_property
    def scans(self) -> DataFrame:
        return self.table("barcode_scans")

    @cached_property
    def heartbeats(self) -> DataFrame:
        return self.table("heartbeats")

    @cached_property
    def feed_pages(self) -> DataFrame:
        return self.table("feed_pages")

    @cached_property
    def checks(self) -> DataFrame | None:
        """The null checks stored with the landed batches, if they are kept."""
        return landing_checks(self.spark, self.root)

    @cached_property
    def rows(self) -> DataFrame:
        """The landed rows that count, copies included."""
        return rows_that_count(self.updates, self.ledger, self.checks)

    @cached_property
    def valid(self) -> DataFrame:
        return valid_updates(self.updates, self.ledger, self.checks)

    @cached_property
    def newest_rows(self) -> DataFrame:
        return latest_in_batch(self.rows)

    @cached_property
    def maps(self) -> DataFrame:
        return load_routing_maps(self.ledger)

    @cached_property
    def winners(self) -> DataFrame:
        return winning_entries(self.maps)

    @cached_property
    def index(self) -> DataFrame:
        return run_index(self.runs)

    @cached_property
    def batches(self) -> DataFrame:
        """Ids of the batches with valid rows."""
        return valid_batches(self.updates, self.ledger) if self.checks is None else checked_batches(self.checks, self.ledger)

    @cached_property
    def pieces(self) -> DataFrame:
        return history.route_pieces(self.newest_rows, self.index, self.winners, self.batches)

    @cached_property
    def last_run(self) -> DataFrame:
        """The run with the greatest job_ref: job_ref, run_at, map_ref, ord."""
        return self.index.where(F.col("ord") == F.col("n_runs")).select(
            "job_ref", "run_at", "map_ref", "ord"
        )
