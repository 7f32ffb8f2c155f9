"""Adding batches to the stored ledger: hours to fetch, and routing tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroute.operators.timeops import plan_range
from sortroute.sources import sinks
from sortroute.sources.ledger import register_batches, register_map, resume_point
from sortroute.sources.tables import read_table, table_path


def windows_until(ledger: DataFrame, at: datetime) -> DataFrame:
    """Hour pieces from the end of the last registered window to ``at``."""
    end = F.lit(at).cast("timestamp")
    return plan_range(resume_point(ledger).select(F.col("date_to").alias("_s"), end.alias("_e")))


def append_batches(batches: DataFrame, root: str) -> None:
    """Add registered batches to the ledger; ids that it has already are left alone."""
    sinks.append_new(batches, table_path(root, "batch_ledger"), ["id"])


def register_until(spark: SparkSession, root: str, at: datetime) -> None:
    """Register the hours up to ``at`` that no batch covers yet. Doing it again adds none."""
    ledger = read_table(spark, root, "batch_ledger")
    append_batches(register_batches(ledger, windows_until(ledger, at), at), root)


def register_routing(entries: DataFrame, root: str, at: datetime) -> None:
    """Register ``entries`` (pos, numeration, port) as a new version of the routing table.

    ``RunStore.load_maps`` takes it into use at once, or else the next run does.
    """
    append_batches(register_map(read_table(entries.sparkSession, root, "batch_ledger"), entries, at), root)
