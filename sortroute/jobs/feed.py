"""Jobs about the raw feed and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortroute.jobs.inputs import Inputs
from sortroute.sources import feed
from sortroute.sources.replies import fetched_windows
from sortroute.sources.tables import dump_table as _dump_table


def land_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Typed landed rows of the raw feed batches that land whole."""
    i = Inputs(spark, root)
    return feed.land_feed_pages(i.feed_pages, i.ledger)


def quarantine_feed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Raw feed batches that cannot land, with the reason."""
    i = Inputs(spark, root)
    return feed.quarantine_feed_batches(i.feed_pages, i.ledger)


def dump_table(spark: SparkSession, root: str, name: str = "batch_runs") -> DataFrame:
    """All rows of one known table, by exact name."""
    Inputs(spark, root)
    return _dump_table(spark, root, name)


def fetch_feed_windows(spark: SparkSession, root: str) -> DataFrame:
    """The answer that fetching each backfill window gives, from the feed's saved replies."""
    i = Inputs(spark, root)
    return fetched_windows(i.table("backfill_windows"), i.table("feed_replies"))
