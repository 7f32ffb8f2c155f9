"""Adding landed rows to the stored feed, each batch with the result of its null check.

The checks are a small log: a row for each batch and landing. Readers prune the feed by it instead of
reading all rows to find the batches that count. A check is written after the rows it is about, so a batch
counts only once all its rows are stored. All rows of a stored feed with checks must come in through ``land``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroute import schemas
from sortroute.operators.updates import null_checks
from sortroute.sources import sinks
from sortroute.sources.tables import read_table, table_path

CHECKS = "job_ref long, has_null boolean"


def landing_checks(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored null checks; None for a feed without any."""
    path = table_path(root, "landing_checks")
    if not sinks.path_exists(spark, path):
        return None
    checks = spark.read.schema(CHECKS).parquet(path)
    return None if checks.isEmpty() else checks


def land(rows: DataFrame, root: str, job_refs: Iterable[int]) -> None:
    """Add the rows of the batches ``job_refs``; those that are stored already are left alone.

    A feed without checks first gets those of all its rows. They are one file, so they are there as a whole or not at all.
    Landing may stop anywhere; doing it again finishes it.
    """
    spark = rows.sparkSession
    ours = F.col("job_ref").isin(list(job_refs))

    def check(landed: DataFrame) -> None:
        null_checks(landed).repartition(1).write.mode("append").parquet(table_path(root, "landing_checks"))

    if landing_checks(spark, root) is None:
        check(read_table(spark, root, "parcel_updates"))
    sinks.append_new(rows.where(ours).select(*schemas.PARCEL_UPDATES.fieldNames()), table_path(root, "parcel_updates"), ["job_ref", "seq"], among=ours)
    check(read_table(spark, root, "parcel_updates").where(ours))
