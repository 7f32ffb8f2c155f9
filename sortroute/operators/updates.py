"""Landed feed rows: which count, and the newest one per parcel and batch."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroute.functions.columns import routing_code
from sortroute.session import by_parcel
from sortroute.sources.ledger import INGEST

DATA_COLUMNS = ("serial_number", "logistics_point_id", "logistics_point_name", "updated_at")
UPDATE_COLUMNS = ("job_ref", "seq") + DATA_COLUMNS


def _lacks_value() -> Column:
    """Whether a row lacks one of its data values."""
    return F.greatest(*[F.col(c).isNull() for c in DATA_COLUMNS])


def null_checks(updates: DataFrame) -> DataFrame:
    """Per batch: whether any of its rows lacks a data value (job_ref, has_null)."""
    return updates.groupBy("job_ref").agg(F.max(_lacks_value()).alias("has_null"))


def batch_health(updates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per landed batch: whether it is registered as ingest and null-free.

    Columns: job_ref, rows, null_rows, registered. One row per distinct
    job_ref, so the result is as small as the ledger; the aggregate combines
    on the map side, which keeps a huge batch from landing in one task.
    """
    per_batch = updates.groupBy("job_ref").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(_lacks_value().cast("long")).alias("null_rows"),
    )
    ingest_ids = ledger.where(F.col("type") == INGEST).select(
        F.col("id").alias("job_ref"), F.lit(True).alias("registered")
    )
    return per_batch.join(ingest_ids, "job_ref", "left").select(
        "job_ref",
        "rows",
        "null_rows",
        F.coalesce("registered", F.lit(False)).alias("registered"),
    )


def _ingest_ids(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("type") == INGEST).select(F.col("id").alias("job_ref"))


def _batches_with_nulls(updates: DataFrame) -> DataFrame:
    """Ids of the batches with a row that lacks a data value. Parts of the files whose statistics show no nulls aren't read."""
    lacking = reduce(or_, [F.col(c).isNull() for c in DATA_COLUMNS])
    return updates.where(lacking).select("job_ref").distinct()


def valid_batches(updates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ids of landed batches that count (registered, null-free, with rows): job_ref."""
    landed = updates.select("job_ref").distinct().join(_ingest_ids(ledger), "job_ref", "left_semi")
    return landed.join(_batches_with_nulls(updates), "job_ref", "left_anti")


def checked_batches(checks: DataFrame, ledger: DataFrame) -> DataFrame:
    """The same ids from stored null checks. A batch that landed in parts has a check for each."""
    whole = checks.groupBy("job_ref").agg(F.max("has_null").alias("has_null")).where("not has_null")
    return whole.join(_ingest_ids(ledger), "job_ref", "left_semi").select("job_ref")


def rejected_batches(updates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed batches rejected whole, with the reason.

    reason is 'unregistered' when job_ref is no ingest id of the ledger,
    else 'null_field' when a row lacks one of the four data values.
    """
    health = batch_health(updates, ledger)
    return health.where(~F.col("registered") | (F.col("null_rows") > 0)).select(
        "job_ref",
        F.when(~F.col("registered"), F.lit("unregistered"))
        .otherwise(F.lit("null_field"))
        .alias("reason"),
        "rows",
        "null_rows",
    )


def rows_that_count(updates: DataFrame, ledger: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """Landed rows of valid batches with their routing codes, copies included.

    A batch counts when it is registered as ingest and none of its rows has a
    null data value; otherwise it is rejected whole.
    ``checks`` are the null checks stored when the batches landed. With them the rows are read
    once; without them, the parts of the files that hold nulls are read first.

    There is one row per batch to compare with, so it goes to every task and the landed rows stay where they are read.
    """
    if checks is None:
        registered = updates.join(F.broadcast(_ingest_ids(ledger)), "job_ref", "left_semi")
        rows = registered.join(F.broadcast(_batches_with_nulls(updates)), "job_ref", "left_anti")
    else:
        rows = updates.join(F.broadcast(checked_batches(checks, ledger)), "job_ref", "left_semi")
    return with_code(rows)


def valid_updates(updates: DataFrame, ledger: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """Landed rows that count, each once and with its routing code.

    Rows equal in all six columns are kept once; rows differing only in seq are all kept. Copies are removed by a hash
    aggregate over all six columns with map-side combining; because every
    column is a grouping key, a later filter on any of them (a time range,
    a batch) is pushed through to the Parquet scan.
    """
    return with_code(rows_that_count(updates, ledger, checks).select(*UPDATE_COLUMNS).distinct())


def with_code(rows: DataFrame) -> DataFrame:
    """Landed rows taken as they are (no batch check), each with its routing code."""
    return rows.select(*UPDATE_COLUMNS, routing_code("logistics_point_name").alias("code"))


def latest_in_batch(valid: DataFrame) -> DataFrame:
    """Newest update of each parcel within each batch.

    Greatest updated_at wins; among equal times the greatest seq. Batches are
    never compared with one another here. Copies of a row change nothing, so they may stay in.

    The rows are brought together by parcel, the only time that they are shuffled: all that follows a parcel
    from run to run stays in its task. Few rows would fall away by a grouping before
    the shuffle, and it would hold those of a whole file in memory.

    Columns: job_ref, serial_number, numeration, updated_at, seq.
    """
    best = by_parcel(valid).groupBy("serial_number", "job_ref").agg(
        F.max(F.struct("updated_at", "seq", "code")).alias("w")
    )
    return best.select(
        "job_ref",
        "serial_number",
        F.col("w.code").alias("numeration"),
        F.col("w.updated_at").alias("updated_at"),
        F.col("w.seq").alias("seq"),
    )
