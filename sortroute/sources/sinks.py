"""Writing versioned outputs and append-only logs as Parquet.

Snapshots, map entries and derivations are stored under their version keys
(``job_ref``, plus ``map_ref`` for derivations) with dynamic partition
overwrite: rerunning a version replaces exactly that version and keeps all
others. Logs (runs, heartbeats, scans) are appended only with rows whose key
is not stored yet, so a rerun adds nothing twice. Parquet has no
transaction across tables, so callers write data first and the heartbeat
that announces it last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local or shared)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _exists(df: DataFrame, path: str) -> bool:
    return path_exists(df.sparkSession, path)


def write_version(df: DataFrame, path: str, keys: list[str]) -> None:
    """Store ``df`` under its version keys, replacing only the versions it holds.

    Rows are first grouped by their keys, so a version is written by few
    tasks as few files instead of every task writing a file per version.
    The grouping is a rebalance: adaptive execution merges small versions
    into one task and splits a very large version over several.
    """
    (
        df.hint("rebalance", *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )


def write_versions_covering(df: DataFrame, path: str, keys: list[str], cover: DataFrame) -> None:
    """Rewrite every version listed in ``cover``, even those left with no rows.

    Dynamic overwrite only replaces versions that receive rows, so each
    covered version also gets one placeholder row whose data columns are
    null; readers drop placeholders with ``without_placeholders``.
    """
    fill = cover.select(*keys).distinct()
    for field in df.schema.fields:
        if field.name not in keys:
            fill = fill.withColumn(field.name, F.lit(None).cast(field.dataType))
    write_version(df.unionByName(fill.select(*df.columns)), path, keys)


def without_placeholders(df: DataFrame, column: str) -> DataFrame:
    """Stored rows minus the placeholders of ``write_versions_covering``."""
    return df.where(df[column].isNotNull())


def append_new(
    df: DataFrame, path: str, key: list[str], partition_by: list[str] | None = None, among: Column | None = None
) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` is not stored at ``path`` yet.

    Returns the rows that were new. Reading the stored keys first makes the
    append idempotent: rerunning a step adds nothing twice. ``among`` may say
    which stored rows can have these keys, so that no others are read.
    """
    fresh = df
    if _exists(df, path):
        stored = df.sparkSession.read.schema(df.schema).parquet(path)
        stored = (stored if among is None else stored.where(among)).select(*key).distinct()
        fresh = df.join(stored, key, "left_anti")
    if partition_by:
        fresh = fresh.hint("rebalance", *partition_by)
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return fresh


def write_epoch(df: DataFrame, path: str, epoch: int, partition_by: tuple[str, ...] = ()) -> None:
    """Store the rows of micro-batch ``epoch``; a replayed micro-batch replaces what it wrote before.

    No stored row is read, so a micro-batch costs the same however much is stored. The epoch is a
    partition below ``partition_by``. Rows that arrive again in another micro-batch are stored again: readers drop copies.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    keyed = df.withColumn("_epoch", F.lit(epoch).cast("long"))
    keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "_epoch").parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows stored at ``path``, in the columns ``schema``; none if nothing was stored yet."""
    none = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*none.columns) if path_exists(spark, path) else none


def current_decisions(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The newest decision per key among those of all micro-batches (columns ``schema``), from ``write_epoch``."""
    log = read_stored(spark, path, f"{schema}, _epoch long")
    cols = [c for c in log.columns if c not in keys and c != "_epoch"]
    newest = log.groupBy(*keys).agg(F.max(F.struct("_epoch", *cols)).alias("_d"))
    return newest.select(*keys, *[F.col(f"_d.{c}").alias(c) for c in cols])
