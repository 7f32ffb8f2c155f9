"""Reading the stored tables by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sortroute.schemas import BACKFILL_TABLES, TABLES

KNOWN_TABLES = tuple(TABLES)


class UnknownTableError(ValueError):
    """Raised for a table name outside the known set."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``root`` with its declared schema."""
    schema = TABLES.get(name) or BACKFILL_TABLES.get(name)
    if schema is None:
        raise UnknownTableError(f"unknown table: {name!r}")
    return spark.read.schema(schema).parquet(table_path(root, name))


def dump_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows of one named table, unchanged and with repeats.

    Only the known names are accepted, compared exactly, so a name can never
    smuggle a path or SQL text into the read.
    """
    if not isinstance(name, str) or name not in KNOWN_TABLES:
        raise UnknownTableError(f"unknown table: {name!r}")
    return read_table(spark, root, name)


def select_version(df: DataFrame, version: int | None = None, key: str = "job_ref") -> DataFrame:
    """Rows of one stored version; by default the highest one present."""
    from pyspark.sql import functions as F

    if version is not None:
        return df.where(F.col(key) == F.lit(version))
    top = df.agg(F.max(key).alias(key))
    return df.join(top, key, "left_semi")
