"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_totals(rows: DataFrame, group: str, value: str, *tie: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same group that
    come earlier in a random order fixed by the columns ``tie``.

    A group of n rows is cut into about sqrt(n) ranges of the hash key. Totals
    per range are summed first, then the rows of one range at a time, so that no
    task holds a group whole. Null is a group like any other. Rows that are equal in ``tie`` may
    swap places. ``rows`` is read three times, so store it first if it is dear.
    """
    key = F.xxhash64(F.lit(7), *tie)
    counts = rows.groupBy(F.col(group).alias("_g")).agg(F.ceil(F.sqrt(F.count("*"))).alias("_n"))
    ranged = (
        rows.withColumn("_key", key)
        .join(counts, F.col(group).eqNullSafe(F.col("_g")))
        .withColumn("_range", F.shiftright(F.shiftrightunsigned("_key", 33) * F.col("_n"), 31))
        .drop("_g", "_n")
    )
    sums = ranged.groupBy(F.col(group).alias("_g"), F.col("_range").alias("_r")).agg(F.sum(value).alias("_sum"))
    earlier = sums.withColumn("_offset", _sum_before("_sum", Window.partitionBy("_g").orderBy("_r"))).drop("_sum")
    order = Window.partitionBy(group, "_range").orderBy("_key", *tie)
    return (
        ranged.join(earlier, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_range") == F.col("_r")))
        .withColumn("before", F.col("_offset") + _sum_before(value, order))
        .drop("_g", "_r", "_range", "_key", "_offset")
    )


def _sum_before(value: str, order: Window) -> Column:
    return F.coalesce(F.sum(value).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
