"""How long parcels stay at a logistics point before they are reported at another one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortroute.functions.columns import utc_date

MINUTE = 60_000_000


def stays(valid: DataFrame) -> DataFrame:
    """Each parcel's stays that ended: logistics_point_id, day, micros.

    Of reports with the same time, the newest batch's last one counts. A stay
    begins where the point differs from that of the report before, and ends
    where the next one begins. Windows hold the reports of one parcel, one
    for each instant at most.
    """
    reports = valid.groupBy("serial_number", "updated_at").agg(
        F.max(F.struct("job_ref", "seq", "logistics_point_id"))["logistics_point_id"].alias("logistics_point_id")
    )
    w = Window.partitionBy("serial_number").orderBy("updated_at")
    before = F.lag("logistics_point_id").over(w)
    begun = reports.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != F.col("logistics_point_id")))
    ended = begun.withColumn("_end", F.lead("updated_at").over(w)).where(F.col("_end").isNotNull())
    micros = F.unix_micros("_end") - F.unix_micros("updated_at")
    return ended.select("logistics_point_id", utc_date("updated_at").alias("day"), micros.alias("micros"))


def dwell_times(stays: DataFrame) -> DataFrame:
    """Number, mean, exact median and maximum of the stays per point and day.

    The median is found in two steps, so that no task sorts a busy point's
    stays: stays are counted by whole minutes first, then by exact length in
    the minutes that hold the middle.
    """
    group = ["logistics_point_id", "day"]
    minute = F.floor(F.col("micros") / MINUTE).alias("minute")
    by_minute = stays.groupBy(*group, minute).agg(F.count(F.lit(1)).alias("n"), F.sum("micros").alias("total"), F.max("micros").alias("most"))
    w = Window.partitionBy(*group)
    up_to = w.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    placed = by_minute.withColumn("before", F.sum("n").over(up_to) - F.col("n")).withColumn("all", F.sum("n").over(w))
    middle = placed.select(*group, "minute", "n", "before", F.expr("(all + 1) div 2").alias("low"), F.expr("all div 2 + 1").alias("high"))
    middle = middle.where("before < high and before + n >= low").drop("n")
    exact = stays.withColumn("minute", minute).join(middle, [*group, "minute"]).groupBy(*group, "minute", "before", "low", "high", "micros").agg(F.count(F.lit(1)).alias("n"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*group, "minute").orderBy("micros").rowsBetween(Window.unboundedPreceding, 0))
    held = exact.withColumn("upto", upto).withColumn("from", F.col("upto") - F.col("n"))

    def holds(place: str) -> Column:
        return ((F.col("from") < F.col(place)) & (F.col("upto") >= F.col(place))).cast("long")

    medians = held.groupBy(*group).agg((F.sum(F.col("micros") * (holds("low") + holds("high"))) / 2e6).alias("median_seconds"))
    totals = by_minute.groupBy(*group).agg(
        F.sum("n").alias("stays"), (F.sum("total") / F.sum("n") / 1e6).alias("mean_seconds"), (F.max("most") / 1e6).alias("max_seconds")
    )
    return totals.join(medians, group).select(*group, "stays", "mean_seconds", "median_seconds", "max_seconds")
