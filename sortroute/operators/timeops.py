"""Time ranges: inclusive filters, window matching, hour pieces and coverage."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortroute.functions.columns import hour_floor



def _hour():
    return F.expr("INTERVAL 1 HOUR")


def _micro():
    return F.expr("INTERVAL 0.000001 SECOND")


def filter_window(df: DataFrame, ts: str, date_from, date_to) -> DataFrame:
    """Rows with date_from <= ts <= date_to, both bounds required and inclusive."""
    if date_from is None or date_to is None:
        raise ValueError("both bounds are required")
    return df.where(F.col(ts).between(F.lit(date_from).cast("timestamp"), F.lit(date_to).cast("timestamp")))


def _hours_touched(lo, hi):
    """UTC hour starts from the hour of lo to the hour of hi (lo <= hi)."""
    return F.explode(F.sequence(hour_floor(lo), hour_floor(hi), _hour()))


def assign_windows(rows: DataFrame, windows: DataFrame, ts: str = "updated_at") -> DataFrame:
    """Pair every row with every window [date_from, date_to] containing rows[ts].

    A range join written as an equi-join on the UTC hour plus a residual
    test: each window is listed under the hours it touches (windows are
    short, and the ledger does not grow with the feed), so matching never
    compares every row with every window. Boundary rows join both
    neighbouring windows. ``windows`` needs window_id, date_from, date_to.
    """
    w = windows.where(
        F.col("date_from").isNotNull() & F.col("date_to").isNotNull() & (F.col("date_from") <= F.col("date_to"))
    ).select(
        "window_id",
        F.col("date_from").alias("_wf"),
        F.col("date_to").alias("_wt"),
        _hours_touched("date_from", "date_to").alias("_wh"),
    )
    keyed = rows.withColumn("_h", hour_floor(ts))
    cond = (F.col("_h") == F.col("_wh")) & (F.col(ts) >= F.col("_wf")) & (F.col(ts) <= F.col("_wt"))
    return keyed.join(w, cond).drop("_h", "_wh", "_wf", "_wt")


def split_hours(ranges: DataFrame, start: str, end: str) -> DataFrame:
    """Cut [start, end) at every UTC hour boundary inside it.

    A piece is 'leading' when it starts off an hour boundary, else
    'trailing' when it ends off one, else 'normal'. Ranges with
    start >= end give no rows. Adds piece_start, piece_end, kind and drops
    nothing else.
    """
    valid = ranges.where(F.col(start) < F.col(end))
    n = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hours = valid.repartition(n).withColumn(
        "_h", F.explode(F.sequence(hour_floor(start), hour_floor(F.col(end) - _micro()), _hour()))
    )
    ps = F.greatest(F.col("_h"), F.col(start))
    pe = F.least(F.col("_h") + _hour(), F.col(end))
    pieces = hours.withColumn("piece_start", ps).withColumn("piece_end", pe)
    kind = (
        F.when(F.col("piece_start") != hour_floor("piece_start"), F.lit("leading"))
        .when(F.col("piece_end") != hour_floor("piece_end"), F.lit("trailing"))
        .otherwise(F.lit("normal"))
    )
    return pieces.withColumn("kind", kind).drop("_h")


def plan_range(bounds: DataFrame) -> DataFrame:
    """Windows that cut ranges [_s, _e) of ``bounds`` into hour pieces.

    Columns: date_from, date_to, type (the piece kind).
    """
    pieces = split_hours(bounds, "_s", "_e")
    return pieces.select(
        F.col("piece_start").alias("date_from"), F.col("piece_end").alias("date_to"), F.col("kind").alias("type")
    )


def window_coverage(
    spark: SparkSession, windows: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Per UTC hour from first_hour to last_hour: windows overlapping it and seconds covered.

    A window counts for an hour when they overlap for a positive length;
    covered seconds are the length of the union of the overlaps. The hour
    calendar is generated from the two bounds. Overlapping pieces are merged
    per hour with an ordered window over the (few) windows of that hour.
    """
    n_hours = int((last_hour - first_hour) / timedelta(hours=1)) + 1
    start = F.lit(first_hour).cast("timestamp")
    hours = spark.range(n_hours).select((start + F.col("id") * _hour()).alias("hour_start"))
    w = windows.where(
        F.col("date_from").isNotNull() & F.col("date_to").isNotNull() & (F.col("date_from") < F.col("date_to"))
    ).select("window_id", "date_from", "date_to", _hours_touched("date_from", "date_to").alias("hour_start"))
    lo = F.greatest("date_from", "hour_start")
    hi = F.least("date_to", F.col("hour_start") + _hour())
    parts = w.select("hour_start", lo.alias("lo"), hi.alias("hi")).where(F.col("hi") > F.col("lo"))
    order = Window.partitionBy("hour_start").orderBy("lo", "hi")
    reach = F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        parts.withColumn("_new", F.coalesce(F.col("lo") > reach, F.lit(True)).cast("int"))
        .withColumn("_grp", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("hour_start", "_grp")
        .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.count(F.lit(1)).alias("n"))
    )
    seconds = (F.unix_micros("hi") - F.unix_micros("lo")) / F.lit(1e6)
    per_hour = merged.groupBy("hour_start").agg(
        F.sum("n").alias("windows"), F.sum(seconds).alias("covered_seconds")
    )
    return hours.join(per_hour, "hour_start", "left").select(
        "hour_start",
        F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
        F.coalesce("covered_seconds", F.lit(0.0)).cast("double").alias("covered_seconds"),
    )


def plan_windows(spark: SparkSession, ledger: DataFrame, as_of: datetime, mode: str, days: int | None = None) -> DataFrame:
    """The windows to fetch, by mode; columns date_from, date_to, type.

    * ``backfill``: the last ``days`` days (> 0) up to ``as_of``;
    * ``catch_up``: from the end of the last registered ingest window to ``as_of``;
    * ``hourly``: the previous whole UTC hour;
    * ``bootstrap``: the first piece of the last two hours, only when no
      ingest batch was registered by ``as_of``.
    """
    from sortroute.sources.ledger import INGEST, resume_point

    end = F.lit(as_of).cast("timestamp")
    one = spark.range(1)
    if mode == "backfill":
        if not days or days <= 0:
            raise ValueError("backfill needs days > 0")
        bounds = one.select((end - F.make_dt_interval(F.lit(days))).alias("_s"), end.alias("_e"))
    elif mode == "catch_up":
        bounds = resume_point(ledger).select(F.col("date_to").alias("_s"), end.alias("_e"))
    elif mode == "hourly":
        top = hour_floor(end)
        bounds = one.select((top - _hour()).alias("_s"), top.alias("_e"))
    elif mode == "bootstrap":
        known = ledger.where((F.col("created_at") <= end) & (F.col("type") == INGEST))
        none_yet = known.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0)
        bounds = none_yet.select((end - F.expr("INTERVAL 2 HOURS")).alias("_s"), end.alias("_e"))
        return plan_range(bounds).orderBy("date_from").limit(1)
    else:
        raise ValueError(f"unknown mode: {mode!r}")
    return plan_range(bounds)
