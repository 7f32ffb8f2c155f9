"""Spreading routing codes over sorter ports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def balance(codes: DataFrame, ports: DataFrame) -> DataFrame:
    """Give each code (numeration, parcels) one port so that loads are even.

    The largest code first, each goes to the port with the least load so far.
    No single code can then be moved to a less loaded port with gain. There
    are only as many codes as a routing version has entries, so one row
    holds them all. Columns: numeration, parcels, port.
    """
    free = ports.agg(F.transform(F.array_sort(F.collect_set("port")), lambda p: F.struct(F.lit(0).cast("long").alias("load"), p.alias("port"))).alias("loads"))
    largest_first = F.array_sort(F.collect_list(F.struct((-F.col("parcels")).alias("less"), "numeration")))
    placed = F.array().cast("array<struct<numeration:string,parcels:bigint,port:int>>")

    def place(state: Column, code: Column) -> Column:
        port = F.array_min(state["loads"])["port"]
        loads = F.transform(state["loads"], lambda p: F.struct(F.when(p["port"] == port, p["load"] - code["less"]).otherwise(p["load"]).alias("load"), p["port"].alias("port")))
        row = F.struct(code["numeration"].alias("numeration"), (-code["less"]).alias("parcels"), port.alias("port"))
        return F.struct(loads.alias("loads"), F.concat(state["placed"], F.array(row)).alias("placed"))

    one = codes.agg(largest_first.alias("codes")).withColumn("loads", free.scalar()).where(F.size("loads") > 0)
    table = F.aggregate("codes", F.struct(F.col("loads"), placed.alias("placed")), place, lambda state: state["placed"])
    return one.select(F.inline(table))
