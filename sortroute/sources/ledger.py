"""The batch ledger: ingest windows and routing table versions.

Ingest and routing batches share one increasing id sequence; the id is the
version number everywhere else (snapshots, map entries, derivations).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sortroute.functions.columns import iso_text, routing_code, to_utc
from sortroute.schemas import MAP_ELEMENT_TEXT

INGEST = "ingest"
SORT_MAP = "sort_map"

_PORT_NUMBER = T.ArrayType(T.StructType([T.StructField("port", T.LongType())]))
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def ingest_windows(ledger: DataFrame) -> DataFrame:
    """One row per ingest batch: its window bounds as text and as instants.

    Columns: id, date_from_text, date_to_text, date_from, date_to, kind.
    """
    return (
        ledger.where(F.col("type") == INGEST)
        .select(
            "id",
            F.get_json_object("data", "$.dateFrom").alias("date_from_text"),
            F.get_json_object("data", "$.dateTo").alias("date_to_text"),
            F.get_json_object("data", "$.type").alias("kind"),
        )
        .withColumn("date_from", to_utc("date_from_text"))
        .withColumn("date_to", to_utc("date_to_text"))
    )


def map_elements(ledger: DataFrame) -> DataFrame:
    """Every element of every routing payload, with its validity.

    Columns: job_ref, pos, numeration (full text), port (int or null),
    port_ok, is_array. A port is valid when it is a JSON integer or a string
    of ASCII digits, and fits an int. Two typed readings of the same text
    tell a JSON number from a numeric string.
    """
    maps = ledger.where(F.col("type") == SORT_MAP).select(
        F.col("id").alias("job_ref"),
        F.json_array_length("data").isNotNull().alias("is_array"),
        F.from_json("data", T.ArrayType(MAP_ELEMENT_TEXT)).alias("as_text"),
        F.from_json("data", _PORT_NUMBER).alias("as_number"),
    )
    elements = maps.select(
        "job_ref",
        "is_array",
        F.posexplode_outer(F.arrays_zip("as_text", "as_number")).alias("pos", "e"),
    )
    number = F.col("e.as_number.port")
    text = F.col("e.as_text.port")
    integral = F.when(number.isNotNull(), number).when(
        text.rlike(r"^[0-9]+\z"), text.try_cast("long")
    )
    fits = integral.between(_INT_MIN, _INT_MAX)
    return elements.select(
        "job_ref",
        "is_array",
        F.col("pos").cast("int").alias("pos"),
        F.col("e.as_text.numeration").alias("numeration"),
        F.when(fits, integral.cast("int")).alias("port"),
        (F.col("e").isNotNull() & F.coalesce(fits, F.lit(False))).alias("port_ok"),
    )


def load_routing_maps(ledger: DataFrame) -> DataFrame:
    """Versioned map entries: job_ref, pos, numeration (3 code points), port.

    A version is kept whole or not at all: its payload must be a JSON array
    and every element needs a numeration and a valid port. Duplicate codes
    and port 0 are kept. The ledger does not grow with the parcel volume, so
    the per-version validity check is a small aggregate.
    """
    elements = map_elements(ledger)
    bad = (
        elements.where(
            ~F.col("is_array") | F.col("numeration").isNull() | ~F.col("port_ok")
        )
        .select("job_ref")
        .distinct()
    )
    return (
        elements.where(F.col("pos").isNotNull())
        .join(bad, "job_ref", "left_anti")
        .select(
            "job_ref",
            "pos",
            routing_code("numeration").alias("numeration"),
            "port",
        )
    )


def valid_map_versions(maps: DataFrame) -> DataFrame:
    """Valid versions (those with entries), with their ordinal and predecessor.

    Columns: map_ref, prev_map_ref. The number of versions is bounded by the
    ledger, which does not grow with the parcel volume, so one ordered
    window over them is cheap.
    """
    versions = maps.select(F.col("job_ref").alias("map_ref")).distinct()
    return versions.withColumn(
        "prev_map_ref", F.lag("map_ref").over(Window.orderBy("map_ref"))
    )


def winning_entries(maps: DataFrame) -> DataFrame:
    """One entry per (version, code): the one with the greatest pos.

    Among duplicate codes the last one in payload order is what the served
    routes end up with. Columns: map_ref, numeration, pos, port.
    """
    return (
        maps.groupBy(F.col("job_ref").alias("map_ref"), "numeration")
        .agg(F.max(F.struct("pos", "port")).alias("w"))
        .select("map_ref", "numeration", "w.pos", "w.port")
    )


def select_map_version(maps: DataFrame) -> DataFrame:
    """Entries of the newest valid version (all duplicates)."""
    newest = maps.agg(F.max("job_ref").alias("job_ref"))
    return maps.join(newest, "job_ref").select("job_ref", "pos", "numeration", "port")


def resume_point(ledger: DataFrame) -> DataFrame:
    """The window end of the last registered ingest batch (greatest id).

    Columns: id, date_to_text, date_to. No row when nothing was registered.
    """
    last = (
        ledger.where(F.col("type") == INGEST)
        .orderBy(F.col("id").desc())
        .limit(1)
    )
    text = F.get_json_object("data", "$.dateTo")
    return last.select("id", text.alias("date_to_text"), to_utc(text).alias("date_to"))


def register_batches(ledger: DataFrame, windows: DataFrame, created_at) -> DataFrame:
    """New ingest ledger rows for ``windows`` (date_from, date_to, type).

    Ids continue after the greatest id of any type, in window order. The
    payload carries both bounds as UTC ISO text with milliseconds and the
    piece kind. Only the new rows are returned; appending them leaves the
    existing rows untouched. Windows are few (hours of a catch-up), so the
    numbering window is small.
    """
    top = ledger.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = windows.withColumn(
        "n", F.row_number().over(Window.orderBy("date_from"))
    )
    payload = F.to_json(
        F.struct(
            iso_text("date_from").alias("dateFrom"),
            iso_text("date_to").alias("dateTo"),
            F.col("type").alias("type"),
        )
    )
    return numbered.select(
        (top + F.col("n")).cast("long").alias("id"),
        F.lit(INGEST).alias("type"),
        payload.alias("data"),
        F.lit(created_at).cast("timestamp").alias("created_at"),
    )


def register_map(ledger: DataFrame, entries: DataFrame, created_at) -> DataFrame:
    """One new routing ledger row whose payload lists ``entries`` (pos, numeration, port).

    The id continues the shared sequence of both batch types. Entries keep
    their pos order in the payload array. A routing table has at most a few
    hundred entries, so it is gathered into one payload.
    """
    top = ledger.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    payload = entries.agg(
        F.to_json(
            F.transform(
                F.sort_array(F.collect_list(F.struct("pos", "numeration", "port"))),
                lambda e: F.struct(e["numeration"].alias("numeration"), e["port"].alias("port")),
            )
        ).alias("data")
    )
    return payload.select(
        (top + 1).cast("long").alias("id"),
        F.lit(SORT_MAP).alias("type"),
        "data",
        F.lit(created_at).cast("timestamp").alias("created_at"),
    )
