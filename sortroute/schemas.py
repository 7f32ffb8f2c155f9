"""Declared schemas of the input tables and of the feed payloads.

Tables are read with these schemas, never by inference, so a missing column
fails fast and types stay stable across files.
"""

from pyspark.sql import types as T

BATCH_LEDGER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

PARCEL_UPDATES = T.StructType([
    T.StructField("job_ref", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("serial_number", T.StringType()),
    T.StructField("logistics_point_id", T.IntegerType()),
    T.StructField("logistics_point_name", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

FEED_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("job_ref", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

BARCODE_SCANS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("serial_number", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

BATCH_RUNS = T.StructType([
    T.StructField("job_ref", T.LongType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("map_ref", T.LongType()),
])

HEARTBEATS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("seen_at", T.TimestampType()),
])

BACKFILL_WINDOWS = T.StructType([
    T.StructField("window_id", T.LongType()),
    T.StructField("date_from", T.TimestampType()),
    T.StructField("date_to", T.TimestampType()),
    T.StructField("type", T.StringType()),
])

FEED_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("date_from", T.StringType()),
    T.StructField("date_to", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("elapsed_ms", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "batch_ledger": BATCH_LEDGER,
    "parcel_updates": PARCEL_UPDATES,
    "feed_pages": FEED_PAGES,
    "barcode_scans": BARCODE_SCANS,
    "batch_runs": BATCH_RUNS,
    "heartbeats": HEARTBEATS,
}

# Tables that only a backfill of past days reads; they can't be dumped by name.
BACKFILL_TABLES = {
    "backfill_windows": BACKFILL_WINDOWS,
    "feed_replies": FEED_REPLIES,
}

# One feed record. Every field is read as text so that a wrongly typed value
# can be told apart from a missing one; the point id is checked and cast
# afterwards.
FEED_RECORD_TEXT = T.StructType([
    T.StructField("serialNumber", T.StringType()),
    T.StructField("logisticsPointId", T.StringType()),
    T.StructField("logisticsPointName", T.StringType()),
    T.StructField("updatedAt", T.StringType()),
])

# One routing table element, both fields as text (a port may be a JSON
# number or a numeric string).
MAP_ELEMENT_TEXT = T.StructType([
    T.StructField("numeration", T.StringType()),
    T.StructField("port", T.StringType()),
])

SNAPSHOT = T.StructType([
    T.StructField("job_ref", T.LongType()),
    T.StructField("serial_number", T.StringType()),
    T.StructField("numeration", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

ROUTE_HISTORY = T.StructType([
    T.StructField("job_ref", T.LongType()),
    T.StructField("map_ref", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("serial_number", T.StringType()),
    T.StructField("port", T.IntegerType()),
])
