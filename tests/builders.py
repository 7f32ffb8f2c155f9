"""Small hand-built tables for the tests.

All rows are made up for the tests; serials, point names and times are
invented and only shaped like the real ones.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from sortroute import schemas

UTC = timezone.utc


def t(day: int, hour: int = 0, minute: int = 0, second: int = 0, micro: int = 0) -> datetime:
    """An instant in March 2026 (day of month, UTC)."""
    return datetime(2026, 3, day, hour, minute, second, micro, tzinfo=UTC)


def updates(spark, rows):
    """rows: (job_ref, seq, serial, point_id, point_name, updated_at)."""
    return spark.createDataFrame(rows, schemas.PARCEL_UPDATES)


def ledger(spark, ingest_ids=(), maps=None, extra=()):
    """Ingest rows with hour windows ending at their id's hour, plus routing versions.

    maps: {version_id: [(numeration, port), ...]}.
    """
    rows = []
    for i in ingest_ids:
        start = t(1) + timedelta(hours=i)
        data = {"dateFrom": start.strftime("%Y-%m-%dT%H:%M:%S.000Z"), "dateTo": (start + timedelta(hours=1)).strftime("%Y-%m-%dT%H:%M:%S.000Z")}
        rows.append((i, "ingest", json.dumps(data), start + timedelta(hours=1)))
    for v, entries in (maps or {}).items():
        payload = json.dumps([{"numeration": n, "port": p} for n, p in entries])
        rows.append((v, "sort_map", payload, t(1) + timedelta(hours=v)))
    rows.extend(extra)
    return spark.createDataFrame(rows, schemas.BATCH_LEDGER)


def runs(spark, rows):
    """rows: (job_ref, run_at, map_ref)."""
    return spark.createDataFrame(rows, schemas.BATCH_RUNS)


def scans(spark, rows):
    """rows: (request_id, serial, created_at)."""
    return spark.createDataFrame(rows, schemas.BARCODE_SCANS)


def heartbeats(spark, rows):
    return spark.createDataFrame(rows, schemas.HEARTBEATS)


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
