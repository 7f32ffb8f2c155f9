"""Streams give the batch answers whatever the micro-batch grouping, and survive restarts.

Inputs are real small tables split into several files in shuffled order, or
made-up random rows for the snapshot stream.
"""

from __future__ import annotations

import os
import random
import re
import shutil
import tempfile
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from sortroute.jobs.inputs import Inputs
from sortroute.operators.updates import latest_in_batch, valid_updates
from sortroute.schemas import BACKFILL_WINDOWS
from sortroute.sources import sinks
from tests.builders import collect, ledger, runs, scans, t, updates

OTHER_TABLES = ["batch_ledger", "parcel_updates", "feed_pages", "barcode_scans", "batch_runs", "heartbeats"]


def _split_root(src_root: str, table: str, parts: int, seed: int = 0) -> str:
    """A copy of ``src_root`` whose ``table`` is split into shuffled part files."""
    root = tempfile.mkdtemp(prefix="split-")
    for name in OTHER_TABLES:
        if name != table:
            shutil.copy(os.path.join(src_root, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    t = pq.read_table(os.path.join(src_root, f"{table}.parquet"))
    order = list(range(t.num_rows))
    random.Random(seed).shuffle(order)
    t = t.take(order)
    step = (t.num_rows + parts - 1) // parts
    for k in range(parts):
        pq.write_table(t.slice(k * step, step), os.path.join(root, f"{table}-{k}.parquet"))
    return root


def _rows(df, cols):
    return collect(df, *cols)


def _small_feed(spark, root, n_runs):
    """One batch of two made-up parcels, followed by runs that change nothing."""
    ledger(spark, [1], maps={100: [("AAA", 1)]}).write.parquet(os.path.join(root, "batch_ledger.parquet"))
    updates(spark, [(1, k, f"P{k}", 1, "AAA - x", t(1, 1)) for k in range(2)]).write.parquet(os.path.join(root, "parcel_updates.parquet"))
    runs(spark, [(n, t(1, 2) + timedelta(minutes=n), 100) for n in range(1, n_runs + 1)]).write.parquet(os.path.join(root, "batch_runs.parquet"))
    scans(spark, []).write.parquet(os.path.join(root, "barcode_scans.parquet"))


def test_a_replayed_micro_batch_replaces_its_rows(spark, tmp_path):
    path = str(tmp_path / "log")
    for epoch, ids in ((0, range(3)), (1, range(3, 5)), (1, range(3, 6))):
        sinks.write_epoch(spark.createDataFrame([(i,) for i in ids], "id long"), path, epoch)
    assert _rows(sinks.read_stored(spark, path, "id long"), ["id"]) == [(i,) for i in range(6)]
