"""Parcel tracking and sorter routing on Spark.

The package keeps the state of parcels reported by a time-windowed update
feed, joins that state to versioned routing tables (code -> sorter port) and
answers barcode lookups, all as DataFrame plans:

* ``sources``   reading the tables, the ledger payloads and raw feed pages,
                and writing versioned outputs;
* ``functions`` column expressions (routing code, ISO time parsing and
                rendering);
* ``operators`` reusable relational steps (valid rows, latest update per
                batch, run index, eviction filters, lookups, time windows);
* ``plans``     whole-month pipelines (snapshot history, route history,
                served routes, catch-up and the per-batch job);
* ``streaming`` the same work as Structured Streaming queries;
* ``jobs``      named jobs taking ``(spark, root)`` where ``root`` is a
                folder holding the tables as ``<name>.parquet``.
"""

from sortroute.session import use_utc

__all__ = ["use_utc"]
