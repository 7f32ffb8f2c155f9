"""Column expressions shared by the jobs."""

from sortroute.functions.columns import (
    ISO_INSTANT_PATTERN,
    hour_floor,
    iso_text,
    parse_instant,
    routing_code,
    to_local_iso,
    to_utc,
    utc_date,
)

__all__ = [
    "ISO_INSTANT_PATTERN",
    "hour_floor",
    "iso_text",
    "parse_instant",
    "routing_code",
    "to_local_iso",
    "to_utc",
    "utc_date",
]
