"""Scalar column functions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from sortroute.functions.zones import LOCAL_ZONE

# ISO 8601 date-time accepted from the feed and the ledger: date, 'T', time to
# the second, optional fraction, then 'Z', an offset +hh:mm / -hh:mm, or
# nothing (read as UTC).
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"

CODE_LENGTH = 3


def parse_instant(text: str) -> datetime:
    """A parameter given as ISO text (``Z`` or an offset) as an aware UTC datetime."""
    value = datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def routing_code(name) -> Column:
    """First three code points of a point name or routing text, untrimmed.

    Shorter text is returned whole; ``substring`` counts characters, not
    bytes, so Cyrillic names keep three letters.
    """
    return F.substring(_col(name), 1, CODE_LENGTH)


def to_utc(text) -> Column:
    """ISO text to an instant, honouring its offset; other text gives null.

    The shape is checked first, so forms that Spark's cast would also accept
    (a blank instead of 'T', a date alone) do not slip through; ``try_cast``
    then turns impossible dates into null instead of failing the job. Text
    without an offset is read in the session zone, which jobs pin to UTC.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))


def simple_upper(text) -> Column:
    """Upper case letter by letter; letters whose upper case is several letters stay."""
    letters = F.transform(F.split(_col(text), ""), lambda c: F.when(F.length(F.upper(c)) == 1, F.upper(c)).otherwise(c))
    return F.array_join(letters, "")


def offset_minutes(ts, zone: str = LOCAL_ZONE) -> Column:
    """Minutes that ``zone`` is ahead of UTC at the instant ``ts``."""
    t = _col(ts)
    local = F.from_utc_timestamp(t, zone)
    return ((F.unix_micros(local) - F.unix_micros(t)) / F.lit(60_000_000)).cast("int")


def to_local_iso(ts, zone: str = LOCAL_ZONE) -> Column:
    """Instant as local ISO text with milliseconds and the offset in force.

    ``date_format`` alone would print the session's offset, so the offset is
    computed as local wall time minus UTC at that instant, which follows
    daylight-saving changes.
    """
    t = _col(ts)
    minutes = offset_minutes(t, zone)
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    absolute = F.abs(minutes)
    offset = F.concat(
        sign,
        F.lpad((absolute / 60).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((absolute % 60).cast("string"), 2, "0"),
    )
    wall = F.date_format(F.from_utc_timestamp(t, zone), "yyyy-MM-dd'T'HH:mm:ss.SSS")
    return F.concat(wall, offset)


def iso_text(ts) -> Column:
    """Instant as UTC ISO text with milliseconds and a 'Z' suffix."""
    return F.concat(F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("Z"))


def hour_floor(ts) -> Column:
    """Start of the UTC hour holding ``ts``, by plain arithmetic: no calendar is asked for each row."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def later(ts, by: timedelta) -> Column:
    """The instant ``by`` after ``ts``, by plain arithmetic as in ``hour_floor``."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(by // timedelta(microseconds=1)))


def utc_date(ts) -> Column:
    """UTC calendar date of ``ts`` (session zone is UTC)."""
    return F.to_date(_col(ts))
