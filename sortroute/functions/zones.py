"""Time zone and durations used by the routing service."""

from datetime import timedelta

# The feed and the sorters work in North Macedonia's local time.
LOCAL_ZONE = "Europe/Skopje"

# Carried parcels scanned this recently are dropped from a snapshot.
SCAN_LOOKBACK = timedelta(days=7)
# Carried parcels not updated for longer than this are dropped.
EXPIRY = timedelta(days=21)
# The served routes go stale when no reload happened for this long.
CACHE_TTL = timedelta(minutes=80)
