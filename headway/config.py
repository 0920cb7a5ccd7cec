"""Parameters that change results, with their defaults."""

from __future__ import annotations

from dataclasses import dataclass

# Seconds of delay that still count as on time: an arrival up to one minute
# early or five minutes late is punctual; both ends are inclusive.
EARLY_THRESHOLD_SECONDS = -60
LATE_THRESHOLD_SECONDS = 300

# A snapshot whose header is more than this many seconds older than the poll
# is stale. Stale snapshots are flagged, never dropped.
MAX_FEED_AGE_SECONDS = 300

# Seconds between polls of a live feed; the streaming trigger interval.
POLL_INTERVAL_SECONDS = 60

# Zone used to turn epochs into wall-clock timestamps.
DEFAULT_TIME_ZONE = "UTC"


@dataclass(frozen=True)
class Thresholds:
    """On-time window in seconds of delay; both ends count as on time."""

    early: int = EARLY_THRESHOLD_SECONDS
    late: int = LATE_THRESHOLD_SECONDS

# Longest time between usable snapshots that isn't an outage.
MAX_GAP_SECONDS = 300
