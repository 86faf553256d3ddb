"""Event time and routing predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, 'T' or a space, HH:mm, optional :ss with an optional fraction of
# up to six digits, optional 'Z' or +HH:mm / -HH:mm.
ISO_EVENT_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})"
    r"(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

_CANONICAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def event_time(timestamp: Column | str = "timestamp") -> Column:
    """Parse ISO 8601 event-time text into an instant.

    Text without a zone is read as UTC and an offset is applied, whatever the
    session time zone.  Anything that is not a full date and time (``2024``,
    ``12:30:00``, words, month 13, 30 February) gives null.
    """
    ts = F.col(timestamp) if isinstance(timestamp, str) else timestamp

    def part(i: int) -> Column:
        return F.regexp_extract(ts, ISO_EVENT_TIME, i)

    zone = part(5)
    seconds = part(3)
    canonical = F.concat(
        part(1),
        F.lit("T"),
        part(2),
        F.lit(":"),
        F.when(seconds == "", F.lit("00")).otherwise(seconds),
        F.lit("."),
        F.rpad(part(4), 6, "0"),
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone),
    )
    return F.when(ts.rlike(ISO_EVENT_TIME), F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT)))


def routable(type_col: Column | str = "type") -> Column:
    """True when an event can be routed to the final table: a type that is
    neither null nor the empty string.  Every other value, however odd, is a
    type of its own."""
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    return t.isNotNull() & (t != "")
