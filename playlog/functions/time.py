"""Play times and play keys, independent of the session time zone.

A ``played_at`` text is an ISO-8601 instant.  The warehouse stores it as the
listener's wall clock (US/Eastern by default) in whole seconds, and keys a play
by ``track_id|seconds``, where the seconds count from 1970-01-01 00:00:00 to
that wall clock read as if it were UTC.  Every step below is zone-explicit
arithmetic, so the session time zone never changes a value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The listener's zone; fixed for a warehouse's lifetime because keys embed it.
EASTERN = "US/Eastern"

# Date, 'T', time with an optional fraction, then 'Z' or an offset +hh:mm.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
# The same without a zone: a local time that names no instant.
ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?\z"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_iso_instant(text) -> Column:
    return _col(text).rlike(ISO_INSTANT)


def play_seconds(played_at) -> Column:
    """Whole seconds since the Unix epoch, cut (floored), or null if not an instant."""
    text = _col(played_at)
    return F.unix_seconds(F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text)))


def play_instant(played_at) -> Column:
    """The played instant cut to whole seconds, as a (UTC) timestamp."""
    return F.timestamp_seconds(play_seconds(played_at))


def local_play_time(played_at, tz: str = EASTERN) -> Column:
    """Wall-clock time in ``tz`` of the played instant, whole seconds, TIMESTAMP_NTZ."""
    utc_wall = F.timestamp_add("SECOND", play_seconds(played_at), _epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def wall_clock_seconds(local) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a zone-less wall clock, read as UTC."""
    return (_col(local) - _epoch()).cast("interval second").cast("long")


def play_key(track_id, local) -> Column:
    """``track_id|seconds``; null when either part is null (``concat`` keeps nulls)."""
    return F.concat(_col(track_id), F.lit("|"), wall_clock_seconds(local).cast("string"))


def local_date(local) -> Column:
    """Calendar date of a zone-less wall clock."""
    return F.to_date(_col(local))


def week_start(local) -> Column:
    """Monday of the week holding a zone-less wall clock (or a date)."""
    return F.trunc(F.to_date(_col(local)), "week")


def no_zone_local_time(text) -> Column:
    """True for a valid ISO-8601 date and time that carries no zone."""
    t = _col(text)
    return t.rlike(ISO_LOCAL) & F.try_to_timestamp(t).isNotNull()
