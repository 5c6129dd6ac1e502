"""Strict event-time parsing and local-time helpers.

Spark's session time zone is UTC (see ``tardy.session``); a timestamp column
therefore holds a UTC instant and a "local" value is that instant shifted so
that its UTC rendering shows the wall clock of ``zone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted spelling of an event time: yyyy-MM-ddTHH:mm:ss.SSS with
# ASCII digits and nothing before or after.
EVENT_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def parse_event_time_col(text: Column | str, zone: str = "UTC") -> Column:
    """Instant of a wall time written as yyyy-MM-ddTHH:mm:ss.SSS in ``zone``.

    Null for any other spelling and for dates or times that do not exist
    (30 February, hour 24).  A wall time skipped by a clock change moves
    forward by the gap; a repeated one takes the earlier instant.
    """
    text = F.col(text) if isinstance(text, str) else text
    wall = F.try_to_timestamp(text, F.lit(EVENT_TIME_PATTERN))
    instant = wall if zone == "UTC" else F.to_utc_timestamp(wall, zone)
    return F.when(text.rlike(EVENT_TIME_SHAPE), instant)


def to_local(ts: Column | str, zone: str = "UTC") -> Column:
    """Shift an instant to the wall clock of ``zone``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts if zone == "UTC" else F.from_utc_timestamp(ts, zone)


def from_local(ts: Column, zone: str = "UTC") -> Column:
    """Inverse of :func:`to_local`."""
    return ts if zone == "UTC" else F.to_utc_timestamp(ts, zone)


def local_micros_of_day(ts: Column | str, zone: str = "UTC") -> Column:
    """Microseconds since local midnight."""
    return F.pmod(F.unix_micros(to_local(ts, zone)), F.lit(86_400_000_000))
