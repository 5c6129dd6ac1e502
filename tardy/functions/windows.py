"""Event-time windows, window labels and period keys.

Two profiles cut time differently:

* ``fixed``: 24-hour days from 04:00 UTC and seven-day weeks aligned so that
  one starts on 1970-01-01T04:00 UTC (a Thursday).
* ``calendar``: local calendar days (23 or 25 hours at clock changes), weeks
  from Monday 00:00 (``iso``) or from Sunday 00:00 (``sunday_forward``, Sunday
  joins the next Monday's week) and calendar months.

Months are calendar months in both profiles.  Every window is half-open,
``[start, end)``, and is returned as ``struct<start: timestamp, end: timestamp>``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tardy.functions.times import from_local, to_local

FIXED_OFFSET = "4 hours"
FIXED_OFFSET_MICROS = 4 * 3600 * 1_000_000
DAY_MICROS = 24 * 3600 * 1_000_000
GRAINS = ("day", "week", "month")
PROFILES = ("fixed", "calendar")
WEEK_RULES = ("iso", "sunday_forward")


@dataclass(frozen=True)
class Windowing:
    """How one report cuts time: grain, profile, zone and week rule."""

    grain: str
    profile: str = "fixed"
    zone: str = "UTC"
    week_rule: str = "iso"

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}")
        if self.profile not in PROFILES:
            raise ValueError(f"profile must be one of {PROFILES}")
        if self.week_rule not in WEEK_RULES:
            raise ValueError(f"week_rule must be one of {WEEK_RULES}")

    @property
    def kind(self) -> str:
        if self.grain == "month":
            return "calendar_month"
        return f"{self.profile}_{self.grain}"

    def window(self, ts: Column | str) -> Column:
        """The window holding ``ts``."""
        kind = self.kind
        if kind == "fixed_day":
            return fixed_day_window_col(ts)
        if kind == "fixed_week":
            return fixed_week_window_col(ts)
        if kind == "calendar_day":
            return calendar_day_window_col(ts, self.zone)
        if kind == "calendar_week":
            return calendar_week_window_col(ts, self.zone, self.week_rule)
        return calendar_month_window_col(ts, self.zone)

    def span(self, ts: Column | str) -> Column:
        """As :meth:`window`, for selections that need the windows of several reports at once."""
        if self.kind not in ("fixed_day", "fixed_week"):
            return self.window(ts)
        micros, offset = F.unix_micros(_col(ts)), FIXED_OFFSET_MICROS
        length = F.lit((7 if self.grain == "week" else 1) * DAY_MICROS)
        start = micros - F.pmod(micros - F.lit(offset), length)
        return F.struct(F.timestamp_micros(start).alias("start"), F.timestamp_micros(start + length).alias("end"))

    def label(self, start: Column | str) -> Column:
        """yyyy/MM/dd label of a window from its start instant."""
        start = F.col(start) if isinstance(start, str) else start
        local = to_local(start, self.zone)
        if self.kind == "calendar_week" and self.week_rule == "sunday_forward":
            local = local + F.expr("INTERVAL 1 DAY")
        return F.date_format(local, "yyyy/MM/dd")


def _col(ts: Column | str) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def fixed_day_window_col(ts: Column | str, offset: str = FIXED_OFFSET) -> Column:
    """24 hours from 04:00 UTC."""
    return F.window(_col(ts), "1 day", "1 day", offset)


def fixed_week_window_col(ts: Column | str, offset: str = FIXED_OFFSET) -> Column:
    """Seven epoch-aligned days, so from Thursday 04:00 UTC."""
    return F.window(_col(ts), "7 days", "7 days", offset)


def _local_window(local_start: Column, local_end: Column, zone: str) -> Column:
    return F.struct(from_local(local_start, zone).alias("start"),
                    from_local(local_end, zone).alias("end"))


def calendar_day_window_col(ts: Column | str, zone: str = "UTC") -> Column:
    """Local midnight to the next local midnight."""
    start = F.date_trunc("day", to_local(_col(ts), zone))
    return _local_window(start, start + F.expr("INTERVAL 1 DAY"), zone)


def calendar_week_window_col(ts: Column | str, zone: str = "UTC",
                             week_rule: str = "iso") -> Column:
    """Local Monday-to-Monday week; under ``sunday_forward`` Sunday-to-Sunday,
    so that a Sunday belongs to the following Monday's week."""
    local = to_local(_col(ts), zone)
    if week_rule == "iso":
        start = F.date_trunc("week", local)
    elif week_rule == "sunday_forward":
        start = F.date_trunc("week", local + F.expr("INTERVAL 1 DAY")) - F.expr("INTERVAL 1 DAY")
    else:
        raise ValueError(f"week_rule must be one of {WEEK_RULES}")
    return _local_window(start, start + F.expr("INTERVAL 7 DAYS"), zone)


def calendar_month_window_col(ts: Column | str, zone: str = "UTC") -> Column:
    """Local calendar month."""
    start = F.date_trunc("month", to_local(_col(ts), zone))
    return _local_window(start, start + F.expr("INTERVAL 1 MONTH"), zone)


def period_key_cols(ts: Column | str, zone: str = "UTC") -> dict[str, Column]:
    """Unpadded day, week and month keys of the local date of ``ts``.

    Months count from 0.  Weeks run Sunday to Saturday; the week number is
    ``(day of year of the Saturday ending the week - 1) div 7 + 1``, with that
    Saturday possibly in the next year, and the year is the date's own.
    """
    d = F.to_date(to_local(_col(ts), zone))
    month0 = (F.month(d) - 1).cast("string")
    year = F.year(d).cast("string")
    saturday = F.date_add(d, 7 - F.dayofweek(d))
    week = (F.floor((F.dayofyear(saturday) - 1) / 7) + 1).cast("int").cast("string")
    return {
        "day_key": F.concat_ws("/", F.dayofmonth(d).cast("string"), month0, year),
        "week_key": F.concat_ws("/", week, year),
        "month_key": F.concat_ws("/", month0, year),
    }
