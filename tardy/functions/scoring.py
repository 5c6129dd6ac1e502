"""Weighted delay score and time-of-day slot."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tardy.functions.times import local_micros_of_day

# Reason weights of the company score, matched exactly; every other reason
# weighs DEFAULT_WEIGHT.  A delay strictly above DELAY_THRESHOLD doubles it.
REASON_WEIGHTS = {"Heavy Traffic": "0.3", "Mechanical Problem": "0.5"}
DEFAULT_WEIGHT = "0.2"
DELAY_THRESHOLD = 30

_HOUR = 3_600_000_000


def score_col(reason: Column | str, minutes: Column | str,
              weights: dict[str, str] | None = None, default: str = DEFAULT_WEIGHT,
              threshold: float = DELAY_THRESHOLD) -> Column:
    """Exact decimal score of one incident (cast to double by the caller)."""
    reason = F.col(reason) if isinstance(reason, str) else reason
    minutes = F.col(minutes) if isinstance(minutes, str) else minutes
    weights = REASON_WEIGHTS if weights is None else weights
    scale = max([_scale(w) for w in weights.values()] + [_scale(default)])
    dtype = f"decimal({scale + 4},{scale})"
    weight = F.lit(Decimal(default)).cast(dtype)
    for name, value in reversed(list(weights.items())):
        weight = F.when(reason == F.lit(name), F.lit(Decimal(value)).cast(dtype)).otherwise(weight)
    factor = F.when(minutes > F.lit(threshold), F.lit(2)).otherwise(F.lit(1))
    return (weight * factor).cast(dtype)


def _scale(value: str) -> int:
    exponent = Decimal(value).as_tuple().exponent
    return max(0, -exponent)


def time_slot_col(ts: Column | str, zone: str = "UTC") -> Column:
    """``am`` for local 05:00-11:59:59.999, ``pm`` for 12:00-19:00:00.000
    (end included), null otherwise."""
    us = local_micros_of_day(ts, zone)
    return (F.when((us >= 5 * _HOUR) & (us < 12 * _HOUR), F.lit("am"))
            .when((us >= 12 * _HOUR) & (us <= 19 * _HOUR), F.lit("pm")))
