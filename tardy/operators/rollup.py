"""Four-hour partial aggregates shared by all seven reports.

One pass over the incidents yields, per four-hour UTC bucket, the partial
aggregates of the three report families:

* ``area``:    per area, the number of readable delays and their sum,
* ``reason``:  per slot and reason, the number of incidents (every incident),
* ``company``: per company, the number of readable delays and the exact
  decimal sum of their scores.

Each incident becomes (at most) three rows, one per family, before a single
``groupBy``: Spark combines them map-side, shuffles them once and the result
holds one row per bucket and key, however many incidents fall in it.
Buckets start at 00:00, 04:00, 08:00, ... UTC.  Every report window in UTC
(fixed days and weeks from 04:00, calendar days, weeks and months from
00:00) starts and ends on a bucket boundary, so each report is a roll-up of
these buckets and the incidents are read once for all seven.  (Windows in
other zones, such as New York days, are computed from the incidents.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.functions.scoring import score_col, time_slot_col

BUCKET_MICROS = 4 * 3600 * 1_000_000

PARTIAL_COLUMNS = ("family", "bucket", "k1", "k2", "n", "total_minutes", "score")


def bucket_col(ts: str = "event_time", width: int = BUCKET_MICROS) -> F.Column:
    """Start of the UTC bucket, ``width`` microseconds long, that holds ``ts``."""
    micros = F.unix_micros(F.col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def bucket_partials(incidents: DataFrame, zone: str = "UTC", extra: tuple[str, ...] = (),
                    width: int = BUCKET_MICROS) -> DataFrame:
    """Partial aggregates of all three families per bucket and key, apart for each
    value of the ``extra`` columns.

    ``k1`` is the area, the slot or the company; ``k2`` the reason (reason
    family only).  ``n`` counts readable delays (area, company) or incidents
    (reason); ``total_minutes`` and ``score`` are null outside their family.
    """
    readable = F.col("delay_minutes").isNotNull()
    score = score_col("reason", "delay_minutes")
    none_text = F.lit(None).cast("string")

    def part(family, k1, k2, keep, minutes, points):
        return F.struct(F.lit(family).alias("family"), k1.alias("k1"), k2.alias("k2"),
                        keep.alias("keep"), minutes.alias("minutes"),
                        points.alias("points"))

    minutes = F.col("delay_minutes")
    never = F.lit(False)
    parts = F.array(
        part("area", F.col("area"), none_text, readable, minutes, F.when(never, score)),
        part("reason", time_slot_col("event_time", zone), F.col("reason"), F.lit(True),
             F.when(never, minutes), F.when(never, score)),
        part("company", F.col("company"), none_text, readable, F.when(never, minutes),
             F.when(readable, score)),
    )
    rows = incidents.select(*extra, bucket_col(width=width).alias("bucket"), F.inline(parts)).where("keep")
    return (rows.groupBy(*extra, "family", "bucket", "k1", "k2")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("minutes").alias("total_minutes"),
                 F.sum("points").alias("score")))
