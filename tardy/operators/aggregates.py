"""Windowed aggregates behind the three report families, and the merge of
stored partial aggregates.

Each aggregate is a plain ``groupBy`` on (window, key): Spark combines rows
map-side before the shuffle, so a hot company or area costs one partial row per
input partition rather than a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.functions.scoring import score_col, time_slot_col
from tardy.functions.windows import Windowing


def area_delays(incidents: DataFrame, *keep: str) -> DataFrame:
    """Input of the area report: event time, area and minutes of incidents
    whose delay is readable."""
    return (incidents.where(F.col("delay_minutes").isNotNull())
            .select("event_time", "area", "delay_minutes", *keep))


def reason_events(incidents: DataFrame) -> DataFrame:
    """Input of the reason ranking: event time and reason of every incident,
    readable delay or not."""
    return incidents.select("event_time", "reason")


def company_incidents(incidents: DataFrame) -> DataFrame:
    """Input of the company ranking: incidents with a readable delay, with the
    reason that weighs their score; an empty company is kept."""
    return (incidents.where(F.col("delay_minutes").isNotNull())
            .select("event_time", "delay_minutes", "reason", "company"))


def area_delay_stats(incidents: DataFrame, windowing: Windowing, *keys: str) -> DataFrame:
    """Per window, area (empty area included) and further ``keys``: n, total and
    mean minutes.

    Uses incidents with readable minutes; repeated lines count each time.
    """
    rows = area_delays(incidents, *keys)
    return (rows.groupBy(windowing.window("event_time").alias("window"), "area", *keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("delay_minutes").alias("total_minutes"))
            .withColumn("mean_minutes", F.col("total_minutes") / F.col("n")))


def with_time_slot(incidents: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add ``slot`` (am, pm or null) by local time of day."""
    return incidents.withColumn("slot", time_slot_col("event_time", zone))


def reason_counts(incidents: DataFrame, windowing: Windowing) -> DataFrame:
    """Incidents per window, slot and reason; rows without a slot are kept
    (null slot) so that a window with no slotted incident still exists."""
    rows = with_time_slot(reason_events(incidents), windowing.zone)
    return (rows.groupBy(windowing.window("event_time").alias("window"), "slot", "reason")
            .agg(F.count(F.lit(1)).alias("n")))


def with_score(incidents: DataFrame, weights: dict[str, str] | None = None,
               threshold: float = 30) -> DataFrame:
    """Add the exact decimal ``score`` of incidents with readable minutes."""
    rows = incidents.where(F.col("delay_minutes").isNotNull())
    return rows.withColumn("score", score_col("reason", "delay_minutes", weights,
                                              threshold=threshold))


def company_scores(incidents: DataFrame, windowing: Windowing,
                   weights: dict[str, str] | None = None, threshold: float = 30) -> DataFrame:
    """Summed score per window and company, exact as a decimal (``score``)."""
    rows = with_score(company_incidents(incidents), weights, threshold)
    return (rows.groupBy(windowing.window("event_time").alias("window"), "company")
            .agg(F.sum("score").alias("score"), F.count(F.lit(1)).alias("n")))


PARTIAL_KEYS = ("report", "grain", "window_start", "slot", "group_key")


def merge_partials(*partials: DataFrame) -> DataFrame:
    """Combine stored partial aggregates without rescanning incidents.

    A row stored twice (identical in every column) counts once.  Totals are
    summed as decimals of nine places and made double afterwards, so that sums of
    half minutes and tenths of a score point are exact; totals of 1e29 and more are summed
    as doubles.  ``mean`` is total over n for ``area_delay`` rows.

    The de-duplication shuffles on every column (copies of a row meet, and a
    key with many distinct rows spreads over many tasks); the sum then
    combines map-side, so a hot key sends one partial row per task rather
    than all its rows to one task.
    """
    rows = partials[0]
    for other in partials[1:]:
        rows = rows.unionByName(other)
    keys = list(PARTIAL_KEYS)
    rows = rows.dropDuplicates()
    exact = F.col("total").try_cast("decimal(38,9)")
    merged = rows.groupBy(*keys).agg(
        F.when(F.count(exact) == F.count("total"), F.try_sum(exact)).alias("total_exact"),
        F.sum("total").alias("total_rounded"),
        F.sum("n").alias("n"),
        F.countDistinct("load_id").alias("loads"))
    total = F.coalesce(F.col("total_exact").cast("double"), "total_rounded")
    return merged.select(
        *keys,
        total.alias("total"),
        F.col("n"),
        F.when(F.col("report") == "area_delay", total / F.col("n")).alias("mean"),
        F.col("loads"))
