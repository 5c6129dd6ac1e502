"""End-to-end report plans: incidents in, one row per window out.

Each function accepts decoded incidents (``event_time, reason, area, company,
delay_minutes``) as a batch or streaming DataFrame and returns the report
without running anything.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.functions.windows import Windowing, period_key_cols
from tardy.operators.aggregates import area_delay_stats, company_scores, reason_counts
from tardy.operators.reports import (format_area_report, format_company_report,
                                     format_reason_report)

# The seven reports: name -> (family, grain).
REPORTS = {
    "query1_daily": ("area", "day"),
    "query1_weekly": ("area", "week"),
    "query1_monthly": ("area", "month"),
    "query2_daily": ("reason", "day"),
    "query2_weekly": ("reason", "week"),
    "query3_daily": ("company", "day"),
    "query3_weekly": ("company", "week"),
}

# Reason lists are joined with ", " in the fixed profile and "," in the
# calendar profile.
LIST_SEPARATORS = {"fixed": ", ", "calendar": ","}

VALUE_COLUMNS = {"area": ("window_label", "means", "line"),
                 "reason": ("window_label", "am", "pm", "line"),
                 "company": ("window_label", "ranking", "line")}

PERIOD_KEY_BY_GRAIN = {"day": "day_key", "week": "week_key", "month": "month_key"}


def area_delay_report(incidents: DataFrame, grain: str = "day", profile: str = "fixed",
                      zone: str = "UTC", week_rule: str = "iso") -> DataFrame:
    """Mean delay minutes per area for each window."""
    windowing = Windowing(grain, profile, zone, week_rule)
    return format_area_report(area_delay_stats(incidents, windowing), windowing)


def reason_ranking_report(incidents: DataFrame, grain: str = "day", profile: str = "fixed",
                          zone: str = "UTC", week_rule: str = "iso", k: int = 3,
                          list_sep: str | None = None) -> DataFrame:
    """The k most frequent reasons in the morning and afternoon slots."""
    windowing = Windowing(grain, profile, zone, week_rule)
    sep = LIST_SEPARATORS[profile] if list_sep is None else list_sep
    return format_reason_report(reason_counts(incidents, windowing), windowing, k, sep)


def company_ranking_report(incidents: DataFrame, grain: str = "day", profile: str = "fixed",
                           zone: str = "UTC", week_rule: str = "iso", k: int = 5,
                           weights: dict[str, str] | None = None,
                           threshold: float = 30) -> DataFrame:
    """The k companies with the highest summed weighted delay score."""
    windowing = Windowing(grain, profile, zone, week_rule)
    scores = company_scores(incidents, windowing, weights, threshold)
    return format_company_report(scores, windowing, k)


def build_report(incidents: DataFrame, name: str, profile: str = "fixed", zone: str = "UTC",
                 week_rule: str = "iso") -> DataFrame:
    """One of the seven reports by name (``query1_daily`` ... ``query3_weekly``)."""
    family, grain = REPORTS[name]
    if family == "area":
        return area_delay_report(incidents, grain, profile, zone, week_rule)
    if family == "reason":
        return reason_ranking_report(incidents, grain, profile, zone, week_rule)
    return company_ranking_report(incidents, grain, profile, zone, week_rule)


def all_reports(incidents: DataFrame, profile: str = "fixed", zone: str = "UTC",
                week_rule: str = "iso", with_period_key: bool = False) -> DataFrame:
    """All seven reports as ``report, window_label, line[, period_key]``.

    ``period_key`` is the day, week or month key of the window start, which
    keys calendar-profile lines on output topics.
    """
    parts = []
    for name, (_, grain) in REPORTS.items():
        rep = build_report(incidents, name, profile, zone, week_rule)
        cols = [F.lit(name).alias("report"), "window_label", "line"]
        if with_period_key:
            keys = period_key_cols(F.col("window.start"), zone)
            cols.append(keys[PERIOD_KEY_BY_GRAIN[grain]].alias("period_key"))
        parts.append(rep.select(*cols))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


@dataclass
class WindowedReport:
    """One of the seven reports, with its way to cut time."""

    name: str
    profile: str = "fixed"
    zone: str = "UTC"
    week_rule: str = "iso"

    def __post_init__(self) -> None:
        self.family, self.grain = REPORTS[self.name]
        self.windowing = Windowing(self.grain, self.profile, self.zone, self.week_rule)

    @property
    def layout(self) -> tuple:
        """Reports of equal layout are formatted together."""
        return self.family, self.profile, self.zone, self.grain == "week" and self.week_rule != "iso"


def in_windows(buckets: DataFrame, reports: Iterable[WindowedReport]) -> DataFrame:
    """Add ``report, window`` to partial sums, with a row for each report of a sum's family.

    All reports get their windows from one pass over the sums.
    """
    by_family: dict[str, list[Column]] = {}
    for report in reports:
        by_family.setdefault(report.family, []).append(F.struct(
            F.lit(report.name).alias("report"), report.windowing.span("bucket").alias("window")))
    windows = F.coalesce(*[F.when(F.col("family") == family, F.array(*some)) for family, some in by_family.items()])
    return buckets.where(F.col("family").isin(*by_family)).select("*", F.inline(windows))


def format_windows(rows: DataFrame, reports: Iterable[WindowedReport]) -> DataFrame:
    """Report rows from sums per ``report, window, k1, k2``, with ``report`` and ``period_key``."""
    alike: dict[tuple, list[WindowedReport]] = {}
    for report in reports:
        alike.setdefault(report.layout, []).append(report)
    parts = [_format_alike(rows.where(F.col("report").isin([r.name for r in some])), some) for some in alike.values()]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)


def _format_alike(rows: DataFrame, reports: list[WindowedReport]) -> DataFrame:
    first, name = reports[0], F.col("window.report")
    window = F.struct("window.start", "window.end", "report").alias("window")
    if first.family == "area":
        out = format_area_report(rows.select(window, F.col("k1").alias("area"), (
            F.col("total_minutes") / F.col("n")).alias("mean_minutes")), first.windowing)
    elif first.family == "reason":
        out = format_reason_report(rows.select(window, F.col("k1").alias("slot"), F.col("k2").alias("reason"), "n"),
                                   first.windowing, list_sep=LIST_SEPARATORS[first.profile])
    else:
        out = format_company_report(rows.select(window, F.col("k1").alias("company"), "score"), first.windowing)
    keys = period_key_cols(F.col("window.start"), first.zone)
    key = F.coalesce(*[F.when(name == r.name, keys[PERIOD_KEY_BY_GRAIN[r.grain]]) for r in reports])
    return out.select(*VALUE_COLUMNS[first.family], key.alias("period_key"), name.alias("report"))


def all_reports_from_partials(partials: DataFrame, profile: str = "fixed",
                              week_rule: str = "iso",
                              with_period_key: bool = False) -> DataFrame:
    """As :func:`all_reports` (UTC), from four-hour partials
    (:func:`tardy.operators.rollup.bucket_partials`): each family's reports are rolled up
    from one read of the small partial table."""
    parts, columns = [], ["report", "window_label", "line", *["period_key"] * with_period_key]
    for family in VALUE_COLUMNS:
        reports = [WindowedReport(name, profile, "UTC", week_rule) for name in REPORTS if REPORTS[name][0] == family]
        sums = in_windows(partials, reports).groupBy("report", "window", "k1", "k2").agg(
            *[F.sum(c).alias(c) for c in ("n", "total_minutes", "score")])
        parts.append(format_windows(sums, reports).select(*columns))
    return reduce(DataFrame.unionByName, parts)
