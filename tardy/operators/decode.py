"""Decoding feed lines into incidents.

A feed line is ``;``-separated with values kept exactly as filed (no trimming,
unquoting or case folding).  Only five positions are read: 5 reason, 7 event
time, 9 area, 10 company and 11 free-text delay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tardy.functions import fields as FL
from tardy.functions.delays import clean_delay_col, normalize_delay_col
from tardy.functions.times import parse_event_time_col

INCIDENT_COLUMNS = ("event_time", "reason", "area", "company", "delay_text")


def split_fields(lines: DataFrame, line_col: str = "line", sep: str = ";") -> DataFrame:
    """Add ``fields``: the line cut at every separator outside quotes."""
    return lines.withColumn("fields", FL.split_fields_col(F.col(line_col), sep))


def _decoded(fields: Column, zone: str) -> Column:
    """All decoded values of one line as a struct, computed from one split."""
    return F.struct(
        F.size(fields).alias("n_fields"),
        parse_event_time_col(FL.field(fields, FL.EVENT_TIME), zone).alias("event_time"),
        FL.field(fields, FL.REASON).alias("reason"),
        FL.field(fields, FL.AREA).alias("area"),
        FL.field(fields, FL.COMPANY).alias("company"),
        FL.field(fields, FL.DELAY).alias("delay_text"),
    )


def decode_lines(lines: DataFrame, zone: str = "UTC", line_col: str = "line",
                 keep: tuple[str, ...] | None = None) -> DataFrame:
    """Decode every line (valid time or not) into ``n_fields`` and the five
    incident values; ``event_time`` is null when field 7 is not a valid time.

    The split runs once per line, in its own projection; the decoded values
    are then produced by a generator over that column, which the optimizer
    neither merges back into the split nor inlines into later filters.
    """
    keep = tuple(c for c in lines.columns if c != line_col) if keep is None else keep
    split = lines.select(*keep, FL.split_fields_col(F.col(line_col)).alias("_fields"))
    return split.select(*keep, F.inline(F.array(_decoded(F.col("_fields"), zone))))


def parse_event_time(lines: DataFrame, zone: str = "UTC", line_col: str = "line") -> DataFrame:
    """Lines whose field 7 is a valid time, with ``event_time`` added."""
    decoded = decode_lines(lines, zone, line_col)
    return decoded.where(F.col("event_time").isNotNull())


def decode_incidents(lines: DataFrame, zone: str = "UTC", line_col: str = "line",
                     keep: tuple[str, ...] | None = None) -> DataFrame:
    """Incident rows (event time, reason, area, company, delay text) of the
    lines with a valid time.  Positions past the end of a short line are null.
    """
    decoded = decode_lines(lines, zone, line_col, keep)
    return decoded.where(F.col("event_time").isNotNull()).drop("n_fields")


def with_delay_minutes(incidents: DataFrame, text_col: str = "delay_text") -> DataFrame:
    """Add ``delay_minutes`` (null when the text is missing or unreadable).

    A generator gives the value, so that a later filter on it doesn't parse the
    text a second time.
    """
    minutes = F.struct(normalize_delay_col(F.col(text_col)).alias("delay_minutes"))
    return incidents.drop("delay_minutes").select("*", F.inline(F.array(minutes)))


def with_clean_delay(incidents: DataFrame, text_col: str = "delay_text") -> DataFrame:
    """Add ``delay_clean``: the delay text after noise removal and month repair."""
    return incidents.withColumn("delay_clean", clean_delay_col(F.col(text_col)))


def quarantine_reasons(lines: DataFrame, zone: str = "UTC", line_col: str = "line") -> DataFrame:
    """Lines that some report cannot use, with the reason.

    ``no_time``: fewer than 8 fields or an invalid field 7 (used by no report).
    ``no_delay``: valid time, but no field 11 or no readable minutes (used only
    by the reason rankings).
    """
    keep = tuple(c for c in lines.columns if c != line_col)
    split = lines.select(*keep, F.col(line_col).alias("line"),
                         FL.split_fields_col(F.col(line_col)).alias("_fields"))
    decoded = split.select(*keep, "line", F.inline(F.array(_decoded(F.col("_fields"), zone))))
    reason = (F.when(F.col("event_time").isNull(), F.lit("no_time"))
              .when(F.col("delay_minutes").isNull(), F.lit("no_delay")))
    out = with_delay_minutes(decoded).select(*keep, reason.alias("reason"), "line")
    return out.where(F.col("reason").isNotNull())


def latest_revisions(lines: DataFrame, zone: str = "UTC", more: dict[str, int] | None = None) -> DataFrame:
    """One incident per id (field 1), from the line with the greatest last-updated
    time (field 18; a missing or invalid one is earliest).  Ties go to the greatest
    file name, then line number.  Lines with an empty id stay one row each; lines
    without a valid event time are left out.  ``more`` adds columns by name and field position."""
    more = more or {}
    fields = FL.split_fields_col(F.col("line"))
    split = lines.select("file_name", "line_no", fields.alias("_fields"))
    rows = split.select("file_name", "line_no", F.get("_fields", F.lit(1)).alias("incident_id"),
                        parse_event_time_col(F.get("_fields", F.lit(18)), zone).alias("updated"),
                        *[FL.field("_fields", position).alias(name) for name, position in more.items()],
                        F.inline(F.array(_decoded(F.col("_fields"), zone)))).where("event_time is not null")
    names = ["file_name", "line_no", "event_time", "reason", "area", "company", "delay_text", *more]
    own = F.when(F.col("incident_id") == "", F.struct("file_name", "line_no"))
    # Maxima are combined before the shuffle, so an id that repeats often is no burden.
    newest = F.max_by(F.struct(*names), F.struct(
        F.coalesce("updated", F.lit("0001-01-01").cast("timestamp")), "file_name", "line_no"))
    latest = rows.groupBy("incident_id", own.alias("own")).agg(newest.alias("kept"))
    return with_delay_minutes(latest.select("incident_id", "kept.*"))
