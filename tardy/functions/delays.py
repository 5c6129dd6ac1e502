"""Free-text delay cleaning and conversion to minutes, as Spark expressions.

Delay texts in the feed look like ``15``, ``20 MINS.``, ``0-15 Min``,
``1hr 30min``, ``1/2 hour`` or ``10-mag`` (a range that a spreadsheet turned
into a date).  The conversion keeps state from one part of a range to the
next, so it is a fold (``aggregate``) over the parts rather than a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Italian month abbreviations left by spreadsheet date conversion, in the
# order they are repaired, each replaced by its month number (gen = 1 ...
# dic = 12).
MONTH_ABBREVIATIONS = ("gen", "feb", "mar", "apr", "mag", "giu",
                       "lug", "ago", "set", "ott", "nov", "dic")

# White space that is deleted: space, tab, line feed, vertical tab, form feed,
# carriage return.  Other white space (such as a no-break space) stays.
_DELETED_SPACE = "[ \\t\\n\\x0B\\f\\r]+"

# Largest digit run accepted in a delay (a signed 64-bit integer).
MAX_DIGIT_RUN = 9223372036854775807


def clean_delay_col(text: Column | str) -> Column:
    """Lower-case, strip noise characters and repair month abbreviations."""
    c = F.col(text) if isinstance(text, str) else text
    c = F.lower(c)
    c = F.regexp_replace(c, _DELETED_SPACE, "")
    c = F.regexp_replace(c, "[+.,]", "")
    c = F.regexp_replace(c, "--", "")
    c = F.regexp_replace(c, "[?:!]", "")
    for number, month in enumerate(MONTH_ABBREVIATIONS, start=1):
        c = F.regexp_replace(c, month, str(number))
    return c


def _digit_runs(part: Column) -> Column:
    """The digit runs of one part that may be minutes or hours, empty if there is none."""
    return F.struct(F.regexp_extract(part, "([0-9]+)m", 1).alias("minutes"),
                    F.regexp_extract(part, "([0-9]+)h", 1).alias("hours"),
                    F.regexp_extract(part, "([0-9]+)\\z", 1).alias("trailing"))


def _fold_part(acc: Column, runs: Column) -> Column:
    """Read the runs of one part of a range, right to left, carrying the hours flag."""
    minute_run, hour_run, trailing_run = runs["minutes"], runs["hours"], runs["trailing"]
    hours_first = acc["hours_first"]
    has_minutes = minute_run != ""
    has_hours = hour_run != ""
    use_trailing = (trailing_run != "") & (
        (~hours_first & ~has_minutes) | (hours_first & ~has_hours))
    minute_text = F.when(has_minutes, minute_run).when(use_trailing & ~hours_first, trailing_run)
    hour_text = F.when(has_hours, hour_run).when(use_trailing & hours_first, trailing_run)
    minutes = minute_text.try_cast("bigint")
    hours = hour_text.try_cast("bigint")
    overflow = ((minute_text.isNotNull() & minutes.isNull())
                | (hour_text.isNotNull() & hours.isNull()))
    readable = minute_text.isNotNull() | hour_text.isNotNull()
    worth = (F.coalesce(hours, F.lit(0)).cast("double") * 60.0
             + F.coalesce(minutes, F.lit(0)).cast("double"))
    return F.struct(
        (acc["total"] + F.when(readable, worth).otherwise(F.lit(0.0))).alias("total"),
        (acc["n"] + readable.cast("int")).alias("n"),
        F.when(readable, hour_text.isNotNull()).otherwise(hours_first).alias("hours_first"),
        (acc["overflow"] | overflow).alias("overflow"),
    )


def delay_minutes_col(clean: Column | str) -> Column:
    """Minutes of a cleaned delay text, null when nothing is readable.

    The text is cut at ``-`` and ``/``; parts are read right to left.  In a
    part, minutes are the first digit run followed by ``m`` and hours the first
    followed by ``h``; a digit run that ends the part fills the hours when the
    part to its right had hours, else the minutes, and only if that unit is
    still missing.  The value is the mean of the readable parts; one digit run
    beyond 64 bits rejects the whole text.
    """
    c = F.col(clean) if isinstance(clean, str) else clean
    # The fold uses each run many times, so they are looked up before it.
    runs = F.transform(F.reverse(F.split(c, "[-/]", -1)), _digit_runs)
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("n"),
                     F.lit(False).alias("hours_first"), F.lit(False).alias("overflow"))
    return F.aggregate(
        runs, start, _fold_part,
        lambda acc: F.when((acc["n"] > 0) & ~acc["overflow"], acc["total"] / acc["n"]))


def normalize_delay_col(text: Column | str) -> Column:
    """Minutes of a raw delay text (cleaning included)."""
    return delay_minutes_col(clean_delay_col(text))
