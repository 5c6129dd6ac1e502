"""Window boundaries, labels, slots and period keys."""

import pytest
from pyspark.sql import functions as F

from tardy.functions.scoring import time_slot_col
from tardy.functions.times import parse_event_time_col
from tardy.functions.windows import Windowing, period_key_cols

# event time -> fixed day, fixed week, ISO week, Sunday-forward week labels,
# then day, week and month keys (zone UTC).
BOUNDARIES = [
    ("2015-12-31T03:59:59.999", "2015/12/30", "2015/12/24", "2015/12/28", "2015/12/28",
     "31/11/2015", "1/2015", "11/2015"),
    ("2015-12-31T04:00:00.000", "2015/12/31", "2015/12/31", "2015/12/28", "2015/12/28",
     "31/11/2015", "1/2015", "11/2015"),
    ("2016-01-01T08:00:00.000", "2016/01/01", "2015/12/31", "2015/12/28", "2015/12/28",
     "1/0/2016", "1/2016", "0/2016"),
    ("2016-01-03T20:00:00.000", "2016/01/03", "2015/12/31", "2015/12/28", "2016/01/04",
     "3/0/2016", "2/2016", "0/2016"),
    ("2016-02-29T23:59:59.999", "2016/02/29", "2016/02/25", "2016/02/29", "2016/02/29",
     "29/1/2016", "10/2016", "1/2016"),
]


@pytest.fixture(scope="module")
def times(spark):
    df = spark.createDataFrame([(b[0],) for b in BOUNDARIES], "s string")
    return df.withColumn("t", parse_event_time_col("s"))


def _labels(df, windowing):
    w = windowing.window("t")
    return {r.s: r.label for r in df.select("s", windowing.label(w["start"]).alias("label")).collect()}


@pytest.mark.parametrize("index,windowing", [
    (1, Windowing("day", "fixed")), (2, Windowing("week", "fixed")),
    (3, Windowing("week", "calendar")), (4, Windowing("week", "calendar", week_rule="sunday_forward")),
])
def test_window_labels(times, index, windowing):
    assert _labels(times, windowing) == {b[0]: b[index] for b in BOUNDARIES}


def test_period_keys(times):
    keys = period_key_cols("t")
    got = {r.s: (r.d, r.w, r.m) for r in times.select(
        "s", keys["day_key"].alias("d"), keys["week_key"].alias("w"), keys["month_key"].alias("m")).collect()}
    assert got == {b[0]: (b[5], b[6], b[7]) for b in BOUNDARIES}


def test_month_window(times):
    got = _labels(times, Windowing("month", "calendar"))
    assert got["2016-02-29T23:59:59.999"] == "2016/02/01"
    assert got["2016-01-01T08:00:00.000"] == "2016/01/01"


def test_windows_are_half_open(spark):
    df = spark.createDataFrame([("2024-01-01T04:00:00.000",)], "s string").withColumn(
        "t", parse_event_time_col("s"))
    w = Windowing("day").window("t")
    r = df.select(F.date_format(w["start"], "yyyy-MM-dd HH:mm").alias("a"),
                  F.date_format(w["end"], "yyyy-MM-dd HH:mm").alias("b")).first()
    assert (r.a, r.b) == ("2024-01-01 04:00", "2024-01-02 04:00")


def test_new_york_days_at_clock_changes(spark):
    df = spark.createDataFrame([("2024-03-10T12:00:00.000",), ("2024-11-03T12:00:00.000",),
                                ("2024-07-04T00:00:00.000",)], "s string")
    df = df.withColumn("t", parse_event_time_col("s", "America/New_York"))
    windowing = Windowing("day", "calendar", "America/New_York")
    w = windowing.window("t")
    hours = (F.unix_seconds(w["end"]) - F.unix_seconds(w["start"])) / 3600
    got = {r.s: (r.label, r.h) for r in df.select("s", windowing.label(w["start"]).alias("label"),
                                                  hours.alias("h")).collect()}
    assert got == {"2024-03-10T12:00:00.000": ("2024/03/10", 23.0),
                   "2024-11-03T12:00:00.000": ("2024/11/03", 25.0),
                   "2024-07-04T00:00:00.000": ("2024/07/04", 24.0)}


def test_slots(spark):
    cases = [("2024-01-01T04:59:59.999", None), ("2024-01-01T05:00:00.000", "am"),
             ("2024-01-01T11:59:59.999", "am"), ("2024-01-01T12:00:00.000", "pm"),
             ("2024-01-01T19:00:00.000", "pm"), ("2024-01-01T19:00:00.001", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = {r.s: r.slot for r in df.select("s", time_slot_col(parse_event_time_col("s")).alias("slot")).collect()}
    assert got == dict(cases)
