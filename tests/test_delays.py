"""Delay cleaning and conversion to minutes."""

import pytest

from tardy.functions.delays import clean_delay_col, normalize_delay_col

# (text, minutes) pairs derived by hand from the parsing rules; None = unreadable.
VECTORS = [
    ("15", 15), ("0", 0), ("20 MINS.", 20), ("30+", 30), ("1 hour", 60), ("1hr 30min", 90),
    ("3hr7", 187), ("15mins0", 15), ("0-15 Min", 7.5), ("31-45 Min", 38), ("1-2 hours", 90),
    ("1/2 hour", 90), ("45min-1hr", 52.5), ("45-1hr", 1380), ("1-2-3h", 120), ("3-30m-2h", 51),
    ("1-x-2h", 90), ("1h30-2h", 90), ("15m2-1h", 97.5), ("1.5 hours", 900), ("1:30", 130),
    ("10--15", 1015), ("10-?-15", 12.5), ("10-mag", 7.5), ("ott-15", 12.5), ("sunset", 9),
    ("-10", 10), ("20-", 20), ("", None), ("???", None), ("n/a", None), ("half hour", None),
    ("20 nins", None), ("5-99999999999999999999", None),
    # odd inputs: full-width digits are not digits, a no-break space is kept,
    # a digit run of exactly 2^63 - 1 is accepted and one more is not.
    ("\uff11\uff15", None), ("15\u00a0min", None), ("9223372036854775807", 9223372036854775807.0),
    ("9223372036854775808", None), ("0009223372036854775807m", 9223372036854775807.0),
]

CLEAN = [("10--15", "1015"), ("10-?-15", "10--15"), ("sunset", "sun9"), ("20 MINS.", "20mins"),
         ("A\tB\rC\nD", "abcd"), ("x y", "x y"), ("---", "-"), ("gennaio", "1naio")]


@pytest.fixture(scope="module")
def converted(spark):
    df = spark.createDataFrame([(t,) for t, _ in VECTORS], "t string")
    rows = df.select("t", normalize_delay_col("t").alias("m")).collect()
    return {r.t: r.m for r in rows}


@pytest.mark.parametrize("text,minutes", VECTORS)
def test_minutes(converted, text, minutes):
    assert converted[text] == minutes


def test_clean(spark):
    df = spark.createDataFrame(CLEAN, "t string, want string")
    got = {r.t: r.c for r in df.select("t", clean_delay_col("t").alias("c")).collect()}
    assert got == dict(CLEAN)


def test_null_text_gives_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(normalize_delay_col("t").alias("m")).first().m is None


def test_each_digit_run_is_looked_up_once(spark):
    plan = spark.createDataFrame([("1h30-2h",)], "t string").select(normalize_delay_col("t").alias("m"))._jdf.queryExecution()
    assert plan.optimizedPlan().toString().count("regexp_extract(") == 3
