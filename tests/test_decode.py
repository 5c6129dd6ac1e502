"""Field splitting, strict event-time parsing and decoding."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tardy.functions.fields import split_fields_col
from tardy.functions.times import parse_event_time_col
from tardy.operators.decode import decode_incidents, quarantine_reasons, with_delay_minutes

from feed_rows import feed_line


def test_split_keeps_quotes_and_empty_fields(spark):
    cases = [('a;"b;c";;d', ['a', '"b;c"', '', 'd']),
             ('a;b"c;d;e', ['a;b"c', 'd', 'e']),
             ('', ['']), (';', ['', '']), ('a;b\r', ['a', 'b\r']),
             ('"x;y";"z"', ['"x;y"', '"z"'])]
    df = spark.createDataFrame([(c,) for c, _ in cases], "line string")
    got = {r.line: r.f for r in df.select("line", split_fields_col("line").alias("f")).collect()}
    assert got == dict(cases)


def test_split_cuts_where_an_even_number_of_quotes_follows(spark):
    draw = random.Random(5)
    lines = ["".join(draw.choice('";;ab\n\r𝒳') for _ in range(draw.randrange(14))) for _ in range(3000)]
    got = spark.createDataFrame([(x,) for x in lines], "line string").select("line", split_fields_col("line").alias("f"))
    for row in got.collect():
        fields = [""]
        for i, char in enumerate(row.line):
            if char == ";" and row.line.count('"', i) % 2 == 0:
                fields.append("")
            else:
                fields[-1] += char
        assert row.f == fields, row.line


def test_a_line_of_many_quoted_fields_is_split_in_one_pass(spark):
    # 400,000 separators: a scan of the rest of the line at each would take hours.
    line = F.repeat(F.lit('"a;b";'), 400_000)
    fields = spark.range(1).select(split_fields_col(F.concat(line, F.substring("id", 2, 1))).alias("f"))
    assert fields.select(F.size("f"), F.get("f", F.lit(399_999))).first() == (400_001, '"a;b"')


def test_event_time_is_strict(spark):
    cases = [("2015-09-01T06:12:00.000", dt.datetime(2015, 9, 1, 6, 12)),
             ("2016-02-29T23:59:59.999", dt.datetime(2016, 2, 29, 23, 59, 59, 999000)),
             ("2015-09-01T06:12:00", None), ("2019-02-30T06:00:00.000", None),
             ("2015-09-01 06:12:00.000", None), ("2015-09-01T06:12:00.000Z", None),
             ("2015-09-01T24:00:00.000", None), ("N/A", None), ("", None),
             ("2015-09-01T06:12:00.000\r", None), ("２015-09-01T06:12:00.000", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_event_time_col("s").alias("t")).collect()}
    want = {s: (t.replace(tzinfo=None) if t else None) for s, t in cases}
    assert {s: (t.replace(tzinfo=None) if t else None) for s, t in got.items()} == want


def test_new_york_wall_times(spark):
    # 02:30 on 2024-03-10 does not exist (moves forward by the gap); 01:30 on
    # 2024-11-03 happens twice (takes the earlier instant).
    df = spark.createDataFrame([("2024-03-10T02:30:00.000",), ("2024-11-03T01:30:00.000",)], "s string")
    got = [r.t for r in df.select(F.date_format(parse_event_time_col("s", "America/New_York"),
                                                "yyyy-MM-dd HH:mm").alias("t")).orderBy("t").collect()]
    assert got == ["2024-03-10 07:30", "2024-11-03 05:30"]


def test_short_lines_keep_time_and_earlier_fields(spark):
    lines = spark.createDataFrame([
        ("f", 1, "a;b;c;d;e;Heavy Traffic;s;2017-09-01T06:13:53.000"),
        ("f", 2, "header;x"),
        ("f", 3, feed_line("2017-09-01T06:13:53.000", delay="1/2 hour")),
        ("f", 4, ""),
    ], "file_name string, line_no int, line string")
    rows = {r.line_no: r for r in with_delay_minutes(decode_incidents(lines)).collect()}
    assert set(rows) == {1, 3}
    assert rows[1].reason == "Heavy Traffic" and rows[1].area is None and rows[1].delay_minutes is None
    assert rows[3].delay_minutes == 90.0


def test_quarantine_reasons(spark):
    lines = spark.createDataFrame([
        ("f", 1, "School_Year;Incident_Id"),
        ("f", 2, feed_line("2017-09-01T06:13:53.000", delay="n/a")),
        ("f", 3, feed_line("2017-09-01T06:13:53.000", delay="15")),
        ("f", 4, "a;b;c;d;e;r;s;2017-09-01T06:13:53.000;x;y"),
        ("f", 5, ""),
    ], "file_name string, line_no int, line string")
    got = {r.line_no: r.reason for r in quarantine_reasons(lines).collect()}
    assert got == {1: "no_time", 2: "no_delay", 4: "no_delay", 5: "no_time"}
