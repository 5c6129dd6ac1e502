"""Topic records and merged partials against rows worked out by hand (all made
up), and the amount of work in the plans of single reports."""

from datetime import datetime

import pytest

from feed_rows import feed_line
from tardy.operators.aggregates import merge_partials
from tardy.operators.decode import decode_incidents, quarantine_reasons, with_delay_minutes
from tardy.plans.reports import build_report
from tardy.sources.topics import incident_records, report_records, topic_lines


def test_each_line_goes_to_both_input_topics(spark):
    at = datetime(1970, 1, 1, 0, 0, 1)
    lines = spark.createDataFrame([("a", 1, "é;x", at)], "file_name string, line_no int, line string, event_time timestamp")
    got = sorted(map(tuple, incident_records(lines).select("topic", "key", "value", "timestamp").collect()))
    assert got == [("flink-topic", None, "é;x".encode(), None),
                   ("kafka-streams-topic", bytearray(b"\0\0\0\0\0\0\x03\xe8"), "é;x".encode(), at)]


def test_records_with_broken_text_and_short_keys(spark):
    rows = [("t", 0, 0, b"\xff" * 8, b"a\xffb"), ("t", 0, 1, b"\x01", b"c"), ("t", 0, 2, None, b""), ("u", 0, 0, None, b"d")]
    records = spark.createDataFrame([(*r, None) for r in rows],
                                    "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    got = sorted((r.offset, r.event_key, r.line) for r in topic_lines(records, "t").collect())
    assert got == [(0, -1, "a�b"), (1, None, "c"), (2, None, "")]


def test_report_lines_go_to_the_topic_of_their_report(spark):
    fixed = spark.createDataFrame([("query1_daily", "l1")], "report string, line string")
    calendar = spark.createDataFrame([("query3_weekly", "l2", "5/2024")], "report string, line string, period_key string")
    got = sorted(map(tuple, report_records(fixed, calendar).select("topic", "key", "value").collect()))
    assert got == [("flink-output-topic-query1-daily", None, b"l1"),
                   ("kafka-streams-output-topic-query3-weekly", b"5/2024", b"l2")]


def test_partials_of_several_loads_add_up(spark):
    day = datetime(2024, 1, 1, 4)
    rows = [(1, "area_delay", "day", day, None, "x", 10.5, 2), (1, "area_delay", "day", day, None, "x", 10.5, 2),
            (2, "area_delay", "day", day, None, "x", 35 / 3, 1), (2, "reason_count", "day", day, "am", "x", None, 4),
            (3, "company_score", "day", day, None, "x", 0.1, 1), (4, "company_score", "day", day, None, "x", 0.2, 1)]
    partials = spark.createDataFrame(rows, "load_id long, report string, grain string, window_start timestamp, slot string, "
                                           "group_key string, total double, n long")
    got = {r.report: (r.total, r.n, r["mean"], r.loads) for r in merge_partials(partials).collect()}
    assert got == {"area_delay": (pytest.approx(10.5 + 35 / 3), 3, pytest.approx((10.5 + 35 / 3) / 3), 2),
                   "reason_count": (None, 4, None, 1), "company_score": (0.3, 2, None, 2)}


def test_delay_text_is_parsed_once(spark):
    lines = spark.createDataFrame([("a", 1, feed_line("2024-01-01T10:00:00.000"))], "file_name string, line_no int, line string")
    incidents = with_delay_minutes(decode_incidents(lines))
    for frame in (quarantine_reasons(lines), build_report(incidents, "query1_daily"), build_report(incidents, "query3_weekly")):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("aggregate(") == 1


def test_totals_past_the_range_of_decimals(spark):
    rows = [(n, "area_delay", "day", None, None, key, total, 1) for key, totals in {
        "a": [5.5e20, 0.5], "b": [1e30, 1.0], "c": [9e28, 9e28], "d": [None, 2.5]}.items() for n, total in enumerate(totals)]
    partials = spark.createDataFrame(rows, "load_id long, report string, grain string, window_start timestamp, slot string, "
                                     "group_key string, total double, n long")
    got = {r.group_key: (r.total, r["mean"]) for r in merge_partials(partials).collect()}
    assert got == {"a": (5.5e20, 2.75e20), "b": (1e30, 5e29), "c": (1.8e29, 9e28), "d": (2.5, 1.25)}
