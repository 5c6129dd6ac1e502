"""Stored tables and codecs: upserted report, refreshed partials, JSON
payloads and topic keys.  Feed lines and payloads here are made up."""

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from tardy.operators.decode import decode_incidents, with_delay_minutes
from tardy.plans import jobs
from tardy.plans import tables as T
from tardy.sources import json_codec, topics

from feed_rows import feed_line

UTC = datetime.timezone.utc


def test_upserted_table_ends_equal_to_the_batch_report(spark, odd_dir):
    upserted = jobs.upsert_area_delay_daily(spark, odd_dir, files_per_load=40)
    labels = [r.window_label for r in upserted.select("window_label").collect()]
    assert len(labels) == len(set(labels))
    batch = jobs.area_delay_daily(spark, odd_dir)
    assert upserted.select("window_label", "line").exceptAll(batch.select("window_label", "line")).count() == 0
    assert batch.select("window_label", "line").exceptAll(upserted.select("window_label", "line")).count() == 0


def test_refresh_area_partials_adds_new_incidents_to_stored_sums(spark):
    day = datetime.datetime(2024, 1, 1, 4, tzinfo=UTC)
    partials = spark.createDataFrame(
        [(0, "area_delay", "day", day, None, "a", 30.0, 2),
         (0, "area_delay", "day", day, None, "a", 30.0, 2),   # stored twice: counts once
         (1, "area_delay", "day", day, None, "", 5.0, 1),
         (1, "area_delay", "week", day, None, "a", 99.0, 9),  # other grain: ignored
         (1, "reason_count", "day", day, "am", "a", None, 4)],
        "load_id bigint, report string, grain string, window_start timestamp, slot string, "
        "group_key string, total double, n bigint")
    lines = spark.createDataFrame(
        [("f", 1, feed_line("2024-01-01T10:00:00.000", area="a", delay="10")),
         ("f", 2, feed_line("2024-01-01T10:00:00.000", area="a", delay="10")),
         ("f", 3, feed_line("2024-01-02T03:59:59.999", area="b", delay="1 hour")),
         ("f", 4, feed_line("2024-01-02T04:00:00.000", area="a", delay="n/a"))],
        "file_name string, line_no int, line string")
    incidents = with_delay_minutes(decode_incidents(lines))
    out = T.refresh_area_partials(partials, incidents, tempfile.mkdtemp(prefix="partials-"))
    got = {(r.area, r.n, r.total_minutes, r.mean_minutes) for r in out.collect()}
    assert got == {("a", 4, 50.0, 12.5), ("", 1, 5.0, 5.0), ("b", 1, 60.0, 60.0)}
    assert {r.window_start for r in out.collect()} == {day.replace(tzinfo=None)}


def test_json_payloads_round_trip(spark):
    rows = spark.createDataFrame(
        [(1, datetime.datetime(2024, 1, 1, 10, 0, 0, 123000), 12.5, "Bronx", "Other", "Acme"),
         (2, datetime.datetime(1969, 12, 31, 23, 59, 59), None, None, "", "x;y"),
         (3, datetime.datetime(2024, 3, 10, 7, 0), 0.0, "", None, None)],
        "id int, event_time timestamp, delay_minutes double, area string, reason string, "
        "company string")
    encoded = json_codec.encode_incidents(rows, keep=("id",))
    decoded = json_codec.decode_incidents(encoded, keep=("id",))
    cols = ["id", "event_time", "delay_minutes", "area", "reason", "company"]
    assert sorted(decoded.select(*cols).collect()) == sorted(rows.select(*cols).collect())


def test_topic_keys_round_trip(spark):
    values = [0, 1, -1, 1_704_103_200_000, -62_135_596_800_000,
              9_223_372_036_854_775_807, -9_223_372_036_854_775_808]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    back = df.select("v", topics.key_to_long(topics.long_to_key(F.col("v"))).alias("w"))
    assert all(r.v == r.w for r in back.collect())
    short = spark.createDataFrame([(bytearray(b"\x01\x02"),), (None,)], "k binary")
    assert [r.w for r in short.select(topics.key_to_long(F.col("k")).alias("w")).collect()] == [None, None]


def test_archive_keeps_each_fixed_topic_in_offset_order(spark):
    from tardy.plans.exchange import archive_folder, archive_topics

    # Made-up report records, offsets out of order, with one calendar topic.
    rows = [(f"{topics.FIXED_OUTPUT_PREFIX}-query1_daily", o, bytearray(f"d{o:03d}", "utf-8"))
            for o in (5, 1, 3, 2, 4)]
    rows += [(f"{topics.FIXED_OUTPUT_PREFIX}-query2_weekly", o, bytearray(f"w{o:03d}", "utf-8"))
             for o in (2, 0, 1)]
    rows += [(f"{topics.CALENDAR_OUTPUT_PREFIX}-query1_daily", 0, bytearray(b"c"))]
    records = spark.createDataFrame(rows, "topic string, offset bigint, value binary")
    folder = tempfile.mkdtemp(prefix="archive-")
    out = archive_topics(records, folder, print_calendar=False)
    assert out.count() == 8
    daily = archive_folder(folder, f"{topics.FIXED_OUTPUT_PREFIX}-query1_daily")
    import glob

    lines = []
    for part in sorted(glob.glob(os.path.join(daily, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    assert lines == ["d001", "d002", "d003", "d004", "d005"]
