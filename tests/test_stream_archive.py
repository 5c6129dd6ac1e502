"""Streams that append to a table or an archive, with stops and repeated records (all rows are made up)."""

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.readwriter import DataFrameWriter

from tardy.sources.topics import FIXED_INPUT_TOPIC
from tardy.streaming.jobs import run_archive_stream, run_late_lines_stream, run_normalize_stream, run_topic_reports_stream

from feed_rows import feed_line

SENT = "topic string, partition int, offset long, value binary, headers array<struct<key:string,value:binary>>"


def folders(*names):
    return [tempfile.mkdtemp(prefix=f"{name}-") for name in names]


def feed(files):
    root, = folders("feed")
    for i, times in enumerate(files):
        path = os.path.join(root, f"incidents-{i}.csv")
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(feed_line(time, delay=delay) + "\n" for time, delay in times))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return root


def test_late_lines_survive_a_failed_batch(spark, monkeypatch):
    root = feed([[("2024-01-01T10:00:00.000", "5")], [("2024-01-03T04:00:00.000", "5"), ("2024-01-01T04:00:00.000", "5")],
                 [("2024-01-02T03:59:59.999", "n/a"), ("2024-01-01T11:00:00.000", "7")], [("2024-01-01T12:00:00.000", "7")]])
    out, checkpoint = folders("late", "checkpoint")
    write, writes = DataFrameWriter.parquet, []

    def fail_once(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        if path.endswith("/late"):
            writes.append(path)
            if len(writes) == 4:  # the empty table comes first
                raise InterruptedError("stopped for the test")

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_once)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_late_lines_stream(spark, root, out, checkpoint)
    late = run_late_lines_stream(spark, root, out, checkpoint).where("profile = 'fixed' and report like '%daily'").collect()
    day = 86_400_000
    # The first window ended on 2 January at 04:00; lines without minutes matter only to the reasons.
    assert sorted((r.report, r.file_name, r.line_no, r.window_label, r.late_ms) for r in late) == sorted(
        [("query2_daily", "incidents-2.csv", 1, "2024/01/01", day)]
        + [(f"query{q}_daily", f"incidents-{file}.csv", line, "2024/01/01", day) for q in (1, 2, 3) for file, line in ((2, 2), (3, 1))])


def test_streamed_lines_are_numbered_across_parts_of_a_file(spark):
    root = feed([[("2024-01-01T10:00:00.000", str(i)) for i in range(500)], [("2024-01-01T10:00:00.000", "7")]])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = run_normalize_stream(spark, root, *folders("sink", "checkpoint"), files_per_trigger=2).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.file_name, r.line_no, r.delay_minutes) for r in rows) == [
        ("incidents-0.csv", i + 1, float(i)) for i in range(500)] + [("incidents-1.csv", 1, 7.0)]


def test_reports_sent_again_are_archived_once(spark):
    lines = [feed_line(f"2024-01-{day:02d}T10:00:00.000", delay=str(day)) for day in range(1, 5)]
    records = spark.createDataFrame([(FIXED_INPUT_TOPIC, 0, i, None, line.encode(), None) for i, line in enumerate(lines)],
                                    "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    source, sent, reports, checkpoint, archive, archived = folders("in", "sent", "reports", "checkpoint", "archive", "archived")
    records.write.mode("overwrite").parquet(source)
    fail = [True]

    def deliver(out):
        out.selectExpr("topic", "0 partition", "0L offset", "value", "headers").write.mode("append").parquet(sent)
        if fail.pop():
            raise InterruptedError("stopped for the test")

    def publish():
        run_topic_reports_stream(spark.readStream.schema(records.schema).parquet(source), FIXED_INPUT_TOPIC, 1, "fixed",
                                 reports, checkpoint, deliver)

    def store():
        rows = run_archive_stream(spark.readStream.schema(SENT).parquet(sent), archive, archived).collect()
        return sorted(r.line for r in rows if r.destination.endswith("query1-daily"))

    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        publish()
    expected = [f"2024/01/0{day};Bronx;{day}.0" for day in (1, 2, 3)]
    assert store() == expected
    fail.append(False)
    publish()
    assert spark.read.parquet(sent).where("topic like '%query1-daily'").count() == 6
    assert store() == expected
    # A correction counts even if its text is the same; so does every record without headers.
    topic, value = "flink-output-topic-query1-daily", expected[0].encode()
    headers = [("sending", b"1"), ("window", b"fixed/query1_daily/2024/01/01")]
    spark.createDataFrame([(topic, 0, 7, value, headers), (topic, 0, 8, value, headers), (topic, 0, 9, value, None),
                           (topic, 0, 10, value, None), ("kafka-streams-output-topic-query1-daily", 0, 1, value, None)],
                          SENT).write.mode("append").parquet(sent)
    assert store() == sorted(expected + expected[:1] * 3)
