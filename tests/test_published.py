"""Published report lines read back and reconciled, and reports streamed from a topic.
All records are made up for the tests."""

import tempfile
from datetime import datetime

from feed_rows import feed_line
from tardy.plans.published import changed_versions, load_report_lines, reconcile_reports
from tardy.streaming.jobs import read_published, run_topic_reports_stream

RECORD = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, timestamp_type int"
AREAS, REASONS = "flink-output-topic-query1-daily", "kafka-streams-output-topic-query2-weekly"


def record(topic, offset, value, hour=1, partition=0):
    return topic, partition, offset, None, value, datetime(2024, 1, 1, hour), 0


def test_newest_lines_become_typed_rows(spark):
    rows = [record(AREAS, 0, b"2024/01/01;a;1.5"), record(AREAS, 1, b'2024/01/01;"b;c";2.0;;3.25'),
            record(AREAS, 2, b"2024/01/02;a;1.0", hour=3), record(AREAS, 3, b"2024/01/02;z;9.0", hour=2),
            record(AREAS, 4, b"2024/01/03;a;1.0"), record(AREAS, 5, b"2024/01/03"),
            record(REASONS, 0, b"2024/01/01;05:00-11:59;[x, y,];12:00-19:00;[]"), record("other", 0, b"2024/01/01;a;1.0")]
    broken = [b"2024/01/01;a", b"2024/01/01;a;x", b"2024/02/30;a;1.0", b"2024/01/01;\xff;1.0", b"", b"2024/01/01\n;a;1.0"]
    rows += [record(AREAS, 10 + i, value, hour=9) for i, value in enumerate(broken)]
    rows += [record(REASONS, 10, b"2024/01/01;05:00-11:59;[x;12:00-19:00;[]", hour=9)]
    folder = tempfile.mkdtemp(prefix="published-")
    for _ in range(2):  # a second run replaces the first
        got = load_report_lines(spark.createDataFrame(rows, RECORD), folder)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (AREAS, "2024/01/01", None, 1, '"b;c"', 2.0), (AREAS, "2024/01/01", None, 2, "", 3.25),
        (AREAS, "2024/01/02", None, 1, "a", 1.0),
        (REASONS, "2024/01/01", "am", 1, "x", None), (REASONS, "2024/01/01", "am", 2, " y", None),
        (REASONS, "2024/01/01", "am", 3, "", None)], key=str)
    assert spark.read.parquet(folder + "/set_aside").count() == 7


def test_only_other_figures_are_a_change(spark):
    lists = "2024/01/01;05:00-11:59;[{}];12:00-19:00;[]"
    companies = AREAS.replace("query1", "query3")
    rows = [record(AREAS, n, value, hour) for n, (hour, value) in enumerate([
        (1, b"2024/01/01;a;1.5;b;2.0"), (1, b"2024/01/01;a;1.5;b;2.0"), (2, b"2024/01/01;b;2;a;1.50"), (3, b"no line"),
        (4, b"2024/01/01;b;2.0;a;1.5;a;1.5"), (5, b"2024/01/01"), (0, b"2024/01/01;A;1.5;b;2.0"), (9, b"2024/01/02;a;1.0")])]
    rows += [record(companies, n, value, n) for n, value in enumerate([b"2024/01/01;a;1.0;b;1.0", b"2024/01/01;b;1.0;a;1.0"])]
    rows += [record(REASONS, n, lists.format(names).encode(), n) for n, names in enumerate(["x,y", "x,y", "y,x", "y,x,"])]
    got = changed_versions(spark.createDataFrame(rows, RECORD))
    assert sorted((r.topic, r.version, r.changed_at.hour, r.old_line, r.new_line) for r in got.collect()) == sorted([
        (AREAS, 2, 1, "2024/01/01;A;1.5;b;2.0", "2024/01/01;a;1.5;b;2.0"),
        (AREAS, 5, 4, "2024/01/01;b;2;a;1.50", "2024/01/01;b;2.0;a;1.5;a;1.5"), (AREAS, 6, 5, "2024/01/01;b;2.0;a;1.5;a;1.5", "2024/01/01"),
        (companies, 2, 1, "2024/01/01;a;1.0;b;1.0", "2024/01/01;b;1.0;a;1.0"),
        (REASONS, 3, 2, lists.format("x,y"), lists.format("y,x")), (REASONS, 4, 3, lists.format("y,x"), lists.format("y,x,"))])


def test_late_lines_show_in_the_reconciliation(spark):
    schema = "profile string, report string, window_label string, line string"
    streamed = spark.createDataFrame([("fixed", "r", "1", "a"), ("fixed", "r", "2", "b")], schema)
    recomputed = spark.createDataFrame([("fixed", "r", "1", "a"), ("fixed", "r", "2", "c"), ("calendar", "r", "1", "a")], schema)
    got = sorted((r.profile, r.window_label, r.status, r.streamed_line) for r in reconcile_reports(streamed, recomputed).collect())
    assert got == [("calendar", "1", "missing", None), ("fixed", "1", "same", "a"), ("fixed", "2", "changed", "b")]


def test_windows_close_when_all_partitions_have_passed(spark):
    def line(day, area, hour=10):
        return feed_line(f"2024-01-{day:02d}T{hour}:00:00.000", area=area).encode()

    # Partition 0 passes the first day at offset 1, so its third record is late; partition 1
    # passes it later and its early record still counts.
    steps = [[record("flink-topic", 0, line(1, "a")), record("flink-topic", 1, line(3, "a")),
              record("flink-topic", 2, line(1, "late")), record("other", 0, line(9, "x"))],
             [record("flink-topic", 0, line(1, "b"), partition=1), record("flink-topic", 3, line(1, "late", 11))],
             [record("flink-topic", 1, line(2, "b", 12), partition=1)]]
    expected = {b"2024/01/01;a;10.0;b;10.0"}
    folder = lambda: tempfile.mkdtemp(prefix="topic-")
    for batches in (steps, [sum(steps, [])]):
        source, root, checkpoint = folder(), folder(), folder()
        for n, batch in enumerate(batches):
            spark.createDataFrame(batch, RECORD).coalesce(1).write.mode("append").parquet(source)
            stream = spark.readStream.schema(RECORD).parquet(source)
            run_topic_reports_stream(stream, "flink-topic", 2, "fixed", root, checkpoint)
            published = read_published(spark, root).where("topic = 'flink-output-topic-query1-daily'").collect()
            assert {bytes(r.value) for r in published} == (expected if n + 1 == len(batches) else set())
            assert len(published) == (n + 1 == len(batches))
