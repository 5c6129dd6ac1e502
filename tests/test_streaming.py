"""Streaming reports: late lines, grace, closing and restarts.

Each step is one feed file written here (made-up rows), processed as one
micro-batch in file order.
"""

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.readwriter import DataFrameWriter

from tardy.operators.decode import decode_incidents, with_delay_minutes
from tardy.plans import reports as R
from tardy.sources.feed import stream_feed_files, with_rows
from tardy.streaming import incremental
from tardy.streaming.incremental import IncrementalReport, read_emitted, run_incremental
from tardy.streaming.jobs import run_report_stream

from feed_rows import feed_line

HEADER = "School_Year;Incident_Id;Run_Type;Bus_No;Route_Code;Reason;Schools_Served;Occurred_On"


def write_feed(steps):
    """One feed file per step under feed/<week>/, with increasing file times."""
    root = tempfile.mkdtemp(prefix="feed-")
    for i, rows in enumerate(steps):
        path = os.path.join(root, "feed", "2024-01-01", f"incidents-{i:05d}.csv")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join([HEADER] + [feed_line(*r) for r in rows]) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return root


def run(spark, root, name, profile, grace=None):
    out, checkpoint = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ck-")
    report = IncrementalReport(name, profile, grace=grace)
    run_incremental(stream_feed_files(spark, root), {name: report}, out, checkpoint)
    return read_emitted(spark, out, name, report.family), out, checkpoint


def test_calendar_day_without_grace(spark):
    steps = [[("2024-01-01T10:00:00.000", "Other", "x", "a"), ("2024-01-01T12:00:00.000", "Other", "x", "b")],
             [("2024-01-01T05:00:00.000", "Other", "x", "b")],
             [("2024-01-02T00:00:00.000", "Other", "x", "a")],
             [("2024-01-01T06:00:00.000", "Other", "x", "z")]]
    out, _, _ = run(spark, write_feed(steps), "query3_daily", "calendar", grace=0)
    assert [r.line for r in out.collect()] == ["2024/01/01;b;0.4;a;0.2"]


def test_month_with_twenty_day_grace(spark):
    steps = [[("2024-01-01T10:00:00.000", "Other", "a", "c", "10"),
              ("2024-01-31T23:59:59.999", "Other", "a", "c", "20")],
             [("2024-02-01T00:00:00.000", "Other", "a", "c", "10"),
              ("2024-02-20T23:59:59.000", "Other", "a", "c", "20")],
             [("2024-01-05T00:00:00.000", "Other", "b", "c", "5"),
              ("2024-01-06T00:00:00.000", "Other", "a", "c", "60")],
             [("2024-02-21T00:00:00.000", "Other", "a", "c", "30")],
             [("2024-01-07T00:00:00.000", "Other", "z", "c", "1")],
             [("2024-06-01T00:00:00.000", "Other", "a", "c", "1000")]]
    out, _, _ = run(spark, write_feed(steps), "query1_monthly", "calendar")
    assert sorted(r.line for r in out.collect()) == ["2024/01/01;a;30.0;b;5.0", "2024/02/01;a;20.0"]


def test_unreadable_delays_still_advance_the_watermark(spark):
    # The second step has only an unreadable delay, yet it closes the first day.
    steps = [[("2024-01-01T10:00:00.000", "Other", "a", "c", "10")],
             [("2024-01-03T10:00:00.000", "Other", "a", "c", "n/a")],
             [("2024-01-01T11:00:00.000", "Other", "a", "c", "50")]]
    out, _, _ = run(spark, write_feed(steps), "query1_daily", "fixed")
    assert [r.line for r in out.collect()] == ["2024/01/01;a;10.0"]


def _daily_steps():
    days = [f"2024-01-{d:02d}" for d in range(1, 15)]
    return [[(f"{d}T{h:02d}:00:00.000", "Heavy Traffic", "a" if h % 2 else "b", "c", str(h))
             for h in (6, 9, 13)] for d in days]


def test_closed_windows_equal_batch(spark):
    steps = _daily_steps()
    root = write_feed(steps)
    out, _, _ = run(spark, root, "query2_daily", "fixed")
    lines = spark.createDataFrame([(f"s{i}", j, feed_line(*r)) for i, rows in enumerate(steps)
                                   for j, r in enumerate(rows)], "file_name string, line_no int, line string")
    batch = R.reason_ranking_report(with_delay_minutes(decode_incidents(lines)), "day")
    closed = sorted(r.line for r in batch.collect())[:-1]
    assert sorted(r.line for r in out.collect()) == closed


def test_windows_stay_whole_when_their_changes_are_merged(spark, monkeypatch):
    monkeypatch.setattr(incremental, "BATCHES_PER_MERGE", 3)
    steps = _daily_steps()
    root = write_feed(steps)
    out_dir, checkpoint = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ck-")
    for stop in (4, None):
        out = run_report_stream(spark, root, "query1_weekly", out_dir, checkpoint, stop_after_batches=stop)
    lines = spark.createDataFrame([("s", 0, feed_line(*r)) for rows in steps for r in rows],
                                  "file_name string, line_no int, line string")
    batch = R.area_delay_report(with_delay_minutes(decode_incidents(lines)), "week")
    assert sorted(r.line for r in out.collect()) == sorted(r.line for r in batch.collect())[:-1] != []


def test_a_batch_stores_only_the_windows_that_it_touches(spark):
    many = [("2024-01-01T10:00:00.000", "Other", f"area {i}", "c", "10") for i in range(50)]
    _, out, _ = run(spark, write_feed([many, [("2024-01-02T10:00:00.000", "Other", "area 7", "c", "20")]]),
                    "query1_monthly", "fixed")
    sizes = [spark.read.parquet(os.path.join(out, "state", f"slot={batch}")).count() for batch in (0, 1)]
    assert sizes == [50, 1]


def test_restart_delivers_each_window_once(spark):
    root = write_feed(_daily_steps())
    out_dir, checkpoint = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ck-")
    for stop in (3, 8, None):
        out = run_report_stream(spark, root, "query1_daily", out_dir, checkpoint,
                                stop_after_batches=stop)
    labels = [r.window_label for r in out.collect()]
    assert len(labels) == len(set(labels)) == 13


def test_results_do_not_depend_on_files_per_trigger(spark):
    # Each line is judged against the files before its own, also when one
    # micro-batch reads several files.
    steps = [[("2024-01-01T10:00:00.000", "Other", "a", "c", "10"),
              ("2024-01-31T23:59:59.999", "Other", "a", "c", "20")],
             [("2024-02-01T00:00:00.000", "Other", "a", "c", "10"),
              ("2024-02-20T23:59:59.000", "Other", "a", "c", "20")],
             [("2024-01-05T00:00:00.000", "Other", "b", "c", "5"),
              ("2024-01-06T00:00:00.000", "Other", "a", "c", "60")],
             [("2024-02-21T00:00:00.000", "Other", "a", "c", "30")],
             [("2024-01-07T00:00:00.000", "Other", "z", "c", "1")],
             [("2024-06-01T00:00:00.000", "Other", "a", "c", "1000")]]
    root = write_feed(steps)
    for per_trigger in (2, 4, 6):
        out, checkpoint = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ck-")
        report = IncrementalReport("query1_monthly", "calendar")
        run_incremental(stream_feed_files(spark, root, files_per_trigger=per_trigger),
                        {"query1_monthly": report}, out, checkpoint)
        emitted = read_emitted(spark, out, "query1_monthly", "area")
        assert sorted(r.line for r in emitted.collect()) == [
            "2024/01/01;a;30.0;b;5.0", "2024/02/01;a;20.0"], per_trigger


@pytest.mark.parametrize("failing", ["state", "out"])
def test_a_batch_that_fails_halfway_is_replayed(spark, monkeypatch, failing):
    """The second of four micro-batches stops while it writes one of its tables, or right after."""
    steps = [[(f"2024-01-0{day}T10:00:00.000", "Other", "a", "c", "10"), (f"2024-01-0{day}T11:00:00.000", "Other", "b", "c", str(day))]
             for day in (1, 2, 3, 5)]
    root = write_feed(steps)
    whole, *_ = run(spark, root, "query1_daily", "fixed")
    out, checkpoint = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ck-")
    write, writes = DataFrameWriter.parquet, []

    def fail_once(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        if failing in path[len(out):]:
            writes.append(path)
            if len(writes) == 2 + (failing == "out"):  # the empty table comes first
                raise InterruptedError("stopped for the test")

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_once)
    resume = lambda: run_report_stream(spark, root, "query1_daily", out, checkpoint)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        resume()
    emitted = resume().collect()
    assert sorted(r.line for r in emitted) == sorted(r.line for r in whole.collect()) and len(emitted) == 3


def test_incidents_of_a_large_file_stay_apart_when_steps_are_compared(spark):
    rows = spark.createDataFrame([("feed", 1, 5), ("feed", 2, 3), ("feed", 2, 9)], "source string, block int, at int")
    incidents = rows.selectExpr("source", "block", "timestamp_micros(at) as event_time")
    before = spark.createDataFrame([("feed", 4)], incremental.PROGRESS)
    levels = incremental.with_level(incidents, before, 1)
    assert sorted((r.block, r.level) for r in levels.collect()) == [(1, 4), (2, 5), (2, 5)]
    # A join that sorts would bring all incidents of a file into one task.
    plan = levels._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin [source" in plan and not any(
        "SortMergeJoin" in line and "block" in line for line in plan.splitlines())


def test_event_times_of_a_micro_batch_are_compared_in_one_read(spark, tmp_path):
    def batch(*rows):
        return spark.createDataFrame([(source, block, block, feed_line(f"2024-01-01T{hour:02d}:00:00.000"))
                                      for source, block, hour in rows], "source string, block long, place long, line string")

    def hours(rows):
        return {r.source: r.latest // 3_600_000_000 % 24 for r in rows.collect()}

    *_, after = incremental.take_in(batch(("0", 1, 5), ("1", 1, 7)), str(tmp_path), 0)
    assert hours(after) == {"0": 5, "1": 7}
    incidents, blocks, before, after = incremental.take_in(batch(("0", 2, 9), ("0", 3, 8)), str(tmp_path), 1)
    # A source without new incidents keeps its time.
    assert hours(before) == {"0": 5, "1": 7} and hours(after) == {"0": 9, "1": 7}
    levels = incremental.with_level(incidents.drop("place"), before, 3_600_000_000, blocks)
    assert sorted((r.block, r.level // 3_600_000_000 % 24) for r in levels.collect()) == [(2, 5), (3, 9)]
    plan = levels._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and "delay_minutes#" in line for line in plan.splitlines()) == 1


def test_late_lines_are_numbered_without_reading_the_feed_again(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def read(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    # Two parts of a file; lines without a time count too.
    rows = [("a.csv", 1, 0, HEADER), ("a.csv", 1, 0, feed_line("2024-01-03T10:00:00.000")), ("a.csv", 1, 900, ""),
            ("a.csv", 1, 900, feed_line("2024-01-03T11:00:00.000")), ("b.csv", 2, 0, feed_line("2024-01-01T10:00:00.000"))]
    schema = "file_name string, arrived int, part long, line string"
    lines = spark.createDataFrame(rows, schema).coalesce(1).mapInArrow(read, schema)
    incidents, blocks, before, _ = incremental.take_in(incremental.in_steps(with_rows(lines)), str(tmp_path), 0)
    assert sorted((r.file_name, r.line_no) for r in incidents.collect()) == [("a.csv", 2), ("a.csv", 4), ("b.csv", 1)]
    late = incremental.late_lines(incremental.with_level(incidents, before, 1, blocks), [IncrementalReport("query1_daily")])
    assert [(r.file_name, r.line_no, r.window_label) for r in late.collect()] == [("b.csv", 1, "2024/01/01")]
    assert reads.value == len(rows)
