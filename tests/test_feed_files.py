"""Feed files, stored report lines and payloads with unusual content (all made up)."""

import pytest

from feed_rows import feed_line
from tardy.plans.tables import upsert_loads
from tardy.sources.feed import read_feed_files, read_ranges, skipped_files, with_line_numbers
from tardy.sources.json_codec import decode_incidents
from tardy.sources.report_files import save_report_lines
from tardy.streaming.jobs import run_all_reports_stream


def test_lines_are_numbered_across_the_parts_of_a_file(spark, tmp_path):
    folder = tmp_path / "a week"
    folder.mkdir()
    long = [f"line {n};é" * 5 for n in range(400)]
    (folder / "b+c d.csv").write_text("\n".join(long) + "\n", encoding="utf-8")
    (tmp_path / "flat").write_bytes(b"first\r\n\nlast")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000b")
    try:
        rows = read_feed_files(spark, str(tmp_path)).collect()
        one = read_feed_files(spark, f"file:{tmp_path}/flat").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {(r.file_name, r.line_no): r.line for r in rows}
    assert got == {("a week/b+c d.csv", n): line for n, line in enumerate(long, 1)} | {
        ("flat", 1): "first\r", ("flat", 2): "", ("flat", 3): "last"}
    assert {(r.file_name, r.line_no) for r in one} == {("flat", 1), ("flat", 2), ("flat", 3)}


def test_repeated_slashes_of_a_root_are_no_part_of_file_names(spark, tmp_path):
    for week in ("1", "2"):
        (tmp_path / "feed" / week).mkdir(parents=True)
        (tmp_path / "feed" / week / "a.csv").write_text("x\ny\n")
    for root in (f"//{tmp_path}/feed", f"{tmp_path}//feed//"):
        assert sorted((r.file_name, r.line_no) for r in read_feed_files(spark, root).collect()) == [
            ("1/a.csv", 1), ("1/a.csv", 2), ("2/a.csv", 1), ("2/a.csv", 2)]


@pytest.mark.parametrize("range_bytes", [1, 7, 1000])
def test_files_that_spark_skips_are_read_in_ranges(spark, tmp_path, range_bytes):
    long = ["", "é\r", *[f"line {n}" * (n % 4) for n in range(60)], "last"]
    names = ["_b.csv", "deep/er/.c d.csv", "_week/e.csv", "deep/_.f"]
    for name in ["a.csv", "deep/er/g.csv", *names]:
        (tmp_path / name).parent.mkdir(exist_ok=True, parents=True)
        (tmp_path / name).write_text("\n".join(long) + "\n" * (name != "a.csv"), encoding="utf-8")
    (tmp_path / "_empty").touch()
    found = skipped_files(spark, str(tmp_path))
    assert sorted(name for _, name, _ in found) == sorted([*names, "_empty"])
    parts = {}
    for r in read_ranges(spark, found, range_bytes).orderBy("file_name", "part", "row").collect():
        parts.setdefault(r.file_name, []).append(r.line)
    assert parts == {name: long for name in names}
    whole = {(r.file_name, r.line_no, r.line) for r in read_feed_files(spark, str(tmp_path)).collect()}
    assert whole == {(name, n, line) for name in ["a.csv", "deep/er/g.csv", *names] for n, line in enumerate(long, 1)}
    assert read_feed_files(spark, f"{tmp_path}/_b.csv").count() == len(long)


def test_only_a_root_without_files_is_an_error(spark, tmp_path):
    (tmp_path / "one").mkdir()
    (tmp_path / "one" / "empty.csv").touch()
    assert read_feed_files(spark, f"{tmp_path}/one").count() == 0
    with pytest.raises(FileNotFoundError):
        read_feed_files(spark, f"{tmp_path}/_none")


def test_folder_without_lines_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_feed_files(spark, str(tmp_path))


@pytest.mark.parametrize("payload", ["", " ", '{"eventTime":1} xyz', '{"eventTime":1},{"eventTime":2}', "{",
                                     "{'eventTime':1}", '{"delay":NaN}', "null", "[]", "7"])
def test_payload_that_is_not_one_object_fails(spark, payload):
    with pytest.raises(Exception):
        decode_incidents(spark.createDataFrame([(payload,)], "payload string")).collect()


def test_second_run_replaces_report_lines_with_carriage_returns(spark, tmp_path):
    for line in ("2024/01/01;old;1.0", "2024/01/01;a\rb;1.0"):
        reports = spark.createDataFrame([("query1_daily", "2024/01/01", line)], "report string, window_label string, line string")
        stored = save_report_lines(reports, str(tmp_path / "out")).collect()
        assert [tuple(r) for r in stored] == [("query1_daily", "2024/01/01", line)]


def test_stream_that_closes_no_month_gives_the_other_reports(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    for day in (1, 2, 3):
        (tmp_path / "feed" / f"{day}.csv").write_text(feed_line(f"2024-01-0{day}T10:00:00.000") + "\n")
    out = run_all_reports_stream(spark, str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "state"))
    assert {r.report for r in out.select("report").distinct().collect()} == {"query1_daily", "query2_daily", "query3_daily"}


def test_first_load_with_only_a_header(spark, tmp_path):
    lines = spark.createDataFrame([("a", 1, "School_Year;Incident_Id"), ("b", 1, feed_line("2024-01-01T10:00:00.000"))],
                                  "file_name string, line_no int, line string")
    assert upsert_loads(lines, str(tmp_path / "one"), [["a"]]).count() == 0
    assert [r.line for r in upsert_loads(lines, str(tmp_path / "two"), [["a"], ["b"]]).collect()] == ["2024/01/01;Bronx;10.0"]


def test_latest_revision_of_each_incident(spark):
    from tardy.operators.decode import latest_revisions

    def line(incident, delay, updated):
        fields = feed_line("2024-01-01T10:00:00.000", delay=delay).split(";") + [""] * 9
        fields[1], fields[18] = incident, updated
        return ";".join(fields)

    rows = [("a", 1, line("7", "10", "2024-01-02T00:00:00.000")), ("a", 2, line("7", "20", "N/A")),
            ("b", 1, line("7", "???", "2024-01-02T00:00:00.000")), ("b", 2, line("", "5", "")), ("b", 3, line("", "5", ""))]
    got = latest_revisions(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    assert {(r.incident_id, r.file_name, r.line_no, r.delay_minutes) for r in got.collect()} == {
        ("7", "b", 1, None), ("", "b", 2, 5.0), ("", "b", 3, 5.0)}


def test_lines_are_numbered_where_they_were_read(spark):
    parts = spark.createDataFrame([("a.csv", 9, 7, "z"), ("a.csv", 0, 3, "x"), ("a.csv", 0, 4, "y")],
                                  "file_name string, part long, row long, line string")
    numbered = with_line_numbers(parts)
    assert sorted((r.line_no, r.line) for r in numbered.collect()) == [(1, "x"), (2, "y"), (3, "z")]
    assert "SortMergeJoin" not in numbered._jdf.queryExecution().sparkPlan().toString()
