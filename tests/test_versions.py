"""Outputs that are replaced at once, over small made-up rows."""

import pytest

from tardy.plans import jobs
from tardy.sources.versions import current_output, current_version, mark, new_output

LINE = "2019-2020;1;;;;{};;2020-01-0{}T09:00:00.000;;{};{};{}"


@pytest.fixture
def feed(spark, tmp_path):
    def write(name, *rows):
        lines = [("a.csv", n, LINE.format("Traffic", day, "Bronx", "Acme", delay)) for n, (day, delay) in enumerate(rows, 1)]
        spark.createDataFrame(lines, "file_name string, line_no int, line string").write.parquet(
            f"{tmp_path}/{name}/incident_lines.parquet")
        return f"{tmp_path}/{name}"
    return write


def lines_of(spark, output):
    return {r.value for r in spark.read.text(current_output(spark, output)).select("value").collect()}


def test_a_second_run_replaces_the_first(spark, feed, tmp_path):
    output, first, second = f"{tmp_path}/out", feed("one", (2, "10"), (3, "20")), feed("two", (5, "30"))
    assert current_output(spark, output) is None
    for data, days in ((first, {"2020/01/02", "2020/01/03"}), (second, {"2020/01/05"}), (first, {"2020/01/02", "2020/01/03"})):
        got = jobs.all_reports_batch(spark, data, output)
        daily = {r.window_label for r in got.where("report = 'query1_daily'").collect()}
        assert daily == days
        assert {line[:10] for line in lines_of(spark, output)} >= days and len(lines_of(spark, output)) == len(
            {r.line for r in got.collect()})
    assert current_version(spark, output) == 3


def test_a_failed_run_leaves_the_old_output(spark, tmp_path):
    output = f"{tmp_path}/out"
    for n in range(2):
        with new_output(spark, "x", output) as folder:
            spark.createDataFrame([(str(n),)], "value string").write.mode("overwrite").text(folder)
    with pytest.raises(ZeroDivisionError), new_output(spark, "x", output) as folder:
        spark.createDataFrame([("half",)], "value string").write.mode("overwrite").text(folder)
        raise ZeroDivisionError
    assert lines_of(spark, output) == {"1"}


def test_of_two_runs_at_once_one_fails(spark, tmp_path):
    output = f"{tmp_path}/out"
    with pytest.raises(RuntimeError, match="another run"), new_output(spark, "x", output):
        mark(spark, output, "1")


def test_partials_build_on_the_last_result(spark, feed, tmp_path):
    data = feed("load", (2, "10"), (2, "20"))
    spark.createDataFrame([], "load_id long, report string, grain string, window_start timestamp, slot string, "
                          "group_key string, total double, n long").write.parquet(f"{data}/partials.parquet")
    totals = [[(r.total_minutes, r.n) for r in jobs.refresh_area_partials(spark, data, f"{tmp_path}/out").collect()]
              for _ in range(3)]
    assert totals == [[(30.0, 2)], [(60.0, 4)], [(90.0, 6)]]
