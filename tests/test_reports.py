"""Golden report lines over a small incident table built here."""

import pytest

from tardy.operators.decode import decode_incidents, with_delay_minutes
from tardy.plans import reports as R

from feed_rows import feed_line

# Made-up incidents (zone UTC; 2015-12-30 is a Wednesday).
GOLDEN = [
    ("2015-12-30T03:30:00.000", "Other", "Bronx", "Acme", "10"),
    ("2015-12-30T05:00:00.000", "Heavy Traffic", "Bronx", "Acme", "30 min"),
    ("2015-12-30T11:59:59.999", "Heavy Traffic", "Queens", "Bolt", "31-45 Min"),
    ("2015-12-30T12:00:00.000", "Mechanical Problem", "Queens", "Cove", "1 hour"),
    ("2015-12-30T19:00:00.000", "Flat Tire", "Bronx", "Dune", "???"),
    ("2015-12-30T19:00:00.001", "Other", "", "Dune", "45"),
    ("2015-12-31T07:00:00.000", "Mechanical Problem", "Bronx", "Echo", "10-mag"),
    ("2016-01-01T08:00:00.000", "Accident", "Queens", "Fern", "20"),
    ("2016-01-02T09:00:00.000", "Weather Conditions", "Bronx", "Acme", "1/2 hour"),
    ("2016-01-03T20:00:00.000", "Other", "", "Bolt", "5"),
    ("2016-01-04T06:00:00.000", "Heavy Traffic", "Bronx", "Cove", "15mins0"),
]

EXPECTED = {
    ("area", "day", "fixed", "iso"): [
        "2015/12/29;Bronx;10.0", "2015/12/30;Bronx;30.0;Queens;49.0", "2015/12/31;Bronx;7.5",
        "2016/01/01;Queens;20.0", "2016/01/02;Bronx;90.0", "2016/01/03", "2016/01/04;Bronx;15.0"],
    ("area", "month", "calendar", "iso"): [
        "2015/12/01;Bronx;15.833333333333334;Queens;49.0", "2016/01/01;Bronx;52.5;Queens;20.0"],
    ("reason", "day", "calendar", "iso"): [
        "2015/12/30;05:00-11:59;[Heavy Traffic];12:00-19:00;[Flat Tire,Mechanical Problem]",
        "2015/12/31;05:00-11:59;[Mechanical Problem];12:00-19:00;[]",
        "2016/01/01;05:00-11:59;[Accident];12:00-19:00;[]",
        "2016/01/02;05:00-11:59;[Weather Conditions];12:00-19:00;[]",
        "2016/01/03;05:00-11:59;[];12:00-19:00;[]",
        "2016/01/04;05:00-11:59;[Heavy Traffic];12:00-19:00;[]"],
    ("reason", "week", "fixed", "iso"): [
        "2015/12/24;05:00-11:59;[Heavy Traffic];12:00-19:00;[Flat Tire, Mechanical Problem]",
        "2015/12/31;05:00-11:59;[Accident, Heavy Traffic, Mechanical Problem];12:00-19:00;[]"],
    ("company", "week", "fixed", "iso"): [
        "2015/12/24;Cove;1.0;Bolt;0.6;Acme;0.5;Dune;0.4",
        "2015/12/31;Echo;0.5;Acme;0.4;Cove;0.3;Bolt;0.2;Fern;0.2"],
    ("company", "week", "calendar", "iso"): [
        "2015/12/28;Cove;1.0;Acme;0.9;Bolt;0.8;Echo;0.5;Dune;0.4", "2016/01/04;Cove;0.3"],
    ("company", "week", "calendar", "sunday_forward"): [
        "2015/12/28;Cove;1.0;Acme;0.9;Bolt;0.6;Echo;0.5;Dune;0.4", "2016/01/04;Cove;0.3;Bolt;0.2"],
}

BUILDERS = {"area": R.area_delay_report, "reason": R.reason_ranking_report,
            "company": R.company_ranking_report}


@pytest.fixture(scope="module")
def incidents(spark):
    lines = spark.createDataFrame([("golden", i + 1, feed_line(*row)) for i, row in enumerate(GOLDEN)],
                                  "file_name string, line_no int, line string")
    return with_delay_minutes(decode_incidents(lines)).cache()


@pytest.mark.parametrize("key", sorted(EXPECTED))
def test_golden_lines(incidents, key):
    family, grain, profile, rule = key
    report = BUILDERS[family](incidents, grain, profile, week_rule=rule)
    assert [r.line for r in report.orderBy("window_label").collect()] == EXPECTED[key]


def test_nested_values(incidents):
    area = {r.window_label: r.means for r in R.area_delay_report(incidents, "day").collect()}
    assert area["2016/01/03"] == {} and area["2015/12/30"] == {"Bronx": 30.0, "Queens": 49.0}
    company = R.company_ranking_report(incidents, "week").orderBy("window_label").first()
    assert [(e.company, e.score) for e in company.ranking][:2] == [("Cove", 1.0), ("Bolt", 0.6)]


def test_all_reports_has_every_window_once(incidents):
    rows = R.all_reports(incidents, "calendar", with_period_key=True).collect()
    keys = [(r.report, r.window_label) for r in rows]
    assert len(keys) == len(set(keys))
    monthly = {r.window_label: r.period_key for r in rows if r.report == "query1_monthly"}
    assert monthly == {"2015/12/01": "11/2015", "2016/01/01": "0/2016"}


def test_reports_from_four_hour_partials_equal_direct_reports(spark, odd_dir):
    import tempfile

    from tardy.plans import jobs
    from tardy.plans import tables as T

    incidents = jobs.incidents(spark, odd_dir)
    partials = T.store_bucket_partials(jobs.feed_lines(spark, odd_dir),
                                       tempfile.mkdtemp(prefix="partials-"))
    for profile, keyed in (("fixed", False), ("calendar", True)):
        direct = R.all_reports(incidents, profile, with_period_key=keyed)
        rolled = R.all_reports_from_partials(partials, profile, with_period_key=keyed)
        assert direct.exceptAll(rolled).count() == 0
        assert rolled.exceptAll(direct).count() == 0


def test_each_family_of_reports_reads_only_its_own_partials(spark, tmp_path):
    from tardy.plans import tables as T

    schema = "file_name string, line_no int, line string"
    lines = spark.createDataFrame([("a", 1, feed_line("2024-01-01T10:00:00.000"))], schema)
    reports = R.all_reports_from_partials(T.store_bucket_partials(lines, f"{tmp_path}/one"))
    assert reports.count() == len(R.REPORTS)
    plan = reports._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(family") == 3
    none = T.store_bucket_partials(lines.limit(0), f"{tmp_path}/none")
    assert R.all_reports_from_partials(none).count() == 0
