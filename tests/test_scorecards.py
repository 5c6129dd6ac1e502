"""Company and school records against plain restatements over invented feed lines."""

import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tardy.plans import jobs
from tardy.plans.scorecards import company_scorecard, school_delays

SCHEMA = "file_name string, line_no int, line string"


def line(incident, year="2019-2020", reason="Other", schools="1,2", company="Acme", delay="10", updated="2020-01-01T10:00:00.000"):
    return ";".join([year, incident, "", "", "", reason, schools, "2020-01-01T08:00:00.000", "", "Bronx", company, delay,
                     *[""] * 6, updated])


def feed(spark, lines):
    return spark.createDataFrame([("a.csv", i, text) for i, text in enumerate(lines, 1)], SCHEMA)


def test_spellings_of_a_company_are_united_and_revisions_count_once(spark):
    rows = company_scorecard(feed(spark, [
        line("1", company="Acmé Bus, Inc", delay="10"),
        line("1", company="Acmé Bus, Inc", delay="40", updated="2020-01-02T10:00:00.000"),  # revises the first
        line("2", company="ACMÉ BUS INC.", delay="n/a"),
        line("3", company="acmé bus inc", delay="20", reason="Heavy Traffic", year="2018-2019"),
        line("4", company="acmé bus inc", delay="", year="2018-2019"),
        line("5", company="--", delay="n/a"), line("6", company="", delay="???"),
        "2019-2020;7;;;;Other;1;2020-01-01T08:00:00.000"])).collect()  # too short to name a company
    assert sorted(map(tuple, rows)) == [
        ("2018-2019", "acmé bus inc", 2, 20.0, 0.3), ("2019-2020", "", 2, None, 0.0), ("2019-2020", "acmé bus inc", 2, 40.0, 0.4)]


def test_an_incident_counts_once_for_each_school(spark):
    rows = school_delays(feed(spark, [
        line("1", schools="7,8,,7", reason="b", delay="10"), line("2", schools="7", reason="a", delay="30"),
        line("3", schools="8, 8", reason="", delay="n/a"), line("4", schools="8", reason="", delay="?"), line("5", schools="")])).collect()
    assert sorted(map(tuple, rows)) == [
        ("2019-2020", " 8", 1, None, ""), ("2019-2020", "7", 2, 20.0, "a"), ("2019-2020", "8", 3, 10.0, "")]


def test_no_lines_give_no_records(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert company_scorecard(nothing).isEmpty() and school_delays(nothing).isEmpty()


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def tables(spark, request):
    """A data folder, and its latest incidents with the fields of the lines kept."""
    folder = request.getfixturevalue(request.param)
    fields = {(r.file_name, r.line_no): r.fields for r in jobs.split_fields(spark, folder).collect()}
    return folder, [(r, fields[r.file_name, r.line_no]) for r in jobs.latest_incidents(spark, folder).collect()]


def mean(values):
    return pytest.approx(sum(values) / len(values)) if values else None


def first_most_frequent(counts):
    return min(counts, key=lambda name: (-counts[name], name))


def test_companies_equal_plain_sums(spark, tables):
    folder, latest = tables
    groups, names = defaultdict(list), defaultdict(Counter)
    for row, fields in latest:
        if row.company is not None:
            key = re.sub(r"[\W_]", "", row.company).upper()
            groups[fields[0], key].append(row)
            names[key][row.company] += 1
    points = {"Heavy Traffic": Decimal("0.3"), "Mechanical Problem": Decimal("0.5")}
    expected = {}
    for (year, key), rows in groups.items():
        readable = [r for r in rows if r.delay_minutes is not None]
        score = sum(points.get(r.reason, Decimal("0.2")) * (2 if r.delay_minutes > 30 else 1) for r in readable)
        expected[year, first_most_frequent(names[key])] = (len(rows), mean([r.delay_minutes for r in readable]), float(score))
    got = jobs.company_scorecard(spark, folder).collect()
    assert len(got) == len(expected) and {(r.school_year, r.company): tuple(r)[2:] for r in got} == expected


def test_schools_equal_plain_sums(spark, tables):
    folder, latest = tables
    groups = defaultdict(list)
    for row, fields in latest:
        for school in set(fields[6].split(",")) - {""}:
            groups[fields[0], school].append(row)
    expected = {key: (len(rows), mean([r.delay_minutes for r in rows if r.delay_minutes is not None]),
                      first_most_frequent(Counter(r.reason for r in rows))) for key, rows in groups.items()}
    got = jobs.school_delays(spark, folder).collect()
    assert len(got) == len(expected) and {(r.school_year, r.school): tuple(r)[2:] for r in got} == expected
