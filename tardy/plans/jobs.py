"""Batch jobs over a folder of tables: each takes ``(spark, data_dir)``.

``data_dir`` holds ``incident_lines.parquet`` (the feed, one row per physical
line), ``topic_records.parquet``, ``json_incidents.parquet`` and
``partials.parquet``.  Jobs that store output return what they stored.  With
``output`` they replace what an earlier run stored there, all at once when they are
done; without it they write to a new folder under the session's shared work folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions import windows as W
from tardy.functions.delays import clean_delay_col
from tardy.functions import fields as FL
from tardy.operators import aggregates as A
from tardy.operators.decode import (decode_incidents, decode_lines, latest_revisions, quarantine_reasons,
                                    with_delay_minutes)
from tardy.operators.ranking import top_companies, top_reasons
from tardy.plans import exchange as X
from tardy.plans import published as P
from tardy.plans import reports as R
from tardy.plans import scorecards as C
from tardy.plans import tables as T
from tardy.session import ensure_utc, fresh_dir
from tardy.sources import json_codec, topics
from tardy.sources.feed import read_feed_files, read_feed_table
from tardy.sources.report_files import save_report, save_report_lines, save_reports_by_name
from tardy.sources.versions import current_output, new_output

AREA_COLUMNS = ("window_label", "means", "line")
REASON_COLUMNS = ("window_label", "am", "pm", "line")
COMPANY_COLUMNS = ("window_label", "ranking", "line")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    tasks = spark.conf.get("spark.tardy.feedTasks", None)
    return read_feed_table(spark, os.path.join(data_dir, "incident_lines.parquet"), int(tasks) if tasks else None)


def incidents(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Decoded incidents with delay minutes, one per line with a valid time."""
    return with_delay_minutes(decode_incidents(feed_lines(spark, data_dir), zone))


# ---------------------------------------------------------------- line level

def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = feed_lines(spark, data_dir)
    return lines.select("file_name", "line_no", FL.split_fields_col("line").alias("fields"))


def parse_event_time(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    rows = decode_lines(feed_lines(spark, data_dir), zone)
    return rows.where(F.col("event_time").isNotNull()).select("file_name", "line_no", "event_time")


def decode_incident_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = decode_incidents(feed_lines(spark, data_dir))
    return rows.select("file_name", "line_no", "event_time", "reason", "area", "company",
                       "delay_text")


def _with_delay_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with at least 12 fields, whatever its time."""
    rows = decode_lines(feed_lines(spark, data_dir))
    return rows.where(F.col("delay_text").isNotNull())


def clean_delay_text(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _with_delay_field(spark, data_dir)
    return rows.select("file_name", "line_no", "delay_text",
                       clean_delay_col("delay_text").alias("delay_clean"))


def normalize_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_delay_minutes(_with_delay_field(spark, data_dir))
    return rows.select("file_name", "line_no", "delay_text", "delay_minutes")


def score_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = A.with_score(incidents(spark, data_dir))
    return rows.select("file_name", "line_no", "reason", "company", "delay_minutes",
                       F.col("score").cast("double").alias("score"))


def assign_time_slot(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    rows = A.with_time_slot(decode_incidents(feed_lines(spark, data_dir), zone), zone)
    return rows.select("file_name", "line_no", "event_time", "slot")


def _windowed(spark: SparkSession, data_dir: str, windowing: W.Windowing) -> DataFrame:
    rows = decode_incidents(feed_lines(spark, data_dir), windowing.zone)
    rows = rows.withColumn("window", windowing.window("event_time"))
    return rows.select("file_name", "line_no", "event_time",
                       F.col("window.start").alias("window_start"),
                       F.col("window.end").alias("window_end"),
                       windowing.label(F.col("window.start")).alias("window_label"))


def fixed_day_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return _windowed(spark, data_dir, W.Windowing("day", "fixed"))


def fixed_week_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return _windowed(spark, data_dir, W.Windowing("week", "fixed"))


def calendar_day_window(spark: SparkSession, data_dir: str,
                        zone: str = "America/New_York") -> DataFrame:
    return _windowed(spark, data_dir, W.Windowing("day", "calendar", zone))


def calendar_week_window(spark: SparkSession, data_dir: str, week_rule: str = "iso") -> DataFrame:
    return _windowed(spark, data_dir, W.Windowing("week", "calendar", "UTC", week_rule))


def calendar_month_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return _windowed(spark, data_dir, W.Windowing("month", "calendar"))


def period_keys(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    rows = decode_incidents(feed_lines(spark, data_dir), zone)
    keys = W.period_key_cols("event_time", zone)
    return rows.select("file_name", "line_no", "event_time",
                       *[col.alias(name) for name, col in keys.items()])


def quarantine_incident_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rejected lines with their reason, stored as a quarantine table."""
    rows = quarantine_reasons(feed_lines(spark, data_dir))
    with new_output(spark, "quarantine", output) as out:
        rows.write.mode("overwrite").parquet(out)
        return spark.read.parquet(out)


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of set-aside lines per feed file and reason."""
    rows = quarantine_reasons(feed_lines(spark, data_dir))
    return rows.groupBy("file_name", "reason").agg(F.count("*").alias("n"))


def latest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per incident id, from the line that was updated last."""
    return latest_revisions(feed_lines(spark, data_dir))


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bus company's record per school year."""
    return C.company_scorecard(feed_lines(spark, data_dir))


def school_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often, how much and why the buses of each school were late, per school year."""
    return C.school_delays(feed_lines(spark, data_dir))


# ---------------------------------------------------------------- aggregates

def area_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = A.area_delay_stats(incidents(spark, data_dir), W.Windowing("day"))
    return stats.select(F.col("window.start").alias("window_start"), "area", "n",
                        "total_minutes", "mean_minutes")


def reason_counts_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = A.reason_counts(incidents(spark, data_dir), W.Windowing("day"))
    return counts.select(F.col("window.start").alias("window_start"), "slot", "reason", "n")


def company_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = A.company_scores(incidents(spark, data_dir), W.Windowing("day"))
    return scores.select(F.col("window.start").alias("window_start"), "company",
                         F.col("score").cast("double").alias("score"), "n")


def top_reasons_weekly(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    windowing = W.Windowing("week")
    ranked = top_reasons(A.reason_counts(incidents(spark, data_dir), windowing), k)
    return ranked.select(windowing.label(F.col("window.start")).alias("window_label"), "slot",
                         F.col("rank").cast("int").alias("rank"), "reason", "n")


def top_companies_weekly(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    windowing = W.Windowing("week")
    ranked = top_companies(A.company_scores(incidents(spark, data_dir), windowing), k)
    return ranked.select(windowing.label(F.col("window.start")).alias("window_label"),
                         F.col("rank").cast("int").alias("rank"), "company",
                         F.col("score").cast("double").alias("score"))


def merge_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.merge_partials(table(spark, data_dir, "partials"))


# ---------------------------------------------------------------- reports

def _report(spark: SparkSession, data_dir: str, name: str, profile: str = "fixed",
            zone: str = "UTC", week_rule: str = "iso", output: str | None = None) -> DataFrame:
    family = R.REPORTS[name][0]
    columns = {"area": AREA_COLUMNS, "reason": REASON_COLUMNS, "company": COMPANY_COLUMNS}[family]
    rep = R.build_report(incidents(spark, data_dir, zone), name, profile, zone, week_rule)
    with new_output(spark, f"{name}-{profile}", output) as folder:
        return save_report(rep.select(*columns), folder)


def area_delay_daily(spark, data_dir, output=None):
    return _report(spark, data_dir, "query1_daily", output=output)


def area_delay_weekly(spark, data_dir, output=None):
    return _report(spark, data_dir, "query1_weekly", output=output)


def area_delay_monthly(spark, data_dir, output=None):
    return _report(spark, data_dir, "query1_monthly", output=output)


def reason_ranking_daily(spark, data_dir, output=None):
    return _report(spark, data_dir, "query2_daily", output=output)


def reason_ranking_weekly(spark, data_dir, output=None):
    return _report(spark, data_dir, "query2_weekly", output=output)


def company_ranking_daily(spark, data_dir, output=None):
    return _report(spark, data_dir, "query3_daily", output=output)


def company_ranking_weekly(spark, data_dir, output=None):
    return _report(spark, data_dir, "query3_weekly", output=output)


def area_delay_daily_calendar(spark, data_dir, output=None):
    return _report(spark, data_dir, "query1_daily", "calendar", output=output)


def area_delay_weekly_calendar(spark, data_dir, output=None):
    return _report(spark, data_dir, "query1_weekly", "calendar", output=output)


def area_delay_weekly_sunday(spark, data_dir, output=None):
    return _report(spark, data_dir, "query1_weekly", "calendar", week_rule="sunday_forward", output=output)


def area_delay_daily_new_york(spark, data_dir, output=None):
    return _report(spark, data_dir, "query1_daily", "calendar", zone="America/New_York", output=output)


def reason_ranking_daily_calendar(spark, data_dir, output=None):
    return _report(spark, data_dir, "query2_daily", "calendar", output=output)


def reason_ranking_weekly_calendar(spark, data_dir, output=None):
    return _report(spark, data_dir, "query2_weekly", "calendar", output=output)


def reason_ranking_weekly_sunday(spark, data_dir, output=None):
    return _report(spark, data_dir, "query2_weekly", "calendar", week_rule="sunday_forward", output=output)


def company_ranking_daily_calendar(spark, data_dir, output=None):
    return _report(spark, data_dir, "query3_daily", "calendar", output=output)


def company_ranking_weekly_calendar(spark, data_dir, output=None):
    return _report(spark, data_dir, "query3_weekly", "calendar", output=output)


def company_ranking_weekly_sunday(spark, data_dir, output=None):
    return _report(spark, data_dir, "query3_weekly", "calendar", week_rule="sunday_forward", output=output)


# ---------------------------------------------------------------- whole runs

def feed_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-hour partials of all report families, from which the reports of both profiles are rolled up."""
    return T.store_bucket_partials(feed_lines(spark, data_dir), fresh_dir(spark, "partials"))


def all_reports_batch(spark: SparkSession, data_dir: str, output: str | None = None,
                      partials: DataFrame | None = None) -> DataFrame:
    """Fixed profile: decode the feed once into four-hour partials of all
    report families, roll the seven reports up from them and store each
    report's lines in its own folder.

    ``partials`` (:func:`feed_partials`) saves decoding for jobs that need both profiles."""
    partials = partials or feed_partials(spark, data_dir)
    reports = R.all_reports_from_partials(partials, "fixed")
    with new_output(spark, "reports-fixed", output) as folder:
        return save_report_lines(reports, folder)


def all_reports_batch_calendar(spark: SparkSession, data_dir: str, output: str | None = None,
                               partials: DataFrame | None = None) -> DataFrame:
    """Calendar profile (UTC, ISO weeks), each line with its period key; ``partials`` as in
    :func:`all_reports_batch`."""
    partials = partials or feed_partials(spark, data_dir)
    reports = R.all_reports_from_partials(partials, "calendar", with_period_key=True)
    with new_output(spark, "reports-calendar", output) as folder:
        return save_reports_by_name(reports, folder)


def all_reports_of_files(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """The seven fixed-profile reports of a folder of feed files, at any depth,
    or of a single file."""
    ensure_utc(spark)
    partials = T.store_bucket_partials(read_feed_files(spark, path), fresh_dir(spark, "partials"))
    reports = R.all_reports_from_partials(partials, "fixed")
    with new_output(spark, "reports-fixed", output) as folder:
        return save_report_lines(reports, folder)


def topic_reports_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven fixed-profile reports from the unkeyed input topic."""
    records = table(spark, data_dir, "topic_records")
    lines = topics.topic_lines(records, topics.FIXED_INPUT_TOPIC)
    partials = T.store_bucket_partials(lines, fresh_dir(spark, "partials"))
    return R.all_reports_from_partials(partials, "fixed")


def _report_records(spark: SparkSession, data_dir: str) -> DataFrame:
    partials = T.store_bucket_partials(feed_lines(spark, data_dir), fresh_dir(spark, "partials"))
    fixed = R.all_reports_from_partials(partials, "fixed")
    calendar = R.all_reports_from_partials(partials, "calendar", with_period_key=True)
    return topics.report_records(fixed, calendar)


def write_report_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report line of both profiles as a record of its output topic.

    Without a broker the records are stored per topic under the work folder;
    :func:`tardy.sources.topics.send` delivers the same frame to Kafka.
    """
    out = fresh_dir(spark, "report-topics")
    _report_records(spark, data_dir).write.mode("overwrite").partitionBy("topic").parquet(out)
    return spark.read.parquet(out).select("topic", "key", "value")


def archive_report_topics(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store the fixed-profile output topics, one destination per topic; the
    calendar-profile topics are only printed."""
    records = write_report_topics(spark, data_dir)
    with new_output(spark, "archive", output) as folder:
        return X.archive_topics(records, folder)


def load_report_topics(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The newest published figures of each window as a typed table."""
    with new_output(spark, "published-reports", output) as folder:
        return P.load_report_lines(table(spark, data_dir, "report_records"), folder)


def report_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published window whose figures a later record changed."""
    return P.changed_versions(table(spark, data_dir, "report_records"))


def publish_incident_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records for the two input topics, in file and line order."""
    lines = parse_event_time_lines(spark, data_dir)
    records = topics.incident_records(lines).orderBy("file_name", "line_no", "topic")
    out = fresh_dir(spark, "input-topics")
    records.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("topic", "key", "value", "timestamp")


def parse_event_time_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = decode_lines(feed_lines(spark, data_dir), keep=("file_name", "line_no", "line"))
    return rows.where(F.col("event_time").isNotNull()).select("file_name", "line_no", "line",
                                                              "event_time")


def read_incident_topic(spark: SparkSession, data_dir: str,
                        topic: str = topics.CALENDAR_INPUT_TOPIC) -> DataFrame:
    """The keyed input topic as timestamped text lines."""
    return topics.topic_lines(table(spark, data_dir, "topic_records"), topic)


def encode_incidents_json(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = incidents(spark, data_dir).where(F.col("delay_text").isNotNull())
    return json_codec.encode_incidents(rows, keep=("file_name", "line_no"))


def decode_incidents_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return json_codec.decode_incidents(table(spark, data_dir, "json_incidents"),
                                       keep=("record_id",))


def refresh_area_partials(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fold the incidents of a new load into the stored daily partials.

    With ``output`` the first run starts from the ``partials`` table, and each later one
    from what the run before it stored.
    """
    earlier = current_output(spark, output) if output else None
    partials = spark.read.parquet(earlier) if earlier else table(spark, data_dir, "partials")
    with new_output(spark, "partials", output) as folder:
        return T.refresh_area_partials(partials, incidents(spark, data_dir), folder)


def upsert_area_delay_daily(spark: SparkSession, data_dir: str, files_per_load: int = 25) -> DataFrame:
    """Apply the feed files as loads of ``files_per_load`` files in name order,
    upserting each load's windows into the daily area report table."""
    lines = feed_lines(spark, data_dir)
    names = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    loads = [names[i:i + files_per_load] for i in range(0, len(names), files_per_load)]
    return T.upsert_loads(lines, fresh_dir(spark, "upsert-area-daily"), loads)
