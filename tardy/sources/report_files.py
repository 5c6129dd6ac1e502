"""Report sinks: each report's lines in its own folder.

A report is stored twice over one computation: the full rows as Parquet (for
downstream jobs and for reading back) and the plain text lines derived from
that Parquet copy.  ``overwrite`` makes a new run replace earlier output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def save_report(report: DataFrame, folder: str, mode: str = "overwrite") -> DataFrame:
    """Write one report to ``folder`` (``rows/`` Parquet, ``lines/`` text) and
    return the stored rows."""
    spark = report.sparkSession
    rows_path = os.path.join(folder, "rows")
    report.write.mode(mode).parquet(rows_path)
    stored = spark.read.parquet(rows_path)
    stored.select("line").write.mode(mode).text(os.path.join(folder, "lines"))
    return stored


def save_reports_by_name(reports: DataFrame, folder: str, mode: str = "overwrite") -> DataFrame:
    """Write a ``report, window_label, line, ...`` table with one destination
    per report (``report=<name>`` sub-folders) and return the stored rows."""
    spark = reports.sparkSession
    rows_path = os.path.join(folder, "rows")
    reports.write.mode(mode).partitionBy("report").parquet(rows_path)
    stored = spark.read.parquet(rows_path)
    stored.select("report", "line").write.mode(mode).partitionBy("report").text(
        os.path.join(folder, "lines"))
    return stored.select("report", *[c for c in reports.columns if c != "report"])


def save_report_lines(reports: DataFrame, folder: str, mode: str = "overwrite") -> DataFrame:
    """Write only the text lines of a ``report, window_label, line`` table, one
    folder per report (``report=<name>``), and return ``report, window_label,
    line`` read back from them.  A line starts with its window label, so the
    label needs no second copy."""
    spark = reports.sparkSession
    reports.select("report", "line").write.mode(mode).partitionBy("report").text(folder)
    stored = spark.read.text(folder, lineSep="\n")
    return stored.select("report", F.substring_index("value", ";", 1).alias("window_label"),
                         F.col("value").alias("line"))
