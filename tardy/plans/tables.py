"""Stored tables: the decoded incident table, incremental area partials and
the upserted daily area-delay report.

Incremental maintenance is built on partitioned Parquet with dynamic partition
overwrite, so a load replaces exactly the partitions it recomputes and a
replayed load rewrites the same partitions instead of adding rows twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.functions.windows import Windowing
from tardy.operators.aggregates import area_delay_stats
from tardy.operators.decode import decode_incidents, with_delay_minutes
from tardy.operators.rollup import bucket_partials
from tardy.operators.reports import format_area_report
from tardy.sources.feed import read_feed_files

INCIDENT_TABLE_COLUMNS = ("file_name", "line_no", "event_time", "reason", "area", "company",
                          "delay_text", "delay_minutes")


def ingest_lines(lines: DataFrame, table_path: str, zone: str = "UTC") -> DataFrame:
    """Decode feed lines once (valid time only, with delay minutes), store them
    as a Parquet table replacing any earlier run, and return the stored table."""
    rows = with_delay_minutes(decode_incidents(lines, zone))
    rows.select(*INCIDENT_TABLE_COLUMNS).write.mode("overwrite").parquet(table_path)
    return lines.sparkSession.read.parquet(table_path)


def store_bucket_partials(lines: DataFrame, table_path: str) -> DataFrame:
    """Decode feed lines once (UTC) and store the four-hour partials of all
    report families; return the stored table.  Writing it cuts the lineage, so
    the seven roll-ups never reach back to the feed.  Each reads only the folder of its family."""
    partials = bucket_partials(with_delay_minutes(decode_incidents(lines)))
    partials.write.mode("overwrite").partitionBy("family").parquet(table_path)
    return lines.sparkSession.read.schema(partials.schema).parquet(table_path)


def ingest_feed(spark: SparkSession, feed_root: str, table_path: str, zone: str = "UTC") -> DataFrame:
    """Read feed files as numbered text lines and store the decoded incidents."""
    return ingest_lines(read_feed_files(spark, feed_root), table_path, zone)


# ------------------------------------------------------------ area partials

def refresh_area_partials(partials: DataFrame, incidents: DataFrame, out_path: str,
                          load_id: int | None = None) -> DataFrame:
    """Fold a new load of incidents into the stored daily area partials.

    Stored rows repeated identically count once.  Returns ``window_start,
    area, total_minutes, n, mean_minutes`` and stores the merged rows (in the
    partials layout, under ``load_id``) at ``out_path`` for later loads.
    """
    spark = partials.sparkSession
    stored = (partials.where((F.col("report") == "area_delay") & (F.col("grain") == "day"))
              .dropDuplicates()
              .select("window_start", F.col("group_key").alias("area"),
                      F.col("total").alias("total_minutes"), "n"))
    fresh = area_delay_stats(incidents, Windowing("day")).select(
        F.col("window.start").alias("window_start"), "area", "total_minutes", "n")
    merged = (stored.unionByName(fresh).groupBy("window_start", "area")
              .agg(F.sum("total_minutes").alias("total_minutes"), F.sum("n").alias("n")))
    if load_id is None:
        last = partials.agg(F.max("load_id")).first()[0]
        load_id = 0 if last is None else int(last) + 1
    merged.select(F.lit(load_id).cast("bigint").alias("load_id"),
                  F.lit("area_delay").alias("report"), F.lit("day").alias("grain"),
                  "window_start", F.lit(None).cast("string").alias("slot"),
                  F.col("area").alias("group_key"), F.col("total_minutes").alias("total"),
                  "n").write.mode("overwrite").parquet(out_path)
    stored_rows = spark.read.parquet(out_path)
    return stored_rows.select("window_start", F.col("group_key").alias("area"),
                              F.col("total").alias("total_minutes"), "n",
                              (F.col("total") / F.col("n")).alias("mean_minutes"))


# ------------------------------------------------ upserted daily area report

def _month_key(ts_col: str) -> F.Column:
    """Partition key of a window: the UTC month of its start."""
    return F.date_format(F.col(ts_col), "yyyy-MM")


def upsert_area_load(partial: DataFrame, root: str, load_id: int, zone: str = "UTC") -> None:
    """Apply one load to the daily area report under ``root``.

    1. The load's sums per window and area (``partial``) are stored under
       ``partials/`` (partitioned by window and load, so a replay rewrites them).
    2. Every month holding a window the load touches is recomputed from all
       stored partials (dynamic partition pruning reads only those months).
    3. The recomputed rows replace the report partitions of those months, so
       each touched window's row is replaced and untouched rows stay equal.
    """
    spark = partial.sparkSession
    windowing = Windowing("day", zone=zone)
    partial = partial.withColumn("window_key", _month_key("window_start")).withColumn(
        "load_id", F.lit(load_id))
    partials_path = os.path.join(root, "partials")
    (partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_key", "load_id").parquet(partials_path))
    stored = spark.read.schema(partial.schema).parquet(partials_path)
    touched = stored.where(F.col("load_id") == load_id).select("window_key").distinct()
    current = stored.join(touched, "window_key", "left_semi")
    stats = (current.groupBy("window_key", "window_start", "window_end", "area")
             .agg(F.sum("n").alias("n"), F.sum("total_minutes").alias("total_minutes"))
             .withColumn("mean_minutes", F.col("total_minutes") / F.col("n"))
             .withColumn("window", F.struct(F.col("window_start").alias("start"),
                                            F.col("window_end").alias("end"))))
    report = format_area_report(stats, windowing).withColumn(
        "window_key", _month_key("window.start"))
    (report.select("window_label", "means", "line", "window_key")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("window_key").parquet(os.path.join(root, "report")))


def read_upserted_report(spark: SparkSession, root: str) -> DataFrame:
    """The current daily area report table (one row per window label)."""
    columns = "window_label string, means map<string,double>, line string"
    return spark.read.schema(columns).parquet(os.path.join(root, "report"))


def upsert_loads(lines: DataFrame, root: str, loads: list[list[str]], zone: str = "UTC") -> DataFrame:
    """Apply loads (lists of feed file names, in order) one after the other.

    The lines are decoded once, into sums per file that all loads read.
    """
    spark = lines.sparkSession
    incidents = with_delay_minutes(decode_incidents(lines, zone))
    by_file = os.path.join(root, "files")
    area_delay_stats(incidents, Windowing("day", zone=zone), "file_name").select(
        "file_name", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "area", "n", "total_minutes").write.mode("overwrite").parquet(by_file)
    sums = spark.read.parquet(by_file)
    for load_id, names in enumerate(loads):
        partial = sums.where(F.col("file_name").isin(names)).groupBy("window_start", "window_end", "area").agg(
            F.sum("n").alias("n"), F.sum("total_minutes").alias("total_minutes"))
        upsert_area_load(partial, root, load_id, zone)
    return read_upserted_report(spark, root)
