"""Corrected report lines for windows that were published wrong or not at all."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardy.sources.topics import profile_records, sending_headers
from tardy.sources.versions import current_version, is_marked, mark, slot

WINDOW = ["profile", "report", "window_label"]
SENT = "profile string, report string, window_label string, line string, streamed boolean"
RECORDS = "topic string, key binary, value binary, headers array<struct<key:string,value:binary>>"


def publish_corrections(streamed: DataFrame, recomputed: DataFrame, root: str,
                        deliver: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Send the recomputed line of every window whose last line sent differs, or that has had none.

    ``streamed`` (``profile, report, window_label, line``) has the lines that streams have sent
    so far, ``recomputed`` those of all data, with ``period_key``.  What was sent last for
    each window is kept under ``root``, so a run without news sends nothing.

    Corrections are stored before they are sent.  If sending fails, the next run first sends
    the same records again.  Their headers ``sending`` and ``window`` are then the same too, by
    which a reader can drop repeats.  ``deliver`` gets the records to send; without
    it they are stored under ``root/topics``, where repeats replace each other.

    Returns ``topic, key, value`` of all records that this run has sent.
    """
    spark = streamed.sparkSession
    version, sent = current_version(spark, root), []
    if version and not is_marked(spark, root, f"{version}.sent"):
        sent.append(_send(spark, root, version, deliver))

    log = spark.read.schema(SENT).parquet(f"{slot(root, version)}/lines") if version else spark.createDataFrame([], SENT)
    newly = streamed.select(*WINDOW, F.col("line").alias("streamed_line")).join(
        log.where("streamed").select(*WINDOW), WINDOW, "left_anti")
    # A stream sends each window once, so a line that wasn't there before is the last one sent.
    last = log.join(newly, WINDOW, "full").select(
        *WINDOW, F.coalesce("streamed_line", "line").alias("sent_line"),
        (F.col("streamed_line").isNotNull() | F.coalesce("streamed", F.lit(False))).alias("streamed"))
    folder = slot(root, version + 1)
    recomputed.join(last, WINDOW, "full").withColumn(
        "correct", F.coalesce("line", "sent_line")).write.mode("overwrite").parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")
    changed = compared.where(~F.col("correct").eqNullSafe(F.col("sent_line")))
    if not changed.isEmpty():
        compared.select(*WINDOW, F.col("correct").alias("line"), F.coalesce("streamed", F.lit(False)).alias(
            "streamed")).write.mode("overwrite").parquet(f"{folder}/lines")
        _records(changed, version + 1).write.mode("overwrite").parquet(f"{folder}/records")
        mark(spark, root, str(version + 1))
        sent.append(_send(spark, root, version + 1, deliver))
    out = spark.createDataFrame([], RECORDS)
    for records in sent:
        out = out.unionByName(records)
    return out.select("topic", "key", "value")


def _records(changed: DataFrame, sending: int) -> DataFrame:
    """The records of changed windows, each with headers that name this sending of it."""
    headers = sending_headers(str(sending), F.concat_ws("/", *WINDOW))
    parts = [profile_records(changed.where(F.col("profile") == profile), profile, headers)
             for profile in ("fixed", "calendar")]
    return parts[0].unionByName(parts[1])


def _send(spark: SparkSession, root: str, version: int, deliver: Callable[[DataFrame], None] | None) -> DataFrame:
    records = spark.read.schema(RECORDS).parquet(f"{slot(root, version)}/records")
    if deliver:
        deliver(records)
    else:
        records.withColumn("sending", F.lit(version)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("topic", "sending").parquet(os.path.join(root, "topics"))
    mark(spark, root, f"{version}.sent")
    return records
