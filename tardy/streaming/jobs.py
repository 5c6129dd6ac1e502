"""Streaming jobs: feed files (or topic records) in, files out, with a
checkpoint per query so that a restart resumes without loss or repeats.

Every job runs with ``availableNow``: it processes what has arrived (one
micro-batch per ``files_per_trigger`` files, in arrival order), emits the
windows that have closed and stops.  Running it again with the same checkpoint
continues where it stopped.

Windowed reports run incrementally (:mod:`tardy.streaming.incremental`): a
line is late when its window closed before its step, judged by the greatest
event time of all earlier steps.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tardy.operators.decode import decode_lines, with_delay_minutes
from tardy.operators.rollup import BUCKET_MICROS
from tardy.plans.reports import REPORTS
from tardy.session import ensure_utc
from tardy.sources.feed import number_batch, stream_feed_files, with_rows
from tardy.sources.topics import (CALENDAR_INPUT_TOPIC, FIXED_OUTPUT_PREFIX, header, profile_records, sending_headers,
                                  topic_lines, value_text)
from tardy.streaming.incremental import (LATE_LINES, IncrementalReport, drain, in_steps, late_lines, read_all_emitted,
                                         read_emitted, run_incremental, take_in, with_level)

PUBLISHED = "key binary, value binary, topic string, batch_id long"


def start_to_folder(df: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append a streaming frame to a Parquet folder until the input is drained."""
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_report_stream(spark: SparkSession, feed_root: str, name: str, root: str,
                      checkpoint: str, profile: str = "fixed", zone: str = "UTC",
                      week_rule: str = "iso", files_per_trigger: int = 1,
                      stop_after_batches: int | None = None, glob: str | None = None) -> DataFrame:
    """Run (or resume) one report over feed files arriving under ``feed_root``;
    its state and emitted rows live under ``root``.  Returns the emitted rows."""
    ensure_utc(spark)
    lines = stream_feed_files(spark, feed_root, glob, files_per_trigger)
    report = IncrementalReport(name, profile, zone, week_rule)
    run_incremental(lines, {name: report}, root, checkpoint, zone, stop_after_batches)
    return read_emitted(spark, root, name, report.family)


def run_all_reports_stream(spark: SparkSession, feed_root: str, root: str, checkpoint: str,
                           files_per_trigger: int = 1,
                           stop_after_batches: int | None = None, profile: str = "fixed",
                           glob: str | None = None) -> DataFrame:
    """One read of the feed stream feeds all seven reports of a profile; each
    report keeps its own state, closes its own windows and writes its final
    lines to its own folder.  Returns ``report, window_label, line``, and ``period_key``
    in the calendar profile."""
    ensure_utc(spark)
    lines = stream_feed_files(spark, feed_root, glob, files_per_trigger)
    reports = {name: IncrementalReport(name, profile) for name in REPORTS}
    run_incremental(lines, reports, root, checkpoint, "UTC", stop_after_batches)
    emitted = read_all_emitted(spark, root)
    return emitted if profile == "calendar" else emitted.drop("period_key")


def run_topic_reports_stream(records: DataFrame, topic: str, partitions: int, profile: str, root: str,
                             checkpoint: str, deliver: Callable[[DataFrame], None] | None = None) -> None:
    """Stream an input topic through the seven reports of a profile and publish each
    final line to its report's output topic.

    ``records`` has the broker's columns, in order of offset from one micro-batch to
    the next; ``partitions`` is how many the topic has, all of which must pass a
    window before it closes.  ``deliver`` sends records to a broker, again if a
    micro-batch is replayed; their headers ``sending`` and ``window`` are then the same too, by
    which :func:`run_archive_stream` drops repeats.  Without it they are stored once, under
    ``root/topics/topic=<name>``.
    """
    spark = records.sparkSession
    ensure_utc(spark)
    sender = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint)  # the same after a restart, another in a new run

    def publish(rows: DataFrame, batch_id: int) -> None:
        out = profile_records(rows, profile)
        if deliver:
            window = F.concat_ws("/", F.lit(profile), "report", "window_label")
            deliver(profile_records(rows, profile, sending_headers(f"{sender}/{batch_id}", window)))
        else:
            (out.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("topic", "batch_id")
             .parquet(os.path.join(root, "topics")))

    spark.createDataFrame([], PUBLISHED).write.mode("ignore").partitionBy("topic", "batch_id").parquet(
        os.path.join(root, "topics"))
    reports = {name: IncrementalReport(name, profile) for name in REPORTS}
    run_incremental(topic_lines(records, topic), reports, root, checkpoint, partitions=partitions, publish=publish)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """``topic, key, value`` of the records that a stream has stored under ``root``."""
    return spark.read.schema(PUBLISHED).parquet(os.path.join(root, "topics")).select("topic", "key", "value")


def run_archive_stream(records: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """Store the lines of the fixed-profile output topics as they arrive, in ``folder/destination=<topic>``.

    ``records`` is a stream with the broker's columns and ``headers``.  A record that was sent again, as its
    headers show, is stored once; a later correction is another sending and is stored too.  Records
    without these headers all count.  The state has a row for each line stored.  To clear what an
    earlier run stored, start with a new folder and checkpoint.  Returns ``destination, line``.
    """
    ensure_utc(records.sparkSession)
    place = F.struct("partition", "offset")
    lines = records.where(F.startswith("topic", F.lit(FIXED_OUTPUT_PREFIX + "-"))).select(
        F.col("topic").alias("destination"), value_text(F.col("value")).alias("line"),
        header("sending").alias("sending"), header("window").alias("window"),
        F.when(header("sending").isNull() | header("window").isNull(), place).alias("place"))
    once = lines.dropDuplicates(["destination", "sending", "window", "place"]).select("destination", "line")
    drain(once.writeStream.format("text").option("lineSep", "\n").partitionBy("destination").option("path", folder)
          .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return records.sparkSession.read.schema("value string, destination string").text(folder, lineSep="\n").select(
        "destination", F.col("value").alias("line"))


def run_to_table(lines: DataFrame, make: Callable[[DataFrame, int], DataFrame], sink: str, schema: str, checkpoint: str,
                 stop_after_batches: int | None = None) -> DataFrame:
    """Append what ``make`` gives for each micro-batch to a table, and return the table.

    A replayed micro-batch replaces its own rows, so a restart neither skips nor repeats any.
    """
    spark = lines.sparkSession
    spark.createDataFrame([], f"{schema}, batch_id long").write.mode("ignore").partitionBy("batch_id").parquet(sink)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        (make(batch, batch_id).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(sink))

    drain(lines.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
          .trigger(availableNow=True).start(), stop_after_batches)
    return spark.read.schema(schema).parquet(sink).drop("batch_id")


def run_normalize_stream(spark: SparkSession, feed_root: str, sink: str, checkpoint: str,
                         files_per_trigger: int = 1, glob: str | None = None) -> DataFrame:
    """Delay minutes of every line with a delay field, as feed files arrive.

    Many tasks share a large file."""
    ensure_utc(spark)

    def normalized(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = decode_lines(number_batch(batch), keep=("file_name", "line_no"))
        return with_delay_minutes(rows.where(F.col("delay_text").isNotNull())).select(
            "file_name", "line_no", "delay_text", "delay_minutes")

    return run_to_table(stream_feed_files(spark, feed_root, glob, files_per_trigger, parts=True), normalized, sink,
                        "file_name string, line_no int, delay_text string, delay_minutes double", checkpoint)


def run_late_lines_stream(spark: SparkSession, feed_root: str, root: str, checkpoint: str, files_per_trigger: int = 1,
                          stop_after_batches: int | None = None, glob: str | None = None,
                          reports: list[IncrementalReport] | None = None) -> DataFrame:
    """Lines that come too late for a streamed report, and by how much, as feed files arrive.

    Covers the seven reports of both profiles unless ``reports`` names others.  A line has a row for
    each report that drops it but could have used it.  It would have counted with any grace longer
    than its ``late_ms``.
    """
    ensure_utc(spark)
    reports = reports or [IncrementalReport(name, profile) for profile in ("fixed", "calendar") for name in REPORTS]

    def late(batch: DataFrame, batch_id: int) -> DataFrame:
        incidents, blocks, before, _ = take_in(in_steps(with_rows(batch)), root, batch_id)
        return late_lines(with_level(incidents, before, BUCKET_MICROS, blocks), reports)

    return run_to_table(stream_feed_files(spark, feed_root, glob, files_per_trigger, parts=True), late,
                        os.path.join(root, "late"), LATE_LINES, checkpoint, stop_after_batches)


def topic_incidents(records: DataFrame, topic: str = CALENDAR_INPUT_TOPIC) -> DataFrame:
    """Decoded incidents (valid time only) of a topic's records, keeping
    partition and offset."""
    lines = topic_lines(records, topic)
    rows = decode_lines(lines, keep=("partition", "offset"))
    rows = with_delay_minutes(rows.where(F.col("event_time").isNotNull()))
    return rows.select("partition", "offset", "event_time", "reason", "area", "company",
                       "delay_text", "delay_minutes")


def run_topic_ingest_stream(spark: SparkSession, records: DataFrame, sink: str,
                            checkpoint: str) -> DataFrame:
    """Stream topic records into a decoded incident table; the checkpoint keeps
    the source position so a restart neither skips nor repeats records."""
    ensure_utc(spark)
    drain(start_to_folder(topic_incidents(records), sink, checkpoint))
    return spark.read.parquet(sink)
