"""Windowed reports kept up to date by a stream, whatever its micro-batches are.

A line is late for a report when an earlier step of its source holds an event time
at or after the end of the line's window plus the report's grace.  The steps are the
feed files in order of arrival, or the records of a topic partition in order of offset.
``foreachBatch`` handles each micro-batch with ordinary batch operators:

1. decode the lines and find, for each, the greatest event time of all earlier steps;
2. add them up once into the short time buckets that all reports share, apart for
   each bucket that the greatest earlier time fell in;
3. roll the buckets up to the windows of each report, without late ones, and store these changes;
4. emit the windows that closed, once, from the changes of all micro-batches.

A batch stores a row per window and key that it touches, however many others are open.  Every
``BATCHES_PER_MERGE``-th batch also adds up what is left of the open windows, so that the later ones
read few folders and the state doesn't grow with the length of the stream.

The folders are used in turn: a batch replaces only what no batch reads any more, so a replayed
batch starts from the same state.  It also rewrites its own output.  A restart therefore neither
loses nor repeats a window.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tardy.operators.decode import decode_lines, with_delay_minutes
from tardy.operators.rollup import BUCKET_MICROS, bucket_partials
from tardy.plans.reports import REPORTS, VALUE_COLUMNS, WindowedReport, format_windows, in_windows
from tardy.sources.feed import number_batch, part_counts

# Lateness accepted by the calendar profile, per report family and grain.
CALENDAR_GRACE_SECONDS = {
    ("area", "day"): 8 * 3600, ("area", "week"): 7 * 86400, ("area", "month"): 20 * 86400,
    ("reason", "day"): 8 * 3600, ("reason", "week"): 5 * 86400,
    ("company", "day"): 8 * 3600, ("company", "week"): 5 * 86400,
}

EMITTED = ("window_label string, means map<string,double>, am array<string>, pm array<string>, "
           "ranking array<struct<company:string,score:double>>, line string, period_key string, "
           "report string, batch_id long")
PROGRESS = "source string, latest long"
LATE_LINES = "profile string, report string, file_name string, line_no int, window_label string, late_ms long"
# Windows of zones other than UTC start at whole quarters of an hour.
ZONE_BUCKET_MICROS = 15 * 60 * 1_000_000
OFFSETS_PER_BLOCK = 1 << 16
# A stream has to keep the number that it started with.
BATCHES_PER_MERGE = 16
SUMS = ("n", "total_minutes", "score")


def grace_seconds(name: str, profile: str) -> int:
    family, grain = REPORTS[name]
    return CALENDAR_GRACE_SECONDS[(family, grain)] if profile == "calendar" else 0


@dataclass
class IncrementalReport(WindowedReport):
    """One report of a stream: its windows, and how late a line may come (``grace``
    seconds, in whole quarters of an hour, or four hours in UTC)."""

    grace: int | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.grace is None:
            self.grace = grace_seconds(self.name, self.profile)


def counted(buckets: DataFrame, reports: list[IncrementalReport]) -> DataFrame:
    """Bucket sums in the windows of all reports, without those that came too late."""
    grace = F.create_map(*[F.lit(x) for r in reports for x in (r.name, r.grace * 1_000_000)])
    rows = in_windows(buckets, reports).withColumn("closes", F.unix_micros("window.end") + grace[F.col("report")])
    return rows.where(F.col("level").isNull() | (F.col("closes") > F.col("level"))).select(
        "report", "window", "closes", "k1", "k2", "n", "total_minutes", "score")


def in_steps(lines: DataFrame) -> DataFrame:
    """Name the ``source`` and ``block`` of each line, by which steps are ordered.

    Feed files come in order of arrival, then name.  Topic records come in order of
    offset (``place``) in their partition; blocks let many tasks share a partition.
    """
    if "offset" in lines.columns:
        return lines.select(F.col("partition").cast("string").alias("source"),
                            F.floor(F.col("offset") / OFFSETS_PER_BLOCK).alias("block"),
                            F.col("offset").alias("place"), "line")
    return lines.select(F.lit("feed").alias("source"), F.struct("arrived", "file_name").alias("block"), "line",
                        *[c for c in ("file_name", "part", "row") if "row" in lines.columns])


def with_level(incidents: DataFrame, before: DataFrame, bucket: int, blocks: DataFrame | None = None) -> DataFrame:
    """Add ``level``, the start of the time bucket (microseconds) that holds the greatest
    event time of all earlier steps; ``before`` has that of earlier micro-batches.

    ``blocks`` (:func:`take_in`) saves another read of the incidents."""
    at = F.unix_micros("event_time")
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    own = latest_of(incidents, at, "block") if blocks is None else latest_of(blocks, "latest", "block")
    blocks = own.withColumnRenamed("latest", "own").join(before, "source", "left").select(
        "source", "block", F.greatest("latest", F.max("own").over(earlier)).alias("seen"))
    # Blocks are few, while one of them may hold most of the incidents.
    rows, seen = incidents.join(F.broadcast(blocks), ["source", "block"]), F.col("seen")
    if "place" in incidents.columns:
        seen = F.greatest(seen, F.max(at).over(Window.partitionBy("source", "block").orderBy("place").rangeBetween(
            Window.unboundedPreceding, -1)))
    return rows.withColumn("seen", seen).withColumn("level", F.col("seen") - F.pmod("seen", F.lit(bucket)))


def latest_of(rows: DataFrame, at: Column | str, *keys: str, also: Iterable[Column] = ()) -> DataFrame:
    """The greatest time ``at`` (``latest``) of each source, or of further ``keys`` in it, and ``also`` other aggregates."""
    return rows.groupBy("source", *keys).agg(F.max(at).alias("latest"), *also)


def late_lines(incidents: DataFrame, reports: list[IncrementalReport]) -> DataFrame:
    """Numbered incidents of feed files (:func:`with_level`) that each report drops as too late.

    ``late_ms`` is how long after the end of its window the line's step began.
    """
    windows = F.array(*[F.struct(
        F.lit(r.profile).alias("profile"), F.lit(r.name).alias("report"), F.lit(r.family == "reason").alias("any_delay"),
        F.lit(r.grace * 1_000_000).alias("grace"), r.windowing.span("event_time")["end"].alias("end"),
        r.windowing.label(r.windowing.span("event_time")["start"]).alias("window_label")) for r in reports])
    # No window ends before a time that it holds, so most lines need no windows.
    rows = incidents.where(F.col("seen") > F.unix_micros("event_time")).select(
        F.col("block.file_name").alias("file_name"), "line_no", "delay_minutes", "seen", F.inline(windows))
    late = F.col("seen") - F.unix_micros("end")
    return rows.where((late >= F.col("grace")) & (F.col("any_delay") | F.col("delay_minutes").isNotNull())).select(
        "profile", "report", "file_name", "line_no", "window_label", F.floor(late / 1000).alias("late_ms"))


def stored(df: DataFrame, root: str, name: str, batch_id: int, slots: int = 2) -> DataFrame:
    """Write a table of this micro-batch, in the place of that ``slots`` batches ago, and read it back."""
    df.write.mode("overwrite").parquet(_slot(root, name, batch_id, slots))
    return df.sparkSession.read.schema(df.schema).parquet(_slot(root, name, batch_id, slots))


def earlier(spark: SparkSession, schema, root: str, name: str, batch_id: int) -> DataFrame:
    """What the micro-batch before this one has stored."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_slot(root, name, batch_id - 1))


def take_in(batch: DataFrame, root: str, batch_id: int, zone: str = "UTC") -> tuple[DataFrame, ...]:
    """Store the incidents of a micro-batch of :func:`in_steps`.

    Returns them, the greatest event time of each of their blocks, and that of each source before
    and after the micro-batch.  Lines with a ``row`` (:func:`tardy.sources.feed.with_rows`) get their ``line_no``.
    """
    decoded = decode_lines(batch, zone, keep=tuple(c for c in batch.columns if c != "line"))
    timed, numbered = F.col("event_time").isNotNull(), "row" in batch.columns
    # What is stored has a short plan, which Spark analyses anew for every report.  Line numbers also count
    # the lines without a time.
    incidents = stored(with_delay_minutes(decoded if numbered else decoded.where(timed)).drop(
        "n_fields", "delay_text"), root, "incidents", batch_id)
    # Progress has a row for each block, and one without a block for what came before.
    before = latest_of(earlier(batch.sparkSession, PROGRESS, root, "progress", batch_id), "latest")
    keys, counts = (("file_name", "part"), part_counts()) if numbered else ((), ())
    blocks = latest_of(incidents, F.unix_micros("event_time"), "block", *keys, also=counts)
    progress = stored(blocks.unionByName(before, allowMissingColumns=True), root, "progress", batch_id)
    blocks = progress.where(F.col("block").isNotNull())
    if numbered:
        incidents = number_batch(incidents, blocks).where(timed)
    return incidents, blocks, before, latest_of(progress, "latest")


def passed_by_all(progress: DataFrame, partitions: int) -> int | None:
    """The time up to which windows are closed: the least of the partitions' greatest event times,
    or null until each partition has one."""
    times = [r.latest for r in progress.collect()]  # a row per partition
    return min(times) if times and len(times) >= partitions else None


def with_changes(fresh: DataFrame, root: str, batch_id: int, closed_before: int | None) -> DataFrame:
    """Store the window sums that a micro-batch adds, and return those of all windows not emitted yet.

    A window may have several rows, one for each micro-batch since the last merge.
    """
    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("report", "window", "closes", "k1", "k2").agg(*[F.sum(c).alias(c) for c in SUMS])

    slots, own = 2 * BATCHES_PER_MERGE, summed(fresh)
    since = range(max(batch_id - 1, 0) // BATCHES_PER_MERGE * BATCHES_PER_MERGE, batch_id)
    if not since:
        return stored(own, root, "state", batch_id, slots)
    kept = fresh.sparkSession.read.schema(own.schema).parquet(*[_slot(root, "state", b, slots) for b in since])
    if closed_before is not None:
        kept = kept.where(F.col("closes") > closed_before)
    if batch_id % BATCHES_PER_MERGE == 0:
        return stored(summed(kept.unionByName(fresh)), root, "state", batch_id, slots)
    return stored(own, root, "state", batch_id, slots).unionByName(kept)


def run_incremental(lines: DataFrame, reports: dict[str, IncrementalReport], root: str, checkpoint: str,
                    zone: str = "UTC", stop_after_batches: int | None = None, partitions: int = 1,
                    publish: Callable[[DataFrame, int], None] | None = None):
    """Keep reports up to date from one stream of feed lines or topic records.

    A window closes when all ``partitions`` of the source have passed its end and
    grace.  Closed windows go to ``root/out/report=<name>``, or to ``publish`` with the
    number of the batch, which is the same again if the batch is replayed.  Returns the
    streaming query after it finished (or was stopped).
    """
    spark = lines.sparkSession
    bucket = BUCKET_MICROS if zone == "UTC" else ZONE_BUCKET_MICROS
    # Reading finds a table even before the first window has closed.
    spark.createDataFrame([], EMITTED).write.mode("ignore").partitionBy("report", "batch_id").parquet(_out(root))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        incidents, blocks, before, after = take_in(batch, root, batch_id, zone)
        closed = passed_by_all(after, partitions)
        buckets = bucket_partials(with_level(incidents, before, bucket, blocks), zone, ("level",), bucket)
        fresh = counted(buckets, list(reports.values()))
        fresh = fresh.withColumn("score", F.col("score").cast(f"decimal(38,{fresh.schema['score'].dataType.scale})"))
        due = with_changes(fresh, root, batch_id, passed_by_all(before, partitions)).where(F.col("closes") <= F.lit(closed))

        names = {r.report for r in due.select("report").distinct().collect()}
        if names:
            sums = due.groupBy("report", "window", "k1", "k2").agg(*[F.sum(c).alias(c) for c in SUMS])
            (publish or emit)(format_windows(sums, [r for r in reports.values() if r.name in names]), batch_id)

    def emit(rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("report", "batch_id").parquet(_out(root)))

    query = (in_steps(lines).writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    drain(query, stop_after_batches)
    return query


def _out(root: str) -> str:
    return os.path.join(root, "out")


def _slot(root: str, name: str, batch_id: int, slots: int = 2) -> str:
    return os.path.join(root, name, f"slot={batch_id % slots}")


def drain(query, stop_after_batches: int | None = None) -> None:
    """Wait for a query to finish, or stop it once it has run a number of
    micro-batches (used to exercise restarts)."""
    while stop_after_batches is not None and query.isActive:
        progress = query.lastProgress
        if progress is not None and progress["batchId"] >= stop_after_batches:
            query.stop()
            break
        time.sleep(0.05)
    query.awaitTermination()


def read_emitted(spark: SparkSession, root: str, key: str, family: str) -> DataFrame:
    """Rows a report has emitted so far (each window once); none before the
    first window has closed."""
    rows = spark.read.schema(EMITTED).parquet(_out(root))
    return rows.where(F.col("report") == key).select(*VALUE_COLUMNS[family])


def read_all_emitted(spark: SparkSession, root: str) -> DataFrame:
    """``report, window_label, line, period_key`` of all windows emitted so far."""
    return spark.read.schema(EMITTED).parquet(_out(root)).select("report", "window_label", "line", "period_key")
