"""Incident feed sources: the feed-line table and raw feed files.

A feed file is a text file of ``;``-separated lines; header lines may stand
anywhere.  Only a line feed ends a line.  ``file_name`` is relative to the feed
root.
"""

from __future__ import annotations

import io
import os
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


def read_feed_table(spark: SparkSession, path: str, tasks: int | None = None) -> DataFrame:
    """Feed lines stored as a table (``file_name, line_no, line``).

    ``tasks`` deals the raw lines over so many tasks, which pays for a table of
    few large row groups; without it they are read as they are split.
    """
    lines = spark.read.parquet(path).select("file_name", "line_no", "line")
    return lines.repartition(tasks) if tasks else lines


def _file_name(root: str) -> Column:
    """Name of the file being read, without the root and as it is on disk."""
    path = re.sub(SCHEME, "", root)
    base = path if root != path or path.startswith("/") else os.path.abspath(path)
    base = re.sub("/+", "/", base + "/")  # as file systems report it
    # Every line has its path, most of which need no decoding.  It turns a plus sign into a space, so that is encoded first.
    encoded = F.col("_metadata.file_path")
    decoded = F.when(F.contains(encoded, F.lit("%")), F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))).otherwise(encoded)
    found = F.regexp_replace(decoded, SCHEME, "")
    return F.when(F.startswith(found, F.lit(base)), F.substring(found, len(base) + 1, 1 << 30)).otherwise(
        F.substring_index(found, "/", -1))


def _source(reader, root: str, glob: str | None):
    """All files under ``root`` at any depth, or those that ``glob`` matches."""
    reader = reader.format("text").option("lineSep", "\n")
    if glob is None:
        return reader.option("recursiveFileLookup", True).load(root)
    return reader.load(root.rstrip("/") + "/" + glob)


def read_feed_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Lines of the feed files under ``root``, or of the one file that it names.

    Large files are read by many tasks: each numbers the lines of its own part of
    a file, and the line counts of the parts before it are added.  Files whose names start
    with ``_`` or ``.``, which Spark skips, are read too.  A root without any file is an error.
    """
    parts, skipped = None, [] if glob else skipped_files(spark, root)
    if not _named_like_skipped(root):
        parts = _source(spark.read, root, glob).select(
            _file_name(root).alias("file_name"), F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    if skipped:
        own = read_ranges(spark, skipped)
        parts = own if parts is None else parts.unionByName(own)
    elif parts is None or parts.isEmpty() and not _holds_files(spark, root):
        raise FileNotFoundError(f"no feed files under {root}")
    return with_line_numbers(parts).select("file_name", "line_no", "line")


def part_counts() -> list[Column]:
    """Of each part of a file: its first row, and how many it has."""
    return [F.min("row").alias("first"), F.count("*").alias("n")]


def with_line_numbers(parts: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Replace ``part`` and ``row`` of lines by ``line_no``, their number in the whole file.

    ``row`` counts up within each ``part`` of a file, from any number.  ``counts`` has the
    :func:`part_counts` of each ``file_name, part``; without it the lines are read once more.
    """
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    if counts is None:
        counts = parts.groupBy("file_name", "part").agg(*part_counts())
    counts = counts.select(
        "file_name", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    # A row per part of a file is little to send to every task; the lines then stay where they were read.
    return parts.join(F.broadcast(counts), ["file_name", "part"]).withColumn(
        "line_no", (F.col("row") + F.col("shift")).cast("int")).drop("part", "row", "shift")


def _named_like_skipped(path: str) -> bool:
    return path.rstrip("/").rsplit("/", 1)[-1].startswith(("_", "."))


def _store(spark: SparkSession, root: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def _holds_files(spark: SparkSession, root: str) -> bool:
    path, store = _store(spark, root)
    return store.exists(path) and store.listFiles(path, True).hasNext()


def skipped_files(spark: SparkSession, root: str) -> list[tuple[str, str, int]]:
    """``path, file_name, bytes`` of the files at or under ``root`` that Spark skips for their names.

    They lie in the folder itself or in folders at any depth; the store matches the names,
    so the others aren't listed here.
    """
    path, store = _store(spark, root)
    if not store.exists(path):
        return []
    status = store.getFileStatus(path)
    base, found = status.getPath().toString(), []

    def add(file) -> None:
        name = file.getPath().toString()
        found.append((name, name[len(base):].lstrip("/") or file.getPath().getName(), file.getLen()))

    if status.isFile():
        if _named_like_skipped(root):
            add(status)
        return found
    level = base
    while store.globStatus(spark._jvm.org.apache.hadoop.fs.Path(level + "/*")):
        for file in store.globStatus(spark._jvm.org.apache.hadoop.fs.Path(level + "/{_,.}*")):
            if file.isFile():
                add(file)
            else:
                inside = store.listFiles(file.getPath(), True)
                while inside.hasNext():
                    add(inside.next())
        level += "/[^_.]*"
    return found


def read_ranges(spark: SparkSession, files: list[tuple[str, str, int]], range_bytes: int = 64 << 20) -> DataFrame:
    """``file_name, part, row, line`` of text files, in ranges of bytes that tasks read on their own.

    A line belongs to the range that it starts in.
    """
    ranges = spark.createDataFrame(files, "path string, file_name string, bytes long").where("bytes > 0").select(
        "path", "file_name", F.explode(F.expr(f"sequence(0L, bytes - 1, {range_bytes}L)")).alias("part"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, name, part in zip(*(c.to_pylist() for c in batch.columns)):
                store, place = FileSystem.from_uri(path.removeprefix("file:") if path.startswith("file:") else quote(path, ":/@"))
                with store.open_input_file(place) as file:
                    text, row, lines = io.BufferedReader(file, 1 << 20), 0, []
                    if part:  # the line that holds the byte before this range starts in an earlier one
                        text.seek(part - 1)
                        text.readline()
                    at = text.tell()
                    while at < part + range_bytes and (line := text.readline()):
                        at += len(line)
                        lines.append(line.removesuffix(b"\n").decode("utf-8", "replace"))
                        if len(lines) == 10_000:
                            yield _lines(name, part, row, lines)
                            row, lines = row + len(lines), []
                    yield _lines(name, part, row, lines)

    return ranges.repartition(F.col("path"), F.col("part")).mapInArrow(
        read, "file_name string, part long, row long, line string")


def _lines(name: str, part: int, row: int, lines: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([name] * len(lines), pa.string()), pa.array([part] * len(lines), pa.int64()),
         pa.array(range(row, row + len(lines)), pa.int64()), pa.array(lines, pa.string())], names=["file_name", "part", "row", "line"])


def stream_feed_files(spark: SparkSession, root: str, glob: str | None = None,
                      files_per_trigger: int = 1, parts: bool = False) -> DataFrame:
    """Feed files arriving under ``root`` as a stream of ``file_name, arrived, line``.

    With ``parts``, each line also has the ``part`` of the file that its task reads, from which
    :func:`number_batch` finds line numbers.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
    return _source(reader, root, glob).select(
        _file_name(root).alias("file_name"), F.col("_metadata.file_modification_time").alias("arrived"),
        *[F.col("_metadata.file_block_start").alias("part")] * parts, F.col("value").alias("line"))


def with_rows(batch: DataFrame) -> DataFrame:
    """Count the lines of a micro-batch where they are read (``row``), to number them once they are stored."""
    return batch.withColumn("row", F.monotonically_increasing_id())


def number_batch(batch: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Give the lines of a micro-batch, streamed with ``parts``, their ``line_no``.

    Lines that were stored since bring their ``row`` (:func:`with_rows`); ``counts`` as in :func:`with_line_numbers`.
    """
    return with_line_numbers(batch if "row" in batch.columns else with_rows(batch), counts)
