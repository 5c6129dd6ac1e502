"""Archiving report topics: one destination per fixed-profile output topic."""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.sources.topics import CALENDAR_OUTPUT_PREFIX, FIXED_OUTPUT_PREFIX, value_text


def archive_topics(records: DataFrame, folder: str, print_calendar: bool = True) -> DataFrame:
    """Store the values of every fixed-profile output topic as text lines in
    ``folder/destination=<topic>`` (replacing earlier runs), in order of
    partition and offset when records carry them.  Values of calendar-profile
    topics are printed by the tasks that read them and stored nowhere.  Returns
    ``destination, line`` as stored.
    """
    spark = records.sparkSession
    place = [c for c in ("partition", "offset") if c in records.columns]
    lines = records.select(F.col("topic").alias("destination"),
                           value_text(F.col("value")).alias("line"), *place)
    fixed = lines.where(F.col("destination").startswith(FIXED_OUTPUT_PREFIX + "-"))
    if place:
        # Range partitions keep each topic in order across part files and split
        # a large topic over many tasks.
        fixed = (fixed.repartitionByRange("destination", *place)
                 .sortWithinPartitions("destination", *place))
    fixed.select("destination", "line").write.mode("overwrite").partitionBy(
        "destination").text(folder, lineSep="\n")
    if print_calendar:
        lines.where(F.col("destination").startswith(CALENDAR_OUTPUT_PREFIX + "-")).select(
            "destination", "line").foreachPartition(_print_lines)
    return spark.read.text(folder, lineSep="\n").select("destination", F.col("value").alias("line"))


def _print_lines(rows) -> None:
    for row in rows:
        sys.stdout.write(f"{row.destination} {row.line}\n")


def archive_folder(folder: str, destination: str) -> str:
    """Folder holding one destination's lines."""
    return os.path.join(folder, f"destination={destination}")
