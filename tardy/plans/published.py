"""Report lines after publication: read back from their topics, and checked against a
full recomputation."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tardy.functions.fields import split_fields_col
from tardy.operators.reports import AM_HEADER, PM_HEADER
from tardy.plans.reports import LIST_SEPARATORS, REPORTS
from tardy.sources.topics import CALENDAR_OUTPUT_PREFIX, FIXED_OUTPUT_PREFIX

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ITEM = "array<struct<slot:string,position:int,name:string,value:double>>"


def _topics(*families: str) -> list[str]:
    return [f"{prefix}-{name.replace('_', '-')}" for prefix in (FIXED_OUTPUT_PREFIX, CALENDAR_OUTPUT_PREFIX)
            for name, (family, _) in REPORTS.items() if family in families]


def _item(slot: Column, position: Column, name: Column, value: Column) -> Column:
    return F.struct(slot.alias("slot"), (position + 1).cast("int").alias("position"), name.alias("name"),
                    value.cast("double").alias("value"))


def _pairs(fields: Column) -> tuple[Column, Column]:
    """Whether name and number take turns after the label, and the items they make."""
    rest = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))
    names, numbers = F.filter(rest, lambda _, i: i % 2 == 0), F.filter(rest, lambda _, i: i % 2 == 1)
    right = (F.size(names) == F.size(numbers)) & F.forall(numbers, lambda x: x.rlike(NUMBER))
    return right, F.transform(F.arrays_zip(names.alias("name"), numbers.alias("number")), lambda x, i: _item(
        F.lit(None).cast("string"), i, x["name"], x["number"].try_cast("double")))


def _lists(fields: Column, calendar: Column) -> tuple[Column, Column]:
    """Whether the line has both slots' lists, and the reasons that they name."""
    am, pm = F.get(fields, F.lit(2)), F.get(fields, F.lit(4))
    right = (F.size(fields) == 5) & (F.get(fields, F.lit(1)) == AM_HEADER) & (F.get(fields, F.lit(3)) == PM_HEADER)
    for text in (am, pm):
        right &= F.startswith(text, F.lit("[")) & F.endswith(text, F.lit("]")) & (F.length(text) >= 2)

    def reasons(slot: str, text: Column) -> Column:
        inner = F.substring(text, F.lit(2), F.length(text) - 2)
        names = F.when(calendar, F.split(inner, LIST_SEPARATORS["calendar"], -1)).otherwise(
            F.split(inner, LIST_SEPARATORS["fixed"], -1))
        return F.when(inner == "", F.array().cast(ITEM)).otherwise(F.transform(
            names, lambda name, i: _item(F.lit(slot), i, name, F.lit(None))))

    return right, F.concat(reasons("am", am), reasons("pm", pm))


def read_report_lines(records: DataFrame) -> DataFrame:
    """Take the lines of the fourteen report topics apart; other topics are ignored.

    Adds ``window_label, items`` and ``right`` to the broker's columns.  ``right`` is false
    for a value that is no report line: invalid UTF-8, no real date first, names and
    numbers that don't take turns, lists that aren't whole.
    """
    pairs, lists = _topics("area", "company"), _topics("reason")
    text, whole = F.col("value").cast("string"), F.coalesce(F.is_valid_utf8(F.col("value").cast("string")), F.lit(False))
    place = ["topic", "partition", "offset", "timestamp", "value"]
    rows = records.where(F.col("topic").isin(pairs + lists)).select(
        *place, split_fields_col(F.when(whole, text)).alias("fields"))
    fields = F.col("fields")
    label, listed = F.get(fields, F.lit(0)), F.col("topic").isin(lists)
    paired_right, paired = _pairs(fields)
    listed_right, reasons = _lists(fields, F.startswith("topic", F.lit(CALENDAR_OUTPUT_PREFIX)))
    dated = label.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z") & F.replace(label, F.lit("/"), F.lit("-")).try_cast(
        "date").isNotNull()
    right = F.coalesce(dated & F.when(listed, listed_right).otherwise(paired_right), F.lit(False))
    return rows.select(*place, label.alias("window_label"), right.alias("right"),
                       F.when(right, F.when(listed, reasons).otherwise(paired)).alias("items"))


def load_report_lines(records: DataFrame, folder: str) -> DataFrame:
    """Store the newest figures of each published window as a typed table.

    ``records`` has the broker's columns.  A value that is no report line (see
    :func:`read_report_lines`) replaces nothing and is kept in ``folder/set_aside``.  Of each
    topic and window the line with the greatest timestamp counts, then partition, then offset.

    Returns ``folder/items``: ``topic, window_label, slot, position, name, value``, a
    row per item of a line.
    """
    spark, rows = records.sparkSession, read_report_lines(records)
    rows.where("not right").select("topic", "partition", "offset", "timestamp", "value").write.mode(
        "overwrite").parquet(os.path.join(folder, "set_aside"))
    newest = rows.where("right").groupBy("topic", "window_label").agg(
        F.max_by("items", F.struct("timestamp", "partition", "offset")).alias("items"))
    items = newest.select("topic", "window_label", F.inline("items"))
    items.write.mode("overwrite").parquet(os.path.join(folder, "items"))
    return spark.read.schema(items.schema).parquet(os.path.join(folder, "items"))


def changed_versions(records: DataFrame) -> DataFrame:
    """Every published version of a window whose figures differ from the version before.

    The lines of a topic and window, by timestamp, partition and offset, are its versions,
    from 1.  Mean delays can name their areas in any order; rankings can't.  So a record
    that was sent twice is a version, but no change.  Returns ``topic, window_label,
    version, changed_at, old_line, new_line``.
    """
    items = F.transform("items", lambda x: F.struct(x["slot"].alias("slot"), x["name"].alias("name"), x["value"].alias("value")))
    content = F.when(F.col("topic").isin(_topics("area")), F.array_sort(items)).otherwise(items)
    line = F.col("value").cast("string")
    versions = Window.partitionBy("topic", "window_label").orderBy("timestamp", "partition", "offset")
    rows = read_report_lines(records).where("right").select(
        "topic", "window_label", F.row_number().over(versions).cast("long").alias("version"),
        F.col("timestamp").alias("changed_at"), F.lag(line).over(versions).alias("old_line"), line.alias("new_line"),
        content.alias("content"), F.lag(content).over(versions).alias("before"))
    return rows.where("version > 1 and content != before").drop("content", "before")


def reconcile_reports(streamed: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compare streamed report lines with those of a full recomputation.

    Both have ``profile, report, window_label, line``.  One row per recomputed window:
    ``status`` is ``same``, ``changed`` if late lines made the streamed line wrong, or
    ``missing`` if the stream emitted none.
    """
    keys = ["profile", "report", "window_label"]
    rows = recomputed.select(*keys, F.col("line").alias("batch_line")).join(
        streamed.select(*keys, F.col("line").alias("streamed_line")), keys, "left")
    status = (F.when(F.col("streamed_line").isNull(), "missing")
              .when(F.col("streamed_line") == F.col("batch_line"), "same").otherwise("changed"))
    return rows.select(*keys, status.alias("status"), "streamed_line", "batch_line")
