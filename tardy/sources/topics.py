"""Broker topic records: the input topics and the report output topics.

Records have the broker shape ``topic, key binary, value binary[, timestamp]``.
The transforms here are plain DataFrame code; :func:`send` and
:func:`read_topic` are the only calls that need Spark's Kafka connector on the
classpath.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIXED_INPUT_TOPIC = "flink-topic"
CALENDAR_INPUT_TOPIC = "kafka-streams-topic"
FIXED_OUTPUT_PREFIX = "flink-output-topic"
CALENDAR_OUTPUT_PREFIX = "kafka-streams-output-topic"

_TWO_63 = Decimal(9223372036854775808)
_TWO_64 = Decimal(18446744073709551616)


def long_to_key(millis: Column) -> Column:
    """8-byte big-endian two's-complement encoding of a bigint."""
    return F.unhex(F.lpad(F.hex(millis.cast("bigint")), 16, "0"))


def key_to_long(key: Column) -> Column:
    """Inverse of :func:`long_to_key`; null unless the key is exactly 8 bytes."""
    unsigned = F.conv(F.hex(key), 16, 10).cast("decimal(20,0)")
    signed = F.when(unsigned >= F.lit(_TWO_63).cast("decimal(20,0)"),
                    unsigned - F.lit(_TWO_64).cast("decimal(20,0)")).otherwise(unsigned)
    return F.when(F.octet_length(key) == 8, signed.cast("bigint"))


def value_text(value: Column) -> Column:
    """UTF-8 text of a value; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def incident_records(lines: DataFrame) -> DataFrame:
    """Two records per line with a valid ``event_time``: one unkeyed on the
    fixed-profile topic (the broker stamps its time) and one on the
    calendar-profile topic keyed and stamped by the event time."""
    value = F.encode(F.col("line"), "UTF-8").alias("value")
    fixed = F.struct(F.lit(FIXED_INPUT_TOPIC).alias("topic"), F.lit(None).cast("binary").alias("key"),
                     value, F.lit(None).cast("timestamp").alias("timestamp"))
    keyed = F.struct(F.lit(CALENDAR_INPUT_TOPIC).alias("topic"),
                     long_to_key(F.unix_millis("event_time")).alias("key"),
                     value, F.col("event_time").alias("timestamp"))
    return lines.select(F.inline(F.array(fixed, keyed)), "file_name", "line_no")


def topic_lines(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic as ``partition, offset, event_key, line, timestamp``."""
    rows = records.where(F.col("topic") == topic)
    return rows.select("partition", "offset", key_to_long(F.col("key")).alias("event_key"),
                       value_text(F.col("value")).alias("line"), "timestamp")


def report_topic(report: Column, profile: str) -> Column:
    """Output topic of a report: ``query1_daily`` -> ``...-query1-daily``."""
    prefix = FIXED_OUTPUT_PREFIX if profile == "fixed" else CALENDAR_OUTPUT_PREFIX
    return F.concat(F.lit(prefix + "-"), F.regexp_replace(report, "_", "-"))


def profile_records(rows: DataFrame, profile: str, *more: Column) -> DataFrame:
    """One record per report line of a profile: unkeyed in the fixed one, keyed by the
    period in the calendar one.  ``more`` columns, such as headers, are added."""
    key = F.lit(None).cast("binary") if profile == "fixed" else F.encode(F.col("period_key"), "UTF-8")
    return rows.select(report_topic(F.col("report"), profile).alias("topic"), key.alias("key"),
                       F.encode(F.col("line"), "UTF-8").alias("value"), *more)


def sending_headers(sending: Column | str, window: Column) -> Column:
    """Headers that are the same again when a record is repeated, and only then."""
    sending = F.lit(sending) if isinstance(sending, str) else sending
    return F.array(*[F.struct(F.lit(name).alias("key"), F.encode(value, "UTF-8").alias("value"))
                     for name, value in (("sending", sending), ("window", window))]).alias("headers")


def header(name: str) -> Column:
    """Text of a record's header, null if it has none of this name."""
    return value_text(F.get(F.filter("headers", lambda h: h["key"] == name), F.lit(0))["value"])


def report_records(fixed: DataFrame, calendar: DataFrame) -> DataFrame:
    """The records of both profiles."""
    return profile_records(fixed, "fixed").unionByName(profile_records(calendar, "calendar"))


def send(records: DataFrame, bootstrap_servers: str) -> None:
    """Write records to their topics, with their ``headers`` if they have any (Spark's Kafka
    sink, which can send a record again after a failure)."""
    (records.select("topic", "key", "value", *[c for c in records.columns if c == "headers"]).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               streaming: bool = True) -> DataFrame:
    """Subscribe from the earliest offset, reading committed records only, with their headers."""
    reader = spark.readStream if streaming else spark.read
    return (reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("kafka.isolation.level", "read_committed")
            .option("includeHeaders", "true")
            .load())
