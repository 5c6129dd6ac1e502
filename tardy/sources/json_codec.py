"""JSON incident payloads exchanged between jobs.

A payload is ``{"eventTime": <epoch ms>, "delay": <minutes or null>,
"boro": ..., "reason": ..., "companyName": ...}`` with every key present and
nulls written out.  Decoding is strict: a payload that is not a JSON object (or has single
quotes or NaN, which JSON doesn't know) fails the job instead of producing a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("eventTime", T.LongType()),
    T.StructField("delay", T.DoubleType()),
    T.StructField("boro", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("companyName", T.StringType()),
])


def encode_incidents(incidents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add nothing, keep ``keep`` and turn each incident into ``payload``."""
    body = F.struct(
        F.unix_millis("event_time").alias("eventTime"),
        F.col("delay_minutes").cast("double").alias("delay"),
        F.col("area").alias("boro"),
        F.col("reason").alias("reason"),
        F.col("company").alias("companyName"),
    )
    return incidents.select(*keep, F.to_json(body, {"ignoreNullFields": "false"}).alias("payload"))


def decode_incidents(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed incidents from ``payload``; missing keys and JSON nulls are null."""
    # As the only element of a list, a payload can neither be blank nor have text after it.
    listed = F.from_json(F.concat(F.lit("["), F.col("payload"), F.lit("]")), T.ArrayType(PAYLOAD_SCHEMA),
                         {"mode": "FAILFAST", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    one_object = F.coalesce((F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull(), F.lit(False))
    parsed = F.when(F.col("payload").isNotNull() & ~one_object, F.raise_error(
        F.concat(F.lit("not one JSON object: "), F.col("payload")))).otherwise(F.get(listed, F.lit(0)))
    rows = payloads.select(*keep, parsed.alias("p"))
    return rows.select(
        *keep,
        F.timestamp_millis(F.col("p.eventTime")).alias("event_time"),
        F.col("p.delay").alias("delay_minutes"),
        F.col("p.boro").alias("area"),
        F.col("p.reason").alias("reason"),
        F.col("p.companyName").alias("company"),
    )
