"""Candle topic records to typed messages and lake rows.

A record value is a flat JSON object with ten fields; prices and volume may
arrive as decimal strings or JSON numbers, so every field is read as text
first and then cast (reading a quoted number straight into a double gives
NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.functions.once import with_json_object
from candleworks.functions.time import millis_to_timestamp, parse_ingested_at, partition_label_ms

MESSAGE_FIELDS = (
    "symbol",
    "open_time",
    "close_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "trades",
    "ingested_at",
)
BUCKET_S = 60


def parse_messages(records: DataFrame) -> DataFrame:
    """Add ``_m``: the value as a string map, NULL unless it is UTF-8 JSON text of an object."""
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    return with_json_object(records, "_m", text)


def message_reason() -> Column:
    m = F.col("_m")
    missing = F.lit(False)
    for name in MESSAGE_FIELDS:
        missing = missing | ~F.map_contains_key(m, F.lit(name))
    return F.when(m.isNull(), F.lit("invalid_json")).when(missing, F.lit("missing_field"))


def classify_messages(records: DataFrame) -> DataFrame:
    parsed = parse_messages(records)
    return parsed.withColumn("_reason", message_reason())


def rejected_messages(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("_reason").isNotNull()).select(
        "topic_partition", "topic_offset", F.col("_reason").alias("reason")
    )


def typed_messages(classified: DataFrame, *more: str) -> DataFrame:
    """Decoded records: ten typed columns, keyed by partition and offset, and ``more`` columns."""
    m = F.col("_m")
    return classified.where(F.col("_reason").isNull()).select(
        "topic_partition",
        "topic_offset",
        m["symbol"].alias("symbol"),
        m["open_time"].try_cast("bigint").alias("open_time"),
        m["close_time"].try_cast("bigint").alias("close_time"),
        *[m[c].try_cast("double").alias(c) for c in ("open", "high", "low", "close", "volume")],
        m["trades"].try_cast("int").alias("trades"),
        m["ingested_at"].alias("ingested_at"),
        *more,
    )


def decode_messages(records: DataFrame) -> DataFrame:
    return typed_messages(classify_messages(records))


def project_lake(messages: DataFrame, width_s: int = BUCKET_S, *more: str) -> DataFrame:
    """The lake row: event times as timestamps, whole-second receipt time, bucket label, and ``more`` columns."""
    return messages.select(
        "symbol",
        millis_to_timestamp("open_time").alias("open_time"),
        millis_to_timestamp("close_time").alias("close_time"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "trades",
        parse_ingested_at("ingested_at").alias("ingested_at"),
        partition_label_ms("close_time", width_s).alias("folder_ts"),
        *more,
    )
