"""Schemas of every table in the candle flow.

Every reader passes one of these, so nothing is inferred: partition values
such as ``folder_ts`` stay strings and Parquet INT32 ``trades`` can be read
either as the lake's int or widened to the raw table's bigint.
"""

from pyspark.sql import types as T

CANDLE_FIELDS = [
    T.StructField("symbol", T.StringType()),
    T.StructField("open_time", T.TimestampType()),
    T.StructField("close_time", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
]

RAW = T.StructType(
    CANDLE_FIELDS
    + [
        T.StructField("trades", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
RAW_COLUMNS = RAW.fieldNames()

STAGING = T.StructType([T.StructField("kline_pk", T.StringType())] + RAW.fields)
STAGING_COLUMNS = STAGING.fieldNames()

LAKE = T.StructType(
    CANDLE_FIELDS
    + [
        T.StructField("trades", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("folder_ts", T.StringType()),
    ]
)
LAKE_COLUMNS = LAKE.fieldNames()

# The lake as the raw-table load reads it: trades widened to bigint.
LAKE_AS_RAW = T.StructType(RAW.fields + [T.StructField("folder_ts", T.StringType())])

TOPIC = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("msg_timestamp", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

FRAMES = T.StructType(
    [
        T.StructField("frame_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

LAKE_OBJECTS = T.StructType(
    [
        T.StructField("object_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("generation", T.LongType()),
        T.StructField("content_type", T.StringType()),
    ]
)

LOAD_LOG = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("folder_ts", T.StringType()),
        T.StructField("generation", T.LongType()),
        T.StructField("source_object", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

SYMBOLS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("launch_year", T.LongType()),
    ]
)

# Decoded topic record: the typed message the landing stream reads.
MESSAGE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("open_time", T.LongType()),
        T.StructField("close_time", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("trades", T.IntegerType()),
        T.StructField("ingested_at", T.StringType()),
    ]
)

COMMITS = T.StructType(
    [
        T.StructField("folder_ts", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("watermark", T.TimestampType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

TABLES = {
    "raw_klines": RAW,
    "kline_fact": STAGING,
    "lake_candles": LAKE,
    "topic_messages": TOPIC,
    "uneven_topic": TOPIC,
    "feed_frames": FRAMES,
    "lake_objects": LAKE_OBJECTS,
    "load_log": LOAD_LOG,
    "symbol_dim": SYMBOLS,
}
