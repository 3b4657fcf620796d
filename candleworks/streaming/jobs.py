"""Streaming jobs over a folder of tables: each drains its input and returns what it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.operators.watermarks import Pace
from candleworks.plans.ingest import CLOSED_CANDLES_SQL, DECODE_MESSAGES_SQL, FRAME_CHECKS_SQL
from candleworks.plans.lake import follow_commits
from candleworks.plans.models import BUILD_STAGING_FULL_SQL, DEDUP_SQL_TEMPLATE
from candleworks.session import configure, make_dirs, run_dir
from candleworks.sources.lake import read_raw
from candleworks.sources.tables import read_table
from candleworks.streaming.common import read_files
from candleworks.streaming.landing import LakeLanding, land_stream, read_topic_files
from candleworks.streaming.live import LiveVolume
from candleworks.streaming.normalize import FeedNormalizer, read_frame_files, read_topic_stream


def run_normalizer(spark: SparkSession, frames: DataFrame, symbols: DataFrame, base: str, after_write=None) -> FeedNormalizer:
    normalizer = FeedNormalizer(spark, base, symbols, after_write=after_write)
    normalizer.start(frames).awaitTermination()
    return normalizer


def normalize_feed_job(spark: SparkSession, root: str) -> DataFrame:
    """Normalize the captured frames as a stream; returns frame_id, key, value of every record."""
    configure(spark)
    frames = read_frame_files(spark, root, name_glob="feed_frames.parquet")
    normalizer = run_normalizer(spark, frames, read_table(spark, root, "symbol_dim"), run_dir(spark, "normalize_feed"))
    return normalizer.read_topic().select("frame_id", F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))


def land_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the topic table as a stream into a committed lake; returns the lake's rows."""
    configure(spark)
    lake = LakeLanding(spark, run_dir(spark, "land_stream"))
    records = read_topic_files(spark, root, name_glob="topic_messages.parquet")
    return land_stream(spark, records, lake)


def land_lagging_topic_job(spark: SparkSession, root: str) -> DataFrame:
    """Land a topic whose partitions run apart; returns each commit of each bucket, decided every 30 s of arrival."""
    configure(spark)
    lake = LakeLanding(spark, run_dir(spark, "land_lagging_topic"), pace=Pace())
    lake.start(read_topic_files(spark, root, name_glob="uneven_topic.parquet")).awaitTermination()
    lake.drain()
    return lake.read_commits().select("folder_ts", "version", "committed_at", "row_count", "watermark")


def live_volume_5min_job(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute volume per symbol after the whole topic was read as a stream."""
    configure(spark)
    live = LiveVolume(spark, run_dir(spark, "live_volume_5min"))
    live.start(read_topic_files(spark, root, name_glob="topic_messages.parquet")).awaitTermination()
    return live.read()


def topic_to_raw_job(spark: SparkSession, root: str) -> DataFrame:
    """Land the topic, then load the lake into an empty raw table by polls of its commits; returns that table."""
    configure(spark)
    base = run_dir(spark, "topic_to_raw")
    lake = LakeLanding(spark, f"{base}/lake")
    land_stream(spark, read_topic_files(spark, root, name_glob="topic_messages.parquet"), lake)
    follow_commits(spark, lake, f"{base}/raw", f"{base}/load_log", until_done=True)
    return read_raw(spark, f"{base}/raw")


def feed_to_lake_job(spark: SparkSession, root: str) -> DataFrame:
    """Frames through the keyed topic into the committed lake, as two chained streams."""
    configure(spark)
    base = run_dir(spark, "feed_to_lake")
    frames = read_frame_files(spark, root, name_glob="feed_frames.parquet")
    normalizer = run_normalizer(spark, frames, read_table(spark, root, "symbol_dim"), f"{base}/feed")
    lake = LakeLanding(spark, f"{base}/lake")
    return land_stream(spark, read_topic_stream(spark, normalizer.topic), lake)


def stream_staging_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Keep a staging table current from raw read as a stream; returns the table."""
    from candleworks.streaming.staging import StagingStream

    configure(spark)
    raw = read_files(spark, schemas.RAW, root, name_glob="raw_klines.parquet")
    stream = StagingStream(spark, run_dir(spark, "stream_staging_upsert"))
    stream.start(raw).awaitTermination()
    return stream.read()


# DuckDB statements stating what the streams leave behind, over views named after the tables.

LAND_STREAM_SQL = (
    "select symbol, make_timestamptz(open_time * 1000) as open_time, make_timestamptz(close_time * 1000) as close_time,\n"
    "  open, high, low, close, volume, trades,\n"
    "  try_strptime(replace(left(ingested_at, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')::timestamp at time zone 'UTC' as ingested_at,\n"
    "  strftime(make_timestamptz((close_time - ((close_time % 60000) + 60000) % 60000) * 1000), '%Y-%m-%d %H:%M:%S') as folder_ts\n"
    "from (" + DECODE_MESSAGES_SQL + ")"
)

TOPIC_TO_RAW_SQL = (
    "select symbol, open_time, close_time, open, high, low, close, volume, cast(trades as bigint) as trades, ingested_at\n"
    "from (" + LAND_STREAM_SQL + ")"
)

LIVE_VOLUME_5MIN_SQL = (
    "select time_bucket(interval 5 minute, close_time) as kline_5min, symbol, sum(volume) as total_volume, count(*) as candles\n"
    "from (" + DEDUP_SQL_TEMPLATE.format(src="(" + TOPIC_TO_RAW_SQL + ")") + ") group by 1, 2"
)

FEED_TO_LAKE_SQL = (
    "select symbol, open_time, close_time, open, high, low, close, volume, trades,\n"
    "  date_trunc('second', ingested_at) as ingested_at,\n"
    "  strftime(time_bucket(interval 60 second, close_time), '%Y-%m-%d %H:%M:%S') as folder_ts\n"
    "from (" + CLOSED_CANDLES_SQL + ")"
)

STREAM_STAGING_UPSERT_SQL = BUILD_STAGING_FULL_SQL


def _literal_sql(field: str) -> str:
    number = f"regexp_extract(payload, '\"{field}\"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1)"
    return f"case when {number} <> '' then {number} else json_extract_string(j, '$.data.k.{field}') end"


ACCEPTED_FRAMES_SQL = FRAME_CHECKS_SQL + """
, a as (select * from c where reason is null and json_extract_string(j, '$.data.k.x') = 'true'
          and lower(json_extract_string(j, '$.data.s')) in (select lower(symbol) from symbol_dim where symbol is not null))
"""

NORMALIZE_FEED_SQL = ACCEPTED_FRAMES_SQL + (
    "select frame_id, encode(json_extract_string(j, '$.data.s')) as key, encode(\n"
    "  '{\"symbol\":' || coalesce(to_json(json_extract_string(j, '$.data.s')), 'null')\n"
    "  || ',\"open_time\":' || coalesce(cast(try_cast(json_extract_string(j, '$.data.k.t') as bigint) as varchar), 'null')\n"
    "  || ',\"close_time\":' || coalesce(cast(try_cast(json_extract_string(j, '$.data.k.T') as bigint) as varchar), 'null')\n"
    + "".join(
        f"  || ',\"{name}\":' || coalesce(to_json({_literal_sql(src)}), 'null')\n"
        for name, src in (("open", "o"), ("high", "h"), ("low", "l"), ("close", "c"), ("volume", "v"))
    )
    + "  || ',\"trades\":' || coalesce(cast(try_cast(json_extract_string(j, '$.data.k.n') as integer) as varchar), 'null')\n"
    "  || ',\"ingested_at\":\"' || strftime(received_at, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00\"}') as value\n"
    "from a"
)

TAP_CANDLES_SQL = ACCEPTED_FRAMES_SQL + (
    "select frame_id, coalesce(json_extract_string(j, '$.data.s'), 'None') || ' | close=' || coalesce("
    + _literal_sql("c")
    + ", 'None') || ' | volume=' || coalesce("
    + _literal_sql("v")
    + ", 'None') || ' | trades=' || coalesce(cast(try_cast(json_extract_string(j, '$.data.k.n') as bigint) as varchar), 'None') as line\n"
    "from a"
)


def start_ingest(spark: SparkSession, frames: DataFrame, symbols: DataFrame, base: str, interval: str = "30 seconds"):
    """Start the live ingest: the feed normalizer and the lake landing, chained through the topic.

    Both queries run on a processing-time trigger and checkpoint under
    ``base``; returns ``(normalizer, lake, normalizer_query, landing_query)``.
    """
    configure(spark)
    normalizer = FeedNormalizer(spark, f"{base.rstrip('/')}/feed", symbols)
    feed_query = normalizer.start(frames, available_now=False, interval=interval)
    make_dirs(spark, normalizer.topic)
    lake = LakeLanding(spark, f"{base.rstrip('/')}/lake")
    from candleworks.streaming.common import start as start_query

    landing_query = start_query(
        read_topic_stream(spark, normalizer.topic).writeStream.foreachBatch(lake.process),
        lake.checkpoint,
        available_now=False,
        interval=interval,
    )
    return normalizer, lake, feed_query, landing_query
