"""Batch ingest jobs: frames to candles, topic records to messages, and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.operators import frames as fr
from candleworks.operators import messages as msg
from candleworks.operators.dedup import dedup_latest, keyed
from candleworks.plans.reports import DEFAULT_AS_OF, volume_share_by_category_24h
from candleworks.sources.tables import load_symbols, read_table


def accepted_frames(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """Closed, complete candle frames of listed symbols."""
    return fr.filter_symbols(fr.filter_closed(fr.classify_frames(frames)), symbols)


def closed_candles(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    return fr.flatten_candles(accepted_frames(frames, symbols))


def quarantine_bad_frames(frames: DataFrame) -> DataFrame:
    return fr.rejected_frames(fr.classify_frames(frames))


def normalize_feed(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    """``frame_id, key, value`` topic records, one per accepted frame."""
    return fr.to_messages(accepted_frames(frames, symbols)).select("frame_id", "key", "value")


def tap_candles(frames: DataFrame, symbols: DataFrame) -> DataFrame:
    return fr.tap_line(accepted_frames(frames, symbols))


def frames_to_reports(frames: DataFrame, symbols: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Frames to deduplicated whole-second candles to the 24-hour category share."""
    candles = closed_candles(frames, symbols).withColumn(
        "ingested_at", F.date_trunc("second", F.col("ingested_at"))
    )
    latest = dedup_latest(keyed(candles))
    return volume_share_by_category_24h(latest, load_symbols(symbols), as_of)


# Offsets per block of the ordered scan in topic_order_audit.
AUDIT_BLOCK = 1 << 20


def topic_order_audit(records: DataFrame, block: int = AUDIT_BLOCK) -> DataFrame:
    """Per symbol key: partitions used, records, re-deliveries and out-of-order candles.

    A re-delivery repeats the (key, value) of a record at a smaller offset in
    the same partition, so each group of identical records adds its size
    minus one: a grouping, combined map-side.  An out-of-order candle closes
    before the largest close time already seen for its key in that
    partition.  That running maximum is a two-level scan: per block of
    offsets a maximum, carried forward across blocks, then a running maximum
    inside each block, so no task holds more than one block of a key however
    many records the key has.
    """
    rec = records.where(F.col("msg_key").isNotNull()).withColumn("symbol", F.col("msg_key").cast("string"))
    decoded = msg.classify_messages(rec).withColumn(
        "_close", F.when(F.col("_reason").isNull(), F.col("_m")["close_time"].try_cast("bigint"))
    )
    totals = decoded.groupBy("symbol").agg(
        F.countDistinct("topic_partition").alias("partitions"), F.count(F.lit(1)).alias("records")
    )
    repeats = (
        decoded.groupBy("symbol", "topic_partition", "msg_value")
        .agg((F.count(F.lit(1)) - 1).alias("_extra"))
        .groupBy("symbol")
        .agg(F.sum("_extra").alias("redelivered"))
    )
    keys = ["symbol", "topic_partition", "_block"]
    ordered = decoded.where(F.col("_close").isNotNull()).withColumn(
        "_block", F.floor(F.col("topic_offset") / F.lit(block))
    ).select("symbol", "topic_partition", "topic_offset", "_block", "_close")
    earlier_blocks = Window.partitionBy("symbol", "topic_partition").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = (
        ordered.groupBy(*keys).agg(F.max("_close").alias("_block_max"))
        .withColumn("_carry", F.max("_block_max").over(earlier_blocks))
        .select(*keys, "_carry")
    )
    earlier_rows = Window.partitionBy(*keys).orderBy("topic_offset").rowsBetween(Window.unboundedPreceding, -1)
    late = (
        ordered.join(carried, on=keys)
        .withColumn("_prev", F.greatest(F.col("_carry"), F.max("_close").over(earlier_rows)))
        .where(F.col("_close") < F.col("_prev"))
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("out_of_order"))
    )
    return (
        totals.join(repeats, on="symbol", how="left")
        .join(late, on="symbol", how="left")
        .select(
            "symbol",
            "partitions",
            "records",
            F.coalesce("redelivered", F.lit(0)).cast("bigint").alias("redelivered"),
            F.coalesce("out_of_order", F.lit(0)).cast("bigint").alias("out_of_order"),
        )
    )


# Jobs over a folder of tables -------------------------------------------------


def _frames_and_symbols(spark: SparkSession, root: str):
    return read_table(spark, root, "feed_frames"), read_table(spark, root, "symbol_dim")


def closed_candles_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed candles of closed frames of listed symbols in the captured feed."""
    return closed_candles(*_frames_and_symbols(spark, root))


def quarantine_bad_frames_job(spark: SparkSession, root: str) -> DataFrame:
    """Feed frames that cannot become a candle, with the reason."""
    return quarantine_bad_frames(read_table(spark, root, "feed_frames"))


def normalize_feed_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """The topic records the normalizer writes, computed in one batch."""
    return normalize_feed(*_frames_and_symbols(spark, root))


def tap_candles_job(spark: SparkSession, root: str) -> DataFrame:
    """The monitoring line of each published candle."""
    return tap_candles(*_frames_and_symbols(spark, root))


def frames_to_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Captured frames to deduplicated candles to the 24-hour category share."""
    return frames_to_reports(*_frames_and_symbols(spark, root))


def decode_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Topic records decoded into ten typed columns."""
    return msg.decode_messages(read_table(spark, root, "topic_messages"))


def quarantine_bad_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Topic records that cannot be decoded, with the reason."""
    return msg.rejected_messages(msg.classify_messages(read_table(spark, root, "topic_messages")))


def topic_order_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol partitioning, ordering and re-delivery audit of the topic."""
    return topic_order_audit(read_table(spark, root, "topic_messages"))


# DuckDB statements stating the ingest jobs, over views named after the tables.

FRAME_CHECKS_SQL = """
with p as (
  select frame_id, received_at, payload, j,
         coalesce(json_type(j) = 'OBJECT', false) as is_obj
  from (select *, case when json_valid(payload) then payload end as j from feed_frames)),
c as (
  select *,
    case when not is_obj then 'invalid_json'
         when coalesce(json_type(j, '$.data') <> 'OBJECT', true)
           or coalesce(json_type(j, '$.data.k') <> 'OBJECT', true) then 'missing_data'
         when not json_exists(j, '$.data.k.x') then 'missing_flag'
         when json_extract_string(j, '$.data.k.x') = 'true' and not (
              json_exists(j, '$.data.s') and json_exists(j, '$.data.k.t')
              and json_exists(j, '$.data.k.T') and json_exists(j, '$.data.k.o')
              and json_exists(j, '$.data.k.h') and json_exists(j, '$.data.k.l')
              and json_exists(j, '$.data.k.c') and json_exists(j, '$.data.k.v')
              and json_exists(j, '$.data.k.n')) then 'missing_field'
    end as reason
  from p)
"""

QUARANTINE_BAD_FRAMES_SQL = FRAME_CHECKS_SQL + "select frame_id, reason from c where reason is not null"

CLOSED_CANDLES_SQL = FRAME_CHECKS_SQL + """
select frame_id, json_extract_string(j, '$.data.s') as symbol,
       make_timestamptz(try_cast(json_extract_string(j, '$.data.k.t') as bigint) * 1000) as open_time,
       make_timestamptz(try_cast(json_extract_string(j, '$.data.k.T') as bigint) * 1000) as close_time,
       try_cast(json_extract_string(j, '$.data.k.o') as double) as open,
       try_cast(json_extract_string(j, '$.data.k.h') as double) as high,
       try_cast(json_extract_string(j, '$.data.k.l') as double) as low,
       try_cast(json_extract_string(j, '$.data.k.c') as double) as close,
       try_cast(json_extract_string(j, '$.data.k.v') as double) as volume,
       try_cast(json_extract_string(j, '$.data.k.n') as integer) as trades,
       received_at as ingested_at
from c
where reason is null and json_extract_string(j, '$.data.k.x') = 'true'
  and lower(json_extract_string(j, '$.data.s')) in (select lower(symbol) from symbol_dim where symbol is not null)
"""

FRAMES_TO_REPORTS_SQL = """
with cc as (""" + CLOSED_CANDLES_SQL + """),
c as (select * exclude (ingested_at), date_trunc('second', ingested_at) as ingested_at from cc
      where symbol is not null and close_time is not null),
l as (select * from c qualify row_number() over (partition by symbol, close_time order by
        ingested_at desc nulls last, trades desc nulls last, volume desc nulls last, close desc nulls last,
        high desc nulls last, low desc nulls last, open desc nulls last, open_time desc nulls last) = 1),
d as (select distinct symbol, category from symbol_dim where symbol is not null),
g as (select d.category, sum(l.volume) as total_volume from l left join d on l.symbol = d.symbol
      where l.open_time >= timestamptz '2025-06-30 00:00:00+00' - interval 24 hour group by 1)
select category, total_volume, total_volume / nullif(sum(total_volume) over (), 0) as volume_share from g
"""

MESSAGE_CHECKS_SQL = """
with p as (
  select topic_partition, topic_offset, msg_key, msg_value,
         case when json_type(v) = 'OBJECT' then v end as j
  from (select *, case when json_valid(try(decode(msg_value))) then try(decode(msg_value)) end as v from topic_messages)),
c as (
  select *, case when j is null then 'invalid_json'
                 when not (json_exists(j, '$.symbol') and json_exists(j, '$.open_time') and json_exists(j, '$.close_time')
                   and json_exists(j, '$.open') and json_exists(j, '$.high') and json_exists(j, '$.low')
                   and json_exists(j, '$.close') and json_exists(j, '$.volume') and json_exists(j, '$.trades')
                   and json_exists(j, '$.ingested_at')) then 'missing_field' end as reason
  from p)
"""

QUARANTINE_BAD_MESSAGES_SQL = MESSAGE_CHECKS_SQL + "select topic_partition, topic_offset, reason from c where reason is not null"

DECODE_MESSAGES_SQL = MESSAGE_CHECKS_SQL + """
select topic_partition, topic_offset, json_extract_string(j, '$.symbol') as symbol,
       try_cast(json_extract_string(j, '$.open_time') as bigint) as open_time, try_cast(json_extract_string(j, '$.close_time') as bigint) as close_time,
       try_cast(json_extract_string(j, '$.open') as double) as open, try_cast(json_extract_string(j, '$.high') as double) as high,
       try_cast(json_extract_string(j, '$.low') as double) as low, try_cast(json_extract_string(j, '$.close') as double) as close,
       try_cast(json_extract_string(j, '$.volume') as double) as volume, try_cast(json_extract_string(j, '$.trades') as integer) as trades,
       json_extract_string(j, '$.ingested_at') as ingested_at
from c where reason is null
"""

TOPIC_ORDER_AUDIT_SQL = MESSAGE_CHECKS_SQL + """
, r as (
  select decode(msg_key) as symbol, topic_partition, topic_offset, msg_value,
         case when reason is null then try_cast(json_extract_string(j, '$.close_time') as bigint) end as close_ms
  from c where msg_key is not null),
f as (
  select *,
    max(close_ms) over (partition by symbol, topic_partition order by topic_offset
                        rows between unbounded preceding and 1 preceding) as prev_max,
    row_number() over (partition by symbol, topic_partition, msg_value order by topic_offset) as copy
  from r)
select symbol, count(distinct topic_partition) as partitions, count(*) as records,
       count(*) filter (where copy > 1) as redelivered,
       count(*) filter (where close_ms is not null and close_ms < prev_max) as out_of_order
from f group by symbol
"""
