"""How late candles arrive, and what late and revised ones did to reports already published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.functions.time import floor_to_seconds
from candleworks.operators.aggregates import REPORT_HOURS
from candleworks.operators.dedup import CANDLE_KEY, VERSION_ORDER
from candleworks.sources.tables import read_table

HOUR = 3600 * 1_000_000


def load_latency(lake: DataFrame, load_log: DataFrame) -> DataFrame:
    """Per day of close time, how long candles took from their close until they were loaded into the raw table.

    Columns: day, candles, loaded, median_delay, p99_delay and max_delay in
    seconds.  A row counts as loaded by the first successful load of its bucket
    that started no earlier than its receipt.  The quantiles are delays that
    occurred; they come from counts per delay, of which a day has few.
    """
    # A bucket has a handful of loads.
    loads = (
        load_log.where("status = 'SUCCESS' and folder_ts is not null")
        .groupBy(F.col("folder_ts").alias("bucket"))
        .agg(F.collect_set("loaded_at").alias("loads"))
    )
    first = F.array_min(F.filter("loads", lambda at: at >= F.col("ingested_at")))
    per_delay = (
        lake.where("close_time is not null and ingested_at is not null")
        .join(loads, F.col("folder_ts") == F.col("bucket"), "left")
        .groupBy(F.to_date("close_time").alias("day"), (F.unix_micros(first) - F.unix_micros("close_time")).alias("delay"))
        .agg(F.count("*").alias("n"))
    )
    loaded = F.sum(F.when(F.col("delay").isNotNull(), F.col("n")))
    up_to = Window.partitionBy("day").orderBy(F.col("delay").asc_nulls_last())
    ranked = per_delay.withColumn("so_far", F.sum("n").over(up_to)).withColumn("loaded", loaded.over(Window.partitionBy("day")))

    def quantile(percent: int):
        return F.min(F.when(100 * F.col("so_far") >= percent * F.col("loaded"), F.col("delay"))) / 1e6

    return ranked.groupBy("day").agg(
        F.sum("n").alias("candles"),
        F.coalesce(F.first("loaded"), F.lit(0)).alias("loaded"),
        quantile(50).alias("median_delay"),
        quantile(99).alias("p99_delay"),
        (F.max("delay") / 1e6).alias("max_delay"),
    )


def report_restatements(raw: DataFrame, hours: int = REPORT_HOURS) -> DataFrame:
    """Reports of ``hours`` of volume that candles received after their hour have changed.

    Columns: as_of (any whole hour), symbol, published_volume, final_volume and
    late_candles.  Each version of a candle is the latest one from its receipt
    until the next; so what a report showed is told by the versions valid at
    its time.  Only reports with a late candle are added up.
    """
    named = raw.select(*schemas.RAW_COLUMNS).dropna(subset=["symbol", "open_time", "close_time", "ingested_at"]).distinct()
    in_order = Window.partitionBy(*CANDLE_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in VERSION_ORDER])
    versions = named.select(
        "symbol",
        "volume",
        F.unix_micros("open_time").alias("opened"),
        F.unix_micros("ingested_at").alias("received"),
        F.unix_micros(F.lead("ingested_at").over(in_order)).alias("until"),
    )
    opened_hour = F.col("opened") - F.pmod("opened", F.lit(HOUR))
    first, last = opened_hour + HOUR, F.least(F.col("opened") + hours * HOUR, F.col("received"))
    late = (
        versions.where(F.col("until").isNull() & (first <= last))
        .select("symbol", F.explode(F.sequence(first, last, F.lit(HOUR))).alias("as_of"))
        .groupBy("symbol", "as_of")
        .agg(F.count("*").alias("late_candles"))
    )
    # A report's window is made of whole hours.
    windows = late.withColumn("hour", F.explode(F.sequence(F.col("as_of") - hours * HOUR, F.col("as_of") - HOUR, F.lit(HOUR))))
    published = (F.col("received") < F.col("as_of")) & (F.col("until").isNull() | (F.col("as_of") <= F.col("until")))
    return (
        windows.join(versions.withColumn("hour", opened_hour), ["symbol", "hour"])
        .groupBy("as_of", "symbol")
        .agg(
            F.sum(F.when(published, F.col("volume"))).alias("published_volume"),
            F.sum(F.when(F.col("until").isNull(), F.col("volume"))).alias("final_volume"),
            F.first("late_candles").alias("late_candles"),
        )
        .withColumn("as_of", F.timestamp_micros("as_of"))
    )


# Jobs over a folder of tables -------------------------------------------------


def load_latency_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily delays between the close of the lake's candles and their load into the raw table."""
    return load_latency(read_table(spark, root, "lake_candles"), read_table(spark, root, "load_log"))


def report_restatements_job(spark: SparkSession, root: str) -> DataFrame:
    """What late and revised candles changed in every hourly 24-hour report, over the whole history."""
    return report_restatements(read_table(spark, root, "raw_klines"))


# DuckDB statements stating the same results, over views named after the tables.

LOAD_LATENCY_SQL = """
with r as (
  select cast(close_time as date) as day, close_time,
         (select min(loaded_at) from load_log g where g.status = 'SUCCESS' and g.folder_ts = l.folder_ts
            and g.loaded_at >= l.ingested_at) as loaded_at
  from lake_candles l where close_time is not null and ingested_at is not null),
d as (select day, (epoch_us(loaded_at) - epoch_us(close_time)) / 1e6 as delay from r),
k as (select *, row_number() over (partition by day order by delay) as place, count(*) over (partition by day) as n
      from d where delay is not null),
q as (select day, min(delay) filter (where 100 * place >= 50 * n) as median_delay,
             min(delay) filter (where 100 * place >= 99 * n) as p99_delay, max(delay) as max_delay from k group by day)
select d.day, count(*) as candles, count(delay) as loaded, any_value(median_delay) as median_delay,
       any_value(p99_delay) as p99_delay, any_value(max_delay) as max_delay
from d left join q on d.day = q.day group by d.day
"""

REPORT_RESTATEMENTS_SQL = """
with v as (
  select distinct * from raw_klines
  where symbol is not null and open_time is not null and close_time is not null and ingested_at is not null),
f as (select * from v qualify row_number() over (partition by symbol, close_time order by ingested_at desc,
  trades desc nulls last, volume desc nulls last, close desc nulls last, high desc nulls last,
  low desc nulls last, open desc nulls last, open_time desc) = 1),
late as (
  select symbol, as_of, count(*) as late_candles
  from (select symbol, unnest(generate_series(time_bucket(interval 1 hour, open_time) + interval 1 hour,
          least(open_time + interval 24 hour, ingested_at), interval 1 hour)) as as_of from f) group by all),
final as (
  select l.symbol, l.as_of, sum(volume) as final_volume
  from late l join f on f.symbol = l.symbol and f.open_time >= l.as_of - interval 24 hour and f.open_time < l.as_of group by all),
seen as (
  select l.as_of, v.* from late l join v on v.symbol = l.symbol and v.ingested_at < l.as_of
    and v.close_time >= l.as_of - interval 30 hour and v.close_time < l.as_of + interval 6 hour
  qualify row_number() over (partition by l.as_of, v.symbol, v.close_time order by v.ingested_at desc,
    v.trades desc nulls last, v.volume desc nulls last, v.close desc nulls last, v.high desc nulls last,
    v.low desc nulls last, v.open desc nulls last, v.open_time desc) = 1),
published as (
  select symbol, as_of, sum(volume) as published_volume from seen
  where open_time >= as_of - interval 24 hour and open_time < as_of group by all)
select late.as_of, late.symbol, published_volume, final_volume, late_candles
from late left join published using (symbol, as_of) left join final using (symbol, as_of)
"""
