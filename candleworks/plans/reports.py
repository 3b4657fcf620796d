"""The 24-hour volume reports and the fact-table reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.functions.math import safe_divide
from candleworks.functions.time import floor_to_seconds, to_timestamp_literal
from candleworks.operators.aggregates import (
    filter_trailing,
    join_symbols,
    order_by_share,
    order_by_time_volume,
    share_of_total,
    volume_by_bucket,
    volume_by_category,
    volume_by_symbol,
)
from candleworks.sources.tables import load_symbols, read_table

# Reports over the bundled half-year of candles are read as of its end.
DEFAULT_AS_OF = "2025-06-30 00:00:00"
# The daily share series covers June 2025: 30 report times at midnight UTC.
DAILY_START = "2025-06-01 00:00:00"
DAILY_DAYS = 30


def volume_share_24h(fact: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """symbol, total_volume, volume_share over the 24 h before ``as_of``, largest first.

    Volumes are in each pair's base asset, so shares mix units, as the report
    has always defined them.
    """
    grouped = volume_by_symbol(filter_trailing(fact, as_of))
    return order_by_share(share_of_total(grouped), "symbol")


def volume_share_by_category_24h(fact: DataFrame, dim: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """category, total_volume, volume_share; unknown symbols form the NULL category."""
    recent = filter_trailing(fact, as_of).select("symbol", "volume")
    joined = join_symbols(recent, dim.select("symbol", "category"))
    return order_by_share(share_of_total(volume_by_category(joined)), "category")


def volume_over_time_5min(fact: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """kline_5min, symbol, total_volume: filtered on open_time, bucketed on close_time."""
    return order_by_time_volume(volume_by_bucket(filter_trailing(fact, as_of)))


def volume_share_24h_daily(fact: DataFrame, start=DAILY_START, days: int = DAILY_DAYS) -> DataFrame:
    """The symbol share report as of each midnight from ``start``, ``days`` values.

    Each report covers ``as_of - 24 h <= open_time < as_of``; that window is
    exactly the UTC day before ``as_of``, so every row belongs to one report
    and a single grouping serves all of them, with no row copied.
    """
    first = to_timestamp_literal(start)
    last = first + F.make_dt_interval(F.lit(int(days) - 1))
    as_of = F.date_trunc("day", F.col("open_time")) + F.expr("INTERVAL 1 DAY")
    lower = first - F.expr("INTERVAL 1 DAY")
    upper = last
    rows = fact.where((F.col("open_time") >= lower) & (F.col("open_time") < upper)).withColumn("as_of", as_of)
    grouped = rows.groupBy("as_of", "symbol").agg(F.sum("volume").alias("total_volume"))
    return share_of_total(grouped, partition=["as_of"]).select("as_of", "symbol", "total_volume", "volume_share")


def volume_by_bucket_history(fact: DataFrame, width_s: int = 300) -> DataFrame:
    """Five-minute volume and candle count per symbol over the whole fact table."""
    return fact.groupBy(floor_to_seconds("close_time", width_s).alias("kline_5min"), "symbol").agg(
        F.sum("volume").alias("total_volume"), F.count(F.lit(1)).alias("candles")
    )


def enrich_candles(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Every fact row with full_name, category and launch_year of its symbol."""
    return join_symbols(fact, dim)


def symbols_without_dimension(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact symbols absent from the dimension: the report's NULL category."""
    known = dim.select("symbol").where(F.col("symbol").isNotNull())
    missing = fact.where(F.col("symbol").isNotNull()).join(known, on="symbol", how="left_anti")
    return missing.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("candles"),
        F.sum("volume").alias("total_volume"),
        F.min("close_time").alias("first_close_time"),
        F.max("close_time").alias("last_close_time"),
    )


def stale_symbols(fact: DataFrame, dim: DataFrame, as_of=DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Dimension symbols without a candle in the ``hours`` before ``as_of``.

    One row per such symbol with its category and its newest close time in
    the whole fact (NULL when it never traded): the subscriptions to check.
    Each symbol's newest close time is a grouping of the fact, combined
    map-side, joined to the dimension; the window bound reuses the report's
    ``open_time`` filter.
    """
    listed = dim.where(F.col("symbol").isNotNull()).select("symbol", "category")
    newest = fact.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.max("close_time").alias("last_close_time")
    )
    before = F.col("open_time") < to_timestamp_literal(as_of)
    recent = filter_trailing(fact, as_of, hours).where(before & F.col("symbol").isNotNull()).select("symbol").distinct()
    return (
        listed.join(recent, on="symbol", how="left_anti")
        .join(newest, on="symbol", how="left")
        .select("symbol", "category", "last_close_time")
    )


def candles_1m(fact: DataFrame) -> DataFrame:
    """One-minute candles per symbol, rolled up from the one-second fact; empty minutes are left out.

    Open and close are the earliest and latest known price; of rows with one
    close time the latest received counts, then the larger price.
    """

    def price(name: str, latest: bool):
        received = F.coalesce(F.unix_micros("ingested_at"), F.lit(-(2**62)))
        when = F.unix_micros("close_time") * (1 if latest else -1)
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(when, received, name))).alias(name)

    minute = floor_to_seconds("close_time", 60).alias("kline_1min")
    return (
        fact.where(F.col("symbol").isNotNull() & F.col("close_time").isNotNull())
        .groupBy(minute, "symbol")
        .agg(
            price("open", latest=False),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            price("close", latest=True),
            F.sum("volume").alias("volume"),
            F.sum("trades").alias("trades"),
        )
    )


def candle_gaps(fact: DataFrame) -> DataFrame:
    """Stretches missing from each symbol's one-second series: the candles before and after, and how many lack.

    Neighbours are found within hours first and then between the hours'
    ends, so no task holds a symbol's whole history.
    """
    hour = F.floor(F.unix_micros("close_time") / 3_600_000_000)
    seconds = fact.where("symbol is not null and close_time is not null").select(
        "symbol", hour.alias("hour"), "close_time"
    ).distinct()

    def gaps(rows: DataFrame, before, after) -> DataFrame:
        apart = F.unix_micros("first_after") - F.unix_micros("last_before")
        missing = F.floor(apart / 1_000_000) - 1
        return (
            rows.select("symbol", before.alias("last_before"), after.alias("first_after"))
            .withColumn("missing_candles", missing.cast("bigint"))
            .where("missing_candles >= 1")
        )

    in_hour = Window.partitionBy("symbol", "hour").orderBy("close_time")
    within = gaps(seconds, F.lag("close_time").over(in_hour), F.col("close_time"))
    ends = seconds.groupBy("symbol", "hour").agg(F.min("close_time").alias("first"), F.max("close_time").alias("last"))
    by_hour = Window.partitionBy("symbol").orderBy("hour")
    return within.unionByName(gaps(ends, F.lag("last").over(by_hour), F.col("first")))


def volume_peaks(fact: DataFrame) -> DataFrame:
    """Each day's five-minute bucket with the most volume, and every symbol's part in it."""
    buckets = fact.where("close_time is not null").groupBy(
        floor_to_seconds("close_time", 300).alias("kline_5min"), "symbol"
    ).agg(F.sum("volume").alias("total_volume"))
    totals = buckets.groupBy("kline_5min").agg(F.sum("total_volume").alias("bucket_volume"))
    peaks = (
        totals.where("bucket_volume is not null")
        .groupBy(F.to_date("kline_5min").alias("day"))
        .agg(F.max_by(F.struct("kline_5min", "bucket_volume"), F.struct("bucket_volume", -F.unix_micros("kline_5min"))).alias("peak"))
        .select("day", "peak.*")
    )
    return buckets.join(peaks, "kline_5min").select(
        "day", "kline_5min", "symbol", "total_volume", safe_divide(F.col("total_volume"), F.col("bucket_volume")).alias("volume_share")
    )


def return_correlations(fact: DataFrame, min_days: int = 3) -> DataFrame:
    """How closely the daily returns of every two symbols move together: symbol_a, symbol_b, days, correlation.

    A symbol's price on a day is its last close, its return the change since
    the calendar day before.  Pairs with fewer than ``min_days`` common days are
    left out; the correlation is NULL when either series is constant.  Days are
    few, so two symbols meet on at most one row a day.
    """
    last = F.max_by("close", F.struct("close_time", "ingested_at", "close"))
    prices = (
        fact.where("symbol is not null and close_time is not null and close is not null")
        .groupBy("symbol", F.to_date("close_time").alias("day"))
        .agg(last.alias("price"))
    )
    before = Window.partitionBy("symbol").orderBy("day")
    returns = (
        prices.withColumn("old_day", F.lag("day").over(before))
        .withColumn("old_price", F.lag("price").over(before))
        .where((F.date_add("old_day", 1) == F.col("day")) & (F.col("old_price") > 0))
        .select("symbol", "day", (F.col("price") / F.col("old_price") - 1).alias("change"))
    )
    a, b = returns.toDF("symbol_a", "day", "a"), returns.toDF("symbol_b", "day", "b")
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    share = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), share))
    return (
        a.join(b, "day")
        .where("symbol_a < symbol_b")
        .groupBy("symbol_a", "symbol_b")
        .agg(F.count("*").alias("days"), F.when(varies, correlation).alias("correlation"))
        .where(F.col("days") >= min_days)
    )


def register_views(spark: SparkSession, fact: DataFrame, dim: DataFrame, as_of=DEFAULT_AS_OF) -> list[str]:
    """Serve the three reports as named temporary views."""
    views = {
        "volume_share_24h": volume_share_24h(fact, as_of),
        "volume_share_by_category_24h": volume_share_by_category_24h(fact, dim, as_of),
        "volume_over_time_5min": volume_over_time_5min(fact, as_of),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


# Jobs over a folder of tables -------------------------------------------------


def candles_1m_job(spark: SparkSession, root: str) -> DataFrame:
    """One-minute candles over the fact's whole history."""
    return candles_1m(read_table(spark, root, "kline_fact"))


def return_correlations_job(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every two symbols' daily returns over the fact's whole history."""
    return return_correlations(read_table(spark, root, "kline_fact"))


def candle_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in every symbol's one-second series in the fact."""
    return candle_gaps(read_table(spark, root, "kline_fact"))


def volume_peaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Each day's busiest five minutes in the fact, by symbol."""
    return volume_peaks(read_table(spark, root, "kline_fact"))


def volume_share_24h_job(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's 24-hour volume and share, from the fact table."""
    return volume_share_24h(read_table(spark, root, "kline_fact"))


def volume_share_by_category_24h_job(spark: SparkSession, root: str) -> DataFrame:
    """Each category's 24-hour volume and share, from the fact and the dimension."""
    dim = load_symbols(read_table(spark, root, "symbol_dim"))
    return volume_share_by_category_24h(read_table(spark, root, "kline_fact"), dim)


def volume_over_time_5min_job(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute volume per symbol over the last 24 hours."""
    return volume_over_time_5min(read_table(spark, root, "kline_fact"))


def volume_share_24h_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """The symbol share report as of each midnight of June 2025."""
    return volume_share_24h_daily(read_table(spark, root, "kline_fact"))


def volume_by_bucket_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute volume per symbol over the fact's whole history."""
    return volume_by_bucket_history(read_table(spark, root, "kline_fact"))


def enrich_candles_job(spark: SparkSession, root: str) -> DataFrame:
    """The fact with each candle's dimension attributes."""
    dim = load_symbols(read_table(spark, root, "symbol_dim"))
    return enrich_candles(read_table(spark, root, "kline_fact"), dim)


def symbols_without_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """Fact symbols the dimension lacks."""
    dim = read_table(spark, root, "symbol_dim")
    return symbols_without_dimension(read_table(spark, root, "kline_fact"), dim)


def stale_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    """Dimension symbols with no candle in the last 24 hours."""
    dim = load_symbols(read_table(spark, root, "symbol_dim"))
    return stale_symbols(read_table(spark, root, "kline_fact"), dim)


def load_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    """The checked symbol dimension."""
    return load_symbols(read_table(spark, root, "symbol_dim"))


# DuckDB statements stating each report, over views named after the tables.

VOLUME_SHARE_24H_SQL = """
with w as (
  select symbol, sum(volume) as total_volume from kline_fact
  where open_time >= timestamptz '2025-06-30 00:00:00+00' - interval 24 hour
  group by symbol)
select symbol, total_volume, total_volume / nullif(sum(total_volume) over (), 0) as volume_share from w
"""

VOLUME_SHARE_BY_CATEGORY_24H_SQL = """
with d as (select distinct symbol, category from symbol_dim where symbol is not null),
w as (
  select d.category, sum(f.volume) as total_volume
  from kline_fact f left join d on f.symbol = d.symbol
  where f.open_time >= timestamptz '2025-06-30 00:00:00+00' - interval 24 hour
  group by d.category)
select category, total_volume, total_volume / nullif(sum(total_volume) over (), 0) as volume_share from w
"""

VOLUME_OVER_TIME_5MIN_SQL = """
select make_timestamptz((epoch_us(close_time) - (epoch_us(close_time) % 300000000 + 300000000) % 300000000)) as kline_5min,
       symbol, sum(volume) as total_volume
from kline_fact
where open_time >= timestamptz '2025-06-30 00:00:00+00' - interval 24 hour
group by 1, 2
"""

VOLUME_SHARE_24H_DAILY_SQL = """
with d as (select unnest(generate_series(timestamptz '2025-06-01 00:00:00+00', timestamptz '2025-06-30 00:00:00+00', interval 1 day)) as as_of),
g as (
  select d.as_of, f.symbol, sum(f.volume) as total_volume
  from kline_fact f join d on f.open_time >= d.as_of - interval 24 hour and f.open_time < d.as_of
  group by 1, 2)
select as_of, symbol, total_volume,
       total_volume / nullif(sum(total_volume) over (partition by as_of), 0) as volume_share
from g
"""

VOLUME_BY_BUCKET_HISTORY_SQL = """
select make_timestamptz((epoch_us(close_time) - (epoch_us(close_time) % 300000000 + 300000000) % 300000000)) as kline_5min,
       symbol, sum(volume) as total_volume, count(*) as candles
from kline_fact group by 1, 2
"""

ENRICH_CANDLES_SQL = """
with d as (select distinct * from symbol_dim where symbol is not null)
select f.*, d.full_name, d.category, d.launch_year
from kline_fact f left join d on f.symbol = d.symbol
"""

SYMBOLS_WITHOUT_DIMENSION_SQL = """
select symbol, count(*) as candles, sum(volume) as total_volume,
       min(close_time) as first_close_time, max(close_time) as last_close_time
from kline_fact f
where symbol is not null
  and not exists (select 1 from symbol_dim d where d.symbol = f.symbol)
group by symbol
"""

CANDLES_1M_SQL = """
select time_bucket(interval 1 minute, close_time) as kline_1min, symbol,
  first(open order by close_time, ingested_at desc nulls last, open desc) filter (open is not null) as open,
  max(high) as high, min(low) as low,
  first(close order by close_time desc, ingested_at desc nulls last, close desc) filter (close is not null) as close,
  sum(volume) as volume, cast(sum(trades) as bigint) as trades
from kline_fact where symbol is not null and close_time is not null group by 1, 2
"""

CANDLE_GAPS_SQL = """
with c as (select distinct symbol, close_time from kline_fact where symbol is not null and close_time is not null),
n as (select symbol, lag(close_time) over (partition by symbol order by close_time) as last_before,
             close_time as first_after from c)
select *, (epoch_us(first_after) - epoch_us(last_before)) // 1000000 - 1 as missing_candles from n
where (epoch_us(first_after) - epoch_us(last_before)) // 1000000 - 1 >= 1
"""

VOLUME_PEAKS_SQL = """
with b as (select time_bucket(interval 5 minute, close_time) as kline_5min, symbol, sum(volume) as total_volume
           from kline_fact where close_time is not null group by 1, 2),
t as (select kline_5min, cast(kline_5min at time zone 'UTC' as date) as day, sum(total_volume) as v from b group by 1),
p as (select * from t where v is not null
      qualify row_number() over (partition by day order by v desc, kline_5min) = 1)
select p.day, b.kline_5min, b.symbol, b.total_volume, b.total_volume / nullif(p.v, 0) as volume_share
from b join p using (kline_5min)
"""

STALE_SYMBOLS_SQL = """
with d as (select distinct symbol, category from symbol_dim where symbol is not null),
n as (select symbol, max(close_time) as last_close_time from kline_fact where symbol is not null group by symbol)
select d.symbol, d.category, n.last_close_time from d left join n on d.symbol = n.symbol
where not exists (select 1 from kline_fact f where f.symbol = d.symbol
                  and f.open_time >= timestamptz '2025-06-30 00:00:00+00' - interval 24 hour
                  and f.open_time < timestamptz '2025-06-30 00:00:00+00')
"""

LOAD_SYMBOLS_SQL = """
select distinct symbol, full_name, category, launch_year from symbol_dim where symbol is not null
"""

RETURN_CORRELATIONS_SQL = """
with p as (
  select symbol, cast(close_time as date) as day, close from kline_fact
  where symbol is not null and close_time is not null and close is not null
  qualify row_number() over (partition by symbol, cast(close_time as date)
    order by close_time desc, ingested_at desc nulls last, close desc) = 1),
r as (select n.symbol, n.day, n.close / o.close - 1 as change
      from p n join p o on n.symbol = o.symbol and o.day = n.day - 1 where o.close > 0)
select a.symbol as symbol_a, b.symbol as symbol_b, count(*) as days,
       case when min(a.change) < max(a.change) and min(b.change) < max(b.change)
            then corr(a.change, b.change) end as correlation
from r a join r b on a.day = b.day and a.symbol < b.symbol group by 1, 2 having count(*) >= 3
"""
