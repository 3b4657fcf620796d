"""Staging and fact models: full builds, incremental upserts, replays and audits.

Staging holds one row per candle key (symbol, close_time), the latest
version winning, with the surrogate key ``kline_pk``; the fact table is an
incremental copy of staging with its own high-water mark.  Both are snapshot
tables partitioned by the hour of ``close_time``, and share their data folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.functions.keys import surrogate_key
from candleworks.functions.time import epoch_micros, to_timestamp_literal
from candleworks.operators.aggregates import REPORT_HOURS, freshness_status
from candleworks.operators.dedup import reject_null_keys, staging_rows
from candleworks.operators.upsert import (
    LOOKBACK_S,
    PARTITION,
    current_cutoff,
    cutoff_from,
    filter_incremental,
    high_water_mark,
    merge_upsert,
    read_hourly,
    scan_high_water_mark,
    table_cutoff,
    with_hour,
    write_hourly,
)
from candleworks.plans.reports import DEFAULT_AS_OF, register_views, volume_share_by_category_24h
from candleworks.session import run_dir
from candleworks.sources.snapshots import SnapshotTable
from candleworks.sources.tables import load_symbols, read_table

# Freshness grades of the raw table: warn after 24 h, error after 48 h.
FRESHNESS_WARN_S = 24 * 3600
FRESHNESS_ERROR_S = 48 * 3600
# The replayed refresh starts at this hour and runs hourly for a day.
REPLAY_START = "2025-06-29 00:00:00"
REPLAY_RUNS = 24


class StagingTables:
    """Paths of one deployment's staging and fact tables."""

    def __init__(self, base: str):
        base = base.rstrip("/")
        self.staging = f"{base}/staging"
        self.fact = f"{base}/fact"
        self.rejects = f"{base}/rejects"


def build_staging_full(spark: SparkSession, raw: DataFrame, tables: StagingTables) -> DataFrame:
    """Full build of staging from every raw row; rejects NULL keys into a side table."""
    reject_null_keys(raw).write.mode("overwrite").parquet(tables.rejects)
    write_hourly(staging_rows(raw), tables.staging)
    return read_hourly(spark, tables.staging).select(*schemas.STAGING_COLUMNS)


def run_staging_incremental(
    spark: SparkSession, raw: DataFrame, tables: StagingTables, lookback_s: int = LOOKBACK_S
) -> list[str]:
    """One incremental staging run: raw rows within the lookback, deduplicated, upserted.

    The cutoff comes from the high-water mark in the table's newest snapshot.
    """
    cutoff = table_cutoff(spark, tables.staging, lookback_s)
    delta = staging_rows(filter_incremental(raw, cutoff))
    return merge_upsert(spark, tables.staging, delta)


def run_fact_incremental(
    spark: SparkSession, staging: DataFrame, tables: StagingTables, lookback_s: int = LOOKBACK_S
) -> list[str]:
    """One incremental fact run: staging rows within the fact's lookback, upserted."""
    cutoff = table_cutoff(spark, tables.fact, lookback_s)
    delta = filter_incremental(staging.select(*schemas.STAGING_COLUMNS), cutoff)
    return merge_upsert(spark, tables.fact, delta)


def full_refresh(spark: SparkSession, raw: DataFrame, tables: StagingTables) -> DataFrame:
    """Rebuild staging from all of raw, then let the fact take over its snapshot."""
    build_staging_full(spark, raw, tables)
    SnapshotTable(spark, tables.fact).take_over(SnapshotTable(spark, tables.staging))
    return read_hourly(spark, tables.fact).select(*schemas.STAGING_COLUMNS)


def replay_hourly_refresh(
    spark: SparkSession,
    raw: DataFrame,
    tables: StagingTables,
    start=REPLAY_START,
    runs: int = REPLAY_RUNS,
    lookback_s: int = LOOKBACK_S,
) -> list[int]:
    """Replay the hourly staging refresh from ``start``: run ``h`` sees raw rows ingested before it.

    Returns the table's snapshot before the first run and after each run; a
    run that finds nothing new leaves the snapshot before it.
    """
    first = dt.datetime.fromisoformat(str(start)).replace(tzinfo=dt.timezone.utc)
    table = SnapshotTable(spark, tables.staging)
    snapshots = [table.current()]
    for i in range(1, runs + 1):
        visible = raw.where(F.col("ingested_at") < F.lit(first + dt.timedelta(hours=i)))
        run_staging_incremental(spark, visible, tables, lookback_s)
        snapshots.append(table.current())
    return snapshots


def missed_late_versions(full: DataFrame, incr: DataFrame) -> DataFrame:
    """Keys where an incremental table disagrees with the full rebuild.

    'missing': only the rebuild has the key; 'extra': only the incremental
    table has it; 'stale': both have it but a column differs (NULL equals
    NULL), or the incremental table holds copies that are not all equal to
    the rebuilt row.
    """
    cols = [c for c in schemas.STAGING_COLUMNS if c != "kline_pk"]
    f = full.where(F.col("kline_pk").isNotNull()).select("kline_pk", *[F.col(c).alias("f_" + c) for c in cols])
    i = incr.where(F.col("kline_pk").isNotNull()).select("kline_pk", *cols)
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col("f_" + c))
    compared = i.join(f.withColumn("_in_full", F.lit(True)), on="kline_pk", how="left")
    per_key = compared.groupBy("kline_pk").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum(F.when(F.col("_in_full") & same, 1).otherwise(0)).alias("equal"),
        F.max(F.col("_in_full").isNotNull()).alias("in_full"),
    )
    differing = per_key.where(~F.col("in_full") | (F.col("equal") < F.col("copies"))).select(
        "kline_pk", F.when(F.col("in_full"), F.lit("stale")).otherwise(F.lit("extra")).alias("status")
    )
    missing = f.select("kline_pk").join(i.select("kline_pk"), on="kline_pk", how="left_anti")
    return differing.unionByName(missing.distinct().select("kline_pk", F.lit("missing").alias("status")))


def source_freshness(raw: DataFrame, as_of=DEFAULT_AS_OF, warn_s: int = FRESHNESS_WARN_S, error_s: int = FRESHNESS_ERROR_S) -> DataFrame:
    """newest_close_time, age_seconds, status of the raw table at ``as_of``."""
    newest = raw.agg(F.max("close_time").alias("newest_close_time"))
    age = (F.unix_micros(to_timestamp_literal(as_of)) - F.unix_micros("newest_close_time")) / F.lit(1_000_000.0)
    return newest.select("newest_close_time", age.alias("age_seconds")).withColumn(
        "status", freshness_status(F.col("age_seconds"), warn_s, error_s)
    )


def raw_duplicate_audit(raw: DataFrame) -> DataFrame:
    """Per close date: rows, distinct rows, candle keys, exact repeats and extra versions.

    Exact copies collapse in the first grouping's map-side combine, so a
    group of copies never reaches a single reducer whole.
    """
    distinct_rows = raw.groupBy(*schemas.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    distinct_rows = distinct_rows.withColumn("close_date", F.to_date("close_time"))
    per_key = (
        distinct_rows.groupBy("close_date", "symbol", "close_time")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"))
    )
    per_day = per_key.groupBy("close_date").agg(
        F.sum("n").alias("rows"),
        F.sum("versions").alias("distinct_rows"),
        F.count(F.when(F.col("symbol").isNotNull(), 1)).alias("keys"),
        F.sum(F.when(F.col("symbol").isNotNull(), F.col("versions"))).alias("_keyed_versions"),
    )
    return per_day.select(
        "close_date",
        F.col("rows").cast("bigint"),
        "distinct_rows",
        "keys",
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        (F.coalesce(F.col("_keyed_versions"), F.lit(0)) - F.col("keys")).cast("bigint").alias("extra_versions"),
    )


# Jobs over a folder of tables -------------------------------------------------


def _seed(spark: SparkSession, name: str, fact: DataFrame, fact_table: bool = False) -> StagingTables:
    """A fresh deployment whose current tables are the given fact snapshot."""
    tables = StagingTables(run_dir(spark, name))
    write_hourly(fact, tables.staging)
    if fact_table:
        SnapshotTable(spark, tables.fact).take_over(SnapshotTable(spark, tables.staging))
    return tables


def _seed_touched(spark: SparkSession, fact: DataFrame, source: DataFrame, table: str) -> DataFrame:
    """Make ``table`` the part of ``fact`` that an incremental run over ``source`` can change.

    Returns the rest of ``fact``, which needs no copy but counts towards the
    table's high-water mark.
    """
    mark = scan_high_water_mark(fact)
    touched = with_hour(filter_incremental(source, cutoff_from(mark)).withColumn("kline_pk", surrogate_key()))
    hours = touched.select(F.col(PARTITION).alias("hour")).where("hour is not null").distinct()
    by_hour = with_hour(fact)
    same = F.col(PARTITION) == F.col("hour")
    kept_out = by_hour.where(F.col(PARTITION).isNotNull()).join(hours, same, "left_anti")
    rows = by_hour.join(hours, same, "left_semi").unionByName(by_hour.where(F.col(PARTITION).isNull()))
    write_hourly(rows, table, elsewhere=mark)
    return kept_out.select(*schemas.STAGING_COLUMNS)


def build_staging_full_job(spark: SparkSession, root: str) -> DataFrame:
    """Full staging build from every raw row, written as an hour-partitioned table."""
    tables = StagingTables(run_dir(spark, "build_staging_full"))
    return build_staging_full(spark, read_table(spark, root, "raw_klines"), tables)


def high_water_mark_job(spark: SparkSession, root: str) -> DataFrame:
    """The fact's newest ingested_at and the incremental cutoff five minutes before it."""
    return high_water_mark(read_table(spark, root, "kline_fact"))


def incremental_delta_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows the next incremental run reads: ingested within five minutes of the fact's newest row."""
    cutoff = current_cutoff(read_table(spark, root, "kline_fact"))
    return filter_incremental(read_table(spark, root, "raw_klines"), cutoff)


def build_staging_incremental_job(spark: SparkSession, root: str) -> DataFrame:
    """One incremental staging run over raw, with the fact snapshot as the current staging table."""
    raw = read_table(spark, root, "raw_klines")
    tables = StagingTables(run_dir(spark, "build_staging_incremental"))
    untouched = _seed_touched(spark, read_table(spark, root, "kline_fact"), raw, tables.staging)
    run_staging_incremental(spark, raw, tables)
    return read_hourly(spark, tables.staging).select(*schemas.STAGING_COLUMNS).unionByName(untouched)


def build_fact_incremental_job(spark: SparkSession, root: str) -> DataFrame:
    """One incremental fact run: staging rebuilt from raw, upserted into the fact snapshot within its lookback."""
    tables = StagingTables(run_dir(spark, "build_fact_incremental"))
    staging = build_staging_full(spark, read_table(spark, root, "raw_klines"), tables)
    untouched = _seed_touched(spark, read_table(spark, root, "kline_fact"), staging, tables.fact)
    run_fact_incremental(spark, staging, tables)
    return read_hourly(spark, tables.fact).select(*schemas.STAGING_COLUMNS).unionByName(untouched)


def full_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild staging and fact from the whole raw table, replacing both."""
    tables = StagingTables(run_dir(spark, "full_refresh"))
    return full_refresh(spark, read_table(spark, root, "raw_klines"), tables)


def hourly_refresh_replay_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay the hourly staging refresh over the day from 2025-06-29, starting from the fact as it stood then."""
    start = to_timestamp_literal(REPLAY_START)
    fact = read_table(spark, root, "kline_fact").where(F.col("ingested_at") < start)
    tables = _seed(spark, "hourly_refresh_replay", fact)
    replay_hourly_refresh(spark, read_table(spark, root, "raw_klines"), tables)
    return read_hourly(spark, tables.staging).select(*schemas.STAGING_COLUMNS)


def missed_late_versions_job(spark: SparkSession, root: str) -> DataFrame:
    """Candle keys where one incremental staging run disagrees with a full rebuild."""
    raw = read_table(spark, root, "raw_klines")
    incr = build_staging_incremental_job(spark, root)
    return missed_late_versions(staging_rows(raw), incr)


def refresh_all(spark: SparkSession, raw: DataFrame, symbols: DataFrame, tables: StagingTables, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The hourly refresh: dimension, staging, fact, then the reports as views.

    The dimension is checked first, so conflicting rows stop the job before
    any table is written.
    """
    dim = load_symbols(symbols).cache()
    dim.count()
    run_staging_incremental(spark, raw, tables)
    run_fact_incremental(spark, read_hourly(spark, tables.staging, received_since=table_cutoff(spark, tables.fact)), tables)
    since = epoch_micros(as_of) - REPORT_HOURS * 3600 * 1_000_000
    fact = read_hourly(spark, tables.fact, opened_since=since).select(*schemas.STAGING_COLUMNS)
    register_views(spark, fact, dim, as_of)
    return volume_share_by_category_24h(fact, dim, as_of)


def refresh_all_job(spark: SparkSession, root: str) -> DataFrame:
    """The hourly refresh against the fact snapshot; returns the category report over the new fact."""
    symbols = read_table(spark, root, "symbol_dim")
    load_symbols(symbols)
    tables = _seed(spark, "refresh_all", read_table(spark, root, "kline_fact"), fact_table=True)
    return refresh_all(spark, read_table(spark, root, "raw_klines"), symbols, tables)


def source_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    """Freshness grade of the raw table by the age of its newest candle."""
    return source_freshness(read_table(spark, root, "raw_klines"))


def raw_duplicate_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats and extra versions of candle keys in raw, per close date."""
    return raw_duplicate_audit(read_table(spark, root, "raw_klines"))


# DuckDB statements stating the models, over views named after the tables.

DEDUP_SQL_TEMPLATE = """
select symbol || '-' || strftime(close_time, '%Y-%m-%d %H:%M:%S.%g') || '+00' as kline_pk,
       symbol, open_time, close_time, open, high, low, close, volume, trades, ingested_at
from {src}
where symbol is not null and close_time is not null
qualify row_number() over (partition by symbol, close_time order by ingested_at desc nulls last,
  trades desc nulls last, volume desc nulls last, close desc nulls last, high desc nulls last,
  low desc nulls last, open desc nulls last, open_time desc nulls last) = 1
"""

BUILD_STAGING_FULL_SQL = DEDUP_SQL_TEMPLATE.format(src="raw_klines")

FULL_REFRESH_SQL = BUILD_STAGING_FULL_SQL

HIGH_WATER_MARK_SQL = """
select max(ingested_at) as high_water_mark, max(ingested_at) - interval 5 minute as cutoff from kline_fact
"""

INCREMENTAL_DELTA_SQL = """
select * from raw_klines
where (select max(ingested_at) from kline_fact) is null
   or ingested_at >= (select max(ingested_at) - interval 5 minute from kline_fact)
"""

BUILD_STAGING_INCREMENTAL_SQL = (
    "with delta as (" + DEDUP_SQL_TEMPLATE.format(src="(" + INCREMENTAL_DELTA_SQL + ")") + ")\n"
    "select * from kline_fact t where t.kline_pk is null or t.kline_pk not in (select kline_pk from delta)\n"
    "union all select * from delta"
)

BUILD_FACT_INCREMENTAL_SQL = (
    "with staging as (" + BUILD_STAGING_FULL_SQL + "),\n"
    "delta as (select * from staging where (select max(ingested_at) from kline_fact) is null\n"
    "  or ingested_at >= (select max(ingested_at) - interval 5 minute from kline_fact))\n"
    "select * from kline_fact t where t.kline_pk is null or t.kline_pk not in (select kline_pk from delta)\n"
    "union all select * from delta"
)

SOURCE_FRESHNESS_SQL = """
with m as (select max(close_time) as newest_close_time from raw_klines)
select newest_close_time,
       (epoch_us(timestamptz '2025-06-30 00:00:00+00') - epoch_us(newest_close_time)) / 1e6 as age_seconds,
       case when newest_close_time is null then 'error'
            when (epoch_us(timestamptz '2025-06-30 00:00:00+00') - epoch_us(newest_close_time)) / 1e6 > 172800 then 'error'
            when (epoch_us(timestamptz '2025-06-30 00:00:00+00') - epoch_us(newest_close_time)) / 1e6 > 86400 then 'warn'
            else 'pass' end as status
from m
"""

RAW_DUPLICATE_AUDIT_SQL = """
with d as (select distinct * from raw_klines),
r as (select cast(close_time as date) as close_date, count(*) as rows from raw_klines group by 1),
dd as (select cast(close_time as date) as close_date, count(*) as distinct_rows,
              count(*) filter (where symbol is not null) as keyed from d group by 1),
k as (select close_date, count(*) as keys from (
        select distinct cast(close_time as date) as close_date, symbol, close_time from raw_klines where symbol is not null)
      group by 1)
select r.close_date, r.rows, dd.distinct_rows, coalesce(k.keys, 0) as keys,
       r.rows - dd.distinct_rows as repeated_rows, dd.keyed - coalesce(k.keys, 0) as extra_versions
from r join dd on r.close_date is not distinct from dd.close_date
left join k on r.close_date is not distinct from k.close_date
"""


MISSED_LATE_VERSIONS_SQL = (
    "with f as (select * from (" + BUILD_STAGING_FULL_SQL + ") where kline_pk is not null),\n"
    "i as (select * from (" + BUILD_STAGING_INCREMENTAL_SQL + ") where kline_pk is not null),\n"
    "per as (select i.kline_pk, count(*) as copies, bool_or(f.kline_pk is not null) as in_full,\n"
    "  count(*) filter (where f.kline_pk is not null"
    + "".join(
        f" and i.{c} is not distinct from f.{c}"
        for c in ("symbol", "open_time", "close_time", "open", "high", "low", "close", "volume", "trades", "ingested_at")
    )
    + ") as equal\n"
    "  from i left join f on i.kline_pk = f.kline_pk group by i.kline_pk)\n"
    "select kline_pk, case when in_full then 'stale' else 'extra' end as status from per where not in_full or equal < copies\n"
    "union all select distinct kline_pk, 'missing' as status from f where kline_pk not in (select kline_pk from i)"
)

REFRESH_ALL_SQL = (
    "with s as (" + BUILD_STAGING_INCREMENTAL_SQL + "),\n"
    "delta as (select * from s where (select max(ingested_at) from kline_fact) is null\n"
    "  or ingested_at >= (select max(ingested_at) - interval 5 minute from kline_fact)),\n"
    "fact as (select * from kline_fact t where t.kline_pk is null or t.kline_pk not in (select kline_pk from delta)\n"
    "  union all select * from delta),\n"
    "d as (select distinct symbol, category from symbol_dim where symbol is not null),\n"
    "g as (select d.category, sum(f.volume) as total_volume from fact f left join d on f.symbol = d.symbol\n"
    "  where f.open_time >= timestamptz '2025-06-30 00:00:00+00' - interval 24 hour group by d.category)\n"
    "select category, total_volume, total_volume / nullif(sum(total_volume) over (), 0) as volume_share from g"
)
