"""Looking after the fact table: what each refresh changed, and repair of hours that went wrong."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.functions.time import floor_to_seconds, hour_label, to_timestamp_literal
from candleworks.operators.dedup import staging_rows
from candleworks.operators.upsert import with_hour, write_hourly
from candleworks.plans.models import REPLAY_START, StagingTables, replay_hourly_refresh
from candleworks.session import run_dir
from candleworks.sources.snapshots import PARTITION, SnapshotTable, row_digest
from candleworks.sources.tables import read_table


def snapshot_changes(spark: SparkSession, table: SnapshotTable, versions: list[int], start: dt.datetime) -> DataFrame:
    """What the table held at each of ``versions``, taken hourly from ``start``, and what changed since the one before.

    Columns: snapshot, as_of, row_count, total_volume, new_keys, changed_keys.
    Snapshots share the data of hours that did not change, so each stored hour
    is read once, and keys are compared only where an hour was replaced.
    """
    snapshots = [table.snapshot(v) for v in versions]
    held = [(n, p.hour, p.load) for n, s in enumerate(snapshots) for p in s.parts]
    changed, before = [], set()
    for n, snapshot in enumerate(snapshots):
        now = {(p.hour, p.load) for p in snapshot.parts}
        changed += [(n, *part, True) for part in now - before] + [(n, *part, False) for part in before - now]
        before = now
    parts = list(dict.fromkeys(p for s in snapshots for p in s.parts))
    rows = table.read_parts(parts).withColumnsRenamed({PARTITION: "stored_hour", "load": "stored_load"})
    same_part = F.col("hour").eqNullSafe(F.col("stored_hour")) & (F.col("load") == F.col("stored_load"))

    # A few rows for each hour and snapshot.
    holdings = spark.createDataFrame(held, "snapshot bigint, hour string, load string")
    volumes = rows.groupBy("stored_hour", "stored_load").agg(F.count("*").alias("n"), F.sum("volume").alias("volume"))
    totals = holdings.join(volumes, same_part).groupBy("snapshot").agg(
        F.sum("n").alias("row_count"), F.sum("volume").alias("total_volume")
    )

    changes = spark.createDataFrame(changed, "snapshot bigint, hour string, load string, is_new boolean")
    is_new = F.col("is_new")
    hashed = F.xxhash64(*schemas.STAGING_COLUMNS).cast("decimal(38,0)")

    def of(side, value):
        return F.coalesce(F.sum(F.when(side, value)), F.lit(0))

    keys = (
        rows.where("kline_pk is not null")
        .join(changes, same_part)
        .groupBy("snapshot", "kline_pk")
        .agg(
            of(is_new, F.lit(1)).alias("now"),
            of(~is_new, F.lit(1)).alias("before"),
            (of(is_new, hashed) != of(~is_new, hashed)).alias("differs"),
        )
        .groupBy("snapshot")
        .agg(
            F.count(F.when(F.col("before") == 0, 1)).alias("new_keys"),
            F.count(
                F.when((F.col("before") > 0) & (F.col("now") > 0) & (F.col("differs") | (F.col("now") != F.col("before"))), 1)
            ).alias("changed_keys"),
        )
    )
    every = spark.range(len(versions)).withColumnRenamed("id", "snapshot")
    return (
        every.join(totals, "snapshot", "left")
        .join(keys, "snapshot", "left")
        .select(
            "snapshot",
            F.timestamp_seconds(F.lit(int(start.replace(tzinfo=dt.timezone.utc).timestamp())) + 3600 * F.col("snapshot")).alias(
                "as_of"
            ),
            F.coalesce("row_count", F.lit(0)).alias("row_count"),
            "total_volume",
            F.coalesce("new_keys", F.lit(0)).alias("new_keys"),
            F.coalesce("changed_keys", F.lit(0)).alias("changed_keys"),
        )
    )


def repair_hours(spark: SparkSession, raw: DataFrame, table: SnapshotTable) -> DataFrame:
    """Rebuild the hours in which ``table`` departs from what ``raw`` implies, in one new snapshot.

    Returns close_hour, removed_rows, added_rows and rows_after of each hour
    that differed.  Which hours do is told by the digests that the table's
    snapshot records, so its rows are read only where they must be replaced.
    """
    before = table.current()
    parts = table.snapshot(before).parts if before is not None else []
    implied = with_hour(staging_rows(raw)).groupBy(PARTITION).agg(F.count("*").alias("n"), row_digest().alias("digest"))
    recorded = spark.createDataFrame([(p.hour, p.rows, p.digest) for p in parts], "hour string, rows bigint, recorded string")
    differing = (
        implied.join(recorded, F.col(PARTITION) == F.col("hour"), "full")
        .where(~(F.col("n").eqNullSafe(F.col("rows")) & F.col("digest").eqNullSafe(F.col("recorded"))))
        .select(F.coalesce(PARTITION, "hour"))
    )
    hours = {r[0] for r in differing.collect()}
    if any(p.hour is None for p in parts):
        # Rows whose key doesn't fit them; their own hours are compared as well.
        stray = table.read(before, [None]).where("close_time is not null").select(hour_label("close_time")).distinct()
        hours |= {None} | {r[0] for r in stray.collect()}
    chosen = spark.createDataFrame([(h,) for h in hours], "chosen string")
    target = with_hour(staging_rows(raw.join(F.broadcast(chosen), hour_label("close_time") == F.col("chosen"), "left_semi")))
    stored = table.read(before, list(hours)) if before is not None else target.limit(0)
    hour = floor_to_seconds("close_time", 3600).alias("close_hour")
    difference = F.col("target_rows") - F.col("stored_rows")
    report = (
        target.select(*schemas.STAGING_COLUMNS, F.lit(1).alias("wanted"))
        .unionByName(stored.select(*schemas.STAGING_COLUMNS, F.lit(0).alias("wanted")))
        .groupBy(*schemas.STAGING_COLUMNS)
        .agg(F.sum("wanted").alias("target_rows"), F.sum(1 - F.col("wanted")).alias("stored_rows"))
        .groupBy(hour)
        .agg(
            F.sum(F.greatest(-difference, F.lit(0))).alias("removed_rows"),
            F.sum(F.greatest(difference, F.lit(0))).alias("added_rows"),
            F.sum("target_rows").alias("rows_after"),
        )
        .where("removed_rows > 0 or added_rows > 0")
    )
    if hours:
        table.replace_hours(target, list(hours), before)
    return report


# Jobs over a folder of tables -------------------------------------------------


def fact_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay a day of hourly refreshes, keep each as a snapshot and report what it changed."""
    start = dt.datetime.fromisoformat(REPLAY_START)
    tables = StagingTables(run_dir(spark, "fact_snapshots"))
    write_hourly(read_table(spark, root, "kline_fact").where(F.col("ingested_at") < to_timestamp_literal(start)), tables.staging)
    versions = replay_hourly_refresh(spark, read_table(spark, root, "raw_klines"), tables)
    return snapshot_changes(spark, SnapshotTable(spark, tables.staging), versions, start)


def repair_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """Repair a fact table that holds the given snapshot; returns what was wrong in each hour."""
    tables = StagingTables(run_dir(spark, "repair_fact"))
    write_hourly(read_table(spark, root, "kline_fact"), tables.fact)
    return repair_hours(spark, read_table(spark, root, "raw_klines"), SnapshotTable(spark, tables.fact))


# DuckDB statement stating the repair, over views named after the tables.

REPAIR_FACT_SQL = """
with target as (
  select symbol || '-' || strftime(close_time, '%Y-%m-%d %H:%M:%S.%g') || '+00' as kline_pk,
         symbol, open_time, close_time, open, high, low, close, volume, trades, ingested_at
  from raw_klines where symbol is not null and close_time is not null
  qualify row_number() over (partition by symbol, close_time order by ingested_at desc nulls last,
    trades desc nulls last, volume desc nulls last, close desc nulls last, high desc nulls last,
    low desc nulls last, open desc nulls last, open_time desc nulls last) = 1),
removed as (select time_bucket(interval 1 hour, close_time) as h, count(*) as n
            from (select * from kline_fact except all select * from target) group by 1),
added as (select time_bucket(interval 1 hour, close_time) as h, count(*) as n
          from (select * from target except all select * from kline_fact) group by 1),
after as (select time_bucket(interval 1 hour, close_time) as h, count(*) as n from target group by 1),
hours as (select h from removed union select h from added)
select hours.h as close_hour, coalesce(removed.n, 0) as removed_rows, coalesce(added.n, 0) as added_rows,
       coalesce(after.n, 0) as rows_after
from hours left join removed on hours.h is not distinct from removed.h
left join added on hours.h is not distinct from added.h left join after on hours.h is not distinct from after.h
"""
