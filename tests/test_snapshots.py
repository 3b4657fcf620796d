"""Snapshot tables: whole versions for readers, pruned reads, shared data, and the jobs built on them."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.operators.dedup import staging_rows
from candleworks.operators.upsert import merge_upsert, read_hourly, write_hourly
from candleworks.plans import models, reports, upkeep
from candleworks.session import run_dir
from candleworks.sources import snapshots
from candleworks.sources.snapshots import SnapshotTable
from candleworks.sources.tables import read_table
from tests.oracle import assert_matches_sql, assert_same_multiset, rows_of, spark_rows

T = dt.datetime


def candles(spark, *rows):
    """Staging rows of (symbol, open time, close time, volume, receipt)."""
    raw = [(s, o, c, 1.0, 1.0, 1.0, 1.0, v, 1, i) for s, o, c, v, i in rows]
    return staging_rows(spark.createDataFrame(raw, schemas.RAW))


def hourly(spark, hours, volume, received=T(2024, 1, 1, 10)):
    times = [T(2024, 1, 1, 10) + dt.timedelta(hours=h) for h in hours]
    return candles(spark, *(("AAAUSDT", t, t + dt.timedelta(milliseconds=999), volume, received) for t in times))


def rows(spark, path, **kwargs):
    return spark_rows(read_hourly(spark, path, **kwargs).select(*schemas.STAGING_COLUMNS))


WRITES = {
    "upsert": lambda spark, path, df: merge_upsert(spark, path, df),
    "rebuild": lambda spark, path, df: write_hourly(df, path),
}


@pytest.mark.parametrize("step", ["store", "publish", "rename"])
@pytest.mark.parametrize("write", WRITES)
def test_readers_see_the_old_table_until_a_write_is_complete(spark, monkeypatch, write, step):
    path = f"{run_dir(spark, 'test-steps')}/staging"
    write_hourly(hourly(spark, range(3), 1.0), path)
    old = rows(spark, path)
    new = hourly(spark, range(1, 5), 9.0)

    def ends(*_, **__):
        assert_same_multiset(rows(spark, path), old)
        raise OSError("the process ends here")

    with monkeypatch.context() as patched:
        if step == "store":
            stored = SnapshotTable._store
            patched.setattr(SnapshotTable, "_store", lambda self, df: (stored(self, df), ends()))
        elif step == "publish":
            patched.setattr(SnapshotTable, "publish", ends)
        else:
            patched.setattr(snapshots, "create_file", ends)
        with pytest.raises(OSError):
            WRITES[write](spark, path, new)
    assert_same_multiset(rows(spark, path), old)
    WRITES[write](spark, path, new)
    kept = [r for r in old if r[2].hour == 10] if write == "upsert" else []
    assert_same_multiset(rows(spark, path), spark_rows(new) + kept)


def test_a_reader_keeps_its_snapshot_while_the_table_changes(spark):
    path = f"{run_dir(spark, 'test-reader')}/staging"
    write_hourly(hourly(spark, range(3), 1.0), path)
    reader, old = read_hourly(spark, path).select(*schemas.STAGING_COLUMNS), rows(spark, path)
    merge_upsert(spark, path, hourly(spark, range(2), 9.0))
    write_hourly(hourly(spark, [7], 5.0), path)
    assert_same_multiset(spark_rows(reader), old)
    table = SnapshotTable(spark, path)
    assert [table.read(v).count() for v in table.versions()] == [3, 3, 1]


def test_of_two_writers_only_the_first_succeeds(spark):
    table = SnapshotTable(spark, f"{run_dir(spark, 'test-writers')}/staging")
    write_hourly(hourly(spark, range(2), 1.0), table.path)
    before = table.current()
    merge_upsert(spark, table.path, hourly(spark, [0], 5.0))
    after = rows(spark, table.path)
    with pytest.raises(Exception, match="exists"):
        table.publish(table.snapshot(before), before)
    assert_same_multiset(rows(spark, table.path), after)


def test_large_tables_leave_out_replaced_hours(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "NAMED_FOLDERS", 2)
    path = f"{run_dir(spark, 'test-many')}/staging"
    stray = hourly(spark, [1], 3.0).withColumn("kline_pk", F.lit("another key"))
    write_hourly(hourly(spark, range(6), 1.0).unionByName(stray), path)
    merge_upsert(spark, path, hourly(spark, range(2, 4), 9.0))
    merge_upsert(spark, path, hourly(spark, [3, 8], 7.0))
    expected = [(0, 1.0), (1, 1.0), (1, 3.0), (2, 9.0), (3, 7.0), (4, 1.0), (5, 1.0), (8, 7.0)]
    assert sorted((r[2].hour - 10, r[8]) for r in rows(spark, path)) == expected


def test_reports_read_only_hours_that_opened_recently(spark):
    # Candles may close long after they open, so the hour of their close says too little.
    day = T(2024, 1, 2)
    opened = [(-30, -30), (-25, -20), (-23, -23), (-23, 40), (-50, -2), (-1, -1), (5, 5)]
    times = [(day + dt.timedelta(hours=a), day + dt.timedelta(hours=b)) for a, b in opened]
    path = f"{run_dir(spark, 'test-zones')}/fact"
    df = candles(spark, *((f"S{n}", o, c, 1.0, day) for n, (o, c) in enumerate(times)), ("S8", None, day, 1.0, day))
    write_hourly(df, path)
    since = int((day - dt.timedelta(hours=24)).replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    recent = read_hourly(spark, path, opened_since=since)
    assert sorted(r[0] for r in recent.select("symbol").collect()) == ["S2", "S3", "S5", "S6"]
    assert_same_multiset(spark_rows(reports.volume_share_24h(recent, day)), spark_rows(reports.volume_share_24h(df, day)))


def test_tables_share_data_until_no_snapshot_needs_it(spark):
    tables = models.StagingTables(run_dir(spark, "test-shared"))
    staging, fact = SnapshotTable(spark, tables.staging), SnapshotTable(spark, tables.fact)
    write_hourly(hourly(spark, range(2), 1.0), tables.staging)
    fact.take_over(staging)
    write_hourly(hourly(spark, range(2), 2.0), tables.staging)
    assert {r[8] for r in rows(spark, tables.fact)} == {1.0}
    assert staging.unused_loads([fact], keep=1) == []
    fact.take_over(staging)
    (unused,) = staging.unused_loads([fact], keep=1)
    assert unused.startswith(staging.data) and staging.unused_loads([fact], keep=2) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_matches_sql_and_leaves_nothing_to_repair(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(upkeep.repair_fact_job(spark, root), root, upkeep.REPAIR_FACT_SQL)
    raw, path = read_table(spark, root, "raw_klines"), f"{run_dir(spark, 'test-repair')}/fact"
    write_hourly(read_table(spark, root, "kline_fact"), path)
    table = SnapshotTable(spark, path)
    old = {(p.hour, p.load) for p in table.snapshot().parts}
    wrong = {r.close_hour and r.close_hour.strftime("%Y-%m-%d-%H") for r in upkeep.repair_hours(spark, raw, table).collect()}
    assert_same_multiset(rows(spark, path), spark_rows(staging_rows(raw)))
    assert {hour for hour, _ in old - {(p.hour, p.load) for p in table.snapshot().parts}} <= wrong | {None}
    assert upkeep.repair_hours(spark, raw, table).count() == 0


def test_repair_of_an_absent_table_builds_it(spark):
    raw = hourly(spark, range(3), 1.0).select(*schemas.RAW_COLUMNS)
    table = SnapshotTable(spark, f"{run_dir(spark, 'test-absent')}/fact")
    assert [r.added_rows for r in upkeep.repair_hours(spark, raw, table).collect()] == [1, 1, 1]
    assert table.read().count() == 3


def replayed_changes(root):
    """Snapshot, rows, volume, new and changed keys, each refresh replayed as one statement."""
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in ("raw_klines", "kline_fact"):
        con.execute(f"create view {name} as select * from read_parquet('{os.path.join(root, name + '.parquet')}')")
    con.execute("create table old as select * from kline_fact limit 0")
    con.execute("create table new as select * from kline_fact where ingested_at < timestamptz '2025-06-29 00:00:00+00'")
    found = []
    for n in range(25):
        if n:
            con.execute("create or replace table old as select * from new")
            con.execute(
                f"""create or replace temp table visible as select * from raw_klines
                where ingested_at < timestamptz '2025-06-29 00:00:00+00' + interval {n} hour
                  and ((select max(ingested_at) from old) is null
                    or ingested_at >= (select max(ingested_at) - interval 5 minute from old))"""
            )
            con.execute("create or replace temp table delta as " + models.DEDUP_SQL_TEMPLATE.format(src="visible"))
            con.execute(
                "create or replace table new as select * from old t where t.kline_pk is null or "
                "t.kline_pk not in (select kline_pk from delta) union all select * from delta"
            )
        found.append(
            con.execute(
                f"""select {n} as snapshot, timestamptz '2025-06-29 00:00:00+00' + interval {n} hour as as_of,
                  (select count(*) from new) as row_count, (select sum(volume) from new) as total_volume,
                  (select count(distinct kline_pk) from new where kline_pk not in
                    (select kline_pk from old where kline_pk is not null)) as new_keys,
                  (select count(distinct kline_pk) from ((select * from new except all select * from old) union all
                    (select * from old except all select * from new)) where kline_pk in (select kline_pk from old)
                    and kline_pk in (select kline_pk from new)) as changed_keys"""
            ).fetchdf()
        )
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_of_a_day_of_refreshes(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = upkeep.fact_snapshots_job(spark, root)
    expected = [row for frame in replayed_changes(root) for row in rows_of(frame, got.columns)]
    assert_same_multiset(spark_rows(got), expected)
