import datetime as dt
import os

import pytest

from candleworks import schemas
from candleworks.operators import listing, watermarks
from candleworks.plans import lake
from tests.oracle import assert_matches_sql, spark_rows

CASES = [
    (lake.commit_partitions_job, lake.COMMIT_PARTITIONS_SQL),
    (lake.active_watermark_job, lake.ACTIVE_WATERMARK_SQL),
    (lake.symbol_progress_job, lake.SYMBOL_PROGRESS_SQL),
    (lake.late_rows_by_bucket_job, lake.LATE_ROWS_BY_BUCKET_SQL),
    (lake.latest_lake_candles_job, lake.LATEST_LAKE_CANDLES_SQL),
    (lake.lake_raw_reconcile_job, lake.LAKE_RAW_RECONCILE_SQL),
    (lake.marker_globs_job, lake.MARKER_GLOBS_SQL),
    (lake.committed_partitions_job, lake.COMMITTED_PARTITIONS_SQL),
    (lake.load_partitions_job, lake.LOAD_PARTITIONS_SQL),
    (lake.repeated_loads_job, lake.REPEATED_LOADS_SQL),
    (lake.compaction_plan_job, lake.COMPACTION_PLAN_SQL),
    (lake.expire_partitions_job, lake.EXPIRE_PARTITIONS_SQL),
    (lake.load_raw_job, lake.LOAD_RAW_SQL),
    (lake.compact_partitions_job, lake.COMPACT_PARTITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lake_matches_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(job(spark, root), root, sql)


T = dt.datetime


def _lake_row(close_s, ingested_s, symbol="AAAUSDT"):
    midnight = T(2024, 1, 1)
    close_time = midnight + dt.timedelta(seconds=close_s)
    label = (midnight + dt.timedelta(seconds=(int(close_s) // 60) * 60)).strftime("%Y-%m-%d %H:%M:%S")
    return (symbol, close_time - dt.timedelta(milliseconds=999), close_time, 1.0, 1.0, 1.0, 1.0, 1.0, 1,
            midnight + dt.timedelta(seconds=ingested_s), label)


def test_commit_boundary_and_late_rows(spark):
    # One symbol, one batch per arrival second, as a stream would see it.
    rows = [
        _lake_row(0.999, 1), _lake_row(59.999, 60),  # watermark 54.999: nothing commits
        _lake_row(74.999, 75),  # 69.999: nothing
        _lake_row(75.999, 76),  # 70.999: bucket 0 commits with 2 rows
        _lake_row(30.999, 77),  # late row for bucket 0
        _lake_row(200.999, 201),  # 195.999: bucket 60 commits, bucket 180 stays open
    ]
    df = spark.createDataFrame(rows, schemas.LAKE)
    committed = {r["folder_ts"]: r["row_count"] for r in watermarks.commit_partitions(df).collect()}
    assert committed == {"2024-01-01 00:00:00": 3, "2024-01-01 00:01:00": 2}
    late = spark_rows(watermarks.late_rows_by_bucket(df))
    assert late == [("2024-01-01 00:00:00", T(2024, 1, 1, 0, 1, 16), 1)]
    before = spark.createDataFrame(rows[:3], schemas.LAKE)
    assert watermarks.commit_partitions(before).count() == 0


def test_idle_symbol(spark):
    a = _lake_row(99.999, 100, "A")
    for b_ingest, expected in [(90, (T(2024, 1, 1, 0, 0, 44, 999000), 2, 0)), (89, (T(2024, 1, 1, 0, 1, 34, 999000), 1, 1))]:
        b = _lake_row(49.999, b_ingest, "B")
        row = watermarks.active_watermark(spark.createDataFrame([a, b], schemas.LAKE)).first()
        assert (row["watermark"], row["active_symbols"], row["idle_symbols"]) == expected
    empty = watermarks.active_watermark(spark.createDataFrame([], schemas.LAKE)).first()
    assert (empty["watermark"], empty["active_symbols"], empty["idle_symbols"]) == (None, 0, 0)


def test_listing_markers_and_retention(spark):
    as_of = T(2025, 6, 30)
    objects = spark.createDataFrame(
        [
            ("klines/folder_ts=2024-01-01 00%3A00%3A00/_SUCCESS", 0, as_of - dt.timedelta(days=90), 1, None),
            ("klines/folder_ts=2024-01-01 00%3A00%3A00/part-a-0-0", 10, as_of - dt.timedelta(days=91), 2, "x"),
            ("klines/folder_ts=2024-01-01 00%3A01%3A00/part-b-0-0", 10, as_of - dt.timedelta(days=89), 3, "x"),
            ("klines/_SUCCESS", 0, as_of - dt.timedelta(days=200), 4, None),
        ],
        schemas.LAKE_OBJECTS,
    )
    globs = spark_rows(listing.marker_globs(objects))
    assert globs == [("klines/folder_ts=2024-01-01 00%3A00%3A00/_SUCCESS", "/lake/klines/folder_ts=2024-01-01 00%3A00%3A00/*")]
    expired = spark_rows(listing.expire_partitions(objects, as_of))
    assert expired == [("2024-01-01 00:00:00", as_of - dt.timedelta(days=90), 2)]


def test_load_raw_twice_appends_once(spark, sf001):
    from candleworks.sources import lake as lk
    from candleworks.session import run_dir
    from candleworks.sources.tables import read_table

    base = run_dir(spark, "test-load")
    raw_table, log_table = f"{base}/raw", f"{base}/log"
    read_table(spark, sf001, "load_log").write.parquet(log_table)
    args = (read_table(spark, sf001, "lake_candles"), read_table(spark, sf001, "lake_objects"))
    first = lake.load_raw(spark, *args, spark.read.schema(schemas.LOAD_LOG).parquet(log_table), raw_table, log_table)
    n1 = lk.read_raw(spark, raw_table).count()
    second = lake.load_raw(spark, *args, spark.read.schema(schemas.LOAD_LOG).parquet(log_table), raw_table, log_table)
    assert first > 0 and second == 0
    assert lk.read_raw(spark, raw_table).count() == n1
    log = spark.read.schema(schemas.LOAD_LOG).parquet(log_table)
    assert log.where("status = 'SUCCESS'").select("load_id").distinct().count() >= first


def test_expire_lake_drops_whole_old_buckets(spark, sf001):
    import time as _time

    from candleworks.plans.lake import expire_lake
    from candleworks.session import run_dir
    from candleworks.sources import lake as lk
    from candleworks.sources.tables import read_table

    base = run_dir(spark, "test-expire")
    rows = read_table(spark, sf001, "lake_candles")
    lk.write_lake(rows, f"{base}/data", mode="overwrite", files_per_bucket=2)
    labels = sorted(r[0] for r in rows.select("folder_ts").distinct().collect())
    old, kept = labels[0], labels[1]
    now = _time.time()
    data = f"{base}/data"
    for label, age_days in ((old, 90), (kept, 89)):
        folder = os.path.join(data, "folder_ts=" + label.replace(":", "%3A"))
        for name in os.listdir(folder):
            stamp = now - age_days * 86400 - 60
            os.utime(os.path.join(folder, name), (stamp, stamp))
    for label in labels[2:]:
        folder = os.path.join(data, "folder_ts=" + label.replace(":", "%3A"))
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (now, now))
    as_of = dt.datetime.fromtimestamp(now, dt.timezone.utc).replace(tzinfo=None)
    assert expire_lake(spark, base, as_of) == [old]
    assert not os.path.exists(os.path.join(data, "folder_ts=" + old.replace(":", "%3A")))
    assert os.path.exists(os.path.join(data, "folder_ts=" + kept.replace(":", "%3A")))


def test_failed_load_is_logged_and_retried(spark, sf001, monkeypatch):
    from candleworks.session import run_dir
    from candleworks.sources import lake as lk
    from candleworks.sources.tables import read_table

    base = run_dir(spark, "test-load-fail")
    raw_table, log_table = f"{base}/raw", f"{base}/log"
    read_table(spark, sf001, "load_log").write.parquet(log_table)
    args = (read_table(spark, sf001, "lake_candles"), read_table(spark, sf001, "lake_objects"))

    def broken(rows, path, load_id):
        raise OSError("object store unavailable")  # a failure made up for the test

    monkeypatch.setattr(lk, "stage_load", broken)
    pending = lake.load_raw(spark, *args, spark.read.schema(schemas.LOAD_LOG).parquet(log_table), raw_table, log_table)
    log = spark.read.schema(schemas.LOAD_LOG).parquet(log_table)
    failed = log.where("status = 'FAILED' and error_message like '%object store unavailable%'")
    assert pending > 0 and failed.select("folder_ts").distinct().count() == pending
    assert lk.read_raw(spark, raw_table).count() == 0
    monkeypatch.undo()
    retried = lake.load_raw(spark, *args, spark.read.schema(schemas.LOAD_LOG).parquet(log_table), raw_table, log_table)
    assert retried == pending and lk.read_raw(spark, raw_table).count() > 0
