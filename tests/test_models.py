import datetime as dt

import pytest

from candleworks import schemas
from candleworks.operators.dedup import staging_rows
from candleworks.operators.upsert import read_hourly, write_hourly
from candleworks.plans import models
from candleworks.session import run_dir
from tests.oracle import assert_matches_sql, assert_same_multiset, spark_rows

CASES = [
    (models.build_staging_full_job, models.BUILD_STAGING_FULL_SQL),
    (models.high_water_mark_job, models.HIGH_WATER_MARK_SQL),
    (models.incremental_delta_job, models.INCREMENTAL_DELTA_SQL),
    (models.build_staging_incremental_job, models.BUILD_STAGING_INCREMENTAL_SQL),
    (models.build_fact_incremental_job, models.BUILD_FACT_INCREMENTAL_SQL),
    (models.full_refresh_job, models.FULL_REFRESH_SQL),
    (models.source_freshness_job, models.SOURCE_FRESHNESS_SQL),
    (models.raw_duplicate_audit_job, models.RAW_DUPLICATE_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_model_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


T = dt.datetime


def _raw(symbol, close_s, ingested, volume=1.0, trades=1):
    close_time = T(2024, 1, 1, 10) + dt.timedelta(seconds=close_s, milliseconds=999)
    open_time = close_time - dt.timedelta(milliseconds=999)
    return (symbol, open_time, close_time, 1.0, 1.0, 1.0, 1.0, volume, trades, ingested)


def test_incremental_upsert_cases(spark):
    old = T(2023, 12, 25, 10)
    target_rows = [
        _raw("AAAUSDT", 0, T(2024, 1, 1, 10, 0, 0)),
        _raw("BBBUSDT", 10, T(2024, 1, 1, 9, 0, 0)),
        ("OLDUSDT", old, old + dt.timedelta(milliseconds=999), 1.0, 1.0, 1.0, 1.0, 1.0, 1, T(2023, 12, 25, 10, 0, 1)),
        ("OLDUSDT", old + dt.timedelta(seconds=1), old + dt.timedelta(seconds=1, milliseconds=999), 1.0, 1.0, 1.0, 1.0, 2.0, 1, T(2023, 12, 25, 10, 0, 2)),
    ]
    target = staging_rows(spark.createDataFrame(target_rows, schemas.RAW))
    raw_rows = target_rows + [
        _raw("NEWUSDT", 20, T(2024, 1, 1, 9, 54, 59)),  # below the cutoff: skipped
        _raw("NEWUSDT", 21, T(2024, 1, 1, 9, 55, 0)),  # on the cutoff: inserted
        _raw("BBBUSDT", 10, T(2024, 1, 1, 10, 1, 0), volume=5.0),  # replaces
        ("OLDUSDT", old, old + dt.timedelta(milliseconds=999), 1.0, 1.0, 1.0, 1.0, 9.0, 1, T(2024, 1, 1, 10, 1, 0)),
        (None, None, T(2024, 1, 1, 10), 1.0, 1.0, 1.0, 1.0, 1.0, 1, T(2024, 1, 1, 10, 2)),
    ]
    raw = spark.createDataFrame(raw_rows, schemas.RAW)
    tables = models.StagingTables(run_dir(spark, "test-upsert"))
    write_hourly(target, tables.staging)
    models.run_staging_incremental(spark, raw, tables)
    after = {r["kline_pk"]: r for r in read_hourly(spark, tables.staging).collect()}
    assert set(after) == {
        "AAAUSDT-2024-01-01 10:00:00.999+00",
        "BBBUSDT-2024-01-01 10:00:10.999+00",
        "NEWUSDT-2024-01-01 10:00:21.999+00",
        "OLDUSDT-2023-12-25 10:00:00.999+00",
        "OLDUSDT-2023-12-25 10:00:01.999+00",
    }
    assert after["BBBUSDT-2024-01-01 10:00:10.999+00"]["volume"] == 5.0
    assert after["OLDUSDT-2023-12-25 10:00:00.999+00"]["volume"] == 9.0
    assert after["OLDUSDT-2023-12-25 10:00:01.999+00"]["volume"] == 2.0
    first = spark_rows(read_hourly(spark, tables.staging))
    models.run_staging_incremental(spark, raw, tables)
    assert_same_multiset(spark_rows(read_hourly(spark, tables.staging)), first)


def test_empty_target_loads_everything(spark):
    raw = spark.createDataFrame([_raw("AAAUSDT", 0, T(2024, 1, 1, 10))], schemas.RAW)
    tables = models.StagingTables(run_dir(spark, "test-empty"))
    write_hourly(staging_rows(raw).limit(0), tables.staging)
    models.run_staging_incremental(spark, raw, tables)
    assert read_hourly(spark, tables.staging).count() == 1


def test_freshness_grades(spark):
    as_of = T(2025, 6, 30)
    for age, status in [(86400, "pass"), (86401, "warn"), (172800, "warn"), (172801, "error")]:
        ts = as_of - dt.timedelta(seconds=age)
        raw = spark.createDataFrame([("A", ts, ts, 1.0, 1.0, 1.0, 1.0, 1.0, 1, ts)], schemas.RAW)
        assert models.source_freshness(raw).first()["status"] == status
    empty = spark.createDataFrame([], schemas.RAW)
    assert models.source_freshness(empty).first()["status"] == "error"


def _replay_in_duckdb(root: str):
    """The hourly refresh replayed literally, one DuckDB statement per run."""
    import os

    import duckdb

    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in ("raw_klines", "kline_fact"):
        con.execute(f"create view {name} as select * from read_parquet('{os.path.join(root, name + '.parquet')}')")
    con.execute("create table target as select * from kline_fact where ingested_at < timestamptz '2025-06-29 00:00:00+00'")
    dedup = models.DEDUP_SQL_TEMPLATE.format(src="visible_delta")
    for h in range(1, 25):
        bound = f"timestamptz '2025-06-29 00:00:00+00' + interval {h} hour"
        con.execute("create or replace temp view visible as select * from raw_klines where ingested_at < " + bound)
        con.execute(
            "create or replace temp view visible_delta as select * from visible where "
            "(select max(ingested_at) from target) is null or "
            "ingested_at >= (select max(ingested_at) - interval 5 minute from target)"
        )
        con.execute("create or replace temp table delta as " + dedup)
        con.execute(
            "create or replace table target as select * from target t where t.kline_pk is null or "
            "t.kline_pk not in (select kline_pk from delta) union all select * from delta"
        )
    return con.execute("select * from target").fetchdf()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_replay_matches_literal_replay(spark, scale):
    import os

    from tests.oracle import rows_of

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = models.hourly_refresh_replay_job(spark, root)
    expected = rows_of(_replay_in_duckdb(root), got.columns)
    assert_same_multiset(spark_rows(got), expected)


def test_stream_staging_in_many_batches_equals_full_build(spark, sf001):
    from candleworks.sources.tables import read_table
    from candleworks.streaming.staging import StagingStream

    base = run_dir(spark, "test-stream-staging")
    raw = read_table(spark, sf001, "raw_klines")
    # Feed the raw rows as five files, one micro-batch each, in receipt order.
    raw.repartitionByRange(5, "ingested_at").write.parquet(f"{base}/input")
    stream = StagingStream(spark, f"{base}/out")
    source = spark.readStream.schema(schemas.RAW).option("maxFilesPerTrigger", 1).parquet(f"{base}/input")
    stream.start(source).awaitTermination()
    assert_same_multiset(spark_rows(stream.read()), spark_rows(staging_rows(raw)))
    stream.start(spark.readStream.schema(schemas.RAW).parquet(f"{base}/input")).awaitTermination()
    assert_same_multiset(spark_rows(stream.read()), spark_rows(staging_rows(raw)))


def test_refresh_all_twice_changes_nothing(spark, sf001):
    from candleworks.sources.tables import read_table

    fact = read_table(spark, sf001, "kline_fact")
    tables = models.StagingTables(run_dir(spark, "test-refresh"))
    write_hourly(fact, tables.staging)
    write_hourly(fact, tables.fact)
    raw, symbols = read_table(spark, sf001, "raw_klines"), read_table(spark, sf001, "symbol_dim")
    first = spark_rows(models.refresh_all(spark, raw, symbols, tables))
    after_first = spark_rows(read_hourly(spark, tables.fact).select(*schemas.STAGING_COLUMNS))
    second = spark_rows(models.refresh_all(spark, raw, symbols, tables))
    assert_same_multiset(second, first)
    assert_same_multiset(spark_rows(read_hourly(spark, tables.fact).select(*schemas.STAGING_COLUMNS)), after_first)
    assert {t.name for t in spark.catalog.listTables()} >= {
        "volume_share_24h",
        "volume_share_by_category_24h",
        "volume_over_time_5min",
    }


def test_refresh_all_stops_before_writing_on_conflicting_dimension(spark, sf001):
    from candleworks.sources.tables import ConflictingDimensionRows, read_table

    tables = models.StagingTables(run_dir(spark, "test-refresh-conflict"))
    symbols = spark.createDataFrame(
        [("AAAUSDT", "A", "L1", 2020), ("AAAUSDT", "A", "L2", 2020)], schemas.SYMBOLS
    )
    with pytest.raises(ConflictingDimensionRows):
        models.refresh_all(spark, read_table(spark, sf001, "raw_klines"), symbols, tables)
    from candleworks.session import path_exists

    assert not path_exists(spark, tables.staging) and not path_exists(spark, tables.fact)


def test_recorded_high_water_mark_follows_the_table(spark, sf001):
    from pyspark.sql import functions as F

    from candleworks.operators.upsert import merge_upsert, scan_high_water_mark, table_high_water_mark
    from candleworks.sources.tables import read_table

    tables = models.StagingTables(run_dir(spark, "test-hwm"))
    fact = read_table(spark, sf001, "kline_fact")
    write_hourly(fact, tables.staging)
    assert table_high_water_mark(spark, tables.staging) == scan_high_water_mark(fact)
    models.run_staging_incremental(spark, read_table(spark, sf001, "raw_klines"), tables)
    table = read_hourly(spark, tables.staging)
    assert table_high_water_mark(spark, tables.staging) == scan_high_water_mark(table)
    # The mark falls when the row that held it gives way to an older version.
    top = table.orderBy(F.col("ingested_at").desc()).limit(1)
    merge_upsert(spark, tables.staging, top.withColumn("ingested_at", F.col("ingested_at") - F.expr("INTERVAL 1 DAY")))
    after = read_hourly(spark, tables.staging)
    assert table_high_water_mark(spark, tables.staging) == scan_high_water_mark(after)


def _keyed(spark, *rows):
    return staging_rows(spark.createDataFrame(list(rows), schemas.RAW))


def test_upsert_replaces_a_keyed_row_without_a_close_time(spark):
    from pyspark.sql import functions as F

    from candleworks.operators.upsert import merge_upsert

    table = f"{run_dir(spark, 'test-null-close')}/staging"
    delta = _keyed(spark, _raw("AAAUSDT", 0, T(2024, 1, 1, 10, 1), volume=7.0))
    other = _keyed(spark, _raw("BBBUSDT", 0, T(2024, 1, 1, 10)))
    stale = delta.withColumn("close_time", F.lit(None).cast("timestamp"))
    write_hourly(stale.unionByName(other), table)
    for _ in range(2):
        merge_upsert(spark, table, delta)
        expected = spark_rows(delta.unionByName(other))
        assert_same_multiset(spark_rows(read_hourly(spark, table).select(*schemas.STAGING_COLUMNS)), expected)
