"""Properties of the models: idempotent upserts, incremental equals full, shares sum to one."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candleworks import schemas
from candleworks.operators.dedup import staging_rows
from candleworks.operators.upsert import merge_upsert, read_hourly, write_hourly
from candleworks.plans import models, reports
from candleworks.session import run_dir
from tests.oracle import assert_same_multiset, spark_rows

BASE = dt.datetime(2025, 6, 29, 10)

candle = st.tuples(
    st.sampled_from(["AAAUSDT", "BBBUSDT", "CCCUSDT"]),
    st.integers(min_value=0, max_value=7200),  # close second
    st.integers(min_value=0, max_value=60),  # receipt delay in seconds
    st.one_of(st.none(), st.floats(min_value=0, max_value=100, allow_nan=False)),
    st.one_of(st.none(), st.integers(min_value=0, max_value=5)),
)


def _rows(items):
    out = []
    for sym, close_s, delay, volume, trades in items:
        close_time = BASE + dt.timedelta(seconds=close_s, milliseconds=999)
        ingested = BASE + dt.timedelta(seconds=close_s + delay)
        out.append((sym, close_time - dt.timedelta(milliseconds=999), close_time, 1.0, 1.0, 1.0, 1.0, volume, trades, ingested))
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(candle, min_size=1, max_size=40), st.lists(candle, min_size=1, max_size=40))
def test_incremental_equals_full_when_arrivals_stay_in_the_lookback(spark, first, second):
    # Arrivals are in order (the second load is received after the first), so
    # every version of the second load is within the lookback of the first.
    later = [(s, c, d + 7300, v, t) for s, c, d, v, t in second]
    raw1 = spark.createDataFrame(_rows(first), schemas.RAW)
    raw_all = spark.createDataFrame(_rows(first) + _rows(later), schemas.RAW)
    tables = models.StagingTables(run_dir(spark, "prop-incr"))
    write_hourly(staging_rows(raw1), tables.staging)
    # Only the raw rows from (the first load's newest receipt - 5 min) onward matter here.
    models.run_staging_incremental(spark, raw_all, tables)
    incremental = spark_rows(read_hourly(spark, tables.staging).select(*schemas.STAGING_COLUMNS))
    full = spark_rows(staging_rows(raw_all))
    assert_same_multiset(incremental, full)
    models.run_staging_incremental(spark, raw_all, tables)
    assert_same_multiset(spark_rows(read_hourly(spark, tables.staging).select(*schemas.STAGING_COLUMNS)), full)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(candle, min_size=1, max_size=40))
def test_shares_sum_to_one(spark, items):
    fact = staging_rows(spark.createDataFrame(_rows(items), schemas.RAW))
    shares = [r[2] for r in spark_rows(reports.volume_share_24h(fact, "2025-06-30 00:00:00")) if r[2] is not None]
    if shares:
        assert abs(sum(shares) - 1.0) < 1e-9


def test_upsert_twice_equals_once(spark, sf001):
    from candleworks.sources.tables import read_table

    fact = read_table(spark, sf001, "kline_fact")
    delta = staging_rows(read_table(spark, sf001, "raw_klines")).where("ingested_at >= '2025-06-29 18:00:00'")
    path = run_dir(spark, "prop-twice")
    write_hourly(fact, path)
    merge_upsert(spark, path, delta)
    once = spark_rows(read_hourly(spark, path).select(*schemas.STAGING_COLUMNS))
    merge_upsert(spark, path, delta)
    assert_same_multiset(spark_rows(read_hourly(spark, path).select(*schemas.STAGING_COLUMNS)), once)
