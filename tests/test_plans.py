"""Physical plans: pushed filters, pruned columns, broadcast joins, top-1 before the shuffle, no Python."""

import pytest

from candleworks.operators.dedup import staging_rows
from candleworks.operators.upsert import read_hourly, write_hourly
from candleworks.plans import ingest, lake, models, reports
from candleworks.session import run_dir
from candleworks.sources.tables import read_table


def plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_pushes_window_filter_and_broadcasts_dimension(spark, sf001):
    text = plan(reports.volume_share_by_category_24h_job(spark, sf001))
    assert "BroadcastHashJoin" in text
    assert "GreaterThanOrEqual(open_time" in text
    assert "ReadSchema: struct<symbol:string,open_time:timestamp,volume:double>" in text


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    text = plan(staging_rows(read_table(spark, sf001, "raw_klines")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_hourly_table_scan_prunes_partitions(spark, sf001):
    from pyspark.sql import functions as F

    path = run_dir(spark, "plan-hours")
    write_hourly(read_table(spark, sf001, "kline_fact"), path)
    touched = read_hourly(spark, path).where(F.col("close_hour").isin(["2025-06-29-10", "2025-06-29-11"]))
    assert "PartitionFilters: [close_hour" in plan(touched)


BATCH_JOBS = [
    reports.volume_share_24h_job,
    reports.enrich_candles_job,
    models.raw_duplicate_audit_job,
    models.incremental_delta_job,
    ingest.closed_candles_job,
    ingest.decode_messages_job,
    ingest.topic_order_audit_job,
    lake.late_rows_by_bucket_job,
    lake.lake_raw_reconcile_job,
    lake.committed_partitions_job,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_plans(spark, sf001, job):
    text = plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_tap_and_normalize_stay_in_the_jvm(spark, sf001):
    for df in (ingest.tap_candles_job(spark, sf001), ingest.normalize_feed_batch_job(spark, sf001)):
        assert "Python" not in plan(df)


def test_json_is_parsed_once_per_row(spark, sf001):
    # Each parse level is produced by a generator, so no filter or later
    # expression repeats the parse.
    for df in (ingest.closed_candles_job(spark, sf001), ingest.decode_messages_job(spark, sf001)):
        text = plan(df)
        physical = text.split("== Physical Plan ==")[-1]
        assert physical.count("from_json") <= 4, physical
