import os

import pytest

from candleworks.plans import ingest
from candleworks.streaming import jobs
from tests.oracle import assert_matches_sql, assert_same_multiset, spark_rows

CASES = [
    (jobs.normalize_feed_job, jobs.NORMALIZE_FEED_SQL),
    (jobs.land_stream_job, jobs.LAND_STREAM_SQL),
    (jobs.feed_to_lake_job, jobs.FEED_TO_LAKE_SQL),
    (jobs.stream_staging_upsert_job, jobs.STREAM_STAGING_UPSERT_SQL),
    (ingest.tap_candles_job, jobs.TAP_CANDLES_SQL),
    (ingest.normalize_feed_batch_job, jobs.NORMALIZE_FEED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_matches_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(job(spark, root), root, sql)


def test_stream_equals_batch(spark, sf001):
    streamed = spark_rows(jobs.normalize_feed_job(spark, sf001))
    batch = spark_rows(ingest.normalize_feed_batch_job(spark, sf001))
    assert_same_multiset(streamed, batch)


def test_live_ingest_runs_both_streams(spark, sf001):
    from candleworks.session import run_dir
    from candleworks.sources.tables import read_table
    from candleworks.streaming.normalize import read_frame_files

    frames = read_frame_files(spark, sf001, name_glob="feed_frames.parquet")
    normalizer, lake, feed_q, land_q = jobs.start_ingest(
        spark, frames, read_table(spark, sf001, "symbol_dim"), run_dir(spark, "live"), interval="1 second"
    )
    try:
        feed_q.processAllAvailable()
        land_q.processAllAvailable()
    finally:
        feed_q.stop()
        land_q.stop()
    lake.flush()
    assert_matches_sql(lake.read_data(), sf001, jobs.FEED_TO_LAKE_SQL)


def test_tap_stream_emits_lines(spark):
    import os

    from candleworks.session import run_dir
    from candleworks.sources.tables import read_table
    from candleworks.streaming.normalize import read_frame_files, tap_stream

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    frames = read_frame_files(spark, root, name_glob="feed_frames.parquet")
    query = tap_stream(
        frames, read_table(spark, root, "symbol_dim"), run_dir(spark, "tap"), available_now=True, sink="memory", name="tap_lines"
    )
    query.awaitTermination()
    expected = spark_rows(ingest.tap_candles_job(spark, root))
    assert expected and sorted(spark_rows(spark.table("tap_lines"))) == sorted(expected)


def _message(spark, offset, close_ms):
    import datetime as dt
    import json

    from candleworks import schemas

    fields = {"symbol": "AAAUSDT", "open_time": close_ms - 999, "close_time": close_ms, "open": "1", "high": "1", "low": "1",
              "close": "1", "volume": "1", "trades": 1, "ingested_at": "2024-01-01T00:00:00.000000+00:00"}
    row = {f.name: None for f in schemas.TOPIC.fields} | {
        "topic_partition": 0, "topic_offset": offset, "msg_timestamp": dt.datetime(2024, 1, 1),
        "msg_key": bytearray(b"AAAUSDT"), "msg_value": bytearray(json.dumps(fields).encode())}
    return spark.createDataFrame([tuple(row.values())], schemas.TOPIC)


def test_late_row_after_expiry_opens_its_bucket_anew(spark):
    import datetime as dt
    import time

    from candleworks.plans.lake import expire_lake
    from candleworks.session import list_names, run_dir
    from candleworks.streaming.landing import LakeLanding

    lake = LakeLanding(spark, f"{run_dir(spark, 'test-expiry')}/lake")
    start = 1_704_067_200_999
    lake.process(_message(spark, 0, start), 0)
    lake.process(_message(spark, 1, start + 600_000), 1)
    assert lake.read_data().count() == 1
    # Data files are old enough for this date, but the marker is changed after it.
    time.sleep(1.1)
    between = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    time.sleep(1.1)
    from candleworks.operators.compaction import marker_path
    from candleworks.session import write_marker

    write_marker(spark, marker_path(lake.data, "2024-01-01 00:00:00"), "again")
    assert expire_lake(spark, lake.base, between, days=0) == []
    assert "b-000000000000-000" in list_names(spark, lake.landing)
    later = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(hours=1)
    assert expire_lake(spark, lake.base, later, days=0) == ["2024-01-01 00:00:00"]
    lake.process(_message(spark, 2, start + 1), 2)
    lake.flush()
    labels = sorted(r[0] for r in spark_rows(lake.read_data().select("folder_ts")))
    assert labels == ["2024-01-01 00:00:00", "2024-01-01 00:10:00"]


def test_kafka_writer_gets_the_normalized_messages(spark):
    from candleworks.session import run_dir
    from candleworks.sources.tables import read_table
    from candleworks.streaming.common import start
    from candleworks.streaming.normalize import feed_to_kafka, read_frame_files

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    frames = read_frame_files(spark, root, name_glob="feed_frames.parquet")
    # The same writer with a sink in memory in place of the broker.
    writer = feed_to_kafka(frames, read_table(spark, root, "symbol_dim"), "broker:9092").format("memory").queryName("published")
    start(writer, run_dir(spark, "kafka")).awaitTermination()
    expected = spark_rows(ingest.normalize_feed_batch_job(spark, root).select("key", "value"))
    assert expected and sorted(spark_rows(spark.table("published"))) == sorted(expected)


def table_folders(spark, root, *names):
    """The given tables again, each as a folder of two files."""
    from candleworks.session import run_dir
    from candleworks.sources.tables import read_table, table_path

    copy = run_dir(spark, "tables")
    for name in names:
        read_table(spark, root, name).repartition(2).write.parquet(table_path(copy, name))
    return copy


def test_frames_in_a_folder_of_files_reach_the_lake(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lake = jobs.feed_to_lake_job(spark, table_folders(spark, root, "feed_frames", "symbol_dim"))
    assert_matches_sql(lake, root, jobs.FEED_TO_LAKE_SQL)


def test_frames_without_candles_leave_an_empty_lake(spark):
    from candleworks import schemas
    from candleworks.session import run_dir
    from candleworks.sources.tables import table_path

    root = run_dir(spark, "no-candles")
    for name in ("feed_frames", "symbol_dim"):
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(table_path(root, name))
    lake = jobs.feed_to_lake_job(spark, root)
    assert lake.schema == schemas.LAKE and lake.count() == 0


@pytest.mark.parametrize(
    "job,sql,table",
    [
        (jobs.land_stream_job, jobs.LAND_STREAM_SQL, "topic_messages"),
        (jobs.live_volume_5min_job, jobs.LIVE_VOLUME_5MIN_SQL, "topic_messages"),
        (jobs.stream_staging_upsert_job, jobs.STREAM_STAGING_UPSERT_SQL, "raw_klines"),
    ],
)
def test_tables_in_a_folder_of_files_are_streamed_whole(spark, job, sql, table):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert_matches_sql(job(spark, table_folders(spark, root, table)), root, sql)


def test_topic_in_a_folder_of_files_reaches_the_raw_table(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = jobs.topic_to_raw_job(spark, table_folders(spark, root, "topic_messages"))
    assert_matches_sql(raw, root, jobs.TOPIC_TO_RAW_SQL)
