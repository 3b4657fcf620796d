"""Delays, restated reports and live totals against SQL, and live totals in many batches."""

import os

import pytest

from candleworks import schemas
from candleworks.plans import timeliness
from candleworks.session import run_dir
from candleworks.sources.tables import read_table
from candleworks.streaming import jobs
from candleworks.streaming.live import LiveVolume
from tests.oracle import assert_matches_sql, assert_same_multiset, spark_rows

CASES = [
    (timeliness.load_latency_job, timeliness.LOAD_LATENCY_SQL),
    (timeliness.report_restatements_job, timeliness.REPORT_RESTATEMENTS_SQL),
    (jobs.live_volume_5min_job, jobs.LIVE_VOLUME_5MIN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_timeliness_matches_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(job(spark, root), root, sql)


def test_live_totals_depend_on_neither_batches_nor_replays(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    topic = read_table(spark, root, "topic_messages")
    base = run_dir(spark, "test-live")
    topic.repartition(3, "topic_offset").write.parquet(f"{base}/input")
    live = LiveVolume(spark, f"{base}/live")
    live.start(spark.readStream.schema(schemas.TOPIC).option("maxFilesPerTrigger", 1).parquet(f"{base}/input")).awaitTermination()
    expected = spark_rows(jobs.live_volume_5min_job(spark, root))
    assert_same_multiset(spark_rows(live.read()), expected)
    live.process(topic, 3)
    live.process(topic.limit(50), 3)
    assert_same_multiset(spark_rows(live.read()), expected)
