"""Commits of the landing stream against a literal replay, however the topic is cut into batches."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.operators.messages import MESSAGE_FIELDS
from candleworks.operators.watermarks import Clock, Pace, decide
from candleworks.session import run_dir
from candleworks.sources.tables import read_table
from candleworks.streaming import landing
from candleworks.streaming.jobs import land_lagging_topic_job
from candleworks.streaming.landing import LakeLanding

SECOND = 1_000_000


def close_time(value):
    """Close time of a decodable topic value in epoch microseconds, else None."""
    try:
        fields = json.loads(bytes(value or b""))
    except ValueError:
        return None
    if not all(name in fields for name in MESSAGE_FIELDS) or fields["close_time"] is None:
        return None
    return int(fields["close_time"]) * 1000


def replayed(records, every=30 * SECOND, idle=10 * SECOND):
    """Every commit version when decisions are taken one by one."""
    rows = sorted((r.arrival, r.topic_partition, close_time(r.msg_value)) for r in records)
    newest, last, landed, committed, versions, found = {}, {}, Counter(), {}, {}, []
    mark, place = None, 0
    for now in range(-(-rows[0][0] // every) * every, rows[-1][0] + 3 * every, every):
        while place < len(rows) and rows[place][0] <= now:
            arrival, partition, close = rows[place]
            last[partition] = arrival
            if close is not None:
                newest[partition] = max(close, newest.get(partition, close))
                landed[close // (60 * SECOND)] += 1
            place += 1
        if newest:
            active = [close for p, close in newest.items() if last[p] > now - idle]
            candidate = (min(active) if active else max(newest.values())) - 5 * SECOND
            mark = candidate if mark is None else max(mark, candidate)
        for bucket, rows_now in landed.items():
            if mark is not None and mark > (60 * bucket + 70) * SECOND and rows_now > committed.get(bucket, 0):
                committed[bucket], versions[bucket] = rows_now, versions.get(bucket, -1) + 1
                label = dt.datetime.fromtimestamp(60 * bucket, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
                found.append((label, versions[bucket], now, rows_now, mark))
    return sorted(found)


def commits(df):
    times = (F.unix_micros("committed_at"), F.unix_micros("watermark"))
    return sorted(tuple(r) for r in df.select("folder_ts", "version", times[0], "row_count", times[1]).collect())


def topic(spark, folder):
    records = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "uneven_topic")
    return records, records.select(F.unix_micros("msg_timestamp").alias("arrival"), "topic_partition", "msg_value").collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_commits_follow_the_slowest_active_partition(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert commits(land_lagging_topic_job(spark, root)) == replayed(topic(spark, folder)[1])


def test_batches_restarts_and_merges_change_no_commit(spark, monkeypatch):
    monkeypatch.setattr(landing, "MERGE_AFTER", 2)
    records, rows = topic(spark, "sf0.01")
    base = run_dir(spark, "test-pace")
    # Seven batches in order of arrival, cut within decisions.
    cuts = sorted(r.arrival for r in rows)[:: len(rows) // 6]
    arrival = F.unix_micros("msg_timestamp")
    for n, first in enumerate(cuts):
        part = records.where(arrival >= first) if n else records
        part = part.where(arrival < cuts[n + 1]) if n + 1 < len(cuts) else part
        part.coalesce(1).write.mode("append").parquet(f"{base}/input")
    lake = LakeLanding(spark, f"{base}/lake", pace=Pace())
    stopped = []

    def stop_twice(batch):
        if batch in (2, 4) and batch not in stopped:
            stopped.append(batch)
            raise RuntimeError("the process ends here")

    lake.after_landing = stop_twice
    for _ in range(3):
        source = spark.readStream.schema(schemas.TOPIC).option("maxFilesPerTrigger", 1).parquet(f"{base}/input")
        try:
            lake.start(source).awaitTermination()
        except Exception as error:
            assert "the process ends here" in str(error)
    lake.drain()
    assert stopped == [2, 4] and len(lake._batches(f"{lake.closed}/base")) >= 2
    assert commits(lake.read_commits()) == replayed(rows)
    lake.flush()
    decodable = sum(close_time(r.msg_value) is not None for r in rows)
    assert lake.read_data().where("folder_ts is not null").count() == decodable


def test_state_lists_only_buckets_that_wait(spark):
    records, _ = topic(spark, "sf0.01")
    lake = LakeLanding(spark, f"{run_dir(spark, 'test-state')}/lake")
    lake.process(records, 0)
    waiting, clock = lake._previous_state((1, 0))
    late = waiting.where(F.col("folder_ts") < F.date_format(F.timestamp_micros(F.lit(clock.watermark - 130 * SECOND)), "yyyy-MM-dd HH:mm:ss"))
    assert late.count() == 0 < waiting.count() < 5 < lake._committed((1, 0)).count()


class Arrival:
    def __init__(self, decided, partition, last_arrival, newest):
        self.decided, self.topic_partition, self.last_arrival, self.newest = decided, partition, last_arrival, newest


def test_silent_partitions_hold_nothing_back():
    every = 30 * SECOND
    arrivals = [
        Arrival(every, 0, every - 1, 100 * SECOND),
        Arrival(every, 1, every - 1, 40 * SECOND),
        Arrival(2 * every, 0, 2 * every, 130 * SECOND),
        Arrival(2 * every, 1, every + 1, 50 * SECOND),  # fell silent before the decision
        Arrival(2 * every, 2, 2 * every, None),  # has had no candle so far
        Arrival(5 * every, 1, 5 * every, 60 * SECOND),
    ]
    clocks = decide(Clock(), arrivals, Pace(), 5 * every)
    assert [(c.decided // every, c.watermark // SECOND) for c in clocks] == [(1, 35), (2, 125), (3, 125), (5, 125)]
