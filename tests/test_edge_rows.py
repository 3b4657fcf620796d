"""Rows that are legal but rare: missing or impossible times, and text that is almost JSON."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from candleworks.functions.time import millis_to_timestamp, partition_label_ms
from candleworks.operators.aggregates import filter_trailing
from candleworks.operators.frames import classify_frames, to_messages
from candleworks.operators.messages import classify_messages
from candleworks.plans import reports
from candleworks.streaming.landing import LakeLanding
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["candles_1m", "candle_gaps", "volume_peaks"])
def test_fact_rollups(spark, folder, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(getattr(reports, f"{name}_job")(spark, root), root, getattr(reports, f"{name.upper()}_SQL"))


def test_impossible_times_are_null(spark):
    df = spark.createDataFrame([(9223372036854775807,), (-9223372036854775808,), (0,)], "ms long")
    rows = df.select(millis_to_timestamp("ms").isNull(), partition_label_ms("ms")).collect()
    assert [tuple(r) for r in rows] == [(True, None), (True, None), (False, "1970-01-01 00:00:00")]


def test_trailing_window_keeps_rows_without_an_hour(spark):
    fact = spark.createDataFrame([("2025-06-29 12:00:00", None), ("2025-06-29 12:00:00", "2025-06-29-12")], "t string, close_hour string")
    fact = fact.withColumn("open_time", F.to_timestamp("t"))
    assert filter_trailing(fact, "2025-06-30 00:00:00").count() == 2


# Deliberately corrupted payloads, made up for the test.
CANDLE = '{"t":1,"T":2,"o":"1","h":"1","l":"1","c":"101.0","v":"1","n":1,"x":true}'
FRAMES = [
    ('{"data":{"s":"A","k":' + CANDLE + "}}", None),
    ('{"data":{"s":"A","k":' + CANDLE + "}} tail", "invalid_json"),
    ('{"data":{"s":"A","k":' + CANDLE + "}}{}", "invalid_json"),
    ("{'data':{}}", "invalid_json"),
    ('{"data":NaN}', "invalid_json"),
    ('{"data":"{\\"s\\":1}"}', "missing_data"),
    ('{"data":{"s":"A","k":"{}"}}', "missing_data"),
]


def test_only_json_objects_are_frames(spark):
    rows = [(i, text) for i, (text, _) in enumerate(FRAMES)]
    got = classify_frames(spark.createDataFrame(rows, "frame_id long, payload string")).orderBy("frame_id").collect()
    assert [r._reason for r in got] == [reason for _, reason in FRAMES]


# Bodies invented for the test, after the candle's "c": what surrounds the volume, and its text.
VOLUMES = [
    ('"v":1.50', "1.50"),
    ('"V":9,"z":{"v":9,"q":"}"},"v":1.50', "1.50"),
    ('"q":"a\\"{\\\\","v":-1.50E+3', "-1.50E+3"),
    ('"q":"\\"v\\":7,","v" : 0.00024247', "0.00024247"),
    ('"v":"1.50"', "1.50"),
    ('"v":1.50,"i":"1s","i":"1s"', "1.50"),
    ('"v":null', None),
]


@pytest.mark.parametrize("before", ["", '"k":{"v":9.0,"c":7},', '"c":7,"data2":{"k":{"v":8}},'])
def test_messages_keep_numbers_as_sent(spark, before):
    texts = [
        f'{{{before}"data":{{"s":"A","s":"A","k":{{"t":1,"T":2,"o":1.10,"h":2,"l":1,"c":"101.0","n":3,"x":true,{volume}}}}}}}'
        for volume, _ in VOLUMES
    ]
    frames = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "frame_id long, payload string, received_at timestamp")
    classified = classify_frames(frames)
    assert [r._reason for r in classified.collect()] == [None] * len(VOLUMES)
    values = [json.loads(bytes(r.value)) for r in to_messages(classified).orderBy("frame_id").collect()]
    assert [(v["open"], v["close"], v["volume"]) for v in values] == [("1.10", "101.0", text) for _, text in VOLUMES]


NOT_JSON = ['{"data":01}', '{"data":1.}', '{"data":.5}', '{"data":+1}', '{1:2}', '{"data":1x}', '{"data":1 2}', '{"data":"\x01"}', "{'a':1}"]


def test_quoting_numbers_makes_no_text_valid(spark):
    frames = spark.createDataFrame(list(enumerate(NOT_JSON)), "frame_id long, payload string")
    assert {r._reason for r in classify_frames(frames).collect()} == {"invalid_json"}


def record(offset, close_time):
    value = (
        f'{{"symbol":"A","open_time":1,"close_time":{close_time},"open":"1","high":"1","low":"1","close":"1",'
        '"volume":"1","trades":1,"ingested_at":"2025-06-01T00:00:00.000000+00:00"}'
    )
    return (0, offset, None, b"A", value.encode())


RECORD = "topic_partition int, topic_offset long, msg_timestamp timestamp, msg_key binary, msg_value binary"


def test_malformed_messages_are_rejected(spark):
    rows = [record(0, 1), (0, 1, None, b"A", record(1, 1)[-1] + b"{}"), (0, 2, None, b"A", b"{'symbol':1}")]
    got = classify_messages(spark.createDataFrame(rows, RECORD)).orderBy("topic_offset").collect()
    assert [r._reason for r in got] == [None, "invalid_json", "invalid_json"]


def test_records_without_a_close_time_reach_the_lake(spark):
    lake = LakeLanding(spark, tempfile.mkdtemp(prefix="candleworks-lake-"))
    lake.process(spark.createDataFrame([record(0, 1748736000999), record(1, "null"), record(2, 9223372036854775807)], RECORD), 0)
    mark = lake._previous_state((9, 0))[1]
    lake.process(spark.createDataFrame([record(3, "null")], RECORD), 1)
    assert mark is not None and lake._previous_state((9, 0))[1] == mark
    lake.flush()
    rows = lake.read_data().collect()
    assert len(rows) == 4 and sum(r.folder_ts is None for r in rows) == 3
