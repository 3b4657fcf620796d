import datetime as dt
import json

import pytest

from candleworks import schemas
from candleworks.plans import ingest
from candleworks.sources.tables import ConflictingDimensionRows
from tests.oracle import assert_matches_sql, dimension_conflicts

CASES = [
    (ingest.quarantine_bad_frames_job, ingest.QUARANTINE_BAD_FRAMES_SQL),
    (ingest.closed_candles_job, ingest.CLOSED_CANDLES_SQL),
    (ingest.frames_to_reports_job, ingest.FRAMES_TO_REPORTS_SQL),
    (ingest.quarantine_bad_messages_job, ingest.QUARANTINE_BAD_MESSAGES_SQL),
    (ingest.decode_messages_job, ingest.DECODE_MESSAGES_SQL),
    (ingest.topic_order_audit_job, ingest.TOPIC_ORDER_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_sql(spark, job, sql, scale):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if job is ingest.frames_to_reports_job and dimension_conflicts(root):
        with pytest.raises(ConflictingDimensionRows):
            job(spark, root)
        return
    assert_matches_sql(job(spark, root), root, sql)


BASE = '{"data":{"s":"BTCUSDT","k":{"t":1704067259000,"T":1704067259999,"o":"100.0","h":"102.0","l":"99.0","c":"101.0","v":"1.5","V":"9.9","n":3,"x":true}}}'


def _frames(spark, payloads):
    received = dt.datetime(2024, 1, 1, 0, 1, 0, 987654)
    rows = [(i + 1, received, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.FRAMES)


def test_frame_variants(spark):
    # Frames invented for the test, in the exchange's envelope.
    open_candle = '{"data":{"s":"BTCUSDT","k":{"t":1,"x":false}}}'
    unquoted = BASE.replace('"v":"1.5"', '"v":0.00024247')
    null_v = BASE.replace('"v":"1.5"', '"v":null')
    no_v = BASE.replace('"v":"1.5",', "")
    no_x = BASE.replace(',"x":true', "")
    no_data = '{"result":null,"id":1}'
    truncated = BASE[:40]
    other = BASE.replace("BTCUSDT", "NOTLISTED")
    text_true = BASE.replace('"x":true', '"x":"true"')
    frames = _frames(spark, [BASE, open_candle, unquoted, null_v, no_v, no_x, no_data, truncated, other, text_true])
    symbols = spark.createDataFrame([("BTCUSDT", "Bitcoin", "L1", 2009)], schemas.SYMBOLS)
    rejects = {r["frame_id"]: r["reason"] for r in ingest.quarantine_bad_frames(frames).collect()}
    assert rejects == {5: "missing_field", 6: "missing_flag", 7: "missing_data", 8: "invalid_json"}
    candles = {r["frame_id"]: r for r in ingest.closed_candles(frames, symbols).collect()}
    assert sorted(candles) == [1, 3, 4, 10]
    first = candles[1]
    assert first["close_time"] == dt.datetime(2024, 1, 1, 0, 0, 59, 999000)
    assert first["volume"] == 1.5 and candles[3]["volume"] == 0.00024247 and candles[4]["volume"] is None
    values = {r["frame_id"]: json.loads(bytes(r["value"])) for r in ingest.normalize_feed(frames, symbols).collect()}
    raw3 = [bytes(r["value"]).decode() for r in ingest.normalize_feed(frames, symbols).collect() if r["frame_id"] == 3][0]
    assert '"volume":"0.00024247"' in raw3 and " " not in raw3.replace("+00:00", "")
    assert values[1] == {
        "symbol": "BTCUSDT",
        "open_time": 1704067259000,
        "close_time": 1704067259999,
        "open": "100.0",
        "high": "102.0",
        "low": "99.0",
        "close": "101.0",
        "volume": "1.5",
        "trades": 3,
        "ingested_at": "2024-01-01T00:01:00.987654+00:00",
    }
    assert values[4]["volume"] is None
    lines = {r["frame_id"]: r["line"] for r in ingest.tap_candles(frames, symbols).collect()}
    assert lines[1] == "BTCUSDT | close=101.0 | volume=1.5 | trades=3"
    assert lines[3] == "BTCUSDT | close=101.0 | volume=0.00024247 | trades=3"
    assert lines[4] == "BTCUSDT | close=101.0 | volume=None | trades=3"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_order_audit_small_blocks(spark, scale):
    import os

    from candleworks.sources.tables import read_table

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    audit = ingest.topic_order_audit(read_table(spark, root, "topic_messages"), block=3)
    assert_matches_sql(audit, root, ingest.TOPIC_ORDER_AUDIT_SQL)


def test_partition_numbering_matches_single_scan(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from candleworks.streaming.normalize import number_in_partition

    rows = [(i, i % 3, (i * 7919) % 500_000 if i % 11 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "frame_id bigint, topic_partition int, close_ms bigint")
    got = {r["frame_id"]: r["_position"] for r in number_in_partition(df).collect()}
    w = Window.partitionBy("topic_partition").orderBy(F.col("close_ms").asc_nulls_first(), "frame_id")
    want = {r["frame_id"]: r["p"] for r in df.withColumn("p", F.row_number().over(w) - 1).collect()}
    assert got == want
