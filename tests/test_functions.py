import datetime as dt

from pyspark.sql import functions as F

from candleworks.functions import (
    bucket_label_from_object,
    ingest_stamp,
    marker_to_glob,
    millis_to_timestamp,
    parse_ingested_at,
    partition_label,
    partition_label_ms,
    safe_divide,
    surrogate_key,
    time_bucket,
)


def test_buckets_floor_on_both_sides_of_1970(spark):
    rows = [(1704067259999,), (-1,), (-60000,), (None,)]
    df = spark.createDataFrame(rows, "ms bigint").select(
        partition_label_ms("ms").alias("label"),
        partition_label(millis_to_timestamp("ms")).alias("label_ts"),
        time_bucket(millis_to_timestamp("ms"), 300).alias("five"),
    )
    got = [tuple(r) for r in df.collect()]
    assert got[0][:2] == ("2024-01-01 00:00:00", "2024-01-01 00:00:00")
    assert got[0][2] == dt.datetime(2024, 1, 1, 0, 0)
    assert got[1][:2] == ("1969-12-31 23:59:00", "1969-12-31 23:59:00")
    assert got[1][2] == dt.datetime(1969, 12, 31, 23, 55)
    assert got[2][:2] == ("1969-12-31 23:59:00", "1969-12-31 23:59:00")
    assert got[3] == (None, None, None)


def test_key_stamp_and_receipt_time(spark):
    ts = dt.datetime(2024, 1, 1, 0, 0, 59, 999000)
    df = spark.createDataFrame(
        [("BTCUSDT", ts, "2024-01-01T00:01:00.987654+00:00"), (None, ts, "garbage"), ("X", None, None)],
        "symbol string, close_time timestamp, stamp string",
    )
    rows = df.select(
        surrogate_key().alias("key"),
        parse_ingested_at("stamp").alias("ingested"),
        ingest_stamp(F.col("close_time")).alias("iso"),
    ).collect()
    assert rows[0]["key"] == "BTCUSDT-2024-01-01 00:00:59.999+00"
    assert rows[0]["ingested"] == dt.datetime(2024, 1, 1, 0, 1, 0)
    assert rows[0]["iso"] == "2024-01-01T00:00:59.999000+00:00"
    assert rows[1]["key"] is None and rows[1]["ingested"] is None
    assert rows[2]["key"] is None and rows[2]["ingested"] is None


def test_marker_glob_label_and_division(spark):
    df = spark.createDataFrame(
        [("klines/folder_ts=2024-01-01 00%3A00%3A00/_SUCCESS", 1.0, 4.0), ("klines/_SUCCESS", 1.0, 0.0)],
        "name string, a double, b double",
    )
    rows = df.select(
        marker_to_glob("/lake/", "name").alias("glob"),
        bucket_label_from_object("name").alias("label"),
        safe_divide(F.col("a"), F.col("b")).alias("q"),
    ).collect()
    assert rows[0]["glob"] == "/lake/klines/folder_ts=2024-01-01 00%3A00%3A00/*"
    assert rows[0]["label"] == "2024-01-01 00:00:00" and rows[0]["q"] == 0.25
    assert rows[1]["label"] is None and rows[1]["q"] is None
