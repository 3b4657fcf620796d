"""Finding and repairing candles that went missing between the feed and the fact table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.operators.messages import classify_messages, project_lake, typed_messages
from candleworks.plans.ingest import CLOSED_CANDLES_SQL, closed_candles
from candleworks.session import run_dir
from candleworks.sources.lake import append_raw, lake_as_raw, read_raw
from candleworks.sources.tables import read_table
from candleworks.streaming.jobs import TOPIC_TO_RAW_SQL


def topic_candles(records: DataFrame) -> DataFrame:
    """One raw-table row per topic record that decodes."""
    return lake_as_raw(project_lake(typed_messages(classify_messages(records))))


def lost_versions(records: DataFrame, raw: DataFrame) -> DataFrame:
    """Distinct candle versions that the topic holds and ``raw`` lacks: the rows to append to it."""
    return topic_candles(records).subtract(raw.select(*schemas.RAW_COLUMNS).distinct())


def recover_raw(spark: SparkSession, records: DataFrame, raw_table: str) -> None:
    """Append to the raw table what it lacks of the topic; none of its rows is rewritten.

    What is missing is told by content, so another run, also after a failure, appends only what is still missing.
    """
    append_raw(lost_versions(records, read_raw(spark, raw_table)), raw_table)


def lost_candles(candles: DataFrame, stages: dict[str, DataFrame]) -> DataFrame:
    """Candles of the feed that at least one stage lacks, with a flag per stage.

    ``candles`` is read once per stage and should be a stored table.  Each
    stage is first cut down to the feed's candles, so what is grouped grows
    with the feed and not with the stage's history.
    """
    key = ["symbol", "close_time"]
    feed = candles.groupBy(*key).agg(F.min("ingested_at").alias("first_received_at"))
    nothing = [F.lit(False).alias(name) for name in stages]
    sightings = [feed.select(*key, "first_received_at", *nothing)]
    for stage, rows in stages.items():
        found = rows.select(*key).join(candles.select(*key), key, "left_semi").distinct()
        flags = [F.lit(name == stage).alias(name) for name in stages]
        sightings.append(found.select(*key, F.lit(None).cast("timestamp").alias("first_received_at"), *flags))
    traced = reduce(DataFrame.unionByName, sightings).groupBy(*key).agg(
        F.min("first_received_at").alias("first_received_at"), *[F.max(name).alias(name) for name in stages]
    )
    return traced.where(~reduce(lambda a, b: a & b, [F.col(name) for name in stages]))


def recover_raw_job(spark: SparkSession, root: str) -> DataFrame:
    """Recover a raw table that holds the given snapshot; returns the table."""
    table = f"{run_dir(spark, 'recover_raw')}/raw"
    append_raw(read_table(spark, root, "raw_klines"), table)
    recover_raw(spark, read_table(spark, root, "topic_messages"), table)
    return read_raw(spark, table)


def lost_candles_job(spark: SparkSession, root: str) -> DataFrame:
    """Candles the feed delivered that the topic, lake, raw or fact table lacks."""
    path = run_dir(spark, "lost_candles")
    candles = closed_candles(read_table(spark, root, "feed_frames"), read_table(spark, root, "symbol_dim"))
    candles.select("symbol", "close_time", "ingested_at").where("close_time is not null").write.parquet(path)
    stages = {
        "in_topic": topic_candles(read_table(spark, root, "topic_messages")),
        "in_lake": read_table(spark, root, "lake_candles"),
        "in_raw": read_table(spark, root, "raw_klines"),
        "in_fact": read_table(spark, root, "kline_fact"),
    }
    return lost_candles(spark.read.parquet(path), stages)


# DuckDB statements stating the same results, over views named after the tables.

RECOVER_RAW_SQL = (
    "with t as (" + TOPIC_TO_RAW_SQL + ")\n"
    "select * from raw_klines union all (select * from t except select * from raw_klines)"
)

LOST_CANDLES_SQL = (
    "with t as (" + TOPIC_TO_RAW_SQL + "),\n"
    "c as (select symbol, close_time, min(ingested_at) as first_received_at from (" + CLOSED_CANDLES_SQL + ")\n"
    "  where close_time is not null group by 1, 2),\n"
    "s as (select *, (symbol, close_time) in (select (symbol, close_time) from t where symbol is not null and close_time is not null) as in_topic,\n"
    + ",\n".join(
        f"  (symbol, close_time) in (select (symbol, close_time) from {table} where symbol is not null and close_time is not null) as {flag}"
        for table, flag in (("lake_candles", "in_lake"), ("raw_klines", "in_raw"), ("kline_fact", "in_fact"))
    )
    + " from c)\n"
    "select * from s where not (in_topic and in_lake and in_raw and in_fact)"
)
