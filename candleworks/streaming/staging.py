"""Keep the staging table current from raw rows read as a stream.

Each micro-batch is deduplicated and merged into the touched hours of the
staging table; a stored row gives way only to a higher-ranked version, so
the table after any batching, restart or replay equals a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleworks import schemas
from candleworks.operators.dedup import dedup_latest, staging_rows
from candleworks.operators.upsert import merge_upsert, read_hourly
from candleworks.streaming.common import start


def merge_ranked(spark: SparkSession, table: str, delta: DataFrame) -> list[str | None]:
    """Merge ``delta`` into the touched hours, keeping the highest-ranked version per key."""

    def ranked(stored: DataFrame, delta: DataFrame) -> DataFrame:
        return dedup_latest(stored.unionByName(delta), keys=("kline_pk",))

    return merge_upsert(spark, table, delta, ranked)


class StagingStream:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        base = base.rstrip("/")
        self.table = f"{base}/staging"
        self.checkpoint = f"{base}/_checkpoint"

    def process(self, raw: DataFrame, batch_id: int) -> None:
        merge_ranked(self.spark, self.table, staging_rows(raw))

    def start(self, raw: DataFrame, available_now: bool = True):
        return start(raw.writeStream.foreachBatch(self.process), self.checkpoint, available_now)

    def read(self) -> DataFrame:
        return read_hourly(self.spark, self.table).select(*schemas.STAGING_COLUMNS)
