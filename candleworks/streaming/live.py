"""Five-minute volume kept current from the candle topic, for live charts.

Each micro-batch merges its candles into a table of latest versions and then
counts the five-minute buckets it touched anew, so a revised candle takes its
old volume back, however old it is.  The new totals are published as changes:
a chart follows them as they appear, or reads the latest of each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.functions.time import hour_label, time_bucket
from candleworks.operators.dedup import staging_rows
from candleworks.operators.messages import classify_messages, project_lake, rejected_messages, typed_messages
from candleworks.session import list_names, publish_once
from candleworks.sources.lake import lake_as_raw
from candleworks.sources.snapshots import PARTITION, SnapshotTable
from candleworks.streaming.common import batch_name, start
from candleworks.streaming.staging import merge_ranked

TOTALS = "kline_5min timestamp, symbol string, total_volume double, candles bigint"
BUCKET = ("kline_5min", "symbol")


class LiveVolume:
    """Folders of one live chart's data, and what each micro-batch does to them."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, base = spark, base.rstrip("/")
        self.candles = SnapshotTable(spark, f"{base}/candles")
        self.changes = f"{base}/changes"
        self.quarantine = f"{base}/quarantine"
        self.scratch = f"{base}/_scratch"
        self.checkpoint = f"{base}/_checkpoint"

    def process(self, records: DataFrame, batch_id: int) -> None:
        """foreachBatch body; a repeated batch merges and publishes the same again."""
        name = batch_name(batch_id)
        classified = classify_messages(records).persist()
        publish_once(self.spark, rejected_messages(classified).write.parquet, f"{self.quarantine}/{name}", self.scratch)
        versions = staging_rows(lake_as_raw(project_lake(typed_messages(classified)))).persist()
        merge_ranked(self.spark, self.candles.path, versions)
        touched = versions.select(time_bucket("close_time").alias("kline_5min"), "symbol").distinct()
        hours = [r[0] for r in touched.select(hour_label("kline_5min")).distinct().collect()]
        totals = (
            self.candles.read(hours=hours)
            .drop(PARTITION)
            .groupBy(time_bucket("close_time").alias("kline_5min"), "symbol")
            .agg(F.sum("volume").alias("total_volume"), F.count("*").alias("candles"))
            .join(touched, list(BUCKET), "left_semi")
        )
        publish_once(self.spark, totals.write.parquet, f"{self.changes}/{name}", self.scratch)
        versions.unpersist()
        classified.unpersist()

    def start(self, records: DataFrame, available_now: bool = True):
        return start(records.writeStream.foreachBatch(self.process), self.checkpoint, available_now)

    def read(self) -> DataFrame:
        """The latest total of every five-minute bucket and symbol."""
        if not list_names(self.spark, self.changes):
            return self.spark.createDataFrame([], TOTALS)
        changes = self.spark.read.schema(TOTALS).parquet(f"{self.changes}/b-*")
        # Folder names sort in the order of the batches.
        latest = F.max_by(F.struct("total_volume", "candles"), F.col("_metadata.file_path")).alias("latest")
        return changes.groupBy(*BUCKET).agg(latest).select(*BUCKET, "latest.*")
