"""The feed normalizer: captured frames to keyed candle topic records.

One streaming query reads frames and hands each micro-batch to
``FeedNormalizer.process``, which

* writes every frame that cannot become a candle, with its reason, to
  ``quarantine/b-<batch>/``;
* keeps closed candles of listed symbols and encodes each as a record whose
  key is the UTF-8 symbol and whose value is compact JSON;
* routes a symbol's records to one topic partition (a hash of the key) and
  numbers them per partition in close-time order after the offsets the
  previous batches used;
* publishes the records to ``topic/b-<batch>/`` and the partitions' next
  offsets to ``topic/_offsets/b-<batch>/``.

Each folder is published by one rename and skipped when it already exists,
so a batch replayed after a crash is written once, rejects included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.operators import frames as fr
from candleworks.session import list_names, publish_once
from candleworks.streaming.common import BATCH_BYTES, CHECKPOINT_INTERVAL, batch_name, parse_batch_name, read_files, start

TOPIC_PARTITIONS = 10
TOPIC_FILE_COLUMNS = ["topic_partition", "topic_offset", "msg_timestamp", "msg_key", "msg_value", "frame_id"]


def partition_of(key, partitions: int = TOPIC_PARTITIONS):
    """Topic partition of a record key: all of a symbol's records share one."""
    return F.pmod(F.xxhash64(key), F.lit(int(partitions))).cast("int")


# Records of one partition are numbered in blocks of one close-time minute.
OFFSET_BLOCK_MS = 60_000
_NULL_BLOCK = -(2**62)


def number_in_partition(messages: DataFrame) -> DataFrame:
    """``_position``: each record's place in its partition, by close time then frame id.

    Counts per (partition, minute block) are summed across earlier blocks,
    then records are numbered inside their block, so one partition's records
    are numbered by many tasks, not one.
    """
    blk = F.coalesce(F.floor(F.col("close_ms") / F.lit(OFFSET_BLOCK_MS)), F.lit(_NULL_BLOCK))
    keyed = messages.withColumn("_block", blk)
    earlier = Window.partitionBy("topic_partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy("topic_partition", "_block").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .select("topic_partition", "_block", "_start")
    )
    inside = Window.partitionBy("topic_partition", "_block").orderBy(
        F.col("close_ms").asc_nulls_first(), F.col("frame_id").asc()
    )
    return keyed.join(starts, on=["topic_partition", "_block"]).withColumn(
        "_position", F.col("_start") + F.row_number().over(inside) - F.lit(1)
    )


class FeedNormalizer:
    def __init__(self, spark: SparkSession, base: str, symbols: DataFrame, partitions: int = TOPIC_PARTITIONS, after_write=None):
        self.spark = spark
        base = base.rstrip("/")
        self.topic = f"{base}/topic"
        self.offsets = f"{base}/topic/_offsets"
        self.quarantine = f"{base}/quarantine"
        self.scratch = f"{base}/_scratch"
        self.checkpoint = f"{base}/_checkpoint"
        self.partitions = partitions
        self.symbols = symbols.where(F.col("symbol").isNotNull()).select("symbol").distinct().cache()
        self.after_write = after_write

    def _base_offsets(self, batch_id: int) -> DataFrame:
        earlier = sorted(k for k in (parse_batch_name(n) for n in list_names(self.spark, self.offsets)) if k and k[0] < batch_id)
        schema = "topic_partition int, next_offset bigint"
        if not earlier:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.offsets}/{batch_name(*earlier[-1])}")

    def process(self, frames: DataFrame, batch_id: int) -> None:
        classified = fr.classify_frames(frames).persist()
        name = batch_name(batch_id)
        publish_once(
            self.spark, lambda p: fr.rejected_frames(classified).write.parquet(p), f"{self.quarantine}/{name}", self.scratch
        )
        accepted = fr.filter_symbols(fr.filter_closed(classified), self.symbols)
        messages = fr.to_messages(accepted).withColumn("topic_partition", partition_of(F.col("symbol"), self.partitions))
        base = self._base_offsets(batch_id)
        records = (
            number_in_partition(messages)
            .join(F.broadcast(base), on="topic_partition", how="left")
            .withColumn("topic_offset", F.coalesce("next_offset", F.lit(0)) + F.col("_position"))
            .select(
                "topic_partition",
                "topic_offset",
                F.col("received_at").alias("msg_timestamp"),
                F.col("key").alias("msg_key"),
                F.col("value").alias("msg_value"),
                "frame_id",
            )
        )
        written = publish_once(
            self.spark,
            lambda p: records.sortWithinPartitions("topic_partition", "topic_offset").write.parquet(p),
            f"{self.topic}/{name}",
            self.scratch,
        )
        if written and self.after_write:
            self.after_write(batch_id)
        topic_batch = self.spark.read.parquet(f"{self.topic}/{name}")
        ends = base.unionByName(
            topic_batch.groupBy("topic_partition").agg((F.max("topic_offset") + 1).alias("next_offset"))
        ).groupBy("topic_partition").agg(F.max("next_offset").alias("next_offset"))
        publish_once(self.spark, lambda p: ends.coalesce(1).write.parquet(p), f"{self.offsets}/{name}", self.scratch)
        classified.unpersist()

    def start(self, frames: DataFrame, available_now: bool = True, interval: str = CHECKPOINT_INTERVAL):
        return start(frames.writeStream.foreachBatch(self.process), self.checkpoint, available_now, interval)

    def read_topic(self) -> DataFrame:
        """All records written so far, with the frame each came from."""
        if not [n for n in list_names(self.spark, self.topic) if parse_batch_name(n)]:
            return self.spark.createDataFrame(
                [], "topic_partition int, topic_offset bigint, msg_timestamp timestamp, msg_key binary, msg_value binary, frame_id bigint"
            )
        return self.spark.read.parquet(f"{self.topic}/b-*")

    def read_rejects(self) -> DataFrame:
        if not [n for n in list_names(self.spark, self.quarantine) if parse_batch_name(n)]:
            return self.spark.createDataFrame([], "frame_id bigint, reason string")
        return self.spark.read.schema("frame_id bigint, reason string").parquet(f"{self.quarantine}/b-*")


def read_frame_files(spark: SparkSession, path: str, name_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream captured frames from Parquet files with the declared frame schema; see ``read_files``."""
    return read_files(spark, schemas.FRAMES, path, name_glob, max_files)


def read_topic_stream(spark: SparkSession, normalizer_topic: str) -> DataFrame:
    """Stream the records a normalizer published, batch folder by batch folder."""
    reader = spark.readStream.schema(schemas.TOPIC).option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(f"{normalizer_topic}/b-*")


def kafka_topic_writer(records: DataFrame, servers: str, topic: str = "klines"):
    """A Kafka sink for ``key, value`` records: gzip, 100 ms linger, all-replica acks."""
    return (
        records.select("key", "value").writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("kafka.compression.type", "gzip")
        .option("kafka.linger.ms", "100")
        .option("kafka.acks", "all")
    )


def feed_to_kafka(frames: DataFrame, symbols: DataFrame, servers: str, topic: str = "klines"):
    """A writer that publishes each accepted frame of a stream to Kafka; give it a checkpoint and start it."""
    accepted = fr.filter_symbols(fr.filter_closed(fr.classify_frames(frames)), symbols)
    return kafka_topic_writer(fr.to_messages(accepted), servers, topic)


def tap_stream(
    frames: DataFrame,
    symbols: DataFrame,
    checkpoint: str,
    available_now: bool = False,
    sink: str = "console",
    name: str | None = None,
):
    """Monitoring lines of published candles on a monitoring sink (the console by default), as the stream runs."""
    accepted = fr.filter_symbols(fr.filter_closed(fr.classify_frames(frames)), symbols)
    lines = fr.tap_line(accepted)
    writer = lines.writeStream.format(sink).option("truncate", "false").outputMode("append")
    if name:
        writer = writer.queryName(name)
    return start(writer, checkpoint, available_now)
