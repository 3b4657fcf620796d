"""Land the candle topic in the lake, with watermark-driven bucket commits.

One streaming query reads topic records, decodes them and hands each
micro-batch to ``LakeLanding.process``:

1. the batch's rows land under ``landing/b-<batch>/`` (``folder_ts`` kept as
   a column, sorted within files so a bucket's rows are found by row-group
   statistics) and its undecodable records under ``quarantine/b-<batch>/``,
   each published by one rename, so a replayed batch finds them and writes
   nothing twice;
2. the watermark moves on: the newest close time seen minus 5 s, never back.
   With a ``Pace``, it follows the slowest active topic partition instead, and
   is decided at fixed times of arrival, however the topic is cut into batches;
3. buckets whose start + 70 s the watermark has passed and that hold
   uncommitted rows are compacted from their landed files (only the batches
   known to hold them are read) into ``data/folder_ts=<label>/`` (one file per
   started 128 MB);
4. their commit rows (folder_ts, version, row_count, watermark) and the new
   state are published under the batch's name, and then each bucket's
   ``_SUCCESS`` marker is written.

The state of a batch lists only the buckets that still wait for a commit.
What was committed is kept in a log of changes, merged into a new base every
``MERGE_AFTER`` changes, and read only for buckets that rows arrive late for.
So a batch's work depends on the buckets it touches, not on all ever seen.

A late row reopens its bucket, which commits again with the next version
and a count of all its rows.  Every step is keyed by the batch id, so a
batch replayed after a crash repeats the same decisions; commit versions
run 0, 1, 2 ... per bucket without gaps.  At the end of a backfill,
``flush`` commits the buckets the watermark has not reached.
"""

from __future__ import annotations

import json
from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleworks import schemas
from candleworks.functions.time import millis_to_timestamp
from candleworks.operators.compaction import TARGET_BYTES, marker_path, rewrite_buckets
from candleworks.operators.messages import classify_messages, project_lake, rejected_messages, typed_messages
from candleworks.operators.watermarks import (
    BUCKET_S,
    COMMIT_GRACE_S,
    WATERMARK_DELAY_S,
    Clock,
    Pace,
    bucket_start,
    decide,
)
from candleworks.session import for_each, list_names, make_dirs, path_exists, publish_once, read_text, write_marker
from candleworks.streaming.common import batch_name, parse_batch_name, read_files, start

#: Batches of committed buckets after which they are merged into one base.
MERGE_AFTER = 50
CLOCK_FILE = "_clock.json"
BUCKETS = T.StructType(
    [
        T.StructField("folder_ts", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("committed_rows", T.LongType()),
        T.StructField("version", T.LongType()),
        # Numbers of the landings holding the bucket's rows: compaction reads only these.
        T.StructField("batches", T.ArrayType(T.LongType())),
    ]
)
#: Landed rows also tell the decision they first counted for; none without a pace.
LANDED = T.StructType([*schemas.LAKE.fields, T.StructField("decided_at", T.TimestampType())])


#: Stands for the time of a decision that has none: those of a stream without a pace, and flushes.
UNDECIDED = -(2**62)


#: Most landings of one batch id; a landing's number is its batch id times this, plus its place.
LANDINGS = 1000


def landing_number(key: tuple[int, int]) -> int:
    return key[0] * LANDINGS + key[1]


class LakeLanding:
    """Folders of one lake and the per-batch landing and commit logic."""

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        width_s: int = BUCKET_S,
        grace_s: int = COMMIT_GRACE_S,
        delay_s: int = WATERMARK_DELAY_S,
        target_bytes: int = TARGET_BYTES,
        after_landing=None,
        pace: Pace | None = None,
    ):
        self.spark = spark
        base = base.rstrip("/")
        self.base = base
        self.data = f"{base}/data"
        self.landing = f"{base}/landing"
        self.quarantine = f"{base}/quarantine"
        self.commits = f"{base}/_commits"
        self.state = f"{base}/_state"
        self.closed = f"{base}/_closed"
        self.held = f"{base}/_held"
        self.scratch = f"{base}/_scratch"
        self.checkpoint = f"{base}/_checkpoint"
        self.width_s, self.grace_s, self.delay_s = width_s, grace_s, delay_s
        self.target_bytes = target_bytes
        self.pace = pace
        # Called after a batch has landed and before its commits: a hook to
        # observe, or interrupt, a batch half done.
        self.after_landing = after_landing

    # Reading ------------------------------------------------------------------

    def read_data(self) -> DataFrame:
        """Committed lake rows; none before the first commit."""
        if not path_exists(self.spark, self.data):
            return self.spark.createDataFrame([], schemas.LAKE)
        return self.spark.read.schema(schemas.LAKE).parquet(self.data)

    def read_landed(self, batches: list[int] | None = None) -> DataFrame:
        """Landed rows, committed or not: of the given landings, by number, or of all of them."""
        if batches is None:
            if not self._batches(self.landing):
                return self.spark.createDataFrame([], schemas.LAKE)
            return self.spark.read.schema(schemas.LAKE).parquet(f"{self.landing}/b-*")
        paths = [f"{self.landing}/{batch_name(*divmod(b, LANDINGS))}" for b in sorted(set(batches))]
        if not paths:
            return self.spark.createDataFrame([], schemas.LAKE)
        return self.spark.read.schema(schemas.LAKE).parquet(*paths)

    def read_commits(self) -> DataFrame:
        if not self._batches(self.commits):
            return self.spark.createDataFrame([], schemas.COMMITS)
        return self.spark.read.schema(schemas.COMMITS).parquet(f"{self.commits}/b-*")

    def read_rejects(self) -> DataFrame:
        schema = "topic_partition int, topic_offset bigint, reason string"
        if not self._batches(self.quarantine):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.quarantine}/b-*")

    def batches_of(self, labels: list[str]) -> set[str]:
        """Landing batches, by folder name, that hold rows of the given buckets, or uncommitted rows."""
        done = self._batches(self.state)
        if not done:
            return set()
        after = (done[-1][0], done[-1][1] + 1)
        chosen = self.spark.createDataFrame([(x,) for x in labels], "folder_ts string")
        kept = self._committed(after).join(chosen, "folder_ts", "left_semi").unionByName(self._previous_state(after)[0])
        return {batch_name(*divmod(r[0], LANDINGS)) for r in kept.select(F.explode("batches")).distinct().toLocalIterator()}

    def _batches(self, folder: str) -> list[tuple[int, int]]:
        return sorted(k for k in (parse_batch_name(n) for n in list_names(self.spark, folder)) if k)

    def _previous_state(self, key: tuple[int, int]) -> tuple[DataFrame, Clock]:
        """Buckets that wait for a commit before the batch ``key``, and the clock."""
        earlier = [k for k in self._batches(self.state) if k < key]
        if not earlier:
            return self.spark.createDataFrame([], BUCKETS), Clock()
        path = f"{self.state}/{batch_name(*earlier[-1])}"
        return self.spark.read.schema(BUCKETS).parquet(path), Clock(**json.loads(read_text(self.spark, f"{path}/{CLOCK_FILE}")))

    def _committed(self, key: tuple[int, int]) -> DataFrame:
        """All buckets committed before the batch ``key``, as their last commit left them."""
        changes = [k for k in self._batches(self.closed) if k < key]
        bases = [k for k in self._batches(f"{self.closed}/base") if k < key]
        paths = [f"{self.closed}/{batch_name(*k)}" for k in changes if not bases or k > bases[-1]]
        paths += [f"{self.closed}/base/{batch_name(*k)}" for k in bases[-1:]]
        if not paths:
            return self.spark.createDataFrame([], BUCKETS)
        rest = F.struct("total_rows", "committed_rows", "version", "batches")
        rows = self.spark.read.schema(BUCKETS).parquet(*paths)
        return rows.groupBy("folder_ts").agg(F.max_by(rest, "version").alias("last")).select("folder_ts", "last.*")

    def _merge_committed(self, key: tuple[int, int]) -> None:
        bases = self._batches(f"{self.closed}/base")
        if len([k for k in self._batches(self.closed) if k <= key and (not bases or k > bases[-1])]) >= MERGE_AFTER:
            merged = self._committed((key[0], key[1] + 1)).repartitionByRange("folder_ts").sortWithinPartitions("folder_ts")
            publish_once(self.spark, merged.write.parquet, f"{self.closed}/base/{batch_name(*key)}", self.scratch)

    # Per batch ------------------------------------------------------------------

    def process(self, records: DataFrame, batch_id: int) -> None:
        """foreachBatch body: land, then commit what is due."""
        self._process(records, (batch_id, 0), last=False)

    def drain(self) -> None:
        """With a pace: decide once more after the topic's last record, when no partition is active."""
        done = self._batches(self.state)
        if done:
            self._process(self.spark.createDataFrame([], schemas.TOPIC), (done[-1][0], done[-1][1] + 1), last=True)

    def _process(self, records: DataFrame, key: tuple[int, int], last: bool) -> None:
        name = batch_name(*key)
        previous, clock = self._previous_state(key)
        until = None
        if self.pace:
            records, until = self._arrived(records, key, last)
        decided_at = self._decision() if self.pace else F.lit(None).cast("timestamp")
        classified = classify_messages(records).withColumn("decided_at", decided_at).persist()
        rows = project_lake(typed_messages(classified, "decided_at"), self.width_s, "decided_at")
        empty = rows.isEmpty()

        def land(path: str) -> None:
            if empty:
                make_dirs(self.spark, path)
            else:
                rows.sortWithinPartitions("folder_ts").write.parquet(path)

        publish_once(self.spark, land, f"{self.landing}/{name}", self.scratch)
        publish_once(
            self.spark,
            lambda p: rejected_messages(classified).write.parquet(p),
            f"{self.quarantine}/{name}",
            self.scratch,
        )
        landed = self.spark.createDataFrame([], LANDED)
        if not empty:
            landed = self.spark.read.schema(LANDED).parquet(f"{self.landing}/{name}")
        if self.pace:
            clocks = self._decisions(classified, clock, until)
        else:
            newest = landed.agg(F.unix_micros(F.max("close_time"))).first()[0]
            clocks = [clock.later(None, None if newest is None else newest - self.delay_s * 1_000_000, {})]
        classified.unpersist()
        if self.after_landing:
            self.after_landing(key[0])
        self.commit(key, previous, landed, clock, clocks)

    def flush(self) -> list[str]:
        """Commit every bucket with uncommitted rows, whatever the watermark (end of a backfill)."""
        done = self._batches(self.state)
        last = done[-1] if done else (-1, 0)
        key = (last[0], last[1] + 1)
        previous, clock = self._previous_state(key)
        return self.commit(key, previous, self.spark.createDataFrame([], LANDED), clock, [clock], flush=True)

    def _decision(self):
        """The first decision that a record counts for."""
        every = F.lit(self.pace.every_s * 1_000_000)
        arrival = F.unix_micros("msg_timestamp")
        return F.timestamp_micros(arrival + F.pmod(-arrival, every))

    def _arrived(self, records: DataFrame, key: tuple[int, int], last: bool) -> tuple[DataFrame, int | None]:
        """Records of all decisions that no later batch can add to, and the last such decision.

        The others are held for the next batch.  The topic is read in order of arrival.
        """
        earlier = [k for k in self._batches(self.held) if k < key]
        if earlier:
            held = self.spark.read.schema(schemas.TOPIC).parquet(f"{self.held}/{batch_name(*earlier[-1])}")
            records = records.select(*schemas.TOPIC.fieldNames()).unionByName(held)
        every = self.pace.every_s * 1_000_000
        newest = records.agg(F.unix_micros(F.max("msg_timestamp"))).first()[0]
        if newest is None:
            until = None
        else:
            until = -(-newest // every) * every if last else (newest - 1) // every * every
        complete = F.lit(True) if newest is None else self._decision() <= F.timestamp_micros(F.lit(until))
        publish_once(self.spark, lambda p: records.where(~complete).write.parquet(p), f"{self.held}/{batch_name(*key)}", self.scratch)
        if last:
            # Nothing arrives any more, so the next decision finds no active partition.
            until = (until or self._previous_state(key)[1].decided or 0) + every
        return records.where(complete), until

    def _decisions(self, classified: DataFrame, clock: Clock, until: int | None) -> list[Clock]:
        if until is None:
            return [clock]
        closes = F.when(F.col("_reason").isNull(), millis_to_timestamp(F.col("_m")["close_time"].try_cast("bigint")))
        arrivals = classified.groupBy(F.unix_micros("decided_at").alias("decided"), "topic_partition").agg(
            F.unix_micros(F.max("msg_timestamp")).alias("last_arrival"), F.unix_micros(F.max(closes)).alias("newest")
        )
        # One row for each partition and decision of the batch's time span.
        return decide(clock, arrivals.collect(), self.pace, until, self.delay_s) or [clock]

    def _due(self, labels: DataFrame, clocks: list[Clock]) -> DataFrame:
        """label and due, the decision that completes it (epoch microseconds), of the buckets that are complete."""
        known = [c for c in clocks if c.watermark is not None]
        marks, wait = [c.watermark for c in known], (self.width_s + self.grace_s) * 1_000_000
        rows = []
        # One row for each bucket that waits or got rows.
        for label, start in labels.select("folder_ts", F.unix_micros(bucket_start())).distinct().collect():
            if start is not None and (first := bisect_right(marks, start + wait)) < len(marks):
                rows.append((label, UNDECIDED if known[first].decided is None else known[first].decided))
        return self.spark.createDataFrame(rows, "label string, due bigint")

    def commit(
        self, key: tuple[int, int], previous: DataFrame, landed: DataFrame, before: Clock, clocks: list[Clock], flush: bool = False
    ) -> list[str]:
        """Commit the buckets that become due at ``clocks``, the decisions after ``before``; returns them."""
        name = batch_name(*key)
        counts = landed.groupBy("folder_ts", F.unix_micros("decided_at").alias("decided")).agg(F.count("*").alias("n")).persist()
        first, final = counts.agg(F.min("folder_ts"), F.max("folder_ts")).first()
        # Committed buckets matter only where rows arrived late for them.
        within = F.col("folder_ts").between(F.lit(first), F.lit(final)) | F.col("folder_ts").isNull()
        same = F.col("folder_ts").eqNullSafe(F.col("label"))
        touched, waiting = (df.select(F.col("folder_ts").alias("label")).distinct() for df in (counts, previous))
        reopened = self._committed(key).where(within).join(touched, same, "left_semi").join(waiting, same, "left_anti")
        known = previous.unionByName(reopened).withColumnRenamed("folder_ts", "label")

        rows = counts.withColumn("landed", F.lit(True)).unionByName(
            previous.select(
                "folder_ts",
                F.lit(None).cast("bigint").alias("decided"),
                (F.col("total_rows") - F.coalesce("committed_rows", F.lit(0))).alias("n"),
                F.lit(False).alias("landed"),
            )
        )
        if flush:
            timed = rows.withColumn("due", F.lit(UNDECIDED))
        else:
            timed = rows.join(self._due(rows, [before, *clocks]), same, "left").drop("label")
        # Rows count from the first decision that finds both them and their bucket complete.
        counted = (
            timed.withColumn("at", F.when(F.col("due").isNotNull(), F.greatest("due", "decided")))
            .groupBy("folder_ts", "at")
            .agg(F.sum("n").alias("n"), F.max("landed").alias("landed"))
            .join(known, same, "left")
            .select("folder_ts", "at", "n", "landed", "version", "batches", F.coalesce("committed_rows", F.lit(0)).alias("before"))
            .persist()
        )
        in_order = Window.partitionBy("folder_ts").orderBy("at")
        marks = {c.decided: c.watermark for c in clocks if c.decided is not None}
        watermarks = self.spark.createDataFrame(list(marks.items()), "decided bigint, mark bigint")
        latest = F.lit((clocks or [before])[-1].watermark).cast("bigint")
        versions = (
            counted.where("at is not null")
            .select(
                "folder_ts",
                (F.coalesce("version", F.lit(-1)) + F.row_number().over(in_order)).alias("version"),
                (F.col("before") + F.sum("n").over(in_order)).alias("row_count"),
                "at",
            )
            .join(watermarks, F.col("at") == F.col("decided"), "left")
            .select(
                "folder_ts",
                F.col("version").cast("bigint"),
                "row_count",
                F.timestamp_micros(F.coalesce("mark", latest)).alias("watermark"),
                F.when(F.col("at") != UNDECIDED, F.timestamp_micros("at")).alias("committed_at"),
            )
        )
        done = F.sum(F.when(F.col("at").isNotNull(), F.col("n")))
        here = F.when(F.max("landed"), F.array(F.lit(landing_number(key)).cast("bigint"))).otherwise(F.array().cast("array<bigint>"))
        buckets = (
            counted.groupBy("folder_ts")
            .agg(
                (F.first("before") + F.sum("n")).alias("total_rows"),
                (F.first("before") + F.coalesce(done, F.lit(0))).alias("committed_rows"),
                (F.coalesce(F.first("version"), F.lit(-1)) + F.count("at")).cast("bigint").alias("version"),
                F.array_union(F.coalesce(F.first("batches"), F.array().cast("array<bigint>")), here).alias("batches"),
                F.count("at").alias("commits"),
            )
            .persist()
        )
        due_now = buckets.where("commits > 0").select("folder_ts", "version", "committed_rows", "batches").collect()
        labels = [r["folder_ts"] for r in due_now]
        if labels:
            # Batches that retention removed held only rows of buckets it removed as well.
            landed_batches = {landing_number(k) for k in self._batches(self.landing)}
            sources = sorted({b for r in due_now for b in (r["batches"] or [])} & landed_batches)
            rewrite_buckets(self.spark, self.read_landed(sources), self.data, labels, self.target_bytes)

        def save_state(path: str) -> None:
            buckets.where("total_rows > committed_rows").drop("commits").write.parquet(path)
            write_marker(self.spark, f"{path}/{CLOCK_FILE}", json.dumps((clocks or [before])[-1]._asdict()))

        publish_once(self.spark, versions.write.parquet, f"{self.commits}/{name}", self.scratch)
        if labels:
            committed = buckets.where("commits > 0").drop("commits")
            publish_once(self.spark, committed.write.parquet, f"{self.closed}/{name}", self.scratch)
        publish_once(self.spark, save_state, f"{self.state}/{name}", self.scratch)
        for df in (counts, counted, buckets):
            df.unpersist()
        self._merge_committed(key)

        def mark(row) -> None:
            text = f"version={row['version']} rows={row['committed_rows']}\n"
            write_marker(self.spark, marker_path(self.data, row["folder_ts"]), text)

        for_each(mark, due_now)
        return labels

    # Query ------------------------------------------------------------------------

    def start(self, records: DataFrame, available_now: bool = True):
        """Start the landing query over a streaming DataFrame of topic records."""
        return start(records.writeStream.foreachBatch(self.process), self.checkpoint, available_now)


def read_topic_files(spark: SparkSession, path: str, name_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream topic records from Parquet files (the file-backed topic); see ``read_files``."""
    return read_files(spark, schemas.TOPIC, path, name_glob, max_files)


def kafka_topic_reader(spark: SparkSession, servers: str, topic: str = "klines", starting: str = "latest") -> DataFrame:
    """Topic records from Kafka, in the table's column names (needs the Kafka connector)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def land_stream(spark: SparkSession, records: DataFrame, lake: LakeLanding, flush: bool = True) -> DataFrame:
    """Run the landing query until the available records are consumed, then flush."""
    query = lake.start(records, available_now=True)
    query.awaitTermination()
    if flush:
        lake.flush()
    return lake.read_data()
