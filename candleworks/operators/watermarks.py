"""Event-time watermarks and bucket commits over lake rows.

The landing stream commits a 60-second bucket once the watermark, the
newest close time seen minus 5 s, passes the bucket start plus the bucket
width plus a 10 s grace.  These operators state the same rules over a
table of lake rows, so batch audits and the stream agree.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions.time import LABEL_FORMAT, floor_to_seconds

WATERMARK_DELAY_S = 5
BUCKET_S = 60
COMMIT_GRACE_S = 10
IDLE_S = 10


class Pace(NamedTuple):
    """How a landing stream decides commits when its topic's partitions can run apart.

    Every ``every_s`` seconds the slowest active partition sets the watermark;
    a partition is active if a record arrived within ``idle_s`` seconds, which
    is no longer than ``every_s``.
    """

    every_s: int = 30
    idle_s: int = IDLE_S


class Clock(NamedTuple):
    """What a landing stream knows about time; all in epoch microseconds."""

    watermark: int | None = None
    decided: int | None = None
    #: Newest close time of each topic partition.
    newest: dict[str, int] = {}

    def later(self, decided: int | None, watermark: int | None, newest: dict[str, int]) -> Clock:
        """The clock after another decision; the watermark never falls."""
        known = [w for w in (self.watermark, watermark) if w is not None]
        return Clock(max(known, default=None), decided, newest)


def decide(clock: Clock, arrivals: Iterable, pace: Pace, until: int, delay_s: int = WATERMARK_DELAY_S) -> list[Clock]:
    """Clocks at the decisions after ``clock`` up to ``until``, but for those that change nothing.

    ``arrivals`` has one row for each partition and decision with records:
    decided, topic_partition, last_arrival and newest (close time, or None).
    With no partition active the newest close time of all counts.
    """
    every, idle, delay = (int(s) * 1_000_000 for s in (pace.every_s, pace.idle_s, delay_s))
    found, now = [], clock

    def mark(newest: dict[str, int], partitions) -> int | None:
        closes = [newest[p] for p in partitions if p in newest] or list(newest.values())
        return (min if partitions and any(p in newest for p in partitions) else max)(closes) - delay if closes else None

    def silence(before: int) -> None:
        # The first decision without any active partition; later ones repeat it.
        nonlocal now
        if now.decided is not None and now.decided + every < before:
            now = now.later(now.decided + every, mark(now.newest, []), now.newest)
            found.append(now)

    for decided, rows in groupby(sorted(arrivals, key=lambda r: r.decided), key=lambda r: r.decided):
        silence(decided)
        rows = list(rows)
        newest = now.newest | {
            str(r.topic_partition): max(r.newest, now.newest.get(str(r.topic_partition), r.newest)) for r in rows if r.newest is not None
        }
        active = [str(r.topic_partition) for r in rows if r.last_arrival > decided - idle]
        now = now.later(decided, mark(newest, active), newest)
        found.append(now)
    silence(until + every)
    return found


def _seconds(n: int):
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(int(n)))


def bucket_start(label="folder_ts"):
    """A bucket label read back as its UTC start time."""
    return F.try_to_timestamp(F.col(label), F.lit(LABEL_FORMAT))


def event_watermark(lake: DataFrame, delay_s: int = WATERMARK_DELAY_S) -> DataFrame:
    """One row: the newest close time minus the delay (NULL for no rows)."""
    return lake.agg((F.max("close_time") - _seconds(delay_s)).alias("watermark"))


def commit_partitions(
    lake: DataFrame,
    width_s: int = BUCKET_S,
    grace_s: int = COMMIT_GRACE_S,
    delay_s: int = WATERMARK_DELAY_S,
) -> DataFrame:
    """Committed buckets: ``folder_ts, bucket_start, row_count``.

    A bucket is complete once the watermark is strictly later than its
    start plus width plus grace; its count includes repeats and late rows.
    """
    watermark = event_watermark(lake, delay_s).scalar()
    counts = lake.groupBy("folder_ts").agg(F.count(F.lit(1)).alias("row_count"))
    return (
        counts.withColumn("bucket_start", bucket_start())
        .where(watermark > F.col("bucket_start") + _seconds(width_s + grace_s))
        .select("folder_ts", "bucket_start", "row_count")
    )


def _complete_rows(lake: DataFrame) -> DataFrame:
    return lake.where(F.col("symbol").isNotNull() & F.col("close_time").isNotNull() & F.col("ingested_at").isNotNull())


def active_watermark(lake: DataFrame, idle_s: int = IDLE_S, delay_s: int = WATERMARK_DELAY_S) -> DataFrame:
    """Commit watermark that ignores idle symbols.

    A symbol is idle when its newest receipt is more than ``idle_s`` before
    the newest receipt overall; the watermark is the smallest newest close
    time among the active symbols, minus the delay.  One row.
    """
    rows = _complete_rows(lake)
    per_symbol = rows.groupBy("symbol").agg(
        F.max("close_time").alias("last_close"), F.max("ingested_at").alias("last_ingest")
    )
    newest = rows.agg(F.max("ingested_at")).scalar()
    idle = F.col("last_ingest") < newest - _seconds(idle_s)
    return per_symbol.agg(
        (F.min(F.when(~idle, F.col("last_close"))) - _seconds(delay_s)).alias("watermark"),
        F.count(F.when(~idle, 1)).alias("active_symbols"),
        F.count(F.when(idle, 1)).alias("idle_symbols"),
    )


def symbol_progress(lake: DataFrame, idle_s: int = IDLE_S) -> DataFrame:
    """Per symbol: newest candle, newest receipt, row count and whether it is idle."""
    newest = lake.agg(F.max("ingested_at")).scalar()
    per_symbol = lake.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.max("close_time").alias("last_close_time"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count(F.lit(1)).alias("row_count"),
    )
    idle = F.when(
        F.col("last_ingested_at").isNotNull(), F.col("last_ingested_at") < newest - _seconds(idle_s)
    )
    return per_symbol.withColumn("idle", idle)


def _suffix_min(scan: DataFrame) -> DataFrame:
    """``suffix_min``: the smallest ``all_min`` at or after each row's time ``t``.

    Two levels, so no task holds the whole span: a window inside each day,
    and the minimum of all later days carried in from a per-day table.
    At equal times minute rows (``_kind`` 0) come before probe rows.
    """
    later_days = Window.orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        scan.groupBy("_day").agg(F.min("all_min").alias("_day_min"))
        .withColumn("_carry", F.min("_day_min").over(later_days))
        .select("_day", "_carry")
    )
    within = Window.partitionBy("_day").orderBy(F.col("t").desc(), F.col("_kind").asc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return scan.join(carry, on="_day").withColumn(
        "suffix_min", F.least(F.min("all_min").over(within), F.col("_carry"))
    )


def late_rows_by_bucket(
    lake: DataFrame,
    width_s: int = BUCKET_S,
    grace_s: int = COMMIT_GRACE_S,
    delay_s: int = WATERMARK_DELAY_S,
) -> DataFrame:
    """Buckets that received rows after their first commit, replaying arrivals in receipt order.

    The watermark after arrival time t is the newest close time received by
    t minus the delay, so it first passes ``S + width + grace`` at the
    earliest receipt among rows closing after ``X = S + width + grace +
    delay``: a suffix minimum over close time.  It is computed over
    per-minute aggregates, one row per minute of the span however many rows
    each minute holds, with one probe row per bucket, scanned day by day.  A bucket first commits
    at the later of that time and its own first receipt; rows received after
    it are late.
    """
    rows = lake.where(F.col("close_time").isNotNull() & F.col("ingested_at").isNotNull())
    threshold = width_s + grace_s + delay_s
    whole = (threshold // width_s) * width_s  # X falls in the minute starting S + whole ...
    offset = threshold - whole  # ... this many seconds into it
    per_minute = (
        rows.withColumn("t", floor_to_seconds("close_time", width_s))
        .groupBy("t")
        .agg(
            F.min("ingested_at").alias("all_min"),
            F.min(F.when(F.col("close_time") > F.col("t") + _seconds(offset), F.col("ingested_at"))).alias(
                "part_min"
            ),
        )
    )
    buckets = (
        rows.groupBy("folder_ts")
        .agg(F.min("ingested_at").alias("first_ingest"))
        .withColumn("start", bucket_start())
        .where(F.col("start").isNotNull())
    )
    # Earliest receipt among rows closing in minutes at or after S + whole + width.
    probes = buckets.select("folder_ts", (F.col("start") + _seconds(whole + width_s)).alias("t"), F.lit(1).alias("_kind"))
    scan = (
        per_minute.select("t", "all_min", F.lit(0).alias("_kind"))
        .unionByName(probes, allowMissingColumns=True)
        .withColumn("_day", F.date_trunc("day", "t"))
    )
    suffix = _suffix_min(scan).where(F.col("_kind") == 1).select("folder_ts", "suffix_min")
    partial = per_minute.select(F.col("t").alias("_t1"), "part_min")
    first = (
        buckets.join(suffix, on="folder_ts", how="left")
        .join(partial, F.col("_t1") == F.col("start") + _seconds(whole), "left")
        .withColumn("_reach", F.least("part_min", "suffix_min"))
        .where(F.col("_reach").isNotNull())
        .select("folder_ts", F.greatest("_reach", "first_ingest").alias("first_commit"))
    )
    late = rows.join(first, on="folder_ts").where(F.col("ingested_at") > F.col("first_commit"))
    return late.groupBy("folder_ts", "first_commit").agg(F.count(F.lit(1)).alias("late_rows"))
