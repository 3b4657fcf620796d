"""Hour-partitioned tables, high-water marks and the key upsert.

Staging and fact tables are snapshot tables partitioned by ``close_hour``
(the UTC hour of ``close_time`` as yyyy-MM-dd-HH) and sorted by symbol within
each file.  A candle's key contains its close time, so a row never moves
between hours and an upsert only rewrites the hours its delta touches.  Rows
whose key says something else than their symbol and close time are kept in
the NULL hour, which every upsert also looks at.

A table's high-water mark, the newest ``ingested_at``, is part of its
snapshot, so an incremental run reads one small file instead of scanning a
column of the whole table, and the mark always fits the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.functions.keys import surrogate_key
from candleworks.functions.time import hour_label, lookback_cutoff
from candleworks.sources.snapshots import PARTITION, SnapshotTable

LOOKBACK_S = 300
KEY = "kline_pk"


def with_hour(df: DataFrame) -> DataFrame:
    """Add the partition column; NULL for a key that does not match its row."""
    own_key = F.col(KEY).isNull() | (F.col(KEY) == surrogate_key())
    return df.withColumn(PARTITION, F.when(own_key, hour_label("close_time")))


def write_hourly(df: DataFrame, path: str, elsewhere: int | None = None) -> None:
    """Make ``df`` the whole staging-shaped table at ``path``; readers see the old one until it is complete.

    ``elsewhere`` is the newest receipt among rows that belong to the table
    but are kept elsewhere; it counts towards the high-water mark.
    """
    rows = with_hour(df.select(*schemas.STAGING_COLUMNS))
    SnapshotTable(df.sparkSession, path).overwrite(rows, elsewhere)


def read_hourly(
    spark: SparkSession, path: str, opened_since: int | None = None, received_since: int | None = None
) -> DataFrame:
    """The newest snapshot of an hourly table, its hour included.

    With ``opened_since`` or ``received_since`` (epoch microseconds), hours
    without a row that opened, or was received, since then are not read; the
    others are read whole.
    """
    return SnapshotTable(spark, path).read(opened_since=opened_since, received_since=received_since)


def high_water_mark(target: DataFrame, lookback_s: int = LOOKBACK_S) -> DataFrame:
    """One row: the newest ``ingested_at`` and the cutoff ``lookback_s`` before it."""
    hwm = target.agg(F.max("ingested_at").alias("high_water_mark"))
    return hwm.select("high_water_mark", lookback_cutoff("high_water_mark", lookback_s).alias("cutoff"))


def scan_high_water_mark(target: DataFrame) -> int | None:
    """Newest ``ingested_at`` of a DataFrame in epoch microseconds (None when there is none)."""
    return target.agg(F.unix_micros(F.max("ingested_at"))).first()[0]


def table_high_water_mark(spark: SparkSession, table: str) -> int | None:
    """The high-water mark that an hourly table's newest snapshot records."""
    return SnapshotTable(spark, table).snapshot().newest


def cutoff_from(micros: int | None, lookback_s: int = LOOKBACK_S) -> int | None:
    return None if micros is None else int(micros) - int(lookback_s) * 1_000_000


def current_cutoff(target: DataFrame, lookback_s: int = LOOKBACK_S) -> int | None:
    """Incremental cutoff of a DataFrame, in epoch microseconds; None means a full load."""
    return cutoff_from(scan_high_water_mark(target.select("ingested_at")), lookback_s)


def table_cutoff(spark: SparkSession, table: str, lookback_s: int = LOOKBACK_S) -> int | None:
    """Incremental cutoff of an hourly table, from its recorded high-water mark."""
    return cutoff_from(table_high_water_mark(spark, table), lookback_s)


def filter_incremental(rows: DataFrame, cutoff_micros: int | None) -> DataFrame:
    """Rows ingested at or after the cutoff; every row when there is no cutoff."""
    if cutoff_micros is None:
        return rows
    return rows.where(F.col("ingested_at") >= F.timestamp_micros(F.lit(int(cutoff_micros))))


def _replace_overwritten(stored: DataFrame, delta: DataFrame) -> DataFrame:
    keys = delta.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    return stored.join(keys, on=KEY, how="left_anti").unionByName(delta)


def merge_upsert(spark: SparkSession, path: str, delta: DataFrame, merge=_replace_overwritten) -> list[str | None]:
    """Replace target rows whose key is in ``delta`` and insert the rest.

    Only the hours ``delta`` touches, and the NULL hour, are read and
    rewritten; the others are left as they are.  Readers see the old table
    until the new snapshot is complete, and after a failure.  Target rows with
    a NULL key never match and stay.  ``merge(stored, delta)`` can decide
    otherwise which rows the touched hours hold.  Returns the hours rewritten.
    """
    table = SnapshotTable(spark, path)
    delta = with_hour(delta.select(*schemas.STAGING_COLUMNS)).persist()
    try:
        hours = [r[0] for r in delta.select(PARTITION).distinct().collect()]
        if not hours:
            return []
        before = table.current()
        if before is not None and None not in hours and any(p.hour is None for p in table.snapshot(before).parts):
            hours.append(None)
        stored = table.read(before, hours) if before is not None else delta.limit(0)
        table.replace_hours(merge(stored, delta), hours, before)
        return hours
    finally:
        delta.unpersist()
