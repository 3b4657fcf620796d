"""Time expressions: epoch conversions, bucket labels and cutoffs.

Buckets are computed with integer arithmetic on epoch micro- or
milliseconds (``x - pmod(x, width)``), which floors correctly on both sides
of 1970 and stays inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss"
HOUR_FORMAT = "yyyy-MM-dd-HH"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_timestamp(ms) -> Column:
    """Epoch milliseconds to a timestamp; NULL outside the years 1 to 9999."""
    ms = _col(ms)
    return F.when(ms.between(-62135596800000, 253402300799999), F.timestamp_millis(ms))


def floor_to_seconds(ts, width_s: int) -> Column:
    """Floor a timestamp to a multiple of ``width_s`` seconds since 1970-01-01 UTC."""
    us = F.unix_micros(_col(ts))
    width = F.lit(int(width_s) * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, width))


def time_bucket(ts, width_s: int = 300) -> Column:
    """Report bucket of a timestamp, e.g. the five-minute ``kline_5min``."""
    return floor_to_seconds(ts, width_s)


def partition_label(ts, width_s: int = 60) -> Column:
    """Lake partition value of a timestamp: its bucket start as yyyy-MM-dd HH:mm:ss."""
    return F.date_format(floor_to_seconds(ts, width_s), LABEL_FORMAT)


def partition_label_ms(ms, width_s: int = 60) -> Column:
    """Lake partition value of an epoch-millisecond close time (NULL stays NULL)."""
    return F.date_format(floor_to_seconds(millis_to_timestamp(ms), width_s), LABEL_FORMAT)


def hour_label(ts) -> Column:
    """Hour partition value of staging and fact tables (yyyy-MM-dd-HH, sorts as time)."""
    return F.date_format(_col(ts), HOUR_FORMAT)


def parse_ingested_at(text) -> Column:
    """Receipt stamp text to whole-second UTC time.

    Keeps the first 19 characters with the ``T`` replaced by a space, so the
    fraction and the offset are dropped; unreadable text gives NULL.
    """
    head = F.replace(F.substring(_col(text), 1, 19), F.lit("T"), F.lit(" "))
    return F.try_to_timestamp(head, F.lit(LABEL_FORMAT))


def ingest_stamp(clock) -> Column:
    """Receipt time as ISO-8601 with microseconds and a ``+00:00`` offset."""
    return F.date_format(_col(clock), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def to_timestamp_literal(value) -> Column:
    """A timestamp literal from a datetime or 'yyyy-MM-dd HH:mm:ss' text (UTC)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        value = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(value)))


def lookback_cutoff(ts, seconds: int) -> Column:
    """``ts`` minus a lookback, e.g. a high-water mark minus five minutes."""
    return _col(ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(int(seconds)))


def epoch_micros(when) -> int:
    """Epoch microseconds of a UTC time given as a datetime or ISO text."""
    moment = dt.datetime.fromisoformat(str(when))
    return round(moment.replace(tzinfo=moment.tzinfo or dt.timezone.utc).timestamp() * 1_000_000)
