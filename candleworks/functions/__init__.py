"""Column expressions shared by the batch and streaming jobs."""

from candleworks.functions.keys import encode_message, surrogate_key
from candleworks.functions.math import safe_divide
from candleworks.functions.once import with_column_once
from candleworks.functions.paths import bucket_label_from_object, marker_to_glob
from candleworks.functions.time import (
    floor_to_seconds,
    hour_label,
    ingest_stamp,
    lookback_cutoff,
    millis_to_timestamp,
    parse_ingested_at,
    partition_label,
    partition_label_ms,
    time_bucket,
)

__all__ = [
    "bucket_label_from_object",
    "encode_message",
    "floor_to_seconds",
    "hour_label",
    "ingest_stamp",
    "lookback_cutoff",
    "marker_to_glob",
    "millis_to_timestamp",
    "parse_ingested_at",
    "partition_label",
    "partition_label_ms",
    "safe_divide",
    "surrogate_key",
    "time_bucket",
    "with_column_once",
]
