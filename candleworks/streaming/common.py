"""Pieces shared by the streaming jobs: triggers and batch-keyed folder names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from candleworks.session import configure

CHECKPOINT_INTERVAL = "30 seconds"
# Input of one micro-batch: a backfill runs as many batches, each of which the cluster can cache.
BATCH_BYTES = 64 << 30


def batch_name(batch_id: int, seq: int = 0) -> str:
    """Folder name of one micro-batch's output; sorts in batch order."""
    return f"b-{int(batch_id):012d}-{int(seq):03d}"


def parse_batch_name(name: str) -> tuple[int, int] | None:
    parts = name.split("-")
    if len(parts) != 3 or parts[0] != "b":
        return None
    try:
        return int(parts[1]), int(parts[2])
    except ValueError:
        return None


def start(writer, checkpoint: str, available_now: bool = True, interval: str = CHECKPOINT_INTERVAL):
    """Start a streaming write: drain what is available (backfill), or run every ``interval``."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_files(
    spark: SparkSession, schema: T.StructType, path: str, name_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream rows from the Parquet files of a folder.

    ``name_glob`` selects entries of the folder by name, e.g. one table among
    others; a table is a file or a folder of files.  A backfill is cut into
    batches of ``max_files`` files, or else by size.
    """
    configure(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    # In braces even a plain name is a pattern: a stream's path can be a single file only as a match of one.
    return reader.parquet(f"{path.rstrip('/')}/{{{name_glob}}}" if name_glob else path)
