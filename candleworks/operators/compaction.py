"""Rewriting lake buckets into files near a target size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks import schemas
from candleworks.operators.partitions import MARKER, finish_replacement, partition_folder, replace_partitions
from candleworks.session import make_dirs

TARGET_BYTES = 128 * 1024 * 1024


def marker_path(lake_path: str, label: str | None) -> str:
    """Commit marker of a bucket; None is the bucket of rows without a close time."""
    return f"{lake_path.rstrip('/')}/{partition_folder('folder_ts', label)}/{MARKER}"


def rewrite_buckets(
    spark: SparkSession,
    source: DataFrame,
    dest: str,
    labels: list[str | None],
    target_bytes: int = TARGET_BYTES,
    marked: bool = False,
) -> None:
    """Write the rows of ``labels`` from ``source`` into ``dest``, one file per started target size.

    ``source`` must expose ``_metadata`` (a Parquet scan) and may be ``dest``
    itself.  A bucket's size is its share, by rows, of the files it lies in.
    Rows are spread over a bucket's files by a hash, so a very large bucket is
    written by several tasks.  With ``marked``, each bucket arrives together
    with its ``_SUCCESS`` marker; otherwise the caller writes it.
    """
    if not labels:
        return
    chosen = spark.createDataFrame([(x,) for x in labels], "label string")
    is_chosen = F.col("folder_ts").eqNullSafe(F.col("label"))
    parts = source.groupBy("folder_ts", "_metadata.file_path", "_metadata.file_size").agg(F.count("*").alias("n"))
    whole = parts.groupBy(F.col("file_path").alias("path")).agg(F.sum("n").alias("rows"))
    sizes = (
        parts.join(whole, F.col("file_path") == F.col("path"))
        .join(chosen, is_chosen)
        .groupBy("label")
        .agg(F.ceil(F.sum(F.col("file_size") * F.col("n") / F.col("rows")) / target_bytes).alias("_files"))
    )
    slot = F.pmod(F.xxhash64(*schemas.LAKE_COLUMNS), F.col("_files"))
    out = (
        source.select(*schemas.LAKE_COLUMNS)
        .join(sizes, is_chosen)
        .withColumn("_slot", slot)
        .repartition("folder_ts", "_slot")
        .sortWithinPartitions("folder_ts", "symbol", "close_time")
        .select(*schemas.LAKE_COLUMNS)
    )
    make_dirs(spark, dest)
    finish_replacement(spark, dest)
    replace_partitions(spark, out, dest, "folder_ts", labels, marked)
