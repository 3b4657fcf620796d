"""The lake's object listing: markers, pending loads, compaction and retention.

The listing is data (object name, size, update time, generation), so each
question about the lake is a grouping over it instead of a driver-side walk
over the bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.functions.paths import MARKER_PATTERN, bucket_label_from_object, marker_to_glob
from candleworks.functions.time import to_timestamp_literal
from candleworks.operators.partitions import NULL_VALUE

LAKE_ROOT = "/lake/"
POLL_LIMIT = 1000
COMPACTION_TARGET_BYTES = 128 * 1024 * 1024
RETENTION_DAYS = 90


def _last_part(name):
    return F.regexp_extract(name, r"([^/]*)$", 1)


def marker_objects(objects: DataFrame) -> DataFrame:
    """Objects whose whole name matches ``.*folder_ts=.*_SUCCESS``."""
    return objects.where(F.col("object_name").rlike(MARKER_PATTERN))


def marker_globs(objects: DataFrame, root: str = LAKE_ROOT) -> DataFrame:
    return marker_objects(objects).select("object_name", marker_to_glob(root, "object_name").alias("glob"))


def bucket_markers(objects: DataFrame) -> DataFrame:
    """Commit markers of buckets: ``folder_ts, generation, object_name``."""
    markers = marker_objects(objects).where(F.col("object_name").endswith("/_SUCCESS"))
    label = F.replace(F.regexp_extract("object_name", r"folder_ts=([^/]*)", 1), F.lit("%3A"), F.lit(":"))
    return markers.select(label.alias("folder_ts"), "generation", "object_name")


def committed_partitions(objects: DataFrame, load_log: DataFrame, limit: int = POLL_LIMIT) -> DataFrame:
    """Buckets whose current marker generation has no successful load, oldest first, capped per poll."""
    loaded = (
        load_log.where(F.col("status") == F.lit("SUCCESS")).select("folder_ts", "generation").distinct()
    )
    pending = bucket_markers(objects).join(loaded, on=["folder_ts", "generation"], how="left_anti")
    return pending.orderBy(F.col("folder_ts").asc_nulls_last()).limit(limit)


def pending_commits(commits: DataFrame, load_log: DataFrame, limit: int = POLL_LIMIT) -> DataFrame:
    """Buckets whose newest commit version has no successful load, oldest first, capped per poll.

    The version takes the place of the marker's generation.
    """
    loaded = load_log.where(F.col("status") == F.lit("SUCCESS")).select(
        F.col("folder_ts").alias("bucket"), F.col("generation").alias("version")
    )
    newest = commits.groupBy("folder_ts").agg(F.max("version").alias("generation"))
    same = F.col("folder_ts").eqNullSafe(F.col("bucket")) & (F.col("generation") == F.col("version"))
    pending = newest.join(loaded, same, "left_anti")
    marker = F.concat(F.lit("folder_ts="), F.coalesce("folder_ts", F.lit(NULL_VALUE)), F.lit("/_SUCCESS"))
    pending = pending.withColumn("source_object", F.replace(marker, F.lit(":"), F.lit("%3A")))
    return pending.orderBy(F.col("folder_ts").asc_nulls_last()).limit(limit)


def data_files(objects: DataFrame) -> DataFrame:
    """Data files of buckets, with their decoded label: last path part starts with 'part-'."""
    return objects.withColumn("folder_ts", bucket_label_from_object("object_name")).where(
        F.col("folder_ts").isNotNull() & _last_part(F.col("object_name")).startswith("part-")
    )


def compaction_plan(objects: DataFrame, target_bytes: int = COMPACTION_TARGET_BYTES) -> DataFrame:
    """Committed buckets of several data files, and how many files compaction leaves."""
    committed = (
        objects.where(_last_part(F.col("object_name")) == F.lit("_SUCCESS"))
        .select(bucket_label_from_object("object_name").alias("folder_ts"))
        .where(F.col("folder_ts").isNotNull())
        .distinct()
    )
    per_bucket = data_files(objects).groupBy("folder_ts").agg(
        F.count(F.lit(1)).alias("data_files"), F.sum("size_bytes").alias("total_bytes")
    )
    target = F.greatest(F.lit(1), F.ceil(F.col("total_bytes") / F.lit(target_bytes))).cast("bigint")
    return (
        per_bucket.where(F.col("data_files") > 1)
        .join(committed, on="folder_ts", how="left_semi")
        .select("folder_ts", "data_files", "total_bytes", target.alias("target_files"))
    )


def expire_partitions(objects: DataFrame, as_of, days: int = RETENTION_DAYS) -> DataFrame:
    """Buckets whose newest object is at least ``days`` old at ``as_of``: dropped whole."""
    label = F.regexp_extract("object_name", r"(?:^|/)folder_ts=([^/]*)(?:/|$)", 1)
    grouped = (
        objects.withColumn("_label", label)
        .where(F.col("_label") != F.lit(""))
        .groupBy(F.replace(F.col("_label"), F.lit("%3A"), F.lit(":")).alias("folder_ts"))
        .agg(F.max("updated_at").alias("newest_update"), F.count(F.lit(1)).alias("objects"))
    )
    cutoff = to_timestamp_literal(as_of) - F.make_dt_interval(F.lit(int(days)))
    return grouped.where(F.col("newest_update") <= cutoff)


def repeated_loads(load_log: DataFrame) -> DataFrame:
    """Marker generations loaded successfully more than once, which duplicates raw rows."""
    ok = load_log.where(F.col("status") == F.lit("SUCCESS"))
    per_gen = ok.groupBy("folder_ts", "generation").agg(
        F.countDistinct("load_id").alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_gen.where(F.col("loads") > 1)
